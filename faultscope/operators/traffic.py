"""Request and error distribution: daily rollups and shifts between history and target periods."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import (
    widen_count,
    named,
    ratio,
    ratio_or_null,
    meets_ratio,
    sum_columns,
)
from faultscope.functions.clock import is_comparison_day
from faultscope.operators.prepare import (
    IS_HISTORY,
    STATUS_CLASS,
    sum_target_and_history,
    aggregate_traffic,
)
from faultscope.operators.work_state import aggregate_indicators
from faultscope.runtime import checkpoint_with_aggregates
from faultscope.sources.tables import LOG_MEASURES


def build_daily_rollup(rows: DataFrame) -> DataFrame:
    """Aggregate each log per day by datacenter and status class; null in either marks a subtotal."""
    day_keys = ["log_name", "log_date"]
    # Grouping sets replicate their input rows, so pre-aggregate per instance first.
    per_instance = rows.groupBy(
        *day_keys, "dc", *named(status_class=STATUS_CLASS), "instance"
    ).agg(*sum_columns(*LOG_MEASURES))
    levels = [
        [*day_keys, "dc", "status_class"],
        [*day_keys, "dc"],
        [*day_keys, "status_class"],
        day_keys,
    ]
    return per_instance.groupingSets(levels, *levels[0]).agg(
        *named(
            requests="sum(request_count)",
            instances="count(DISTINCT instance)",
            avg_time=ratio("sum(time_sum)", "sum(request_count)"),
            avg_size=ratio("sum(size_sum)", "sum(request_count)"),
        )
    )


def rolling_availability(rows: DataFrame) -> DataFrame:
    """Compute each instance's request success rate per day and over the trailing 7 calendar days."""
    range_prefix = "PARTITION BY instance ORDER BY unix_date(log_date) RANGE BETWEEN"
    window_7d = f"OVER ({range_prefix} 6 PRECEDING AND CURRENT ROW)"
    return aggregate_traffic(rows, "instance", "log_date").selectExpr(
        "*",
        f"{ratio_or_null('requests - errors', 'requests')} AS availability",
        f"sum(requests) {window_7d} AS requests_7d",
        f"""{ratio_or_null(f"sum(requests - errors) {window_7d}", f"sum(requests) {window_7d}")}
            AS availability_7d""",
        f"int(count(*) {window_7d}) AS days_7d",
        f"max(requests) OVER ({range_prefix} 7 PRECEDING AND 7 PRECEDING) AS requests_week_before",
    )


def failover_traffic(
    rows: DataFrame, customers: DataFrame, datacenters: DataFrame
) -> DataFrame:
    """Compare target and history shares of requests served outside each instance's home site."""
    origins = customers.select("instance", "dc_origin").dropna()
    dc_lookup = datacenters.selectExpr(
        "dc", "dc_label AS dc_origin", "true AS at_home"
    ).distinct()
    traffic = (
        sum_target_and_history(
            rows, ["instance", "dc"], requests="request_count", row_count="1"
        )
        .join(origins, "instance")
        .join(dc_lookup, ["dc", "dc_origin"], "left")
    )
    failover_sums = {
        period: f"sum(if(at_home, 0, {period}_requests))"
        for period in ("target", "history")
    }
    is_target_failover = "at_home IS NULL AND target_row_count > 0"
    per_instance = traffic.groupBy("instance", "dc_origin").agg(
        *sum_columns("target_row_count", requests="target_requests"),
        *named(
            away_requests=failover_sums["target"],
            target_away_share=ratio_or_null(
                failover_sums["target"], "sum(target_requests)"
            ),
            history_away_share=ratio_or_null(
                failover_sums["history"], "sum(history_requests)"
            ),
            top_away_dc=f"min(if({is_target_failover}, struct(-target_requests, dc), NULL)).dc",
        ),
    )
    return per_instance.filter("target_row_count > 0").drop("target_row_count")


def silent_instances(
    rows: DataFrame, work_state: DataFrame, incident_day: date
) -> DataFrame:
    """Find instances with requests in the history periods but none in the target period.

    With a short history they score 0 in the report, even though they may be the worst affected.
    The last request time and the work state help distinguish an outage from customer churn.
    """
    day_offset = f"datediff(DATE '{incident_day}', log_date)"
    traffic = rows.filter(f"request_count > 0 AND log_date <= DATE '{incident_day}'")
    periods = traffic.groupBy(
        "instance",
        *named(
            weeks_back=f"if({is_comparison_day(day_offset)}, {day_offset} div 7, NULL)"
        ),
    ).agg(*named(requests="sum(request_count)", last_ts="max(ts)"))
    per_instance = periods.groupBy("instance").agg(
        *named(
            newest_period="min(weeks_back)",
            depth=f"int(count_if({IS_HISTORY}))",
            usual_requests=f"avg(requests) FILTER (WHERE {IS_HISTORY})",
            last_request_at="max(last_ts)",
        )
    )
    states = aggregate_indicators(work_state, ["instance"]).selectExpr(
        "instance", "biweek_state AS in_use"
    )
    silent = per_instance.filter("newest_period > 0").drop("newest_period")
    return silent.join(states, "instance", "left")


def compute_status_mix_shift(rows: DataFrame) -> DataFrame:
    """Compute each instance's status distribution shift and the status whose share grew most."""
    status_counts = sum_target_and_history(
        rows.filter("request_count > 0"),
        ["instance", "status"],
        requests="request_count",
    ).selectExpr(
        "*",
        "sum(target_requests) OVER (PARTITION BY instance) AS target_total",
        "sum(history_requests) OVER (PARTITION BY instance) AS history_total",
    )
    # Scale the gain in share by both totals to get an integer with the same sort order.
    target_count = widen_count("target_requests")
    history_count = widen_count("history_requests")
    scaled_gain = f"{target_count} * history_total - {history_count} * target_total"
    shares = status_counts.filter("target_total > 0 AND history_total > 0").selectExpr(
        "instance",
        "status",
        "history_requests / history_total AS history_share",
        "target_requests / target_total AS target_share",
        f"{scaled_gain} AS gain",
    )
    per_instance = shares.groupBy("instance").agg(
        *named(
            mix_shift="least(sum(abs(target_share - history_share)) / 2, 1D)",
            top="min(struct(-gain, status, history_share, target_share))",
        )
    )
    return per_instance.selectExpr(
        "instance",
        "mix_shift",
        *(
            f"top.{name} AS top_{name}"
            for name in ("status", "history_share", "target_share")
        ),
    )


def error_hotspots(
    rows: DataFrame, min_error_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find slices with at least ``min_error_share`` of target errors and twice their baseline rate.

    A slice is a cube grouping of datacenter, instance and request type; rolled-up dimensions are
    null.
    """
    dimensions = ["dc", "instance", "request_type"]
    cells, totals = checkpoint_with_aggregates(
        sum_target_and_history(
            rows, dimensions, requests="request_count", errors="error_count"
        ),
        errors="coalesce(sum(target_errors), 0)",
    )
    slices = cells.cube(*dimensions).agg(
        *sum_columns("history_requests", "history_errors"),
        *sum_columns(requests="target_requests", errors="target_errors"),
    )
    rate_doubled = f"{widen_count('errors')} * history_requests >= 2 * {widen_count('history_errors')} * requests"
    history_rate = ratio("history_errors", "history_requests")
    return (
        slices.filter(F.coalesce(*dimensions).isNotNull())
        .filter("requests > 0 AND errors > 0")
        .filter(meets_ratio("errors", min_error_share, f"{totals['errors']}L"))
        .filter(f"history_requests <= 0 OR {rate_doubled}")
        .selectExpr(
            *dimensions,
            "requests",
            "errors",
            "errors / requests AS target_rate",
            f"{history_rate} AS history_rate",
            f"errors - {history_rate} * requests AS excess_errors",
        )
    )
