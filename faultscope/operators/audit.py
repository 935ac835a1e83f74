"""Input data quality and reconciliation checks to run before relying on a report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.functions.clock import is_comparison_day, period_label
from faultscope.operators.bands import with_full_depth
from faultscope.operators.combine import union_with_label, union_all
from faultscope.operators.detail import for_each_log, reported_profile
from faultscope.operators.prepare import (
    HAS_KEYS,
    IS_HISTORY,
    IS_TARGET,
    union_clean_logs,
    aggregate_traffic,
    resolve_incident_day,
)
from faultscope.settings import DEFAULTS, SERIES_KEYS, Settings
from faultscope.sources.tables import LOG_KEYS, LOG_MEASURES

# Row-level checks. Each predicate matches the rows that fail the check.
ROW_QUALITY_CHECKS = {
    "null_key_rows": f"NOT ({HAS_KEYS})",
    "null_measure_rows": " OR ".join(f"{measure} IS NULL" for measure in LOG_MEASURES),
    "negative_rows": " OR ".join(f"{measure} < 0" for measure in LOG_MEASURES),
    "zero_count_rows": "request_count = 0",
    "odd_status_rows": "status NOT BETWEEN 100 AND 599",
}
_IS_LATE = "loaded_at > ts + INTERVAL 24 HOURS"

# Each series' history volume must equal the mean of its history periods.
CONTROL_SUM_OK = (
    "coalesce(bool_and(abs(total_history - period_mean_requests) < 0.000001D), true)"
)


def log_calendar(logs: Mapping[str, DataFrame], strict: bool = False) -> DataFrame:
    """Return daily traffic per log, with each date labelled as target, history or unused.

    With ``strict``, evaluating the result raises an error if any date is unused.
    """
    per_instance = union_clean_logs(logs).groupBy("log_name", "log_date", "instance")
    daily_df = (
        per_instance.agg(*sum_columns(row_count="1", requests="request_count"))
        .groupBy("log_name", "log_date")
        .agg(*sum_columns("row_count", "requests", instances="1"))
        .selectExpr("*", "max(log_date) OVER (PARTITION BY log_name) AS incident_day")
        .selectExpr("*", "datediff(incident_day, log_date) AS day_offset")
    )
    is_compared = is_comparison_day("day_offset")
    if strict:
        error_message = "concat(log_date, ' is neither target nor history in the ', log_name, ' log')"
        daily_df = daily_df.filter(
            f"assert_true({is_compared}, {error_message}) IS NULL"
        )
    return daily_df.selectExpr(
        "log_name",
        "log_date",
        "incident_day",
        "day_offset",
        f"if({is_compared}, {period_label('day_offset div 7')}, NULL) AS period_label",
        f"if({is_compared}, if(day_offset < 7, 'target', 'history'), 'unused') AS side",
        "row_count",
        "instances",
        "requests",
    )


def history_coverage(df: DataFrame) -> DataFrame:
    """List the history periods available for each series and identify new or vanished series."""
    series = aggregate_traffic(df, *SERIES_KEYS, "weeks_back").groupBy(*SERIES_KEYS)
    series = series.agg(
        *named(
            weeks=f"sort_array(collect_list(if({IS_HISTORY}, weeks_back, NULL)))",
            depth=f"int(count_if({IS_HISTORY}))",
            target=f"max(if({IS_TARGET}, requests, NULL))",
        )
    )
    return with_full_depth(series).selectExpr(
        *SERIES_KEYS,
        "weeks AS weeks_back",
        "depth",
        "full_depth",
        "coalesce(target, 0) AS target_requests",
        """CASE WHEN depth = 0 THEN 'new' WHEN target IS NULL THEN 'vanished'
                WHEN depth < full_depth THEN 'short' ELSE 'full' END AS coverage""",
    )


def series_catalog(logs: Mapping[str, DataFrame]) -> DataFrame:
    """List every series with its time range, concatenated label and how many share that label."""
    presence_columns = [f"in_{name}" for name in logs]
    daily_df = union_clean_logs(logs).groupBy(*SERIES_KEYS, "log_date")
    daily_df = daily_df.agg(
        *named(**{f"in_{name}": f"bool_or(log_name = '{name}')" for name in logs}),
        *named(first_ts="min(ts)", last_ts="max(ts)"),
    )
    series = daily_df.groupBy(*SERIES_KEYS).agg(
        *named(**{column: f"bool_or({column})" for column in presence_columns}),
        *named(
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            days_seen="int(count(*))",
            series_label="instance || request_type",
        ),
    )
    # Window partitions stay small: a label has at most one series per possible split position.
    return series.selectExpr(
        "*", "count(*) OVER (PARTITION BY series_label) AS label_users"
    )


def build_quality_profile(
    logs: Mapping[str, DataFrame], customers: DataFrame
) -> DataFrame:
    """Count the rows that would be dropped from or distort a report, per log and load date."""
    logs_df = union_with_label(logs).selectExpr("*", "date(loaded_at) AS load_date")
    group_keys = ["log_name", "load_date"]
    counts = {
        name: f"count_if({predicate})" for name, predicate in ROW_QUALITY_CHECKS.items()
    }
    known_instances = customers.selectExpr("instance", "true AS listed").distinct()
    violation_counts = (
        logs_df.groupBy(*group_keys, "instance")
        .agg(*named(row_count="count(*)", **counts, late_rows=f"count_if({_IS_LATE})"))
        .join(known_instances, "instance", "left")
        .selectExpr(
            "*", "if(instance IS NULL OR listed, 0, row_count) AS unlisted_rows"
        )
    )
    # Attribute each distinct row to its earliest load date; all other copies count as duplicates.
    deduplicated = logs_df.groupBy("log_name", *LOG_KEYS, *LOG_MEASURES).agg(
        *named(load_date="min(load_date)", original="true")
    )
    return (
        union_all([violation_counts, deduplicated])
        .groupBy(*group_keys)
        .agg(
            *sum_columns(
                "row_count", *ROW_QUALITY_CHECKS, "unlisted_rows", "late_rows"
            ),
            *named(repeat_rows="sum(row_count) - count(original)"),
        )
    )


def arrival_completeness(
    logs: Mapping[str, DataFrame],
    lag_hours: Sequence[int] = (0, 1, 3, 6, 12, 24, 72, 168),
) -> DataFrame:
    """Estimate the share of each datacenter's requests loaded within ``lag_hours`` of day end.

    Recent days are still missing late-arriving rows, so no daily total is treated as final.
    Instead, growth between consecutive lags is measured on days old enough for both, and the ratios
    are multiplied (the chain-ladder method). ``days`` counts the days old enough for a lag; if
    there are none, its share is null. Delays longer than the log's age cannot be observed.
    """
    lag_hours = sorted(set(lag_hours))
    arrival_exprs = {
        f"by_{lag}": f"if(loaded_at <= day_end + INTERVAL {lag} HOURS, request_count, 0)"
        for lag in lag_hours
    }
    logs_df = union_clean_logs(logs).filter("request_count > 0")
    logs_df = logs_df.selectExpr("*", "CAST(log_date + 1 AS TIMESTAMP_NTZ) AS day_end")
    daily_df = logs_df.groupBy("log_name", "dc", "day_end").agg(
        *sum_columns(**arrival_exprs, requests="request_count"),
        *named(last_load="max(loaded_at)"),
    )
    daily_df = daily_df.selectExpr(
        "*", "max(last_load) OVER (PARTITION BY log_name) - day_end AS age"
    )
    lag_structs = ", ".join(
        f"""struct({lag} AS wait_hours, by_{lag} AS arrived,
            if(age >= INTERVAL {lag} HOURS, requests, NULL) AS so_far,
            if(age >= INTERVAL {next_lag} HOURS AND {next_lag > lag}, by_{next_lag}, NULL) AS by_next)"""
        for lag, next_lag in zip(
            lag_hours, [*lag_hours[1:], lag_hours[-1]], strict=True
        )
    )
    # If no day is old enough for the next lag, fall back to the total loaded so far.
    ratio_expr = """coalesce(try_divide(sum(arrived) FILTER (WHERE by_next >= 0), sum(by_next)),
                       try_divide(sum(arrived) FILTER (WHERE so_far >= 0), sum(so_far)))"""
    ratios_df = daily_df.selectExpr("log_name", "dc", f"inline(array({lag_structs}))")
    ratios_df = ratios_df.groupBy("log_name", "dc", "wait_hours").agg(
        *named(
            days="count(so_far)", requests="coalesce(sum(so_far), 0)", step=ratio_expr
        )
    )
    remaining_ratios = (
        "collect_list(step) OVER (PARTITION BY log_name, dc ORDER BY wait_hours DESC)"
    )
    share_expr = f"if(days > 0, reduce({remaining_ratios}, 1D, (share, next) -> share * next), NULL)"
    return ratios_df.selectExpr("* EXCEPT (step)", f"{share_expr} AS arrived_share")


def reconcile_request_counts(
    logs: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each log's raw request counts with the report's volumes."""
    return union_with_label(for_each_log(_reconcile_log_requests, logs, settings))


def _reconcile_log_requests(
    log: DataFrame, settings: Settings, active_only: bool
) -> DataFrame:
    """Compare the report's profile with totals computed independently from the raw log."""
    settings = resolve_incident_day(log, settings)
    keys = settings.series_keys
    profile = reported_profile(log, settings, active_only)

    offset = f"datediff(DATE '{settings.incident_day}', date(ts))"
    weeks_back = f"if({HAS_KEYS} AND {is_comparison_day(offset)}, {offset} div 7, NULL)"
    period_totals = log.groupBy(
        *keys, *named(has_keys=HAS_KEYS, weeks_back=weeks_back)
    ).agg(*sum_columns(requests="coalesce(request_count, 0)"))
    series_totals = period_totals.groupBy(*keys).agg(
        *sum_columns(
            "requests",
            null_key="if(has_keys, 0, requests)",
            unused="if(has_keys AND weeks_back IS NULL, requests, 0)",
            history=f"if({IS_HISTORY}, requests, 0)",
            target=f"if({IS_TARGET}, requests, 0)",
        ),
        *named(
            periods=f"count_if({IS_HISTORY})",
            period_mean_requests=f"avg(if({IS_HISTORY}, requests, NULL))",
        ),
    )
    is_reported = "total_history IS NOT NULL"
    reconciliation = series_totals.join(
        profile.select(*keys, "total_history"), keys, "left"
    ).agg(
        *sum_columns(
            input_requests="requests",
            null_key_requests="null_key",
            unused_day_requests="unused",
            unreported_requests=f"if({is_reported}, 0, history + target)",
            history_requests=f"if({is_reported}, history, 0)",
            target_requests=f"if({is_reported}, target, 0)",
            series=f"int({is_reported})",
            rebuilt_history="total_history * periods",
        ),
        *named(control_ok=CONTROL_SUM_OK),
    )
    return reconciliation.fillna(0)


def reconcile_lookups(
    logs: Mapping[str, DataFrame], lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile lookup tables with the logs, returning a ``finding`` for every key on either side.

    A lookup's first column is its key, named after the matching log column, and its second holds
    the values. The logs are scanned once for all lookups and aggregated by key before the shuffle.
    """
    stack_args = ", ".join(f"'{name}', {df.columns[0]}" for name, df in lookups.items())
    log_entries = union_clean_logs(logs).selectExpr(
        f"stack({len(lookups)}, {stack_args}) AS (list_name, entry)",
        "request_count",
        "ts",
    )
    lookup_df = union_with_label(
        {name: df.toDF("entry", "value") for name, df in lookups.items()}, "list_name"
    )
    value_counts = (
        lookup_df.filter("entry IS NOT NULL")
        .groupBy("list_name", "entry", "value")
        .count()
    )
    entries = union_all([log_entries, value_counts]).groupBy("list_name", "entry")
    aggregates = {
        "listings": "coalesce(sum(count), 0)",
        "listed_values": "count(value)",
        "requests": "coalesce(sum(request_count), 0)",
        "last_seen": "max(ts)",
    }
    finding = """CASE WHEN listings = 0 THEN 'unlisted' WHEN last_seen IS NULL THEN 'unused'
                      WHEN listed_values = 0 THEN 'blank' WHEN listed_values > 1 THEN 'several'
                      ELSE 'ok' END AS finding"""
    return entries.agg(*named(**aggregates)).selectExpr(
        "list_name", "entry", finding, *aggregates
    )
