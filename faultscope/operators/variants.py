"""Report variants for different incident days, load cutoffs and parameters."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.functions.clock import (
    get_comparison_days,
    date_array,
    is_comparison_day,
)
from faultscope.operators.bands import with_bands, with_full_depth
from faultscope.operators.combine import union_with_label, with_variant_aggregate
from faultscope.operators.detail import anomaly_detail, evaluate_profile
from faultscope.operators.flags import with_flags, with_significance
from faultscope.operators.metrics import REPORTED_METRICS
from faultscope.operators.prepare import (
    select_comparison_rows,
    latest_day,
    clean_log_rows,
    resolve_incident_day,
)
from faultscope.operators.profile import (
    period_sums,
    pool_periods,
    profile_periods,
    build_series_profile,
)
from faultscope.operators.summary import instance_scores
from faultscope.runtime import checkpoint, run_concurrently, estimate_partition_count
from faultscope.settings import DEFAULTS, SERIES_KEYS, Settings

# Approximate bytes a log row adds to a task for each incident day that uses it.
_COMPARED_ROW_BYTES = 64


def list_recent_days(log: DataFrame, days: int) -> list[date]:
    """List the ``days`` calendar dates ending on the log's latest day, newest first."""
    end_date = latest_day(log)
    return [end_date - timedelta(days=offset) for offset in range(days)]


def list_days_with_rows(log: DataFrame) -> list[date]:
    """List the dates on which the log has valid rows, oldest first."""
    return sorted(
        day for (day,) in clean_log_rows(log).select("log_date").distinct().collect()
    )


def compute_scores_by_day(
    log: DataFrame, incident_days: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every instance once for each incident day."""
    details = compute_details_by_day(log, incident_days, settings)
    return instance_scores(details, ["incident_day", *settings.parent_keys])


def compute_details_by_day(
    log: DataFrame, incident_days: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate every series as of each ``incident_day``, ignoring rows dated after that day.

    The log is aggregated once per series and day. Each aggregate is then replicated to the incident
    days that use it (two per week), with no further shuffle. Spark would size partitions before
    this fan-out of up to 18x, so the rows are counted first to estimate the partition count.
    """
    keys = settings.series_keys
    variant_keys = ["incident_day", *settings.series_keys]
    fanout = Counter(
        day
        for incident_day in set(incident_days)
        for day in get_comparison_days(incident_day)
    )
    dates_expr = date_array(fanout)
    rows = clean_log_rows(log).filter(
        f"log_date BETWEEN array_min({dates_expr}) AND array_max({dates_expr})"
    )
    expanded_count = sum(
        fanout[day] * count for day, count in rows.groupBy("log_date").count().collect()
    )
    num_partitions = estimate_partition_count(
        log.sparkSession, expanded_count * _COMPARED_ROW_BYTES
    )
    day_offset = "datediff(incident_day, log_date)"
    daily = (
        period_sums(
            rows, keys, REPORTED_METRICS, period="log_date", tasks=num_partitions
        )
        .withColumn("incident_day", F.explode(F.expr(date_array(set(incident_days)))))
        .filter(is_comparison_day(day_offset))
        .selectExpr("*", f"{day_offset} div 7 AS weeks_back")
    )
    periods = pool_periods(daily, variant_keys, REPORTED_METRICS)
    profile = profile_periods(
        periods, variant_keys, REPORTED_METRICS, settings.percentile
    )
    return _evaluate_variants(profile, "incident_day", settings)


def compute_restated_scores(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare scores as of the end of the incident day with scores including late-arriving rows."""
    settings = resolve_incident_day(log, settings)
    rows = select_comparison_rows(log, settings)
    is_late = f"loaded_at > DATE '{settings.incident_day}' + 1"
    run_expr = f"explode(if({is_late}, array('final'), array('early', 'final'))) AS run"
    profile = build_series_profile(
        rows.selectExpr("*", run_expr),
        ["run", *settings.series_keys],
        percent=settings.percentile,
    )
    details = _evaluate_variants(profile, "run", settings)
    flags = details.groupBy(*settings.series_keys).agg(
        *named(
            early="max(if(run = 'early', anomaly_adj, NULL))",
            final="max(if(run = 'final', anomaly_adj, NULL))",
        )
    )
    parent_keys = settings.parent_keys
    scores = flags.groupBy(*parent_keys).agg(
        *named(
            early_score="avg(early)",
            final_score="avg(final)",
            changed_series="count_if(NOT early <=> final)",
        )
    )
    late_counts = (
        rows.filter(is_late)
        .groupBy(*parent_keys)
        .agg(*sum_columns(late_requests="request_count"))
    )
    return scores.join(late_counts, parent_keys, "left").fillna({"late_requests": 0})


def masked_anomalies(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each series' flag for all datacenters combined with its per-datacenter flags."""
    settings = resolve_incident_day(log, settings)
    merged, per_dc = run_concurrently(
        log.sparkSession,
        partial(anomaly_detail, log, replace(settings, by_dc=False)),
        partial(anomaly_detail, log, replace(settings, by_dc=True)),
    )
    details = union_with_label({"merged": merged, "local": per_dc}, "view")
    series = details.groupBy(*SERIES_KEYS).agg(
        *named(
            merged_flag="max(if(view = 'merged', anomaly_adj, NULL))",
            judged_dcs="int(count_if(view = 'local' AND anomaly_adj IS NOT NULL))",
            flagged_dcs="sort_array(collect_list(if(anomaly_adj = 1, dc, NULL)))",
        )
    )
    verdict = """CASE WHEN size(flagged_dcs) > 0 THEN if(merged_flag = 1, 'both', 'masked')
                      WHEN merged_flag = 1 THEN 'merged_only' END"""
    return series.selectExpr("*", f"{verdict} AS verdict").filter("verdict IS NOT NULL")


def sensitivity_sweep(
    log: DataFrame,
    sigmas: Sequence[float] = (1, 2, 3, 4),
    percentiles: Sequence[int] = (50, 75, 90, 99),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count anomaly flags for every combination of band width and latency percentile.

    Rows are exploded only after aggregation: by percentile at the period level, and by band width
    at the series level.
    """
    percentile_col = F.explode(F.lit(sorted(set(percentiles)))).alias(
        "latency_percentile"
    )
    sigmas_col = F.explode(F.lit(sorted(set(sigmas)))).alias("band_sigmas")
    keys = settings.series_keys
    grid_keys = ["band_sigmas", "latency_percentile"]

    periods = period_sums(select_comparison_rows(log, settings), keys, REPORTED_METRICS)
    profile = profile_periods(
        periods.select("*", percentile_col),
        [*keys, "latency_percentile"],
        REPORTED_METRICS,
        "latency_percentile",
    )
    series = with_significance(with_full_depth(profile), settings.parent_keys)
    exploded = series.select("*", sigmas_col)
    flagged = with_flags(with_bands(exploded, REPORTED_METRICS, "band_sigmas"))
    per_instance = flagged.groupBy(*grid_keys, "instance").agg(
        *sum_columns(series="1", raw_flags="anomaly", adjusted_flags="anomaly_adj")
    )
    counts = per_instance.groupBy(*grid_keys).agg(
        *sum_columns(
            "series",
            "raw_flags",
            "adjusted_flags",
            hit_instances="int(adjusted_flags > 0)",
        )
    )
    param_grid = (
        log.sparkSession.range(1).select(sigmas_col).select("*", percentile_col)
    )
    return param_grid.join(counts, grid_keys, "left").fillna(0)


def _evaluate_variants(
    profile: DataFrame, variant_col: str, settings: Settings
) -> DataFrame:
    """Evaluate each variant in a profile using its own maximum history depth and volumes."""
    profile = with_variant_aggregate(
        checkpoint(profile), variant_col, "full_depth", "max(depth)"
    )
    return evaluate_profile(profile, settings, scope=[variant_col])
