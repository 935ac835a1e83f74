"""Individual report stages: activity filtering, bucket and period aggregation, and metric bands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import metrics, profile
from faultscope.operators.activity import aggregate_active_buckets, rank_by_activity
from faultscope.operators.bands import compute_metric_bands
from faultscope.operators.prepare import select_comparison_rows, clean_log_rows
from faultscope.plans import shared_sql as sql
from faultscope.plans.inputs import simple_rows
from faultscope.settings import DEFAULTS, Settings
from faultscope.sources.tables import read_table


def _compute_simple_log_bands(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    *metric_specs: metrics.Metric,
) -> DataFrame:
    return compute_metric_bands(
        read_table(spark, data_dir, "simple_log"), metric_specs, settings
    )


def volume_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each series' request volume with the same weekdays of earlier weeks."""
    return _compute_simple_log_bands(spark, data_dir, settings, metrics.VOLUME).drop(
        "metric"
    )


VOLUME_BAND_SQL = f"SELECT * FROM {sql.band(sql.SIMPLE_ROWS, 'total')}"


def error_rate_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each series' error rate with its baseline band; a rise from zero counts as +100%."""
    return _compute_simple_log_bands(
        spark, data_dir, settings, metrics.ERROR_RATE
    ).drop("metric")


ERROR_RATE_BAND_SQL = f"SELECT * FROM {sql.band(sql.SIMPLE_ROWS, 'error_rate')}"


def size_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each series' mean response size with its baseline band."""
    return _compute_simple_log_bands(spark, data_dir, settings, metrics.SIZE).drop(
        "metric"
    )


SIZE_BAND_SQL = f"SELECT * FROM {sql.band(sql.SIMPLE_ROWS, 'avg_size')}"


def latency_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each series' overall and success-only percentile latency with its baseline bands."""
    return _compute_simple_log_bands(
        spark, data_dir, settings, metrics.LATENCY, metrics.SUCCESS_LATENCY
    )


LATENCY_BANDS_SQL = " UNION ALL ".join(
    f"""SELECT {sql.SERIES}, '{metric}' AS metric, * EXCLUDE ({sql.SERIES})
        FROM {sql.band(sql.SIMPLE_ROWS, metric)}"""
    for metric in ("total_time", "success_time")
)


def mean_latency_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return baseline bands for request-weighted mean latency, which is not used for flagging."""
    mean_metrics = (metrics.MEAN_LATENCY, metrics.MEAN_SUCCESS_LATENCY)
    return _compute_simple_log_bands(spark, data_dir, settings, *mean_metrics).drop(
        "delta_pct"
    )


MEAN_LATENCY_BANDS_SQL = " UNION ALL ".join(
    f"""SELECT {sql.SERIES}, '{metric}' AS metric, * EXCLUDE ({sql.SERIES}, delta_pct)
        FROM {sql.band(sql.SIMPLE_ROWS, metric)}"""
    for metric in ("avg_time", "avg_success_time")
)


def active_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the PFE log's series by activity and mark those that pass the activity filter."""
    comparison_df = select_comparison_rows(
        read_table(spark, data_dir, "pfe_log"), settings
    )
    return rank_by_activity(comparison_df, settings)


ACTIVE_SERIES_SQL = f"""
    SELECT *, rank() OVER (ORDER BY activity DESC) AS activity_rank
    FROM {sql.activity(sql.comparison_rows("pfe_log"))}"""


def prepared_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the PFE log's active series by time bucket and status, with period labels."""
    comparison_df = select_comparison_rows(
        read_table(spark, data_dir, "pfe_log"), settings
    )
    return aggregate_active_buckets(comparison_df, settings)


PREPARED_SERIES_SQL = f"""
    SELECT instance, request_type, bucket_start, status,
           printf('%02d', 7 * weeks_back) AS period_label,
           if(status >= 400, 'error', 'normal') AS status_class, {sql.MEASURES}
    FROM {sql.active_rows("pfe_log")} GROUP BY ALL"""


def period_metrics(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Return the per-period totals and metrics used to build each series' baseline bands."""
    return profile.period_metrics(simple_rows(spark, data_dir, incident_day))


PERIOD_METRICS_SQL = f"""
    SELECT *, error_count + normal_count AS total,
           {sql.ratio("error_count", "total")} AS error_rate,
           {sql.ratio("error_time + normal_time", "total")} AS avg_time,
           {sql.ratio("normal_time", "normal_count")} AS avg_success_time,
           {sql.ratio("error_size + normal_size", "total")} AS avg_size
    FROM (SELECT instance, request_type, printf('%02d', 7 * weeks_back) AS period_label,
                 coalesce(sum(request_count) FILTER (status >= 400), 0)::BIGINT AS error_count,
                 coalesce(sum(time_sum) FILTER (status >= 400), 0) AS error_time,
                 coalesce(sum(size_sum) FILTER (status >= 400), 0) AS error_size,
                 coalesce(sum(request_count) FILTER (status < 400), 0)::BIGINT AS normal_count,
                 coalesce(sum(time_sum) FILTER (status < 400), 0) AS normal_time,
                 coalesce(sum(size_sum) FILTER (status < 400), 0) AS normal_size
          FROM {sql.SIMPLE_ROWS} GROUP BY ALL)"""


def bucket_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latency per series and five-minute bucket over the entire Simple log."""
    return profile.bucket_latency(
        clean_log_rows(read_table(spark, data_dir, "simple_log"))
    )


BUCKET_LATENCY_SQL = f"""
    SELECT instance, request_type, bucket_start, {sql.TRAFFIC},
           if(sum(request_count) = 0, 0, sum(time_sum) / sum(request_count)) AS latency,
           if(sum(request_count) FILTER (status < 400) = 0, 0,
              sum(time_sum) FILTER (status < 400) / sum(request_count) FILTER (status < 400))
               AS success_latency
    FROM {sql.clean_rows("simple_log")} GROUP BY ALL"""
