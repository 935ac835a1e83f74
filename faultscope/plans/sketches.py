"""Jobs that compute approximate aggregates from compact sketches of the logs."""

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import sketches
from faultscope.operators.prepare import union_clean_logs, clean_log_rows
from faultscope.plans import shared_sql as sql
from faultscope.runtime import make_scratch_path
from faultscope.sinks.datasets import publish
from faultscope.sources.tables import read_logs, read_table


def _stored(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return publish(
        {name: df}, output_dir or make_scratch_path(df.sparkSession, name)
    ).read(name)


def approx_latency_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a latency sketch per datacenter and day, and estimate weekly percentiles from them."""
    daily_sketches = sketches.build_daily_latency_sketches(
        clean_log_rows(read_table(spark, data_dir, "simple_log"))
    )
    return sketches.estimate_weekly_latency_percentiles(
        _stored(daily_sketches, "latency_sketches", output_dir)
    )


def approx_affected_instances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and weekly distinct counts of instances with server errors.

    The underlying sketches are stored per datacenter and day.
    """
    daily_sketches = sketches.build_daily_instance_sketches(
        union_clean_logs(read_logs(spark, data_dir))
    )
    return sketches.estimate_affected_instances(
        _stored(daily_sketches, "instance_sketches", output_dir)
    )


def approx_top_error_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series that produce at least 0.2 percent of both logs' errors."""
    return sketches.find_top_error_series(union_clean_logs(read_logs(spark, data_dir)))


APPROX_TOP_ERROR_SERIES_SQL = f"""
    SELECT instance, request_type, sum(request_count)::BIGINT AS estimated_errors,
           (sum(sum(request_count)) OVER ())::BIGINT AS total_errors
    FROM {sql.BOTH_LOGS} WHERE status >= 400 AND request_count > 0
    GROUP BY instance, request_type QUALIFY estimated_errors * 500 >= total_errors"""
