"""Simple log readers shared by most diagnostic jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators.prepare import (
    select_comparison_rows,
    latest_day,
    clean_log_rows,
)
from faultscope.settings import HISTORY_WEEKS, Settings
from faultscope.sources.tables import read_table


def simple_rows(
    spark: SparkSession,
    data_dir: str,
    incident_day: date | None,
    weeks: int = HISTORY_WEEKS,
) -> DataFrame:
    """Read the target and history rows for ``incident_day``, or the log's latest day if None."""
    log_df = read_table(spark, data_dir, "simple_log")
    return select_comparison_rows(log_df, Settings(incident_day=incident_day), weeks)


def read_simple_rows_until(
    spark: SparkSession, data_dir: str, incident_day: date | None
) -> tuple[DataFrame, date]:
    """Return all valid rows up to and including the incident day, along with that cutoff date."""
    log_df = read_table(spark, data_dir, "simple_log")
    last_day = incident_day or latest_day(log_df)
    return clean_log_rows(log_df).filter(f"log_date <= DATE '{last_day}'"), last_day
