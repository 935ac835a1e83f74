"""Clean, filter and pre-aggregate request logs for statistical analysis."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import sum_columns
from faultscope.functions.clock import (
    floor_timestamp,
    get_comparison_days,
    in_comparison_periods,
)
from faultscope.operators.combine import union_with_label
from faultscope.settings import (
    DEFAULTS,
    ERROR_STATUS,
    HISTORY_WEEKS,
    PERIOD_DAYS,
    Settings,
)
from faultscope.sources.tables import LOG_KEYS, LOG_MEASURES

HAS_KEYS = " AND ".join(f"{key} IS NOT NULL" for key in LOG_KEYS)
IS_ERROR = f"status >= {ERROR_STATUS}"
STATUS_CLASS = f"if({IS_ERROR}, 'error', 'normal')"
IS_TARGET = "weeks_back = 0"
IS_HISTORY = "weeks_back > 0"

# Fallback latest day for a log with no valid rows, where any date gives the same result.
_PLACEHOLDER_DATE = date(1970, 1, 1)


def clean_log_rows(log: DataFrame) -> DataFrame:
    """Drop rows with a null key and fill null measures with 0.

    Adds ``bucket_start``, the :func:`with_outcome` columns and ``log_date`` (the date of ``ts``).
    An existing ``log_date`` column is preserved so that filters on it can prune partitions.
    """
    select_exprs = [
        *LOG_KEYS,
        *(f"coalesce({measure}, 0) AS {measure}" for measure in LOG_MEASURES),
        *(["loaded_at"] if "loaded_at" in log.columns else []),
        "log_date" if "log_date" in log.columns else "date(ts) AS log_date",
        f"{floor_timestamp('ts')} AS bucket_start",
    ]
    return with_outcome(log.filter(HAS_KEYS).selectExpr(*select_exprs))


def union_clean_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`clean_log_rows` to each log and union the results, adding ``log_name``."""
    return union_with_label({name: clean_log_rows(log) for name, log in logs.items()})


def with_outcome(df: DataFrame) -> DataFrame:
    """Add error and success measure columns so each outcome can be summed separately.

    Success measures are null on error rows, so their sum distinguishes a group with no successful
    rows (null) from one whose successful rows have no requests (0).
    """
    return df.selectExpr(
        "*",
        f"if({IS_ERROR}, request_count, 0) AS error_count",
        f"if({IS_ERROR}, NULL, request_count) AS success_count",
        f"if({IS_ERROR}, NULL, time_sum) AS success_time_sum",
    )


def latest_day(log: DataFrame) -> date:
    """Return the latest date on which the log has a valid row.

    If the log is partitioned by ``log_date``, partitions are probed newest first, stopping at the
    first valid row. Otherwise the key columns are scanned in full.
    """
    dates_df = clean_log_rows(log).select("log_date")
    nonempty_days = (
        day
        for day in _list_partition_days(log)
        if dates_df.filter(dates_df.log_date == day).take(1)
    )
    if latest_partition_day := next(nonempty_days, None):
        # This reads no new data unless the log also has rows outside the listed partitions.
        dates_df = dates_df.filter(dates_df.log_date > latest_partition_day)
    return (
        dates_df.agg(F.max("log_date")).collect()[0][0]
        or latest_partition_day
        or _PLACEHOLDER_DATE
    )


def history_requests(log: DataFrame, settings: Settings = DEFAULTS) -> tuple[date, int]:
    """Return the log's incident day and the total request count over its history days.

    If finding the latest day requires a full scan, both values are computed in that single scan.
    """
    clean_df = clean_log_rows(log)
    incident_day = settings.incident_day or (
        latest_day(log) if _list_partition_days(log) else None
    )
    if incident_day:
        clean_df = clean_df.filter(in_comparison_periods("log_date", incident_day))
    requests_by_day = dict(clean_df.groupBy("log_date").sum("request_count").collect())
    incident_day = incident_day or max(requests_by_day, default=_PLACEHOLDER_DATE)
    return incident_day, sum(
        requests_by_day.get(day, 0)
        for day in get_comparison_days(incident_day)[PERIOD_DAYS:]
    )


def resolve_incident_day(log: DataFrame, settings: Settings = DEFAULTS) -> Settings:
    """Return a copy of ``settings`` with ``incident_day`` defaulting to the log's latest day."""
    return replace(settings, incident_day=settings.incident_day or latest_day(log))


def select_comparison_rows(
    log: DataFrame, settings: Settings = DEFAULTS, history_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Return the cleaned rows in the target period and ``history_weeks`` history periods.

    Adds ``weeks_back``, which is 0 for the target period. The date filter is pushed down to the
    scan as literal ranges.
    """
    clean_df = clean_log_rows(log)
    incident_day = settings.incident_day or latest_day(log)
    period_filter = in_comparison_periods("log_date", incident_day, history_weeks)
    if settings.strict_days:
        out_of_range_row = (
            clean_df.filter(f"NOT ({period_filter})").select("log_date").first()
        )
        if out_of_range_row:
            raise ValueError(
                f"{out_of_range_row.log_date} is neither target nor history for {incident_day}"
            )
    weeks_back_expr = f"int(datediff(DATE '{incident_day}', log_date) div 7)"
    return clean_df.filter(period_filter).selectExpr(
        "*", f"{weeks_back_expr} AS weeks_back"
    )


def repartition_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition the status and measure columns by ``keys`` and bucket before aggregation.

    A log has nearly as many bucket groups as rows. Map-side aggregation would barely reduce the
    shuffle, and each task would have to hold all the buckets of its input split.
    """
    partition_keys = [*keys, "bucket_start"]
    return df.select(*partition_keys, "status", *LOG_MEASURES).repartition(
        *partition_keys
    )


def aggregate_status_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the measures per ``keys``, bucket and status."""
    grouped = repartition_by_bucket(df, keys).groupBy(*keys, "bucket_start", "status")
    return grouped.agg(*sum_columns(*LOG_MEASURES))


def aggregate_traffic(df: DataFrame, *keys: str) -> DataFrame:
    """Count ``requests`` and ``errors`` per ``keys``."""
    return df.groupBy(*keys).agg(
        *sum_columns(requests="request_count", errors="error_count")
    )


def sum_target_and_history(
    df: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Sum each measure per ``keys`` into ``target_<name>`` and the pooled ``history_<name>``."""
    measure_exprs = {
        f"{prefix}_{name}": f"if({condition}, {measure}, 0)"
        for prefix, condition in (("target", IS_TARGET), ("history", IS_HISTORY))
        for name, measure in measures.items()
    }
    return df.groupBy(*keys).agg(*sum_columns(**measure_exprs))


def _list_partition_days(log: DataFrame) -> list[date]:
    """List the ``log_date`` partition values in the log's input file paths, newest first."""
    file_paths = "\n".join(log.inputFiles()) if "log_date" in log.columns else ""
    partition_values = set(re.findall(r"/log_date=(\d{4}-\d\d-\d\d)/", file_paths))
    return sorted(map(date.fromisoformat, partition_values), reverse=True)
