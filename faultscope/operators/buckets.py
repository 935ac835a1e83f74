"""Five-minute bucket tables: log aggregates at the finest grain that any report needs."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.operators.combine import union_with_label
from faultscope.operators.prepare import union_clean_logs
from faultscope.runtime import repartition_by_key_range
from faultscope.sources.tables import LOG_MEASURES

BUCKET_KEYS = ("bucket_start", "dc", "instance", "request_type", "status", "log_date")
# Storage sort order. Keeps each series' rows for a day contiguous to improve compression.
BUCKET_ORDER = ("log_date", "instance", "dc", "request_type", "status", "bucket_start")
BUCKET_SCHEMA = (
    "bucket_start timestamp_ntz, dc string, instance string, request_type string, status int,"
    " log_date date, request_count bigint, time_sum double, size_sum double"
)

# Relative tolerance for floating-point sums, which vary with summation order.
_SUM_TOLERANCE = 1e-9


def to_single_row_buckets(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Convert each valid log row to a single-row bucket for :func:`add_buckets`."""
    # Keep columns that rarely change between rows adjacent to improve shuffle compression.
    prefix_columns = (
        "log_name",
        "log_date",
        "1L AS source_rows",
        "status",
        "bucket_start",
    )
    return union_clean_logs(logs).selectExpr(
        *prefix_columns, "dc", "instance", "request_type", *LOG_MEASURES
    )


def add_buckets(buckets: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Sum buckets by log, bucket key and any ``also_by`` columns."""
    groups = buckets.groupBy("log_name", *BUCKET_KEYS, *also_by)
    return groups.agg(*sum_columns(*LOG_MEASURES, "source_rows"))


def with_retention_grain(
    buckets: DataFrame, cutoff_dates: Mapping[str, date]
) -> DataFrame:
    """Truncate buckets before their log's cutoff date to midnight and set their grain to 'day'."""
    map_entries = ", ".join(
        f"'{name}', DATE '{day}'" for name, day in cutoff_dates.items()
    )
    is_before_cutoff = f"log_date < map({map_entries})[log_name]"
    return buckets.selectExpr(
        "* EXCEPT (bucket_start, grain)",
        f"if({is_before_cutoff}, CAST(log_date AS TIMESTAMP_NTZ), bucket_start) AS bucket_start",
        f"if({is_before_cutoff}, 'day', 'bucket') AS grain",
    )


def to_buckets_with_load_time(df: DataFrame) -> DataFrame:
    """Convert each valid row to a bucket with its load date and timestamp."""
    load_columns = (
        "array(date(loaded_at)) AS load_dates",
        "loaded_at AS last_loaded_at",
    )
    return df.selectExpr(*BUCKET_KEYS, *LOG_MEASURES, *load_columns)


def add_deliveries(buckets: DataFrame) -> DataFrame:
    """Sum the output of :func:`to_buckets_with_load_time` by key, deduplicating load dates."""
    load_dates = "array_compact(array_distinct(flatten(collect_set(load_dates))))"
    return buckets.groupBy(*BUCKET_KEYS).agg(
        *sum_columns(*LOG_MEASURES),
        *named(load_dates=load_dates, last_loaded_at="max(last_loaded_at)"),
    )


def reconcile_buckets(stored: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile all stored buckets, compacted or not, with the logs and summarise by day.

    The ``finding`` is 'missing' for a day found only in the log, 'not_in_log' for one found only
    in the table, 'differs' if any of its buckets has a mismatched sum, and otherwise 'ok'.

    The union is range-partitioned by the storage sort order before the per-side sums are added.
    """
    keys = ["log_name", *BUCKET_ORDER]
    combined = repartition_by_key_range(
        union_with_label(
            {"log": to_single_row_buckets(logs), "stored": stored}, "side"
        ),
        keys,
    )
    measures_by_side = {
        f"{side}_{measure}": f"if(side = '{side}', {measure}, 0)"
        for side in ("stored", "log")
        for measure in (*LOG_MEASURES, "source_rows")
    }
    match_exprs = [
        f"stored_{column} = log_{column}" for column in ("request_count", "source_rows")
    ]
    match_exprs += (
        f"abs(stored_{column} - log_{column}) <= {_SUM_TOLERANCE} * greatest(abs(log_{column}), 1)"
        for column in ("time_sum", "size_sum")
    )
    bucket_totals = combined.groupBy(*keys).agg(*sum_columns(**measures_by_side))
    daily_totals = bucket_totals.groupBy("log_name", "log_date").agg(
        *sum_columns(log_rows="log_source_rows", stored_rows="stored_source_rows"),
        *sum_columns(
            log_requests="log_request_count", stored_requests="stored_request_count"
        ),
        *named(
            buckets="count(*)",
            differing_buckets=f"count_if(NOT ({' AND '.join(match_exprs)}))",
        ),
    )
    finding = """CASE WHEN stored_rows = 0 THEN 'missing' WHEN log_rows = 0 THEN 'not_in_log'
                      WHEN differing_buckets > 0 THEN 'differs' ELSE 'ok' END"""
    return daily_totals.selectExpr("*", f"{finding} AS finding")
