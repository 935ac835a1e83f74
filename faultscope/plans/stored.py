"""Jobs that maintain persistent tables: five-minute buckets and score history."""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import buckets
from faultscope.operators.deliveries import split_days_into_batches
from faultscope.operators.detail import evaluate_logs
from faultscope.operators.prepare import clean_log_rows
from faultscope.operators.summary import summarize
from faultscope.operators.variants import list_recent_days, compute_scores_by_day
from faultscope.plans import shared_sql as sql
from faultscope.runtime import checkpoint, make_scratch_path
from faultscope.settings import DEFAULTS, Settings
from faultscope.sinks.bucket_store import (
    DownsamplingBucketStore,
    BucketStore,
    diff_log_deliveries,
)
from faultscope.sinks.load_index import find_deliveries
from faultscope.sinks.table import StoredTable
from faultscope.sources.log_files import LogFiles, list_log, list_logs
from faultscope.sources.tables import LOG_MEASURES, read_table


def bucket_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate both logs into five-minute buckets, overwrite the bucket table and return it."""
    store = BucketStore(spark, output_dir or make_scratch_path(spark, "buckets"))
    store.rebuild(list_logs(spark, data_dir))
    return store.table.read()


BUCKET_TABLE_BUILD_SQL = f"""
    SELECT log_name, bucket_start, dc, instance, request_type, status, log_date, {sql.MEASURES},
           count(*) AS source_rows
    FROM {sql.BOTH_LOGS} GROUP BY ALL"""


def incident_report_from_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the bucket table and compute the report summary from its 18 comparison days."""
    store = BucketStore(spark, output_dir or make_scratch_path(spark, "buckets"))
    logs = list_logs(spark, data_dir)
    store.catch_up(logs)
    return summarize(
        evaluate_logs(
            {name: store.as_log(name, settings.incident_day) for name in logs}, settings
        ),
        read_table(spark, data_dir, "work_state"),
        read_table(spark, data_dir, "customer_instances"),
        settings,
    )


INCIDENT_REPORT_FROM_BUCKETS_SQL = sql.summary(sql.both_details())


def bucket_table_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the bucket table, then reconcile every bucket against the full logs.

    Incremental updates assume that processed files and loads have not changed. This occasional
    full reconciliation finds the days where that assumption failed, e.g. old rows were edited.
    """
    store = BucketStore(spark, output_dir or make_scratch_path(spark, "buckets"))
    logs = list_logs(spark, data_dir)
    store.catch_up(logs)
    rows_by_log = {name: log.rows for name, log in logs.items()}
    return buckets.reconcile_buckets(store.table.read(folded=False), rows_by_log)


BUCKET_TABLE_AUDIT_SQL = f"""
    SELECT log_name, log_date, sum(source_rows)::BIGINT AS log_rows, log_rows AS stored_rows,
           sum(request_count)::BIGINT AS log_requests, log_requests AS stored_requests,
           count(*) AS buckets, 0::BIGINT AS differing_buckets, 'ok' AS finding
    FROM ({BUCKET_TABLE_BUILD_SQL}) GROUP BY log_name, log_date"""


def delivery_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a single log's bucket table, partitioned by day and loaded one delivery at a time."""
    schema = (
        f"{buckets.BUCKET_SCHEMA}, load_dates array<date>, last_loaded_at timestamp_ntz"
    )
    return StoredTable(
        spark,
        path,
        schema,
        ["log_date"],
        buckets.add_deliveries,
        keys=buckets.BUCKET_ORDER,
    )


def merge_deliveries(
    table: StoredTable, log: LogFiles | DataFrame, recent: int = 3
) -> None:
    """Merge pending loads into a :func:`delivery_table`, the ``recent`` deliveries one at a time.

    A delivery that was incomplete in an earlier run resumes after its last merged load. Partitions
    with no new rows are not rewritten, and only new log files are read.
    """
    delivery_diff = find_deliveries(table, "receipts", log)
    for batch_index, days in enumerate(
        split_days_into_batches(delivery_diff.pending, recent)
    ):
        write = (
            table.replace
            if delivery_diff.starts_over and batch_index == 0
            else table.append
        )
        new_buckets = buckets.to_buckets_with_load_time(
            clean_log_rows(delivery_diff.rows(days))
        )
        write(new_buckets, notes={"receipts": delivery_diff.receipts(through=days[-1])})
        if batch_index == 0:
            delivery_diff.set_aside(after=days[-1])


def bucket_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, recent: int = 3
) -> DataFrame:
    """Bulk load older PFE deliveries into the bucket table, then merge each ``recent`` one."""
    table = delivery_table(spark, output_dir or make_scratch_path(spark, "buckets"))
    merge_deliveries(table, list_log(spark, data_dir, "pfe"), recent)
    return table.read().selectExpr(
        "* EXCEPT (log_date, load_dates, last_loaded_at)",
        "size(load_dates) AS deliveries",
        "last_loaded_at",
    )


BUCKET_TABLE_MERGE_SQL = f"""
    SELECT bucket_start, dc, instance, request_type, status, {sql.MEASURES},
           count(DISTINCT loaded_at::DATE)::INT AS deliveries, max(loaded_at) AS last_loaded_at
    FROM {sql.clean_rows("pfe_log")} GROUP BY ALL"""


def bucket_table_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, recent: int = 2
) -> DataFrame:
    """Maintain a bucket table, downsampling days outside the report's lookback to daily totals.

    Older pending deliveries are loaded in one batch and the ``recent`` ones individually. Each
    batch downsamples the days that have aged out and expires the run's superseded versions.
    """
    store = DownsamplingBucketStore(
        spark, output_dir or make_scratch_path(spark, "buckets")
    )
    delivery_diffs = diff_log_deliveries(
        store.table, list_logs(spark, data_dir)
    ).items()
    pending_days = {day for _, diff in delivery_diffs for day in diff.pending}
    for batch_index, days in enumerate(split_days_into_batches(pending_days, recent)):
        store.add(
            {name: diff.rows(days) for name, diff in delivery_diffs},
            notes={
                name: diff.receipts(through=days[-1]) for name, diff in delivery_diffs
            },
            anew=[
                name
                for name, diff in delivery_diffs
                if diff.starts_over and batch_index == 0
            ],
        )
        for _, diff in delivery_diffs if batch_index == 0 else ():
            diff.set_aside(after=days[-1])
    return store.table.read().selectExpr(
        "log_name",
        "bucket_start AS starts_at",
        *buckets.BUCKET_KEYS[1:],
        "grain",
        *LOG_MEASURES,
        "source_rows",
    )


BUCKET_TABLE_RETENTION_SQL = f"""
    SELECT log_name, if(latest_day - log_date < 58, bucket_start, log_date::TIMESTAMP) AS starts_at,
           dc, instance, request_type, status, log_date,
           if(latest_day - log_date < 58, 'bucket', 'day') AS grain, {sql.MEASURES},
           count(*) AS source_rows
    FROM {sql.BOTH_LOGS} GROUP BY ALL"""


def score_history(spark: SparkSession, path: str) -> StoredTable:
    """Open the instance score table, partitioned by incident day."""
    schema = (
        "incident_day date, instance string, series bigint, significant bigint, flagged bigint,"
        " score double"
    )
    return StoredTable(spark, path, schema, ["incident_day"])


def backfill_scores(
    history: StoredTable,
    log: DataFrame,
    incident_days: Sequence[date],
    days_per_pass: int = 7,
) -> None:
    """Recompute scores for ``incident_days``, overwriting only those partitions of ``history``.

    Each pass over the log scores several days, but each day is committed separately. An
    interrupted run for the same days and log resumes with only the unfinished days.
    """
    log_stats = log.selectExpr(
        "count(*)", "sum(request_count)", "string(max(loaded_at))"
    ).first()
    fingerprint = {
        "days": sorted({str(day) for day in incident_days}),
        "log": list(log_stats),
    }
    metadata = history.notes()
    pending_days = (
        metadata.get("request") == fingerprint
        and metadata["unfinished"]
        or fingerprint["days"]
    )
    for days in batched(pending_days, days_per_pass):
        scores = checkpoint(
            compute_scores_by_day(log, [date.fromisoformat(day) for day in days])
        )
        for day in days:
            history.replace(
                scores.filter(f"incident_day = DATE '{day}'"),
                partitions={history.partition(day)},
                notes={
                    "request": fingerprint,
                    "unfinished": [d for d in pending_days if d > day],
                },
            )


def score_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    incident_days: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill score history for ``incident_days``, by default the Simple log's last seven days."""
    log = read_table(spark, data_dir, "simple_log")
    history = score_history(spark, output_dir or make_scratch_path(spark, "scores"))
    backfill_scores(history, log, incident_days or list_recent_days(log, 7))
    return history.read()


SCORE_HISTORY_BACKFILL_SQL = f"""
    SELECT incident_day, instance, count(*) AS series, {sql.SCORE}
    FROM {sql.details_by_day(f"SELECT {sql.LATEST_DAY} - unnest(range(7))::INT")} GROUP BY ALL"""
