"""Storage for logs aggregated into five-minute buckets; a report reads only 18 days of them."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.clock import get_comparison_days
from faultscope.operators import buckets
from faultscope.operators.deliveries import DeliveryDiff, LoadWatermarks
from faultscope.runtime import run_concurrently
from faultscope.settings import HISTORY_WEEKS
from faultscope.sinks.load_index import find_deliveries
from faultscope.sinks.table import BatchId, StoredTable, parse_partition_value
from faultscope.sources.log_files import LogFiles

# The downsampling store rewrites daily partitions up to this size when adding rows. Larger ones get
# the rows as a new folder; above MAX_DAY_FOLDERS, their smaller folders are compacted.
SMALL_DAY_BYTES = 2**20
MAX_DAY_FOLDERS = 3

_SCHEMA = f"log_name string, {buckets.BUCKET_SCHEMA}, source_rows bigint"


class BucketStore:
    """A bucket table partitioned by log and day, supporting full and incremental loads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark,
            path,
            _SCHEMA,
            ["log_name", "log_date"],
            buckets.add_buckets,
            keys=buckets.BUCKET_ORDER,
        )

    def rebuild(self, logs: Mapping[str, LogFiles | DataFrame]) -> None:
        """Overwrite the whole table with the buckets of ``logs``.

        The log files are indexed at the same time, so even the first catch-up reads only new files.
        """
        cleared_watermarks = {name: {} for name in self.table.notes()}

        def compute_watermarks() -> dict[str, LoadWatermarks]:
            diffs = _map_logs_concurrently(
                logs, partial(find_deliveries, self.table, anew=True)
            )
            return cleared_watermarks | {
                name: diff.receipts() for name, diff in diffs.items()
            }

        log_dfs = {name: _as_dataframe(log) for name, log in logs.items()}
        self.table.replace(
            buckets.to_single_row_buckets(log_dfs), notes=compute_watermarks
        )

    def catch_up(self, logs: Mapping[str, LogFiles | DataFrame]) -> None:
        """Ingest pending loads. A log with no stored watermarks is fully rebuilt."""
        watermarks = self.table.notes()
        for name, diff in diff_log_deliveries(self.table, logs).items():
            new_df = buckets.to_single_row_buckets({name: diff.rows(diff.pending)})
            if diff.starts_over or name not in watermarks:
                log_partitions = get_partition_dates(self.table.partitions(), name)
                self.table.replace(
                    new_df, partitions=log_partitions, notes={name: diff.receipts()}
                )
            elif diff.pending:
                self.table.append(new_df, notes={name: diff.receipts()})

    def add(self, logs: Mapping[str, DataFrame], batch_id: BatchId) -> None:
        """Append a batch of log rows, including any late data, as partial bucket aggregates."""
        self.table.append(buckets.to_single_row_buckets(logs), batch_id)

    def latest_day(self, log_name: str) -> date | None:
        """Return a log's latest day from its partition names, without scanning data."""
        return max(
            get_partition_dates(self.table.partitions(), log_name).values(),
            default=None,
        )

    def as_log(
        self,
        log_name: str,
        incident_day: date | None = None,
        weeks: int = HISTORY_WEEKS,
    ) -> DataFrame:
        """Read only the comparison days. The result yields the same report as the raw log."""
        incident_day = incident_day or self.latest_day(log_name)
        days = get_comparison_days(incident_day, weeks) if incident_day else []
        partitions = {self.table.partition(log_name, day) for day in days}
        return self.table.read(partitions, folded=False).withColumnRenamed(
            "bucket_start", "ts"
        )


class DownsamplingBucketStore:
    """A bucket table that retains five-minute rows only for the report's lookback window.

    Older data is downsampled to daily rows. ``grain`` is 'bucket' or 'day'.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kept_versions: int = 1,
        small_day_bytes: int = SMALL_DAY_BYTES,
    ) -> None:
        self._small_day_bytes = small_day_bytes
        self.table = StoredTable(
            spark,
            path,
            f"{_SCHEMA}, grain string",
            ["log_name", "grain", "log_date"],
            partial(buckets.add_buckets, also_by=["grain"]),
            kept_versions,
            keys=buckets.BUCKET_ORDER,
        )

    def add(
        self,
        logs: Mapping[str, DataFrame],
        notes: Mapping[str, Any],
        anew: Iterable[str] = (),
    ) -> None:
        """Add log rows and downsample days that leave the lookback window, in a single commit.

        Only days that receive rows or age out are touched, and a few late rows do not trigger a
        read or rewrite of a large partition. Existing data for the logs in ``anew`` is dropped.
        """
        new_df = buckets.to_single_row_buckets(logs).selectExpr(
            "*", "'bucket' AS grain"
        )
        to_drop = {
            partition
            for log_name in anew
            for partition in get_partition_dates(self.table.partitions(), log_name)
        }
        existing = set(self.table.partitions()) - to_drop
        incoming = self.table.partitions_of(new_df)
        retention_cutoffs, to_rewrite = {}, set()
        for log_name in logs:
            partition_days = get_partition_dates(existing, log_name)
            new_days = set(get_partition_dates(incoming, log_name).values())
            latest_day = max({*partition_days.values(), *new_days}, default=date.max)
            retention_cutoffs[log_name] = min(get_comparison_days(latest_day))
            for partition, day in partition_days.items():
                is_bucket_grain = partition == self.table.partition(
                    log_name, "bucket", day
                )
                is_small = (
                    day in new_days
                    and self.table.size(partition) <= self._small_day_bytes
                )
                if is_small or (is_bucket_grain and day < retention_cutoffs[log_name]):
                    to_rewrite.add(partition)
        updated_df = buckets.with_retention_grain(
            self.table.read(to_rewrite).unionByName(new_df), retention_cutoffs
        )
        self.table.replace(updated_df, partitions=to_rewrite | to_drop, notes=notes)
        self.table.compact(MAX_DAY_FOLDERS)


def diff_log_deliveries(
    table: StoredTable, logs: Mapping[str, LogFiles | DataFrame]
) -> dict[str, DeliveryDiff]:
    """Compare each log with the watermarks stored under its name in the table's metadata."""
    return _map_logs_concurrently(logs, partial(find_deliveries, table))


def get_partition_dates(partitions: Iterable[str], log_name: str) -> dict[str, date]:
    """Map each partition that belongs to ``log_name`` to its date."""
    log_partitions = (
        name for name in partitions if name.startswith(f"log_name={log_name}/")
    )
    return {
        name: date.fromisoformat(parse_partition_value(name)) for name in log_partitions
    }


def _map_logs_concurrently(
    logs: Mapping[str, LogFiles | DataFrame], func: Callable
) -> dict[str, Any]:
    jobs = (partial(func, name, log) for name, log in logs.items())
    spark = _as_dataframe(next(iter(logs.values()))).sparkSession
    return dict(zip(logs, run_concurrently(spark, *jobs), strict=True))


def _as_dataframe(log: LogFiles | DataFrame) -> DataFrame:
    return log.rows if isinstance(log, LogFiles) else log
