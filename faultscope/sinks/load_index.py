"""An index of the loads in each log file, so that each file is scanned only once."""

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.arithmetic import named
from faultscope.operators.combine import union_all
from faultscope.operators.deliveries import (
    DeliveryDiff,
    LoadWatermarks,
    is_ingested,
    compute_load_totals,
)
from faultscope.sinks.table import StoredTable
from faultscope.sources.log_files import FILE_IDENTITY, FileRange, LogFiles

_SCHEMA = (
    "path string, size bigint, modified bigint, edition int,"
    " loads array<struct<day: date, first_load: timestamp_ntz, last_load: timestamp_ntz,"
    " rows: bigint, requests: bigint>>"
)
_FILE_KEYS = list(FILE_IDENTITY)
_LOAD_EXPRS = ("path", "modified", "inline(loads)")


class LoadIndex:
    """An index with one row per log file, holding that file's load totals.

    It describes the files, not a table's ingestion state, so it can be committed independently of
    that table. New or modified files are re-aggregated, and deleted files are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, _SCHEMA, fold=_get_latest_per_path)

    def loads(self, log: LogFiles, watermarks: LoadWatermarks) -> DataFrame:
        """Return :func:`compute_load_totals` for every file, scanning only unindexed files."""
        unindexed_df, log_df = log.listing, log.rows
        if version := self.table.notes().get("edition", 0):
            # Stored totals cannot be reused if their load range straddles a watermark.
            first_ingested, last_ingested = (
                is_ingested(f"own.{bound}_load", watermarks)
                for bound in ("first", "last")
            )
            spans_watermark = (
                f"exists(loads, own -> {first_ingested} AND NOT {last_ingested})"
            )
            unindexed_df = unindexed_df.join(
                self.table.read().filter(f"{spans_watermark} IS NOT TRUE"),
                _FILE_KEYS,
                "anti",
            )
            file_range = FileRange(
                *unindexed_df.select(FileRange.aggregate()).first()[0]
            )
            log_df = file_range.read(log_df) if file_range.first_path else None
        if log_df is not None:
            entries = unindexed_df.join(
                _aggregate_loads_by_file(log_df, watermarks), _FILE_KEYS, "left"
            )
            entries = entries.selectExpr("*", f"{version + 1} AS edition")
            self.table.append(entries, notes={"edition": version + 1})
        return (
            self.table.read()
            .join(log.listing, _FILE_KEYS, "semi")
            .selectExpr(*_LOAD_EXPRS)
        )

    def renew(self, log: LogFiles) -> DataFrame:
        """Rebuild the index and return totals for exactly the files that ``log.rows`` reads.

        A listed file with no rows keeps a placeholder entry so it is not treated as new later.
        """
        totals_df = _aggregate_loads_by_file(log.rows, {}).selectExpr(
            "*", "1 AS edition"
        )
        listing_df = log.listing.selectExpr("*", "0 AS edition")
        self.table.replace(union_all([totals_df, listing_df]), notes={"edition": 1})
        return self.table.read().selectExpr(*_LOAD_EXPRS)


def find_deliveries(
    table: StoredTable, name: str, log: LogFiles | DataFrame, anew: bool = False
) -> DeliveryDiff:
    """Compare a log with ``table``'s watermarks for ``name``, or with empty ones if ``anew``.

    File-based logs use an index stored with the table. A plain DataFrame requires a full scan.
    """
    watermarks = {} if anew else table.notes().get(name, {})
    if isinstance(log, DataFrame):
        return DeliveryDiff(log, watermarks)
    index = LoadIndex(log.rows.sparkSession, f"{table.path}/load_index/{name}")
    return DeliveryDiff(
        log.rows, watermarks, index.renew(log) if anew else index.loads(log, watermarks)
    )


def _aggregate_loads_by_file(
    log_df: DataFrame, watermarks: LoadWatermarks
) -> DataFrame:
    loads_expr = "collect_list(struct(day, first_load, last_load, rows, requests))"
    return (
        compute_load_totals(log_df, watermarks, **FILE_IDENTITY)
        .groupBy(_FILE_KEYS)
        .agg(*named(loads=loads_expr))
    )


def _get_latest_per_path(entries: DataFrame) -> DataFrame:
    latest_expr = "max_by(struct(size, modified, edition, loads), edition)"
    return (
        entries.groupBy("path")
        .agg(*named(newest=latest_expr))
        .select("path", "newest.*")
    )
