"""Ingest raw request-log lines exactly once as they arrive, and maintain a per-file ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.operators import parsing
from faultscope.runtime import checkpoint, checkpoint_with_aggregates, run_concurrently
from faultscope.sinks.landing import open_log_landing
from faultscope.sinks.table import BatchId
from faultscope.sources.tables import LOG_NAMES
from faultscope.streaming.job import StreamJob

_LEDGER_COUNTS = {
    "distinct_lines": "count_if(is_new)",
    "redelivered": "sum(arrivals) - count_if(is_new)",
    "empty_lines": f"count_if(is_new AND {parsing.IS_EMPTY})",
    "accepted": f"count_if(is_new AND {parsing.IS_ACCEPTED})",
    "rejected": f"count_if(is_new AND {parsing.IS_REJECTED})",
    "requests": f"coalesce(sum(request_count) FILTER (WHERE is_new AND {parsing.IS_ACCEPTED}), 0)",
}


class FileIngestJob(StreamJob):
    """Appends new lines to the typed table or the quarantine; redelivered lines are only counted.

    The ledger tracks seen lines in a bitmap, 64 lines per row, so deduplication never reads the
    stored lines. It is partitioned by cohort: the files first seen in the same window of
    ``cohort_batches`` batches. A file name index determines which cohorts, if any, a batch reads.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cohort_batches: int = 64
    ) -> None:
        super().__init__(spark, folder)
        self.cohort_batches = cohort_batches
        self.landing = open_log_landing(spark, folder)
        counts_schema = ", ".join(f"{name} bigint" for name in _LEDGER_COUNTS)
        schema = f"cohort bigint, file_name string, feed string, word bigint, seen bigint, {counts_schema}"
        self.ledger = self._table("ledger", schema, ["cohort"])
        self.files = self._table("files", "file_name string, cohort bigint")

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return arrivals.filter(F.col("feed").isin(*LOG_NAMES)).selectExpr(
            *parsing.LINE_KEYS,
            "feed",
            "raw_line",
            "shiftright(line_no, 6) AS word",
            "shiftleft(1L, int(line_no & 63)) AS bit",
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        files = self._with_cohorts(rows.select("file_name").distinct(), batch)
        existing_entries = self.ledger.read(
            self.ledger.partitions_of(files.filter("is_known"))
        )
        existing_entries = existing_entries.join(files, "file_name", "left_semi")
        seen_bitmap = existing_entries.groupBy("file_name", "word").agg(
            *named(seen="bit_or(seen)")
        )
        lines = (
            rows.groupBy(*rows.columns)
            .agg(*named(arrivals="count(*)"))
            .join(seen_bitmap, ["file_name", "word"], "left")
            .selectExpr("*", "(coalesce(seen, 0) & bit) = 0 AS is_new")
        )
        lines = checkpoint(parsing.parse_log_lines(lines))
        new_lines = lines.filter("is_new")
        run_concurrently(
            self.spark,
            partial(
                self.landing.accepted.append,
                new_lines.filter(parsing.IS_ACCEPTED),
                batch,
            ),
            partial(self.landing.quarantine.append, parsing.rejected(new_lines), batch),
            partial(self.files.append, files.filter("NOT is_known"), batch),
        )
        # Commit the ledger last so that a retried batch identifies the same lines as new.
        new_entries = lines.groupBy("file_name", "feed", "word").agg(
            *named(seen="bit_or(bit)", **_LEDGER_COUNTS)
        )
        self.ledger.append(new_entries.join(files, "file_name"), batch)

    def result(self) -> DataFrame:
        return (
            self.ledger.read()
            .groupBy("file_name", "feed")
            .agg(*sum_columns(*_LEDGER_COUNTS))
        )

    def _with_cohorts(self, files: DataFrame, batch: BatchId) -> DataFrame:
        """Look up or assign each file's cohort, pruning the index scan by file name range."""
        files, bounds = checkpoint_with_aggregates(
            files, first="min(file_name)", last="max(file_name)"
        )
        known_files = self.files.read().filter(
            F.col("file_name").between(bounds["first"], bounds["last"])
        )
        return checkpoint(
            files.join(known_files, "file_name", "left").selectExpr(
                "file_name",
                "cohort IS NOT NULL AS is_known",
                f"coalesce(cohort, {batch.number // self.cohort_batches}) AS cohort",
            )
        )
