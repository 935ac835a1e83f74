"""Sessionize each instance's activity; late rows can extend or merge sessions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.functions.clock import floor_timestamp
from faultscope.operators.prepare import clean_log_rows
from faultscope.sinks.table import BatchId
from faultscope.streaming.job import StreamJob


def join_spans(spans: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Merge each key's time spans that overlap or are at most ``gap_minutes`` apart.

    Spans that start in the same ``gap_minutes`` bin always merge, so they are pre-aggregated on the
    map side, and even a hot key sorts only one span per bin.
    """
    aggs = [
        *named(first_ts="min(first_ts)", last_ts="max(last_ts)"),
        *sum_columns("row_count", "requests", "errors"),
    ]
    bins = spans.groupBy(
        *keys, *named(step=floor_timestamp("first_ts", gap_minutes))
    ).agg(*aggs)
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_ts"
    prev_end = (
        f"max(last_ts) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        bins.selectExpr(
            "*", f"first_ts > {prev_end} + INTERVAL {gap_minutes} MINUTES AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window}) AS session")
        .groupBy(*keys, "session")
        .agg(*aggs)
        .drop("session")
    )


class SessionsJob(StreamJob):
    """Stores each batch's sessions, split at midnight, and merges them on read and compaction."""

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self._join = partial(join_spans, gap_minutes=gap_minutes)
        schema = (
            "instance string, log_date date, first_ts timestamp_ntz, last_ts timestamp_ntz,"
            " row_count bigint, requests bigint, errors bigint"
        )
        merge_within_day = partial(self._join, keys=["instance", "log_date"])
        self.pieces = self._table("sessions", schema, ["log_date"], merge_within_day)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clean_log_rows(stream_df).selectExpr(
            "instance",
            "log_date",
            "ts AS first_ts",
            "ts AS last_ts",
            "1L AS row_count",
            "request_count AS requests",
            "error_count AS errors",
        )

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        self.pieces.append(df, batch)

    def result(self) -> DataFrame:
        return self._join(self.pieces.read(folded=False), ["instance"])
