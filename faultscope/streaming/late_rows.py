"""Route rows that arrive too late for live alerting to a side table; count them per datacenter."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.functions.clock import floor_timestamp
from faultscope.operators.combine import union_all
from faultscope.operators.prepare import clean_log_rows
from faultscope.runtime import checkpoint, run_concurrently
from faultscope.sinks.table import BatchId
from faultscope.sources.tables import LOADED_LOG_SCHEMA, LOG_KEYS, LOG_MEASURES
from faultscope.streaming.job import StreamJob


class LateRowsJob(StreamJob):
    """Splits a stream that arrives in load order into on-time and late rows.

    Lateness is measured against a watermark (``frontier``), the maximum event time of all earlier
    loads. Spark's watermark advances only between batches; this one is stored per load, so the
    split does not depend on how loads are batched. All tables are partitioned by load date, and
    each batch looks back one partition.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_hours: int = 2) -> None:
        super().__init__(spark, folder)
        self._is_late = f"coalesce(ts < frontier - INTERVAL {grace_hours} HOURS, false)"
        loads_schema = (
            "loaded_at timestamp_ntz, newest_ts timestamp_ntz, frontier timestamp_ntz"
        )
        counts_schema = (
            "dc string, load_date date, on_time_rows bigint, late_rows bigint,"
            " late_requests bigint, oldest_late_ts timestamp_ntz"
        )
        self.loads = self._table(
            "loads", f"{loads_schema}, load_date date", ["load_date"]
        )
        self.on_time = self._table(
            "on_time", f"{LOADED_LOG_SCHEMA}, load_date date", ["load_date"]
        )
        self.late = self._table(
            "late", f"{LOADED_LOG_SCHEMA}, load_date date", ["load_date"]
        )
        self.counts = self._table(
            "counts", counts_schema, ["load_date"], _aggregate_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        load_columns = ("loaded_at", "date(loaded_at) AS load_date")
        return clean_log_rows(stream_df).selectExpr(
            *LOG_KEYS, *LOG_MEASURES, *load_columns
        )

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        batch_days = self.loads.partitions_of(df)
        if not batch_days:
            return
        lookback = [day for day in self.loads.partitions() if day < min(batch_days)][
            -1:
        ]
        affected = batch_days | {
            day for day in self.loads.partitions() if day > min(batch_days)
        }
        new_loads = df.selectExpr("loaded_at", "load_date", "ts AS newest_ts")
        loads = _compute_load_watermarks(
            union_all([self.loads.read({*lookback, *affected}), new_loads])
        )
        self.loads.replace(
            self.loads.within(loads, affected), batch, partitions=affected
        )

        df = df.join(
            self.loads.read(batch_days).select("loaded_at", "frontier"), "loaded_at"
        )
        df = df.selectExpr("*", f"{self._is_late} AS is_late")
        counts = df.selectExpr(
            "*",
            "bigint(NOT is_late) AS on_time_rows",
            "bigint(is_late) AS late_rows",
            "if(is_late, request_count, 0) AS late_requests",
            "if(is_late, ts, NULL) AS oldest_late_ts",
        )
        run_concurrently(
            self.spark,
            partial(self.on_time.append, df.filter("NOT is_late"), batch),
            partial(self.late.append, df.filter("is_late"), batch),
            partial(self.counts.append, counts, batch),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dc", "load_date").agg(
        *sum_columns("on_time_rows", "late_rows", "late_requests"),
        *named(oldest_late_ts="min(oldest_late_ts)"),
    )


def _compute_load_watermarks(loads: DataFrame) -> DataFrame:
    """Return one row per load with its watermark, the maximum event time of all earlier loads.

    A stored load carries its own watermark forward, which covers the loads that were not read. The
    running maximum is computed within each load hour and then across hours, so that no single task
    sorts all loads even if every row has a distinct ``loaded_at``.
    """
    loads = loads.groupBy("loaded_at", "load_date").agg(
        *named(newest_ts="max(newest_ts)", reached="max(greatest(newest_ts, frontier))")
    )
    loads = checkpoint(
        loads.selectExpr("*", f"{floor_timestamp('loaded_at', 60)} AS load_hour")
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_hours_max = f"max(reached) OVER (ORDER BY load_hour {frame})"
    within_hour_max = (
        f"max(reached) OVER (PARTITION BY load_hour ORDER BY loaded_at {frame})"
    )
    hourly = loads.groupBy("load_hour").agg(*named(reached="max(reached)"))
    return loads.join(
        hourly.select("load_hour", *named(carried=prior_hours_max)), "load_hour"
    ).select("*", *named(frontier=f"greatest(carried, {within_hour_max})"))
