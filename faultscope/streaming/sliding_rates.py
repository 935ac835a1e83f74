"""Error rate and latency per datacenter over a one-hour window that slides every 15 minutes."""

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.arithmetic import ratio, sum_columns
from faultscope.operators.prepare import clean_log_rows
from faultscope.sinks.table import BatchId
from faultscope.streaming.job import StreamJob


class SlidingRatesJob(StreamJob):
    """Maintains sliding-window sums. The table is small, so it is partitioned by week."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        step: str = "15 minutes",
    ) -> None:
        super().__init__(spark, folder)
        self._window = f"window(ts, '{length}', '{step}')"
        schema = (
            "dc string, window_start timestamp_ntz, week date, requests bigint, errors bigint,"
            " time_sum double"
        )
        self.windows = self._table("windows", schema, ["week"], _aggregate_windows)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        windowed = clean_log_rows(stream_df).selectExpr(
            "dc",
            f"{self._window}.start AS window_start",
            "request_count AS requests",
            "error_count AS errors",
            "time_sum",
        )
        return windowed.selectExpr(
            "*", "date(window_start) - weekday(window_start) AS week"
        )

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        self.windows.append(df, batch)

    def result(self) -> DataFrame:
        return self.windows.read().selectExpr(
            "* EXCEPT (week, time_sum)",
            f"{ratio('errors', 'requests')} AS error_rate",
            f"{ratio('time_sum', 'requests')} AS avg_time",
        )


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    totals = sum_columns("requests", "errors", "time_sum")
    return windows.groupBy("dc", "window_start", "week").agg(*totals)
