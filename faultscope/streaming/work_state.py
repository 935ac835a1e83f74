"""Track each instance's latest work state from a stream whose days may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.arithmetic import named
from faultscope.operators.work_state import parse_dated_states
from faultscope.sinks.table import BatchId
from faultscope.streaming.job import StreamJob


class WorkStateJob(StreamJob):
    """Upserts one row per instance. Columns use ``max``, so order and duplicates do not matter."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "instance string, state_day date, day_state boolean, biweek_state boolean,"
            " last_working_day date"
        )
        self.states = self._table("states", schema, fold=_get_latest_states)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        last_working_day = "if(day_state, state_day, NULL) AS last_working_day"
        return parse_dated_states(stream_df).selectExpr("*", last_working_day)

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        self.states.append(df, batch)

    def result(self) -> DataFrame:
        return self.states.read()


def _get_latest_states(states: DataFrame) -> DataFrame:
    return states.groupBy("instance").agg(
        *named(
            state_day="max(state_day)",
            day_state="max(struct(state_day, day_state)).day_state",
            biweek_state="max(struct(state_day, biweek_state)).biweek_state",
            last_working_day="max(last_working_day)",
        )
    )
