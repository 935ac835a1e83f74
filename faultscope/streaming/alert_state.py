"""Per-instance error alerts that open after two consecutive bad buckets and close after three
consecutive good ones.
"""

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.arithmetic import named, meets_ratio, sum_columns
from faultscope.operators.combine import union_all
from faultscope.operators.prepare import clean_log_rows
from faultscope.runtime import checkpoint
from faultscope.settings import FAILING_ERROR_SHARE, HEALTHY_ERROR_SHARE
from faultscope.sinks.table import BatchId, StoredTable, parse_partition_value
from faultscope.streaming.job import StreamJob
from faultscope.streaming.revisions import BatchKeys

_BUCKET = ("instance", "bucket_start", "log_date")
_BUCKET_SCHEMA = "instance string, bucket_start timestamp_ntz, log_date date"
_MARK_SCHEMA = (
    "instance string, bucket_start timestamp_ntz, health string, health_before string,"
    " open_since timestamp_ntz, errors bigint, next_day date"
)
_ALERT_SCHEMA = (
    "instance string, opened_at timestamp_ntz, closed_at timestamp_ntz, errors bigint,"
    " closed_on date"
)


def compress_health_runs(buckets: DataFrame) -> DataFrame:
    """Classify bucket health and compress each same-health run within a day to at most four steps.

    Only the first three buckets of a run can open or close an alert. The remaining buckets are
    collapsed into the last one, which carries their total error count.
    """
    health_expr = f"""CASE WHEN {meets_ratio("errors", FAILING_ERROR_SHARE, "requests")} THEN 'bad'
                      WHEN {meets_ratio("errors", HEALTHY_ERROR_SHARE, "requests")} THEN 'neither'
                      ELSE 'good' END"""
    day_window = "OVER (PARTITION BY instance, log_date ORDER BY bucket_start)"
    is_inner = " AND ".join(
        f"health <=> lag(health, {n}) {day_window}" for n in (3, 2, 1, -1)
    )
    return (
        buckets.filter("requests > 0")
        .selectExpr(
            *_BUCKET, f"{health_expr} AS health", f"sum(errors) {day_window} AS so_far"
        )
        .selectExpr("*", f"{is_inner} AS is_inner")
        .filter("NOT is_inner")
        .selectExpr(
            *_BUCKET, "health", f"so_far - lag(so_far, 1, 0) {day_window} AS errors"
        )
    )


def compute_state_checkpoints(steps: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Replay each instance's steps from its initial state, if any, and return the new checkpoints.

    A checkpoint is the state after a bucket that closes an alert or ends an instance's day. It
    holds the health of that bucket and the previous one, the alert covering it with its running
    error count, and the ``next_day`` on which the instance has a bucket. The checkpoints in
    ``initial_states`` are also returned, with ``next_day`` updated.
    """
    # The initial state acts as the instance's first bucket, with a null log_date.
    initial_states = initial_states.selectExpr(
        "instance",
        "bucket_start",
        "errors",
        "health",
        "health_before AS seed_health",
        "open_since",
    )

    instance_window = "OVER (PARTITION BY instance ORDER BY bucket_start)"
    # A third consecutive good bucket closes any open alert, ending a cycle of at most one alert.
    is_recovered = f"health = 'good' AND health_before = 'good' AND lag(health_before) {instance_window} = 'good'"
    cycle_window = "OVER (PARTITION BY instance, cycle ORDER BY bucket_start)"
    open_time = "coalesce(open_since, if(health = 'bad' AND health_before = 'bad', bucket_start, NULL))"
    states = (
        union_all([steps, initial_states])
        .selectExpr(
            "*",
            f"coalesce(seed_health, lag(health) {instance_window}) AS health_before",
            f"lead(log_date) {instance_window} AS next_day",
        )
        .selectExpr("*", f"coalesce({is_recovered}, false) AS calm")
        .selectExpr("*", f"count_if(calm) {instance_window} - int(calm) AS cycle")
        .selectExpr("*", f"min({open_time}) {cycle_window} AS opened_at")
        .selectExpr(
            "* EXCEPT (errors, open_since)",
            f"sum(if(opened_at IS NULL, 0, errors)) {cycle_window} AS errors",
            "calm AND opened_at IS NOT NULL AS closes",
            "if(calm, NULL, opened_at) AS open_since",
            "coalesce(log_date != next_day, true) AS ends_day",
        )
    )
    return states.filter("closes OR ends_day")


def alerts_from_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return alerts closed at these checkpoints, plus any still open at an instance's last one."""
    alert_states = checkpoints.filter(
        "closes OR (next_day IS NULL AND open_since IS NOT NULL)"
    )
    closed_at = "if(closes, bucket_start, NULL) AS closed_at"
    alerts = alert_states.selectExpr("instance", "opened_at", closed_at, "errors")
    return alerts.selectExpr("*", "date(closed_at) AS closed_on")


class AlertStateJob(StreamJob):
    """Maintains the alert table by replaying each affected instance from its earliest changed day.

    Buckets are read only for days that receive rows; later days are replayed from their compressed
    steps. State checkpoints (``marks``) are partitioned by ``next_day`` and alerts by
    ``closed_on``, so a replay never needs partitions before its start date. The null partitions
    hold each instance's latest checkpoint and the open alerts. Instances that are not in the batch
    are neither replayed nor written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        agg_schema = f"{_BUCKET_SCHEMA}, requests bigint, errors bigint"
        self.buckets = self._table(
            "buckets", agg_schema, ["log_date"], _aggregate_buckets, ["instance"]
        )
        steps_schema = f"{_BUCKET_SCHEMA}, health string, errors bigint"
        self.steps = self._revised("steps", steps_schema, ["log_date"])
        self.marks = self._revised("marks", _MARK_SCHEMA, ["next_day"])
        self.alerts = self._revised("alerts", _ALERT_SCHEMA, ["closed_on"])

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        rows = clean_log_rows(arrivals)
        return rows.selectExpr(
            *_BUCKET, "request_count AS requests", "error_count AS errors"
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        affected_days = self.buckets.partitions_of(rows)
        if not affected_days:
            return
        replay_keys = BatchKeys(
            rows.groupBy("instance").agg(*named(rewind_to="min(log_date)"))
        )
        self.buckets.append(rows, batch)
        instance_filter = replay_keys.on("instance")
        new_steps = compress_health_runs(
            self.buckets.read(affected_days, only=instance_filter)
        )
        self.steps.revise(
            self.steps.read(affected_days, only=instance_filter), new_steps, batch
        )
        self._walk_again(replay_keys, since=min(affected_days), batch=batch)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("closed_on")

    def _walk_again(self, replay_keys: BatchKeys, since: str, batch: BatchId) -> None:
        days = [
            None,
            *(
                parse_partition_value(day)
                for day in self.buckets.partitions()
                if day >= since
            ),
        ]
        with_replay_start = replay_keys.on("instance", how="inner")

        def read_affected(table: StoredTable, date_col: str) -> DataFrame:
            df = table.read(
                set(map(table.partition, days)), only=replay_keys.on("instance")
            )
            return with_replay_start(df).filter(
                f"coalesce({date_col} >= rewind_to, true)"
            )

        old_states = read_affected(self.marks, "next_day")
        initial_states = old_states.filter("date(bucket_start) < rewind_to")
        new_states = checkpoint(
            compute_state_checkpoints(
                read_affected(self.steps, "log_date"), initial_states
            )
        )
        self.marks.revise(old_states, new_states.filter("ends_day"), batch)
        self.alerts.revise(
            read_affected(self.alerts, "closed_on"),
            alerts_from_checkpoints(new_states),
            batch,
        )


def _aggregate_buckets(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy(*_BUCKET).agg(*sum_columns("requests", "errors"))
