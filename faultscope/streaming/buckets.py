"""Incrementally update the bucket table and its derived instance scores from a log stream."""

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.arithmetic import named
from faultscope.operators.activity import mark_active_with_global_max
from faultscope.operators.detail import ACTIVE_ONLY_LOGS, evaluate_profile
from faultscope.operators.metrics import REPORTED_METRICS
from faultscope.operators.prepare import IS_HISTORY, select_comparison_rows
from faultscope.operators.profile import build_series_profile, with_updated_targets
from faultscope.operators.summary import instance_scores
from faultscope.runtime import checkpoint
from faultscope.settings import DEFAULTS, HISTORY_WEEKS, Settings
from faultscope.sinks.bucket_store import BucketStore
from faultscope.sinks.table import BatchId
from faultscope.sources.tables import LOG_KEYS, LOG_MEASURES
from faultscope.streaming.job import StreamJob
from faultscope.streaming.revisions import BatchKeys


class _ScoringContext(NamedTuple):
    """The global inputs that an instance's score depends on, in addition to its own series."""

    incident_day: str
    largest_activity: int
    full_depth: int


class BucketTableJob(StreamJob):
    """Upserts one log's rows into a bucket store that reports can read at any time."""

    def __init__(
        self, spark: SparkSession, folder: str, log_name: str = "simple"
    ) -> None:
        super().__init__(spark, folder)
        self.log_name = log_name
        self.store = BucketStore(spark, f"{folder}/buckets")

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return arrivals.select(*LOG_KEYS, *LOG_MEASURES)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        self.store.add({self.log_name: rows}, batch)

    def result(self) -> DataFrame:
        return self.store.table.read().drop("log_name", "log_date")


class InstanceScoresJob(BucketTableJob):
    """Maintains the bucket table, the latest day's series profiles and the instance scores.

    All 18 comparison days are read only when the incident day changes. Otherwise a batch updates
    the target values of the series it contains, and recomputes history for those with late rows.
    Only the affected instances are rescored, unless the batch changes the log's full depth or
    maximum activity.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log_name: str = "simple",
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder, log_name)
        self.settings = settings
        self._active_only = log_name in ACTIVE_ONLY_LOGS
        parent_schema = ", ".join(f"{key} string" for key in settings.parent_keys)
        stats_schema = ", ".join(
            f"{metric.name}_{suffix} double"
            for metric in REPORTED_METRICS
            for suffix in ("history", "sigma", "target")
        )
        self.profiles = self._revised(
            "profiles",
            f"{parent_schema}, request_type string, depth int, history_requests bigint, {stats_schema},"
            f" {'activity bigint,' if self._active_only else ''} incident_day date",
            ["incident_day"],
        )
        self.scores = self._revised(
            "scores",
            f"{parent_schema}, incident_day date, significant bigint, flagged bigint, score double",
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        super().apply(rows, batch)
        day = self.settings.incident_day or self.store.latest_day(self.log_name)
        if day is None or self.scores.has_applied(batch):
            return
        if self.profiles.partitions() != [self.profiles.partition(day)]:
            self.profiles.replace(self._profile(self._stored(day), day), batch)
            self._rescore(day, None, batch)
        elif batch_keys := self._touched_series(rows, day):
            self._renew_profiles(day, batch_keys, batch)
            self._rescore(day, batch_keys, batch)

    def result(self) -> DataFrame:
        return self.scores.read()

    def _stored(self, day: date, weeks: int = HISTORY_WEEKS) -> DataFrame:
        log_df = self.store.as_log(self.log_name, day, weeks)
        return select_comparison_rows(log_df, replace(self.settings, incident_day=day))

    def _touched_series(self, df: DataFrame, day: date) -> BatchKeys:
        df = select_comparison_rows(df, replace(self.settings, incident_day=day))
        series = df.groupBy(*self.settings.series_keys)
        return BatchKeys(
            series.agg(*named(is_late=f"bool_or({IS_HISTORY})")), late="any(is_late)"
        )

    def _profile(self, df: DataFrame, day: date) -> DataFrame:
        keys = self.settings.series_keys
        percentile = self.settings.percentile
        profile = build_series_profile(
            df, keys, percent=percentile, count_activity=self._active_only
        )
        return profile.selectExpr("*", f"DATE '{day}' AS incident_day")

    def _renew_profiles(self, day: date, batch_keys: BatchKeys, batch: BatchId) -> None:
        keys = self.settings.series_keys
        old_df = self.profiles.read(only=batch_keys.on(*keys))
        on_time_filter = batch_keys.on(*keys, where="NOT is_late")
        target_df = on_time_filter(self._stored(day, weeks=0))
        new_df = with_updated_targets(
            on_time_filter(old_df), target_df, keys, self.settings.percentile
        )
        if batch_keys.totals["late"]:
            late_filter = batch_keys.on(*keys, where="is_late")
            new_df = new_df.unionByName(
                self._profile(late_filter(self._stored(day)), day).select(
                    new_df.columns
                )
            )
        self.profiles.revise(old_df, new_df, batch)

    def _rescore(self, day: date, batch_keys: BatchKeys | None, batch: BatchId) -> None:
        old_context = context = _ScoringContext(
            *self.scores.notes().get("basis", ("", 0, 0))
        )
        if (
            not batch_keys
            or batch_keys.totals["late"]
            or old_context.incident_day != str(day)
        ):
            context = self._basis(day)
        key_filter = (
            batch_keys.on(*self.settings.parent_keys)
            if batch_keys and context == old_context
            else None
        )
        reported = self._reported(
            checkpoint(self.profiles.read(only=key_filter)), context.largest_activity
        )
        evaluated = evaluate_profile(
            reported.selectExpr("*", f"{context.full_depth} full_depth"), self.settings
        )
        scores = instance_scores(
            evaluated, [*self.settings.parent_keys, "incident_day"]
        )
        if key_filter:
            self.scores.revise(self.scores.read(only=key_filter), scores, batch)
        else:
            self.scores.replace(scores, batch, notes={"basis": context})

    def _basis(self, day: date) -> _ScoringContext:
        def get_max(df: DataFrame, column: str) -> int:
            return df.selectExpr(f"coalesce(max({column}), 0)").first()[0]

        profiles = self.profiles.read()
        max_activity = get_max(profiles, "activity") if self._active_only else 0
        return _ScoringContext(
            str(day),
            max_activity,
            get_max(self._reported(profiles, max_activity), "depth"),
        )

    def _reported(self, profiles: DataFrame, max_activity: int) -> DataFrame:
        if not self._active_only:
            return profiles
        return mark_active_with_global_max(
            profiles, max_activity, self.settings
        ).filter("active")
