"""Evaluate target-period buckets against stored bands as their rows arrive."""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faultscope.functions.arithmetic import sum_columns
from faultscope.operators.detail import anomaly_detail
from faultscope.operators.prepare import clean_log_rows, resolve_incident_day
from faultscope.settings import (
    DEFAULTS,
    MIN_ANOMALY_ERROR_RATE,
    MIN_ANOMALY_LATENCY,
    PERIOD_DAYS,
    SERIES_KEYS,
    Settings,
)
from faultscope.sinks.table import BatchId, parse_partition_value
from faultscope.streaming.job import StreamJob
from faultscope.streaming.revisions import BatchKeys

_BUCKET_KEYS = (*SERIES_KEYS, "bucket_start", "log_date")
_BUCKET_SCHEMA = (
    "instance string, request_type string, bucket_start timestamp_ntz, log_date date"
)
_MEASURES = ("request_count", "error_count", "time_sum")


def detect_bucket_alerts(buckets: DataFrame, bands: DataFrame) -> DataFrame:
    """Return one row per bucket and metric that triggers an alert.

    A metric must reach both its minimum anomaly threshold and twice its band's upper bound. An
    error rate of 100% triggers an alert whatever the bound.
    """
    observed = buckets.filter("request_count > 0").join(
        bands, [*SERIES_KEYS, "incident_day"]
    )
    observed = observed.selectExpr(
        "*",
        "time_sum / request_count AS latency",
        "error_count / request_count AS error_rate",
    )
    is_slow = f"total_time_max > 0 AND latency >= greatest({MIN_ANOMALY_LATENCY}, 2 * total_time_max)"
    is_failing = f"error_rate = 1 OR error_rate >= greatest({MIN_ANOMALY_ERROR_RATE}D, 2 * error_rate_max)"
    unpivot_expr = f"""stack(2, 'total_time', latency, total_time_max, {is_slow},
                          'error_rate', error_rate, error_rate_max, {is_failing})
                 AS (metric, observed, band_max, alerts)"""
    evaluated = observed.selectExpr(
        *_BUCKET_KEYS, "request_count AS requests", unpivot_expr
    )
    return evaluated.filter("alerts").drop("alerts")


class BandAlertsJob(StreamJob):
    """Maintains bucket alerts from the first target period onward. Later rows can retract an alert.

    :meth:`store_bands` must run once before the stream starts, and may run again for each new day
    while the stream is running. Each day is evaluated against the bands of the earliest incident
    day on or after it, falling back to the latest bands if there is none yet.

    A batch evaluates only the buckets it has rows for. When a day's bands change, the whole day is
    re-evaluated. :meth:`result` reflects this immediately; the stream, which is the only writer of
    the alert table, persists it on startup or with the next batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        band_schema = (
            "instance string, request_type string, total_time_max double, error_rate_max double,"
            " incident_day date"
        )
        agg_schema = f"{_BUCKET_SCHEMA}, request_count bigint, error_count bigint, time_sum double"
        alert_schema = (
            "metric string, requests bigint, observed double, band_max double"
        )
        self.bands = self._table("bands", band_schema, ["incident_day"])
        self.buckets = self._table(
            "buckets", agg_schema, ["log_date"], _aggregate_buckets, ["instance"]
        )
        self.alerts = self._revised(
            "alerts", f"{_BUCKET_SCHEMA}, {alert_schema}", ["log_date"]
        )

    def store_bands(self, log_df: DataFrame, settings: Settings = DEFAULTS) -> None:
        """Write or overwrite the bands for one incident day, aggregated across datacenters."""
        settings = resolve_incident_day(log_df, replace(settings, by_dc=False))
        day = str(settings.incident_day)
        self.bands.replace(
            anomaly_detail(log_df, settings).selectExpr(
                "*", f"DATE '{day}' AS incident_day"
            ),
            partitions={self.bands.partition(day)},
            notes={day: self.bands.notes().get(day, 0) + 1},
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        if not self.bands.notes():
            raise FileNotFoundError(f"no bands have been stored in {self.folder}")
        return clean_log_rows(arrivals).select(*_BUCKET_KEYS, *_MEASURES)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        self._follow_bands()
        return super().start(*streams, every=every)

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        self._follow_bands()
        rows = rows.filter(
            f"log_date > DATE '{min(self.bands.notes())}' - {PERIOD_DAYS}"
        )
        if not (keys := BatchKeys(_aggregate_buckets(rows))):
            return
        self.buckets.append(keys.rows, batch)
        days = self.buckets.partitions_of(keys.rows)
        bucket_filter = keys.on(*_BUCKET_KEYS)
        band_versions = self._bands_of(days) | self.alerts.notes()
        old_alerts = self.alerts.read(days, only=bucket_filter)
        new_alerts = self._judge(days, bucket_filter, keys.on(*SERIES_KEYS))
        self.alerts.revise(old_alerts, new_alerts, batch, band_versions)

    def result(self) -> DataFrame:
        stale_days = self._outdated_days()
        alerts = self.alerts.read(set(self.alerts.partitions()) - set(stale_days))
        return (
            alerts.unionByName(self._judge(stale_days)) if stale_days else alerts
        ).drop("log_date")

    def _bands_of(self, days: Collection[str]) -> dict[str, list]:
        """Map each day's partition to the incident day and version of its applicable bands."""
        versions, bands_by_day = self.bands.notes(), {}
        for day in days:
            candidate_days = (d for d in versions if d >= parse_partition_value(day))
            incident_day = min(candidate_days, default=max(versions))
            bands_by_day[day] = [incident_day, versions[incident_day]]
        return bands_by_day

    def _outdated_days(self) -> dict[str, list]:
        applied = self.alerts.notes()
        return {
            day: version
            for day, version in self._bands_of(applied).items()
            if version != applied[day]
        }

    def _follow_bands(self) -> None:
        if stale_days := self._outdated_days():
            self.alerts.replace(
                self._judge(stale_days), partitions=stale_days, notes=stale_days
            )

    def _judge(
        self,
        days: Collection[str],
        bucket_filter: Callable[[DataFrame], DataFrame] | None = None,
        series_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        band_days = {
            parse_partition_value(day): band_day
            for day, (band_day, _) in self._bands_of(days).items()
        }
        pairs = ", ".join(
            f"DATE '{day}', DATE '{band_day}'" for day, band_day in band_days.items()
        )
        buckets = self.buckets.read(days, only=bucket_filter)
        bands = self.bands.read(
            {*map(self.bands.partition, band_days.values())}, only=series_filter
        )
        return detect_bucket_alerts(
            buckets.selectExpr("*", f"map({pairs})[log_date] incident_day"), bands
        )


def _aggregate_buckets(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy(*_BUCKET_KEYS).agg(*sum_columns(*_MEASURES))
