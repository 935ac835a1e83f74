"""Anomaly detection thresholds and per-run options."""

from dataclasses import dataclass
from datetime import date
from fractions import Fraction

# Comparison window: five-minute buckets of the last two days against the same two weekdays
# in each of the previous eight weeks.
BUCKET_MINUTES = 5
PERIOD_DAYS = 2
HISTORY_WEEKS = 8
PERIOD_BUCKETS = PERIOD_DAYS * 24 * 60 // BUCKET_MINUTES

# Minimum HTTP status codes for an error and a server error.
ERROR_STATUS = 400
SERVER_ERROR_STATUS = 500

# A series is active if it reaches these fractions of the peak activity in its instance and log.
ACTIVE_SHARE_OF_PARENT = Fraction(3, 10)
ACTIVE_SHARE_OF_LOG = Fraction(1, 10)

# Minimum fraction of its instance's largest historical volume for a series to affect the score.
SIGNIFICANT_SHARE = Fraction(1, 10)

# Bounds for the latency and error-rate bands.
BAND_FLOOR = 0.000001
ERROR_RATE_CAP = 0.999999

# Deviations that trigger a flag, as a percentage of the band boundary, and the minimum
# latency and error rate that can count as anomalous.
LARGE_DROP_PCT = -50
LARGE_RISE_PCT = 100
MIN_ANOMALY_LATENCY = 1
MIN_ANOMALY_ERROR_RATE = 0.01

# A bucket is failing at or above the first error rate and healthy below the second.
FAILING_ERROR_SHARE = Fraction(1, 10)
HEALTHY_ERROR_SHARE = Fraction(1, 100)

SERIES_KEYS = ("instance", "request_type")


@dataclass(frozen=True)
class Settings:
    """Options for a single run.

    Attributes:
        by_dc: Evaluate each series separately per datacenter.
        percentile: The latency percentile, an integer from 0 to 100.
        band_sigmas: The half-width of every band, in standard deviations.
        incident_day: The last day of the target period. Defaults to each log's latest day,
            which costs an extra scan of its key columns unless it is partitioned by day.
        strict_days: Fail on rows outside the comparison window instead of ignoring them.
    """

    by_dc: bool = False
    percentile: int = 75
    band_sigmas: float = 2
    incident_day: date | None = None
    strict_days: bool = False

    def __post_init__(self) -> None:
        if type(self.percentile) is not int or not 0 <= self.percentile <= 100:
            raise ValueError(
                f"percentile must be a whole number from 0 to 100, not {self.percentile!r}"
            )
        if not self.band_sigmas >= 0:
            raise ValueError(f"band_sigmas must be 0 or more, not {self.band_sigmas!r}")

    def require_merged(self) -> "Settings":
        """Return self, or raise if ``by_dc`` is set. For jobs with no per-datacenter mode."""
        if self.by_dc:
            raise ValueError("this job always merges datacenters")
        return self

    @property
    def parent_keys(self) -> list[str]:
        """The grouping keys for scores."""
        return ["dc", "instance"] if self.by_dc else ["instance"]

    @property
    def series_keys(self) -> list[str]:
        """The grouping keys for bands and flags."""
        return [*self.parent_keys, "request_type"]


DEFAULTS = Settings()
