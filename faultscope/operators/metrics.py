"""Series metric definitions: how each metric is aggregated and the limits on its band."""

from dataclasses import dataclass

from faultscope.settings import BAND_FLOOR, ERROR_RATE_CAP


@dataclass(frozen=True)
class Metric:
    """Definition of a metric computed for each series.

    Attributes:
        name: Prefix for the metric's column names.
        amount: Measure column to sum.
        per: Denominator measure column. If None, the metric is the sum per period.
        by_bucket: Whether to take a percentile of per-bucket ratios instead of one overall ratio.
        floor: Minimum lower band bound for a series with a full history.
        short_floor: Lower band bound for a series with insufficient history.
        cap: Maximum upper band bound.
    """

    name: str
    amount: str
    per: str | None = None
    by_bucket: bool = False
    floor: float = 0.0
    short_floor: float = 0.0
    cap: float | None = None

    @property
    def sample(self) -> str:
        """Name of the column that holds a period's sorted bucket values."""
        return f"{self.name}_sample"


VOLUME = Metric("total", "request_count")
LATENCY = Metric(
    "total_time", "time_sum", "request_count", by_bucket=True, floor=BAND_FLOOR
)
SUCCESS_LATENCY = Metric(
    "success_time",
    "success_time_sum",
    "success_count",
    by_bucket=True,
    floor=BAND_FLOOR,
)
ERROR_RATE = Metric(
    "error_rate",
    "error_count",
    "request_count",
    floor=BAND_FLOOR,
    short_floor=BAND_FLOOR,
    cap=ERROR_RATE_CAP,
)
SIZE = Metric("avg_size", "size_sum", "request_count")
MEAN_LATENCY = Metric(
    "avg_time", "time_sum", "request_count", floor=BAND_FLOOR, short_floor=BAND_FLOOR
)
MEAN_SUCCESS_LATENCY = Metric(
    "avg_success_time",
    "success_time_sum",
    "success_count",
    floor=BAND_FLOOR,
    short_floor=BAND_FLOOR,
)

REPORTED_METRICS = (VOLUME, LATENCY, SUCCESS_LATENCY, ERROR_RATE, SIZE)
