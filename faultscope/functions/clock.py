"""Time buckets, days and comparison periods. Timestamps are naive in any session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from faultscope.settings import BUCKET_MINUTES, HISTORY_WEEKS, PERIOD_DAYS


def floor_timestamp(timestamp: str, minutes: int = BUCKET_MINUTES) -> str:
    """Round ``timestamp`` down to the start of its ``minutes``-long bucket.

    ``date_trunc`` would use the session time zone and shift timestamps that fall in a DST gap.
    """
    return f"window({timestamp}, '{minutes} minutes').start"


def minutes_between(start: str, end: str) -> str:
    """Return the whole wall-clock minutes from ``start`` to ``end``."""
    return f"CAST(CAST(({end}) - ({start}) AS INTERVAL MINUTE) AS BIGINT)"


def epoch_minutes(timestamp: str) -> str:
    """Return the whole wall-clock minutes since 1970-01-01."""
    return minutes_between("TIMESTAMP_NTZ '1970-01-01'", timestamp)


def is_comparison_day(day_offset: str) -> str:
    """Check whether ``day_offset`` days before the incident is in the target or a history period."""
    return (
        f"({day_offset} >= 0 AND {day_offset} div 7 <= {HISTORY_WEEKS}"
        f" AND mod({day_offset}, 7) < {PERIOD_DAYS})"
    )


def in_comparison_periods(
    day: str, incident_day: date, weeks: int = HISTORY_WEEKS
) -> str:
    """Build pushdown range predicates on ``day`` for the target period and ``weeks`` of history."""
    period_ends = [incident_day - timedelta(weeks=week) for week in range(weeks + 1)]
    return " OR ".join(
        f"({day} >= DATE '{period_end}' - {PERIOD_DAYS - 1} AND {day} <= DATE '{period_end}')"
        for period_end in period_ends
    )


def get_comparison_days(incident_day: date, weeks: int = HISTORY_WEEKS) -> list[date]:
    """List the days in the target period and ``weeks`` history periods, newest first."""
    return [
        incident_day - timedelta(weeks=week, days=day)
        for week in range(weeks + 1)
        for day in range(PERIOD_DAYS)
    ]


def date_array(days: Iterable[date | str]) -> str:
    """Build a possibly empty array literal of dates in ascending order."""
    return f"CAST(array({', '.join(repr(str(day)) for day in sorted(days))}) AS ARRAY<DATE>)"


def period_label(weeks_back: str) -> str:
    """Return '00' for the target period, and '07', '14' and so on for the history periods."""
    return f"lpad(string(7 * ({weeks_back})), 2, '0')"
