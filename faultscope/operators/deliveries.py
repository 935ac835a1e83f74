"""Incremental loading: find the log rows that a stored table has not yet ingested.

A *delivery* is all rows with the same ``loaded_at`` date. The latest one is usually incomplete, so
a table tracks its ingestion progress with one watermark (a *receipt*) per delivery.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named
from faultscope.runtime import checkpoint
from faultscope.sources.log_files import FileRange

# Rows with a null load timestamp are treated as the earliest load.
_LOADED_AT = "coalesce(loaded_at, TIMESTAMP_NTZ '1970-01-01')"
_DELIVERY_DATE = f"date({_LOADED_AT})"

# LoadWatermark fields keyed by delivery date, as stored in a table's metadata.
LoadWatermarks = Mapping[str, Sequence]


class LoadWatermark(NamedTuple):
    """A delivery's latest load timestamp, with control totals for its rows up to that time."""

    last_load: str
    rows: int
    requests: int


class DeliveryDiff:
    """The difference between a log and a table's load watermarks.

    ``pending`` holds the new watermark of each delivery with rows to ingest, in date order. Old
    rows may have been removed from the log. However, if ingested loads have grown or changed, the
    affected rows cannot be identified: ``starts_over`` signals a full rebuild, or ``ValueError``
    is raised if the log is incomplete.

    If ``files`` has the per-file :func:`compute_load_totals`, only files with new rows are read.
    """

    def __init__(
        self, log: DataFrame, receipts: LoadWatermarks, files: DataFrame | None = None
    ) -> None:
        self._log = log
        self._taken = {
            day: LoadWatermark(*watermark) for day, watermark in receipts.items()
        }
        loads = compute_load_totals(log, receipts) if files is None else files
        totals = loads.groupBy(
            "day", *named(taken=is_ingested("last_load", receipts))
        ).agg(
            *named(receipt="struct(string(max(last_load)), sum(rows), sum(requests))"),
            *([] if files is None else [FileRange.aggregate()]),
        )
        existing, new, self._files = {}, {}, {}
        for day, ingested, watermark, *bounds in totals.collect():
            (existing if ingested else new)[str(day)] = LoadWatermark(*watermark)
            if bounds and not ingested:
                self._files[str(day)] = FileRange(*bounds[0])

        complete_days = [
            day for day in existing if existing[day].rows >= self._taken[day].rows
        ]
        changed_days = sorted(
            day for day in complete_days if existing[day] != self._taken[day]
        )
        self.starts_over = bool(changed_days)
        if changed_days and len(complete_days) < len(self._taken):
            raise ValueError(
                f"loads of {changed_days[0]} changed after they were stored, and the log no longer"
                " has all stored rows to start over from; build the table in a new folder"
            )
        previous = existing if changed_days else self._taken
        days = sorted({*existing, *new} if changed_days else new)
        self.pending = {
            day: _merge_watermarks(previous.get(day), new.get(day)) for day in days
        }
        if changed_days:
            self._taken, self._files = {}, {}

    def rows(self, days: Collection[str]) -> DataFrame:
        """Return the rows not yet ingested for the given deliveries, up to their new watermarks.

        Later loads, from files that arrived after the file listing, are left for the next run.
        """
        days = [day for day in self.pending if day in days]
        if not days:
            return self._log.limit(0)
        log = self._log
        if self._files:
            log = FileRange.around(self._files[day] for day in days).read(log)
        low_watermarks = {day: self._taken[day] for day in days if day in self._taken}
        high_watermarks = {day: self.pending[day] for day in days}
        return log.filter(
            f"{is_ingested(_LOADED_AT, high_watermarks)} AND NOT {is_ingested(_LOADED_AT, low_watermarks)}"
        )

    def set_aside(self, after: str) -> None:
        """Checkpoint the pending deliveries after the given day to avoid one scan per delivery."""
        later_days = [day for day in self.pending if day > after]
        if len(later_days) > 1:
            self._log, self._files = checkpoint(self.rows(later_days)), {}

    def receipts(self, through: str | None = None) -> dict[str, LoadWatermark]:
        """Return the watermarks after ingesting pending deliveries, up to ``through`` if given."""
        ingested_days = (
            day for day in self.pending if through is None or day <= through
        )
        return self._taken | {day: self.pending[day] for day in ingested_days}


def compute_load_totals(
    log: DataFrame, receipts: LoadWatermarks, **also_by: str
) -> DataFrame:
    """Total each delivery's ingested and new rows separately, reading only two log columns."""
    groups = log.groupBy(
        *named(day=_DELIVERY_DATE, taken=is_ingested(_LOADED_AT, receipts), **also_by)
    )
    return groups.agg(
        *named(
            first_load=f"min({_LOADED_AT})",
            last_load=f"max({_LOADED_AT})",
            rows="count(*)",
            requests="coalesce(sum(request_count), 0)",
        )
    ).drop("taken")


def is_ingested(loaded_at: str, receipts: LoadWatermarks) -> str:
    """Build a SQL predicate for whether ``loaded_at`` is at or before its delivery's watermark.

    Timestamps after the latest watermark skip the map lookup.
    """
    if not receipts:
        return "false"
    last_loads = {
        day: LoadWatermark(*watermark).last_load for day, watermark in receipts.items()
    }
    map_entries = ", ".join(
        f"DATE '{day}', TIMESTAMP_NTZ '{ts}'" for day, ts in last_loads.items()
    )
    in_range = f"{loaded_at} <= TIMESTAMP_NTZ '{max(last_loads.values())}'"
    return f"coalesce({in_range} AND {loaded_at} <= map({map_entries})[date({loaded_at})], false)"


def split_days_into_batches(days: Collection[str], num_recent: int) -> list[list[str]]:
    """Return one batch of older days, then one batch for each of the last ``num_recent`` days."""
    days, num_older = sorted(days), max(len(days) - num_recent, 0)
    return [
        batch
        for batch in [days[:num_older], *([day] for day in days[num_older:])]
        if batch
    ]


def _merge_watermarks(*watermarks: LoadWatermark | None) -> LoadWatermark:
    last_loads, row_counts, request_counts = zip(*filter(None, watermarks), strict=True)
    return LoadWatermark(max(last_loads), sum(row_counts), sum(request_counts))
