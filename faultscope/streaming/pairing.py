"""Match server errors in the PFE log to those in the Simple log within a time tolerance."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.functions.clock import epoch_minutes
from faultscope.operators.combine import union_all
from faultscope.operators.prepare import union_clean_logs
from faultscope.runtime import checkpoint
from faultscope.settings import SERVER_ERROR_STATUS
from faultscope.sinks.table import BatchId
from faultscope.streaming.job import StreamJob
from faultscope.streaming.revisions import BatchKeys

TOLERANCE_MINUTES = 5

_TOLERANCE_INTERVAL = f"INTERVAL {TOLERANCE_MINUTES} MINUTES"
_TIME_BIN = f"{epoch_minutes('ts')} div {TOLERANCE_MINUTES}"
_JOIN_KEYS = ("dc", "instance", "request_type")
_EVENT_KEY_SCHEMA = (
    "dc string, instance string, request_type string, ts timestamp_ntz, log_date date"
)


def pair_errors(errors: DataFrame) -> DataFrame:
    """For each PFE timestamp, sum the Simple errors with the same join keys within the tolerance.

    A range join would be quadratic during an error burst. Instead, each PFE timestamp looks up the
    cumulative sums of Simple errors at both ends of its range and takes the difference. The sums
    run in descending time order, so the start of the range also finds the earliest match. They are
    partitioned into short time blocks to spread a hot key over many tasks.
    """

    def block_id(ts_expr: str) -> str:
        return f"{epoch_minutes(ts_expr)} div {3 * TOLERANCE_MINUTES}"

    start = f"ts - {_TOLERANCE_INTERVAL}"
    end = f"ts + {_TOLERANCE_INTERVAL}"
    simple_errors = errors.filter("log_name = 'simple'").selectExpr(
        *_JOIN_KEYS,
        f"explode(sequence({block_id(start)}, {block_id(end)})) AS block",
        "ts AS moment",
        "'partner' AS role",
        "row_count AS partner_rows",
        "errors AS partner_errors",
    )
    pfe_bounds = errors.filter("log_name = 'pfe'").selectExpr(
        "*",
        f"{block_id('ts')} AS block",
        f"stack(2, {end}, 'end', {start}, 'start') AS (moment, role)",
    )
    # Timestamp ties sort by role as end, partner, start, which makes both bounds inclusive.
    desc_window = (
        f"OVER (PARTITION BY {', '.join(_JOIN_KEYS)}, block ORDER BY moment DESC, role)"
    )
    sign = "if(role = 'start', 1, -1)"
    running_totals = union_all([simple_errors, pfe_bounds]).selectExpr(
        "*",
        f"{sign} * coalesce(sum(partner_rows) {desc_window}, 0) AS rows_read",
        f"{sign} * coalesce(sum(partner_errors) {desc_window}, 0) AS errors_read",
        f"min(if(role = 'partner', moment, NULL)) {desc_window} AS next_partner",
    )
    pairs = running_totals.filter("role != 'partner'").groupBy(
        *_JOIN_KEYS, "block", "ts", "log_date"
    )
    return pairs.agg(
        *named(pfe_errors="max(errors)"),
        *sum_columns(partner_rows="rows_read", partner_errors="errors_read"),
        *named(first_partner_ts=f"min(if(next_partner <= {end}, next_partner, NULL))"),
    ).drop("block")


class PairingJob(StreamJob):
    """Stores the server errors from both logs and their matched pairs.

    Each batch recomputes only the pairs with the same join keys within a few minutes of its errors.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        error_schema = (
            f"{_EVENT_KEY_SCHEMA}, log_name string, row_count bigint, errors bigint"
        )
        pair_schema = (
            "pfe_errors bigint, partner_rows bigint, partner_errors bigint,"
            " first_partner_ts timestamp_ntz"
        )
        self.errors = self._table(
            "errors", error_schema, ["log_date"], _aggregate_errors, ["instance"]
        )
        self.pairs = self._revised(
            "pairs", f"{_EVENT_KEY_SCHEMA}, {pair_schema}", ["log_date"]
        )

    def prepare(self, pfe: DataFrame, simple: DataFrame) -> DataFrame:
        logs = union_clean_logs({"pfe": pfe, "simple": simple})
        server_errors = logs.filter(f"status >= {SERVER_ERROR_STATUS}")
        return server_errors.selectExpr(
            *_JOIN_KEYS,
            "ts",
            "log_date",
            "log_name",
            "1L AS row_count",
            "request_count AS errors",
        )

    def apply(self, df: DataFrame, batch: BatchId) -> None:
        # Server errors are a small fraction of a batch, so checkpoint them to filter only once.
        df = checkpoint(df)
        self.errors.append(df, batch)
        if not (keys := BatchKeys(_get_neighboring_bins(df))):
            return

        def within_bins(max_distance: int) -> Callable[[DataFrame], DataFrame]:
            key_filter = keys.on(
                *_JOIN_KEYS, "slot", where=f"distance <= {max_distance}"
            )
            return lambda df: key_filter(
                df.selectExpr("*", f"{_TIME_BIN} AS slot")
            ).drop("slot")

        # An error affects pairs up to one bin away, and their matches can be up to two bins away.
        days = self.errors.partitions_of(keys.rows)
        pairs = pair_errors(self.errors.read(days, only=within_bins(2))).transform(
            within_bins(1)
        )
        self.pairs.revise(self.pairs.read(days, only=within_bins(1)), pairs, batch)

    def result(self) -> DataFrame:
        return self.pairs.read().drop("log_date")


def _get_neighboring_bins(errors: DataFrame) -> DataFrame:
    """Return the time bins within two bins of an error, per join key, with their ``distance``."""
    offsets = errors.selectExpr(*_JOIN_KEYS, "ts", "explode(sequence(-2, 2)) AS step")
    shifted = offsets.selectExpr(
        *_JOIN_KEYS, "step", f"ts + step * {_TOLERANCE_INTERVAL} AS ts"
    )
    bins = shifted.groupBy(*_JOIN_KEYS, *named(slot=_TIME_BIN, log_date="date(ts)"))
    return bins.agg(*named(distance="min(abs(step))"))


def _aggregate_errors(errors: DataFrame) -> DataFrame:
    return errors.groupBy(*_JOIN_KEYS, "ts", "log_date", "log_name").agg(
        *sum_columns("row_count", "errors")
    )
