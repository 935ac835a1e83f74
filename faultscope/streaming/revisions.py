"""Incremental updates that recompute and write only the keys affected by a batch."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultscope.functions.arithmetic import sum_columns
from faultscope.runtime import broadcast_if_small, checkpoint_with_aggregates
from faultscope.sinks.table import BatchId, StoredTable


class BatchKeys:
    """The keys affected by a batch, held in ``rows`` with an ``instance`` column; falsy if empty.

    ``totals`` holds the value of each of the ``aggregates`` over those rows.
    """

    def __init__(self, keys: DataFrame, **aggregates: str) -> None:
        bounds = {"first": "min(instance)", "last": "max(instance)"}
        string_cols = ", ".join(
            name for name, dtype in keys.dtypes if dtype == "string"
        )
        size = f"nvl(sum(octet_length(concat_ws('', {string_cols})) + {8 * len(keys.columns)}), 0)"
        self.rows, self.totals = checkpoint_with_aggregates(
            keys, **bounds, bytes=size, **aggregates
        )

    def __bool__(self) -> bool:
        return self.totals["first"] is not None

    def on(
        self, *columns: str, where: str = "true", how: str = "semi"
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that semi-joins on ``columns`` to the keys that satisfy ``where``.

        Tables are sorted by instance, so a batch with few instances skips most of their pages.
        Broadcasting is based on the keys' measured size: Spark estimates them to be about as large
        as their batch, and would shuffle and sort every table joined to them. An 'inner' join also
        adds their columns.
        """
        in_range = F.col("instance").between(self.totals["first"], self.totals["last"])
        keys = broadcast_if_small(self.rows.filter(where), self.totals["bytes"])
        return lambda df: df.filter(in_range).join(keys, list(columns), how)


class ChangelogTable(StoredTable):
    """A table of distinct rows, to which each batch writes only insertions and retractions.

    A retraction is a copy of the row with the opposite ``sign``; the two cancel out on read or
    compaction. A row that is unchanged after recomputation cancels out before it is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._columns = StructType.fromDDL(schema).names
        signed_schema = f"{schema}, sign bigint"
        super().__init__(
            spark, path, signed_schema, partition_by, self._net, sort_by=["instance"]
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        folded: bool = True,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = super().read(partitions, folded, only)
        return df.drop("sign") if folded else df

    def replace(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        partitions: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        super().replace(self._signed(df, 1), batch, partitions, notes)

    def revise(
        self,
        old: DataFrame,
        new: DataFrame,
        batch: BatchId,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Retract ``old`` rows and insert ``new`` ones. ``old`` must be read from this table."""
        self.append(self._signed(old, -1).union(self._signed(new, 1)), batch, notes)

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(*self._columns, f"{sign}L AS sign")

    def _net(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._columns).agg(*sum_columns("sign")).filter("sign != 0")
