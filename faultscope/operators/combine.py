"""Union and join helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "log_name"
) -> DataFrame:
    """Union DataFrames, adding each one's name as the leading column ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_group_aggregate(
    df: DataFrame, keys: Sequence[str], output_col: str, agg_expr: str
) -> DataFrame:
    """Add a group-level aggregate to each row. The keys must not be null.

    A window would sort a whole group in one task. This uses map-side aggregation instead, and
    adaptive query execution can split the join for a skewed group.
    """
    return df.join(df.groupBy(*keys).agg(*named(**{output_col: agg_expr})), list(keys))


def with_variant_aggregate(
    df: DataFrame, variant_col: str, output_col: str, agg_expr: str
) -> DataFrame:
    """Add an aggregate over all rows with the same ``variant_col`` value to each row.

    The caller enumerates the variants, so the broadcast table does not grow with the data.
    """
    aggregates = df.groupBy(variant_col).agg(*named(**{output_col: agg_expr}))
    return df.join(F.broadcast(aggregates), variant_col)


def with_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Rank rows by ``value_col`` in descending order, with ties sharing a rank.

    Only the row counts per distinct value are sorted in a single task, so this suits
    low-cardinality values such as small counts.
    """
    preceding_count = f"sum(count) OVER (ORDER BY {value_col} DESC) - count"
    ranks = (
        df.groupBy(value_col)
        .count()
        .selectExpr(value_col, f"1 + {preceding_count} AS {output_col}")
    )
    return df.join(ranks, value_col).select(*df.columns, output_col)
