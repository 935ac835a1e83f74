"""Exact weighted order statistics for groups of any size.

Sorting a group or using Spark's exact ``percentile`` would shuffle all of its values to one task.
This module refines a histogram instead: each pass finds the bin containing a requested rank, and
the next pass subdivides that bin until it holds a single value. Two passes are usually enough.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named
from faultscope.runtime import LoopState

# Bins are about 1.6% wide, monotonic over all doubles and independent of the data's range.
_LOGARITHMIC_BIN = "signum(value) * floor(log1p(abs(value) * 1024) * 64)"


def compute_order_statistics(
    values_df: DataFrame,
    keys: Sequence[str],
    rank_exprs: Mapping[str, str],
    max_bins: int = 100_000,
) -> DataFrame:
    """Return each group's ``total`` weight and its value at each rank in ``rank_exprs``.

    ``values_df`` must have the key columns, a finite ``value`` and a positive integer ``weight``.
    Each rank is a SQL expression over ``total`` giving a 1-based position in the cumulative weight,
    in ascending order of value.
    """
    if max_bins < 2:
        raise ValueError("a bin cannot be split into fewer than two")
    rank_structs = ", ".join(
        f"struct('{name}' AS name, bigint({rank_expr}) AS rank)"
        for name, rank_expr in rank_exprs.items()
    )
    values_df = values_df.selectExpr("*", f"{_LOGARITHMIC_BIN} AS first_bin")
    bins_df = _build_histogram(values_df, keys, "first_bin")
    bins_df = bins_df.selectExpr(
        "*", f"sum(weight) OVER (PARTITION BY {', '.join(keys)}) AS total"
    )
    search_keys = [*keys, "first_bin", "name", "total"]
    rank_bins_df = _find_bin_at_rank(
        bins_df.selectExpr("*", f"inline(array({rank_structs}))"), search_keys
    )
    finer_bin_expr = f"""if(members <= {max_bins}, value,
                       floor((value - low) / (high - low) * {max_bins})) AS finer_bin"""
    loop_state = LoopState(values_df.sparkSession, "bins")
    while True:
        rank_bins_df, progress = loop_state.replace(
            rank_bins_df, wide="count_if(low < high)"
        )
        if not progress["wide"]:
            break
        candidates_df = values_df.join(
            rank_bins_df.filter("low < high"), [*keys, "first_bin"]
        )
        candidates_df = candidates_df.filter("value BETWEEN low AND high").selectExpr(
            "*", finer_bin_expr
        )
        bins_df = _build_histogram(candidates_df, [*search_keys, "rank"], "finer_bin")
        rank_bins_df = rank_bins_df.filter("low = high").union(
            _find_bin_at_rank(bins_df, search_keys)
        )
    pivot_exprs = {name: f"max(if(name = '{name}', low, NULL))" for name in rank_exprs}
    return rank_bins_df.groupBy(*keys, "total").agg(*named(**pivot_exprs))


def _build_histogram(
    values_df: DataFrame, group_keys: Sequence[str], bin_column: str
) -> DataFrame:
    bins_df = values_df.groupBy(*group_keys, bin_column).agg(
        *named(
            weight="sum(weight)",
            members="count(*)",
            low="min(value)",
            high="max(value)",
        )
    )
    cumulative_weight_expr = (
        f"sum(weight) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY {bin_column})"
    )
    return bins_df.selectExpr("*", f"{cumulative_weight_expr} - weight AS weight_below")


def _find_bin_at_rank(bins_df: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    rank_bins_df = bins_df.filter("rank - weight_below BETWEEN 1 AND weight")
    return rank_bins_df.selectExpr(
        *search_keys, "rank - weight_below AS rank", "members", "low", "high"
    )
