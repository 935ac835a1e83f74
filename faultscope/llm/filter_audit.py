"""Audit what each filter in a cleaning pipeline removes under every possible filter order.

Documents are scanned once to compute a bitmask of the filters each one fails. The mask counts form
one decision diagram per part, and every order is evaluated on that diagram without another scan.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.batches import flat_map_rows
from faultscope.llm.decision_diagram import DecisionDiagram, Weight
from faultscope.llm.frames import temp_column_name

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    docs_df: DataFrame,
    fail_conditions: Mapping[str, Column],
    part_col: str = "source",
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
    orders: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``fail_conditions`` maps each filter name to a predicate that is true for failing documents.
    ``filter_order`` is the filter names joined by ``separator``. Evaluating all orders of n filters
    produces n * n! rows per part, so for long pipelines pass only the ``orders`` of interest;
    duplicate orders are ignored. Each row reports these document counts for its part:

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: documents that fail this filter but were removed by an earlier step;
    - ``unique_fails``: documents that fail only this filter;
    - one column per entry in ``losses``: documents removed at this step that match the condition;
    - ``shapley``: documents removed by this filter, summed over the orders. Dividing by the number
      of orders gives the exact Shapley value for all orders, or an estimate for a random sample.

    Null conditions are treated as false, and a null part as the empty string. Duplicate rows are
    counted separately, empty input produces empty output, and no other columns are read. Map-side
    aggregation reduces each part, regardless of size, to one row per combination of failed filters.
    """
    if not fail_conditions:
        raise ValueError("name at least one filter")
    filter_names, losses = list(fail_conditions), losses or {}
    order_indices = None if orders is None else _orders_to_indices(orders, filter_names)
    mask = F.concat(
        *(
            F.when(fail_conditions[name], "1").otherwise("0")
            for name in reversed(filter_names)
        )
    )
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    weight = F.array(F.count("*"), *map(F.count_if, losses.values()))
    mask_counts_df = docs_df.groupBy(part.alias("part"), mask.alias("mask")).agg(
        weight.alias("weight")
    )
    parts_df = mask_counts_df.groupBy("part").agg(
        F.collect_list(F.struct("mask", "weight")).alias("masks")
    )

    def audit_part(row: dict) -> Iterator[tuple]:
        weights = {int(entry["mask"], 2): entry["weight"] for entry in row["masks"]}
        return (
            (row["part"], *step)
            for step in _iter_audit_rows(
                weights, filter_names, separator, order_indices
            )
        )

    counts_ddl = ", ".join(
        f"`{name}` bigint" for name in (*_COUNT_COLUMNS, *losses, "shapley")
    )
    return flat_map_rows(
        parts_df,
        audit_part,
        f"part string, filter_order string, step int, {counts_ddl}",
    )


def with_duplicate_flag(
    df: DataFrame, content_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Add or replace ``is_repeat``, which is true if a row with a smaller id has the same content.

    Null contents compare equal. Rows that share the minimum id or have a null id are not flagged.
    The join key combines content and id, so heavily duplicated content does not create a hot key.
    """
    join_key = temp_column_name()
    is_first_col = temp_column_name()
    keyed_df = df.withColumn(
        join_key, F.struct(F.col(content_col).alias("c"), F.col(id_col).alias("i"))
    )
    min_ids_df = (
        keyed_df.filter(F.col(id_col).isNotNull())
        .groupBy(content_col)
        .agg(F.min(id_col))
    )
    min_ids_df = min_ids_df.toDF("c", "i").select(
        F.struct("*").alias(join_key), F.lit(True).alias(is_first_col)
    )
    is_duplicate = F.col(id_col).isNotNull() & F.col(is_first_col).isNull()
    return (
        keyed_df.join(min_ids_df, join_key, "left")
        .withColumn("is_repeat", is_duplicate)
        .drop(join_key, is_first_col)
    )


def _orders_to_indices(
    orders: Iterable[Sequence[str]], filter_names: list[str]
) -> list[list[int]]:
    distinct_orders = list(dict.fromkeys(map(tuple, orders)))
    if any(sorted(order) != sorted(filter_names) for order in distinct_orders):
        raise ValueError(f"an order must name each of {filter_names} once")
    return [list(map(filter_names.index, order)) for order in distinct_orders]


def _iter_audit_rows(
    weights: Mapping[int, Weight],
    filter_names: list[str],
    separator: str,
    orders: list[list[int]] | None,
) -> Iterator[tuple]:
    """Make two passes over the orders: sum removals per filter, then yield rows with those totals."""
    diagram = DecisionDiagram(weights, len(filter_names))
    bits = [2**filter_idx for filter_idx in range(len(filter_names))]
    iter_paths = (
        diagram.paths_of_all_orders
        if orders is None
        else partial(diagram.paths_of, orders)
    )
    doc_counts = Counter({mask: weight[0] for mask, weight in weights.items()})
    fail_counts = [
        sum(count for mask, count in doc_counts.items() if mask & bit) for bit in bits
    ]
    shapley = Counter()
    for path in iter_paths():
        shapley.update({filter_idx: removed[0] for filter_idx, _, removed in path})
    for path in iter_paths():
        order = separator.join(filter_names[filter_idx] for filter_idx, _, _ in path)
        for step, (filter_idx, (kept, *_), (removed, *loss_counts)) in enumerate(
            path, 1
        ):
            overlap_counts = (
                fail_counts[filter_idx] - removed,
                doc_counts[bits[filter_idx]],
            )
            yield order, step, kept, removed, *overlap_counts, *loss_counts, shapley[
                filter_idx
            ]
