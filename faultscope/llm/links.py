"""Group linked documents into connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.frames import salted_left_join
from faultscope.operators.components import connected_components
from faultscope.runtime import materialize

EDGES_PER_BLOCK = 2**20


def find_connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` in the bigint edge list ``(a, b)`` to a representative ``component`` node.

    Each partition of about ``edges_per_block`` edges is first contracted locally to star graphs.
    The iterative joins that follow are only needed to merge components that span partitions.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = (
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
            yield pa.record_batch(
                list(find_component_min_nodes(*endpoints)), ["a", "b"]
            )

    edges, metrics = materialize(edges)
    num_partitions = max(1, math.ceil(metrics["rows"] / edges_per_block))
    star_edges = edges.repartition(num_partitions).mapInArrow(
        contract_partition, "a bigint, b bigint"
    )
    components = (
        star_edges.toDF("node", "component")
        if num_partitions == 1
        else connected_components(star_edges)
    )
    return materialize(components)[0]


def with_component_id(
    df: DataFrame,
    distinct_keys: DataFrame,
    components: DataFrame,
    key_col: str,
    node_col: str,
) -> DataFrame:
    """Add ``component_id``, the minimum ``id`` across a row's key and all connected keys.

    ``distinct_keys`` holds each key's node, minimum ``id`` and number of ``copies``. Only linked or
    duplicated keys are looked up, and the joins are salted so that large components and heavily
    duplicated keys do not cause skew.
    """
    members = distinct_keys.join(
        components.toDF(node_col, "component"), node_col, "left"
    )
    members = members.filter("copies > 1 OR component IS NOT NULL")
    members, _ = materialize(
        members.selectExpr(key_col, "id", f"nvl(component, {node_col}) AS component")
    )
    min_ids = members.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = salted_left_join(members, min_ids, "component", F.col(key_col)).select(
        key_col, "component_id"
    )
    labelled_df = salted_left_join(df, labels, key_col, F.col("id"))
    return labelled_df.withColumn("component_id", F.coalesce("component_id", "id"))


def find_component_min_nodes(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return nodes, nodes[parent]
