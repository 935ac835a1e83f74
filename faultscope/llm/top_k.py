"""Exact top-k search by inner product, with cover trees over both queries and data.

The top levels of a cover tree, built on a sample of both sides, partition the space into cells.
Neighbouring cells are packed into blocks of bounded size, and each block is indexed by its own tree.
Each query block first searches the data sample to get lower bounds on its k-th scores. It is then
joined only with data blocks that have a cell whose covering radius allows reaching those bounds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from faultscope.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    with_arrow_columns,
)
from faultscope.llm.cover_tree import (
    OVERFLOW_MESSAGE,
    UNDERFLOW_SCORE,
    CoverTree,
    DualTreeSearch,
    find_nearest_centres,
    select_top_centres,
)
from faultscope.llm.frames import hash_bucket, long_array
from faultscope.runtime import materialize, run_concurrently

QUERY_BLOCK_SIZE = 8192
DATA_BLOCK_SIZE = 16384
# These two limits bound everything collected or broadcast: the cells and a sample of each side.
MAX_CELLS = 2048
SAMPLE_PER_CELL = 16

_CELLS_PER_BLOCK = 4
_MIN_CELLS = 64


@dataclass(frozen=True, eq=False)
class SearchPlan:
    """The query and data trees, and the ``pairs`` of ``query_block`` and ``data_block`` to join.

    ``meetings`` is the number of block pairs to join, and ``pruned`` is the number skipped.
    """

    query_trees: DataFrame
    data_trees: DataFrame
    pairs: DataFrame
    meetings: int
    pruned: int


def quantize(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x), or to null if it is not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    query_block: int = QUERY_BLOCK_SIZE,
    data_block: int = DATA_BLOCK_SIZE,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``id_col`` and ``score`` for each query's top k rows.

    Ids and components are integers (see :func:`quantize`), so scores and ties are exact. Ties are
    broken by ascending id, and a query with fewer than ``k`` candidates returns them all. Vectors
    may have any length; 64-bit overflow is an error only if that score belongs in the result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows are
    deduplicated, and different queries with the same id share one ranking. If either input is
    empty, so is the result. No other columns are read or returned.
    """
    inputs = (df.select(id_col, vector_col) for df in (queries, data))
    plan = plan_search(*inputs, k, skip_own_id, query_block, data_block)
    # Set the partition count, or Spark would coalesce these few but expensive rows into one task.
    num_partitions = max(
        1,
        min(4 * plan.meetings, 16 * data.sparkSession.sparkContext.defaultParallelism),
    )
    join_keys = ["query_block", "data_block"]
    candidate_blocks = plan.pairs.groupBy("data_block").agg(
        F.collect_list("query_block").alias("partners")
    )
    query_side = plan.query_trees.withColumn("data_block", F.explode("partners"))
    data_side = plan.data_trees.join(candidate_blocks, "data_block")
    data_side = data_side.withColumn("query_block", F.explode("partners")).repartition(
        num_partitions, *join_keys
    )
    block_pairs = (
        query_side.repartition(num_partitions, *join_keys)
        .hint("merge")
        .join(data_side, join_keys)
    )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *serialized_trees, kth_scores in zip(*batch.columns, strict=True):
                trees = (
                    CoverTree.from_bytes(tree.as_py()) for tree in serialized_trees
                )
                top_hits = DualTreeSearch(
                    *trees, k, skip_own_id, kth_scores.values.to_numpy()
                ).run()
                yield pa.record_batch(list(top_hits), ["query_id", "id", "score"])

    block_pairs = block_pairs.select("queries", "data", "kth_scores")
    hits = block_pairs.mapInArrow(
        search_block_pairs, "query_id bigint, id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
    score = F.when(
        hits.score == UNDERFLOW_SCORE, F.raise_error(OVERFLOW_MESSAGE)
    ).otherwise(hits.score)
    return ranked.select(
        "query_id", "rank", F.col("id").alias(id_col), score.alias("score")
    )


def plan_search(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own_id: bool = True,
    query_block: int = QUERY_BLOCK_SIZE,
    data_block: int = DATA_BLOCK_SIZE,
) -> SearchPlan:
    """Index two (id, vector) tables and prune block pairs that cannot contribute to the top k."""
    spark = data.sparkSession
    limit_arrow_batch_size(spark)
    query_set, data_set = run_concurrently(
        spark,
        lambda: _VectorSet(queries, query_block),
        lambda: _VectorSet(data, data_block),
    )
    num_cells = min(
        MAX_CELLS,
        max(_MIN_CELLS, _CELLS_PER_BLOCK * max(query_set.blocks, data_set.blocks)),
    )
    samples = [
        side.sample(num_cells * SAMPLE_PER_CELL) for side in (query_set, data_set)
    ]
    centres = select_top_centres(
        _points(pa.concat_tables(samples)["vector"].combine_chunks()), num_cells
    )
    (query_trees, _, _), (data_trees, data_offsets, radii) = run_concurrently(
        spark, lambda: query_set.index(centres), lambda: data_set.index(centres)
    )
    nonempty = np.flatnonzero(np.diff(data_offsets))
    block_ranges = (
        np.column_stack((data_offsets[nonempty], data_offsets[nonempty + 1] - 1))
        // data_block
    )
    sample_tree = _build_tree(samples[1]) if data_set.count else None
    broadcast_index = spark.sparkContext.broadcast(
        (sample_tree, centres[nonempty], radii[nonempty], block_ranges)
    )

    def find_candidate_blocks(trees: pa.Array) -> tuple[list, list]:
        sample, cell_centres, cell_radii, cell_block_ranges = broadcast_index.value
        kth_scores, candidate_blocks = [], []
        for serialized_tree in trees.to_pylist():
            search = DualTreeSearch(
                CoverTree.from_bytes(serialized_tree), sample, k, skip_own_id
            )
            search.run()
            first, last = cell_block_ranges[
                search.may_reach(cell_centres, cell_radii)
            ].T
            kth_scores.append(search.kth_scores)
            candidate_blocks.append(np.unique(concat_ranges(first, last + 1)))
        return kth_scores, candidate_blocks

    query_trees = query_trees.toDF("query_block", "queries").filter(
        F.lit(data_set.count > 0)
    )
    schema = "kth_scores array<bigint>, partners array<bigint>"
    seeded_trees = with_arrow_columns(
        query_trees, find_candidate_blocks, schema, F.col("queries")
    )
    seeded_trees, stats = materialize(
        seeded_trees, meetings="coalesce(sum(size(partners)), 0)"
    )
    return SearchPlan(
        seeded_trees,
        data_trees.toDF("data_block", "data"),
        seeded_trees.select("query_block", F.explode("partners").alias("data_block")),
        stats["meetings"],
        stats["rows"] * data_set.blocks - stats["meetings"],
    )


class _VectorSet:
    """Deduplicated query or data vectors, excluding rows that contain nulls."""

    def __init__(self, rows: DataFrame, block_size: int) -> None:
        if not isinstance(rows.schema[1].dataType.elementType, IntegralType):
            raise TypeError(f"{rows.columns[1]} must hold integers: see quantize")
        vectors = rows.toDF("id", "v").selectExpr(
            "bigint(id) id", "v::ARRAY<BIGINT> AS vector"
        )
        valid_vectors = vectors.filter(
            "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
        ).distinct()
        self._vectors, stats = materialize(valid_vectors)
        self._block_size = block_size
        self.count = stats["rows"]
        self.blocks = math.ceil(self.count / block_size)

    def sample(self, size: int) -> pa.Table:
        sampled = self._vectors.filter(
            hash_bucket(self.count // size + 1, "id", "vector") == 0
        )
        return sampled.orderBy(F.xxhash64("vector", "id")).limit(size).toArrow()

    def index(self, centres: np.ndarray) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Return one tree per block, along with each cell's row offset and radius.

        Rows are hashed to positions in their cell's range, so a skewed cell spans multiple blocks.
        """
        broadcast_centres = self._vectors.sparkSession.sparkContext.broadcast(centres)
        assigned = with_arrow_columns(
            self._vectors,
            lambda vectors: find_nearest_centres(
                _points(vectors), broadcast_centres.value
            ),
            "cell int, distance double",
            F.col("vector"),
        )
        counts = np.zeros(len(centres), np.int64)
        radii = np.zeros(len(centres))
        cell_stats = assigned.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, count, radius in cell_stats.collect():
            counts[cell], radii[cell] = count, radius
        offsets = lengths_to_offsets(counts)
        start, count = (
            long_array(values.tolist())[assigned.cell] for values in (offsets, counts)
        )
        position = start + F.pmod(F.xxhash64("vector", "id"), count)
        block_rows = assigned.select(
            F.floor(position / self._block_size).alias("block"), "id", "vector"
        )
        trees = block_rows.groupBy("block").applyInArrow(
            _build_serialized_tree, "block bigint, tree binary"
        )
        return trees, offsets, radii


def _points(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    points = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    points[np.arange(points.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return points


def _build_tree(rows: pa.Table) -> CoverTree:
    return CoverTree.build(
        rows["id"].to_numpy(), _points(rows["vector"].combine_chunks())
    )


def _build_serialized_tree(block: pa.Table) -> pa.Table:
    return pa.table(
        {"block": block["block"][:1], "tree": [_build_tree(block).to_bytes()]}
    )
