"""Near-duplicate detection using SimHash fingerprints and BK-trees.

1. Compute a 64-bit fingerprint for each text and deduplicate the fingerprints.
2. Fingerprints within Hamming distance ``radius`` match on one of ``radius`` + 1 bit blocks, so
   assign each to one cell per block. Split oversized cells the same way on their remaining bits.
3. Pack the cells into shards and join each shard's BK-tree to all of its probe blocks.
4. Reduce the resulting edges to a spanning forest, whose connected components are the groups.
"""

import math
from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.batches import limit_arrow_batch_size, with_arrow_columns
from faultscope.llm.bk_tree import BKTree
from faultscope.llm.frames import (
    hash_bucket,
    long_array,
    temp_column_name,
    sanitize_text,
)
from faultscope.llm.links import (
    find_component_min_nodes,
    find_connected_components,
    with_component_id,
)
from faultscope.operators.combine import union_all
from faultscope.runtime import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
SHARD_SIZE = 4096
MAX_BROADCAST_NODES = 2**16

_PROBE_BLOCKS = 4
_SHINGLE_BATCH_SIZE = 2**15


def with_simhash(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the SimHash of each full text.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in over half
    of the shingles' XXH64 hashes, including duplicates. A text shorter than ``shingle_words`` is a
    single shingle, and one that is null or has no words gets the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    texts = sanitize_text(text_col).cast("binary")
    return with_arrow_columns(docs, compute_fingerprints, "fingerprint bigint", texts)


def find_simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return ``id_col``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the minimum id in the row's connected component, where edges join
    fingerprints within Hamming distance ``radius``. Texts without words form an ordinary group.
    Rows with a null id still connect other rows, but ``component_id`` is null only if every id in
    the group is. No other column is read or returned.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fingerprinted, _ = materialize(
        with_simhash(texts, "text", shingle_words).drop("text")
    )
    agg_exprs = (F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct, _ = materialize(fingerprinted.groupBy("fingerprint").agg(*agg_exprs))

    components = find_connected_components(
        find_near_duplicate_edges(distinct.select("fingerprint"), radius)
    )
    labelled = with_component_id(
        fingerprinted, distinct, components, "fingerprint", "fingerprint"
    )
    return labelled.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_simhash_groups`.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by text hash, and
    among rows with the same id and text, an arbitrary one is kept.

    Only the keys of the rows to drop are joined to the texts. The texts are therefore not shuffled
    if Spark can broadcast the materialized keys and there are no duplicate rows; otherwise they are
    shuffled once.
    """
    key_col = temp_column_name()
    row_key = F.struct(
        F.col(id_col).isNull().alias("is_null"),
        F.col(id_col).alias("id"),
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )
    # Materialized keys are read back as nullable. A cast in the join would shuffle the texts twice.
    nullable_key_type = docs.select(row_key).schema[0].dataType.toNullable()
    keyed = docs.withColumn(key_col, row_key.cast(nullable_key_type))
    groups = find_simhash_groups(keyed, key_col, text_col, shingle_words, radius)
    key_counts = groups.groupBy(
        key_col, (F.col(key_col) != F.col("component_id")).alias("goes")
    ).count()
    duplicate_keys, metrics = materialize(
        key_counts.filter("goes OR count > 1"), repeated="count_if(count > 1)"
    )
    if metrics["repeated"]:
        keyed = keyed.dropDuplicates([key_col])
    return keyed.join(duplicate_keys.filter("goes"), key_col, "left_anti").drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect any two distinct fingerprints within ``radius`` bits.

    A shard has about ``shard_size`` nodes of 16 bytes each. Trees are broadcast to all executors if
    they total at most ``max_broadcast_nodes``. Above that, each tree is sent only to the tasks that
    probe it, so the broadcast size does not grow with the corpus.
    """
    if not 0 <= radius <= 7 or shard_size < 2 ** (radius + 1):
        raise ValueError(
            "radius must be from 0 to 7, and shard_size at least 2 ** (radius + 1)"
        )
    limit_arrow_batch_size(fingerprints.sparkSession)
    members, num_members = _assign_cells(fingerprints, radius, shard_size)
    shard = hash_bucket(
        max(1, math.ceil(num_members / shard_size)), "mask", "bits"
    ).alias("shard")
    fingerprint_set = F.collect_set("fingerprint")

    trees = members.groupBy(shard).agg(fingerprint_set.alias("members"))
    schema = "nodes array<bigint>, edges array<bigint>"
    trees = with_arrow_columns(trees, _build_trees, schema, F.col("members")).drop(
        "members"
    )
    trees = trees.hint("broadcast" if num_members <= max_broadcast_nodes else "merge")
    probe_block = hash_bucket(_PROBE_BLOCKS, "fingerprint")
    probes = members.groupBy(shard, probe_block).agg(fingerprint_set.alias("probes"))

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                nodes, edges, probe_block = (array.values.to_numpy() for array in row)
                a, b = find_component_min_nodes(
                    *BKTree(nodes, edges).within(probe_block, radius)
                )
                yield pa.record_batch({"a": a[a != b], "b": b[a != b]})

    search_inputs = probes.join(trees, "shard").select("nodes", "edges", "probes")
    return search_inputs.mapInArrow(search_trees, "a bigint, b bigint")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _assign_cells(
    fingerprints: DataFrame, radius: int, max_size: int
) -> tuple[DataFrame, int]:
    """Assign fingerprints to ``(mask, bits)`` cells of 2 to ``max_size`` members.

    Returns the assignments and their count. Every pair within ``radius`` bits shares a cell.
    Fingerprints are distinct, so a cell with n unmasked bits has at most 2 ** n members and
    splitting terminates, after at most four levels with the defaults.
    """
    pending, masks = fingerprints.withColumn("mask", F.lit(0).cast("long")), {0}
    assignments, num_members = [], 0
    while True:
        refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
        masks = {mask for children in refined_masks.values() for mask in children}
        mask_lookup = F.map_from_arrays(
            long_array(refined_masks), F.array(*map(long_array, refined_masks.values()))
        )
        members = pending.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        members = members.withColumn("bits", F.expr("fingerprint & mask"))
        cells, metrics = materialize(
            members.groupBy("mask", "bits").count().filter("count > 1"),
            crowded=f"count_if(count > {max_size})",
            settled=f"coalesce(sum(if(count <= {max_size}, count, 0)), 0)",
        )
        assignments.append(
            members.join(
                cells.filter(f"count <= {max_size}"), ["mask", "bits"], "left_semi"
            )
        )
        num_members += metrics["settled"]
        if not metrics["crowded"]:
            return union_all(assignments), num_members
        pending = members.join(
            cells.filter(f"count > {max_size}"), ["mask", "bits"], "left_semi"
        )
        pending, _ = materialize(pending)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Extend a signed 64-bit mask by each of ``radius`` + 1 disjoint blocks of its unset bits."""
    unset_bits = [
        -(2**63) if bit == 63 else 2**bit for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]


def _build_trees(shards: pa.ListArray) -> tuple[list, list]:
    trees = [BKTree.build(members.values.to_numpy()) for members in shards]
    return [tree.nodes for tree in trees], [tree.edges for tree in trees]
