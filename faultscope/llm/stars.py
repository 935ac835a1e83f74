"""Generate candidate edges as star graphs within MinHash buckets.

Each bucket is split into tiles of bounded size, and each tile is one row processed by one task.
A pair is pruned if the outlines (sketches) of its two shingle sets prove that they cannot match.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named
from faultscope.llm.batches import flat_map_rows, with_arrow_columns
from faultscope.llm.shingle_sets import MinHash, Outline, OutlineBatch
from faultscope.runtime import materialize

TILE_SIZE = 256

_TILE_COLUMNS = ["bucket", "tile", "tiles", "smallest"]
_WITNESSES = 8


class _BucketMember(NamedTuple):
    node: int
    outline: Outline
    component: int | None = None
    is_centre: bool = False


def build_initial_stars(
    nodes: DataFrame, rule: MinHash, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Assign each ``node`` in a ``bucket`` to at most one ``centre`` (null if unassigned).

    ``is_open`` marks nodes that may have a match in the bucket not covered by an edge. Nodes that
    are neither assigned nor open are dropped. ``tile`` is the node's tile index, ``tiles`` is the
    bucket's tile count, and ``smallest`` is the size of the bucket's smallest shingle set.
    """
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    size_aggs = named(
        tiles=f"(count(*) - 1) div {tile_size} + 1", smallest="min(n_shingles)"
    )
    buckets = members.groupBy("bucket").agg(
        *size_aggs, *named(is_shared="count(*) > 1")
    )
    buckets, _ = materialize(buckets.filter("is_shared"))
    members = (
        members.drop("n_shingles")
        .join(buckets, "bucket")
        .join(_select_outlines(nodes), "node")
    )
    tiles = members.withColumn(
        "tile", F.expr("pmod(xxhash64(node, bucket), tiles)")
    ).groupBy(_TILE_COLUMNS)
    tiles = tiles.agg(
        *named(members="collect_list(struct(node, n_shingles, parities))")
    )
    schema = (
        "".join(f"{name} long, " for name in (*_TILE_COLUMNS, "node", "centre"))
        + "is_open boolean"
    )
    return flat_map_rows(tiles, partial(_propose_initial_edges, rule), schema)


def drop_isolated_members(
    members: DataFrame, texts: DataFrame, rule: MinHash
) -> DataFrame:
    """Drop members of large buckets that provably have no match in their bucket.

    A shared passage or template can fill a bucket with otherwise distinct texts. Shingles unique to
    one member cannot be in any intersection, so counting them once avoids an all-pairs comparison.
    """

    def hash_shingles(batch: pa.Array) -> list[list]:
        return [
            [rule.shingle_hashes(text).view(np.int64) for text in batch.to_pylist()]
        ]

    texts = texts.join(members.select("node").distinct(), "node")
    hashed = with_arrow_columns(
        texts, hash_shingles, "hashes array<bigint>", texts.text
    )
    shingles = hashed.selectExpr(
        "node", "size(hashes) size", "explode(hashes) hash"
    ).groupBy("hash")
    shingles = shingles.agg(
        *named(node="min(node)", size="min(size)", holders="count(*)")
    )
    unique_counts, _ = materialize(
        shingles.filter("holders = 1").groupBy("node", "size").count()
    )
    numerator, denominator = rule.ratio
    min_union_size = "count + greatest(size - count, smallest)"
    is_isolated = f"{denominator} * (size - count) < {numerator} * ({min_union_size})"
    unique_counts = unique_counts.withColumnRenamed("node", "holder")
    return members.join(
        unique_counts, F.expr(f"node = holder AND {is_isolated}"), "anti"
    )


def build_additional_stars(
    members: DataFrame,
    nodes: DataFrame,
    rule: MinHash,
    spokes: int | None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build a star around every open member outside its bucket's largest ``component``.

    Per tile, each centre emits its top ``spokes`` candidate edges ``(a, b)`` to other components
    (all of them if None), and ``has_more`` marks truncation. Single-component buckets are skipped.
    """
    buckets = (
        members.groupBy("bucket", "tiles", "component")
        .count()
        .groupBy("bucket", "tiles")
    )
    largest_component = "max(struct(count, component)).component"
    num_centres = "sum(count) - max(count)"
    buckets = buckets.agg(*named(largest=largest_component, others=num_centres)).filter(
        "others > 0"
    )
    buckets, _ = materialize(
        buckets.selectExpr(
            "bucket",
            "explode(sequence(0, tiles - 1)) AS tile",
            "largest",
            f"(others - 1) div {tile_size} + 1 AS groups",
        )
    )
    members = members.join(buckets, ["bucket", "tile"]).join(
        _select_outlines(nodes), "node"
    )
    # Replicate rows so that each group of centres is paired with every tile in its bucket.
    member_replicas = "transform(sequence(0, groups - 1), visitor -> struct(tile, visitor, false visits))"
    centre_replicas = """transform(sequence(0, tiles - 1), host -> struct(
                        host AS tile, pmod(xxhash64(node), groups) AS visitor, true AS visits))"""
    replicated = members.selectExpr(
        "bucket",
        "struct(node, n_shingles, parities, component, component != largest AS is_centre) member",
        f"inline({member_replicas} || if(component != largest, {centre_replicas}, array()))",
    )
    side_filters = {"centres": "visits", "members": "NOT visits"}
    tiles = replicated.groupBy("bucket", "tile", "visitor").agg(
        *named(
            **{
                side: f"collect_list(if({condition}, member, NULL))"
                for side, condition in side_filters.items()
            }
        )
    )
    schema = "bucket long, a long, b long, has_more boolean"
    return flat_map_rows(
        tiles, partial(_propose_additional_edges, rule, spokes), schema
    )


def _propose_initial_edges(rule: MinHash, tile: dict) -> Iterator[tuple]:
    """Assign all possible matches to the most representative member, then repeat on the rest."""

    def may_match(left: _BucketMember, right: _BucketMember) -> bool:
        return rule.leeway(left.outline, right.outline) >= 0

    members = sorted(_unpack_members(tile["members"]))
    sample_outlines = [member.outline for member in members[:_WITNESSES]]
    members.sort(
        key=lambda member: sum(map(member.outline.least_difference, sample_outlines))
    )
    remaining, centre_by_node = members, {}
    while remaining:
        centre, *remaining = remaining
        centre_by_node |= {
            member.node: centre.node
            for member in remaining
            if may_match(centre, member)
        }
        remaining = [
            member for member in remaining if member.node not in centre_by_node
        ]

    # Every pair not yet compared includes a spoke (a member assigned to a centre).
    spokes = [member for member in members if member.node in centre_by_node]
    for member in members:
        node = member.node
        if node in centre_by_node:
            unchecked = (
                other
                for other in members
                if other.node not in (node, centre_by_node[node])
            )
        else:
            unchecked = (
                other for other in spokes if centre_by_node[other.node] != node
            )
        is_open = tile["tiles"] > 1 or any(
            may_match(member, other) for other in unchecked
        )
        if is_open or node in centre_by_node:
            yield *map(tile.get, _TILE_COLUMNS), node, centre_by_node.get(node), is_open


def _propose_additional_edges(
    rule: MinHash, spokes: int | None, tile: dict
) -> Iterator[tuple]:
    members = _unpack_members(tile["members"])
    if not (members and tile["centres"]):
        return
    outlines = OutlineBatch([member.outline for member in members])
    nodes, components, is_centre = np.array(
        [(m.node, m.component, m.is_centre) for m in members]
    ).T
    for centre in _unpack_members(tile["centres"]):
        margins = rule.leeways(centre.outline, outlines)
        # To avoid duplicates, an edge between two centres is emitted by the one with the lower id.
        is_eligible = (components != centre.component) & (
            (is_centre == 0) | (nodes > centre.node)
        )
        candidates = np.flatnonzero(is_eligible & (margins >= 0))
        top_candidates = candidates[
            np.lexsort((nodes[candidates], margins[candidates]))
        ][::-1][:spokes]
        for node in nodes[top_candidates].tolist():
            yield tile["bucket"], centre.node, node, len(candidates) > len(
                top_candidates
            )


def _select_outlines(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "n_shingles", "parities")


def _unpack_members(rows: Iterable[dict]) -> list[_BucketMember]:
    fields = (row.values() for row in rows)
    return [
        _BucketMember(node, Outline.unpack(size, bits), *rest)
        for node, size, bits, *rest in fields
    ]
