"""A Merkle manifest of a dataset: one root hash, and an inclusion proof (witness) per record.

Each source has its own tree, and the source subroots form a top-level tree. A tree's leaves are
split into aligned blocks, and a task hashes each block by appending its leaves to an empty Merkle
frontier. Block roots are combined the same way, tier by tier, until one root remains. A leaf's
proof is its path within the block followed by the proof of the block's root. New records are
appended incrementally, reusing the stored roots of full blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named
from faultscope.llm.batches import with_arrow_columns
from faultscope.llm.frames import salted_left_join
from faultscope.llm.ranking import with_group_index
from faultscope.llm.witnesses import build_tree
from faultscope.operators.combine import union_all
from faultscope.runtime import materialize

ARITY = 16
BLOCK_HEIGHT = 3
PROOF_TYPE = "array<struct<left: string, right: string>>"

_PROOF_BATCH_SIZE = 256


@dataclass(frozen=True)
class ManifestSpec:
    """The columns a manifest commits to and the shape of its trees."""

    fields: Sequence[str]
    source_col: str
    id_col: str
    keep: Sequence[str]
    arity: int
    block_height: int

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError("arity must be at least 2, and block_height at least 1")

    @property
    def block_size(self) -> int:
        """The number of nodes in a full block."""
        return self.arity**self.block_height

    @property
    def leaf_id(self) -> Column:
        """A leaf's id, wrapped in a struct so that null compares as the smallest value."""
        return F.struct(F.col("record")[self.id_col].alias("id"))

    def leaves(self, records: DataFrame) -> DataFrame:
        """Project each record to its source ``tree``, its ``digest`` and a compact ``record`` struct."""
        return records.select(
            F.struct(F.col(self.source_col).alias("source")).alias("tree"),
            leaf_digest(*self.fields).alias("digest"),
            F.struct(*dict.fromkeys((self.id_col, *self.keep))).alias("record"),
        )


@dataclass(frozen=True, eq=False)
class Manifest:
    """The result of :func:`build_manifest`. ``root`` is ``None`` for an empty dataset.

    ``sources`` lists each ``source`` with its number of ``records`` and its ``subroot``. ``entries``
    holds each record's ``leaf``, ``subroot``, ``root`` and ``witness``, an inclusion proof listing
    the ``left`` and ``right`` sibling digests from leaf to root. All digests are lowercase hex.
    ``leaves`` and ``recipe`` are enough to rebuild the manifest without the original records, and
    the leaf block roots in ``blocks`` allow it to be extended incrementally.
    """

    root: str | None
    sources: DataFrame
    entries: DataFrame
    leaves: DataFrame
    blocks: DataFrame
    recipe: ManifestSpec


def leaf_digest(*fields: str) -> Column:
    """Hash columns using an unambiguous encoding: ``-`` for null, else ``<byte length>:<text>``."""

    def encode_field(field: str) -> Column:
        value = F.col(field).cast("string")
        length_prefixed = F.concat(
            F.octet_length(value).cast("string"), F.lit(":"), value
        )
        return F.coalesce(length_prefixed, F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches only if the record is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.left, step.right))
    return F.sha2(F.array_join(siblings, ""), 256)


def build_manifest(
    records: DataFrame,
    fields: Sequence[str],
    source_col: str = "source",
    id_col: str = "doc_id",
    keep: Sequence[str] = (),
    arity: int = ARITY,
    block_height: int = BLOCK_HEIGHT,
) -> Manifest:
    """Build a manifest that commits to the ``fields`` of every record, regardless of their length.

    Each source's leaves are sorted by id. Every group of ``arity`` consecutive nodes, including a
    final partial group, is hashed into a parent until one node remains. Subroots are sorted
    bytewise by source and combined the same way.

    A null source gets its own tree and sorts first, as do null ids. Ties on id are broken by leaf
    digest, and each duplicate row gets its own leaf. Entries include ``id_col`` and the small
    passthrough columns in ``keep``, unless a manifest column has the same name. No other columns
    are read.

    Only digests are shuffled, never texts or per-record proofs. A task holds one block of
    ``arity ** block_height`` nodes at a time, regardless of source size.
    """
    recipe = ManifestSpec(
        list(fields), source_col, id_col, list(keep), arity, block_height
    )
    return build_manifest_from_leaves(materialize(recipe.leaves(records))[0], recipe)


def extend_manifest(manifest: Manifest, records: DataFrame) -> Manifest:
    """Add records incrementally, returning the same manifest as a full rebuild.

    A full block that ends before its source's smallest new id keeps its root, as does every block
    of a source with no new records. Only the remaining blocks' digests are re-sorted and rehashed,
    so increasing ids reopen at most one block per source. Existing texts are never read. New ids
    may also fall between existing ones, and a resubmitted record adds another leaf.
    """
    recipe = manifest.recipe
    new_leaves, _ = materialize(recipe.leaves(records))
    min_new_ids = new_leaves.groupBy("tree").agg(
        F.min(recipe.leaf_id).alias("first_id")
    )
    is_closed = (
        f"first_id IS NULL OR (leaves = {recipe.block_size} AND last_id < first_id)"
    )
    blocks = manifest.blocks.join(min_new_ids, "tree", "left")
    blocks, _ = materialize(
        blocks.selectExpr("* EXCEPT (first_id)", f"{is_closed} AS is_closed")
    )
    closed = blocks.filter("is_closed").drop("is_closed")
    reopened = blocks.filter("NOT is_closed").selectExpr("tree", "place AS block")

    old_leaves = manifest.leaves.withColumn(
        "block", F.expr(f"place div {recipe.block_size}")
    )
    unchanged_leaves = old_leaves.join(reopened, reopened.columns, "anti").drop("block")
    pending_leaves = (
        old_leaves.join(reopened, reopened.columns, "semi")
        .select(new_leaves.columns)
        .union(new_leaves)
    )
    offsets = closed.groupBy("tree").agg(*named(start="sum(leaves)"))
    tail = salted_left_join(
        _with_leaf_index(pending_leaves, recipe), offsets, "tree", F.col("place")
    )
    tail, _ = materialize(
        tail.withColumn("place", F.expr("place + nvl(start, 0)")).drop("start")
    )
    blocks = closed.unionByName(_hash_leaf_blocks(tail, recipe.leaf_id, recipe))
    return _assemble_manifest(unchanged_leaves.unionByName(tail), blocks, recipe)


def build_manifest_from_leaves(leaves: DataFrame, recipe: ManifestSpec) -> Manifest:
    """Build the trees and proofs from stored :meth:`ManifestSpec.leaves` output, in any row order."""
    indexed_leaves = _with_leaf_index(leaves, recipe)
    return _assemble_manifest(
        indexed_leaves,
        _hash_leaf_blocks(indexed_leaves, recipe.leaf_id, recipe),
        recipe,
    )


def _with_leaf_index(leaves: DataFrame, recipe: ManifestSpec) -> DataFrame:
    """Add ``place``, the index of each leaf within its tree."""
    return with_group_index(
        leaves, "tree", F.col("record")[recipe.id_col], "digest"
    ).drop("width")


def _assemble_manifest(
    leaves: DataFrame, blocks: DataFrame, recipe: ManifestSpec
) -> Manifest:
    source_trees = _Forest(leaves, blocks, recipe)
    subroots = source_trees.roots.selectExpr("0 AS tree", "digest", "tree AS record")
    subroots = with_group_index(subroots, "tree", "record").drop("width")
    top_tree = _Forest(
        subroots, _hash_leaf_blocks(subroots, F.col("record"), recipe), recipe
    )
    root = next((row.digest for row in top_tree.roots.collect()), None)

    empty_proofs = top_tree.roots.select(
        "tree", F.array().cast(PROOF_TYPE).alias("witness")
    )
    subroot_proofs = top_tree.witnessed(empty_proofs).selectExpr(
        "record AS tree", "witness"
    )
    manifest_cols = {
        "leaf": F.col("entry.digest"),
        "subroot": F.col("entry.tree_root"),
        "root": F.lit(root).cast("string"),
        "witness": F.col("entry.witness"),
    }
    output_cols = {
        name: F.col("entry.record")[name] for name in (recipe.id_col, *recipe.keep)
    } | manifest_cols
    entries = source_trees.witnessed(subroot_proofs).select(
        F.struct("*").alias("entry")
    )
    return Manifest(
        root,
        source_trees.roots.selectExpr(
            "tree.source", "leaves AS records", "digest AS subroot"
        ),
        entries.select(*(column.alias(name) for name, column in output_cols.items())),
        leaves,
        source_trees.tiers[0].blocks,
        recipe,
    )


class _Tier(NamedTuple):
    """A tier's nodes and materialized block roots; both have ``tree``, ``place`` and ``digest``."""

    nodes: DataFrame
    blocks: DataFrame


class _Forest:
    """One Merkle tree per ``tree`` key, built bottom-up from its block roots."""

    def __init__(
        self, nodes: DataFrame, blocks: DataFrame, recipe: ManifestSpec
    ) -> None:
        self._recipe, self.tiers = recipe, []
        while True:
            blocks, metrics = materialize(blocks, open="count_if(NOT is_root)")
            self.tiers.append(_Tier(nodes, blocks))
            if not metrics["open"]:
                break
            nodes = blocks.filter("NOT is_root")
            blocks = _compute_block_roots(nodes, recipe)
        self.roots = union_all(tier.blocks.filter("is_root") for tier in self.tiers)

    def witnessed(self, root_proofs: DataFrame) -> DataFrame:
        """Add each node's ``tree_root`` and a ``witness`` ending with its tree's ``root_proofs`` entry."""
        parent_proofs = []
        for nodes, blocks in reversed(self.tiers):
            root_blocks = blocks.filter("is_root").join(root_proofs, "tree")
            root_block_proofs = root_blocks.selectExpr(
                "tree", "place", "digest AS tree_root", "witness"
            )
            node_blocks = _group_into_blocks(nodes, nodes.columns, self._recipe)
            node_blocks = node_blocks.join(
                union_all([root_block_proofs, *parent_proofs]), ["tree", "place"]
            )
            node_proofs = _extend_proofs(node_blocks, self._recipe.arity)
            parent_proofs = [node_proofs.select(root_block_proofs.columns)]
        return node_proofs


def _group_into_blocks(
    nodes: DataFrame, fields: Sequence[str], recipe: ManifestSpec, **agg_exprs: str
) -> DataFrame:
    """Group the nodes' ``fields`` into aligned blocks, indexed by position in the parent tier."""
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct(*dict.fromkeys(("place", *fields))))
    )
    blocks = nodes.groupBy("tree", F.expr(f"place div {recipe.block_size} AS block"))
    blocks = blocks.agg(sorted_nodes.alias("nodes"), *named(**agg_exprs))
    # A partial last block must have the same height as the full blocks before it.
    height = f"if(block > 0, {recipe.block_height}, 0) AS height"
    return blocks.selectExpr("* EXCEPT (block)", "block AS place", height)


def _hash_leaf_blocks(
    leaves: DataFrame, leaf_id: Column, recipe: ManifestSpec
) -> DataFrame:
    return _compute_block_roots(
        leaves.withColumns({"leaves": F.lit(1), "last_id": leaf_id}), recipe
    )


def _compute_block_roots(nodes: DataFrame, recipe: ManifestSpec) -> DataFrame:
    """Compute each block's root. A partial first block covers its whole tree and is marked ``is_root``."""
    arity = recipe.arity

    def compute_roots(digests: pa.Array, heights: pa.Array) -> list[list[str]]:
        blocks = zip(digests.to_pylist(), heights.to_pylist(), strict=True)
        return [
            [
                build_tree(leaves, arity, height, witnessed=False).digest
                for leaves, height in blocks
            ]
        ]

    blocks = _group_into_blocks(
        nodes, ["digest"], recipe, leaves="sum(leaves)", last_id="max(last_id)"
    )
    block_roots = with_arrow_columns(
        blocks, compute_roots, "digest string", blocks.nodes.digest, blocks.height
    )
    is_root = f"place = 0 AND size(nodes) < {recipe.block_size} AS is_root"
    return block_roots.selectExpr("* EXCEPT (nodes, height)", is_root)


def _extend_proofs(blocks: DataFrame, arity: int) -> DataFrame:
    """Build each node's proof up to its block root, then append the block root's proof."""

    def generate_proofs(batch: pa.RecordBatch) -> Iterator[list[tuple[str, str]]]:
        for block in batch.select(["digests", "height", "witness"]).to_pylist():
            block_proof = [(step["left"], step["right"]) for step in block["witness"]]
            for local_proof in build_tree(
                block["digests"], arity, block["height"], witnessed=True
            ).witnesses:
                yield [(step.left, step.right) for step in local_proof] + block_proof

    def attach_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree_roots = batch["tree_root"].take(batch["nodes"].value_parent_indices())
            nodes = pa.record_batch(
                {"node": batch["nodes"].flatten(), "tree_root": tree_roots}
            )
            for chunk_index, proofs in enumerate(
                batched(generate_proofs(batch), _PROOF_BATCH_SIZE)
            ):
                chunk = nodes.slice(chunk_index * _PROOF_BATCH_SIZE, len(proofs))
                yield chunk.append_column(
                    "witness", pa.array(proofs, batch["witness"].type)
                )

    schema = blocks.selectExpr("nodes[0] AS node", "tree_root", "witness").schema
    input_exprs = ("nodes", "nodes.digest AS digests", "height", "tree_root", "witness")
    node_proofs = blocks.selectExpr(*input_exprs).mapInArrow(attach_proofs, schema)
    return node_proofs.select("node.*", "tree_root", "witness")
