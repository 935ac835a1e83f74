"""Near-duplicate detection using MinHash LSH banding and star-graph candidate edges.

1. Deduplicate identical texts into one node, and assign it to one bucket per signature band.
2. Connect the members of each bucket to a few centres, giving under n edges instead of n² / 2.
3. Verify candidate edges against the full shingle sets, then compute connected components.
4. Star graphs miss similar pairs that match no common centre. If a bucket still spans several
   components, promote the members outside its largest component to centres. Try their top-ranked
   edges first, and the remaining edges only if they are still disconnected.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named
from faultscope.llm.batches import with_arrow_columns
from faultscope.llm.frames import sanitize_text
from faultscope.llm.links import find_connected_components, with_component_id
from faultscope.llm.shingle_sets import MinHash
from faultscope.llm.stars import (
    TILE_SIZE,
    build_initial_stars,
    build_additional_stars,
    drop_isolated_members,
)
from faultscope.runtime import materialize

_TOP_EDGES_PER_CENTRE = 4


def find_minhash_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked when their full-text similarity is at or above the threshold.
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true for every
    row with that id, including duplicates. A text with fewer words than the shingle size counts as
    one shingle; null texts and texts without words are never linked. Rows with a null id still
    form links, but ``component_id`` is null only if the component has no other id. Empty input
    returns an empty result. No other columns are read or returned.

    Any two matching texts that share a bucket end up in the same component, regardless of bucket
    size. Each task holds about ``tile_size`` centres and ``tile_size`` members of a bucket. Texts
    are scanned twice and shuffled once; later shuffles include only candidate texts.
    """
    texts = docs.select(id_col, sanitize_text(text_col).cast("binary")).toDF(
        "id", "text"
    )
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))
    sketched, _ = materialize(_with_sketch(texts, minhash).drop("text"))
    nodes, _ = materialize(_deduplicate_texts(sketched))

    components = _find_components(texts, nodes, minhash, tile_size)
    result = sketched.select("id", "content", "n_shingles")
    result = with_component_id(result, nodes, components, "content", "node")
    is_kept = F.expr("component_id <=> id AS kept")
    return result.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", is_kept
    )


def _with_sketch(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[list]:
        sketches = list(map(minhash.sketch, batch.to_pylist()))
        return [[sketch[i] for sketch in sketches] for i in range(3)]

    schema = "n_shingles bigint, buckets array<bigint>, parities binary"
    return with_arrow_columns(texts, sketch_batch, schema, texts.text)


def _deduplicate_texts(sketched: DataFrame) -> DataFrame:
    """Return one row per distinct text with shingles, with a ``node`` id and its minimum ``id``."""
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "parities")
    )
    deduplicated = sketched.filter("n_shingles > 0").groupBy("content")
    deduplicated = deduplicated.agg(
        *named(id="min(id)", copies="count(*)"), *sketch_aggs
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _find_components(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Map each ``node`` with a verified edge to its connected ``component``."""
    stars, stats = materialize(
        build_initial_stars(nodes, minhash, tile_size),
        open="count_if(is_open)",
        crowded="any(tiles > 1)",
    )
    texts = _get_candidate_texts(
        stars.selectExpr("explode(array(node, centre)) AS node"), nodes, texts
    )
    spokes = stars.filter("centre IS NOT NULL")
    edges = spokes.selectExpr("least(node, centre) AS a", "greatest(node, centre) AS b")
    components = find_connected_components(_verify_edges(edges, texts, minhash))

    members = stars.filter("is_open AND tiles = 1")
    if stats["crowded"]:
        members = members.unionByName(
            drop_isolated_members(stars.filter("tiles > 1"), texts, minhash)
        )
    for spokes in (_TOP_EDGES_PER_CENTRE, None):
        if not stats["open"]:
            break
        members = members.drop("component").join(components, "node", "left")
        members, _ = materialize(
            members.withColumn("component", F.coalesce("component", "node"))
        )
        edges = build_additional_stars(members, nodes, minhash, spokes, tile_size)
        edges, stats = materialize(edges, open="count_if(has_more)")
        if stats["rows"]:
            components = find_connected_components(
                _verify_edges(edges, texts, minhash).union(components)
            )
        members = members.join(
            edges.filter("has_more").select("bucket").distinct(), "bucket"
        )
    return components


def _get_candidate_texts(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Materialize one text per candidate node, salting the join key by id to avoid hot keys."""
    id_hash = F.xxhash64("id").alias("row")
    candidate_keys = nodes.select("node", "content", id_hash).join(
        candidates.distinct(), "node"
    )
    join_keys = ["content", "row"]
    matched = texts.select("content", id_hash, "text").join(
        candidate_keys.hint("shuffle_hash"), join_keys
    )
    return materialize(matched.dropDuplicates(join_keys).select("node", "text"))[0]


def _verify_edges(edges: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the distinct edges ``(a, b)`` whose full shingle sets meet the threshold."""

    def verify_batch(texts_a: pa.Array, texts_b: pa.Array) -> list[list[bool]]:
        return [list(map(minhash.links, texts_a.to_pylist(), texts_b.to_pylist()))]

    pairs = edges.select("a", "b").distinct()
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            texts.toDF(endpoint, f"text_{endpoint}").hint("merge"), endpoint
        )
    compared = with_arrow_columns(
        pairs, verify_batch, "holds boolean", pairs.text_a, pairs.text_b
    )
    return compared.filter("holds").select("a", "b")
