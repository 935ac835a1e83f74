import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from faultscope.llm import bk_tree
from faultscope.llm.bk_tree import BKTree
from faultscope.llm.queries import near_duplicates
from faultscope.llm.simhash import (
    drop_near_duplicates,
    find_simhash_groups,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_sql,
    sample_dir,
    table,
)


def plain_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^ \t-\r]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints, radius=2):
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    )
    return reference_components(fingerprints, edges)


def clustered_fingerprints(count):
    """Generate signed fingerprints: half a few bits from one centre, the rest in small clusters."""
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = set()
    while len(values) < count:
        flip_mask = sum(2**bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        values.add((rng.choice([centres[0], rng.choice(centres)]) ^ flip_mask) - 2**63)
    return sorted(values)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_is_exact_and_prunes_comparisons(radius, monkeypatch):
    values = clustered_fingerprints(600)
    comparison_counts = []
    hamming = bk_tree.hamming
    tree = BKTree.build(np.array(values * 2))
    with monkeypatch.context() as patch:
        patch.setattr(
            bk_tree,
            "hamming",
            lambda a, b: comparison_counts.append(len(a)) or hamming(a, b),
        )
        actual = tree.within(np.array(values), radius)
    expected = [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    assert sorted(zip(*actual)) == expected
    assert sum(comparison_counts) < 0.6 * len(values) ** 2


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("radius", "shard_size", "max_broadcast_nodes"),
    [(2, 4096, 10**6), (2, 32, 0), (3, 64, 0)],
)
def test_skewed_buckets_preserve_connected_components(
    spark, radius, shard_size, max_broadcast_nodes
):
    values = clustered_fingerprints(500)
    fingerprints = table(spark, [(value,) for value in values], "fingerprint bigint")
    edges = find_near_duplicate_edges(
        fingerprints, radius, shard_size, max_broadcast_nodes
    ).collect()
    assert reference_components(values, edges) == reference_groups(
        {v: v for v in values}, radius
    )


@pytest.mark.side_by_side
def test_handles_edge_case_and_long_texts(spark):
    long_text = prose(1, 40_000)
    texts = [*EDGE_CASE_TEXTS, "TWO\n\n words", long_text, f"{long_text} more"]
    fingerprints = dict(enumerate(map(plain_simhash, texts)))
    rows = sorted(find_simhash_groups(documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in rows] == list(fingerprints.values())
    assert [row.component_id for row in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 8, 4, 10, 10]


@pytest.mark.side_by_side
def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (prose(seed, 50) for seed in range(4))
    expected = [
        (1, a, "x", "y"),
        (5, b, "x", "y"),
        (5, c, "x", "y"),
        (None, d, None, None),
    ]
    rows = [(None, a, "x", "y"), (2, a.upper(), "x", "y"), *expected, *expected]
    docs = table(
        spark, rows, "doc_id int, text string, fingerprint string, component_id string"
    )
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("broadcast_bytes", "doc_id", "shuffles"),
    [(2**20, "id", 0), (-1, "id", 1), (-1, "id % 8", 1)],
)
def test_text_column_is_shuffled_at_most_once(spark, broadcast_bytes, doc_id, shuffles):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    docs = session.range(9).selectExpr(f"{doc_id} AS doc_id", "string(id % 4) AS text")
    deduped_df = drop_near_duplicates(docs)
    plan = session._jvm.PythonSQLUtils.explainString(
        deduped_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*(?:first|text)#", plan)) == shuffles
    assert sorted(deduped_df.collect()) == [(n, str(n)) for n in range(4)]


@pytest.mark.side_by_side
def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_sample_data_groups_match_reference(spark):
    texts = run_sql("SELECT doc_id, text FROM documents ORDER BY 1", sample_dir())
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts}
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(near_duplicates(spark, sample_dir()).collect()) == expected
