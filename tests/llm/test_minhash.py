import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from faultscope.llm.links import find_connected_components
from faultscope.llm.minhash import find_minhash_groups
from faultscope.llm.queries import NEAR_COPIES_SQL, BIGRAM_MINHASH, near_copies
from faultscope.llm.shingle_sets import MinHash, Outline, OutlineBatch
from faultscope.llm.stars import build_initial_stars, drop_isolated_members
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    prose,
    run_sql,
    sample_dir,
    table,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(texts, shingle_size):
    sets, labels = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(sets[n]), labels[n], labels[n] == n) for n in range(len(texts))]


def make_text(*word_ids):
    return " ".join(f"w{n}" for n in word_ids)


def edited(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 40, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    minhash, estimates = MinHash(shingle_words=1), []
    for start in range(0, 200 * size, size):
        sets = (range(start, start + size), range(start, start + size * 4 // 5))
        hashes = [
            minhash.shingle_hashes(make_text(*word_ids).encode()) for word_ids in sets
        ]
        first, second = map(minhash.signature, hashes)
        assert set(first) <= set(hashes[0])
        estimates.append((first == second).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 0.045


def test_outlines_give_close_lower_bound_on_symmetric_difference():
    texts = [
        edited(prose(0, length), length // 20, length) for length in range(100, 300, 7)
    ]
    ratios = []
    for pair in combinations(texts, 2):
        first, second = (
            Outline.unpack(*BIGRAM_MINHASH.sketch(text.encode())[::2]) for text in pair
        )
        difference = len(shingles(pair[0], 2) ^ shingles(pair[1], 2))
        ratios.append(first.least_difference(second) / difference)
    assert max(ratios) <= 1 and np.mean(ratios) > 0.7


@pytest.mark.parametrize("threshold", [0.8, 1 / 3, 1])
def test_batched_outline_comparison_matches_pairwise(threshold):
    minhash = MinHash(1, threshold)
    sizes = [1, 4, 5, 15, 100, 100, 125, 128, 160, 300, 900, 5000]
    texts = [make_text(*range(size)).encode() for size in sizes] + [
        make_text(7, 8, 9).encode()
    ]
    outlines = [Outline.unpack(*minhash.sketch(text)[::2]) for text in texts]
    batch = OutlineBatch(outlines)
    for text, query in zip(texts, outlines, strict=True):
        assert batch.least_differences(query).tolist() == list(
            map(query.least_difference, outlines)
        )
        is_candidate = minhash.leeways(query, batch) >= 0
        assert is_candidate.tolist() == [
            minhash.leeway(query, other) >= 0 for other in outlines
        ]
        assert is_candidate[[minhash.links(text, other) for other in texts]].all()


@pytest.mark.side_by_side
def test_hot_bucket_produces_fewer_edges_than_members(spark):
    sketch_cols = ("9L AS n_shingles", "X'00' AS parities", "array(-5L, id) AS buckets")
    stars = build_initial_stars(
        spark.range(3000).selectExpr("id AS node", *sketch_cols), BIGRAM_MINHASH, 300
    )
    edge_counts = Counter(row.centre for row in stars.collect())
    assert edge_counts.pop(None) == len(edge_counts) == 10
    assert edge_counts.total() == 2990 and max(edge_counts.values()) < 400


@pytest.mark.side_by_side
def test_drops_hot_bucket_members_with_too_many_unique_shingles(spark):
    texts = [
        make_text(*range(40), *range(100 * n, 101 * n)) for n in (0, 5, 10, 11, 30)
    ]
    texts = documents(spark, texts).selectExpr("doc_id AS node", "binary(text) AS text")
    members = texts.selectExpr("node", "40 AS smallest")
    assert collect_column(
        drop_isolated_members(members, texts, MinHash(1)), "node", "node"
    ) == [0, 1, 2]


@pytest.mark.side_by_side
def test_connected_components_are_independent_of_block_size(spark):
    edges = spark.range(300).selectExpr("id AS a", "id + 3 AS b")
    for edges_per_block in (40, 300):
        components = find_connected_components(edges, edges_per_block).collect()
        assert (
            len(components) == 303
            and len({(n % 3, label) for n, label in components}) == 3
        )
        assert len({label for _, label in components}) == 3


@pytest.mark.side_by_side
def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    spans = [
        range(10),
        range(8),
        range(7),
        range(20, 99),
        range(20, 83),
        range(100, 104),
    ]
    texts = [make_text(*span) for span in spans]
    groups = find_minhash_groups(documents(spark, texts), MinHash(1, threshold=0.8))
    assert [row.component_id for row in sorted(groups.collect())] == [0, 0, 0, 3, 4, 5]


@pytest.mark.side_by_side
def test_finds_all_near_threshold_matches_in_hot_buckets(spark):
    passage = prose(1, 100)
    texts = [edited(passage, 3 + n % 5, n) for n in range(150)]
    texts += [f"{prose(2, 80)} {prose(n, 6 + n % 25)}" for n in range(10, 160)]
    expected = brute_force_groups(texts, 2)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 280
    groups = find_minhash_groups(documents(spark, texts), BIGRAM_MINHASH, tile_size=16)
    assert sorted(groups.collect()) == expected


@pytest.mark.side_by_side
def test_finds_all_matches_missed_by_initial_star_centre(spark):
    class SingleBucketMinHash(MinHash):
        def sketch(self, text):
            return super().sketch(text)[0], np.array([1]), bytes(32)

    texts = [
        make_text(*range(20 * (n // 2), 20 * (n // 2) + 10 + n % 2)) for n in range(24)
    ]
    groups = find_minhash_groups(documents(spark, texts), SingleBucketMinHash(1))
    assert sorted(groups.collect()) == brute_force_groups(texts, 1)


@pytest.mark.side_by_side
def test_handles_edge_case_texts_with_default_shingle_size(spark):
    long_text = prose(3, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\x0bWords",
        "two\xa0words",
        "É",
        "é",
        long_text,
        f"{long_text} end",
    ]
    texts.append(long_text[: len(long_text) // 2])
    assert sorted(
        find_minhash_groups(documents(spark, texts)).collect()
    ) == brute_force_groups(texts, 5)


@pytest.mark.side_by_side
def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (4, "A B"),
        (4, "A B"),
        (4, "c"),
        (3, "C"),
        (None, "d"),
        (None, None),
    ]
    docs = table(spark, rows, "key int, body string")
    docs = docs.selectExpr(
        "*", *(f"'x' AS {name}" for name in ("id", "text", "node", "kept"))
    )
    expected = [(None, 1, 4, False), (4, 1, 4, True), (4, 1, 4, True), (4, 1, 3, False)]
    expected += [(3, 1, 3, True), (None, 1, None, True), (None, 0, None, True)]
    assert Counter(
        find_minhash_groups(docs, BIGRAM_MINHASH, "key", "body").collect()
    ) == Counter(expected)


@pytest.mark.side_by_side
def test_empty_input_returns_no_groups(spark):
    assert find_minhash_groups(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_sample_groups_match_all_pairs_reference_sql(spark):
    expected = run_sql(NEAR_COPIES_SQL, sample_dir())
    assert sorted(near_copies(spark, sample_dir()).collect()) == sorted(expected)
