import random
import re
import struct
from collections import Counter, defaultdict
from itertools import batched, pairwise
from operator import eq

import pytest
import xxhash

from faultscope.llm.order_minhash import (
    OrderMinHash,
    fingerprint_to_hex,
    likeness,
    with_fingerprint,
)
from faultscope.llm.queries import compare_fingerprints, pair_adjacent_fingerprints
from tests.llm.support import EDGE_CASE_TEXTS, collect_column, documents, prose, table

pytestmark = pytest.mark.side_by_side

WORDS = [f"w{n}" for n in range(2000)]


def compute_similarities(spark, pairs, config=OrderMinHash(entries=512)):
    schema = "doc_id int, a string, b string"
    pairs_df = table(spark, [(n, *pair) for n, pair in enumerate(pairs)], schema)
    df = with_fingerprint(
        with_fingerprint(pairs_df, "a", "a", config), "b", "b", config
    )
    return collect_column(
        df.select("doc_id", likeness(df.a, df.b).alias("likeness")), "likeness"
    )


def plain_tuples(text, entries=64):
    """Return the reference word bigrams for each entry, without packing or sort optimizations."""

    def chained_hash(*values):
        state = 42
        for value in values:
            data = (
                value.encode() if isinstance(value, str) else struct.pack("<q", value)
            )
            state = xxhash.xxh64_intdigest(data, state)
        return state

    kmers = list(pairwise(text.split()))
    occurrences = Counter()
    candidates = defaultdict(list)
    for position, kmer in enumerate(kmers):
        occurrence_key = (
            chained_hash(*kmer) % 2**63 // 2**30 * 2**30 + occurrences[kmer]
        )
        occurrences[kmer] += 1
        for hash_round in range(-(8 * entries // -len(kmers))):
            priority = chained_hash(hash_round, occurrence_key) // 2**30 % 2**18
            entry = chained_hash(occurrence_key, hash_round) % entries
            candidates[entry].append((hash_round, priority, occurrence_key, position))
    minima = (sorted(candidates[entry])[:2] for entry in range(entries))
    return [
        [kmers[i] for i in sorted(c[-1] for c in selected)] or text
        for selected in minima
    ]


def test_similarity_matches_reference_implementation(spark):
    pairs = []
    for num_words in (5, 60, 3000):
        start, middle, end = (prose(seed, num_words, "a b c") for seed in range(3))
        pairs += [
            (f"{start} {middle}", f"{start} {end}"),
            (f"{start} {end}", f"{end} {start}"),
        ]
    match_counts = [
        sum(x == y for x, y in zip(*map(plain_tuples, pair))) for pair in pairs
    ]
    assert compute_similarities(spark, pairs, OrderMinHash()) == [
        count / 64 for count in match_counts
    ]


def test_similarity_decreases_with_edit_distance(spark):
    rng = random.Random(1)
    edits = [
        [w + "x" * (rng.random() < rate) for w in WORDS]
        for rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    scores = compute_similarities(
        spark, [(" ".join(WORDS), " ".join(edited)) for edited in edits]
    )
    assert scores[0] == 1 and scores[-1] == 0
    assert all(previous > current for previous, current in pairwise(scores))


def test_swaps_and_repeats_reduce_similarity_despite_shared_kmers(spark):
    text = " ".join(WORDS)
    swapped = " ".join(WORDS[1000:] + WORDS[:1000])
    scores = compute_similarities(spark, [(text, swapped), (text, f"{text} {text}")])
    assert scores == pytest.approx([1 / 2, 1 / 4], abs=0.07)


def test_character_kmers_handle_text_without_spaces(spark):
    text = prose(1, 200).replace(" ", "")
    config = OrderMinHash(k=5, entries=256, unit="character")
    assert 0.8 < compute_similarities(spark, [(text, text[:-20])], config)[0] < 1


def test_cjk_text_is_tokenized_per_character(spark):
    text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x5E00), k=2000)))
    pairs = [
        (text, text[:-1] + "あ"),
        (text, text[::-1]),
        (f"ab{text}𠀀", f"ab {' '.join(text)} 𠀀"),
    ]
    assert compute_similarities(spark, pairs) == pytest.approx([1, 0, 1], abs=0.01)


def test_edited_and_adjacent_document_similarities_match_reference(spark):
    texts = [f"{prose(0, 30)} {prose(n, 5 + n)}" for n in range(40)]
    paired_df = pair_adjacent_fingerprints(documents(spark, texts))
    rows = sorted(
        compare_fingerprints(
            paired_df.selectExpr("*", "text || ' a b' edited")
        ).collect()
    )
    for row, text, next_text in zip(rows, texts, [*texts[1:], texts[0]], strict=True):
        others = map(plain_tuples, (f"{text} a b", next_text))
        edited_matches, next_matches = (
            list(map(eq, plain_tuples(text), other)) for other in others
        )
        entries = (
            batched(digest, 8) for digest in (row.fingerprint, row.edited_fingerprint)
        )
        assert list(map(eq, *entries)) == edited_matches
        assert (row.n_chars, *row[-2:]) == (
            len(text),
            sum(edited_matches) / 64,
            sum(next_matches) / 64,
        )


def test_handles_edge_case_texts_and_column_name_collision(spark):
    long_text = "again and " * 50_000
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text, long_text + prose(1, 30_000)]
    )
    df = with_fingerprint(docs.selectExpr("*", "'old' AS fingerprint"))
    digests = collect_column(
        df.select("doc_id", fingerprint_to_hex(df.fingerprint).alias("hex")), "hex"
    )
    assert all(re.fullmatch("[0-9a-f]{512}", digest) for digest in digests)
    assert [digests.index(digest) for digest in digests] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        11,
    ]
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    df = with_fingerprint(spark.range(3).selectExpr("string(id) AS text"))
    assert not re.search(
        "Python|Exchange", df._jdf.queryExecution().executedPlan().toString()
    )
