import math
import os
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

from faultscope.llm.bpe import DEFAULT_FILE, Vocabulary
from faultscope.llm.mixing import MixTarget, mix_sources
from faultscope.llm.queries import mixed_documents
from tests.llm.support import EDGE_CASE_TEXTS, run_sql, sample_dir, spark_hash, table

SIZES = {900: 1, 100: 1}


def corpus(spark):
    """Build 4,000 documents of 1 to 20 words, split 80%/15%/5% across three sources."""
    source = "CASE WHEN id % 20 = 0 THEN 'small' WHEN id % 20 < 4 THEN 'medium' ELSE 'large' END"
    text = "repeat('word ', 1 + pmod(hash(id), 20))"
    return spark.range(0, 4000, 1, 2).selectExpr(
        "id AS doc_id", f"{source} source", f"{text} text"
    )


def tokens_by_source(rows):
    tokens = Counter()
    for row in rows:
        tokens[row.source] += len(row.text.split())
    return tokens


def test_solved_exponent_meets_entropy_target():
    target_entropy = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))
    assert MixTarget(target_entropy).solve(SIZES).exponent == pytest.approx(0.5)
    assert MixTarget(0.1).solve(SIZES).exponent == 1
    assert MixTarget(1, None).solve(SIZES).exponent == pytest.approx(0, abs=1e-6)


def test_max_epochs_overrides_entropy_target():
    assert MixTarget(1, max_epochs=2.5).solve(SIZES).exponent == pytest.approx(0.5)
    assert MixTarget(None, max_epochs=5, budget=2000).solve(
        SIZES
    ).exponent == pytest.approx(0.5)
    with pytest.raises(ValueError, match="cannot fill"):
        MixTarget(max_epochs=2, budget=2001).solve(SIZES)


@pytest.mark.side_by_side
def test_sources_meet_token_budgets_and_are_evenly_interleaved(spark):
    docs = corpus(spark)
    target = MixTarget(0.9, max_epochs=None, budget=60_000)
    input_tokens = tokens_by_source(docs.collect())
    mix = target.solve(Counter(input_tokens.values()))
    rows = mix_sources(docs, target).collect()
    first_half = tokens_by_source(row for row in rows if row.mix_position < 0.5)
    for source, tokens in tokens_by_source(rows).items():
        weight = input_tokens[source] ** mix.exponent / mix.normaliser
        assert tokens == pytest.approx(60_000 * weight, abs=10.5)
        assert first_half[source] == pytest.approx(tokens / 2, rel=0.05)
        occurrences = Counter(
            row.doc_id for row in rows if row.source == source
        ).values()
        assert (
            max(occurrences)
            == math.ceil(tokens / input_tokens[source])
            <= min(occurrences) + 1
        )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)


@pytest.mark.side_by_side
def test_sampling_depends_on_seed_but_not_partitioning_or_broadcast(spark):
    def collect_sample(docs, **options):
        return sorted(mix_sources(docs, **options).select("doc_id", "epoch").collect())

    docs = corpus(spark)
    shuffled = collect_sample(docs.repartition(5), max_broadcast_blocks=0)
    assert shuffled == collect_sample(docs) != collect_sample(docs, seed=1)


@pytest.mark.side_by_side
def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000]
    expected = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, "a b", "twins")
    ] * 2
    schema = "doc_id int, text string, source string, epoch string, block string, tokens string"
    docs = table(
        spark,
        [(*row, "e", "b", "t") for row in [*expected, (7, "", "wordless")]],
        schema,
    )
    rows = mix_sources(docs, MixTarget(entropy=0)).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        (*row, 0, "b", "t") for row in expected
    )


@pytest.mark.side_by_side
def test_handles_precomputed_token_counts_and_empty_input(spark):
    rows = [
        (1, "x", "a", 30),
        (2, "x", "b", 10),
        (3, "x", "c", None),
        (4, "x", "d", -1),
    ]
    docs = table(spark, rows, "doc_id int, text string, source string, n int")
    mixed = mix_sources(docs, MixTarget(None, 3, budget=60), tokens_col="n").collect()
    assert Counter(row.doc_id for row in mixed) == {1: 1, 2: 3}
    assert mix_sources(docs.limit(0)).collect() == []


def reference_weights(sizes, entropy_gap_fraction):
    def weights(exponent):
        total = sum(size**exponent for size in sizes.values())
        return {source: size**exponent / total for source, size in sizes.items()}

    def entropy(exponent):
        return -sum(weight * math.log(weight) for weight in weights(exponent).values())

    exponent, target_entropy = 0, entropy(1) + entropy_gap_fraction * (
        entropy(0) - entropy(1)
    )
    for step in (0.5**n for n in range(1, 50)):
        exponent += step * (entropy(exponent + step) >= target_entropy)
    return weights(exponent)


@pytest.mark.side_by_side
def test_sample_mix_matches_sequential_reference(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_FILE}")
    docs = run_sql("SELECT doc_id, source, text FROM documents", sample_dir())
    tokens = {
        n: len(tokenizer.encode(text, add_special_tokens=False)) for n, _, text in docs
    }
    seed = struct.pack("<i", 0)
    sizes = Counter()
    expected = []
    hashes = {n: spark_hash(seed, n, text) for n, _, text in docs}
    for n, source, _ in docs:
        sizes[source] += tokens[n]
    for source, weight in reference_weights(sizes, 0.75).items():
        candidates = sorted(
            (
                epoch,
                spark_hash(seed, source, struct.pack("<i", epoch), hashes[n] % 32),
                hashes[n],
                n,
            )
            for epoch in range(4)
            for n, doc_source, _ in docs
            if doc_source == source
        )
        remaining_budget = round(weight * sizes.total())
        for epoch, _, _, n in candidates:
            expected += [(n, epoch)] * (tokens[n] <= 2 * remaining_budget)
            remaining_budget -= tokens[n]

    rows = mixed_documents(spark, sample_dir()).collect()
    assert sorted((row.doc_id, row.epoch) for row in rows) == sorted(expected)
    assert rows == sorted(rows, key=lambda row: row.mix_position)
    occurrences = Counter(row.doc_id for row in rows)
    assert {occurrences[n] for n in tokens} == {0, 1, 2}


@pytest.mark.side_by_side
def test_source_without_whitespace_is_weighted_by_token_count(spark):
    rows = [(n, "日本語のテキスト" * 20, "ja") for n in range(50)]
    rows += [(n, "word " * 50, "en") for n in range(50, 100)]
    docs = table(spark, rows, "doc_id int, text string, source string")
    counts = Counter(
        row.source for row in mix_sources(docs, vocabulary=Vocabulary.load()).collect()
    )
    assert counts["ja"] < 50 < counts["en"]
