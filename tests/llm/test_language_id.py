import math
import zlib
from collections import Counter

import pytest

from faultscope.llm.language_id import (
    NgramHashing,
    fit_language_model,
    identify_languages,
)
from faultscope.llm.queries import document_languages
from tests.llm.support import (
    collect_column,
    documents,
    prose,
    run_sql,
    sample_dir,
    table,
    write_corpus,
)

SYLLABLES = {"aa": "ba de fi go hu", "bb": "sch ü ein tz ung"}
SCHEMA = "text string, lang string"


def ngrams(text, max_n):
    padded = f" {text.lower()} "
    return [
        padded[i : i + n]
        for n in range(1, max_n + 1)
        for i in range(len(padded) - n + 1)
    ]


def bucket_counts(texts, hashing):
    counts = [Counter() for _ in texts]
    for rows, starts, buckets in hashing.sparse_rows(texts):
        for counter, start, end in zip(
            counts[rows], starts, [*starts[1:], None], strict=True
        ):
            counter.update(
                bucket
                for bucket in buckets[start:end].tolist()
                if bucket < 2**hashing.bits
            )
    return counts


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(n, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    return fit_language_model(
        table(spark, [*rows, (None, "cc"), ("unlabelled", None)], SCHEMA)
    )


def test_counts_each_ngram_once_across_window_and_document_boundaries():
    hashing = NgramHashing(bits=30)
    texts = ["x" * (2**15 - 3), "", "É😀", prose(1, 12_000), "z"]
    batch_counts = bucket_counts(texts, hashing)
    assert batch_counts == [bucket_counts([text], hashing)[0] for text in texts]
    for text, counts in zip(texts, batch_counts):
        assert sorted(counts.values()) == sorted(Counter(ngrams(text, 4)).values())


@pytest.mark.side_by_side
def test_posterior_matches_reference_naive_bayes(spark):
    rows = [("abab", "x"), ("abab", "x"), ("bcb", "y")]
    counts = {"x": Counter(ngrams("abab", 2) * 2), "y": Counter(ngrams("bcb", 2))}
    vocab = set(counts["x"]) | set(counts["y"])
    known = [gram for gram in ngrams("Bz", 2) if gram in vocab]
    joint = {
        lang: prior
        * math.prod(
            (freqs[g] + 0.1) / (freqs.total() + 0.1 * len(vocab)) for g in known
        )
        for (lang, freqs), prior in zip(counts.items(), (2 / 3, 1 / 3))
    }
    fitted_model = fit_language_model(
        table(spark, rows, SCHEMA), hashing=NgramHashing(longest=2)
    )
    row = identify_languages(documents(spark, ["Bz"]), fitted_model).first()
    assert row.lang_pred == max(joint, key=joint.get)
    assert row.score == pytest.approx(
        max(joint.values()) / sum(joint.values()), rel=1e-5
    )
    assert row.coverage == len(known) / 7

    freqs = counts[row.lang_pred]
    gain = {
        g: math.log(2**18 * (freqs[g] + 0.1) / (freqs.total() + 0.1 * len(vocab)))
        for g in vocab
    }
    mean_gain = sum(gain[gram] for gram in freqs.elements()) / freqs.total()
    assert row.typicality == pytest.approx(
        sum(map(gain.get, known)) / 7 / mean_gain, rel=1e-5
    )


@pytest.mark.side_by_side
def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    bilingual_text = prose(1, 5000, SYLLABLES["aa"]) + prose(1, 40_000, SYLLABLES["bb"])
    texts = [None, "", "12 !!", "BADEGO", "BADEGO", bilingual_text, "日本語のテキスト"]
    docs = documents(spark, texts).selectExpr("*", "'x' AS lang_pred", "'y' AS score")
    rows = sorted(identify_languages(docs, model).collect())
    assert model.languages == ("aa", "bb")
    assert [row.lang_pred for row in rows[:6]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert rows[6].coverage < 0.2
    assert [row.typicality for row in rows[:3]] == [0, 0, 0]
    assert rows[6].typicality < 0.2 < 0.8 < rows[3].typicality


@pytest.mark.side_by_side
def test_tie_resolves_to_alphabetically_first_language(spark):
    tied_model = fit_language_model(
        table(spark, [("same", "b"), ("same", "a")], SCHEMA)
    )
    row = identify_languages(documents(spark, ["same"]), tied_model).first()
    assert row[2:] == ("a", 0.5, 1, pytest.approx(1))


def test_normalizes_digits_before_hashing():
    first, second, other = bucket_counts(
        ["in 1984/0", "in 2027/9", "in 202:/9"], NgramHashing()
    )
    assert first == second != other


@pytest.mark.side_by_side
def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(table(spark, [], SCHEMA))
    assert collect_column(
        identify_languages(documents(spark, ["text"]), empty_model), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.side_by_side
def test_held_out_accuracy_on_sample(spark):
    labels = dict(run_sql("SELECT doc_id, lang FROM documents", sample_dir()))
    rows = document_languages(spark, sample_dir()).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert sum(is_correct) >= 0.99 * len(is_correct)


@pytest.mark.side_by_side
def test_predictions_for_two_hundred_languages_match_reference_naive_bayes(
    spark, tmp_path
):
    alphabets = [
        " ".join(chr(0x4E00 + 2 * n + offset) for offset in range(4))
        for n in range(200)
    ]
    docs = [
        (n, prose(n, 8, alphabets[n % 200]), f"l{n % 200:03}", None, 0)
        for n in range(1600)
    ]
    is_held_out = [zlib.crc32(b"%d" % n) % 4 == 2 for n in range(len(docs))]
    vectors = bucket_counts([doc[1] for doc in docs], NgramHashing())
    class_sizes = Counter(
        doc[2] for doc, held_out in zip(docs, is_held_out) if not held_out
    )
    counts = {lang: Counter() for lang in class_sizes}
    for n, _, lang, *_ in docs:
        counts[lang].update({} if is_held_out[n] else vectors[n])
    vocab = set().union(*counts.values())
    totals = {lang: freqs.total() + 0.1 * len(vocab) for lang, freqs in counts.items()}

    def log_joint(lang, vector):
        probs = (
            (counts[lang][b] + 0.1) / totals[lang]
            for b in vector.elements()
            if b in vocab
        )
        return math.log(class_sizes[lang]) + sum(map(math.log, probs))

    rows = sorted(
        document_languages(spark, write_corpus(tmp_path, documents=docs)).collect()
    )
    assert len(class_sizes) == 200 and [row.held_out for row in rows] == is_held_out
    assert sum(row.lang_pred == docs[row.doc_id][2] for row in rows) > 0.99 * len(docs)
    for row in rows[::23]:
        joint = {
            lang: log_joint(lang, vectors[row.doc_id]) for lang in sorted(class_sizes)
        }
        assert row.lang_pred == max(joint, key=joint.get)
        normalizer = sum(
            math.exp(log_prob - joint[row.lang_pred]) for log_prob in joint.values()
        )
        assert row.score == pytest.approx(1 / normalizer, rel=1e-4)
