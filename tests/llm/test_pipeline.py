"""All documents in this module, including the email address, are synthetic test data."""

import random
import string
from collections import Counter
from itertools import batched, pairwise

import pytest

import corpus_pipeline
from faultscope.llm import bpe
from faultscope.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import prose, sample_dir, table

pytestmark = pytest.mark.side_by_side

STAGES = dict(corpus_pipeline.STAGES)
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "fingerprint",
    "n_redactions",
    "epoch",
    "token_ids",
    "decoded",
)


def run_pipeline(spark, folder, rows):
    table(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    return corpus_pipeline.run(spark, folder)


def test_pipeline_applies_all_stages(spark, folder):
    texts = {n: prose(n, 80) for n in range(100)}
    texts[0] += " jo@example.com"
    rows = [
        (n, text, "aa", "small" if n < 20 else "large", len(text))
        for n, text in texts.items()
    ]
    rows[1] = (1, texts[1], None, "small", len(texts[1]))
    texts_to_drop = [
        None,
        "",
        "123 456",
        "日本語のテキストです",
        texts[2],
        texts[3].upper(),
    ]
    rows += [
        (n, text, None, "small", None) for n, text in enumerate(texts_to_drop, 100)
    ]

    result = bpe.decode(
        run_pipeline(spark, folder, rows), bpe.Vocabulary.load()
    ).collect()

    texts[0] = texts[0].replace("jo@example.com", "[EMAIL]")
    assert all(row.text == texts[row.doc_id] and row.decodes_to_text for row in result)
    assert {row.lang for row in result} == {"aa"}
    counts = Counter(row.doc_id for row in result)
    assert {counts[n] for n in range(20)} == {1, 2} and {
        counts[n] for n in range(20, 100)
    } == {0, 1}
    # With two sources, weights of 0.369 and 0.631 give 95% of the maximum entropy.
    assert Counter(row.source for row in result) == {"small": 37, "large": 63}


@pytest.mark.parametrize("clean", [1000, 10_000])
def test_language_id_drops_labelled_noise_and_keeps_prose_with_numbers(spark, clean):
    texts = [f"{prose(n, 100)} {n}" for n in range(clean)]
    texts.append(f"{prose(0, 6)} 5028 4410 97 {prose(1, 2)} 3316")
    noise = [
        "".join(random.Random(0).choices(string.ascii_letters, k=500)),
        "日本語のテキストです",
    ]
    rows = [(n, text, "aa", "s", len(text)) for n, text in enumerate(texts + noise)]
    filtered_df = STAGES["language_id"](
        spark, table(spark, rows, SCHEMAS["documents"]), ""
    )
    assert sorted(row.doc_id for row in filtered_df.select("doc_id").collect()) == list(
        range(len(texts))
    )


def test_unlabelled_corpus_is_kept_with_undetermined_language(spark):
    docs = table(
        spark, [(n, prose(n, 20), None, "s", 1) for n in range(9)], SCHEMAS["documents"]
    )
    assert [row.lang for row in STAGES["language_id"](spark, docs, "").collect()] == [
        "und"
    ] * 9


def test_single_known_label_is_not_assigned_to_other_languages(spark):
    docs = read_corpus(spark, sample_dir(), "documents")
    true_langs = dict(docs.select("doc_id", "lang").collect())
    masked_lang_expr = "if(lang = 'en' AND doc_id % 3 > 0, lang, NULL) AS lang"
    filtered_df = STAGES["language_id"](
        spark, docs.selectExpr("* EXCEPT (lang)", masked_lang_expr), ""
    )
    counts = Counter(true_langs[row.doc_id] for row in filtered_df.collect())
    assert (
        set(counts) == {"en"}
        and counts["en"] >= 0.99 * Counter(true_langs.values())["en"]
    )


def test_source_mixing_matches_target_weights_in_each_batch(spark):
    rows = [(n, "a b c", "aa", "small" if n < 600 else "large", 5) for n in range(6000)]
    mixed = STAGES["source_mixing"](
        spark, table(spark, rows, SCHEMAS["documents"]), ""
    ).collect()
    for batch in batched(mixed, 600):
        assert sum(row.source == "small" for row in batch) / 600 == pytest.approx(
            0.369, abs=0.02
        )
    assert sum(first.doc_id == second.doc_id for first, second in pairwise(mixed)) < 3


def test_handles_empty_input(spark, folder):
    assert run_pipeline(spark, folder, []).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [2, 3, 3]),
        ("simhash_near_dedup", [1, 2, 3]),
        ("pii", [None, 1, 2, 3, 3]),
        ("source_mixing", [1, 2, 3, 3]),
        ("bpe", [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, stage, kept
):
    rows = [(None,) * 5, (1, "", "aa", "s", 0), (2, prose(1, 40_000), "aa", "s", None)]
    rows += [(3, prose(2, 10), None, "s", 7)] * 2
    docs = table(spark, rows, SCHEMAS["documents"])
    result = STAGES[stage](
        spark, docs.selectExpr("*", *(f"'x' AS {c}" for c in CONFLICTING_COLUMNS)), ""
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)
    assert stage == "bpe" or result.dtypes == docs.dtypes
