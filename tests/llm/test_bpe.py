import hashlib
import os
import struct
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faultscope.llm import bpe
from faultscope.llm.queries import token_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    prose,
    run_sql,
    sample_dir,
    table,
)

TEXT_FRAGMENTS = [
    *" \n\t'a1!é日😀 \x1c\x85",
    "'s",
    "'ll",
    "re",
    "aaa",
    "<|endoftext|>",
    "<|",
    "qz",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_FILE}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(
    vocabulary, library_ids, texts
):
    ids = vocabulary.encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(ids) == texts


def test_splits_words_at_byte_pairs_not_in_any_token(vocabulary):
    tokens = vocabulary.token_bytes.to_pylist()
    assert not any(b"qz" in token for token in tokens)
    data = np.frombuffer(b"iraqzoo", np.uint8)
    assert vocabulary.cuts(data, np.array([0, 7])).tolist() == [0, 4, 7]
    byte_pairs = {256 * a + b for token in tokens[:-1] for a, b in pairwise(token)}
    assert set(np.flatnonzero(vocabulary.joinable)) == byte_pairs


def test_encodes_texts_over_batch_size_and_unsplittable_words(
    vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "BATCH_BYTES", 1000)
    texts = [
        prose(1, 2000),
        "a" * 20_001,
        prose(2, 2000).replace(" ", ""),
        " " * 3001 + "x",
    ]
    ids = vocabulary.encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(library_ids, texts))


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.side_by_side
def test_handles_edge_cases_duplicates_and_column_name_collisions(
    spark, vocabulary, library_ids
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", prose(3, 50_000)]
    rows = [(n, text, "old") for n, text in enumerate(texts)]
    docs = table(spark, rows, "doc_id bigint, text string, token_ids string")
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns
    assert sorted(result.collect()) == [
        (n, t or "", library_ids(t)) for n, t in enumerate(texts)
    ]
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).collect() == []


@pytest.mark.side_by_side
def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(
    spark, vocabulary, library_ids
):
    rows = [
        (0, None),
        (1, []),
        (2, [64, None, -1, 10**6, 65]),
        (3, library_ids("😀")[:1]),
    ]
    decoded = bpe.decode(
        table(spark, rows, "doc_id int, token_ids array<int>"), vocabulary
    )
    assert collect_column(decoded, "text") == ["", "", "ab", "�"]


@pytest.mark.side_by_side
def test_encode_replaces_invalid_utf8(spark, vocabulary, library_ids):
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert bpe.encode(docs, vocabulary).first().token_ids == library_ids("a�b")


@pytest.mark.side_by_side
def test_token_digests_match_reference_on_sample_data(spark, library_ids):
    expected = []
    for doc_id, text in run_sql(
        "SELECT doc_id, text FROM documents ORDER BY 1", sample_dir()
    ):
        ids = library_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert sorted(token_digests(spark, sample_dir()).collect()) == expected
