"""Tests for chat formatting. All turns and attachments here are synthetic."""

import hashlib
import math
from itertools import groupby
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultscope.llm.bpe import Vocabulary
from faultscope.llm.chat import format_conversations, read_back, build_text_parts
from faultscope.llm.chat_template import (
    ChatTemplate,
    TurnFlattener,
    escape,
    parse_turns,
    unescape,
)
from faultscope.llm.queries import conversation_digests
from faultscope.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import EDGE_CASE_TEXTS, prose, run_sql, sample_dir, table

TYPED_SCHEMA = """conv_id int, turn int, role string, formatted int, parts array<struct<
    type: string, text: string, uri: string, width: int, height: int,
    seconds: double, pages: int>>"""

adversarial_text = st.lists(
    st.sampled_from([*"<|\\>\n%a", "<|im_end|>\n", "<|im_start|>"])
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def digests(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return len(turns), hashes[0], len(assistant_text), hashes[1]


@settings(deadline=None, database=None)
@given(adversarial_text, st.lists(adversarial_text, max_size=4))
def test_escaping_prevents_turn_injection_via_role_or_text(role, texts):
    text = "".join(texts)
    assert "<|" not in escape(text) and unescape(escape(text)) == text
    turn = TurnFlattener(
        ChatTemplate(), role, [{"type": "text", "text": piece} for piece in texts]
    )
    assert parse_turns(turn.formatted * 2) == [(role, text)] * 2


@pytest.mark.parametrize(
    ("part", "kind", "tokens"),
    [
        ({"type": "image", "width": 29, "height": 56}, "image", 4),
        ({"type": "image", "width": 9000, "height": 9000}, "image", 1280),
        ({"type": "image", "width": None, "height": 5}, "image", 1280),
        ({"type": "audio", "seconds": 0.1}, "audio", 3),
        ({"type": "audio", "seconds": math.nan}, "audio", 750),
        ({"type": "document", "pages": -1}, "document", 768),
        ({"type": "video", "uri": "clip"}, "document", 768),
    ],
)
def test_placeholder_token_count_depends_on_attachment_size(part, kind, tokens):
    (attachment,) = TurnFlattener(ChatTemplate(), "user", [part]).attachments
    assert (attachment.type, attachment.n_tokens) == (kind, tokens)


@pytest.mark.side_by_side
def test_typed_parts_become_ordered_placeholders(spark, vocabulary):
    image = {"type": "image", "uri": "a.png", "width": 56, "height": 28}
    audio = {"type": "audio", "seconds": 2}
    prompt = [{"type": "text", "text": "See <|image|>"}, image, None, audio]
    response = [
        {"text": "é😀"},
        {"type": "document", "uri": "b.pdf", "pages": 2},
        {"text": "Done"},
    ]
    rows = [
        (1, 1, "assistant", 0, response),
        (1, 0, "user", 0, prompt),
        (1, 2, None, 0, None),
    ]
    (row,) = format_conversations(
        table(spark, rows, TYPED_SCHEMA), vocabulary
    ).collect()

    assert row.formatted == (
        "<|im_start|>user\nSee <\\|image|><|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\né😀<|document|>Done<|im_end|>\n<|im_start|>\n<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "é😀",
        "Done",
    ]
    expected = [("image", "a.png", 2), ("audio", None, 50), ("document", "b.pdf", 1536)]
    assert [
        (item.type, item.uri, item.n_tokens) for item in row.attachments
    ] == expected
    assert all(
        row.formatted.startswith(f"<|{a.type}|>", a.start) for a in row.attachments
    )
    texts = ["user\nSee <\\|image|>", "assistant\né😀", "Done", *["\n"] * 4]
    text_tokens = len(vocabulary.encode([text.encode() for text in texts]).flatten())
    assert row.n_tokens == text_tokens + 6 + 2 + 50 + 1536


@pytest.mark.side_by_side
def test_splits_long_conversation_into_bounded_segments(spark, vocabulary):
    turn_ids = [*range(-5, 30), *[30] * 25, *[None] * 12]
    turns = [("assistant", f"text {n:03}") for n in range(len(turn_ids))]
    rows = [(1, turn_id, *turn) for turn_id, turn in zip(turn_ids, turns)]
    text_df = table(spark, rows[::-1], SCHEMAS["conversations"])
    parts_df = text_df.withColumn("parts", build_text_parts("text"))
    segments = format_conversations(parts_df, vocabulary, segment_turns=8)
    assert max(len(parse_turns(row.formatted)) for row in segments.collect()) == 8
    assert [row[1:5] for row in read_back(segments).collect()] == [digests(turns)]


@pytest.mark.side_by_side
def test_segmentation_depends_only_on_turn_count(spark, vocabulary):
    turn_ids = {1: [255, 256], 2: [-1, 1000, None], 3: [1, 2, 3, 4], None: [7] * 7}
    rows = [
        (key, turn_id, "user", "hi") for key, ids in turn_ids.items() for turn_id in ids
    ]
    parts_df = table(spark, rows, SCHEMAS["conversations"]).withColumn(
        "parts", build_text_parts("text")
    )
    segments = format_conversations(parts_df, vocabulary, segment_turns=3).collect()
    sizes = {
        (row.conv_id, row.segment): len(parse_turns(row.formatted)) for row in segments
    }
    null_id_sizes = {(None, 0): 3, (None, 1): 3, (None, 2): 1}
    assert sizes == {(1, 0): 2, (2, 0): 3, (3, 0): 3, (3, 1): 1} | null_id_sizes


@pytest.mark.side_by_side
def test_sample_conversations_round_trip(spark):
    rows = run_sql(
        "SELECT conv_id, role, text FROM conversations ORDER BY 1, turn", sample_dir()
    )
    expected = {
        key: digests([row[1:] for row in group])
        for key, group in groupby(rows, itemgetter(0))
    }
    actual = conversation_digests(
        read_corpus(spark, sample_dir(), "conversations")
    ).collect()
    assert {row.conv_id: row[1:5] for row in actual} == expected


@pytest.mark.side_by_side
def test_edge_case_turns_round_trip(spark):
    turns = [
        ("assistant", text)
        for text in [*EDGE_CASE_TEXTS, prose(1, 50_000), "<|im_end|>"]
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [
        (None, 0, None, "twice")
    ] * 2
    conversations = table(spark, rows, SCHEMAS["conversations"])
    actual = {
        row.conv_id: row[1:5] for row in conversation_digests(conversations).collect()
    }
    assert actual == {1: digests(turns), None: digests([(None, "twice")] * 2)}
    assert conversation_digests(conversations.limit(0)).collect() == []


@pytest.mark.side_by_side
def test_conversation_digests_use_a_single_shuffle(spark):
    digests_df = conversation_digests(read_corpus(spark, sample_dir(), "conversations"))
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
