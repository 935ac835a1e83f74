"""All addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultscope.llm import pii
from faultscope.llm.boosted_trees import BoostedTrees
from faultscope.llm.pii_candidates import (
    RULE_BASED_KINDS,
    PII_KINDS,
    find_rule_based_spans,
)
from faultscope.llm.pii_examples import (
    NUM_EXAMPLES,
    TEST_FOLD,
    generate_synthetic_examples,
)
from faultscope.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    prose,
    run_sql,
    sample_dir,
    table,
)

CODE = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    *"a_@.-+() é",
    "1",
    "25",
    "256",
    "0",
    "1.2.3.4",
    "b.c",
    "4111111111111111",
    "+12345678",
]


def reference_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(digits):
        luhn_terms = (n * (1 + i % 2) for i, n in enumerate(reversed(digits)))
        return (
            12 < len(digits) < 20 and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v: is_valid_card(extract_digits(v))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(
        generate_synthetic_examples(documents(spark, [prose(n, 60) for n in range(20)]))
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    assert find_rule_based_spans(text) == reference_spans(text)


def test_boosted_trees_learn_feature_interaction_and_calibration_reduces_error():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 4, (9000, 4)).astype(float)
    true_probs = np.where((features[:, 0] > 1) & (features[:, 1] > 0), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    trees = BoostedTrees.fit(features[:6000], labels[:6000], trees=3, depth=2)
    calibrated = trees.calibrated(features[6000:], labels[6000:])
    errors = [
        np.abs(model.probabilities(features) - true_probs).mean()
        for model in (calibrated, trees)
    ]
    assert errors[0] < 0.02 < errors[1]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("call (415) 555-0134 today", ["(415) 555-0134"]),
        ("é😀 jo [at] example [dot] com", ["jo [at] example [dot] com"]),
        ("ssn 912-34-5678.", ["912-34-5678"]),
        ("from 2001:db8::8a2e:370 on", ["2001:db8::8a2e:370"]),
        ("pay DE89 3704 0044 0532 0130 00 now", ["DE89 3704 0044 0532 0130 00"]),
        (
            "on +1 (269) 555-0196 4111111111111111 and",
            ["4111111111111111", "+1 (269) 555-0196"],
        ),
        ("on +1 (608) 555-0180 192.0.2.161 in", ["192.0.2.161", "+1 (608) 555-0180"]),
        ("so 192.0.2.41 4111111111111111 it", ["192.0.2.41", "4111111111111111"]),
        ("on 2024-03-12 10:30, order 58213374 cost 1 250 000 under version 2.0.", []),
        ("isbn 978-3-161-48410-0, from 1999-2004, pi is 3.1415926", []),
        ("mobile 9876543210, invoice 9876543211", ["9876543210"]),
        ("call 0412 345 678 about serial 0412 345 679", ["0412 345 678"]),
        ("ssn 078051120 and ticket 078051121", ["078051120"]),
        ("part 555-123-4567 and then 555-123-4568", ["555-123-4568"]),
        ("and 912-34-5678 too", ["912-34-5678"]),
        ("to order call 555-123-4567", ["555-123-4567"]),
        (f'api_key = "{CODE}", since commit {CODE[::-1]}', [CODE]),
    ],
)
def test_model_detects_pii_missed_by_rules_without_false_positives(
    detector, text, found
):
    assert [
        text[start:end] for _, start, end, _ in detector.find(pa.array([text]))[0]
    ] == found


@pytest.mark.parametrize("piece", ["a", "1", "a@", "a.", "+", ":", " at ", "A1"])
def test_long_repetitive_input_does_not_hang(detector, piece):
    assert detector.find(pa.array([piece * 50_000 + " @"])) == [[]]


@pytest.mark.side_by_side
def test_accuracy_on_unseen_examples(spark, detector):
    docs = documents(spark, [prose(1, 200, "ol um ix ar en")])
    unseen = generate_synthetic_examples(docs, examples=NUM_EXAMPLES + 1000).collect()[
        NUM_EXAMPLES:
    ]
    results = detector.find(pa.array([row.text for row in unseen]))
    detected = {(n, *span[:3]) for n, spans in enumerate(results) for span in spans}
    expected = {(n, *span) for n, row in enumerate(unseen) for span in row.spans}
    assert len(detected & expected) > 0.93 * max(len(expected), len(detected))


@pytest.mark.side_by_side
def test_accuracy_on_formats_held_out_from_training_and_calibration(spark, detector):
    def mask_digits(value):
        return re.sub(r"\d", "#", value)

    docs = documents(spark, [prose(1, 200, "ol um ix ar en")])
    train_rows = generate_synthetic_examples(docs).collect()
    seen_formats = {
        mask_digits(row.text[a:b]) for row in train_rows for _, a, b in row.spans
    }
    test_rows = generate_synthetic_examples(
        docs, examples=2000, folds=[TEST_FOLD]
    ).collect()
    values = {
        row.text[a:b]
        for row in test_rows
        for kind, a, b in row.spans
        if kind == "phone"
    }
    values = [value for value in values if mask_digits(value) not in seen_formats]

    def detection_rate(template):
        results = detector.find(pa.array([template.format(value) for value in values]))
        return np.mean([bool(spans) for spans in results])

    assert len(values) > 200 and detection_rate("our phone is {}, daily") > 0.95
    assert (
        max(detection_rate("our invoice is {}, daily"), detection_rate("then {} it"))
        < 0.1
    )


def test_probability_ties_are_broken_by_longest_span():
    constant_model = BoostedTrees(
        np.zeros((1, 1), int), np.zeros((1, 1)), np.zeros((1, 2))
    )
    detector = pii.PiiDetector(constant_model, dict.fromkeys(PII_KINDS, 0.5))
    assert detector.find(pa.array(["12 345 678 90"])) == [[("phone", 0, 13, False)]]


@pytest.mark.side_by_side
def test_redaction_handles_edge_case_rows_and_column_name_collisions(spark, detector):
    long_text = prose(1, 50_000)
    pii_texts = ["jo@192.0.2.1 or +44 20 7946 0958"] * 2 + [
        f"{long_text} jo@example.com"
    ]
    rows = [
        (n, text, "x", "y") for n, text in enumerate([*EDGE_CASE_TEXTS, *pii_texts])
    ]
    docs = table(
        spark, rows, "doc_id int, text string, spans string, n_redactions string"
    )
    expected = [*EDGE_CASE_TEXTS, *["[EMAIL] or [PHONE]"] * 2, f"{long_text} [EMAIL]"]
    assert collect_column(pii.redact(docs, detector), "text") == expected
    spans = collect_column(pii.detect_pii(docs, detector), "spans")
    assert list(map(len, spans)) == [0] * len(EDGE_CASE_TEXTS) + [3, 3, 1]
    assert pii.redact(docs.limit(0), detector).collect() == []


@pytest.mark.side_by_side
def test_fit_raises_when_examples_have_no_candidates(spark):
    with pytest.raises(ValueError, match="no candidate"):
        pii.fit_detector(generate_synthetic_examples(documents(spark, []), examples=0))


@pytest.mark.side_by_side
def test_sample_data_spans_match_reference(spark):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", sample_dir()))
    rows = personal_data_spans(spark, sample_dir()).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        expected = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in RULE_BASED_KINDS]
        assert list(row[1:6]) == [
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        ]
        tokens = re.finditer(r'(?<=token = ")\w+', texts[row.doc_id])
        expected += [f"secret:{token.start()}:{token.end()}" for token in tokens]
        assert (
            set(expected) <= set(row.spans.split(","))
            if spans
            else row.spans == ",".join(expected)
        )
