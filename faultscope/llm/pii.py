"""Detect and redact PII and secrets by classifying candidate spans with gradient-boosted trees.

High-recall generators produce overlapping candidate spans. The model scores each on format and
context features, and per-kind thresholds calibrated on held-out examples select the spans to
redact. Rule-based matches are always included, regardless of the model score.
"""

from bisect import bisect
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.batches import with_arrow_columns
from faultscope.llm.boosted_trees import BoostedTrees
from faultscope.llm.frames import sample_by_hash, hash_bucket, sanitize_text
from faultscope.llm.pii_candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    features,
)
from faultscope.runtime import materialize

MAX_TRAINING_CANDIDATES = 12_000
TARGET_PRECISION = 0.98

_DETECTED_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, is_certain: boolean>>"
)
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True, eq=False)
class PiiDetector:
    """A calibrated boosted-tree model with a probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's ``(kind, start, end, is_certain)`` spans, sorted by kind and start."""
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        matched_texts = dict(
            zip(
                matched_indices.tolist(),
                texts.take(matched_indices).to_pylist(),
                strict=True,
            )
        )
        accepted = {i: [] for i in matched_texts}
        candidates = (
            (i, span)
            for i, text in matched_texts.items()
            for span in find_candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            feature_matrix = np.array(
                [features(matched_texts[i], span) for i, span in batch], float
            )
            for (i, span), probability in zip(
                batch, self.trees.probabilities(feature_matrix), strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[i].append((probability, span))

        detections = [[] for _ in range(len(texts))]
        for i, text in matched_texts.items():
            rule_spans = find_rule_based_spans(text)
            spans = [(*span, True) for span in rule_spans]
            spans += [
                (*span, False)
                for span in _select_additional_spans(accepted[i], rule_spans)
            ]
            detections[i] = sorted(
                spans, key=lambda span: (PII_KINDS.index(span[0]), span[1:])
            )
        return detections


def fit_detector(
    examples: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    precision: float = TARGET_PRECISION,
) -> PiiDetector:
    """Train on ``text`` and ground-truth ``spans`` (kind, start, end); null means no spans.

    Features are extracted on the executors, and at most ``max_candidates`` candidates are collected
    to the driver. Examples marked ``held_out`` (or a quarter of the texts, if that column is
    absent) are excluded from training. They are used to calibrate probabilities and set each kind's
    threshold to the lowest value of at least 0.5 that reaches ``precision``. Raises ``ValueError``
    if there are no training candidates.
    """
    holdout_flag = (
        F.col("held_out")
        if "held_out" in examples.columns
        else hash_bucket(4, "text") == 0
    )
    texts = examples.select(
        sanitize_text("text"), "spans", holdout_flag.eqNullSafe(True)
    )
    texts = texts.toDF("text", "spans", "held_out")
    schema = (
        "candidates array<struct<kind: string, features: array<float>, label: boolean>>"
    )
    featurized = with_arrow_columns(
        texts, _featurize_candidates, schema, texts.text, texts.spans
    )
    candidates = featurized.selectExpr(
        "xxhash64(text) AS example", "held_out", "inline(candidates)"
    )
    sample = sample_by_hash(materialize(candidates)[0], max_candidates).toArrow()

    kinds, labels = sample["kind"].to_numpy(), sample["label"].to_numpy()
    is_held_out = sample["held_out"].to_numpy()
    if is_held_out.all():
        raise ValueError("the examples hold no candidate span to learn from")
    feature_matrix = np.stack(sample["features"].to_numpy())
    model = BoostedTrees.fit(feature_matrix[~is_held_out], labels[~is_held_out])
    feature_matrix, kinds, labels = (
        feature_matrix[is_held_out],
        kinds[is_held_out],
        labels[is_held_out],
    )
    model = model.calibrated(feature_matrix, labels)
    scores = model.probabilities(feature_matrix)
    thresholds = {
        k: _find_threshold(scores[kinds == k], labels[kinds == k], precision)
        for k in PII_KINDS
    }
    return PiiDetector(model, thresholds)


def detect_pii(
    docs: DataFrame, detector: PiiDetector, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each full text, without a shuffle.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and an
    ``is_certain`` flag for rule-based matches. Overlapping candidates are resolved by highest
    probability, then longest span. Null or empty texts have no spans. All rows are preserved, and
    any existing ``spans`` column is overwritten.
    """
    schema = f"spans {_DETECTED_SPANS_TYPE}"
    return with_arrow_columns(
        docs, lambda texts: [detector.find(texts)], schema, sanitize_text(text_col)
    )


def redact(docs: DataFrame, detector: PiiDetector, text_col: str = "text") -> DataFrame:
    """Replace the spans found by :func:`detect_pii` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without
    PII are unchanged. All rows are preserved, and any existing ``n_redactions`` is overwritten.
    """

    def redact_batch(texts: pa.Array) -> tuple[list, list]:
        detections = detector.find(texts.fill_null(""))
        spans = [
            _merge_spans(Span(*span[:3]) for span in doc_spans)
            for doc_spans in detections
        ]
        return list(map(_redact_spans, texts.to_pylist(), spans)), list(map(len, spans))

    schema = f"`{text_col}` string, n_redactions int"
    return with_arrow_columns(docs, redact_batch, schema, F.make_valid_utf8(text_col))


def _featurize_candidates(texts: pa.Array, true_spans: pa.Array) -> list[list]:
    featurized = []
    for text, spans in zip(texts.to_pylist(), true_spans.to_pylist(), strict=True):
        ground_truth = {
            Span(span["kind"], span["start"], span["end"])
            for span in spans or []
            if span
        }
        featurized.append(
            [
                (s.kind, features(text, s), s in ground_truth)
                for s in find_candidate_spans(text)
            ]
        )
    return [featurized]


def _find_threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``precision``, or 1.0 if none does."""
    for threshold in (0.5, *np.unique(scores[scores > 0.5])):
        if labels[scores >= threshold].sum() >= precision * (scores >= threshold).sum():
            return float(threshold)
    return 1.0


def _select_additional_spans(
    scored_spans: list[tuple[float, Span]], rule_spans: list[Span]
) -> list[Span]:
    """Greedily select non-overlapping spans by score, then drop those covered by rule matches."""
    merged_rule_spans = _merge_spans(rule_spans)
    selected = []
    for _, span in sorted(
        scored_spans, key=lambda pair: (-pair[0], pair[1].start - pair[1].end)
    ):
        index = bisect(selected, span.start, key=lambda other: other.end)
        if index == len(selected) or selected[index].start >= span.end:
            selected.insert(index, span)

    def is_covered(span: Span) -> bool:
        index = bisect(merged_rule_spans, span.start, key=lambda other: other.start)
        return index > 0 and merged_rule_spans[index - 1].end >= span.end

    return [span for span in selected if not is_covered(span)]


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, position = [], 0
    for kind, start, end in spans:
        parts += [text[position:start], f"[{kind.upper()}]"]
        position = end
    return "".join([*parts, text[position:]]) if spans else text
