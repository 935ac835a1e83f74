"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    with_arrow_columns,
)
from faultscope.llm.frames import hash_bucket, sanitize_text
from faultscope.runtime import materialize

UNDETERMINED = "und"
LANGUAGES_PER_BLOCK = 16

_WINDOW_CHARS = 2**15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHashing:
    """Lowercased character n-grams up to length ``longest``, hashed into 2 ** ``bits`` buckets.

    The digits 0 to 9 are normalized to one character, since numeric values carry no language signal.
    """

    longest: int = 4
    bits: int = 18

    @property
    def log_noise(self) -> float:
        """The log probability of each bucket under a uniform noise baseline."""
        return -self.bits * np.log(2)

    def sparse_rows(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield small CSR matrices that sum to the text-by-bucket count matrix.

        Each is ``(rows, row_starts, buckets)`` for one n-gram length and one window of the
        concatenated texts, so array sizes are bounded regardless of text length. An n-gram that
        would cross into the next text gets the sentinel bucket 2 ** ``bits``, which is ignored.
        """
        padded = [f" {text.lower()} " for text in texts]
        offsets = lengths_to_offsets([len(text) for text in padded])
        joined = "".join([*padded, " " * self.longest])
        for start in range(0, offsets[-1], _WINDOW_CHARS):
            size = min(_WINDOW_CHARS, offsets[-1] - start)
            window = joined[start : start + size + self.longest]
            chars = np.frombuffer(window.encode("utf-32-le"), np.uint32)
            chars = np.where((chars > ord("0")) & (chars <= ord("9")), ord("0"), chars)
            first_row = offsets.searchsorted(start, "right") - 1
            rows = slice(first_row, offsets.searchsorted(start + size))
            row_starts = (offsets[rows] - start).clip(0)
            row_ends = offsets[1:][rows] - start
            hashes = np.ones(size, np.uint32)
            crosses_boundary = np.zeros(size, bool)
            for char_offset in range(self.longest):
                hashes = (
                    hashes ^ hashes >> 15 ^ chars[char_offset : char_offset + size]
                ) * _HASH_MULTIPLIER
                buckets = (hashes >> (32 - self.bits)).astype(np.intp)
                buckets[crosses_boundary] = 2**self.bits
                yield rows, row_starts, buckets
                last_starts = row_ends - char_offset - 1
                crosses_boundary[
                    last_starts[(last_starts >= 0) & (last_starts < size)]
                ] = True


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A model fitted by :func:`fit_language_model`, with ``languages`` in ascending order.

    The log probability matrix is split into ``blocks`` of ``(bucket_to_row, weights)``, where
    ``weights`` has up to ``LANGUAGES_PER_BLOCK`` language columns plus a column of ones. Only
    buckets seen in a block's languages have a dedicated row; buckets never seen in training share
    the all-zero row 0. ``usual_gains`` holds each language's mean log-likelihood ratio against
    noise per n-gram of its training texts.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    blocks: tuple[tuple[np.ndarray, np.ndarray], ...]
    usual_gains: np.ndarray
    hashing: NgramHashing


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    hashing: NgramHashing = NgramHashing(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the n-gram counts of the full labelled texts, including duplicate rows.

    Rows with a null label or text are ignored; if none remain, the model has no languages. Each
    task pre-aggregates its counts before the shuffle, so a dominant language does not cause skew.
    Any number of languages is supported: they are collected, and later broadcast, in blocks whose
    size depends only on the hashing configuration.
    """
    labelled_df = _select_labelled_texts(docs, text_col, label_col)
    doc_counts = dict(sorted(labelled_df.groupBy("label").count().collect()))
    block_counts = list(_count_ngrams(labelled_df, list(doc_counts), hashing))
    is_seen = np.zeros(2**hashing.bits + 1, np.int32)
    for buckets, _ in block_counts:
        is_seen[buckets] = 1

    blocks, mean_log_ratios = [], []
    for buckets, counts in block_counts:
        totals = counts.sum(axis=0, dtype=float)
        bucket_to_row = is_seen.copy()
        bucket_to_row[buckets] = np.arange(len(buckets)) + 2
        weights = np.ones((len(buckets) + 2, len(totals) + 1), np.float32)
        smoothed = np.pad(counts, [(1, 0), (0, 0)]) + smoothing
        weights[0], weights[1:, :-1] = 0, np.log(
            smoothed / (totals + smoothing * is_seen.sum())
        )
        blocks.append((bucket_to_row, weights))
        mean_log_ratios.extend(
            (counts / totals * weights[2:, :-1]).sum(axis=0) - hashing.log_noise
        )
    log_priors = np.log(np.divide(list(doc_counts.values()), sum(doc_counts.values())))
    return LanguageModel(
        tuple(doc_counts), log_priors, tuple(blocks), np.array(mean_log_ratios), hashing
    )


def compute_typicality_thresholds(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    quantile: float = 0.02,
) -> dict[str, float]:
    """Return each language's typicality threshold: the given ``quantile`` on held-out texts.

    A related language scores far higher than noise, so rejecting it requires a calibrated
    threshold. A quarter of the labelled texts is held out, with duplicates in the same split.
    A language with no correctly classified held-out texts gets no threshold.
    """
    labelled_df = _select_labelled_texts(docs, text_col, label_col)
    is_held_out = hash_bucket(4, "text") == 0
    model = fit_language_model(labelled_df.filter(~is_held_out), label_col="label")
    correct_df = identify_languages(labelled_df.filter(is_held_out), model).filter(
        "lang_pred = label"
    )
    # Rounding limits the exact percentile aggregation to 101 distinct values.
    thresholds_df = correct_df.groupBy("label").agg(
        F.percentile(F.round("typicality", 2), quantile)
    )
    return dict(thresholds_df.collect())


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and three metrics in [0, 1] for each full text, without a shuffle.

    ``score`` is the posterior probability of ``lang_pred``; ties go to the first language by name.
    It only compares known languages, so gibberish also scores high. ``typicality`` detects that
    case: it is 1 if the text fits the language as well as its training texts do, and 0 if the fit
    is no better than noise. ``coverage`` is the fraction of the text's n-grams seen in training.

    A text that is null or has no letters gets ``und`` with all three metrics at 0, as does every
    text if the model has no languages. All rows are preserved, and the four output columns
    overwrite any existing columns of the same names.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    mean_log_ratios = model.usual_gains
    hashing = model.hashing
    broadcast_blocks = [
        docs.sparkSession.sparkContext.broadcast(block) for block in model.blocks
    ]

    def classify(batch: pa.Array) -> tuple[np.ndarray, ...]:
        texts = batch.to_pylist()
        predictions = np.full(len(texts), -1)
        score, coverage, typicality = np.zeros((3, len(texts)))
        valid_rows = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
        if valid_rows and len(log_priors):
            blocks = [block.value for block in broadcast_blocks]
            log_probs, num_seen, num_ngrams = _score_texts(
                [texts[i] for i in valid_rows], blocks, hashing
            )
            log_joint = log_probs + log_priors
            predictions[valid_rows] = log_joint.argmax(axis=1)
            score[valid_rows] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            coverage[valid_rows] = num_seen / num_ngrams
            log_ratios = (
                log_probs[np.arange(len(log_probs)), predictions[valid_rows]]
                - num_seen * hashing.log_noise
            )
            typicality[valid_rows] = (
                log_ratios / num_ngrams / mean_log_ratios[predictions[valid_rows]]
            )
        return labels[predictions], score, coverage, typicality.clip(0, 1)

    schema = "lang_pred string, score double, coverage double, typicality double"
    return with_arrow_columns(docs, classify, schema, sanitize_text(text_col))


def _select_labelled_texts(docs: DataFrame, text_col: str, label_col: str) -> DataFrame:
    valid_df = docs.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    labelled_df = valid_df.select(
        F.col(label_col).cast("string"), sanitize_text(text_col)
    )
    return labelled_df.toDF("label", "text")


def _score_texts(
    texts: list[str], blocks: list[tuple[np.ndarray, np.ndarray]], hashing: NgramHashing
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's log-likelihoods (sparse counts times weights) and seen and total n-gram counts."""
    block_scores = [np.zeros((len(texts), weights.shape[1])) for _, weights in blocks]
    num_ngrams = np.zeros(len(texts))
    for rows, row_starts, buckets in hashing.sparse_rows(texts):
        for scores, (bucket_to_row, weights) in zip(block_scores, blocks, strict=True):
            terms = weights.take(bucket_to_row.take(buckets), axis=0)
            scores[rows] += np.add.reduceat(terms, row_starts, dtype=np.float64)
        num_ngrams[rows] += np.add.reduceat(
            buckets < 2**hashing.bits, row_starts, dtype=np.int32
        )
    return (
        np.hstack([scores[:, :-1] for scores in block_scores]),
        block_scores[0][:, -1],
        num_ngrams,
    )


def _count_ngrams(
    labelled_df: DataFrame, languages: list[str], hashing: NgramHashing
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the observed buckets and their per-language counts for each block of languages."""
    bits = hashing.bits
    label_ids = {name: i for i, name in enumerate(languages)}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(2**bits + 1, np.int64))

        def flush_language() -> pa.RecordBatch:
            label, bucket_counts = counts.popitem()
            seen = np.flatnonzero(bucket_counts[:-1])
            return pa.record_batch(
                {"cell": label_ids[label] << bits | seen, "n": bucket_counts[seen]}
            )

        for batch in batches:
            for label in batch["label"].unique():
                texts = (
                    batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
                )
                for _, _, buckets in hashing.sparse_rows(texts):
                    np.add.at(counts[label.as_py()], buckets, 1)
                if len(counts) > LANGUAGES_PER_BLOCK:
                    yield flush_language()
        while counts:
            yield flush_language()

    limit_arrow_batch_size(labelled_df.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(count_partition, "cell bigint, n bigint")
    totals_df = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n"))
    if len(languages) > LANGUAGES_PER_BLOCK:
        totals_df, _ = materialize(totals_df)
    for start in range(0, len(languages), LANGUAGES_PER_BLOCK):
        width = min(LANGUAGES_PER_BLOCK, len(languages) - start)
        block_table = totals_df.filter(
            F.shiftright("cell", bits).between(start, start + width - 1)
        ).toArrow()
        columns, buckets = np.divmod(block_table["cell"].to_numpy(), 2**bits)
        buckets, rows = np.unique(buckets, return_inverse=True)
        counts = np.zeros((len(buckets), width), np.float32)
        counts[rows, columns - start] = block_table["n"].to_numpy()
        yield buckets, counts
