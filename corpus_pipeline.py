"""Turn a table of raw documents into a mixed, tokenized training corpus.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the previous stage's full output.
Stages read only ``COLUMNS``, and all but the last return the same columns. No stage truncates
long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import bpe, pii
from faultscope.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    compute_typicality_thresholds,
)
from faultscope.llm.mixing import TRAINING_MIX, mix_sources
from faultscope.llm.pii_examples import generate_synthetic_examples
from faultscope.llm.simhash import drop_near_duplicates
from faultscope.llm.tables import read_corpus
from faultscope.runtime import LoopState

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
MIN_TYPICALITY = 0.2
# An unlabeled text must reach this fraction of the threshold computed from held-out texts.
TYPICALITY_THRESHOLD_RATIO = 0.9


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not identified as one of the corpus's labeled languages.

    Gibberish, unknown scripts, null texts and texts without letters are dropped even if labeled.
    An existing ``lang`` is preserved. An unlabeled document gets the predicted language only if it
    is about as typical of that language as held-out texts are, and is dropped otherwise. If no
    document is labeled, all pass through as ``und``. Duplicate rows are kept or dropped together.
    """
    docs = docs.select(*COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.withColumn("lang", F.coalesce("lang", F.lit(UNDETERMINED)))
    thresholds = (
        {}
        if docs.filter("lang IS NULL").isEmpty()
        else compute_typicality_thresholds(docs)
    )
    scored = identify_languages(docs, model)
    threshold_map = F.create_map(
        *(F.lit(item) for pair in thresholds.items() for item in pair)
    )
    lang_threshold = F.when(
        scored.lang.isNull(),
        threshold_map.cast("map<string, double>")[scored.lang_pred],
    )
    is_typical = scored.typicality >= F.greatest(
        TYPICALITY_THRESHOLD_RATIO * lang_threshold, F.lit(MIN_TYPICALITY)
    )
    filtered = scored.filter((scored.score >= MIN_LANGUAGE_SCORE) & is_typical)
    return filtered.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate group.

    Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute ``n_chars``.

    Rows with nothing to redact, including null texts, are unchanged. Duplicate rows are preserved.
    """
    docs = docs.select(*COLUMNS)
    redacted = pii.redact(docs, pii.fit_detector(generate_synthetic_examples(docs)))
    n_chars = F.when(redacted.n_redactions > 0, F.length("text")).otherwise(
        redacted.n_chars
    )
    return redacted.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources with many tokens, upsample those with few, and sort into training order.

    Any contiguous slice of the result follows the source weights. Upsampled documents keep their
    ``doc_id``. A null source is treated as its own source; sources with no tokens are excluded.
    """
    mixed = mix_sources(
        docs.select(*COLUMNS), TRAINING_MIX, vocabulary=bpe.Vocabulary.load()
    )
    return mixed.orderBy("mix_position").select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether they decode back to the text.

    Null texts are treated as empty, and duplicate rows are preserved.
    """
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(docs.select(*COLUMNS), vocabulary)
    return bpe.decode(encoded, vocabulary, text_col="decoded").selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS decodes_to_text",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_target),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage to survive executor loss, and deleted
    once the next stage completes.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    corpus_state = LoopState(spark, "corpus")
    for _, stage in STAGES:
        docs, _ = corpus_state.replace(stage(spark, docs, sf_dir))
    return docs
