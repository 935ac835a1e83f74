"""Jobs that run the corpus operators with production parameters on a directory of tables.

Where DuckDB can express a job's result, or its leading columns, the reference SQL is included.
"""

import hashlib
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named
from faultscope.llm import bpe, chat, merkle, pii
from faultscope.llm.batches import lengths_to_offsets, with_arrow_columns
from faultscope.llm.filter_audit import audit_filters, with_duplicate_flag
from faultscope.llm.frames import sanitize_text
from faultscope.llm.html_extraction import extract_main_text
from faultscope.llm.language_id import fit_language_model, identify_languages
from faultscope.llm.minhash import find_minhash_groups
from faultscope.llm.mixing import TRAINING_MIX, mix_sources
from faultscope.llm.order_minhash import fingerprint_to_hex, likeness, with_fingerprint
from faultscope.llm.pii_candidates import RULE_BASED_KINDS
from faultscope.llm.pii_examples import generate_synthetic_examples
from faultscope.llm.sharding import balance_slots, with_positions
from faultscope.llm.shingle_sets import MinHash
from faultscope.llm.simhash import find_simhash_groups
from faultscope.llm.successors import partition_by_id_range, with_lead_columns
from faultscope.llm.tables import read_corpus
from faultscope.llm.top_k import quantize, top_inner_products
from faultscope.operators.combine import union_all
from faultscope.runtime import make_scratch_path, materialize

NUM_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
VECTOR_SCALE = 256
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BIGRAM_MINHASH = MinHash(shingle_words=2)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BEST_MATCHES_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id
       )::INTEGER AS rank,
       c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.vec_id % {QUERY_STRIDE} = 0 AND q.vec_id != c.vec_id
QUALIFY rank <= {NUM_NEIGHBOURS}
"""

NEAR_COPIES_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{_WORD_PATTERN}') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, shingles
    FROM (SELECT doc_id, if(len(words) < 2, words, list_distinct(
              [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingles
          FROM split)),
held AS MATERIALIZED (SELECT doc_id, size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

FILTER_INTERACTIONS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '{_WORD_PATTERN}') AS words
    FROM documents),
verdicts AS MATERIALIZED (
    SELECT part, quality, toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts LEFT JOIN labels USING (doc_id)),
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || letter FROM orders, unnest(split('ABCDE', '')) AS t(letter)
    WHERE NOT contains(filter_order, letter)),
fates AS (
    SELECT *, filter_order[step] AS letter,
           [i FOR i IN range(1, 7) IF i = 6 OR contains(fails, filter_order[i])][1] AS lost
    FROM verdicts, orders, range(1, 6) AS t(step) WHERE length(filter_order) = 5)
SELECT part, filter_order, step::INTEGER AS step,
       count(*) FILTER (lost > step) AS kept,
       count(*) FILTER (lost = step) AS removed,
       count(*) FILTER (lost < step AND contains(fails, letter)) AS redundant,
       count(*) FILTER (fails = letter) AS unique_fails,
       count(*) FILTER (lost = step AND quality = 1) AS good_lost,
       count(*) FILTER (lost = step AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of both results."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(read_corpus(spark, data_dir, "documents"), vocabulary)
    decoded = bpe.decode(encoded, vocabulary, text_col="decoded")
    return with_arrow_columns(
        decoded, _digest_ids, "ids_sha256 string", F.col("token_ids")
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text-only conversations and return digests of the content parsed back from them."""
    turns_with_parts = turns.withColumn("parts", chat.build_text_parts("text"))
    return union_all(
        map(
            chat.read_back,
            chat.format_by_length(turns_with_parts, bpe.Vocabulary.load()),
        )
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to a flatter source mix with the same token budget, sorted in training order."""
    docs = read_corpus(spark, data_dir, "documents")
    return mix_sources(docs, TRAINING_MIX, vocabulary=bpe.Vocabulary.load()).orderBy(
        "mix_position"
    )


def document_shards(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    ``slot`` is a document's position in its shard. Pass the ``map_dir`` of an earlier run to update
    its slot map. Shards depend on byte sizes rather than ids, so ``grown_shard`` cannot be
    predicted and is null.
    """
    text = F.coalesce("text", F.lit(""))
    records, _ = materialize(
        read_corpus(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    map_dir = map_dir or make_scratch_path(spark, "slot-map")
    slot_map = balance_slots(records, map_dir, NUM_SHARDS, group_col="text_hash")
    return with_positions(records, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, for every fiftieth embedding, the five others with the highest inner product."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", quantize(embeddings.embedding, VECTOR_SCALE)
    )
    return top_inner_products(
        vectors.filter(vectors.vec_id % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict every document's language.

    The remaining 25% are flagged ``held_out`` for evaluation. A document with a null id is in
    neither split.
    """
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(docs.doc_id.cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    predictions = predictions.withColumn("held_out", held_out.eqNullSafe(True))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "coverage", "typicality"
    )


def pair_adjacent_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each document's ``text`` and ``fingerprint`` with those of the next one by id."""
    texts = partition_by_id_range(
        docs.select("doc_id", sanitize_text("text").alias("text"))
    )
    return with_lead_columns(with_fingerprint(texts), "text", "fingerprint")


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with those of its edited text and the next document.

    ``pairs`` is the output of :func:`pair_adjacent_fingerprints` plus an ``edited`` text column.
    The similarity to the unrelated next document is a baseline for the similarity to the edit.
    """
    fingerprinted = with_fingerprint(pairs, "edited", "edited_fingerprint")
    return fingerprinted.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_to_hex(fingerprinted.fingerprint).alias("fingerprint"),
        fingerprint_to_hex(fingerprinted.edited_fingerprint).alias(
            "edited_fingerprint"
        ),
        likeness(fingerprinted.fingerprint, fingerprinted.edited_fingerprint).alias(
            "near_edited"
        ),
        likeness(fingerprinted.fingerprint, fingerprinted.next_fingerprint).alias(
            "near_next"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's PII spans, with counts and a digest of those marked ``is_certain``."""
    docs = read_corpus(spark, data_dir, "documents")
    detections = pii.detect_pii(
        docs, pii.fit_detector(generate_synthetic_examples(docs))
    )
    certain_spans = F.filter("spans", lambda span: span.is_certain)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in RULE_BASED_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(detections.spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its group."""
    groups = find_simhash_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def verify_documents(docs: DataFrame, received_col: str) -> DataFrame:
    """Build the documents' manifest and verify each received text against it.

    ``folded_root`` is the root recomputed from the received text and the document's Merkle proof.
    The text is ``verified`` if that matches the manifest's root.
    """
    received_fields = (
        received_col if field == "text" else field for field in MANIFEST_FIELDS
    )
    docs = docs.withColumn("received_leaf", merkle.leaf_digest(*received_fields))
    entries = merkle.build_manifest(
        docs, MANIFEST_FIELDS, keep=["received_leaf"]
    ).entries
    recomputed = entries.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.proof_digest("witness").alias("proof_sha256"),
        merkle.folded_root("received_leaf", "witness").alias("folded_root"),
    )
    return recomputed.withColumn("verified", recomputed.folded_root == recomputed.root)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 0.8 and flag one per group to keep."""
    return find_minhash_groups(
        read_corpus(spark, data_dir, "documents"), BIGRAM_MINHASH
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five cleaning filters remove in each of their 120 orderings.

    The filters reject texts that (A) are too short, (B) are repetitive, (C) have too many uppercase
    letters, (D) contain certain symbols or (E) duplicate an earlier text. Removed documents
    labelled good or toxic are counted separately; multiple labels for a document are ORed together.
    """
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "text", sanitize_text("text")
    )
    docs = docs.withColumn(
        "words", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)
    )
    reject_rules = {
        "A": F.size("words") < 50,
        "B": 100.0 * F.size(F.array_distinct("words")) < 65.0 * F.size("words"),
        "C": 100.0 * F.regexp_count("text", F.lit("[A-Z]")) > 5.0 * F.length("text"),
        "D": docs.text.rlike("[#$%&*|]"),
    }
    flagged = docs.withColumns(reject_rules | {"content": F.unhex(F.sha2("text", 256))})
    flagged, _ = materialize(
        flagged.select("doc_id", "source", "content", *reject_rules)
    )

    labels = read_corpus(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        *named(is_good="bool_or(quality = 1)", is_toxic="bool_or(toxic = 1)")
    )
    flagged = with_duplicate_flag(flagged, "content").join(labels, "doc_id", "left")
    return audit_filters(
        flagged,
        {name: F.col(name) for name in reject_rules} | {"E": F.col("is_repeat")},
        losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )


def _digest_ids(ids: pa.ListArray) -> list[list[str]]:
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    bounds = pairwise(lengths_to_offsets(ids.value_lengths().to_numpy()))
    return [[hashlib.sha256(flat_ids[start:end]).hexdigest() for start, end in bounds]]
