"""Format conversations with typed content parts into training text with a loss mask."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from faultscope.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    with_arrow_columns,
)
from faultscope.llm.bpe import Vocabulary
from faultscope.llm.chat_template import (
    ChatTemplate,
    TurnFlattener,
    parse_turns,
    unescape,
)
from faultscope.llm.frames import sanitize_text
from faultscope.llm.ranking import with_group_index
from faultscope.operators.combine import union_all
from faultscope.runtime import materialize

SEGMENT_TURNS = 256

_TURN_SCHEMA = (
    "formatted string, loss_spans array<struct<start: bigint, end: bigint>>,"
    " attachments array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>,"
    " n_tokens bigint"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_tokens bigint, n_attachments bigint"
)


def build_text_parts(text_col: str) -> Column:
    """Build the content parts array for a text-only turn."""
    return F.array(
        F.struct(F.lit("text").alias("type"), sanitize_text(text_col).alias("text"))
    )


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply the chat template to each turn and concatenate the turns of each conversation.

    Only ``conv_id``, ``turn``, ``role`` and ``parts`` are read. Each part is a struct with a
    ``type`` (text, image, audio or document) and the applicable fields among ``text``, ``uri``,
    ``width``, ``height``, ``seconds`` and ``pages``. A part of unknown type is treated as a
    document if it has a ``uri``, and as text otherwise.

    The result has ``conv_id``, ``segment``, ``formatted``, ``loss_spans`` (the loss mask), ordered
    ``attachments`` and ``n_tokens`` (counted with placeholders expanded). Offsets are in code
    points of ``formatted``. A conversation with at most ``segment_turns`` turns produces one row,
    regardless of turn numbering. Longer conversations are distributed across tasks and split into
    segments of up to ``segment_turns`` turns, with one row per segment.

    A null role, text or parts array is treated as empty, and null IDs form a single conversation.
    Null turn numbers sort last, ties are broken by formatted text, and duplicate rows are kept as
    separate turns. Empty input produces an empty result.
    """
    return union_all(format_by_length(turns, vocabulary, template, segment_turns))


def format_by_length(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> list[DataFrame]:
    """Return the output of :func:`format_conversations` split by conversation length.

    The first DataFrame holds the short conversations; a second holds the long ones, if any.
    Short conversations are partitioned by ``conv_id``, and a union would prevent downstream
    steps from reusing that partitioning.
    """
    turns = turns.select("conv_id", "turn", "role", "parts")
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids, metrics = materialize(turn_counts.where(F.col("count") > segment_turns))
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    turn_order = F.asc_nulls_last("turn")
    tiebreakers = ("formatted", "attachments")

    short_df = turns.join(long_ids, is_long, "anti") if metrics["rows"] else turns
    turn_index = (
        F.row_number().over(
            Window.partitionBy("conv_id").orderBy(turn_order, *tiebreakers)
        )
        - 1
    )
    short_df = _format_turns(short_df, vocabulary, template).withColumn(
        "place", turn_index
    )
    if not metrics["rows"]:
        return [_concat_turns(short_df, segment_turns)]
    long_df = _format_turns(turns.join(long_ids, is_long, "semi"), vocabulary, template)
    # A text prefix is enough to distribute rows with the same turn number across range partitions.
    long_df = with_group_index(
        long_df, "conv_id", turn_order, F.left("formatted", F.lit(64)), then=tiebreakers
    )
    return [
        _concat_turns(short_df, segment_turns),
        _concat_turns(long_df, segment_turns),
    ]


def _format_turns(
    turns: DataFrame, vocabulary: Vocabulary, template: ChatTemplate
) -> DataFrame:
    """Format each turn independently, without a shuffle."""

    def format_batch(roles: pa.Array, parts: pa.Array) -> tuple:
        pairs = zip(roles.to_pylist(), parts.to_pylist(), strict=True)
        flattened = [
            TurnFlattener(template, role, turn_parts or [])
            for role, turn_parts in pairs
        ]
        token_ids = vocabulary.encode(
            [text.encode() for turn in flattened for text in turn.prose]
        )
        text_token_counts = np.diff(
            token_ids.offsets.to_numpy()[
                lengths_to_offsets([len(t.prose) for t in flattened])
            ]
        )
        return (
            [turn.formatted for turn in flattened],
            [turn.loss_spans for turn in flattened],
            [turn.attachments for turn in flattened],
            text_token_counts + [turn.fixed_tokens for turn in flattened],
        )

    formatted_turns = with_arrow_columns(
        turns, format_batch, _TURN_SCHEMA, sanitize_text("role"), turns.parts
    )
    return formatted_turns.drop("role", "parts")


def _concat_turns(formatted_turns: DataFrame, segment_turns: int) -> DataFrame:
    """Concatenate turns in ``place`` order into bounded segments with segment-relative offsets."""
    formatted_turns = formatted_turns.withColumn(
        "segment", F.expr(f"place div {segment_turns}")
    )
    length = F.length("formatted")
    cumulative_length = F.sum(length).over(
        Window.partitionBy("conv_id", "segment").orderBy("place")
    )
    offset = F.col("offset")

    def shift_offsets(record: Column, *fields: str) -> Column:
        for field in fields:
            record = record.withField(field, record[field] + offset)
        return record

    turn = F.struct(
        "place",
        "formatted",
        F.transform(
            "loss_spans", lambda span: shift_offsets(span, "start", "end")
        ).alias("loss_spans"),
        F.transform("attachments", lambda item: shift_offsets(item, "start")).alias(
            "attachments"
        ),
    )
    segments = formatted_turns.withColumn("offset", cumulative_length - length).groupBy(
        "conv_id", "segment"
    )
    segments = segments.agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return segments.select(
        "conv_id",
        "segment",
        F.array_join("turns.formatted", "").alias("formatted"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )


def read_back(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for validation against the source.

    ``turns_sha256`` hashes the role and content of every turn, each followed by a line feed.
    ``loss_sha256`` hashes the unescaped text selected by the loss mask. Hashing requires each
    conversation's segments in order, but processes them one at a time.
    """
    limit_arrow_batch_size(segments.sparkSession)
    id_field = StructField("conv_id", segments.schema["conv_id"].dataType)
    schema = StructType([id_field, *StructType.fromDDL(_DIGEST_SCHEMA)])
    row_type = pa.struct(list(to_arrow_schema(schema)))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (conv_id, *_digest_segments(group))
            for conv_id, group in groupby(rows, lambda row: row["conv_id"])
        )
        for digest_batch in batched(digests, 4096):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, row_type))

    # Unlike repartition, a window reuses any existing partitioning by conv_id.
    segment_rank = F.row_number().over(Window.partitionBy("conv_id").orderBy("segment"))
    sorted_segments = segments.withColumn("place", segment_rank).sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(digest_partition, schema)


def _digest_segments(segments: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
    for segment in segments:
        formatted = segment["formatted"]
        for role, content in parse_turns(formatted):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_tokens += segment["n_tokens"]
        n_attachments += len(segment["attachments"])
    digests = n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return *digests, formatted_chars, n_tokens, n_attachments
