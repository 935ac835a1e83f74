"""Pair each document with the next one by id, avoiding a single-partition sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.frames import count_below, hash_bucket, long_array

TASK_BYTES = 2**25

_RANGES_PER_TASK = 16
_MAX_RANGES = 2**20
_MAX_ID = 2**63 - 1


def partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Repartition documents by ``doc_id`` range, with about ``TASK_BYTES`` of ``text`` per task.

    Range boundaries are ids sampled by hash. Each boundary row is also copied to the previous
    range (marked ``is_lent``), so every row's successor is available within its own range.
    """
    sort_key = F.coalesce("doc_id", F.lit(_MAX_ID))
    row_count, min_id, total_bytes = docs.agg(
        F.count("*"), F.min(sort_key), F.sum(F.octet_length("text"))
    ).first()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, (total_bytes or 0) // TASK_BYTES)
    stride = max(16, row_count // min(_RANGES_PER_TASK * num_partitions, _MAX_RANGES))
    sampled_ids = (
        docs.filter(hash_bucket(stride, sort_key) == 0).select(sort_key).distinct()
    )
    boundaries = sorted({min_id or 0, *(row[0] for row in sampled_ids.collect())})

    boundary_index = count_below(long_array(boundaries), sort_key)
    is_boundary = F.get(long_array(boundaries), boundary_index).eqNullSafe(sort_key)
    copy_flags = F.when(is_boundary, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    range_index = F.when(is_boundary & ~F.col("is_lent"), boundary_index).otherwise(
        boundary_index - 1
    )
    ranged_docs = docs.withColumn("is_lent", F.explode(copy_flags))
    ranged_docs = ranged_docs.withColumn(
        "id_range", F.pmod(range_index, F.lit(len(boundaries)))
    )
    return ranged_docs.repartition(num_partitions, "id_range")


def with_lead_columns(ranged_docs: DataFrame, *columns: str) -> DataFrame:
    """Add the next document's ``columns`` as ``next_<name>`` to :func:`partition_by_id_range` output.

    The last document wraps around to the first. Null ids sort last, and ties are broken by text.
    """
    window = Window.partitionBy("id_range").orderBy(
        "is_lent", F.asc_nulls_last("doc_id"), "text"
    )
    lead_columns = {f"next_{name}": F.lead(name).over(window) for name in columns}
    return (
        ranged_docs.withColumns(lead_columns)
        .filter(~F.col("is_lent"))
        .drop("is_lent", "id_range")
    )
