"""Row numbering within arbitrarily large groups, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.frames import temp_column_name
from faultscope.runtime import materialize

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def with_group_index(
    df: DataFrame,
    group_col: Column | str,
    *order_cols: Column | str,
    then: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based index in its group (``place``) and the group's size (``width``).

    A window would sort a whole group in one task. Range partitioning splits large groups instead,
    and only one count per group and partition is aggregated. Null keys form their own group. Ties
    are broken within a single task by the ``then`` columns, which may hold large values.
    """
    row_id_col = temp_column_name()
    segment_col = temp_column_name()
    offset_col = temp_column_name()
    group_col = F.col(group_col) if isinstance(group_col, str) else group_col
    sorted_df = df.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols, *then
    )
    numbered, _ = materialize(
        sorted_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    segment_key = F.struct(
        group_col.alias("group"), F.shiftright(row_id_col, _ROW_BITS).alias("range")
    )
    numbered = numbered.withColumn(segment_col, segment_key).drop("width")

    segments = numbered.groupBy(segment_col).agg(
        F.count("*").alias("rows"), F.max(row_id_col).alias("last")
    )
    group_window = Window.partitionBy(f"{segment_col}.group")
    last_index = F.sum("rows").over(group_window.orderBy(f"{segment_col}.range")) - 1
    group_size = F.sum("rows").over(group_window).alias("width")
    segments = segments.select(
        segment_col, (last_index - F.col("last")).alias(offset_col), group_size
    )
    indexed = numbered.join(segments, segment_col).withColumn(
        "place", F.col(row_id_col) + F.col(offset_col)
    )
    return indexed.drop(row_id_col, segment_col, offset_col)
