"""Read files as numbered lines of raw bytes for validation and quarantine."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named
from faultscope.runtime import checkpoint


def read_raw_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a file, folder or glob as ``file_name``, ``line_no``, ``feed`` and ``raw_line``."""
    lines = checkpoint(scan_lines(spark, path, feed))
    return with_line_numbers(lines, lines).select(
        "file_name", "line_no", "feed", "raw_line"
    )


def scan_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read lines with their input split offset and read order, but without line numbers.

    Checkpoint the result before numbering it, because the read order can differ between scans.
    """
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        f"'{feed}' AS feed",
        "binary(value) AS raw_line",
    )


def with_line_numbers(selected_lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``selected_lines``, a subset of a checkpointed :func:`scan_lines` result.

    A large file is read in many splits, each numbered independently. Only per-split line counts
    are combined to compute the offsets that convert read order to line numbers.
    """
    split_keys = ["file_name", "split_start"]
    splits = all_lines.groupBy(split_keys).agg(
        *named(lines="count(*)", last_read="max(read_order)")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = splits.select(
        *split_keys, (last_line_no - F.col("last_read")).alias("shift")
    )
    return selected_lines.join(offsets, split_keys).selectExpr(
        "* EXCEPT (split_start, read_order, shift)", "read_order + shift AS line_no"
    )
