"""File-level access to request logs, so that jobs can skip the files they do not need."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named
from faultscope.sources.tables import LOG_NAMES, read_parquet, table_path

# A file with the same path, size and modification time is assumed to be unchanged.
FILE_IDENTITY = {
    "path": "_metadata.file_path",
    "size": "_metadata.file_size",
    "modified": "unix_millis(_metadata.file_modification_time)",
}


class LogFiles(NamedTuple):
    """A metadata-only ``listing`` of a log's files, and the ``rows`` they contain."""

    listing: DataFrame
    rows: DataFrame

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, table: str = "simple_log"
    ) -> "LogFiles":
        """List a Parquet file or folder with any partition layout."""
        listing = (
            spark.read.format("binaryFile").load(path).select(*named(**FILE_IDENTITY))
        )
        # Coalesce because Spark plans tasks by file size, even though no content is read.
        listing = listing.coalesce(spark.sparkContext.defaultParallelism)
        return cls(listing, read_parquet(spark, path, table))


class FileRange(NamedTuple):
    """Path and modification time bounds for a set of files; constant in size, unlike a file list.

    Files from one load are written at about the same time, so the bounds rarely match other files.
    """

    first_path: str
    last_path: str
    first_modified: int
    last_modified: int

    @staticmethod
    def aggregate() -> Column:
        """Return an aggregate expression for the min and max of ``path`` and ``modified``."""
        return F.expr("struct(min(path), max(path), min(modified), max(modified))")

    @classmethod
    def around(cls, ranges: Iterable["FileRange"]) -> "FileRange":
        """Return the smallest range that covers one or more ranges."""
        first_paths, last_paths, first_times, last_times = zip(*ranges, strict=True)
        return cls(min(first_paths), max(last_paths), min(first_times), max(last_times))

    def read(self, df: DataFrame) -> DataFrame:
        """Filter a scan to the files in this range. Spark prunes the rest without opening them."""
        path = F.expr(FILE_IDENTITY["path"])
        modified = F.expr(FILE_IDENTITY["modified"])
        in_time_range = modified.between(self.first_modified, self.last_modified)
        return df.filter(in_time_range & path.between(self.first_path, self.last_path))


def list_logs(spark: SparkSession, data_dir: str) -> dict[str, LogFiles]:
    """List the files of both request logs in ``data_dir``, keyed by log name."""
    return {name: list_log(spark, data_dir, name) for name in LOG_NAMES}


def list_log(spark: SparkSession, data_dir: str, log_name: str) -> LogFiles:
    """List the files of one request log in ``data_dir``."""
    return LogFiles.at(
        spark, table_path(data_dir, f"{log_name}_log"), f"{log_name}_log"
    )
