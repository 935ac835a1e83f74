"""Publish datasets atomically: readers see the complete new version or the previous one."""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultscope.runtime import run_concurrently, make_unique_name
from faultscope.sinks.commits import Folder

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
# Nulls are written as empty fields and empty strings as "". The reader can distinguish them only
# with a non-empty nullValue, so use a Unicode noncharacter as the sentinel.
_READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_DIALECT | {"multiLine": True, "nullValue": "\uffff"},
}

FILE_FORMATS = tuple(_WRITE_OPTIONS)


class Publication:
    """The latest datasets published in a folder, along with their metadata."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self._content = folder.last_commit().content
        if not self._content:
            raise FileNotFoundError(f"nothing has been published in {path}")
        self._spark = spark
        self.path = f"{folder.path}/{self._content['edition']}"
        self.notes = self._content["notes"]

    def read(self, name: str) -> DataFrame:
        """Read a dataset using the schema it was written with."""
        file_format = self._content["format"]
        schema = StructType.fromJson(self._content["schemas"][name])
        reader = self._spark.read.format(file_format).options(
            **_READ_OPTIONS[file_format]
        )
        return reader.schema(schema).load(f"{self.path}/{name}")


def publish(
    datasets: Mapping[str, DataFrame],
    path: str,
    file_format: str = "parquet",
    **metadata: Any,
) -> Publication:
    """Write ``datasets``, preserving row order, then commit them as the current version.

    An interrupted run leaves an uncommitted folder; rerunning writes a complete new one.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    spark = next(iter(datasets.values())).sparkSession
    folder = Folder(spark, path)
    last_commit = folder.last_commit()
    version = make_unique_name(f"edition-{last_commit.number + 1}")

    def write_dataset(name: str) -> None:
        writer = (
            datasets[name]
            .write.format(file_format)
            .options(**_WRITE_OPTIONS[file_format])
        )
        writer.save(f"{folder.path}/{version}/{name}")

    run_concurrently(spark, *(partial(write_dataset, name) for name in datasets))
    schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
    folder.commit(
        last_commit,
        {
            "edition": version,
            "format": file_format,
            "notes": metadata,
            "schemas": schemas,
        },
    )
    return Publication(spark, path)
