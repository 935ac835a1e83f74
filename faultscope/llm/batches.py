"""Helpers for running Python functions on size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from faultscope.llm.frames import temp_column_name

BATCH_BYTES = 2 * 2**20
_OUTPUT_BATCH_ROWS = 4096
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES``, unless the session already configures a limit.

    Vectorized code needs tens of bytes of memory per byte of text, so Spark's default is too large.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each batch of ``inputs``.

    ``func`` takes one Arrow array per input and returns one array or list per output column. Only
    the inputs are serialized to Python. A new column replaces an existing one of the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        results = zip(func(*arrays), fields, strict=True)
        typed_arrays = [pa.array(values, field.type) for values, field in results]
        return pa.StructArray.from_arrays(typed_arrays, fields=fields)

    # Wrap the UDF in a generator to block filter pushdown, which would evaluate it twice.
    result_col = temp_column_name()
    udf_result = F.explode(F.array(F.arrow_udf(compute_batch, output_schema)(*inputs)))
    output_columns = {name: F.col(result_col)[name] for name in output_schema.names}
    return (
        df.withColumn(result_col, udf_result)
        .withColumns(output_columns)
        .drop(result_col)
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable], schema: str
) -> DataFrame:
    """Replace each row with the tuples that ``func`` yields for it, with no limit on their count."""
    limit_arrow_batch_size(df.sparkSession)
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outputs = (
            output
            for batch in batches
            for row in batch.to_pylist()
            for output in func(row)
        )
        for chunk in batched(outputs, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(expand_partition, schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges from each start to its stop."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)
