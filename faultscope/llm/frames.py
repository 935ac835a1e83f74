"""Column expressions and joins shared by the corpus operators. None runs Python on the executors."""

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 4096


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def hash_bucket(n_buckets: int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a bucket id from 0 to ``n_buckets`` - 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` column, sending all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, even those inside array lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    max_exponent = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(F.sequence(max_exponent, F.lit(0)), F.lit(0), advance)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has one row per ``join_key``, salting to avoid skew.

    Rows with the same key are spread across up to ``NUM_SALTS`` tasks by hashing ``salt_by``. Lookup
    rows are replicated only for the salts that occur with their key, so rare keys cost nothing extra.
    """
    salt_col = temp_column_name()
    salted_df = df.withColumn(salt_col, hash_bucket(NUM_SALTS, salt_by))
    salted_lookup_df = (
        salted_df.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, salt_col], "left").drop(salt_col)


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows by hash, regardless of partitioning."""
    n_buckets = max(1, df.count() // (2 * max_rows))
    sampled_df = df.filter(hash_bucket(n_buckets, *df.columns) == 0).distinct()
    return sampled_df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)
