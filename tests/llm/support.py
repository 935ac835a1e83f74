"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultscope.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "two words",
    "12345 !!!",
    "nul\x00 and   line\r\nbreaks\x0b\x0c\x1c\x85",
    "İSTANBUL ǅ ß é   日本語のテキスト 😀👩‍👩‍👧",
    "same same same same same same same same",
]


def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def table(spark, rows, schema):
    """Build a DataFrame from tuples, in two partitions and without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    data = pa.array(rows, pa.struct(list(to_arrow_schema(spark_schema))))
    return spark.createDataFrame(
        pa.Table.from_struct_array(data), spark_schema
    ).coalesce(2)


def documents(spark, texts):
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def prose(seed, num_words, syllables="ba de fi go hu ka le mi no pu ra se ti vo"):
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` for strings, bytes and longs."""
    state = 42
    for value in values:
        if isinstance(value, int):
            value = value.to_bytes(8, "little", signed=True)
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value, state
        )
    return state - 2**64 * (state >= 2**63)


def collect_column(df, name, order="doc_id"):
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).fetchall()


def write_corpus(folder, **tables):
    """Write a corpus directory from tuples; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        row_type = pa.struct(list(to_arrow_schema(StructType.fromDDL(schema))))
        arrow_table = pa.Table.from_struct_array(
            pa.array(tables.get(name, []), row_type)
        )
        pq.write_table(arrow_table, f"{folder}/{name}.parquet")
    return str(folder)
