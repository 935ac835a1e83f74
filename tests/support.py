"""Test helpers for building small inputs and comparing results."""

import math
import sys
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from faultscope.cli import discover_batch_jobs
from faultscope.runtime import session_builder
from faultscope.sources.tables import LOADED_LOG_SCHEMA, SCHEMAS, table_path

INCIDENT_DAY = datetime(2024, 3, 12)

_INJECTED_FAILURES = {}

# The tests run thousands of tiny jobs, which the optimising JIT compiler only slows down.
_QUICK_START_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<int>": "INTEGER[]",
    "array<string>": "VARCHAR[]",
}


def local_session():
    """Return a local SparkSession for tests.

    The session time zone has a DST transition on 2024-03-10, which must not affect any result.
    """
    spark = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _QUICK_START_JVM)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def arrow_table(rows, schema):
    """Build an Arrow table from tuples and a flat DDL schema such as 'a int, b string'."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES.get(dtype, dtype)) for name, dtype in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema=LOADED_LOG_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def log_row(days_back, count=10, *, minute=600, time=None, size=None, **fields):
    """Build a log row dated ``days_back`` days before INCIDENT_DAY.

    By default, each request has a latency of 2 and a size of 100.
    """
    ts = at(days_back, minute)
    row = {
        "dc": "d1",
        "ts": ts,
        "instance": "A",
        "request_type": "get",
        "status": 200,
        "request_count": count,
        "time_sum": 2 * count if time is None else time,
        "size_sum": 100 * count if size is None else size,
        "loaded_at": ts + timedelta(hours=1),
    }
    return tuple((row | fields).values())


def day(days_back):
    return INCIDENT_DAY.date() - timedelta(days=days_back)


def at(days_back, minute=600):
    return INCIDENT_DAY + timedelta(days=-days_back, minutes=minute)


def index_by(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    indexed = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(indexed) == len(rows)
    return indexed


@contextmanager
def stopped_at_commit(folder, number, after=False):
    """Inject a failure at the ``number``-th commit in ``folder`` and expect the block to raise.

    The failure occurs just before the commit, or just after it if ``after`` is true.
    """
    calls = count(1)
    _INJECTED_FAILURES[folder] = lambda: next(calls) == (
        2 * number if after else 2 * number - 1
    )
    try:
        with pytest.raises(Exception, match="stopped for the test"):
            yield
    finally:
        del _INJECTED_FAILURES[folder]


def with_failure_injection(commit):
    """Wrap ``Folder.commit`` to raise the failures registered by :func:`stopped_at_commit`."""

    def maybe_fail(folder):
        for path, should_fail in list(_INJECTED_FAILURES.items()):
            if folder.path.startswith(path) and should_fail():
                raise RuntimeError("stopped for the test")

    def wrapped_commit(folder, *args):
        maybe_fail(folder)
        commit(folder, *args)
        maybe_fail(folder)

    return wrapped_commit


def jobs_with_sql():
    """Return ``{name: (job, query)}`` for each batch job whose module defines its reference SQL."""
    return {
        name: (job, query)
        for name, job in discover_batch_jobs().items()
        if (query := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
    }


def run_sql(query, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        result = connection.sql(query)
        return (
            list(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )


def assert_matches_sql(df, query, data_dir):
    expected_schema, expected_rows = run_sql(query, data_dir)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_rows(df, expected_rows)


def assert_rows(result, expected, tolerance=1e-9):
    """Assert that two DataFrames or row lists match in any order, with a tolerance for doubles."""

    def values_match(got, want):
        if isinstance(got, float) and isinstance(want, float | int):
            return math.isclose(got, want, rel_tol=1e-9, abs_tol=tolerance)
        return got == want

    actual, expected = (
        rows if isinstance(rows, list) else rows.collect()
        for rows in (result, expected)
    )
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            math.inf if row[i] is None else row[i] for i in sorted(float_indices)
        ]

    for got, want in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=False
    ):
        matches = len(got) == len(want) and all(map(values_match, got, want))
        assert matches, f"got {tuple(got)} instead of {tuple(want)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
