"""Read trusted Latin-1 CSV exports directly into the input tables.

This is the fast path: it scans once, accepts any ISO timestamp format and fails on the first
malformed line. To quarantine bad records, use :mod:`faultscope.sources.raw_lines` instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.sources.tables import (
    CUSTOMER_HEADERS,
    LOG_KEYS,
    LOG_MEASURES,
    WORK_STATE_SCHEMA,
)

_DIALECT = {"encoding": "ISO-8859-1", "escape": '"', "mode": "FAILFAST"}


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the CSV export of an input table."""
    readers = {
        "simple_log": read_log_csv,
        "pfe_log": read_log_csv,
        "work_state": read_work_state_csv,
        "customer_instances": read_customers_csv,
        "datacenters": read_list_csv,
        "interfaces": read_list_csv,
    }
    return readers[table](spark, path)


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless request logs. Only empty fields are null; integers accept 200.0 as 200."""
    string_schema = ", ".join(f"{name} string" for name in (*LOG_KEYS, *LOG_MEASURES))
    return spark.read.csv(path, string_schema, **_DIALECT).selectExpr(
        "dc",
        _strict_cast_expr("ts", "TIMESTAMP_NTZ"),
        "instance",
        "request_type",
        _strict_cast_expr("status", "INT", whole=True),
        _strict_cast_expr("request_count", "BIGINT", whole=True),
        _strict_cast_expr("time_sum", "DOUBLE"),
        _strict_cast_expr("size_sum", "DOUBLE"),
    )


def read_work_state_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless work-state files, leaving the indicators as strings."""
    return spark.read.csv(path, WORK_STATE_SCHEMA, **_DIALECT)


def read_list_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a manually maintained lookup table as strings. All files must have the same header."""
    options = _DIALECT | {"encoding": encoding}
    return spark.read.csv(path, header=True, enforceSchema=False, **options)


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``instance`` and ``dc_origin`` from the customer list."""
    return read_list_csv(spark, path, _DIALECT["encoding"]).select(
        *(F.col(header).alias(name) for name, header in CUSTOMER_HEADERS.items())
    )


def _strict_cast_expr(column: str, sql_type: str, whole: bool = False) -> str:
    value_expr = rf"regexp_replace({column}, r'\.0*$', '')" if whole else column
    fallback = f"if({column} IS NULL, NULL, raise_error('cannot read {column} from ' || {column}))"
    return f"coalesce(try_cast({value_expr} AS {sql_type}), {fallback}) AS {column}"
