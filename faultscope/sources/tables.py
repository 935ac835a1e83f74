"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from faultscope.runtime import enable_skew_join_optimization

LOG_NAMES = ("simple", "pfe")
LOG_KEYS = ("dc", "ts", "instance", "request_type", "status")
LOG_MEASURES = ("request_count", "time_sum", "size_sum")
LOG_SCHEMA = (
    "dc string, ts timestamp_ntz, instance string, request_type string, status int,"
    " request_count bigint, time_sum double, size_sum double"
)
LOADED_LOG_SCHEMA = f"{LOG_SCHEMA}, loaded_at timestamp_ntz"

WORK_STATE_KEYS = ("dc", "state_date", "instance")
INDICATORS = (
    "logins",
    "started",
    "completed",
    "created",
    "canceled",
    "day_state",
    "biweek_state",
)
WORK_STATE_SCHEMA = ", ".join(
    f"{name} string" for name in (*WORK_STATE_KEYS, *INDICATORS)
)

# Maps the two columns the report needs to their headers in the customer file.
CUSTOMER_HEADERS = {"instance": "Instance Name", "dc_origin": "Datacenter Label"}

RAW_LINES_SCHEMA = "file_name string, line_no bigint, feed string, raw_line binary"

SCHEMAS = {
    "simple_log": LOADED_LOG_SCHEMA,
    "pfe_log": LOADED_LOG_SCHEMA,
    "work_state": WORK_STATE_SCHEMA,
    "customer_instances": (
        "instance string, dc_origin string, customer_id bigint, customer_name string"
    ),
    "export_lines": RAW_LINES_SCHEMA,
    "impact_reviews": "review_id bigint, instance string, review_day date, impacted boolean",
    "datacenters": "dc string, dc_label string, dc_region string",
    "interfaces": "request_type string, interface_name string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in ``data_dir``, which may point to a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read ``path`` with the schema for ``table``. Enables skew join optimization for hot keys."""
    enable_skew_join_optimization(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read both request logs from ``data_dir``, keyed by log name."""
    return {name: read_table(spark, data_dir, f"{name}_log") for name in LOG_NAMES}
