"""Landing tables for parsed lines: a typed table for accepted rows and a quarantine for rejects."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators.parsing import IS_ACCEPTED, LINE_KEYS, rejected
from faultscope.runtime import checkpoint, run_concurrently
from faultscope.sinks.table import StoredTable
from faultscope.sources.tables import INDICATORS, LOG_SCHEMA

_LINE_SCHEMA = "file_name string, line_no bigint"
_QUARANTINE_SCHEMA = f"{_LINE_SCHEMA}, feed string, reason string, line_text string"


class LandingTables:
    """The accepted and quarantine tables for a feed type, keyed by file name and line number."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        schema = f"{_LINE_SCHEMA}, {fields}"
        self.accepted = StoredTable(spark, f"{path}/accepted", schema, partition_by)
        self.quarantine = StoredTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)

    def load(self, parsed_df: DataFrame) -> None:
        """Insert parsed lines that are not already stored, skipping empty lines."""
        parsed_df = checkpoint(parsed_df)
        run_concurrently(
            parsed_df.sparkSession,
            partial(self.accepted.insert_new, parsed_df.filter(IS_ACCEPTED), LINE_KEYS),
            partial(self.quarantine.insert_new, rejected(parsed_df), LINE_KEYS),
        )


def open_log_landing(spark: SparkSession, base_dir: str) -> LandingTables:
    """Open the request log landing tables; accepted rows are partitioned by feed and day."""
    fields = f"feed string, {LOG_SCHEMA}, log_date date"
    return LandingTables(spark, f"{base_dir}/request_log", fields, ["feed", "log_date"])


def open_work_state_landing(spark: SparkSession, base_dir: str) -> LandingTables:
    """Open the work state landing tables."""
    indicator_fields = ", ".join(f"{name} boolean" for name in INDICATORS)
    fields = f"dc string, state_date string, instance string, {indicator_fields}"
    return LandingTables(spark, f"{base_dir}/work_state", fields)


def open_customer_landing(spark: SparkSession, base_dir: str) -> LandingTables:
    """Open the customer registry landing tables."""
    return LandingTables(
        spark, f"{base_dir}/customers", "instance string, dc_origin string"
    )
