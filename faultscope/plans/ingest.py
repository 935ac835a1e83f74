"""Ingest raw Latin-1 CSV lines into typed tables, quarantine invalid lines and build the report."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from faultscope.functions.arithmetic import named
from faultscope.operators import parsing
from faultscope.operators.combine import union_all
from faultscope.operators.prepare import HAS_KEYS
from faultscope.operators.summary import (
    EvaluatedLogs,
    assemble_report,
    evaluate_for_report,
)
from faultscope.plans import shared_sql as sql
from faultscope.plans.report import publish_report
from faultscope.runtime import checkpoint, make_scratch_path, run_concurrently
from faultscope.settings import DEFAULTS, Settings
from faultscope.sinks.datasets import Publication
from faultscope.sinks.landing import (
    LandingTables,
    open_customer_landing,
    open_log_landing,
    open_work_state_landing,
)
from faultscope.sources.raw_lines import read_raw_lines, scan_lines, with_line_numbers
from faultscope.sources.tables import INDICATORS, LOG_NAMES, read_table


def _read_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export lines, deduplicating any that were delivered more than once."""
    return read_table(spark, data_dir, "export_lines").distinct()


def _ingest_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LandingTables:
    landing = open_log_landing(spark, output_dir or make_scratch_path(spark, "ingest"))
    landing.load(parsing.parse_log_lines(_read_distinct_lines(spark, data_dir)))
    return landing


def request_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load request-log lines into a typed table and return it. The load is idempotent."""
    return _ingest_logs(spark, data_dir, output_dir).accepted.read().drop("log_date")


REQUEST_LOG_INGEST_SQL = f"""
    SELECT * EXCLUDE (line_text, reason) FROM {sql.LOG_LINES} WHERE reason IS NULL"""


def request_log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load request-log lines and return the quarantined lines with their rejection reasons."""
    return _ingest_logs(spark, data_dir, output_dir).quarantine.read()


REQUEST_LOG_QUARANTINE_SQL = f"""
    SELECT file_name, line_no, feed, reason, line_text FROM {sql.LOG_LINES}
    WHERE reason IS NOT NULL AND line_text <> ''"""


def work_state_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load work-state lines into a table with boolean indicators and return it."""
    landing = open_work_state_landing(
        spark, output_dir or make_scratch_path(spark, "ingest")
    )
    landing.load(parsing.parse_work_state_lines(_read_distinct_lines(spark, data_dir)))
    return landing.accepted.read()


_INDICATOR_FIELDS = ", ".join(
    f"{sql.indicator(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(INDICATORS, start=4)
)
WORK_STATE_INGEST_SQL = f"""
    SELECT file_name, line_no, fields[1] AS dc, fields[2] AS state_date, fields[3] AS instance,
           {_INDICATOR_FIELDS}
    FROM {sql.split_lines("'work_state'")} WHERE len(fields) = 10"""


def customer_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customer files, mapping columns by header, and add each instance's listing count."""
    landing = open_customer_landing(
        spark, output_dir or make_scratch_path(spark, "ingest")
    )
    landing.load(parsing.parse_customer_lines(_read_distinct_lines(spark, data_dir)))
    return parsing.with_listing_count(landing.accepted.read())


CUSTOMER_INGEST_SQL = f"""
    WITH lines AS {sql.split_lines("'customers'")}
    SELECT *, count(*) OVER (PARTITION BY instance) AS listings
    FROM (SELECT file_name, body.line_no,
                 body.fields[list_position(head.fields, 'Instance Name')] AS instance,
                 body.fields[list_position(head.fields, 'Datacenter Label')] AS dc_origin
          FROM lines AS body JOIN lines AS head USING (file_name)
          WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.fields) = len(head.fields)
            AND list_contains(head.fields, 'Datacenter Label'))
    WHERE instance IS NOT NULL"""


def run_report_from_files(
    spark: SparkSession,
    simple_path: str,
    pfe_path: str,
    work_state_path: str,
    customers_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
) -> Publication:
    """Run the report pipeline on four CSV paths, each a file, directory or glob.

    The logs are scanned once and written once in parsed form. Line numbers are computed only for
    their rejected lines.
    """
    log_lines_df = scan_lines(spark, simple_path, "simple").union(
        scan_lines(spark, pfe_path, "pfe")
    )
    lookup_dfs = run_concurrently(
        spark,
        partial(read_raw_lines, spark, work_state_path, "work_state"),
        partial(read_raw_lines, spark, customers_path, "customers"),
    )
    return run_report_from_lines(
        log_lines_df, union_all(lookup_dfs), output_dir, settings, file_format
    )


def run_report_from_lines(
    log_lines_df: DataFrame,
    lookup_lines_df: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
) -> Publication:
    """Build and publish the report from valid log and lookup (work-state and customer) lines.

    Rejected lines are published as 'Quarantine'. The logs are evaluated concurrently with a single
    job that parses both lookup feeds.
    """

    def evaluate_log_lines() -> tuple[DataFrame, EvaluatedLogs]:
        parsed_df, latest_days = _store_by_feed_and_day(
            parsing.parse_log_lines(log_lines_df)
        )
        logs = {name: _filter_accepted_lines(parsed_df, name) for name in LOG_NAMES}
        return parsed_df, evaluate_for_report(logs, settings, latest_days)

    def parse_lookup_lines() -> DataFrame:
        parsers = (parsing.parse_work_state_lines, parsing.parse_customer_lines)
        return checkpoint(union_all(parse(lookup_lines_df) for parse in parsers))

    (parsed_df, evaluated_logs), lookup_df = run_concurrently(
        log_lines_df.sparkSession, evaluate_log_lines, parse_lookup_lines
    )
    work_state_df = _filter_accepted_lines(lookup_df, "work_state")
    customers_df = _filter_accepted_lines(lookup_df, "customers")
    report = assemble_report(evaluated_logs, work_state_df, customers_df, settings)
    rejected_df = parsed_df.filter(parsing.IS_REJECTED)
    if "line_no" not in parsed_df.columns:
        rejected_df = with_line_numbers(rejected_df, parsed_df)
    quarantine_df = parsing.rejected(union_all([rejected_df, lookup_df]))
    return publish_report(report, output_dir, file_format, Quarantine=quarantine_df)


def _filter_accepted_lines(parsed_df: DataFrame, feed: str) -> DataFrame:
    return parsed_df.filter(f"feed = '{feed}' AND {parsing.IS_ACCEPTED}")


def _store_by_feed_and_day(parsed_df: DataFrame) -> tuple[DataFrame, dict[str, date]]:
    """Stage parsed log lines as Parquet so that readers can prune by feed, day and column.

    Rows are sorted by day rather than partitioned by it: without a shuffle, each task would write
    one file per day. Each log's latest day is observed during the write to avoid an extra scan.
    """
    spark = parsed_df.sparkSession
    path = make_scratch_path(parsed_df.sparkSession, "parsed")
    is_valid = f"{parsing.IS_ACCEPTED} AND {HAS_KEYS}"
    observation = Observation()
    latest_day_exprs = {
        feed: f"max(if(feed = '{feed}' AND {is_valid}, log_date, NULL))"
        for feed in LOG_NAMES
    }
    sorted_df = parsed_df.observe(
        observation, *named(**latest_day_exprs)
    ).sortWithinPartitions("feed", "log_date")
    sorted_df.write.partitionBy("feed").parquet(path)
    return spark.read.schema(parsed_df.schema).parquet(path), observation.get


def incident_report_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the report pipeline on raw export files stored as one row per line."""
    raw_lines_df = _read_distinct_lines(spark, data_dir)
    output_dir = output_dir or make_scratch_path(spark, "report")
    return run_report_from_lines(raw_lines_df, raw_lines_df, output_dir, settings).read(
        "Statistic"
    )


INCIDENT_REPORT_FROM_FILES_SQL = f"""
    WITH log_rows AS MATERIALIZED ({REQUEST_LOG_INGEST_SQL}),
    simple_rows AS (FROM log_rows WHERE feed = 'simple'),
    pfe_rows AS (FROM log_rows WHERE feed = 'pfe'),
    details AS {sql.both_details(simple="simple_rows", pfe="pfe_rows")},
    states AS ({WORK_STATE_INGEST_SQL}),
    register AS ({CUSTOMER_INGEST_SQL})
    {sql.summary("details", states="states", customers="register")}"""
