"""Data quality and reconciliation jobs for the logs and the report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import audit
from faultscope.plans import shared_sql as sql
from faultscope.plans.inputs import simple_rows
from faultscope.settings import DEFAULTS, Settings
from faultscope.sources.tables import LOG_KEYS, read_logs, read_table

_HAS_NULL_KEY = " OR ".join(f"{key} IS NULL" for key in LOG_KEYS)

# Manually maintained lookup tables: table name -> (join key in the logs, value column).
_LOOKUPS = {
    "customer_instances": ("instance", "dc_origin"),
    "datacenters": ("dc", "dc_label"),
    "interfaces": ("request_type", "interface_name"),
}


def log_calendar(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each log's incident day and every date's period; ``strict`` disallows unused dates."""
    return audit.log_calendar(read_logs(spark, data_dir), strict)


LOG_CALENDAR_SQL = f"""
    SELECT log_name, log_date, incident_day, (incident_day - log_date)::INT AS day_offset,
           CASE WHEN day_offset <= 57 AND day_offset - day_offset // 7 * 7 < 2
                THEN printf('%02d', day_offset // 7 * 7) END AS period_label,
           CASE WHEN period_label = '00' THEN 'target' WHEN period_label IS NULL THEN 'unused'
                ELSE 'history' END AS side,
           row_count, instances, requests
    FROM (SELECT log_name, log_date, latest_day AS incident_day, count(*) AS row_count,
                 count(DISTINCT instance) AS instances, {sql.TRAFFIC}
          FROM {sql.BOTH_LOGS} GROUP BY ALL)"""


def history_coverage(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Report the history depth of each series, including new and vanished series."""
    return audit.history_coverage(simple_rows(spark, data_dir, incident_day))


HISTORY_COVERAGE_SQL = f"""
    SELECT instance, request_type, weeks AS weeks_back, depth, full_depth,
           coalesce(target, 0)::BIGINT AS target_requests,
           CASE WHEN depth = 0 THEN 'new' WHEN target IS NULL THEN 'vanished'
                WHEN depth < full_depth THEN 'short' ELSE 'full' END AS coverage
    FROM (SELECT *, len(weeks)::INT AS depth, max(len(weeks)::INT) OVER () AS full_depth
          FROM (SELECT instance, request_type,
                       list_sort(list_distinct(list(nullif(weeks_back, 0)))) AS weeks,
                       sum(request_count) FILTER (weeks_back = 0) AS target
                FROM {sql.SIMPLE_ROWS} GROUP BY ALL))"""


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in both logs and detect collisions between their concatenated labels."""
    return audit.series_catalog(read_logs(spark, data_dir))


SERIES_CATALOG_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY series_label) AS label_users
    FROM (SELECT instance, request_type, bool_or(log_name = 'simple') AS in_simple,
                 bool_or(log_name = 'pfe') AS in_pfe, min(ts) AS first_ts, max(ts) AS last_ts,
                 count(DISTINCT log_date)::INT AS days_seen,
                 instance || request_type AS series_label
          FROM {sql.BOTH_LOGS} GROUP BY ALL)"""


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per load date, the data quality issues that would silently drop or distort rows."""
    customers = read_table(spark, data_dir, "customer_instances")
    return audit.build_quality_profile(read_logs(spark, data_dir), customers)


LOG_QUALITY_PROFILE_SQL = f"""
    SELECT log_name, loaded_at::DATE AS load_date, count(*) AS row_count,
           count(*) FILTER ({_HAS_NULL_KEY}) AS null_key_rows,
           count(*) FILTER (request_count + time_sum + size_sum IS NULL) AS null_measure_rows,
           count(*) FILTER (least(request_count, time_sum, size_sum) < 0) AS negative_rows,
           count(*) FILTER (request_count = 0) AS zero_count_rows,
           count(*) FILTER (status < 100 OR status > 599) AS odd_status_rows,
           count(instance) FILTER (listed IS NULL) AS unlisted_rows,
           count(*) FILTER (epoch_us(loaded_at) - epoch_us(ts) > 86400000000) AS late_rows,
           count(*) FILTER (arrival > 1) AS repeat_rows
    FROM (SELECT *, row_number() OVER (
                     PARTITION BY log_name, dc, ts, instance, request_type, status, request_count,
                                  time_sum, size_sum
                     ORDER BY loaded_at) AS arrival
          FROM (SELECT 'simple' AS log_name, * FROM simple_log
                UNION ALL SELECT 'pfe', * FROM pfe_log))
    LEFT JOIN (SELECT instance, true AS listed FROM customer_instances) USING (instance)
    GROUP BY ALL"""


def lookup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, unused, blank and ambiguous entries in the manually maintained lookup tables.

    Each entry includes its traffic across both logs, so fixes can be prioritized by impact.
    """
    lookups = {
        name: read_table(spark, data_dir, name).select(*cols)
        for name, cols in _LOOKUPS.items()
    }
    return audit.reconcile_lookups(read_logs(spark, data_dir), lookups)


LOOKUP_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS list_name, entry,
           CASE WHEN listed.listings IS NULL THEN 'unlisted' WHEN last_seen IS NULL THEN 'unused'
                ELSE ['blank', 'ok', 'several'][1 + least(listed.listed_values, 2)] END AS finding,
           coalesce(listings, 0) AS listings, coalesce(listed_values, 0) AS listed_values,
           coalesce(requests, 0) AS requests, last_seen
    FROM (SELECT {key_col} AS entry, count(*) AS listings, count(DISTINCT {value_col}) AS listed_values
          FROM {table} WHERE {key_col} IS NOT NULL GROUP BY ALL) AS listed
    FULL JOIN (SELECT {key_col} AS entry, {sql.TRAFFIC}, max(ts) AS last_seen
               FROM {sql.BOTH_LOGS} GROUP BY ALL) USING (entry)"""
    for table, (key_col, value_col) in _LOOKUPS.items()
)


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness by hours since the end of a day, to help schedule the report."""
    return audit.arrival_completeness(read_logs(spark, data_dir))


ARRIVAL_COMPLETENESS_SQL = f"""
    WITH waits AS (
        SELECT wait_hours, lead(wait_hours) OVER (ORDER BY wait_hours) AS next_hours
        FROM (SELECT unnest([0, 1, 3, 6, 12, 24, 72, 168]) AS wait_hours)),
    timed AS (
        SELECT *, log_date + to_hours(24 + wait_hours) AS due,
               log_date + to_hours(24 + next_hours) AS next_due,
               max(loaded_at) OVER (PARTITION BY log_name) AS last_load
        FROM {sql.BOTH_LOGS}, waits WHERE request_count > 0),
    steps AS (
        SELECT log_name, dc, wait_hours, count(DISTINCT log_date) FILTER (due <= last_load) AS days,
               sum(if(due <= last_load, request_count, 0))::BIGINT AS requests,
               coalesce(
                   sum(if(loaded_at <= due AND next_due <= last_load, request_count, 0))
                       / sum(request_count) FILTER (next_due BETWEEN loaded_at AND last_load),
                   sum(if(due BETWEEN loaded_at AND last_load, request_count, 0))
                       / nullif(requests, 0)) AS step
        FROM timed GROUP BY log_name, dc, wait_hours)
    SELECT * EXCLUDE (step), if(days > 0, product(step) OVER onwards, NULL) AS arrived_share
    FROM steps WINDOW onwards AS (PARTITION BY log_name, dc ORDER BY wait_hours DESC)"""


def control_sum_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile request counts between the raw logs and the report, and check the control sum."""
    return audit.reconcile_request_counts(read_logs(spark, data_dir), settings)


_DISPOSITION_SUMS = ", ".join(
    f"coalesce(sum(request_count) FILTER (fate = '{disposition}'), 0)::BIGINT AS {disposition}_requests"
    for disposition in ("null_key", "unused_day", "unreported", "history", "target")
)
CONTROL_SUM_AUDIT_SQL = " UNION ALL ".join(
    f"""(
    WITH reported AS MATERIALIZED {sql.detail(rows_sql)},
    dated AS (SELECT *, (SELECT max(log_date) FROM {sql.clean_rows(f"{log_name}_log")}) - ts::DATE AS back
              FROM {log_name}_log),
    fates AS (
        SELECT *,
               CASE WHEN {_HAS_NULL_KEY} THEN 'null_key'
                    WHEN back > 57 OR back - back // 7 * 7 > 1 THEN 'unused_day'
                    WHEN anomaly IS NULL THEN 'unreported'
                    WHEN back > 1 THEN 'history' ELSE 'target' END AS fate
        FROM dated LEFT JOIN reported USING (instance, request_type))
    SELECT '{log_name}' AS log_name, *
    FROM (SELECT coalesce(sum(request_count), 0)::BIGINT AS input_requests, {_DISPOSITION_SUMS} FROM fates)
    POSITIONAL JOIN (
        SELECT count(*) AS series, coalesce(sum(total_history * periods), 0) AS rebuilt_history,
               coalesce(max(abs(total_history - requests / periods)), 0) < 1e-6 AS control_ok
        FROM (SELECT instance, request_type, total_history, count(DISTINCT back // 7) AS periods,
                     coalesce(sum(request_count), 0) AS requests
              FROM fates WHERE fate = 'history' GROUP BY ALL)))"""
    for log_name, rows_sql in (
        ("simple", sql.SIMPLE_ROWS),
        ("pfe", sql.active_rows("pfe_log")),
    )
)
