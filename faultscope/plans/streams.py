"""Streaming jobs, run by replaying a stored table as a stream."""

from pyspark.sql import DataFrame, SparkSession

from faultscope.plans import shared_sql as sql
from faultscope.runtime import make_scratch_path
from faultscope.sources.tables import read_logs, read_table
from faultscope.streaming.alert_state import AlertStateJob
from faultscope.streaming.band_alerts import BandAlertsJob
from faultscope.streaming.buckets import BucketTableJob, InstanceScoresJob
from faultscope.streaming.file_ingest import FileIngestJob
from faultscope.streaming.late_rows import LateRowsJob
from faultscope.streaming.pairing import PairingJob
from faultscope.streaming.replay import replay
from faultscope.streaming.sessions import SessionsJob
from faultscope.streaming.sliding_rates import SlidingRatesJob
from faultscope.streaming.work_state import WorkStateJob


def stream_bucket_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the Simple log's five-minute bucket table, handling late rows and restarts."""
    job = BucketTableJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "simple_log"))


STREAM_BUCKET_TABLE_SQL = f"""
    SELECT bucket_start, dc, instance, request_type, status, {sql.MEASURES}, count(*) AS source_rows
    FROM {sql.clean_rows("simple_log")} GROUP BY ALL"""


def stream_instance_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update instance scores as rows arrive and the incident day advances."""
    job = InstanceScoresJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "simple_log"))


STREAM_INSTANCE_SCORES_SQL = f"""
    SELECT instance, {sql.LATEST_DAY} AS incident_day, {sql.SCORE}
    FROM {sql.SIMPLE_DETAIL} GROUP BY instance"""


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw log lines, deduplicating redeliveries, and return ingestion counts per file."""
    job = FileIngestJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "export_lines"))


STREAM_FILE_INGEST_SQL = f"""
    SELECT file_name, feed, count(*) AS distinct_lines, max(arrivals) - count(*) AS redelivered,
           count(*) FILTER (line_text = '') AS empty_lines,
           count(*) FILTER (reason IS NULL) AS accepted,
           count(reason) FILTER (line_text <> '') AS rejected,
           coalesce(sum(request_count) FILTER (reason IS NULL), 0)::BIGINT AS requests
    FROM {sql.LOG_LINES}
    JOIN (SELECT file_name, feed, count(*) AS arrivals FROM export_lines GROUP BY ALL)
    USING (file_name, feed) GROUP BY ALL"""


def stream_band_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check live buckets against stored bands and maintain a table of latency and error alerts."""
    log = read_table(spark, data_dir, "simple_log")
    job = BandAlertsJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, log, set_up=lambda: job.store_bands(log))


STREAM_BAND_ALERTS_SQL = f"""
    WITH live AS MATERIALIZED (
        FROM (SELECT instance, request_type, bucket_start, {sql.TRAFFIC}, sum(time_sum) AS spent
              FROM {sql.SIMPLE_ROWS} WHERE weeks_back = 0 GROUP BY ALL HAVING requests > 0)
        JOIN {sql.SIMPLE_DETAIL} USING (instance, request_type))
    SELECT instance, request_type, bucket_start, 'total_time' AS metric, requests,
           spent / requests AS observed, total_time_max AS band_max
    FROM live WHERE band_max > 0 AND observed >= 1 AND observed >= 2 * band_max
    UNION ALL
    SELECT instance, request_type, bucket_start, 'error_rate', requests,
           errors / requests AS observed, error_rate_max AS band_max
    FROM live WHERE observed = 1 OR observed >= 1e-2 AND observed >= 2 * band_max"""


def stream_sliding_error_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute error rate and latency per datacenter in one-hour windows sliding by 15 minutes."""
    job = SlidingRatesJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "pfe_log"))


STREAM_SLIDING_ERROR_RATE_SQL = f"""
    SELECT dc, window_start, {sql.TRAFFIC}, {sql.ratio("errors", "requests")} AS error_rate,
           {sql.ratio("sum(time_sum)", "requests")} AS avg_time
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45]))
                        AS window_start
          FROM {sql.clean_rows("pfe_log")})
    GROUP BY dc, window_start"""


def stream_log_pairing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join PFE server errors to Simple ones within five minutes to find errors in both logs."""
    job = PairingJob(spark, output_dir or make_scratch_path(spark, "stream"))
    logs = read_logs(spark, data_dir)
    return replay(job, logs["pfe"], logs["simple"])


STREAM_LOG_PAIRING_SQL = f"""
    SELECT seen.*, count(other.ts) AS partner_rows,
           coalesce(sum(other.request_count), 0)::BIGINT AS partner_errors,
           min(other.ts) AS first_partner_ts
    FROM (SELECT dc, instance, request_type, ts, sum(request_count)::BIGINT AS pfe_errors
          FROM {sql.clean_rows("pfe_log")} WHERE status >= 500 GROUP BY ALL) AS seen
    LEFT JOIN (FROM {sql.clean_rows("simple_log")} WHERE status >= 500) AS other
      ON other.dc = seen.dc AND other.instance = seen.instance
     AND other.request_type = seen.request_type
     AND other.ts BETWEEN seen.ts - INTERVAL 5 MINUTE AND seen.ts + INTERVAL 5 MINUTE
    GROUP BY ALL"""


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each instance's activity, splitting on gaps longer than 30 minutes."""
    job = SessionsJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "pfe_log"))


STREAM_ACTIVITY_SESSIONS_SQL = f"""
    SELECT instance, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS row_count, {sql.TRAFFIC}
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY instance ORDER BY ts) AS gaps
          FROM (SELECT *, lag(ts) OVER (PARTITION BY instance ORDER BY ts)
                              < ts - INTERVAL 30 MINUTE AS after_gap
                FROM {sql.clean_rows("pfe_log")}))
    GROUP BY instance, gaps"""


def stream_alert_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Open and close error rate alerts per instance, with hysteresis to prevent flapping."""
    job = AlertStateJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "simple_log"))


STREAM_ALERT_STATE_SQL = f"""
    WITH steps AS MATERIALIZED (
        SELECT *,
               count(*) FILTER (errors * 10 >= requests) OVER (own ROWS 1 PRECEDING) = 2 AS opens,
               count(*) FILTER (errors * 100 < requests) OVER (own ROWS 2 PRECEDING) = 3 AS closes
        FROM (SELECT instance, bucket_start, {sql.TRAFFIC} FROM {sql.clean_rows("simple_log")}
              GROUP BY ALL HAVING requests > 0)
        WINDOW own AS (PARTITION BY instance ORDER BY bucket_start)),
    turns AS (
        SELECT * FROM steps WHERE opens OR closes
        QUALIFY opens <> lag(opens, 1, false) OVER (PARTITION BY instance ORDER BY bucket_start)),
    alerts AS (
        SELECT instance, bucket_start AS opened_at,
               lead(bucket_start) OVER (PARTITION BY instance ORDER BY bucket_start) AS closed_at
        FROM turns QUALIFY opens)
    SELECT instance, opened_at, closed_at, sum(errors)::BIGINT AS errors
    FROM alerts JOIN steps USING (instance)
    WHERE bucket_start BETWEEN opened_at AND coalesce(closed_at, bucket_start) GROUP BY ALL"""


def stream_late_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine PFE rows that arrive too late for live alerting and count them per datacenter."""
    job = LateRowsJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "pfe_log"))


STREAM_LATE_ROWS_SQL = f"""
    SELECT dc, loaded_at::DATE AS load_date, count(*) FILTER (late IS NOT true) AS on_time_rows,
           count(*) FILTER (late) AS late_rows,
           coalesce(sum(request_count) FILTER (late), 0)::BIGINT AS late_requests,
           min(ts) FILTER (late) AS oldest_late_ts
    FROM (SELECT *, ts + INTERVAL 2 HOUR < max(ts) OVER (ORDER BY loaded_at RANGE BETWEEN
                        UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS late
          FROM {sql.clean_rows("pfe_log")})
    GROUP BY ALL"""


def stream_work_state_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each instance's latest work state; an older row never overwrites a newer one."""
    job = WorkStateJob(spark, output_dir or make_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "work_state"))


STREAM_WORK_STATE_UPSERT_SQL = f"""
    SELECT *, max(state_day) FILTER (day_state) OVER (PARTITION BY instance) AS last_working_day
    FROM {sql.DATED_STATES} QUALIFY state_day = max(state_day) OVER (PARTITION BY instance)"""
