"""Jobs for time-series analysis of errors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import episodes, timeline
from faultscope.operators.prepare import (
    select_comparison_rows,
    clean_log_rows,
    resolve_incident_day,
)
from faultscope.plans import shared_sql as sql
from faultscope.plans.inputs import simple_rows
from faultscope.settings import Settings
from faultscope.sources.tables import read_table

_FAILING_CELLS = f"""(
    SELECT dc, instance, bucket_start, {sql.TRAFFIC} FROM {sql.clean_rows("simple_log")}
    GROUP BY ALL HAVING requests > 0 AND errors * 10 >= requests)"""


def incident_timeline(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Compare each datacenter's incident days with its baseline in five-minute buckets."""
    log = read_table(spark, data_dir, "simple_log")
    settings = resolve_incident_day(log, Settings(incident_day=incident_day))
    return timeline.incident_timeline(
        select_comparison_rows(log, settings), settings.incident_day
    )


INCIDENT_TIMELINE_SQL = f"""
    WITH moved AS (SELECT * REPLACE (bucket_start + to_days(7 * weeks_back) AS bucket_start)
                   FROM {sql.SIMPLE_ROWS}),
    grid AS (SELECT dc, depth, unnest(range((latest_day - 1)::TIMESTAMP,
                    (latest_day + 1)::TIMESTAMP, INTERVAL 5 MINUTE)) AS bucket_start
             FROM (SELECT dc, latest_day, nullif(count(DISTINCT nullif(weeks_back, 0)), 0) AS depth
                   FROM moved GROUP BY ALL))
    SELECT dc, bucket_start,
           coalesce(sum(request_count) FILTER (weeks_back = 0), 0)::BIGINT AS requests,
           coalesce(sum({sql.ERRORS}) FILTER (weeks_back = 0), 0)::BIGINT AS errors,
           coalesce(sum(request_count) FILTER (weeks_back > 0), 0) / max(depth) AS usual_requests,
           coalesce(sum({sql.ERRORS}) FILTER (weeks_back > 0), 0) / max(depth) AS usual_errors
    FROM grid LEFT JOIN moved USING (dc, bucket_start) GROUP BY ALL"""


def incident_window(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Find the start and end of each instance's elevated errors within the incident days."""
    return timeline.find_incident_windows(simple_rows(spark, data_dir, incident_day))


INCIDENT_WINDOW_SQL = f"""
    WITH usual AS (SELECT instance, {sql.TRAFFIC} FROM {sql.SIMPLE_ROWS} WHERE weeks_back > 0
                   GROUP BY ALL HAVING requests > 0),
    steps AS (
        SELECT *, sum(gain) OVER so_far AS gains, sum(errors) OVER so_far AS failures,
               row_number() OVER so_far AS step
        FROM (SELECT now.*, coalesce(usual.requests, 1) AS scale,
                     now.errors::HUGEINT * scale
                         - 2 * coalesce(usual.errors, 0)::HUGEINT * now.requests AS gain
              FROM (SELECT instance, bucket_start, {sql.TRAFFIC} FROM {sql.SIMPLE_ROWS}
                    WHERE weeks_back = 0 GROUP BY ALL) AS now
              LEFT JOIN usual USING (instance))
        WINDOW so_far AS (PARTITION BY instance ORDER BY bucket_start))
    SELECT instance, a.bucket_start AS first_bucket, b.bucket_start AS last_bucket,
           (b.step - a.step + 1)::INT AS buckets,
           (b.failures - a.failures + a.errors)::BIGINT AS errors,
           (b.gains - a.gains + a.gain) / a.scale AS excess
    FROM steps AS a JOIN steps AS b USING (instance) WHERE a.step <= b.step AND excess > 0
    QUALIFY row_number() OVER (
        PARTITION BY instance ORDER BY b.gains - a.gains + a.gain DESC, buckets, a.step) = 1"""


def error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failing buckets into episodes with a start, end and gap since the previous episode."""
    return episodes.error_episodes(
        clean_log_rows(read_table(spark, data_dir, "simple_log"))
    )


ERROR_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(lag(bucket_start) OVER (PARTITION BY dc, instance ORDER BY bucket_start)
                           < bucket_start - INTERVAL 15 MINUTE, true) AS opens
        FROM {_FAILING_CELLS}),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY dc, instance ORDER BY bucket_start) AS episode
        FROM marked)
    SELECT *, date_diff('minute', lag(ended_at) OVER (PARTITION BY dc, instance ORDER BY ended_at),
                        started_at) AS calm_minutes
    FROM (SELECT dc, instance, min(bucket_start) AS started_at,
                 max(bucket_start) + INTERVAL 5 MINUTE AS ended_at,
                 count(*)::INT AS failing_buckets, sum(requests)::BIGINT AS requests,
                 sum(errors)::BIGINT AS errors, max(errors / requests) AS peak_rate
          FROM numbered GROUP BY dc, instance, episode)"""


def outage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failures that are close in time and share a datacenter or instance into incidents."""
    return episodes.outage_clusters(
        clean_log_rows(read_table(spark, data_dir, "simple_log"))
    )


OUTAGE_CLUSTERS_SQL = f"""
    WITH RECURSIVE cells AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY bucket_start, dc, instance) AS id
        FROM {_FAILING_CELLS}),
    near AS (SELECT id, dc, instance,
                    bucket_start + to_minutes(unnest(range(-15, 16, 5))) AS bucket_start
             FROM cells),
    links AS MATERIALIZED (
        SELECT near.id, cells.id AS other FROM near JOIN cells USING (dc, bucket_start)
        UNION SELECT near.id, cells.id FROM near JOIN cells USING (instance, bucket_start)),
    reached(id, origin) AS (
        SELECT id, id FROM links GROUP BY id HAVING id = min(other)
        UNION SELECT other, origin FROM reached JOIN links USING (id))
    SELECT min(bucket_start) AS first_bucket, arg_min(dc, id) AS first_dc,
           max(bucket_start) AS last_bucket, count(*) AS cells, count(DISTINCT dc) AS dcs,
           count(DISTINCT instance) AS instances, sum(errors)::BIGINT AS errors
    FROM cells JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
    GROUP BY origin"""


def error_drift_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect gradual, sustained error increases not visible in any single hour."""
    return timeline.error_drift_alarms(
        clean_log_rows(read_table(spark, data_dir, "simple_log"))
    )


ERROR_DRIFT_ALARMS_SQL = f"""
    WITH RECURSIVE hourly AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY instance ORDER BY hour_start) AS step
        FROM (SELECT instance, date_trunc('hour', ts) AS hour_start, {sql.TRAFFIC}
              FROM {sql.clean_rows("simple_log")} GROUP BY ALL)),
    walk(instance, step, hour_start, hundredths, since) AS (
        SELECT DISTINCT instance, 0::BIGINT, NULL::TIMESTAMP, 0::BIGINT, NULL::TIMESTAMP FROM hourly
        UNION ALL
        SELECT now.instance, now.step, now.hour_start,
               greatest(if(hundredths < 10000, hundredths, 0) + 100 * errors - requests, 0),
               if(hundredths BETWEEN 1 AND 9999, since, now.hour_start)
        FROM walk JOIN hourly AS now ON now.instance = walk.instance AND now.step = walk.step + 1)
    SELECT instance, hour_start AS alarm_hour, hundredths / 100 AS alarm_level,
           since AS rising_since
    FROM walk WHERE hundredths >= 10000"""
