"""Jobs that analyze request volume, errors and user impact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import traffic, volume
from faultscope.operators.prepare import union_clean_logs, clean_log_rows
from faultscope.operators.work_state import (
    aggregate_indicators,
    join_traffic_with_state,
)
from faultscope.plans import shared_sql as sql
from faultscope.plans.inputs import simple_rows, read_simple_rows_until
from faultscope.sources.tables import INDICATORS, read_logs, read_table

_DAILY_TRAFFIC = f"""(
    SELECT instance, log_date, {sql.TRAFFIC} FROM {sql.clean_rows("simple_log")} GROUP BY ALL)"""


def daily_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both logs by day, datacenter and status class, with subtotals for dashboards."""
    return traffic.build_daily_rollup(union_clean_logs(read_logs(spark, data_dir)))


DAILY_TRAFFIC_ROLLUP_SQL = f"""
    SELECT log_name, log_date, dc, if(status >= 400, 'error', 'normal') AS status_class,
           sum(request_count)::BIGINT AS requests, count(DISTINCT instance) AS instances,
           {sql.ratio("sum(time_sum)", "requests")} AS avg_time,
           {sql.ratio("sum(size_sum)", "requests")} AS avg_size
    FROM {sql.BOTH_LOGS} GROUP BY log_name, log_date, CUBE (dc, status_class)"""


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instance's daily and trailing seven-day availability."""
    return traffic.rolling_availability(
        clean_log_rows(read_table(spark, data_dir, "simple_log"))
    )


ROLLING_AVAILABILITY_SQL = f"""
    SELECT today.instance, today.log_date, today.requests, today.errors,
           if(today.requests > 0, 1 - today.errors / today.requests, NULL) AS availability,
           sum(recent.requests)::BIGINT AS requests_7d,
           if(requests_7d > 0, 1 - sum(recent.errors) / requests_7d, NULL) AS availability_7d,
           count(*)::INT AS days_7d, max(earlier.requests) AS requests_week_before
    FROM {_DAILY_TRAFFIC} AS today
    JOIN {_DAILY_TRAFFIC} AS recent
      ON recent.instance = today.instance AND today.log_date - recent.log_date BETWEEN 0 AND 6
    LEFT JOIN {_DAILY_TRAFFIC} AS earlier
      ON earlier.instance = today.instance AND earlier.log_date = today.log_date - 7
    GROUP BY 1, 2, 3, 4"""


def failover_traffic(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Compare each instance's traffic share outside its home datacenter with its baseline."""
    return traffic.failover_traffic(
        simple_rows(spark, data_dir, incident_day),
        read_table(spark, data_dir, "customer_instances"),
        read_table(spark, data_dir, "datacenters"),
    )


FAILOVER_TRAFFIC_SQL = f"""
    SELECT instance, dc_origin, sum(now)::BIGINT AS requests,
           coalesce(sum(now) FILTER (away), 0)::BIGINT AS away_requests,
           if(requests > 0, away_requests / requests, NULL) AS target_away_share,
           if(sum(past) > 0, coalesce(sum(past) FILTER (away), 0) / sum(past), NULL)
               AS history_away_share,
           first(dc ORDER BY now DESC, dc) FILTER (away AND now IS NOT NULL) AS top_away_dc
    FROM (SELECT *, NOT EXISTS (FROM datacenters WHERE dc = served.dc AND dc_label = dc_origin)
                        AS away
          FROM (SELECT instance, dc_origin, dc, sum(request_count) FILTER (weeks_back = 0) AS now,
                       sum(request_count) FILTER (weeks_back > 0) AS past
                FROM {sql.SIMPLE_ROWS} JOIN customer_instances USING (instance)
                WHERE dc_origin IS NOT NULL GROUP BY ALL) AS served)
    GROUP BY instance, dc_origin HAVING count(now) > 0"""


def status_mix_shift(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Measure each instance's status code distribution shift and find the code that grew most."""
    return traffic.compute_status_mix_shift(simple_rows(spark, data_dir, incident_day))


STATUS_MIX_SHIFT_SQL = f"""
    SELECT instance, sum(abs(now / all_now - past / all_past)) OVER own / 2 AS mix_shift,
           status AS top_status, past / all_past AS top_history_share,
           now / all_now AS top_target_share
    FROM (SELECT *, sum(now) OVER (PARTITION BY instance) AS all_now,
                 sum(past) OVER (PARTITION BY instance) AS all_past
          FROM (SELECT instance, status, sum(if(weeks_back = 0, request_count, 0)) AS now,
                       sum(if(weeks_back > 0, request_count, 0)) AS past
                FROM {sql.SIMPLE_ROWS} WHERE request_count > 0 GROUP BY ALL))
    WHERE all_now > 0 AND all_past > 0
    WINDOW own AS (PARTITION BY instance)
    QUALIFY row_number() OVER (own ORDER BY now * all_past - past * all_now DESC, status) = 1"""


def error_hotspots(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Find segments with at least 1% of incident errors and twice their baseline error rate."""
    return traffic.error_hotspots(simple_rows(spark, data_dir, incident_day))


ERROR_HOTSPOTS_SQL = f"""
    SELECT dc, instance, request_type, requests::BIGINT AS requests, errors::BIGINT AS errors,
           errors / requests AS target_rate,
           {sql.ratio("past_errors", "past_requests")} AS history_rate,
           errors - history_rate * requests AS excess_errors
    FROM (SELECT dc, instance, request_type,
                 sum(if(weeks_back = 0, request_count, 0)) AS requests,
                 sum(if(weeks_back = 0, {sql.ERRORS}, 0)) AS errors,
                 sum(request_count) - requests AS past_requests,
                 sum({sql.ERRORS}) - errors AS past_errors
          FROM {sql.SIMPLE_ROWS} GROUP BY CUBE (dc, instance, request_type))
    WHERE coalesce(dc, instance, request_type) IS NOT NULL AND requests > 0 AND errors > 0
      AND errors * 100 >= (SELECT sum({sql.ERRORS}) FROM {sql.SIMPLE_ROWS} WHERE weeks_back = 0)
      AND (past_requests <= 0 OR errors * past_requests >= 2 * past_errors * requests)"""


def work_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the seven usage indicators were ever true for each instance."""
    return aggregate_indicators(read_table(spark, data_dir, "work_state"), ["instance"])


WORK_STATE_ROLLUP_SQL = f"""
    SELECT instance, {", ".join(f"bool_or({sql.indicator(name)}) AS {name}" for name in INDICATORS)}
    FROM work_state WHERE instance IS NOT NULL GROUP BY ALL"""


def traffic_by_work_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily errors with work state to separate user-facing failures from idle-time ones."""
    log_df = clean_log_rows(read_table(spark, data_dir, "simple_log"))
    return join_traffic_with_state(log_df, read_table(spark, data_dir, "work_state"))


TRAFFIC_BY_WORK_STATE_SQL = f"""
    SELECT daily.*, max(state_day) AS state_day, arg_max(day_state, state_day) AS day_state
    FROM {_DAILY_TRAFFIC} AS daily LEFT JOIN {sql.DATED_STATES} AS states
      ON states.instance = daily.instance AND log_date - state_day BETWEEN 0 AND 3
    GROUP BY ALL"""


def robust_volume_scores(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Score incident volume against the weekly median, which is robust to one past incident."""
    return volume.compute_robust_scores(simple_rows(spark, data_dir, incident_day))


ROBUST_VOLUME_SCORES_SQL = f"""
    SELECT instance, request_type, count(past)::INT AS depth, median(past) AS median_volume,
           mad(past) AS mad, coalesce(sum(now), 0)::BIGINT AS target,
           (target - median_volume) / nullif(1.4826 * mad(past), 0) AS robust_z
    FROM (SELECT instance, request_type, weeks_back,
                 sum(request_count::DOUBLE) FILTER (weeks_back > 0) AS past,
                 sum(request_count) FILTER (weeks_back = 0) AS now
          FROM {sql.SIMPLE_ROWS} GROUP BY ALL)
    GROUP BY instance, request_type HAVING depth >= 3"""


def volume_band_backtest(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Measure the volume band's false alarm rate with a leave-one-week-out backtest."""
    return volume.backtest_volume_band(simple_rows(spark, data_dir, incident_day))


VOLUME_BAND_BACKTEST_SQL = f"""
    WITH weekly AS (SELECT instance, request_type, weeks_back, sum(request_count) AS v
                    FROM {sql.SIMPLE_ROWS} WHERE weeks_back > 0 GROUP BY ALL),
    trials AS (
        SELECT own.v AS target, count(*)::INT AS depth, avg(other.v) AS history,
               sqrt((depth * sum(other.v * other.v) - sum(other.v) * sum(other.v))
                    / greatest(depth * (depth - 1), 1)) AS sigma
        FROM weekly AS own JOIN weekly AS other USING (instance, request_type)
        WHERE own.weeks_back <> other.weeks_back
        GROUP BY instance, request_type, own.weeks_back, own.v),
    judged AS (
        SELECT *, history + 2 * sigma AS high,
               if(depth = max(depth) OVER (), greatest(history - 2 * sigma, 0), 0) AS low,
               history > 0 AND target > high AS above, low > 0 AND target < low AS below
        FROM trials)
    SELECT depth, count(*) AS trials, count(*) FILTER (above) AS above_band,
           count(*) FILTER (below) AS below_band,
           count(*) FILTER (above AND target >= 2 * high OR below AND target <= low / 2) AS flagged,
           flagged / count(*) AS false_alarm_rate
    FROM judged GROUP BY depth"""


def silent_instances(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """List instances with no requests in the incident that are usually active on those weekdays."""
    log_df, last_day = read_simple_rows_until(spark, data_dir, incident_day)
    work_state_df = read_table(spark, data_dir, "work_state")
    return traffic.silent_instances(log_df, work_state_df, last_day)


SILENT_INSTANCES_SQL = f"""
    SELECT instance, depth, usual_requests, last_request_at, in_use
    FROM (SELECT instance, count(DISTINCT weeks_back)::INT AS depth,
                 sum(request_count) / depth AS usual_requests
          FROM {sql.SIMPLE_ROWS} WHERE request_count > 0
          GROUP BY instance HAVING min(weeks_back) > 0)
    JOIN (SELECT instance, max(ts) AS last_request_at FROM {sql.clean_rows("simple_log")}
          WHERE request_count > 0 GROUP BY ALL) USING (instance)
    LEFT JOIN (SELECT instance, bool_or({sql.indicator("biweek_state")}) AS in_use FROM work_state
               GROUP BY ALL) USING (instance)"""


def baseline_shift_detection(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Find the change point in each series' weekly volume; earlier history is a poor baseline."""
    log_df, last_day = read_simple_rows_until(spark, data_dir, incident_day)
    return volume.detect_baseline_shifts(log_df, last_day)


BASELINE_SHIFT_DETECTION_SQL = f"""
    WITH weekly AS (
        SELECT instance, request_type, latest_day - 57 AS first_day,
               (log_date - first_day) // 7 AS week_no, sum(request_count) AS volume
        FROM {sql.clean_rows("simple_log")} WHERE latest_day - log_date BETWEEN 2 AND 57 GROUP BY ALL),
    splits AS (
        SELECT *, unnest(range(2, 7)) AS k, coalesce(volume, 0) AS v
        FROM (SELECT *, unnest(range(8)) AS week_no
              FROM (SELECT DISTINCT instance, request_type, first_day FROM weekly))
        LEFT JOIN weekly USING (instance, request_type, first_day, week_no)),
    fits AS (
        SELECT instance, request_type, first_day, k, sum(v) FILTER (week_no < k) AS head,
               sum(v) - head AS tail, 120 * sum(v * v) - 15 * sum(v) * sum(v) AS whole,
               120 * sum(v * v) - 120 // k * head * head - 120 // (8 - k) * tail * tail AS remaining
        FROM splits GROUP BY 1, 2, 3, 4)
    SELECT instance, request_type, first_day + (7 * k)::INT AS shift_date,
           head / k AS level_before, tail / (8 - k) AS level_after,
           {sql.ratio("whole - remaining", "whole")} AS explained
    FROM fits
    QUALIFY row_number() OVER (PARTITION BY instance, request_type ORDER BY remaining, k) = 1"""
