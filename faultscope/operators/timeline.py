"""Error time series. Each operator aggregates into time buckets, then processes them in order."""

from datetime import date

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import (
    widen_count,
    named,
    ratio_or_null,
    sum_columns,
)
from faultscope.functions.clock import floor_timestamp, minutes_between
from faultscope.operators.prepare import (
    IS_HISTORY,
    IS_TARGET,
    sum_target_and_history,
    aggregate_traffic,
)
from faultscope.settings import (
    BUCKET_MINUTES,
    HEALTHY_ERROR_SHARE,
    PERIOD_BUCKETS,
    PERIOD_DAYS,
)


def incident_timeline(rows: DataFrame, incident_day: date) -> DataFrame:
    """Return gap-filled target buckets per datacenter, with their averages from earlier weeks."""
    target_start = f"CAST(DATE '{incident_day}' - {PERIOD_DAYS - 1} AS TIMESTAMP_NTZ)"
    offset_minutes = minutes_between(
        target_start, "bucket_start + INTERVAL 7 DAYS * weeks_back"
    )
    buckets = aggregate_traffic(rows, "dc", "weeks_back", "bucket_start")
    per_step = buckets.groupBy(
        "dc", *named(step=f"int({offset_minutes} div {BUCKET_MINUTES})")
    ).agg(
        *sum_columns(
            requests=f"if({IS_TARGET}, requests, 0)",
            errors=f"if({IS_TARGET}, errors, 0)",
            past_requests=f"if({IS_HISTORY}, requests, 0)",
            past_errors=f"if({IS_HISTORY}, errors, 0)",
        ),
        *named(week_bits=f"bit_or(if({IS_HISTORY}, shiftleft(1, weeks_back), 0))"),
    )
    # Collect each datacenter's 576 steps into one map to fill gaps without rescanning the log.
    map_entry = "struct(step, struct(requests, errors, past_requests, past_errors))"
    per_dc = per_step.groupBy("dc").agg(
        *named(
            depth="bit_count(bit_or(week_bits))",
            seen=f"map_from_entries(collect_list({map_entry}))",
        )
    )
    grid = per_dc.selectExpr("*", f"explode(sequence(0, {PERIOD_BUCKETS - 1})) AS step")
    return grid.selectExpr("*", "try_element_at(seen, step) AS sums").selectExpr(
        "dc",
        f"{target_start} + INTERVAL {BUCKET_MINUTES} MINUTES * step AS bucket_start",
        "coalesce(sums.requests, 0) AS requests",
        "coalesce(sums.errors, 0) AS errors",
        f"{ratio_or_null('coalesce(sums.past_requests, 0)', 'depth')} AS usual_requests",
        f"{ratio_or_null('coalesce(sums.past_errors, 0)', 'depth')} AS usual_errors",
    )


def find_incident_windows(rows: DataFrame) -> DataFrame:
    """Find each instance's run of target buckets with the most errors above twice its baseline rate.

    This is a maximum subarray problem: the best run ending at a bucket starts at the minimum prefix
    sum of excess errors. The excess is scaled by the instance's historical request count to keep
    it an integer, so ties compare exactly.
    """
    # History rows get a null bucket, so they aggregate into a single row per instance.
    with_bucket = rows.selectExpr("*", f"if({IS_TARGET}, bucket_start, NULL) AS bucket")
    buckets = sum_target_and_history(
        with_bucket,
        ["instance", "bucket"],
        requests="request_count",
        errors="error_count",
    )
    buckets = buckets.selectExpr(
        "*",
        "sum(history_requests) OVER (PARTITION BY instance) AS usual_requests",
        "sum(history_errors) OVER (PARTITION BY instance) AS usual_errors",
    )
    threshold = f"2 * {widen_count('if(usual_requests > 0, usual_errors, 0)')} * target_requests"
    buckets = buckets.filter("bucket IS NOT NULL").selectExpr(
        "instance",
        "bucket",
        "target_errors AS errors",
        "greatest(usual_requests, 1) AS scale",
        f"{widen_count('target_errors')} * greatest(usual_requests, 1) - {threshold} AS excess",
    )
    running_window = "OVER (PARTITION BY instance ORDER BY bucket)"
    prefix_sums = buckets.selectExpr(
        "*",
        f"int(count(*) {running_window}) AS position",
        f"sum(excess) {running_window} AS excess_through",
        f"sum(errors) {running_window} AS errors_through",
    )
    start = """struct(excess_through - excess AS excess_before, -position AS latest_first,
                      position, bucket, errors_through - errors AS errors_before)"""
    runs = prefix_sums.selectExpr(
        "*", f"min({start}) {running_window} AS start"
    ).selectExpr(
        "instance",
        "excess_through - start.excess_before AS gain",
        """struct(start.bucket AS first_bucket, bucket AS last_bucket,
                  position - start.position + 1 AS buckets,
                  errors_through - start.errors_before AS errors,
                  double(excess_through - start.excess_before) / scale AS excess) AS run""",
    )
    best_run = named(run="min_by(run, struct(-gain, run.buckets, run.first_bucket))")
    return (
        runs.filter("gain > 0")
        .groupBy("instance")
        .agg(*best_run)
        .select("instance", "run.*")
    )


def error_drift_alarms(rows: DataFrame, alarm_level: int = 100) -> DataFrame:
    """Emit an alarm when an instance's CUSUM of hourly excess errors reaches ``alarm_level``.

    Excess is measured against the healthy error share. The sum resets after each alarm, so it
    needs a fold rather than a window function. The fold runs over hourly totals (24 per day
    regardless of traffic), scaled to integers to keep the arithmetic exact.
    """
    allowance, scale = HEALTHY_ERROR_SHARE.as_integer_ratio()
    hourly = rows.groupBy("instance", *named(hour=floor_timestamp("ts", 60))).agg(
        *sum_columns(rise=f"error_count * {scale} - request_count * {allowance}")
    )
    per_instance = hourly.groupBy("instance").agg(
        *named(hours="sort_array(collect_list(struct(hour, rise)))")
    )
    cusum = "(drift.level + now.rise)"
    drift_start = "coalesce(drift.since, now.hour)"
    reset_state = "0L AS level, CAST(NULL AS TIMESTAMP_NTZ) AS since"
    empty_alarms = """CAST(array() AS ARRAY<STRUCT<
        alarm_hour: TIMESTAMP_NTZ, alarm_level: DOUBLE, rising_since: TIMESTAMP_NTZ>>)"""
    alarm = f"""struct(now.hour AS alarm_hour, {cusum} / {scale} AS alarm_level,
                       {drift_start} AS rising_since)"""
    alarms_expr = f"""aggregate(
        hours,
        struct({reset_state}, {empty_alarms} AS alarms),
        (drift, now) -> CASE
            WHEN {cusum} <= 0 THEN struct({reset_state}, drift.alarms AS alarms)
            WHEN {cusum} >= {alarm_level * scale}
                THEN struct({reset_state}, drift.alarms || array({alarm}) AS alarms)
            ELSE struct({cusum} AS level, {drift_start} AS since, drift.alarms AS alarms)
        END,
        drift -> drift.alarms)"""
    return per_instance.selectExpr("instance", f"inline({alarms_expr})")
