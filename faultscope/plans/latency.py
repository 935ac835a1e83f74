"""Latency analysis jobs that complement the report's baseline bands."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import latency
from faultscope.operators.prepare import clean_log_rows
from faultscope.plans import shared_sql as sql
from faultscope.plans.inputs import simple_rows, read_simple_rows_until
from faultscope.settings import PERIOD_DAYS
from faultscope.sources.tables import read_table


def latency_change_split(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Decompose each instance's latency change into request-speed and traffic-mix effects."""
    return latency.latency_change_split(simple_rows(spark, data_dir, incident_day))


LATENCY_CHANGE_SPLIT_SQL = f"""
    WITH sides AS (
        SELECT instance, request_type, weeks_back = 0 AS is_target, sum(request_count) AS requests,
               sum(time_sum) / requests AS latency
        FROM {sql.SIMPLE_ROWS} GROUP BY 1, 2, 3 HAVING requests > 0),
    weighted AS (
        SELECT instance, now.latency AS l1, past.latency AS l0,
               now.requests / sum(now.requests) OVER (PARTITION BY instance) AS w1,
               past.requests / sum(past.requests) OVER (PARTITION BY instance) AS w0
        FROM sides AS now JOIN sides AS past USING (instance, request_type)
        WHERE now.is_target AND NOT past.is_target)
    SELECT instance, count(*) AS series, sum(w0 * l0) AS history_latency,
           sum(w1 * l1) AS target_latency, sum(w1 * (l1 - l0)) AS speed_effect,
           sum(l0 * (w1 - w0)) AS mix_effect
    FROM weighted GROUP BY ALL"""


def weighted_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per request type, weighted by request count."""
    return latency.compute_weighted_percentiles(
        clean_log_rows(read_table(spark, data_dir, "simple_log"))
    )


_WEIGHTED_PERCENTILES = ", ".join(
    f"min(latency) FILTER (reached * 100 >= total * {percentile}) AS p{percentile}"
    for percentile in (50, 75, 95, 99)
)
WEIGHTED_LATENCY_PERCENTILES_SQL = f"""
    SELECT request_type, total::BIGINT AS requests, {_WEIGHTED_PERCENTILES}, max(latency) AS max_latency
    FROM (SELECT request_type, time_sum / request_count AS latency,
                 sum(request_count) OVER (PARTITION BY request_type) AS total,
                 sum(request_count) OVER (PARTITION BY request_type ORDER BY latency) AS reached
          FROM {sql.clean_rows("simple_log")} WHERE request_count > 0 AND time_sum >= 0)
    GROUP BY request_type, total"""


def peer_latency_outliers(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Detect incident latency outliers among peer instances; no series history is required."""
    return latency.detect_peer_outliers(
        simple_rows(spark, data_dir, incident_day, weeks=0)
    )


PEER_LATENCY_OUTLIERS_SQL = f"""
    SELECT instance, request_type, latency, peers, q[2] AS peer_median,
           q[3] + 1.5 * (q[3] - q[1]) AS fence, latency > fence AS outlier
    FROM (SELECT *, count(*) OVER (PARTITION BY request_type) AS peers,
                 quantile_cont(latency, [0.25, 0.5, 0.75]) OVER (PARTITION BY request_type) AS q
          FROM (SELECT instance, request_type, sum(time_sum) / sum(request_count) AS latency
                FROM {sql.SIMPLE_ROWS} WHERE weeks_back = 0
                GROUP BY ALL HAVING sum(request_count) > 0))
    WHERE peers >= 5"""


def clipped_latency_baseline(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Compute each series' latency baseline from pre-target days, sigma-clipping past incidents."""
    log_df, last_day = read_simple_rows_until(spark, data_dir, incident_day)
    is_before_target = f"log_date <= DATE '{last_day}' - {PERIOD_DAYS}"
    return latency.compute_clipped_baseline(log_df.filter(is_before_target))


CLIPPED_LATENCY_BASELINE_SQL = f"""
    WITH RECURSIVE clipping(instance, request_type, day_count, kept, rounds) AS (
        SELECT instance, request_type, count(*), list(latency), 0
        FROM (SELECT instance, request_type, log_date, sum(time_sum) / sum(request_count) AS latency
              FROM {sql.clean_rows("simple_log")} WHERE log_date < latest_day - 1
              GROUP BY ALL HAVING sum(request_count) > 0)
        GROUP BY instance, request_type
        UNION ALL
        SELECT instance, request_type, day_count, inside, rounds + 1
        FROM (SELECT *, [x FOR x IN kept IF abs(x - centre) <= 3 * spread] AS inside
              FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread
                    FROM clipping WHERE list_min(kept) < list_max(kept)))
        WHERE len(inside) < len(kept))
    SELECT instance, request_type, len(kept)::INT AS days_kept,
           (day_count - days_kept)::INT AS days_dropped, rounds, list_avg(kept) AS baseline,
           coalesce(list_stddev_samp(kept), 0) AS sigma, baseline + 2 * sigma AS band_max
    FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY instance, request_type)"""


def latency_load_model(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Fit a linear regression per series to estimate how much incident latency is due to load."""
    return latency.fit_latency_load_model(simple_rows(spark, data_dir, incident_day))


LATENCY_LOAD_MODEL_SQL = f"""
    WITH measured AS (
        SELECT instance, request_type, weeks_back, bucket_start, sum(request_count)::DOUBLE AS x,
               sum(time_sum) / x AS y
        FROM {sql.SIMPLE_ROWS} GROUP BY 1, 2, 3, 4 HAVING x > 0)
    SELECT instance, request_type, points, slope, intercept,
           intercept + slope * mean_load AS expected_latency, actual_latency
    FROM (SELECT instance, request_type, count(*) AS points, regr_slope(y, x) AS slope,
                 regr_intercept(y, x) AS intercept
          FROM measured WHERE weeks_back > 0
          GROUP BY ALL HAVING points >= 10 AND count(DISTINCT x) > 1)
    LEFT JOIN (SELECT instance, request_type, avg(x) AS mean_load, avg(y) AS actual_latency
               FROM measured WHERE weeks_back = 0 GROUP BY ALL) USING (instance, request_type)"""
