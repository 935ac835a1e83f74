"""Jobs that explain the report's anomaly flags and break down incident impact."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultscope.operators import cooccurrence, impact, precedents, variants
from faultscope.operators.detail import anomaly_detail, evaluate_logs
from faultscope.operators.flags import explode_flag_reasons
from faultscope.operators.prepare import latest_day
from faultscope.plans import shared_sql as sql
from faultscope.settings import DEFAULTS, Settings
from faultscope.sources.tables import read_logs, read_table


def anomaly_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each flagged series' anomalous metrics, with the direction and band limit breached."""
    details_df = evaluate_logs(read_logs(spark, data_dir), settings)
    return explode_flag_reasons(details_df, ["log_name", *settings.series_keys])


ANOMALY_REASONS_SQL = f"WITH details AS MATERIALIZED {sql.both_details()}" + " UNION ALL ".join(
    f"""SELECT log_name, instance, request_type, '{metric}' AS metric,
               if({metric}_delta_pct < 0, 'down', 'up') AS direction,
               {metric}_history AS history, {metric}_target AS target,
               if(direction = 'down', {metric}_min, {metric}_max) AS band_edge,
               {metric}_delta_pct AS delta_pct
        FROM details WHERE anomaly_adj = 1 AND {condition}"""
    for metric, condition in sql.FLAG_RULES.items()
)


def datacenter_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up incident impact to the datacenter, region and fleet levels."""
    details_df = evaluate_logs(
        read_logs(spark, data_dir), replace(settings, by_dc=True)
    )
    return impact.datacenter_impact(
        details_df, read_table(spark, data_dir, "datacenters")
    )


DATACENTER_IMPACT_SQL = f"""
    SELECT ['dc', 'region', NULL, 'fleet'][1 + grouping(dc_region, dc)] AS grain, dc_region, dc,
           count(DISTINCT instance) AS instances,
           count(DISTINCT instance) FILTER (score > 0) AS hit_instances, avg(score) AS mean_score
    FROM (SELECT dc, instance, greatest(anomaly_adj_simple, anomaly_adj_pfe) AS score,
                 coalesce((SELECT min(dc_region) FROM datacenters WHERE dc = report.dc), 'unknown')
                     AS dc_region
          FROM ({sql.summary(sql.both_details("dc, instance"), "dc, instance")}) AS report)
    WHERE score IS NOT NULL GROUP BY ROLLUP (dc_region, dc) HAVING count(*) > 0"""


def interface_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize impact per product interface, including its most frequently flagged request type."""
    details_df = evaluate_logs(read_logs(spark, data_dir), settings.require_merged())
    return impact.interface_impact(
        details_df, read_table(spark, data_dir, "interfaces")
    )


INTERFACE_IMPACT_SQL = f"""
    SELECT log_name, interface_name, count(*) AS series, sum(anomaly_adj)::BIGINT AS flagged,
           count(DISTINCT instance) FILTER (anomaly_adj = 1) AS hit_instances,
           {sql.ratio("sum(total_history * anomaly_adj)", "sum(total_history)")}
               AS flagged_volume_share,
           first(request_type ORDER BY type_flags DESC, request_type) FILTER (type_flags > 0)
               AS worst_request_type
    FROM (SELECT *, sum(anomaly_adj) OVER (PARTITION BY log_name, interface_name, request_type)
                        AS type_flags
          FROM (SELECT * REPLACE (coalesce(interface_name, 'unmapped') AS interface_name)
                FROM {sql.both_details()}
                LEFT JOIN (SELECT DISTINCT * FROM interfaces WHERE interface_name IS NOT NULL)
                USING (request_type)
                WHERE anomaly_adj IS NOT NULL))
    GROUP BY ALL"""


def worst_hit_customers(
    spark: SparkSession, data_dir: str, top: int = 100, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank customers by lost requests plus excess errors, so support can prioritize outreach."""
    detail_df = anomaly_detail(
        read_table(spark, data_dir, "simple_log"), settings.require_merged()
    )
    customers_df = read_table(spark, data_dir, "customer_instances")
    return impact.worst_hit_customers(detail_df, customers_df, top)


WORST_HIT_CUSTOMERS_SQL = f"""
    SELECT customer_id,
           row_number() OVER (ORDER BY round(lost_requests + excess_errors, 3) DESC,
                              customer_id)::INT AS place,
           * EXCLUDE (customer_id)
    FROM (SELECT customer_id, count(DISTINCT instance) AS hit_instances, count(*) AS flagged_series,
                 sum(greatest(total_min - total_target, 0)) AS lost_requests,
                 sum(greatest(error_rate_target - error_rate_max, 0) * total_target)
                     AS excess_errors
          FROM {sql.SIMPLE_DETAIL} JOIN customer_instances USING (instance)
          WHERE anomaly_adj = 1 AND customer_id IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 100"""


def log_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure, per request type, how often the two logs agree on which instances are anomalous."""
    return impact.log_agreement(
        evaluate_logs(read_logs(spark, data_dir), settings.require_merged())
    )


LOG_AGREEMENT_SQL = f"""
    WITH judged AS MATERIALIZED (FROM {sql.both_details()} WHERE anomaly_adj IS NOT NULL)
    SELECT request_type, count(*) FILTER (s + p = 2) AS both_flagged,
           count(*) FILTER (s > p) AS simple_only, count(*) FILTER (s < p) AS pfe_only,
           count(*) FILTER (s + p = 0) AS neither_flagged,
           count(*) FILTER (s + p IS NULL) AS unmatched, avg((s = p)::INT) AS agreement
    FROM (SELECT instance, request_type, anomaly_adj AS s FROM judged WHERE log_name = 'simple')
    FULL JOIN (SELECT instance, request_type, anomaly_adj AS p FROM judged WHERE log_name = 'pfe')
    USING (instance, request_type) GROUP BY ALL"""


def flagged_together(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of request types whose anomaly flags co-occur on the same instances."""
    detail_df = anomaly_detail(
        read_table(spark, data_dir, "simple_log"), settings.require_merged()
    )
    return cooccurrence.compute_flag_cooccurrence(detail_df)


FLAGGED_TOGETHER_SQL = f"""
    WITH judged AS MATERIALIZED (FROM {sql.SIMPLE_DETAIL} WHERE anomaly_adj IS NOT NULL)
    SELECT a.request_type AS type_a, b.request_type AS type_b, count(*) AS judged_both,
           sum(a.anomaly_adj)::BIGINT AS flagged_a, sum(b.anomaly_adj)::BIGINT AS flagged_b,
           sum(a.anomaly_adj * b.anomaly_adj)::BIGINT AS flagged_both,
           flagged_both * judged_both / (flagged_a * flagged_b) AS lift
    FROM judged AS a JOIN judged AS b ON a.instance = b.instance AND a.request_type < b.request_type
    GROUP BY 1, 2 HAVING flagged_both > 0"""


def masked_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find anomalies masked by aggregating across datacenters, and those flagged only in aggregate."""
    return variants.masked_anomalies(
        read_table(spark, data_dir, "simple_log"), settings
    )


MASKED_ANOMALIES_SQL = f"""
    SELECT instance, request_type, anomaly_adj AS merged_flag, judged_dcs, flagged_dcs,
           CASE WHEN flagged_dcs = [] THEN 'merged_only' WHEN anomaly_adj = 1 THEN 'both'
                ELSE 'masked' END AS verdict
    FROM {sql.SIMPLE_DETAIL}
    JOIN (SELECT instance, request_type, count(anomaly_adj)::INT AS judged_dcs,
                 coalesce(list(dc ORDER BY dc) FILTER (anomaly_adj = 1), []) AS flagged_dcs
          FROM {sql.detail(sql.SIMPLE_ROWS, "dc, instance")} GROUP BY ALL)
    USING (instance, request_type)
    WHERE anomaly_adj = 1 OR flagged_dcs <> []"""


def sensitivity_sweep(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Count anomaly flags for each combination of band width and latency percentile."""
    log_df = read_table(spark, data_dir, "simple_log")
    return variants.sensitivity_sweep(
        log_df, settings=Settings(incident_day=incident_day)
    )


SENSITIVITY_SWEEP_SQL = f"WITH swept AS MATERIALIZED {sql.SIMPLE_ROWS}" + " UNION ALL ".join(
    f"""SELECT {sigmas} AS band_sigmas, {percentile} AS latency_percentile, count(*) AS series,
               count(*) FILTER (anomaly = 1) AS raw_flags,
               count(*) FILTER (anomaly_adj = 1) AS adjusted_flags,
               count(DISTINCT instance) FILTER (anomaly_adj = 1) AS hit_instances
        FROM {sql.detail("swept", percent=percentile, sigmas=sigmas)}"""
    for sigmas in (1, 2, 3, 4)
    for percentile in (50, 75, 90, 99)
)


def score_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare scores as of the end of the incident day with scores including late-arriving rows."""
    return variants.compute_restated_scores(
        read_table(spark, data_dir, "simple_log"), settings
    )


SCORE_RESTATEMENT_SQL = f"""
    WITH on_time AS (FROM {sql.SIMPLE_ROWS} WHERE loaded_at <= latest_day + 1),
    late AS (SELECT instance, sum(request_count) AS requests FROM {sql.SIMPLE_ROWS}
             WHERE loaded_at > latest_day + 1 GROUP BY ALL)
    SELECT instance, avg(early.anomaly_adj) AS early_score, avg(whole.anomaly_adj) AS final_score,
           count(*) FILTER (early.anomaly_adj IS DISTINCT FROM whole.anomaly_adj) AS changed_series,
           coalesce(max(late.requests), 0)::BIGINT AS late_requests
    FROM {sql.SIMPLE_DETAIL} AS whole
    LEFT JOIN {sql.detail("on_time")} AS early USING (instance, request_type)
    LEFT JOIN late USING (instance) GROUP BY ALL"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each reviewed day's scores against its review labels to choose an alert threshold."""
    log_df = read_table(spark, data_dir, "simple_log")
    reviews_df = read_table(spark, data_dir, "impact_reviews")
    eligible_df = impact.filter_valid_reviews(reviews_df).filter(
        f"review_day <= DATE '{latest_day(log_df)}'"
    )
    review_days = [
        day for (day,) in eligible_df.select("review_day").distinct().collect()
    ]
    return impact.score_calibration(
        variants.compute_scores_by_day(log_df, review_days), reviews_df
    )


_REVIEWED_DAYS = f"""
    SELECT DISTINCT review_day FROM impact_reviews WHERE review_day <= {sql.LATEST_DAY}"""
SCORE_CALIBRATION_SQL = f"""
    SELECT min_score, count(*) AS verdicts, count(*) FILTER (is_hit) AS impacted,
           count(*) - count(score) AS unscored, count(*) FILTER (score >= min_score) AS alarms,
           count(*) FILTER (is_hit AND score >= min_score) AS confirmed,
           confirmed / nullif(alarms, 0) AS "precision", confirmed / nullif(impacted, 0) AS recall
    FROM (SELECT instance, review_day, impacted AS is_hit, unnest(range(11)) / 10 AS min_score
          FROM impact_reviews WHERE COLUMNS(* EXCLUDE review_id) IS NOT NULL)
    LEFT JOIN (SELECT instance, incident_day AS review_day, avg(anomaly_adj) AS score
               FROM {sql.details_by_day(_REVIEWED_DAYS)} GROUP BY ALL) USING (instance, review_day)
    GROUP BY min_score"""


def similar_incidents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the past days closest to each datacenter's current symptoms by cosine similarity."""
    log_df = read_table(spark, data_dir, "simple_log")
    days = variants.list_days_with_rows(log_df)
    incident_day = settings.incident_day or max(days, default=date.today())
    details_df = variants.compute_details_by_day(
        log_df, [*days, incident_day], replace(settings, by_dc=True)
    )
    return precedents.similar_incidents(details_df, incident_day)


_SYMPTOMS = " UNION ALL ".join(
    f"""SELECT dc, incident_day, (request_type, '{metric}', coalesce({metric}_delta_pct < 0, false))
               AS symptom
        FROM details WHERE anomaly_adj = 1 AND {condition}"""
    for metric, condition in sql.FLAG_RULES.items()
)
_LOGGED_DAYS = f"SELECT DISTINCT log_date FROM {sql.clean_rows('simple_log')}"
SIMILAR_INCIDENTS_SQL = f"""
    WITH details AS MATERIALIZED {sql.details_by_day(_LOGGED_DAYS, "dc, instance")},
    profiles AS (
        SELECT *, series / sqrt(sum(series * series) OVER (PARTITION BY dc, incident_day)) AS weight
        FROM (SELECT dc, incident_day, symptom, count(*) AS series
              FROM ({_SYMPTOMS}) GROUP BY ALL)),
    matches AS (
        SELECT today.dc, past.dc AS past_dc, past.incident_day AS past_day,
               count(*) AS shared_symptoms, sum(today.weight * past.weight) AS similarity
        FROM profiles AS today JOIN profiles AS past USING (symptom)
        WHERE today.incident_day = {sql.LATEST_DAY} AND past.incident_day <= today.incident_day - 2
        GROUP BY ALL)
    SELECT dc, row_number() OVER best_first::INT AS place, * EXCLUDE (dc) FROM matches
    WINDOW best_first AS (
        PARTITION BY dc ORDER BY round(similarity, 9) DESC, past_day DESC, past_dc)
    QUALIFY place <= 5"""
