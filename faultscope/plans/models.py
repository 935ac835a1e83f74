"""Jobs that fit a model to the logs."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from faultscope.models import forecast, joint_outliers, root_causes, traffic_shapes
from faultscope.models import (
    impact_classifier as classifier,
    latency_effects as effects,
)
from faultscope.operators.detail import evaluate_logs
from faultscope.operators.prepare import clean_log_rows
from faultscope.plans import shared_sql as sql
from faultscope.plans.inputs import read_simple_rows_until
from faultscope.runtime import (
    checkpoint_with_aggregates,
    make_scratch_path,
    make_unique_name,
)
from faultscope.settings import DEFAULTS, Settings
from faultscope.sinks.datasets import publish
from faultscope.sources.tables import read_logs, read_table

logger = logging.getLogger(__name__)


def latency_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of datacenter, instance and request type on latency."""
    return effects.latency_effects(
        clean_log_rows(read_table(spark, data_dir, "simple_log"))
    )


def traffic_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instances by daily traffic shape to find peers with similar active hours."""
    log_df = clean_log_rows(read_table(spark, data_dir, "simple_log"))
    return traffic_shapes.cluster_shapes(traffic_shapes.compute_traffic_shapes(log_df))


def volume_forecast(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Forecast each instance's daily requests for the log's last week from the preceding weeks."""
    log_df, last_day = read_simple_rows_until(spark, data_dir, incident_day)
    return forecast.backtest_week(log_df, last_day)


def joint_outlier_scores(
    spark: SparkSession, data_dir: str, incident_day: date | None = None
) -> DataFrame:
    """Score each instance's incident days for multivariate outliers in volume, latency and errors."""
    log_df, last_day = read_simple_rows_until(spark, data_dir, incident_day)
    return joint_outliers.joint_outlier_scores(log_df, last_day)


JOINT_OUTLIER_SCORES_SQL = f"""
    WITH vectors AS (
        SELECT instance, log_date, log_date < latest_day - 1 AS trains, ln(requests) AS u,
               ln(spent / requests) AS v, errors / requests AS w
        FROM (SELECT instance, log_date, latest_day, {sql.TRAFFIC}, sum(time_sum) AS spent
              FROM {sql.clean_rows("simple_log")} GROUP BY ALL HAVING requests > 0 AND spent > 0)),
    centred AS (
        SELECT instance, log_date, trains, training_days, u - mu AS x, v - mv AS y, w - mw AS z
        FROM vectors
        JOIN (SELECT instance, count(*)::INT AS training_days, avg(u) AS mu, avg(v) AS mv,
                     avg(w) AS mw
              FROM vectors WHERE trains GROUP BY ALL HAVING count(*) >= 7) USING (instance)),
    moments AS (
        SELECT *,
               avg(x * x) FILTER (trains) OVER () AS xx, avg(x * y) FILTER (trains) OVER () AS xy,
               avg(x * z) FILTER (trains) OVER () AS xz, avg(y * y) FILTER (trains) OVER () AS yy,
               avg(y * z) FILTER (trains) OVER () AS yz, avg(z * z) FILTER (trains) OVER () AS zz
        FROM centred)
    SELECT instance, log_date, training_days,
           (x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
            + 2 * x * y * (xz * yz - xy * zz) + 2 * x * z * (xy * yz - xz * yy)
            + 2 * y * z * (xy * xz - xx * yz))
           / nullif(xx * (yy * zz - yz * yz) + xy * (xz * yz - xy * zz)
                    + xz * (xy * yz - xz * yy), 0) AS distance
    FROM moments WHERE NOT trains"""


def impact_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 14,
) -> DataFrame:
    """Train a model on older reviews, save it, and reload it to score the held-out recent reviews.

    The scores are published with the model path and held-out ROC AUC as metadata.
    """
    output_dir = output_dir or make_scratch_path(spark, "classifier")
    log_df = clean_log_rows(read_table(spark, data_dir, "simple_log"))
    reviews_df, max_values = checkpoint_with_aggregates(
        classifier.with_features(read_table(spark, data_dir, "impact_reviews"), log_df),
        day="coalesce(max(unix_date(review_day)), 0)",
    )
    is_held_out = f"unix_date(review_day) > {max_values['day'] - held_out_days}"
    model_path = f"{output_dir}/{make_unique_name('model')}"
    classifier.train(reviews_df.filter(f"NOT {is_held_out}")).save(model_path)

    scored_df = classifier.score(
        LogisticRegressionModel.load(model_path), reviews_df.filter(is_held_out)
    )
    auc = classifier.area_under_roc(scored_df)
    logger.info("area under the ROC curve of the held-out reviews: %s", auc)
    publication = publish(
        {"Scores": scored_df}, output_dir, model=model_path, held_out_auc=auc
    )
    return publication.read("Scores")


def root_cause_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top root cause candidates among datacenters, interfaces, request types and customers."""
    return root_causes.rank_root_causes(
        evaluate_logs(read_logs(spark, data_dir), replace(settings, by_dc=True)),
        read_table(spark, data_dir, "customer_instances"),
        read_table(spark, data_dir, "datacenters"),
        read_table(spark, data_dir, "interfaces"),
    )
