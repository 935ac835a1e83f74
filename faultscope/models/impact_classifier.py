"""Predict user impact from daily traffic, using operators' reviews as labels.

The model is a logistic regression on each day's deviation from the instance's trailing four-week
baseline. Features never use data from after the day they describe.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named, ratio_or_null, sum_columns
from faultscope.operators.combine import union_all
from faultscope.settings import SERVER_ERROR_STATUS

_METRIC_EXPRS = {
    "volume": "log1p(greatest(request_count, 0))",
    "latency": f"ln({ratio_or_null('time_sum', 'request_count')})",
    "size": f"ln({ratio_or_null('size_sum', 'request_count')})",
    "error_rate": ratio_or_null("error_count", "request_count"),
    "server_error_rate": ratio_or_null("server_errors", "request_count"),
}

# Increases and decreases are separate features because either can indicate impact. Each is
# clipped to [0, _FEATURE_CAP] and defaults to 0 when the day has no baseline.
FEATURES = {
    "busier": "volume_change",
    "quieter": "-volume_change",
    "silent": "double(volume = 0)",
    "slower": "latency_change",
    "faster": "-latency_change",
    "resized": "abs(size_change)",
    "more_errors": "sqrt(greatest(error_rate_change, 0))",
    "more_server_errors": "sqrt(greatest(server_error_rate_change, 0))",
    "server_errors": "server_error_rate",
    "without_past": "double(latency_change IS NULL)",
}
_FEATURE_CAP = 1.5


def with_features(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Add ``features`` to reviews with a non-null instance and day, including days without traffic."""
    reviews = reviews.dropna(subset=["instance", "review_day"])
    join_keys = ["instance", "review_day"]
    traffic = logs.withColumnRenamed("log_date", "review_day")
    daily_metrics = union_all([traffic, reviews.select(*join_keys)]).groupBy(*join_keys)
    server_errors = f"if(status >= {SERVER_ERROR_STATUS}, request_count, 0)"
    daily_metrics = daily_metrics.agg(
        *sum_columns(
            "request_count",
            "error_count",
            "time_sum",
            "size_sum",
            server_errors=server_errors,
        )
    ).select(*join_keys, *named(**_METRIC_EXPRS, logged="request_count IS NOT NULL"))

    def build_change_expr(metric: str) -> str:
        partition_keys = (
            "instance, weekday(review_day)" if metric == "volume" else "instance"
        )
        trailing_window = (
            "ORDER BY unix_date(review_day) RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING"
        )
        baseline = f"avg(if(logged, {metric}, NULL)) OVER (PARTITION BY {partition_keys} {trailing_window})"
        return f"{metric} - {baseline} AS {metric}_change"

    features = ", ".join(
        f"least(greatest({feature}, 0D), {_FEATURE_CAP}D)"
        for feature in FEATURES.values()
    )
    changes = daily_metrics.repartition("instance").selectExpr(
        "*", *map(build_change_expr, _METRIC_EXPRS)
    )
    return reviews.join(
        changes.selectExpr(*join_keys, f"array({features}) AS features"), join_keys
    )


def train(reviews: DataFrame) -> LogisticRegressionModel:
    """Fit the model to the reviews that have features and a label."""
    # Add one all-zero example per class as a prior, so the fit stays finite if a class is missing.
    prior = reviews.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(FEATURES)}) AS features", "double(id) AS label"
    )
    labelled = reviews.selectExpr("features", "double(impacted) AS label").dropna()
    examples = labelled.union(prior).withColumn("features", array_to_vector("features"))
    return LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)


def score(model: LogisticRegressionModel, reviews: DataFrame) -> DataFrame:
    """Predict ``impact_score``, the probability of impact, for each review that has features."""
    predictions = model.transform(
        reviews.withColumn("features", array_to_vector("features"))
    )
    impact_score = vector_to_array("probability")[1].alias("impact_score")
    return predictions.select(
        "review_id", "instance", "review_day", "impacted", impact_score
    )


def area_under_roc(scored: DataFrame, bins: int = 100_000) -> float | None:
    """Compute ROC AUC from a histogram of scores, or return None if either class is missing."""
    histogram = scored.groupBy(*named(bin=f"floor(impact_score * {bins})")).agg(
        *named(
            hit="double(count_if(impacted))", spared="double(count_if(NOT impacted))"
        )
    )
    negatives_below = F.expr("sum(spared) OVER (ORDER BY bin) - spared / 2")
    auc = ratio_or_null("sum(hit * outranked)", "sum(hit) * sum(spared)")
    return histogram.withColumn("outranked", negatives_below).selectExpr(auc).first()[0]
