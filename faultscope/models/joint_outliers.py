"""Score multivariate outliers in volume, latency and error rate, accounting for their covariance."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import sum_columns
from faultscope.runtime import checkpoint_with_aggregates
from faultscope.settings import PERIOD_DAYS

_FEATURES = {
    "volume": "ln(request_count)",
    "latency": "ln(time_sum / request_count)",
    "error_rate": "error_count / request_count",
}


def joint_outlier_scores(
    logs: DataFrame, incident_day: date, min_training_days: int = 7
) -> DataFrame:
    """Compute each target day's squared Mahalanobis distance from its instance's training mean.

    Per-instance means and a pooled covariance matrix are estimated from the days before the target
    period. The distance is null if that matrix is singular.
    """
    daily_totals = logs.groupBy("instance", "log_date").agg(
        *sum_columns("request_count", "error_count", "time_sum")
    )
    features = daily_totals.filter("request_count > 0 AND time_sum > 0").selectExpr(
        "instance",
        "log_date",
        f"log_date <= DATE '{incident_day}' - {PERIOD_DAYS} AS trains",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    centred = features.selectExpr(
        "instance",
        "log_date",
        "trains",
        f"int({_training_aggregate('count', '1')}) AS training_days",
        *(f"{name} - {_training_mean(name)} AS {name}" for name in _FEATURES),
    )
    covariance_exprs = ", ".join(
        f"coalesce(avg(if(trains, {row} * {column}, NULL)), 0D)"
        for row in _FEATURES
        for column in _FEATURES
    )
    centred, moments = checkpoint_with_aggregates(
        centred.filter(f"training_days >= {min_training_days}"),
        covariance=f"array({covariance_exprs})",
    )
    covariance = np.reshape(moments["covariance"], (len(_FEATURES), -1))
    return centred.filter(
        f"NOT trains AND log_date <= DATE '{incident_day}'"
    ).selectExpr(
        "instance",
        "log_date",
        "training_days",
        f"{_squared_mahalanobis_distance(covariance)} AS distance",
    )


def _training_aggregate(aggregate: str, expr: str) -> str:
    return f"{aggregate}(if(trains, {expr}, NULL)) OVER (PARTITION BY instance)"


def _training_mean(feature: str) -> str:
    """Return SQL for the mean, clamped to [min, max] so a constant feature centres to exactly 0."""
    low, mean, high = (
        _training_aggregate(aggregate, feature) for aggregate in ("min", "avg", "max")
    )
    return f"least(greatest({mean}, {low}), {high})"


def _squared_mahalanobis_distance(covariance: np.ndarray) -> str:
    stddev = np.sqrt(np.diag(covariance))
    is_collinear = (
        stddev.all()
        and np.linalg.eigvalsh(covariance / np.outer(stddev, stddev))[0] < 1e-12
    )
    if not stddev.all() or is_collinear:
        return "double(NULL)"
    precision = np.linalg.inv(covariance).tolist()
    return " + ".join(
        f"{precision[i][j]!r}D * {row} * {column}"
        for i, row in enumerate(_FEATURES)
        for j, column in enumerate(_FEATURES)
    )
