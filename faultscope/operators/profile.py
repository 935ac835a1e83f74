"""Aggregate comparison rows to one row per series: baseline, standard deviation and target value.

Log rows are shuffled once, by series *and bucket*, before aggregation, so a skewed series is
distributed across the cluster. Each series then has at most 9 x 576 buckets, few enough to compute
exact percentiles safely. A second shuffle, by series, is reused by all downstream aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, ratio, sum_columns
from faultscope.functions.clock import period_label
from faultscope.functions.samples import (
    percentile,
    merge_samples,
    collect_sorted_sample,
    standard_deviation,
)
from faultscope.operators.metrics import (
    LATENCY,
    REPORTED_METRICS,
    SUCCESS_LATENCY,
    Metric,
)
from faultscope.operators.prepare import (
    IS_ERROR,
    IS_HISTORY,
    IS_TARGET,
    repartition_by_bucket,
    aggregate_status_buckets,
    with_outcome,
)
from faultscope.settings import DEFAULTS, SERIES_KEYS
from faultscope.sources.tables import LOG_MEASURES

_MEASURES = (*LOG_MEASURES, "error_count", "success_count", "success_time_sum")


def build_series_profile(
    rows: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric] = REPORTED_METRICS,
    percent: int = DEFAULTS.percentile,
    count_activity: bool = False,
) -> DataFrame:
    """Profile each series that has history; see :func:`profile_periods` for the columns."""
    periods = period_sums(rows, keys, metrics, count_activity)
    return profile_periods(periods, keys, metrics, percent)


def period_sums(
    rows: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    count_activity: bool = False,
    period: str = "weeks_back",
    tasks: int | None = None,
) -> DataFrame:
    """Sum measures per series and ``period``, with a sorted sample for each per-bucket metric.

    ``count_activity`` adds ``activity``, the number of distinct (bucket, status) pairs.
    ``tasks`` sets the partition count of the shuffle by series, for callers that fan out the result.
    """
    measures = list(_MEASURES)
    repartition_args = [tasks, *keys] if tasks else keys
    if count_activity:
        status_buckets_df = aggregate_status_buckets(rows, [*keys, period]).repartition(
            *repartition_args
        )
        rows = with_outcome(status_buckets_df).selectExpr("*", "1L AS activity")
        measures.append("activity")
    sample_exprs = {
        m.sample: collect_sorted_sample(bucket_value_expr(m))
        for m in metrics
        if m.by_bucket
    }
    if sample_exprs:
        if not count_activity:
            rows = with_outcome(repartition_by_bucket(rows, [*keys, period]))
        buckets_df = rows.groupBy(*keys, period, "bucket_start").agg(
            *sum_columns(*measures)
        )
        rows = buckets_df.repartition(*repartition_args)
    return rows.groupBy(*keys, period).agg(
        *sum_columns(*measures), *named(**sample_exprs)
    )


def pool_periods(
    daily_df: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Roll up daily :func:`period_sums` to one row per series and ``weeks_back``."""
    sample_exprs = {m.sample: merge_samples(m.sample) for m in metrics if m.by_bucket}
    return daily_df.groupBy(*keys, "weeks_back").agg(
        *sum_columns(*_MEASURES), *named(**sample_exprs)
    )


def profile_periods(
    periods: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[Metric],
    percent: int | str,
) -> DataFrame:
    """Aggregate :func:`period_sums` to one row per series that has history.

    ``depth`` is the number of history periods; empty periods are excluded, not treated as zero.
    Each metric gets ``_history`` (pooled over all history rows), ``_target`` (0 if there are no
    target rows) and ``_sigma`` (standard deviation across history periods) columns. ``percent`` is
    the percentile to compute, as a number or the name of a key column.
    """
    agg_exprs = {
        "depth": f"int(count_if({IS_HISTORY}))",
        "history_requests": f"sum({_history_only_expr('request_count')})",
    }
    if "activity" in periods.columns:
        agg_exprs["activity"] = f"sum({_history_only_expr('activity')})"
    select_exprs = [*keys, *agg_exprs]
    for metric in metrics:
        name = metric.name
        agg_exprs[f"{name}_periods"] = collect_sorted_sample(_history_only_expr(name))
        agg_exprs[f"{name}_pooled"] = _pooled_history_expr(metric)
        agg_exprs[f"{name}_target"] = (
            f"coalesce(max(if({IS_TARGET}, {name}, NULL)), 0D)"
        )
        history_expr = (
            percentile(f"{name}_pooled", percent)
            if metric.by_bucket
            else f"{name}_pooled"
        )
        select_exprs += [
            f"coalesce({history_expr}, 0D) AS {name}_history",
            f"{standard_deviation(f'{name}_periods')} AS {name}_sigma",
            f"{name}_target",
        ]
    metric_exprs = (
        f"{_period_value_expr(metric, percent)} AS {metric.name}" for metric in metrics
    )
    series_df = (
        periods.selectExpr("*", *metric_exprs).groupBy(*keys).agg(*named(**agg_exprs))
    )
    return series_df.filter("depth > 0").selectExpr(*select_exprs)


def with_updated_targets(
    profile_df: DataFrame, target_df: DataFrame, keys: Sequence[str], percent: int
) -> DataFrame:
    """Recompute the ``_target`` columns for the series in ``target_df``.

    ``target_df`` must contain all target period rows for those series.
    """
    target_exprs = {
        f"{m.name}_target": _period_value_expr(m, percent) for m in REPORTED_METRICS
    }
    updates_df = period_sums(target_df, keys, REPORTED_METRICS).selectExpr(
        *keys,
        *(f"coalesce({expr}, 0D) AS new_{name}" for name, expr in target_exprs.items()),
    )
    select_exprs = (
        f"coalesce(new_{c}, {c}) AS {c}" if c in target_exprs else c
        for c in profile_df.columns
    )
    return profile_df.join(updates_df, list(keys), "left").selectExpr(*select_exprs)


def bucket_value_expr(metric: Metric) -> str:
    """Return SQL for a metric's bucket value: 0 for zero requests, null for no matching rows."""
    return f"if({metric.per} = 0, 0D, {metric.amount} / {metric.per})"


def bucket_latency(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute mean latency per series and bucket, for all requests and for successful requests."""
    buckets_df = rows.groupBy(*keys, "bucket_start").agg(*sum_columns(*_MEASURES))
    return buckets_df.selectExpr(
        *keys,
        "bucket_start",
        "request_count AS requests",
        "error_count AS errors",
        f"{bucket_value_expr(LATENCY)} AS latency",
        f"{bucket_value_expr(SUCCESS_LATENCY)} AS success_latency",
    )


def period_metrics(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute error and non-error totals and five summary metrics per series and period."""
    measure_exprs = {
        f"{status_class}_{name}": f"if({condition}, {measure}, 0)"
        for status_class, condition in (
            ("error", IS_ERROR),
            ("normal", f"NOT {IS_ERROR}"),
        )
        for name, measure in zip(("count", "time", "size"), LOG_MEASURES, strict=True)
    }
    periods = rows.groupBy(*keys, "weeks_back").agg(
        *sum_columns(**measure_exprs, total="request_count")
    )
    return periods.selectExpr(
        *keys,
        f"{period_label('weeks_back')} AS period_label",
        *measure_exprs,
        "total",
        f"{ratio('error_count', 'total')} AS error_rate",
        f"{ratio('error_time + normal_time', 'total')} AS avg_time",
        f"{ratio('normal_time', 'normal_count')} AS avg_success_time",
        f"{ratio('error_size + normal_size', 'total')} AS avg_size",
    )


def _history_only_expr(expr: str) -> str:
    return f"if({IS_HISTORY}, {expr}, NULL)"


def _period_value_expr(metric: Metric, percent: int | str) -> str:
    if metric.by_bucket:
        return percentile(metric.sample, percent)
    return (
        ratio(metric.amount, metric.per) if metric.per else f"double({metric.amount})"
    )


def _pooled_history_expr(metric: Metric) -> str:
    """Return SQL that pools a metric's history into a merged sample or a ratio of sums.

    The raw sums are divided only once so that equal rates compare equal in floating point.
    """
    if metric.by_bucket:
        return merge_samples(_history_only_expr(metric.sample))
    return ratio(
        f"sum({_history_only_expr(metric.amount)})",
        f"sum({_history_only_expr(metric.per or '1')})",
    )
