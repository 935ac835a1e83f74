"""Compute each metric's expected range (band) and the target's deviation from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faultscope.operators.metrics import ERROR_RATE, Metric
from faultscope.operators.prepare import select_comparison_rows
from faultscope.operators.profile import build_series_profile
from faultscope.runtime import checkpoint_with_aggregates
from faultscope.settings import LARGE_RISE_PCT, DEFAULTS, Settings


def with_full_depth(profile: DataFrame) -> DataFrame:
    """Checkpoint a series profile and add ``full_depth``, the maximum depth across its series."""
    profile, maxima = checkpoint_with_aggregates(
        profile, depth="coalesce(max(depth), 0)"
    )
    return profile.selectExpr("*", f"{maxima['depth']} AS full_depth")


def with_bands(
    profile: DataFrame, metrics: Sequence[Metric], sigmas: float | str
) -> DataFrame:
    """Add ``_min``, ``_max`` and ``_delta_pct`` for each metric of a series profile.

    A band extends ``sigmas`` (a number or a column) standard deviations on either side of the
    historical baseline. Only series at ``full_depth`` get a computed lower bound, since low
    traffic is not anomalous for a series that already has gaps in its weekly history.
    """
    bounds = [
        bound for metric in metrics for bound in _band_bound_exprs(metric, sigmas)
    ]
    return profile.selectExpr("*", *bounds).selectExpr(
        "*", *map(_deviation_pct_expr, metrics)
    )


def compute_metric_bands(
    log: DataFrame, metrics: Sequence[Metric], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the band, target and deviation of each series with history, one row per metric."""
    keys = settings.series_keys
    profile = build_series_profile(
        select_comparison_rows(log, settings), keys, metrics, settings.percentile
    )
    metric_structs = ", ".join(
        f"""struct('{name}' AS metric, depth, {name}_history AS history, {name}_sigma AS sigma,
            {name}_target AS target, {name}_min AS band_min, {name}_max AS band_max,
            {name}_delta_pct AS delta_pct)"""
        for name in (metric.name for metric in metrics)
    )
    bands_df = with_bands(with_full_depth(profile), metrics, settings.band_sigmas)
    return bands_df.selectExpr(*keys, f"inline(array({metric_structs}))")


def _band_bound_exprs(metric: Metric, sigmas: float | str) -> tuple[str, str]:
    baseline = f"{metric.name}_history"
    half_width = f"double({sigmas}) * {metric.name}_sigma"
    has_no_baseline = f"{baseline} = 0" if metric.by_bucket else f"{baseline} <= 0"
    lower = f"""CASE
        WHEN {has_no_baseline} THEN 0D
        WHEN depth < full_depth THEN {metric.short_floor}D
        ELSE greatest({baseline} - {half_width}, {metric.floor}D)
    END"""
    upper = f"{baseline} + {half_width}"
    if metric.cap is not None:
        upper = f"least({upper}, {metric.cap}D)"
    return f"{lower} AS {metric.name}_min", f"{upper} AS {metric.name}_max"


def _deviation_pct_expr(metric: Metric) -> str:
    """Build SQL for the signed percent deviation from the breached bound (null if the bound is 0).

    The upper bound is checked first because the cap inverts the band of a series that always fails.
    """
    name = metric.name
    no_baseline_pct = "0D"
    if metric == ERROR_RATE:
        has_new_errors = f"history_requests > 0 AND {name}_target > 0"
        no_baseline_pct = f"if({has_new_errors}, {LARGE_RISE_PCT}D, 0D)"
    return f"""CASE
        WHEN {name}_history <= 0 THEN {no_baseline_pct}
        WHEN {name}_target > {name}_max
            THEN try_divide({name}_target - {name}_max, {name}_max) * 100
        WHEN {name}_target < {name}_min
            THEN try_divide({name}_target - {name}_min, {name}_min) * 100
        ELSE 0D
    END AS {name}_delta_pct"""
