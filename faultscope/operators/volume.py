"""Diagnostics for request volume baselines: robust z-scores, backtests and change points."""

import math
from datetime import date

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import (
    widen_count,
    named,
    ratio,
    ratio_or_null,
    sum_columns,
)
from faultscope.functions.samples import (
    mean,
    percentile,
    collect_sorted_sample,
    standard_deviation,
)
from faultscope.operators.bands import with_bands, with_full_depth
from faultscope.operators.flags import ADJUSTED_RULES
from faultscope.operators.metrics import VOLUME
from faultscope.operators.prepare import IS_HISTORY, IS_TARGET, aggregate_traffic
from faultscope.settings import (
    DEFAULTS,
    HISTORY_WEEKS,
    PERIOD_DAYS,
    SERIES_KEYS,
    Settings,
)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def compute_robust_scores(rows: DataFrame, min_depth: int = 3) -> DataFrame:
    """Compute a robust z-score for each series' target volume from its history's median and MAD."""
    periods = aggregate_traffic(rows, *SERIES_KEYS, "weeks_back")
    series = periods.groupBy(*SERIES_KEYS).agg(
        *named(
            depth=f"int(count_if({IS_HISTORY}))",
            volumes=collect_sorted_sample(f"if({IS_HISTORY}, double(requests), NULL)"),
        ),
        *sum_columns(target=f"if({IS_TARGET}, requests, 0)"),
    )
    abs_deviations = (
        "sort_array(transform(volumes, volume -> abs(volume - median_volume)))"
    )
    robust_z = ratio_or_null("target - median_volume", f"{MAD_TO_SIGMA}D * mad")
    return (
        series.filter(f"depth >= {min_depth}")
        .selectExpr("*", f"{percentile('volumes', 50)} AS median_volume")
        .selectExpr("*", f"{abs_deviations} AS distances")
        .selectExpr("*", f"{percentile('distances', 50)} AS mad")
        .select(
            *SERIES_KEYS,
            "depth",
            "median_volume",
            "mad",
            "target",
            *named(robust_z=robust_z),
        )
    )


def backtest_volume_band(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure the false alarm rate of the volume band, grouped by history depth.

    Uses leave-one-out validation: each history period is tested against a band built from the rest.
    """
    history = aggregate_traffic(
        rows.filter(IS_HISTORY), *settings.series_keys, "weeks_back"
    )
    series = history.groupBy(*settings.series_keys).agg(
        *named(
            volumes=collect_sorted_sample("double(requests)"), depth="int(count(*)) - 1"
        )
    )
    trials = (
        with_full_depth(series.filter("depth > 0"))
        .selectExpr("*", "posexplode(volumes) AS (left_out, total_target)")
        .selectExpr(
            "*", "filter(volumes, (_, position) -> position != left_out) AS others"
        )
        .select(
            "*",
            *named(
                total_history=mean("others"), total_sigma=standard_deviation("others")
            ),
        )
    )
    evaluated = with_bands(trials, [VOLUME], settings.band_sigmas)
    return evaluated.groupBy("depth").agg(
        *named(
            trials="count(*)",
            above_band="count_if(total_delta_pct > 0)",
            below_band="count_if(total_delta_pct < 0)",
            flagged=f"count_if({ADJUSTED_RULES[VOLUME.name]})",
            false_alarm_rate=f"count_if({ADJUSTED_RULES[VOLUME.name]}) / count(*)",
        )
    )


def detect_baseline_shifts(
    rows: DataFrame, incident_day: date, min_weeks: int = 2
) -> DataFrame:
    """Find the best single change point in each series' weekly volume before the target period.

    Splitting n weeks after week k reduces the sum of squared errors (SSE) by
    (n * prefix_sum - k * total)^2 / (n * k * (n - k)), where prefix_sum covers the first k weeks.
    Splits are compared over a common denominator.
    """
    n = HISTORY_WEEKS
    first_day = f"(DATE '{incident_day}' - {PERIOD_DAYS - 1 + 7 * n})"
    week_index = f"datediff(log_date, {first_day}) div 7"
    week_exprs = {
        f"week_{i}": f"if({week_index} = {i}, request_count, 0)" for i in range(n)
    }
    history = rows.filter(
        f"log_date >= {first_day} AND log_date < {first_day} + {7 * n}"
    )
    series = history.groupBy(*SERIES_KEYS).agg(
        *sum_columns(**week_exprs, total="request_count")
    )

    splits = range(min_weeks, n - min_weeks + 1)
    common_denominator = math.lcm(*(k * (n - k) for k in splits))
    candidates = []
    for k in splits:
        prefix_sum = " + ".join(list(week_exprs)[:k])
        contrast = widen_count(f"{n} * ({prefix_sum}) - {k} * total")
        sse_reduction = (
            f"{contrast} * {contrast} * {common_denominator // (k * (n - k))}"
        )
        candidates.append(
            f"struct(-{sse_reduction} AS error_change, {k} AS k, {prefix_sum} AS head)"
        )
    sum_squares = " + ".join(f"{widen_count(name)} * {name}" for name in week_exprs)
    total_sse = f"double({n} * ({sum_squares}) - {widen_count('total')} * total) * {common_denominator}"
    return series.selectExpr(
        "*", f"array_min(array({', '.join(candidates)})) AS best"
    ).selectExpr(
        *SERIES_KEYS,
        f"{first_day} + 7 * best.k AS shift_date",
        "best.head / best.k AS level_before",
        f"(total - best.head) / ({n} - best.k) AS level_after",
        f"{ratio('double(-best.error_change)', total_sse)} AS explained",
    )
