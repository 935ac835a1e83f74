"""Build a request log's detail table: bands, deviations and flags for every series."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation

from faultscope.functions.arithmetic import named
from faultscope.operators.activity import mark_active
from faultscope.operators.bands import with_bands, with_full_depth
from faultscope.operators.combine import union_with_label
from faultscope.operators.flags import with_flags, with_significance
from faultscope.operators.metrics import REPORTED_METRICS
from faultscope.operators.prepare import select_comparison_rows, history_requests
from faultscope.operators.profile import build_series_profile
from faultscope.runtime import run_concurrently
from faultscope.settings import DEFAULTS, Settings

# Logs with so many rare request types that only their active series are evaluated.
ACTIVE_ONLY_LOGS = ("pfe",)

DETAIL_COLUMNS = (
    "anomaly",
    "anomaly_adj",
    *(
        f"{metric.name}_{suffix}"
        for metric in REPORTED_METRICS
        for suffix in ("history", "target", "min", "max", "delta_pct")
    ),
    "parent_max_total",
    "total_in_stat",
)


def anomaly_detail(
    log: DataFrame, settings: Settings = DEFAULTS, active_only: bool = False
) -> DataFrame:
    """Return one row per series with history: five metrics, their bands and both anomaly flags."""
    evaluated = evaluate_profile(reported_profile(log, settings, active_only), settings)
    return evaluated.selectExpr(*settings.series_keys, *DETAIL_COLUMNS)


def evaluate_logs(
    logs: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate several logs for anomalies, each using its own comparison days and maxima.

    The result contains ``log_name``, the detail columns and the underlying profile columns.
    """
    return evaluate_profile(
        union_with_label(for_each_log(reported_profile, logs, settings)),
        settings,
        ["log_name"],
    )


def evaluate_logs_with_control_sum(
    logs: Mapping[str, DataFrame],
    settings: Settings,
    latest_days: Mapping[str, date] | None = None,
) -> tuple[DataFrame, bool]:
    """Like :func:`evaluate_logs`, but also return whether every log passes the control sum check.

    A log passes if history volume times depth, summed over all series, equals the request total
    computed directly from its history days. If its latest day is already known, profiling does not
    have to wait for that total.
    """
    results = for_each_log(_build_checked_profile, logs, settings, latest_days)
    profiles = union_with_label(
        {name: profile for name, (profile, _) in results.items()}
    )
    return evaluate_profile(profiles, settings, ["log_name"]), all(
        passed for _, passed in results.values()
    )


def for_each_log(
    func: Callable[[DataFrame, Settings, bool], Any],
    logs: Mapping[str, DataFrame],
    settings: Settings,
    latest_days: Mapping[str, date] | None = None,
) -> dict[str, Any]:
    """Run ``func`` on all logs concurrently, passing each log's settings and active-only flag."""
    spark = next(iter(logs.values())).sparkSession
    tasks = []
    for name, log in logs.items():
        log_settings = replace(
            settings,
            incident_day=settings.incident_day or (latest_days or {}).get(name),
        )
        tasks.append(partial(func, log, log_settings, name in ACTIVE_ONLY_LOGS))
    return dict(zip(logs, run_concurrently(spark, *tasks), strict=True))


def reported_profile(
    log: DataFrame, settings: Settings, active_only: bool
) -> DataFrame:
    """Profile the series included in the report, in one pass over the log's comparison days."""
    return filter_reported_series(
        _build_full_profile(log, settings, active_only), settings, active_only
    )


def filter_reported_series(
    profile: DataFrame, settings: Settings, active_only: bool
) -> DataFrame:
    """Filter a whole log's profile to the series included in the report and add ``full_depth``.

    Series are profiled independently, so the activity filter is deferred until there is one row
    per series. It must run before ``full_depth`` is computed, which only considers active series.
    """
    if active_only:
        profile = mark_active(profile, settings).filter("active")
    return with_full_depth(profile)


def evaluate_profile(
    profile: DataFrame, settings: Settings, scope: Sequence[str] = ()
) -> DataFrame:
    """Add significance, bands, deviations and flags to a profile that has ``full_depth``.

    ``scope`` columns separate independent analyses in the same table, such as two logs. Bands are
    computed first, so selecting only the flags avoids shuffling the underlying profile columns.
    """
    bands_df = with_bands(profile, REPORTED_METRICS, settings.band_sigmas)
    return with_flags(with_significance(bands_df, [*scope, *settings.parent_keys]))


def _build_full_profile(
    log: DataFrame, settings: Settings, count_activity: bool
) -> DataFrame:
    df = select_comparison_rows(log, settings)
    keys = settings.series_keys
    return build_series_profile(
        df, keys, percent=settings.percentile, count_activity=count_activity
    )


def _build_checked_profile(
    log: DataFrame, settings: Settings, active_only: bool
) -> tuple[DataFrame, bool]:
    def build_profile(incident_day: date) -> tuple[DataFrame, int]:
        day_settings = replace(settings, incident_day=incident_day)
        observation = Observation()
        total_exprs = named(
            requests="coalesce(sum(bigint(round(total_history * depth))), 0)"
        )
        profile = _build_full_profile(log, day_settings, active_only).observe(
            observation, *total_exprs
        )
        return (
            filter_reported_series(profile, day_settings, active_only),
            observation.get["requests"],
        )

    compute_control_sum = partial(history_requests, log, settings)
    if settings.incident_day:
        results = run_concurrently(
            log.sparkSession,
            partial(build_profile, settings.incident_day),
            compute_control_sum,
        )
        (profile, actual_total), (_, expected_total) = results
    else:
        incident_day, expected_total = compute_control_sum()
        profile, actual_total = build_profile(incident_day)
    return profile, actual_total == expected_total
