"""Latency seen from other angles than the report's bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import widen_count, named, sum_columns
from faultscope.functions.samples import mean, collect_sorted_sample, standard_deviation
from faultscope.operators.order_statistics import compute_order_statistics
from faultscope.operators.prepare import IS_HISTORY, IS_TARGET, sum_target_and_history
from faultscope.runtime import checkpoint
from faultscope.settings import DEFAULTS, SERIES_KEYS


def compute_mean_latency(rows: DataFrame, *keys: str) -> DataFrame:
    """Give ``requests`` and their mean ``latency`` for the ``keys`` that served any."""
    totals = rows.groupBy(*keys).agg(*sum_columns("time_sum", requests="request_count"))
    return totals.filter("requests > 0").selectExpr(
        *keys, "requests", "time_sum / requests AS latency"
    )


def latency_change_split(rows: DataFrame) -> DataFrame:
    """Split each instance's change in mean latency into a speed effect and a mix effect.

    The dividing line is the latency that the target's mix of requests would have had at
    history's speeds. Only series with requests on both sides take part.
    """
    series = sum_target_and_history(
        rows, SERIES_KEYS, requests="request_count", time="time_sum"
    )
    at_usual_speed = "target_requests * (history_time / history_requests)"
    instances = series.filter("target_requests > 0 AND history_requests > 0").groupBy(
        "instance"
    )
    instances = instances.agg(
        *named(
            series="count(*)",
            history_latency="sum(history_time) / sum(history_requests)",
            target_latency="sum(target_time) / sum(target_requests)",
            remixed=f"sum({at_usual_speed}) / sum(target_requests)",
        )
    )
    return instances.selectExpr(
        "* EXCEPT (remixed)",
        "target_latency - remixed AS speed_effect",
        "remixed - history_latency AS mix_effect",
    )


def compute_weighted_percentiles(
    rows: DataFrame, percents: Sequence[int] = (50, 75, 95, 99)
) -> DataFrame:
    """Give each request type's exact latency percentiles, counting every request once."""
    latencies = rows.filter("request_count > 0 AND time_sum >= 0").selectExpr(
        "request_type", "time_sum / request_count AS value", "request_count AS weight"
    )
    ranks = {
        f"p{percent}": f"greatest(({widen_count('total')} * {percent} + 99) div 100, 1)"
        for percent in percents
    }
    found = compute_order_statistics(
        latencies, ["request_type"], ranks | {"max_latency": "total"}
    )
    return found.withColumnRenamed("total", "requests")


def detect_peer_outliers(rows: DataFrame, min_peers: int = 5) -> DataFrame:
    """Hold each series' latency against Tukey's fence among all series of its request type."""
    series = checkpoint(compute_mean_latency(rows, *SERIES_KEYS))
    ranks = {}
    for quarters in (1, 2, 3):
        ranks[f"below_{quarters}"] = f"(total - 1) * {quarters} div 4 + 1"
        ranks[f"above_{quarters}"] = f"((total - 1) * {quarters} + 3) div 4 + 1"
    lower, median, upper = (
        f"(below_{q} + (above_{q} - below_{q}) * (mod((total - 1) * {q}, 4) / 4))"
        for q in (1, 2, 3)
    )
    latencies = series.selectExpr("request_type", "latency AS value", "1L AS weight")
    fences = compute_order_statistics(latencies, ["request_type"], ranks).selectExpr(
        "request_type",
        "total AS peers",
        f"{median} AS peer_median",
        f"{upper} + 1.5D * ({upper} - {lower}) AS fence",
    )
    return series.join(
        fences.filter(f"peers >= {min_peers}"), "request_type"
    ).selectExpr(
        *SERIES_KEYS,
        "latency",
        "peers",
        "peer_median",
        "fence",
        "latency > fence AS outlier",
    )


def compute_clipped_baseline(rows: DataFrame, clip_sigmas: float = 3) -> DataFrame:
    """Average each series' daily latencies after dropping outlying days until none is left.

    A series is one value per day by then, so it iterates inside its own row, in a single job.
    """
    days = compute_mean_latency(rows, *SERIES_KEYS, "log_date")
    series = days.groupBy(*SERIES_KEYS).agg(
        *named(days=collect_sorted_sample("latency"))
    )

    def described(sample: str, rounds: str, settled: str) -> str:
        return f"""struct({sample} AS kept, {mean(sample)} AS baseline,
            {standard_deviation(sample)} AS sigma, {rounds} AS rounds, {settled} AS settled)"""

    within = f"filter(fit.kept, day -> abs(day - fit.baseline) <= {clip_sigmas}D * fit.sigma)"
    lost_any = "size(inside) < size(fit.kept)"
    refit = described("inside", f"fit.rounds + int({lost_any})", f"NOT {lost_any}")
    # The one-element transform gives the filtered days a name, so that they are computed once.
    fit = f"""aggregate(days, {described("days", "0", "false")},
        (fit, _) -> if(fit.settled, fit, transform(array({within}), inside -> {refit})[0]))"""
    return series.selectExpr("*", f"{fit} AS fit").selectExpr(
        *SERIES_KEYS,
        "size(fit.kept) AS days_kept",
        "size(days) - size(fit.kept) AS days_dropped",
        "fit.rounds",
        "fit.baseline",
        "fit.sigma",
        f"fit.baseline + {DEFAULTS.band_sigmas}D * fit.sigma AS band_max",
    )


def fit_latency_load_model(rows: DataFrame, min_points: int = 10) -> DataFrame:
    """Fit each series' bucket latency to its load in history and apply the line to the target."""
    points = compute_mean_latency(rows, *SERIES_KEYS, "weeks_back", "bucket_start")
    history = f"FILTER (WHERE {IS_HISTORY})"
    target = f"FILTER (WHERE {IS_TARGET})"
    moments = points.groupBy(*SERIES_KEYS).agg(
        *named(
            points=f"count(*) {history}",
            load_range=f"max(requests) {history} - min(requests) {history}",
            latency_range=f"max(latency) {history} - min(latency) {history}",
            fitted_slope=f"regr_slope(latency, requests) {history}",
            usual_load=f"avg(requests) {history}",
            usual_latency=f"avg(latency) {history}",
            target_load=f"avg(requests) {target}",
            actual_latency=f"avg(latency) {target}",
        )
    )
    slope = "if(latency_range > 0, fitted_slope, 0D)"
    return moments.filter(f"points >= {min_points} AND load_range > 0").selectExpr(
        *SERIES_KEYS,
        "points",
        f"{slope} AS slope",
        f"usual_latency - {slope} * usual_load AS intercept",
        f"usual_latency + {slope} * (target_load - usual_load) AS expected_latency",
        "actual_latency",
    )
