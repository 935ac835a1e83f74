"""Rules for deriving anomaly flags from a series' metric deviations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faultscope.operators.combine import with_group_aggregate
from faultscope.settings import (
    LARGE_DROP_PCT,
    LARGE_RISE_PCT,
    MIN_ANOMALY_ERROR_RATE,
    MIN_ANOMALY_LATENCY,
    SIGNIFICANT_SHARE,
)


def _is_large_deviation(metric: str) -> str:
    return f"({metric}_delta_pct <= {LARGE_DROP_PCT} OR {metric}_delta_pct >= {LARGE_RISE_PCT})"


# The raw flag is triggered by any large deviation or any error rate above its band.
RAW_RULES = {
    "total": _is_large_deviation("total"),
    "total_time": _is_large_deviation("total_time"),
    "success_time": _is_large_deviation("success_time"),
    "error_rate": "error_rate_delta_pct > 0",
    "avg_size": _is_large_deviation("avg_size"),
}

# The adjusted flag also requires latency and error rate to be high enough for users to notice.
ADJUSTED_RULES = RAW_RULES | {
    "total_time": f"(total_time_target >= {MIN_ANOMALY_LATENCY} AND {_is_large_deviation('total_time')})",
    "success_time": f"(success_time_target >= {MIN_ANOMALY_LATENCY} AND {_is_large_deviation('success_time')})",
    "error_rate": (
        f"(error_rate_target = 1 OR (error_rate_target >= {MIN_ANOMALY_ERROR_RATE}D"
        f" AND error_rate_delta_pct >= {LARGE_RISE_PCT}))"
    ),
}

# Matches series flagged only for a 100% error rate that was also 100% in the history periods.
IS_CHRONIC = "error_rate_target = 1 AND error_rate_history = 1 AND " + " AND ".join(
    f"({rule}) IS NOT TRUE"
    for metric, rule in ADJUSTED_RULES.items()
    if metric != "error_rate"
)


def with_significance(profile_df: DataFrame, parent_keys: Sequence[str]) -> DataFrame:
    """Add ``parent_max_total`` and ``total_in_stat`` (whether volume is high enough to score)."""
    # Each side is a single division of integers, so a series exactly at the threshold is included.
    scaled_volume_expr = (
        f"(history_requests * {SIGNIFICANT_SHARE.denominator}D)"
        f" / (depth * {SIGNIFICANT_SHARE.numerator})"
    )
    profile_df = with_group_aggregate(
        profile_df, parent_keys, "parent_max_total", "max(total_history)"
    )
    return profile_df.selectExpr(
        "*", f"{scaled_volume_expr} >= parent_max_total AS total_in_stat"
    )


def with_flags(bands_df: DataFrame) -> DataFrame:
    """Add ``anomaly`` and ``anomaly_adj``. The latter is null for insignificant series."""
    raw_expr, adjusted_expr = (
        f"if({' OR '.join(rules.values())}, 1, 0)"
        for rules in (RAW_RULES, ADJUSTED_RULES)
    )
    return bands_df.selectExpr(
        "*",
        f"{raw_expr} AS anomaly",
        f"if(total_in_stat, {adjusted_expr}, NULL) AS anomaly_adj",
    )


def explode_flag_reasons(
    detail_df: DataFrame, keys: Sequence[str], figures: bool = True
) -> DataFrame:
    """Return one row per flagged series and triggering metric, with the band bound it crossed.

    With ``figures=False``, return only the keys, metric and direction. Spark cannot prune the other
    columns afterwards and would otherwise carry all five bands through the upstream shuffles.
    """

    def build_reason_struct(metric: str, rule: str) -> str:
        reason_fields = f"""{rule} AS fired, '{metric}' AS metric,
            if({metric}_delta_pct < 0, 'down', 'up') AS direction"""
        value_fields = f"""{metric}_history AS history, {metric}_target AS target,
            if({metric}_delta_pct < 0, {metric}_min, {metric}_max) AS band_edge,
            {metric}_delta_pct AS delta_pct"""
        return (
            f"struct({reason_fields}, {value_fields})"
            if figures
            else f"struct({reason_fields})"
        )

    reason_structs = ", ".join(
        build_reason_struct(metric, rule) for metric, rule in ADJUSTED_RULES.items()
    )
    reasons_df = detail_df.filter("total_in_stat").selectExpr(
        *keys, f"inline(array({reason_structs}))"
    )
    return reasons_df.filter("fired").drop("fired")
