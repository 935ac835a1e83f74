"""Attribute an incident's flagged series to as few root causes as the evidence supports.

A candidate cause is a datacenter, an interface, a request type or a customer. Its plausibility is
the log-likelihood ratio of its flags against the fleet-wide rate, minus a multiple-comparison penalty
for the number of candidates of its kind. Causes are selected greedily and their series are removed,
so a request type that is only anomalous within a failing datacenter is not reported as well.
"""

import math

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.operators.combine import (
    union_with_label,
    union_all,
    with_rank,
    with_variant_aggregate,
)
from faultscope.operators.flags import IS_CHRONIC
from faultscope.operators.impact import get_interface_mapping
from faultscope.runtime import (
    LoopState,
    checkpoint,
    checkpoint_with_aggregates,
    materialize,
)
from faultscope.settings import SERIES_KEYS

_CAUSE_KEYS = ["cause_kind", "cause"]

# A single flag is ambiguous: its request type and its customer explain it equally well.
MIN_FLAGS = 2
# A cause must also make its flags three times as likely as they would be by chance.
MIN_PLAUSIBILITY = math.log(3)


def rank_root_causes(
    details_by_dc: DataFrame,
    customers: DataFrame,
    datacenters: DataFrame,
    interfaces: DataFrame,
) -> DataFrame:
    """Rank the selected causes, followed by 'chronic' and 'unexplained' rows for the other flags.

    Chronic series also fail throughout their history, so they are not attributed to this incident.
    ``series`` and ``flagged`` count over all evaluated series under a cause. ``explained`` counts the
    flagged series attributed to it. Each is attributed to one row, so ``explained_share`` sums to 1.
    """
    is_chronic = f"{IS_CHRONIC} AS is_chronic"
    evaluated = details_by_dc.filter("total_in_stat").selectExpr(
        "monotonically_increasing_id() AS series_id",
        "dc",
        *SERIES_KEYS,
        "anomaly_adj",
        is_chronic,
    )
    evaluated, totals = checkpoint_with_aggregates(
        evaluated,
        series="count_if(NOT is_chronic)",
        flagged="count_if(anomaly_adj = 1 AND NOT is_chronic)",
        chronic="count_if(is_chronic)",
    )
    evaluated = evaluated.filter("NOT is_chronic")
    # Smooth and cap the rate so that a fully flagged fleet still counts as anomalous.
    baseline_rate = min((totals["flagged"] + 1) / (totals["series"] + 2), 0.5)

    loop_state = LoopState(evaluated.sparkSession, "members")
    members, _ = loop_state.replace(
        _map_series_to_causes(evaluated, customers, interfaces)
    )
    candidates = members.groupBy(*_CAUSE_KEYS).agg(
        *sum_columns(series="1", flagged="anomaly_adj")
    )
    candidates = checkpoint(
        with_variant_aggregate(candidates, "cause_kind", "cost", "ln(count(*))")
    )

    selections, explained_count = [], 0
    while True:
        selected, stats = materialize(
            _select_causes(members, candidates, baseline_rate),
            explained="coalesce(sum(explained), 0)",
        )
        selections.append(selected)
        explained_count += stats["explained"]
        if not stats["rows"]:
            break
        covered = members.join(selected, _CAUSE_KEYS, "left_semi")
        members, _ = loop_state.replace(members.join(covered, "series_id", "left_anti"))

    causes = union_all(selections).join(candidates, _CAUSE_KEYS)
    unattributed = members.sparkSession.range(1).selectExpr(
        f"""stack(2, 'chronic', {totals["chronic"]}L, 'unexplained', {totals["flagged"] - explained_count}L)
            AS (cause_kind, explained)""",
        "0D AS plausibility",
    )
    # Rank on scores rounded to two decimals, so the global sort covers only a few distinct values.
    all_causes = union_all([causes, unattributed.filter("explained > 0")])
    ranked = with_rank(
        all_causes.selectExpr("*", "round(plausibility, 2) AS level"), "level", "place"
    )
    return ranked.join(
        _build_cause_labels(customers, datacenters), _CAUSE_KEYS, "left"
    ).selectExpr(
        "place",
        *_CAUSE_KEYS,
        "label",
        "series",
        "flagged",
        "explained",
        f"explained / {max(totals['flagged'] + totals['chronic'], 1)} AS explained_share",
        "plausibility",
    )


def _map_series_to_causes(
    series: DataFrame, customers: DataFrame, interfaces: DataFrame
) -> DataFrame:
    """Return one row per series and associated candidate cause."""
    customer_series = series.join(
        customers.select("instance", "customer_id").dropna().distinct(), "instance"
    )
    sources = {
        "datacenter": (series, "dc"),
        "interface": (
            series.join(get_interface_mapping(interfaces), "request_type"),
            "interface_name",
        ),
        "request_type": (series, "request_type"),
        "customer": (customer_series, "string(customer_id)"),
    }
    members_by_kind = {
        kind: df.selectExpr(f"{cause_expr} AS cause", "series_id", "anomaly_adj")
        for kind, (df, cause_expr) in sources.items()
    }
    return union_with_label(members_by_kind, "cause_kind")


def _select_causes(
    members: DataFrame, candidates: DataFrame, baseline_rate: float
) -> DataFrame:
    """Select a batch of causes in one greedy iteration.

    Each flagged series votes for its most plausible cause. A cause is selected if it stays plausible
    when only its votes count as hits. The top cause always does, so each iteration makes progress.
    """
    remaining_counts = members.groupBy(*_CAUSE_KEYS).agg(
        *sum_columns(hits="anomaly_adj", misses="1 - anomaly_adj")
    )
    plausible = _filter_plausible_causes(
        remaining_counts.join(candidates, _CAUSE_KEYS), "hits", baseline_rate
    )
    # Break ties in favour of the cause with fewer series, since it is more specific.
    sort_key = "struct(-plausibility, series, cause_kind, cause, misses, cost)"
    causes_by_series = (
        members.filter("anomaly_adj = 1")
        .join(plausible, _CAUSE_KEYS)
        .groupBy("series_id")
    )
    best_causes = causes_by_series.agg(*named(best=f"min({sort_key})")).select("best.*")
    votes = best_causes.groupBy(*_CAUSE_KEYS, "misses", "cost").agg(
        *named(explained="count(*)")
    )
    return _filter_plausible_causes(votes, "explained", baseline_rate).select(
        *_CAUSE_KEYS, "explained", "plausibility"
    )


def _filter_plausible_causes(
    causes: DataFrame, hits_col: str, baseline_rate: float
) -> DataFrame:
    rate = f"({hits_col} / ({hits_col} + misses))"
    baseline = f"{baseline_rate!r}D"
    log_likelihood_ratio = f"""{hits_col} * ln({rate} / {baseline})
        + if(misses > 0, misses * ln((1 - {rate}) / (1 - {baseline})), 0)"""
    above_baseline = causes.filter(f"{hits_col} >= {MIN_FLAGS} AND {rate} > {baseline}")
    scored = above_baseline.selectExpr(
        "*", f"{log_likelihood_ratio} - cost AS plausibility"
    )
    return scored.filter(f"plausibility > {MIN_PLAUSIBILITY}D")


def _build_cause_labels(customers: DataFrame, datacenters: DataFrame) -> DataFrame:
    """Label datacenters by site and customers by name, taking the minimum if there are several."""
    sites = datacenters.selectExpr("dc AS cause", "dc_label AS label")
    names = customers.selectExpr(
        "string(customer_id) AS cause", "customer_name AS label"
    )
    labels = union_with_label({"datacenter": sites, "customer": names}, "cause_kind")
    return labels.groupBy(*_CAUSE_KEYS).agg(*named(label="min(label)"))
