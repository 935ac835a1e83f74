"""Incident impact analysis based on the detail tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named, ratio, ratio_or_null, sum_columns
from faultscope.runtime import checkpoint
from faultscope.settings import SERIES_KEYS


def get_dc_regions(datacenters_df: DataFrame) -> DataFrame:
    """Deduplicate to one region per datacenter, keeping the first in code point order."""
    return datacenters_df.groupBy("dc").agg(*named(dc_region="min(dc_region)"))


def get_interface_mapping(interfaces_df: DataFrame) -> DataFrame:
    """Return the distinct, non-null (request type, interface) pairs."""
    return interfaces_df.select("request_type", "interface_name").dropna().distinct()


def datacenter_impact(dc_details_df: DataFrame, datacenters_df: DataFrame) -> DataFrame:
    """Roll up instance scores to the datacenter, region and fleet levels.

    An instance's score in a datacenter is its maximum score across logs.
    """
    scores_df = (
        dc_details_df.groupBy("dc", "instance", "log_name")
        .agg(*named(score="avg(anomaly_adj)"))
        .groupBy("dc", "instance")
        .agg(*named(score="max(score)"))
        .filter("score IS NOT NULL")
    )
    enriched_df = scores_df.join(get_dc_regions(datacenters_df), "dc", "left").fillna(
        {"dc_region": "unknown"}
    )
    totals_df = enriched_df.rollup("dc_region", "dc").agg(
        *named(
            instances="count(DISTINCT instance)",
            hit_instances="count(DISTINCT instance) FILTER (WHERE score > 0)",
            mean_score="avg(score)",
        )
    )
    grain_expr = "CASE WHEN dc_region IS NULL THEN 'fleet' WHEN dc IS NULL THEN 'region' ELSE 'dc' END"
    return totals_df.selectExpr(f"{grain_expr} AS grain", "*")


def interface_impact(details_df: DataFrame, interfaces_df: DataFrame) -> DataFrame:
    """Count scored and flagged series per log and interface, with the most flagged request type."""
    significant_df = details_df.filter("total_in_stat").selectExpr(
        "log_name", *SERIES_KEYS, "total_history", "anomaly_adj"
    )
    mapped_df = significant_df.join(
        get_interface_mapping(interfaces_df), "request_type", "left"
    )
    mapped_df = checkpoint(mapped_df.fillna({"interface_name": "unmapped"}))
    interface_keys = ["log_name", "interface_name"]

    type_totals_df = mapped_df.groupBy(*interface_keys, "request_type").agg(
        *sum_columns(
            series="1",
            flagged="anomaly_adj",
            volume="total_history",
            flagged_volume="anomaly_adj * total_history",
        )
    )
    interface_totals_df = type_totals_df.groupBy(*interface_keys).agg(
        *sum_columns("series", "flagged"),
        *named(
            flagged_volume_share=ratio("sum(flagged_volume)", "sum(volume)"),
            worst="min(struct(-flagged, request_type)) FILTER (WHERE flagged > 0)",
        ),
    )
    impacted_counts_df = mapped_df.groupBy(*interface_keys).agg(
        *named(hit_instances="count(DISTINCT if(anomaly_adj = 1, instance, NULL))")
    )
    return interface_totals_df.join(impacted_counts_df, interface_keys).selectExpr(
        *interface_keys,
        "series",
        "flagged",
        "hit_instances",
        "flagged_volume_share",
        "worst.request_type AS worst_request_type",
    )


def worst_hit_customers(
    detail_df: DataFrame, customers_df: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank the ``top_n`` customers by lost requests (below band) plus excess errors (above band)."""
    customer_lookup_df = customers_df.select("instance", "customer_id").dropna()
    instance_totals_df = detail_df.groupBy("instance").agg(
        *sum_columns(
            flagged_series="anomaly_adj",
            lost_requests="anomaly_adj * greatest(total_min - total_target, 0)",
            excess_errors=(
                "anomaly_adj * greatest(error_rate_target - error_rate_max, 0) * total_target"
            ),
        )
    )
    impact_columns = ("flagged_series", "lost_requests", "excess_errors")
    impacted_df = instance_totals_df.filter("flagged_series > 0").join(
        customer_lookup_df, "instance"
    )
    customer_totals_df = impacted_df.groupBy("customer_id").agg(
        *sum_columns(*impact_columns, hit_instances="1")
    )
    sort_order = [
        F.expr("round(lost_requests + excess_errors, 3)").desc(),
        "customer_id",
    ]
    rank_column = F.row_number().over(Window.orderBy(*sort_order)).alias("place")
    top_customers_df = customer_totals_df.orderBy(*sort_order).limit(top_n)
    return top_customers_df.select(
        "customer_id", rank_column, "hit_instances", *impact_columns
    )


def filter_valid_reviews(reviews_df: DataFrame) -> DataFrame:
    """Drop reviews with a null ``instance``, ``review_day`` or ``impacted`` label."""
    return reviews_df.dropna(subset=["instance", "review_day", "impacted"])


def score_calibration(
    scores_df: DataFrame, reviews_df: DataFrame, num_steps: int = 10
) -> DataFrame:
    """Compute precision and recall at each score threshold, using operator reviews as labels.

    ``scores_df`` has one score per instance and incident day. Every valid review is counted. An
    ``unscored`` review raises no alarm at any threshold, so it lowers recall if labeled impacted.
    """
    labels_df = filter_valid_reviews(reviews_df).groupBy(
        "instance", *named(incident_day="review_day")
    )
    labels_df = labels_df.agg(
        *named(verdicts="count(*)", impacted="count_if(impacted)")
    )
    labeled_scores_df = labels_df.join(
        scores_df.filter("significant > 0"), ["instance", "incident_day"], "left"
    )
    is_alarm = f"flagged * {num_steps} >= step * significant"
    thresholds_df = labeled_scores_df.selectExpr(
        "*", f"explode(sequence(0, {num_steps})) AS step"
    ).groupBy("step")
    thresholds_df = thresholds_df.agg(
        *sum_columns(
            "verdicts", "impacted", unscored="if(significant IS NULL, verdicts, 0)"
        ),
        *sum_columns(
            alarms=f"if({is_alarm}, verdicts, 0)",
            confirmed=f"if({is_alarm}, impacted, 0)",
        ),
    )
    return thresholds_df.selectExpr(
        f"step / {num_steps} AS min_score",
        "verdicts",
        "impacted",
        "unscored",
        "alarms",
        "confirmed",
        f"{ratio_or_null('confirmed', 'alarms')} AS precision",
        f"{ratio_or_null('confirmed', 'impacted')} AS recall",
    )


def log_agreement(details_df: DataFrame) -> DataFrame:
    """Measure how often the two logs agree on a series' anomaly flag, per request type."""
    flags_df = details_df.filter("total_in_stat").groupBy(*SERIES_KEYS)
    flags_df = flags_df.agg(
        *named(
            simple="max(if(log_name = 'simple', anomaly_adj, NULL))",
            pfe="max(if(log_name = 'pfe', anomaly_adj, NULL))",
        )
    )
    return flags_df.groupBy("request_type").agg(
        *named(
            both_flagged="count_if(simple = 1 AND pfe = 1)",
            simple_only="count_if(simple = 1 AND pfe = 0)",
            pfe_only="count_if(simple = 0 AND pfe = 1)",
            neither_flagged="count_if(simple = 0 AND pfe = 0)",
            unmatched="count_if(simple IS NULL OR pfe IS NULL)",
            agreement=ratio_or_null("count_if(simple = pfe)", "count(simple, pfe)"),
        )
    )
