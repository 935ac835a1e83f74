"""Find request types that are anomalous in the same instances, suggesting a shared dependency.

The self-join covers only an instance's flagged types rather than all evaluated ones, and each pair
becomes an output row. Its counts come from intersecting two instance bitmaps, starting from the
rarer type, so the cost of a pair is bounded by that type's size however common the other is.
"""

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.operators.combine import with_group_aggregate
from faultscope.runtime import checkpoint
from faultscope.settings import SERIES_KEYS


def compute_flag_cooccurrence(
    detail: DataFrame, types_per_task: int = 500
) -> DataFrame:
    """Compute counts and lift for each pair of request types flagged in the same instance.

    Instances with more than ``types_per_task`` flagged types are salted across several tasks.
    """
    evaluated = checkpoint(
        detail.filter("total_in_stat").select(*SERIES_KEYS, "anomaly_adj")
    )
    instances = evaluated.groupBy("instance").agg(
        *sum_columns(flagged_types="anomaly_adj")
    )
    # Checkpoint to keep the generated IDs stable; recomputing a partition could change them.
    instances = checkpoint(
        instances.selectExpr("*", "monotonically_increasing_id() AS number")
    )
    evaluated = with_group_aggregate(evaluated, ["request_type"], "reach", "count(*)")
    evaluated = checkpoint(evaluated.join(instances, "instance"))

    bitmask = "shiftleft(1L, int(number & 63))"
    bitmaps = evaluated.groupBy(
        "request_type", *named(word="shiftright(number, 6)")
    ).agg(
        *named(
            judged=f"bit_or({bitmask})",
            flagged=f"bit_or(if(anomaly_adj = 1, {bitmask}, 0))",
        )
    )
    counts = (
        _find_flagged_pairs(evaluated, types_per_task)
        .join(bitmaps.toDF("rare", "word", "rare_judged", "rare_flagged"), "rare")
        .join(
            bitmaps.toDF("common", "word", "common_judged", "common_flagged"),
            ["common", "word"],
        )
        .groupBy("rare", "common")
        .agg(
            *sum_columns(
                judged_both="bit_count(rare_judged & common_judged)",
                rare_flags="bit_count(rare_flagged & common_judged)",
                common_flags="bit_count(rare_judged & common_flagged)",
                flagged_both="bit_count(rare_flagged & common_flagged)",
            )
        )
    )
    return counts.selectExpr(
        "least(rare, common) AS type_a",
        "greatest(rare, common) AS type_b",
        "judged_both",
        "if(rare < common, rare_flags, common_flags) AS flagged_a",
        "if(rare < common, common_flags, rare_flags) AS flagged_b",
        "flagged_both",
        "double(flagged_both) * judged_both / (double(rare_flags) * common_flags) AS lift",
    )


def _find_flagged_pairs(evaluated: DataFrame, types_per_task: int) -> DataFrame:
    flagged = evaluated.filter("anomaly_adj = 1 AND flagged_types > 1")
    num_salts = f"ceil(flagged_types / {types_per_task})"
    sort_key = "struct(reach, request_type)"
    rare = flagged.selectExpr(
        "instance",
        f"{sort_key} AS rare",
        f"pmod(xxhash64(request_type), {num_salts}) AS salt",
    )
    common = flagged.selectExpr(
        "instance",
        f"{sort_key} AS common",
        f"explode(sequence(0, {num_salts} - 1)) AS salt",
    )
    pairs = rare.join(common, ["instance", "salt"]).filter("rare < common")
    return pairs.selectExpr(
        "rare.request_type AS rare", "common.request_type AS common"
    ).distinct()
