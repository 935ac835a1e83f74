"""Fixed-size sketches for latency percentiles, distinct counts and heavy hitters."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named, meets_ratio, sum_columns
from faultscope.operators.profile import bucket_latency
from faultscope.settings import SERIES_KEYS, SERVER_ERROR_STATUS

# A KLL sketch of this size has a rank error of about 0.07% and takes roughly 100 kB.
KLL_SIZE = 4096
# A HyperLogLog sketch with 2^15 registers has about 0.6% relative error and takes at most 32 kB.
HLL_REGISTER_BITS = 15


def build_daily_latency_sketches(rows: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of bucket latencies for each datacenter and day."""
    latencies = bucket_latency(rows, ["dc", "log_date", *SERIES_KEYS])
    return latencies.groupBy("dc", "log_date").agg(
        *named(buckets="count(*)", sketch=f"kll_sketch_agg_double(latency, {KLL_SIZE})")
    )


def estimate_weekly_latency_percentiles(sketches: DataFrame) -> DataFrame:
    """Estimate weekly (Monday to Sunday) percentiles from :func:`build_daily_latency_sketches`."""
    weekly = sketches.groupBy(
        "dc", *named(week_start="log_date - weekday(log_date)")
    ).agg(
        *sum_columns("buckets"),
        *named(sketch=f"kll_merge_agg_double(sketch, {KLL_SIZE})"),
    )
    return weekly.selectExpr(
        "* EXCEPT (sketch)",
        *(
            f"kll_sketch_get_quantile_double(sketch, {p / 100}D) AS p{p}"
            for p in (50, 75, 99)
        ),
    )


def build_daily_instance_sketches(rows: DataFrame) -> DataFrame:
    """Count server errors and build an HLL sketch of affected instances per datacenter and day."""
    is_affected = f"status >= {SERVER_ERROR_STATUS} AND request_count > 0"
    # Pre-aggregate so unaffected rows collapse to one per day before the slower sketch aggregate.
    per_instance = rows.groupBy(
        "dc", "log_date", *named(member=f"if({is_affected}, xxhash64(instance), NULL)")
    ).agg(*sum_columns(server_errors=f"if({is_affected}, request_count, 0)"))
    return per_instance.groupBy("dc", "log_date").agg(
        *sum_columns("server_errors"),
        *named(sketch=f"hll_sketch_agg(member, {HLL_REGISTER_BITS})"),
    )


def estimate_affected_instances(sketches: DataFrame) -> DataFrame:
    """Estimate distinct affected instances per day and over a trailing 7-day window.

    ``sketches`` is the output of :func:`build_daily_instance_sketches`.
    """
    exploded = sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
    daily = exploded.groupBy("dc", *named(log_date="log_date + age")).agg(
        *named(
            server_errors="max(if(age = 0, server_errors, NULL))",
            affected_1d="max(if(age = 0, hll_sketch_estimate(sketch), NULL))",
            affected_7d="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
    return daily.filter("server_errors IS NOT NULL")


def find_top_error_series(
    rows: DataFrame,
    min_share: Fraction = Fraction(1, 500),
    counters: int = 16_384,
    stages: int = 3,
) -> DataFrame:
    """Find series with at least ``min_share`` of all errors, without aggregating every series.

    Uses a multistage filter (Estan and Varghese, SIGCOMM 2002). The first pass sums errors into
    ``stages`` rows of hashed counters. Every counter of a heavy hitter meets the threshold, and at
    most 1 / ``min_share`` counters per row can, so the second pass computes exact counts for only
    a few candidate series.
    """
    slot_exprs = ", ".join(
        f"{stage * counters} + pmod(xxhash64({stage}, instance, request_type), {counters})"
        for stage in range(stages)
    )
    errors = rows.filter("error_count > 0").selectExpr(
        "*", f"array({slot_exprs}) AS slots"
    )
    slot_counts = (
        errors.selectExpr("explode(slots) AS slot", "error_count")
        .groupBy("slot")
        .agg(*sum_columns("error_count"))
        .selectExpr("*", f"sum(error_count) OVER () div {stages} AS total_errors")
    )
    heavy_counts = slot_counts.filter(
        meets_ratio("error_count", min_share, "total_errors")
    )
    total_errors, heavy_slots = heavy_counts.agg(
        F.max("total_errors"), F.collect_list("slot")
    ).first()
    in_heavy_slots = f"IN ({', '.join(map(str, heavy_slots)) or 'NULL'})"
    return (
        errors.filter(
            " AND ".join(f"slots[{stage}] {in_heavy_slots}" for stage in range(stages))
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *sum_columns(estimated_errors="error_count"),
            *named(total_errors=f"{total_errors or 0}L"),
        )
        .filter(meets_ratio("estimated_errors", min_share, "total_errors"))
    )
