"""Sessionize failing buckets into per-instance error episodes and cluster them into outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, meets_ratio, sum_columns
from faultscope.functions.clock import minutes_between
from faultscope.operators.components import connected_components
from faultscope.operators.prepare import aggregate_traffic
from faultscope.runtime import checkpoint
from faultscope.settings import BUCKET_MINUTES, FAILING_ERROR_SHARE

MAX_GAP_MINUTES = 15


def find_failing_cells(df: DataFrame) -> DataFrame:
    """Return the (datacenter, instance, bucket) cells at or above the error rate threshold."""
    cells_df = aggregate_traffic(df, "dc", "instance", "bucket_start")
    return cells_df.filter(
        f"requests > 0 AND {meets_ratio('errors', FAILING_ERROR_SHARE, 'requests')}"
    )


def error_episodes(df: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Sessionize failing buckets into episodes per datacenter and instance."""
    session_keys = ["dc", "instance"]
    cells_df = _sessionize_buckets(
        find_failing_cells(df), session_keys, max_gap_minutes
    )
    return cells_df.groupBy(*session_keys, "started_at").agg(
        *named(
            ended_at=f"max(bucket_start) + INTERVAL {BUCKET_MINUTES} MINUTES",
            failing_buckets="int(count(*))",
        ),
        *sum_columns("requests", "errors"),
        *named(
            peak_rate="max(errors / requests)",
            calm_minutes=f"min_by(gap_minutes, bucket_start) - {BUCKET_MINUTES}",
        ),
    )


def outage_clusters(df: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Cluster failing cells that are close in time and share a datacenter or an instance.

    Cells in the same datacenter failure session are already connected, so sessions are the graph's
    nodes. The node count therefore scales with the time range, not the number of instances. An edge
    links the sessions of an instance's consecutive failing cells, which transitively connects all
    of its cell pairs within ``max_gap_minutes``.
    """
    cells_df = checkpoint(find_failing_cells(df))
    dc_buckets_df = cells_df.select("dc", "bucket_start").distinct()
    sessions_df = _sessionize_buckets(dc_buckets_df, ["dc"], max_gap_minutes)
    sessions_df = sessions_df.selectExpr(
        "dc", "bucket_start", "struct(started_at, dc) AS node"
    )
    cells_df = checkpoint(cells_df.join(sessions_df, ["dc", "bucket_start"]))

    window_spec = "OVER (PARTITION BY instance ORDER BY bucket_start, dc)"
    edges_df = cells_df.selectExpr(
        f"lag(node) {window_spec} AS a",
        "node AS b",
        f"{minutes_between(f'lag(bucket_start) {window_spec}', 'bucket_start')} AS gap_minutes",
    )
    components_df = connected_components(
        edges_df.filter(f"gap_minutes <= {max_gap_minutes}")
    )

    labeled_cells_df = cells_df.join(components_df, "node", "left")
    clusters_df = labeled_cells_df.groupBy(
        *named(cluster="coalesce(component, node)")
    ).agg(
        *named(
            first_bucket="min(bucket_start)",
            first_dc="min(node).dc",
            last_bucket="max(bucket_start)",
            cells="count(*)",
            dcs="count(DISTINCT dc)",
            instances="count(DISTINCT instance)",
            errors="sum(errors)",
        )
    )
    return clusters_df.drop("cluster")


def _sessionize_buckets(
    buckets_df: DataFrame, keys: Sequence[str], max_gap_minutes: int
) -> DataFrame:
    """Add ``gap_minutes`` since the key's previous bucket and the session's ``started_at``.

    The input has one row per key and bucket, so a window partition sorts at most 288 rows per day.
    """
    window_spec = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY bucket_start)"
    gap_expr = minutes_between(f"lag(bucket_start) {window_spec}", "bucket_start")
    start_expr = (
        f"max(if(gap_minutes <= {max_gap_minutes}, NULL, bucket_start)) {window_spec}"
    )
    gaps_df = buckets_df.selectExpr("*", f"{gap_expr} AS gap_minutes")
    return gaps_df.selectExpr("*", f"{start_expr} AS started_at")
