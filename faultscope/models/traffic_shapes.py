"""Cluster instances by their hourly traffic distribution using k-means."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.runtime import checkpoint

HOURS = 24

# Squared distances below this are floating-point error from computing the centroid.
_DISTANCE_EPSILON = 1e-24


def compute_traffic_shapes(df: DataFrame, min_requests: int = 1000) -> DataFrame:
    """Compute hourly request shares and the earliest peak hour for each high-volume instance."""
    by_hour = df.filter("request_count > 0").groupBy(
        "instance", *named(hour="hour(ts)")
    )
    instances = by_hour.agg(*sum_columns(requests="request_count")).groupBy("instance")
    hourly_sums = ", ".join(
        f"sum(if(hour = {hour}, requests, 0))" for hour in range(HOURS)
    )
    instances = instances.agg(
        *sum_columns("requests"), *named(hourly=f"array({hourly_sums})")
    )
    return instances.filter(f"requests >= {min_requests}").selectExpr(
        "instance",
        "requests",
        "transform(hourly, in_hour -> in_hour / requests) AS shape",
        "int(array_position(hourly, array_max(hourly)) - 1) AS peak_hour",
    )


def cluster_shapes(
    shapes: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.001,
    max_iterations: int = 200,
) -> DataFrame:
    """Add ``cluster_id`` and the squared ``distance`` to that cluster's centroid.

    Clusters are initialised by binning peak hours, which needs no random seed and starts close to
    the solution. Lloyd's algorithm stops when no reassignment would reduce an instance's distance
    by more than ``tolerance``. Only the centroids are collected to the driver.
    """
    shapes = checkpoint(shapes)
    assigned = shapes.selectExpr(
        "*", f"int(peak_hour * {num_clusters} div {HOURS}) AS cluster_id"
    )
    mean_shape = F.expr(
        f"array({', '.join(f'avg(shape[{hour}])' for hour in range(HOURS))})"
    )
    for _ in range(max_iterations):
        centroids = dict(assigned.groupBy("cluster_id").agg(mean_shape).collect())
        if not centroids:
            return assigned.selectExpr("*", "0D AS distance")
        distances_df = _with_distances(assigned, centroids).selectExpr(
            "*",
            "filter(distances, other -> other.id = cluster_id)[0].distance AS distance",
        )
        max_improvement, outlier = distances_df.selectExpr(
            "max(distance - array_min(distances).distance)",
            "max(struct(distance, shape))",
        ).first()
        empty_clusters = [
            cluster for cluster in range(num_clusters) if cluster not in centroids
        ]
        if empty_clusters and outlier.distance > _DISTANCE_EPSILON:
            centroids[empty_clusters[0]] = outlier.shape
        elif max_improvement <= tolerance:
            return distances_df.drop("distances")
        assigned = _with_distances(shapes, centroids).selectExpr(
            *shapes.columns, "array_min(distances).id AS cluster_id"
        )
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")


def _with_distances(
    shapes: DataFrame, centroids: Mapping[int, Sequence[float]]
) -> DataFrame:
    def squared_distance_expr(centroid: Sequence[float]) -> str:
        centroid_expr = f"array({', '.join(f'{share!r}D' for share in centroid)})"
        squares = f"zip_with(shape, {centroid_expr}, (own, usual) -> (own - usual) * (own - usual))"
        return f"aggregate({squares}, 0D, (so_far, square) -> so_far + square)"

    distances = ", ".join(
        f"struct({squared_distance_expr(centroid)} AS distance, {cluster} AS id)"
        for cluster, centroid in centroids.items()
    )
    return shapes.selectExpr("*", f"array({distances}) AS distances")
