"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named
from faultscope.runtime import LoopState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to a ``component``, identified by a member node.

    Each iteration picks the minimum of a node and its neighbours as its leader, then contracts the
    graph to the edges between leaders. Odd iterations order nodes by a new hash, which keeps the
    iteration count logarithmic even for a long chain. Even iterations use the natural order, which
    contracts a star centred on its minimum node in one step. No iteration collects a whole
    component or adjacency list in a single task.
    """
    symmetric_edges = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    graph = LoopState(edges.sparkSession, "links")
    current_edges, stats = graph.replace(
        edges.filter("a != b").selectExpr(symmetric_edges).distinct()
    )
    leader_mappings = []
    while stats["rows"]:
        leaders, _ = materialize(
            _find_min_neighbors(current_edges, number=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        contracted = current_edges.join(leaders.toDF("a", "leader_a"), "a")
        contracted = contracted.join(leaders.toDF("b", "leader_b"), "b")
        contracted = contracted.selectExpr("leader_a AS a", "leader_b AS b").filter(
            "a != b"
        )
        current_edges, stats = graph.replace(contracted.distinct())
    components = current_edges.toDF("node", "component").limit(0)
    for leaders in reversed(leader_mappings):
        leader_components = components.toDF("leader", "component")
        components = leaders.join(leader_components, "leader", "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def _find_min_neighbors(edges: DataFrame, number: int) -> DataFrame:
    candidates = edges.selectExpr("a AS node", "explode(array(a, b)) AS candidate")
    min_expr = (
        f"min_by(candidate, xxhash64({number}, candidate))"
        if number % 2
        else "min(candidate)"
    )
    return candidates.groupBy("node").agg(*named(leader=min_expr))
