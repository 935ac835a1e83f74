"""Jointly estimate the latency effects of datacenters, instances and request types.

The model is a ridge regression: a cell's log latency is the overall mean plus one effect for each
of its three members (factor levels). Instance effects have a closed form given the others, so
conjugate gradient solves only for datacenter and request type effects, which halves the iterations.
All vectors are DataFrames; only scalar aggregates such as dot products are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.operators.combine import union_all, with_group_aggregate
from faultscope.operators.latency import compute_mean_latency
from faultscope.operators.prepare import IS_ERROR
from faultscope.runtime import LoopState, materialize

_SOLVER_FACTORS = ("dc", "request_type")
_MEMBER_KEY = ("factor", "member_name")
_INSTANCE_EFFECT = "sum(value) / (count(*) + 1)"


def latency_effects(
    rows: DataFrame, tolerance: float = 0.0009, max_iter: int = 200
) -> DataFrame:
    """Return each factor member's cell count and effect on the log latency of successful requests.

    The fit converges when refitting any single effect would change it by at most ``tolerance``.
    """
    cells = compute_mean_latency(
        rows.filter(f"NOT {IS_ERROR}"), "instance", *_SOLVER_FACTORS
    ).filter("latency > 0")
    cells, stats = materialize(
        cells.drop("requests"), overall="coalesce(avg(ln(latency)), 0D)"
    )
    overall_mean = f"{stats['overall']!r}D"
    cells = cells.selectExpr(
        "instance", *_SOLVER_FACTORS, f"ln(latency) - {overall_mean} AS centred"
    )

    solver_effects = _solve_conjugate_gradient(cells, tolerance, max_iter)
    fitted = _with_member_effect_sum(cells, solver_effects, "effect")
    residuals = fitted.selectExpr("instance", "centred - value AS value")
    instance_effects = residuals.groupBy(
        *named(factor="'instance'", member_name="instance")
    ).agg(*named(cells="count(*)", effect=_INSTANCE_EFFECT))
    return union_all([solver_effects, instance_effects]).selectExpr(
        *_MEMBER_KEY, "cells", f"{overall_mean} AS overall", "effect"
    )


def _solve_conjugate_gradient(
    cells: DataFrame, tolerance: float, max_iter: int
) -> DataFrame:
    """Solve for the effects of ``_SOLVER_FACTORS``, preconditioned by each member's cell count.

    A member's ``gradient`` is the sum of its cells' residuals minus its effect. Its ``response`` is
    the rate at which that gradient decreases as all effects move along ``direction``.
    """
    grouped_residuals = _compute_instance_residuals(
        cells.withColumnRenamed("centred", "value")
    ).groupBy(*_MEMBER_KEY)
    loop_state = LoopState(cells.sparkSession, "effects")
    state, _ = loop_state.replace(
        grouped_residuals.agg(*sum_columns(cells="1", gradient="leftover"))
    )
    state = state.selectExpr("*", "0D AS effect", "gradient / (cells + 1) AS direction")
    for _ in range(max_iter):
        direction_residuals = _compute_instance_residuals(
            _with_member_effect_sum(cells, state, "direction")
        )
        members = union_all([state, direction_residuals]).groupBy(*_MEMBER_KEY)
        state, stats = loop_state.replace(
            members.agg(
                *sum_columns("cells", "effect", "gradient", "direction"),
                *named(response="sum(leftover) + sum(direction)"),
            ),
            largest_move="coalesce(max(abs(gradient) / (cells + 1)), 0D)",
            curvature="sum(direction * response)",
            gradients="sum(gradient * gradient / (cells + 1))",
            mixed="sum(gradient * response / (cells + 1))",
            responses="sum(response * response / (cells + 1))",
        )
        if stats["largest_move"] <= tolerance:
            return state
        alpha = stats["gradients"] / stats["curvature"]
        # Expand the next gradient's norm algebraically to avoid an extra pass over the data.
        beta = (
            1
            + alpha
            * (alpha * stats["responses"] - 2 * stats["mixed"])
            / stats["gradients"]
        )
        next_gradient = f"(gradient - {alpha!r}D * response)"
        state = state.selectExpr(
            *_MEMBER_KEY,
            "cells",
            f"effect + {alpha!r}D * direction AS effect",
            f"{next_gradient} AS gradient",
            f"{next_gradient} / (cells + 1) + {beta!r}D * direction AS direction",
        )
    raise RuntimeError(f"the latency effects did not settle in {max_iter} passes")


def _with_member_effect_sum(
    cells: DataFrame, members: DataFrame, column: str
) -> DataFrame:
    """Add ``value``, the sum of ``column`` over each cell's datacenter and request type."""
    for factor in _SOLVER_FACTORS:
        factor_values = members.filter(f"factor = '{factor}'")
        factor_values = factor_values.selectExpr(
            f"member_name AS {factor}", f"{column} AS of_{factor}"
        )
        cells = cells.join(factor_values, factor)
    return cells.withColumn(
        "value", F.expr(" + ".join(f"of_{factor}" for factor in _SOLVER_FACTORS))
    )


def _compute_instance_residuals(cells: DataFrame) -> DataFrame:
    """Subtract the instance effect from ``value``, returning one row per cell and solver factor."""
    stack_args = ", ".join(f"'{factor}', {factor}" for factor in _SOLVER_FACTORS)
    return with_group_aggregate(
        cells, ["instance"], "absorbed", _INSTANCE_EFFECT
    ).selectExpr(
        f"stack({len(_SOLVER_FACTORS)}, {stack_args}) AS (factor, member_name)",
        "value - absorbed AS leftover",
    )
