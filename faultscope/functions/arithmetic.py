"""Sums, safe division and exact comparisons.

The helpers take and return SQL strings, which keeps formulas readable and sends each one to the
JVM in a single call regardless of nesting depth.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_columns(*columns: str, **aliased: str) -> list[Column]:
    """Sum ``columns`` under their own names and ``aliased`` expressions under their aliases."""
    expressions = {column: column for column in columns} | aliased
    return named(
        **{name: f"sum({expression})" for name, expression in expressions.items()}
    )


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return f"if({denominator} > 0, ({numerator}) / ({denominator}), 0D)"


def ratio_or_null(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return f"if({denominator} > 0, ({numerator}) / ({denominator}), NULL)"


def widen_count(count: str) -> str:
    """Cast a count to a wide decimal so that multiplying counts neither rounds nor overflows."""
    return f"CAST({count} AS DECIMAL(38, 0))"


def meets_ratio(count: str, min_ratio: Fraction, total: str) -> str:
    """Check whether ``count`` is at least ``min_ratio`` of ``total``, without rounding."""
    return f"(({count}) * {min_ratio.denominator} >= ({total}) * {min_ratio.numerator})"
