"""Usage indicators that show whether an instance was in active use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named
from faultscope.functions.text import parse_date, parse_flag
from faultscope.operators.prepare import aggregate_traffic
from faultscope.sources.tables import INDICATORS


def aggregate_indicators(work_state: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each indicator (string or boolean) with a logical OR per non-null ``keys``."""
    indicator_exprs = {
        name: f"bool_or({parse_flag(f'string({name})')})" for name in INDICATORS
    }
    return (
        work_state.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*named(**indicator_exprs))
    )


def parse_dated_states(work_state: DataFrame) -> DataFrame:
    """Parse the date and both state flags, dropping rows without an instance or a valid date."""
    parsed = work_state.selectExpr(
        "instance",
        f"{parse_date('state_date')} AS state_day",
        *(
            f"{parse_flag(f'string({name})')} AS {name}"
            for name in ("day_state", "biweek_state")
        ),
    )
    return parsed.filter("instance IS NOT NULL AND state_day IS NOT NULL")


def join_traffic_with_state(
    rows: DataFrame, work_state: DataFrame, max_age_days: int = 3
) -> DataFrame:
    """As-of join each instance's daily traffic to its latest work state within ``max_age_days``.

    Each state is exploded over the few days it is valid for, which allows an equi-join.
    """
    daily_states = parse_dated_states(work_state).groupBy("instance", "state_day")
    daily_states = daily_states.agg(*named(day_state="bool_or(day_state)"))
    exploded = daily_states.selectExpr(
        "*", f"explode(sequence(0, {max_age_days})) AS age"
    )
    latest_states = exploded.groupBy(
        "instance", *named(log_date="state_day + age")
    ).agg(*named(state_day="max(state_day)", day_state="max_by(day_state, state_day)"))
    return aggregate_traffic(rows, "instance", "log_date").join(
        latest_states, ["instance", "log_date"], "left"
    )
