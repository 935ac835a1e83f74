"""Forecast each instance's daily requests as its recent level times its weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.functions.samples import percentile, collect_sorted_sample

FLAT_WEEKS = 4


def backtest_week(
    logs: DataFrame, last_day: date, level_weeks: int = 3, seasonality_weeks: int = 8
) -> DataFrame:
    """Return actuals and out-of-sample forecasts for the seven days ending on ``last_day``.

    The level is the median weekly total over ``level_weeks``, so it tracks sustained shifts and is
    robust to a single incident. Seasonality is each weekday's median share of its week over the
    last ``seasonality_weeks``. ``flat_forecast``, the four-week daily mean, is the baseline.
    """
    lookback_weeks = max(level_weeks, seasonality_weeks, FLAT_WEEKS)
    days_back = f"datediff(DATE '{last_day}', log_date)"
    # Week 0 is the holdout. Weeks beyond the lookback share one bucket, used only to tell that the
    # instance existed. day_0 is the weekday of the last day, day_1 the one before, and so on.
    week = f"least({days_back} div 7, {lookback_weeks + 1})"
    day_exprs = {
        f"day_{day}": f"if(mod({days_back}, 7) = {day}, request_count, 0)"
        for day in range(7)
    }
    weekly = logs.filter(f"log_date <= DATE '{last_day}'").groupBy(
        "instance", *named(week=week)
    )
    weekly = weekly.agg(*sum_columns(**day_exprs, total="request_count"))

    is_seasonality_week = f"week BETWEEN 1 AND {seasonality_weeks} AND total > 0"
    weekday_structs = ", ".join(
        f"""struct({day} AS days_back, sum(if(week = 0, day_{day}, 0)) AS actual,
            {collect_sorted_sample(f"if({is_seasonality_week}, day_{day} / total, NULL)")} AS shares)"""
        for day in range(7)
    )
    weekly_totals = ", ".join(
        f"sum(if(week = {lag}, total, 0))" for lag in range(1, level_weeks + 1)
    )
    instance_stats = weekly.groupBy("instance").agg(
        *named(
            # Weeks without traffic count as 0. Weeks before the instance first appeared are excluded.
            levels=f"sort_array(slice(array({weekly_totals}), 1, int(max(week))))",
            flat_forecast=f"sum(if(week BETWEEN 1 AND {FLAT_WEEKS}, total, 0)) / {7 * FLAT_WEEKS}",
            weekdays=f"array({weekday_structs})",
        )
    )
    holdout = instance_stats.filter("size(levels) > 0").selectExpr(
        "*", "inline(weekdays)"
    )
    return holdout.selectExpr(
        "instance",
        f"DATE '{last_day}' - days_back AS log_date",
        "actual",
        "flat_forecast",
        f"greatest({percentile('levels', 50)} * {percentile('shares', 50)}, 0D) AS forecast",
    )
