"""Activity filter that excludes rare request types from a log's statistics."""

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, meets_ratio
from faultscope.functions.clock import period_label
from faultscope.operators.combine import with_group_aggregate, with_rank
from faultscope.operators.prepare import (
    IS_HISTORY,
    STATUS_CLASS,
    aggregate_status_buckets,
)
from faultscope.runtime import checkpoint, checkpoint_with_aggregates
from faultscope.settings import (
    ACTIVE_SHARE_OF_LOG,
    ACTIVE_SHARE_OF_PARENT,
    DEFAULTS,
    Settings,
)
from faultscope.sources.tables import LOG_MEASURES


def compute_series_activity(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute ``activity``, the number of distinct (bucket, status) pairs in a series' history."""
    buckets = aggregate_status_buckets(df.filter(IS_HISTORY), settings.series_keys)
    return buckets.groupBy(*settings.series_keys).agg(*named(activity="count(*)"))


def mark_active(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``activity_share`` and ``active`` based on each series' ``activity``."""
    series, maxima = checkpoint_with_aggregates(
        series, activity="coalesce(max(activity), 0)"
    )
    return mark_active_with_global_max(series, maxima["activity"], settings)


def mark_active_with_global_max(
    series: DataFrame, global_max: int, settings: Settings
) -> DataFrame:
    """Like :func:`mark_active`, given the log's max activity. Requires complete parent groups."""
    active_in_parent = meets_ratio(
        "activity", ACTIVE_SHARE_OF_PARENT, "parent_activity"
    )
    active_in_log = meets_ratio("activity", ACTIVE_SHARE_OF_LOG, f"{global_max}L")
    activity_df = with_group_aggregate(
        series, settings.parent_keys, "parent_activity", "max(activity)"
    )
    return activity_df.selectExpr(
        "* EXCEPT (parent_activity)",
        "activity / parent_activity AS activity_share",
        f"{active_in_parent} AND {active_in_log} AS active",
    )


def rank_by_activity(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the activity, active flag and rank within the log for every series with history."""
    activity_df = mark_active(compute_series_activity(df, settings), settings)
    return with_rank(activity_df, "activity", "activity_rank")


def aggregate_active_buckets(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate the comparison rows of active series by bucket and status, labelled by period."""
    keys = settings.series_keys
    buckets = checkpoint(aggregate_status_buckets(df, [*keys, "weeks_back"]))
    activity_df = (
        buckets.filter(IS_HISTORY).groupBy(*keys).agg(*named(activity="count(*)"))
    )
    active_series = mark_active(activity_df, settings).filter("active")
    return buckets.join(active_series, keys, "left_semi").selectExpr(
        *keys,
        "bucket_start",
        "status",
        f"{period_label('weeks_back')} AS period_label",
        f"{STATUS_CLASS} AS status_class",
        *LOG_MEASURES,
    )
