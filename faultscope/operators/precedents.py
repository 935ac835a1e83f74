"""Find past incidents with symptoms similar to the current incident's."""

from datetime import date

from pyspark.sql import DataFrame

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.operators.combine import with_group_aggregate
from faultscope.operators.flags import explode_flag_reasons
from faultscope.runtime import checkpoint
from faultscope.settings import PERIOD_DAYS

_PROFILE_KEYS = ["dc", "incident_day"]
_SYMPTOM_KEYS = ["request_type", "metric", "direction"]


def similar_incidents(
    details_df: DataFrame, incident_day: date, top_n: int = 5
) -> DataFrame:
    """For each datacenter, rank past days from any datacenter by cosine similarity of profiles.

    ``details_df`` is scored per datacenter and incident day. A profile is a vector of flagged
    series counts per symptom (request type, triggering metric, direction). Profiles are joined on
    shared symptoms, so each past count is matched at most once per datacenter. Days whose target
    period overlaps that of ``incident_day`` are excluded.
    """
    reasons_df = explode_flag_reasons(
        details_df, [*_PROFILE_KEYS, "request_type"], figures=False
    )
    counts_df = checkpoint(
        reasons_df.groupBy(*_PROFILE_KEYS, *_SYMPTOM_KEYS).agg(
            *sum_columns(series="1D")
        )
    )
    counts_df = with_group_aggregate(
        counts_df, _PROFILE_KEYS, "squares", "sum(series * series)"
    )
    past_df = counts_df.filter(
        f"incident_day <= DATE '{incident_day}' - {PERIOD_DAYS}"
    ).selectExpr(
        *_SYMPTOM_KEYS,
        "dc AS past_dc",
        "incident_day AS past_day",
        "series AS past_series",
        "squares AS past_squares",
    )
    shared_symptoms_df = counts_df.filter(f"incident_day = DATE '{incident_day}'").join(
        past_df, _SYMPTOM_KEYS
    )
    matches_df = shared_symptoms_df.groupBy("dc", "past_dc", "past_day").agg(
        *named(
            shared_symptoms="count(*)",
            similarity="sum(series * past_series) / sqrt(max(squares * past_squares))",
        )
    )
    window_spec = (
        "PARTITION BY dc ORDER BY round(similarity, 9) DESC, past_day DESC, past_dc"
    )
    ranked_df = matches_df.selectExpr(
        "dc", f"row_number() OVER ({window_spec}) AS place", "* EXCEPT (dc)"
    )
    return ranked_df.filter(f"place <= {top_n}")
