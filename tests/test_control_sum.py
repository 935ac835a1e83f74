"""Check that the report's control sum detects requests dropped or duplicated before profiling."""

import pytest

from faultscope import build_report
from faultscope.operators import profile
from faultscope.sources.tables import SCHEMAS
from tests.support import make_df, log_row

FAULT_INJECTORS = {
    "none": lambda df: df,
    "a_row_lost": lambda df: df.filter("request_count != 1"),
    "a_series_lost": lambda df: df.filter("instance != 'B'"),
    "rows_doubled": lambda df: df.union(df),
}


@pytest.mark.parametrize("fault", FAULT_INJECTORS)
def test_control_sum_passes_only_without_injected_fault(spark, monkeypatch, fault):
    period_sums = profile.period_sums
    monkeypatch.setattr(
        profile,
        "period_sums",
        lambda df, *args: period_sums(FAULT_INJECTORS[fault](df), *args),
    )
    rows = [log_row(7, count, minute=5 * count) for count in range(1, 30)]
    df = make_df(
        spark, [*rows, log_row(0), log_row(3), log_row(14), log_row(21, instance="B")]
    )
    lookups = (
        make_df(spark, [], SCHEMAS[name])
        for name in ("work_state", "customer_instances")
    )
    assert build_report({"simple": df, "pfe": df}, *lookups).control_ok is (
        fault == "none"
    )
