"""Tests for the physical plans of queries that process the full log."""

import re

import pytest

from faultscope import Settings
from faultscope.operators.metrics import VOLUME
from faultscope.operators.parsing import parse_log_lines
from faultscope.operators.prepare import select_comparison_rows
from faultscope.operators.profile import build_series_profile
from faultscope.settings import SERIES_KEYS
from faultscope.sources.tables import read_parquet, read_table
from tests.support import INCIDENT_DAY, make_df, log_row


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
        return plan

    return explain


@pytest.fixture
def rows(spark, data_dirs):
    log_df = read_table(spark, data_dirs["sample"], "simple_log")
    return select_comparison_rows(log_df, Settings(incident_day=INCIDENT_DAY.date()))


def shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


@pytest.mark.parametrize("count_activity", [False, True])
def test_profile_shuffles_by_bucket_then_by_series(plan_of, rows, count_activity):
    plan = plan_of(
        build_series_profile(rows, SERIES_KEYS, count_activity=count_activity)
    )
    first_keys, second_keys = shuffle_keys(plan)
    assert "bucket_start" in first_keys
    assert second_keys == list(SERIES_KEYS)
    assert plan.count("ReadSchema") == 1


def test_single_band_prunes_columns_and_pushes_down_date_filter(plan_of, rows):
    plan = plan_of(build_series_profile(rows, SERIES_KEYS, [VOLUME]))
    assert not re.search("ReadSchema: .*(time_sum|size_sum|loaded_at)", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,2024-03-11", plan)


def test_prunes_date_partitions_to_comparison_days(plan_of, spark, folder):
    log_df = make_df(spark, [log_row(days_back) for days_back in range(10)])
    log_df.selectExpr("*", "date(ts) AS log_date").write.partitionBy(
        "log_date"
    ).parquet(folder)
    comparison_df = select_comparison_rows(read_parquet(spark, folder, "simple_log"))
    assert re.search("PartitionFilters: .*2024-03-11", plan_of(comparison_df))
    assert comparison_df.count() == 4


def test_lines_are_split_once_after_deduplication(plan_of, spark, data_dirs):
    lines_df = read_table(spark, data_dirs["sample"], "export_lines").distinct()
    plan = plan_of(parse_log_lines(lines_df))
    assert plan.count("regexp_extract_all") == 1
    assert len(shuffle_keys(plan)) == 1
    assert re.search(r"PushedFilters: .*In\(feed, ", plan)
