"""Compare sketch estimates with exact results on inputs large enough to trigger compression."""

import math
from datetime import timedelta
from fractions import Fraction

import pytest

from faultscope.operators import sketches
from faultscope.operators.prepare import union_clean_logs
from faultscope.plans import shared_sql as sql
from faultscope.plans.sketches import (
    APPROX_TOP_ERROR_SERIES_SQL,
    approx_affected_instances,
    approx_latency_profile,
)
from faultscope.sinks.datasets import Publication
from faultscope.sources.tables import read_logs, table_path
from tests.support import assert_matches_sql, index_by, run_sql

pytestmark = pytest.mark.side_by_side

DATASETS = ["sample", "odd", "empty", "wide"]


@pytest.fixture(scope="module")
def dirs(spark, data_dirs, tmp_path_factory):
    """Return the standard data directories plus one with many failing instances in a datacenter."""
    wide_dir = str(tmp_path_factory.mktemp("wide"))
    log_df = spark.range(300_000).selectExpr(
        "'d1' AS dc",
        "TIMESTAMP_NTZ '2024-03-09' + INTERVAL 1 SECOND * id AS ts",
        "string(pmod(xxhash64(id), 200000)) AS instance",
        "'get' AS request_type",
        "500 AS status",
        "1L AS request_count",
        "round(exp(randn(0)) * 1024) / 1024 AS time_sum",
        "0D AS size_sum",
        "ts AS loaded_at",
    )
    log_df.write.parquet(table_path(wide_dir, "simple_log"))
    log_df.limit(0).write.parquet(table_path(wide_dir, "pfe_log"))
    return data_dirs | {"wide": wide_dir}


def max_sketch_size(spark, folder, name):
    return (
        Publication(spark, folder)
        .read(name)
        .selectExpr("nvl(max(length(sketch)), 0)")
        .first()[0]
    )


@pytest.mark.parametrize("data", DATASETS)
def test_weekly_percentile_rank_error_is_within_half_a_percent(
    spark, dirs, folder, data
):
    _, weekly_rows = run_sql(
        f"""SELECT dc, date_trunc('week', bucket_start)::DATE, list(latency ORDER BY latency)
            FROM (SELECT dc, instance, request_type, bucket_start,
                         coalesce(sum(time_sum) / nullif(sum(request_count), 0), 0) AS latency
                  FROM {sql.clean_rows("simple_log")} GROUP BY ALL) GROUP BY ALL""",
        dirs[data],
    )
    estimates = index_by(
        approx_latency_profile(spark, dirs[data], folder), "dc", "week_start"
    )

    assert len(estimates) == len(weekly_rows)
    for dc, week, latencies in weekly_rows:
        row, n = estimates[dc, week], len(latencies)
        assert row.buckets == n
        assert row.p50 <= row.p75 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n + 1), n)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]
    assert max_sketch_size(spark, folder, "latency_sketches") < 110_000


@pytest.mark.parametrize("data", DATASETS)
def test_affected_instance_counts_are_within_five_percent(spark, dirs, folder, data):
    _, daily_rows = run_sql(
        f"""SELECT dc, log_date, coalesce(sum(request_count) FILTER (hit), 0),
                   coalesce(list(instance) FILTER (hit), [])
            FROM (SELECT *, status >= 500 AND request_count > 0 AS hit FROM {sql.BOTH_LOGS})
            GROUP BY ALL""",
        dirs[data],
    )
    affected = {(dc, day): set(instances) for dc, day, _, instances in daily_rows}
    estimates = index_by(
        approx_affected_instances(spark, dirs[data], folder), "dc", "log_date"
    )

    assert estimates.keys() == affected.keys()
    for dc, day, errors, _ in daily_rows:
        row = estimates[dc, day]
        affected_7d = set().union(
            *(affected.get((dc, day - timedelta(lag)), ()) for lag in range(7))
        )
        assert row.server_errors == errors
        assert row.affected_1d == pytest.approx(len(affected[dc, day]), rel=0.05)
        assert row.affected_7d == pytest.approx(len(affected_7d), rel=0.05)
    assert max_sketch_size(spark, folder, "instance_sketches") < 35_000


def test_heavy_hitters_are_exact_despite_counter_collisions(spark, data_dirs):
    logs_df = union_clean_logs(read_logs(spark, data_dirs["sample"]))
    top_series_df = sketches.find_top_error_series(
        logs_df, Fraction(1, 500), counters=8
    )
    assert_matches_sql(top_series_df, APPROX_TOP_ERROR_SERIES_SQL, data_dirs["sample"])
