"""Tests that task count, not task size, grows with the log and shuffles carry only needed data."""

import re
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from faultscope.operators import buckets, variants
from faultscope.plans import impact
from faultscope.runtime import checkpoint, estimate_partition_count
from faultscope.sinks.bucket_store import DownsamplingBucketStore, BucketStore
from faultscope.sinks.table import BatchId
from faultscope.streaming import alert_state
from faultscope.streaming.replay import replay
from tests.support import assert_matches_sql, assert_rows, day, make_df, log_row

PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def small_tasks(spark):
    """Return a session with partitions of a few hundred rows and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set(PARTITION_SIZE_CONF, "32k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffles(capsys):
    """Return a function listing the input columns of each shuffle, from the scan onwards."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [re.findall(r"(\w+)#", columns) for columns in inputs]

    return get_shuffle_columns


@pytest.fixture
def written():
    """Capture every DataFrame written to Parquet."""
    dfs, write = [], DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", lambda w, p: dfs.append(w._df) or write(w, p)
    ):
        yield dfs


def log_rows(days, instances):
    return [
        log_row(days_ago, instance=f"i{n}")
        for days_ago in range(days)
        for n in range(instances)
    ]


@pytest.mark.parametrize("setting", ["2097152", "2097152b", "2048k", "2MB"])
def test_partition_count_uses_advisory_partition_size(small_tasks, setting):
    small_tasks.conf.set(PARTITION_SIZE_CONF, setting)
    assert [
        estimate_partition_count(small_tasks, size) for size in (0, 1, 2**32 + 1)
    ] == [1, 1, 2049]


def test_daily_details_partition_count_scales_with_log_size(small_tasks):
    def count_partitions(instances):
        log_df = make_df(small_tasks, log_rows(30, instances))
        with patch.object(variants, "checkpoint", wraps=checkpoint) as checkpoint_spy:
            variants.compute_details_by_day(
                log_df, [day(days_ago) for days_ago in range(30)]
            )
        return checkpoint_spy.call_args.args[0].rdd.getNumPartitions()

    assert count_partitions(100) >= 30
    assert count_partitions(200) >= 60


def test_similar_incidents_are_independent_of_partition_size(small_tasks, data_dirs):
    small_tasks.conf.set(PARTITION_SIZE_CONF, "256k")
    result_df = impact.similar_incidents(small_tasks, data_dirs["odd"])
    assert_matches_sql(result_df, impact.SIMILAR_INCIDENTS_SQL, data_dirs["odd"])


def test_daily_scores_do_not_shuffle_baseline_profile_columns(small_tasks, shuffles):
    scores_df = variants.compute_scores_by_day(
        make_df(small_tasks, log_rows(9, 2)), [day(0), day(1)]
    )
    shuffled_columns = {column for columns in shuffles(scores_df) for column in columns}
    assert "total_delta_pct" in shuffled_columns
    assert not [
        column for column in shuffled_columns if column.endswith(("_sigma", "_history"))
    ]


def test_buckets_are_shuffled_once_without_partial_aggregation(
    small_tasks, folder, shuffles, written
):
    store = DownsamplingBucketStore(small_tasks, folder, small_day_bytes=0)
    for _ in range(2):
        store.add({"simple": make_df(small_tasks, log_rows(2, 3))}, notes={})
    for df in (*written, store.table.read()):
        (shuffled_columns,) = shuffles(df)
        assert "request_count" in shuffled_columns
    assert [row.source_rows for row in store.table.read().collect()] == [2] * 6


def test_large_day_is_downsampled_in_multiple_tasks_without_splitting_keys(
    small_tasks, folder
):
    rows = [
        log_row(70, minute=minute, instance=f"i{n}")
        for minute in (0, 600)
        for n in range(2000)
    ]
    store = DownsamplingBucketStore(small_tasks, folder)
    store.add({"simple": make_df(small_tasks, [*rows, log_row(0)])}, notes={})
    downsampled_df = store.table.read().filter("grain = 'day'")
    assert [row.source_rows for row in downsampled_df.collect()] == [2] * 2000
    assert (
        max(pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet"))
        < 330
    )


def test_single_log_buckets_are_shuffled_once(small_tasks, folder, shuffles, written):
    BucketStore(small_tasks, folder).catch_up(
        {"pfe": make_df(small_tasks, log_rows(2, 500))}
    )
    assert [len(shuffles(df)) for df in written] == [1]


def test_reconciliation_shuffles_each_measure_once_and_detects_changed_bucket(
    small_tasks, shuffles
):
    rows = log_rows(1, 1000)
    stored_df, log_df = (
        make_df(small_tasks, [*rows, log_row(0, size=size)]) for size in (1, 2)
    )
    result_df = buckets.reconcile_buckets(
        buckets.to_single_row_buckets({"pfe": stored_df}), {"pfe": log_df}
    )
    measures = set(shuffles(result_df)[0]) - {"side", "log_name", *buckets.BUCKET_KEYS}
    assert measures == {"request_count", "time_sum", "size_sum", "source_rows"}
    (summary,) = result_df.collect()
    assert (summary.buckets, summary.differing_buckets, summary.finding) == (
        1001,
        1,
        "differs",
    )


def test_restated_scores_skip_partial_aggregation_before_first_shuffle(
    small_tasks, shuffles
):
    with patch.object(variants, "checkpoint", wraps=checkpoint) as checkpoint_spy:
        variants.compute_restated_scores(make_df(small_tasks, log_rows(9, 2)))
    shuffled_columns, _ = shuffles(checkpoint_spy.call_args.args[0].select("*"))
    assert shuffled_columns[-5:] == [
        "bucket_start",
        "status",
        "request_count",
        "time_sum",
        "size_sum",
    ]


@pytest.mark.parametrize("dropped", [(), ("loaded_at",)])
def test_replay_delivers_each_row_once_without_sorting_on_write(spark, folder, dropped):
    log_df = make_df(spark, 2 * log_rows(9, 5)).drop(*dropped)
    with patch.object(
        DataFrameWriter, "partitionBy", side_effect=AssertionError("this sorts")
    ):
        replay(Mock(spark=spark, folder=folder), log_df)
    batches = [
        spark.read.parquet(f"{folder}/replay/inbox/{n}/stream=0") for n in range(3)
    ]
    assert_rows([row for batch_df in batches for row in batch_df.collect()], log_df)


@pytest.mark.parametrize(
    ("limit", "instances", "is_sorted"),
    [("1k", 5, False), ("1k", 100, True), ("-1", 5, True)],
)
def test_alert_state_broadcasts_instances_based_on_their_own_size(
    small_tasks, folder, capsys, limit, instances, is_sorted
):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    rows = [
        log_row(
            0, minute=5 * (n // instances), instance=f"i{n % instances}", status=500
        )
        for n in range(1000)
    ]
    job = alert_state.AlertStateJob(small_tasks, folder)
    with patch.object(alert_state, "checkpoint", wraps=checkpoint) as checkpoint_spy:
        job.apply(job.prepare(make_df(small_tasks, rows)), BatchId("stream"))
    checkpoint_spy.call_args.args[0].select("*").explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_sorted
    alerts = [(row.closed_at, row.errors) for row in job.result().collect()]
    assert alerts == [(None, 10 * (1000 // instances - 1))] * instances
