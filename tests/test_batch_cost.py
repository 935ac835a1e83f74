"""Check that the I/O of a small micro-batch does not grow with a job's stored state."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from faultscope.operators.prepare import latest_day
from faultscope.sinks.table import BatchId
from faultscope.sources.tables import LOADED_LOG_SCHEMA, RAW_LINES_SCHEMA, read_parquet
from faultscope.streaming.live import LIVE_JOBS
from tests.support import day, make_df, log_row

pytestmark = pytest.mark.side_by_side

ROWS_PER_DAY = 200


@pytest.fixture(scope="module")
def cost_of(spark):
    """Yield a function that runs a job on two batches and measures the I/O of the second.

    It returns the number of rows in the state files opened and the number of rows written.
    """
    paths, read = [], DataFrameReader.parquet

    def list_files(*folders):
        return [file for folder in folders for file in Path(folder).rglob("*.parquet")]

    def count_rows(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    def measure_io(name, folder, first_batch, second_batch, schema=LOADED_LOG_SCHEMA):
        job_class, streams = LIVE_JOBS[name]
        job = job_class(spark, folder)
        if name == "band_alerts":
            job.store_bands(make_df(spark, first_batch))
        job.apply(
            job.prepare(*[make_df(spark, first_batch, schema)] * len(streams)),
            BatchId("test", 0),
        )
        files_before = set(list_files(folder))
        offset = len(paths)
        job.apply(
            job.prepare(*[make_df(spark, second_batch, schema)] * len(streams)),
            BatchId("test", 100),
        )
        state_paths = [path for path in paths[offset:] if path.startswith(f"{folder}/")]
        return count_rows(list_files(*state_paths)), count_rows(
            set(list_files(folder)) - files_before
        )

    with patch.object(
        DataFrameReader, "parquet", lambda r, *p: paths.extend(p) or read(r, *p)
    ):
        yield measure_io


def log_rows(num_days, num_instances=5):
    return [
        log_row(
            days_back,
            minute=5 * bucket,
            instance=f"i{n}",
            status=500 if bucket < 2 else 200,
        )
        for days_back in range(num_days)
        for bucket in range(ROWS_PER_DAY // 5)
        for n in range(num_instances)
    ]


@pytest.mark.parametrize(
    "name", ["instance_scores", "alert_state", "late_rows", "activity_sessions"]
)
def test_batch_io_is_independent_of_history_length(cost_of, folder, name):
    batch = [log_row(0, minute=900, instance="i1")]
    io_9d, io_60d = (
        cost_of(name, f"{folder}/{days}", log_rows(days), batch) for days in (9, 60)
    )
    assert io_60d == io_9d
    assert 0 < io_60d[1] < ROWS_PER_DAY / 4


@pytest.mark.parametrize(
    "name", ["band_alerts", "log_pairing", "alert_state", "instance_scores"]
)
def test_single_row_write_cost_is_independent_of_series_count(cost_of, folder, name):
    batch = [log_row(0, 5000, minute=5, instance="i1", status=500)]
    cost_5, cost_50 = (
        cost_of(name, f"{folder}/{n}", log_rows(9, n), batch)[1] for n in (5, 50)
    )
    assert 1 < cost_5 == cost_50 < 10


@pytest.mark.parametrize("name", ["band_alerts", "log_pairing"])
def test_error_row_io_is_independent_of_history_length(cost_of, folder, name):
    batch = [log_row(0, minute=900, instance="i1", status=500)]
    io_9d, io_60d = (
        cost_of(name, f"{folder}/{days}", log_rows(days), batch) for days in (9, 60)
    )
    assert io_60d == io_9d


def test_late_row_does_not_rewrite_its_partition(cost_of, folder):
    assert cost_of(
        "bucket_table", folder, log_rows(9), [log_row(7, instance="i1")]
    ) == (0, 1)


def test_late_row_does_not_scan_buckets_of_later_days(cost_of, folder):
    rows_read, _ = cost_of(
        "alert_state", folder, log_rows(9), [log_row(8, instance="i1")]
    )
    assert rows_read < 9 * ROWS_PER_DAY / 3


def test_ingesting_new_file_reads_file_index_but_not_ledger(cost_of, folder):
    # Synthetic input: files containing only empty lines.
    old_rows = [
        (f"day{n:02}", line, "pfe", b"")
        for n in range(60)
        for line in range(1, 640, 64)
    ]
    new_rows = [("day60", 1, "pfe", b"")]
    assert cost_of("file_ingest", folder, old_rows, new_rows, RAW_LINES_SCHEMA) == (
        60,
        2,
    )


def test_latest_day_prunes_older_partitions(spark, folder):
    log_df = make_df(spark, [*log_rows(5), log_row(-1, instance=None)]).coalesce(1)
    log_df.selectExpr("*", "date(ts) AS log_date").write.partitionBy(
        "log_date"
    ).parquet(folder)
    for days_back in range(1, 5):
        # Add a corrupt file so that scanning an older partition would fail.
        Path(folder, f"log_date={day(days_back)}", "broken.parquet").write_text(
            "not Parquet"
        )

    stored_df = read_parquet(spark, folder, "simple_log")
    assert latest_day(stored_df) == day(0)
    later_df = make_df(spark, [log_row(-5)]).selectExpr("*", "date(ts) AS log_date")
    assert latest_day(stored_df.union(later_df)) == day(-5)
