"""Check that stored tables update incrementally as log files arrive, processing only new data."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from faultscope.cli import main
from faultscope.plans import stored
from faultscope.sinks.bucket_store import (
    MAX_DAY_FOLDERS,
    DownsamplingBucketStore,
    BucketStore,
)
from faultscope.sinks.table import StoredTable, list_expired_folders
from faultscope.sources.log_files import LogFiles
from faultscope.sources.tables import LOADED_LOG_SCHEMA, SCHEMAS, table_path
from tests.odd_tables import write_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    day,
    make_df,
    log_row,
    stopped_at_commit,
)

LOGS = ("simple_log", "pfe_log")


class GrowingLogs:
    """A test data directory in which each new file is written to both log tables."""

    def __init__(self, root):
        self.root, self.rows = root / "data é", []
        self.root.mkdir()
        for name in SCHEMAS.keys() - LOGS:
            pq.write_table(arrow_table([], SCHEMAS[name]), table_path(self.root, name))

    def load(self, file_stem, rows):
        self.rows += rows
        for log_name in LOGS:
            path = Path(table_path(self.root, log_name), f"{file_stem}.parquet")
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(arrow_table(rows, LOADED_LOG_SCHEMA), path)

    def load_day(self, days_back):
        late_row = log_row(days_back + 3, loaded_at=at(days_back, minute=720))
        self.load(
            f"load-{day(days_back)}",
            [log_row(days_back), log_row(days_back, instance="B"), late_row],
        )

    def make_unreadable(self):
        """Corrupt every log file, preserving its size and mtime so that it appears unchanged."""
        for path in self.root.glob("*_log.parquet/**/*.parquet"):
            original_stat = path.stat()
            path.write_bytes(bytes(original_stat.st_size))
            os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    def assert_matches(self, result, job_name):
        full_data_dir = write_tables(
            self.root.parent / "whole", **dict.fromkeys(LOGS, self.rows)
        )
        assert_matches_sql(
            result, getattr(stored, f"{job_name.upper()}_SQL"), full_data_dir
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("days", [9, 60])
@pytest.mark.parametrize(
    "name",
    ["bucket_table_merge", "bucket_table_retention", "incident_report_from_buckets"],
)
def test_incremental_load_skips_processed_files(spark, tmp_path, folder, name, days):
    job = getattr(stored, name)
    logs = GrowingLogs(tmp_path)
    logs.load("empty", [])
    for days_back in range(days, 0, -1):
        logs.load_day(days_back)
    job(spark, str(logs.root), folder)

    logs.make_unreadable()
    logs.load(f"load-{day(1)}_evening", [log_row(1, 7, loaded_at=at(1, minute=1380))])
    logs.load_day(0)
    job(spark, str(logs.root), folder)
    logs.make_unreadable()
    paths_before = set(Path(folder).rglob("*"))
    logs.assert_matches(job(spark, str(logs.root), folder), name)
    assert set(Path(folder).rglob("*")) == paths_before


@pytest.mark.side_by_side
def test_first_load_after_full_build_skips_processed_files(spark, tmp_path, folder):
    logs = GrowingLogs(tmp_path)
    logs.load("empty", [])
    for days_back in range(9, 0, -1):
        logs.load_day(days_back)
    stored.bucket_table_build(spark, str(logs.root), folder)
    logs.make_unreadable()
    logs.load_day(0)
    stored.incident_report_from_buckets(spark, str(logs.root), folder)
    logs.assert_matches(BucketStore(spark, folder).table.read(), "bucket_table_build")


@pytest.mark.side_by_side
@pytest.mark.parametrize("first_run", [BucketStore.rebuild, BucketStore.catch_up])
@pytest.mark.parametrize("hour", [1, 3], ids=["earlier load", "later load"])
def test_file_arriving_during_listing_is_processed_exactly_once(
    spark, tmp_path, folder, first_run, hour
):
    logs = GrowingLogs(tmp_path)
    store = BucketStore(spark, folder)
    path = table_path(logs.root, "simple_log")
    logs.load("a", [log_row(1, 1, loaded_at=at(0, minute=0))])
    logs.load("c", [log_row(1, 10, loaded_at=at(0, minute=120))])
    listing = LogFiles.at(spark, path).listing

    # Simulate a file renamed into place, which keeps its original modification time.
    logs.load("b", [log_row(1, 100, loaded_at=at(0, minute=60 * hour))])
    shutil.copystat(f"{path}/a.parquet", f"{path}/b.parquet")
    first_run(store, {"simple": LogFiles(listing, LogFiles.at(spark, path).rows)})
    store.catch_up({"simple": LogFiles.at(spark, path)})
    assert store.table.read().select("request_count").collect() == [(111,)]


@pytest.mark.side_by_side
def test_merge_discovers_new_files_in_old_partitions(spark, tmp_path, folder):
    logs = GrowingLogs(tmp_path)
    for days_back in range(5, 0, -1):
        logs.load(f"log_date={day(days_back)}/first", [log_row(days_back)])
    stored.bucket_table_merge(spark, str(logs.root), folder, recent=0)
    logs.make_unreadable()
    for days_back in (4, 0):
        logs.load(
            f"log_date={day(days_back)}/second", [log_row(days_back, loaded_at=at(0))]
        )
    merged_df = stored.bucket_table_merge(spark, str(logs.root), folder)
    logs.assert_matches(merged_df, "bucket_table_merge")


@pytest.mark.side_by_side
def test_merges_only_new_loads_from_rewritten_files(spark, tmp_path, folder):
    table = stored.delivery_table(spark, folder)
    rows = [log_row(0, 10**n, loaded_at=at(0) + timedelta(hours=n)) for n in range(3)]
    for count in (1, 2, 3):
        pq.write_table(
            arrow_table(rows[:count], LOADED_LOG_SCHEMA), tmp_path / f"{count}.parquet"
        )

    def merge_file(count):
        stored.merge_deliveries(
            table, LogFiles.at(spark, f"{tmp_path}/{count}.parquet")
        )
        return table.read().first().request_count

    with stopped_at_commit(folder, 1, after=True):
        merge_file(3)
    assert [merge_file(count) for count in (1, 2, 1, 3, 3)] == [1, 11, 11, 111, 111]
    assert table.notes()["receipts"] == {"2024-03-12": ["2024-03-12 12:00:00", 3, 111]}


@pytest.mark.side_by_side
def test_audit_detects_source_changes_missed_by_load_receipts(spark, tmp_path, folder):
    rows = [log_row(days_back) for days_back in range(4)]
    stored.bucket_table_build(
        spark, write_tables(tmp_path / "built", simple_log=rows), folder
    )
    edited_rows = [rows[0], log_row(1, time=21), log_row(5, loaded_at=rows[2][-1])]
    data_dir = write_tables(tmp_path / "edited", simple_log=edited_rows)
    audit_df = stored.bucket_table_audit(spark, data_dir, folder)
    expected = {0: "ok", 1: "differs", 2: "not_in_log", 3: "not_in_log", 5: "missing"}
    assert_rows(
        audit_df.select("log_date", "finding", "differing_buckets"),
        [
            (day(days_back), finding, int(finding != "ok"))
            for days_back, finding in expected.items()
        ],
    )


@pytest.mark.side_by_side
def test_late_rows_keep_file_count_bounded_without_rewriting_large_partition(
    spark, folder
):
    store = DownsamplingBucketStore(spark, folder, small_day_bytes=10_000)
    initial_rows = [log_row(0, n, instance=f"i{n}") for n in range(5000)]
    store.add({"simple": make_df(spark, initial_rows)}, notes={})
    (large_file,) = store.table.read().inputFiles()
    for _ in range(5):
        store.add({"simple": make_df(spark, [log_row(0, instance="i1")])}, notes={})
        files = store.table.read().inputFiles()
        assert large_file in files and len(files) <= MAX_DAY_FOLDERS
    assert store.table.read().filter("instance = 'i1'").first().request_count == 51


@pytest.mark.side_by_side
def test_storage_stays_bounded_across_runs_if_expired_folders_are_deleted(
    spark, tmp_path, folder
):
    logs, unused_counts = GrowingLogs(tmp_path), []
    logs.load("old", [log_row(days_back) for days_back in range(6, 66)])
    for days_back in range(5, 0, -1):
        logs.load_day(days_back)
        previous_snapshot_df = DownsamplingBucketStore(spark, folder).table.read()
        result = stored.bucket_table_retention(spark, str(logs.root), folder)
        for path in list_expired_folders(spark, folder):
            shutil.rmtree(path)
        previous_snapshot_df.collect()
        unused_counts.append(
            len(DownsamplingBucketStore(spark, folder).table.unused_folders())
        )
    # For each log, the retained version still references two partitions: the one that was
    # downsampled and one that received late rows.
    assert unused_counts == [4] * 5
    logs.assert_matches(result, "bucket_table_retention")


def test_orphaned_writes_expire_but_in_progress_write_does_not(spark, folder, capsys):
    def overwrite_table():
        table = StoredTable(spark, f"{folder}/stored/ids", "id bigint", kept_versions=1)
        table.replace(spark.range(0, 1, 1, 1))

    def list_expired_writes():
        main(["expired", "--output", folder])
        return [
            Path(path).name.partition("-")[0]
            for path in capsys.readouterr().out.split()
        ]

    overwrite_table()
    with stopped_at_commit(folder, 1):
        overwrite_table()
    assert list_expired_writes() == []
    overwrite_table()
    assert list_expired_writes() == ["write=v2"]
    overwrite_table()
    assert list_expired_writes() == ["write=v1", "write=v2"]
    assert len(list(Path(folder).rglob("write=*"))) == 4
