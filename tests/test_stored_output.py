"""Stored output must survive reruns and interruptions, and never expose partial writes."""

import csv
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from faultscope import Settings, anomaly_detail
from faultscope.plans import ingest, report, stored
from faultscope.runtime import get_shared_dir
from faultscope.sinks.bucket_store import DownsamplingBucketStore, BucketStore
from faultscope.sinks.commits import Folder
from faultscope.sinks.datasets import Publication, publish
from faultscope.sinks.table import RETAINED_VERSIONS, MAX_FOLDERS, BatchId, StoredTable
from tests.odd_tables import write_tables
from tests.support import (
    INCIDENT_DAY,
    assert_matches_sql,
    assert_rows,
    day,
    make_df,
    log_row,
    stopped_at_commit,
)

pytestmark = pytest.mark.side_by_side


def list_partition_files(table, *values):
    return table.read({table.partition(*values)}).inputFiles()


def make_totals_table(spark, folder):
    """Return a table that sums `amount` by `part`, and a function that appends a numbered batch."""
    schema = "part int, amount bigint"

    def sum_by_part(df):
        return df.groupBy("part").sum("amount").toDF("part", "amount")

    table = StoredTable(spark, folder, schema, ["part"], sum_by_part)
    return table, lambda batch_no, rows: table.append(
        make_df(spark, rows, schema), BatchId("t", batch_no)
    )


def test_append_is_idempotent_and_readers_keep_their_snapshot(spark, folder):
    table, append_batch = make_totals_table(spark, folder)
    append_batch(0, [(1, 1), (2, 2), (None, 3)])
    snapshot_df = table.read()
    for batch_no in (1, 1, 0):
        append_batch(batch_no, [(1, 10), (None, 10), (4, 10)])

    assert_rows(table.read(), [(1, 11), (2, 2), (None, 13), (4, 10)])
    assert_rows(snapshot_df, [(1, 1), (2, 2), (None, 3)])
    assert set(snapshot_df.inputFiles()) < set(table.read().inputFiles())


def test_compaction_preserves_rows_and_batch_ids_and_frees_folders(spark, folder):
    table, append_batch = make_totals_table(spark, folder)
    append_batch(0, [(1, 1), (2, 2)])
    append_batch(1, [(1, 3)])
    assert table.unused_folders() == []

    table.compact()
    append_batch(1, [(1, 3)])
    assert_rows(table.read(folded=False), [(1, 4), (2, 2)])
    assert [Path(path).name for path in table.unused_folders()] == ["part=1", "part=1"]


def test_appends_bound_folder_count_and_keep_files_from_previous_runs(spark, folder):
    make_totals_table(spark, folder)[1](0, [(1, 1)])
    previous_run_files = list(Path(folder).glob("write=*/part=1/*.parquet"))
    table, append_batch = make_totals_table(spark, folder)
    for batch_no in range(1, 30):
        append_batch(batch_no, [(1, 1), (2, 1)] if batch_no == 3 else [(1, 1)])
        assert len(list_partition_files(table, 1)) <= MAX_FOLDERS
        assert (
            len(list(Path(folder).glob("write=*")))
            <= MAX_FOLDERS + RETAINED_VERSIONS + 4
        )

    assert_rows(make_totals_table(spark, folder)[0].read(), [(1, 30), (2, 1)])
    assert previous_run_files and all(path.exists() for path in previous_run_files)


def test_small_appends_do_not_rewrite_large_folder(spark, folder):
    table = StoredTable(spark, folder, "id bigint")
    table.append(spark.range(0, 100_000, 1, 1))
    (large_file,) = table.read().inputFiles()
    for _ in range(2 * MAX_FOLDERS):
        table.append(spark.range(0, 1, 1, 1))
    assert large_file in table.read().inputFiles()
    assert table.read().count() == 100_000 + 2 * MAX_FOLDERS


def test_conflicting_concurrent_commit_fails(spark, folder):
    shared_folder = Folder(spark, folder)
    base_commit = shared_folder.last_commit()
    shared_folder.commit(base_commit, {"writer": 1})
    with pytest.raises(FileExistsError):
        shared_folder.commit(base_commit, {"writer": 2})
    assert shared_folder.last_commit() == (1, {"writer": 1})


def test_text_round_trips_through_published_csv(spark, folder):
    texts = [None, "", " ", " a ", "NA", "null", 'é,"x"', '""', "a\\", '\\"', "#x"]
    texts += ["a\nb", "a\r\nb", "\r"]
    rows = [
        (text, index / 3 if text else None, text) for index, text in enumerate(texts)
    ]
    texts_df = make_df(spark, rows, "first string, number double, last string")
    assert_rows(publish({"Texts": texts_df}, folder, "csv").read("Texts"), rows)


def test_publish_is_atomic_across_datasets(spark, folder):
    old_df, new_df = spark.range(1), spark.range(2)
    publish({"One": old_df, "Two": old_df}, folder)
    with pytest.raises(Exception, match="stopped"):
        publish(
            {
                "One": new_df,
                "Two": new_df.selectExpr("bigint(raise_error('stopped')) AS id"),
            },
            folder,
        )
    assert Publication(spark, folder).read("One").count() == 1

    publish({"One": new_df, "Two": new_df}, folder)
    assert [
        Publication(spark, folder).read(name).count() for name in ("One", "Two")
    ] == [2, 2]


def test_report_retry_writes_sorted_csv_with_headers(spark, data_dirs, folder):
    with stopped_at_commit(folder, 1):
        report.report_publish(spark, data_dirs["odd"], folder)
    result_df = report.report_publish(spark, data_dirs["odd"], folder)

    assert_matches_sql(result_df, report.REPORT_PUBLISH_SQL, data_dirs["odd"])
    for dataset in ("Statistic", "Simple", "PFE"):
        keys = [
            (row["instance"], row.get("request_type"))
            for part_file in sorted(
                Path(Publication(spark, folder).path, dataset).glob("*.csv")
            )
            for row in csv.DictReader(part_file.read_text("utf-8").splitlines())
        ]
        assert keys and keys == sorted(set(keys))


def test_ingest_retry_appends_only_uncommitted_rows(spark, data_dirs, folder):
    data_dir = data_dirs["odd"]
    with stopped_at_commit(folder, 2):
        ingest.request_log_ingest(spark, data_dir, folder)
    accepted_df = ingest.request_log_ingest(spark, data_dir, folder)
    assert_matches_sql(accepted_df, ingest.REQUEST_LOG_INGEST_SQL, data_dir)
    quarantine_df = ingest.request_log_quarantine(spark, data_dir, folder)
    assert_matches_sql(quarantine_df, ingest.REQUEST_LOG_QUARANTINE_SQL, data_dir)
    assert any(
        "/feed=pfe/log_date=2024-03-12/" in path for path in accepted_df.inputFiles()
    )


def test_rebuilt_bucket_store_reads_only_comparison_days_for_report(spark, folder):
    store = BucketStore(spark, folder)
    store.rebuild(
        {"simple": make_df(spark, [log_row(-5)]), "pfe": make_df(spark, [log_row(0)])}
    )
    log_df = make_df(
        spark, [log_row(days_back, days_back + 1) for days_back in range(16)]
    )
    store.rebuild({"simple": log_df})

    assert (store.latest_day("simple"), store.latest_day("pfe")) == (day(0), None)
    assert len(store.as_log("simple").inputFiles()) == 6
    settings = Settings(incident_day=day(3))
    bucket_detail_df = anomaly_detail(store.as_log("simple", day(3)), settings)
    assert_rows(bucket_detail_df, anomaly_detail(log_df, settings))


def test_delivery_merge_is_idempotent_and_skips_unaffected_partitions(spark, folder):
    rows = [log_row(2), log_row(1), log_row(0), log_row(2, 5, loaded_at=INCIDENT_DAY)]
    table = stored.delivery_table(spark, folder)
    stored.merge_deliveries(table, make_df(spark, rows[:2]))
    original_files = list_partition_files(table, day(1))

    with stopped_at_commit(folder, 1):
        stored.merge_deliveries(table, make_df(spark, rows))
    for batch in (rows, rows, rows[2:]):
        stored.merge_deliveries(table, make_df(spark, batch))

    result_df = table.read().selectExpr("log_date", "request_count", "size(load_dates)")
    assert_rows(result_df, [(day(2), 15, 2), (day(1), 10, 1), (day(0), 10, 1)])
    assert list_partition_files(table, day(1)) == original_files


def test_merge_from_truncated_log_accepts_new_loads_and_rejects_changed_ones(
    spark, folder
):
    table = stored.delivery_table(spark, folder)
    noon = INCIDENT_DAY + timedelta(hours=12)
    stored.merge_deliveries(table, make_df(spark, [log_row(1), log_row(0)]))
    stored.merge_deliveries(table, make_df(spark, [log_row(0, 5, loaded_at=noon)]))
    with pytest.raises(ValueError, match="loads of 2024-03-12 changed"):
        stored.merge_deliveries(table, make_df(spark, [log_row(0)] * 3))
    assert_rows(
        table.read().selectExpr("request_count", "size(load_dates)"), [(10, 1), (15, 1)]
    )


def test_retention_downsamples_old_days_and_merges_late_rows(spark, tmp_path, folder):
    def run_retention(name, rows):
        data_dir = write_tables(tmp_path / name, simple_log=rows, pfe_log=[log_row(70)])
        result_df = stored.bucket_table_retention(spark, data_dir, folder, recent=3)
        return result_df.select(
            "log_name", "starts_at", "grain", "request_count", "source_rows"
        )

    def start_ts(days_back, hours=0):
        return INCIDENT_DAY + timedelta(days=-days_back, hours=hours)

    rows = [
        log_row(days_back, minute=60 * hour)
        for days_back in (59, 58, 57)
        for hour in (10, 11)
    ]
    assert (
        run_retention("before", [*rows, log_row(1)]).filter("grain = 'day'").count()
        == 1
    )
    table = DownsamplingBucketStore(spark, folder).table
    original_files = list_partition_files(table, "simple", "bucket", day(57))

    rows += [log_row(1), log_row(0), log_row(59, 5, loaded_at=INCIDENT_DAY)]
    with stopped_at_commit(folder, 1):
        run_retention("stopped", rows)
    rollups = [
        ("simple", start_ts(59), "day", 25, 3),
        ("simple", start_ts(58), "day", 20, 2),
    ]
    bucket_starts = [
        start_ts(57, 10),
        start_ts(57, 11),
        start_ts(1, 10),
        start_ts(0, 10),
    ]
    buckets = [("simple", ts, "bucket", 10, 1) for ts in bucket_starts]
    for name in ("resumed", "repeated"):
        assert_rows(
            run_retention(name, rows),
            [*rollups, *buckets, ("pfe", start_ts(70, 10), "bucket", 10, 1)],
        )
    assert (
        original_files
        and list_partition_files(table, "simple", "bucket", day(57)) == original_files
    )
    assert len(list_partition_files(table, "simple", "day", day(59))) == 1


def test_downsampling_store_retains_one_superseded_version(spark, folder):
    store = DownsamplingBucketStore(spark, folder)
    for _ in range(4):
        store.add({"simple": make_df(spark, [log_row(0)])}, notes={})
    assert len(store.table.unused_folders()) == 1
    assert_rows(store.table.read().select("request_count"), [(40,)])


def test_backfill_resumes_after_interruption_and_rerun_overwrites_one_day(
    spark, tmp_path, folder
):
    def run_backfill(name, rows, *days):
        data_dir = write_tables(tmp_path / name, simple_log=rows)
        return stored.score_history_backfill(spark, data_dir, folder, days)

    rows = [log_row(lag) for lag in (0, 2, 7, 8, 9)]
    history = stored.score_history(spark, folder)
    with stopped_at_commit(folder, 2):
        run_backfill("stopped", rows, day(0), day(1))
    committed_files = list_partition_files(history, day(1))

    prior_row = (day(1), "A", 1, 1, 1, 1)
    assert_rows(
        run_backfill("resumed", rows, day(0), day(1)),
        [prior_row, (day(0), "A", 1, 1, 1, 1)],
    )
    assert_rows(
        run_backfill("late", [*rows, log_row(1)], day(0)),
        [prior_row, (day(0), "A", 1, 1, 0, 0)],
    )
    assert committed_files and list_partition_files(history, day(1)) == committed_files


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

    cluster_session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
