"""Streaming jobs must match the batch result regardless of arrival order or interruptions."""

import random
import shutil
from datetime import timedelta

import pytest

from faultscope import Settings, anomaly_detail
from faultscope.cli import main
from faultscope.operators.summary import instance_scores
from faultscope.plans import streams
from faultscope.sinks.table import MAX_FOLDERS, BatchId
from faultscope.sources.tables import (
    RAW_LINES_SCHEMA,
    WORK_STATE_SCHEMA,
    read_table,
    table_path,
)
from faultscope.streaming.alert_state import AlertStateJob
from faultscope.streaming.band_alerts import BandAlertsJob
from faultscope.streaming.buckets import InstanceScoresJob
from faultscope.streaming.file_ingest import FileIngestJob
from faultscope.streaming.late_rows import LateRowsJob
from faultscope.streaming.live import LIVE_JOBS, start_live_job
from faultscope.streaming.pairing import PairingJob
from faultscope.streaming.sessions import SessionsJob
from faultscope.streaming.work_state import WorkStateJob
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    INCIDENT_DAY,
    assert_matches_sql,
    assert_rows,
    make_df,
    log_row,
    stopped_at_commit,
)

pytestmark = pytest.mark.side_by_side

# Job name -> (table commits per batch, commits before the first batch).
COMMITS = {
    "stream_bucket_table": (1, 2),
    "stream_instance_scores": (3, 2),
    "stream_file_ingest": (4, 2),
    "stream_band_alerts": (2, 3),
    "stream_sliding_error_rate": (1, 2),
    "stream_log_pairing": (2, 2),
    "stream_activity_sessions": (1, 2),
    "stream_alert_state": (4, 2),
    "stream_late_rows": (4, 2),
    "stream_work_state_upsert": (1, 2),
}


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    """Write about two weeks of edge-case rows with load times independent of event time."""
    rng = random.Random(3)
    tables = make_edge_case_tables(seed=3)
    for name in ("simple_log", "pfe_log"):
        tables[name] = [
            (*row[:-1], INCIDENT_DAY + timedelta(minutes=20 * rng.randrange(500)))
            for row in tables[name]
            if row[1] is None or row[1] > INCIDENT_DAY - timedelta(days=16)
        ]
    return write_tables(tmp_path_factory.mktemp("shuffled"), **tables)


@pytest.mark.parametrize("name", COMMITS)
def test_stream_resumes_from_partially_committed_batch(
    spark, shuffled_dir, folder, name
):
    commits_per_batch, setup_commits = COMMITS[name]
    job = getattr(streams, name)
    with stopped_at_commit(folder, setup_commits + 2 * commits_per_batch):
        job(spark, shuffled_dir, folder)
    # Stop after all tables commit the second batch but before Spark does, so Spark will replay it.
    with stopped_at_commit(folder, 1, after=True):
        job(spark, shuffled_dir, folder)
    result_df = job(spark, shuffled_dir, folder)
    assert_matches_sql(result_df, getattr(streams, f"{name.upper()}_SQL"), shuffled_dir)


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_live_job_processes_files_as_they_arrive(
    spark, shuffled_dir, tmp_path, folder, name
):
    job_type, tables = LIVE_JOBS[name]
    job = job_type(spark, folder)
    if job_type is BandAlertsJob:
        job.store_bands(read_table(spark, shuffled_dir, "simple_log"))
    for table in tables:
        (tmp_path / table).mkdir()

    input_dirs = [str(tmp_path / table) for table in tables]
    query = start_live_job(spark, name, input_dirs, folder, every="1 second")
    try:
        for table in tables:
            (tmp_path / table / "load.parquet").hardlink_to(
                table_path(shuffled_dir, table)
            )
        # The first call may return after a directory listing that began before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert_matches_sql(
        job.result(), getattr(streams, f"STREAM_{name.upper()}_SQL"), shuffled_dir
    )


def test_live_job_alerts_after_midnight_and_reloads_bands(spark, tmp_path, folder):
    # The error rate is 0% a week before the incident and 50% for the period ending a day later.
    history = [log_row(7), log_row(6, 10, status=500)]
    log_path = table_path(
        write_tables(tmp_path / "data", simple_log=history), "simple_log"
    )
    input_dir = tmp_path / "inbox"
    job = BandAlertsJob(spark, folder)

    def store_bands(day):
        main(
            [
                "store-bands",
                "--log",
                log_path,
                "--output",
                folder,
                "--incident-day",
                day,
            ]
        )

    def ingest_and_get_alerts(name, rows):
        source_path = table_path(
            write_tables(tmp_path / name, simple_log=rows), "simple_log"
        )
        (input_dir / f"{name}.parquet").hardlink_to(source_path)
        query.processAllAvailable()
        query.processAllAvailable()
        return job.result().select("bucket_start", "observed", "band_max")

    input_dir.mkdir()
    store_bands("2024-03-12")
    query = start_live_job(
        spark, "band_alerts", [str(input_dir)], folder, every="1 second"
    )
    try:
        error_rows = [log_row(-1, minute=0, status=500), log_row(2, status=500)]
        assert_rows(ingest_and_get_alerts("first", error_rows), [(minute(1440), 1, 0)])
        store_bands("2024-03-13")
        in_band_rows = [log_row(-1, status=500), log_row(-1)]
        assert_rows(
            ingest_and_get_alerts("second", in_band_rows), [(minute(1440), 1, 0.5)]
        )
    finally:
        query.stop()


def test_tables_reject_stream_with_missing_checkpoint(spark, tmp_path, folder):
    input_dir = str(tmp_path / "inbox")
    restored_dir = str(tmp_path / "restored")
    make_df(spark, [log_row(0)]).write.parquet(input_dir)
    start_live_job(spark, "bucket_table", [input_dir], folder).awaitTermination()
    shutil.copytree(folder, restored_dir, ignore=shutil.ignore_patterns("progress"))
    with pytest.raises(Exception, match="filled under other progress"):
        start_live_job(
            spark, "bucket_table", [input_dir], restored_dir
        ).awaitTermination()


def run_batch(job, batch_no, *tables, **schema):
    input_dfs = [make_df(job.spark, rows, **schema) for rows in tables]
    job.apply(job.prepare(*input_dfs), BatchId("test", batch_no))
    return job.result()


def minute(offset):
    return INCIDENT_DAY + timedelta(minutes=offset)


def test_late_row_merges_two_sessions_across_midnight(spark, folder):
    job = SessionsJob(spark, folder)
    assert (
        run_batch(
            job, 0, [log_row(0, minute=offset) for offset in (-40, 20, 51)]
        ).count()
        == 3
    )
    assert_rows(
        run_batch(job, 1, [log_row(0, minute=-10, status=500)]),
        [
            ("A", minute(-40), minute(20), 3, 30, 10),
            ("A", minute(51), minute(51), 1, 10, 0),
        ],
    )


def test_pairing_matches_late_rows_across_midnight_with_inclusive_bounds(spark, folder):
    job = PairingJob(spark, folder)
    pfe_fields = ("d1", "A", "get", minute(2), 20)
    duplicates = [log_row(0, minute=2, status=500)] * 2
    assert_rows(run_batch(job, 0, duplicates, []), [(*pfe_fields, 0, 0, None)])
    run_batch(
        job, 1, [], [log_row(0, offset, minute=offset, status=503) for offset in (7, 8)]
    )
    before_midnight = [log_row(0, minute=offset, status=503) for offset in (-4, -3, -3)]
    assert_rows(
        run_batch(job, 2, [], before_midnight), [(*pfe_fields, 3, 27, minute(-3))]
    )


def test_alert_is_retracted_when_later_rows_invalidate_it(spark, folder):
    job = BandAlertsJob(spark, folder)
    job.store_bands(
        make_df(spark, [log_row(7)]), Settings(incident_day=INCIDENT_DAY.date())
    )
    alerts_df = run_batch(job, 0, [log_row(0, 1, time=4, status=500)])
    expected = [("total_time", 4, 2), ("error_rate", 1, 0)]
    assert_rows(alerts_df.select("metric", "observed", "band_max"), expected)
    assert run_batch(job, 1, [log_row(0, 200, minute=604)]).count() == 0


def test_updated_bands_retract_and_raise_alerts_without_new_rows(spark, folder):
    job = BandAlertsJob(spark, folder)
    settings = Settings(incident_day=INCIDENT_DAY.date())
    job.store_bands(
        make_df(spark, [log_row(7), log_row(7, time=50, instance="B")]), settings
    )
    slow_rows = [log_row(0, time=50, instance=name) for name in "AB"]
    assert_rows(run_batch(job, 0, slow_rows).select("instance", "band_max"), [("A", 2)])

    updated_history = [log_row(7, time=50), log_row(7, time=10, instance="B")]
    BandAlertsJob(spark, folder).store_bands(make_df(spark, updated_history), settings)
    assert_rows(job.result().select("instance", "band_max"), [("B", 1)])
    run_batch(job, 1, [])
    assert_rows(job.alerts.read().select("instance", "band_max"), [("B", 1)])
    assert job.result().inputFiles() == job.alerts.read().inputFiles()


def test_pairing_over_many_small_batches_matches_full_recompute(
    spark, tmp_path, folder
):
    job = PairingJob(spark, folder)
    rng = random.Random(6)
    logs = {"pfe_log": [], "simple_log": []}
    for batch_no in range(MAX_FOLDERS + 3):
        for rows in logs.values():
            rows += (
                log_row(
                    0,
                    minute=rng.randrange(-60, 60) / 2,
                    instance=rng.choice("AB"),
                    status=500,
                )
                for _ in range(4)
            )
        pairs_df = run_batch(job, batch_no, *(rows[-4:] for rows in logs.values()))
    assert_matches_sql(
        pairs_df, streams.STREAM_LOG_PAIRING_SQL, write_tables(tmp_path, **logs)
    )


def test_late_row_extending_history_rescores_other_instances(spark, folder):
    job = InstanceScoresJob(spark, folder)
    scores_df = run_batch(job, 0, [log_row(0), log_row(7), log_row(7, instance="B")])
    assert_rows(scores_df.select("instance", "score"), [("A", 0), ("B", 1)])
    assert_rows(
        run_batch(job, 1, [log_row(14)]).select("instance", "score"),
        [("A", 0), ("B", 0)],
    )


def test_scores_track_incident_day_and_drop_stale_instances(spark, folder):
    job = InstanceScoresJob(spark, folder)
    rows = [log_row(3), log_row(10), log_row(7, instance="B")]
    assert_rows(
        run_batch(job, 0, rows), [("A", INCIDENT_DAY.date() - timedelta(3), 1, 0, 0)]
    )
    assert_rows(run_batch(job, 1, [log_row(0)]), [("B", INCIDENT_DAY.date(), 1, 1, 1)])


@pytest.mark.parametrize("log_name", ["simple", "pfe"])
def test_incremental_scores_match_full_recompute(spark, folder, log_name):
    job = InstanceScoresJob(spark, folder, log_name)
    rows = make_edge_case_tables(seed=4)["simple_log"]
    in_target = [
        row for row in rows[1::2] if row[1] and row[1] >= INCIDENT_DAY - timedelta(1)
    ]
    late = [
        row for row in rows[1::2] if row[1] and row[1] < INCIDENT_DAY - timedelta(1)
    ]
    seen = []
    for batch_no, batch in enumerate(
        [rows[::2], in_target[::2], in_target[1::2] + late[:40], []]
    ):
        seen += batch
        detail_df = anomaly_detail(make_df(spark, seen), active_only=log_name == "pfe")
        expected_df = instance_scores(detail_df, ["instance"]).drop("series")
        assert_rows(run_batch(job, batch_no, batch).drop("incident_day"), expected_df)


def test_watermark_persists_across_days_with_only_late_rows(spark, folder):
    job = LateRowsJob(spark, folder)
    for batch_no, lag in enumerate([0, 9, 9, 5]):
        counts_df = run_batch(
            job,
            batch_no,
            [log_row(lag, loaded_at=INCIDENT_DAY + timedelta(batch_no + 1))],
        )
    assert [row.late_rows for row in counts_df.sort("load_date").collect()] == [
        0,
        1,
        1,
        1,
    ]


def test_load_split_across_batches_does_not_advance_its_own_watermark(spark, folder):
    job = LateRowsJob(spark, folder)
    run_batch(job, 0, [log_row(0, minute=600, loaded_at=minute(660))])
    next_batch = [log_row(0, 1, minute=0, loaded_at=minute(660))]
    next_batch += [
        log_row(0, offset, minute=offset, loaded_at=minute(720))
        for offset in (479, 480)
    ]
    assert_rows(
        run_batch(job, 1, next_batch),
        [("d1", INCIDENT_DAY.date(), 3, 1, 479, minute(479))],
    )
    assert (job.on_time.read().count(), job.late.read().count()) == (3, 1)


def test_upsert_never_overwrites_newer_state_with_older(spark, folder):
    job = WorkStateJob(spark, folder)
    run_batch(job, 0, [("d1", "2024-03-12", "A", *"0000001")], schema=WORK_STATE_SCHEMA)
    states_df = run_batch(
        job, 1, [("d1", "2024-03-11", "A", *"0000010")], schema=WORK_STATE_SCHEMA
    )
    assert_rows(
        states_df,
        [("A", INCIDENT_DAY.date(), False, True, INCIDENT_DAY.date() - timedelta(1))],
    )


def test_deduplicates_redelivered_lines(spark, folder):
    job = FileIngestJob(spark, folder, cohort_batches=1)
    # Synthetic data: identical text at three line numbers, plus one truncated line.
    lines = [("f", line_no, "pfe", b"d,,i,r,200,5,1,1") for line_no in (1, 63, 65)]
    lines.append(("f", 2, "pfe", b"d,2024-"))
    run_batch(job, 0, [lines[0], lines[1], lines[1], lines[3]], schema=RAW_LINES_SCHEMA)
    ledger_df = run_batch(job, 1, lines, schema=RAW_LINES_SCHEMA)

    assert_rows(ledger_df, [("f", "pfe", 4, 4, 0, 3, 1, 15)])
    assert_rows(job.landing.accepted.read().select("line_no"), [(1,), (63,), (65,)])
    assert_rows(job.landing.quarantine.read().select("line_no"), [(2,)])


def reference_alerts(rows):
    """Compute the expected alerts by applying the alert rule to each bucket in time order."""
    buckets = {}
    for _, ts, instance, _, status, count, *_ in rows:
        totals = buckets.setdefault(instance, {}).setdefault(ts, [0, 0])
        totals[0] += count
        totals[1] += count if status >= 400 else 0
    alerts = []
    for instance, instance_buckets in buckets.items():
        alert, breach_streak, healthy_streak = None, 0, 0
        for ts, (requests, errors) in sorted(instance_buckets.items()):
            if requests <= 0:
                continue
            breach_streak = breach_streak + 1 if errors * 10 >= requests else 0
            healthy_streak = healthy_streak + 1 if errors * 100 < requests else 0
            if alert is None and breach_streak >= 2:
                alerts.append(alert := [instance, ts, None, 0])
            if alert is not None:
                alert[3] += errors
                if healthy_streak >= 3:
                    alert[2], alert = ts, None
    return alerts


def test_alerts_match_reference_after_each_out_of_order_batch(spark, folder):
    job = AlertStateJob(spark, folder)
    rng = random.Random(2)
    seen = []
    for batch_no, (min_days_back, max_days_back) in enumerate(
        [(5, 9), (2, 4), (3, 3), (0, 1), (0, 9)]
    ):
        rows = [
            log_row(
                rng.randint(min_days_back, max_days_back),
                rng.choice([-10, 1, 10, 10, 50]),
                minute=5 * rng.randrange(3),
                instance=f"i{rng.randrange(60)}",
                status=rng.choice([200, 200, 500]),
            )
            for _ in range(120 * (max_days_back - min_days_back + 1))
        ]
        seen += rows
        assert_rows(run_batch(job, batch_no, rows), reference_alerts(seen))


def test_compressing_long_bucket_runs_preserves_alerts(spark, folder):
    job = AlertStateJob(spark, folder)
    rng = random.Random(4)
    rows = []
    for instance in "ABCDEF":
        runs = ([rng.choice([1, 20, 500])] * rng.randint(1, 20) for _ in range(60))
        for bucket, errors in enumerate(errors for run in runs for errors in run):
            bucket_key = {"instance": instance, "minute": 5 * bucket}
            rows += [
                log_row(3, 1000, **bucket_key),
                log_row(3, errors, status=500, **bucket_key),
            ]
    assert_rows(run_batch(job, 0, rows[100:]), reference_alerts(rows[100:]))
    assert_rows(run_batch(job, 1, rows[:100]), reference_alerts(rows))
    assert job.steps.read().count() < job.buckets.read().count() / 3
