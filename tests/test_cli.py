"""Tests for the CLI commands. The report command is covered by the worked example."""

from datetime import date

import pytest

from faultscope.cli import main
from faultscope.plans.ingest import WORK_STATE_INGEST_SQL
from faultscope.streaming.buckets import BucketTableJob
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, assert_rows, make_df, log_row


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "incident_report" in descriptions
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_prints_output_path(spark, data_dirs, folder, capsys):
    main(["run", "work_state_ingest", "--data", data_dirs["odd"], "--output", folder])
    result = spark.read.parquet(capsys.readouterr().out.strip())
    assert_matches_sql(result, WORK_STATE_INGEST_SQL, data_dirs["odd"])


def test_stream_processes_only_files_added_since_last_run(spark, tmp_path, folder):
    inbox = str(tmp_path / "inbox")
    for count in (1, 10):
        make_df(spark, [log_row(0, count)]).write.mode("append").parquet(inbox)
        main(["stream", "bucket_table", "--inbox", inbox, "--output", folder])
    buckets_df = BucketTableJob(spark, folder).result()
    assert_rows(buckets_df.select("request_count", "source_rows"), [(11, 2)])


@pytest.mark.parametrize(
    ("job", "options", "columns", "expected"),
    [
        (
            "latency_bands",
            ["--by-dc", "--percentile", "100"],
            ["dc", "history"],
            [("d1", 9)] * 2,
        ),
        ("score_history_backfill", [], ["incident_day"], [(date(2024, 3, 9),)]),
        ("history_coverage", [], ["coverage"], [("full",)]),
    ],
)
def test_run_passes_options_to_job(
    spark, tmp_path, capsys, job, options, columns, expected
):
    rows = [log_row(0), log_row(3), log_row(10), log_row(10, minute=0, time=90)]
    path_args = [
        "--data",
        write_tables(tmp_path, simple_log=rows),
        "--output",
        f"{tmp_path}/out",
    ]
    main(["run", job, *path_args, "--incident-day", "2024-03-09", *options])
    assert_rows(
        spark.read.parquet(capsys.readouterr().out.strip()).select(columns), expected
    )


def test_run_rejects_unsupported_job_option(data_dirs, folder):
    with pytest.raises(SystemExit, match="series_catalog does not take --by-dc"):
        main(
            [
                "run",
                "series_catalog",
                "--data",
                data_dirs["odd"],
                "--output",
                folder,
                "--by-dc",
            ]
        )
