"""A job rerun in the same output directory must return the result for its new input or raise."""

from datetime import timedelta
from inspect import signature

import pytest

from faultscope.cli import discover_batch_jobs
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import INCIDENT_DAY, assert_rows, stopped_at_commit

pytestmark = pytest.mark.side_by_side

JOBS = {
    n: job
    for n, job in discover_batch_jobs().items()
    if "output_dir" in signature(job).parameters
}
REPLAYS = [name for name in JOBS if name.startswith("stream_")]
INCREMENTAL = [
    "bucket_table_merge",
    "bucket_table_retention",
    "incident_report_from_buckets",
]


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    """Write the full tables and two earlier snapshots: partial loads, and those loads as of noon."""
    full = make_edge_case_tables(seed=5)
    half_loaded = {name: rows[::2] for name, rows in full.items()}
    noon = INCIDENT_DAY + timedelta(hours=12)
    as_of_noon = {
        log: [r for r in full[log] if r[-1] <= noon]
        for log in ("simple_log", "pfe_log")
    }
    snapshots = {
        "whole": full,
        "half_loaded": half_loaded,
        "at_noon": half_loaded | as_of_noon,
    }
    return {
        name: write_tables(tmp_path_factory.mktemp(name), **snapshots[name])
        for name in snapshots
    }


@pytest.mark.parametrize(
    ("name", "earlier"),
    [(name, "at_noon") for name in JOBS if name not in REPLAYS]
    + [(name, "half_loaded") for name in INCREMENTAL],
)
def test_rerun_matches_fresh_run(spark, inputs, folder, name, earlier):
    job = JOBS[name]
    job(spark, inputs[earlier], folder)
    assert_rows(
        job(spark, inputs["whole"], folder), job(spark, inputs["whole"]), tolerance=1e-6
    )


@pytest.mark.parametrize("name", REPLAYS)
def test_replay_rejects_changed_input(spark, inputs, folder, name):
    with stopped_at_commit(f"{folder}/replay", 1, after=True):
        JOBS[name](spark, inputs["at_noon"], folder)
    with pytest.raises(ValueError, match="replay of other rows"):
        JOBS[name](spark, inputs["whole"], folder)
