"""End-to-end CLI tests from CSV input to the report, on a log small enough to verify by hand."""

import pytest

from faultscope.cli import main
from faultscope.sinks.datasets import Publication
from tests.support import assert_rows, index_by

pytestmark = pytest.mark.side_by_side

# Synthetic data. The incident day is 2024-01-30 and the full history depth is 3 periods.
LOG = """\
d1,2024-01-23 10:00:00,A,login,200,81,81,810
d1,2024-01-23 10:01:00,A,login,500,9,99,90
d1,2024-01-16 10:00:00,A,login,200,90,180,900
d1,2024-01-16 10:04:59,A,login,400,10,120,100
d1,2024-01-09 10:00:00,A,login,399,99,297,990
d1,2024-01-09 10:02:00,A,login,503,11,143,110
d1,2024-01-30 10:00:00,A,login,200,15,150,150
d1,2024-01-30 10:03:00,A,login,500,15,210,150
d1,2024-01-22 23:55:00,A,search,200,50,100,500
d1,2024-01-16 10:00:00,A,search,200,50,100,500
d1,2024-01-09 10:00:00,A,search,200,50,100,500
d1,2024-01-29 23:59:59,A,search,200,40,40,400
d2,2024-01-30 00:00:00,A,search,200,10,30,100
d1,2024-01-23 10:00:00,A,export,200,40,80,400
d1,2024-01-16 10:00:00,A,export,200,40,80,400
d1,2024-01-09 10:00:00,A,export,200,40,80,400
d1,2024-01-23 10:00:00,A,rare,200,5,10,50
d1,2024-01-30 10:00:00,A,rare,200,50,100,500
d1,2024-01-30 10:00:00,A,new,500,70,70,70
d2,2024-01-23 10:00:00,B,login,200,10,20,100
d2,2024-01-16 10:00:00,B,login,200,90,180,1800
d2,2024-01-30 10:00:00,B,login,200,49,98,931
d2,2024-01-30 10:00:00,B,login,404,1,2,19
d2,2024-01-23 10:00:00,B,ping,500,20,10,0
d2,2024-01-16 10:00:00,B,ping,500,20,10,0
d2,2024-01-09 10:00:00,B,ping,500,20,10,0
d2,2024-01-30 10:00:00,B,ping,500,20,10,0
d2,2024-01-23 10:00:00,B,sync,200,30,60,300
d2,2024-01-16 10:00:00,B,sync,200,30,60,300
d2,2024-01-23 10:00:00,B,fast,200,16,2,160
d2,2024-01-30 10:00:00,B,fast,200,16,8,160
"""

# Expected values per series: both anomaly flags; history, target, min, max and delta for volume,
# latency, success latency, error rate and size; the instance's max volume; the significance flag.
NO_ERRORS = (0, 0, 0, 0, 0)
DETAIL = {
    ("A", "export"): [
        (1, 1),
        (40, 0, 40, 40, -100),
        (2, 0, 2, 2, -100) * 2,
        NO_ERRORS,
        (10, 0, 10, 10, -100),
        (100, True),
    ],
    ("A", "login"): [
        (1, 1),
        (100, 30, 80, 120, -62.5),
        (3.5, 12, 1.5, 5.5, 118.181818),
        (2.5, 10, 0.5, 4.5, 122.222222),
        (0.1, 0.5, 0.1, 0.1, 400),
        (10, 10, 10, 10, 0),
        (100, True),
    ],
    ("A", "rare"): [
        (1, None),
        (5, 50, 0, 5, 900),
        (2, 2, 0, 2, 0) * 2,
        NO_ERRORS,
        (10, 10, 0, 10, 0),
        (100, False),
    ],
    ("A", "search"): [
        (0, 0),
        (50, 50, 50, 50, 0),
        (2, 2.5, 2, 2, 25) * 2,
        NO_ERRORS,
        (10, 10, 10, 10, 0),
        (100, True),
    ],
    ("B", "fast"): [
        (1, 0),
        (16, 16, 0, 16, 0),
        (0.125, 0.5, 0, 0.125, 300) * 2,
        NO_ERRORS,
        (10, 10, 0, 10, 0),
        (50, True),
    ],
    ("B", "login"): [
        (1, 1),
        (50, 50, 0, 163.137085, 0),
        (2, 2, 0, 2, 0) * 2,
        (0, 0.02, 0, 0, 100),
        (19, 19, 0, 33.142136, 0),
        (50, True),
    ],
    ("B", "ping"): [
        (1, 1),
        (20, 20, 20, 20, 0),
        (0.5, 0.5, 0.5, 0.5, 0),
        (0, 0, 0, 0, 0),
        (1, 1, 1, 0.999999, 0.0001),
        (0, 0, 0, 0, 0),
        (50, True),
    ],
    ("B", "sync"): [
        (0, 0),
        (30, 0, 0, 30, 0),
        (2, 0, 0, 2, 0) * 2,
        NO_ERRORS,
        (10, 0, 0, 10, 0),
        (50, True),
    ],
}


def report(spark, directory, *options, **extra_lines):
    files = {
        "simple": LOG,
        "pfe": "".join(line for line in LOG.splitlines(keepends=True) if ",A," in line),
        "work-state": "d1,2024-01-29,A,1,0,0,0,0,0,0\r\nd1,2024-01-30,A,0,0,0,0,0,1,0\r\n",
        "customers": "Datacenter Label,Customer Id,Instance Name\nZürich,1,A\n",
    }
    arguments = ["report", "--output", str(directory / "report"), *options]
    for name, text in files.items():
        path = directory / f"{name}.csv"
        path.write_bytes((text + extra_lines.get(name, "")).encode("latin-1"))
        arguments += [f"--{name}", str(path)]
    main(arguments)
    return Publication(spark, str(directory / "report"))


@pytest.mark.parametrize("formats", [("csv", "parquet"), ("trusted-csv", "csv")])
def test_report_matches_hand_calculated_results(spark, tmp_path, formats):
    publication = report(
        spark, tmp_path, "--input-format", formats[0], "--output-format", formats[1]
    )

    expected = [sum(parts, key) for key, parts in DETAIL.items()]
    assert_rows(publication.read("Simple"), expected, tolerance=1e-6)
    assert list(index_by(publication.read("PFE"), "request_type")) == [
        "export",
        "login",
        "search",
    ]
    assert_rows(
        publication.read("Statistic"),
        [
            ("A", "Zürich", True, False, 2 / 3, 2 / 3),
            ("B", None, None, None, 0.5, None),
        ],
    )
    assert publication.notes == {"control_ok": True}


def test_report_excludes_datacenter_seen_only_in_target_period(spark, tmp_path):
    publication = report(spark, tmp_path, "--input-format", "trusted-csv", "--by-dc")

    detail = index_by(publication.read("Simple"), "dc", "instance", "request_type")
    assert ("d2", "A", "search") not in detail
    search_row = detail["d1", "A", "search"]
    assert (search_row.total_delta_pct, search_row.total_time_delta_pct) == (-20, -50)
    assert (
        search_row.total_time_target,
        search_row.anomaly,
        search_row.anomaly_adj,
    ) == (1, 1, 1)


def test_report_quarantines_malformed_lines_and_ignores_unreported_duplicates(
    spark, tmp_path
):
    publication = report(
        spark,
        tmp_path,
        "--input-format",
        "csv",
        simple="d1,2024-02-30 10:00:00,A,login,200,1,1,1\n\n",
        customers="Oslo,2,idle\nRiga,3,idle\n3 rows\n",
    )

    assert (
        index_by(publication.read("Statistic"), "instance")["A"].anomaly_adj_simple
        == 2 / 3
    )
    quarantine_df = publication.read("Quarantine").select("feed", "line_no", "reason")
    assert_rows(quarantine_df, [("simple", 32, "ts"), ("customers", 5, "shape")])


def test_report_fails_on_duplicate_lookup_key_for_reported_instance(spark, tmp_path):
    with pytest.raises(Exception, match='lists instance "A" more than once'):
        report(spark, tmp_path, "--input-format", "csv", customers="Oslo,2,A\n")
    with pytest.raises(FileNotFoundError):
        Publication(spark, str(tmp_path / "report"))
