"""Tests for raw line parsing and CSV readers. All lines, including malformed ones, are synthetic."""

import csv
import gzip
from datetime import datetime
from itertools import product

import pytest

from faultscope.functions.text import parse_flag, split_csv_fields, unquote_field
from faultscope.operators import parsing
from faultscope.sources.csv_tables import read_customers_csv, read_log_csv
from faultscope.sources.raw_lines import read_raw_lines
from faultscope.sources.tables import LOG_KEYS, LOG_MEASURES, RAW_LINES_SCHEMA
from tests.support import assert_rows, index_by, make_df

pytestmark = pytest.mark.side_by_side

TS = "2024-03-10 02:30:00"
PARSED_TS = datetime.fromisoformat(TS)

ACCEPTED = {
    f"NA,{TS},Zürich ,null,200.0,007,-1,0.5\r": (
        "NA",
        PARSED_TS,
        "Zürich ",
        "null",
        200,
        7,
        -1,
        0.5,
    ),
    f'"d,1","{TS}","""",a"b,"404",1,2,""': (
        "d,1",
        PARSED_TS,
        '"',
        'a"b',
        404,
        1,
        2,
        None,
    ),
    ",,,,,,,": (None,) * 8,
    f"\x85,,,,{-(2**31)},{2**63 - 1},0,0": (
        "\x85",
        None,
        None,
        None,
        -(2**31),
        2**63 - 1,
        0,
        0,
    ),
    ',,,"'
    + 'x"",' * 50_000
    + '",,,,': (None, None, None, 'x",' * 50_000, None, None, None, None),
}
REJECTED = {
    "dc,ts,instance,request_type,status,request_count,time_sum,size_sum": "ts",
    f"d,{TS},i,r,200,1,2": "shape",
    f"d,{TS},i,r,200,1,2,3,": "shape",
    f'd,{TS},"i"x,r,200,1,2,3': "shape",
    f'd,{TS},"i,r,200,1,2,3': "shape",
    "d,2023-02-29 10:00:00,i,r,x,1,2,3": "ts",
    "d,2024-03-10 24:00:00,i,r,200,1,2,3": "ts",
    "d,2024-03-10 10:00:60,i,r,200,1,2,3": "ts",
    "d,2024-03-10T10:00:00,i,r,200,1,2,3": "ts",
    "d,0000-01-01 00:00:00,i,r,200,1,2,3": "ts",
    f"d,{TS},i,r,2147483648,1,2,3": "status",
    f"d,{TS},i,r,200.,1,2,3": "status",
    f"d,{TS},i,r,200,1.000000000000000000001,2,3": "request_count",
    f"d,{TS},i,r,200,{2**63},2,3": "request_count",
    f"d,{TS},i,r,200,1,1e3,3": "time_sum",
    f"d,{TS},i,r,200,1,NaN,3": "time_sum",
    f"d,{TS},i,r,200,1,2, 3": "size_sum",
    f"d,{TS},i,r,200,1,2,3\r\r": "size_sum",
}


def raw_lines(spark, feed, **files):
    rows = [
        (file_name, line_no, feed, line.encode("latin-1"))
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    return make_df(spark, rows, RAW_LINES_SCHEMA)


def test_parses_valid_log_lines_into_typed_columns(spark):
    lines_df = raw_lines(spark, "pfe", log=ACCEPTED)
    parsed_df = parsing.parse_log_lines(lines_df).filter(parsing.IS_ACCEPTED)
    assert_rows(parsed_df.select(*LOG_KEYS, *LOG_MEASURES), list(ACCEPTED.values()))


def test_rejects_malformed_log_lines_with_first_error(spark):
    parsed_df = parsing.parse_log_lines(
        raw_lines(spark, "pfe", log=["", "\r", *REJECTED])
    )
    expected = [(line.removesuffix("\r"), reason) for line, reason in REJECTED.items()]
    assert_rows(parsing.rejected(parsed_df).select("line_text", "reason"), expected)


def test_csv_splitting_matches_stdlib_for_all_short_lines(spark):
    def parse_with_stdlib(line):
        try:
            return [field or None for field in next(csv.reader([line], strict=True))]
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a",', repeat=length)
    ]
    split_df = make_df(spark, [(line,) for line in lines], "line string").selectExpr(
        "line",
        f"transform({split_csv_fields('line')}, field -> {unquote_field('field')})",
    )
    assert_rows(split_df, [(line, parse_with_stdlib(line)) for line in lines])


def test_parses_customer_lines_using_per_file_header(spark):
    lines_df = raw_lines(
        spark,
        "customers",
        usual=["Instance Name,Datacenter Label", "a,x", ",x", "a,x,y", "b,"],
        turned=['"Datacenter Label",Id,Instance Name\r', "y,1,a\r"],
        misnamed=["Instance Name,datacenter label", "a,x"],
        headless=[None, "a,x"],
    )
    parsed_df = parsing.parse_customer_lines(lines_df)
    listings_df = parsing.with_listing_count(parsed_df.filter(parsing.IS_ACCEPTED))
    accepted_df = listings_df.select("instance", "dc_origin", "listings")
    assert_rows(accepted_df, [("a", "x", 2), ("a", "y", 2), ("b", None, 1)])
    assert_rows(
        parsing.rejected(parsed_df).select("file_name", "reason"),
        [
            ("usual", "instance"),
            ("usual", "shape"),
            ("misnamed", "header"),
            ("headless", "header"),
        ],
    )


def test_parse_flag_converts_text_to_boolean(spark):
    expected = [
        (text, False) for text in (None, "", " ", "0", "00", " 0.0 ", "-0", "fAlse")
    ]
    expected += [
        (text, True) for text in ("1", "-1", "0.01", "no", "n/a", "true", ".", "0 0")
    ]
    flags_df = make_df(spark, expected, "text string, truth boolean")
    assert_rows(flags_df.selectExpr("text", parse_flag("text")), expected)


def test_raw_lines_preserve_bytes_and_line_numbers_across_splits(spark, tmp_path):
    lines = [
        b"" if n in (1, 70) else b"l\xefne %d\r" % n * (n // 50 + 1)
        for n in range(1, 300)
    ]
    (tmp_path / "plain.csv").write_bytes(b"\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"\n".join(lines) + b"\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)

    actual = read_raw_lines(session, str(tmp_path), "pfe").collect()

    assert sorted(
        (r.file_name.split("/")[-1], r.line_no, r.raw_line) for r in actual
    ) == [
        (file_name, line_no, line)
        for file_name in ("packed.csv.gz", "plain.csv")
        for line_no, line in enumerate(lines, start=1)
    ]


def test_read_log_csv_accepts_iso_timestamps(spark, tmp_path):
    (tmp_path / "log.csv").write_bytes(
        b'NA,2024-03-10T02:30:00.25,"\xe9""",null,200.0,,1e3,\n'
    )
    expected = (
        "NA",
        PARSED_TS.replace(microsecond=250_000),
        'é"',
        "null",
        200,
        None,
        1000,
        None,
    )
    assert_rows(read_log_csv(spark, str(tmp_path)), [expected])


def test_read_log_csv_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "log.csv").write_text(f"d,{TS},i,r,200,2.5,1,1\n")
    with pytest.raises(Exception, match="cannot read request_count from 2.5"):
        read_log_csv(spark, str(tmp_path)).collect()


def test_read_customers_csv_requires_matching_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("Instance Name,Datacenter Label\na,x\n")
    assert (
        index_by(read_customers_csv(spark, str(tmp_path)), "instance")["a"].dc_origin
        == "x"
    )
    (tmp_path / "two.csv").write_text("Datacenter Label,Instance Name\ny,b\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_customers_csv(spark, str(tmp_path)).collect()
