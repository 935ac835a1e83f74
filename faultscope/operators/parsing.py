"""Validate raw CSV lines against their feed's schema.

Each parser filters to its own feed and returns the typed fields with a ``reason`` column: null for
an accepted line, 'empty' for an empty line, and 'shape' for malformed quoting or a wrong field
count. Lines that are not accepted retain their ``line_text``. Whitespace is not trimmed, and only
empty fields are read as null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions import text
from faultscope.operators.combine import with_group_aggregate
from faultscope.sources.tables import (
    CUSTOMER_HEADERS,
    INDICATORS,
    LOG_KEYS,
    LOG_MEASURES,
    LOG_NAMES,
    WORK_STATE_KEYS,
)

LINE_KEYS = ("file_name", "line_no")

IS_ACCEPTED = "reason IS NULL"
IS_EMPTY = "reason = 'empty'"
IS_REJECTED = "reason != 'empty'"

# Log fields that can fail to parse, in column order.
_TYPED_LOG_FIELDS = {
    "ts": text.parse_timestamp("ts"),
    "status": text.parse_integer("status", "INT"),
    "request_count": text.parse_integer("request_count", "BIGINT"),
    "time_sum": text.parse_decimal("time_sum"),
    "size_sum": text.parse_decimal("size_sum"),
}


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse request log lines, using the first malformed field's name as the rejection reason."""
    field_names = (*LOG_KEYS, *LOG_MEASURES)
    typed_df = _parse_positional_fields(
        lines.filter(F.col("feed").isin(*LOG_NAMES)), field_names
    ).selectExpr(
        "*", *(f"{expr} AS typed_{name}" for name, expr in _TYPED_LOG_FIELDS.items())
    )
    rejection_rules = {"shape": "NOT well_shaped"}
    rejection_rules |= {
        name: f"{name} IS NOT NULL AND typed_{name} IS NULL"
        for name in _TYPED_LOG_FIELDS
    }
    field_exprs = [
        f"typed_{name} AS {name}" if name in _TYPED_LOG_FIELDS else name
        for name in field_names
    ]
    return _build_parse_results(
        lines, typed_df, [*field_exprs, "date(typed_ts) AS log_date"], rejection_rules
    )


def parse_work_state_lines(lines: DataFrame) -> DataFrame:
    """Parse work-state lines, converting the indicators to booleans."""
    fields_df = _parse_positional_fields(
        lines.filter("feed = 'work_state'"), (*WORK_STATE_KEYS, *INDICATORS)
    )
    indicator_exprs = [f"{text.parse_flag(name)} AS {name}" for name in INDICATORS]
    return _build_parse_results(
        lines,
        fields_df,
        [*WORK_STATE_KEYS, *indicator_exprs],
        {"shape": "NOT well_shaped"},
    )


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Parse customer lines, resolving columns by name from each file's header.

    The rejection reason is 'header' if the header lacks a required column, and 'instance' if the
    line has no instance.
    """
    fields_df = _with_fields(lines.filter("feed = 'customers'"))
    header_names_expr = f"transform(fields, field -> {text.unquote_field('field')})"
    headers_df = fields_df.filter("line_no = 1").selectExpr(
        "file_name",
        "array_size(fields) AS width",
        *(
            f"int(nullif(array_position({header_names_expr}, '{header}'), 0)) AS {name}_position"
            for name, header in CUSTOMER_HEADERS.items()
        ),
    )
    field_exprs = (
        f"{text.unquote_field(f'try_element_at(fields, {name}_position)')} AS {name}"
        for name in CUSTOMER_HEADERS
    )
    records_df = (
        fields_df.filter("line_no > 1")
        .join(headers_df, "file_name", "left")
        .selectExpr("*", *field_exprs)
    )
    rejection_rules = {
        "header": "instance_position IS NULL OR dc_origin_position IS NULL",
        "shape": "NOT array_size(fields) <=> width",
        "instance": "instance IS NULL",
    }
    return _build_parse_results(
        lines, records_df, list(CUSTOMER_HEADERS), rejection_rules
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, rebalanced to avoid writing many small files."""
    rejected_df = parsed_df.filter(IS_REJECTED).select(
        *LINE_KEYS, "feed", "reason", "line_text"
    )
    return rejected_df.hint("rebalance")


def with_listing_count(customers_df: DataFrame) -> DataFrame:
    """Add ``listings``, the number of customer rows with the same instance."""
    with_counts_df = with_group_aggregate(
        customers_df, ["instance"], "listings", "count(*)"
    )
    return with_counts_df.select(*customers_df.columns, "listings")


def _with_fields(lines: DataFrame) -> DataFrame:
    decoded_df = lines.selectExpr(
        "*", f"{text.decode_latin1_line('raw_line')} AS line_text"
    )
    return decoded_df.selectExpr("*", f"{text.split_csv_fields('line_text')} AS fields")


def _parse_positional_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    return _with_fields(lines).selectExpr(
        "*",
        f"array_size(fields) <=> {len(field_names)} AS well_shaped",
        *(
            f"{text.unquote_field(f'get(fields, {index})')} AS {name}"
            for index, name in enumerate(field_names)
        ),
    )


def _build_parse_results(
    lines: DataFrame,
    fields_df: DataFrame,
    field_exprs: Sequence[str],
    rejection_rules: Mapping[str, str],
) -> DataFrame:
    """Replace ``raw_line`` in ``lines`` with the parsed fields and the first rejection reason."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    validated_df = fields_df.selectExpr(
        "*", f"CASE WHEN line_text = '' THEN 'empty' {when_clauses} END AS reason"
    )
    return validated_df.selectExpr(
        *(column for column in lines.columns if column != "raw_line"),
        *field_exprs,
        "reason",
        f"if({IS_ACCEPTED}, NULL, line_text) AS line_text",
    )
