"""Strict parsers for CSV lines and field values.

Each value parser returns null for invalid input, whether or not ANSI mode is enabled.
"""

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def decode_latin1_line(raw: str) -> str:
    """Decode a line as Latin-1 and strip one trailing carriage return."""
    body = f"if(endswith({raw}, X'0D'), substring({raw}, 1, length({raw}) - 1), {raw})"
    return f"decode({body}, 'ISO-8859-1')"


def split_csv_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {_matches(line, f"(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+")}
            THEN regexp_extract_all({line} || ',', r'({_CSV_FIELD_PATTERN}),', 1)
    END"""


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape inner ones. Empty values become null."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"')
            THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""


def parse_date(text: str) -> str:
    """Parse a valid date in the exact format yyyy-MM-dd."""
    return f"if({_matches(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss."""
    well_formed = _matches(text, _DATE_PATTERN + r" \d\d:\d\d:\d\d")
    return f"if({well_formed}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse an integral value, such as 200 or 200.0, that fits in ``sql_type``."""
    well_formed = _matches(text, r"-?\d++(?:\.0++)?")
    return f"if({well_formed}, try_cast(substring_index({text}, '.', 1) AS {sql_type}), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a plain decimal: an optional minus sign, digits and an optional fractional part."""
    well_formed = _matches(text, r"-?\d++(?:\.\d++)?")
    return f"if({well_formed}, try_cast({text} AS DOUBLE), NULL)"


def parse_flag(text: str) -> str:
    """Return false for null, blank, 'false' (case-insensitive) or decimal zero, otherwise true."""
    is_false = _matches(f"trim({text})", r"(?i:false)|[+-]?(?:0++(?:\.0*+)?|\.0++)|")
    return f"coalesce(NOT {is_false}, false)"
