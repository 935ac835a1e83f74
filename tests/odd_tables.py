"""Small input tables covering the edge cases their schemas allow.

All data is synthetic, including the malformed CSV lines. Small integer measures and few distinct
timestamps make ties, exact threshold values and zero or negative sums common.
"""

import random
from datetime import timedelta

import pyarrow.parquet as pq

from faultscope.sources.tables import SCHEMAS, table_path
from tests.support import INCIDENT_DAY, arrow_table

DCS = ["d1", "d2", "NA", "Ünlisted"]
ORIGINS = ["Site", "Other", "site", None]
INSTANCES = ["a", "ab", "A", "a ", 'o"quote, inc', "Zürich", "null", ""]
REQUEST_TYPES = [
    "bc",
    "c",
    "get",
    "größe.prüfen",
    "null",
    " lead",
    "back\\slash",
    "#tag",
]
INDICATOR_TEXTS = ["0", "00", "0.0", " 0", "-0.00", "FALSE", "false ", "", None] * 4
INDICATOR_TEXTS += ["1", "no", "n/a", "-1", "0.01", "True"]
MINUTES = [
    0,
    1,
    4,
    5,
    10,
    15,
    20,
    30,
    35,
    60,
    125,
    150,
    155,
    1405,
    1420,
    1430,
    1435,
    1439,
]


def write_tables(folder, **tables):
    """Write all tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def make_edge_case_tables(seed=0):
    rng = random.Random(seed)
    return {
        "simple_log": log_rows(rng, 5000),
        "pfe_log": log_rows(rng, 2500),
        "work_state": work_state_rows(rng, 60),
        "customer_instances": [
            (instance, rng.choice(ORIGINS), rng.choice([1, 2, 3, None]), "Co")
            for instance in [*INSTANCES[1:], "idle"]
        ],
        "export_lines": export_lines(rng),
        "impact_reviews": [
            (review_id, *_with_nulls(rng, _random_review(rng)))
            for review_id in range(120)
        ],
        "datacenters": [
            ("d1", "Site", "west"),
            ("d1", "Site", "west"),
            ("d1", "Other", "east"),
            ("d2", "Site", "east"),
            ("NA", None, None),
            (None, "Other", "north"),
        ],
        "interfaces": [
            ("get", "web"),
            ("get", "web"),
            ("get", "mobile"),
            ("bc", "web"),
            ("c", None),
            ("null", "unmapped"),
            (None, "web"),
        ],
    }


def log_rows(rng, size):
    rows = []
    for _ in range(size):
        ts = _random_day(rng) + timedelta(
            minutes=rng.choice(MINUTES), microseconds=rng.choice([0, 0, 1])
        )
        instance = _skewed_choice(rng, INSTANCES)
        request_type = _skewed_choice(rng, REQUEST_TYPES)
        in_target_window = ts >= INCIDENT_DAY - timedelta(days=1)
        is_impacted = in_target_window and len(instance + request_type) in (3, 4, 7)
        is_error = rng.random() < (0.8 if is_impacted else 0.2)
        status = rng.choice(
            [400, 500, 500, 503, 700] if is_error else [0, 200, 200, 399]
        )
        count = rng.choice([-2, 0, 1, 1, 2, 3, 9, 10, 10, 50, 99])
        latency = rng.choice([-1, 0, 0.25, 0.5, 1, 1, 2, 2, 2, 64]) * (
            8 if is_impacted else 1
        )
        fields = (_skewed_choice(rng, DCS), ts, instance, request_type, status, count)
        size_sum = rng.choice([-1, 0, 8 * count])
        fields = _with_nulls(rng, (*fields, max(count, 1) * latency, size_sum))
        for _ in range(rng.choice([1] * 15 + [2, 3])):
            delay = timedelta(hours=rng.choice([1] * 10 + [-3, 0, 2, 3, 24, 25, 900]))
            rows.append((*fields, ts.replace(minute=0, microsecond=0) + delay))
    return rows


def work_state_rows(rng, size):
    rows = []
    for _ in range(size):
        day = str(INCIDENT_DAY.date() - timedelta(days=rng.randrange(9)))
        raw_date = rng.choice(
            [day] * 12 + ["2024-02-30", "12/03/2024", "2024-3-1", f" {day}"]
        )
        keys = _with_nulls(
            rng, (_skewed_choice(rng, DCS), raw_date, rng.choice(INSTANCES[:-2]))
        )
        rows.append((*keys, *rng.choices(INDICATOR_TEXTS, k=7)))
    return rows + rows[:5]


def export_lines(rng):
    files = {
        ("customers", "plain.csv"): [
            "Instance Name,Datacenter Label",
            "a,Köln",
            ",x",
            "",
            "idle,",
        ],
        ("customers", "turned.csv"): [
            'Customer Id,"Datacenter Label",Instance Name\r',
            '7,"Hall ""B"", east",ab\r',
            "8,NA,idle\r",
            "2 rows\r",
            '9,"open,A\r',
        ],
        ("customers", "misnamed.csv"): ["instance name,Datacenter Label", "A,lost"],
        ("work_state", "state.csv"): [
            _maybe_corrupt_line(rng, row) for row in work_state_rows(rng, 40)
        ],
    }
    for feed in ("simple", "pfe"):
        for part in range(2):
            rows = [
                (dc, ts and f"{ts:%F %T}", *rest[:-1])
                for dc, ts, *rest in log_rows(rng, 300)
            ]
            files[feed, f"{feed}-{part}.csv"] = [
                _maybe_corrupt_line(rng, row) for row in rows
            ]
    lines = [
        (file_name, line_number, feed, text.encode("latin-1"))
        for (feed, file_name), texts in files.items()
        for line_number, text in enumerate(texts, start=1)
    ]
    return rng.sample(lines + lines[::7], len(lines) + len(lines[::7]))


def csv_line(values):
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set('",') else field
        for field in fields
    )


def _maybe_corrupt_line(rng, values):
    line = csv_line(values)
    fields = line.split(",")
    fields[rng.randrange(len(fields))] = rng.choice(
        [
            "x",
            "2.5",
            "200.0",
            "1e3",
            " 1",
            '"7"',
            '""',
            '"a"b',
            "9" * 20,
            "2024-02-30 10:00:00",
        ]
    )
    corrupt_lines = [
        "",
        "\r",
        line[: len(line) // 2],
        f"{line},extra",
        f"{line}\r\r",
        ",".join(fields),
    ]
    return rng.choice([line] * 15 + [f"{line}\r"] * 5 + corrupt_lines)


def _random_review(rng):
    return rng.choice(INSTANCES), _random_day(rng).date(), rng.random() < 0.3


def _random_day(rng):
    comparison_lag = 7 * rng.choice([0, *range(9)]) + rng.randrange(2)
    return INCIDENT_DAY - timedelta(
        days=rng.choice([comparison_lag, comparison_lag, 2, rng.randrange(66)])
    )


def _skewed_choice(rng, values):
    return rng.choices(values, [1 / rank for rank in range(1, len(values) + 1)])[0]


def _with_nulls(rng, values):
    return tuple(None if rng.random() < 0.02 else value for value in values)
