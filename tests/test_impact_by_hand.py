"""Test jobs that use the report's anomaly flags on small inputs with hand-computed results."""

import math
from datetime import timedelta

import pytest

from tests.support import assert_rows, at, day, log_row

pytestmark = pytest.mark.side_by_side


def series(instance, target_count=10, history_count=10, back=0, **fields):
    """Build a target row ``back`` days before the incident and a history row a week earlier.

    With one history period the band has zero width, so half or twice the history volume is flagged.
    """
    counts = {back + 7: history_count, back: target_count}
    return [
        log_row(days, count, instance=instance, **fields)
        for days, count in counts.items()
    ]


def test_anomaly_reasons_trigger_at_exact_thresholds(run_on):
    rows = [*series("halved", 5), *series("nearly", 6), *series("failing", status=500)]
    rows += [log_row(7, instance="slow"), log_row(0, time=40, instance="slow")]
    rows += [log_row(7, time=1, instance="quick"), log_row(0, time=9, instance="quick")]
    assert_rows(
        run_on("anomaly_reasons", simple_log=rows).drop("log_name", "request_type"),
        [
            ("halved", "total", "down", 10, 5, 10, -50),
            ("failing", "error_rate", "up", 1, 1, 0.999999, 100 / 999_999),
            ("slow", "total_time", "up", 2, 4, 2, 100),
            ("slow", "success_time", "up", 2, 4, 2, 100),
        ],
    )


def test_instance_in_two_datacenters_counts_once_per_region(run_on):
    rows = [*series("A", 1), *series("A", dc="d2"), *series("C", dc="d3")]
    rows += [*series("B", 1, dc="d2"), *series("B", dc="d2", request_type="put")]
    datacenters = [
        ("d1", "x", "west"),
        ("d1", "y", "east"),
        *[("d2", None, "east")] * 2,
    ]
    assert_rows(
        run_on(
            "datacenter_impact",
            simple_log=rows,
            pfe_log=series("A"),
            datacenters=datacenters,
        ),
        [
            ("dc", "east", "d1", 1, 1, 1),
            ("dc", "east", "d2", 2, 1, 0.25),
            ("dc", "unknown", "d3", 1, 0, 0),
            ("region", "east", None, 2, 2, 0.5),
            ("region", "unknown", None, 1, 0, 0),
            ("fleet", None, None, 3, 2, 0.375),
        ],
    )


def test_request_type_counts_once_per_interface(run_on):
    rows = [
        *series("A", 1, request_type="pay"),
        *series("A", 1, 30, request_type="refund"),
    ]
    rows += [
        *series("B", 60, 60, request_type="pay"),
        *series("B", 1, 5, request_type="refund"),
    ]
    interfaces = [("pay", "billing")] * 2 + [
        ("refund", "billing"),
        ("pay", "shop"),
        ("get", None),
    ]
    assert_rows(
        run_on(
            "interface_impact", simple_log=rows + series("C"), interfaces=interfaces
        ),
        [
            ("simple", "billing", 3, 2, 1, 0.4, "pay"),
            ("simple", "shop", 2, 1, 1, 1 / 7, "pay"),
            ("simple", "unmapped", 1, 0, 0, 0, None),
        ],
    )


def test_customer_ranking_breaks_ties_by_id(run_on):
    rows = [
        *series("A", 4),
        *series("B", 5),
        *series("D", 20),
        *series("E", 1),
        *series("F", 6),
    ]
    rows += [*series("C"), log_row(0, 11, instance="C", status=500)]
    owners = {"A": 2, "B": 2, "C": 1, "D": 3, "E": None, "F": 4}
    customer_instances = [
        (instance, None, owner, None) for instance, owner in owners.items()
    ]
    assert_rows(
        run_on(
            "worst_hit_customers",
            simple_log=rows,
            customer_instances=customer_instances,
        ),
        [(1, 1, 1, 1, 0, 11), (2, 2, 2, 2, 11, 0), (3, 3, 1, 1, 0, 0)],
    )


def test_agreement_counts_only_series_scored_in_both_logs(run_on):
    targets = {"A": (1, 1), "B": (1, 10), "C": (10, 1), "D": (10, 10), "E": (10, 10)}
    simple, pfe = (
        [row for n in targets for row in series(n, targets[n][log])] for log in (0, 1)
    )
    simple += [*series("F"), *series("A", request_type="put")]
    assert_rows(
        run_on("log_agreement", simple_log=simple, pfe_log=pfe),
        [("get", 1, 1, 1, 2, 1, 0.6), ("put", 0, 0, 0, 0, 1, None)],
    )


def test_failover_is_masked_and_new_datacenter_is_flagged_only_when_merged(run_on):
    rows = [
        *series("A", 1),
        *series("A", 19, dc="d2"),
        *series("B", 1, dc="d2"),
        *series("B", 1),
    ]
    rows += [*series("C"), log_row(0, instance="C", dc="d2"), *series("D")]
    assert_rows(
        run_on("masked_anomalies", simple_log=rows),
        [
            ("A", "get", 0, 2, ["d1"], "masked"),
            ("B", "get", 1, 2, ["d1", "d2"], "both"),
            ("C", "get", 1, 1, [], "merged_only"),
        ],
    )


def test_flag_count_decreases_with_wider_bands_and_higher_percentiles(run_on):
    # 24 requests is twice the two-sigma upper bound; a latency of 8 is twice the 75th percentile.
    high_volume = [log_row(7, 9), log_row(14, 10), log_row(21, 11), log_row(0, 24)]
    high_latency = [
        log_row(7, minute=5 * n, time=10 * n, instance="B") for n in range(1, 6)
    ]
    high_latency.append(log_row(0, 50, time=400, instance="B"))
    raw_flag_only = [log_row(7, time=1, instance="C"), log_row(0, time=9, instance="C")]
    flag_counts = {
        (s, p): (s <= 2) + (p <= 75) for s in (1, 2, 3, 4) for p in (50, 75, 90, 99)
    }
    assert_rows(
        run_on(
            "sensitivity_sweep", simple_log=high_volume + high_latency + raw_flag_only
        ),
        [
            (*params, 3, count + 1, count, count)
            for params, count in flag_counts.items()
        ],
    )


def test_only_loads_after_midnight_trigger_restatement(run_on):
    midnight = at(-1, 0)
    late_load = {"loaded_at": midnight + timedelta(microseconds=1)}
    rows = [log_row(7), log_row(0, 4, loaded_at=midnight), log_row(0, 6, **late_load)]
    rows.append(log_row(3, **late_load))
    rows += [
        log_row(7, instance="B", **late_load),
        log_row(0, instance="B"),
        *series("C", 1),
    ]
    assert_rows(
        run_on("score_restatement", simple_log=rows),
        [("A", 1, 0, 1, 6), ("B", None, 0, 1, 10), ("C", 1, 1, 0, 0)],
    )


def test_calibration_counts_old_and_unscored_reviews(run_on):
    rows = [*series("A", 1), *series("A", request_type="put"), *series("A", back=30)]
    labels = [
        ("A", 0, True),
        ("A", 0, False),
        ("A", 30, True),
        ("Z", 0, True),
        ("A", -7, False),
    ]
    labels += [("A", 0, None), (None, 0, True)]
    reviews = [
        (n, name, day(days), impacted)
        for n, (name, days, impacted) in enumerate(labels)
    ]
    assert_rows(
        run_on("score_calibration", simple_log=rows, impact_reviews=reviews),
        [
            (0, 5, 3, 2, 3, 2, 2 / 3, 2 / 3),
            *((tenths / 10, 5, 3, 2, 2, 1, 1 / 2, 1 / 3) for tenths in range(1, 6)),
            *((tenths / 10, 5, 3, 2, 0, 0, None, 0) for tenths in range(6, 11)),
        ],
    )


def test_similar_incidents_break_ties_by_day_then_datacenter(run_on):
    rows = [*series("A", 1), *series("B", 1), *series("A", 1, request_type="put")]
    rows += [*series("C", 1, back=30, dc="d2"), *series("D", 1, back=18, dc="d4")]
    rows += [*series("E", 1, back=18, dc="d3"), *series("F", 99, back=18, dc="d5")]
    rows += [*series("G", 1, back=30), *series("G", 1, back=30, request_type="put")]
    assert_rows(
        run_on("similar_incidents", simple_log=rows),
        [
            ("d1", 1, "d1", day(30), 2, 3 / math.sqrt(10)),
            ("d1", 2, "d3", day(18), 1, 2 / math.sqrt(5)),
            ("d1", 3, "d4", day(18), 1, 2 / math.sqrt(5)),
            ("d1", 4, "d2", day(30), 1, 2 / math.sqrt(5)),
        ],
    )
