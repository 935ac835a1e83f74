"""Tests for series-level jobs and audits on small inputs with hand-computed expected results."""

import math

import pytest

from tests.support import assert_rows, at, day, log_row

pytestmark = pytest.mark.side_by_side


def buckets(count, instance, request_type):
    keys = {"instance": instance, "request_type": request_type}
    return [log_row(7, minute=5 * bucket, **keys) for bucket in range(count)]


def test_error_only_period_counts_as_zero_success_latency(run_on):
    history = [
        log_row(7, time=20),
        log_row(14, time=40, status=500),
        log_row(21, 20, time=120),
    ]
    target = [log_row(0, time=50), log_row(1, time=10, status=500)]
    rows = [*history, *target, log_row(7, instance="B", status=400)]
    sigma = math.sqrt(28 / 3)
    assert_rows(
        run_on("mean_latency_bands", simple_log=rows),
        [
            ("A", "get", "avg_time", 3, 4.5, 2, 3, 0.5, 8.5),
            (
                "A",
                "get",
                "avg_success_time",
                3,
                14 / 3,
                sigma,
                5,
                1e-6,
                14 / 3 + 2 * sigma,
            ),
            ("B", "get", "avg_time", 1, 2, 0, 0, 1e-6, 2),
            ("B", "get", "avg_success_time", 1, 0, 0, 0, 0, 0),
        ],
    )


def test_prepared_series_keeps_30_percent_activity_and_avoids_key_collisions(run_on):
    boundary = {"instance": "a", "request_type": "bc"}
    rows = [*buckets(10, "a", "busy"), *buckets(3, "a", "bc"), *buckets(2, "a", "rare")]
    rows += [
        log_row(0, status=399, **boundary),
        log_row(0, 1, minute=604, status=399, dc="d2", **boundary),
    ]
    rows += [log_row(1, status=400, time_sum=None, **boundary), log_row(2, **boundary)]
    rows += [log_row(0, instance="ab", request_type="c")]
    assert_rows(
        run_on("prepared_series", pfe_log=rows).filter("request_type != 'busy'"),
        [
            *(
                ("a", "bc", at(7, 5 * n), 200, "07", "normal", 10, 20, 1000)
                for n in range(3)
            ),
            ("a", "bc", at(0), 399, "00", "normal", 11, 22, 1100),
            ("a", "bc", at(1), 400, "00", "error", 10, 0, 1000),
        ],
    )


def test_period_metrics_look_back_57_days_and_divide_only_by_positive_counts(run_on):
    rows = [log_row(0, time=20, size=100, status=399), log_row(57, 0, time=5, size=7)]
    rows += [log_row(1, 30, time=100, size=300, status=400), log_row(58), log_row(3)]
    assert_rows(
        run_on("period_metrics", simple_log=rows),
        [
            ("A", "get", "00", 30, 100, 300, 10, 20, 100, 40, 0.75, 3, 2, 10),
            ("A", "get", "56", 0, 0, 0, 0, 5, 7, 0, 0, 0, 0, 0),
        ],
    )


def test_bucket_latency_distinguishes_no_successes_from_no_requests(run_on):
    rows = [log_row(0), log_row(0, 30, minute=604, time=100, status=500, dc="d2")]
    rows += [
        log_row(0, minute=605, status=500),
        log_row(30, 0, time=5),
        log_row(3, 2, time=-1),
    ]
    assert_rows(
        run_on("bucket_latency", simple_log=[*rows, log_row(0, dc=None)]),
        [
            ("A", "get", at(0), 40, 30, 3, 2),
            ("A", "get", at(0, 605), 10, 10, 2, None),
            ("A", "get", at(30), 0, 0, 0, 0),
            ("A", "get", at(3), 2, 0, -0.5, -0.5),
        ],
    )


def test_history_coverage_assigns_each_category(run_on):
    offsets = {
        "full": (0, 56, 8, 7),
        "short": (14,),
        "gone": (7,),
        "new": (1,),
        "unused": (3,),
    }
    rows = [
        log_row(days_back, instance=name)
        for name in offsets
        for days_back in offsets[name]
    ]
    assert_rows(
        run_on("history_coverage", simple_log=[*rows, log_row(0, 0, instance="short")]),
        [
            ("full", "get", [1, 8], 2, 2, 10, "full"),
            ("short", "get", [2], 1, 2, 0, "short"),
            ("gone", "get", [1], 1, 2, 0, "vanished"),
            ("new", "get", [], 0, 2, 10, "new"),
        ],
    )


def test_catalog_distinguishes_series_with_same_label(run_on):
    key_a = {"instance": "a", "request_type": "bc"}
    key_b = {"instance": "ab", "request_type": "c"}
    simple = [
        log_row(3, **key_a),
        log_row(3, **key_a),
        log_row(0, instance="a ", request_type="bc"),
    ]
    pfe = [log_row(3, minute=1, **key_a), log_row(0, **key_a), log_row(1, **key_b)]
    assert_rows(
        run_on(
            "series_catalog",
            simple_log=simple,
            pfe_log=[*pfe, log_row(9, dc=None, **key_a)],
        ),
        [
            ("a", "bc", True, True, at(3, 1), at(0), 2, "abc", 2),
            ("ab", "c", False, True, at(1), at(1), 1, "abc", 2),
            ("a ", "bc", True, False, at(0), at(0), 1, "a bc", 1),
        ],
    )


def test_calendar_is_computed_per_log(run_on):
    simple = [
        log_row(0),
        log_row(0),
        log_row(0, instance="B"),
        log_row(-1, status=None),
    ]
    simple += [log_row(days_back) for days_back in (2, 57, 63)]
    assert_rows(
        run_on(
            "log_calendar", simple_log=simple, pfe_log=[log_row(2, request_count=None)]
        ),
        [
            ("simple", day(0), day(0), 0, "00", "target", 3, 2, 30),
            ("simple", day(2), day(0), 2, None, "unused", 1, 1, 10),
            ("simple", day(57), day(0), 57, "56", "history", 1, 1, 10),
            ("simple", day(63), day(0), 63, None, "unused", 1, 1, 10),
            ("pfe", day(2), day(2), 0, "00", "target", 1, 1, 0),
        ],
    )


def test_quality_profile_counts_issues_by_load_date(run_on):
    duplicates = [log_row(0), log_row(0), log_row(0, loaded_at=at(-1, 0))]
    invalid = [
        log_row(0, ts=None),
        log_row(0, size_sum=None),
        log_row(0, time=-1),
        log_row(0, 0),
    ]
    statuses = [log_row(0, status=status) for status in (99, 100, 599, 600)]
    loaded_next_day = [
        log_row(1, minute=minute, loaded_at=at(0)) for minute in (599, 600)
    ]
    rows = [
        *duplicates,
        *invalid,
        *statuses,
        *loaded_next_day,
        log_row(0, instance="a"),
    ]
    assert_rows(
        run_on(
            "log_quality_profile",
            simple_log=rows,
            customer_instances=[("A", None, 1, None)],
        ),
        [
            ("simple", day(0), 13, 1, 1, 1, 1, 2, 1, 1, 1),
            ("simple", day(-1), 1, *[0] * 7, 1),
        ],
    )


def test_completeness_is_50_percent_when_half_of_rows_arrive_three_days_late(run_on):
    on_time = [log_row(days_back) for days_back in range(6)]
    late = [
        log_row(days_back, loaded_at=at(days_back - 3)) for days_back in range(3, 6)
    ]
    assert_rows(
        run_on("arrival_completeness", simple_log=on_time + late).drop(
            "log_name", "dc"
        ),
        [
            *((hours, 5, 80, 0.5) for hours in (0, 1, 3, 6)),
            *((hours, 4, 70, 0.5) for hours in (12, 24)),
            (72, 2, 40, 1),
            (168, 0, 0, None),
        ],
    )


def test_audit_assigns_each_request_to_exactly_one_category(run_on):
    simple = [
        log_row(3, 1, dc=None),
        log_row(3, 2, instance="B"),
        log_row(0, 4, instance="B"),
    ]
    simple += [
        log_row(7, 8),
        log_row(14, 16),
        log_row(21, request_count=None),
        log_row(0, 32),
    ]
    pfe = [*buckets(4, "A", "get"), log_row(7, 5, request_type="rare"), log_row(0)]
    assert_rows(
        run_on("control_sum_audit", simple_log=simple, pfe_log=pfe),
        [
            ("simple", 63, 1, 2, 4, 24, 32, 1, 24, True),
            ("pfe", 55, 0, 0, 5, 40, 10, 1, 40, True),
        ],
    )
