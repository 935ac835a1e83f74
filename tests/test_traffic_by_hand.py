"""Tests of timeline, traffic and latency jobs on small inputs with hand-calculated results."""

from itertools import product

import pytest

from tests.support import assert_rows, at, day, log_row

pytestmark = pytest.mark.side_by_side


def make_traffic_rows(requests, errors, back=0, **fields):
    return [
        log_row(back, requests - errors, **fields),
        log_row(back, errors, status=500, **fields),
    ]


def test_timeline_includes_every_bucket_and_averages_over_nonempty_periods(run_on):
    rows = [log_row(0), log_row(1, 4, minute=0, status=500), log_row(0, dc="d2")]
    rows += [
        log_row(7, 6, minute=604, status=500),
        log_row(15, 8, minute=0),
        log_row(3, dc="d3"),
    ]
    timeline = run_on("incident_timeline", simple_log=rows).collect()
    assert len(timeline) == 2 * 576
    assert_rows(
        [row for row in timeline if row.requests or row.usual_requests],
        [
            ("d1", at(0), 10, 0, 3, 3),
            ("d1", at(1, 0), 4, 4, 4, 0),
            ("d2", at(0), 10, 0, None, None),
        ],
    )


def test_error_episode_spans_fifteen_minute_gap_and_midnight(run_on):
    rows = [
        *make_traffic_rows(10, 1, minute=-5),
        *make_traffic_rows(11, 1, minute=0),
        *make_traffic_rows(10, 10, minute=10),
    ]
    assert_rows(
        run_on("error_episodes", simple_log=rows + make_traffic_rows(10, 5, minute=30)),
        [
            ("d1", "A", at(0, -5), at(0, 15), 2, 20, 11, 1, None),
            ("d1", "A", at(0, 30), at(0, 35), 1, 10, 5, 0.5, 15),
        ],
    )


def test_drift_is_floored_at_zero_and_alarms_at_exactly_100(run_on):
    counts_by_hour = {
        0: (100, 50),
        1: (10_000, 0),
        2: (100, 51),
        30: (100, 51),
        31: (200, 200),
    }
    rows = [
        row
        for hour, counts in counts_by_hour.items()
        for row in make_traffic_rows(*counts, minute=60 * hour + 59)
    ]
    assert_rows(
        run_on("error_drift_alarms", simple_log=rows),
        [("A", at(0, 1800), 100, at(0, 120)), ("A", at(0, 1860), 198, at(0, 1860))],
    )


def test_outage_clusters_connect_transitively_by_datacenter_and_instance(run_on):
    cells = [("d2", "A", 0), ("d1", "A", 0), ("d2", "B", 15), ("d3", "B", 30)]
    cells += [("d3", "B", 50), ("d4", "C", 0)]
    rows = [
        row
        for dc, i, m in cells
        for row in make_traffic_rows(10, 1, dc=dc, instance=i, minute=m)
    ]
    assert_rows(
        run_on(
            "outage_clusters",
            simple_log=rows + make_traffic_rows(11, 1, dc="d3", minute=40),
        ),
        [
            (at(0, 0), "d1", at(0, 30), 4, 3, 2, 4),
            (at(0, 50), "d3", at(0, 50), 1, 1, 1, 1),
            (at(0, 0), "d4", at(0, 0), 1, 1, 1, 1),
        ],
    )


def test_sliding_windows_include_start_and_exclude_end(run_on):
    rows = [log_row(0, minute=600), log_row(0, 30, minute=659, time=120, status=400)]
    assert_rows(
        run_on("stream_sliding_error_rate", pfe_log=[*rows, log_row(1, 0, time=5)]),
        [
            *(("d1", at(1, minute), 0, 0, 0, 0) for minute in (555, 570, 585, 600)),
            *(("d1", at(0, minute), 10, 0, 0, 2) for minute in (555, 570, 585)),
            ("d1", at(0, 600), 40, 30, 0.75, 3.5),
            *(("d1", at(0, minute), 30, 30, 1, 4) for minute in (615, 630, 645)),
        ],
    )


def test_rollup_subtotals_sum_requests_and_count_distinct_instances(run_on):
    rows = [
        log_row(0),
        log_row(0, 30, time=120, status=400),
        log_row(0, 0, time=5, dc="d2"),
    ]
    assert_rows(
        run_on("daily_traffic_rollup", pfe_log=rows).drop("log_name", "log_date"),
        [
            ("d1", "normal", 10, 1, 2, 100),
            ("d1", "error", 30, 1, 4, 100),
            ("d2", "normal", 0, 1, 0, 0),
            ("d1", None, 40, 1, 3.5, 100),
            ("d2", None, 0, 1, 0, 0),
            (None, "normal", 10, 1, 2.5, 100),
            (None, "error", 30, 1, 4, 100),
            (None, None, 40, 1, 3.625, 100),
        ],
    )


def test_rolling_availability_window_uses_calendar_days_not_rows(run_on):
    rows = [log_row(7, status=500), log_row(6, 30), log_row(0, 0)]
    assert_rows(
        run_on("rolling_availability", simple_log=rows),
        [
            ("A", day(7), 10, 10, 0, 10, 0, 1, None),
            ("A", day(6), 30, 0, 1, 40, 0.75, 2, None),
            ("A", day(0), 0, 0, None, 30, 1, 2, 10),
        ],
    )


def test_home_datacenter_requires_exact_label_match(run_on):
    rows = [log_row(0, 20), log_row(0, dc="d3"), log_row(0, dc="d2"), log_row(7, 30)]
    rows += [log_row(7, dc="d2"), log_row(0, 0, instance="B"), log_row(0, instance="C")]
    result_df = run_on(
        "failover_traffic",
        simple_log=rows,
        customer_instances=[
            ("A", "Home", 1, None),
            ("B", "Home", 1, None),
            ("C", None, 1, None),
        ],
        datacenters=[("d1", "Home", None), ("d1", "Home", None), ("d2", "home", None)],
    )
    assert_rows(
        result_df,
        [("A", "Home", 40, 20, 0.5, 0.25, "d2"), ("B", "Home", 0, 0, *[None] * 3)],
    )


def test_hotspots_include_exactly_double_baseline_rate_or_one_percent_of_errors(run_on):
    rows = [
        *make_traffic_rows(198, 99),
        *make_traffic_rows(4, 1, back=7),
        *make_traffic_rows(4, 2, instance="B"),
    ]
    rows += [
        *make_traffic_rows(1, 1, instance="C"),
        *make_traffic_rows(197, 98, instance="D"),
    ]
    rows += make_traffic_rows(4, 1, back=7, instance="D")
    expected_metrics = {"A": (198, 99, 0.5, 0.25, 49.5), "B": (4, 2, 0.5, 0, 2)}
    expected_metrics[None] = (400, 200, 0.5, 0.25, 100)
    slices = [
        keys
        for keys in product(["d1", None], expected_metrics, ["get", None])
        if any(keys)
    ]
    assert_rows(
        run_on("error_hotspots", simple_log=rows),
        [(*k, *expected_metrics[k[1]]) for k in slices],
    )


def test_work_state_rollup_indicator_is_true_if_any_record_is_true(run_on):
    states = [
        ("d1", "2024-03-12", "A", "0", "00", "0.0", " FALSE", "", None, "no"),
        (None, "never", "A", "-1", "0", "0", "0", "0", "0", "0"),
        ("d1", "2024-03-12", "a", *[None] * 7),
        ("d1", "2024-03-12", None, *"1111111"),
    ]
    assert_rows(
        run_on("work_state_rollup", work_state=states),
        [("A", True, *[False] * 5, True), ("a", *[False] * 7)],
    )


def test_work_state_expires_after_three_days(run_on):
    dated_flags = [
        ("2024-03-04", "1"),
        ("2024-03-04", "0"),
        ("08/03/2024", "1"),
        ("2024-03-12", "0"),
    ]
    states = [
        ("d1", state_date, "A", *"00000", in_use, "0")
        for state_date, in_use in dated_flags
    ]
    rows = [log_row(days_ago) for days_ago in (9, 5, 4, 0)]
    assert_rows(
        run_on("traffic_by_work_state", simple_log=rows, work_state=states * 2),
        [
            ("A", day(9), 10, 0, None, None),
            ("A", day(5), 10, 0, day(8), True),
            ("A", day(4), 10, 0, None, None),
            ("A", day(0), 10, 0, day(0), False),
        ],
    )


def test_robust_scores_require_three_periods_and_nonzero_mad(run_on):
    volumes = {"A": (100, 10, 40, 20), "B": (5, 9, 5), "C": (1, 2)}
    rows = [
        log_row(7 * n, v, instance=i)
        for i in volumes
        for n, v in enumerate(volumes[i], 1)
    ]
    assert_rows(
        run_on("robust_volume_scores", simple_log=[*rows, log_row(0, 60)]),
        [("A", "get", 4, 30, 15, 60, 2 / 1.4826), ("B", "get", 3, 5, 0, 0, None)],
    )


def test_backtest_uses_leave_one_week_out_validation(run_on):
    volumes = {"A": (10, 10, 30), "B": (10, 10, 6), "C": (10, 15), "D": (1,)}
    rows = [
        log_row(7 * n, v, instance=i)
        for i in volumes
        for n, v in enumerate(volumes[i], 1)
    ]
    assert_rows(
        run_on("volume_band_backtest", simple_log=[*rows, log_row(0)]),
        [(2, 6, 1, 1, 1, 1 / 6), (1, 2, 1, 0, 0, 0)],
    )


def test_silent_instance_detection_ignores_zero_request_rows(run_on):
    rows = [
        log_row(7),
        log_row(14, 30),
        log_row(3),
        log_row(0, 0),
        log_row(7, instance="B"),
    ]
    rows += [log_row(days_ago, instance="C") for days_ago in (1, 7)] + [
        log_row(3, instance="D")
    ]
    assert_rows(
        run_on(
            "silent_instances",
            simple_log=rows,
            work_state=[("d1", None, "A", *"0000001")],
        ),
        [("A", 2, 20, at(3), True), ("B", 1, 10, at(7), None)],
    )


def test_baseline_shift_requires_two_weeks_per_side_and_breaks_ties_by_earliest_date(
    run_on,
):
    volumes = {"step": [10] * 3 + [30] * 5, "flat": [10] * 8}
    rows = [
        log_row(57 - 7 * n, v, instance=i)
        for i in volumes
        for n, v in enumerate(volumes[i])
    ]
    rows += [log_row(days_ago, 8, instance="spike") for days_ago in (58, 2, 1, 0)]
    assert_rows(
        run_on("baseline_shift_detection", simple_log=rows),
        [
            ("step", "get", day(36), 10, 30, 1),
            ("flat", "get", day(43), 10, 10, 0),
            ("spike", "get", day(15), 0, 4, 3 / 7),
        ],
    )


def test_latency_change_decomposes_into_speed_and_mix_effects(run_on):
    rows = [
        log_row(7, 30, time=30),
        log_row(0, time=20),
        log_row(7, request_type="gone"),
    ]
    rows += [
        log_row(days_ago, n, time=5 * n, request_type="put")
        for days_ago, n in ((14, 10), (1, 30))
    ]
    assert_rows(
        run_on("latency_change_split", simple_log=rows), [("A", 2, 2, 4.25, 0.25, 2)]
    )


def test_load_model_requires_ten_points_and_two_distinct_loads(run_on):
    loads = range(1, 11)
    rows = [
        log_row(7, load, minute=5 * load, time=load * (1 + load / 2)) for load in loads
    ]
    rows += [log_row(0, 10, time=70), log_row(1, 30, time=270)]
    rows += [log_row(7, load, minute=5 * load, instance="steady") for load in loads]
    rows += [log_row(7, load - 1, minute=5 * load, instance="nine") for load in loads]
    rows += [log_row(7, minute=5 * load, instance="one_load") for load in loads]
    assert_rows(
        run_on("latency_load_model", simple_log=rows),
        [("A", "get", 10, 0.5, 1, 11, 8), ("steady", "get", 10, 0, 2, None, None)],
    )


def test_weighted_percentiles_use_inclusive_thresholds_without_interpolation(run_on):
    rows = [
        log_row(0, n, time=n * latency)
        for n, latency in ((50, 1), (25, 2), (24, 3), (1, 9))
    ]
    rows += [log_row(0, 500, time=-1), log_row(0, 0, time=99)]
    result_df = run_on("weighted_latency_percentiles", simple_log=rows)
    assert_rows(result_df, [("get", 100, 1, 2, 3, 3, 9)])


def test_outlier_requires_five_peers_and_latency_strictly_above_upper_fence(run_on):
    peer_latencies = {
        "at": (1, 2, 3, 4, 7),
        "above": (1, 2, 3, 4, 8),
        "few": (1, 2, 3, 99),
    }
    rows = [
        log_row(0, 1, time=t, instance=f"i{t}", request_type=group)
        for group in peer_latencies
        for t in peer_latencies[group]
    ]
    assert_rows(
        run_on("peer_latency_outliers", simple_log=rows),
        [
            (f"i{t}", group, t, 5, 3, 7, t == 8)
            for group in ("at", "above")
            for t in peer_latencies[group]
        ],
    )


def test_joint_outlier_score_sums_squared_z_scores_of_independent_measures(run_on):
    rows = [log_row(0, 800, time=1600, status=500)]
    for days_ago, (count, latency, rate) in enumerate(
        product((100, 400), (1, 4), (0, 0.5)), 2
    ):
        rows += make_traffic_rows(
            count, int(count * rate), days_ago, time=count * latency / 2
        )
    # The z-scores are 2 for volume, 0 for latency and 3 for error rate.
    assert_rows(
        run_on("joint_outlier_scores", simple_log=rows), [("A", day(0), 8, 4 + 0 + 9)]
    )


def test_lookup_reconciliation_matches_exact_keys_without_fan_out_on_duplicates(run_on):
    result_df = run_on(
        "lookup_reconciliation",
        simple_log=[
            log_row(1),
            log_row(2, 0, instance="a"),
            log_row(0, dc="d2", status=None),
        ],
        pfe_log=[log_row(0, 5)],
        customer_instances=[("A", None, 1, "x")],
        datacenters=[("d1", "North", None)] * 2
        + [("d2", "South", None), (None, "East", None)],
        interfaces=[("get", "web"), ("get", "Web"), ("get", None)],
    )
    expected = [
        ("customer_instances", "A", "blank", 1, 0, 15, at(0)),
        ("customer_instances", "a", "unlisted", 0, 0, 0, at(2)),
        ("datacenters", "d1", "ok", 2, 1, 15, at(0)),
        ("datacenters", "d2", "unused", 1, 1, 0, None),
        ("interfaces", "get", "several", 3, 2, 15, at(0)),
    ]
    assert_rows(result_df, expected)
