"""Compare distributed algorithms with brute-force results on inputs that trigger slow paths."""

import random
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from faultscope.operators.components import connected_components
from faultscope.operators.cooccurrence import compute_flag_cooccurrence
from faultscope.operators.latency import compute_clipped_baseline
from faultscope.operators.order_statistics import compute_order_statistics
from faultscope.operators.prepare import select_comparison_rows, clean_log_rows
from faultscope.operators.timeline import find_incident_windows
from faultscope.operators.traffic import compute_status_mix_shift
from faultscope.runtime import LoopState
from tests.support import assert_rows, make_df, log_row

pytestmark = pytest.mark.side_by_side


def test_loop_state_retains_only_latest_complete_version(spark):
    state = LoopState(spark, "numbers")
    df = spark.range(3)
    for _ in range(3):
        df, metrics = state.replace(df.selectExpr("2 * id AS id"), largest="max(id)")
    with pytest.raises(AnalysisException):
        state.replace(df.select("id", "id"))

    assert metrics == {"rows": 3, "largest": 16}
    assert_rows(df, [(0,), (8,), (16,)])
    version_dir = Path(urlparse(df.inputFiles()[0]).path).parent
    assert list(version_dir.parent.iterdir()) == [version_dir]


def test_order_statistics_refine_dense_bins_until_exact(spark):
    rng = random.Random(0)
    groups = {
        "crowded": [1 + rng.random() * 1e-9 for _ in range(2000)],
        "mixed": [
            rng.choice([-1, 0, 1]) * 10.0 ** rng.randint(-9, 9) for _ in range(300)
        ],
        "equal": [2.5] * 100,
        "single": [-7.0],
    }
    rows = [
        (name, value, rng.randint(1, 5))
        for name, values in groups.items()
        for value in values
    ]
    ranks = {"first": "1", "third": "total div 3 + 1", "last": "total"}

    values_df = make_df(spark, rows, "key string, value double, weight bigint")
    result = compute_order_statistics(values_df, ["key"], ranks, max_bins=16)

    expected = []
    for name in groups:
        samples = sorted(
            value for key, value, weight in rows if key == name for _ in range(weight)
        )
        expected.append(
            (name, len(samples), samples[0], samples[len(samples) // 3], samples[-1])
        )
    assert_rows(result, expected)


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    groups = [
        range(400),
        range(1000, 1200),
        *(range(n, n + 2) for n in range(2000, 2020, 2)),
    ]
    edges = [
        *pairwise(groups[0]),
        *((1100, leaf) for leaf in groups[1]),
        *map(tuple, groups[2:]),
    ]

    components = {}
    for node, component in connected_components(
        make_df(spark, edges * 2, "a int, b int")
    ).collect():
        components.setdefault(component, []).append(node)

    assert sorted(map(sorted, components.values())) == [list(group) for group in groups]


def test_cooccurrence_is_exact_with_salting_and_multiple_bitmap_words(spark):
    rng = random.Random(0)
    flags = {
        (f"i{instance}", request_type): rng.choice([0, 0, 1, None])
        for instance in range(700)
        for request_type in rng.sample("abcdefghijkl", rng.randint(1, 12))
    }
    rows = [(*series_key, flag, flag is not None) for series_key, flag in flags.items()]
    schema = (
        "instance string, request_type string, anomaly_adj int, total_in_stat boolean"
    )

    expected = []
    for a, b in combinations("abcdefghijkl", 2):
        pairs = [(flags.get((f"i{n}", a)), flags.get((f"i{n}", b))) for n in range(700)]
        scored = [pair for pair in pairs if None not in pair]
        n_a, n_b = map(sum, zip(*scored, strict=True))
        n_both = scored.count((1, 1))
        expected.append(
            (a, b, len(scored), n_a, n_b, n_both, n_both * len(scored) / (n_a * n_b))
        )
    assert_rows(
        compute_flag_cooccurrence(make_df(spark, rows, schema), types_per_task=2),
        expected,
    )


def test_clipping_iterates_until_masked_outliers_are_removed(spark):
    latencies = [1.0] * 30 + [100.0**power for power in range(1, 7)]
    df = make_df(
        spark, [log_row(day, 1, time=latency) for day, latency in enumerate(latencies)]
    )
    assert_rows(
        compute_clipped_baseline(clean_log_rows(df)), [("A", "get", 30, 6, 6, 1, 0, 1)]
    )


def test_comparisons_are_exact_for_counts_beyond_double_precision(spark):
    count = 10**17
    history = [
        log_row(7, 3 * count, time=0, size=0),
        log_row(7, count, time=0, size=0, status=500),
    ]

    def make_comparison_df(successes, errors):
        rows = [
            log_row(0, successes, time=0, size=0),
            log_row(0, errors, time=0, size=0, status=500),
        ]
        return select_comparison_rows(make_df(spark, history + rows))

    assert find_incident_windows(make_comparison_df(count, count)).count() == 0
    assert (
        find_incident_windows(make_comparison_df(count, count + 1)).first().excess
        == 0.5
    )
    assert (
        compute_status_mix_shift(make_comparison_df(3 * count, count + 1))
        .first()
        .top_status
        == 500
    )
