"""Validate the models against optimality conditions, held-out data and injected root causes."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from faultscope.models.forecast import backtest_week
from faultscope.models.joint_outliers import joint_outlier_scores
from faultscope.models.root_causes import rank_root_causes
from faultscope.models.traffic_shapes import cluster_shapes, compute_traffic_shapes
from faultscope.operators.detail import DETAIL_COLUMNS
from faultscope.operators.prepare import clean_log_rows
from faultscope.plans import models
from faultscope.plans import shared_sql as sql
from faultscope.sinks.datasets import Publication
from faultscope.sources.tables import SCHEMAS
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    INCIDENT_DAY,
    assert_matches_sql,
    assert_rows,
    index_by,
    make_df,
    log_row,
    run_sql,
)

pytestmark = pytest.mark.side_by_side

ROWS = sql.clean_rows("simple_log")
parametrize_datasets = pytest.mark.parametrize("data", ["sample", "odd", "empty"])


@parametrize_datasets
def test_latency_effects_satisfy_ridge_optimality_conditions(spark, data_dirs, data):
    _, cells = run_sql(
        f"""SELECT dc, instance, request_type, ln(sum(time_sum) / sum(request_count)) FROM {ROWS}
            WHERE status < 400 GROUP BY ALL HAVING sum(time_sum) > 0 AND sum(request_count) > 0""",
        data_dirs[data],
    )
    fit = index_by(
        models.latency_effects(spark, data_dirs[data]), "factor", "member_name"
    )

    residuals, cell_counts = Counter(), Counter()
    grand_mean = sum(cell[3] for cell in cells) / max(len(cells), 1)
    for *names, log_latency in cells:
        members = list(zip(("dc", "instance", "request_type"), names, strict=True))
        cell_counts.update(members)
        for member in members:
            residuals[member] += (
                log_latency - grand_mean - sum(fit[key].effect for key in members)
            )
    assert {member: row.cells for member, row in fit.items()} == cell_counts
    for member, row in fit.items():
        assert row.overall == pytest.approx(grand_mean)
        assert abs(residuals[member] - row.effect) <= 0.001 * (row.cells + 1)


@parametrize_datasets
def test_traffic_shapes_are_assigned_to_nearest_centroid(spark, data_dirs, data):
    result = models.traffic_shape_clusters(spark, data_dirs[data])
    assert_matches_sql(
        result.selectExpr(
            "instance", "requests", "posexplode(shape) AS (at_hour, share)"
        ).filter("share > 0"),
        f"""SELECT instance, sum(served) OVER (PARTITION BY instance)::BIGINT AS requests, at_hour,
                   served / requests AS share
            FROM (SELECT instance, hour(ts)::INT AS at_hour, sum(request_count) AS served
                  FROM {ROWS} WHERE request_count > 0 GROUP BY ALL) QUALIFY requests >= 1000""",
        data_dirs[data],
    )
    rows = result.collect()
    if data == "empty":
        return
    shapes = np.array([row.shape for row in rows])
    ids = np.array([row.cluster_id for row in rows])
    assert set(ids) == {0, 1, 2, 3}
    centroids = np.array([shapes[ids == cluster].mean(axis=0) for cluster in range(4)])
    for row, shape in zip(rows, shapes, strict=True):
        distances = ((shape - centroids) ** 2).sum(axis=1)
        assert row.peak_hour == shape.argmax()
        assert row.distance == pytest.approx(distances[row.cluster_id])
        assert row.distance <= distances.min() + 0.01
    if data == "sample":
        total_sum_of_squares = ((shapes - shapes.mean(axis=0)) ** 2).sum()
        assert sum(row.distance for row in rows) <= 0.65 * total_sum_of_squares


@pytest.mark.parametrize(
    ("side_hours", "clusters"), [([1, 2, 3, 4, 4], 4), ([1, 1, 1, 2], 2)]
)
def test_distinct_shapes_with_same_peak_hour_form_separate_clusters(
    spark, side_hours, clusters
):
    rows = [
        log_row(0, count, minute=60 * hour, instance=f"i{instance_id}")
        for instance_id, side_hour in enumerate(side_hours)
        for hour, count in ((0, 1000), (side_hour, 100))
    ]
    result = cluster_shapes(
        compute_traffic_shapes(clean_log_rows(make_df(spark, rows)))
    ).collect()
    assert len({row.cluster_id for row in result}) == clusters
    assert max(row.distance for row in result) < 1e-20


@parametrize_datasets
def test_forecast_covers_all_instances_and_beats_flat_baseline(spark, data_dirs, data):
    result = models.volume_forecast(spark, data_dirs[data])
    assert_matches_sql(
        result.drop("forecast"),
        f"""SELECT instance, log_date, coalesce(served, 0)::BIGINT AS actual, flat_forecast
            FROM (SELECT instance, max(latest_day) - unnest(range(7))::INT AS log_date,
                         sum(if(latest_day - log_date < 35, request_count, 0)) / 28 AS flat_forecast
                  FROM {ROWS} WHERE latest_day - log_date >= 7 GROUP BY instance)
            LEFT JOIN (SELECT instance, log_date, sum(request_count) AS served FROM {ROWS}
                       GROUP BY ALL) USING (instance, log_date)""",
        data_dirs[data],
    )
    rows = result.collect()
    assert all(0 <= row.forecast < float("inf") for row in rows)
    if data == "sample":
        baseline_error = sum(abs(row.flat_forecast - row.actual) for row in rows)
        assert (
            sum(abs(row.forecast - row.actual) for row in rows) <= 0.6 * baseline_error
        )


def test_forecast_ignores_held_out_week_and_past_incident(spark):
    daily_counts = [10, 20, 30, 40, 0, 0, 60]
    rows = [
        log_row(7 * week + day, daily_counts[day])
        for week in range(1, 9)
        for day in range(7)
    ]
    rows += [log_row(9, 5000), log_row(3, 777), log_row(400, instance="gone")]
    result = backtest_week(clean_log_rows(make_df(spark, rows)), INCIDENT_DAY.date())
    assert_rows(
        result.select("instance", "log_date", "forecast"),
        [
            (instance, INCIDENT_DAY.date() - timedelta(day), scale * daily_counts[day])
            for instance, scale in (("A", 1), ("gone", 0))
            for day in range(7)
        ],
    )


def test_joint_distance_is_null_for_log_without_errors(spark):
    log_df = make_df(
        spark, [log_row(day, 10 + day, time=day * day + 1) for day in range(9)]
    )
    clean_df = clean_log_rows(log_df)
    result = joint_outlier_scores(clean_df, INCIDENT_DAY.date()).select(
        "training_days", "distance"
    )
    assert_rows(result, [(7, None), (7, None)])


@pytest.mark.parametrize("data", ["sample", "empty"])
def test_classifier_ranks_held_out_reviews_and_reports_auc(
    spark, data_dirs, folder, data
):
    result = models.impact_classifier(spark, data_dirs[data], folder)
    assert_matches_sql(
        result.drop("impact_score"),
        """FROM impact_reviews WHERE instance IS NOT NULL
           QUALIFY review_day > max(review_day) OVER () - 14""",
        data_dirs[data],
    )
    reported_auc = Publication(spark, folder).notes["held_out_auc"]
    if data == "empty":
        assert reported_auc is None
        return
    rows = result.collect()
    pos, neg = (
        [r.impact_score for r in rows if r.impacted is label] for label in (True, False)
    )
    auc = np.mean([(a > b) + (a == b) / 2 for a in pos for b in neg])
    assert auc >= 0.75
    assert reported_auc == pytest.approx(auc, abs=1e-3)


def test_held_out_labels_and_future_traffic_do_not_leak_into_scores(
    spark, data_dirs, tmp_path
):
    tables = make_edge_case_tables()
    cutoff_day = INCIDENT_DAY.date() - timedelta(days=8)
    tables["impact_reviews"] = [
        (
            *review[:3],
            not review[3] if review[2] and review[2] >= cutoff_day else review[3],
        )
        for review in tables["impact_reviews"]
    ]
    tables["simple_log"].append(log_row(0, 9999, instance="a", status=500))
    before = index_by(models.impact_classifier(spark, data_dirs["odd"]), "review_id")
    after = index_by(
        models.impact_classifier(spark, write_tables(tmp_path, **tables)), "review_id"
    )

    assert before and before.keys() == after.keys()
    for review_id, row in before.items():
        assert 0 <= row.impact_score <= 1
        if (row.instance, row.review_day) != ("a", INCIDENT_DAY.date()):
            assert after[review_id].impact_score == pytest.approx(row.impact_score)


def test_finds_injected_root_causes_and_excludes_correlated_candidates(spark):
    rng = random.Random(0)
    series = []
    for instance_id in range(200):
        dc = f"d{instance_id // 40}"
        # Only the failing datacenter serves 'local', so that request type looks equally anomalous.
        for request_type in [
            "pay",
            "refund",
            "list",
            "view",
            "edit",
            *(["local"] if dc == "d0" else []),
        ]:
            affected = (
                dc == "d0"
                or request_type in ("pay", "refund")
                or 100 <= instance_id < 110
            )
            flagged = rng.random() < (0.95 if affected else 0.02)
            series.append((dc, f"i{instance_id}", request_type, int(flagged), True))
    schema = "dc string, instance string, request_type string, anomaly_adj int, total_in_stat boolean"
    customer_instances = [
        (f"i{n}", None, n // 10, f"Customer {n // 10}") for n in range(195)
    ]
    interfaces = [
        ("pay", "billing"),
        ("pay", "billing"),
        ("refund", "billing"),
        ("list", None),
    ]

    ranked_df = rank_root_causes(
        make_df(spark, series, schema).selectExpr(
            "*", *(f"0D {c}" for c in DETAIL_COLUMNS[2:-1])
        ),
        make_df(spark, customer_instances, SCHEMAS["customer_instances"]),
        make_df(
            spark, [("d0", "Site", None), (None, "Lost", None)], SCHEMAS["datacenters"]
        ),
        make_df(spark, interfaces, SCHEMAS["interfaces"]),
    )

    rows = ranked_df.sort("place").collect()
    assert [(row.cause_kind, row.cause, row.label) for row in rows] == [
        ("interface", "billing", None),
        ("datacenter", "d0", "Site"),
        ("customer", "10", "Customer 10"),
        ("unexplained", None, None),
    ]
    assert sum(row.explained for row in rows) == sum(row[3] for row in series)


def test_always_failing_request_type_is_chronic_rather_than_root_cause(spark, tmp_path):
    rows = [
        log_row(
            days_back,
            instance=f"i{n}",
            request_type=request_type,
            status=500 if fails else 200,
        )
        for n in range(30)
        for days_back in (0, 7)
        for request_type, fails in {
            "legacy": True,
            "pay": days_back == 0,
            "list": False,
            "view": False,
        }.items()
    ]
    ranked_df = models.root_cause_ranking(
        spark, write_tables(tmp_path, simple_log=rows)
    )
    assert_rows(
        ranked_df.select(
            "place", "cause_kind", "cause", "explained", "explained_share"
        ),
        [(1, "request_type", "pay", 30, 0.5), (2, "chronic", None, 30, 0.5)],
    )


@parametrize_datasets
def test_root_causes_account_for_each_flag_exactly_once(spark, data_dirs, data):
    query = (
        f"SELECT count(*) FROM {sql.both_details('dc, instance')} WHERE anomaly_adj = 1"
    )
    _, [(flagged_count,)] = run_sql(query, data_dirs[data])
    causes = index_by(
        models.root_cause_ranking(spark, data_dirs[data]), "cause_kind", "cause"
    ).values()
    assert sum(row.explained for row in causes) == flagged_count
    assert all(
        row.explained <= row.flagged <= row.series for row in causes if row.cause
    )
