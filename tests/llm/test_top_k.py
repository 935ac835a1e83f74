import math

import numpy as np
import pytest

from faultscope.llm.cover_tree import SCALE_FACTOR, CoverTree, DualTreeSearch
from faultscope.llm.queries import BEST_MATCHES_SQL, best_matches
from faultscope.llm.top_k import plan_search, quantize, top_inner_products
from tests.llm.support import run_sql, sample_dir, table

SCHEMA = "vec_id bigint, embedding array<bigint>"


def make_point_sets():
    rng = np.random.default_rng(3)
    centres = rng.integers(-1000, 1000, (30, 8))
    return {
        "clustered": centres[rng.integers(0, 30, 3000)]
        + rng.integers(-20, 20, (3000, 8)),
        "spread": rng.integers(-100, 100, (1500, 64)),
        "tied": rng.integers(-1, 2, (1500, 3)),
        "equal": np.ones((700, 4), int),
        "beyond_doubles": 2**29 + rng.integers(0, 3, (300, 4)),
    }


def brute_force_top_k(points, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = enumerate((points @ points[query_id]).tolist())
        ranked = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return rows


@pytest.mark.parametrize("name", make_point_sets())
def test_dual_tree_search_matches_brute_force(name):
    points = make_point_sets()[name]
    ids = np.arange(len(points))
    query_tree = CoverTree.build(ids[::7], points[::7], 8)
    data_tree = CoverTree.build(ids, points, 16)
    search = DualTreeSearch(
        query_tree, CoverTree.from_bytes(data_tree.to_bytes()), 5, skip_own_id=True
    )
    expected = [
        (q, vec_id, score)
        for q, _, vec_id, score in brute_force_top_k(points, ids[::7], 5)
    ]
    assert sorted(zip(*search.run())) == sorted(expected)
    if name == "clustered":
        assert search.scored < 0.2 * len(query_tree.ids) * len(points)


def test_cover_tree_satisfies_covering_and_separation_invariants():
    points = make_point_sets()["clustered"]
    tree = CoverTree.build(np.arange(len(points)), points, 16)
    coords = tree.points.astype(float)
    assert (coords == points[tree.ids]).all()
    for node, radius in enumerate(tree.radii):
        node_coords = coords[slice(*tree.spans[node])]
        assert np.linalg.norm(
            node_coords - coords[tree.centres[node]], axis=1
        ).max() == pytest.approx(radius)
        children = tree.children(np.array([node]))
        centres = coords[tree.centres[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert (tree.radii[children] <= radius / SCALE_FACTOR + 1e-9).all()
        assert (distances > radius / SCALE_FACTOR - 1e-9).all()


def test_top_score_overflow_raises():
    tree = CoverTree.build(np.arange(2), np.full((2, 4), 2**40))
    with pytest.raises(OverflowError):
        DualTreeSearch(tree, tree, 1, skip_own_id=True).run()


@pytest.mark.side_by_side
def test_ranks_large_norm_vectors_unless_top_k_scores_overflow(spark):
    vectors = [[256 * 20_000_000, 256], [256, 256], [128, 256], [-(2**60), 0]]
    df = table(spark, list(enumerate(vectors)), SCHEMA)
    top_k_df = top_inner_products(df.filter("vec_id = 0"), df, 2)
    assert sorted(top_k_df.collect()) == brute_force_top_k(
        np.array(vectors, object), [0], 2
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_inner_products(df.filter("vec_id = 0"), df, 3).collect()


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["clustered", "equal"])
def test_prunes_most_clustered_block_pairs_and_partitions_identical_vectors(
    spark, name
):
    points = make_point_sets()[name]
    df = table(spark, list(enumerate(points.tolist())), SCHEMA)
    queries = df.filter("vec_id % 10 = 0")
    block_sizes = {"query_block": 15, "data_block": 100}
    plan = plan_search(queries, df, 5, **block_sizes)
    assert plan.data_trees.count() == len(points) / 100
    assert plan.pruned > 3 * plan.meetings if name == "clustered" else plan.pruned == 0
    top_k_df = top_inner_products(queries, df, 5, **block_sizes)
    assert sorted(top_k_df.collect()) == brute_force_top_k(
        points, range(0, len(points), 10), 5
    )


@pytest.mark.side_by_side
def test_merges_block_results_into_global_ranking(spark):
    points = make_point_sets()["tied"]
    df = table(spark, list(enumerate(points.tolist())), SCHEMA)
    queries = df.filter("vec_id % 10 = 0")
    top_k_df = top_inner_products(queries, df, 4, query_block=40, data_block=300)
    assert sorted(top_k_df.collect()) == brute_force_top_k(
        points, range(0, len(points), 10), 4
    )


@pytest.mark.side_by_side
def test_handles_edge_case_vectors_and_column_name_collisions(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    vectors = [[1.0, 0.5], *invalid_vectors, [-0.3], [], [1.0] * 3]
    rows = [
        (n, vector, "x")
        for n, vector in [*enumerate(vectors), (5, [-0.3]), (None, [9.0])]
    ]
    df = table(spark, rows, "vec_id int, embedding array<float>, score string")
    df = df.withColumn("embedding", quantize(df.embedding, 2))
    top_k_df = top_inner_products(df.filter("vec_id < 2"), df, 5)
    assert sorted(top_k_df.collect()) == [(0, 1, 7, 6), (0, 2, 6, 0), (0, 3, 5, -2)]


@pytest.mark.side_by_side
def test_handles_empty_inputs_and_self_matches(spark):
    df = table(spark, [(1, [2, 3])], SCHEMA)
    assert top_inner_products(df, df.limit(0), 3).collect() == []
    assert top_inner_products(df.limit(0), df, 3).collect() == []
    assert top_inner_products(df, df, 3).collect() == []
    assert top_inner_products(df, df, 3, skip_own_id=False).collect() == [(1, 1, 1, 13)]


@pytest.mark.side_by_side
def test_sample_data_results_match_reference_sql(spark):
    expected = run_sql(BEST_MATCHES_SQL, sample_dir())
    assert sorted(best_matches(spark, sample_dir()).collect()) == sorted(expected)
