import math
import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from faultscope.llm.decision_diagram import DecisionDiagram
from faultscope.llm.filter_audit import audit_filters, with_duplicate_flag
from faultscope.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    run_sql,
    sample_dir,
    table,
    write_corpus,
)


def apply_filters_in_order(counts, order):
    path = []
    for bit in order:
        removed = sum(count for mask, count in counts.items() if mask >> bit & 1)
        counts = {mask: count for mask, count in counts.items() if not mask >> bit & 1}
        path.append((bit, (sum(counts.values()),), (removed,)))
    return path


@pytest.mark.parametrize("filters", range(1, 7))
def test_swaps_visit_each_permutation_once(filters):
    rng = random.Random(filters)
    counts = {rng.randrange(2**filters): rng.randint(1, 3) for _ in range(2**filters)}
    diagram = DecisionDiagram(
        {mask: [count] for mask, count in counts.items()}, filters
    )
    paths = list(diagram.paths_of_all_orders())
    assert len(paths) == math.factorial(filters)
    assert sorted(paths) == [
        apply_filters_in_order(counts, o) for o in permutations(range(filters))
    ]


def test_swaps_preserve_shared_subdiagrams():
    diagram = DecisionDiagram(
        {mask: [1 + mask.bit_count() % 2] for mask in range(32)}, 5
    )
    for _ in diagram.paths_of_all_orders():
        assert [len(level) for level in diagram.levels] == [1, 2, 2, 2, 2, 2]


def test_diagram_width_is_bounded_by_mask_count_in_any_order():
    rng = random.Random(0)
    counts = {rng.getrandbits(40) & rng.getrandbits(40): n + 1 for n in range(50)}
    diagram = DecisionDiagram({mask: [count] for mask, count in counts.items()}, 40)
    orders = [rng.sample(range(40), 40) for _ in range(5)]
    for order, path in zip(orders, diagram.paths_of(orders), strict=True):
        assert path == apply_filters_in_order(counts, order)
        assert max(map(len, diagram.levels)) <= len(counts) + 1


@pytest.mark.side_by_side
def test_explicit_orders_of_seventy_filters_match_sequential_filtering(spark):
    ids, rng = set(range(500)), random.Random(1)
    failing = {str(d): {n for n in ids if n % d == 0} for d in range(5, 75)}
    orders = [rng.sample(list(failing), 70) for _ in range(3)]
    steps, totals = [], Counter()
    for order in orders:
        remaining = ids
        for step, name in enumerate(order, 1):
            removed = len(remaining & failing[name])
            remaining = remaining - failing[name]
            exclusive = failing[name].difference(
                *(failing[other] for other in order if other != name)
            )
            counts = (
                len(remaining),
                removed,
                len(failing[name]) - removed,
                len(exclusive),
            )
            steps.append((name, ("s", " ".join(order), step, *counts)))
            totals[name] += removed

    docs = spark.range(500).withColumn("source", F.lit("s"))
    failures = {name: F.expr(f"id % {name} = 0") for name in failing}
    audit = audit_filters(docs, failures, separator=" ", orders=orders + orders[:1])
    assert sorted(audit.collect()) == sorted(
        (*row, totals[name]) for name, row in steps
    )
    with pytest.raises(ValueError, match="once"):
        audit_filters(docs, failures, orders=[orders[0][1:]])


@pytest.mark.side_by_side
def test_two_filter_audit_handles_nulls_and_column_name_collisions(spark):
    rows = [(None, True, True, True)] * 2 + [
        ("", True, None, None),
        ("", False, False, True),
    ]
    docs = table(
        spark, rows, "source string, mask boolean, weight boolean, part boolean"
    )
    failures = {"short": docs.mask, "rude": docs.weight}
    audit = audit_filters(docs, failures, losses={"good": F.col("part")}, separator=">")
    assert sorted(audit.collect()) == [
        ("", "rude>short", 1, 2, 2, 0, 0, 2, 2),
        ("", "rude>short", 2, 1, 1, 2, 1, 0, 4),
        ("", "short>rude", 1, 1, 3, 0, 1, 2, 4),
        ("", "short>rude", 2, 1, 0, 2, 0, 0, 2),
    ]


@pytest.mark.side_by_side
def test_flags_duplicate_only_when_smaller_id_has_same_text(spark):
    rows = [(2, "a", False), (2, "a", False), (3, "a", True), (None, "a", False)]
    rows += [(5, None, False), (6, None, True), (None, "b", False)]
    docs = table(spark, rows, "doc_id int, text string, expected boolean")
    flagged = with_duplicate_flag(
        docs.withColumn("is_repeat", F.lit("x")), "text"
    ).collect()
    assert len(flagged) == len(rows) and all(
        row.is_repeat == row.expected for row in flagged
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_audit_matches_reference_sql_for_all_filter_orders(spark, tmp_path, data):
    distinct = [f"w{n}" for n in range(100)]
    boundary_cases = [distinct[:49], distinct[:50], distinct[:64] + ["w0"] * 36]
    boundary_cases += [
        distinct[:65] + ["w0"] * 35,
        ["A" + "é" * 19],
        ["A" + "é" * 18],
        ["a|b"],
    ]
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, boundary_cases), prose(1, 50_000)] * 2
    docs = [
        (n, text, None, [None, "", "s"][n % 3], None) for n, text in enumerate(texts)
    ]
    docs += [docs[4], (None, "a", None, "s", None)]
    labels = [(n, [1, 0, None][n % 3], [1, None][n % 2]) for n in range(5, 50)]
    tables = {"documents": docs, "labels": labels} if data == "odd" else {}
    corpus_dir = sample_dir() if data == "sample" else write_corpus(tmp_path, **tables)
    rows = sorted(filter_interactions(spark, corpus_dir).collect())
    assert rows == sorted(run_sql(FILTER_INTERACTIONS_SQL, corpus_dir))
    assert len(rows) == 600 * {"sample": 20, "odd": 2, "empty": 0}[data]
