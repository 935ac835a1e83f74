from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import batched

import pytest

from faultscope.llm.merkle import build_manifest, extend_manifest, folded_root
from faultscope.llm.queries import MANIFEST_FIELDS, verify_documents
from faultscope.llm.ranking import with_group_index
from faultscope.llm.tables import read_corpus
from faultscope.llm.witnesses import Frontier, Step, Subtree, build_tree
from tests.llm.support import EDGE_CASE_TEXTS, run_sql, sample_dir, table

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(fields):
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def reference_tree(leaves, arity):
    """Build a Merkle tree bottom-up; return the root and each leaf's (left, right) sibling path."""
    nodes = leaves
    witnesses = [[] for _ in leaves]
    stride = 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, witness in enumerate(witnesses):
            parent, pos = divmod(leaf_index // stride, arity)
            witness.append(
                ("".join(groups[parent][:pos]), "".join(groups[parent][pos + 1 :]))
            )
        nodes = [digest(*group) for group in groups]
        stride = stride * arity
    return nodes[0], witnesses


def reference_manifest(records, arity=16):
    """Return (id, leaf, subroot, root, witness) per record. Records start with id and source."""
    sources = sorted(
        {r[1] for r in records}, key=lambda s: (s is not None, (s or "").encode())
    )
    groups = [
        sorted(
            (r[0] is not None, r[0], reference_leaf_hash(r))
            for r in records
            if r[1] == source
        )
        for source in sources
    ]
    trees = [reference_tree([leaf for *_, leaf in group], arity) for group in groups]
    root, source_paths = reference_tree([subroot for subroot, _ in trees], arity)
    return [
        (doc_id, leaf, subroot, root, (*witness, *source_path))
        for group, (subroot, witnesses), source_path in zip(
            groups, trees, source_paths, strict=True
        )
        for (_, doc_id, leaf), witness in zip(group, witnesses, strict=True)
    ]


def make_records(ids_by_source, text="t"):
    return [
        (n, source, "x", 1, text) for source, ids in ids_by_source.items() for n in ids
    ]


def collect_entries(manifest):
    return Counter(
        (*row[:4], tuple(map(tuple, row.witness))) for row in manifest.entries.collect()
    )


@pytest.mark.parametrize("arity", [2, 3, 16])
@pytest.mark.parametrize("count", [1, 2, 3, 9, 16, 17, 255, 256, 257, 273])
def test_incremental_tree_matches_bottom_up_reference(arity, count):
    leaves = [digest(str(n)) for n in range(count)]
    root, witnesses = build_tree(leaves, arity, least_height=0, witnessed=True)
    steps = [[(step.left, step.right) for step in witness] for witness in witnesses]
    assert (root, steps) == reference_tree(leaves, arity)


def test_append_extends_witness_and_rejects_unaligned_subtrees():
    frontier, witness = Frontier(arity=3), []
    frontier.append(Subtree("a", [witness]))
    frontier.append(Subtree("b", []))
    assert witness == [Step("", "b")]
    with pytest.raises(ValueError, match="open lower run"):
        frontier.append(Subtree("block", []), height=1)
    frontier.append(Subtree("c", []))
    frontier.append(Subtree("block", []), height=1)
    assert witness == [Step("", "bc"), Step("", "block")]
    assert frontier.close().digest == digest(digest("abc"), "block")


@pytest.mark.side_by_side
@pytest.mark.parametrize(("arity", "block_height"), [(2, 2), (3, 1), (16, 1)])
def test_merges_block_roots_across_multiple_levels(spark, arity, block_height):
    sizes = {f"s{size}": size for size in [*range(1, 19), 27, 28, 65]}
    records = [
        (7 * n - 20, name, "x", n, "t")
        for name, size in sizes.items()
        for n in range(size)
    ]
    docs = table(spark, records[::-1], SCHEMA)
    manifest = build_manifest(
        docs, MANIFEST_FIELDS, arity=arity, block_height=block_height
    )
    assert collect_entries(manifest) == Counter(reference_manifest(records, arity))
    assert dict(manifest.sources.select("source", "records").collect()) == sizes


@pytest.mark.side_by_side
def test_incremental_inserts_at_any_position_match_full_rebuild(spark):
    # Blocks hold four leaves. Each source lists its initial ids, then two incremental batches.
    batches_by_source = {
        "appended": (range(10), [10, 11, 12], range(13, 40)),
        "full": (range(16), [], [16]),
        "filled": (range(3), [3], [4]),
        "lone": ([5], [6], []),
        "untouched": (range(6), [], []),
        "inserted": (range(0, 40, 2), [17], [-1]),
        "tied": (range(8), [3], [7, 7]),
        "nameless": ([None] * 5, [1], [None]),
        "new": ([], range(5), [2]),
        None: (range(9), [9], [10]),
    }
    initial, *increments = (
        make_records(
            {source: ids[step] for source, ids in batches_by_source.items()},
            f"text {step}",
        )
        for step in range(3)
    )
    manifest = build_manifest(
        table(spark, initial, SCHEMA), MANIFEST_FIELDS, arity=2, block_height=2
    )
    records = initial
    for batch in increments:
        manifest, records = (
            extend_manifest(manifest, table(spark, batch, SCHEMA)),
            records + batch,
        )
    assert collect_entries(manifest) == Counter(reference_manifest(records, 2))
    sizes = manifest.sources.select("source", "records").collect()
    assert dict(sizes) == Counter(record[1] for record in records)


@pytest.mark.side_by_side
def test_root_after_append_requires_only_leaves_of_partial_blocks(spark):
    initial = make_records({"a": range(35), "b": range(20)})
    added = make_records({"a": range(35, 50), "c": [1]})
    manifest = build_manifest(
        table(spark, initial, SCHEMA), MANIFEST_FIELDS, block_height=1
    )
    pruned = replace(
        manifest, leaves=manifest.leaves.filter("tree.source = 'a' AND place >= 32")
    )
    extended = extend_manifest(pruned, table(spark, added, SCHEMA))
    assert extended.root == reference_manifest(initial + added)[0][3]


@pytest.mark.side_by_side
def test_extending_with_empty_batch_is_noop(spark):
    records = make_records({"a": range(5), "b": [1]})
    manifest = build_manifest(table(spark, records, SCHEMA), MANIFEST_FIELDS)
    extended = extend_manifest(manifest, table(spark, [], SCHEMA))
    assert collect_entries(extended) == Counter(reference_manifest(records))


@pytest.mark.side_by_side
def test_handles_edge_case_records_and_column_name_collisions(spark):
    sources = [None, "", "Z", "a", "￿", "😀"]
    texts = [*EDGE_CASE_TEXTS, "-", "long " * 200_000]
    records = [(n // 2, sources[n % 6], None, -n, text) for n, text in enumerate(texts)]
    records += [
        (None,) * 5,
        (None,) * 5,
        (0, None, "shares an id", None, ""),
        records[3],
    ]
    colliding_cols = (
        f"'x' AS {name}"
        for name in ("leaf", "root", "tree", "digest", "place", "record")
    )
    docs = table(spark, records, SCHEMA).selectExpr("*", *colliding_cols)
    manifest = build_manifest(docs, MANIFEST_FIELDS, keep=["leaf"])
    assert collect_entries(manifest) == Counter(reference_manifest(records))
    recomputed_roots = manifest.entries.select(
        folded_root("leaf", "witness")
    ).distinct()
    assert recomputed_roots.collect() == [(manifest.root,)]


@pytest.mark.side_by_side
def test_root_is_leaf_hash_for_single_record_and_none_for_empty_input(spark):
    record = (1, "s", "en", 1, "é")
    docs = table(spark, [record], SCHEMA)
    leaf = digest("1:1", "1:s", "2:en", "1:1", "2:é")
    assert verify_documents(docs, "text").collect() == [
        (1, *[leaf] * 3, digest(), leaf, True)
    ]
    empty = build_manifest(docs.limit(0), MANIFEST_FIELDS)
    assert (empty.root, empty.sources.collect(), empty.entries.collect()) == (
        None,
        [],
        [],
    )


@pytest.mark.side_by_side
def test_only_modified_sample_texts_fail_verification(spark):
    # Simulate corruption by appending a character to every seventh text.
    docs = read_corpus(spark, sample_dir(), "documents")
    docs = docs.selectExpr("*", "if(doc_id % 7 = 0, text || '!', text) AS received")
    records = run_sql(
        f"SELECT {', '.join(MANIFEST_FIELDS)} FROM documents", sample_dir()
    )
    expected = [
        (*entry, digest(*map("".join, witness)), entry[0] % 7 != 0)
        for *entry, witness in reference_manifest(records)
    ]
    results = verify_documents(docs, "received").drop("folded_root")
    assert sorted(results.collect()) == sorted(expected)


@pytest.mark.side_by_side
def test_group_index_is_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 900, 1, 3).selectExpr(
        "id", "if(id % 3 = 0, id % 2, NULL) AS own"
    )
    indexed_rows = with_group_index(df, "own", df.id.desc()).collect()
    for group in (None, 0, 1):
        members = sorted(
            (row for row in indexed_rows if row.own == group), reverse=True
        )
        assert [row.place for row in members] == list(range(len(members)))
        assert {row.width for row in members} == {len(members)}
