"""All records in this module, including the modified copies, are synthetic test data."""

from collections import Counter
from dataclasses import replace

import pytest

from faultscope.llm.merkle import build_manifest, extend_manifest
from faultscope.llm.queries import MANIFEST_FIELDS
from faultscope.llm.releases import (
    reconcile_with_manifest,
    load_manifest,
    publish_manifest,
)
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.llm.test_merkle import SCHEMA, collect_entries, reference_manifest
from tests.support import stopped_at_commit

pytestmark = pytest.mark.side_by_side

RECORDS = [
    (2 * n, [None, "a"][n % 2], None, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)
]


def test_incremental_manifest_matches_full_rebuild(spark, folder):
    initial = build_manifest(table(spark, RECORDS, SCHEMA), MANIFEST_FIELDS, arity=3)
    publish_manifest(initial, folder)
    new_rows = [
        (3, "a", "x", 1, "between"),
        (99, None, "x", 1, "after"),
        (1, "new", None, None, None),
    ]
    new_rows.append(RECORDS[2])
    extended = extend_manifest(
        load_manifest(spark, folder), table(spark, new_rows, SCHEMA)
    )

    with stopped_at_commit(folder, 1):
        publish_manifest(extended, folder)
    assert collect_entries(load_manifest(spark, folder)) == Counter(
        reference_manifest(RECORDS, 3)
    )
    publish_manifest(extended, folder)
    reloaded = load_manifest(spark, folder)
    assert collect_entries(reloaded) == Counter(
        reference_manifest(RECORDS + new_rows, 3)
    )
    assert (reloaded.root, reloaded.recipe) == (extended.root, initial.recipe)


def test_release_with_omitted_record_fails_root_verification(spark, folder):
    manifest = build_manifest(table(spark, RECORDS, SCHEMA), MANIFEST_FIELDS)
    publish_manifest(manifest, folder)
    assert load_manifest(spark, folder, manifest.root).leaves.count() == len(RECORDS)
    publish_manifest(
        replace(manifest, leaves=manifest.leaves.filter("record.doc_id != 4")), folder
    )
    with pytest.raises(ValueError, match=f"not {manifest.root}"):
        load_manifest(spark, folder, manifest.root)


def test_reconciliation_reports_all_differences(spark):
    def make_records_df(*texts_by_id):
        rows = [(doc_id, "s", None, None, text) for doc_id, text in texts_by_id]
        conflicting_columns = (
            f"0 AS {name}" for name in ("id", "side", "found", "digest", "finding")
        )
        return table(spark, rows, SCHEMA).selectExpr("*", *conflicting_columns)

    long_text = "long " * 200_000
    shared_rows = [
        (None, "n"),
        (0, None),
        (4, "twice"),
        (5, "once"),
        (6, "same"),
        (6, "same"),
    ]
    source_df = make_records_df(*shared_rows, (1, long_text), (2, "lost"), (7, None))
    manifest = build_manifest(source_df, MANIFEST_FIELDS, keep=["doc_id", "found"])
    copy_df = make_records_df(
        *shared_rows,
        (1, f"{long_text}!"),
        (3, "new"),
        (5, "once"),
        (7, ""),
        (4, "Twice"),
    )
    assert {
        doc_id: rest
        for doc_id, *rest in reconcile_with_manifest(manifest, copy_df).collect()
    } == {
        None: [1, 1, 1, "intact"],
        0: [1, 1, 1, "intact"],
        1: [1, 1, 0, "altered"],
        2: [1, 0, 0, "missing"],
        3: [0, 1, 0, "unlisted"],
        4: [1, 2, 1, "unlisted"],
        5: [1, 2, 1, "unlisted"],
        6: [2, 2, 2, "intact"],
        7: [1, 1, 0, "altered"],
    }
    empty_copy_report = reconcile_with_manifest(
        manifest, copy_df.drop("found").limit(0)
    )
    assert {row.finding for row in empty_copy_report.collect()} == {"missing"}


def test_empty_release_can_be_reconciled_and_extended(spark, folder):
    empty_df = table(spark, [], SCHEMA)
    publish_manifest(build_manifest(empty_df, MANIFEST_FIELDS), folder)
    manifest = load_manifest(spark, folder)
    assert (manifest.root, reconcile_with_manifest(manifest, empty_df).collect()) == (
        None,
        [],
    )
    extended = extend_manifest(manifest, table(spark, RECORDS, SCHEMA))
    assert collect_entries(extended) == Counter(reference_manifest(RECORDS))
