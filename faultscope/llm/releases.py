"""Publish a dataset's manifest and reconcile copies of the dataset against it.

A Merkle proof shows that one record belongs to a root, but not that a copy is complete. That
requires all the leaves, so a release stores them alongside the proofs.
"""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.arithmetic import named, sum_columns
from faultscope.llm.merkle import Manifest, ManifestSpec, build_manifest_from_leaves
from faultscope.operators.combine import union_with_label
from faultscope.sinks.datasets import Publication, publish

_DATASETS = ("sources", "entries", "leaves", "blocks")
_FINDING_SQL = """CASE WHEN matching < least(listed, found) THEN 'altered'
                   WHEN found < listed THEN 'missing' WHEN found > listed THEN 'unlisted'
                   ELSE 'intact' END AS finding"""


def publish_manifest(manifest: Manifest, path: str) -> Publication:
    """Atomically publish a manifest as the current release in ``path``."""
    datasets = {name: getattr(manifest, name) for name in _DATASETS}
    return publish(datasets, path, root=manifest.root, recipe=asdict(manifest.recipe))


def load_manifest(
    spark: SparkSession, path: str, trusted_root: str | None = None
) -> Manifest:
    """Read the current release in ``path``.

    Anyone who can tamper with a dataset may be able to alter its manifest too. Given an
    independently obtained ``trusted_root``, only the release's leaves are read, and they are
    rejected unless their recomputed Merkle root matches it.
    """
    publication = Publication(spark, path)
    spec = ManifestSpec(**publication.notes["recipe"])
    if trusted_root is None:
        return Manifest(
            publication.notes["root"], *map(publication.read, _DATASETS), spec
        )
    manifest = build_manifest_from_leaves(publication.read("leaves"), spec)
    if manifest.root != trusted_root:
        raise ValueError(
            f"the leaves in {path} have the root {manifest.root}, not {trusted_root}"
        )
    return manifest


def reconcile_with_manifest(manifest: Manifest, records: DataFrame) -> DataFrame:
    """Return a ``finding`` for each id in the manifest or in ``records``, the copy to check.

    ``listed`` and ``found`` count the id's records in the manifest and the copy, and ``matching``
    counts those with the same source and leaf digest. The finding is 'altered' if both sides have
    an unmatched record, 'missing' if only the manifest does, 'unlisted' if only the copy does, and
    otherwise 'intact'. A duplicate row must therefore occur exactly as often as in the manifest.

    Null is treated like any other id, two empty inputs produce no rows, and only the columns in the
    manifest spec are read. Full texts are hashed before the shuffle and their digests are counted
    map-side, so an id with many records does not become a hot key.
    """
    id_col = manifest.recipe.id_col
    sides = {
        "listed": manifest.leaves,
        "found": replace(manifest.recipe, keep=()).leaves(records),
    }
    key_cols = (F.col("record")[id_col].alias("id"), "tree", "digest")
    leaves = union_with_label(
        {side: df.select(*key_cols) for side, df in sides.items()}, "side"
    )
    count_exprs = named(**{side: f"count_if(side = '{side}')" for side in sides})
    by_id = leaves.groupBy("id", "tree", "digest").agg(*count_exprs).groupBy("id")
    by_id = by_id.agg(*sum_columns(*sides, matching="least(listed, found)"))
    return by_id.selectExpr("*", _FINDING_SQL).withColumnRenamed("id", id_col)
