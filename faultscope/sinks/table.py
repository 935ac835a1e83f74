"""Parquet tables with atomic batch commits."""

from collections import defaultdict, deque
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.runtime import repartition_by_key_range, run_concurrently
from faultscope.sinks.commits import Commit, Folder

# Maximum number of folders per partition before an append compacts the smaller ones.
MAX_FOLDERS = 8
# Number of commits a reader can lag behind before the folders in its snapshot can expire.
RETAINED_VERSIONS = 4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maps each partition to some or all of the write folders that contain its rows.
_Layout = dict[str, list[str]]
_Notes = Mapping[str, Any] | Callable[[], Mapping[str, Any]] | None


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase within each source."""

    source: str
    number: int = 0


class StoredTable:
    """A partitioned Parquet table whose latest commit lists its folders and applied batches.

    Rows and their batch ID are committed atomically, so an interrupted job cannot lose or
    duplicate them. Only one job may write to a table at a time. Partition values must be dates,
    integers or plain words. A partition is identified by its path, e.g. ``log_date=2024-03-12``.

    ``fold`` merges partial aggregates into one row per key. When it is set, an append is a
    merge-on-read upsert: only new rows are written, and they are merged on read and on compaction.
    Tables with nearly as many keys as rows should also pass the ``keys`` that ``fold`` groups by.
    Rows are then shuffled before merging, so the same task merges and writes each key range.

    A folder expires ``kept_versions`` commits after it is superseded, and is deleted if this
    instance wrote it. Folders from earlier runs are never deleted; use
    :func:`list_expired_folders` to find them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] | None = None,
        kept_versions: int = RETAINED_VERSIONS,
        sort_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._empty = spark.createDataFrame([], schema).limit(0)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._fold = fold
        self._keys = (
            list(dict.fromkeys([*partition_by, *sort_by, *keys])) if keys else []
        )
        self._kept_versions = kept_versions
        self._superseded: deque[list[str]] = deque()

    def partition(self, *values: object) -> str:
        """Build the partition name for the given partition column values."""
        return "/".join(
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(self._partition_by, values, strict=True)
        )

    def partitions(self) -> list[str]:
        """List the stored partitions, sorted by name."""
        return sorted(_get_layout(self._folder.last_commit()))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names for the rows in ``df``."""
        distinct_df = df.select(self._partition_by).distinct()
        return {
            name for (name,) in distinct_df.select(self._partition_name()).collect()
        }

    def within(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter ``df`` to the rows that belong to ``partitions``."""
        return df.filter(self._partition_name().isin(*partitions))

    def size(self, partition: str) -> int:
        """Return the size of a partition in bytes."""
        write_dirs = _get_layout(self._folder.last_commit()).get(partition, [])
        return sum(
            self._folder.size(f"{write_dir}/{partition}") for write_dir in write_dirs
        )

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return _is_batch_applied(self._folder.last_commit(), batch)

    def notes(self) -> dict[str, Any]:
        """Return the metadata that writers have committed, with the latest value for each key."""
        return self._folder.last_commit().content.get("notes", {})

    def read(
        self,
        partitions: Collection[str] | None = None,
        folded: bool = True,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``; later commits are not visible.

        Callers that aggregate the rows anyway can pass ``folded=False`` to skip the merge. ``only``
        filters before the merge to avoid needless work, and must keep all or none of a key's rows.
        """
        layout = _get_layout(self._folder.last_commit(), partitions)
        only = only or (lambda df: df)
        fragmented = {name: dirs for name, dirs in layout.items() if len(dirs) > 1}
        if not (fragmented and folded and self._fold):
            return only(self._scan(layout))
        compacted = {
            name: dirs for name, dirs in layout.items() if name not in fragmented
        }
        unmerged_df = only(self._scan(fragmented))
        if self._keys:
            unmerged_df = unmerged_df.repartition(*self._keys)
        return only(self._scan(compacted)).unionByName(self._folded(unmerged_df))

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows, then compact any partition with more than ``MAX_FOLDERS`` folders."""
        self._write(self._folder.last_commit(), df, {}, batch, notes)
        self.compact(MAX_FOLDERS)

    def replace(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        partitions: Collection[str] | None = None,
        notes: _Notes = None,
    ) -> None:
        """Overwrite the table, or only the given ``partitions``, with ``df``.

        If computing ``notes`` needs Spark jobs, pass a callable to run concurrently with the write.
        """
        last_commit = self._folder.last_commit()
        self._write(last_commit, df, _get_layout(last_commit, partitions), batch, notes)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose keys are not in the table yet. A key must never change partition."""
        if self.partitions():
            df = df.join(self.read(self.partitions_of(df)), list(keys), "left_anti")
        self.append(df)

    def compact(self, max_folders: int = 1) -> None:
        """Merge the smaller folders of each partition that has more than ``max_folders``.

        A large folder is rewritten only once the smaller ones add up to its size. This limits write
        amplification: small batches of late rows do not repeatedly rewrite a whole day.
        """
        last_commit = self._folder.last_commit()
        to_compact = {}
        for partition, write_dirs in _get_layout(last_commit).items():
            if len(write_dirs) > max_folders:
                by_size = sorted(
                    (self._folder.size(f"{d}/{partition}"), d) for d in write_dirs
                )
                sizes, count = [size for size, _ in by_size], len(
                    write_dirs
                ) - max_folders // 2
                while count < len(sizes) and sizes[count] <= sum(sizes[:count]):
                    count += 1
                to_compact[partition] = [write_dir for _, write_dir in by_size[:count]]
        if to_compact:
            self._write(last_commit, self._scan(to_compact), to_compact)

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit. Call only while no job is writing."""
        referenced = set(self._paths(_get_layout(self._folder.last_commit())))
        return [
            path
            for path in self._paths(self._written("write=*"))
            if path not in referenced
        ]

    def _written(self, write_dir: str) -> _Layout:
        """Return the on-disk layout of ``write_dir``, which may be a glob."""
        layout = {}
        for path in self._folder.find(write_dir + "/*=*" * len(self._partition_by)):
            name, _, partition = path.partition("/")
            layout.setdefault(partition, []).append(name)
        return layout

    def _paths(self, layout: _Layout) -> list[str]:
        return [
            f"{self._folder.path}/{d}/{name}" for name in layout for d in layout[name]
        ]

    def _partition_name(self) -> Column:
        segments = (
            F.expr(f"'{column}=' || coalesce(string({column}), '{_NULL_PARTITION}')")
            for column in self._partition_by
        )
        return F.concat_ws("/", *segments)

    def _scan(self, layout: _Layout) -> DataFrame:
        if not layout:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*self._paths(layout)).selectExpr(*self._empty.columns)

    def _folded(self, df: DataFrame) -> DataFrame:
        return (self._fold(df) if self._fold else df).selectExpr(*self._empty.columns)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Merge, repartition and sort rows for writing."""
        if self._keys:
            return self._folded(
                repartition_by_key_range(df, self._keys)
            ).sortWithinPartitions(*self._keys)
        df = self._folded(df)
        if self._partition_by:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", *self._partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        return df

    def _write(
        self,
        last_commit: Commit,
        df: DataFrame,
        replaced: _Layout,
        batch: BatchId | None = None,
        notes: _Notes = None,
    ) -> None:
        """Write ``df`` and commit it in place of the ``replaced`` folders."""
        if batch and _is_batch_applied(last_commit, batch):
            return
        df = self._laid_out(df)
        write_dir = self._folder.new_subfolder(f"write=v{last_commit.number + 1}")
        save = partial(
            df.write.partitionBy(self._partition_by).parquet, f"{self.path}/{write_dir}"
        )
        if callable(notes):
            _, notes = run_concurrently(self._spark, save, notes)
        else:
            save()

        layout = self._written(write_dir)
        for partition, write_dirs in _get_layout(last_commit).items():
            if retained := [
                d for d in write_dirs if d not in replaced.get(partition, ())
            ]:
                layout[partition] = retained + layout.get(partition, [])
        content = {
            "partitions": layout,
            "kept_versions": self._kept_versions,
            "applied": last_commit.content.get("applied", {})
            | dict([batch] if batch else []),
            "notes": last_commit.content.get("notes", {}) | dict(notes or {}),
        }
        self._folder.commit(last_commit, content)
        self._expire(write_dir, replaced, layout)

    def _expire(self, write_dir: str, replaced: _Layout, layout: _Layout) -> None:
        """Record the folders a commit superseded, and delete expired ones this instance wrote."""
        in_use = {name for write_dirs in layout.values() for name in write_dirs}
        obsolete = {
            f"{d}/{name}" if d in in_use else d
            for name in replaced
            for d in replaced[name]
        }
        self._superseded.append(sorted(obsolete | {write_dir} - in_use))
        if len(self._superseded) > self._kept_versions:
            for name in self._superseded.popleft():
                self._folder.remove_if_own(name)


def list_expired_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders not referenced by any retained version of the tables in or under ``path``.

    This covers all runs, including partial output from interrupted ones. In-progress writes are
    never listed, so the folders are safe to delete while jobs are running. Nothing is deleted here.
    """
    folder = Folder(spark, path)
    subfolders = sorted(name for name in folder.find("[a-z]*") if name.isidentifier())
    nested_expired = (
        list_expired_folders(spark, f"{folder.path}/{name}") for name in subfolders
    )
    return [*_find_expired_folders(folder), *chain.from_iterable(nested_expired)]


def parse_partition_value(partition: str) -> str:
    """Return the value of the last partition column as a string."""
    return partition.rpartition("=")[2]


def _find_expired_folders(folder: Folder) -> list[str]:
    latest = folder.last_commit()
    min_version = max(
        1, latest.number - latest.content.get("kept_versions", RETAINED_VERSIONS)
    )
    referenced = defaultdict(set)
    for version in range(min_version, latest.number + 1):
        for partition, write_dirs in _get_layout(folder.read_commit(version)).items():
            for write_dir in write_dirs:
                referenced[write_dir].add(f"{write_dir}/{partition}".rstrip("/"))
    expired = []
    for write_dir in folder.find("write=v*-*"):
        if int(write_dir.removeprefix("write=v").partition("-")[0]) <= latest.number:
            depth = max((name.count("/") for name in referenced[write_dir]), default=0)
            expired += (
                set(folder.find(write_dir + "/*=*" * depth)) - referenced[write_dir]
            )
    return sorted(f"{folder.path}/{name}" for name in expired)


def _get_layout(commit: Commit, partitions: Collection[str] | None = None) -> _Layout:
    layout = commit.content.get("partitions", {})
    return {
        name: layout[name]
        for name in layout
        if partitions is None or name in partitions
    }


def _is_batch_applied(commit: Commit, batch: BatchId) -> bool:
    return commit.content.get("applied", {}).get(batch.source, -1) >= batch.number
