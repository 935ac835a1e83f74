"""Helpers for Spark sessions, shared storage, checkpoints and concurrent jobs."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from faultscope.functions.arithmetic import named
from faultscope.sinks.commits import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_SPLIT_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TASK_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Shuffles with more partitions buffer each input split, so only exceed this if configured to.
_BYPASS_MERGE_THRESHOLD = 200

# Approximate size of one row of log keys and sums, used to size partitions.
_ROW_BYTES = 100

# These settings do not affect results: every job also runs in an externally created session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    _SPLIT_SKEW_SETTING: "true",
    # A report generates about 140 classes; the default of 100 would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the library defaults; the caller sets master and resources."""
    return SparkSession.builder.appName("faultscope").config(map=SESSION_DEFAULTS)


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization, even when it introduces an extra shuffle.

    Intended for externally created sessions. An explicitly configured value is left unchanged.
    """
    if spark.conf.get(_SPLIT_SKEW_SETTING, None) is None:
        spark.conf.set(_SPLIT_SKEW_SETTING, "true")


def estimate_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate how many partitions ``size_bytes`` needs to stay within the advisory size.

    Adds partitions to use idle cores, as long as each holds at least an eighth of that size.
    """
    size_ratio = size_bytes / _parse_byte_size(
        spark.conf.get(_TASK_SIZE_SETTING, "64m")
    )
    return max(
        math.ceil(size_ratio),
        min(int(8 * size_ratio), spark.sparkContext.defaultParallelism),
        1,
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured ``size_bytes`` is within the broadcast threshold."""
    is_small = size_bytes <= _parse_byte_size(
        rows.sparkSession.conf.get(_BROADCAST_SETTING)
    )
    return rows.hint("broadcast") if is_small else rows


def repartition_by_key_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition ``rows`` evenly by ``keys`` ahead of a group-by on those keys.

    Grouping directly would first hold every key of an input split in one task. ``rows`` is
    counted and sampled before the shuffle, so it should be a plain scan.
    """
    spark = rows.sparkSession
    varying_exprs = (f"min(hash({key})) < max(hash({key}))" for key in keys)
    row_count, *varying_mask = rows.selectExpr("count(*)", *varying_exprs).first()
    max_partitions = max(
        _BYPASS_MERGE_THRESHOLD,
        *(int(spark.conf.get(name, "1")) for name in _TASK_SETTINGS),
    )
    num_partitions = min(
        estimate_partition_count(spark, row_count * _ROW_BYTES), max_partitions
    )
    # Spark drops constant keys from a group-by but not a range partitioning, forcing a reshuffle.
    return rows.repartitionByRange(
        num_partitions, *(list(compress(keys, varying_mask)) or keys)
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session without that
    setting falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that the cluster shares"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="faultscope-"))
    return configured_dir or sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Return a file name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{make_unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate global ``aggregates`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, *named(**aggregates)))
    return checkpointed_df, observation.get


def materialize(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_with_aggregates`, but write Parquet and always add a ``rows`` count.

    Use this in iterative jobs. A checkpoint inherits the planner's size estimate, which each round
    of joins inflates; a Parquet table gives Spark its actual size for broadcast decisions.
    """
    return _store(rows, make_scratch_path(rows.sparkSession, "step"), aggregates)


class LoopState:
    """A table that is replaced on each iteration, keeping only the latest version on disk."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._folder = Folder(spark, make_scratch_path(spark, prefix))
        self._version: str | None = None

    def replace(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write ``rows`` as :func:`materialize` does, then delete the previous version.

        ``rows`` may depend on the previous version, but DataFrames evaluated later must not.
        """
        version = self._folder.new_subfolder("pass")
        result = _store(rows, f"{self._folder.path}/{version}", aggregates)
        if self._version:
            self._folder.remove_if_own(self._version)
        self._version = version
        return result


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that straggler tasks do not leave cores idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _parse_byte_size(value: str) -> int:
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", value.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _store(
    rows: DataFrame, path: str, aggregates: dict[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    rows.observe(observation, *named(rows="count(*)", **aggregates)).write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get
