"""Replay stored tables through a streaming job, to backfill it or test it on historical data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.clock import epoch_minutes
from faultscope.operators.combine import union_with_label
from faultscope.runtime import materialize, run_concurrently, make_unique_name
from faultscope.sinks.commits import Folder
from faultscope.streaming.job import StreamJob


def replay(
    job: StreamJob,
    *tables: DataFrame,
    batches: int = 3,
    set_up: Callable[[], None] | None = None,
) -> DataFrame:
    """Replay each of ``tables`` as a file stream in ``batches`` and return the job's result.

    Rows with ``loaded_at`` arrive in that order; others arrive in arbitrary order. The job restarts
    from its checkpoint for each batch, as a scheduled job would; ``set_up`` runs before the first.
    Replaying the same rows into the same folder is idempotent and only resumes unfinished work.
    Replaying different rows into it raises ``ValueError``.
    """
    folder = Folder(job.spark, f"{job.folder}/replay")
    df = union_with_label({str(i): table for i, table in enumerate(tables)}, "stream")
    if not (previous_replay := folder.last_commit().content):
        if set_up:
            set_up()
        _stage_batches(df, folder, batches)
    elif previous_replay["checksum"] != df.select(_checksum(df)).first()[0]:
        raise ValueError(
            f"{job.folder} holds the replay of other rows; use a new folder"
        )

    def process_available() -> None:
        streams = [
            job.spark.readStream.schema(table.schema).parquet(
                f"{folder.path}/inbox/*/stream={i}"
            )
            for i, table in enumerate(tables)
        ]
        job.start(*streams).awaitTermination()

    if folder.find("inbox/*"):
        process_available()
    pending = folder.find(f"{folder.last_commit().content['staged']}/delivery=*")
    for batch_number, path in sorted(
        (int(path.rpartition("=")[2]), path) for path in pending
    ):
        folder.move(path, f"inbox/{batch_number}")
        process_available()
    return job.result()


def _stage_batches(df: DataFrame, folder: Folder, batches: int) -> None:
    """Write every row, unchanged, to the staging directory for its batch.

    Each directory is written separately because a partitioned write sorts a task's entire input.
    """
    batched_df = _with_delivery(df, batches)
    staging_dir = make_unique_name("staged")
    parts = batched_df.groupBy("delivery", "stream").agg(_checksum(df)).collect()

    def write(batch_number: int, stream: str) -> None:
        batch_df = batched_df.filter(
            f"delivery = {batch_number} AND stream = '{stream}'"
        )
        path = f"{folder.path}/{staging_dir}/delivery={batch_number}/stream={stream}"
        batch_df.drop("delivery", "stream").write.parquet(path)

    if parts:
        run_concurrently(
            df.sparkSession, *(partial(write, p.delivery, p.stream) for p in parts)
        )
    checksum = str(sum(int(part.checksum) for part in parts)) if parts else None
    folder.commit(folder.last_commit(), {"staged": staging_dir, "checksum": checksum})


def _with_delivery(df: DataFrame, batches: int) -> DataFrame:
    """Add a ``delivery`` batch number. Random ones are materialized to stay stable across reads."""
    if "loaded_at" not in df.columns:
        return materialize(df.selectExpr("*", f"int(rand(0) * {batches}) AS delivery"))[
            0
        ]
    minute = epoch_minutes("loaded_at")
    first, last = df.selectExpr(
        f"nvl(min({minute}), 0)", f"nvl(max({minute}), 0)"
    ).first()
    batch_expr = f"({minute} - ({first})) * {batches} div {last - first + 1}"
    return df.selectExpr("*", f"{batch_expr} AS delivery")


def _checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of all rows."""
    return (
        F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
        .cast("string")
        .alias("checksum")
    )
