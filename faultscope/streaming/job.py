"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faultscope.sinks.commits import Folder
from faultscope.sinks.table import BatchId, StoredTable
from faultscope.streaming.revisions import ChangelogTable


class StreamJob(ABC):
    """Incrementally updates tables stored in the same folder as the stream's checkpoint.

    On restart, Spark retries the unfinished micro-batch. Each table tracks its committed batch IDs,
    so only tables that had not committed reprocess it. Batch IDs come from the checkpoint, so a
    stream whose checkpoint was lost fails before it modifies a table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Filter and project the input streams; these operations are pushed down to the scan."""

    @abstractmethod
    def apply(self, df: DataFrame, batch: BatchId) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result for all batches so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(*streams).writeStream
        return (
            writer.foreachBatch(self._apply_numbered)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def _apply_numbered(self, df: DataFrame, batch_id: int) -> None:
        folder = Folder(self.spark, self.folder)
        query_id = folder.read_json("progress/metadata")["id"]
        last_commit = folder.last_commit()
        if not last_commit.content:
            folder.commit(last_commit, {"stream": query_id})
        elif last_commit.content["stream"] != query_id:
            raise ValueError(
                f"the tables in {self.folder} were filled under other progress than this;"
                " restore that progress or start in a new folder"
            )
        self.apply(df, BatchId("stream", batch_id))

    def _table(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: Sequence[str] = (),
    ) -> StoredTable:
        path = f"{self.folder}/{name}"
        return StoredTable(
            self.spark, path, schema, partition_by, fold, sort_by=sort_by
        )

    def _revised(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> ChangelogTable:
        return ChangelogTable(self.spark, f"{self.folder}/{name}", schema, partition_by)
