"""Run a streaming job that watches input directories for new Parquet files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from faultscope.sources.tables import SCHEMAS
from faultscope.streaming.alert_state import AlertStateJob
from faultscope.streaming.band_alerts import BandAlertsJob
from faultscope.streaming.buckets import BucketTableJob, InstanceScoresJob
from faultscope.streaming.file_ingest import FileIngestJob
from faultscope.streaming.late_rows import LateRowsJob
from faultscope.streaming.pairing import PairingJob
from faultscope.streaming.sessions import SessionsJob
from faultscope.streaming.sliding_rates import SlidingRatesJob
from faultscope.streaming.work_state import WorkStateJob

# Maps each job name to its class and the tables that define its input schemas.
LIVE_JOBS = {
    "bucket_table": (BucketTableJob, ["simple_log"]),
    "instance_scores": (InstanceScoresJob, ["simple_log"]),
    "band_alerts": (BandAlertsJob, ["simple_log"]),
    "alert_state": (AlertStateJob, ["simple_log"]),
    "sliding_error_rate": (SlidingRatesJob, ["pfe_log"]),
    "activity_sessions": (SessionsJob, ["pfe_log"]),
    "late_rows": (LateRowsJob, ["pfe_log"]),
    "log_pairing": (PairingJob, ["pfe_log", "simple_log"]),
    "file_ingest": (FileIngestJob, ["export_lines"]),
    "work_state_upsert": (WorkStateJob, ["work_state"]),
}


def start_live_job(
    spark: SparkSession,
    name: str,
    input_dirs: Sequence[str],
    folder: str,
    every: str | None = None,
    max_files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Start one of ``LIVE_JOBS`` with its tables in ``folder``, resuming from its checkpoint."""
    job_class, tables = LIVE_JOBS[name]
    if len(input_dirs) != len(tables):
        raise ValueError(f"{name} needs one inbox for each of {tables}")
    streams = [
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(input_dir)
        for table, input_dir in zip(tables, input_dirs, strict=True)
    ]
    return job_class(spark, folder).start(*streams, every=every)
