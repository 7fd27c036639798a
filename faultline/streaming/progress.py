"""Persistent per-batch metrics for streaming jobs: rows read, rows dropped and state size."""

from __future__ import annotations

import json
import logging
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from faultline.operators.timeliness import OBSERVATION_NAME
from faultline.sinks.partitions import create_empty_df
from faultline.sources import folders

logger = logging.getLogger(__name__)

# The error counts are null for jobs that do not filter by lateness. ``behind_watermark`` counts rows that still reached
# a closed window because messages were read out of order; Spark counts them after per-task partial aggregation.
PROGRESS_SCHEMA = (
    "batch_id long, started_ts timestamp, duration_ms long, rows_read long, "
    "kept_errors long, late_errors long, future_errors long, untimed_errors long, behind_watermark long, "
    "state_rows long, state_bytes long, watermark timestamp"
)


class ProgressRecorder(StreamingQueryListener):
    """Writes the progress of the query named ``query_name`` to ``folder``, one small JSON file per batch.

    Spark reports progress after committing a batch, so a crash in between leaves that batch unrecorded.
    """

    def __init__(self, spark: SparkSession, folder: str, name_prefix: str) -> None:
        self.query_name = f"{name_prefix}-{uuid.uuid4().hex}"
        self._spark, self._folder = spark, folder
        self._run_id: uuid.UUID | None = None
        self._ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run_id:
            file_name = f"{progress.batchId}-{progress.runId}.json"
            folders.create_file(
                self._spark,
                f"{self._folder}/{file_name}",
                json.dumps(_progress_to_record(progress)),
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self.detach()

    def attach(self) -> None:
        self._spark.streams.addListener(self)

    def detach(self) -> None:
        self._spark.streams.removeListener(self)
        self._ended.set()

    def await_last_report(self, timeout_seconds: float = 60) -> None:
        """Wait for the final progress events, which are asynchronous and may arrive after the query terminates."""
        if not self._ended.wait(timeout_seconds):
            logger.warning("the last batches may be missing in %s", self._folder)


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per recorded batch, keeping the latest run of a retried batch."""
    if not folders.exists(spark, folder):
        return create_empty_df(spark, PROGRESS_SCHEMA)
    records = spark.read.schema(PROGRESS_SCHEMA).json(folder)
    return (
        records.groupBy("batch_id")
        .agg(F.max(F.struct("*")).alias("last"))
        .select("last.*")
    )


def _progress_to_record(progress: StreamingQueryProgress) -> dict:
    error_metrics = progress.observedMetrics.get(OBSERVATION_NAME)
    state_operators = progress.stateOperators
    return {
        "batch_id": progress.batchId,
        "started_ts": progress.timestamp,
        "duration_ms": progress.batchDuration,
        "rows_read": progress.numInputRows,
        **(error_metrics.asDict() if error_metrics else {}),
        "behind_watermark": sum(op.numRowsDroppedByWatermark for op in state_operators),
        "state_rows": sum(op.numRowsTotal for op in state_operators),
        "state_bytes": sum(op.memoryUsedBytes for op in state_operators),
        "watermark": progress.eventTime.get("watermark"),
    }
