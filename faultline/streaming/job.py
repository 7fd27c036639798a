"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultline.session import streaming_defaults
from faultline.sinks.partitions import create_empty_df
from faultline.sources import folders
from faultline.sources.replay import TableReplay
from faultline.streaming.progress import ProgressRecorder, read_progress

# Dataclass field metadata that marks a job setting as safe to change between restarts.
MUTABLE_SETTING = {"changeable": True}

_SETTINGS_FILE = "checkpoint/settings.json"


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``folder``, on storage shared by all executors.

    Restarting a job on the same folder resumes it. Batch IDs are tied to the checkpoint, so a job fails to
    start if output exists without a checkpoint: new batches would overwrite the old ones.
    It also rejects a checkpoint created with different settings, to avoid mixing incompatible counts.
    """

    folder: str

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink, without configuring a checkpoint or trigger."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current result from the job's output."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. Keyword arguments such as ``processingTime="10 seconds"`` configure the trigger."""
        return self._start(stream, trigger)[0]

    def run_until_stopped(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job, and block until it terminates and its last batch's progress is recorded."""
        query, recorder = self._start(stream, trigger)
        query.awaitTermination()
        recorder.await_last_report()
        return query

    def catch_up(self, stream: DataFrame) -> StreamingQuery:
        """Process all currently available data, then stop."""
        return self.run_until_stopped(stream, availableNow=True)

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.catch_up(stream)
        return self.read(stream.sparkSession)

    def run_replay(self, replay: TableReplay) -> DataFrame:
        """Process a replay one slice at a time, restarting from the checkpoint in between, and return the result."""
        for stream in replay:
            self.catch_up(stream)
        return self.read(replay.spark)

    def progress(self, spark: SparkSession) -> DataFrame:
        """Return per-batch metrics: input rows, dropped errors and Spark state size."""
        return read_progress(spark, self.path("progress"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's folder."""
        return f"{self.folder}/{name}"

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether the job has ever been started on its folder."""
        return folders.exists(spark, self.path("checkpoint/offsets"))

    def settings(self) -> dict:
        """Return the job type and all settings that affect its state and results, as JSON-compatible values."""
        immutable_fields = (
            field.name
            for field in fields(self)
            if field.name != "folder" and field.metadata != MUTABLE_SETTING
        )
        job_settings = {"job": type(self).__name__} | {
            name: getattr(self, name) for name in immutable_fields
        }
        return json.loads(
            json.dumps(
                job_settings,
                default=lambda v: v.name.lower() if isinstance(v, Enum) else asdict(v),
            )
        )

    def recorded_settings(self, spark: SparkSession) -> dict:
        """Return the settings saved when the folder was first used, or an empty dict if there are none."""
        settings_path = self.path(_SETTINGS_FILE)
        return (
            json.loads(folders.read_file(spark, settings_path))
            if folders.exists(spark, settings_path)
            else {}
        )

    def claim_folder(self, spark: SparkSession) -> None:
        """Validate that the folder is new, empty or contains a checkpoint for this job with matching settings.

        A checkpoint without saved settings adopts the current ones.
        """
        saved = self.recorded_settings(spark)
        current = self.settings()
        if not saved:
            if folders.glob_paths(spark, self.path("*")) and not folders.exists(
                spark, self.path("checkpoint")
            ):
                raise ValueError(
                    f"{self.folder} is not empty but has no checkpoint; choose a new folder"
                )
            folders.create_file(spark, self.path(_SETTINGS_FILE), json.dumps(current))
            return
        changes = [
            f"{key}={old!r} (now {current.get(key)!r})"
            for key, old in saved.items()
            if current.get(key) != old
        ]
        if changes:
            raise ValueError(
                f"{self.folder} was started with {', '.join(changes)}; keep that or choose a new folder"
            )

    def _start(
        self, stream: DataFrame, trigger: dict
    ) -> tuple[StreamingQuery, ProgressRecorder]:
        spark = stream.sparkSession
        writer = self.writer(stream)
        self.claim_folder(spark)
        recorder = ProgressRecorder(spark, self.path("progress"), type(self).__name__)
        recorder.attach()
        try:
            with streaming_defaults(spark):
                return (
                    start_query(
                        writer.queryName(recorder.query_name),
                        self.path("checkpoint"),
                        **trigger,
                    ),
                    recorder,
                )
        except Exception:
            recorder.detach()
            raise


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, **trigger
) -> StreamingQuery:
    """Start a query with the given checkpoint location. Without trigger arguments, batches run back to back."""
    return (writer.trigger(**trigger) if trigger else writer).start(
        checkpointLocation=checkpoint_path
    )


def foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its batch ID.

    Spark binds each batch to a cloned session in which adaptive query execution may be disabled. A union with an
    empty DataFrame rebinds it to the caller's session, so the handler's joins and writes can split skewed partitions.
    """

    def run_in_caller_session(batch: DataFrame, batch_id: int) -> None:
        handler(
            create_empty_df(stream.sparkSession, batch.schema).union(batch), batch_id
        )

    return stream.writeStream.outputMode(output_mode).foreachBatch(
        run_in_caller_session
    )
