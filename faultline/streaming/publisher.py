"""Publish requests as log messages and archive the published lines as text."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from faultline.operators.rendering import render_combined
from faultline.operators.scaling import Stages
from faultline.sinks.partitions import BATCH_ID_COLUMN, write_batch
from faultline.sinks.text import append_lines, read_written_lines
from faultline.sources.topics import FolderTopic, Topic
from faultline.streaming.job import MUTABLE_SETTING, StreamJob, foreach_batch
from faultline.streaming.monitor import AlertMonitor, Clock


def publish_requests(
    requests: DataFrame, topic: Topic, archive: str | None = None
) -> None:
    """Publish each complete request in Combined Log Format, and append the same lines to ``archive`` if given.

    When writing to both sinks, the lines are materialized in shared storage, where they are compressed and read in
    bounded splits. Caching would hold all of a task's lines uncompressed, dozens of times the size of its stored requests.
    """
    lines = render_combined(requests).select("request_id", "line")
    if not archive:
        topic.publish(lines)
        return
    with Stages() as intermediates:
        lines = intermediates.materialize(lines)
        topic.publish(lines)
        append_lines(lines, archive)


def publish_and_monitor(requests: DataFrame, folder: str) -> DataFrame:
    """Run the pipeline end to end without a broker, and return the event-time alerts.

    The requests are published to ``folder/topic``; a monitor reads only that topic and writes to ``folder/monitor``.
    """
    topic = FolderTopic(f"{folder}/topic")
    publish_requests(requests, topic)
    return AlertMonitor(f"{folder}/monitor", clock=Clock.LINE).run(
        topic.stream(requests.sparkSession)
    )


@dataclass(frozen=True)
class Publisher(StreamJob):
    """Publishes a stream of requests to a topic and archives the lines in ``archive/batch_id=N``.

    Delivery is at-least-once: a retried batch overwrites its archive files but is republished to the topic.
    """

    topic: Topic = field(metadata=MUTABLE_SETTING)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            render_combined(stream).select("request_id", "line"), self.send
        )

    def send(self, lines: DataFrame, batch_id: int) -> None:
        """Publish and archive the lines of one batch."""
        with Stages() as intermediates:
            lines = intermediates.materialize(lines)
            self.topic.publish(lines)
            write_batch(lines.select("line"), self.path("archive"), batch_id, "text")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return every archived ``line`` with its ``batch_id``."""
        return read_written_lines(spark, self.path("archive"), BATCH_ID_COLUMN, "long")
