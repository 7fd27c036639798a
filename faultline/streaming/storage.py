"""Streaming jobs that persist the log topic as a text archive, a typed table and an error feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions import log_lines
from faultline.functions.clock import to_utc_date
from faultline.operators.alerts import with_processing_time
from faultline.operators.delivery import MESSAGE_KEY
from faultline.operators.parsing import (
    classify_messages,
    expand_copies,
    parse_topic_errors,
)
from faultline.operators.scaling import cached
from faultline.operators.selection import drop_nulls
from faultline.sinks.partitions import (
    BATCH_ID_COLUMN,
    DayPartitionedBatchTable,
    read_or_empty,
    write_batch,
)
from faultline.sinks.text import read_written_lines
from faultline.streaming.job import StreamJob, foreach_batch

_REQUEST_FIELDS = {
    "log_ts": "timestamp",
    "ip": "string",
    "method": "string",
    "url": "string",
    "http_version": "string",
    "status": "int",
    "size_bytes": "long",
    "referrer": "string",
    "user_agent": "string",
    "copies": "int",
}
_MESSAGE_SCHEMA = "partition_id long, msg_offset long, broker_ts timestamp"


@dataclass(frozen=True)
class TopicArchive(StreamJob):
    """Appends every payload as one text line to ``archive/arrival_day=D``, without a shuffle.

    Spark's file sink records each committed batch's files in a metadata log, and readers see only those
    files, so output is exactly-once across restarts.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        line = log_lines.replace_line_breaks(
            log_lines.strip_line_ending(log_lines.decode_payload(F.col("payload")))
        )
        lines = drop_nulls(stream, "payload").select(
            to_utc_date("broker_ts").alias("arrival_day"), line.alias("line")
        )
        return (
            lines.writeStream.format("text")
            .partitionBy("arrival_day")
            .option("path", self.path("archive"))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return every archived ``line`` with its ``arrival_day``."""
        return read_written_lines(spark, self.path("archive"), "arrival_day", "date")


@dataclass(frozen=True)
class ErrorFeed(StreamJob):
    """Appends one row per failed request to ``errors``, with the processing time of its batch."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        errors = parse_topic_errors(stream).select(
            *MESSAGE_KEY, "ip", "url", "status", "copies"
        )
        return foreach_batch(with_processing_time(errors), self.store)

    def store(self, errors: DataFrame, batch_id: int) -> None:
        """Write the errors of one batch, one row per occurrence. A retry overwrites them."""
        with cached(errors):
            write_batch(
                expand_copies(errors).drop("copies", "copy_no"),
                self.path("errors"),
                batch_id,
            )

    def read(self, spark: SparkSession) -> DataFrame:
        schema = "partition_id long, msg_offset long, ip string, url string, status int, processed_ts timestamp"
        return read_or_empty(
            spark, self.path("errors"), f"{schema}, {BATCH_ID_COLUMN} long"
        ).drop(BATCH_ID_COLUMN)


@dataclass(frozen=True)
class RequestIngest(StreamJob):
    """Stores deduplicated messages: parsed in ``requests`` by log day, or raw in ``quarantine`` by arrival day.

    A message can be redelivered at any time, and tracking every offset would need unbounded streaming state.
    A duplicate has the same day and arrival time as its original, so each batch is deduplicated against only
    the stored rows in the matching day partitions and arrival time range.
    """

    @property
    def requests(self) -> DayPartitionedBatchTable:
        fields = ", ".join(
            f"{name} {data_type}" for name, data_type in _REQUEST_FIELDS.items()
        )
        return DayPartitionedBatchTable(
            self.path("requests"), f"{_MESSAGE_SCHEMA}, {fields}", "log_day"
        )

    @property
    def quarantine(self) -> DayPartitionedBatchTable:
        return DayPartitionedBatchTable(
            self.path("quarantine"),
            f"{_MESSAGE_SCHEMA}, payload binary, reason string",
            "arrival_day",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            stream.select(*MESSAGE_KEY, "broker_ts", "payload"), self.store
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write the messages of one batch that are not already stored. The write is idempotent."""
        is_parsed = F.col("outcome") == "parsed"
        messages = classify_messages(batch.distinct()).select(
            *MESSAGE_KEY,
            "broker_ts",
            *_REQUEST_FIELDS,
            to_utc_date(F.coalesce("log_ts", "broker_ts")).alias("day"),
            F.when(~is_parsed, F.col("payload")).alias("payload"),
            "outcome",
        )
        with cached(messages):
            new_messages = self._without_stored(messages, batch_id)
            metadata_cols = (*MESSAGE_KEY, "broker_ts")
            requests = new_messages.filter(is_parsed).select(
                *metadata_cols, *_REQUEST_FIELDS, F.col("day").alias("log_day")
            )
            quarantined = new_messages.filter(~is_parsed).select(
                *metadata_cols,
                "payload",
                F.col("outcome").alias("reason"),
                F.col("day").alias("arrival_day"),
            )
            self.requests.write(requests, batch_id)
            self.quarantine.write(quarantined, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.requests.read(spark).select(
            *MESSAGE_KEY, "log_day", *_REQUEST_FIELDS
        )

    def _without_stored(self, messages: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return messages
        day = F.col("day").cast("string")
        arrival_us = F.unix_micros("broker_ts")
        days, min_us, max_us = messages.agg(
            F.collect_set(day), F.min(arrival_us), F.max(arrival_us)
        ).first()
        is_candidate = (F.col(BATCH_ID_COLUMN) < batch_id) & F.col("broker_ts").between(
            F.timestamp_micros(F.lit(min_us)), F.timestamp_micros(F.lit(max_us))
        )
        request_keys, quarantine_keys = (
            table.read(messages.sparkSession, days)
            .filter(is_candidate)
            .select(*MESSAGE_KEY)
            for table in (self.requests, self.quarantine)
        )
        return messages.join(
            request_keys.union(quarantine_keys), list(MESSAGE_KEY), "left_anti"
        )
