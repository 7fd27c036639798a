"""Streaming jobs that raise alerts from topic messages."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.operators.alert_history import ALERT_KEY, extract_alerts
from faultline.operators.alerts import (
    THRESHOLD,
    WINDOW_SECONDS,
    filter_above_threshold,
    count_errors_by_window,
    with_processing_time,
)
from faultline.operators.bursts import BURST_SECONDS, BURST_THRESHOLD
from faultline.operators.delivery import MESSAGE_KEY
from faultline.operators.parsing import parse_topic_errors
from faultline.operators.scaling import deduplicate_stream
from faultline.operators.timeliness import prepare_event_time_errors
from faultline.sinks.change_log import ChangeLog
from faultline.sinks.partitions import read_or_empty
from faultline.sinks.text import AlertFileSink
from faultline.streaming.job import MUTABLE_SETTING, StreamJob, foreach_batch

ALERT_SCHEMA = "window_start timestamp, window_end timestamp, url string, ip string, error_count long"


class Clock(Enum):
    """The timestamp used to assign errors to windows. Each value is the name of the timestamp column."""

    ARRIVAL = "broker_ts"
    LINE = "log_ts"
    PROCESSING = "processed_ts"


def with_optional_watermark(
    df: DataFrame, time: str, lateness: str | None
) -> DataFrame:
    """Apply a ``lateness`` watermark to evict old windows and drop late rows. With None, return the input unchanged."""
    return df if lateness is None else df.withWatermark(time, lateness)


@dataclass(frozen=True)
class AlertMonitor(StreamJob):
    """Writes an alert line whenever a batch updates a window's count and the count exceeds the threshold.

    Lines go to ``alerts/batch_id=N`` and, with ``echo``, to the console. Without ``lateness``, no errors are dropped
    and state grows with the number of windows. With it, event-time mode (``Clock.LINE``) keeps the errors that
    ``prepare_event_time_errors`` considers on time, and :meth:`progress` counts the rest. In processing-time mode no
    row can be late, so old windows are always evicted. ``minus_one`` is forwarded to ``unwrap_repeats``.
    """

    clock: Clock = Clock.ARRIVAL
    window_seconds: int = WINDOW_SECONDS
    threshold: int = THRESHOLD
    lateness: str | None = None
    minus_one: bool = False
    echo: bool = field(default=True, metadata=MUTABLE_SETTING)
    skew_seconds: int = 0

    @property
    def files(self) -> AlertFileSink:
        return AlertFileSink(self.path("alerts"), self.echo)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        errors = parse_topic_errors(stream, minus_one=self.minus_one)
        time_col = self.clock.value
        if self.clock is Clock.LINE:
            errors = prepare_event_time_errors(errors, self.lateness, self.skew_seconds)
        elif self.clock is Clock.PROCESSING:
            errors = with_processing_time(errors).withWatermark(
                time_col, self.lateness or "1 minute"
            )
        else:
            errors = with_optional_watermark(errors, time_col, self.lateness)
        counts = count_errors_by_window(errors, time_col, seconds=self.window_seconds)
        return foreach_batch(
            filter_above_threshold(counts, self.threshold), self.files.write, "update"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per alert, with its final count and the last line written for it."""
        return extract_alerts(self.files.read(spark), self.window_seconds)


@dataclass(frozen=True)
class FinalAlerts(StreamJob):
    """Appends each alert to ``alerts`` once, when its window closes, and then evicts the window from state.

    An error counts only if its event time is at most ``lateness_seconds`` before its arrival time, and not after it.
    This prevents a host with clock skew from closing windows early. As long as messages are read in arrival
    order, the watermark drops no additional rows. :meth:`progress` counts the dropped errors.
    """

    lateness_seconds: int = 10
    window_seconds: int = WINDOW_SECONDS
    threshold: int = THRESHOLD

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        errors = prepare_event_time_errors(
            parse_topic_errors(stream), f"{self.lateness_seconds} seconds"
        )
        alerts = filter_above_threshold(
            count_errors_by_window(errors, seconds=self.window_seconds), self.threshold
        )
        return (
            alerts.writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.path("alerts"))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, self.path("alerts"), ALERT_SCHEMA)


@dataclass(frozen=True)
class _AlertFeed(StreamJob):
    """Base class for jobs that write each new or updated alert to the ``alerts`` change log."""

    schema = ALERT_SCHEMA

    @abstractmethod
    def alerts(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation whose updates are written to the change log."""

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(self.path("alerts"), self.schema, ALERT_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(self.alerts(stream), self.log.append, "update")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.log.current(spark)


@dataclass(frozen=True)
class BurstMonitor(_AlertFeed):
    """Raises alerts on event-time windows that slide every second, so a window boundary cannot split a burst.

    ``lateness`` and ``skew_seconds`` bound the state as described in ``prepare_event_time_errors``.
    """

    window_seconds: int = BURST_SECONDS
    threshold: int = BURST_THRESHOLD
    lateness: str | None = None
    skew_seconds: int = 0

    def alerts(self, stream: DataFrame) -> DataFrame:
        errors = prepare_event_time_errors(
            parse_topic_errors(stream), self.lateness, self.skew_seconds
        )
        return filter_above_threshold(
            count_errors_by_window(
                errors, seconds=self.window_seconds, slide_seconds=1
            ),
            self.threshold,
        )


@dataclass(frozen=True)
class DeduplicatingMonitor(_AlertFeed):
    """Raises alerts by arrival time, deduplicating redelivered messages across batches and restarts.

    Only messages containing an error are kept in deduplication state, for ``lateness`` if set, otherwise indefinitely.
    """

    schema = "window_start timestamp, url string, ip string, error_count long, message_count long"

    window_seconds: int = WINDOW_SECONDS
    threshold: int = THRESHOLD
    lateness: str | None = None

    def alerts(self, stream: DataFrame) -> DataFrame:
        errors = parse_topic_errors(stream).select(
            *MESSAGE_KEY, "broker_ts", "url", "ip", "copies"
        )
        errors = deduplicate_stream(errors, MESSAGE_KEY, "broker_ts", self.lateness)
        message_count = F.count("*").alias("message_count")
        counts = count_errors_by_window(
            errors, "broker_ts", seconds=self.window_seconds, extra=[message_count]
        )
        return filter_above_threshold(counts, self.threshold).drop("window_end")
