"""Streaming jobs that upsert into day-partitioned tables, including late-arriving data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.clock import to_utc_date
from faultline.operators.alert_history import ALERT_KEY, get_latest_alerts
from faultline.operators.alerts import (
    THRESHOLD,
    WINDOW_SECONDS,
    filter_above_threshold,
    count_errors_by_window,
)
from faultline.operators.frequency import (
    unpivot_dimensions,
    count_requests,
    sum_columns,
    with_error_rate,
)
from faultline.operators.parsing import parse_topic_errors, parse_topic_requests
from faultline.operators.timeliness import prepare_event_time_errors
from faultline.sinks.day_table import DAY_COLUMN, DayPartitionedTable
from faultline.streaming.job import StreamJob, foreach_batch

# Batch ID used to backfill the alert history; streaming batch IDs start at 0.
BACKFILL_BATCH_ID = -1

_METRIC_KEY = (DAY_COLUMN, "dimension", "subject")


@dataclass(frozen=True)
class AlertTable(StreamJob):
    """Maintains the latest row per alert in ``table``, from an alert file backfill and then live event-time alerts.

    ``lateness`` and ``skew_seconds`` bound the state as in ``prepare_event_time_errors``.
    """

    window_seconds: int = WINDOW_SECONDS
    threshold: int = THRESHOLD
    lateness: str | None = None
    skew_seconds: int = 0

    @property
    def table(self) -> DayPartitionedTable:
        schema = "window_start timestamp, url string, ip string, error_count long, origin string"
        return DayPartitionedTable(
            self.path("table"), self.path("journal"), schema, _deduplicate_alerts
        )

    def load_history(self, alert_lines: DataFrame) -> None:
        """Backfill the table from the lines of an alert file. Must be called before the job first starts."""
        spark = alert_lines.sparkSession
        self.claim_folder(spark)
        if self.has_started(spark):
            raise ValueError(
                f"the job in {self.folder} has started already; a history would replace its live rows"
            )
        self.upsert(get_latest_alerts(alert_lines), BACKFILL_BATCH_ID)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        errors = prepare_event_time_errors(
            parse_topic_errors(stream), self.lateness, self.skew_seconds
        )
        alerts = filter_above_threshold(
            count_errors_by_window(errors, seconds=self.window_seconds), self.threshold
        )
        return foreach_batch(alerts, self.upsert, "update")

    def upsert(self, alerts: DataFrame, batch_id: int) -> None:
        """Upsert the alerts by alert key. The operation is idempotent."""
        origin = F.lit("history" if batch_id == BACKFILL_BATCH_ID else "topic").alias(
            "origin"
        )
        updates = alerts.select(
            *ALERT_KEY,
            "error_count",
            origin,
            to_utc_date("window_start").alias(DAY_COLUMN),
        )
        self.table.merge(updates, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop(DAY_COLUMN)


def _deduplicate_alerts(versions: DataFrame) -> DataFrame:
    latest_version = F.max(F.struct("batch_id", "error_count", "origin")).alias(
        "newest"
    )
    latest_alerts = versions.groupBy(DAY_COLUMN, *ALERT_KEY).agg(latest_version)
    return latest_alerts.select(
        DAY_COLUMN, *ALERT_KEY, "newest.error_count", "newest.origin"
    )


@dataclass(frozen=True)
class DailyMetrics(StreamJob):
    """Maintains daily error counts and rates per client and per URL in ``table``.

    The table itself is the state: each batch adds its counts to the affected day partitions, regardless of their age.
    """

    @property
    def table(self) -> DayPartitionedTable:
        schema = (
            "dimension string, subject string, request_count long, error_count long"
        )
        return DayPartitionedTable(
            self.path("table"),
            self.path("journal"),
            schema,
            _sum_metrics,
            with_error_rate,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return foreach_batch(stream.select("payload"), self.add)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Merge the counts of one batch into the table. Retrying a batch does not double-count it."""
        requests = parse_topic_requests(messages, timed=True).withColumn(
            DAY_COLUMN, to_utc_date("log_ts")
        )
        self.table.merge(
            count_requests(unpivot_dimensions(requests), *_METRIC_KEY), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select(
            *_METRIC_KEY, "request_count", "error_count", "error_rate"
        )


def _sum_metrics(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_METRIC_KEY).agg(
        *sum_columns("request_count", "error_count")
    )
