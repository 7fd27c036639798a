"""An alert monitor with bounded state and an audit trail that covers every input message."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from faultline.functions.clock import HOUR, bucket_start, add_seconds, to_utc_date
from faultline.functions.http import is_error
from faultline.operators.alert_history import ALERT_KEY
from faultline.operators.alerts import (
    THRESHOLD,
    WINDOW_SECONDS,
    filter_above_threshold,
    count_errors_by_window,
    with_processing_time,
)
from faultline.operators.corrections import CORRECTION_SCHEMA, compute_alert_corrections
from faultline.operators.delivery import MESSAGE_KEY
from faultline.operators.parsing import parse_messages
from faultline.operators.scaling import Stages, cached
from faultline.operators.timeliness import REASONS, drop_reason, sum_errors_by_reason
from faultline.sinks.change_log import ChangeLog
from faultline.sinks.partitions import (
    BATCH_ID_COLUMN,
    BatchTable,
    read_or_empty,
    overwrite_partitions,
)
from faultline.streaming.job import StreamJob, foreach_batch
from faultline.streaming.monitor import ALERT_SCHEMA, Clock

# Drop reason for an error that reached the broker on time but was read after later messages had closed its window.
OVERDUE = "overdue"

_REASONS = (*REASONS, OVERDUE)
_AUDIT_COUNT_COLUMNS = (
    "row_count",
    "kept_errors",
    *(f"{reason}_errors" for reason in _REASONS),
)
_AUDIT_COUNT_SCHEMA = ", ".join(
    f"{name} long" for name in (*_AUDIT_COUNT_COLUMNS, "latest_second")
)


@dataclass(frozen=True)
class AuditedMonitor(StreamJob):
    """Raises alerts with bounded state, quarantines dropped errors, and records each batch in an audit ledger.

    An error is accepted if its ``clock`` timestamp is at most ``lateness_seconds`` before its arrival time, and not
    after it. An alert is emitted as soon as it triggers and again whenever its count increases. A window is evicted
    once no later arrival can update it, even if no further errors arrive.

    Spark's watermark does not expose the rows it drops, so state is kept in a table of the windows left open by the
    last batch. The ledger is written last and computed from the stored tables, so its counts stay exact across retries.
    Counts for closed windows remain on disk and are only read again by :meth:`correct`.
    """

    clock: Clock = Clock.LINE
    window_seconds: int = WINDOW_SECONDS
    threshold: int = THRESHOLD
    lateness_seconds: int = 10

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> AuditedMonitor:
        """Restore the monitor previously started on ``folder`` from the settings saved in its checkpoint."""
        settings = cls(folder).recorded_settings(spark)
        if settings.pop("job", None) != cls.__name__:
            raise ValueError(f"no audited monitor has been started on {folder}")
        return cls(folder, Clock[settings.pop("clock").upper()], **settings)

    @property
    def alerts(self) -> ChangeLog:
        return ChangeLog(self.path("alerts"), ALERT_SCHEMA, ALERT_KEY)

    @property
    def quarantine(self) -> BatchTable:
        """One row per message whose errors were dropped, with the window they would have been assigned to."""
        message_schema = "partition_id long, msg_offset long, broker_ts timestamp"
        error_schema = "log_ts timestamp, url string, ip string, status int, copies int, reason string"
        return BatchTable(
            self.path("quarantine"),
            f"{message_schema}, {error_schema}, window_start timestamp",
        )

    @property
    def ledger(self) -> BatchTable:
        """One row per committed batch: row and error counts, latest arrival time so far, and open window count."""
        return BatchTable(
            self.path("ledger"), f"{_AUDIT_COUNT_SCHEMA}, state_rows long"
        )

    @property
    def _hours(self) -> BatchTable:
        return BatchTable(
            self.path("hours"), f"hour_start timestamp, {_AUDIT_COUNT_SCHEMA}"
        )

    @property
    def _windows(self) -> BatchTable:
        """The windows each batch inherited or updated. Only open windows carry over to the next batch."""
        return BatchTable(
            self.path("windows"), f"{ALERT_SCHEMA}, has_grown boolean, is_open boolean"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        messages = parse_messages(stream)
        arrival_col = Clock.ARRIVAL.value
        if self.clock is Clock.PROCESSING:
            messages = with_processing_time(messages)
            arrival_col = self.clock.value
        error_cols = {
            name: F.when(is_error(), F.col(name))
            for name in ("log_ts", "url", "ip", "status", "copies")
        }
        time_cols = F.col(self.clock.value).alias("time"), F.col(arrival_col).alias(
            "arrival"
        )
        return foreach_batch(
            messages.withColumns(error_cols).select(
                *MESSAGE_KEY, "broker_ts", *error_cols, *time_cols
            ),
            self.account,
        )

    def account(self, messages: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Retries are idempotent because state comes only from the previous batch."""
        spark = messages.sparkSession
        previous_entry = self.ledger.of_batch(spark, batch_id - 1).select(
            "latest_second"
        )
        messages = messages.withColumn(
            "window_start", bucket_start("time", self.window_seconds)
        )
        window_end = add_seconds("window_start", self.window_seconds)
        reason = drop_reason(
            f"{self.lateness_seconds} seconds", time="time", arrival="arrival"
        )
        reason = reason.when(window_end <= self._closed_until(previous_entry), OVERDUE)

        with cached(
            messages.withColumn("reason", F.when(is_error(), reason))
        ) as classified:
            self.quarantine.write(
                classified.filter(F.col("reason").isNotNull()), batch_id
            )
            hourly_counts = classified.groupBy(
                bucket_start("broker_ts", HOUR).alias("hour_start")
            ).agg(
                F.count("*").alias("row_count"),
                *sum_errors_by_reason(_REASONS),
                F.max(F.unix_seconds("arrival")).alias("latest_second"),
            )
            audit_counts = self._hours.write(hourly_counts, batch_id).unionByName(
                previous_entry, allowMissingColumns=True
            )
            accepted_errors = classified.filter(is_error() & F.col("reason").isNull())
            open_windows = self._count(
                accepted_errors, self._closed_until(audit_counts), batch_id
            )

        ledger_entry = audit_counts.unionByName(
            open_windows.select("window_start"), allowMissingColumns=True
        ).agg(
            *_sum_audit_counts(),
            F.max("latest_second").alias("latest_second"),
            F.count("window_start").alias("state_rows"),
        )
        self.ledger.write(ledger_entry, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return hourly counts of messages received, their errors by outcome, and alerts starting in that hour."""
        next_batch_id = self.ledger.last_batch(spark) + 1
        alerts = self.alerts.current(spark, before_batch=next_batch_id)
        alert_starts = alerts.select(
            "window_start", bucket_start("window_start", HOUR).alias("hour_start")
        )
        hourly_rows = self._hours.read(spark, before_batch=next_batch_id).unionByName(
            alert_starts, allowMissingColumns=True
        )
        return hourly_rows.groupBy("hour_start").agg(
            *_sum_audit_counts(), F.count("window_start").alias("alert_count")
        )

    def correct(
        self, spark: SparkSession, since: datetime.date | None = None
    ) -> DataFrame:
        """Write the alerts that quarantined errors would have raised or updated, and return all stored corrections.

        Upserting the corrections into the monitor's alerts gives the result of a monitor that drops nothing. The topic
        is not re-read and only committed batches are used, so this is safe to run repeatedly and alongside the monitor.
        It overwrites the affected day partitions in ``corrections``. With ``since``, windows from earlier UTC days are
        neither read nor overwritten.
        """
        last_batch_id = self.ledger.last_batch(spark)
        windows = self._windows.read(spark, before_batch=last_batch_id + 1).filter(
            ~F.col("is_open") | (F.col(BATCH_ID_COLUMN) == last_batch_id)
        )
        quarantined = self.quarantine.read(spark, before_batch=last_batch_id + 1)
        if since:
            is_recent = F.col("window_start") >= F.lit(
                f"{since.isoformat()}T00:00:00Z"
            ).cast("timestamp")
            windows = windows.filter(is_recent)
            quarantined = quarantined.filter(is_recent)
        with Stages() as stages:
            corrections = compute_alert_corrections(
                windows, quarantined, threshold=self.threshold, stages=stages
            )
            daily_corrections = corrections.withColumn(
                "log_day", to_utc_date("window_start")
            ).hint("rebalance", "log_day")
            overwrite_partitions(
                daily_corrections, self.path("corrections"), ["log_day"]
            )
        return read_or_empty(
            spark, self.path("corrections"), f"{CORRECTION_SCHEMA}, log_day date"
        ).drop("log_day")

    def _count(self, errors: DataFrame, watermark: Column, batch_id: int) -> DataFrame:
        """Merge errors into the window state, emit new or updated alerts, and return the windows that remain open."""
        batch_counts = count_errors_by_window(
            errors, "time", seconds=self.window_seconds
        ).withColumn("has_grown", F.lit(True))
        previous_state = self._windows.of_batch(errors.sparkSession, batch_id - 1)
        open_counts = (
            previous_state.filter("is_open")
            .drop("is_open")
            .withColumn("has_grown", F.lit(False))
        )
        grouped = batch_counts.unionByName(open_counts).groupBy(
            "window_start", "window_end", "url", "ip"
        )
        aggregates = F.sum("error_count").alias("error_count"), F.bool_or(
            "has_grown"
        ).alias("has_grown")
        is_open = F.col("window_end") > watermark
        counts = self._windows.write(
            grouped.agg(*aggregates).withColumn("is_open", is_open), batch_id
        )
        updated_counts = counts.filter("has_grown").drop("has_grown", "is_open")
        self.alerts.append(
            filter_above_threshold(updated_counts, self.threshold), batch_id
        )
        return counts.filter("is_open")

    def _closed_until(self, audit_counts: DataFrame) -> Column:
        """Return the watermark: the latest arrival time minus the allowed lateness, or null if nothing has arrived."""
        latest_second = audit_counts.agg(F.max("latest_second")).first()[0]
        return F.timestamp_seconds(
            F.lit(latest_second).cast("long") - self.lateness_seconds
        )


def _sum_audit_counts() -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in _AUDIT_COUNT_COLUMNS]
