"""Streaming jobs that read a stored table instead of the topic or socket, and stop once they have caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators.alert_history import ALERT_KEY, count_final_lines
from faultline.sources.folders import create_work_folder
from faultline.sources.replay import TableReplay
from faultline.sources.tables import (
    HTTP_REQUESTS,
    PAST_ALERT_LINES,
    SOCKET_LINES,
    TOPIC_MESSAGES,
)
from faultline.streaming.audit import AuditedMonitor
from faultline.streaming.counter import get_latest_total, start_counter
from faultline.streaming.deny_list import DenyList
from faultline.streaming.findings import (
    AlertCooldown,
    ErrorEpisodes,
    FailureRecovery,
    WidespreadFailures,
)
from faultline.streaming.monitor import (
    AlertMonitor,
    BurstMonitor,
    Clock,
    DeduplicatingMonitor,
    FinalAlerts,
)
from faultline.streaming.publisher import publish_and_monitor
from faultline.streaming.storage import ErrorFeed
from faultline.streaming.upserts import AlertTable, DailyMetrics

# Upsert jobs run three batches: an initial insert, a merge, and a merge into previously merged rows.
UPSERT_SLICES = 3


def error_alert_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a client gets more than one error on the same URL in a five-second arrival-time window."""
    return AlertMonitor(create_work_folder(spark, "monitor")).run(
        TOPIC_MESSAGES.stream(spark, data_dir)
    )


def error_alert_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the monitor halfway through; the alert files must contain each final count exactly once."""
    monitor = AlertMonitor(create_work_folder(spark, "monitor"))
    for messages in TableReplay(spark, data_dir):
        monitor.catch_up(messages)
    return count_final_lines(monitor.files.read(spark))


def error_alert_monitor_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert by processing time. A backlog falls into a single window, so the result is nondeterministic."""
    monitor = AlertMonitor(create_work_folder(spark, "monitor"), clock=Clock.PROCESSING)
    return monitor.run(TOPIC_MESSAGES.stream(spark, data_dir))


def get_error_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a running total of failed GET requests in the TCP feed, and return the final total."""
    query = start_counter(SOCKET_LINES.stream(spark, data_dir), availableNow=True)
    query.awaitTermination()
    return spark.range(1, numPartitions=1).select(
        F.lit(get_latest_total(query)).cast("long").alias("error_count")
    )


def publish_then_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish requests as messages, consume them and alert by event time."""
    alerts = publish_and_monitor(
        HTTP_REQUESTS.read(spark, data_dir), create_work_folder(spark, "end-to-end")
    )
    return alerts.select(*ALERT_KEY, "error_count")


def error_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every failed request in the topic with its processing timestamp."""
    return ErrorFeed(create_work_folder(spark, "error-feed")).run(
        TOPIC_MESSAGES.stream(spark, data_dir)
    )


def error_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on more than five errors per client and URL in a sliding five-second event-time window."""
    return BurstMonitor(create_work_folder(spark, "bursts")).run(
        TOPIC_MESSAGES.stream(spark, data_dir)
    )


def final_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each alert once, after its window has closed, so that state stays bounded."""
    return FinalAlerts(create_work_folder(spark, "final-alerts")).run_replay(
        TableReplay(spark, data_dir)
    )


def monitor_health_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly counts of messages, kept and dropped errors, and alerts for a bounded-state monitor."""
    hourly_metrics = AuditedMonitor(
        create_work_folder(spark, "audited-monitor")
    ).run_replay(TableReplay(spark, data_dir))
    # Messages are replayed in arrival order, so no error is overdue.
    return hourly_metrics.drop("overdue_errors")


def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts that a bounded-state monitor missed or undercounted, using its quarantined errors."""
    monitor = AuditedMonitor(create_work_folder(spark, "audited-monitor"))
    for messages in TableReplay(spark, data_dir):
        monitor.catch_up(messages)
    return monitor.correct(spark)


def client_deny_list_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ban clients after an error burst, with longer bans for repeat offenders, and count blocked requests per ban."""
    return DenyList(create_work_folder(spark, "deny-list")).run_replay(
        TableReplay(spark, data_dir)
    )


def alerts_without_redelivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert by arrival time after deduplicating redelivered messages."""
    return DeduplicatingMonitor(create_work_folder(spark, "deduplicated")).run(
        TOPIC_MESSAGES.stream(spark, data_dir)
    )


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one per minute for each client and URL, and count the suppressed alerts."""
    return AlertCooldown(create_work_folder(spark, "cooldown")).run(
        HTTP_REQUESTS.stream(spark, data_dir)
    )


def widespread_failures_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which most requests to a page failed, affecting three or more clients, even if only once each."""
    return WidespreadFailures(create_work_folder(spark, "widespread")).run(
        HTTP_REQUESTS.stream(spark, data_dir)
    )


def error_episodes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's errors across all URLs, with a maximum gap of 30 seconds."""
    return ErrorEpisodes(create_work_folder(spark, "episodes")).run(
        TOPIC_MESSAGES.stream(spark, data_dir)
    )


def failure_recovery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each server error was followed within a minute by a success for the same client and URL."""
    return FailureRecovery(create_work_folder(spark, "recovery")).run(
        HTTP_REQUESTS.stream(spark, data_dir)
    )


def upsert_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current row per alert, bootstrapping from the historical alert file and upserting from the topic."""
    job = AlertTable(create_work_folder(spark, "alert-table"))
    job.load_history(PAST_ALERT_LINES.read(spark, data_dir))
    return job.run_replay(TableReplay(spark, data_dir, min_slices=UPSERT_SLICES))


def upsert_daily_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily error frequency per client and per URL, updating past days when late data arrives."""
    job = DailyMetrics(create_work_folder(spark, "daily-metrics"))
    return job.run_replay(TableReplay(spark, data_dir, min_slices=UPSERT_SLICES))
