"""Jobs that derive alerts and alert tuning metrics from stored requests and alert files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import alert_history, alerts, budget, bursts
from faultline.operators.parsing import parse_topic_errors
from faultline.operators.selection import filter_errors
from faultline.plans import batch_jobs
from faultline.sinks.text import append_lines
from faultline.sources.folders import create_work_folder
from faultline.sources.lines import read_lines
from faultline.sources.tables import (
    ALERT_RULES,
    ARCHIVED_LINES,
    HTTP_REQUESTS,
    PAST_ALERT_LINES,
    TOPIC_MESSAGES,
)


def windowed_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per URL, client and five-second window, and flag counts above the alert threshold."""
    counts = alerts.count_errors_by_window(
        filter_errors(HTTP_REQUESTS.read(spark, data_dir), "log_ts", *alerts.URL_IP_KEY)
    )
    return counts.withColumn("is_alert", F.col("error_count") > alerts.THRESHOLD)


def replay_archive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archive as text files and rebuild its alerts by event time, partitioned by day."""
    folder = create_work_folder(spark, "archive-replay")
    append_lines(ARCHIVED_LINES.read(spark, data_dir), f"{folder}/archive")
    return batch_jobs.replay_alerts(
        read_lines(spark, f"{folder}/archive"), f"{folder}/alerts"
    )


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each second that ends a burst of more than five errors in under five seconds for one client and URL."""
    return bursts.find_bursts(HTTP_REQUESTS.read(spark, data_dir))


def bursts_missed_by_fixed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts that span a window boundary and would be missed by five-second tumbling windows."""
    return bursts.find_bursts_split_by_windows(HTTP_REQUESTS.read(spark, data_dir))


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert counts across four window lengths and five thresholds."""
    return alerts.backtest_thresholds(HTTP_REQUESTS.read(spark, data_dir))


def alert_lateness_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors and alerts the monitor would lose at each allowed lateness setting."""
    return alerts.backtest_lateness(
        parse_topic_errors(TOPIC_MESSAGES.read(spark, data_dir), timed=True)
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which server errors burn the error budget of a 99% SLO fast enough to trigger a page."""
    return budget.find_budget_burns(HTTP_REQUESTS.read(spark, data_dir))


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert rules table against the requests, and report enabled rules that are invalid."""
    requests = HTTP_REQUESTS.read(spark, data_dir)
    rules = ALERT_RULES.read(spark, data_dir)
    return batch_jobs.apply_rules(
        requests, rules, create_work_folder(spark, "invalid-rules")
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the client's activity in the preceding minute and the URL's last success time."""
    return alerts.build_alerts_with_context(HTTP_REQUESTS.read(spark, data_dir))


def compare_alert_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival-time alerts against event-time alerts to find false positives and missed alerts."""
    return alerts.compare_event_and_arrival_alerts(
        parse_topic_errors(TOPIC_MESSAGES.read(spark, data_dir), timed=True)
    )


def compact_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the append-only alert file into a table with one row per alert, and quarantine malformed lines."""
    return batch_jobs.compact_alerts(
        PAST_ALERT_LINES.read(spark, data_dir),
        create_work_folder(spark, "alert-history"),
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge past alerts into incidents when they share a client and URL and start at most a minute apart."""
    return alert_history.merge_incidents(
        alert_history.get_latest_alerts(PAST_ALERT_LINES.read(spark, data_dir))
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clients with past alerts that trigger alerts again in the current topic."""
    past_alerts = alert_history.get_latest_alerts(
        PAST_ALERT_LINES.read(spark, data_dir)
    )
    counts = alerts.count_errors_by_window(
        parse_topic_errors(TOPIC_MESSAGES.read(spark, data_dir)), "broker_ts"
    )
    return alert_history.find_repeat_offenders(
        past_alerts, alerts.filter_above_threshold(counts)
    )
