"""Health checks for the log pipeline: data loss, delivery lag, idle partitions, rejected lines and clock skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.operators import delivery, templates
from faultline.plans import batch_jobs
from faultline.sinks.text import AlertFileSink
from faultline.sources.folders import create_work_folder
from faultline.sources.tables import ARCHIVED_LINES, TOPIC_MESSAGES
from faultline.sources.topics import FolderTopic
from faultline.streaming.findings import SilentPartitions


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the topic, since the monitor silently skips missing messages."""
    return delivery.find_offset_gaps(TOPIC_MESSAGES.read(spark, data_dir))


def topic_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery lag to the topic, to detect backlogs and tune the allowed lateness."""
    return delivery.compute_delivery_lag(TOPIC_MESSAGES.read(spark, data_dir))


def silent_partitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn when a partition is idle for over 15 minutes, because missing logs cannot trigger alerts."""
    return SilentPartitions(create_work_folder(spark, "silences")).run(
        TOPIC_MESSAGES.stream(spark, data_dir)
    )


def rejected_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic lines rejected by the parser per day and reason, including how many are failed GETs."""
    return delivery.count_parser_outcomes(TOPIC_MESSAGES.read(spark, data_dir))


def rejected_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine templates from archived lines that the parser rejects, to reveal unsupported formats and server faults."""
    return templates.extract_rejected_templates(ARCHIVED_LINES.read(spark, data_dir))


def reconcile_archive_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the publishers' archive with the topic to find lines lost, duplicated or corrupted in transit."""
    return delivery.reconcile(
        ARCHIVED_LINES.read(spark, data_dir), TOPIC_MESSAGES.read(spark, data_dir)
    )


def host_delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute messages to hosts using the archive, and distinguish stalled hosts from hosts with clock skew."""
    return delivery.find_host_faults(
        ARCHIVED_LINES.read(spark, data_dir), TOPIC_MESSAGES.read(spark, data_dir)
    )


def recover_lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend archived lines that are missing from the topic, and backfill the alerts missed as a result."""
    archive = ARCHIVED_LINES.read(spark, data_dir)
    messages = TOPIC_MESSAGES.read(spark, data_dir)
    folder = create_work_folder(spark, "recovery")
    return batch_jobs.recover_missing_lines(
        archive,
        messages,
        FolderTopic(f"{folder}/topic"),
        AlertFileSink(f"{folder}/alerts"),
    )
