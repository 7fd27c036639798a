"""Jobs for decoding, parsing, rendering, publishing and archiving log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.http import is_error
from faultline.operators import parsing, rendering
from faultline.plans import batch_jobs
from faultline.sinks.text import append_lines
from faultline.sources.folders import create_work_folder
from faultline.sources.lines import read_lines
from faultline.sources.replay import TableReplay
from faultline.sources.tables import (
    ARCHIVED_LINES,
    HTTP_REQUESTS,
    SOCKET_LINES,
    TOPIC_MESSAGES,
)
from faultline.sources.topics import FolderTopic
from faultline.streaming.publisher import publish_requests
from faultline.streaming.storage import RequestIngest, TopicArchive


def decode_topic_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into a text line, flagging invalid UTF-8 instead of failing."""
    is_valid = F.is_valid_utf8(F.col("payload").cast("string"))
    decoded = parsing.decode_payloads(TOPIC_MESSAGES.read(spark, data_dir))
    return decoded.select(
        "partition_id", "msg_offset", "line", is_valid.alias("is_valid")
    )


def extract_get_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the GET status code from each line of the TCP feed (0 if absent), and flag errors."""
    statuses = parsing.with_get_status(SOCKET_LINES.read(spark, data_dir))
    return statuses.select("line_id", "status", is_error().alias("is_error"))


def parse_combined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived line into typed fields; unparseable lines get status 0."""
    return parsing.parse_lines(ARCHIVED_LINES.read(spark, data_dir)).drop(
        "file_name", "line"
    )


def expand_repeat_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand syslog "message repeated N times" markers in the archive into the original lines.

    ``kept_minus_one`` flags the rows that remain if a marker is interpreted as max(N - 1, 1) copies.
    """
    archive = ARCHIVED_LINES.read(spark, data_dir).select("line_id", "line")
    expanded = parsing.expand_markers(archive).withColumnRenamed(
        "copies", "repeat_count"
    )
    is_retained = (F.col("copy_no") < F.col("repeat_count")) | (
        F.col("repeat_count") == 1
    )
    return expanded.select(
        "line_id",
        "copy_no",
        "repeat_count",
        is_retained.alias("kept_minus_one"),
        "line",
    )


def collapse_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the archive losslessly by collapsing runs of identical request lines into repeat markers."""
    return batch_jobs.fold_archive(
        ARCHIVED_LINES.read(spark, data_dir),
        create_work_folder(spark, "folded-archive"),
    )


def unify_log_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both feeds into one request table, including IPv6 clients and named users; quarantine other lines."""
    feeds = {
        "socket": SOCKET_LINES.read(spark, data_dir),
        "archive": ARCHIVED_LINES.read(spark, data_dir),
    }
    return batch_jobs.unify_feeds(feeds, create_work_folder(spark, "unified"))


def export_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export requests as text files in the short log format used by the GET error counter, and read them back."""
    folder = create_work_folder(spark, "short-lines")
    append_lines(rendering.render_short(HTTP_REQUESTS.read(spark, data_dir)), folder)
    return read_lines(spark, folder)


def publish_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish requests in combined log format to a folder topic and a text archive, and return the topic's messages."""
    folder = create_work_folder(spark, "published")
    topic = FolderTopic(f"{folder}/topic")
    publish_requests(
        HTTP_REQUESTS.read(spark, data_dir), topic, archive=f"{folder}/archive"
    )
    messages = parsing.decode_payloads(topic.read(spark, "request_id long"))
    return messages.select(
        "request_id", "line", F.length("payload").alias("payload_bytes")
    )


def archive_topic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as text files partitioned by day, restarting halfway, and count each stored line's copies."""
    lines = TopicArchive(create_work_folder(spark, "topic-archive")).run_replay(
        TableReplay(spark, data_dir)
    )
    return lines.groupBy("arrival_day", "line").agg(F.count("*").alias("copies"))


def ingest_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a typed table partitioned by day, exactly once across a restart; quarantine rejects."""
    return RequestIngest(create_work_folder(spark, "ingest")).run_replay(
        TableReplay(spark, data_dir)
    )
