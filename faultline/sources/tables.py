"""Source tables and their schemas. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Limits the work and shuffle size per micro-batch when streaming stored data.
BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, which avoids schema inference on read."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table in place. The braces turn the path into a glob, which allows it to be a single file."""
        return stream_parquet(spark, f"{data_dir}/{{{self.name}.parquet}}", self.schema)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` in size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(path)
    )


# Structured request records. Delivery is at-least-once: rows with the same request_id are duplicates.
HTTP_REQUESTS = Table(
    "http_requests",
    "request_id long, ip string, log_ts timestamp, method string, url string, http_version string, "
    "status int, size_bytes long, referrer string, user_agent string",
)

# Log topic messages. Rows with the same partition_id and msg_offset are duplicates.
TOPIC_MESSAGES = Table(
    "topic_messages",
    "partition_id long, msg_offset long, topic string, msg_key binary, payload binary, "
    "broker_ts timestamp, ts_type int",
)

# Archived web server log lines; line_id is unique and increases with position within a file.
ARCHIVED_LINES = Table("archived_lines", "line_id long, file_name string, line string")

# Lines received from the TCP feed.
SOCKET_LINES = Table("socket_lines", "line_id long, received_ts timestamp, line string")

# An append-only alert log, including updates and retried batches.
PAST_ALERT_LINES = Table("past_alert_lines", "line_id long, line string")

# Analyst-assigned client labels; is_abusive is null if undecided.
CLIENT_LABELS = Table(
    "client_labels",
    "label_id long, ip string, is_abusive boolean, labelled_ts timestamp",
)

# A manually maintained registry of client networks; CIDR blocks may be nested, duplicated or malformed.
ADDRESS_BLOCKS = Table(
    "address_blocks", "block_id long, cidr string, owner_name string"
)

# Alert settings, one rule per row.
ALERT_RULES = Table(
    "alert_rules",
    "rule_id long, rule_name string, keyed_by string, window_seconds int, threshold int, "
    "status_codes array<int>, url_prefix string, is_enabled boolean",
)

ALL_TABLES = (
    HTTP_REQUESTS,
    TOPIC_MESSAGES,
    ARCHIVED_LINES,
    SOCKET_LINES,
    PAST_ALERT_LINES,
    CLIENT_LABELS,
    ADDRESS_BLOCKS,
    ALERT_RULES,
)
