"""Log topic backends: a secured Kafka topic for production and a file-based substitute.

Both return streams with the ``TOPIC_MESSAGES`` schema and publish a ``line`` column as keyless UTF-8
messages, so jobs can use them interchangeably.
"""

from __future__ import annotations

import json
import os
import secrets
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.sources import folders
from faultline.sources.tables import TOPIC_MESSAGES, stream_parquet

DEFAULT_TOPIC = "logs"

# Environment variables that hold the credentials.
USERNAME_VARIABLE = "CLIENT_USERNAME"
PASSWORD_VARIABLE = "CLIENT_PASSWORD"
TRUSTSTORE_PASSWORD_VARIABLE = "JKS_PASSWORD"

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
_LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed over TLS with SASL/PLAIN authentication. Requires Spark's Kafka connector package.

    The broker certificate is verified against a JKS truststore, a PEM CA file or the JVM's default
    truststore, in that order of precedence. Credentials are excluded from ``repr``.
    """

    bootstrap_servers: str
    username: str = field(repr=False)
    password: str = field(repr=False)
    name: str = DEFAULT_TOPIC
    truststore: str | None = None
    truststore_password: str | None = field(default=None, repr=False)
    ca_file: str | None = None
    verify_hostname: bool = True
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    max_offsets_per_batch: int | None = None

    @classmethod
    def from_settings(
        cls, path: str, environment: Mapping[str, str] = os.environ
    ) -> KafkaTopic:
        """Load broker settings from a JSON file and credentials from environment variables."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        missing_vars = [
            name
            for name in (USERNAME_VARIABLE, PASSWORD_VARIABLE)
            if not environment.get(name)
        ]
        if missing_vars:
            raise ValueError(
                f"the broker login needs the environment variables {', '.join(missing_vars)}"
            )
        if "bootstrap_servers" not in settings:
            raise ValueError(f"{path} does not name any bootstrap_servers")
        optional_keys = (
            "verify_hostname",
            "starting_offsets",
            "fail_on_data_loss",
            "max_offsets_per_batch",
        )
        return cls(
            bootstrap_servers=settings["bootstrap_servers"],
            username=environment[USERNAME_VARIABLE],
            password=environment[PASSWORD_VARIABLE],
            name=settings.get("log_topic", DEFAULT_TOPIC),
            truststore=settings.get("truststore_location"),
            truststore_password=environment.get(TRUSTSTORE_PASSWORD_VARIABLE),
            ca_file=settings.get("ssl_cafile"),
            **{key: settings[key] for key in optional_keys if key in settings},
        )

    def source_options(self) -> dict[str, str]:
        """Options of the Kafka source. ``startingOffsets`` applies only while there is no checkpoint."""
        options = {
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_offsets_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_batch)
        return self._connection_options() | options

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return self._connection_options() | {"topic": self.name}

    def stream(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def publish(self, lines_df: DataFrame) -> None:
        """Publish each line from the executors. Delivery is at-least-once: task retries can produce duplicates."""
        lines_df.select(_payload().alias("value")).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def _connection_options(self) -> dict[str, str]:
        jaas_config = f"{_LOGIN_MODULE} required username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": jaas_config,
            "kafka.ssl.endpoint.identification.algorithm": (
                "https" if self.verify_hostname else ""
            ),
        }
        if self.truststore:
            options["kafka.ssl.truststore.location"] = self.truststore
            if self.truststore_password:
                options["kafka.ssl.truststore.password"] = self.truststore_password
        elif self.ca_file:
            options |= {
                "kafka.ssl.truststore.location": self.ca_file,
                "kafka.ssl.truststore.type": "PEM",
            }
        return options


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files, for development and deployments without Kafka.

    Each :meth:`publish` call uses a new partition ID, so (partition, offset) uniquely identifies a message.
    Columns other than ``line`` are stored with the message, similar to Kafka headers.
    """

    path: str
    name: str = DEFAULT_TOPIC

    def stream(self, spark: SparkSession) -> DataFrame:
        folders.make_folder(spark, self.path)
        return stream_parquet(spark, self.path, TOPIC_MESSAGES.schema)

    def read(self, spark: SparkSession, header_schema: str | None = None) -> DataFrame:
        """Read all published messages, including any extra columns declared in ``header_schema``."""
        return spark.read.schema(
            ", ".join(filter(None, (TOPIC_MESSAGES.schema, header_schema)))
        ).parquet(self.path)

    def publish(self, lines_df: DataFrame) -> None:
        messages_df = lines_df.withColumns(
            {
                "partition_id": F.lit(secrets.randbits(63)).cast("long"),
                "msg_offset": F.monotonically_increasing_id(),
                "topic": F.lit(self.name),
                "msg_key": F.lit(None).cast("binary"),
                "payload": _payload(),
                "broker_ts": F.current_timestamp(),
                "ts_type": F.lit(_LOG_APPEND_TIME),
            }
        )
        messages_df.drop("line").write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Rename and cast Kafka source columns to match the ``TOPIC_MESSAGES`` schema."""
    return records_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def _payload() -> Column:
    return F.col("line").cast("binary")


def _quote_jaas_value(secret: str) -> str:
    """Quote and escape a JAAS config value so it cannot break out of its string literal."""
    escaped = (
        secret.replace("\\", "\\\\")
        .replace('"', '\\"')
        .replace("\n", "\\n")
        .replace("\r", "\\r")
    )
    return f'"{escaped}"'
