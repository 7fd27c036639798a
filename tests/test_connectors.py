"""Tests for connector settings and work directories. No test connects to a broker or opens a socket."""

from __future__ import annotations

import json
from pathlib import Path
from unittest import mock

import pytest

from faultline.operators.parsing import parse_topic_errors
from faultline.sources import folders
from faultline.sources.lines import read_lines, read_socket
from faultline.sources.replay import TableReplay
from faultline.sources.tables import TOPIC_MESSAGES
from faultline.sources.topics import KafkaTopic, kafka_records_to_messages
from tests.builders import (
    timestamp_at,
    make_combined_line,
    create_lines_df,
    make_message,
    write_tables,
)
from tests.support import collect_sorted_rows

# Dummy credentials for these tests.
ENVIRONMENT = {
    "CLIENT_USERNAME": "test-user",
    "CLIENT_PASSWORD": 'made"up\\',
    "JKS_PASSWORD": "made-up-store",
}


def load_kafka_topic(tmp_path, environment=ENVIRONMENT, **settings) -> KafkaTopic:
    path = tmp_path / "kafka.json"
    path.write_text(
        json.dumps({"bootstrap_servers": "broker.example:9093", **settings})
    )
    return KafkaTopic.from_settings(str(path), environment)


def test_source_options(tmp_path):
    assert load_kafka_topic(
        tmp_path, truststore_location="trust.jks"
    ).source_options() == {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required "
        'username="test-user" password="made\\"up\\\\";',
        "kafka.ssl.endpoint.identification.algorithm": "https",
        "kafka.ssl.truststore.location": "trust.jks",
        "kafka.ssl.truststore.password": "made-up-store",
        "subscribe": "logs",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_sink_options_with_pem_ca_and_hostname_verification_disabled(tmp_path):
    options = load_kafka_topic(
        tmp_path, log_topic="web", ssl_cafile="ca.pem", verify_hostname=False
    ).sink_options()
    assert options["topic"] == "web" and "subscribe" not in options
    assert (
        options["kafka.ssl.truststore.type"] == "PEM"
        and "kafka.ssl.truststore.password" not in options
    )
    assert options["kafka.ssl.endpoint.identification.algorithm"] == ""


def test_example_config_sets_max_offsets_per_trigger():
    config_path = Path(__file__).parents[1] / "config" / "kafka.example.json"
    assert (
        KafkaTopic.from_settings(str(config_path), ENVIRONMENT).source_options()[
            "maxOffsetsPerTrigger"
        ]
        == "50000000"
    )


def test_credentials_are_required_and_hidden_from_repr(tmp_path):
    topic_repr = repr(load_kafka_topic(tmp_path))
    assert "test-user" not in topic_repr and "made" not in topic_repr
    with pytest.raises(ValueError, match="CLIENT_PASSWORD"):
        load_kafka_topic(tmp_path, {"CLIENT_USERNAME": "test-user"})


def test_kafka_sink_writes_utf8_values_without_keys(spark, tmp_path):
    topic = load_kafka_topic(tmp_path)
    written_dfs = []
    with mock.patch(
        "pyspark.sql.readwriter.DataFrameWriter.save",
        lambda writer: written_dfs.append(writer._df),
    ):
        topic.publish(create_lines_df(spark, ["é"]))
    assert written_dfs[0].columns == ["value"] and collect_sorted_rows(
        written_dfs[0]
    ) == [("é".encode(),)]


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    records_df = spark.createDataFrame(
        [(None, make_combined_line(0).encode(), "logs", 3, 7, timestamp_at(1), 1)],
        schema,
    )
    messages_df = kafka_records_to_messages(records_df)
    assert messages_df.dtypes == spark.createDataFrame([], TOPIC_MESSAGES.schema).dtypes
    assert collect_sorted_rows(
        parse_topic_errors(messages_df),
        "partition_id",
        "msg_offset",
        "broker_ts",
        "status",
    ) == [(3, 7, timestamp_at(1), 404)]


@pytest.mark.parametrize(
    "address, host, port",
    [((), "localhost", "9999"), (("feed.invalid", 1234), "feed.invalid", "1234")],
)
def test_socket_source_streams_lines_from_configured_address(
    spark, address, host, port
):
    lines_df = read_socket(spark, *address)
    options = (
        lines_df._jdf.queryExecution().analyzed().collectLeaves().head().extraOptions()
    )
    assert lines_df.isStreaming and lines_df.dtypes == [("line", "string")]
    assert (options.get("host"), options.get("port")) == (host, port)


def test_reads_text_files_recursively_and_replaces_invalid_bytes(spark, tmp_path):
    (tmp_path / "web1").mkdir()
    # A synthetic log file with deliberately invalid UTF-8.
    (tmp_path / "web1" / "day.log").write_bytes(b"a\r\n\n\xffb\n")
    assert collect_sorted_rows(read_lines(spark, str(tmp_path))) == [
        ("",),
        ("a",),
        ("�b",),
    ]


def test_replay_delivers_all_rows_in_timestamp_order(spark, tmp_path):
    rows = [make_message(offset, (offset * 37) % 90, "x") for offset in range(90)]
    data_dir = write_tables(tmp_path, {"topic_messages": rows})
    batches = []
    for stream in TableReplay(spark, data_dir, min_slices=3):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(
                collect_sorted_rows(batch_df, "broker_ts")
            )
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert len(batches) == 3 and all(len(batch) > 20 for batch in batches)
    assert sum(batches, []) == [(timestamp_at(second),) for second in range(90)]


def test_work_folder_requires_shared_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.sparkContext.master = "yarn"
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    cluster_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_work_folder(cluster_spark, "stage")

    cluster_spark.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert folders.create_work_folder(cluster_spark, "stage").startswith(
        "hdfs://shared/checkpoints/stage-"
    )
