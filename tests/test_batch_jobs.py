"""Tests for the files written by batch jobs, including on reruns."""

from __future__ import annotations

import logging
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from faultline.operators.rendering import render_combined
from faultline.operators.scaling import Stages, materialize
from faultline.plans import batch_jobs
from faultline.sources import folders
from faultline.sources.lines import read_lines
from faultline.sources.tables import ALERT_RULES, ARCHIVED_LINES, HTTP_REQUESTS
from faultline.sources.topics import FolderTopic
from faultline.streaming.publisher import Publisher, publish_requests
from faultline.streaming.storage import ErrorFeed
from tests.builders import (
    make_combined_line,
    create_df,
    create_lines_df,
    make_request,
    create_requests_df,
)
from tests.support import collect_sorted_rows

DAY = 86_400


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def test_replay_overwrites_only_affected_day_partitions(spark, tmp_path):
    (tmp_path / "log_day=2025-01-01").mkdir()
    batch_jobs.replay_alerts(
        create_lines_df(spark, [make_combined_line(0), make_combined_line(DAY)] * 2),
        str(tmp_path),
    )
    batch_jobs.replay_alerts(
        create_lines_df(spark, [make_combined_line(DAY, offset_minutes=-240)] * 3),
        str(tmp_path),
    )

    assert read_output_lines(tmp_path / "log_day=2025-03-30") == [
        "[2025-03-30 00:00:00] ALERTE: 2 erreurs pour /a par 10.0.0.1"
    ]
    assert read_output_lines(tmp_path / "log_day=2025-03-31") == [
        "[2025-03-31 00:00:00] ALERTE: 3 erreurs pour /a par 10.0.0.1"
    ]
    assert (tmp_path / "log_day=2025-01-01").is_dir()


def test_compaction_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    template = "[2025-03-30 00:00:00] ALERTE: {} erreurs pour /a par 10.0.0.1"
    history_df = create_lines_df(
        spark, ["cut off", template.format(2), template.format(3), template.format(2)]
    )
    for _ in range(2):
        compacted_df = batch_jobs.compact_alerts(history_df, str(tmp_path))
        assert collect_sorted_rows(
            compacted_df, "error_count", "times_written", "first_line_id"
        ) == [(3, 3, 1)]
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "quarantine")), "line_id", "line"
        ) == [(0, "cut off")]


def test_unify_feeds_parses_or_quarantines_every_line(spark, tmp_path):
    line_with_user = make_combined_line(0, ip="::1").replace(" - - ", " - ana ")
    feeds = {
        "socket": create_lines_df(spark, [f"  {line_with_user}", ""]),
        "archive": create_lines_df(spark, ["x", make_combined_line(0)]),
    }
    unified_df = batch_jobs.unify_feeds(feeds, str(tmp_path))
    assert collect_sorted_rows(
        unified_df, "feed", "line_id", "client", "user_name"
    ) == [
        ("archive", 1, "10.0.0.1", None),
        ("socket", 0, "::1", "ana"),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "feed", "line_id") == [
        ("archive", 0),
        ("socket", 1),
    ]


def test_fold_archive_preserves_line_order_per_file(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        {"line_id": n, "file_name": "big" if n % 7 else "small", "line": f"line {n}"}
        for n in range(300)
    ]
    batch_jobs.fold_archive(create_df(spark, ARCHIVED_LINES, rows[::-1]), str(tmp_path))
    assert len(list((tmp_path / "file_name=big").glob("part-*"))) > 1
    for name in ("big", "small"):
        assert read_output_lines(tmp_path / f"file_name={name}") == [
            row["line"] for row in rows if row["file_name"] == name
        ]


def test_reports_invalid_rules_and_applies_valid_rules(
    spark, awkward_dir, tmp_path, caplog
):
    invalid_rules = [
        {"rule_id": rule_id, "is_enabled": True} for rule_id in range(100, 150)
    ]
    rules_df = ALERT_RULES.read(spark, awkward_dir).union(
        create_df(spark, ALERT_RULES, invalid_rules)
    )
    report_path = str(tmp_path)
    with caplog.at_level(logging.WARNING, logger=batch_jobs.logger.name):
        alerts_df = batch_jobs.apply_rules(
            HTTP_REQUESTS.read(spark, awkward_dir), rules_df, report_path
        )
    assert collect_sorted_rows(alerts_df.select("rule_id").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]
    assert [record.args for record in caplog.records] == [(53, report_path)]
    report_rows = collect_sorted_rows(
        spark.read.parquet(report_path), "rule_id", "problems"
    )
    assert [rule_id for rule_id, _ in report_rows] == [8, 9, 10, *range(100, 150)]
    assert report_rows[0] == (8, "window_seconds must be positive")


def with_read_counter(rows):
    """Return a pass-through DataFrame and an accumulator that counts every row read from it."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


def test_publish_requests_scans_input_once(spark, tmp_path):
    requests_df, rows_read = with_read_counter(
        create_requests_df(
            spark, [make_request(request_id, 0) for request_id in range(7)]
        )
    )
    publish_requests(
        requests_df, FolderTopic(str(tmp_path / "topic")), str(tmp_path / "archive")
    )
    assert rows_read.value == 7


@pytest.mark.parametrize("is_live", [False, True])
def test_publishing_splits_large_partition_across_tasks(
    spark, settings, tmp_path, is_live
):
    settings(
        {"parquet.block.size": "16384", "spark.sql.files.maxPartitionBytes": "16384"}
    )
    urls_df = spark.range(4_000, numPartitions=1).select(
        F.md5(F.col("id").cast("string")).alias("url")
    )
    requests_df = urls_df.crossJoin(
        F.broadcast(create_requests_df(spark, [make_request(1, 0)]).drop("url"))
    )
    published_rows = []
    topic = SimpleNamespace(
        publish=lambda lines_df: published_rows.extend(
            lines_df.select(F.spark_partition_id(), "line").collect()
        )
    )
    if is_live:
        Publisher(str(tmp_path), topic).send(
            render_combined(requests_df).select("request_id", "line"), 0
        )
    else:
        publish_requests(requests_df, topic, str(tmp_path / "archive"))
    assert (
        len(published_rows) == 4_000
        and max(Counter(partition_id for partition_id, _ in published_rows).values())
        <= 1_000
    )
    assert sorted(
        row.value for row in spark.read.text(str(tmp_path / "archive")).collect()
    ) == sorted(line for _, line in published_rows)


def test_unify_feeds_scans_input_once(spark, tmp_path):
    lines_df, rows_read = with_read_counter(
        create_lines_df(spark, [make_combined_line(0), "noise", None])
    )
    assert batch_jobs.unify_feeds({"feed": lines_df}, str(tmp_path)).count() == 1
    assert rows_read.value == 3


def test_error_feed_scans_batch_once(spark, tmp_path):
    errors_df, rows_read = with_read_counter(
        spark.createDataFrame(
            [("small", 2), ("large", 100_001)], "url string, copies int"
        )
    )
    ErrorFeed(str(tmp_path)).store(errors_df, 0)
    assert (
        rows_read.value == 2
        and spark.read.parquet(str(tmp_path / "errors")).count() == 100_003
    )


def test_intermediate_results_are_deleted_when_replaced_and_on_exit(spark):
    def files_exist(df):
        return all(folders.exists(spark, file) for file in df.inputFiles())

    with Stages() as intermediates:
        first_df = intermediates.materialize(spark.range(3))
        second_df = intermediates.materialize(
            first_df.filter("id > 0"), replacing=first_df
        )
        untracked_df = materialize(second_df)
        intermediates.release(untracked_df)
        assert not files_exist(first_df) and files_exist(second_df)
    assert not files_exist(second_df) and collect_sorted_rows(untracked_df) == [
        (1,),
        (2,),
    ]


def test_publishing_twice_appends_messages_with_unique_partition_offsets(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    archive_dir = str(tmp_path / "archive")
    for _ in range(2):
        publish_requests(
            create_requests_df(spark, [make_request(1, 0, url="/é")] * 2),
            topic,
            archive_dir,
        )
    expected_line = (
        '10.0.0.1 - - [30/Mar/2025:00:00:00 +0000] "GET /é HTTP/1.1" 404 - "-" "-"'
    )
    messages_df = topic.read(spark)
    assert (
        collect_sorted_rows(messages_df, "topic", "msg_key", "payload")
        == [("logs", None, expected_line.encode())] * 4
    )
    assert len(set(collect_sorted_rows(messages_df, "partition_id", "msg_offset"))) == 4
    assert collect_sorted_rows(read_lines(spark, archive_dir)) == [(expected_line,)] * 4
