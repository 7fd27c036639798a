"""Streaming results do not depend on batch boundaries, arrival order, restarts or retried batches."""

from __future__ import annotations

import datetime
import shutil
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from faultline.plans import delivery, lines, monitoring
from faultline.session import CLUSTER_STREAMING_SETTINGS
from faultline.sources.tables import HTTP_REQUESTS, PAST_ALERT_LINES, TOPIC_MESSAGES
from faultline.streaming import findings, monitor, storage, upserts
from tests.builders import (
    UTC,
    FileStreamSource,
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    delete_last_commit,
    create_df,
    create_lines_df,
    make_message,
    make_request,
)
from tests.support import assert_matches_sql, cases_in_parallel, collect_sorted_rows

DAY = 86_400

# A job, the table that it reads, and the ready-made job whose SQL states its result.
JOBS = [
    (monitor.AlertMonitor, TOPIC_MESSAGES, monitoring.error_alert_monitor),
    (monitor.BurstMonitor, TOPIC_MESSAGES, monitoring.error_bursts_stream),
    (
        monitor.DeduplicatingMonitor,
        TOPIC_MESSAGES,
        monitoring.alerts_without_redelivery_stream,
    ),
    (findings.ErrorEpisodes, TOPIC_MESSAGES, monitoring.error_episodes_stream),
    (findings.SilentPartitions, TOPIC_MESSAGES, delivery.silent_partitions_stream),
    (findings.AlertCooldown, HTTP_REQUESTS, monitoring.alert_cooldown_stream),
    (findings.WidespreadFailures, HTTP_REQUESTS, monitoring.widespread_failures_stream),
    (findings.FailureRecovery, HTTP_REQUESTS, monitoring.failure_recovery_stream),
    (storage.RequestIngest, TOPIC_MESSAGES, lines.ingest_request_table),
    (upserts.AlertTable, TOPIC_MESSAGES, monitoring.upsert_alert_table),
    (upserts.DailyMetrics, TOPIC_MESSAGES, monitoring.upsert_daily_error_metrics),
]

STATE_STORES = {"heap": {}, "rocksdb": CLUSTER_STREAMING_SETTINGS}

# These keep their state in tables, not in Spark's state store.
WITHOUT_STATE_STORE = (
    findings.ErrorEpisodes,
    findings.SilentPartitions,
    findings.FailureRecovery,
    storage.RequestIngest,
    upserts.DailyMetrics,
)


def get_state_stores(job_type) -> list[str]:
    return ["heap"] if job_type in WITHOUT_STATE_STORE else list(STATE_STORES)


def make_out_of_order_batches(rows: list[dict], time: str) -> list[list[dict]]:
    """A random half of the rows, then the rest of the later ones, nothing, and the rest of the earlier ones.

    The cut between later and earlier lies inside a crowd of rows, so that a batch reads only part of a history.
    """
    first, rest = rows[::2], rows[1::2]
    later = [row for row in rest if row[time] and row[time] >= timestamp_at(DAY + 10)]
    earlier = [
        row for row in rest if not row[time] or row[time] < timestamp_at(DAY + 10)
    ]
    return [first, later, [], earlier]


def run_with_crash_recovery(spark, job, table, rows, folder: Path):
    inbox = FileStreamSource(spark, folder / "inbox", table)
    batches = make_out_of_order_batches(
        rows, "broker_ts" if table is TOPIC_MESSAGES else "log_ts"
    )
    job.catch_up(inbox.deliver(*batches[:2]))
    delete_last_commit(job.folder)
    return job.run(inbox.deliver(*batches[2:]))


@pytest.fixture(scope="module")
def deliver_unruly(request, spark, awkward_rows, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("unruly")

    def check(job_type, table, stated_by, store) -> None:
        session = spark.newSession()
        own_folder = folder / f"{job_type.__name__}-{store}"
        for key, value in STATE_STORES[store].items():
            session.conf.set(key, value)
        own_folder.mkdir()
        job = job_type(str(own_folder / "job"))
        rows = awkward_rows[table.name]
        if job_type is upserts.AlertTable:
            job.load_history(PAST_ALERT_LINES.read(session, awkward_dir))
        result = run_with_crash_recovery(session, job, table, rows, own_folder)
        assert assert_matches_sql(result, stated_by, awkward_dir) > 0

        if job_type is storage.RequestIngest:
            key = ("partition_id", "msg_offset")
            stored = collect_sorted_rows(result, *key) + collect_sorted_rows(
                job.quarantine.read(session), *key
            )
            assert Counter(stored) == Counter(
                {(row["partition_id"], row["msg_offset"]) for row in rows}
            )

    with cases_in_parallel(request, check) as await_case:
        yield await_case


def test_the_archive_survives_a_crash(spark, awkward_rows, awkward_dir, tmp_path):
    job = storage.TopicArchive(str(tmp_path / "job"))
    archived = run_with_crash_recovery(
        spark, job, TOPIC_MESSAGES, awkward_rows["topic_messages"], tmp_path
    )
    counted = archived.groupBy("arrival_day", "line").agg(F.count("*").alias("copies"))
    assert_matches_sql(counted, lines.archive_topic_lines, awkward_dir)


def test_the_error_feed_has_one_row_per_copy_and_one_time_per_batch(spark, tmp_path):
    started = datetime.datetime.now(UTC)
    marker = make_message(1, 0, make_repeat_marker(make_combined_line(0), 3))
    bad_time = make_message(2, 0, make_combined_line(0, 999).replace("Mar", "Xyz"))
    stream = FileStreamSource(spark, tmp_path / "inbox").deliver(
        [marker, bad_time, make_message(3, 0, make_combined_line(0, 399))], [bad_time]
    )
    feed = collect_sorted_rows(
        storage.ErrorFeed(str(tmp_path / "job")).run(stream),
        "processed_ts",
        "msg_offset",
        "status",
    )

    assert [row[1:] for row in feed] == [(1, 404)] * 3 + [(2, 999)] * 2
    assert sorted(Counter(row[0] for row in feed).values()) == [1, 4]
    assert started <= feed[0][0] and feed[-1][0] <= datetime.datetime.now(UTC)


def test_the_quarantine_keeps_payload_and_reason(spark, tmp_path):
    # Deliberately damaged payloads, made up for this test.
    payloads = {
        b"\xffA": "other",
        None: "null_payload",
        make_combined_line(0).replace("Mar", "Xyz").encode(): "bad_time",
    }
    job = storage.RequestIngest(str(tmp_path / "job"))
    job.store(
        create_df(
            spark,
            TOPIC_MESSAGES,
            (make_message(n, 0, payload) for n, payload in enumerate(payloads)),
        ),
        0,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            job.quarantine.read(spark), "msg_offset", "payload", "reason"
        )
    ] == list(payloads.items())


def test_a_late_row_withdraws_a_finding(spark, tmp_path):
    job = findings.WidespreadFailures(str(tmp_path / "job"), lateness="1 hour")
    inbox = FileStreamSource(spark, tmp_path / "inbox", HTTP_REQUESTS)
    failures = [
        make_request(number, number, 503, ip=f"10.0.0.{number}") for number in range(3)
    ]
    assert collect_sorted_rows(job.run(inbox.deliver(failures))) == [
        ("/a", timestamp_at(0), 3, 3, 3)
    ]
    assert job.run(inbox.deliver([make_request(9, 9, 200)] * 4)).isEmpty()
    assert [
        row[1]
        for row in collect_sorted_rows(
            job.log.changes(spark), "batch_id", "is_withdrawn"
        )
    ] == [False, True]


def test_a_late_alert_shifts_the_chain_of_notifications(spark, tmp_path):
    def alerts_at(*seconds):
        return [make_request(0, second) for second in seconds for _ in range(2)]

    job = findings.AlertCooldown(str(tmp_path / "job"))
    inbox = FileStreamSource(spark, tmp_path / "inbox", HTTP_REQUESTS)
    columns = ("window_start", "held_back")
    assert collect_sorted_rows(
        job.run(inbox.deliver(alerts_at(0, 55, 120, 160, 190))), *columns
    ) == [
        (timestamp_at(0), 1),
        (timestamp_at(120), 1),
        (timestamp_at(190), 0),
    ]
    assert collect_sorted_rows(job.run(inbox.deliver(alerts_at(100))), *columns) == [
        (timestamp_at(0), 1),
        (timestamp_at(100), 1),
        (timestamp_at(160), 1),
    ]


def test_a_recovery_is_found_across_midnight_in_either_order_and_outlives_later_batches(
    spark, tmp_path
):
    job = findings.FailureRecovery(str(tmp_path / "job"))
    result = job.run(
        FileStreamSource(spark, tmp_path / "inbox", HTTP_REQUESTS).deliver(
            [
                make_request(1, DAY - 1, 500),
                make_request(2, 3 * DAY + 59, 200),
                make_request(3, 5 * DAY, 500),
            ],
            [
                make_request(4, DAY + 59, 302),
                make_request(5, 3 * DAY - 1, 503),
                make_request(6, 5 * DAY, 200),
            ],
            [
                make_request(7, DAY - 59, 200),
                make_request(8, 5 * DAY + 60.5, 200),
                make_request(9, -900 * DAY, 200),
            ],
        )
    )
    assert collect_sorted_rows(result, "request_id", "recovered_ts") == [
        (1, timestamp_at(DAY + 59)),
        (3, None),
        (5, timestamp_at(3 * DAY + 59)),
    ]
    assert collect_sorted_rows(job.log.changes(spark), "batch_id", "request_id") == [
        (0, 1),
        (0, 3),
        (1, 1),
        (1, 5),
    ]


def test_daily_metrics_leave_other_days_alone_and_rebuild_a_lost_day(spark, tmp_path):
    job = upserts.DailyMetrics(str(tmp_path / "job"))
    table = tmp_path / "job" / "table"

    def add(batch_id, *seconds):
        job.add(
            create_df(
                spark,
                TOPIC_MESSAGES,
                (make_message(0, 0, make_combined_line(s)) for s in seconds),
            ),
            batch_id,
        )
        return [
            count
            for _, count in collect_sorted_rows(
                job.read(spark).filter("dimension = 'ip'"), "log_day", "error_count"
            )
        ]

    assert add(0, 0, DAY) == [1, 1]
    untouched = sorted((table / "log_day=2025-03-31").iterdir())
    assert add(1, 1, 2) == [3, 1]
    assert add(1, 1, 2) == [3, 1]
    shutil.rmtree(table / "log_day=2025-03-30")
    assert add(1, 1, 2) == [3, 1]
    assert sorted((table / "log_day=2025-03-31").iterdir()) == untouched


def test_a_live_alert_replaces_a_higher_count_from_the_history(spark, tmp_path):
    job = upserts.AlertTable(str(tmp_path / "job"))
    history = create_lines_df(
        spark, ["[2025-03-30 00:00:00] ALERTE: 9 erreurs pour /a par 10.0.0.1"]
    )
    job.load_history(history)
    inbox = FileStreamSource(spark, tmp_path / "inbox")
    assert collect_sorted_rows(
        job.run(inbox.deliver([make_message(0, 0, make_combined_line(0))])),
        "error_count",
        "origin",
    ) == [(9, "history")]
    assert collect_sorted_rows(
        job.run(inbox.deliver([make_message(1, 0, make_combined_line(1))])),
        "error_count",
        "origin",
    ) == [(2, "topic")]
    with pytest.raises(ValueError, match="started already"):
        job.load_history(history)


@contextmanager
def unreadable(*folders: Path):
    """Spoil the Parquet files below some folders for a while, so that any attempt to read them fails."""
    saved = {
        file: file.read_bytes()
        for folder in folders
        for file in folder.rglob("*.parquet")
    }
    assert saved
    for file, content in saved.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in saved.items():
        file.write_bytes(content)


def test_an_old_error_reads_only_its_own_day_and_episodes_span_midnight(
    spark, tmp_path
):
    def errors_at(*seconds):
        return [make_message(0, 0, make_combined_line(second)) for second in seconds]

    job = findings.ErrorEpisodes(str(tmp_path / "job"))
    inbox = FileStreamSource(spark, tmp_path / "inbox")
    job.catch_up(inbox.deliver(errors_at(DAY - 50, DAY + 10, 2 * DAY, 3 * DAY)))
    with unreadable(
        *(
            tmp_path / "job" / "episodes" / f"log_day={day}"
            for day in ("2025-03-31", "2025-04-01")
        )
    ):
        job.catch_up(inbox.deliver(errors_at(DAY - 20, 3 * DAY + 30)))
    assert collect_sorted_rows(
        job.read(spark), "episode_start", "episode_end", "error_count"
    ) == [
        (timestamp_at(DAY - 50), timestamp_at(DAY + 10), 3),
        (timestamp_at(3 * DAY), timestamp_at(3 * DAY + 30), 2),
    ]


def test_a_late_alert_is_followed_over_midnight_and_no_further(spark, tmp_path):
    def alerts_at(*seconds):
        return [make_request(0, second) for second in seconds for _ in range(2)]

    job = findings.AlertCooldown(str(tmp_path / "job"))
    inbox = FileStreamSource(spark, tmp_path / "inbox", HTTP_REQUESTS)
    job.catch_up(
        inbox.deliver(
            alerts_at(
                DAY - 70, DAY - 30, DAY + 10, DAY + 50, 2 * DAY + 500, 3 * DAY + 500
            )
        )
    )
    with unreadable(tmp_path / "job" / "decisions" / "log_day=2025-04-01"):
        job.catch_up(inbox.deliver(alerts_at(DAY - 100, 3 * DAY + 555)))
    expected = [
        (DAY - 100, 1),
        (DAY - 30, 1),
        (DAY + 50, 0),
        (2 * DAY + 500, 0),
        (3 * DAY + 500, 1),
    ]
    assert collect_sorted_rows(job.read(spark), "window_start", "held_back") == [
        (timestamp_at(start), held) for start, held in expected
    ]


def test_earlier_silences_are_read_only_for_a_late_message(spark, tmp_path):
    def arrivals(*seconds, partition=0):
        return [make_message(0, second, None, partition) for second in seconds]

    job = findings.SilentPartitions(str(tmp_path / "job"))
    inbox = FileStreamSource(spark, tmp_path / "inbox")
    job.catch_up(inbox.deliver(arrivals(0, 900, 2_700) + arrivals(1_000, partition=1)))
    with unreadable(tmp_path / "job" / "silences"):
        job.catch_up(inbox.deliver(arrivals(3_601) + arrivals(3_000, partition=1)))
    closed = [
        (0, timestamp_at(2_700), timestamp_at(3_601)),
        (1, timestamp_at(1_000), timestamp_at(3_000)),
    ]
    assert collect_sorted_rows(job.read(spark)) == [
        (0, timestamp_at(900), timestamp_at(2_700)),
        *closed,
    ]
    assert collect_sorted_rows(job.run(inbox.deliver(arrivals(1_800, 3_901)))) == [
        *closed,
        (1, timestamp_at(3_000), None),
    ]


def test_a_small_batch_leaves_a_large_day_as_it_is_until_enough_changes_wait(
    spark, tmp_path
):
    table = replace(upserts.DailyMetrics(str(tmp_path)).table, max_waiting=3)

    def add(batch_id, clients):
        counts = (
            "'ip' AS dimension",
            "sha1(string(id)) AS subject",
            "1L AS request_count",
            "0L AS error_count",
        )
        table.merge(
            spark.range(clients).selectExpr(*counts, "DATE '2025-03-30' AS log_day"),
            batch_id,
        )
        assert table.read(spark).agg(F.sum("request_count"), F.count("*")).first() == (
            5_000 + 2 * batch_id,
            5_000,
        )
        return sorted((tmp_path / "table").rglob("*.parquet"))

    compacted = add(0, 5_000)
    assert add(1, 2) == add(2, 2) == compacted != add(3, 2)
    add(4, 2)
    add(4, 2)


def test_a_small_batch_does_not_read_its_day_and_a_missing_note_changes_no_count(
    spark, tmp_path
):
    table = upserts.DailyMetrics(str(tmp_path)).table
    day = tmp_path / "table" / "log_day=2025-03-30"

    def add(batch_id, clients):
        counts = (
            "'ip' AS dimension",
            "sha1(string(id)) AS subject",
            "1L AS request_count",
            "0L AS error_count",
        )
        table.merge(
            spark.range(clients).selectExpr(*counts, "DATE '2025-03-30' AS log_day"),
            batch_id,
        )

    add(0, 5_000)
    # The damage is made up for the test: for one batch the files keep their size, but reading them would fail.
    contents = {file: file.read_bytes() for file in day.glob("*.parquet")}
    for file in contents:
        file.write_bytes(bytes(len(contents[file])))
    add(1, 2)
    for file, content in contents.items():
        file.write_bytes(content)

    (day / "_last_batch").unlink()
    add(2, 3)
    assert table.read(spark).agg(F.sum("request_count")).first()[0] == 5_005
