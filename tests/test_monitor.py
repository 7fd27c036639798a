"""Micro-batch tests for the alert monitor and the GET counter."""

from __future__ import annotations

import datetime
from pathlib import Path

import pytest

from faultline.operators.alert_history import parse_alert_lines
from faultline.session import CLUSTER_STREAMING_SETTINGS, LOCAL_STREAMING_SETTINGS
from faultline.sources.tables import SOCKET_LINES
from faultline.streaming.counter import get_latest_total, start_counter
from faultline.streaming.monitor import (
    AlertMonitor,
    Clock,
    DeduplicatingMonitor,
    FinalAlerts,
)
from tests.builders import (
    UTC,
    FileStreamSource,
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    delete_last_commit,
    make_message,
)
from tests.support import collect_sorted_rows

# Event times, in seconds, of one client's errors on one URL, per batch. The last event arrives a minute late.
ERROR_SECONDS_BY_BATCH = ([0], [1], [4, 5], [60], [61], [2])


def make_error_messages(*seconds: float) -> list[dict]:
    return [
        make_message(int(second), second, make_combined_line(second))
        for second in seconds
    ]


def read_alerts(spark, monitor: AlertMonitor) -> list[tuple]:
    return collect_sorted_rows(
        parse_alert_lines(monitor.files.read(spark)),
        "batch_id",
        "window_start",
        "error_count",
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_writes_alert_whenever_count_increases(spark, inbox, folder, capsys):
    monitor = AlertMonitor(folder, clock=Clock.LINE)
    result_df = monitor.run(
        inbox.deliver(
            *(make_error_messages(*seconds) for seconds in ERROR_SECONDS_BY_BATCH)
        )
    )

    assert read_alerts(spark, monitor) == [
        (1, timestamp_at(0), 2),
        (2, timestamp_at(0), 3),
        (4, timestamp_at(60), 2),
        (5, timestamp_at(0), 4),
    ]
    assert sorted(path.name for path in Path(folder, "alerts").glob("batch_id=*")) == [
        f"batch_id={n}" for n in "1245"
    ]
    last_line = "[2025-03-30 00:00:00] ALERTE: 4 erreurs pour /a par 10.0.0.1"
    assert collect_sorted_rows(result_df)[0] == (
        timestamp_at(0),
        timestamp_at(5),
        "/a",
        "10.0.0.1",
        4,
        last_line,
    )
    assert capsys.readouterr().out.splitlines()[-1] == last_line


def test_watermark_bounds_state_and_drops_late_rows(spark, inbox, folder):
    monitor = AlertMonitor(folder, clock=Clock.LINE, lateness="10 seconds")
    monitor.catch_up(
        inbox.deliver(
            *(make_error_messages(*seconds) for seconds in ERROR_SECONDS_BY_BATCH)
        )
    )
    assert [row[1:] for row in read_alerts(spark, monitor)] == [
        (timestamp_at(0), 2),
        (timestamp_at(0), 3),
        (timestamp_at(60), 2),
    ]
    progress_rows = collect_sorted_rows(
        monitor.progress(spark), "batch_id", "state_rows", "behind_watermark"
    )
    assert progress_rows == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 1, 0),
        (5, 1, 1),
    ]


@pytest.mark.parametrize(
    "state_store", [{}, CLUSTER_STREAMING_SETTINGS], ids=["heap", "rocksdb"]
)
def test_restart_preserves_counts_and_batch_retry_is_idempotent(
    spark, settings, inbox, folder, state_store
):
    settings(state_store)
    monitor = AlertMonitor(folder)
    monitor.catch_up(inbox.deliver(make_error_messages(0, 1)))
    delete_last_commit(folder)
    query = monitor.catch_up(inbox.deliver(make_error_messages(2)))
    assert read_alerts(spark, monitor) == [
        (0, timestamp_at(0), 2),
        (1, timestamp_at(0), 3),
    ]
    assert [progress.batchId for progress in query.recentProgress] == [0, 1]


def test_job_leaves_session_config_unchanged(spark, inbox, folder):
    query = AlertMonitor(folder).catch_up(inbox.deliver(make_error_messages(0)))
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert all(spark.conf.get(key, None) is None for key in LOCAL_STREAMING_SETTINGS)


def test_arrival_time_windows_ignore_event_time(spark, inbox, folder):
    payloads = (
        make_combined_line(500),
        make_combined_line(0).replace("30/Mar", "31/Feb"),
        make_combined_line(0, 399),
        None,
        "noise",
    )
    stream_df = inbox.deliver(
        [make_message(offset, 1, payload) for offset, payload in enumerate(payloads)]
    )
    assert collect_sorted_rows(
        AlertMonitor(folder).run(stream_df), "window_start", "error_count"
    ) == [(timestamp_at(0), 2)]


def test_processing_time_assigns_batch_to_current_window(spark, inbox, folder):
    started_at = datetime.datetime.now(UTC)
    stream_df = inbox.deliver(
        [
            *make_error_messages(0, 1_000),
            make_message(2, 9_000, make_repeat_marker(make_combined_line(9_000), 3)),
        ]
    )
    [(window_start, window_end, error_count)] = collect_sorted_rows(
        AlertMonitor(folder, clock=Clock.PROCESSING, minus_one=True).run(stream_df),
        "window_start",
        "window_end",
        "error_count",
    )
    assert error_count == 4
    assert started_at < window_end and window_start <= datetime.datetime.now(UTC)


@pytest.mark.parametrize("echo", [True, False])
def test_prints_all_alert_lines_only_when_echo_is_enabled(
    spark, inbox, folder, capsys, echo
):
    messages = [
        make_message(
            offset, 0, make_repeat_marker(make_combined_line(0, url=f"/{offset}"), 2)
        )
        for offset in range(100)
    ]
    lines = sorted(
        row.alert_line
        for row in AlertMonitor(folder, echo=echo)
        .run(inbox.deliver(messages))
        .collect()
    )
    assert len(lines) == 100 and sorted(capsys.readouterr().out.splitlines()) == (
        lines if echo else []
    )


def test_start_raises_when_output_exists_without_checkpoint(inbox, folder):
    Path(folder, "alerts").mkdir(parents=True)
    with pytest.raises(ValueError, match="no checkpoint"):
        AlertMonitor(folder).start(inbox.stream)


def test_final_alerts_are_emitted_once_when_window_closes(spark, inbox, folder):
    job = FinalAlerts(folder)
    late_message = make_message(90, 14, make_combined_line(3))
    future_message = make_message(91, 14, make_combined_line(9_999))
    assert job.run(
        inbox.deliver(
            make_error_messages(0, 1),
            [*make_error_messages(14), late_message, future_message],
        )
    ).isEmpty()

    boundary_message = make_message(92, 14, make_combined_line(4))
    query = job.catch_up(
        inbox.deliver([boundary_message], make_error_messages(15, 15.5))
    )
    assert collect_sorted_rows(job.read(spark)) == [
        (timestamp_at(0), timestamp_at(5), "/a", "10.0.0.1", 3)
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


@pytest.mark.parametrize("lateness", [None, "1 hour"])
def test_deduplicates_redelivered_messages_across_batches_and_restarts(
    spark, inbox, folder, lateness
):
    job = DeduplicatingMonitor(folder, lateness=lateness)
    original = make_message(1, 0, make_combined_line(0))
    assert job.run(inbox.deliver([original, original], [original])).isEmpty()

    same_payload = make_message(2, 1, make_combined_line(0))
    repeat_marker = make_message(
        1, 2, make_repeat_marker(make_combined_line(0), 3), partition=1
    )
    result_df = job.run(
        inbox.deliver([original, same_payload, repeat_marker, repeat_marker])
    )
    assert collect_sorted_rows(result_df) == [(timestamp_at(0), "/a", "10.0.0.1", 5, 3)]


def test_counter_accumulates_across_batches_and_resets_on_restart(
    spark, tmp_path, capfd
):
    def make_batch(*lines):
        return [
            {"line_id": line_id, "received_ts": timestamp_at(0), "line": line}
            for line_id, line in enumerate(lines)
        ]

    source = FileStreamSource(spark, tmp_path / "feed", SOCKET_LINES)
    post_line = make_combined_line(0).replace("GET", "POST")
    source.deliver(
        make_batch(make_combined_line(0, 200)),
        make_batch(make_combined_line(0), post_line),
        make_batch(
            make_repeat_marker(make_combined_line(0), 9), make_combined_line(0, 500)
        ),
    )
    for _ in range(2):
        query = start_counter(source.stream, availableNow=True)
        query.awaitTermination()
        assert [
            progress.observedMetrics["total"].error_count
            for progress in query.recentProgress
        ] == [0, 1, 3]
        assert get_latest_total(query) == 3
