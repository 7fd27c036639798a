"""Tests for bounded-state monitors: clock skew, dropped-record metrics and settings validation on restart."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from faultline import cli
from faultline.operators import parsing, timeliness
from faultline.plans import monitoring
from faultline.sources.tables import HTTP_REQUESTS, TOPIC_MESSAGES
from faultline.sources.topics import KafkaTopic
from faultline.streaming.audit import AuditedMonitor
from faultline.streaming.findings import AlertCooldown, WidespreadFailures
from faultline.streaming.monitor import AlertMonitor, BurstMonitor, Clock
from faultline.streaming.publisher import Publisher
from faultline.streaming.upserts import AlertTable
from tests.builders import (
    FileStreamSource,
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    delete_last_commit,
    create_df,
    make_message,
    make_request,
)
from tests.support import assert_matches_sql, collect_sorted_rows

HOUR, DAY, YEAR = 3_600, 86_400, 365 * 86_400
INVALID_TIMESTAMP_LINE = make_combined_line(0).replace("30/Mar", "31/Feb")
ERROR_COUNT_COLUMNS = ("kept_errors", "late_errors", "future_errors", "untimed_errors")


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def request_inbox(spark, tmp_path):
    """Return a request stream source whose files have modification times at seconds 0, 1, 2 and so on."""
    return FileStreamSource(spark, tmp_path / "requests", HTTP_REQUESTS)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_lateness_and_skew_bounds_are_inclusive(spark):
    # The session time zone has a DST transition on this day, which must not shorten the 1-day allowed lateness.
    arrival_seconds = [-3.000001, -3, 0, DAY, DAY + 0.000001]
    messages = [
        *(
            make_message(n, second, make_combined_line(0))
            for n, second in enumerate(arrival_seconds)
        ),
        make_message(9, 0, INVALID_TIMESTAMP_LINE),
    ]
    errors_df = parsing.parse_topic_errors(create_df(spark, TOPIC_MESSAGES, messages))
    reasons = collect_sorted_rows(
        errors_df.select(
            "msg_offset",
            timeliness.drop_reason("1 day", skew_seconds=3).alias("reason"),
        )
    )
    assert [reason for _, reason in reasons] == [
        "future",
        None,
        None,
        None,
        "late",
        "untimed",
    ]


@pytest.mark.parametrize(
    "kind, starts",
    [
        (partial(AlertMonitor, clock=Clock.LINE), [20]),
        (BurstMonitor, range(16, 21)),
        (AlertTable, [20]),
    ],
    ids=["monitor", "bursts", "table"],
)
def test_future_dated_line_does_not_suppress_later_alerts_and_drops_are_counted(
    spark, inbox, folder, kind, starts
):
    job = kind(folder, lateness="10 seconds")
    stream = inbox.deliver(
        [
            make_message(0, 0, make_repeat_marker(make_combined_line(YEAR), 7)),
            make_message(1, 0, make_combined_line(0, 200)),
        ],
        [
            make_message(2, 11, make_repeat_marker(make_combined_line(0), 8)),
            make_message(3, 11, INVALID_TIMESTAMP_LINE),
            make_message(4, 11, None),
        ],
        [make_message(5, 20, make_repeat_marker(make_combined_line(20), 6))],
    )
    assert collect_sorted_rows(job.run(stream), "window_start", "error_count") == [
        (timestamp_at(start), 6) for start in starts
    ]
    metrics = collect_sorted_rows(
        job.progress(spark).filter("rows_read > 0"),
        "batch_id",
        "rows_read",
        *ERROR_COUNT_COLUMNS,
        "behind_watermark",
    )
    assert metrics == [
        (0, 2, 0, 0, 7, 0, 0),
        (1, 3, 0, 8, 0, 1, 0),
        (2, 1, 6, 0, 0, 0, 0),
    ]


def test_allowed_clock_skew_keeps_windows_open_for_lagging_hosts(inbox, folder):
    job = AlertMonitor(folder, Clock.LINE, lateness="10 seconds", skew_seconds=30)
    future_message = make_message(
        0, 100, make_repeat_marker(make_combined_line(130), 2)
    )
    lagging_message = make_message(
        1, 100, make_repeat_marker(make_combined_line(90), 3)
    )
    result_df = job.run(inbox.deliver([future_message], [], [lagging_message]))
    assert collect_sorted_rows(result_df, "window_start", "error_count") == [
        (timestamp_at(90), 3),
        (timestamp_at(130), 2),
    ]


@pytest.mark.parametrize(
    "ahead, file_times", [(200 * YEAR, False), (HOUR, True)], ids=["batch", "file"]
)
@pytest.mark.parametrize(
    "kind, columns, expected",
    [
        (
            AlertCooldown,
            ("ip", "window_start", "error_count"),
            [("10.0.0.0", timestamp_at(-5), 2)],
        ),
        (
            WidespreadFailures,
            ("minute_start", "server_error_count", "affected_clients"),
            [(timestamp_at(-60), 4, 3)],
        ),
    ],
    ids=["cooldown", "widespread"],
)
def test_future_dated_request_does_not_suppress_later_findings(
    spark, request_inbox, folder, kind, columns, expected, ahead, file_times
):
    job = kind(folder, lateness="2 minutes", file_times=file_times)
    stream = request_inbox.deliver(
        [
            make_request(0, ahead, 500),
            make_request(1, ahead, 200),
            make_request(2, None, 500),
        ],
        [make_request(3, -5, 200)],
        [make_request(4 + n, -5, 500, ip=f"10.0.0.{n % 3}") for n in range(4)],
    )
    assert collect_sorted_rows(job.run(stream), *columns) == expected
    metrics = collect_sorted_rows(
        job.progress(spark).filter("rows_read > 0"),
        "batch_id",
        *ERROR_COUNT_COLUMNS,
        "behind_watermark",
    )
    assert metrics == [(0, 0, 0, 1, 1, 0), (1, 0, 0, 0, 0, 0), (2, 4, 0, 0, 0, 0)]


def test_request_skew_limit_is_inclusive_and_keeps_windows_open_for_lagging_hosts(
    request_inbox, folder
):
    job = AlertCooldown(folder, lateness="10 seconds", skew_seconds=30, file_times=True)
    future_requests = [
        make_request(n, second, url="/ahead") for n, second in enumerate([30, 30, 31])
    ]
    result_df = job.run(
        request_inbox.deliver(
            future_requests, [], [make_request(3, -8), make_request(4, -8)]
        )
    )
    assert collect_sorted_rows(result_df, "url", "error_count") == [
        ("/a", 2),
        ("/ahead", 2),
    ]


def test_retried_batch_is_recorded_once_and_listener_is_removed(
    spark, inbox, folder, capsys
):
    job = AlertMonitor(folder, echo=False)
    job.catch_up(inbox.deliver([make_message(0, 0, make_combined_line(0))]))
    delete_last_commit(folder)
    job.catch_up(inbox.stream)
    assert len(list(Path(folder, "progress").glob("*.json"))) == 2
    assert collect_sorted_rows(
        job.progress(spark), "batch_id", "rows_read", "state_rows", "late_errors"
    ) == [(0, 1, 1, None)]
    assert not spark.streams._jsqm.listListeners()

    cli.main(["progress", "--output", folder])
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|0 ")
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    "kind, change",
    [
        (AlertMonitor, {"clock": Clock.LINE}),
        (AlertMonitor, {"lateness": "1 hour"}),
        (AlertMonitor, {"minus_one": True}),
        (AuditedMonitor, {"clock": Clock.ARRIVAL}),
        (AuditedMonitor, {"window_seconds": 10}),
        (AuditedMonitor, {"lateness_seconds": 11}),
    ],
)
def test_restart_rejects_changed_settings(spark, inbox, folder, kind, change):
    kind(folder).claim_folder(spark)
    with pytest.raises(ValueError, match=f"was started with {next(iter(change))}="):
        kind(folder, **change).start(inbox.stream)
    assert not spark.streams.active and not kind(folder).has_started(spark)


def test_restart_allows_changed_echo_but_rejects_changed_job_type(spark, folder):
    job = AlertMonitor(folder)
    job.claim_folder(spark)
    replace(job, echo=False).claim_folder(spark)
    with pytest.raises(ValueError, match="job='AlertMonitor'"):
        BurstMonitor(folder).claim_folder(spark)


def test_persisted_settings_exclude_credentials():
    # These are dummy credentials.
    assert Publisher(
        "folder", KafkaTopic("broker:9093", "someone", "made-up")
    ).settings() == {"job": "Publisher"}


def test_audit_accounts_for_every_error_after_batch_retry(spark, inbox, folder):
    job = AuditedMonitor(folder)
    duplicate_message = make_message(
        0, HOUR - 4, make_combined_line(HOUR - 4, url="/twice")
    )
    first_batch = [
        duplicate_message,
        duplicate_message,
        make_message(1, HOUR - 3, make_combined_line(HOUR - 3)),
        make_message(2, HOUR - 2, make_repeat_marker(make_combined_line(YEAR), 4)),
        make_message(3, HOUR - 1, make_combined_line(YEAR, 399)),
    ]
    second_batch = [
        make_message(4, HOUR + 9, make_combined_line(HOUR - 1)),
        make_message(
            5, HOUR + 9.000001, make_repeat_marker(make_combined_line(HOUR - 1), 3)
        ),
        make_message(6, HOUR + 9.5, INVALID_TIMESTAMP_LINE, partition=1),
    ]
    job.catch_up(inbox.deliver(first_batch, second_batch))
    delete_last_commit(folder)
    result_df = job.run(
        inbox.deliver(
            [make_message(7, HOUR + 10, None)],
            [make_message(8, HOUR, make_combined_line(HOUR - 1))],
        )
    )

    assert collect_sorted_rows(result_df) == [
        (timestamp_at(0), 5, 3, 0, 4, 0, 0, 2),
        (timestamp_at(HOUR), 5, 1, 3, 0, 1, 1, 0),
    ]
    assert collect_sorted_rows(
        job.alerts.changes(spark), "batch_id", "url", "error_count"
    ) == [(0, "/twice", 2), (1, "/a", 2)]
    assert collect_sorted_rows(
        job.quarantine.read(spark), "msg_offset", "partition_id", "copies", "reason"
    ) == [
        (2, 0, 4, "future"),
        (5, 0, 3, "late"),
        (6, 1, 1, "untimed"),
        (8, 0, 1, "overdue"),
    ]
    assert collect_sorted_rows(
        job.ledger.read(spark),
        "batch_id",
        "row_count",
        *ERROR_COUNT_COLUMNS,
        "overdue_errors",
        "state_rows",
    ) == [
        (0, 5, 3, 0, 4, 0, 0, 2),
        (1, 3, 1, 3, 0, 1, 0, 2),
        (2, 1, 0, 0, 0, 0, 0, 0),
        (3, 1, 0, 0, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    "clock, expected",
    [
        ("line", [(timestamp_at(-HOUR), 0, 0, 0, 1), (timestamp_at(0), 2, 2, 1, 0)]),
        ("arrival", [(timestamp_at(0), 2, 3, 0, 1)]),
        ("processing", [(timestamp_at(0), 2, 3, 0, 0)]),
    ],
)
def test_audited_monitor_command_supports_each_time_basis(
    spark, inbox, folder, clock, expected
):
    inbox.deliver(
        [
            make_message(0, 1, make_repeat_marker(make_combined_line(-1), 2)),
            make_message(1, 1, INVALID_TIMESTAMP_LINE),
        ]
    )
    cli.main(
        [
            "audited-monitor",
            "--topic-folder",
            str(inbox.folder),
            "--output",
            folder,
            "--clock",
            clock,
            "--once",
        ]
    )
    columns = (
        "hour_start",
        "row_count",
        "kept_errors",
        "untimed_errors",
        "alert_count",
    )
    hourly_rows = collect_sorted_rows(AuditedMonitor(folder).read(spark), *columns)
    assert [
        row for row in hourly_rows if row[0] <= timestamp_at(0)
    ] == expected and sum(row[-1] for row in hourly_rows) == 1


def test_audit_is_independent_of_batch_boundaries(
    inbox, folder, awkward_rows, awkward_dir
):
    messages = sorted(
        awkward_rows[TOPIC_MESSAGES.name], key=lambda row: row["broker_ts"]
    )
    split_index = len(messages) // 3
    result_df = AuditedMonitor(folder).run(
        inbox.deliver(
            [], messages[:split_index], messages[split_index:-7], messages[-7:]
        )
    )
    assert_matches_sql(
        result_df.drop("overdue_errors"), monitoring.monitor_health_ledger, awkward_dir
    )
