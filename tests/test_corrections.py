"""Tests that corrections account for every error dropped by a monitor with bounded state."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from faultline import cli
from faultline.operators import alerts, parsing
from faultline.operators.alert_history import ALERT_KEY
from faultline.sources.tables import TOPIC_MESSAGES
from faultline.streaming.audit import AuditedMonitor
from faultline.streaming.monitor import AlertMonitor, Clock
from tests.builders import (
    FileStreamSource,
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    delete_last_commit,
    create_df,
    make_message,
)
from tests.support import collect_sorted_rows

DAY, YEAR = 86_400, 365 * 86_400
COLUMNS = (
    "window_start",
    "url",
    "kept_errors",
    "dropped_errors",
    "error_count",
    "was_missed",
)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_corrects_each_type_of_dropped_error_after_batch_completes(
    spark, inbox, folder
):
    first_batch = [
        make_message(0, 1, make_combined_line(1, url="/missed")),
        make_message(1, 2, make_repeat_marker(make_combined_line(2, url="/low"), 2)),
        make_message(2, 3, make_repeat_marker(make_combined_line(3, url="/whole"), 2)),
        make_message(3, 4, make_combined_line(4, url="/overdue")),
        make_message(
            4, 5, make_repeat_marker(make_combined_line(YEAR, url="/ahead"), 2)
        ),
        make_message(5, 60, make_combined_line(60, url="/open")),
    ]
    second_batch = [
        make_message(6, 61, make_combined_line(4, url="/missed")),
        make_message(7, 61, make_combined_line(5, url="/missed")),
        make_message(8, 61, make_repeat_marker(make_combined_line(0, url="/low"), 3)),
        make_message(
            9,
            61,
            make_repeat_marker(make_combined_line(0).replace("30/Mar", "31/Feb"), 9),
        ),
        make_message(10, 61, make_combined_line(64, url="/open")),
        make_message(0, 4, make_combined_line(4, url="/overdue"), partition=1),
    ]
    job = AuditedMonitor(folder)
    future_correction = (timestamp_at(YEAR), "/ahead", 0, 2, 2, True)
    job.catch_up(inbox.deliver(first_batch, second_batch))

    # Simulate a crash in the second batch, just before the ledger entry is written.
    shutil.rmtree(Path(folder, "ledger", "batch_id=1"))
    delete_last_commit(folder)
    assert collect_sorted_rows(job.correct(spark), *COLUMNS) == [future_correction]

    job.catch_up(inbox.stream)
    assert collect_sorted_rows(job.correct(spark), *COLUMNS) == [
        (timestamp_at(0), "/low", 2, 3, 5, False),
        (timestamp_at(0), "/missed", 1, 1, 2, True),
        (timestamp_at(0), "/overdue", 1, 1, 2, True),
        (timestamp_at(60), "/open", 1, 1, 2, True),
        future_correction,
    ]


def test_corrected_alerts_match_batch_result_for_out_of_order_input(
    spark, inbox, folder, awkward_rows
):
    def collect_error_counts(df) -> dict:
        return {
            tuple(key): count
            for *key, count in collect_sorted_rows(df, *ALERT_KEY, "error_count")
        }

    messages = awkward_rows[TOPIC_MESSAGES.name]
    job = AuditedMonitor(folder)
    job.catch_up(inbox.deliver(messages[::2], messages[1::2]))
    errors_df = parsing.parse_topic_errors(
        create_df(spark, TOPIC_MESSAGES, messages), timed=True
    )
    emitted = collect_error_counts(job.alerts.current(spark))
    expected = collect_error_counts(
        alerts.filter_above_threshold(alerts.count_errors_by_window(errors_df))
    )
    assert (
        emitted != expected
        and emitted | collect_error_counts(job.correct(spark)) == expected
    )


def test_correct_command_uses_saved_settings_and_starts_at_midnight_utc(
    spark, inbox, folder
):
    late_errors = [(-1, 3), (0, 1), (9, 2), (DAY, 2)]
    job = AuditedMonitor(folder, window_seconds=10, threshold=2)
    job.catch_up(
        inbox.deliver(
            make_message(
                second, 2 * DAY, make_repeat_marker(make_combined_line(second), copies)
            )
            for second, copies in late_errors
        )
    )
    cli.main(["correct", "--output", folder, "--since", "2025-03-30"])
    assert collect_sorted_rows(
        spark.read.parquet(job.path("corrections")), *COLUMNS
    ) == [(timestamp_at(0), "/a", 0, 3, 3, True)]


def test_corrections_require_audited_monitor_folder(spark, tmp_path):
    audited_job = AuditedMonitor(str(tmp_path / "a"), Clock.ARRIVAL, 7, 3, 20)
    unaudited_job = AlertMonitor(str(tmp_path / "p"))
    audited_job.claim_folder(spark)
    unaudited_job.claim_folder(spark)
    assert (
        AuditedMonitor.in_folder(spark, audited_job.folder) == audited_job
        and audited_job.correct(spark).isEmpty()
    )
    for invalid_folder in (unaudited_job.folder, str(tmp_path / "new")):
        with pytest.raises(ValueError, match="no audited monitor"):
            AuditedMonitor.in_folder(spark, invalid_folder)
