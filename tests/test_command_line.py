"""Tests for the CLI commands, run in-process against local directories."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from faultline import cli
from faultline.plans.definitions import get_all_jobs
from faultline.sources.tables import HTTP_REQUESTS
from tests.builders import create_arrow_table, make_request

ALERT_LINE = "[2025-03-30 00:00:00] ALERTE: 3 erreurs pour /a par 10.0.0.1"


@pytest.fixture
def requests_dir(spark, tmp_path):
    input_dir = tmp_path / "requests"
    input_dir.mkdir()
    rows = [make_request(n, n) for n in range(3)] + [make_request(3, 0, 200)]
    pq.write_table(create_arrow_table(HTTP_REQUESTS, rows), input_dir / "part.parquet")
    return input_dir


def run(*args) -> None:
    cli.main([str(arg) for arg in args])


def read_output_lines(output_dir) -> list[str]:
    return [
        line
        for part in output_dir.rglob("part-*")
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def test_publish_then_monitor_and_replay(requests_dir, tmp_path, capsys):
    topic_dir = tmp_path / "topic"
    archive_dir = tmp_path / "archive"
    run(
        "publish",
        "--requests",
        requests_dir,
        "--topic-folder",
        topic_dir,
        "--archive",
        archive_dir,
    )
    run(
        "monitor",
        "--topic-folder",
        topic_dir,
        "--output",
        tmp_path / "monitor",
        "--clock",
        "line",
        "--once",
    )
    run("replay", "--archive", archive_dir, "--output", tmp_path / "replayed")
    assert capsys.readouterr().out.splitlines() == [ALERT_LINE]
    assert (
        read_output_lines(tmp_path / "monitor" / "alerts")
        == read_output_lines(tmp_path / "replayed")
        == [ALERT_LINE]
    )


def test_end_to_end(requests_dir, tmp_path):
    run("end-to-end", "--requests", requests_dir, "--output", tmp_path / "system")
    assert read_output_lines(tmp_path / "system" / "monitor" / "alerts") == [ALERT_LINE]


def test_publish_live_then_archive_and_replay(requests_dir, tmp_path):
    topic_dir = tmp_path / "topic"
    run(
        "publish-live",
        "--requests",
        requests_dir,
        "--topic-folder",
        topic_dir,
        "--output",
        tmp_path / "sent",
        "--once",
    )
    run("archive", "--topic-folder", topic_dir, "--output", tmp_path / "kept", "--once")
    run(
        "replay",
        "--archive",
        tmp_path / "kept" / "archive",
        "--output",
        tmp_path / "replayed",
    )
    assert read_output_lines(tmp_path / "replayed") == [ALERT_LINE]
    published_lines = read_output_lines(tmp_path / "sent" / "archive")
    assert len(published_lines) == 4 and sorted(published_lines) == sorted(
        read_output_lines(tmp_path / "kept" / "archive")
    )


def test_alert_table_loads_history_only_on_first_start(spark, tmp_path):
    (tmp_path / "history").mkdir()
    (tmp_path / "history" / "alerts.txt").write_text(
        f"{ALERT_LINE}\n", encoding="utf-8"
    )
    path_args = (
        "--topic-folder",
        tmp_path / "topic",
        "--history",
        tmp_path / "history",
        "--output",
        tmp_path / "job",
    )
    for _ in range(2):
        run("alert-table", *path_args, "--once")
    assert pq.read_table(tmp_path / "job" / "table")["error_count"].to_pylist() == [3]


def test_count_command_accepts_exported_lines(requests_dir, tmp_path):
    run("export-short", "--requests", requests_dir, "--output", tmp_path / "short")
    run("count", "--lines", tmp_path / "short", "--once")
    assert len(read_output_lines(tmp_path / "short")) == 4


def test_listing_and_running_jobs(spark, awkward_dir, tmp_path, capsys):
    run("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    run(
        "run",
        "extract_get_status",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == 300


def test_every_job_is_documented():
    jobs_doc = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert set(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == set(
        get_all_jobs()
    )


def test_count_command_defaults_to_localhost_9999():
    options = cli.build_parser().parse_args(["count"])
    assert (options.host, options.port) == ("localhost", 9999)
