"""Boundary-case tests for traffic, page, client and delivery reports, with manually calculated expected results."""

from __future__ import annotations

import pytest

from faultline.plans import alerting, clients, delivery, pages, traffic
from tests.builders import (
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    make_message,
    make_request,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows

MINUTE, HOUR, DAY = 60, 3_600, 86_400
CLIENT, OTHER = "10.0.0.1", "10.0.0.2"
SITE = "https://shop.example"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on one table, generating IDs for rows with a missing or zero request_id."""

    def run_job(job, rows: list[dict], table: str = "http_requests") -> list[tuple]:
        rows = [
            row | {"request_id": row.get("request_id") or -row_number}
            for row_number, row in enumerate(rows, 1)
        ]
        return collect_sorted_rows(job(spark, write_tables(tmp_path, {table: rows})))

    return run_job


def make_repeated_requests(
    count: int, second: float | None, status: int | None, url: str = "/a", **fields
) -> list[dict]:
    return [make_request(0, second, status, url=url, **fields)] * count


def test_status_rollup(run):
    rows = [
        *make_repeated_requests(1, 0, 200, size_bytes=10),
        *make_repeated_requests(1, 1, 200),
        *make_repeated_requests(1, DAY - 1, 404, ip=OTHER, size_bytes=5),
        *make_repeated_requests(1, 2, 404, method="get", ip=None, size_bytes=1),
        *make_repeated_requests(1, DAY, 4040, size_bytes=2**33),
        *make_repeated_requests(1, 0, 500, method=None),
    ]
    first_day = timestamp_at(0).date()
    second_day = timestamp_at(DAY).date()
    assert run(traffic.status_rollup, rows) == [
        (0, None, None, None, 5, 3, 2, 16 + 2**33),
        (1, first_day, None, None, 4, 2, 2, 16),
        (1, second_day, None, None, 1, 1, 1, 2**33),
        (2, first_day, "GET", None, 3, 1, 2, 15),
        (2, first_day, "get", None, 1, 1, 0, 1),
        (2, second_day, "GET", None, 1, 1, 1, 2**33),
        (3, first_day, "GET", 200, 2, 0, 1, 10),
        (3, first_day, "GET", 404, 1, 1, 1, 5),
        (3, first_day, "get", 404, 1, 1, 0, 1),
        (3, second_day, "GET", 4040, 1, 1, 1, 2**33),
    ]


def test_error_rate_timeline(run):
    rows = [
        *make_repeated_requests(1, 0, 400),
        *make_repeated_requests(1, 59, 399),
        *make_repeated_requests(2, 4 * MINUTE, 200),
        *make_repeated_requests(1, HOUR, 500),
        *make_repeated_requests(1, DAY, None),
    ]
    timeline = run(traffic.error_rate_timeline, rows)
    assert [row[0] for row in timeline] == [
        timestamp_at(MINUTE * minute) for minute in range(61)
    ]
    assert [timeline[minute][1:] for minute in (0, 4, 5, 9, 59, 60)] == [
        (2, 1, 0.5, 0.5, 1),
        (2, 0, 0.25, 0.25, 1),
        (0, 0, 0.0, 0.25, 1),
        (0, 0, None, 0.25, 1),
        (0, 0, None, 0.25, 1),
        (1, 1, 1.0, 1 / 3, 2),
    ]


def test_newly_failing_paths(run):
    # Request counts per URL: (day 1 successes, day 1 errors, day 3 successes, day 3 errors).
    counts_by_url = {
        "/rare": (4, 0, 0, 2),
        "/shaky": (8, 1, 0, 2),
        "/once": (5, 0, 0, 1),
    }
    counts_by_url |= {"/mild": (5, 0, 3, 2), "/new": (9, 1, 2, 1)}
    buckets = ((0, 200), (0, 503), (2 * DAY, 200), (2 * DAY, 503))
    rows = [
        row
        for url, counts in counts_by_url.items()
        for count, bucket in zip(counts, buckets)
        for row in make_repeated_requests(count, *bucket, url)
    ]
    rows += make_repeated_requests(1, 2 * DAY, 404, "/new?x")
    assert run(pages.newly_failing_paths, rows) == [
        ("/new", timestamp_at(2 * DAY).date(), 4, 2, 10, 1, 404)
    ]


def test_error_count_spikes(run):
    # Four errors every other hour give a mean of 2 and a standard deviation of 2, so the spike threshold is 8.
    rows = [
        row
        for url in ("/at", "/above")
        for hour in range(0, 24, 2)
        for row in make_repeated_requests(4, hour * HOUR, 500, url)
    ]
    rows += [
        *make_repeated_requests(8, DAY, 500, "/at"),
        *make_repeated_requests(9, DAY, 500, "/above?x"),
        *make_repeated_requests(9, DAY - 1, 500, "/early"),
    ]
    rows += [
        *make_repeated_requests(5, DAY, 400, "/flat"),
        *make_repeated_requests(4, DAY, 500, "/few"),
        *make_repeated_requests(1, DAY, 399, "/few"),
    ]
    assert run(pages.error_count_spikes, rows) == [
        ("/above", timestamp_at(DAY), 9, 2.0, 2.0),
        ("/flat", timestamp_at(DAY), 5, 0.0, 0.0),
    ]


def test_broken_links(run):
    rows = [
        *make_repeated_requests(1, 5, 200, "/gone"),
        *make_repeated_requests(1, 7, 399, "/gone?old"),
        *make_repeated_requests(2, 10, 404, "/gone", referrer=f"{SITE}/p?x"),
        *make_repeated_requests(
            1, 20, 404, "/gone?y", referrer=f"{SITE}/p#top", ip=None
        ),
        *make_repeated_requests(1, 25, 410, "/gone", referrer=f"{SITE}/p"),
        *(
            row
            for referrer in (None, "", "-")
            for row in make_repeated_requests(1, 26, 404, "/gone", referrer=referrer)
        ),
        *make_repeated_requests(1, 30, 404, "/never", referrer="elsewhere"),
    ]
    assert run(pages.broken_links, rows) == [
        ("elsewhere", "/never", 1, 1, timestamp_at(30), timestamp_at(30), None),
        (
            f"{SITE}/p",
            "/gone",
            3,
            1,
            timestamp_at(10),
            timestamp_at(20),
            timestamp_at(7),
        ),
    ]


def test_error_causes(run):
    # The baseline error rate is 25%. /pay (50%) meets the lift threshold; POST (40%) does not.
    request_groups = [
        (2, 500, "/pay?x", "POST"),
        (2, 200, "/pay", "GET"),
        (3, 200, "/a", "POST"),
        (1, 399, "/a", "GET"),
    ]
    rows = [
        row
        for count, status, url, method in request_groups
        for row in make_repeated_requests(
            count, None, status, url, method=method, http_version=None
        )
    ]
    assert run(
        pages.error_causes, [*rows, *make_repeated_requests(1, 0, None, "/pay")]
    ) == [
        (None, "/pay", None, None, 4, 2, 2.0),
        ("POST", "/pay", None, None, 2, 2, 4.0),
    ]


def test_failing_page_rank(run):
    rows = [
        *make_repeated_requests(1, 0, 500, "/b", referrer=f"{SITE}/a?x"),
        *make_repeated_requests(1, 0, 200, "/b?y", referrer=f"{SITE}/b"),
        *make_repeated_requests(1, 0, 200, "/a", referrer=f"{SITE}/unknown"),
        *make_repeated_requests(1, 0, 200, "/a", referrer="https://other.example/b"),
    ]
    # The only edge is /a -> /b, so /b is a dangling node whose rank is redistributed evenly.
    # Each iteration updates rank_a to 0.075 + 0.85 * (1 - rank_a) / 2 = 0.5 - 0.425 * rank_a.
    fixed_point = 0.5 / 1.425
    rank_a = fixed_point + (0.5 - fixed_point) * 0.425**20
    assert_same_rows(
        run(pages.failing_page_rank, rows),
        [("/a", rank_a, 0.0, 0.0), ("/b", 1 - rank_a, 0.5, (1 - rank_a) / 2)],
    )


def test_alert_context(run):
    rows = [
        *make_repeated_requests(1, 100, 404),
        *make_repeated_requests(1, 104, 500),
        *make_repeated_requests(2, 500, 404, "/n", ip=OTHER),
    ]
    rows += [
        *make_repeated_requests(1, 39, 500, "/w"),
        *make_repeated_requests(1, 40, 200, "/x"),
        *make_repeated_requests(1, 99, 500, "/y"),
        *make_repeated_requests(1, 99, 200, "/y"),
    ]
    rows += [
        *make_repeated_requests(1, 100, 200, "/z"),
        *make_repeated_requests(1, -DAY, 399, ip=OTHER),
        *make_repeated_requests(1, 100, 200, ip=OTHER),
    ]
    assert run(alerting.alert_context, rows) == [
        (timestamp_at(100), "/a", CLIENT, 2, 3, 1, 2, timestamp_at(-DAY)),
        (timestamp_at(500), "/n", OTHER, 2, 0, 0, 0, None),
    ]


def test_compare_alert_clocks(run):
    # Each error is an (event time, arrival time) pair, in seconds.
    times_by_url = {
        "/backlog": [(0, 30), (10, 30), (20, 31)],
        "/spread": [(0, 4.9), (4, 5)],
    }
    times_by_url |= {"/both": [(0, 1), (1, 2), (9, 9)]}
    errors = [
        (arrival, make_combined_line(event_time, url=url))
        for url, times in times_by_url.items()
        for event_time, arrival in times
    ]
    errors += [
        (0, make_combined_line(0, url="/none")),
        (0, make_combined_line(0, url="/none").replace("30/Mar", "31/Feb")),
    ]
    messages = [make_message(offset, *error) for offset, error in enumerate(errors)]
    assert run(alerting.compare_alert_clocks, messages, "topic_messages") == [
        ("/backlog", CLIENT, 1, 0, 3, 0),
        ("/both", CLIENT, 1, 1, 0, 0),
        ("/spread", CLIENT, 0, 1, 0, 2),
    ]


def test_credential_guessing(run):
    attempts = [
        (0, 401),
        (1, 403),
        (2, 401),
        (3, 401),
        (4, 200),
        (5, 400),
        (600, 401),
        (600, 399),
        (601, 200),
    ]
    rows = [
        make_request(request_id, *attempt, method="POST", url=f"/signin?{request_id}")
        for request_id, attempt in enumerate(attempts, 1)
    ]
    rows += [
        rows[1],
        *make_repeated_requests(1, 3, 401, "/signin"),
        *make_repeated_requests(1, 3, 401, "/signin/", method="POST"),
    ]
    rows += make_repeated_requests(1, 600, 200, "/signin", method="POST", ip=OTHER)
    assert run(clients.credential_guessing, rows) == [
        (8, CLIENT, timestamp_at(600), 5, timestamp_at(0))
    ]


def test_path_scanners(run):
    # Every client gets a 404 on nine paths; clients differ in their tenth 404 and their success count.
    cases_by_ip = {
        CLIENT: (599, "/Z", 10),
        OTHER: (0, "/Z", 11),
        "10.0.0.3": (0, "/a?again", 1),
        "10.0.0.4": (600, "/Z", 1),
    }
    lines = [
        make_combined_line(0, 404, f"/{letter}", ip)
        for ip in cases_by_ip
        for letter in "abcdefghi"
    ]
    for ip, (second, url, success_count) in cases_by_ip.items():
        lines += [
            make_combined_line(second, 404, url, ip),
            make_repeat_marker(make_combined_line(0, 200, "/", ip), success_count),
        ]
    archive_rows = [
        {"line_id": line_id, "file_name": "web1/day.log", "line": line}
        for line_id, line in enumerate(lines)
    ]
    assert run(clients.path_scanners, archive_rows, "archived_lines") == [
        (CLIENT, timestamp_at(0), 20, 10, 10, "/Z")
    ]


def test_topic_offset_gaps(run):
    arrivals_by_offset = {3: 0, 4: 10, 7: 5, 9: 20, 2**40: 30}
    messages = [
        make_message(offset, second, None)
        for offset, second in arrivals_by_offset.items()
    ]
    assert run(
        delivery.topic_offset_gaps,
        [*messages, messages[1], make_message(5, 0, "x", 1)],
        "topic_messages",
    ) == [
        (0, 5, 6, 2, timestamp_at(10), timestamp_at(5)),
        (0, 8, 8, 1, timestamp_at(5), timestamp_at(20)),
        (0, 10, 2**40 - 1, 2**40 - 10, timestamp_at(20), timestamp_at(30)),
    ]
