"""Boundary-case tests for each job, with manually calculated expected results."""

from __future__ import annotations

import pytest

from faultline.operators import (
    abuse,
    alerts,
    budget,
    delivery,
    forecast,
    funnel,
    parsing,
)
from faultline.plans import batch_jobs, pages
from faultline.sinks.text import AlertFileSink
from faultline.sources.tables import ARCHIVED_LINES, TOPIC_MESSAGES
from faultline.sources.topics import FolderTopic
from tests.builders import (
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    create_df,
    make_message,
    make_request,
    create_requests_df,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows

HOUR, DAY = 3_600, 86_400


def test_allowed_lateness_threshold_is_inclusive(spark):
    messages = [
        make_message(0, 0, make_combined_line(0)),
        make_message(1, 11, make_combined_line(1)),
        make_message(2, 110.001, make_repeat_marker(make_combined_line(100), 3)),
        make_message(3, 199, make_combined_line(200)),
    ]
    errors_df = parsing.parse_topic_errors(
        create_df(spark, TOPIC_MESSAGES, messages), timed=True
    )
    assert collect_sorted_rows(alerts.backtest_lateness(errors_df, (9, 10, 11))) == [
        (9, 1, 5, 0, 2),
        (10, 2, 4, 1, 1),
        (11, 5, 1, 2, 0),
    ]


def test_budget_burn_requires_both_windows_to_reach_burn_rate(spark):
    errors_by_minute = [0, 0, 4, 2, 0, 1]
    rows = [
        make_request(10 * minute + i, 60 * minute + i, 500 if i < error_count else 404)
        for minute, error_count in enumerate(errors_by_minute)
        for i in range(10)
    ]
    rules = [budget.BurnRule("page", long_minutes=2, short_minutes=1, burn_rate=2)]
    burns_df = budget.find_budget_burns(
        create_requests_df(spark, rows), objective=0.9, rules=rules
    )
    assert collect_sorted_rows(burns_df) == [
        ("page", timestamp_at(120), timestamp_at(240), 6, pytest.approx(3.0))
    ]


def test_outage_coverage_matches_alerts_by_path_and_time_range(spark, tmp_path):
    def make_outage_requests(url, first_id, seconds):
        return [
            make_request(first_id + i, second, 503, url=url)
            for i, second in enumerate(seconds)
        ]

    rows = make_outage_requests(
        "/noticed?page=2", 0, [0, 10, 20, 30, 34]
    ) + make_outage_requests("/unnoticed", 10, [0, 10, 20, 30, 35])
    rows += make_outage_requests("/short", 20, [0, 1, 2, 3]) + [
        make_request(30 + i, 40, url="/unnoticed") for i in range(2)
    ]
    coverage_df = pages.outage_alert_coverage(
        spark, write_tables(tmp_path, {"http_requests": rows})
    )
    assert collect_sorted_rows(coverage_df, "path", "failed_count", "first_alert") == [
        ("/noticed", 5, timestamp_at(30)),
        ("/unnoticed", 5, None),
    ]


def test_forecast_averages_previous_days_including_empty_hours(spark):
    history_rows = [
        make_request(0, HOUR, 400),
        make_request(0, HOUR, 400),
        make_request(1, 2 * HOUR - 1, 399),
        make_request(2, 2 * DAY - 1, 200),
    ]
    latest_rows = [make_request(3, 2 * DAY + HOUR, 500), make_request(4, 9 * DAY, None)]
    counts_by_hour = {1: (1, 1, 1.5, 1.0), 23: (0, 0, 0.5, 0.0)}
    expected = [
        (
            timestamp_at(2 * DAY + hour * HOUR),
            *counts_by_hour.get(hour, (0, 0, 0.0, 0.0)),
        )
        for hour in range(24)
    ]
    assert_same_rows(
        collect_sorted_rows(
            forecast.forecast_latest_day(
                create_requests_df(spark, history_rows + latest_rows)
            )
        ),
        expected,
    )


def test_detects_floods_exceeding_token_bucket_limit(spark):
    seconds_by_ip = {
        "flooding": [899] * 11 + [900] * 2 + [901] * 3 + [906] * 10,
        "at the limit": [0] * 10 + [1] * 2,
    }
    events = [
        (ip, second) for ip, seconds in seconds_by_ip.items() for second in seconds
    ]
    rows = [
        make_request(request_id, second, ip=ip)
        for request_id, (ip, second) in enumerate(events)
    ]
    assert collect_sorted_rows(
        abuse.find_floods(create_requests_df(spark, rows + rows[:3]))
    ) == [("flooding", 26, 2, timestamp_at(899), timestamp_at(901))]


def create_archive_df(spark, lines_by_host):
    host_lines = [
        (host, line) for host, lines in lines_by_host.items() for line in lines
    ]
    rows = (
        {"line_id": line_id, "file_name": f"{host}/2025-03-30.log", "line": line}
        for line_id, (host, line) in enumerate(host_lines)
    )
    return create_df(spark, ARCHIVED_LINES, rows)


def test_classifies_backlog_as_stall_and_constant_lag_as_clock_skew(spark):
    arrivals_by_host = {
        "web1": [10, 100, 100, 100, 100, 100, 6, 100, 100, 100, 100],
        "web2": [second - 0.0005 for second in range(5)],
    }
    lines_by_host = {
        host: [
            make_combined_line(second, url=f"/{host}")
            for second in range(len(arrivals))
        ]
        for host, arrivals in arrivals_by_host.items()
    }
    events = [
        (arrival, line)
        for host, arrivals in arrivals_by_host.items()
        for arrival, line in zip(arrivals, lines_by_host[host])
    ]
    messages = [
        make_message(offset, arrival, f"{line}\n")
        for offset, (arrival, line) in enumerate(events)
    ]
    messages += [make_message(90, 3, make_combined_line(3)), messages[8]]
    archive_df = create_archive_df(
        spark,
        {
            host: [*lines, make_combined_line(3)]
            for host, lines in lines_by_host.items()
        },
    )
    assert collect_sorted_rows(
        delivery.find_host_faults(
            archive_df, create_df(spark, TOPIC_MESSAGES, messages)
        )
    ) == [
        ("web1", timestamp_at(1), timestamp_at(5), 5, 95_000, 99_000, "stalled"),
        ("web2", timestamp_at(0), timestamp_at(4), 5, -1, -1, "wrong_clock"),
    ]


def test_recovery_republishes_missing_lines_and_raises_alerts_idempotently(
    spark, tmp_path, capsys
):
    delivered_lines = [
        make_combined_line(0),
        make_combined_line(10),
        make_combined_line(11),
    ]
    missing_lines = [
        make_combined_line(4),
        make_repeat_marker(make_combined_line(12), 3),
        make_combined_line(20),
        "noise",
        "noise",
    ]
    messages = [
        make_message(offset, 0, f"{line}\r\n")
        for offset, line in enumerate(delivered_lines)
    ]
    archive_df = create_archive_df(spark, {"web1": delivered_lines + missing_lines})
    messages = create_df(spark, TOPIC_MESSAGES, messages * 2)
    topic = FolderTopic(str(tmp_path / "topic"))
    alert_sink = AlertFileSink(str(tmp_path / "alerts"))
    for _ in range(2):
        assert collect_sorted_rows(
            batch_jobs.recover_missing_lines(archive_df, messages, topic, alert_sink)
        ) == [
            (timestamp_at(0), "/a", "10.0.0.1", 2, 1, True),
            (timestamp_at(10), "/a", "10.0.0.1", 5, 3, False),
        ]
    expected_alert = "[2025-03-30 00:00:00] ALERTE: 2 erreurs pour /a par 10.0.0.1"
    assert collect_sorted_rows(topic.read(spark), "payload") == sorted(
        (line.encode(),) for line in missing_lines
    )
    assert collect_sorted_rows(alert_sink.read(spark), "line") == [
        (expected_alert,)
    ] and capsys.readouterr().out.splitlines() == [expected_alert]


def test_funnel_counts_stages_in_order_within_session(spark):
    steps_by_ip = {
        "buys": [
            (0, "/article/1?x", 200),
            (1, "/basket", 500),
            (1, "/basket", 302),
            (1_801, "/pay", 200),
        ],
        "blocked": [
            (0, "/basket", 200),
            (1, "/article/2", 200),
            (2, "/basket", 400),
            (3, "/pay", 200),
        ],
        "returns": [
            (DAY - 1, "/article/3", 200),
            (DAY + 1_800, "/basket", 200),
            (DAY + 1_801, "/Article/4", 200),
        ],
    }
    events = [(ip, *step) for ip, steps in steps_by_ip.items() for step in steps]
    rows = [
        make_request(request_id, second, status, ip=ip, url=url)
        for request_id, (ip, second, url, status) in enumerate(events)
    ]
    first_day = timestamp_at(0).date()
    second_day = timestamp_at(DAY).date()
    assert collect_sorted_rows(
        funnel.compute_funnel_losses(create_requests_df(spark, rows + rows[:2]))
    ) == [
        *(
            (first_day, *counts)
            for counts in [(1, 3, 3, 0), (2, 3, 1, 1), (3, 1, 1, 0), (4, 1, 0, 0)]
        ),
        *(
            (second_day, *counts)
            for counts in [(1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0)]
        ),
    ]
