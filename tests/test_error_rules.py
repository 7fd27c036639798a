"""Tests for burst detection, error frequencies and error attribution against hand-computed results."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from faultline.operators import blame
from faultline.operators.scaling import Stages
from faultline.plans import alerting, monitoring, traffic
from faultline.streaming.monitor import BurstMonitor
from tests.builders import (
    FileStreamSource,
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    make_message,
    make_request,
    create_requests_df,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Error times in seconds for a single client, keyed by URL.
ERROR_SECONDS_BY_URL = {
    "/five": [0, 0, 0, 0, 0],
    "/six": [0, 0, 0, 0, 0, 0],
    "/four-apart": [0, 0, 0, 4, 4, 4],
    "/five-apart": [0, 0, 0, 5, 5, 5],
    "/across-windows": [3, 4, 4, 5, 5, 6],
    "/across-hours": [3_598, 3_599, 3_599, 3_600, 3_601, 3_602, 3_603],
}

# Start times of the five-second sliding windows that contain six of these errors.
BURST_WINDOWS = {
    "/six": [-4, -3, -2, -1, 0],
    "/four-apart": [0],
    "/across-windows": [2, 3],
    "/across-hours": [3_598, 3_599],
}


def make_burst_messages() -> list[dict]:
    """Build late-arriving messages for the errors, plus near misses that must not count as a sixth error on /five."""
    lines = [
        make_combined_line(second, url=url)
        for url, seconds in ERROR_SECONDS_BY_URL.items()
        for second in seconds
    ]
    lines += [
        make_combined_line(0, 399, "/five"),
        make_combined_line(0, url="/five", ip="10.0.0.2"),
        make_combined_line(0, url="/five?"),
    ]
    lines += [make_combined_line(0, url="/five").replace("30/Mar", "31/Feb")]
    return [
        make_message(offset, 9_000 + 10 * offset, line)
        for offset, line in enumerate(lines)
    ]


def expected_burst_windows() -> list[tuple]:
    window_starts = (
        (start, url)
        for url, url_starts in BURST_WINDOWS.items()
        for start in url_starts
    )
    return sorted(
        (timestamp_at(start), timestamp_at(start + 5), url, "10.0.0.1", 6)
        for start, url in window_starts
    )


def test_burst_requires_six_errors_at_most_four_seconds_apart(spark, tmp_path):
    errors = [
        (second, url)
        for url, seconds in ERROR_SECONDS_BY_URL.items()
        for second in seconds
    ]
    rows = [
        make_request(request_id, second, url=url)
        for request_id, (second, url) in enumerate(errors)
    ]
    rows += [
        make_request(90, 0, 399, url="/five"),
        make_request(91, 0, url="/five", ip="10.0.0.2"),
    ]
    rows += [make_request(92, None, url="/five")]
    # Timestamps are truncated to seconds first, and duplicate rows are counted individually.
    rows += [
        make_request(93, 0, 400, url="/cut"),
        make_request(94, 4.9, 4040, url="/cut"),
    ] * 3
    rows += [
        make_request(95, 0.9, url="/cut-apart"),
        make_request(96, 5, url="/cut-apart"),
    ] * 3
    bursts_df = alerting.error_bursts(
        spark, write_tables(tmp_path, {"http_requests": rows})
    )
    assert collect_sorted_rows(bursts_df) == [
        ("/across-hours", "10.0.0.1", timestamp_at(3_602), 6),
        ("/across-hours", "10.0.0.1", timestamp_at(3_603), 6),
        ("/across-windows", "10.0.0.1", timestamp_at(6), 6),
        ("/cut", "10.0.0.1", timestamp_at(4), 6),
        ("/four-apart", "10.0.0.1", timestamp_at(4), 6),
        ("/six", "10.0.0.1", timestamp_at(0), 6),
    ]


def test_streaming_rule_reports_every_burst_window(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"topic_messages": make_burst_messages()})
    assert (
        collect_sorted_rows(monitoring.error_bursts_stream(spark, data_dir))
        == expected_burst_windows()
    )


def test_detects_bursts_across_batches_and_restarts(spark, tmp_path):
    inbox = FileStreamSource(spark, tmp_path / "inbox")
    job = BurstMonitor(str(tmp_path / "job"))
    messages = make_burst_messages()
    assert job.run(inbox.deliver(messages[::2])).isEmpty()
    assert (
        collect_sorted_rows(job.run(inbox.deliver(messages[1::2])))
        == expected_burst_windows()
    )


def test_error_frequency_by_ip(spark, tmp_path):
    payloads = [
        make_combined_line(0, 399),
        make_combined_line(0, 400),
        make_repeat_marker(make_combined_line(0, 500), 3),
        make_repeat_marker(make_combined_line(0, 200), 2),
        make_repeat_marker(make_combined_line(0, 404), 0),
        make_combined_line(0, 999, ip="10.0.0.01").replace("30/Mar", "31/Feb"),
        make_combined_line(0, 200, ip="10.0.0.2"),
        # These do not parse as combined log lines, so they count as neither requests nor errors.
        make_combined_line(0).removesuffix(' 12 "-" "agent"'),
        f"web1 nginx: message repeated 9 times: [ {make_combined_line(0)}]",
        make_combined_line(0, ip="::1"),
        "10.0.0.1 noise",
        None,
    ]
    messages = [
        make_message(offset, 0, payload) for offset, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, {"topic_messages": [*messages, *messages[:2]]})
    assert collect_sorted_rows(traffic.error_frequency_by_ip(spark, data_dir)) == [
        ("10.0.0.01", 1, 1, 1.0),
        ("10.0.0.1", 10, 6, 0.6),
        ("10.0.0.2", 1, 0, 0.0),
    ]


def test_error_frequency_by_url(spark, tmp_path):
    lines = [
        *[make_combined_line(0, 399, "/cart")] * 2,
        make_combined_line(0, 400, "/cart", ip="10.0.0.2").replace("GET", "POST"),
        make_repeat_marker(make_combined_line(0, 503, "/cart"), 5),
        make_combined_line(0, 404, "/cart?item=1"),
        make_combined_line(0, 200, "/cart?item=2"),
        make_combined_line(0, 404, "/Cart").replace("30/Mar", "31/Feb"),
        make_combined_line(0, 200, "/Cart"),
        make_combined_line(0, 404, "/cart/"),
        make_combined_line(0, 301, "/%63art"),
        # These do not parse as combined log lines.
        make_combined_line(0, 4040, "/cart"),
        make_combined_line(0, 404, "/cart x"),
        f" {make_combined_line(0, 404, '/cart')}",
    ]
    archived_lines = [
        {"line_id": line_id, "file_name": "web1/day.log", "line": line}
        for line_id, line in enumerate(lines)
    ]
    assert collect_sorted_rows(
        traffic.error_frequency_by_url(
            spark, write_tables(tmp_path, {"archived_lines": archived_lines})
        )
    ) == [
        ("/%63art", 1, 0, 0.0),
        ("/Cart", 2, 1, 0.5),
        ("/cart", 8, 6, 0.75),
        ("/cart/", 1, 1, 1.0),
        ("/cart?item=1", 1, 1, 1.0),
        ("/cart?item=2", 1, 0, 0.0),
    ]


def test_intrinsic_error_rates_after_two_iterations(spark):
    rows = [
        make_request(0, 0, 400, ip="a", url="/x?1"),
        make_request(1, 0, 399, ip="a", url="/y"),
        *[make_request(2, 0, 200, ip="/x", url="/x")] * 3,
        *[
            make_request(3, 0, None),
            make_request(4, 0, ip=None),
            make_request(5, 0, url=None),
        ],
    ]
    # Iteration 1 attributes 0.2 / 0.36 = 5/9 of the error to both the IP and the path, giving rates of 5/18 and 5/36.
    # The probability that at least one fails is then 245/648, so iteration 2 attributes 36/49 and 18/49.
    expected = [("ip", "a", 2, 1, 18 / 49), ("ip", "/x", 3, 0, 0.0)]
    expected += [("path", "/x", 4, 1, 9 / 98), ("path", "/y", 1, 0, 0.0)]
    assert_same_rows(
        collect_sorted_rows(
            blame.estimate_intrinsic_error_rates(
                create_requests_df(spark, rows), rounds=2
            )
        ),
        expected,
    )
    expected_doubled = [(*row[:2], 2 * row[2], 2 * row[3], row[4]) for row in expected]
    assert_same_rows(
        collect_sorted_rows(
            blame.estimate_intrinsic_error_rates(
                create_requests_df(spark, rows * 2), rounds=2
            )
        ),
        expected_doubled,
    )


def test_errors_are_not_attributed_to_broken_page_visitor_or_attacked_page(spark):
    rng = random.Random(9)
    true_rates = {"attacker": 0.8, "/broken": 0.7}
    clients = ["attacker", "unlucky", *"abcdef"]
    pages = ["/broken", "/signin", "/1", "/2", "/3", "/4"]
    requests = [(rng.choice(clients), rng.choice(pages)) for _ in range(6_000)]
    requests += [("unlucky", "/broken"), ("attacker", "/signin")] * 2_000
    is_error = [
        any(rng.random() < true_rates.get(subject, 0) for subject in request)
        for request in requests
    ]
    rows = [
        make_request(i, 0, 500 if is_error[i] else 200, ip=ip, url=url)
        for i, (ip, url) in enumerate(requests)
    ]
    estimates = {
        row.subject: row
        for row in blame.estimate_intrinsic_error_rates(
            create_requests_df(spark, rows)
        ).collect()
    }
    assert all(
        estimates[subject].error_count > estimates[subject].request_count / 2
        for subject in ("unlucky", "/signin")
    )
    assert all(
        row.own_rate == pytest.approx(true_rates.get(subject, 0), abs=0.04)
        for subject, row in estimates.items()
    )


def count_shuffled_rows(plan) -> int:
    """Return the number of shuffle records written by an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return (
            0
            if plan.nodeName() == "TableCacheQueryStage"
            else count_shuffled_rows(plan.plan())
        )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_attribution_iteration_does_not_shuffle_ip_path_pairs(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_row_counts = []
    original_materialize = Stages.materialize

    def materialize_with_metrics(self, df, **options):
        df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return original_materialize(self, df, **options)

    monkeypatch.setattr(Stages, "materialize", materialize_with_metrics)
    pairs_df = spark.range(40_000).selectExpr(
        "string(id % 200) AS ip", "string(id DIV 200) AS url", "404 AS status"
    )
    blame.estimate_intrinsic_error_rates(pairs_df, rounds=2)
    last_iteration_rows = shuffled_row_counts[-2]
    assert 0 < last_iteration_rows < 10_000


def test_multi_block_attribution_matches_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(blame, "PAIRS_PER_BLOCK", 30)
    rng = random.Random(10)
    requests = [
        (
            f"c{int(rng.paretovariate(0.4))}",
            f"/{int(rng.paretovariate(0.4))}",
            rng.choice([200, 404]),
        )
        for _ in range(2_000)
    ]
    request_counts = Counter(subject for request in requests for subject in request[:2])
    rates = dict.fromkeys(request_counts, 0.2)
    for _ in range(3):
        attributed_errors = Counter()
        for ip, url, status in requests:
            for subject in (ip, url) if status == 404 else ():
                attributed_errors[subject] += rates[subject] / (
                    rates[ip] + rates[url] - rates[ip] * rates[url]
                )
        rates = {
            subject: attributed_errors[subject] / count
            for subject, count in request_counts.items()
        }
    estimates_df = blame.estimate_intrinsic_error_rates(
        spark.createDataFrame(requests, "ip string, url string, status int"), rounds=3
    )
    assert dict(
        collect_sorted_rows(estimates_df, "subject", "own_rate")
    ) == pytest.approx(rates, rel=1e-9)
