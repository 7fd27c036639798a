"""Tests for parsing and rendering log line formats. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from faultline.functions import addresses, http
from faultline.operators import alert_history, alerts, parsing, rendering
from faultline.sources.tables import TOPIC_MESSAGES
from tests.builders import (
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    create_df,
    create_lines_df,
    make_message,
    make_request,
    create_requests_df,
)
from tests.support import collect_sorted_rows

TIME = "[30/Mar/2025:00:00:00 +0000]"
UNPARSED = ("", "", 0)

# Each case: input line, expected GET status, expected (ip, url, status) when parsed as combined log format.
CASES = [
    (
        f'10.0.0.1 - - {TIME} "GET /a HTTP/1.1" 404 12 "-" "ua"',
        404,
        ("10.0.0.1", "/a", 404),
    ),
    (f'10.0.0.1 - - {TIME} "GET /a HTTP/1.1" 404', 404, UNPARSED),
    (
        f'10.0.0.1 - - {TIME} "POST /a HTTP/1.1" 400 12 "-" "ua"',
        0,
        ("10.0.0.1", "/a", 400),
    ),
    (
        f'10.0.0.1 - - {TIME} "GET /a?q=1 HTTP/2.0" 500 - "-" "ua"',
        0,
        ("10.0.0.1", "/a?q=1", 500),
    ),
    (
        f'999.0.0.1 - - {TIME} "GET /a HTTP/1.1" 999 12 "" "" extra',
        999,
        ("999.0.0.1", "/a", 999),
    ),
    (
        f'10.0.0.1 - - {TIME} "GET /a]"b HTTP/1.1" 007 12 "-" "ua"',
        7,
        ("10.0.0.1", '/a]"b', 7),
    ),
    (f'::1 - - {TIME} "GET /a HTTP/1.1" 404 12 "-" "ua"', 404, UNPARSED),
    (f'10.0.0.1 - user1 {TIME} "GET /a HTTP/1.1" 401 12 "-" "ua"', 401, UNPARSED),
    (f' 10.0.0.1 - - {TIME} "GET /a HTTP/1.1" 404 12 "-" "ua"', 404, UNPARSED),
    (f'10.0.0.1 - - {TIME} "GET /a HTTP/1.1" 4040 12 "-" "ua"', 404, UNPARSED),
    (f'10.0.0.1 - - {TIME} "GET /a HTTP/1.1" ４０４ 12 "-" "ua"', 0, UNPARSED),
    ('"GET /a HTTP/1.1" 500 "GET /b HTTP/1.1" 200', 200, UNPARSED),
    ('"GET /a HTTP/1x1" 500', 0, UNPARSED),
    ("", 0, UNPARSED),
    (None, 0, UNPARSED),
]

# Each case: input line, copies, copies when the repeat count includes an already logged line, unwrapped line.
MARKERS = [
    ("hello", 1, 1, "hello"),
    ("a message repeated 3 times: [ b]", 3, 2, "a b"),
    ("a message repeated 003 times: [ b] dropped", 3, 2, "a b"),
    ("a message repeated 0 times: [ b]", 1, 1, "a b"),
    ("a message repeated 2147483647 times: [ b]", 2147483647, 2147483646, "a b"),
    ("a message repeated 2147483648 times: [ b]", 1, 1, "a b"),
    (
        "a message repeated 2 times: [ b message repeated 5 times: [ c]]",
        5,
        4,
        "a message repeated 2 times: [ b c]",
    ),
    ("a message repeated 3 times: [b]", 1, 1, "a message repeated 3 times: [b]"),
    ("message repeated 3 times: [ b]", 1, 1, "message repeated 3 times: [ b]"),
    (
        "a\nb message repeated 3 times: [ c]",
        1,
        1,
        "a\nb message repeated 3 times: [ c]",
    ),
    (None, 1, 1, None),
]


def test_parses_get_status_and_combined_fields(spark):
    lines_df = create_lines_df(spark, (line for line, _, _ in CASES))
    assert [
        row[1]
        for row in collect_sorted_rows(
            parsing.with_get_status(lines_df), "line_id", "status"
        )
    ] == [case[1] for case in CASES]
    parsed_rows = collect_sorted_rows(
        parsing.parse_lines(lines_df), "line_id", "ip", "url", "status"
    )
    assert [row[1:] for row in parsed_rows] == [case[2] for case in CASES]


def test_delimiter_parser_matches_regex_on_fuzzed_lines(spark):
    pattern = re.compile(
        r'([0-9]+(?:\.[0-9]+){3}) - - \[[^\]]+\] "(\w+) (\S+) HTTP/([0-9.]+)" ([0-9]{3}) \S+ "([^"]*)" "([^"]*)"',
        re.ASCII,
    )
    rng = random.Random(1)
    lines = []
    for _ in range(4000):
        characters = list(
            f'10.0.0.1 - - {TIME} "GET /a/b?c HTTP/1.1" 404 123 "http://x/ y" "agent (x)" more'
        )
        for _ in range(rng.randint(1, 3)):
            characters.insert(
                rng.randrange(len(characters)), rng.choice('"[] é端😀H/.1\t')
            )
        lines.append("".join(characters))
    matches = {line_id: pattern.match(line) for line_id, line in enumerate(lines)}
    expected = [
        (line_id, *m.groups()[:4], int(m[5]), m[6], m[7])
        for line_id, m in matches.items()
        if m
    ]
    columns = (
        "line_id",
        "ip",
        "method",
        "url",
        "http_version",
        "status",
        "referrer",
        "user_agent",
    )

    assert len(expected) > 300
    assert (
        collect_sorted_rows(
            parsing.parse_requests(create_lines_df(spark, lines)), *columns
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            parsing.parse_requests(create_lines_df(spark, lines), min_status=400),
            *columns,
        )
        == expected
    )


def test_parses_log_timestamps(spark):
    expected_timestamps = {
        "30/Mar/2025:02:30:00 +0000": timestamp_at(9_000),
        "30/Mar/2025:05:30:00 +0530": timestamp_at(0),
        "29/Mar/2025:20:00:00 -0400": timestamp_at(0),
        "31/Feb/2025:00:00:00 +0000": None,
        "30/Mar/2025:24:00:00 +0000": None,
        "30/MAR/2025:00:00:00 +0000": None,
        "3/Mar/2025:00:00:00 +0000": None,
        "30/Mar/0000:00:00:00 +0000": None,
        "30/Mar/2025:00:00:00": None,
        "-": None,
    }
    lines_df = create_lines_df(
        spark,
        (
            f'1.2.3.4 - - [{raw_ts}] "GET / HTTP/1.1" 200 1 "" ""'
            for raw_ts in expected_timestamps
        ),
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            parsing.parse_lines(lines_df), "line_id", "log_ts"
        )
    ] == list(expected_timestamps.values())


@pytest.mark.parametrize("minus_one", [False, True])
def test_unwraps_repeat_markers(spark, minus_one):
    unwrapped_df = parsing.unwrap_repeats(
        create_lines_df(spark, (case[0] for case in MARKERS)), minus_one=minus_one
    )
    expected = [(case[2 if minus_one else 1], case[3]) for case in MARKERS]
    assert [
        row[1:]
        for row in collect_sorted_rows(unwrapped_df, "line_id", "copies", "line")
    ] == expected


def test_large_repeat_marker_is_fully_expanded_across_partitions(spark):
    repeat_count = 3 * parsing.COPIES_PER_CHUNK + 1
    lines_df = create_lines_df(
        spark, [make_repeat_marker(make_combined_line(0), repeat_count)]
    )
    expanded_df = parsing.expand_copies(parsing.unwrap_repeats(lines_df)).withColumn(
        "task", F.spark_partition_id()
    )
    row_count, distinct_count, max_copy_no, partition_count = expanded_df.agg(
        F.count("*"),
        F.count_distinct("copy_no"),
        F.max("copy_no"),
        F.count_distinct("task"),
    ).first()
    assert (row_count, distinct_count, max_copy_no) == (
        repeat_count,
        repeat_count,
        repeat_count,
    )
    assert partition_count > 1


def test_weighted_count_matches_expanded_line_count_without_overflow(spark):
    lines_df = create_lines_df(
        spark,
        [
            make_repeat_marker(make_combined_line(0), 2**31 - 1),
            make_repeat_marker(make_combined_line(1), 2**31 - 1),
            make_combined_line(2),
        ],
    )
    counts_df = alerts.count_errors_by_window(parsing.parse_requests(lines_df))
    assert collect_sorted_rows(counts_df, "window_start", "error_count") == [
        (timestamp_at(0), 2**32 - 1)
    ]


def test_payload_decoding_matches_python(spark):
    rng = random.Random(2)
    alphabet = b"A\x80\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff\n"
    payloads = [
        b"",
        b"\xffA",
        *(bytes(rng.choices(alphabet, k=6)) for _ in range(2000)),
    ]
    messages_df = create_df(
        spark,
        TOPIC_MESSAGES,
        (make_message(offset, 0, payload) for offset, payload in enumerate(payloads)),
    )
    decoded_rows = collect_sorted_rows(
        parsing.decode_payloads(messages_df), "msg_offset", "line"
    )
    assert [line for _, line in decoded_rows] == [
        payload.decode(errors="replace") for payload in payloads
    ]


def test_rendered_lines_round_trip(spark):
    fields = {
        "size_bytes": 2**33,
        "referrer": "",
        "user_agent": "a (b; c)",
        "url": "/é?x=1",
    }
    requests_df = create_requests_df(
        spark,
        (
            make_request(request_id, request_id * 1_234_567, 503, **fields)
            for request_id in range(-30, 30)
        ),
    )
    parsed_df = parsing.parse_requests(
        rendering.render_combined(requests_df).select("request_id", "line")
    )
    assert collect_sorted_rows(parsed_df, *requests_df.columns) == collect_sorted_rows(
        requests_df
    )


def test_rendering_fills_in_optional_fields_and_skips_incomplete_requests(spark):
    rows = [
        make_request(1, 9_000.9, 4040, http_version=None, user_agent="a\r\nb"),
        make_request(2, 0, ip=None),
    ]
    short_line = '10.0.0.1 - - [30/Mar/2025:02:30:00 +0000] "GET /a HTTP/1.1" 4040'
    assert collect_sorted_rows(
        rendering.render_short(create_requests_df(spark, rows)), "line"
    ) == [(short_line,)]
    assert collect_sorted_rows(
        rendering.render_combined(create_requests_df(spark, rows)), "line"
    ) == [(f'{short_line} - "-" "a  b"',)]


def test_alert_lines_round_trip(spark):
    line = "[2025-03-30 02:30:00] ALERTE: 2 erreurs pour /a%s par 10.0.0.1"
    malformed_lines = [
        line[:-3],
        f"{line}\n",
        line.replace("03-30", "02-30"),
        line.replace(" 2 ", f" {10**18} "),
        None,
    ]
    lines_df = create_lines_df(spark, [line, *malformed_lines])
    parsed_df = alerts.with_alert_line(alert_history.parse_alert_lines(lines_df))
    assert collect_sorted_rows(
        parsed_df, "window_start", "url", "error_count", "alert_line"
    ) == [(timestamp_at(9_000), "/a%s", 2, line)]
    assert alert_history.get_malformed_alert_lines(lines_df).count() == len(
        malformed_lines
    )


def test_extracts_routes(spark):
    expected_routes = {
        "/a/12/3?x=/4": "/a/:id/:id",
        "12//007/": ":id//:id/",
        "/1a/٣/1\n": "/1a/٣/1\n",
        "": "",
    }
    urls_df = create_lines_df(spark, expected_routes)
    assert [
        row[1]
        for row in collect_sorted_rows(
            urls_df.select("line_id", http.extract_route("line"))
        )
    ] == list(expected_routes.values())


def test_normalizes_cidr_blocks(spark):
    expected_cidrs = {
        "10.30.17.9/20": "10.30.16.0/20",
        "255.255.255.255/32": "255.255.255.255/32",
        "200.1.1.1/0": "0.0.0.0/0",
        "010.001.0.0/08": "10.0.0.0/8",
        "256.0.0.0/8": None,
        "10.0.0.0/33": None,
        "10.0.0.0/8\n": None,
        "10.0.0/8": None,
    }
    cidr = F.col("line")
    network = addresses.parse_network_address(cidr)
    prefix_length = addresses.parse_prefix_length(cidr)
    normalized_df = create_lines_df(spark, expected_cidrs).select(
        "line_id",
        F.when(prefix_length >= 0, addresses.format_cidr(network, prefix_length)),
    )
    assert [row[1] for row in collect_sorted_rows(normalized_df)] == list(
        expected_cidrs.values()
    )
