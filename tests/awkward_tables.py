"""Small, seeded tables that exercise the jobs' edge cases.

Timestamps cluster around day and hour boundaries, where time buckets meet, and some have fractional seconds.
The data has nulls, duplicates, unusual statuses and addresses, and a hot client that sends a third of the traffic.
All of it, including the corrupted lines, is synthetic.
"""

from __future__ import annotations

import datetime
import itertools
import random

from tests.builders import (
    UTC,
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    make_message,
    make_request,
)

DAY = 86_400
HOT_CLIENT = "100.72.14.9"
CLIENTS = (
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.7",
    "10.9.0.1",
    "010.0.0.1",
    "999.1.1.1",
    "2001:db8::1",
    "",
)
URLS = (
    "/",
    "/a",
    "/a?q=1",
    "/A",
    "/item/12/3/",
    "/item/7//x9",
    "/pay",
    "/délais",
    "12/x",
    "",
    "?only",
    "/two words",
)
STATUSES = (
    200,
    200,
    200,
    200,
    302,
    399,
    400,
    401,
    404,
    404,
    429,
    500,
    503,
    503,
    999,
    4040,
    0,
    -1,
)
ANCHOR_SECONDS = (0, 3_600, 7_200, DAY, DAY + 21_600, 2 * DAY, 3 * DAY - 200)
REFERRERS = (
    "-",
    "",
    "https://shop.example/",
    "https://shop.example/a?from=x",
    "https://shop.example/pay#top",
    "https://shop.example/pay",
    "https://shop.example/unknown",
    "https://shop.example.org/a",
    "https://other.example/#a?b",
)


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    messages = _generate_messages(rng)
    return {
        "http_requests": _generate_requests(rng),
        "topic_messages": messages,
        "archived_lines": _generate_archived_lines(rng, messages),
        "socket_lines": [
            {
                "line_id": line_id,
                "received_ts": timestamp_at(line_id),
                "line": _random_text_line(rng, line_id),
            }
            for line_id in range(300)
        ],
        "past_alert_lines": _generate_alert_lines(rng),
        "client_labels": _generate_labels(rng),
        "address_blocks": _build_cidr_blocks(),
        "alert_rules": _build_rules(),
    }


def _random_second(rng: random.Random) -> float:
    return (
        rng.choice(ANCHOR_SECONDS)
        + rng.randint(-70, 70)
        + rng.choice((0, 0, 0, 0.5, 0.999999))
    )


def _random_client(rng: random.Random) -> str:
    return HOT_CLIENT if rng.random() < 1 / 3 else rng.choice(CLIENTS)


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = []

    def add_request(second: float, status: int, **fields) -> None:
        rows.append(make_request(0, second, status, **fields))

    for _ in range(2500):
        add_request(
            _random_second(rng),
            rng.choice(STATUSES),
            ip=_random_client(rng),
            url=rng.choice(URLS),
            method=rng.choice(("GET", "GET", "POST", "get")),
            http_version=rng.choice(("1.1", "2.0")),
            size_bytes=rng.choice((0, 17, rng.randrange(10**6), 2**33)),
            referrer=rng.choice(REFERRERS),
            user_agent=rng.choice(
                (
                    "agent",
                    "",
                    'say "hi"',
                    "two\r\nlines",
                    "x message repeated 3 times: [ y]",
                )
            ),
        )
    for anchor in ANCHOR_SECONDS:
        for _ in range(90):
            add_request(
                anchor + rng.randint(-7, 7),
                503,
                ip=HOT_CLIENT,
                url="/retried",
                user_agent="app",
            )
        for _ in range(110):
            add_request(
                anchor + rng.randint(-150, 150),
                rng.choice((503, 503, 503, 200)),
                ip="10.0.0.2",
                url="/stock",
            )
        for _ in range(30):
            add_request(
                anchor + rng.randint(-40, 40),
                rng.choice((500,) * 9 + (200,)),
                ip=_random_client(rng),
                url="/down",
            )
        for _ in range(16):
            status = rng.choice((401, 401, 403, 200, 302, 500))
            add_request(
                anchor + 100 * rng.randint(-6, 6),
                status,
                ip="10.0.1.7",
                method="POST",
                url="/signin?next=/",
            )
    for _ in range(4000):
        add_request(_random_second(rng), 200, ip=_random_client(rng), url="/healthy")
    for day, status in ((0, 200), (1, 200), (2, 404), (2, 410)):
        for second in range(6):
            add_request(day * DAY + 50_000 + second, status, url="/withdrawn")
    for scanner_index in range(24):
        # Scanners linked transitively by overlapping rare paths. All of them also probe one common path.
        first_path = scanner_index * 3 + 40 * (scanner_index // 9)
        for path in ("common", *range(first_path, first_path + rng.randint(9, 14))):
            add_request(
                _random_second(rng),
                404,
                ip=f"10.5.0.{(scanner_index * 7) % 24}",
                url=f"/probe/{path}",
            )
    for client_index, path in itertools.product(range(3), range(11)):
        add_request(
            _random_second(rng),
            404,
            ip=f"10.6.0.{client_index}",
            url=f"/twin/{path}?{client_index}",
        )

    rng.shuffle(rows)
    for request_id, row in enumerate(rows):
        row["request_id"] = request_id
        if rng.random() < 0.08:
            row[rng.choice([name for name in row if name != "request_id"])] = None
    rows += rng.choices(rows, k=200)
    rng.shuffle(rows)
    return rows


def _random_log_line(rng: random.Random, second: float) -> str:
    status = rng.choice((200, 200, 399, 400, 404, 404, 500, 503, 999))
    line = make_combined_line(
        second,
        status,
        rng.choice(URLS[:4]),
        _random_client(rng),
        rng.choice((0, 0, 120, -240, 330)),
    )
    if rng.random() < 0.75:
        return line
    log_time = line.split("[")[1].split("]")[0]
    return rng.choice(
        (
            make_repeat_marker(line, rng.choice((2, 3, 7, 0, "007", 2**31, 10**20))),
            make_repeat_marker(line, 4) + " trailing",
            make_repeat_marker(make_repeat_marker(line, 2), 3),
            f"web1 httpd: message repeated 2 times: [ {line}]",
            line.split(' 12 "')[0],
            line[: rng.randrange(len(line))],
            line + line,
            f"  {line}",
            f'{line} "extra"',
            line.replace(" - - ", " - member]1 "),
            line.replace("GET", "POST"),
            line.replace("HTTP/1.1", "HTTP/2.0"),
            line.replace(" 12 ", rng.choice((" - ", " 1e3 ", f" {10**18} ", ' 1"2 '))),
            line.replace(f" {status} ", f" {status}0 "),
            line.replace(
                log_time,
                rng.choice(
                    (
                        "-",
                        log_time.upper(),
                        f"31/Apr{log_time[6:]}",
                        f"[{log_time}",
                        log_time[1:],
                    )
                ),
            ),
            line.replace("agent", "端末 é"),
            "",
            "   ",
            f"[notice] worker {rng.randrange(99)} started",
        )
    )


def _random_text_line(rng: random.Random, second: float) -> str:
    line = _random_log_line(rng, second)
    return line.split(' 12 "')[0] if rng.random() < 0.7 else line


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    offsets = [2**20 - 200, 0, 2**40]
    for second in sorted(_random_second(rng) for _ in range(2500)):
        partition = rng.choice((0, 0, 1) if second > 2 * DAY - 100 else (0, 0, 1, 2))
        offsets[partition] += rng.choice((1,) * 40 + (2, 5, 2**21))
        lag = rng.choice((0, 0, 0, 1, 1, 9, 10, 11, -2, 4_000, DAY))
        payload = _random_log_line(rng, second - lag).encode()
        if rng.random() < 0.08:
            index = rng.randrange(len(payload) + 1)
            noise = rng.choice(
                (
                    b"\xff",
                    b"\xe2\x82",
                    b"\xed\xa0\x80",
                    b"\xf0\x9f\x98",
                    b"\xc0\xaf",
                    b"\n",
                    b"\r",
                )
            )
            payload = rng.choice(
                (
                    None,
                    payload + b"\r\n",
                    payload + b"\n",
                    payload[:index] + noise + payload[index:],
                )
            )
        rows.append(make_message(offsets[partition], second, payload, partition))
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _generate_archived_lines(rng: random.Random, messages: list[dict]) -> list[dict]:
    texts = (
        row["payload"].decode(errors="replace").rstrip("\r\n")
        for row in messages
        if row["payload"] is not None
    )
    lines = [
        text
        for text in texts
        if "\n" not in text and "\r" not in text and rng.random() < 0.97
    ]
    lines += [
        make_combined_line(590 + path, 404, f"/probe/{path % 13}?x", "10.5.0.1")
        for path in range(40)
    ]
    rows, line_id = [], 2**20 - 1500
    for line in lines:
        file_name = rng.choice(("web1/day.log", "web1/day.log", "web 2/é.log"))
        for _ in range(rng.choice((1,) * 8 + (2, 4))):
            line_id += rng.choice((1,) * 60 + (3, 2**20))
            rows.append({"line_id": line_id, "file_name": file_name, "line": line})
    rng.shuffle(rows)
    return rows


def _generate_alert_lines(rng: random.Random) -> list[dict]:
    lines = []
    for _ in range(400):
        window_start = timestamp_at(
            rng.choice((-DAY, 0)) + 5 * rng.randint(-150, 150)
        ).strftime("%Y-%m-%d %H:%M:%S")
        url = rng.choice(URLS[:3])
        ip = rng.choice((HOT_CLIENT, "10.0.0.1", "10.7.7.7"))
        for count in rng.choices(range(2, 9), k=rng.randint(1, 3)):
            line = f"[{window_start}] ALERTE: {count} erreurs pour {url} par {ip}"
            corrupted_lines = (
                line[: rng.randrange(len(line))],
                f"{line} ",
                line.replace("-03-", "-02-"),
                "",
            )
            lines.append(line if rng.random() < 0.9 else rng.choice(corrupted_lines))
    return [{"line_id": line_id, "line": line} for line_id, line in enumerate(lines)]


def _generate_labels(rng: random.Random) -> list[dict]:
    clients = [*CLIENTS, *(f"10.5.0.{octet}" for octet in range(24)), "10.99.99.99"]
    return [
        {
            "label_id": label_id,
            "ip": ip,
            "is_abusive": rng.choice((ip.startswith("10.5."),) * 4 + (None,)),
            "labelled_ts": datetime.datetime(2025, 4, rng.randint(10, 15), tzinfo=UTC),
        }
        for label_id, ip in enumerate(clients * 2)
    ]


def _build_cidr_blocks() -> list[dict]:
    cidrs = (
        "10.0.0.77/24",
        "10.0.0.0/24",
        "10.0.0.2/32",
        "10.0.0.0/16",
        "010.5.0.0/028",
        "10.5.0.8/29",
        "10.0.0.0/08",
        "10.9.0.0/33",
        "256.0.0.0/1",
        "10.9.0.1",
        " 10.9.0.0/24",
        "",
        None,
    )
    return [
        {
            "block_id": block_id,
            "cidr": cidr,
            "owner_name": f"owner {block_id}" if block_id % 3 else None,
        }
        for block_id, cidr in enumerate(cidrs)
    ]


def _build_rules() -> list[dict]:
    rules = (
        ("url_ip", 5, 1, None, None, True),
        ("ip", 7, 3, [404, 404, None, 200], "", True),
        ("url", 3600, 0, [-1, 4040], "/a", True),
        ("url", 60, 0, None, "/_", True),
        ("ip", 60, 0, [], None, True),
        ("ip", 60, 0, [None], None, True),
        ("ip", 5, 0, None, None, False),
        ("ip", 5, 0, None, None, None),
        ("ip", 0, 0, None, None, True),
        ("agent", 5, -1, None, None, True),
        (None, None, None, None, None, True),
    )
    columns = (
        "keyed_by",
        "window_seconds",
        "threshold",
        "status_codes",
        "url_prefix",
        "is_enabled",
    )
    return [
        {"rule_id": rule_id, "rule_name": "rule", **dict(zip(columns, rule))}
        for rule_id, rule in enumerate(rules)
    ]
