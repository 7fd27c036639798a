"""Tests that bans match hand-computed and brute-force results, regardless of batch boundaries."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from faultline.operators.bans import BanRule
from faultline.streaming.deny_list import DenyList
from tests.builders import (
    FileStreamSource,
    make_repeat_marker,
    timestamp_at,
    make_combined_line,
    delete_last_commit,
    make_message,
)
from tests.support import collect_sorted_rows

CLIENT = "10.0.0.1"


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_traffic_messages(traffic: list[tuple[float, int, int, str]]) -> list[dict]:
    """Build one message per (arrival, status, copies, ip), each with a unique URL and the same log timestamp."""
    return [
        make_message(
            offset,
            second,
            make_repeat_marker(make_combined_line(0, status, f"/{offset}", ip), copies),
        )
        for offset, (second, status, copies, ip) in enumerate(traffic)
    ]


def brute_force_deny_list(
    traffic: list[tuple[float, int, int, str]], rule: BanRule
) -> list[tuple]:
    request_counts, result = Counter(), []
    for second, status, copies, ip in traffic:
        request_counts[ip, int(second), status >= 400] += copies
    for ip in {key[0] for key in request_counts}:
        unblocked_errors, bans = Counter(), []
        for second in range(max(key[1] for key in request_counts) + 1):
            if any(second in ban for ban in bans):
                continue
            unblocked_errors[second] = request_counts[ip, second, True]
            if (
                sum(unblocked_errors[second - lag] for lag in range(rule.seconds))
                > rule.threshold
            ):
                duration = (
                    min(2 * len(bans[-1]), rule.longest_ban_seconds)
                    if bans
                    else rule.first_ban_seconds
                )
                bans.append(range(second + 1, second + 1 + duration))
        for ban_no, ban in enumerate(bans, 1):
            blocked_counts = (
                sum(request_counts[ip, second, is_error] for second in ban)
                for is_error in (True, False)
            )
            result.append(
                (
                    ip,
                    ban_no,
                    timestamp_at(ban.start),
                    timestamp_at(ban.stop),
                    *blocked_counts,
                )
            )
    return sorted(result)


def test_ban_triggers_and_blocked_request_counts(inbox, folder):
    traffic = [
        *[(0, 404, 5, "10.0.0.5"), (0, 399, 9, "10.0.0.5")],
        *[(0.9, 404, 5, "10.0.0.6"), (5, 404, 1, "10.0.0.6")],
        *[(0, 404, 5, CLIENT), (4.9, 400, 1, CLIENT), (4.95, 200, 1, CLIENT)],
        *[(5, 200, 2, CLIENT), (604.9, 500, 30, CLIENT)],
        # The 30 blocked errors do not count toward the threshold, so the next ban requires six new errors.
        *[(605, 404, 5, CLIENT), (607, 404, 1, CLIENT)],
    ]
    messages = make_traffic_messages(traffic)
    bans_df = DenyList(folder).run(
        inbox.deliver([*messages, messages[0], make_message(99, 1, "noise")])
    )
    assert collect_sorted_rows(bans_df) == [
        (CLIENT, 1, timestamp_at(5), timestamp_at(605), 30, 2),
        (CLIENT, 2, timestamp_at(608), timestamp_at(1_808), 0, 0),
    ]


def test_ban_duration_doubles_up_to_one_day(inbox, folder):
    bans_df = DenyList(folder).run(
        inbox.deliver(
            make_traffic_messages(
                [(100_000 * burst_index, 404, 6, CLIENT) for burst_index in range(70)]
            )
        )
    )
    durations = [
        (end - start).total_seconds()
        for _, start, end in collect_sorted_rows(
            bans_df, "ban_no", "ban_start", "ban_end"
        )
    ]
    assert (
        durations
        == [600, 1_200, 2_400, 4_800, 9_600, 19_200, 38_400, 76_800] + [86_400] * 62
    )


def test_deny_list_updates_per_batch_and_retains_ban_history_after_restart(
    spark, inbox, folder
):
    job = DenyList(folder)
    first_burst, late_burst, repeat_burst = make_traffic_messages(
        [(0, 404, 6, CLIENT), (700, 404, 6, CLIENT), (900, 404, 6, CLIENT)]
    )
    job.catch_up(
        inbox.deliver(
            [first_burst, make_message(8, 600.9, None)], [make_message(9, 800, None)]
        )
    )
    assert job.current(spark).isEmpty()

    bans_df = job.run(inbox.deliver([late_burst, repeat_burst]))
    assert collect_sorted_rows(bans_df, "ban_no", "ban_start") == [
        (1, timestamp_at(1)),
        (2, timestamp_at(901)),
    ]
    assert collect_sorted_rows(job.lists.read(spark), "batch_id", "ban_end") == [
        (0, timestamp_at(601)),
        (2, timestamp_at(2_101)),
    ]
    assert collect_sorted_rows(job.current(spark)) == [(CLIENT, timestamp_at(2_101))]
    assert collect_sorted_rows(job.overdue.read(spark), "msg_offset", "copies") == [
        (1, 6)
    ]


def test_bans_are_unaffected_by_reordering_duplicates_batch_boundaries_and_retries(
    inbox, folder
):
    rng = random.Random(8)
    rule = BanRule(threshold=4, seconds=3, first_ban_seconds=3, longest_ban_seconds=20)
    traffic = [
        (
            rng.uniform(0, 150),
            rng.choice([200, 404]),
            rng.randint(1, 3),
            f"10.0.0.{rng.randrange(30)}",
        )
        for _ in range(4_000)
    ]
    messages = make_traffic_messages(traffic)
    messages = sorted(
        [*messages, *messages[::2]],
        key=lambda row: row["broker_ts"].timestamp() + rng.uniform(0, 6),
    )
    job = DenyList(folder, rule, lateness_seconds=6)
    job.catch_up(inbox.deliver(messages[:2_500], messages[2_500:2_800]))
    delete_last_commit(folder)
    expected = brute_force_deny_list(traffic, rule)
    assert (
        len(expected) > 150
        and collect_sorted_rows(job.run(inbox.deliver(messages[2_800:]))) == expected
    )


def test_rejects_invalid_or_changed_ban_rule(spark, folder):
    with pytest.raises(ValueError, match="a ban at least as long"):
        BanRule(seconds=5, first_ban_seconds=4)
    DenyList(folder).claim_folder(spark)
    with pytest.raises(ValueError, match="was started with rule="):
        DenyList(folder, BanRule(threshold=9)).claim_folder(spark)
