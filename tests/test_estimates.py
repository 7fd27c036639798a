"""Tests that sketches and samples stay within their error bounds, using exact counts computed in plain Python."""

from __future__ import annotations

import bisect
import random
from collections import Counter, defaultdict

import pytest

from faultline.operators import summaries
from faultline.plans import batch_jobs
from tests.builders import make_request, create_requests_df
from tests.support import collect_sorted_rows

DAY = 86_400


@pytest.fixture(scope="module")
def traffic():
    """Generate two days of errors with a few heavy hitters, a long tail of one-off pairs, duplicates and edge cases."""
    rng = random.Random(6)
    rows = []
    for request_id in range(60_000):
        is_heavy_hitter = rng.random() < 1 / 3
        client_id = (
            int(rng.paretovariate(0.7)) if is_heavy_hitter else rng.randrange(10**6)
        )
        url = (
            "/hot"
            if is_heavy_hitter
            else f"/page/{int(rng.paretovariate(1))}?x={rng.randrange(9)}"
        )
        size = int(rng.lognormvariate(8, 2))
        status = rng.choices((404, 500, 418), (700, 299, 1))[0]
        rows.append(
            make_request(
                request_id,
                request_id * 2.8,
                status,
                ip=f"c{client_id}",
                url=url,
                size_bytes=size,
            )
        )
    edge_cases = [
        {"ip": ""},
        {"ip": "1 2", "url": "3 é"},
        {"ip": None},
        {"url": None},
        {"log_ts": None},
        {"status": 200},
    ]
    for case_index, overrides in enumerate(edge_cases):
        rows += [
            make_request(-1 - case_index * 100 - i, 0, url=f"/odd/{case_index}")
            | overrides
            for i in range(100)
        ]
    return rows + rng.choices(rows, k=2_000)


def filter_non_null_errors(rows, *columns):
    return [
        row
        for row in rows
        if row["status"] >= 400 and all(row.get(name) is not None for name in columns)
    ]


def test_client_estimates_from_stored_sketches(spark, traffic, tmp_path):
    clients = defaultdict(set)
    error_counts = Counter()
    for row in filter_non_null_errors(traffic, "log_ts", "url", "ip"):
        for day in (row["log_ts"].date(), None):
            clients[row["url"].split("?")[0], day].add(row["ip"])
            error_counts[row["url"].split("?")[0], day] += 1

    # Build each day's sketches in a separate run; the totals must still count each client only once.
    for day in (30, 31):
        daily_rows = [
            row for row in traffic if row["log_ts"] and row["log_ts"].day == day
        ]
        estimates = batch_jobs.sketch_affected_clients(
            create_requests_df(spark, daily_rows), str(tmp_path)
        )
    estimates = collect_sorted_rows(estimates)
    assert {(path, day): count for path, day, count, _ in estimates} == error_counts
    for path, day, _, estimate in estimates:
        assert estimate >= 1
        assert abs(estimate - len(clients[path, day])) <= max(
            1, 0.03 * len(clients[path, day])
        )


@pytest.mark.parametrize("min_share", [0.001, 0.02])
def test_finds_heavy_hitters_within_error_bound(spark, traffic, min_share):
    exact_counts = Counter(
        (row["url"], row["ip"]) for row in filter_non_null_errors(traffic, "url", "ip")
    )
    total = exact_counts.total()
    result = collect_sorted_rows(
        summaries.find_heavy_error_pairs(
            create_requests_df(spark, traffic).repartition(5), min_share=min_share
        )
    )
    estimated_counts = {(url, ip): count for url, ip, count, _ in result}

    assert {row[3] for row in result} == {total}
    assert {
        pair for pair, count in exact_counts.items() if count >= min_share * total
    } <= set(estimated_counts)
    assert all(
        0 <= count - exact_counts[pair] <= min_share / 4 * total
        for pair, count in estimated_counts.items()
    )


def test_size_quantiles(spark, traffic):
    sizes_by_group = defaultdict(list)
    for row in filter_non_null_errors(traffic, "log_ts", "size_bytes"):
        bisect.insort(
            sizes_by_group[row["log_ts"].date(), row["status"]], row["size_bytes"]
        )
    result = collect_sorted_rows(
        summaries.estimate_size_quantiles(
            create_requests_df(spark, traffic).repartition(7)
        )
    )

    assert [row[:4] for row in result] == sorted(
        (*key, len(sizes), sizes[-1]) for key, sizes in sizes_by_group.items()
    )
    for day, status, count, _, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            sizes = sizes_by_group[day, status]
            ranks = range(
                bisect.bisect_left(sizes, estimate) + 1,
                bisect.bisect_right(sizes, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_stratified_sample_is_unbiased_weighted_and_deterministic(spark, traffic):
    strata = defaultdict(set)
    for row in filter_non_null_errors(traffic, "log_ts"):
        strata[row["log_ts"].date(), row["status"]].add(row["request_id"])
    sample = collect_sorted_rows(
        summaries.sample_errors(create_requests_df(spark, traffic))
    )
    assert sample == collect_sorted_rows(
        summaries.sample_errors(
            create_requests_df(spark, traffic[::-1] * 2).repartition(5)
        )
    )

    for stratum, ids in strata.items():
        sampled_rows = [row for row in sample if row[1:3] == stratum]
        assert (
            len({row[0] for row in sampled_rows} & ids)
            == len(sampled_rows)
            == min(100, len(ids))
        )
        assert sum(row[-1] for row in sampled_rows) == pytest.approx(len(ids))
        if len(ids) >= 1000:
            median_id = sorted(ids)[len(ids) // 2]
            assert 30 <= sum(row[0] < median_id for row in sampled_rows) <= 70
