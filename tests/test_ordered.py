"""Tests for the block-wise operators, run with small blocks and compared with plain Python references."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faultline.functions.clock import floor_to_multiple
from faultline.operators import folding, ordered, parsing
from faultline.operators.components import find_connected_components
from faultline.operators.scaling import Stages
from faultline.operators.token_bucket import TokenBucket
from tests.builders import timestamp_at, make_combined_line
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def series():
    """Return (key, position, value) rows for a dense key, a sparse key and a single-row key."""
    rng = random.Random(3)
    positions_by_key = {
        "dense": rng.sample(range(-150, 150), 260),
        "sparse": rng.sample(range(-900, 900), 40),
        "one": [5],
    }
    return [
        (key, position, rng.randint(1, 6))
        for key, positions in positions_by_key.items()
        for position in sorted(positions)
    ]


def create_series_df(spark, series):
    return spark.createDataFrame(series, "key string, position long, value long")


@pytest.mark.parametrize("reverse", [False, True])
def test_preceding_sum(spark, series, reverse):
    block = floor_to_multiple(F.col("position"), 7)
    result_df = ordered.with_preceding_aggregate(
        create_series_df(spark, series),
        "total",
        F.sum,
        F.col("value"),
        keys=["key"],
        order=["position"],
        block=block,
        reverse=reverse,
    )
    expected = [
        (
            key,
            position,
            sum(
                v
                for k, p, v in series
                if k == key and (p > position if reverse else p < position)
            )
            or None,
        )
        for key, position, _ in series
    ]
    assert collect_sorted_rows(result_df, "key", "position", "total") == sorted(
        expected, key=lambda row: row[:2]
    )


def test_window_frame_wider_than_block(spark, series):
    result_df = ordered.with_bounded_window(
        create_series_df(spark, series),
        lambda window: {"total": F.sum("value").over(window.rangeBetween(-11, 3))},
        keys=["key"],
        position=F.col("position"),
        block_size=5,
        before=11,
        after=3,
    )
    expected = [
        (
            key,
            position,
            sum(
                v
                for k, p, v in series
                if k == key and position - 11 <= p <= position + 3
            ),
        )
        for key, position, _ in series
    ]
    assert collect_sorted_rows(result_df, "key", "position", "total") == sorted(
        expected
    )


def test_merges_nested_spans_and_spans_at_gap_boundary(spark):
    span_seconds = [
        (0, 0),
        (30, 30),
        (60.000001, 500),
        (100, 100),
        (300, 301),
        (530, 530),
        (561, 561),
    ]
    spans_df = spark.createDataFrame(
        [
            ("a", timestamp_at(start), timestamp_at(end), 1)
            for start, end in span_seconds
        ],
        "key string, start timestamp, end timestamp, n long",
    )
    merged_df = ordered.merge_spans(
        spans_df,
        keys=["key"],
        start="start",
        end="end",
        gap_seconds=30,
        totals={"n": F.sum},
    )
    expected = [
        (timestamp_at(0), timestamp_at(30), 2),
        (timestamp_at(60.000001), timestamp_at(530), 4),
        (timestamp_at(561), timestamp_at(561), 1),
    ]
    assert collect_sorted_rows(merged_df, "start", "end", "n") == expected


@pytest.mark.parametrize(
    "capacity, refill, cost, block_ticks",
    [(10, 2, 1, 5), (12, 1, 12, 13), (40, 3, 2, 14)],
)
def test_token_bucket_across_blocks(spark, series, capacity, refill, cost, block_ticks):
    expected, tokens_by_key, last_ticks = [], {}, {}
    for key, tick, requested in series:
        tokens = min(
            capacity,
            tokens_by_key.get(key, capacity)
            + refill * (tick - last_ticks.get(key, tick)),
        )
        granted = min(requested, tokens // cost)
        tokens_by_key[key], last_ticks[key] = tokens - granted * cost, tick
        expected.append((key, tick, requested, granted, tokens_by_key[key]))
    demand_df = create_series_df(spark, series).toDF("key", "tick", "wanted")
    bucket = TokenBucket(capacity, refill, cost, block_ticks, fan_in=3)
    assert collect_sorted_rows(bucket.serve(demand_df, ["key"])) == sorted(expected)
    throttled_rows = [row for row in sorted(expected) if row[3] < row[2]]
    assert (
        throttled_rows
        and collect_sorted_rows(bucket.serve(demand_df, ["key"], refusals_only=True))
        == throttled_rows
    )


def test_token_bucket_bounds_group_size_for_long_running_client(spark):
    ticks = range(-4_000_000, 4_000_000, 400)
    tokens = 12
    expected = []
    for tick in ticks:
        tokens = min(12, tokens + 1)
        granted = min(1 + tick % 3, tokens // 5)
        tokens -= 5 * granted
        expected.append((tick // 400, granted))
    demand_df = spark.createDataFrame(
        [("a", tick // 400, 1 + tick % 3) for tick in ticks],
        "key string, tick long, wanted long",
    )
    stages = Stages()
    max_array_sizes = {"events": [], "chain": []}
    original_materialize = stages.materialize

    def record_size_and_materialize(df):
        array_column = df.columns[-1]
        max_array_sizes[array_column].append(
            df.agg(F.max(F.size(array_column))).first()[0]
        )
        return original_materialize(df)

    stages.materialize = record_size_and_materialize
    result_df = TokenBucket(12, 1, 5, block_ticks=12, fan_in=16).serve(
        demand_df, ["key"], stages=stages
    )
    assert collect_sorted_rows(result_df, "tick", "granted") == expected
    assert (
        len(max_array_sizes["chain"]) >= 3
        and max(max_array_sizes["chain"]) == 16
        and max_array_sizes["events"] == [12]
    )


def test_exact_percentiles_across_blocks(spark, series):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    values_by_key = defaultdict(list)
    for key, value, occurrences in series:
        values_by_key[key] += [value] * occurrences
    expected = [
        (key, *(v[math.ceil(len(v) * p / 100) - 1] for p in percentiles.values()))
        for key, v in values_by_key.items()
    ]
    counts_df = create_series_df(spark, series).toDF("key", "value", "occurrences")
    result_df = ordered.compute_exact_percentiles(
        counts_df, keys=["key"], value="value", percents=percentiles, block_size=16
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("ids_per_block", [1, 3, 8])
def test_run_length_encoding_round_trips_across_blocks(spark, ids_per_block):
    rng = random.Random(4)
    sample_lines = (
        make_combined_line(0),
        make_combined_line(1),
        make_combined_line(1).split(' 12 "')[0],
        "not a request",
    )
    lines = [
        line
        for _ in range(150)
        for line in [rng.choice(sample_lines)] * rng.choice((1, 1, 2, 11))
    ]
    rows = [
        (line_id * 2, "big" if line_id % 9 else "small", line)
        for line_id, line in enumerate(lines)
    ]
    archive_df = spark.createDataFrame(
        rows, "line_id long, file_name string, line string"
    )
    expected = []
    for (_, line), run in itertools.groupby(
        sorted(rows, key=lambda row: row[1]), key=lambda row: row[1:]
    ):
        line_ids = [row[0] for row in run]
        expected += (
            [(line_id, 1) for line_id in line_ids]
            if line == "not a request"
            else [(line_ids[0], len(line_ids))]
        )

    collapsed_df = folding.collapse_runs(archive_df, ids_per_block=ids_per_block)
    assert collect_sorted_rows(collapsed_df, "first_line_id", "run_length") == sorted(
        expected
    )
    restored_df = parsing.expand_copies(parsing.unwrap_repeats(collapsed_df))
    assert Counter(collect_sorted_rows(restored_df, "file_name", "line")) == Counter(
        row[1:] for row in rows
    )


@pytest.mark.parametrize("edges_per_chunk", [1, 20, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, settings, edges_per_chunk):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_chunk)})
    nodes = [f"{i:03d}" for i in range(200)]
    random.Random(5).shuffle(nodes)
    chain = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(cycle + cycle),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        find_connected_components(spark.createDataFrame(edges, "a string, b string"))
    ) == sorted(expected)
