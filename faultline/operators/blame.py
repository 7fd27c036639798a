"""Error attribution between clients and paths.

Raw error rates are confounded: broken paths inflate the rates of the clients that visit them, and abusive clients
inflate the rates of the paths they request. This module models client and path as independent causes of failure
(noisy-OR) and estimates the intrinsic rate of each with expectation maximisation (EM).

Each client or path is a node, and each client-path pair with errors is an edge. Edges are partitioned by ``block``
once and are not shuffled again. Each node has a ``home`` partition that sums its rate contributions. In each
iteration, the two sets of partitions exchange only (block, home, values) messages, which hold one value per shared
node, ordered by node ID.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.http import extract_path
from faultline.operators.frequency import (
    unpivot_dimensions,
    count_requests,
    sum_columns,
)
from faultline.operators.scaling import Stages, cached, materialize, skew_safe_join
from faultline.operators.selection import drop_nulls

DIMENSIONS = ("ip", "path")

# Approximate number of pairs that a task holds in memory at a time.
PAIRS_PER_BLOCK = 250_000


def estimate_intrinsic_error_rates(
    requests: DataFrame, *, rounds: int = 20, initial_rate: float = 0.2
) -> DataFrame:
    """Return (dimension, subject, request_count, error_count, own_rate) for each IP and each path.

    Given client rate c and path rate p, each iteration attributes c / (c + p - c * p) of an error to the client and
    p / (c + p - c * p) to the path. The updated rate is the attributed errors per request. Rows with a null ip, url or
    status are dropped, and rows are weighted by ``copies`` if that column exists. Subjects without errors have rate 0.

    The requests are scanned once. Iterations shuffle only rates and summed contributions, never the pairs.
    """
    if rounds < 1 or not 0 < initial_rate <= 1:
        raise ValueError(
            "it takes a round at least, and a first rate above 0 and at most 1"
        )
    has_errors = F.col("error_count") > 0
    with Stages() as stages:
        valid_requests = drop_nulls(requests, "ip", "url", "status")
        pairs = stages.materialize(
            count_requests(valid_requests, "ip", extract_path().alias("path"))
        )
        aggregates = (
            *sum_columns("request_count", "error_count"),
            F.count_if(has_errors).alias("degree"),
        )
        counts = (
            unpivot_dimensions(pairs, DIMENSIONS)
            .groupBy("dimension", "subject")
            .agg(*aggregates)
        )
        subjects = stages.materialize(
            counts.withColumn("node", F.monotonically_increasing_id())
        )
        edges = stages.materialize(
            _edges(pairs.filter(has_errors), subjects.filter(has_errors)),
            replacing=pairs,
        )

        subject_rates = subjects.join(
            _compute_final_rates(edges, rounds, float(initial_rate), stages),
            "node",
            "left",
        )
        return materialize(
            subject_rates.withColumn("own_rate", F.zeroifnull("rate")).drop(
                "node", "degree", "rate"
            )
        )


def _edges(pairs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Build edges with each endpoint's node ID and weight (the pair's errors divided by the endpoint's requests).

    ``anchor`` determines the block. It is the lower-degree endpoint, which spreads hot clients and paths across blocks.
    """
    columns = []
    for dim in DIMENSIONS:
        nodes = subjects.filter(F.col("dimension") == dim).select(
            "subject", "node", "request_count", "degree"
        )
        pairs = skew_safe_join(
            pairs,
            nodes.toDF(dim, f"{dim}_node", f"{dim}_requests", f"{dim}_degree"),
            [dim],
        )
        columns += [
            f"{dim}_node",
            (F.col("error_count") / F.col(f"{dim}_requests")).alias(f"{dim}_weight"),
        ]
    anchor = F.when(
        F.col("ip_degree") <= F.col("path_degree"), F.col("ip_node")
    ).otherwise(F.col("path_node"))
    return pairs.select(*columns, anchor.alias("anchor"))


def _compute_final_rates(
    edges: DataFrame, rounds: int, initial_rate: float, stages: Stages
) -> DataFrame:
    """Run ``rounds`` EM iterations and return (node, rate)."""
    n_blocks = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / PAIRS_PER_BLOCK),
    )

    def repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
        return df.repartition(n_blocks, key).sortWithinPartitions(key)

    # These functions are nested so they are pickled by value and executors don't need this package installed.
    def compute_contributions(pairs: pa.Table, rates: np.ndarray) -> np.ndarray:
        endpoints = np.concatenate(
            [pairs["ip_node"].to_numpy(), pairs["path_node"].to_numpy()]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        rate_indices = np.argsort(np.argsort(nodes % n_blocks, kind="stable"))[
            node_indices
        ]
        c, p = rates[rate_indices].reshape(2, -1)
        error_prob = c + p - c * p
        contributions = [
            pairs["ip_weight"].to_numpy() * c / error_prob,
            pairs["path_weight"].to_numpy() * p / error_prob,
        ]
        return np.bincount(rate_indices, np.concatenate(contributions))

    def sum_contributions(routes: pa.Table, contributions: np.ndarray) -> np.ndarray:
        nodes = routes.sort_by("block")["nodes"].combine_chunks().flatten().to_numpy()
        _, node_indices = np.unique(nodes, return_inverse=True)
        return np.bincount(node_indices, contributions)[node_indices]

    with cached(
        repartition_and_sort(
            edges.withColumn("block", F.col("anchor") % n_blocks).drop("anchor"),
            "block",
        )
    ) as edges_by_block:
        endpoints = edges_by_block.select(
            "block", F.explode(F.array("ip_node", "path_node")).alias("node")
        ).distinct()
        grouped_endpoints = endpoints.groupBy(
            "block", (F.col("node") % n_blocks).alias("home")
        )
        routes = stages.materialize(
            grouped_endpoints.agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        )
        rates = routes.select(
            "block",
            "home",
            F.array_repeat(F.lit(initial_rate), F.size("nodes")).alias("values"),
        )
        contributions = None
        with cached(repartition_and_sort(routes, "home")) as routes_by_home:
            # Populate the cache, as Spark only knows its partitioning once it is materialized.
            routes_by_home.count()
            for _ in range(rounds):
                messages = _update_messages(
                    repartition_and_sort(rates, "block"),
                    edges_by_block,
                    "block",
                    compute_contributions,
                )
                contributions = stages.materialize(messages, replacing=contributions)
                rates = _update_messages(
                    repartition_and_sort(contributions, "home"),
                    routes_by_home,
                    "home",
                    sum_contributions,
                )
    node_contributions = routes.join(contributions, ["block", "home"]).select(
        F.inline(F.arrays_zip("nodes", "values"))
    )
    return (
        node_contributions.toDF("node", "rate")
        .groupBy("node")
        .agg(*sum_columns("rate"))
    )


def _update_messages(
    messages: DataFrame,
    kept: DataFrame,
    key: str,
    update_fn: Callable[[pa.Table, np.ndarray], np.ndarray],
) -> DataFrame:
    """Update message values by calling ``update_fn`` with each key's ``kept`` rows and its concatenated values."""

    def update_group(cached_rows: pa.Table, incoming: pa.Table) -> pa.Table:
        incoming = incoming.sort_by([("block", "ascending"), ("home", "ascending")])
        value_lists = incoming["values"].combine_chunks()
        values = pa.ListArray.from_arrays(
            value_lists.offsets,
            update_fn(cached_rows, value_lists.flatten().to_numpy()),
        )
        return pa.table(
            {"block": incoming["block"], "home": incoming["home"], "values": values}
        )

    return (
        kept.groupBy(key)
        .cogroup(messages.groupBy(key))
        .applyInArrow(update_group, "block long, home long, values array<double>")
    )
