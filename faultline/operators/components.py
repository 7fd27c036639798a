"""Distributed connected components for graphs of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators.scaling import Stages, skew_safe_join

_EDGES_PER_TASK = 200_000


def find_connected_components(
    edges: DataFrame, stages: Stages | None = None, n_edges: int | None = None
) -> DataFrame:
    """Map each non-root ``node`` of the edges (a, b) to its ``root``, the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until the graph is a star
    forest. The iteration count grows logarithmically with the longest path, and the edge count never increases.
    Components are first computed locally within each Arrow batch, which shortens the paths.
    Only the last iteration stays materialized, tracked by ``stages`` if given. Pass ``n_edges`` to get full batches.
    """
    stages = stages or Stages()
    graph = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    graph = (
        graph.hint("rebalance")
        if n_edges is None
        else graph.repartition(n_edges // _EDGES_PER_TASK + 1)
    )
    graph = stages.materialize(_build_local_stars(graph))
    while not _is_star_forest(graph):
        graph = stages.materialize(_small_star(_large_star(graph)), replacing=graph)
    return graph


def _build_local_stars(edges: DataFrame) -> DataFrame:
    """Replace each batch of edges with stars that connect the same nodes, each rooted at its minimum node."""

    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
            src, dst = (
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            )
            roots = np.arange(len(nodes))
            while (roots[src] != roots[dst]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[src], roots[dst]),
                    np.minimum(roots[src], roots[dst]),
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            leaf_indices = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(leaf_indices), nodes.take(roots[leaf_indices])],
                schema=batch.schema,
            )

    return edges.mapInArrow(to_stars, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return skew_safe_join(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        skew_safe_join(edges, min_neighbours, ["node"])
        .select(source_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent, and no node has both a parent and children."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "member")
    degrees = endpoints.groupBy("member").agg(
        F.count_if(F.col("role") == "node").alias("down"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("all") > 1)).isEmpty()
