"""Impact ranking of failing pages using PageRank over the site's click graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.http import extract_path
from faultline.operators.frequency import count_requests, sum_columns, with_error_rate
from faultline.operators.scaling import materialize, skew_safe_join
from faultline.operators.selection import drop_nulls

# Sentinel for all pages with no outgoing links. Paths never contain a question mark, so it cannot collide.
_DANGLING_NODE = "?"
_STEPS_PER_CHECKPOINT = 10


def rank_failing_pages(
    requests: DataFrame, site: str, *, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each path's PageRank over clicks within ``site``, its error rate, and their product as ``impact``.

    ``site`` is the scheme and host, without a trailing slash. Links are weighted by click count.

    Most paths (images, probes, API calls) are dangling nodes, which all distribute their score identically.
    They are lumped into one node until the final iteration (Ipsen and Selee, 2007). This is exact, shrinks
    the graph and reduces each iteration to one join and one sum.
    """
    if steps < 1 or not 0 < damping <= 1:
        raise ValueError("steps must be 1 or more, and damping above 0 and at most 1")
    referrer = F.col("referrer")
    source = F.when(
        referrer.startswith(f"{site}/"),
        extract_path(F.substr(referrer, F.lit(len(site) + 1))),
    )
    valid_requests = drop_nulls(requests, "url", "status")
    clicks = materialize(
        count_requests(
            valid_requests, source.alias("source"), extract_path().alias("path")
        )
    )
    links = clicks.filter(F.col("source") != F.col("path")).withColumnRenamed(
        "request_count", "clicks"
    )
    pages = materialize(
        clicks.drop("source")
        .unionByName(
            links.select(F.col("source").alias("path"), "clicks"),
            allowMissingColumns=True,
        )
        .groupBy("path")
        .agg(
            *sum_columns("request_count", "error_count"),
            F.sum("clicks").alias("clicks_out"),
        )
        .filter(F.col("request_count") > 0)
    )

    transitions = _build_transitions(links, pages, damping)
    # A zero-weight self-loop gives the dangling node a score even if every page has outgoing links.
    dangling_node = F.lit(_DANGLING_NODE)
    self_loop = requests.sparkSession.range(1, numPartitions=1).select(
        *_edge_columns(dangling_node, dangling_node, 0, 0)
    )
    lumped_edges = (
        transitions.withColumn("path", F.col("node"))
        .drop("node")
        .unionByName(self_loop)
    )
    lumped_edges = materialize(
        lumped_edges.groupBy("source", "path").agg(*sum_columns("share", "bonus"))
    )

    scores = lumped_edges.filter(F.col("source") == _DANGLING_NODE).select(
        "path", (F.col("share") / damping).alias("score")
    )
    for step in range(1, steps):
        scores = _run_pagerank_step(lumped_edges, scores)
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)

    ranked = with_error_rate(pages).join(
        _run_pagerank_step(transitions, scores), "path"
    )
    return ranked.select(
        "path",
        "score",
        "error_rate",
        (F.col("score") * F.col("error_rate")).alias("impact"),
    )


def _build_transitions(links: DataFrame, pages: DataFrame, damping: float) -> DataFrame:
    """Build weighted edges, with ``node`` set to the target page, or the dangling node if it has no outgoing links.

    The dangling node has an edge to every page, which also carries that page's teleportation probability.
    """
    page_count = max(pages.count(), 1)
    path = F.col("path")
    nodes = pages.select(
        "path",
        F.when(F.col("clicks_out") > 0, path).otherwise(_DANGLING_NODE).alias("node"),
    )
    teleport_edges = nodes.select(
        *_edge_columns(
            F.lit(_DANGLING_NODE),
            path,
            damping / page_count,
            (1 - damping) / page_count,
        ),
        "node",
    )

    sources = drop_nulls(pages, "clicks_out").select(path.alias("source"), "clicks_out")
    link_edges = skew_safe_join(
        skew_safe_join(links, sources, ["source"]), nodes, ["path"]
    )
    weight = damping * F.col("clicks") / F.col("clicks_out")
    return link_edges.select(
        *_edge_columns(F.col("source"), path, weight, 0), "node"
    ).unionByName(teleport_edges)


def _edge_columns(
    source: Column, target: Column, weight: Column | float, teleport_prob: float
) -> list[Column]:
    """Return the columns of an edge that contributes ``weight * source score + teleport_prob`` to ``target``."""
    weight_columns = (
        F.lit(value).cast("double").alias(name)
        for name, value in (("share", weight), ("bonus", teleport_prob))
    )
    return [source.alias("source"), target.alias("path"), *weight_columns]


def _run_pagerank_step(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    scored_edges = skew_safe_join(
        transitions, scores.withColumnRenamed("path", "source"), ["source"]
    )
    return scored_edges.groupBy("path").agg(
        F.sum(F.col("share") * F.col("score") + F.col("bonus")).alias("score")
    )
