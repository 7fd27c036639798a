"""Find related scanners, i.e. clients that probe for missing paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.http import is_not_found, extract_path
from faultline.functions.ratios import is_ratio_at_least
from faultline.operators.components import find_connected_components
from faultline.operators.scaling import materialize, skew_safe_join
from faultline.operators.selection import drop_nulls
from faultline.operators.similarity import find_similar_sets


def find_campaigns(
    requests: DataFrame,
    *,
    min_paths: int = 5,
    min_not_found_share: float = 0.5,
    max_scanners_per_path: int = 10,
) -> DataFrame:
    """Group scanners into campaigns: connected components of clients that request the same rare missing paths.

    A scanner gets 404s on at least ``min_paths`` paths and ``min_not_found_share`` of its requests. Paths
    requested by more than ``max_scanners_per_path`` scanners are too common to indicate a link and are ignored.
    Each campaign is identified by its lexicographically smallest IP address.
    """
    is_missing_path = F.col("missing").isNotNull()
    valid_requests = drop_nulls(requests, "ip", "url", "status")
    request_counts = materialize(
        valid_requests.groupBy(
            "ip", F.when(is_not_found(), extract_path()).alias("missing")
        ).count()
    )
    scanners = (
        request_counts.groupBy("ip")
        .agg(
            F.count("missing").alias("paths"),
            F.sum(F.when(is_missing_path, F.col("count"))).alias("misses"),
            F.sum("count").alias("requests"),
        )
        .filter(
            (F.col("paths") >= min_paths)
            & is_ratio_at_least("misses", "requests", min_not_found_share)
        )
        .select("ip")
    )
    probes = skew_safe_join(
        request_counts.filter(is_missing_path), scanners, ["ip"], "left_semi"
    )
    rare_shared_paths = (
        probes.groupBy("missing")
        .agg(F.count("*").alias("sharers"), F.min("ip").alias("b"))
        .filter(F.col("sharers").between(2, max_scanners_per_path))
    )
    # Linking each scanner to the path's smallest IP yields the same components as linking all pairs.
    edges = skew_safe_join(probes, rare_shared_paths, ["missing"]).select(
        F.col("ip").alias("a"), "b"
    )
    components = find_connected_components(edges).withColumnRenamed("node", "ip")
    members = scanners.join(components, "ip", "left").select(
        "ip", F.coalesce("root", "ip").alias("campaign")
    )
    campaign_sizes = members.groupBy("campaign").agg(
        F.count("*").alias("campaign_size")
    )
    return skew_safe_join(members, campaign_sizes, ["campaign"])


def find_similar_scanners(
    requests: DataFrame, *, min_paths: int = 10, min_similarity: float = 0.5
) -> DataFrame:
    """Find client pairs whose sets of missing paths meet the Jaccard similarity threshold, with rare false negatives."""
    not_found_requests = drop_nulls(requests, "ip", "url").filter(is_not_found())
    probes = materialize(
        not_found_requests.select(
            F.col("ip").alias("owner"), extract_path().alias("item")
        ).distinct()
    )
    pairs = find_similar_sets(probes, min_size=min_paths, min_similarity=min_similarity)
    return pairs.toDF("ip_a", "ip_b", "shared_paths", "similarity")
