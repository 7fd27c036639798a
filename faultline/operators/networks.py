"""Error aggregation by IP range: registered networks and heavy-hitter prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.addresses import (
    ADDRESS_BITS,
    ipv4_to_long,
    format_cidr,
    mask_address,
    parse_prefix_length,
    parse_network_address,
)
from faultline.functions.ratios import is_ratio_at_least
from faultline.operators.frequency import count_requests, sum_columns, with_error_rate
from faultline.operators.scaling import skew_safe_join
from faultline.operators.selection import filter_errors, drop_nulls


def compute_frequency_by_network(
    requests: DataFrame, cidr_blocks: DataFrame
) -> DataFrame:
    """Compute error frequency per registered CIDR block using longest prefix match.

    Unmatched clients are grouped under a null block. The lookup is an equi-join on each distinct client's
    prefixes, generated only for the prefix lengths present in the registry.
    """
    cidr = F.col("cidr")
    parsed_blocks = cidr_blocks.withColumns(
        {"length": parse_prefix_length(cidr), "network": parse_network_address(cidr)}
    )
    prefixes = (
        drop_nulls(parsed_blocks, "length")
        .groupBy("length", "network")
        .agg(F.min("block_id").alias("block_id"))
    )
    prefix_lengths = prefixes.agg(F.collect_set("length")).scalar()

    clients = count_requests(drop_nulls(requests, "ip", "status"), "ip")
    candidates = (
        clients.withColumns(
            {"address": ipv4_to_long(F.col("ip")), "lengths": prefix_lengths}
        )
        .withColumn(
            "length",
            F.explode_outer(F.when(F.col("address").isNotNull(), F.col("lengths"))),
        )
        .withColumn("network", mask_address(F.col("address"), F.col("length")))
    )
    matched_length = F.when(F.col("block_id").isNotNull(), F.col("length"))
    client_blocks = (
        skew_safe_join(candidates, prefixes, ["length", "network"], "left")
        .groupBy("ip", "request_count", "error_count")
        .agg(F.max_by("block_id", matched_length).alias("block_id"))
    )
    totals = client_blocks.groupBy("block_id").agg(
        F.count("*").alias("client_count"), *sum_columns("request_count", "error_count")
    )
    with_owners = totals.join(
        cidr_blocks.select("block_id", "owner_name"), "block_id", "left"
    )
    return with_error_rate(
        with_owners.select(
            "block_id", "owner_name", "client_count", "request_count", "error_count"
        )
    )


def find_heavy_hitter_prefixes(
    requests: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the most specific IPv4 prefixes that each account for at least ``min_share`` of the errors.

    Errors already attributed to a reported subnet are discounted. These are the hierarchical heavy hitters of
    Cormode et al. (VLDB 2003), computed exactly. A prefix can qualify only if its undiscounted total meets the
    threshold, which leaves at most ``1 / min_share`` candidates per prefix length. Only those candidates are
    evaluated in a single task, from the longest prefix to the shortest.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    per_client = (
        filter_errors(requests, "ip").groupBy("ip").agg(F.count("*").alias("errors"))
    )
    addresses = drop_nulls(
        per_client.select(ipv4_to_long(F.col("ip")).alias("address"), "errors"),
        "address",
    )
    candidates = (
        addresses.withColumn(
            "length", F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS)))
        )
        .groupBy(
            "length", mask_address(F.col("address"), F.col("length")).alias("network")
        )
        .agg(F.sum("errors").alias("total_errors"))
        .withColumn("all_errors", addresses.agg(F.sum("errors")).scalar())
        .filter(is_ratio_at_least("total_errors", "all_errors", min_share))
    )

    def append_if_heavy_hitter(heavy_hitters: Column, prefix: Column) -> Column:
        subnets = F.filter(
            heavy_hitters,
            lambda other: mask_address(other.network, prefix.length) == prefix.network,
        )
        own_errors = F.aggregate(
            subnets, prefix.total_errors, lambda acc, subnet: acc - subnet.own_errors
        )
        entry = prefix.dropFields("all_errors").withField("own_errors", own_errors)
        is_heavy_hitter = is_ratio_at_least(own_errors, prefix.all_errors, min_share)
        return F.when(is_heavy_hitter, F.array_append(heavy_hitters, entry)).otherwise(
            heavy_hitters
        )

    longest_first = F.sort_array(
        F.collect_list(F.struct("length", "network", "total_errors", "all_errors")),
        asc=False,
    )
    empty_array = F.array().cast(
        "array<struct<length:int,network:long,total_errors:long,own_errors:long>>"
    )
    sorted_candidates = candidates.agg(longest_first.alias("candidates"))
    heavy_hitters = sorted_candidates.select(
        F.inline(F.aggregate("candidates", empty_array, append_if_heavy_hitter))
    )
    return heavy_hitters.select(
        format_cidr(F.col("network"), F.col("length")).alias("cidr"),
        "own_errors",
        "total_errors",
    )
