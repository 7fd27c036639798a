"""Mine recurring templates from log lines that the parser rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions import log_lines
from faultline.functions.ratios import is_ratio_at_least
from faultline.operators.parsing import unwrap_repeats
from faultline.operators.scaling import materialize, skew_safe_join

WILDCARD = "<*>"

# (pattern, placeholder) pairs that mask common variable fields, applied in order.
MASKS = (
    (r"\[[0-9]{2}/[A-Za-z]{3}/[^\]]*\]", "[<time>]"),
    (r"\[[0-9][^\]]*\z", "[<cut>"),
    (r'"\w+ \S+ HTTP/[0-9.]+"', "<request>"),
    (r'"\w+ [^"]* HTTP/[0-9.]+"', "<spaced-request>"),
    (r'(?<= )"[^"]*"(?=[ \]]|\z)', "<quoted>"),
    (r'(?<= )"[^"]*\z', "<cut>"),
    (r"(?<![0-9.])[0-9]+(?:\.[0-9]+){3}(?![0-9.])", "<address>"),
    (
        r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){3,7}[0-9a-fA-F]{1,4}(?![\w:])",
        "<long-address>",
    ),
    (r"(?<=request> )[0-9]{3}(?= |\z)", "<status>"),
    (r"(?<=<status> )(?:[0-9]+|-)(?= |\z)", "<size>"),
    (r"[0-9]+", "<n>"),
)


def extract_rejected_templates(
    lines: DataFrame, *, min_token_share: float = 0.1
) -> DataFrame:
    """Group rejected lines by template, counting each line in exactly one row.

    A line is rejected if it does not parse as a request, even after unwrapping repeat markers.
    Known variable fields are masked first. The masked lines are then clustered by first token and token
    count, as in Drain (He et al., 2017). A token becomes a wildcard if it appears at its position in only
    one line, or in less than ``min_token_share`` of the cluster's lines.

    ``line_count`` counts stored lines, and ``example_line`` is the one with the lowest ``line_id``.
    """
    line = F.col("line")
    rejected = unwrap_repeats(lines).filter(~log_lines.is_combined(line))
    masked_lines = materialize(
        rejected.groupBy(_mask_values(line).alias("shape")).agg(
            F.count("*").alias("line_count"),
            F.min(F.struct("line_id", "line")).alias("first"),
        )
    )

    token_array = F.split("shape", " ")
    position_keys = ["family", "position"]
    # Key tokens by a hash of the masked line; copying its text to every token would be quadratic in line length.
    masked_lines = masked_lines.withColumn("digest", F.unhex(F.md5("shape")))
    clustered = masked_lines.withColumn(
        "family", F.xxhash64(token_array[0], F.size(token_array))
    )
    tokens = clustered.select(
        "digest",
        "line_count",
        "family",
        F.posexplode(token_array).alias("position", "word"),
    )
    support = tokens.groupBy(*position_keys, "word").agg(
        F.sum("line_count").alias("support")
    )
    cluster_sizes = (
        tokens.filter(F.col("position") == 0)
        .groupBy("family")
        .agg(F.sum("line_count").alias("family_size"))
    )
    frequent_tokens = skew_safe_join(
        support.filter(F.col("support") > 1), cluster_sizes, ["family"]
    ).filter(is_ratio_at_least("support", "family_size", min_token_share))
    keep_token = F.col("support").isNotNull() | F.col("word").isin(
        *(placeholder for _, placeholder in MASKS)
    )
    template_token = F.when(keep_token, F.col("word")).otherwise(WILDCARD).alias("word")
    templates = (
        skew_safe_join(tokens, frequent_tokens, [*position_keys, "word"], "left")
        .groupBy("digest")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", template_token))).word,
                " ",
            ).alias("template")
        )
    )

    collapsed_template = F.regexp_replace("template", r"<\*>(?: <\*>)++", WILDCARD)
    template_counts = (
        masked_lines.join(templates, "digest")
        .groupBy(collapsed_template.alias("template"))
        .agg(F.sum("line_count").alias("line_count"), F.min("first").alias("first"))
    )
    return template_counts.select(
        "template",
        "line_count",
        (F.col("line_count") / masked_lines.agg(F.sum("line_count")).scalar()).alias(
            "share"
        ),
        F.col("first.line_id").alias("first_line_id"),
        F.col("first.line").alias("example_line"),
    )


def _mask_values(line: Column) -> Column:
    for pattern, placeholder in MASKS:
        line = F.regexp_replace(line, pattern, placeholder)
    return line
