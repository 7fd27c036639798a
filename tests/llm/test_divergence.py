"""Test the source divergence audit against a per-term reference implementation in exact Python integer arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import divergence
from faultline.llm.divergence import SCALE, RunLengthColumn, audit_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words
from tests.support import collect_sorted_rows

SCHEMA = "lang string, source string, text string"


def compute_expected_divergence(rows: list[tuple], top_terms: int = 200) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = [
            term.encode().lower()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        ]
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_shares(counts: Counter, vocab: list[bytes]) -> dict[bytes, int]:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + SCALE * (counts[term] + 1) // total for term in vocab}

    def chi_square(p: int, q: int) -> int:
        return (p - q) ** 2 // q

    result = []
    for lang, sources in term_counts.items():
        vocab = [
            term for term, n_documents in doc_freqs[lang].items() if n_documents >= 3
        ]
        q, source_shares = compute_shares(sum(sources.values(), Counter()), vocab), {
            s: compute_shares(sources[s], vocab) for s in sources
        }
        for source, p in source_shares.items():
            others = (other for other in sources if other != source)
            pairs = sorted(
                (
                    -sum(chi_square(p[t], source_shares[other][t]) for t in vocab),
                    other.encode(),
                )
                for other in others
            )
            terms = sorted(
                (-chi_square(p[t], q[t]), t)
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            )[:top_terms]
            for part, items in (("pair", pairs), ("term", terms)):
                result += [
                    (lang, source, part, item.decode(), -value, i + 1)
                    for i, (value, item) in enumerate(items)
                ]
    return sorted(result)


def test_aligned_runs_decode_to_original_columns():
    rng = np.random.default_rng(6)
    for size in range(40):
        left, right = rng.integers(1, 3, (2, size))
        p, q, lengths = RunLengthColumn.of(left).beside(RunLengthColumn.of(right))
        assert (np.repeat(p, lengths).tolist(), np.repeat(q, lengths).tolist()) == (
            left.tolist(),
            right.tolist(),
        )
        assert np.all((np.diff(p) != 0) | (np.diff(q) != 0))


def test_two_sources_match_hand_computed_values(spark):
    # Counts of x and y are 5 and 1 in a, 3 and 3 in b. Smoothed shares: a 3/4, 1/4; b 1/2, 1/2; language 9/14, 5/14.
    rows = [
        ("en", "a", "x X x,x x9y rare"),
        ("en", "b", "x y rare"),
        ("en", "b", "x_x Y y"),
    ]
    assert collect_sorted_rows(audit_sources(spark.createDataFrame(rows, SCHEMA))) == [
        ("en", "a", "pair", "b", 124_999_999 + 124_999_999, 1),
        ("en", "a", "term", "x", (750_000_001 - 642_857_143) ** 2 // 642_857_143, 1),
        ("en", "b", "pair", "a", 83_333_333 + 249_999_999, 1),
        ("en", "b", "term", "y", (500_000_001 - 357_142_858) ** 2 // 357_142_858, 1),
    ]


@pytest.mark.parametrize("terms_per_block, sources_per_band", [(20_000, 64), (40, 2)])
def test_edge_cases_and_ties_match_reference_across_tile_sizes(
    spark, settings, terms_per_block, sources_per_band
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(7)
    sources = ["big"] * 5 + ["s1", "s2", "s3", "", None]
    rows = [
        (
            rng.choice(["en", "", None]),
            rng.choice(sources),
            " ".join(random_words(rng, 30)),
        )
        for _ in range(200)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS * 3]
    rows += [
        (lang, source, "12") for lang in ("en", "none") for source in ("z", "￮", "😀")
    ]
    rows += [("alone", "only", "one text")] * 3
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(0) for name in ("term", "count", "value")}
    )
    assert collect_sorted_rows(
        audit_sources(docs, 3, 7, terms_per_block, sources_per_band)
    ) == compute_expected_divergence(rows, 7)


def test_smoothed_share_is_exact_for_large_counts(spark):
    count = 3_333_333_333_333
    total = 10**13 - 6
    n_terms = 9
    df = spark.createDataFrame(
        [(count, total, n_terms)], "count long, total long, n_terms long"
    )
    expected = 1 + SCALE * (count + 1) // (total + n_terms)
    assert (
        df.select(divergence._smoothed_share(F.col("count"), "total")).first()[0]
        == expected
    )


def test_empty_input(spark):
    audit = audit_sources(spark.createDataFrame([], SCHEMA))
    assert (
        audit.dtypes[3:] == [("item", "string"), ("value", "bigint"), ("rank", "int")]
        and audit.count() == 0
    )
