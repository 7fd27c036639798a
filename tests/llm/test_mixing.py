"""Test calibrated sampling probabilities against their targets and a NumPy raking implementation."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import mixing, topics
from faultline.llm.mixing import Margin
from tests.llm.corpus import collect_by_doc_id, create_documents_df
from tests.support import collect_sorted_rows

SCHEMA = "source string, lang string, topic string, tokens long"


def expected_tokens(cells_df, margin_index):
    return dict(
        cells_df.groupBy(f"value_{margin_index}")
        .agg(F.sum(F.col("tokens") * F.col("probability")))
        .collect()
    )


@pytest.mark.parametrize(
    "cells_per_task", [0, mixing.CELLS_PER_TASK], ids=["spread", "in one task"]
)
def test_probabilities_match_numpy_raking(spark, monkeypatch, cells_per_task):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    token_counts = np.random.default_rng(7).integers(100, 1_000, (3, 2, 2))
    targets = [np.array([0.5, 0.3, 0.2]), np.array([0.6, 0.4]), np.array([0.45, 0.55])]
    weights = np.ones(token_counts.shape)
    for _, (axis, shares) in itertools.product(range(50), enumerate(targets)):
        other_axes = tuple({0, 1, 2} - {axis})
        weights *= np.expand_dims(
            0.2
            * token_counts.sum()
            * shares
            / (weights * token_counts).sum(other_axes),
            other_axes,
        )

    df = spark.createDataFrame(
        [
            (*map(str, cell), int(token_counts[cell]))
            for cell in np.ndindex(token_counts.shape)
        ],
        SCHEMA,
    )
    margins = [
        Margin(name, {str(value): share for value, share in enumerate(shares)})
        for name, shares in zip(df.columns, targets)
    ]
    cells_df = mixing.calibrate(df, margins, "tokens", 0.2)
    probabilities = [
        row[-1]
        for row in collect_sorted_rows(
            cells_df, "value_0", "value_1", "value_2", "probability"
        )
    ]
    assert probabilities == pytest.approx(weights.ravel(), abs=0.002)


def test_rare_value_is_fully_sampled_and_unlisted_value_is_excluded(spark):
    rows = [
        ("big", "en", "t", 800),
        (None, "en", "t", 500),
        ("rare", None, "t", 50),
        ("spam", "en", "t", 650),
        ("big", "en", "t", None),
    ]
    margins = [Margin("source", {"big": 1, None: 1, "rare": 1})]
    cells_df = mixing.calibrate(
        spark.createDataFrame(rows, SCHEMA), margins, "tokens", 0.25
    )
    assert expected_tokens(cells_df, 0) == pytest.approx(
        {"big": 225, None: 225, "rare": 50, "spam": 0}
    )


def test_sample_meets_all_margins_with_skewed_source_and_is_deterministic(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', concat('s', id % 4)) AS source",
        "if(id % 5 < 4, 'en', NULL) AS lang",
        "1 + id % 7 AS n",
        "'clash' AS probability",
    )
    margins = [Margin("lang", power=0.5), Margin("source", power=0)]
    sample_df = mixing.mix(df, margins, "n", 0.3, "id").cache()
    assert sample_df.columns == df.columns
    token_budget = 0.3 * 4 * 30_000
    assert dict(sample_df.groupBy("source").sum("n").collect()) == pytest.approx(
        dict.fromkeys(["hot", "s0", "s1", "s2", "s3"], token_budget / 5), rel=0.08
    )
    assert dict(sample_df.groupBy("lang").sum("n").collect()) == pytest.approx(
        {"en": token_budget * 2 / 3, None: token_budget / 3}, rel=0.05
    )
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        mixing.mix(df.repartition(5), margins, "n", 0.3, "id")
    )
    sample_df.unpersist()


@pytest.mark.parametrize("keep_share", [0.5, 0.01, 0.001])
def test_margins_are_met_at_any_sampling_fraction(spark, keep_share):
    rows = [
        ("a", "en", "t", 2_500),
        ("a", "de", "t", 1_000),
        ("b", "en", "t", 500),
        ("b", "de", "t", 1_000),
    ] * 2
    margins = [
        Margin("source", {"a": 80, "b": 20}),
        Margin("lang", {"en": 60, "de": 40}),
    ]
    cells_df = mixing.calibrate(
        spark.createDataFrame(rows, SCHEMA), margins, "tokens", keep_share, strict=True
    )
    targets = {"a": 8_000, "b": 2_000, "en": 6_000, "de": 4_000}
    reported_tokens = dict(
        collect_sorted_rows(mixing.build_margin_report(cells_df), "value", "expected")
    )
    assert reported_tokens == pytest.approx(
        {value: keep_share * target for value, target in targets.items()}, rel=0.001
    )


def test_reports_conflicting_margins(spark, caplog):
    df = spark.createDataFrame(
        [("a", "en", "t", 1_000), ("b", "de", "t", 1_000)], SCHEMA
    )
    margins = [Margin("source", {"a": 80, "b": 20}), Margin("lang", power=0)]
    cells_df = mixing.calibrate(df, margins, "tokens", 0.1)
    errors = dict(
        collect_sorted_rows(mixing.build_margin_report(cells_df), "value", "error")
    )
    assert errors == pytest.approx({"a": -0.375, "b": 1.5, "en": 0, "de": 0})
    assert (
        "off its target by 150.0%" in caplog.text
        and cells_df.first().misfit == pytest.approx(1.5)
    )
    with pytest.raises(ValueError, match="cannot all be met"):
        mixing.calibrate(df, margins, "tokens", 0.1, strict=True)


def test_keywords_and_word_counts_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " one\ttwo\n",
        "A theorem, a PROOF; éclair. Theorem!",
        "é " * 50_000 + "server",
    ]
    features_df = create_documents_df(spark, texts).withColumns(
        {"own": topics.extract_keywords("text"), "n": mixing.word_count("text")}
    )
    expected = [
        ([], 0),
        ([], 0),
        ([], 2),
        (["theorem", "proof", "éclair"], 6),
        (["server"], 50_001),
    ]
    assert collect_by_doc_id(features_df, "own", "n") == expected


def test_recovers_synthetic_topics_in_every_language(spark):
    rng = random.Random(22)
    rows = [("en", topics.NO_TOPIC, None), ("alone", topics.NO_TOPIC, "solitary")]
    for lang, letters in {
        "en": "abcdefgh",
        "de": "äöüßchen",
        "ru": "абвгдежз",
        None: "ñéçaeiou",
    }.items():
        common_words, *topic_vocabularies = (
            ["".join(rng.choices(letters, k=7)) for _ in range(20)] for _ in range(4)
        )
        for topic, (words, n_texts) in enumerate(
            zip(topic_vocabularies, (160, 80, 40)), 1
        ):
            rows += [
                (lang, topic, " ".join(rng.choices(words * 3 + common_words, k=60)))
                for _ in range(n_texts)
            ]
    docs_df = spark.createDataFrame(rows, "lang string, planted int, text string")
    docs_df = docs_df.withColumn("keywords", topics.extract_keywords("text"))
    predicted_topic = topics.fit_topics(docs_df, n_topics=3).topic(
        "lang", F.col("keywords")
    )
    assert docs_df.where(predicted_topic != F.col("planted")).count() <= 0.02 * len(
        rows
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no tokens"])
def test_probability_defaults_to_sampling_fraction_without_tokens(spark, texts):
    docs_df = create_documents_df(spark, texts)
    margins = [Margin("source")]
    result_df = mixing.draw(
        docs_df,
        mixing.calibrate(docs_df, margins, mixing.word_count("text"), 0.5),
        margins,
        "doc_id",
    )
    assert collect_by_doc_id(result_df, "probability") == [0.5] * len(texts)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
