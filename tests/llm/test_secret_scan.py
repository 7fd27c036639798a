"""Test detected secret spans against Python regular expressions. All credentials in this file are fake."""

from __future__ import annotations

import base64
import math
import random
import re
import string
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline.llm import secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    random_words,
)

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "X7" * 7
ASSIGNMENT = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def ruled_spans(text: str | None) -> list[tuple[int, int, str]]:
    rules = (
        ("assign", ASSIGNMENT, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (*match.span(group), kind)
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_secret_spans(spark, texts, model=None):
    return [
        list(map(tuple, spans))
        for spans in collect_by_doc_id(
            secret_scan.scan(create_documents_df(spark, texts), model), "secrets"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    corpus_df = create_documents_df(
        spark, [None, *(" ".join(random_words(rng, 200)) for _ in range(60))]
    )
    return secret_scan.fit_randomness(secret_scan.build_labelled_samples(corpus_df))


def test_rule_boundary_conditions(spark):
    texts = [
        f'😀 API_KEY\' : "{HEX}"',
        f"{HEX[:15]} {ACCESS[:17]} token=elevenchars",
        f"token=secret = {'z' * 12}",
        ACCESS,
    ]
    assert collect_secret_spans(spark, texts) == [
        [(14, 30, "assign"), (14, 30, "hex")],
        [],
        [],
        [(0, 18, "access")],
    ]


def test_rules_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(4)
    parts = [
        HEX,
        HEX[:9],
        ACCESS,
        "AKIA",
        "Token",
        "toKen",
        "paſswd",
        "passwd",
        "apikey",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
        "z" * 6,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)),
        f"é {HEX} " * 3_000,
    ]
    assert collect_secret_spans(spark, texts) == list(map(ruled_spans, texts))


def test_markov_models_distinguish_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(5)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(200)]
    identifiers = [
        "getUserAccountName",
        "MAX_CONNECTION_RETRIES",
        "internationalization",
        "usr/local/share/doc",
        "read-only-file-system",
    ]
    identifiers += ["".join(random_words(rng, 8)) for _ in range(100)]
    detected_spans = collect_secret_spans(
        spark, [f"é {candidate} é" for candidate in keys + identifiers], model
    )
    assert sum(spans == [(2, 34, "random")] for spans in detected_spans[:200]) >= 196
    assert not any(detected_spans[200:])


def test_model_adds_spans_without_duplicating_rule_matches(spark, model):
    key = "q7ZxV0pLw3Rk9TfB2mYd"
    assert collect_secret_spans(spark, [f"token = {key} {key}"], model) == [
        [(8, 28, "assign"), (29, 49, "random")]
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        f"😀 token=zz{HEX}zz{HEX}zz ﻿and {ACCESS}{HEX[10:] * 3}",
        HEX,
        *EDGE_CASE_TEXTS[:9],
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"a.`b": F.lit(1), "n_redacted": F.lit("clash")}
    )
    redacted_df = secret_scan.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_by_doc_id(redacted_df, "text", "n_redacted") == [
        ("😀 token=[SECRET] ﻿and [SECRET]", 2),
        ("[SECRET]", 1),
        *((text, 0) for text in EDGE_CASE_TEXTS[:9]),
    ]


def test_dates_numbers_and_separator_lines_are_not_flagged(spark, model):
    rng = random.Random(19)
    non_secrets = [
        "-" * 60,
        "_" * 60,
        "+----------+----------+",
        "2024-03-15T10-30-00Z",
        "978-3-16-148410-0",
    ]
    non_secrets += [
        "2019-2020/2021-2022",
        "X" * 20,
        "/" * 30,
        "+1-800-555-0199-1234",
        "4000-0000-0000-0002",
    ]
    date_formats = [
        "report_%Y%m%d_final",
        "com/blog/%Y/%m/%d/notes",
        "IMG_%Y%m%d_%H%M%S",
        "%Y-%m-%d/%Y-%m",
        "%d-%B-%Y-%H%M",
    ]
    non_secrets += [
        time.strftime(date_format, time.gmtime(rng.randrange(2**31)))
        for date_format in date_formats * 100
    ]
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.randint(18, 40))).decode()
        for _ in range(500)
    ]
    flagged = list(
        map(
            bool,
            collect_secret_spans(
                spark, [f"é {candidate} é" for candidate in keys + non_secrets], model
            ),
        )
    )
    print("found of 500 keys:", sum(flagged[:500]))
    assert [
        candidate
        for candidate, is_flagged in zip(non_secrets, flagged[500:])
        if is_flagged
    ] == [] and sum(flagged[:500]) >= 490


def test_log_likelihood_ratio_matches_reference_markov_models(spark):
    rng = random.Random(20)
    symbols = ["", *string.ascii_letters, *string.digits, *"+/_-="]
    rows = [(rng.randbytes(9).hex(), True) for _ in range(40)] + [
        ("_".join(random_words(rng, 3)), False) for _ in range(40)
    ]
    samples_df = spark.createDataFrame(
        [*rows, *rows[:5], (None, True), ("x", None)],
        "sample string, is_random boolean",
    )
    train_rows = (
        samples_df.dropna().where(F.pmod(F.xxhash64("sample"), 5) != 0).collect()
    )

    def compute_log_likelihood(text: str, is_random: bool) -> float:
        bigram_counts = Counter(
            bigram
            for sample, label in train_rows
            if label == is_random
            for bigram in zip(["", *sample], sample)
        )
        unigram_probs = {
            b: (1 + sum(bigram_counts[a, b] for a in symbols))
            / (len(symbols) + bigram_counts.total())
            for b in symbols
        }
        transition_probs = (
            0.95
            * (bigram_counts[a, b] + unigram_probs[b])
            / (1 + sum(bigram_counts[a, c] for c in symbols))
            + 0.05 * unigram_probs[b]
            for a, b in zip(["", *text], text)
        )
        return sum(map(math.log2, transition_probs))

    texts = ["0123456789abcdef", "bako_limu_nepari", "Q+Z/unseen-Symbols=="]
    ratio = secret_scan.fit_randomness(samples_df).log_likelihood_ratio(F.col("text"))
    expected = [
        compute_log_likelihood(text, True) - compute_log_likelihood(text, False)
        for text in texts
    ]
    assert collect_by_doc_id(
        create_documents_df(spark, texts).withColumn("ratio", ratio), "ratio"
    ) == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("n_texts", [0, 10])
def test_models_train_on_empty_or_heavily_duplicated_corpus(spark, n_texts):
    texts = [f"quizzical{'abcdefghij'[index]} jackdaws" for index in range(n_texts)]
    samples_df = secret_scan.build_labelled_samples(
        create_documents_df(spark, texts * 1_000)
    )
    assert samples_df.where(F.lower("sample").contains("quizzical")).isEmpty() == (
        n_texts == 0
    )
    assert collect_secret_spans(
        spark, ["q7ZxV0pLw3Rk9TfB2mYd"], secret_scan.fit_randomness(samples_df)
    ) == [[(0, 20, "random")]]


def test_empty_training_set_warns_and_disables_randomness_detection(spark, caplog):
    model = secret_scan.fit_randomness(
        spark.createDataFrame([], "sample string, is_random boolean")
    )
    assert "only the fixed patterns" in caplog.text
    assert collect_secret_spans(spark, ["q7ZxV0pLw3Rk9TfB2mYd"], model) == [[]]
    assert collect_secret_spans(spark, [], model) == []


def test_physical_plans_contain_no_python_udfs(spark, model):
    docs_df = create_documents_df(spark, ["x"])
    for result_df in (
        secret_scan.redact(docs_df, model),
        secret_scan.build_labelled_samples(docs_df),
    ):
        assert not re.search(
            "Python|Arrow|Pandas",
            result_df._jdf.queryExecution().executedPlan().toString(),
        )
