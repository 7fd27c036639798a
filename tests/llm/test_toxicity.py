"""Tests for lexicon matching against brute-force edit distance, and for toxicity scoring on synthetic texts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline.llm import toxicity
from faultline.llm.lexicon import LexiconMatcher, allowed_edits
from faultline.llm.sampling import bounded_sample
from faultline.llm.tables import LABELS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    random_words,
)

# Made-up insults; the last three share a stem.
INSULTS = ["grubwit", "snarfhead", "dungle", "zorkface", "zorkbrain", "zorkmouth"]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def distance_to_term(word: str, term: str) -> int:
    if term.endswith("*"):
        return min(
            edit_distance(word[:length], term[:-1]) for length in range(len(term) + 2)
        )
    return edit_distance(word, term)


def brute_force_score(model: toxicity.ToxicityModel, text: str) -> float:
    """Score a text by comparing every word with every term. Supports only plain words and double quotes."""
    tokens, hits = text.split(), Counter()
    words = [token.strip('"') for token in tokens]
    for pos, word in enumerate(words):
        quote_tokens = [
            token for token in tokens[max(pos - 12, 0) : pos] if '"' in token
        ]
        is_quote_open = (
            tokens[pos].startswith('"')
            or bool(quote_tokens)
            and not quote_tokens[-1].endswith('"')
        )
        is_quoted = is_quote_open and any(
            token.endswith('"') for token in tokens[pos : pos + 13]
        )
        is_addressed = "you" in words[max(pos - 4, 0) : pos + 5]
        is_reported = "said" in words[max(pos - 4, 0) : pos]
        weight = (0.1 if is_quoted else 2 if is_addressed else 1) * (
            0.4 if is_reported else 1
        )
        is_benign = any(distance_to_term(word, entry) == 0 for entry in model.ordinary)
        for is_stem in (False, True):
            distances = [
                (distance_to_term(word, t), i)
                for i, t in enumerate(model.terms)
                if t.endswith("*") == is_stem
            ]
            matches = sorted(
                (edits, i)
                for edits, i in distances
                if edits <= allowed_edits(model.terms[i])
            )
            for edits, i in [match for match in matches if not match[0]] or matches[
                : not is_benign
            ]:
                hits[i] += weight * (model.misspelling_trust[i] if edits else 1)
    base_logit = model.bias - model.length_weight * math.log1p(len(words) / 200)
    return 1 / (
        1
        + math.exp(
            -base_logit
            - sum(model.weights[i] * math.log1p(count) for i, count in hits.items())
        )
    )


@pytest.mark.parametrize("max_states", [5, 50_000])
def test_matcher_returns_exactly_the_terms_within_allowed_edit_distance(max_states):
    terms = ["ab", "abab", "abba", "babba", "aabbaabba", "ababababab", "bba*", "abab*"]
    matcher = LexiconMatcher(terms, max_states)
    words = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product("abc", repeat=size)
    ]
    words += [
        "".join(random.Random(seed).choices("aaabbbc", k=7 + seed % 6))
        for seed in range(1500)
    ]
    for word in words:
        distances = [distance_to_term(word, term) for term in terms]
        expected = {
            (term_id, edits)
            for term_id, edits in enumerate(distances)
            if edits <= allowed_edits(terms[term_id])
        }
        assert set(matcher.matches(word)) == expected, word


@pytest.fixture(scope="module")
def corpus():
    rng, texts = random.Random(2), []
    for doc_id in range(600):
        words = random_words(rng, rng.randint(20, 120)) + ["jungle"] * (doc_id % 7 == 0)
        words += rng.choices(INSULTS, k=rng.randint(2, 4)) * (doc_id % 5 == 0)
        rng.shuffle(words)
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 1, 0),
        (1, 1, None),
        (None, 1, 1),
    ]
    return toxicity.fit_toxicity(
        create_documents_df(spark, corpus), spark.createDataFrame(labels, LABELS.schema)
    )


def collect_scores(spark, model, texts):
    return collect_by_doc_id(
        toxicity.score_toxicity(create_documents_df(spark, texts), model), "score"
    )


def test_classifies_held_out_texts_correctly(spark, corpus, model):
    predicted = collect_by_doc_id(
        toxicity.score_toxicity(create_documents_df(spark, corpus[400:]), model),
        "predicted",
    )
    assert predicted == [int(doc_id % 5 == 0) for doc_id in range(400, 600)]


def test_flags_misspellings_and_stem_matches_but_not_similar_benign_words(spark, model):
    texts = [
        "ba GRUBW1T!! ko sn@rfhed, li gru*wit",
        "zorklegs ba zorkears ko zorknose",
        "jungle jungle jungle",
        "ba",
    ]
    misspelled, stemmed, benign, clean = collect_scores(spark, model, texts)
    assert misspelled > 0.5 and stemmed > 0.5
    assert benign == pytest.approx(clean, abs=0.001) and clean < 0.1


def test_quoted_insults_score_lower_than_direct_insults(spark, model):
    texts = [
        "you grubwit snarfhead",
        "ba grubwit snarfhead",
        "someone said grubwit snarfhead",
        'they wrote "ba grubwit ko snarfhead" and left',
        '"ba ko" grubwit snarfhead "li"',
    ]
    addressed, plain, reported, quoted, between_quotes = collect_scores(
        spark, model, texts
    )
    assert addressed > plain > reported > quoted
    assert plain > 0.5 > quoted and between_quotes == pytest.approx(plain, abs=0.01)


def test_scores_match_brute_force(spark):
    terms = ("dungle", "grubwit", "zork*", "zorkface")
    benign_words = frozenset({"jungle", "work*"})
    model = toxicity.ToxicityModel(
        terms, (0.5, 0.9, 0.7, 0.3), (0.4, 1.0, 0.8, 0.6), benign_words, -2.0, 1.5
    )
    rng = random.Random(17)
    words = (
        "ba ko li mu you said dungle jungle dunggle grubw1t zorkface zarkface workface"
    )
    templates = ["{}"] * 12 + ['"{}', '{}"', '"{}"']
    texts = [
        " ".join(
            rng.choice(templates).format(w) for w in rng.choices(words.split(), k=n)
        )
        for n in range(1, 80)
    ]
    assert collect_scores(spark, model, texts) == pytest.approx(
        [brute_force_score(model, text) for text in texts]
    )


def test_scores_edge_cases_and_detects_insults_at_end_of_long_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "ba ko " * 5_000 + " ".join(INSULTS)]
    df = create_documents_df(spark, texts).withColumns(
        {"score": F.lit("clash"), "row": F.lit(1)}
    )
    rows = collect_by_doc_id(toxicity.score_toxicity(df, model), "score", "predicted")
    assert [predicted for _, predicted in rows] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert all(0 <= score <= 1 for score, _ in rows) and rows[0] == rows[1]
    assert collect_by_doc_id(toxicity.drop_toxic(df.union(df), model), "score") == [
        "clash"
    ] * 2 * len(EDGE_CASE_TEXTS)


def test_model_fitted_on_empty_data_flags_nothing(spark):
    model = toxicity.fit_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS.schema)
    )
    assert (
        model.terms == () and max(collect_scores(spark, model, ["grubwit", None])) < 0.1
    )
    assert toxicity.score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(5_000)
    sample = sorted(bounded_sample(df, 100).collect())
    assert len(sample) == 100 and sample == sorted(
        bounded_sample(df.repartition(7), 100).collect()
    )
    assert bounded_sample(df.selectExpr("id % 3 AS id"), 200).count() == 3
