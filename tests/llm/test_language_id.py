"""Test cross-parsing against a naive substring search and check held-out accuracy on synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultline.llm import language_id
from faultline.llm.sampling import compute_hash_cutoffs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    random_words,
)

# The first two languages share an alphabet, so only character order distinguishes them.
SYLLABLES = {
    "aa": "ba ko li mu ne ta",
    "bb": "ab ok il um en at",
    "cc": "жи ра то ну ле",
    "dd": "山 川 の は です",
}


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    count, start = 0, 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        count, start = count + 1, stop
    return count


def test_phrase_counts_match_greedy_longest_match_parsing():
    rng = random.Random(11)
    for size in (0, 1, 5, 50, 400):
        reference = bytes(rng.choices(b"abc", k=size))
        lengths = [0, 1_024, 1_025, 100_000, *(rng.randint(1, 80) for _ in range(50))]
        texts = [bytes(rng.choices(b"aaabbbcccx", k=length)) for length in lengths]
        phrase_counts = language_id.PhraseCounter(
            language_id.SuffixAutomaton.of(reference)
        ).count(pa.array(texts))
        assert phrase_counts.tolist() == [
            count_greedy_phrases(text, reference) for text in texts
        ]


@pytest.mark.parametrize("longest", [7, 3_000])
def test_phrases_span_chunk_boundaries_even_if_parses_never_synchronize(longest):
    counter = language_id.PhraseCounter(language_id.SuffixAutomaton.of(b"a" * longest))
    assert counter.count(pa.array([b"a" * 21_000, b"a" * 21_001])).tolist() == [
        21_000 / longest,
        21_000 / longest + 1,
    ]


def test_breaks_ties_alphabetically_and_rejects_oversized_model(spark):
    train_df = spark.createDataFrame(
        [("zz", "the same words"), ("aa", "the same words")], "lang string, text string"
    )
    predictions_df = language_id.identify_language(
        create_documents_df(spark, ["some words"]), language_id.fit_languages(train_df)
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == [("aa", 0.5)]
    with pytest.raises(ValueError, match="max_model_bytes"):
        language_id.fit_languages(train_df, max_model_bytes=100)


def generate_text(rng, lang, n_words):
    return " ".join(random_words(rng, n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        (lang, generate_text(rng, lang, 60))
        for lang in ["aa"] * 100 + list(SYLLABLES) * 8
    ]
    rows += [(None, "unlabelled"), ("ee", None), ("ee", "123"), *[rows[0]] * 300]
    return language_id.fit_languages(
        spark.createDataFrame(rows, "lang string, text string"),
        max_documents=50,
        max_passages=60,
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(13)
    langs = list(SYLLABLES) * 50
    texts = [
        generate_text(rng, lang, rng.randint(4, 30)).upper() + "!!" for lang in langs
    ]
    rows = collect_by_doc_id(
        language_id.identify_language(create_documents_df(spark, texts), model),
        "lang_pred",
        "score",
    )
    assert (
        list(model.automata) == list(SYLLABLES)
        and model.automata["aa"].reference_bytes < 60 * 250
    )
    assert np.mean([row[0] == lang for row, lang in zip(rows, langs)]) >= 0.99
    assert all(0.25 <= score <= 1 for _, score in rows)


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(14)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, "aa", 2_000) + " " + generate_text(rng, "bb", 20_000),
    ]
    docs_df = create_documents_df(spark, texts).withColumn("Score", F.lit("clash"))
    rows = collect_by_doc_id(
        language_id.identify_language(docs_df, model), "lang_pred", "score"
    )
    has_letter = [any(char.isalpha() for char in text or "") for text in texts]
    assert [row != ("und", 0.0) for row in rows] == has_letter
    assert rows[-1] == ("bb", 1.0)


def test_language_is_undetermined_without_training_data(spark):
    model = language_id.fit_languages(create_documents_df(spark, []))
    assert collect_by_doc_id(
        language_id.identify_language(create_documents_df(spark, ["words"]), model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert (
        language_id.identify_language(create_documents_df(spark, []), model).count()
        == 0
    )


def test_cutoff_selects_lowest_distinct_hashes_per_language(spark):
    row_id = F.col("id")
    lang = F.when(row_id < 7, "rare").when(row_id < 3000, "copied").otherwise("common")
    sample_hash = F.xxhash64(F.when(lang == "copied", row_id % 80).otherwise(row_id))
    hashes_df = spark.range(20_000, numPartitions=5).select(
        lang.alias("lang"), sample_hash.alias("lot")
    )
    hashes_by_lang = hashes_df.groupBy("lang").agg(F.collect_set("lot")).collect()
    assert dict(compute_hash_cutoffs(hashes_df, "lang", "lot", 50).collect()) == {
        name: sorted(hashes)[:50][-1] for name, hashes in hashes_by_lang
    }
