"""Per-language topic modelling for an unlabelled corpus, based on keyword co-occurrence.

A text's keywords are its most frequent long words. Using only built-in functions, Spark counts co-occurrences of each
language's top keywords across all texts. Spectral clustering splits the resulting small matrix into topics, and each
text is assigned to the topic that matches the most of its keywords.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.columns import bind, sanitize_text
from faultline.operators.scaling import Stages, skew_safe_join

KEYWORDS_PER_TEXT = 12

# Topic id for texts with no keywords in the model's vocabulary.
NO_TOPIC = 0

_LONG_WORD_PATTERN = r"[\p{L}\p{M}]{5,}"

# Each language's words are ranked within this many hash partitions, and only each partition's top words are merged.
_NUM_PARTITIONS = 64


@dataclass(frozen=True)
class TopicModel:
    """The keywords of each language's topics, with topics in descending order of frequency."""

    words: dict[str, list[list[str]]]

    def topic(self, lang: Column | str, keywords: Column) -> Column:
        """Return the 1-based id of the language's topic that matches the most keywords; ties go to the lowest id."""
        if not self.words:
            return F.lit(NO_TOPIC)
        # Strings that Catalyst constant-folds into arrays are far cheaper to plan than thousands of literals.
        topic_arrays = (
            F.array(*(F.split(F.lit(" ".join(topic)), " ") for topic in lang_topics))
            for lang_topics in self.words.values()
        )
        topics = F.map_from_arrays(F.lit(list(self.words)), F.array(*topic_arrays))[
            sanitize_text(lang)
        ]

        def select_best_topic(match_counts: Column) -> Column:
            return F.when(
                F.array_max(match_counts) > 0,
                F.array_position(match_counts, F.array_max(match_counts)),
            ).otherwise(NO_TOPIC)

        match_counts = bind(
            keywords,
            lambda text_keywords: F.transform(
                topics, lambda topic: F.size(F.array_intersect(topic, text_keywords))
            ),
        )
        return bind(match_counts, select_best_topic).cast("int")


def extract_keywords(text: Column | str) -> Column:
    """Return the full text's most frequent words of five or more letters, lowercased; ties go to shorter words."""

    def count_words(words: Column) -> Column:
        run_end_markers = F.transform(
            words, lambda word, i: F.when(~word.eqNullSafe(F.get(words, i + 1)), i)
        )
        return bind(
            F.array_compact(run_end_markers),
            lambda run_ends: F.transform(
                run_ends, lambda run_end, i: build_sort_key(words, run_ends, i)
            ),
        )

    def build_sort_key(words: Column, run_ends: Column, i: Column) -> Column:
        word = words[run_ends[i]]
        frequency = run_ends[i] - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
        return F.struct(
            (-frequency).alias("rarity"),
            F.octet_length(word).alias("size"),
            word.alias("word"),
        )

    sorted_words = F.sort_array(
        F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(_LONG_WORD_PATTERN), 0)
    )
    return F.slice(F.sort_array(bind(sorted_words, count_words)), 1, KEYWORDS_PER_TEXT)[
        "word"
    ]


def fit_topics(
    keywords_df: DataFrame,
    *,
    n_topics: int = 6,
    words_per_language: int = 256,
    max_model_words: int = 100_000,
) -> TopicModel:
    """Fit up to ``n_topics`` topics per language on all (lang, keywords) rows. Persist the input, as it is read twice.

    A null language is treated as ''. Rows are not deduplicated, and a language with no co-occurring keywords has no
    topics. Raises ValueError if the total keyword count across languages exceeds ``max_model_words``.
    """
    sanitized_df = keywords_df.select(sanitize_text("lang").alias("lang"), "keywords")
    word_counts = (
        sanitized_df.select("lang", F.explode("keywords").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank_window = Window.partitionBy(
        "lang", F.pmod(F.xxhash64("word"), _NUM_PARTITIONS)
    ).orderBy(F.desc("count"), "word")
    candidates_df = word_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= words_per_language)
    top_words = F.slice(
        F.sort_array(F.collect_list(F.struct(-F.col("count"), "word"))),
        1,
        words_per_language,
    )
    with Stages() as intermediates:
        vocab_df = intermediates.materialize(
            candidates_df.groupBy("lang")
            .agg(top_words["word"].alias("known"))
            .hint("rebalance")
        )
        if (vocab_df.agg(F.sum(F.size("known"))).first()[0] or 0) > max_model_words:
            raise ValueError(
                f"the topics would hold over {max_model_words} keywords; lower words_per_language"
            )
        in_vocab_df = skew_safe_join(sanitized_df, vocab_df, ["lang"]).select(
            "lang", F.array_intersect("known", "keywords").alias("own")
        )
        pairs_df = (
            in_vocab_df.withColumn("one", F.explode("own"))
            .withColumn("other", F.explode("own"))
            .filter("one < other")
        )
        pair_counts = pairs_df.groupBy("lang", "one", "other").count()
        cooccurrence_df = pair_counts.groupBy("lang").agg(
            F.collect_list(F.struct("one", "other", "count")).alias("pairs")
        )
        cooccurrence_df = cooccurrence_df.select(
            "lang", "pairs.one", "pairs.other", "pairs.count"
        )
        topics_by_lang = {
            lang: _cluster_keywords(*pair_columns, n_topics)
            for lang, *pair_columns in cooccurrence_df.toLocalIterator()
        }
    return TopicModel(dict(sorted(topics_by_lang.items())))


def _cluster_keywords(
    left_words: list[str], right_words: list[str], counts: list[int], n_topics: int
) -> list[list[str]]:
    """Group keywords into topics by spectral clustering, using the words furthest apart in the embedding as anchors."""
    words, word_indices = np.unique(
        np.array([*left_words, *right_words], object), return_inverse=True
    )
    cooccurrence = np.zeros((len(words), len(words)))
    cooccurrence[tuple(word_indices.reshape(2, -1))] = counts
    cooccurrence = cooccurrence + cooccurrence.T
    degrees = cooccurrence.sum(axis=1)
    sqrt_regularized_degrees = np.sqrt(degrees + degrees.mean())
    embedding = np.linalg.eigh(
        cooccurrence / np.outer(sqrt_regularized_degrees, sqrt_regularized_degrees)
    )[1][:, -n_topics:]

    anchors, residuals = [], embedding
    for _ in range(embedding.shape[1]):
        anchors.append(int(np.linalg.norm(residuals, axis=1).argmax()))
        direction = residuals[anchors[-1]] / np.linalg.norm(residuals[anchors[-1]])
        residuals = residuals - np.outer(residuals @ direction, direction)
    labels = np.linalg.solve(embedding[anchors].T, embedding.T).argmax(axis=0)
    return [
        words[labels == topic].tolist()
        for topic in np.argsort(-np.bincount(labels, degrees), kind="stable")
    ]
