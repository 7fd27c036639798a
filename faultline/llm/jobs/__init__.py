"""Predefined jobs over the stored corpus tables. Each job is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (
    bpe,
    chat_format,
    divergence,
    exact_search,
    graph_search,
    jaccard_join,
    language_id,
    mixing,
)
from faultline.llm import (
    secret_scan,
    substring_dedup,
    token_alignment,
    token_counts,
    topics,
    toxicity,
)
from faultline.llm.columns import assign_fold
from faultline.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS
from faultline.llm.words import get_tokenizer_path
from faultline.operators.scaling import Stages, materialize

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# The mixture keeps half of the tokens. The exponents flatten the source distribution most and topics least.
KEEP_SHARE = 0.5
SOURCE_POWER = 0.5
LANGUAGE_POWER = 0.7
TOPIC_POWER = 0.9


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a valid transcript and report the repairs applied."""
    return chat_format.format_conversations(CONVERSATIONS.read(spark, data_dir))


def token_counts_after_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after secret redaction, and the characters that were re-encoded."""
    edits = F.transform(
        secret_scan.merge_spans(secret_scan.find_secret_spans("text")),
        lambda span: span.withField("replacement", F.lit(secret_scan.PLACEHOLDER)),
    )
    counts_df = token_counts.apply_edits(
        DOCUMENTS.read(spark, data_dir), get_tokenizer_path(BYTE_VOCABULARY), edits
    )
    return counts_df.select(
        "doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_reencoded_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the documents from training for evaluation."""
    documents = DOCUMENTS.read(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(
        documents, LABELS.read(spark, data_dir).filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "terms"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts by kind and a digest of the rule-based findings."""
    documents = DOCUMENTS.read(spark, data_dir)
    scanned_df = secret_scan.scan(
        documents,
        secret_scan.fit_randomness(secret_scan.build_labelled_samples(documents)),
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    rule_kinds = [rule.kind for rule in secret_scan.RULES]
    counts = {
        kind: F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in secret_scan.KINDS
    }
    return scanned_df.select(
        "doc_id",
        *(counts[kind] for kind in rule_kinds),
        F.sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        counts[secret_scan.CANDIDATE_RULE.kind],
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for each embedding whose id is divisible by 20."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    return graph_search.search(
        graph_search.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products (quantization step 1/256) for each embedding whose id is divisible by 50."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    return exact_search.top_inner_products(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5, scale=256
    )


def build_corpus_margins(topic: Column | str) -> list[mixing.Margin]:
    """Build the mixture's target margins for topic, language and source."""
    return [
        mixing.Margin(topic, power=TOPIC_POWER),
        mixing.Margin("lang", power=LANGUAGE_POWER),
        mixing.Margin("source", power=SOURCE_POWER),
    ]


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's topic, token count, calibrated sampling probability and selection flag."""
    metadata_df, _, cells = _calibrate_corpus(DOCUMENTS.read(spark, data_dir))
    return mixing.draw(metadata_df, cells, build_corpus_margins("topic"), "lot").drop(
        "lot"
    )


def mix_documents(documents: DataFrame) -> DataFrame:
    """Return the documents that :func:`mixture_sample` would select, with all columns and without shuffling text."""
    _, model, cells = _calibrate_corpus(documents)
    topic = F.explode(F.array(model.topic("lang", topics.extract_keywords("text"))))
    packed = documents.select(
        F.struct("*").alias("document"),
        "source",
        "lang",
        _sampling_key(),
        topic.alias("topic"),
    )
    return (
        mixing.draw(packed, cells, build_corpus_margins("topic"), "lot")
        .filter("selected")
        .select("document.*")
    )


def _calibrate_corpus(
    documents: DataFrame,
) -> tuple[DataFrame, topics.TopicModel, DataFrame]:
    """Return per-document token counts and topics, the fitted topic model, and the calibrated mixture cells."""
    feature_cols = mixing.word_count("text").alias("n_tokens"), topics.extract_keywords(
        "text"
    ).alias("keywords")
    with Stages() as stages:
        features = stages.materialize(
            documents.select("doc_id", "source", "lang", _sampling_key(), *feature_cols)
        )
        model = topics.fit_topics(features)
        metadata_df = materialize(
            features.withColumn("topic", model.topic("lang", F.col("keywords"))).drop(
                "keywords"
            )
        )
    return (
        metadata_df,
        model,
        mixing.calibrate(
            metadata_df, build_corpus_margins("topic"), "n_tokens", KEEP_SHARE
        ),
    )


def _sampling_key() -> Column:
    """Hash the id and text, so that rows are sampled independently unless both match."""
    return F.xxhash64("doc_id", "text").alias("lot")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        DOCUMENTS.read(spark, data_dir),
        get_tokenizer_path(WORD_VOCABULARY),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 75% Jaccard similarity on five-word shingles."""
    members = jaccard_join.group_similar(DOCUMENTS.read(spark, data_dir)).members
    return members.select("doc_id", "n_shingles", "component_id", "group_size")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    documents = DOCUMENTS.read(spark, data_dir)
    held_out = assign_fold("doc_id", 4) == 2
    predictions = language_id.identify_language(
        documents, language_id.fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    deduped_df = substring_dedup.remove_repeated_substrings(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    n_spans = F.size("repeats").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' tokens in each document and report the corpus-wide frequency of its alignment links."""
    documents = DOCUMENTS.read(spark, data_dir)
    pair = token_alignment.TokenizerPair.read(
        get_tokenizer_path(BYTE_VOCABULARY), get_tokenizer_path(PIECE_VOCABULARY)
    )
    size_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = token_alignment.align(
        documents,
        pair,
        [*size_cols, "groups"],
        token_alignment.count_links(documents, pair),
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select(
        "doc_id", *size_cols, "n_best", "count_sum", digest.alias("groups_sha256")
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's word divergence from other sources in its language, and its top 200 overused words."""
    return divergence.audit_sources(DOCUMENTS.read(spark, data_dir))
