"""Turn raw documents into token IDs: filter toxic content, drop near duplicates, redact secrets, mix sources, tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the ``documents`` and ``labels`` tables, and TOKENIZER_DIR points to the vocabulary folder.
Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and is materialized before the
next one starts. Every stage except the last preserves its input columns, including extra ones. Texts are never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import bpe, jaccard_join, jobs, secret_scan, toxicity
from faultline.llm.tables import DOCUMENTS, LABELS
from faultline.llm.words import get_tokenizer_path
from faultline.operators.scaling import Stages
from faultline.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the stored labelled documents.

    Null and empty texts are kept. Duplicate rows get the same prediction, so they are kept or dropped together.
    """
    model = toxicity.fit_toxicity(
        DOCUMENTS.read(spark, sf_dir), LABELS.read(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate group. Texts with no words are kept; identical rows are deduplicated."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update n_chars.

    All rows are kept, including duplicates. Texts without secrets, including null and empty ones, are unchanged.
    """
    model = secret_scan.fit_randomness(secret_scan.build_labelled_samples(docs))
    redacted = secret_scan.redact(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    n_chars = F.when(F.col("n_redacted") > 0, F.length("text").cast("long")).otherwise(
        F.col("row.n_chars")
    )
    return redacted.select(
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", n_chars)
        .alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target topic, language and source proportions. Null is treated as its own category.

    Null and empty texts have zero weight but are sampled like any other. Duplicate rows each count towards the
    weights and are kept or dropped together.
    """
    return jobs.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and the SHA-256 hash of the decoded text.

    Null and empty texts produce no tokens, duplicate rows are each encoded, and extra columns are dropped.
    """
    encoded = bpe.encode(
        docs, get_tokenizer_path(jobs.WORD_VOCABULARY), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents. Each result is kept as Parquet until the next one is complete."""
    docs = DOCUMENTS.read(spark, sf_dir)
    intermediates = Stages()
    for _, stage in STAGES:
        docs = intermediates.materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of the tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
