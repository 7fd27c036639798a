"""Builders for small corpora. All texts, chat turns and credentials in these tests are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from faultline.llm.tables import DOCUMENTS, EMBEDDINGS

# Edge-case inputs that operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "...",
    "12 345",
    "It's  CAFÉ, é, İstanbul ΟΔΟΣ ﬁn.\r\n\n  Next  　line\x0b\x1c\x85end  ",
    "日本語のテキスト。😀👍🏽 ﻿mark\x00null",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|><|endoftext|>",
    "aaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!! hahahahahaha 0000000",
    "long" * 5_000,
    "many short words. " * 5_000,
]


def random_words(
    rng: random.Random, n_words: int, syllables: str = "ba ko li mu ne pa ri so tu ve"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(texts), pa.string()),
        "source": pa.array([f"s{i % 3}" for i in range(len(texts))], pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns), DOCUMENTS.schema)


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, list | None]]
) -> DataFrame:
    return spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in rows], EMBEDDINGS.schema
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect column values ordered by doc_id: scalars for one column, tuples for several."""
    rows = [
        row[1:]
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def connect_duckdb_to_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in (DOCUMENTS, EMBEDDINGS):
        path = table.path(data_dir)
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written by a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return n_records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())
