"""Test the built-in corpus jobs on the stored tables and the pipeline on a synthetic corpus."""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from importlib import resources

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faultline.llm import exact_search, graph_search, jobs, secret_scan, toxicity
from faultline.llm.columns import assign_fold
from faultline.llm.lexicon import LexiconMatcher
from faultline.llm.tables import CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS
from faultline.llm.words import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    connect_duckdb_to_corpus,
    random_words,
)
from tests.llm.test_secret_scan import HEX, ruled_spans
from tests.support import assert_same_rows, collect_sorted_rows, get_stored_tables_dir


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def stored():
    return get_stored_tables_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, stored):
    return collect_by_doc_id(DOCUMENTS.read(spark, stored), "text")


@pytest.mark.parametrize(
    "job", [jobs.exact_neighbours, jobs.near_duplicate_groups, jobs.source_divergence]
)
def test_job_matches_reference_sql(spark, stored, job):
    sql = (resources.files(jobs) / f"{job.__name__}.sql").read_text(encoding="utf-8")
    assert_same_rows(
        job(spark, stored).collect(),
        connect_duckdb_to_corpus(stored).sql(sql).fetchall(),
    )


def test_formats_every_conversation_turn(spark, stored):
    n_turns = (
        jobs.formatted_conversations(spark, stored).agg(F.sum("n_turns")).first()[0]
    )
    assert n_turns == CONVERSATIONS.read(spark, stored).count()


def test_token_counts_after_redaction_match_reference_tokenizer(spark, stored):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_VOCABULARY))
    redacted_rows = collect_by_doc_id(
        secret_scan.redact(DOCUMENTS.read(spark, stored)), "text", "n_redacted"
    )
    expected = [
        (len(tokenizer.encode(text, add_special_tokens=False)), n_edits)
        for text, n_edits in redacted_rows
    ]
    assert (
        collect_by_doc_id(
            jobs.token_counts_after_redaction(spark, stored), "n_tokens", "n_edits"
        )
        == expected
    )


def test_toxicity_model_flags_held_out_texts_with_and_without_typos(spark):
    stored = get_stored_tables_dir("sf0.1")
    rng = random.Random(18)
    docs_df = DOCUMENTS.read(spark, stored)
    labels_df = LABELS.read(spark, stored)
    is_held_out = assign_fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs_df, labels_df.filter(~is_held_out))
    rows = collect_by_doc_id(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), "toxic", "text"
    )
    matcher = LexiconMatcher(model.terms)

    def misspell_toxic_word(match: re.Match) -> str:
        word = match[0].lower()
        index = rng.randrange(len(match[0]))
        if all(n_edits for _, n_edits in matcher.matches(word)):
            return word
        return (
            word[:index]
            + rng.choice(string.ascii_lowercase.replace(word[index], ""))
            + word[index + 1 :]
        )

    def compute_flag_rate(texts: list[str]) -> float:
        return (
            toxicity.score_toxicity(create_documents_df(spark, texts), model)
            .agg(F.avg("predicted"))
            .first()[0]
        )

    clean_texts, toxic_texts = (
        [text for label, text in rows if label == target_label]
        for target_label in (0, 1)
    )
    flag_rates = (
        compute_flag_rate(clean_texts),
        compute_flag_rate(toxic_texts),
        compute_flag_rate(
            [re.sub(r"\w+", misspell_toxic_word, text) for text in toxic_texts]
        ),
    )
    print("flagged of clean, toxic and misspelled texts:", flag_rates)
    assert (
        flag_rates[0] <= 0.01
        and flag_rates[1] >= 0.85
        and flag_rates[2] >= flag_rates[1] - 0.05
    )


def test_toxicity_job_scores_every_document(spark, stored, texts):
    rows = collect_sorted_rows(
        jobs.toxicity_scores(spark, stored), "doc_id", "held_out", "score", "predicted"
    )
    assert len(rows) == len(texts) and all(
        predicted == (score >= 0.5) for *_, score, predicted in rows
    )
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, *_ in rows
    )


def test_secret_findings_match_reference_regex_spans(spark, stored, texts):
    expected_spans = [
        ",".join(f"{kind}:{start}:{end}" for start, end, kind in ruled_spans(text))
        for text in texts
    ]
    rows = collect_by_doc_id(
        jobs.secret_findings(spark, stored), "base_sha256", "n_assign", "n_hex", "spans"
    )
    assert rows == [
        (sha256(spans), spans.count("assign"), spans.count("hex"), spans)
        for spans in expected_spans
    ]


def test_approximate_neighbours_recall_on_stored_embeddings(spark):
    stored = get_stored_tables_dir("sf0.1")
    embeddings_df = EMBEDDINGS.read(spark, stored)
    exact_df = exact_search.top_inner_products(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    )
    assert (
        graph_search.compute_recall(
            jobs.approximate_neighbours(spark, stored), exact_df
        )
        >= 0.9
    )


def test_mixture_sample_meets_token_budget_and_rebalances_languages(spark, stored):
    expected_tokens = F.sum(F.col("n_tokens") * F.col("probability"))
    rows = (
        jobs.mixture_sample(spark, stored)
        .groupBy("lang")
        .agg(F.sum("n_tokens"), expected_tokens)
        .collect()
    )
    budget = jobs.KEEP_SHARE * sum(row[1] for row in rows)
    weights = [row[1] ** jobs.LANGUAGE_POWER for row in rows]
    assert [row[2] for row in rows] == pytest.approx(
        [budget * weight / sum(weights) for weight in weights], rel=1e-3
    )


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, stored, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.WORD_VOCABULARY))
    encoded = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    expected = [
        (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for ids in encoded
    ]
    assert (
        collect_by_doc_id(
            jobs.bpe_round_trip(spark, stored),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, stored):
    predictions_df = (
        jobs.language_predictions(spark, stored)
        .filter("held_out")
        .join(DOCUMENTS.read(spark, stored), "doc_id")
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        >= 0.98
    )


def test_each_stage_transforms_data_and_passes_through_edge_cases(spark, tmp_path):
    rng = random.Random(16)
    clean_texts = [" ".join(random_words(rng, 40)) for _ in range(120)]
    toxic_texts = [
        f"{' '.join(random_words(rng, 40))} grubwit dungle" for _ in range(30)
    ]
    texts = [
        *clean_texts,
        *toxic_texts,
        clean_texts[0].upper(),
        f"{clean_texts[1]} more",
        f"my token = {HEX}!",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_documents_df(spark, texts).union(
        spark.createDataFrame([(None,) * 5], DOCUMENTS.schema)
    )
    docs_df.write.parquet(DOCUMENTS.path(tmp_path))
    labels = [(doc_id, None, int(doc_id >= 120)) for doc_id in range(0, 150, 2)]
    spark.createDataFrame(labels, LABELS.schema).write.parquet(LABELS.path(tmp_path))

    docs_df = docs_df.union(docs_df.filter("doc_id = 7")).withColumns(
        {name: F.lit("clash") for name in ("score", "row", "selected")}
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            [doc_id for doc_id, in collect_sorted_rows(docs_df, "doc_id")]
        )
        assert docs_df.dtypes == input_dtypes or stage is corpus_pipeline.encode_tokens

    deduplicated_ids = [None, *range(120), *range(152, len(texts))]
    assert ids_by_stage[0] == [None, *sorted([7, *range(120), *range(150, len(texts))])]
    assert ids_by_stage[1] == ids_by_stage[2] == deduplicated_ids
    assert ids_by_stage[3] == ids_by_stage[4] and set(ids_by_stage[3]) < set(
        deduplicated_ids
    )
    spark.read.parquet(str(tmp_path / "secret_scan")).write.parquet(
        DOCUMENTS.path(tmp_path / "unmixed")
    )
    sampling_rows = collect_sorted_rows(
        jobs.mixture_sample(spark, str(tmp_path / "unmixed")),
        "doc_id",
        "selected",
        "probability",
    )
    assert ids_by_stage[3] == [
        doc_id for doc_id, selected, _ in sampling_rows if selected
    ]
    assert len(ids_by_stage[3]) == pytest.approx(
        sum(probability for *_, probability in sampling_rows), abs=20
    )
    redacted_df = spark.read.parquet(str(tmp_path / "secret_scan")).filter(
        "doc_id = 152"
    )
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == [
        ("my token = [SECRET]!", 20)
    ]


def test_pipeline_outputs_filtered_deduplicated_redacted_documents(spark, stored):
    token_ids_by_doc = dict(
        collect_sorted_rows(corpus_pipeline.run(spark, stored), "doc_id", "token_ids")
    )
    texts = dict(
        collect_sorted_rows(
            secret_scan.redact(DOCUMENTS.read(spark, stored)), "doc_id", "text"
        )
    )
    toxic_ids = {
        doc_id
        for doc_id, in collect_sorted_rows(
            LABELS.read(spark, stored).filter("toxic = 1"), "doc_id"
        )
    }
    assert 0.3 < len(token_ids_by_doc) / len(texts) < 0.6 and len(
        toxic_ids & set(token_ids_by_doc)
    ) <= 0.2 * len(toxic_ids)
    assert len({texts[doc_id] for doc_id in token_ids_by_doc}) == len(token_ids_by_doc)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.WORD_VOCABULARY))
    assert all(
        ids == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        for doc_id, ids in token_ids_by_doc.items()
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        spark.createDataFrame([], table.schema).write.parquet(table.path(tmp_path))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns[0] == "doc_id" and result_df.count() == 0
