"""Test token alignment against a naive reference that runs both tokenizer libraries on full texts."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from faultline.llm import jobs, token_alignment
from faultline.llm.blocks import lengths_to_offsets
from faultline.llm.sparse import SparseRows
from faultline.llm.tables import DOCUMENTS
from faultline.llm.token_alignment import FIELDS, TokenizerPair, align, count_links
from faultline.llm.words import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents_df
from tests.support import collect_sorted_rows, get_stored_tables_dir


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.read(
        get_tokenizer_path(jobs.BYTE_VOCABULARY),
        get_tokenizer_path(jobs.PIECE_VOCABULARY),
    )


def compute_expected_alignment(texts: list[str | None]) -> list[dict]:
    """Return all alignment fields for each text, with scores based on link counts across all input texts."""
    byte_tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_VOCABULARY))
    byte_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(jobs.PIECE_VOCABULARY)
    )

    def get_piece_bytes(token_id: int) -> bytes:
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str) -> dict:
        a_ids, b_ids = byte_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ).ids, sp_tokenizer.encode(text)
        if b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            a_ids = b_ids = []
        a_index_by_byte = [
            index
            for index, token_id in enumerate(a_ids)
            for _ in byte_tokenizer.id_to_token(token_id)
        ]
        b_index_by_byte = [
            index
            for index, token_id in enumerate(b_ids)
            for _ in get_piece_bytes(token_id)
        ]
        overlaps = Counter(zip(a_index_by_byte, b_index_by_byte))
        adjacent_links = itertools.pairwise([*overlaps, (len(a_ids), len(b_ids))])
        end_links = [
            (i, j)
            for (i, j), next_link in adjacent_links
            if next_link == (i + 1, j + 1)
        ]
        groups = [
            (range(i + 1, k + 1), range(j + 1, m + 1))
            for (i, j), (k, m) in zip([(-1, -1), *end_links], end_links)
        ]
        return {
            "a_ids": a_ids,
            "b_ids": b_ids,
            "overlap_links": list(overlaps),
            "overlap_bytes": list(overlaps.values()),
            "group_links": [
                link for group in groups for link in itertools.product(*group)
            ],
            "end_links": end_links,
            "groups": ";".join(
                ",".join(str(a_ids[i]) for i in left)
                + "|"
                + ",".join(str(b_ids[j]) for j in right)
                for left, right in groups
            ),
            "n_a": len(a_ids),
            "n_b": len(b_ids),
            "n_groups": len(groups),
            "n_links": len(end_links),
            "id_pairs": [(a_ids[i], b_ids[j]) for i, j in end_links],
        }

    rows = [align_text(text or "") for text in texts]
    link_counts = Counter(id_pair for row in rows for id_pair in row["id_pairs"])
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(link_counts.most_common())
    }
    for row in rows:
        row["n_best"] = sum(
            link_counts[id_pair] == max_count_by_b_id[id_pair[1]]
            for id_pair in row["id_pairs"]
        )
        row["count_sum"] = sum(link_counts[id_pair] for id_pair in row["id_pairs"])
    return rows


def test_sparse_matmul_matches_dense():
    def to_sparse(dense: np.ndarray) -> SparseRows:
        return SparseRows(
            lengths_to_offsets((dense > 0).sum(axis=1)),
            np.nonzero(dense)[1],
            dense[dense > 0],
            dense.shape[1],
        )

    rng = np.random.default_rng(4)
    for n_left, n_right, width in rng.integers(0, 9, (100, 3)):
        left, right = (
            np.maximum(rng.integers(-4, 4, (size, width)), 0)
            for size in (n_left, n_right)
        )
        product = to_sparse(left) @ to_sparse(right).transposed()
        expected = to_sparse(left @ right.T)
        for attr in ("offsets", "columns", "values"):
            assert getattr(product, attr).tolist() == getattr(expected, attr).tolist()


def test_all_fields_match_reference_on_edge_cases_across_blocks(
    spark, pair, monkeypatch
):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 1_000)
    rng = random.Random(5)
    parts = [*"  \n\t\r,.'\"-_/é日😀\xa0　", "the", "ing", "'s", "It", "12"]
    parts += ["<s>", "</s>", "<unk>", "<0x41>", "..."]
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ b",
        *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(600)),
    ]
    docs_df = create_documents_df(spark, texts)
    field_names = [*FIELDS, "n_best", "count_sum"]
    expected = [
        tuple(row[name] for name in field_names)
        for row in compute_expected_alignment(texts)
    ]
    assert (
        collect_by_doc_id(
            align(docs_df, pair, counts=count_links(docs_df, pair)), *field_names
        )
        == expected
    )


@pytest.mark.parametrize(
    "change", ["none", "added token", "normalizer", "other splits"]
)
def test_plain_word_token_ids_match_full_tokenizer(pair, change):
    tokenizer = Tokenizer.from_str(pair.byte_level)
    if change == "added token":
        tokenizer.add_tokens(["ordpl"])
    if change == "normalizer":
        tokenizer.normalizer = normalizers.Lowercase()
    if change == "other splits":
        splitters = [pre_tokenizers.Split("o", "isolated"), tokenizer.pre_tokenizer]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
    words = [
        template.format(chr(code_point))
        for code_point in range(0x200)
        for template in (" Word{}play", "{}s", "wordplay{}")
    ]
    aligner = token_alignment._Aligner(TokenizerPair(tokenizer.to_str(), pair.pieces))
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert aligner._encoded(pa.array(words))["a"].to_pylist() == expected


def test_texts_without_tokens_produce_no_link_counts(spark, pair):
    docs_df = create_documents_df(spark, [None, "", "a word and ▁"])
    assert count_links(docs_df, pair).count() == 0
    aligned_df = align(docs_df, pair, counts=count_links(docs_df, pair))
    assert (
        collect_by_doc_id(aligned_df, "n_a", "n_b", "end_links", "groups", "count_sum")
        == [(0, 0, [], "", 0)] * 3
    )


def test_tied_pairs_are_both_marked_best_and_unseen_pairs_score_zero(spark, pair):
    # Tokenizer B splits numbers into digits, so both of tokenizer A's tokens end with B's token for "1".
    counts_df = count_links(create_documents_df(spark, ["11", "21"]), pair)
    assert (
        collect_sorted_rows(counts_df, "count", "is_best") == [(1, True), (1, True)]
        and len(set(collect_sorted_rows(counts_df, "b_id"))) == 1
    )
    scored_df = align(
        create_documents_df(spark, ["11 21 31"]), pair, ["n_links"], counts_df
    )
    assert collect_sorted_rows(scored_df, "n_links", "n_best", "count_sum") == [
        (3, 2, 2)
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, pair):
    docs_df = create_documents_df(spark, ["the"] * 3, [1, 1, None]).withColumns(
        {"n_a": F.lit("old"), "row": F.lit("own")}
    )
    aligned_df = align(docs_df, pair, ["n_a"], count_links(docs_df, pair))
    assert collect_sorted_rows(aligned_df, "doc_id", "row", "n_a", "count_sum") == [
        (doc_id, "own", 1, 3) for doc_id in (None, 1, 1)
    ]


def test_empty_input_returns_no_rows(spark, pair):
    docs_df = create_documents_df(spark, [])
    assert align(docs_df, pair, counts=count_links(docs_df, pair)).collect() == []


def test_job_matches_reference_on_stored_documents(spark):
    tables_dir = get_stored_tables_dir("sf0.001")
    field_names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    expected = [
        (
            *(row[name] for name in field_names),
            row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest(),
        )
        for row in compute_expected_alignment(
            collect_by_doc_id(DOCUMENTS.read(spark, tables_dir), "text")
        )
    ]
    assert (
        collect_by_doc_id(
            jobs.tokenizer_alignment(spark, tables_dir), *field_names, "groups_sha256"
        )
        == expected
    )
