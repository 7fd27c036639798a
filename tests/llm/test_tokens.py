"""Tests for byte-pair encoding and incremental token counts against full-text encoding by the tokenizers library."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm import bpe, token_counts
from faultline.llm.blocks import iter_blocks
from faultline.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from faultline.llm.words import split_into_words, read_tokenizer, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    random_words,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"aab'sZ1,.\n\t  é́ 　Σ😀", "<|endoftext|>", "ing", " the"])
    | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return bpe.Vocabulary.read(path)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_batch_encoding_matches_per_text_encoding(vocabulary, library, texts):
    encoded = [
        ids for batch in vocabulary.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    assert encoded == [encode_token_ids(library, text) for text in texts]


def test_overlapping_pairs_merge_by_rank_then_left_to_right():
    merges = bpe.Merges(*np.array([(1, 2, 3), (1, 1, 4), (4, 4, 5)], np.int32).T)
    merged = merges.apply(
        np.array([1, 1, 1, 1, 1, 1, 1, 2, 1, 1]), np.array([0, 5, 8, 9, 10])
    )
    assert merged.to_pylist() == [[5, 1], [1, 3], [1], [1]]


def test_edge_case_round_trip_matches_reference_tokenizer(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[6]]
    encoded_df = bpe.encode(
        create_documents_df(spark, texts).withColumn("N_TOKENS", F.lit("clash")),
        path,
        round_trip=True,
    )
    expected_ids = [encode_token_ids(library, text) for text in texts]
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert encoded_df.columns[-4:] == [
        "n_chars",
        "token_ids",
        "n_tokens",
        "decoded_text",
    ]
    assert collect_by_doc_id(
        encoded_df, "token_ids", "n_tokens", "decoded_text"
    ) == list(zip(expected_ids, map(len, expected_ids), expected_texts))
    if path.endswith(BYTE_VOCABULARY):
        assert expected_texts == [text or "" for text in texts]


def test_decode_skips_unknown_ids_and_replaces_invalid_bytes(spark, path, library):
    rows = [(0, None), (1, []), (2, [40, None, -5, 10**6, 41]), (3, [158, 40])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), path
    )
    assert collect_by_doc_id(decoded_df, "decoded_text") == [
        "",
        "",
        library.decode([40, 41]),
        library.decode([158, 40]),
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert bpe.encode(create_documents_df(spark, []), path).count() == 0
    assert token_counts.count_tokens(create_documents_df(spark, []), path).count() == 0


def test_rejects_tokenizer_that_does_not_encode_words_independently(tmp_path):
    with open(get_tokenizer_path(BYTE_VOCABULARY), encoding="utf-8") as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        read_tokenizer(str(tmp_path / "prefixed.json"))


def test_splitting_into_words_and_blocks_is_lossless():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = split_into_words(pa.array(["skipped", *texts]).slice(1))
    flat_words = words.distinct.take(words.index).to_pylist()
    assert [
        "".join(flat_words[start:stop])
        for start, stop in zip(words.bounds, words.bounds[1:])
    ] == texts

    rows = pa.StructArray.from_arrays([pa.array(texts)], ["text"])
    blocks = [
        block.field("text").to_pylist()
        for block in iter_blocks([rows[:5], rows[5:5], rows[5:]], 150)
    ]
    assert len(blocks) > 3 and sum(blocks, []) == texts


def random_edits(rng, text):
    """Generate non-overlapping, non-adjacent edits whose replacements can merge or split neighbouring words."""
    offsets = sorted(
        rng.sample(range(0, len(text) + 1), min(8, len(text) + 1) // 2 * 2)
    )
    replacements = [
        "",
        " ",
        "  \n",
        "'s",
        "x",
        ".",
        "́",
        "<|endoftext|>",
        " word" * 300,
    ]
    return [
        (start, min(end, start + rng.choice([0, 1, 5, 900])), rng.choice(replacements))
        for start, end in zip(offsets[::2], offsets[1::2])
    ]


def edited(text, edits):
    for start, end, replacement in reversed(edits):
        text = text[:start] + replacement + text[end:]
    return text


def test_incremental_counts_match_full_encoding_across_edit_rounds(
    spark, path, library
):
    rng = random.Random(1)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " ".join(random_words(rng, rng.randint(1, 150))) for _ in range(150)
    ]
    trees = collect_by_doc_id(
        token_counts.count_tokens(create_documents_df(spark, texts), path), "token_tree"
    )
    schema = f"doc_id long, text string, token_tree {token_counts.TREE_TYPE}, edits {token_counts.EDITS_TYPE}"
    for _ in range(3):
        edits = [random_edits(rng, text) for text in texts]
        input_df = spark.createDataFrame(
            list(zip(range(len(texts)), texts, trees, edits)), schema
        )
        result_df = token_counts.apply_edits(input_df, path, "edits", tree="token_tree")
        rows = collect_by_doc_id(
            result_df, "n_tokens_before", "edited_text", "n_tokens", "token_tree"
        )
        edited_texts = list(map(edited, texts, edits))
        expected = [
            (
                len(encode_token_ids(library, old)),
                new,
                len(encode_token_ids(library, new)),
            )
            for old, new in zip(texts, edited_texts)
        ]
        assert [row[:3] for row in rows] == expected
        texts, trees = edited_texts, [row[3] for row in rows]


def test_apply_edits_ignores_mismatched_trees_and_keeps_duplicate_rows(spark):
    word_vocab_path = get_tokenizer_path(WORD_VOCABULARY)
    byte_vocab_path = get_tokenizer_path(BYTE_VOCABULARY)
    text = "1234 5678"
    other_tokenizer_df = token_counts.count_tokens(
        create_documents_df(spark, [text, text], [1, 1]), word_vocab_path
    )
    stale_tree_df = token_counts.count_tokens(
        create_documents_df(spark, ["something"]), byte_vocab_path
    ).withColumn("text", F.lit(text))
    result_df = token_counts.apply_edits(
        other_tokenizer_df.union(stale_tree_df),
        byte_vocab_path,
        F.lit(None),
        tree="token_tree",
    )
    assert (
        collect_by_doc_id(result_df, "n_tokens")
        == [len(encode_token_ids(Tokenizer.from_file(byte_vocab_path), text))] * 3
    )


def test_apply_edits_reencodes_only_text_near_the_edit(spark, path):
    edits = F.array(F.struct(F.lit(40_000), F.lit(40_003), F.lit("new")))
    row = token_counts.apply_edits(
        create_documents_df(spark, [EDGE_CASE_TEXTS[-1]]), path, edits
    ).first()
    assert 0 < row.n_reencoded_chars < 200 and row.token_tree.chars[1] == len(
        EDGE_CASE_TEXTS[-1]
    )


def test_apply_edits_handles_overlapping_null_and_out_of_range_edits(spark, path):
    edge_case_edits = [
        (9, 99, "!"),
        (0, 3, "1"),
        (0, 3, "1"),
        (2, 5, None),
        None,
        (None, 1, "lost"),
        (-4, -2, ">"),
    ]
    rows = [
        (0, "one two three", edge_case_edits),
        (1, None, [(5, 9, "new")]),
        (2, "same", None),
    ]
    input_df = spark.createDataFrame(
        rows, f"doc_id long, text string, edits {token_counts.EDITS_TYPE}"
    )
    result_df = token_counts.apply_edits(input_df, path, "edits")
    assert collect_by_doc_id(result_df, "edited_text", "n_edits") == [
        (">1wo t!", 4),
        ("new", 1),
        ("same", 0),
    ]
