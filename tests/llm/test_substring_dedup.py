"""Test suffix arrays against a naive sort and substring deduplication against brute-force window counts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultline.llm import jobs, substring_dedup
from faultline.llm.substring_dedup import split_into_pieces, remove_repeated_substrings
from faultline.llm.suffix_array import SuffixArray
from faultline.llm.tables import DOCUMENTS
from faultline.operators.scaling import Stages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    random_words,
)
from tests.support import collect_sorted_rows, get_stored_tables_dir

short_texts = st.lists(
    st.text("ab\x00é", max_size=40).map(str.encode), min_size=1, max_size=6
)


def brute_force_dedup(
    texts: list[str | None], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if window_counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], kept_bytes)
        )
    return results


def collect_dedup_results(
    spark, texts, *args
) -> list[tuple[list[tuple[int, int]], bytes]]:
    rows = collect_by_doc_id(
        remove_repeated_substrings(create_documents_df(spark, texts), *args),
        "repeats",
        "kept_bytes",
    )
    return [
        ([tuple(span) for span in spans], bytes(kept_bytes))
        for spans, kept_bytes in rows
    ]


@given(short_texts, st.booleans())
@settings(deadline=None, max_examples=300)
def test_suffix_array_matches_naive_sort(texts, with_duplicates):
    texts = texts * (1 + with_duplicates)
    suffix_array = SuffixArray(pa.array(texts, pa.binary()))
    sorted_suffixes = sorted(
        (text[i:], start + i)
        for text, start in zip(texts, suffix_array.starts)
        for i in range(len(text))
    )
    assert suffix_array.order.tolist() == [offset for _, offset in sorted_suffixes]
    expected_lcp = [
        len(os.path.commonprefix([left, right]))
        for (left, _), (right, _) in zip([(b"", 0), *sorted_suffixes], sorted_suffixes)
    ]
    assert suffix_array.common.tolist() == expected_lcp


@given(short_texts, st.integers(1, 8), st.data())
@settings(deadline=None)
def test_each_window_belongs_to_one_piece_and_equal_windows_share_anchor(
    texts, window_size, data
):
    anchor_by_window = {}
    n_anchor_candidates = data.draw(st.integers(1, window_size))
    for text, pieces in zip(
        texts,
        split_into_pieces(
            pa.array(texts, pa.binary()), window_size, n_anchor_candidates
        ).to_pylist(),
    ):
        windows = [
            (piece["first"] + i, piece["anchor"])
            for piece in pieces
            for i in range(piece["size"] - window_size + 1)
        ]
        assert [start for start, _ in windows] == list(
            range(len(text) - window_size + 1)
        )
        assert all(
            anchor_by_window.setdefault(text[start : start + window_size], anchor)
            == anchor
            for start, anchor in windows
        )


def test_keeps_199_byte_duplicates_and_removes_200_byte_duplicates_from_both_texts(
    spark,
):
    rng = random.Random(1)
    below_threshold, at_threshold, split_passage = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (199, 200, 300)
    )
    texts = [
        f"1{below_threshold}2",
        f"3{below_threshold}4",
        f"5{at_threshold}6",
        f"{at_threshold}7",
        split_passage,
        split_passage[:150],
        split_passage[150:],
    ]
    spans = [spans for spans, _ in collect_dedup_results(spark, texts)]
    assert spans == [[], [], [(1, 201)], [(0, 200)], [], [], []]


def test_matches_brute_force_on_edge_cases_and_shared_passages(spark):
    rng = random.Random(2)
    passages = [" ".join(random_words(rng, rng.randint(25, 90))) for _ in range(12)]
    texts = [
        " ".join(
            [*random_words(rng, 30), *rng.sample(passages, 2), *random_words(rng, 5)]
        )
        for _ in range(60)
    ]
    long_text = " ".join(random_words(rng, 60_000))
    texts += [
        *EDGE_CASE_TEXTS,
        "z" * 200,
        "y" * 201,
        "é😀" * 90,
        long_text,
        f"{long_text[:200_000]}#{long_text[200_001:]}",
    ]
    assert collect_dedup_results(spark, texts) == brute_force_dedup(texts, 200)


def test_splits_skewed_anchor_without_missing_duplicates(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    line = " ".join(random_words(rng, 28))[:170]
    passage = " ".join(random_words(rng, 60))
    texts = [
        " ".join(
            [
                *random_words(rng, 20),
                rng.choice([line, passage]),
                *random_words(rng, 20),
            ]
        )
        for _ in range(300)
    ]
    assert collect_dedup_results(spark, texts, 200, 4) == brute_force_dedup(texts, 200)

    bytes_df = create_documents_df(spark, texts).selectExpr(
        "doc_id AS doc", "0 AS start", "binary(text) AS bytes"
    )
    with Stages() as intermediates:
        pieces_df = substring_dedup._build_balanced_pieces(
            bytes_df, 200, 4, intermediates
        )
        assert (
            max(
                n
                for _, n in pieces_df.groupBy("anchor")
                .agg(F.count_distinct("bytes"))
                .collect()
            )
            <= 4
        )


def test_partial_utf8_character_is_replaced_in_text_and_preserved_in_bytes(spark):
    deduplicated_df = remove_repeated_substrings(
        create_documents_df(spark, ["1 sharedé", "2 sharedè"]), 6
    )
    assert collect_by_doc_id(
        deduplicated_df, "kept_text", "kept_bytes", "n_removed"
    ) == [("1�", b"1\xa9", 8), ("2�", b"2\xa8", 8)]


def test_handles_duplicate_rows_duplicate_ids_and_column_name_collisions(spark):
    texts = [
        "the same row",
        "the same row",
        "one of an id",
        "another text",
        "no id, 12345",
        "12345 again",
    ]
    docs_df = create_documents_df(spark, texts, [1, 1, 2, 2, None, None])
    colliding_df = docs_df.withColumns(
        {name: F.lit("own") for name in ("doc", "row", "bytes", "repeats", "a.`b")}
    )
    deduplicated_df = remove_repeated_substrings(colliding_df, 5)
    assert (
        deduplicated_df.columns[5:]
        == "doc row bytes a.`b repeats n_bytes n_removed kept_bytes kept_text".split()
    )
    expected = [
        (None, " again"),
        (None, "no id, "),
        (1, ""),
        (1, ""),
        (2, "another text"),
        (2, "one of an id"),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept_text", "row") == [
        (*row, "own") for row in expected
    ]


def test_accepts_empty_input_and_rejects_zero_min_length(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_substrings(create_documents_df(spark, []), 0)


def test_job_matches_brute_force_on_stored_documents(spark):
    tables_dir = get_stored_tables_dir("sf0.001")
    texts = collect_by_doc_id(DOCUMENTS.read(spark, tables_dir), "text")
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, brute_force_dedup(texts, 200))
    ]
    assert any(n_spans for _, _, n_spans, _ in expected)
    assert (
        collect_by_doc_id(
            jobs.repeated_substrings(spark, tables_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
