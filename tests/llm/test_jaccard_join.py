"""Test parity sketches and near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import jaccard_join
from faultline.llm.parity_sketch import (
    SPARE_KEY_DIVISOR,
    Similarity,
    get_size_band,
    compute_parity_sketch,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    random_words,
    count_shuffled_rows,
)
from tests.support import collect_sorted_rows


def shingles(text: str | None, length: int = 5) -> set:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, 1))
        }
        if words
        else set()
    )


def brute_force_jaccard_groups(
    texts: list[str | None], similarity: Similarity
) -> list[tuple[int, int]]:
    shingle_sets, groups = [
        shingles(text, similarity.shingle_words) for text in texts
    ], list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            groups[i] != groups[j]
            and left
            and 100 * len(left & right) >= similarity.percent * len(left | right)
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return list(zip(map(len, shingle_sets), groups))


def make_near_duplicate(rng: random.Random, words: list[str], n_edits: int) -> str:
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("percent", [50, 75, 90])
def test_sets_at_threshold_share_enough_keys_and_satisfy_hamming_bound(percent):
    rng = np.random.default_rng(8)
    similarity = Similarity(percent)
    for union_size in [*range(1, 300), 1023, 1024, 1025, 1365, 5000]:
        diff_size = union_size * (100 - percent) // 100
        for n_left_only in {0, diff_size // 2, diff_size}:
            hashes = rng.integers(2**64, size=union_size, dtype=np.uint64)
            left = hashes[: union_size - diff_size + n_left_only]
            right = np.delete(
                hashes,
                slice(union_size - diff_size, union_size - diff_size + n_left_only),
            )
            band = get_size_band(max(len(left), len(right)))
            assert (
                len(np.intersect1d(similarity.keys(left), similarity.keys(right))) >= 1
            )
            assert (
                len(
                    np.intersect1d(
                        similarity.keys(left, True), similarity.keys(right, True)
                    )
                )
                > 2**band // SPARE_KEY_DIVISOR
            )
            assert (
                np.unpackbits(
                    (
                        compute_parity_sketch(left, band)
                        ^ compute_parity_sketch(right, band)
                    ).view(np.uint8)
                ).sum()
                <= diff_size
            )


@pytest.mark.parametrize(
    "similarity, meetings",
    [(Similarity(), 10), (Similarity(50, 2), 0)],
    ids=["default", "loose"],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, meetings):
    monkeypatch.setattr(jaccard_join, "_MEETINGS_PER_SET", meetings)
    rng = random.Random(9)
    texts = [*EDGE_CASE_TEXTS, "A b", "a\tB ", "a b c", "É", "é"]
    for size in (8, 12, 20, 36, 68, 130, 260):
        original = random_words(rng, size)
        texts += [
            make_near_duplicate(rng, original, rng.randint(0, size // 30 + 1))
            for _ in range(25)
        ]
        texts += [
            " ".join(original[: size - n_dropped])
            for n_dropped in range(0, size // 2, size // 8)
        ]
    passages = [random_words(rng, 60) for _ in range(4)]
    chain_words = random_words(rng, 400)
    texts += [
        " ".join(rng.choice(passages) + random_words(rng, rng.randint(5, 25)))
        for _ in range(80)
    ]
    texts += [" ".join(itertools.chain(*rng.sample(passages, 2))) for _ in range(20)]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 330, 10)]
    rng.shuffle(texts)
    groups = jaccard_join.group_similar(
        create_documents_df(spark, texts).repartition(4), similarity
    )
    assert collect_by_doc_id(
        groups.members, "n_shingles", "component_id"
    ) == brute_force_jaccard_groups(texts, similarity)
    assert groups.links.filter(
        100 * F.col("shared") < similarity.percent * F.col("combined")
    ).isEmpty()


def test_candidate_pairs_grow_subquadratically_with_shared_passages(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(jaccard_join, "broadcast_if_few", lambda df: df)
    original_verify = jaccard_join._verified
    candidate_counts = {}

    def count_and_verify(pairs_df, *args):
        candidate_counts[n_texts] = pairs_df.count()
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rng = random.Random(24)
    passages = [random_words(rng, rng.randint(15, 45)) for _ in range(24)]
    for n_texts in (300, 1_200):
        texts = [
            " ".join(itertools.chain(*sorted(rng.sample(passages, 6))))
            for _ in range(n_texts)
        ]
        members_df = jaccard_join.group_similar(
            create_documents_df(spark, texts)
        ).members
        assert collect_by_doc_id(
            members_df, "n_shingles", "component_id"
        ) == brute_force_jaccard_groups(texts, Similarity())
    print("candidates of the last join:", candidate_counts)
    assert candidate_counts[1_200] < 8 * candidate_counts[300]


def test_large_group_is_connected_with_few_links_per_member(spark):
    rng = random.Random(10)
    original = random_words(rng, 200)
    texts = [make_near_duplicate(rng, original, 2) for _ in range(1_500)] + [
        " ".join(original)
    ] * 1_500
    groups = jaccard_join.group_similar(create_documents_df(spark, texts))
    assert collect_sorted_rows(
        groups.members.select("component_id", "group_size").distinct()
    ) == [(0, 3_000)]
    assert groups.links.count() <= 2 * 1_501


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A B"),
        (5, "other"),
        (None, "c"),
        (9, "C"),
        (None, "d"),
        (1, None),
        (2, None),
        (3, " "),
    ]
    docs_df = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    docs_df = docs_df.withColumns({"component_id": F.lit("clash"), "row": F.lit(0)})
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (1, None),
        (2, None),
        (3, " "),
        (5, "a b"),
        (5, "other"),
        (9, "C"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard_join.drop_near_duplicates(create_documents_df(spark, [])).count() == 0
    )


def test_duplicate_row_does_not_trigger_full_shuffle(spark):
    rng = random.Random(21)
    docs_df = create_documents_df(
        spark, [" ".join(random_words(rng, 30)) for _ in range(200)]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(
        docs_df.union(docs_df.filter("doc_id = 7"))
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(200))
    assert 1 <= count_shuffled_rows(deduplicated_df) <= 2
