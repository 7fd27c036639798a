"""Compare term distributions across the sources of each language using an exact chi-squared divergence.

A *group* is a (language, source) pair. For each of the V terms in the language's vocabulary, its smoothed share is
``p = 1 + floor(SCALE * (count + 1) / (N + V))``, where N is the group's total term count. A term's divergence from
a reference share ``q`` is ``f = floor((p - q)**2 / q)``.

Most terms are rare, so a source's count column has few distinct values. Terms are sorted to make equal counts
adjacent, columns are run-length encoded, and ``f`` is evaluated once per run in which both sources of a pair are
constant. Work is partitioned into *tiles*, each covering one block of a language's terms and two bands of its
sources. This bounds task size regardless of source size, vocabulary size or number of sources.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.blocks import iter_blocks, lengths_to_offsets, get_bytes_and_offsets
from faultline.llm.columns import sanitize_text
from faultline.operators.scaling import Stages, materialize, skew_safe_join

SCALE = 1_000_000_000
GROUP_KEYS = ("lang", "source")

_BLOCK_BYTES = 8 * 2**20
_TILE_KEYS = ("lang", "block", "low_band", "high_band")

# Added to every document so that groups with no real terms still appear in the counts.
_SENTINEL_TERM = ""

# Byte lookup table that lowercases ASCII letters, preserves non-ASCII bytes and maps everything else to 0.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 0
        for byte in range(256)
    ],
    np.uint8,
)


def audit_sources(
    documents_df: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    terms_per_block: int = 20_000,
    sources_per_band: int = 64,
) -> DataFrame:
    """Measure how each source diverges from the other sources in its language and from the language overall.

    Returns (lang, source, part, item, value, rank). In part ``pair``, the items are all other sources of the language,
    and the value is ``f`` relative to their shares, summed over the vocabulary. In part ``term``, the items are the top
    ``top_terms`` terms by ``f`` that occur in the group and have a higher share there than in the language overall.
    Ranks start at 1 and are ordered by descending value, with ties broken by the item's UTF-8 bytes.

    A term is a run of ASCII letters (lowercased) and non-ASCII characters. A language's vocabulary consists of terms
    found in at least ``min_documents`` of its rows. Null text, lang or source is treated as ''. Groups with no terms
    are still compared, and all values are 0 if the vocabulary is empty. Rows are not deduplicated, texts are not
    truncated, other columns are ignored, and empty input produces empty output. ``terms_per_block`` and
    ``sources_per_band`` only affect task size.
    """
    with Stages() as intermediates:
        cells = intermediates.materialize(
            _filter_term_counts(count_terms(documents_df), min_documents)
        )
        groups_df = intermediates.materialize(
            _compute_group_totals(cells, terms_per_block, sources_per_band)
        )
        shares_df = skew_safe_join(
            cells.filter(F.col("term") != _SENTINEL_TERM), groups_df, GROUP_KEYS
        ).withColumn("share", _smoothed_share(F.col("count"), "total"))
        report_df = _rank_items(
            _compute_pairwise_divergence(shares_df, groups_df), "pair"
        ).unionByName(
            _rank_items(_find_overrepresented_terms(shares_df), "term").filter(
                F.col("rank") <= top_terms
            )
        )
        return materialize(report_df)


def count_terms(documents_df: DataFrame) -> DataFrame:
    """Return (lang, source, term, count, n_documents). Each group includes the sentinel term '' with a count of 0."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _count_block_terms,
            iter_blocks((batch.to_struct_array() for batch in batches), _BLOCK_BYTES),
        )

    sanitized_df = documents_df.select(
        *(sanitize_text(name).alias(name) for name in (*GROUP_KEYS, "text"))
    )
    partial_counts_df = sanitized_df.mapInArrow(
        count_partition,
        "lang string, source string, term string, count long, n_documents long",
    )
    return partial_counts_df.groupBy(*GROUP_KEYS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "n_documents"))
    )


def _count_block_terms(block: pa.StructArray) -> pa.RecordBatch:
    terms, doc_indices = _extract_terms(block.field("text"))
    lang_ids, source_ids = (
        block.field(name).dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP_KEYS
    )
    _, group_first_rows, doc_group_ids = np.unique(
        lang_ids * len(block) + source_ids, return_index=True, return_inverse=True
    )
    vocabulary = pa.concat_arrays([pa.array([_SENTINEL_TERM]), terms.dictionary])

    # Sort by term, then by document in group order, so the occurrences of each (term, group) are contiguous.
    group_order = np.argsort(doc_group_ids, kind="stable")
    occurrences = (terms.indices.to_numpy().astype(np.int64) + 1) << 32 | np.argsort(
        group_order
    )[doc_indices]
    term_doc_keys, counts = np.unique(
        np.concatenate([np.arange(len(block)), occurrences]), return_counts=True
    )
    term_ids = term_doc_keys >> 32
    group_ids = doc_group_ids[group_order][term_doc_keys & 0xFFFFFFFF]
    run_starts = np.flatnonzero(np.diff(term_ids << 32 | group_ids, prepend=-1))
    columns = {
        name: block.field(name).take(group_first_rows[group_ids[run_starts]])
        for name in GROUP_KEYS
    }
    columns["term"] = vocabulary.take(term_ids[run_starts])
    columns["count"] = np.add.reduceat(counts * (term_ids > 0), run_starts)
    columns["n_documents"] = np.diff(run_starts, append=len(term_doc_keys))
    return pa.record_batch(columns)


def _extract_terms(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all terms as a flat dictionary-encoded array, along with the document index of each occurrence."""
    data, offsets = get_bytes_and_offsets(texts)
    case_folded = _CASE_FOLD_TABLE[data]
    is_term_byte = case_folded > 0
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = is_term_byte[:-1] & is_term_byte[1:]
    continues_term[offsets] = False
    starts = np.flatnonzero(is_term_byte & ~continues_term[:-1])
    inclusive_ends = np.flatnonzero(is_term_byte & ~continues_term[1:])
    term_offsets = lengths_to_offsets(inclusive_ends + 1 - starts).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(term_offsets), pa.py_buffer(case_folded[is_term_byte])
    )
    return terms.dictionary_encode(), np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )


def _filter_term_counts(counts_df: DataFrame, min_documents: int) -> DataFrame:
    """Filter by document frequency, add ``lang_count`` and flag one row per (lang, term) as ``stands_for_term``."""
    term_window = Window.partitionBy("lang", "term")
    is_real_term = F.col("term") != _SENTINEL_TERM
    flagged_df = counts_df.select(
        *GROUP_KEYS,
        "term",
        "count",
        F.sum("count").over(term_window).alias("lang_count"),
        (is_real_term & (F.col("source") == F.min("source").over(term_window))).alias(
            "stands_for_term"
        ),
        (
            ~is_real_term | (F.sum("n_documents").over(term_window) >= min_documents)
        ).alias("is_kept"),
    )
    return flagged_df.filter("is_kept").drop("is_kept")


def _compute_group_totals(
    cells: DataFrame, terms_per_block: int, sources_per_band: int
) -> DataFrame:
    """Compute each group's total (N) and band, plus its language's total, vocabulary size (V), block and band counts."""
    lang_window = Window.partitionBy("lang")
    totals_df = cells.groupBy(*GROUP_KEYS).agg(
        F.sum("count").alias("total"), F.count_if("stands_for_term").alias("own_terms")
    )
    groups_df = totals_df.select(
        *GROUP_KEYS,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        F.sum("own_terms").over(lang_window).alias("n_terms"),
        F.ceil(F.count("*").over(lang_window) / sources_per_band).alias("n_bands"),
    )
    n_blocks = F.greatest(F.ceil(F.col("n_terms") / terms_per_block), F.lit(1))
    return groups_df.withColumns(
        {"n_blocks": n_blocks, "band": F.pmod(F.xxhash64("source"), "n_bands")}
    ).hint("rebalance")


def _smoothed_share(count: Column, total_col: str) -> Column:
    """Compute the Laplace-smoothed share. Uses a decimal because the product overflows int64 at about 9 billion occurrences."""
    scaled = (count + 1).cast("decimal(20, 0)") * SCALE
    return 1 + F.call_function(
        "div", scaled, F.greatest(F.col(total_col) + F.col("n_terms"), F.lit(1))
    )


def _find_overrepresented_terms(shares_df: DataFrame) -> DataFrame:
    lang_shares_df = shares_df.withColumn(
        "lang_share", _smoothed_share(F.col("lang_count"), "lang_total")
    )
    excess = F.col("share") - F.col("lang_share")
    divergence = F.call_function("div", excess * excess, F.col("lang_share"))
    return lang_shares_df.filter(excess > 0).select(
        *GROUP_KEYS, F.col("term").alias("item"), divergence.alias("value")
    )


def _compute_pairwise_divergence(
    shares_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def group_by_tile(df: DataFrame, *columns: Column | str):
        band_pairs_df = df.withColumn("other_band", explode_range("n_bands"))
        band_cols = F.least("band", "other_band").alias("low_band"), F.greatest(
            "band", "other_band"
        ).alias("high_band")
        return band_pairs_df.select(
            F.col("lang").alias("lang"), "block", *band_cols, *columns
        ).groupBy(*_TILE_KEYS)

    shares_by_tile = group_by_tile(
        shares_df.withColumn("block", F.pmod(F.xxhash64("term"), "n_blocks")),
        "source",
        "term",
        "share",
    )
    unseen_share = _smoothed_share(F.lit(0), "total").alias("unseen_share")
    sources_by_tile = group_by_tile(
        groups_df.withColumn("block", explode_range("n_blocks")),
        "source",
        "band",
        "n_terms",
        unseen_share,
    )
    schema = "lang string, source string, item string, n_terms long, unseen_value long, n_compared long, value long"
    tile_results_df = shares_by_tile.cogroup(sources_by_tile).applyInArrow(
        _compare_tile, schema
    )

    # Terms absent from every source in a pair's tiles all have the same divergence, so add them as one final run.
    divergence = F.sum("value") + (F.col("n_terms") - F.sum("n_compared")) * F.col(
        "unseen_value"
    )
    return tile_results_df.groupBy(*GROUP_KEYS, "item", "n_terms", "unseen_value").agg(
        divergence.alias("value")
    )


@dataclass(frozen=True)
class RunLengthColumn:
    """A run-length encoded column. Run ``i`` has value ``values[i]`` and ends at row ``ends[i]`` (exclusive)."""

    ends: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> RunLengthColumn:
        """Run-length encode a column of positive numbers."""
        last_indices = np.flatnonzero(np.diff(column, append=0))
        return cls(last_indices + 1, column[last_indices])

    def beside(
        self, other: RunLengthColumn
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Align two columns into runs where both are constant, and return each column's values and the run lengths."""
        ends = np.concatenate([self.ends, other.ends])
        order = np.argsort(ends, kind="stable")
        lengths = np.diff(ends[order], prepend=0)
        nonempty_runs = np.flatnonzero(lengths)
        self_indices = lengths_to_offsets(order < len(self.ends))[nonempty_runs]
        return (
            self.values[self_indices],
            other.values[nonempty_runs - self_indices],
            lengths[nonempty_runs],
        )


def _compare_tile(cells: pa.Table, sources: pa.Table) -> pa.Table:
    """Compute the divergence over a tile's terms, in both directions, for each source pair across its two bands."""
    terms = cells["term"].combine_chunks().dictionary_encode()
    unseen_shares = sources["unseen_share"].to_numpy()
    bands = sources["band"].to_numpy()
    source_indices = pc.index_in(
        cells["source"], sources["source"].combine_chunks()
    ).to_numpy()
    shares = np.repeat(unseen_shares[:, None], len(terms.dictionary), axis=1)
    shares[source_indices, terms.indices.to_numpy()] = cells["share"].to_numpy()

    # Use the sparsest column as the primary sort key (last for lexsort), since it fragments the runs least.
    densest_first = np.argsort(
        -np.bincount(source_indices, minlength=len(sources)), kind="stable"
    )
    term_order = np.lexsort(shares[densest_first])
    rle_columns = [RunLengthColumn.of(column[term_order]) for column in shares]

    divergences = np.zeros((len(sources), len(sources)), np.int64)
    pair_mask = (bands[:, None] != bands) | (
        sources["low_band"][0] == sources["high_band"][0]
    )
    np.fill_diagonal(pair_mask, False)
    for left, right in itertools.combinations(range(len(sources)), 2):
        if pair_mask[left, right]:
            p, q, lengths = rle_columns[left].beside(rle_columns[right])
            divergences[left, right], divergences[right, left] = (
                _divergence(p, q) @ lengths,
                _divergence(q, p) @ lengths,
            )

    left, right = np.nonzero(pair_mask)
    return pa.table(
        {
            "lang": sources["lang"].take(left),
            "source": sources["source"].take(left),
            "item": sources["source"].take(right),
            "n_terms": sources["n_terms"].take(left),
            "unseen_value": _divergence(unseen_shares[left], unseen_shares[right]),
            "n_compared": np.full(len(left), len(term_order)),
            "value": divergences[left, right],
        }
    )


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rank_items(items_df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items_df.select(
        *GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
