"""Exact substring deduplication: use suffix arrays to remove every long string that repeats in a corpus.

A *window* is a string of ``min_length`` bytes. Its *anchor* (minimizer) is the lowest hash among its shorter
substrings, so identical windows have the same anchor regardless of position. Consecutive windows usually share an
anchor and form a *piece*. Pieces are partitioned into shards by anchor, and a suffix array per shard finds the
repeated windows.

Shard size is bounded. Pieces whose anchor occurs only once are filtered out. Identical pieces are aggregated before
the shuffle and appear at most twice in their shard. Pieces of a skewed anchor are split again using longer
substrings, up to the full window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.blocks import (
    build_block_column,
    build_list_array,
    lengths_to_offsets,
    get_segment_positions,
    get_bytes_and_offsets,
)
from faultline.llm.columns import bind, sanitize_text, with_struct_fields
from faultline.llm.suffix_array import SuffixArray
from faultline.operators.scaling import (
    Stages,
    broadcast_if_few,
    materialize,
    skew_safe_join,
)

MIN_LENGTH = 200

# An anchor with more distinct pieces than this is treated as skewed.
PIECES_PER_ANCHOR = 2_000

# Small enough for the sort's random accesses and the hashing passes to stay in the CPU cache.
SHARD_BYTES = 2**17
_HASH_BATCH_SIZE = 2**15

# Each re-split divides the number of candidate anchor substrings per window by this factor.
_NARROWING_FACTOR = 6


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
) -> DataFrame:
    """Remove each byte of ``text`` covered by a ``min_length``-byte substring that also occurs at another position.

    Every row is preserved and gains ``repeats`` (the maximal removed spans as end-exclusive UTF-8 offsets),
    ``n_bytes``, ``n_removed``, ``kept_bytes`` and ``kept_text``, where U+FFFD replaces the remainder of a partially
    removed character. Existing columns with these names are overwritten.

    All occurrences are removed, including the first and those that overlap within a text. Matches never span texts.
    Null text is treated as empty, and invalid UTF-8 is repaired first. Each row is a separate document: duplicate rows
    count as repeats of each other, and ``doc_id`` may be null or non-unique. Texts are never truncated. Empty input
    returns no rows.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    doc_key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias(
        "doc"
    )
    texts = docs.select(
        doc_key,
        F.lit(0).alias("start"),
        sanitize_text("text").cast("binary").alias("bytes"),
    )
    with Stages() as intermediates:
        pieces = _build_balanced_pieces(
            texts, min_length, pieces_per_anchor, intermediates
        )
        piece_spans = intermediates.materialize(
            _find_repeated_spans(pieces, min_length)
        )
        matched_pieces = skew_safe_join(
            pieces.select("doc", "start", "digest"), piece_spans, ["digest"]
        )
        span = F.struct(
            (F.col("start") + F.col("first")).alias("start"),
            (F.col("start") + F.col("end")).alias("end"),
        )
        doc_spans = matched_pieces.groupBy("doc").agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        )
        repeats = materialize(
            doc_spans.select("doc", _merge_spans(F.col("spans")).alias("repeats"))
        )

    joined = skew_safe_join(
        docs.select(F.struct("*").alias("row"), doc_key), repeats, ["doc"], "left"
    )
    joined = joined.withColumn(
        "repeats",
        F.coalesce("repeats", F.array().cast(repeats.schema["repeats"].dataType)),
    )
    return with_struct_fields(
        joined,
        bind(sanitize_text("row.text").cast("binary"), _remove_repeated_spans),
        packed_in="row",
    )


def _build_balanced_pieces(
    texts: DataFrame, length: int, pieces_per_anchor: int, intermediates: Stages
) -> DataFrame:
    """Return (doc, start, anchor, bytes, digest) pieces that cover each potentially repeated window exactly once."""
    balanced_dfs = []
    n_candidates = length - length // 4
    while True:
        pieces = _find_shared_anchor_pieces(texts, length, n_candidates, intermediates)
        if n_candidates == 1:
            break
        piece_counts = pieces.groupBy("anchor").agg(
            F.count_distinct("digest").alias("n_pieces")
        )
        skewed = intermediates.materialize(
            piece_counts.filter(F.col("n_pieces") > pieces_per_anchor).select("anchor")
        )
        if skewed.isEmpty():
            break
        skewed = broadcast_if_few(skewed)
        balanced_dfs.append(skew_safe_join(pieces, skewed, ["anchor"], "left_anti"))
        texts = skew_safe_join(pieces, skewed, ["anchor"], "left_semi")
        n_candidates = -(-n_candidates // _NARROWING_FACTOR)
    return reduce(DataFrame.unionByName, balanced_dfs, pieces)


def _find_shared_anchor_pieces(
    texts: DataFrame, length: int, n_candidates: int, intermediates: Stages
) -> DataFrame:
    """Split (doc, start, bytes) rows into pieces; extract and materialize only those whose anchor repeats."""

    def split_blocks(blocks: Iterator[pa.StructArray]) -> Iterator[dict[str, pa.Array]]:
        for block in blocks:
            yield {
                "pieces": split_into_pieces(block.field("text"), length, n_candidates)
            }

    schema = (
        "pieces array<struct<anchor: long, first: int, size: int, recurs: boolean>>"
    )
    splits = build_block_column(split_blocks, schema, text=F.col("bytes"))
    piece_metadata = intermediates.materialize(
        texts.select("doc", "start", F.inline(splits["pieces"]))
    )
    occurs_again = ((F.count("*") > 1) | F.bool_or("recurs")).alias("occurs_again")
    shared_anchors = (
        piece_metadata.groupBy("anchor")
        .agg(occurs_again)
        .filter("occurs_again")
        .select("anchor")
    )
    selected_metadata = (
        skew_safe_join(piece_metadata, shared_anchors, ["anchor"], "left_semi")
        .groupBy("doc", "start")
        .agg(
            F.sort_array(F.collect_set(F.struct("first", "size", "anchor"))).alias(
                "wanted"
            )
        )
    )
    source_texts = skew_safe_join(
        texts.select("doc", "start", "bytes"), selected_metadata, ["doc", "start"]
    )

    def extract_piece(metadata: Column) -> Column:
        piece_bytes = F.substr("bytes", metadata["first"] + 1, metadata["size"])
        start = F.col("start") + metadata["first"]
        return F.struct(
            start.alias("start"),
            metadata["anchor"].alias("anchor"),
            piece_bytes.alias("bytes"),
        )

    pieces = source_texts.select("doc", F.inline(F.transform("wanted", extract_piece)))
    return intermediates.materialize(
        pieces.withColumn("digest", _digest()), replacing=piece_metadata
    )


def split_into_pieces(
    texts: pa.BinaryArray, length: int, n_candidates: int
) -> pa.ListArray:
    """For each text, return (anchor, first, size) per run of up to ``length`` windows that share an anchor.

    A window's anchor is the lowest hash among its ``n_candidates`` substrings of ``length - n_candidates + 1`` bytes.
    Hashes are compared by their upper 32 bits, with ties broken by earliest position. ``recurs`` is true if the
    windows in a run take their anchor from more than one position.
    """
    data, offsets = get_bytes_and_offsets(texts)
    anchors = np.zeros(len(data) + 1, np.int64)
    anchor_positions = np.zeros(len(data) + 1, np.int32)
    for start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        chunk = data[start : start + _HASH_BATCH_SIZE + length - 1].astype(np.uint64)
        hashes = _mix_hash(
            _reduce_sliding_window(
                chunk,
                length - n_candidates + 1,
                lambda left, right: _mix_hash(left) + right,
            )
        )
        indexed_hashes = hashes & np.uint64(2**64 - 2**32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_indices = _reduce_sliding_window(
            indexed_hashes, n_candidates, np.minimum
        ).astype(np.int32)
        windows = slice(start, start + len(min_indices))
        anchors[windows], anchor_positions[windows] = (
            hashes.view(np.int64).take(min_indices),
            start + min_indices,
        )

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    n_pieces = np.where(
        boundaries[:-1] < window_ends[text_indices],
        -(-np.diff(boundaries) // length),
        0,
    )
    run_indices = np.repeat(np.arange(len(text_indices)), n_pieces)
    first_windows = boundaries[run_indices] + length * get_segment_positions(n_pieces)
    last_windows = np.minimum(boundaries[run_indices + 1], first_windows + length) - 1
    pieces = {
        "anchor": anchors[first_windows],
        "first": (first_windows - offsets[text_indices[run_indices]]).astype(np.int32),
        "size": (last_windows - first_windows + length).astype(np.int32),
        "recurs": anchor_positions[first_windows] != anchor_positions[last_windows],
    }
    return build_list_array(
        np.searchsorted(first_windows, offsets),
        pa.record_batch(pieces).to_struct_array(),
    )


def _reduce_sliding_window(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the halves in the last step may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _digest() -> Column:
    return F.substr(F.unhex(F.sha2("bytes", 256)), F.lit(1), F.lit(16))


def _find_repeated_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Return a (digest, first, end) byte range for each run of repeated windows within a piece."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            texts = shard["bytes"]
            suffixes = SuffixArray(
                pa.concat_arrays([texts, texts.filter(shard["has_copy"])])
            )
            match_ranks = np.flatnonzero(suffixes.common >= length)
            is_repeated = np.zeros(suffixes.size, bool)
            is_repeated[suffixes.order[match_ranks]] = is_repeated[
                suffixes.order[match_ranks - 1]
            ] = True
            boundaries = np.flatnonzero(
                np.diff(is_repeated[: suffixes.ends[len(texts) - 1] + 1], prepend=False)
            )
            piece_ids = np.searchsorted(suffixes.starts, boundaries[::2], "right") - 1
            start, end = (
                boundaries.reshape(-1, 2).T - suffixes.starts[piece_ids]
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "digest": shard["digest"].take(piece_ids),
                    "first": start,
                    "end": end + (length - 1),
                }
            )

    distinct_pieces = pieces.groupBy("anchor", "bytes").agg(
        (F.count("*") > 1).alias("has_copy")
    )
    partitioned = (
        distinct_pieces.repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("digest", _digest())
    )
    return partitioned.mapInArrow(search_shards, "digest binary, first int, end int")


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by anchor into shards of about ``SHARD_BYTES``, keeping each anchor in one shard."""
    remainder = None
    for batch in batches:
        pieces = batch if remainder is None else pa.concat_batches([remainder, batch])
        anchors = pieces["anchor"].to_numpy()
        offsets = get_bytes_and_offsets(pieces["bytes"])[1]
        target_indices = (
            np.searchsorted(offsets, np.arange(0, offsets[-1], SHARD_BYTES), "right")
            - 1
        )
        boundaries = np.union1d([0], np.searchsorted(anchors, anchors[target_indices]))
        for start, stop in zip(boundaries, boundaries[1:]):
            yield pieces.slice(start, stop - start)
        remainder = pieces.slice(boundaries[-1])
    if remainder:
        yield remainder


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_repeated_spans(data: Column) -> Column:
    repeats = F.col("repeats")
    size = F.octet_length(data)
    retained_segments = F.zip_with(
        F.concat(F.array(F.lit(0)), repeats["end"]),
        F.concat(repeats["start"], F.array(size)),
        lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
    )
    n_removed = F.aggregate(
        repeats,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return bind(
        retained_segments,
        lambda segments: F.struct(
            repeats.alias("repeats"),
            size.cast("long").alias("n_bytes"),
            n_removed.alias("n_removed"),
            F.concat_ws("", segments).cast("binary").alias("kept_bytes"),
            F.concat_ws(
                "", F.transform(segments, lambda segment: F.make_valid_utf8(segment))
            ).alias("kept_text"),
        ),
    )
