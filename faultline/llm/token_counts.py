"""Update token counts incrementally after edits, without re-encoding the full text.

Each text has a segment tree whose leaves are short runs of whole pre-tokens and whose nodes hold character and
token counts. An edit uses the character counts to locate the affected leaves, which are re-encoded before their
ancestors are updated. The tree is an ordinary column: persist it with the text, and later rounds of edits only
re-encode the affected regions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm.blocks import (
    build_block_column,
    build_list_array,
    lengths_to_offsets,
)
from faultline.llm.columns import sanitize_text, with_struct_fields
from faultline.llm.words import SPLIT_CONTEXT, split_into_words, read_tokenizer

WORDS_PER_LEAF = 16

# ``stamp`` is a fingerprint of the text and the tokenizer that the tree was built for.
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>, stamp: long>"

# Each edit replaces the code points in the half-open range ``[start, end)``.
EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"

_OUTPUT_TYPES = {
    "edited_text": "string",
    "token_tree": TREE_TYPE,
    "n_tokens": "long",
    "n_tokens_before": "long",
    "n_edits": "long",
    "n_reencoded_chars": "long",
}
_BLOCK_BYTES = 8 * 2**20

Edit = tuple[int, int, str]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` that ``apply_edits`` updates incrementally.

    Counts match the tokenizers library with ``add_special_tokens=False``. A null or empty text has no
    tokens. Rows are not deduplicated, and the new columns replace any existing ones with the same names.
    """
    return _add_token_counts(
        docs,
        tokenizer_path,
        text_col,
        F.lit(None),
        F.lit(None),
        ("token_tree", "n_tokens"),
    )


def apply_edits(
    docs: DataFrame,
    tokenizer_path: str,
    edits: Column | str,
    text_col: str = "text",
    tree: str | None = None,
) -> DataFrame:
    """Apply edits to each text and update its token count, re-encoding only the regions around the edits.

    ``edits`` is an array of (start, end, replacement), with code point offsets into the input text. ``tree`` names the
    column holding that text's tree from an earlier call; if the tree is missing or was built for a different text or
    tokenizer, it is rebuilt first. Adds ``edited_text``, its ``token_tree`` and ``n_tokens``, ``n_tokens_before``,
    ``n_edits`` and ``n_reencoded_chars``, replacing any existing columns with these names.

    A null text, edit list or replacement is treated as empty, and edits with a null start or end are ignored. Offsets
    are clamped to the text bounds. Edits are deduplicated and applied in (start, end, replacement) order; an edit
    that overlaps an earlier one is trimmed to start where the earlier one ends.
    """
    edits = F.col(edits) if isinstance(edits, str) else edits
    return _add_token_counts(
        docs,
        tokenizer_path,
        text_col,
        F.col(tree) if tree else F.lit(None),
        edits,
        tuple(_OUTPUT_TYPES),
    )


@dataclass(frozen=True)
class SegmentTree:
    """Sums of characters (row 0) and tokens (row 1). Node 1 is the root, and node n has children 2n and 2n + 1."""

    sums: np.ndarray

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        width = 1 << max(leaves.shape[1] - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int32)
        sums[:, width : width + leaves.shape[1]] = leaves
        tree = cls(sums)
        tree._sum_above(0, width)
        return tree

    @property
    def width(self) -> int:
        return self.sums.shape[1] // 2

    @property
    def n_chars(self) -> int:
        return int(self.sums[0, 1])

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing a character offset, clamped to the text bounds."""
        offset = min(max(offset, 0), self.n_chars - 1)
        node = 1
        start = 0
        width = self.width
        while node < width:
            node *= 2
            if offset >= start + self.sums[0, node]:
                start += int(self.sums[0, node])
                node += 1
        return node - width, start, start + int(self.sums[0, node])

    def rewrite(self, first: int, stop: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves in ``[first, stop)`` and recompute their ancestors."""
        self.sums[:, self.width + first : self.width + stop] = leaves
        self._sum_above(first, stop)

    def _sum_above(self, first: int, stop: int) -> None:
        low, high = self.width + first, self.width + stop
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[:, low:high] = (
                self.sums[:, 2 * low : 2 * high : 2]
                + self.sums[:, 2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """A leaf range ``[first, stop)``, the character range ``[start, end)`` it covers, and the edits within it."""

    first: int
    stop: int
    start: int
    end: int
    edits: list[Edit]


def _add_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str,
    tree: Column,
    edits: Column,
    output_cols: Sequence[str],
) -> DataFrame:
    tokenizer = read_tokenizer(tokenizer_path)
    seed = xxhash.xxh3_64_intdigest(tokenizer.to_str().encode())

    def compute_fingerprint(text: str) -> int:
        return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1

    def process_blocks(
        blocks: Iterator[pa.StructArray],
    ) -> Iterator[dict[str, pa.Array]]:
        for block in blocks:
            fields = _edit_block(tokenizer, block, compute_fingerprint)
            yield {name: fields[name] for name in output_cols}

    # Spark cannot run a Python UDF whose argument contains nested lambdas, so evaluate them first with explode.
    packed_df = docs.select(
        F.struct("*").alias("row"),
        sanitize_text(text_col).alias("text"),
        tree.cast(TREE_TYPE).alias("tree"),
        F.explode(F.array(edits.cast(EDITS_TYPE))).alias("edits"),
    )
    schema = ", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in output_cols)
    input_cols = {name: F.col(name) for name in ("text", "tree", "edits")}
    return with_struct_fields(
        packed_df,
        build_block_column(process_blocks, schema, _BLOCK_BYTES, **input_cols),
        "row",
    )


def _edit_block(
    tokenizer: Tokenizer, block: pa.StructArray, fingerprint_fn: Callable[[str], int]
) -> dict[str, pa.Array]:
    texts = block.field("text").to_pylist()
    trees = _load_or_build_trees(tokenizer, block, list(map(fingerprint_fn, texts)))
    n_tokens_before = [tree.n_tokens for tree in trees]
    edits = [
        _sort_edits(raw_edits or (), len(text))
        for raw_edits, text in zip(block.field("edits").to_pylist(), texts)
    ]
    regions = [
        _find_dirty_regions(tree, row_edits) for tree, row_edits in zip(trees, edits)
    ]
    region_texts = [
        _apply_text_edits(text, r.edits, r.start, r.end)
        for text, row_regions in zip(texts, regions)
        for r in row_regions
    ]
    prefix_sums_iter = _compute_word_prefix_sums(
        tokenizer, pa.array(region_texts, pa.string())
    )

    n_reencoded_chars = [0] * len(texts)
    for row, row_regions in enumerate(regions):
        if row_regions:
            region_prefix_sums = [next(prefix_sums_iter) for _ in row_regions]
            n_reencoded_chars[row] = sum(
                int(prefix_sums[0, -1] - prefix_sums[0, 0])
                for prefix_sums in region_prefix_sums
            )
            trees[row] = _update_tree(trees[row], row_regions, region_prefix_sums)
            texts[row] = _apply_text_edits(texts[row], edits[row], 0, len(texts[row]))

    offsets = lengths_to_offsets([2 * tree.width for tree in trees])
    nodes = np.hstack([tree.sums for tree in trees])
    tree_fields = [
        *(build_list_array(offsets, row) for row in nodes),
        pa.array(map(fingerprint_fn, texts), pa.int64()),
    ]
    return {
        "edited_text": pa.array(texts, pa.string()),
        "token_tree": pa.StructArray.from_arrays(
            tree_fields, ["chars", "tokens", "stamp"]
        ),
        "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64()),
        "n_tokens_before": pa.array(n_tokens_before, pa.int64()),
        "n_edits": pa.array(map(len, edits), pa.int64()),
        "n_reencoded_chars": pa.array(n_reencoded_chars, pa.int64()),
    }


def _load_or_build_trees(
    tokenizer: Tokenizer, block: pa.StructArray, fingerprints: Sequence[int]
) -> list[SegmentTree]:
    """Load each text's stored tree, or build a new one if it is missing or its fingerprint does not match."""
    stored_trees = [
        (
            SegmentTree(np.array([tree["chars"], tree["tokens"]], np.int32))
            if tree and tree["stamp"] == fingerprint
            else None
        )
        for tree, fingerprint in zip(block.field("tree").to_pylist(), fingerprints)
    ]
    prefix_sums_iter = _compute_word_prefix_sums(
        tokenizer, block.field("text").filter([tree is None for tree in stored_trees])
    )
    return [
        tree or SegmentTree.over(_build_leaves(next(prefix_sums_iter)))
        for tree in stored_trees
    ]


def _compute_word_prefix_sums(
    tokenizer: Tokenizer, texts: pa.StringArray
) -> Iterator[np.ndarray]:
    """For each text, yield the character and token prefix sums at its start and after each word."""
    words = split_into_words(texts)
    token_counts = [
        len(tokenizer.encode(word, add_special_tokens=False))
        for start in range(0, len(words.distinct), 2**14)
        for word in words.distinct.slice(start, 2**14).to_pylist()
    ]
    word_sizes = np.array(
        [pc.utf8_length(words.distinct).to_numpy(), token_counts], np.int32
    )
    prefix_sums = np.zeros((2, len(words.index) + 1), np.int32)
    np.cumsum(word_sizes[:, words.index], axis=1, out=prefix_sums[:, 1:])
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        yield prefix_sums[:, start : stop + 1]


def _build_leaves(prefix_sums: np.ndarray, n_leaves: int | None = None) -> np.ndarray:
    """Distribute words evenly across ``n_leaves`` leaves; the default is derived from ``WORDS_PER_LEAF``."""
    n_words = prefix_sums.shape[1] - 1
    n_leaves = n_leaves or max(-(-n_words // WORDS_PER_LEAF), 1)
    boundary_sums = prefix_sums[:, np.arange(n_leaves + 1) * n_words // n_leaves]
    return boundary_sums[:, 1:] - boundary_sums[:, :-1]


def _update_tree(
    tree: SegmentTree,
    regions: Sequence[_EditRegion],
    region_prefix_sums: Sequence[np.ndarray],
) -> SegmentTree:
    """Update the leaves of the edited regions in place, or rebuild the tree if they would grow too large."""
    within_capacity = (
        prefix_sums.shape[1] <= 4 * WORDS_PER_LEAF * (r.stop - r.first)
        for r, prefix_sums in zip(regions, region_prefix_sums)
    )
    if all(within_capacity):
        for region, prefix_sums in zip(regions, region_prefix_sums):
            tree.rewrite(
                region.first,
                region.stop,
                _build_leaves(prefix_sums, region.stop - region.first),
            )
        return tree
    old_leaves = tree.sums[:, tree.width :]
    chunks = []
    prev_stop = 0
    for region, prefix_sums in zip(regions, region_prefix_sums):
        chunks += [old_leaves[:, prev_stop : region.first], _build_leaves(prefix_sums)]
        prev_stop = region.stop
    leaves = np.hstack([*chunks, old_leaves[:, prev_stop:]])
    return SegmentTree.over(leaves[:, leaves[0] > 0])


def _find_dirty_regions(tree: SegmentTree, edits: Sequence[Edit]) -> list[_EditRegion]:
    """Return the leaf ranges to re-encode, padded so that the word boundaries at both ends remain valid."""
    regions: list[_EditRegion] = []
    for edit in edits:
        first, start, _ = tree.leaf_at(edit[0] - SPLIT_CONTEXT)
        last, _, end = tree.leaf_at(edit[1] + SPLIT_CONTEXT - 1)
        if regions and first < regions[-1].stop:
            regions[-1].stop, regions[-1].end = last + 1, end
            regions[-1].edits.append(edit)
        else:
            regions.append(_EditRegion(first, last + 1, start, end, [edit]))
    return regions


def _sort_edits(edits: Sequence[dict | None], text_length: int) -> list[Edit]:
    valid_edits = (
        edit
        for edit in edits
        if edit and edit["start"] is not None and edit["end"] is not None
    )
    sorted_edits, last_end = [], 0
    for start, end, replacement in sorted(
        {(e["start"], e["end"], e["replacement"] or "") for e in valid_edits}
    ):
        start = min(max(start, last_end), text_length)
        last_end = min(max(end, start), text_length)
        sorted_edits.append((start, last_end, replacement))
    return sorted_edits


def _apply_text_edits(text: str, edits: Sequence[Edit], start: int, end: int) -> str:
    chunks = []
    for edit_start, edit_end, replacement in edits:
        chunks += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*chunks, text[start:end]])
