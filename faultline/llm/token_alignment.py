"""Align the tokens that two tokenizers produce for the same texts, e.g. for cross-tokenizer distillation.

A is a byte-level BPE from the tokenizers library, B a SentencePiece BPE. Each tokenization is a sparse token-by-byte
matrix, so A @ B.T links overlapping tokens. A *group* ends wherever two linked tokens share an end offset; the product
of the token-by-group matrices links all tokens in the same group.

Texts are split into words at boundaries that no token of either tokenizer can span, and each distinct word in a block
is encoded and aligned once. No text is shuffled.
"""

from __future__ import annotations

import codecs
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from faultline.llm.blocks import (
    build_block_column,
    iter_blocks,
    build_list_array,
    get_segment_indices,
    lengths_to_offsets,
    sum_segments,
    get_bytes_and_offsets,
)
from faultline.llm.columns import sanitize_text, with_struct_fields
from faultline.llm.sparse import SparseRows
from faultline.llm.words import PROBE_TEXT, split_into_words, read_tokenizer

BLOCK_BYTES = 4 * 2**20

_LINKS_TYPE = "array<struct<a: int, b: int>>"

# Output columns that ``align`` can add. A link identifies its two tokens by their indices in a_ids and b_ids.
FIELDS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlap_links": _LINKS_TYPE,
    "overlap_bytes": "array<int>",
    "group_links": _LINKS_TYPE,
    "end_links": _LINKS_TYPE,
    "groups": "string",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
}
_SCORE_FIELDS = {"n_best": "long", "count_sum": "long"}

# Serialized protobuf ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that setting.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"

# In a byte-level vocabulary, printable Latin-1 bytes map to themselves, and these bytes map to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)

# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"


@dataclass(frozen=True)
class TokenizerPair:
    """Two serialized tokenizers that are shipped to the executors, so only the driver needs their files."""

    byte_level: str
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str, sentencepiece_path: str) -> TokenizerPair:
        """Load both tokenizers. Raises ValueError if either encodes words differently in context and in isolation."""
        pair = cls(
            read_tokenizer(byte_level_path).to_str(),
            Path(sentencepiece_path).read_bytes(),
        )
        per_word_ids = (
            _Aligner(pair).align(pa.array([f" {PROBE_TEXT}"])).b_ids[0].as_py()
        )
        if per_word_ids != SentencePieceProcessor(model_proto=pair.pieces).encode(
            PROBE_TEXT
        ):
            raise ValueError(
                f"{sentencepiece_path} does not encode words independently of their neighbours"
            )
        return pair


def align(
    docs: DataFrame,
    pair: TokenizerPair,
    fields: Sequence[str] = tuple(FIELDS),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Align each ``text``, prefixed with a space, and add the requested ``FIELDS``, replacing same-named columns.

    ``overlap_links`` pairs tokens that share bytes, with the overlap sizes in ``overlap_bytes``. ``end_links`` pairs
    tokens with the same end offset (``n_links`` in total), and ``group_links`` pairs tokens in the same group.
    ``groups`` has the format ``a1,a2|b1;a3|b2,b3``. Given ``counts`` from :func:`count_links`, ``count_sum`` sums the
    counts of the end links' id pairs, and ``n_best`` is the number of end links with the highest count for their B id,
    including ties. Unknown pairs count as 0.

    Special token strings are treated as plain text. A text that is null, empty or does not round-trip through both
    tokenizers has no tokens and yields zeros, empty lists and ''. Texts are never truncated, duplicate rows are
    preserved, and empty input returns no rows.
    """
    output_types = {name: FIELDS[name] for name in fields} | (
        {} if counts is None else _SCORE_FIELDS
    )
    link_counts = (
        None
        if counts is None
        else _collect_link_counts(counts, _Aligner(pair).max_id_pairs)
    )

    def align_blocks(blocks: Iterator[pa.StructArray]) -> Iterator[dict[str, pa.Array]]:
        aligner = _Aligner(pair, link_counts)
        for block in blocks:
            alignment = aligner.align(block.field("text"))
            yield {name: pa.array(getattr(alignment, name)) for name in output_types}

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    return with_struct_fields(
        docs,
        build_block_column(
            align_blocks, schema, BLOCK_BYTES, text=_text_with_leading_space()
        ),
    )


def count_links(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Count how often each pair of tokens shares an end offset, returning (a_id, b_id, count, is_best).

    ``is_best`` flags the pairs with the highest count for their B id. Texts are handled as in :func:`align`, and rows
    are not deduplicated. When two tokens share an end offset, one is a suffix of the other, so the vocabularies bound
    the output row count regardless of corpus size.
    """

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(pair)
        for block in iter_blocks(
            (batch.to_struct_array() for batch in batches), BLOCK_BYTES
        ):
            yield from aligner.align(block.field("text")).id_pairs().to_batches()

    partial_counts = docs.select(_text_with_leading_space().alias("text")).mapInArrow(
        count_partition_links, "a_id int, b_id int, count long"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def _text_with_leading_space() -> Column:
    return F.when(
        F.col("text") != "", F.concat(F.lit(" "), sanitize_text("text"))
    ).otherwise("")


def _collect_link_counts(counts: DataFrame, max_rows: int) -> pa.RecordBatch:
    table = (
        counts.select("a_id", "b_id", "count", "is_best").limit(max_rows + 1).toArrow()
    )
    if len(table) > max_rows:
        raise ValueError("these are not the link counts of this pair of tokenizers")
    a_ids, b_ids, totals, is_best = (
        column.to_numpy().astype(np.int64) for column in table.columns
    )
    return pa.record_batch(
        {"key": _pack_pair_keys(a_ids, b_ids), "count": totals, "is_best": is_best}
    )


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


@dataclass(frozen=True)
class _WordTokens:
    """One tokenizer's output for a batch of words: word ``w`` has the tokens ``ids[offsets[w]:offsets[w + 1]]``."""

    offsets: np.ndarray
    ids: np.ndarray
    spellings: pa.BinaryArray

    @cached_property
    def borders(self) -> np.ndarray:
        """Byte offset of each token in the concatenated words, followed by the end offset of the last token."""
        return lengths_to_offsets(pc.binary_length(self.spellings).to_numpy()[self.ids])

    def spell(self, words: pa.StringArray) -> np.ndarray:
        """Return a mask of the words whose tokens decode to exactly the original bytes."""
        decoded = pc.binary_join(
            build_list_array(self.offsets, self.spellings.take(self.ids)), b""
        )
        return pc.equal(decoded, words.cast(pa.binary())).to_numpy(zero_copy_only=False)

    def only(self, wanted: np.ndarray) -> _WordTokens:
        lengths = np.diff(self.offsets)
        return _WordTokens(
            lengths_to_offsets(lengths * wanted),
            self.ids[np.repeat(wanted, lengths)],
            self.spellings,
        )


class _Aligner:
    """Aligns blocks of texts, loading both tokenizers once per task and caching the tokens of the first words seen."""

    remembered_bytes = 4 * 2**20

    def __init__(
        self, pair: TokenizerPair, counts: pa.RecordBatch | None = None
    ) -> None:
        self._byte_level = Tokenizer.from_str(pair.byte_level)
        self._counts = counts
        self._byte_level.encode_special_tokens = True
        self._keeps_plain_words = _keeps_plain_words(self._byte_level)
        self._pieces = SentencePieceProcessor(
            model_proto=pair.pieces + _NO_LEADING_SPACE
        )
        self._spellings = {
            "a": _decode_byte_level_vocab(self._byte_level),
            "b": _decode_sentencepiece_vocab(self._pieces),
        }
        self._bridged = _build_byte_pair_mask(self._spellings["b"])
        self._known = self._encoded(pa.array([], pa.string()))

    @property
    def max_id_pairs(self) -> int:
        """Upper bound on the number of distinct end link id pairs.

        A token has one suffix per byte, and a byte string has at most two ids: a piece and a byte fallback.
        """
        return 2 * sum(
            len(get_bytes_and_offsets(vocab)[0]) for vocab in self._spellings.values()
        )

    def align(self, texts: pa.StringArray) -> _BlockAlignment:
        words = split_into_words(texts, self._bridged)
        cache_indices = (
            pc.index_in(words.distinct, self._known["word"]).fill_null(-1).to_numpy()
        )
        is_cache_miss = cache_indices < 0
        updated_cache = pa.concat_batches(
            [self._known, self._encoded(words.distinct.filter(is_cache_miss))]
        )
        encoded = updated_cache.take(
            np.where(
                is_cache_miss,
                len(self._known) + np.cumsum(is_cache_miss) - 1,
                cache_indices,
            )
        )
        if (
            len(get_bytes_and_offsets(updated_cache["word"])[0])
            <= self.remembered_bytes
        ):
            self._known = updated_cache
        a, b = (
            _WordTokens(
                encoded[side].offsets.to_numpy(), encoded[side].values.to_numpy(), vocab
            )
            for side, vocab in self._spellings.items()
        )
        is_lossless = a.spell(words.distinct) & b.spell(words.distinct)
        is_valid_text = sum_segments(words.bounds, ~is_lossless[words.index]) == 0
        n_words = np.diff(words.bounds)
        index = words.index[np.repeat(is_valid_text, n_words)]
        bounds = lengths_to_offsets(n_words * is_valid_text)
        return _BlockAlignment(
            a.only(is_lossless), b.only(is_lossless), index, bounds, self._counts
        )

    def _encoded(self, words: pa.StringArray) -> pa.RecordBatch:
        """Encode words with both tokenizers. Single pre-tokens go directly to A's BPE model, which is twice as fast."""
        bpe_tokenize = self._byte_level.model.tokenize
        encode = self._byte_level.encode

        def encode_byte_level(word: str, is_plain: bool) -> list[int]:
            if is_plain and self._keeps_plain_words:
                return [
                    token.id
                    for token in bpe_tokenize(
                        codecs.charmap_decode(word.encode(), None, _BYTE_CHARACTERS)[0]
                    )
                ]
            return encode(word, add_special_tokens=False).ids

        word_list = words.to_numpy(zero_copy_only=False).tolist()
        a_ids = _to_id_list_array(
            map(
                encode_byte_level,
                word_list,
                pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
                    zero_copy_only=False
                ),
            )
        )
        return pa.record_batch(
            {
                "word": words,
                "a": a_ids,
                "b": _to_id_list_array(self._pieces.encode(word_list, num_threads=1)),
            }
        )


class _BlockAlignment:
    """Token alignment of a block's distinct words, used to build the output fields for each text.

    Text ``t`` consists of the words ``index[bounds[t]:bounds[t + 1]]``.
    """

    def __init__(
        self,
        a: _WordTokens,
        b: _WordTokens,
        index: np.ndarray,
        bounds: np.ndarray,
        counts: pa.RecordBatch | None,
    ) -> None:
        self._a = a
        self._b = b
        self._index = index
        self._bounds = bounds
        self._counts = counts
        self._overlaps = (
            SparseRows.of_ranges(a.borders)
            @ SparseRows.of_ranges(b.borders).transposed()
        )
        rows = self._overlaps.rows
        columns = self._overlaps.columns
        is_end_link = a.borders[rows + 1] == b.borders[columns + 1]
        self._last_a = rows[is_end_link]
        self._last_b = columns[is_end_link]
        self._groups_a, self._groups_b = np.append(0, self._last_a + 1), np.append(
            0, self._last_b + 1
        )
        self._word_groups = np.searchsorted(self._last_a, a.offsets)

    @property
    def a_ids(self) -> pa.ListArray:
        return self._per_text(self._a.offsets, lambda indices, _: self._a.ids[indices])

    @property
    def b_ids(self) -> pa.ListArray:
        return self._per_text(self._b.offsets, lambda indices, _: self._b.ids[indices])

    @property
    def overlap_links(self) -> pa.ListArray:
        return self._links(self._overlaps.rows, self._overlaps.columns)

    @property
    def overlap_bytes(self) -> pa.ListArray:
        overlap_sizes = self._overlaps.values.astype(np.int32)
        return self._per_text(
            self._overlaps.offsets[self._a.offsets],
            lambda indices, _: overlap_sizes[indices],
        )

    @property
    def group_links(self) -> pa.ListArray:
        same_group = SparseRows.of_ranges(
            self._groups_a
        ).transposed() @ SparseRows.of_ranges(self._groups_b)
        return self._links(same_group.rows, same_group.columns)

    @property
    def end_links(self) -> pa.ListArray:
        return self._links(self._last_a, self._last_b)

    @property
    def groups(self) -> pa.StringArray:
        id_strings = [
            pc.binary_join(
                build_list_array(group_offsets, pa.array(tokens.ids).cast(pa.string())),
                ",",
            )
            for tokens, group_offsets in (
                (self._a, self._groups_a),
                (self._b, self._groups_b),
            )
        ]
        groups_by_word = pc.binary_join(
            build_list_array(
                self._word_groups, pc.binary_join_element_wise(*id_strings, "|")
            ),
            ";",
        )
        return pc.binary_join(
            build_list_array(self._bounds, groups_by_word.take(self._index)), ";"
        )

    @property
    def n_a(self) -> np.ndarray:
        return self._summed(np.diff(self._a.offsets))

    @property
    def n_b(self) -> np.ndarray:
        return self._summed(np.diff(self._b.offsets))

    @cached_property
    def n_groups(self) -> np.ndarray:
        return self._summed(np.diff(self._word_groups))

    @property
    def n_links(self) -> np.ndarray:
        """Number of end links per text. Tokens are never empty, so each group has exactly one."""
        return self.n_groups

    @property
    def n_best(self) -> np.ndarray:
        return self._rated("is_best")

    @property
    def count_sum(self) -> np.ndarray:
        return self._rated("count")

    def id_pairs(self) -> pa.Table:
        """Aggregate the end links of all texts into (a_id, b_id, count)."""
        occurrences = np.repeat(
            np.bincount(self._index, minlength=len(self._word_groups) - 1),
            np.diff(self._word_groups),
        )
        links = pa.table(
            {
                "a_id": self._a.ids[self._last_a],
                "b_id": self._b.ids[self._last_b],
                "uses": occurrences,
            }
        )
        pair_counts = (
            links.filter(occurrences > 0)
            .group_by(["a_id", "b_id"], use_threads=False)
            .aggregate([("uses", "sum")])
        )
        return pair_counts.select(["a_id", "b_id", "uses_sum"]).rename_columns(
            ["a_id", "b_id", "count"]
        )

    @cached_property
    def _count_rows(self) -> pa.Array:
        keys = _pack_pair_keys(self._a.ids[self._last_a], self._b.ids[self._last_b])
        return pc.index_in(keys, self._counts["key"])

    def _rated(self, column: str) -> np.ndarray:
        link_values = (
            self._counts[column].take(self._count_rows).fill_null(0).to_numpy()
        )
        return self._summed(sum_segments(self._word_groups, link_values))

    def _summed(self, word_values: np.ndarray) -> np.ndarray:
        return sum_segments(self._bounds, word_values[self._index])

    def _per_text(
        self,
        offsets: np.ndarray,
        values: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.ListArray:
        """Concatenate the per-word lists of each text. ``values`` receives the element indices and list lengths."""
        indices, lengths = get_segment_indices(offsets, self._index)
        return build_list_array(
            lengths_to_offsets(lengths)[self._bounds], values(indices, lengths)
        )

    def _links(self, a_indices: np.ndarray, b_indices: np.ndarray) -> pa.ListArray:
        def build_link_structs(
            link_indices: np.ndarray, lengths: np.ndarray
        ) -> pa.StructArray:
            endpoints = []
            for tokens, token_indices in ((self._a, a_indices), (self._b, b_indices)):
                offsets_in_block = lengths_to_offsets(
                    np.diff(tokens.offsets)[self._index]
                )
                offsets_in_text = offsets_in_block[:-1] - np.repeat(
                    offsets_in_block[self._bounds[:-1]], np.diff(self._bounds)
                )
                endpoints.append(
                    (
                        token_indices[link_indices]
                        + np.repeat(
                            offsets_in_text - tokens.offsets[self._index], lengths
                        )
                    ).astype(np.int32)
                )
            return pa.StructArray.from_arrays(endpoints, ["a", "b"])

        return self._per_text(
            np.searchsorted(a_indices, self._a.offsets), build_link_structs
        )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    id_lists = list(id_lists)
    ids = np.fromiter(itertools.chain.from_iterable(id_lists), np.int32)
    return build_list_array(
        lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64)), ids
    )


def _keeps_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether plain words are guaranteed to reach the BPE model without being modified or split."""
    all_added_are_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_plain_byte_level = (
        isinstance(tokenizer.pre_tokenizer, ByteLevel)
        and not tokenizer.pre_tokenizer.add_prefix_space
    )
    return (
        tokenizer.normalizer is None and is_plain_byte_level and all_added_are_special
    )


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return the raw bytes of each token, indexed by token id."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return pa.array(
        [
            token.translate(char_to_byte).encode("latin-1", "replace")
            for token in tokens
        ],
        pa.binary(),
    )


def _decode_sentencepiece_vocab(pieces: SentencePieceProcessor) -> pa.BinaryArray:
    def decode_token(token_id: int) -> bytes:
        piece = pieces.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if pieces.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return pa.array(
        [decode_token(token_id) for token_id in range(pieces.vocab_size())], pa.binary()
    )


def _build_byte_pair_mask(vocab: pa.BinaryArray) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that are adjacent in at least one token."""
    data, offsets = get_bytes_and_offsets(vocab)
    non_start_indices = np.setdiff1d(np.arange(len(data)), offsets)
    mask = np.zeros((256, 256), bool)
    mask[data[non_start_indices - 1], data[non_start_indices]] = True
    return mask
