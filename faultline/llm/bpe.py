"""Vectorized byte-pair encoding (BPE) using an inverted index from symbol pairs to their positions.

The distinct pre-tokens in a block of text are stored as a single linked list of symbols. Merges are applied in
rank order to all occurrences of a pair at once, and only the adjacent pairs are reindexed.
Normalization and pre-tokenization are delegated to the tokenizers library, as configured in the tokenizer file.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultline.llm.blocks import (
    build_block_column,
    build_list_array,
    lengths_to_offsets,
)
from faultline.llm.columns import sanitize_text, with_struct_fields
from faultline.llm.words import split_into_words, read_tokenizer

# Each block builds one pair index. Larger blocks have fewer distinct words per byte but use more memory.
INDEX_BYTES = 8 * 2**20

_WORDS_PER_BATCH = 2**17
_NONE = -1


def encode(
    documents_df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text in full and append ``token_ids`` and ``n_tokens``, plus ``decoded_text`` if ``round_trip``.

    Token IDs match the tokenizers library with ``add_special_tokens=False``; special tokens that appear literally
    in a text map to their own IDs. Null or empty text produces no tokens. Duplicate rows are preserved, and the
    new columns overwrite existing columns of the same name. The tokenizer file must contain a byte-level BPE model.
    """
    vocabulary = Vocabulary.read(tokenizer_path)

    def encode_blocks(
        blocks: Iterator[pa.StructArray],
    ) -> Iterator[dict[str, pa.Array]]:
        for block in blocks:
            for ids in vocabulary.encode(block.field("text")):
                fields = {
                    "token_ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                }
                yield fields | (
                    {"decoded_text": vocabulary.spelling.decode(ids)}
                    if round_trip
                    else {}
                )

    schema = "token_ids array<int>, n_tokens long" + (
        ", decoded_text string" if round_trip else ""
    )
    return with_struct_fields(
        documents_df,
        build_block_column(
            encode_blocks, schema, INDEX_BYTES, text=sanitize_text(text_col)
        ),
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Append ``decoded_text``, matching the tokenizers library with ``skip_special_tokens=False``.

    A null array decodes to an empty string. Null and unknown token IDs are skipped.
    """
    decode_table = Vocabulary.read(tokenizer_path).spelling
    decode_udf = F.arrow_udf(decode_table.decode, "string")
    return with_struct_fields(
        encoded_df,
        F.struct(
            decode_udf(F.coalesce(token_ids_col, F.array())).alias("decoded_text")
        ),
    )


@dataclass(frozen=True)
class Merges:
    """BPE merge rules. The rule at rank ``r`` replaces the pair ``left[r]``, ``right[r]`` with ``joined[r]``."""

    left: np.ndarray
    right: np.ndarray
    joined: np.ndarray

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply the merges to each non-empty sequence of ``symbols`` delimited by ``offsets`` and return token IDs."""
        index = _PairIndex(self, symbols, offsets)
        while index.active:
            index.merge_lowest_rank()
        has_symbol = index.symbols[:-1] != _NONE
        return build_list_array(
            lengths_to_offsets(has_symbol)[offsets], index.symbols[:-1][has_symbol]
        )


class _PairIndex:
    """Doubly linked symbol sequences, with an index from each merge rank to its pair's candidate start positions."""

    def __init__(
        self, merges: Merges, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.merges = merges
        keys = _pack_pair_keys(merges.left, merges.right)
        self.ranks = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.ranks]
        # A trailing sentinel node marks the boundaries of every sequence.
        self.symbols = np.append(symbols, _NONE).astype(np.int32)
        self.after = np.arange(1, len(symbols) + 2, dtype=np.int32)
        self.before = self.after - 2
        self.after[offsets[1:] - 1] = self.after[-1] = self.before[offsets[:-1]] = _NONE
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, len(symbols), 2**18):
            self._record(
                np.arange(start, min(start + 2**18, len(symbols)), dtype=np.int32)
            )

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active)
        left = self.merges.left[rank]
        right = self.merges.right[rank]
        left_pos = np.concatenate(self.positions.pop(rank))
        # Filter out stale entries: they stay in the index when an adjacent pair is merged first.
        left_pos = left_pos[
            (self.symbols[left_pos] == left)
            & (self.symbols[self.after[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            left_pos = self._without_overlaps(np.sort(left_pos))
        right_pos = self.after[left_pos]
        self.symbols[left_pos], self.symbols[right_pos] = (
            self.merges.joined[rank],
            _NONE,
        )
        self.after[left_pos] = self.after[right_pos]
        self.before[self.after[left_pos]] = left_pos
        prev_pos = self.before[left_pos]
        self._record(
            np.concatenate(
                [left_pos, prev_pos[self.symbols[prev_pos] != self.merges.joined[rank]]]
            )
        )

    def _without_overlaps(self, left_pos: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. Runs of identical symbols merge left to right, so keep every other pair."""
        indices = np.arange(len(left_pos))
        is_run_start = np.append(True, self.after[left_pos[:-1]] != left_pos[1:])
        return left_pos[
            (indices - np.maximum.accumulate(np.where(is_run_start, indices, 0))) % 2
            == 0
        ]

    def _record(self, left_pos: np.ndarray) -> None:
        keys = _pack_pair_keys(
            self.symbols[left_pos], self.symbols[self.after[left_pos]]
        )
        key_indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        is_mergeable = self.keys[key_indices] == keys
        left_pos = left_pos[is_mergeable]
        ranks = self.ranks[key_indices[is_mergeable]]
        if not len(ranks):
            return
        order = np.argsort(ranks)
        left_pos, ranks = left_pos[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(left_pos[start:stop])


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


@dataclass(frozen=True)
class DecodeTable:
    """Lookup table from token ID to bytes, with the separator used to join tokens."""

    pieces: pa.BinaryArray
    separator: bytes

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(_NONE).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.pieces))
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(token_ids.value_lengths().to_numpy())
        ]
        text_bytes = pc.binary_join(
            build_list_array(offsets, self.pieces.take(ids[is_valid])),
            pa.scalar(self.separator),
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE model.

    ``inner`` and ``final`` map a character's code point to its token ID at non-final and final positions in a
    pre-token, respectively. ``splitter`` provides only the tokenizer file's normalizer and pre-tokenizer.
    """

    splitter: Tokenizer
    special: dict[str, int]
    inner: np.ndarray
    final: np.ndarray
    merges: Merges
    spelling: DecodeTable

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a Hugging Face tokenizers file. Raise ValueError if it uses unsupported features."""
        config = json.loads(read_tokenizer(path).to_str())
        _check_supported(config)
        model = config["model"]
        char_to_byte = _build_byte_alphabet()
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        inner_ids, final_ids = np.full((2, ord(max(char_to_byte)) + 1), _NONE, np.int32)
        for char in char_to_byte:
            inner_ids[ord(char)], final_ids[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )
        merges = Merges(
            *np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]],
                np.int32,
            ).T
        )

        token_bytes = [b""] * (max((vocab | special_tokens).values()) + 1)
        for token, token_id in (vocab | special_tokens).items():
            is_byte_level = config["decoder"] and all(
                char in char_to_byte for char in token
            )
            token_bytes[token_id] = (
                bytes(char_to_byte[char] for char in token)
                if is_byte_level
                else token.encode()
            )
        decode_table = DecodeTable(
            pa.array(token_bytes, pa.binary()), b"" if config["decoder"] else b" "
        )
        splitter_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        return cls(
            Tokenizer.from_str(json.dumps(splitter_config)),
            special_tokens,
            inner_ids,
            final_ids,
            merges,
            decode_table,
        )

    def encode(self, texts: pa.StringArray) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text in input order, in batches sized by word count."""
        words = split_into_words(texts)
        word_token_ids = self._encode_words(words.distinct)
        start = 0
        while start < len(texts):
            stop = min(
                int(
                    np.searchsorted(
                        words.bounds, words.bounds[start] + _WORDS_PER_BATCH
                    )
                ),
                len(texts),
            )
            offsets = words.bounds[start : stop + 1]
            yield _concat_lists(
                word_token_ids.take(words.index[offsets[0] : offsets[-1]]),
                offsets - offsets[0],
            )
            start = stop

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        word_pre_tokens = pa.concat_arrays(
            [
                self._pre_tokens(words.slice(start, 2**14).to_pylist())
                for start in range(0, len(words) + 1, 2**14)
            ]
        )
        pre_tokens = word_pre_tokens.flatten().dictionary_encode()
        # Nulls are placeholders for special tokens, whose IDs follow the merged pre-tokens in order of occurrence.
        special_ids = [[self.special[token]] for token in self._special_tokens(words)]
        indices = pre_tokens.indices.fill_null(_NONE).to_numpy().copy()
        indices[indices == _NONE] = len(pre_tokens.dictionary) + np.arange(
            len(special_ids)
        )
        ids = pa.concat_arrays(
            [
                self._merge(pre_tokens.dictionary),
                pa.array(special_ids, pa.list_(pa.int32())),
            ]
        )
        return _concat_lists(ids.take(indices), word_pre_tokens.offsets.to_numpy())

    def _pre_tokens(self, words: list[str]) -> pa.ListArray:
        normalize = (
            self.splitter.normalizer.normalize_str if self.splitter.normalizer else str
        )
        split = self.splitter.pre_tokenizer.pre_tokenize_str
        special_pattern = self._special_pattern()

        def pre_tokenize(word: str) -> list[str | None]:
            first_segment, *other_segments = special_pattern.split(word)
            tokens = [token for token, _ in split(normalize(first_segment))]
            for segment in other_segments:
                tokens += [None, *(token for token, _ in split(normalize(segment)))]
            return tokens

        return pa.array([pre_tokenize(word) for word in words], pa.list_(pa.string()))

    def _special_tokens(self, words: pa.StringArray) -> list[str]:
        pattern = self._special_pattern()
        matching_words = (
            words.filter(pc.match_substring_regex(words, pattern.pattern))
            if self.special
            else words[:0]
        )
        return [
            token
            for word in matching_words.to_pylist()
            for token in pattern.findall(word)
        ]

    def _special_pattern(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            or "(?!)"
        )

    def _merge(self, pre_tokens: pa.StringArray) -> pa.ListArray:
        offsets = lengths_to_offsets(pc.utf8_length(pre_tokens).to_numpy())
        concatenated = pc.binary_join(
            build_list_array([0, len(pre_tokens)], pre_tokens), ""
        )[0].as_py()
        code_points = np.frombuffer(concatenated.encode("utf-16-le"), np.uint16)
        symbols = self.inner[code_points]
        symbols[offsets[1:] - 1] = self.final[code_points[offsets[1:] - 1]]
        return self.merges.apply(symbols, offsets)


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return build_list_array(lists.offsets.to_numpy()[offsets], lists.values)


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    other_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(other_bytes)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("only byte-level BPE models are supported")
    if any(
        model[option]
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        raise ValueError(
            "dropout, subword prefixes and ignore_merges are not supported"
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError("only the ByteLevel decoder, or none, is supported")
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        raise ValueError("added tokens must match as they are written")
    rank_by_token = {
        left + right: rank for rank, (left, right) in enumerate(model["merges"])
    }
    is_ordered = all(
        rank_by_token.get(symbol, _NONE) < rank
        for rank, pair in enumerate(model["merges"])
        for symbol in pair
    )
    if not is_ordered or not 0 < len(rank_by_token) == len(model["merges"]):
        raise ValueError("each merge must make a new token out of earlier ones")
