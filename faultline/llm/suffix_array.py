"""Suffix array (by two-stage sorting) and longest common prefix (LCP) array for one shard of short texts.

The sort follows Itoh and Tanaka (1999); the LCP array follows Kärkkäinen, Manzini and Puglisi (2009).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from faultline.llm.blocks import lengths_to_offsets, get_bytes_and_offsets

_WORD_BYTES = 8
_ALPHABET_SIZE = 256

# Number of bytes compared at a time between two suffixes.
_CHUNK_SIZE = 64


class SuffixArray:
    """A generalized suffix array, with ties broken by text order. Texts must not contain the byte 0xFF.

    Texts are concatenated, with text ``t`` at ``starts[t]:ends[t]``. ``order`` holds the start offsets of the sorted
    suffixes, and ``common[i]`` is the LCP length in bytes of suffixes ``order[i]`` and ``order[i - 1]``. Suffixes never
    cross text boundaries.
    """

    def __init__(self, texts: pa.BinaryArray) -> None:
        data, offsets = get_bytes_and_offsets(texts)
        text_ids = np.arange(len(texts))
        lengths = np.diff(offsets)
        self.starts = offsets[:-1] + _WORD_BYTES * text_ids
        self.ends = self.starts + lengths
        self.size = len(data) + _WORD_BYTES * len(texts)
        self._symbols = np.zeros(self.size, np.uint8)
        self._symbols[
            np.arange(len(data)) + np.repeat(_WORD_BYTES * text_ids, lengths)
        ] = (data + 1)

        # Each text ends in a sentinel (a zero and its index), so any two suffixes differ before the next text starts.
        padded = np.pad(self._symbols, (0, _CHUNK_SIZE))
        padded[self.ends[:, None] + np.arange(_WORD_BYTES)] = (
            text_ids.astype(">u8").view(np.uint8).reshape(-1, _WORD_BYTES)
        )
        self._words = np.ndarray(self.size, ">u8", padded, strides=(1,))
        self._stretches = np.ndarray(self.size, f"V{_CHUNK_SIZE}", padded, strides=(1,))

        is_s_type = self._smaller_than_successor()
        self.order = self._induce(
            self._sort_directly(np.flatnonzero(is_s_type)), is_s_type
        )
        self.common = self._common_prefixes()

    def _smaller_than_successor(self) -> np.ndarray:
        """Flag S-type suffixes (smaller than the next suffix), based on the symbol after their leading run."""
        symbols = self._symbols
        is_s_type = np.zeros(self.size, bool)
        run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
        is_ascending = np.repeat(
            (symbols[:-1] < symbols[1:])[run_ends], np.diff(run_ends, prepend=-1)
        )
        is_s_type[: len(is_ascending)] = is_ascending
        return is_s_type & (symbols > 0)

    def _sort_directly(self, order: np.ndarray) -> np.ndarray:
        """Stage 1: sort by a few bytes at a time, resuming each tied group at the first byte where any two differ."""
        slots = np.arange(len(order))
        cursors = order.copy()
        group_ids = np.zeros(len(order), np.int64)
        while len(slots):
            bits = (64 - int(group_ids[-1]).bit_length()) // 8 * 8
            keys = self._words[cursors] >> np.uint64(64 - bits) | group_ids.view(
                np.uint64
            ) << np.uint64(bits)
            key_order = np.argsort(keys)
            keys, cursors, order[slots] = (
                keys[key_order],
                cursors[key_order],
                order[slots[key_order]],
            )
            is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
            tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
            slots = slots[tied]
            cursors = cursors[tied]
            group_ids = np.cumsum(is_boundary[tied]) - 1
            tied_with_prev = np.flatnonzero(~is_boundary[tied])
            lcp = self._shared_bytes(
                cursors[tied_with_prev - 1], cursors[tied_with_prev]
            )
            cursors += np.minimum.reduceat(
                lcp, np.flatnonzero(np.diff(group_ids[tied_with_prev], prepend=-1))
            )[group_ids]
        return order

    def _induce(self, s_suffixes: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
        """Stage 2: scan buckets in ascending order, placing each suffix's L-type (larger) predecessor in its bucket."""
        l_type_symbols = np.where(is_s_type, np.uint8(0), self._symbols)
        n_s_type = np.bincount(self._symbols[is_s_type], minlength=_ALPHABET_SIZE)
        n_l_type = np.bincount(
            l_type_symbols[l_type_symbols > 0], minlength=_ALPHABET_SIZE
        )
        bucket_offsets = lengths_to_offsets(n_l_type + n_s_type)
        order = np.empty(bucket_offsets[-1], np.int64)
        next_free = bucket_offsets[:-1].copy()
        order[np.arange(len(s_suffixes)) + np.repeat(np.cumsum(n_l_type), n_s_type)] = (
            s_suffixes
        )

        def induce_predecessors(suffixes: np.ndarray) -> None:
            buckets = l_type_symbols[suffixes - 1]
            counts = np.bincount(buckets, minlength=_ALPHABET_SIZE)
            induced = suffixes[np.argsort(buckets, kind="stable")[counts[0] :]] - 1
            counts[0] = 0
            order[
                np.arange(len(induced))
                + np.repeat(next_free - lengths_to_offsets(counts)[:-1], counts)
            ] = induced
            next_free[:] += counts

        induce_predecessors(self.ends)
        for bucket in np.flatnonzero(n_l_type + n_s_type):
            cursor = bucket_offsets[bucket]
            while cursor < next_free[bucket]:
                start, cursor = cursor, next_free[bucket]
                induce_predecessors(order[start:cursor])
            induce_predecessors(order[cursor : bucket_offsets[bucket + 1]])
        return order

    def _common_prefixes(self) -> np.ndarray:
        """Compute the LCP array.

        Adjacent suffixes preceded by the same symbol share one byte less than their predecessors, so only the
        remaining (irreducible) pairs are compared.
        """
        order = self.order
        prev_symbols = self._symbols[self.order - 1]
        irreducible = np.flatnonzero(
            (prev_symbols[1:] != prev_symbols[:-1]) | (prev_symbols[1:] == 0)
        )
        positions = order[irreducible + 1]
        lcp_ends = np.arange(self.size)
        lcp_ends[positions] = positions + self._shared_bytes(
            order[irreducible], positions
        )
        lcp_ends = np.minimum(
            np.maximum.accumulate(lcp_ends),
            np.repeat(self.ends, self.ends - self.starts + _WORD_BYTES),
        )
        return lcp_ends[order] - order

    def _shared_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.empty(len(left), np.int64)
        pending = np.arange(len(left))
        depth = 0
        while len(pending):
            chunks = self._stretches[depth:]
            differs = (
                chunks[left].view(np.uint8) != chunks[right].view(np.uint8)
            ).reshape(-1, _CHUNK_SIZE)
            first_mismatch = differs.argmax(axis=1)
            lcp[pending] = depth + first_mismatch
            equal = np.flatnonzero((first_mismatch == 0) & ~differs[:, 0])
            pending = pending[equal]
            left = left[equal]
            right = right[equal]
            depth = depth + _CHUNK_SIZE
        return lcp
