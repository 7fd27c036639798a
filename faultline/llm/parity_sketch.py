"""Text shingling and parity sketches for set similarity joins.

A sketch is an array of slots, and each shingle is XOR-ed into the slot selected by its hash. Shingles that two sets
share cancel out, so the number of differing slots is at most the size of the symmetric difference. Similar sets
therefore match in some slots (the pigeonhole principle), and a slot's index and value serve as a join key.
The number of slots depends on the size band: the size of a pair's larger set, rounded up to a power of two.

For join keys, each slot is a 64-bit word that takes the full hash, since single bits would collide too often.
For the Hamming distance of a candidate pair, each slot is one bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from faultline.llm.blocks import lengths_to_offsets

# Odd constants for hash mixing: the golden ratio and the multipliers of the SplitMix64 finalizer.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# In the band of sizes up to n, a pair can be required to share 1 + n / SPARE_KEY_DIVISOR join keys instead of one.
SPARE_KEY_DIVISOR = 16


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "percent must lie in 1..100, and a shingle needs at least one word"
            )

    def shingle_sets(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle is hashed as one."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = hashes[encoded.indices.to_numpy()[is_word]]
        offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        shingles = _hash_shingles(words, self.shingle_words)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if stop - start < self.shingle_words:
                yield _hash_shingles(words[start:stop], max(stop - start, 1))
            else:
                sorted_shingles = np.sort(
                    shingles[start : stop - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]

    def bands(self, size: int) -> range:
        """Return the size bands in which a set can match: its own and those of larger candidate sets."""
        return range(
            get_size_band(size), get_size_band(self._largest_partner(size)) + 1
        )

    def keys(self, shingles: np.ndarray, spare: bool = False) -> np.ndarray:
        """Return join keys. Matching sets share at least one, or 1 + 2**band // SPARE_KEY_DIVISOR with ``spare``.

        Prefix filter: all sets sort slots the same way, empty last. If at most d differ, one of the first d + 1 matches.
        """
        keys = []
        for band in self.bands(len(shingles)):
            n_spare_keys = 2**band // SPARE_KEY_DIVISOR
            slot_bits = max(
                (self._most_different(2**band, band) + n_spare_keys) * 7 // 5, 63
            ).bit_length()
            slots = np.zeros(2**slot_bits, np.uint64)
            np.bitwise_xor.at(
                slots, (shingles >> np.uint64(64 - slot_bits)).view(np.int64), shingles
            )
            slot_keys = _mix_hash(
                slots
                + (np.arange(len(slots), dtype=np.uint64) + np.uint64(band << 40))
                * _GOLDEN
            ) >> np.uint64(1)
            slot_keys[slots == 0] |= np.uint64(2**63)
            slot_keys.sort()
            keys.append(
                slot_keys[
                    : self._most_different(len(shingles), band)
                    + 1
                    + n_spare_keys * spare
                ]
            )
        return np.concatenate(keys)

    def _largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def _most_different(self, size: int, band: int) -> int:
        """Return the maximum size of the symmetric difference between a set and any match in this band."""
        max_match_size = min(self._largest_partner(size), 2**band)
        return (size + max_match_size) * (100 - self.percent) // (100 + self.percent)


def get_size_band(size: int) -> int:
    return (size - 1).bit_length()


def compute_parity_sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """Compute a set's one-bit sketch, packed into longs, with four slots per shingle of the band's largest set."""
    n_slots = max(4 * 2**band, 64)
    counts = np.bincount(
        (shingles % np.uint64(n_slots)).view(np.int64), minlength=n_slots
    )
    return np.packbits(counts % 2 == 1).view(np.int64)


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash that identifies a shingle set."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` consecutive words."""
    count = max(len(words) - length + 1, 0)
    hashes = np.full(count, length, np.uint64)
    for offset in range(length):
        hashes = hashes * _GOLDEN + words[offset : offset + count]
    return _mix_hash(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))
