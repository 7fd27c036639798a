"""Split texts into words that a tokenizer encodes independently of one another.

A word is one pre-token or a short sequence of them. It starts at a space that precedes visible text, or at a comma,
full stop or line feed that follows an ASCII letter. No pre-token crosses such a boundary, so each distinct
word in a block needs to be encoded only once. Text without any of these boundaries remains a single word.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from faultline.llm.blocks import get_bytes_and_offsets

# A word boundary depends only on the characters within this distance of it.
SPLIT_CONTEXT = 2

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE = np.isin(
    np.arange(256),
    [
        *range(0x21, 0x7F),
        *(b for b in range(0xC2, 0x100) if b not in _WHITESPACE_LEAD_BYTES),
    ],
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_DELIMITER = np.isin(np.arange(256), list(b",.\n"))

# Sample text with every kind of word boundary, used to validate a tokenizer.
PROBE_TEXT = "It's 12 o'clock,said  Ünal.\n\n  Go\non... (a,b.c) \t x  y ́ end "


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: text ``t`` is ``distinct[i]`` for ``i`` in ``index[bounds[t]:bounds[t + 1]]``."""

    distinct: pa.StringArray
    index: np.ndarray
    bounds: np.ndarray


def split_into_words(
    texts: pa.StringArray, no_split_pairs: np.ndarray | None = None
) -> EncodedWords:
    """Split non-null texts into words. Concatenating the words reproduces the original texts.

    Bytes ``x`` and ``y`` are not split apart if ``no_split_pairs[x, y]`` is true.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[:-2] |= (
        (data[:-1] == ord(" ")) & _IS_VISIBLE[data[1:]] & ~is_text_start[1:-1]
    )
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_DELIMITER[data[1:]]
    if no_split_pairs is not None:
        inner_offsets = np.flatnonzero(is_boundary & ~is_text_start)
        is_boundary[inner_offsets] = ~no_split_pairs[
            data[inner_offsets - 1], data[inner_offsets]
        ]
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled. The file only needs to exist locally.

    Raises ValueError if tokenization depends on text across word boundaries.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = PROBE_TEXT + "".join(
        f"{token.content} a " for token in tokenizer.get_added_tokens_decoder().values()
    )
    words = split_into_words(pa.array([probe]))
    word_tokens = [
        tokenizer.encode(word, add_special_tokens=False).ids
        for word in words.distinct.to_pylist()
    ]
    if [token for i in words.index for token in word_tokens[i]] != tokenizer.encode(
        probe, add_special_tokens=False
    ).ids:
        raise ValueError(
            f"{path} does not encode words independently of their neighbours"
        )
    return tokenizer
