"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text and a suffix automaton that recognises all of its substrings. An input text is
parsed greedily into the longest phrases that the automaton recognises. The phrase count, times the bits needed to
encode an offset into the reference, estimates the cross entropy, and the language that minimises it is predicted.
Texts are compared as UTF-8 bytes after lowercasing and collapsing everything between words to a single space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.blocks import (
    build_block_column,
    get_segment_positions,
    get_bytes_and_offsets,
)
from faultline.llm.columns import sanitize_text, with_struct_fields
from faultline.llm.sampling import compute_hash_cutoffs
from faultline.operators.scaling import Stages, skew_safe_join

UNDETERMINED = "und"

# Texts are parsed in chunks of this many bytes, vectorized across thousands of chunks.
CHUNK_BYTES = 1024

# Parses from different offsets converge quickly, so this many preceding bytes usually give a chunk's start state.
_WARMUP_BYTES = 128

_PASSAGE_PATTERN = r"(?s).{1,200}\S{0,40}"
_BLOCK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class SuffixAutomaton:
    """The transitions (source state, byte, target state) of a reference text's automaton. The start state is 0."""

    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    reference_bytes: int

    @classmethod
    def of(cls, reference: bytes) -> SuffixAutomaton:
        """Build the automaton in linear time using the online algorithm of Blumer et al. (1985)."""
        transitions = [{}]
        suffix_link = [-1]
        length = [0]
        last = 0
        for byte in reference:
            new_state, state = len(transitions), last
            transitions.append({})
            suffix_link.append(0)
            length.append(length[last] + 1)
            while state != -1 and byte not in transitions[state]:
                transitions[state][byte] = new_state
                state = suffix_link[state]
            if state != -1:
                next_state = suffix_link[new_state] = transitions[state][byte]
                if length[next_state] != length[state] + 1:
                    clone = len(transitions)
                    transitions.append(dict(transitions[next_state]))
                    suffix_link.append(suffix_link[next_state])
                    length.append(length[state] + 1)
                    suffix_link[next_state] = suffix_link[new_state] = clone
                    while state != -1 and transitions[state].get(byte) == next_state:
                        transitions[state][byte] = clone
                        state = suffix_link[state]
            last = new_state
        edges = [
            (src, byte, dst)
            for src, outgoing in enumerate(transitions)
            for byte, dst in outgoing.items()
        ]
        return cls(*np.array(edges, np.int32).reshape(-1, 3).T.copy(), len(reference))

    @property
    def table_shape(self) -> tuple[int, int]:
        """Transition table shape: (states + 1 idle state between phrases, known bytes + 1 for all unknown bytes)."""
        return int(self.targets.max(initial=0)) + 2, len(np.unique(self.labels)) + 1


class PhraseCounter:
    """A table-driven parser that starts a new phrase on a missing transition. Each unknown byte is its own phrase."""

    def __init__(self, automaton: SuffixAutomaton) -> None:
        sources = automaton.sources
        labels = automaton.labels
        targets = automaton.targets
        n_rows, width = automaton.table_shape
        self._columns = np.zeros(256, np.uint8)
        self._columns[np.unique(labels)] = np.arange(1, width)
        # States are encoded as row offsets. Each entry is 2 * next state, plus 1 if a new phrase begins.
        self._idle = (n_rows - 1) * width
        restart_row = np.full(width, 2 * self._idle + 1, np.int32)
        restart_row[self._columns[labels[sources == 0]]] = (
            2 * width * targets[sources == 0] + 1
        )
        self._table = np.tile(restart_row, n_rows)
        self._table[sources * width + self._columns[labels]] = 2 * width * targets
        # Encoding a phrase costs at least one byte, however short the reference is.
        self.bits_per_phrase = math.log2(automaton.reference_bytes + 256)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Count phrases per text. Each chunk is reparsed until its start state is the previous chunk's end state."""
        data, offsets = get_bytes_and_offsets(texts)
        symbols = self._columns[data]
        n_chunks = -(-np.diff(offsets) // CHUNK_BYTES)
        text_ids = np.repeat(np.arange(len(texts)), n_chunks)
        chunk_indices = get_segment_positions(n_chunks)
        starts = offsets[text_ids] + chunk_indices * CHUNK_BYTES
        lengths = np.minimum(offsets[text_ids + 1] - starts, CHUNK_BYTES)
        non_first = np.flatnonzero(chunk_indices)

        start_states = np.full(len(starts), self._idle, np.int32)
        warmups = np.full(len(non_first), _WARMUP_BYTES)
        _, start_states[non_first] = self._parse(
            symbols, starts[non_first] - warmups, warmups, start_states[non_first]
        )
        counts = np.zeros(len(starts), np.int32)
        end_states = start_states.copy()
        stale = np.arange(len(starts))
        while len(stale):
            stale = stale[np.argsort(-lengths[stale], kind="stable")]
            counts[stale], end_states[stale] = self._parse(
                symbols, starts[stale], lengths[stale], start_states[stale]
            )
            stale = non_first[start_states[non_first] != end_states[non_first - 1]]
            start_states[stale] = end_states[stale - 1]
        return np.bincount(text_ids, counts, len(texts))

    def _parse(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of phrases starting in each chunk and its end state. Expects the longest chunks first."""
        counts = np.zeros(len(starts), np.int32)
        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
        ):
            entries = self._table.take(
                states[:n_active] + symbols[step:].take(starts[:n_active])
            )
            counts[:n_active] += entries & 1
            states[:n_active] = entries >> 1
        return counts, states


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]


def fit_languages(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    max_documents: int = 2000,
    max_passages: int = 320,
    max_model_bytes: int = 2**30,
) -> LanguageModel:
    """Fit one automaton per language from rows that have a language label and at least one letter in their text.

    For each language, the ``max_documents`` texts with the lowest hashes are sampled, and from those up to
    ``max_passages`` distinct passages of about 200 characters, also by hash. Duplicates count once. Every task holds
    all automata and their tables, about 15 MB per language. Raises ValueError if this would exceed ``max_model_bytes``.
    """
    labelled_df = documents.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labelled_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).withColumn("lot", F.xxhash64("text"))
    cutoffs = compute_hash_cutoffs(labelled_df, "lang", "lot", max_documents)
    sample = skew_safe_join(labelled_df, cutoffs, ["lang"]).filter(
        F.col("lot") <= F.col("cut")
    )

    passages = sample.select(
        "lang",
        F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
            "passage"
        ),
    )
    passages = (
        passages.filter(F.col("passage").rlike(r"\p{L}"))
        .withColumn("lot", F.xxhash64("passage"))
        .distinct()
    )
    hash_window = Window.partitionBy("lang").orderBy("lot")
    training_df = passages.withColumn("place", F.row_number().over(hash_window)).filter(
        F.col("place") <= max_passages
    )

    def build_automaton(group: pa.Table) -> pa.Table:
        reference = get_bytes_and_offsets(
            normalise_texts(group.sort_by("lot")["passage"].combine_chunks())
        )[0].tobytes()
        automaton = SuffixAutomaton.of(reference)
        edges = np.stack(
            [automaton.sources, automaton.labels, automaton.targets]
        ).tobytes()
        n_bytes = len(edges) + 4 * math.prod(automaton.table_shape)
        return pa.table(
            {
                "lang": group["lang"][:1],
                "moves": [edges],
                "size": [len(reference)],
                "memory": [n_bytes],
            }
        )

    with Stages() as stages:
        schema = "lang string, moves binary, size long, memory long"
        automata = stages.materialize(
            training_df.groupBy("lang").applyInArrow(build_automaton, schema)
        )
        if (
            model_bytes := automata.agg(F.sum("memory")).first()[0] or 0
        ) > max_model_bytes:
            raise ValueError(
                f"each task would hold {model_bytes} bytes; lower max_passages or raise max_model_bytes"
            )
        automaton_rows = automata.drop("memory").collect()
    return LanguageModel(
        {
            name: SuffixAutomaton(*np.frombuffer(edges, np.int32).reshape(3, -1), size)
            for name, edges, size in sorted(automaton_rows)
        }
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Append ``lang_pred``, its ``score`` from 0 to 1, and the ``bits_per_byte`` of the full text in that language.

    The score is the predicted language's normalised weight, with each language weighted by 2 ** (-bits / 4). Ties are
    broken by language name. If the text is null or has no letters, or the model is empty, the result is "und" with
    score 0 and null bits. All rows are scored, including duplicates. Existing columns with these names are replaced.
    """

    def predict_blocks(
        blocks: Iterator[pa.StructArray],
    ) -> Iterator[dict[str, pa.Array]]:
        names = pa.array([*model.automata, UNDETERMINED])
        counters = list(map(PhraseCounter, model.automata.values()))
        for block in blocks:
            texts = normalise_texts(block.field("text"))
            is_scorable = block.field("has_letter").to_numpy(
                zero_copy_only=False
            ) & bool(model.automata)
            columns = [
                counter.count(texts) * counter.bits_per_phrase for counter in counters
            ]
            bits = np.column_stack(columns or [np.zeros(len(texts))])
            min_bits = bits.min(axis=1)
            yield {
                "lang_pred": names.take(
                    np.where(is_scorable, bits.argmin(axis=1), len(model.automata))
                ),
                "score": pa.array(
                    is_scorable / np.exp2((min_bits[:, None] - bits) / 4).sum(axis=1)
                ),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                    mask=~is_scorable,
                ),
            }

    schema = "lang_pred string, score double, bits_per_byte double"
    text = sanitize_text(text_col)
    return with_struct_fields(
        documents,
        build_block_column(
            predict_blocks,
            schema,
            _BLOCK_BYTES,
            text=text,
            has_letter=text.rlike(r"\p{L}"),
        ),
    )


def normalise_texts(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase each text and keep only its words, with a single space before, between and after them."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    return pc.replace_substring_regex(padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " ")
