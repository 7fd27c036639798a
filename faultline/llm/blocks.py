"""Helpers for running NumPy and Arrow code on blocks of texts, sized independently of Spark's batches."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 4 * 2**20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64


def iter_blocks(
    batches: Iterable[pa.StructArray], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.StructArray]:
    """Rebatch rows with a ``text`` field into blocks of about ``block_bytes``. Texts are never split across blocks."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.field("text")).fill_null(0).to_numpy() + _ROW_BYTES,
            dtype=np.int64,
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                block = pa.concat_arrays(pending)
                pending = []
                remaining_bytes = block_bytes
                yield block
    if pending:
        yield pa.concat_arrays(pending)
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Python workers are reused and would otherwise retain it through later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def build_block_column(
    process_blocks: Callable[
        [Iterator[pa.StructArray]], Iterator[Mapping[str, pa.Array]]
    ],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    **inputs: Column,
) -> Column:
    """Build a struct column by applying ``process_blocks`` to blocks of ``inputs`` in an Arrow UDF.

    ``inputs`` must include ``text``, and ``process_blocks`` must preserve row order.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for fields in process_blocks(iter_blocks(batches, block_bytes)):
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))
        release_memory()

    block_udf = F.arrow_udf(process_batches, schema)
    # The UDF is deterministic; the flag only stops Catalyst from duplicating the call in a downstream filter.
    return block_udf.asNondeterministic()(
        F.struct(*(column.alias(name) for name, column in inputs.items()))
    )


def get_bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their start offsets, including the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def get_segment_indices(
    offsets: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated element indices and the lengths of the segments selected by ``segment_ids``."""
    lengths = np.diff(offsets)[segment_ids]
    output_offsets = lengths_to_offsets(lengths)
    return (
        np.arange(output_offsets[-1])
        + np.repeat(offsets[segment_ids] - output_offsets[:-1], lengths),
        lengths,
    )


def sum_segments(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])
