"""Integer matrices in compressed sparse row (CSR) format, with matrix multiplication for token alignment."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from faultline.llm.blocks import get_segment_indices, lengths_to_offsets, sum_segments


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``r`` holds ``values[i]`` in column ``columns[i]`` for ``i`` in ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    @classmethod
    def of_ranges(cls, offsets: np.ndarray) -> SparseRows:
        """Build the incidence matrix whose row ``r`` has ones in columns ``offsets[r]:offsets[r + 1]``."""
        size = int(offsets[-1])
        return cls(offsets, np.arange(size), np.ones(size, np.int32), size)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def transposed(self) -> SparseRows:
        column_order = np.argsort(self.columns, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(self.columns, minlength=self.n_columns)
        )
        return SparseRows(
            offsets,
            self.rows[column_order],
            self.values[column_order],
            len(self.offsets) - 1,
        )

    def __matmul__(self, other: SparseRows) -> SparseRows:
        """Multiply using Gustavson's algorithm: each output row is a weighted sum of rows of ``other``."""
        entry_indices, lengths = get_segment_indices(other.offsets, self.columns)
        flat_indices = (
            np.repeat(self.rows * other.n_columns, lengths)
            + other.columns[entry_indices]
        )
        sort_order = np.argsort(flat_indices, kind="stable")
        terms = (np.repeat(self.values, lengths) * other.values[entry_indices])[
            sort_order
        ]
        group_starts = np.flatnonzero(np.diff(flat_indices[sort_order], prepend=-1))
        rows, columns = np.divmod(
            flat_indices[sort_order[group_starts]], other.n_columns
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(self.offsets) - 1))
        return SparseRows(
            offsets,
            columns,
            sum_segments(np.append(group_starts, len(terms)), terms),
            other.n_columns,
        )
