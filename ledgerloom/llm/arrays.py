"""NumPy utilities for hashing, ragged ranges and sparse matrices."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple, TypeVar

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB

UINT64_MASK = 2**64 - 1

Unsigned = TypeVar("Unsigned", np.ndarray, int)


def mix64(values: Unsigned) -> Unsigned:
    """Apply a bijective hash to unsigned 64-bit values. Every output bit depends on every input bit."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIER_1 & UINT64_MASK
    values = (values ^ values >> 27) * _MIX_MULTIPLIER_2 & UINT64_MASK
    return values ^ values >> 31


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to bucket indices below `2 ** bits` using their most significant bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def ragged_range(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every index pair (i, j) with `0 <= j < lengths[i]`, in order, as two arrays."""
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    return row_ids, np.arange(len(row_ids)) - (np.cumsum(lengths) - lengths)[row_ids]


def sum_by(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum `values` within each of `num_groups` groups."""
    return np.bincount(group_ids, values, num_groups).astype(float, copy=False)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


class SparseRows(NamedTuple):
    """A sparse matrix with `height` rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return sum_by(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        return sum_by(self.columns, self.values * weights[self.rows], width)


def build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, bits: int
) -> SparseRows:
    """Build a sparse matrix of (row, column) pair counts. Column indices must be below `2 ** bits`."""
    dtype = np.int32 if (height + 1) << bits < 1 << 31 else np.int64
    flat_indices, counts = np.unique(
        rows.astype(dtype) << bits | columns.astype(dtype), return_counts=True
    )
    return SparseRows(
        flat_indices >> bits, flat_indices & ((1 << bits) - 1), counts, height
    )


def sum_count_matrices(matrices: Sequence[SparseRows], bits: int) -> SparseRows:
    """Sum one or more matrices of the same shape produced by `build_count_matrix`."""
    if len(matrices) == 1:
        return matrices[0]
    flat_indices = np.concatenate(
        [matrix.rows << bits | matrix.columns for matrix in matrices]
    )
    flat_indices, inverse = np.unique(flat_indices, return_inverse=True)
    sums = sum_by(
        inverse,
        np.concatenate([matrix.values for matrix in matrices]),
        len(flat_indices),
    )
    return SparseRows(
        flat_indices >> bits, flat_indices & ((1 << bits) - 1), sums, matrices[0].height
    )


def stack_rows(matrices: Iterable[SparseRows]) -> SparseRows:
    """Stack sparse matrices vertically."""
    rows = [np.zeros(0, np.int32)]
    columns = [np.zeros(0, np.int32)]
    values = [np.zeros(0, np.float32)]
    height = 0
    for matrix in matrices:
        rows.append(matrix.rows + height)
        columns.append(matrix.columns)
        values.append(matrix.values.astype(np.float32))
        height += matrix.height
    return SparseRows(
        np.concatenate(rows), np.concatenate(columns), np.concatenate(values), height
    )
