"""NumPy kernels for the few steps that process hundreds of values per row.

Spark interprets array lambdas element by element, so dense vector arithmetic runs on Arrow
batches instead. The module is pickled by value, so executors do not need it installed.
"""

import sys
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE_VALUES = 1 << 17
_MIN_SLICE_ROWS = 8
_GROUPS_PER_CHUNK = 256


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], rows: pa.Array, width: int
) -> pa.Array:
    """Apply a function to row slices sized to fit in the CPU cache, given ``width`` values per row."""
    slice_size = max(_MIN_SLICE_ROWS, _SLICE_VALUES // max(width, 1))
    return pa.concat_arrays(
        [
            func(rows.slice(start, slice_size))
            for start in range(0, len(rows) or 1, slice_size)
        ]
    )


def to_matrix(vectors: pa.ListArray | pa.BinaryArray, width: int) -> np.ndarray:
    """Convert a list or ``to_packed`` column to a ``rows x width`` matrix, with NaN for null and missing elements."""
    if vectors.type in (pa.binary(), pa.large_binary()):
        packed = vectors.cast(pa.binary())
        start = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset]
        return np.frombuffer(
            packed.buffers()[2], "<f4", len(packed) * width, start
        ).reshape(len(packed), width)
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    if (lengths > width).any():
        column_indices = np.arange(len(values)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        values = values[column_indices < width]
    matrix = np.full((len(vectors), width), np.nan, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix to a binary column, packing each row into one float32 buffer."""
    values = np.ascontiguousarray(matrix, "<f4")
    offsets = pa.array(
        np.arange(len(values) + 1) * values.shape[1] * values.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def filled(matrix: np.ndarray, fill_value: np.ndarray | float) -> np.ndarray:
    """Return the matrix as float64, with NaN and infinities replaced by ``fill_value``."""
    return np.where(np.isfinite(matrix), matrix, np.asarray(fill_value, np.float64))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm; zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def sum_rows_by_group(
    matrix: np.ndarray, groups: np.ndarray, row_indices: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the matrix rows selected by ``row_indices`` per group; ``groups`` must be sorted ascending.

    For each chunk of a few hundred groups, a group-by-row count matrix is multiplied by the referenced rows.
    """
    sums = np.zeros((n_groups, matrix.shape[1]))
    for start in range(0, n_groups, _GROUPS_PER_CHUNK):
        size = min(_GROUPS_PER_CHUNK, n_groups - start)
        chunk = slice(*np.searchsorted(groups, [start, start + size]))
        row_ids, inverse = np.unique(row_indices[chunk], return_inverse=True)
        counts = np.bincount(
            (groups[chunk] - start) * len(row_ids) + inverse,
            minlength=size * len(row_ids),
        )
        sums[start : start + size] = counts.reshape(size, len(row_ids)).astype(
            float
        ) @ matrix[row_ids].astype(float)
    return sums


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, highest first; ties go to the lowest index."""
    remaining = np.array(scores, order="C")
    row_indices = np.arange(len(remaining))
    top_indices = np.empty((len(remaining), k), np.int32)
    for rank in range(k):
        top_indices[:, rank] = remaining.argmax(axis=1)
        remaining[row_indices, top_indices[:, rank]] = -np.inf
    return top_indices


class LogisticBatch(NamedTuple):
    """A training batch: ``dense`` holds the leading features, ``indicators`` the indices of active one-hot features."""

    dense: np.ndarray
    indicators: np.ndarray
    labels: np.ndarray
    row_weights: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return each row's dot product with a vector over all features."""
        return self.dense @ vector[: self.dense.shape[1]] + vector[self.indicators].sum(
            axis=1
        )

    def derivatives(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the total log loss and each row's first and second derivatives with respect to its log-odds."""
        log_odds = self.times(weights)
        softplus = np.logaddexp(0, log_odds)
        residuals = self.row_weights * (np.exp(log_odds - softplus) - self.labels)
        curvatures = self.row_weights * np.exp(log_odds - 2 * softplus)
        return (
            self.row_weights @ (softplus - self.labels * log_odds),
            residuals,
            curvatures,
        )

    def add_weighted(self, vector: np.ndarray, factors: np.ndarray) -> None:
        """Add each row's features, scaled by its factor, to the vector in place."""
        vector[: self.dense.shape[1]] += factors @ self.dense
        np.add.at(vector, self.indicators, factors[:, None])

    def add_outer_products(
        self, block: np.ndarray, core_indices: np.ndarray, factors: np.ndarray
    ) -> None:
        """Add each row's outer product, scaled by its factor, to the lower triangle of the core feature block.

        ``core_indices`` must be ascending, dense features first. One extra row and column collect all other features.
        """
        width = self.dense.shape[1]
        block_indices = np.searchsorted(core_indices, self.indicators)
        block_indices[
            core_indices.take(block_indices, mode="clip") != self.indicators
        ] = len(core_indices)
        scaled_dense = self.dense * np.sqrt(factors)[:, None]
        block[:width, :width] += scaled_dense.T @ scaled_dense
        for column in block_indices.T:
            order = np.argsort(column, kind="stable")
            unique_indices, starts = np.unique(column[order], return_index=True)
            for block_index, row_indices in zip(
                unique_indices, np.split(order, starts[1:])
            ):
                block[block_index, :width] += (
                    factors[row_indices] @ self.dense[row_indices]
                )
            np.add.at(block, (column[:, None], block_indices), factors[:, None])
