"""Convert batches of vectors between Arrow and numpy inside a task. Matrices use NaN for missing values."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GATHER_BATCH_ROWS = 2048


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to matrix rows. A null list becomes a row of NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    invalid_lengths = set(pc.unique(lists.value_lengths()).to_pylist()) - {width, None}
    if invalid_lengths:
        raise ValueError(
            f"expected vectors of {width} entries, found {min(invalid_lengths)}"
        )
    values = (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists) - lists.null_count, width)
    )
    if not lists.null_count:
        return values
    matrix = np.full((len(lists), width), np.nan)
    matrix[lists.is_valid().to_numpy(zero_copy_only=False)] = values
    return matrix


def to_lists(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, mapping NaN to null. Rows flagged in ``null_mask`` become null lists."""
    n_rows, width = matrix.shape
    lengths = np.full(n_rows, width, np.int32)
    if null_mask is not None and null_mask.true_count:
        valid_mask = ~null_mask.to_numpy(zero_copy_only=False)
        matrix = matrix[valid_mask]
        lengths = lengths * valid_mask
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_values(matrix.ravel()), mask=null_mask)


def to_values(values: np.ndarray) -> pa.Array:
    """Convert a flat numpy array to Arrow, mapping NaN to null."""
    nan_mask = np.isnan(values)
    return pa.array(values, mask=nan_mask if nan_mask.any() else None)


def chunks(n_rows: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive row slices, used to keep intermediate matrices within the CPU cache."""
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: row i consists of the next ``lengths[i]`` entries of ``columns`` and ``values``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Rows of equal length are processed together in cache-sized batches."""
        product = np.zeros((len(self.lengths), dense.shape[1]), dense.dtype)
        offsets = np.cumsum(self.lengths) - self.lengths
        length_order = np.argsort(self.lengths, kind="stable")
        lengths, group_starts = np.unique(self.lengths[length_order], return_index=True)
        for length, rows in zip(
            lengths.tolist(), np.split(length_order, group_starts[1:])
        ):
            for chunk in chunks(
                len(rows) if length else 0, GATHER_BATCH_ROWS // (length + 1) + 1
            ):
                indices = offsets[rows[chunk], None] + np.arange(length)
                product[rows[chunk]] = (
                    self.values[indices][:, None]
                    @ dense.take(self.columns[indices], axis=0)
                )[:, 0]
        return product

    def transposed(self) -> tuple[np.ndarray, SparseRows]:
        """Return the sorted indices of the non-empty columns, and the transpose restricted to those columns."""
        order = np.argsort(self.columns, kind="stable")
        counts = np.bincount(self.columns)
        rows = np.repeat(
            np.arange(len(self.lengths), dtype=np.min_scalar_type(len(self.lengths))),
            self.lengths,
        )
        return np.flatnonzero(counts), SparseRows(
            counts[counts > 0], rows[order], self.values[order]
        )
