"""Count, mean and scatter matrix of vectors: the sufficient statistics for linear models and dimensionality reduction."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pixelspark.operators.folding import merge_all, serialise_summaries, unpack_batches
from pixelspark.operators.vectors import Vectors

# Above this width the scatter matrix is too large for one task; use `reduction.randomised_svd` instead.
MAX_WIDTH = 4096


class Moments(NamedTuple):
    """Row count, mean and scatter matrix (summed outer products of the centred rows, exactly 0 for constant columns)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.n, 1)

    @property
    def uncentred(self) -> np.ndarray:
        """The raw second moment: the mean outer product of the uncentred rows."""
        return self.covariance + np.outer(self.mean, self.mean)


def summarise(matrix: np.ndarray) -> tuple:
    # Shift by the first row to avoid floating-point error in constant columns.
    centred = np.subtract(matrix, matrix[0], dtype=np.float64)
    offset = centred.mean(axis=0)
    centred -= offset
    return len(matrix), matrix[0] + offset, centred.T @ centred


def merge(first: tuple, second: tuple) -> tuple:
    """Combine the moments of two disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    (n_a, mean_a, scatter_a), (n_b, mean_b, scatter_b) = first, second
    n, delta = n_a + n_b, mean_b - mean_a
    return (
        n,
        mean_a + delta * (n_b / n),
        scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n),
    )


def subtract_moments(total: Moments, subset: Moments) -> Moments:
    """Return the moments of the rows in ``total`` that are not in ``subset``."""
    return Moments(*merge(total, (-subset.n, subset.mean, -subset.scatter)))


def moments_of(vectors: Vectors) -> Moments:
    """Compute the moments of finite vectors in a single pass."""
    width = vectors.width
    if width > MAX_WIDTH:
        raise ValueError(
            f"vectors of {width} entries are too wide for a full scatter matrix"
        )
    summary = vectors.fold(summarise, merge, summary_bytes=8 * width**2)
    return (
        Moments(*summary)
        if summary
        else Moments(0, np.zeros(width), np.zeros((width, width)))
    )


def compute_moments_by_key(vectors: Vectors, key: str) -> DataFrame:
    """Return ``(key, summary)`` with the serialised moments of each group."""

    def merge_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = merge_all(unpack_batches(batches), merge)
        yield pa.record_batch(
            {key: pa.repeat(group_key[0], 1), "summary": serialise_summaries([merged])}
        )

    partials_df = vectors.partial_summaries(
        key,
        summarise,
        merge,
        lambda summaries: {"summary": serialise_summaries(summaries)},
        "summary binary",
    )
    return partials_df.groupBy(key).applyInArrow(merge_group, partials_df.schema)
