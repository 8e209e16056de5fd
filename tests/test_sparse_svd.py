"""Tests for the sparse matrix operations used by the SVD, with NumPy as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pixelspark.functions.matrices import SparseRows
from tests.comparing import assert_close


def create_long_format_df(spark, pixel_ids, bins, heights):
    table = pa.table({"pixel_id": pixel_ids, "bin": bins, "height": heights})
    return spark.createDataFrame(
        table.take(np.random.default_rng(0).permutation(len(table)))
    )


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 3000)) * (
        rng.random((40, 3000)) < rng.choice([0, 0.001, 0.9], (40, 1))
    )
    sparse = SparseRows(
        (matrix != 0).sum(axis=1), np.nonzero(matrix)[1], matrix[matrix != 0]
    )
    (nonzero_cols, transposed), right, left = (
        sparse.transposed(),
        rng.normal(size=(3000, 3)),
        rng.normal(size=(40, 3)),
    )
    assert_close(sparse.times(right), matrix @ right)
    assert_close(transposed.times(left), (matrix.T @ left)[nonzero_cols])
