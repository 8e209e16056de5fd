"""Tests for channel correlations against NumPy and spatial error autocorrelation against known values."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from pixelspark.plans import load_sql
from pixelspark.plans.diagnostics import (
    channel_density_correlation,
    error_autocorrelation,
)
from tests.comparing import query_columns


def test_channel_density_correlation_matches_numpy(spark, data):
    rows = query_columns(
        data,
        f"""SELECT features, density_cd8 FROM ({load_sql("spectra_preprocess")}) AS prepared(pixel_id, run, features)
            JOIN pixels USING (pixel_id) WHERE density_cd8 BETWEEN 0 AND 1""",
    )
    density = rows["density_cd8"]
    expected = [
        np.corrcoef(channel, density)[0, 1] if np.ptp(channel) else None
        for channel in rows["features"].T
    ]
    actual = channel_density_correlation(spark, data).orderBy("channel").collect()
    assert [row.pearson for row in actual] == pytest.approx(expected, abs=1e-9)
    assert {row.n for row in actual} == {len(density)} and {
        row.contaminated for row in actual
    } == {False, True}


def test_autocorrelation_distinguishes_alternating_from_clustered_errors(
    spark, changed
):
    patterns = {
        "chessboard": lambda y, x: (y + x) % 2,
        "halves": lambda y, x: x // 2,
        "even": lambda y, x: 1,
    }
    cells = [
        (name, y, x, patterns[name](y, x))
        for name, y, x in product(patterns, range(4), range(4))
    ]
    rows = [
        {
            "pixel_id": pixel_id,
            "batch": name,
            "y": y,
            "x": x,
            "predicted": error,
            "density_cd8": 0,
            "defects": False,
        }
        for pixel_id, (name, y, x, error) in enumerate(
            [("halves", 0, 0, 9), *cells, ("lone", 0, 0, 1)]
        )
    ]
    data_dir = changed(
        scored_pixels=lambda table: pa.Table.from_pylist(rows + rows[:3], table.schema)
    )
    # Four of the 24 neighbour pairs cross the boundary between the halves.
    assert {
        row.batch: row[1:] for row in error_autocorrelation(spark, data_dir).collect()
    } == {
        "chessboard": pytest.approx((16, 24, 0.5, -1)),
        "halves": pytest.approx((16, 24, 0.5, (20 - 4) / 24)),
        "even": (16, 24, 1, None),
        "lone": (1, 0, 1, None),
    }
