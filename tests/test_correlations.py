"""Tests for exact and approximate correlations and their p-values."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from pixelspark.operators.agreement import approx_spearman_by_subset
from pixelspark.plans.regression_quality import (
    pearson_correlation,
    slide_correlations,
    spearman_approx,
    spearman_correlation,
)
from tests import brute_force
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def pairs(data):
    return run_sql(
        data,
        "SELECT * FROM $scores WHERE isfinite(density_cd8) AND isfinite(predicted)",
    ).to_pandas()


def correlation_with_p_value(pdf, correlation_fn):
    r = (
        correlation_fn(pdf.density_cd8.to_numpy(), pdf.predicted.to_numpy())
        if len(pdf) >= 3
        else None
    )
    return r, brute_force.p_value(r, len(pdf))


@pytest.mark.parametrize(
    ("job", "correlation"),
    [
        (pearson_correlation, brute_force.pearson),
        (spearman_correlation, brute_force.spearman),
    ],
)
def test_subset_correlations(spark, data, pairs, job, correlation):
    actual = {row.subset: row[1:] for row in job(spark, data).collect()}
    assert actual == {
        subset: pytest.approx(
            (len(pdf), *correlation_with_p_value(pdf, correlation)), rel=1e-7, abs=0
        )
        for subset, pdf in pairs.groupby("subset")
    }


def test_slide_correlations(spark, data, pairs):
    actual = {row.batch: row[1:] for row in slide_correlations(spark, data).collect()}
    assert actual == {
        batch: pytest.approx(
            (
                len(pdf),
                *correlation_with_p_value(pdf, brute_force.pearson),
                *correlation_with_p_value(pdf, brute_force.spearman),
            )
        )
        for batch, pdf in pairs[pairs.subset == "all"].groupby("batch")
    }


def test_approx_spearman_is_within_tolerance(spark, data, pairs):
    actual = {row.subset: row[1:] for row in spearman_approx(spark, data).collect()}
    assert actual == {
        subset: pytest.approx(
            (len(pdf), correlation_with_p_value(pdf, brute_force.spearman)[0]), abs=0.01
        )
        for subset, pdf in pairs.groupby("subset")
    }


def test_approx_spearman_handles_rare_low_variance_subset_in_zero_inflated_data(spark):
    rng = np.random.default_rng(0)
    is_lesion = np.arange(40_000) < 60
    measured = np.where(
        is_lesion,
        0.5 + 1e-9 * rng.random(40_000),
        rng.random(40_000) * (rng.random(40_000) < 0.05),
    )
    pdf = pd.DataFrame(
        {
            "lesion": is_lesion,
            "density_cd8": measured,
            "predicted": measured + 1e-9 * rng.random(40_000),
        }
    )
    actual = {
        row.subset: row.r
        for row in approx_spearman_by_subset(spark.createDataFrame(pdf)).collect()
    }
    for subset, group in (("all", pdf), ("lesion", pdf[is_lesion])):
        assert actual[subset] == pytest.approx(
            brute_force.spearman(group.density_cd8, group.predicted), abs=0.01
        )
