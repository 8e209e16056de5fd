"""Tests that the approximate jobs stay within their error bounds."""

import math

import numpy as np
import pytest
from pixelspark.plans.classifier_quality import (
    break_even_threshold_approx,
    roc_curve_approx,
)
from pixelspark.plans.figures import colour_limits_approx
from tests.brute_force import roc_area
from tests.comparing import run_sql, query_columns


def test_approx_colour_limits_within_tolerance(spark, data):
    scores = run_sql(data, "SELECT * FROM $scores").to_pandas()
    limits = {row[:3]: row[3:] for row in colour_limits_approx(spark, data).collect()}
    for slide_key, rows in scores.groupby(["subset", "batch"]):
        for panel, column in (
            ("Original", rows.density_cd8),
            ("Predicted", rows.predicted),
        ):
            if values := sorted(column[np.isfinite(column)]):
                n, limit = limits.pop((*slide_key, panel))
                assert n == len(values)
                assert (
                    values[math.floor(0.988 * (n - 1))]
                    <= limit
                    <= values[math.ceil(0.992 * (n - 1))]
                )
    assert not limits


def test_approx_roc_curves_within_tolerance(spark, data):
    curves = roc_curve_approx(spark, data).collect()
    assert {curve.subset for curve in curves} == {"all", "lesion"}
    for curve in curves:
        scores = query_columns(
            data,
            f"SELECT truth, logit FROM $scores WHERE isfinite(logit) AND subset = '{curve.subset}'",
        )
        exact = query_columns(
            data,
            f"SELECT fp, tp FROM $operating_points WHERE subset = '{curve.subset}'",
        )
        assert (curve.n_low, curve.n_high) == tuple(np.bincount(scores["truth"]))
        assert len(curve.fpr) == len(curve.tpr) <= 1025
        assert all(
            rates == sorted(rates) and (rates[0], rates[-1]) == (0, 1)
            for rates in (curve.fpr, curve.tpr)
        )
        points = {
            (round(fpr * curve.n_low), round(tpr * curve.n_high))
            for fpr, tpr in zip(curve.fpr, curve.tpr)
        }
        assert points <= {(0, 0), *zip(exact["fp"], exact["tp"])}
        assert curve.auc == pytest.approx(np.trapezoid(curve.tpr, curve.fpr))
        assert curve.auc == pytest.approx(
            roc_area(scores["truth"], scores["logit"]), abs=0.005
        )


def test_approx_break_even_threshold_within_tolerance(spark, data):
    truth, logit = query_columns(
        data,
        "SELECT truth, logit FROM $scores WHERE isfinite(logit) AND subset = 'lesion'",
    ).values()
    (result,) = break_even_threshold_approx(spark, data).collect()
    predicted_high = logit >= result.threshold
    tolerance = 0.002 * len(logit) + 1
    assert (result.n, result.n_high) == (len(logit), truth.sum())
    assert (
        (logit > result.threshold).sum() - tolerance
        <= result.n_high
        <= predicted_high.sum() + tolerance
    )
    assert (result.precision, result.recall) == pytest.approx(
        (truth[predicted_high].mean(), predicted_high[truth == 1].mean())
    )
