"""Linear models fitted from moments match models fitted directly on the rows."""

import numpy as np
import pyarrow.compute as pc
import pytest

from pixelspark.plans import linear
from tests import brute_force
from tests.comparing import assert_close, collect_sorted, query_columns


def run_gradient_descent(features, target):
    """Return one row per epoch: the loss before the update, followed by the updated bias and weights."""
    inputs = np.column_stack([np.ones(len(target)), features])
    params = np.zeros(33)
    history = []
    for _ in range(100):
        error = inputs @ params - target
        params = params - 0.01 * 2 * inputs.T @ error / len(target)
        history.append([np.mean(error**2), *params])
    return np.array(history)


def test_gradient_descent_history_matches_reference(spark, data):
    rows = brute_force.load_feature_rows(data, "isfinite(density_cd8)")
    actual = collect_sorted(linear.linear_gradient_descent(spark, data), "epoch")
    assert_close(
        np.column_stack([actual["loss"], actual["bias"], actual["weights"]]),
        run_gradient_descent(rows["features"], rows["density_cd8"]),
    )


def test_training_uses_only_train_split(spark, data, out):
    rows = brute_force.load_feature_rows(data, "isfinite(density_cd8)")
    actual = collect_sorted(linear.linear_train(spark, data, out), "pixel_id")
    is_train = actual["split"] == "train"
    _, bias, *weights = run_gradient_descent(
        rows["features"][is_train], rows["density_cd8"][is_train]
    )[-1]
    assert (~is_train).sum() == len(is_train) // 10
    assert_close(actual["predicted"], rows["features"] @ weights + bias)

    history = collect_sorted(spark.read.parquet(f"{out}/history"), "epoch")
    assert_close(
        history["val_loss"][99],
        np.mean((actual["predicted"] - actual["target"])[~is_train] ** 2),
    )
    assert list(
        collect_sorted(spark.read.parquet(f"{out}/preview"), "pixel_id")["pixel_id"]
    ) == list(rows["pixel_id"][:3])


def test_trained_model_predicts_held_out_pixels(spark, medium):
    held_out = collect_sorted(
        linear.linear_train(spark, medium).filter("split = 'val'"), "pixel_id"
    )
    assert brute_force.r_squared(held_out["target"], held_out["predicted"]) > 0.2


def test_least_squares_with_constant_and_collinear_channels(spark, data):
    spectra, density = query_columns(
        data,
        """SELECT intensities, density_cd8 FROM spectra JOIN pixels USING (pixel_id)
           WHERE isfinite(density_cd8) AND len([v FOR v IN intensities IF isfinite(v)]) = 160""",
    ).values()
    is_constant = np.ptp(spectra, axis=0) == 0
    weights, _ = brute_force.least_squares(
        spectra / np.where(is_constant, np.inf, spectra.std(axis=0)), density
    )
    actual = collect_sorted(linear.linear_least_squares(spark, data), "channel")
    assert list(actual["channel"]) == list(range(-1, 160))
    assert_close(actual["coefficient"], [density.mean(), *weights])
    assert not actual["coefficient"][1:][is_constant].any()


def test_component_regression(spark, data):
    rows = brute_force.prepared_spectra(data)
    centred = rows["features"] - rows["features"].mean(axis=0)
    is_valid = (rows["density_cd8"] >= 0) & (rows["density_cd8"] <= 1)
    components = (centred @ brute_force.leading_axes(centred, 32).T)[is_valid]
    density = rows["density_cd8"][is_valid]
    weights, bias = brute_force.least_squares(components, np.sqrt(density))
    predicted = np.clip(components @ weights + bias, 0, 1) ** 2

    actual = {
        row.run: row[1:]
        for row in linear.component_regression_by_slide(spark, data).collect()
    }
    assert set(actual) == set(rows["run"][is_valid])
    for run, metrics in actual.items():
        mask = rows["run"][is_valid] == run
        mse = np.mean((predicted - density)[mask] ** 2)
        pearson = brute_force.pearson(predicted[mask], density[mask])
        assert metrics == pytest.approx(
            (mask.sum(), predicted[mask].mean(), mse, pearson)
        )


def test_leave_one_slide_out_matches_reference(spark, data):
    valid_filter = "run IS NOT NULL AND $is_included AND isfinite(density_cd8) AND density_cd8 BETWEEN 0 AND 1"
    rows = brute_force.load_feature_rows(data, valid_filter)
    actual = {
        row.run: row[1:]
        for row in linear.slide_holdout_validation(spark, data).collect()
    }
    assert set(actual) == set(rows["run"])
    for run, metrics in actual.items():
        is_val = rows["run"] == run
        weights, bias = brute_force.least_squares(
            rows["features"][~is_val], np.sqrt(rows["density_cd8"][~is_val])
        )
        predicted = np.clip(rows["features"][is_val] @ weights + bias, 0, 1) ** 2
        density = rows["density_cd8"][is_val]
        expected = (
            is_val.sum(),
            np.mean((predicted - density) ** 2),
            brute_force.r_squared(density, predicted),
        )
        assert metrics == pytest.approx(expected)


def test_leave_one_slide_out_returns_null_metrics_for_single_slide(spark, changed):
    data_dir = changed(pixels=lambda table: table.filter(pc.field("run") == "hot"))
    assert [
        (row.run, row.mse, row.r2)
        for row in linear.slide_holdout_validation(spark, data_dir).collect()
    ] == [("hot", None, None)]
