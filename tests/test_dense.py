"""Tests for dense networks: full-batch gradient descent against NumPy, holdout accuracy, and checkpoint resumption."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from pixelspark.models.control import TrainingSchedule
from pixelspark.models.dense import score_dense
from pixelspark.operators.vectors import Vectors
from pixelspark.plans import fine_tuning
from tests import brute_force
from tests.comparing import assert_close

HAS_DENSITY = "isfinite(density_cd8) AND density_cd8 BETWEEN 0 AND 1"

# Tests that do not cover stopping behaviour must reach their target accuracy within 12 epochs.
SHORT_SCHEDULE = TrainingSchedule(epochs=12)


def full_batch_outputs(layers, inputs, loss_per_row, weight_decay):
    """Yield the network outputs after 0 to 10 updates, using complex-step differentiation of the loss."""
    for _ in range(11):
        activations = [inputs]
        for i, (weights, bias) in enumerate(layers):
            activations.append(
                np.maximum(activations[-1] @ weights.T + bias, 0 if i < 2 else -np.inf)
            )
        yield activations[-1][:, 0]
        delta = (
            loss_per_row(activations[-1][:, 0] + 1e-30j).imag / 1e-30 / len(inputs)
        )[:, None]
        for i, (weights, bias) in reversed(list(enumerate(layers))):
            delta = delta * (activations[i + 1] > 0) if i < 2 else delta
            grads = (
                delta.T @ activations[i] + weight_decay * weights,
                delta.sum(axis=0) + weight_decay * bias,
            )
            layers[i], delta = (
                weights - 0.1 * grads[0],
                bias - 0.1 * grads[1],
            ), delta @ weights


@pytest.mark.parametrize("stops", [(5, 10), (0, 3, 10, 10)])
def test_resumed_regression_matches_uninterrupted_run(spark, data, stops):
    rows = brute_force.load_feature_rows(data, f"$is_included AND {HAS_DENSITY}")
    target = np.sqrt(rows["density_cd8"])

    def loss(output):
        return (output - target) ** 2 / 2

    outputs = full_batch_outputs(
        brute_force.load_saved_layers(data, "regressor"), rows["features"], loss, 0.0001
    )
    expected = [
        (step, loss(output).mean(), brute_force.r_squared(target, output))
        for step, output in enumerate(outputs)
    ]
    assert_close(
        sorted(fine_tuning.mlp_regression_resume(spark, data, stops=stops).collect()),
        expected,
    )


def test_fine_tuned_classifier(spark, data):
    rows = brute_force.load_feature_rows(data, "$is_included")
    is_positive = rows["truth"] == 1

    def focal_loss(logit):
        p_t = 1 / (1 + np.exp(np.where(is_positive, -logit, logit)))
        return (
            -np.where(is_positive, 1 - is_positive.mean(), is_positive.mean())
            * (1 - p_t) ** 2
            * np.log(p_t)
        )

    logits = full_batch_outputs(
        brute_force.load_saved_layers(data, "classifier"),
        rows["features"],
        focal_loss,
        0.001,
    )
    expected = [
        (
            step,
            focal_loss(logit).mean(),
            (is_positive & (logit > 0)).sum() / (is_positive | (logit > 0)).sum(),
        )
        for step, logit in enumerate(logits)
    ]
    assert_close(
        sorted(fine_tuning.mlp_classification_fine_tune(spark, data).collect()),
        expected,
    )


def test_identical_rows_score_identically_regardless_of_position(spark):
    rng = np.random.default_rng(2)
    widths = [32, 512, 256, 128, 1]
    weights = [
        rng.normal(size=shape)
        for pair in zip(widths, widths[1:])
        for shape in (pair, pair[1])
    ]
    duplicates_df = spark.range(0, 2999, 1, 7).selectExpr(
        "transform(sequence(1, 32), i -> sin(i)) AS features"
    )
    assert (
        score_dense(Vectors.of(duplicates_df, "features", 32), weights, "output")
        .distinct()
        .count()
        == 1
    )
