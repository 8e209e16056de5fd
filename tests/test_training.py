"""Tests for layers, optimisers and early stopping, plus a finite-difference gradient check helper."""

import numpy as np
import pytest
from pixelspark.models.control import EarlyStopping, TrainingSchedule
from pixelspark.models.dense import DenseShape
from pixelspark.models.layers import conv_layer, relu_with_dropout
from pixelspark.models.training import (
    TrainingState,
    adam_step,
    evaluate,
    compute_gradient_sums,
)


def random_weights(rng, shapes):
    return [
        rng.normal(0, (2 / np.prod(shape[:-1])) ** 0.5, size)
        for shape in shapes
        for size in (shape, shape[-1])
    ]


def assert_gradients_match(network, objective, weights, sample, rng):
    _, gradients = compute_gradient_sums(network, objective, weights, [sample])
    for index, gradient in enumerate(gradients):
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            evaluate(
                network,
                objective,
                [*weights[:index], weights[index] + step, *weights[index + 1 :]],
                [sample],
            )[1]
            for step in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-12
        )


def test_dropout_preserves_mean():
    outputs, backward = relu_with_dropout(0.2, np.random.default_rng(0))(
        None, np.ones((500, 400), np.float32)
    )
    assert (outputs == 0).mean() == pytest.approx(
        0.2, abs=0.01
    ) and outputs.mean() == pytest.approx(1, abs=0.01)
    assert np.array_equal(backward(np.ones_like(outputs), None), outputs)


def test_dropout_matches_reference_and_runs_in_place():
    inputs, grad_output = (
        np.random.default_rng(1).normal(size=(2, 30, 10)).astype(np.float32)
    )
    draws = (
        np.random.default_rng(0)
        .bit_generator.random_raw((35, 3))
        .view(np.uint16)[5:, :10]
    )
    scaled_mask = ((draws >= round(0.3 * 2**16)) & (inputs > 0)) * np.float32(1 / 0.7)
    expected = inputs * scaled_mask, grad_output * scaled_mask
    outputs, backward = relu_with_dropout(0.3, np.random.default_rng(0), first_row=5)(
        None, inputs
    )
    assert outputs is inputs and backward(grad_output, None) is grad_output
    assert np.array_equal((inputs, grad_output), expected)


def test_adam_step_size_equals_learning_rate_for_constant_gradient():
    state = TrainingState([np.array([1.0, 1.0]), np.array([0.0])])
    for _ in range(3):
        state = adam_step(state, [np.array([50.0, -0.01]), np.array([0.0])], rate=0.1)
    assert np.concatenate(state.weights) == pytest.approx([0.7, 1.3, 0], abs=1e-5)


def test_adam_applies_bias_correction_to_both_moments():
    (weight,), _ = adam_step(
        adam_step(TrainingState([np.zeros(1)]), [np.array([2.0])], 1),
        [np.array([-3.0])],
        1,
    )
    m_hat = (0.09 * 2 - 0.1 * 3) / (1 - 0.9**2)
    v_hat = (0.000999 * 4 + 0.001 * 9) / (1 - 0.999**2)
    assert weight == pytest.approx(-1 - m_hat / v_hat**0.5)


@pytest.mark.parametrize(
    ("shape", "units"),
    [
        (DenseShape(), [512, 256, 128, 1]),
        (DenseShape(5, 3, 1.5), [5, 7, 10, 1]),
        (DenseShape(9, 0), [1]),
    ],
)
def test_layer_widths(shape, units):
    assert shape.units() == units


@pytest.mark.parametrize(
    ("losses", "stop", "best"),
    [([5, 4, 4, 4, 3, 3, 3, 3, 2], 7, 4), ([1, 2, 3, 4, 5, 6], 4, 1)],
)
def test_early_stopping_never_selects_first_epoch_as_best(losses, stop, best):
    early_stopping = EarlyStopping(TrainingSchedule(stop_patience=3))
    for epoch, loss in enumerate(losses):
        early_stopping.observe(epoch, loss)
    assert (early_stopping.stop_epoch, early_stopping.best_epoch) == (stop, best)


@pytest.mark.parametrize(
    ("side", "height", "width"), [(1, 4, 3), (3, 5, 7), (3, 1, 1), (5, 2, 6)]
)
def test_conv_matches_reference_and_first_layer_skips_input_gradient(
    side, height, width
):
    rng, padding = np.random.default_rng(0), side // 2
    image = rng.normal(size=(height, width, 2))
    grad_output = rng.normal(size=(height, width, 3))
    kernel, bias = weights = random_weights(rng, [(side, side, 2, 3)])
    padded = np.pad(image, ((padding, padding), (padding, padding), (0, 0)))
    patches = np.lib.stride_tricks.sliding_window_view(padded, (side, side), (0, 1))
    gradients = [None] * 4
    outputs, backward = conv_layer(0)(weights, image)
    assert outputs == pytest.approx(
        np.einsum("yxcij,ijcu->yxu", patches, kernel) + bias
    )
    assert backward(grad_output, gradients) is None
    assert gradients[0] == pytest.approx(
        np.einsum("yxcij,yxu->ijcu", patches, grad_output)
    )
    grad_input = conv_layer(1)(2 * weights, image)[1](grad_output, gradients)
    assert (grad_input * image).sum() == pytest.approx(
        ((outputs - bias) * grad_output).sum()
    )
