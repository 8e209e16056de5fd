"""The few network layers that tasks apply to their rows or tiles.

A layer is a function ``(weights, inputs) -> (outputs, backward)``. ``weights`` is the network's flat list
``[kernel 0, bias 0, kernel 1, ...]``. ``backward(slope, gradients)`` stores the gradients of the layer's own
weights and returns the slope of the loss at its inputs. Layer 0 may return None, as nothing learns from the slope at
the data. Images are ``(height, width, channels)``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

import numpy as np

Weights = list[np.ndarray]
Backward = Callable[[np.ndarray, Weights], np.ndarray | None]
Layer = Callable[[Weights, np.ndarray], tuple[np.ndarray, Backward]]


def chain(*layers: Layer) -> Layer:
    def forward(weights, values):
        way_back = []
        for layer in layers:
            values, step = layer(weights, values)
            way_back.append(step)

        def backward(slope, gradients):
            for step in reversed(way_back):
                slope = step(slope, gradients)
            return slope

        return values, backward

    return forward


def with_skip_connection(layer: Layer) -> Layer:
    """A skip connection: the layer's channels followed by those of its input."""

    def forward(weights, inputs):
        outputs, back = layer(weights, inputs)
        split = outputs.shape[-1]
        return (
            np.concatenate([outputs, inputs], axis=-1),
            lambda slope, gradients: back(slope[..., :split], gradients)
            + slope[..., split:],
        )

    return forward


def relu(_, inputs):
    return np.maximum(inputs, 0), lambda slope, _: slope * (inputs > 0)


def relu_with_dropout(
    share: float, random: np.random.Generator, first_row: int = 0
) -> Layer:
    """Row r of all that pass through gets the draws of place ``first_row + r``, wherever the rows are cut.

    Inputs and slopes are overwritten, as fresh arrays of their size would cost more time than the arithmetic.
    """

    def forward(_, inputs):
        nonlocal first_row
        words = (inputs.shape[1] + 3) // 4
        draws = (
            random.bit_generator.advance(first_row * words)
            .random_raw((len(inputs), words))
            .view(np.uint16)
        )
        kept, first_row = draws[:, : inputs.shape[1]] >= round(share * 2**16), 0
        kept &= inputs > 0

        def thinned(values, _=None):
            values *= kept
            values *= values.dtype.type(1 / (1 - share))
            return values

        return thinned(inputs), thinned

    return forward


def dense(number: int) -> Layer:
    """Layer ``number`` with a kernel ``(inputs, units)``, applied to each row or cell."""

    def forward(weights, inputs):
        kernel, bias = weights[2 * number : 2 * number + 2]
        rows = inputs.reshape(-1, len(kernel))

        def backward(slope, gradients):
            slope = slope.reshape(-1, len(bias))
            gradients[2 * number : 2 * number + 2] = rows.T @ slope, slope.sum(axis=0)
            return (slope @ kernel.T).reshape(inputs.shape) if number else None

        outputs = rows @ kernel
        outputs += bias
        return outputs.reshape(*inputs.shape[:-1], len(bias)), backward

    return forward


def dense_pair_layer(number: int) -> Layer:
    """Dense layers ``number`` and ``number + 1``. With nothing between them, their kernels are multiplied first."""

    def forward(weights, rows):
        first, first_bias, second, second_bias = weights[2 * number : 2 * number + 4]
        both = first @ second

        def backward(slope, gradients):
            pull, total = rows.T @ slope, slope.sum(axis=0)
            at_second = first.T @ pull + np.outer(first_bias, total)
            gradients[2 * number : 2 * number + 4] = (
                pull @ second.T,
                second @ total,
                at_second,
                total,
            )
            return np.dot(slope, both.T)

        return rows @ both + (first_bias @ second + second_bias), backward

    return forward


def conv_layer(number: int) -> Layer:
    """Layer ``number`` with an odd kernel ``(side, side, channels, units)``; input beyond the image is 0.

    With the padded lines laid end to end, a tap sees one unbroken run of cells, which needs no copy.
    """

    def forward(weights, image):
        kernel, bias = weights[2 * number : 2 * number + 2]
        (height, width, channels), side, margin = (
            image.shape,
            len(kernel),
            len(kernel) // 2,
        )
        border = ((margin, margin), (margin, margin), (0, 0))
        line = width + 2 * margin
        padded = np.pad(image, border)
        taps = list(product(range(side), repeat=2))

        def summed(source, matrices, start):
            cells = source.reshape(-1, source.shape[2])
            total = np.tile(start, (height * line, 1))
            used = total[: len(total) - 2 * margin]
            term = np.empty(used.shape, np.result_type(source, kernel))
            for (i, j), matrix in matrices:
                used += np.matmul(cells[i * line + j :][: len(used)], matrix, out=term)
            return total.reshape(height, line, len(start))[:, :width]

        def backward(slope, gradients):
            flat = slope.reshape(-1, len(bias))
            at_kernel = np.empty_like(kernel)
            for j in range(side):
                columns = np.ascontiguousarray(padded[:, j : j + width])
                for i in range(side):
                    at_kernel[i, j] = (
                        columns[i : i + height].reshape(-1, channels).T @ flat
                    )
            gradients[2 * number : 2 * number + 2] = at_kernel, flat.sum(axis=0)
            mirrored = (
                (tap, kernel[opposite].T) for tap, opposite in zip(reversed(taps), taps)
            )
            return (
                summed(
                    np.pad(slope, border), mirrored, np.zeros(channels, padded.dtype)
                )
                if number
                else None
            )

        return summed(padded, ((tap, kernel[tap]) for tap in taps), bias), backward

    return forward


def max_pool(_, image):
    """The maximum of each 2 by 2 block; an odd last line or column is left out."""
    lines = image.shape[0] // 2
    columns = image.shape[1] // 2
    channels = image.shape[2]
    blocks = image[: 2 * lines, : 2 * columns].reshape(lines, 2, columns, 2, channels)
    pooled = blocks.max(axis=(1, 3))

    def backward(slope, _):
        winners = blocks == pooled[:, None, :, None]
        shared = slope / winners.sum(axis=(1, 3), dtype=slope.dtype)
        return (winners * shared[:, None, :, None]).reshape(image.shape)

    return pooled, backward


def transposed_conv_layer(number: int) -> Layer:
    """Layer ``number`` with a kernel ``(2, 2, channels, units)`` that turns each cell into four."""

    def forward(weights, image):
        kernel, bias = weights[2 * number : 2 * number + 2]
        height, width, _ = image.shape

        def backward(slope, gradients):
            blocks = slope.reshape(height, 2, width, 2, len(bias))
            at_kernel = np.einsum("yxc,yixju->ijcu", image, blocks, optimize=True)
            gradients[2 * number : 2 * number + 2] = at_kernel, slope.sum(axis=(0, 1))
            return np.einsum("yixju,ijcu->yxc", blocks, kernel, optimize=True)

        children = np.einsum("yxc,ijcu->yixju", image, kernel, optimize=True)
        return children.reshape(2 * height, 2 * width, len(bias)) + bias, backward

    return forward
