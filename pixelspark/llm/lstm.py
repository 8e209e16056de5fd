"""A bidirectional LSTM (Hochreiter and Schmidhuber, 1997) that outputs one logit per sequence item.

Each item is a sparse feature row, and its input is the weighted sum of its feature embeddings. The output layer reads
each direction's hidden state plus a residual connection from that input. Sequences are concatenated and processed in
parallel without padding, so memory is linear in the number of items. The weights are ``[embeddings, input kernels,
recurrent kernels, gate biases, output kernels, output bias]``, with kernels and gate biases stacked by direction.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from pixelspark.functions.matrices import SparseRows
from pixelspark.llm.words import bounds, expand_runs
from pixelspark.models.layers import Weights


def init_weights(n_features: int, width: int, rng: np.random.Generator) -> Weights:
    """Initialise the weights. Embeddings start at zero so that features rarely seen in training have little effect."""
    kernels = rng.normal(0, width**-0.5, (2, 2, width, 4 * width))
    gate_biases = np.zeros((2, 1, 4 * width))
    output_kernels = rng.normal(0, 0.5, (2, width, 1))
    params = (
        np.zeros((n_features, width)),
        *kernels,
        gate_biases,
        output_kernels,
        np.zeros(1),
    )
    return [param.astype(np.float32) for param in params]


def run(
    weights: Weights, features: SparseRows, lengths: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Run the forward pass. Return the logits and a function that maps logit gradients to weight gradients."""
    (
        embeddings,
        input_kernels,
        recurrent_kernels,
        gate_biases,
        output_kernels,
        output_bias,
    ) = weights
    width, (order, steps) = embeddings.shape[1], _pack_sequences(lengths)
    inputs = features.times(embeddings)[order]
    # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one scaled tanh computes the three sigmoid gates and the tanh candidate.
    scale = np.repeat(np.array([0.5, 0.5, 0.5, 1], inputs.dtype), width)
    gates = inputs @ input_kernels + gate_biases
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    prev_cell, prev_hidden, tanh_cell = np.zeros((3, *inputs.shape), inputs.dtype)
    hidden, cell = prev_hidden, prev_cell
    for step in steps:
        active = slice(step.stop - step.start)
        prev_hidden[:, step], prev_cell[:, step] = hidden, cell = (
            hidden[:, active],
            cell[:, active],
        )
        gates[:, step] = np.tanh(
            (gates[:, step] + hidden @ recurrent_kernels) * scale
        ) * scale + (1 - scale)
        cell = forget_gate[:, step] * cell + input_gate[:, step] * candidate[:, step]
        hidden = output_gate[:, step] * np.tanh(cell, out=tanh_cell[:, step])
    outputs = inputs + output_gate * tanh_cell
    logits = (
        np.bincount(order.ravel(), (outputs @ output_kernels).ravel()) + output_bias
    )

    def backward(d_logits: np.ndarray) -> Weights:
        d_output = d_logits.astype(inputs.dtype)[order, None]
        d_hidden = d_output * output_kernels.mT
        d_cell = np.zeros_like(inputs)
        dh_dc = output_gate * (1 - tanh_cell**2)
        d_gates = np.dstack([candidate, prev_cell, tanh_cell, input_gate]) * (
            scale**2 - (gates - (1 - scale)) ** 2
        )
        for prev_step, step in reversed(list(pairwise([None, *steps]))):
            d_cell_total = d_cell[:, step] + d_hidden[:, step] * dh_dc[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell_total, d_cell_total, d_hidden[:, step], d_cell_total], axis=2
            )
            if prev_step:
                active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                d_hidden[:, active] += d_gates[:, step] @ recurrent_kernels.mT
                d_cell[:, active] = d_cell_total * forget_gate[:, step]
        d_inputs = d_gates @ input_kernels.mT + d_output * output_kernels.mT
        d_embeddings, (feature_ids, features_t) = (
            np.zeros_like(embeddings),
            features.transposed(),
        )
        d_embeddings[feature_ids] = features_t.times(
            sum(grad[perm.argsort()] for grad, perm in zip(d_inputs, order))
        )
        d_gate_params = (
            inputs.mT @ d_gates,
            prev_hidden.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
        )
        return [
            d_embeddings,
            *d_gate_params,
            outputs.mT @ d_output,
            d_output[0].sum(axis=0),
        ]

    return logits, backward


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the item indices in time-major order for each direction, and the slice of that order for each time step.

    Within a step, sequences are sorted by descending length, so those still active in the next step form a prefix.
    """
    sequence_ids, positions = expand_runs(lengths)
    forward_order = np.lexsort((-lengths[sequence_ids], positions))
    reverse_order = (
        forward_order + (lengths[sequence_ids] - 1 - 2 * positions)[forward_order]
    )
    return np.stack([forward_order, reverse_order]), [
        slice(*span) for span in pairwise(bounds(np.bincount(positions)).tolist())
    ]
