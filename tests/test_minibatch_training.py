"""Synchronous mini-batch training matches a single-node reference for any partitioning and with a custom loss."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pixelspark.operators.splits import LehmerOrder, select_holdout
from pixelspark.session import create_local_df
from tests import brute_force

PRIME = 2**31 - 1


def shuffle_rows(ids, indices, k):
    return sorted(
        indices, key=lambda i: (int(ids[i]) * 48271 ** (k + 2) % PRIME, ids[i])
    )


def train_reference_epochs(data_dir, loss_fn, batch_size):
    """Yield the metrics and layers after each of three epochs, using complex-step differentiation of the loss."""
    rows = brute_force.load_feature_rows(
        data_dir, "$is_included AND density_cd8 BETWEEN 0 AND 1"
    )
    ids = rows["pixel_id"]
    target = np.sqrt(rows["density_cd8"])
    layers = brute_force.load_saved_layers(data_dir, "regressor")
    val_idx, train_idx = np.split(
        shuffle_rows(ids, range(len(ids)), 3), [len(ids) // 10]
    )

    def forward(indices):
        activations = [rows["features"][indices]]
        for i, (weights, bias) in enumerate(layers):
            activations.append(
                np.maximum(activations[-1] @ weights.T + bias, 0 if i < 2 else -np.inf)
            )
        return activations, loss_fn(activations[-1][:, 0] - target[indices] + 1e-30j)

    for epoch in range(3):
        batches = np.split(
            shuffle_rows(ids, train_idx, epoch),
            range(batch_size, len(train_idx), batch_size),
        )
        loss_sum = 0
        for batch in batches:
            activations, losses = forward(batch)
            delta = (losses.imag / 1e-30 / len(batch))[:, None]
            loss_sum = loss_sum + losses.real.sum()
            for i, (weights, bias) in reversed(list(enumerate(layers))):
                delta = delta * (activations[i + 1] > 0) if i < 2 else delta
                grads = (
                    delta.T @ activations[i] + 0.0001 * weights,
                    delta.sum(axis=0) + 0.0001 * bias,
                )
                layers[i], delta = (
                    weights - 0.1 * grads[0],
                    bias - 0.1 * grads[1],
                ), delta @ weights
        yield (
            epoch,
            len(batches),
            loss_sum / len(train_idx),
            forward(val_idx)[1].real.mean(),
        ), list(layers)


def test_holdout_breaks_sort_key_ties_by_id(spark):
    ids = [base + multiple * PRIME for base in (3, 4, 5) for multiple in range(-4, 6)]
    df = create_local_df(spark, zip(ids), "id long")
    val_rows = df.filter(
        select_holdout(df, "id", 0.5, order=LehmerOrder()).is_val
    ).collect()
    assert {row.id for row in val_rows} == {
        ids[i] for i in shuffle_rows(ids, range(30), 3)[:15]
    }
