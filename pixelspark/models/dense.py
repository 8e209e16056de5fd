"""Dense networks on per-pixel feature vectors: scoring, mini-batch training and exact full-batch gradient descent."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixelspark.functions.matrices import chunks
from pixelspark.models.control import TrainingSchedule
from pixelspark.models.layers import (
    Layer,
    Weights,
    chain,
    dense,
    dense_pair_layer,
    relu,
    relu_with_dropout,
)
from pixelspark.models.objectives import Focal
from pixelspark.models.training import (
    FitResult,
    Sample,
    TrainingState,
    Trainer,
    evaluate,
    compute_gradient_sums,
)
from pixelspark.models.weights import check_model_size
from pixelspark.operators.folding import add_entries
from pixelspark.operators.minibatches import MiniBatches
from pixelspark.operators.shards import Shards, to_records
from pixelspark.operators.splits import Holdout, RowOrder
from pixelspark.operators.vectors import Vectors
from pixelspark.session import run_concurrently, checkpoint_df

CHUNK_ROWS = 384

# Up to this batch cost (rows times weights), a single task is at least as fast as a distributed job.
SMALL_BATCH_THRESHOLD = 1 << 29


@dataclass(frozen=True)
class DenseShape:
    """Network architecture: hidden layers, each ``factor`` times as wide as the previous one, then one output unit."""

    first_width: int = 512
    hidden_layers: int = 3
    factor: float = 0.5
    dropout: float = 0.2

    @property
    def name(self) -> str:
        return f"{self.first_width}_{self.hidden_layers}_{self.factor:g}"

    def units(self) -> list[int]:
        widths = [self.first_width]
        while len(widths) < self.hidden_layers:
            widths.append(int(widths[-1] * self.factor))
        return [*widths[: self.hidden_layers], 1]


def dense_network(n_layers: int, activations: Sequence[Layer] = ()) -> Layer:
    """Build a dense network with ``activations`` (ReLU by default) after all but the last two layers."""
    hidden = (
        chain(dense(index), activations[index] if activations else relu)
        for index in range(n_layers - 2)
    )
    return chain(*hidden, dense_pair_layer(n_layers - 2) if n_layers > 1 else dense(0))


def apply_dense(vectors: Vectors, weights: Weights) -> Vectors:
    """Replace each vector with the network's outputs."""
    if len(weights[0]) != vectors.width:
        raise ValueError(
            f"the model expects {len(weights[0])} inputs, the vectors have {vectors.width}"
        )
    network = dense_network(len(weights) // 2)
    n_outputs = len(weights[-1])

    def predict_batch(matrix: np.ndarray) -> np.ndarray:
        # Fixed-size chunks give every row the same summation order, so identical rows get identical outputs.
        padded = np.zeros(
            (math.ceil(len(matrix) / CHUNK_ROWS) * CHUNK_ROWS, matrix.shape[1])
        )
        padded[: len(matrix)] = matrix
        result = np.empty((len(padded), n_outputs))
        for chunk in chunks(len(padded), CHUNK_ROWS):
            result[chunk], _ = network(weights, padded[chunk])
        return result[: len(matrix)]

    return vectors.map(predict_batch, n_outputs)


def score_dense(vectors: Vectors, weights: Weights, output_col: str) -> DataFrame:
    """Return the pass-through columns and the prediction of a single-output network."""
    return apply_dense(vectors, weights).score(np.ravel, output_col)


def init_weights(
    n_inputs: int, units: list[int], gain: float, output_bias: float, seed: int
) -> Weights:
    """Create "looks linear" initial weights (Balduzzi et al., 2017), so plain gradient descent converges quickly.

    Kernels are orthogonal, and units before a ReLU come in opposite-sign pairs so that no signal is lost. The
    output kernel starts at 0, so the initial prediction is ``output_bias`` rather than noise that training must undo.
    The random seed includes ``units``, so each architecture gets different kernels.
    """
    rng = np.random.default_rng([seed, *units])
    weights = []
    for index, (fan_in, fan_out) in enumerate(zip([n_inputs, *units], units)):
        kernel = mirrored_kernel(
            rng, fan_in, fan_out, 0 < index < len(units) - 1, index < len(units) - 2
        )
        weights += [kernel, np.zeros(fan_out, np.float32)]
    weights[0] *= gain
    weights[-2:] = np.zeros_like(weights[-2]), np.full(1, output_bias, np.float32)
    return weights


def mirrored_kernel(
    rng: np.random.Generator,
    fan_in: int,
    fan_out: int,
    paired_in: bool,
    paired_out: bool,
) -> np.ndarray:
    """Sample a norm-preserving kernel, optionally with input and output channels in opposite-sign pairs."""
    n_rows, n_cols = (
        math.ceil(size / (1 + paired))
        for size, paired in ((fan_in, paired_in), (fan_out, paired_out))
    )
    basis, _ = np.linalg.qr(
        rng.standard_normal((max(n_rows, n_cols), min(n_rows, n_cols)))
    )
    kernel = basis * math.sqrt(n_rows / n_cols) if n_rows >= n_cols else basis.T
    signs = np.outer([1, -1][: 1 + paired_in], [1, -1][: 1 + paired_out])
    return np.kron(kernel, signs)[:fan_in, :fan_out].astype(np.float32)


@dataclass(frozen=True)
class TrainingSet:
    """Vectors with ``pixel_id`` and ``target``, split into mini-batches of dtype ``record`` and validation shards."""

    training: Vectors
    record: np.dtype
    batches: MiniBatches
    held_out: Shards


@contextmanager
def training_set(
    vectors: Vectors,
    holdout: Holdout,
    schedule: TrainingSchedule,
    order: RowOrder,
    dtype: type,
) -> Iterator[TrainingSet]:
    train_vectors = vectors.with_rows(lambda df: df.filter(~holdout.is_val))
    encoded_df, record_dtype = to_records(train_vectors, dtype)
    train_df, val_shards = run_concurrently(
        encoded_df.sparkSession,
        lambda: checkpoint_df(encoded_df.select("pixel_id", "record")),
        lambda: Shards(
            vectors.with_rows(lambda df: df.filter(holdout.is_val)),
            holdout.n_val,
            dtype,
        ),
    )
    with val_shards:
        batches = MiniBatches(
            train_df, schedule.batch_size, schedule.shares, order, CHUNK_ROWS
        )
        yield TrainingSet(train_vectors, record_dtype, batches, val_shards)


def train_dense(
    dataset: TrainingSet,
    shape: DenseShape,
    trainer: Trainer,
    seed: int,
    initial_weights: Weights | None = None,
) -> FitResult:
    """Train a network from scratch or from ``initial_weights``. A row's position in the epoch sets its dropout mask."""
    initial_weights = initial_weights or _init_training_weights(
        dataset.training, shape.units(), trainer, seed
    )
    n_layers = len(initial_weights) // 2
    record_dtype = dataset.record
    objective = trainer.objective
    if (len(initial_weights[0]), len(initial_weights[-1])) != (
        dataset.training.width,
        1,
    ):
        raise ValueError(
            f"the weights to start from do not map {dataset.training.width} inputs to one output"
        )

    def compute_gradients(
        weights: Weights, epoch: int, rows: list[bytes], offset: int
    ) -> tuple[np.ndarray, Weights]:
        rngs = (
            np.random.default_rng([seed, epoch, layer])
            for layer in range(n_layers - 2)
            if shape.dropout
        )
        network = dense_network(
            n_layers, [relu_with_dropout(shape.dropout, rng, offset) for rng in rngs]
        )
        return compute_gradient_sums(
            network,
            objective,
            weights,
            _iter_samples(np.frombuffer(b"".join(rows), record_dtype)),
        )

    def evaluate_shard(records: np.ndarray, weights: Weights) -> np.ndarray:
        return evaluate(
            dense_network(n_layers), objective, weights, _iter_samples(records)
        )

    # The last two layers are fused, so their per-row cost is negligible.
    is_small_batch = (
        trainer.schedule.batch_size * sum(w.size for w in initial_weights[:-4])
        <= SMALL_BATCH_THRESHOLD
    )
    weights = [w.astype(record_dtype["x"].base) for w in initial_weights]
    return trainer.train(
        weights,
        dataset.batches,
        compute_gradients,
        dataset.held_out,
        evaluate_shard,
        is_small_batch,
    )


def _init_training_weights(
    train_vectors: Vectors, units: list[int], trainer: Trainer, seed: int
) -> Weights:
    def compute_block_stats(block: np.ndarray) -> list:
        return [len(block), block[:, :-1].T @ block[:, :-1], block[:, -1].sum()]

    stats = train_vectors.append(col("target")).fold(
        compute_block_stats, add_entries, 8 * train_vectors.width**2
    )
    n_rows, gram, target_sum = stats or (1, np.zeros((1, 1)), 0.0)
    # Gradient descent is stable while the learning rate times the inputs' largest second moment stays well below 2.
    scaled_curvature = (
        trainer.schedule.learning_rate * np.linalg.eigvalsh(gram)[-1] / n_rows
    )
    gain = min(1.5, math.sqrt(0.5 / scaled_curvature)) if scaled_curvature > 0 else 1.0
    output_bias = 0.0 if isinstance(trainer.objective, Focal) else target_sum / n_rows
    return init_weights(train_vectors.width, units, gain, output_bias, seed)


def _iter_samples(records: np.ndarray) -> Iterator[Sample]:
    for chunk in chunks(len(records), CHUNK_ROWS):
        yield Sample(
            np.ascontiguousarray(records["x"][chunk]), records["target"][chunk]
        )


def run_gradient_descent(
    shards: Shards, weights: Weights, trainer: Trainer
) -> Iterator[tuple[Weights, np.ndarray]]:
    """Run exact full-batch gradient descent without dropout, yielding weights and metrics after 0, 1, 2, ... updates.

    The gradient is summed over all shards, so the updates do not depend on how the rows are partitioned.
    """
    network = dense_network(len(weights) // 2)
    objective = trainer.objective
    state = TrainingState(weights)

    def compute_shard_gradients(
        records: np.ndarray, current_weights: Weights
    ) -> list[np.ndarray]:
        metrics, gradient_sums = compute_gradient_sums(
            network, objective, current_weights, _iter_samples(records)
        )
        return [metrics, *gradient_sums]

    while totals := shards.fold(
        compute_shard_gradients, add_entries, state.weights, check_model_size(weights)
    ):
        metrics, *gradient_sums = totals
        yield state.weights, metrics
        state = trainer.step(
            state, gradient_sums, metrics[0], trainer.schedule.learning_rate
        )
