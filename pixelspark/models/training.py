"""Synchronous data-parallel training.

For each mini-batch, every task sums the gradients over its shard, and the partial sums are aggregated into one update.
The weight updates therefore match single-machine training, regardless of partitioning. Batches too small to justify a
Spark job each use relay mode: one task applies many updates sequentially and passes on only the training state.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple, Protocol

import numpy as np
from pyspark import inheritable_thread_target

from pixelspark.models.control import EarlyStopping, ReduceLROnPlateau, TrainingSchedule
from pixelspark.models.layers import Layer, Weights
from pixelspark.models.objectives import TALLY_SIZE, Objective, measures
from pixelspark.models.weights import check_model_size
from pixelspark.operators.folding import merge_all
from pixelspark.operators.minibatches import Batch, MiniBatches, Relay, Share
from pixelspark.operators.shards import CachedBlocks
from pixelspark.session import PicklableFunction, broadcast

log = logging.getLogger(__name__)

# Decay rates of Adam's two moment estimates, and the epsilon that prevents division by zero (Kingma and Ba, 2015).
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# Evaluates one batch: maps weights to the batch's metric totals, followed by the gradients of its summed loss.
Step = Callable[[Weights], list[np.ndarray]]


class Sample(NamedTuple):
    """Input rows or an image, with the targets for the outputs at index ``at``."""

    inputs: np.ndarray
    target: np.ndarray
    at: Any = slice(None)


def evaluate(
    network: Layer, objective: Objective, weights: Weights, samples: Iterable[Sample]
) -> np.ndarray:
    """Return the objective's metric totals over the samples."""
    sample_stats = (
        objective.tally(network(weights, inputs)[0][index].ravel(), target)
        for inputs, target, index in samples
    )
    return sum(sample_stats, np.zeros(TALLY_SIZE))


def compute_gradient_sums(
    network: Layer, objective: Objective, weights: Weights, samples: Iterable[Sample]
) -> tuple[np.ndarray, Weights]:
    """Return the objective's metric totals over the samples and the gradients of their summed loss."""
    stats, grad_sums = np.zeros(TALLY_SIZE), None
    for inputs, target, index in samples:
        outputs, backward = network(weights, inputs)
        output, output_grad, gradients = (
            outputs[index].ravel(),
            np.zeros_like(outputs),
            [None] * len(weights),
        )
        output_grad[index] = objective.slope(output, target)[:, None]
        backward(output_grad, gradients)
        stats += objective.tally(output, target)
        if grad_sums is None:
            grad_sums = [
                gradient.astype(param.dtype, "C", copy=False)
                for param, gradient in zip(weights, gradients)
            ]
        else:
            _add_in_place(grad_sums, gradients)
    return stats, grad_sums or [np.zeros_like(param) for param in weights]


def _add_in_place(total: Weights, more: Weights) -> Weights:
    for acc, increment in zip(total, more, strict=True):
        acc += increment
    return total


class TrainingState(NamedTuple):
    """The weights and optimiser state carried from one step to the next."""

    weights: Weights
    memory: Sequence[np.ndarray] = ()


# Runs one epoch: maps the state and learning rate to the new state, the number of updates and the metric totals.
EpochRunner = Callable[[TrainingState, float], tuple[TrainingState, int, np.ndarray]]


def gradient_descent(
    state: TrainingState, gradients: Weights, rate: float
) -> TrainingState:
    return TrainingState(
        [param - rate * gradient for param, gradient in zip(state.weights, gradients)]
    )


def adam_step(state: TrainingState, gradients: Weights, rate: float) -> TrainingState:
    """Apply one Adam update, using bias-corrected moving averages of the gradient and its square."""
    steps, *moments = state.memory or [0.0] * (1 + 2 * len(gradients))
    m_factor, v_factor = ((1 - beta) / (1 - beta ** (steps + 1)) for beta in ADAM_BETAS)
    weights, optimiser_state = [], [steps + 1]
    for param, gradient, m, v in zip(
        state.weights, gradients, moments[::2], moments[1::2]
    ):
        m = m + m_factor * (gradient - m)
        v = v + v_factor * (gradient * gradient - v)
        weights.append(param - rate * m / (np.sqrt(v) + ADAM_EPSILON))
        optimiser_state += [m, v]
    return TrainingState(weights, optimiser_state)


class EpochMetrics(NamedTuple):
    epoch: int
    n_updates: int
    learning_rate: float
    train_loss: float
    train_metric: float | None
    val_loss: float | None
    val_metric: float | None


class TrainingProgress(NamedTuple):
    """A checkpoint taken after an epoch. The learning rate and patience counters are derived from the history."""

    state: TrainingState
    best_weights: Weights
    history: list[EpochMetrics]


class CheckpointStore(Protocol):
    """Persists the checkpoints of one training run across job restarts."""

    def note(self, progress: TrainingProgress) -> None: ...

    def latest(self) -> TrainingProgress | None: ...


@dataclass(frozen=True)
class FitResult:
    """The best epoch's weights and the full history. ``best`` is None if there were no training rows."""

    weights: Weights
    best: EpochMetrics | None
    history: list[EpochMetrics]
    history_schema: str


@dataclass(frozen=True)
class Trainer:
    """Runs the training loop for a given objective, optimiser and schedule.

    If ``journal`` is set, an interrupted run resumes from its latest checkpoint. Batches and dropout depend only on
    the epoch number, so the final weights and history match those of an uninterrupted run.
    """

    objective: Objective
    optimiser: Callable[[TrainingState, Weights, float], TrainingState]
    schedule: TrainingSchedule
    journal: CheckpointStore | None = None

    def step(
        self, state: TrainingState, grad_sums: Weights, n_rows: float, rate: float
    ) -> TrainingState:
        """Average the summed gradients, add weight decay and apply one optimiser update."""
        decay = self.schedule.weight_decay
        gradients = [
            grad_sum / float(n_rows) + decay * param
            for grad_sum, param in zip(grad_sums, state.weights)
        ]
        return self.optimiser(state, gradients, rate)

    def train(
        self,
        weights: Weights,
        batches: MiniBatches,
        grad_fn: Callable[[Weights, int, list[bytes], int], tuple[np.ndarray, Weights]],
        val_blocks: CachedBlocks,
        eval_fn: Callable[[Any, Weights], np.ndarray],
        prefer_relay: bool = False,
    ) -> FitResult:
        """Run `fit` on the cluster.

        Both callbacks run on executors. ``grad_fn(weights, epoch, records, offset)`` returns `compute_gradient_sums`
        for the batch shard starting at ``offset``, and ``eval_fn(block, weights)`` returns the metric totals of a
        validation block. Set ``prefer_relay`` when job startup costs more time than distributing a batch saves.
        """
        model_bytes = check_model_size(weights)
        sc = batches.spark.sparkContext

        def aggregate_gradients(
            epoch: int, batch: Batch, current_weights: Weights
        ) -> list[np.ndarray]:
            def compute_shard_gradients(
                records: list[bytes], offset: int
            ) -> list[np.ndarray]:
                stats, grad_sums = grad_fn_bc.value(
                    weights_bc.value, epoch, records, offset
                )
                return [stats, *grad_sums]

            with broadcast(sc, current_weights) as weights_bc:
                return batch.fold(compute_shard_gradients, _add_in_place, model_bytes)

        @inheritable_thread_target(batches.spark)
        def validate(current_weights: Weights) -> np.ndarray:
            stats = val_blocks.fold(eval_fn, np.add, current_weights)
            return np.zeros(TALLY_SIZE) if stats is None else stats

        checkpoint = self.journal.latest() if self.journal else None
        start_epoch = len(checkpoint.history) if checkpoint else 0
        if batches.can_relay and (
            prefer_relay if self.schedule.tasks is None else self.schedule.tasks == 1
        ):
            relays = enumerate(
                batches.relays(self.schedule.epochs, start_epoch), start_epoch
            )
            epoch_runners = (
                partial(self._relayed, grad_fn, epoch, relay) for epoch, relay in relays
            )
            return self._run(
                weights, lambda _: next(epoch_runners, None), validate, checkpoint
            )
        epochs = enumerate(
            batches.epochs(self.schedule.epochs, start_epoch), start_epoch
        )
        steps = (
            (partial(aggregate_gradients, epoch, batch) for batch in epoch_batches)
            for epoch, epoch_batches in epochs
        )
        # Broadcast the gradient function once: pickling or unpickling it for every batch would delay all tasks.
        with broadcast(sc, PicklableFunction(grad_fn)) as grad_fn_bc:
            return self.fit(weights, steps, validate, checkpoint)

    def _relayed(
        self,
        grad_fn: Callable,
        epoch: int,
        relay: Relay,
        state: TrainingState,
        rate: float,
    ) -> tuple[TrainingState, int, np.ndarray]:
        """Run one epoch in relay mode, applying the updates on the executors. See `EpochRunner`."""
        trainer = replace(self, journal=None)

        def train_batch(acc: tuple, shards: list[Share]) -> tuple:
            weights, optimiser_state, n_updates, train_stats = acc
            partials = (grad_fn(weights, epoch, *shard) for shard in shards)
            stats, *grad_sums = merge_all(
                ([stats, *grad_sums] for stats, grad_sums in partials), _add_in_place
            )
            if not stats[0]:
                return acc
            return (
                *trainer.step(
                    TrainingState(weights, optimiser_state), grad_sums, stats[0], rate
                ),
                n_updates + 1,
                train_stats + stats,
            )

        *state, n_updates, train_stats = relay.fold(
            train_batch, (*state, 0, np.zeros(TALLY_SIZE))
        )
        return TrainingState(*state), n_updates, train_stats

    def fit(
        self,
        weights: Weights,
        epochs: Iterable[Iterable[Step]],
        validate: Callable[[Weights], np.ndarray],
        checkpoint: TrainingProgress | None = None,
    ) -> FitResult:
        """Apply one update per step until early stopping triggers or ``epochs`` is exhausted.

        When resuming from ``checkpoint``, ``epochs`` must hold only the remaining epochs. Gradients do not depend on the
        learning rate, so each epoch's first gradient is computed while the previous epoch is being validated.
        """
        epochs = iter(epochs)

        def prepare_epoch(current_weights: Weights) -> EpochRunner | None:
            steps = iter(next(epochs, ()))
            return (sums := compute_next_sums(steps, current_weights)) and partial(
                run_epoch, steps, sums
            )

        def compute_next_sums(
            steps: Iterator[Step], current_weights: Weights
        ) -> list[np.ndarray] | None:
            return next(
                (sums for step in steps if (sums := step(current_weights))[0][0]), None
            )

        def run_epoch(
            steps: Iterator[Step], sums: list, state: TrainingState, rate: float
        ) -> tuple[TrainingState, int, np.ndarray]:
            n_updates, train_stats = 0, np.zeros(TALLY_SIZE)
            while sums:
                state = self.step(state, sums[1:], sums[0][0], rate)
                n_updates = n_updates + 1
                train_stats = train_stats + sums[0]
                sums = compute_next_sums(steps, state.weights)
            return state, n_updates, train_stats

        return self._run(weights, prepare_epoch, validate, checkpoint)

    def _run(
        self,
        weights: Weights,
        prepare_epoch: Callable[[Weights], EpochRunner | None],
        validate: Callable[[Weights], np.ndarray],
        checkpoint: TrainingProgress | None,
    ) -> FitResult:
        """Run the epoch loop. ``prepare_epoch`` sets up the next epoch, if any, while the previous one is validated."""
        early_stopping = EarlyStopping(self.schedule)
        lr_scheduler = ReduceLROnPlateau(self.schedule)
        state, weights, restored_history = checkpoint or TrainingProgress(
            TrainingState(weights), weights, []
        )
        history = []
        best = None
        saved_at = time.monotonic()

        def record_epoch(metrics: EpochMetrics) -> bool:
            """Update the history, early stopping and scheduler, and return whether this epoch is the best so far."""
            history.append(metrics)
            monitored_loss = (
                metrics.train_loss if metrics.val_loss is None else metrics.val_loss
            )
            early_stopping.observe(metrics.epoch, monitored_loss)
            lr_scheduler.observe(monitored_loss)
            return metrics.epoch in (0, early_stopping.best_epoch)

        for metrics in restored_history:
            best = metrics if record_epoch(metrics) else best
        run_epoch = prepare_epoch(state.weights)
        with ThreadPoolExecutor(max_workers=1) as pool:
            while run_epoch and early_stopping.stop_epoch is None:
                epoch, (state, n_updates, train_stats) = len(history), run_epoch(
                    state, lr_scheduler.rate
                )
                if not n_updates:
                    break
                val_future = pool.submit(validate, state.weights)
                run_epoch = prepare_epoch(state.weights)
                metric_values = *measures(self.objective, train_stats), *measures(
                    self.objective, val_future.result()
                )
                log.info(
                    "%s",
                    metrics := EpochMetrics(
                        epoch, n_updates, lr_scheduler.rate, *metric_values
                    ),
                )
                if record_epoch(metrics):
                    weights, best = state.weights, metrics
                if (
                    self.journal
                    and time.monotonic() - saved_at >= self.schedule.save_seconds
                ):
                    self.journal.note(TrainingProgress(state, weights, list(history)))
                    saved_at = time.monotonic()

        metric_name = self.objective.metric_name
        metrics_ddl = ", ".join(
            f"{split}_loss double, {split}_{metric_name} double"
            for split in ("train", "val")
        )
        return FitResult(
            weights,
            best,
            history,
            f"epoch int, n_updates bigint, learning_rate double, {metrics_ddl}",
        )
