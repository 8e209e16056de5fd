"""Early stopping and learning rate scheduling based on validation loss, shared by live training and log replay."""

from __future__ import annotations

import math
from dataclasses import dataclass

# The relative loss improvement that ends a plateau, and the learning rate reduction at or below which it is skipped.
PLATEAU_THRESHOLD = 1e-4
MIN_LR_REDUCTION = 1e-8

DEFAULT_SHARES = 8


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters and execution settings for training a network.

    Weights are updated every ``batch_size`` rows regardless of dataset size. Updates are sequential, so use large
    batches for large datasets. ``tasks`` sets the parallelism per batch and does not affect results. It defaults to
    `DEFAULT_SHARES`, or to one when a dense network's batch costs less than launching a job.
    A checkpoint is saved at the end of an epoch if ``save_seconds`` have elapsed since the last one.
    """

    epochs: int = 300
    tasks: int | None = None
    batch_size: int = 16_384
    learning_rate: float = 0.1
    weight_decay: float = 0.0001
    plateau_factor: float = 0.2
    plateau_patience: int = 5
    stop_patience: int = 30
    least_gain: float = 1e-8
    save_seconds: float = 300

    @property
    def name(self) -> str:
        return f"{self.learning_rate:g}_{self.weight_decay:g}"

    @property
    def shares(self) -> int:
        """The approximate number of partial gradient sums per batch."""
        return DEFAULT_SHARES if self.tasks is None else self.tasks


class EarlyStopping:
    """Stops after ``stop_patience`` epochs that fail to improve on the previous one. A new best loss resets the count.

    The first epoch only serves as a baseline and is never selected as the best.
    """

    def __init__(self, schedule: TrainingSchedule):
        self.schedule = schedule
        self.epochs_run = 0
        self.stop_epoch: int | None = None
        self.best_epoch: int | None = None
        self.best_loss = math.inf
        self._previous = math.nan
        self._stalls = 0

    def observe(self, epoch: int, loss: float) -> None:
        if self.stop_epoch is not None:
            return
        if self.epochs_run:
            if loss < self.best_loss - self.schedule.least_gain:
                self.best_epoch, self.best_loss, self._stalls = epoch, loss, 0
            elif self._previous - loss < self.schedule.least_gain:
                self._stalls += 1
            if self._stalls >= self.schedule.stop_patience:
                self.stop_epoch = epoch
        self.epochs_run += 1
        self._previous = loss


class ReduceLROnPlateau:
    """Reduces the learning rate once the loss has failed to improve for more than ``plateau_patience`` epochs."""

    def __init__(self, schedule: TrainingSchedule):
        self.schedule = schedule
        self.rate = schedule.learning_rate
        self.bad_epochs = 0
        self._best = math.inf

    def observe(self, loss: float) -> bool:
        """Record an epoch's loss and return whether the learning rate was reduced."""
        if loss < self._best * (1 - PLATEAU_THRESHOLD):
            self._best, self.bad_epochs = loss, 0
            return False
        self.bad_epochs = (self.bad_epochs + 1) % (self.schedule.plateau_patience + 1)
        reduced_rate = self.rate * self.schedule.plateau_factor
        if self.bad_epochs or self.rate - reduced_rate <= MIN_LR_REDUCTION:
            return False
        self.rate = reduced_rate
        return True
