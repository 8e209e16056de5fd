"""Compute loss histories from logged training trials, and replay early stopping and learning rate scheduling.

Both rules depend on their own earlier decisions, so window functions cannot express them. Spark deduplicates
the log, partitions it by trial and sorts each partition; each task then streams its epochs in constant memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, try_divide
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelspark.functions.values import is_finite, nan_to_null_columns
from pixelspark.models.control import EarlyStopping, ReduceLROnPlateau, TrainingSchedule

OUTPUT_BATCH_ROWS = 10_000

Losses = Iterator[tuple[int, float]]


def compute_weighted_history(log_df: DataFrame) -> DataFrame:
    """Return ``(trial_id, epoch, n_rows, train_loss, val_loss)``, weighting each valid batch's loss by its row count."""
    valid_batches = F.filter(
        "batches", lambda batch: (batch["n_rows"] > 0) & is_finite(batch["loss"])
    )
    n_rows = aggregate(
        valid_batches, lit(0).cast("bigint"), lambda acc, batch: acc + batch["n_rows"]
    )
    loss_sum = aggregate(
        valid_batches,
        lit(0.0),
        lambda acc, batch: acc + batch["n_rows"] * batch["loss"],
    )
    totals_df = log_df.select(
        "trial_id",
        "epoch",
        coalesce(n_rows, lit(0)).alias("n_rows"),
        loss_sum.alias("loss"),
        "val_loss",
    )
    return totals_df.dropDuplicates(["trial_id", "epoch"]).select(
        "trial_id",
        "epoch",
        "n_rows",
        try_divide("loss", "n_rows").alias("train_loss"),
        *nan_to_null_columns("val_loss"),
    )


def replay_early_stopping(log_df: DataFrame, schedule: TrainingSchedule) -> DataFrame:
    """Replay early stopping and return each trial's epoch count, stop epoch, best epoch and best loss."""

    def replay_trial(losses: Losses) -> Iterator[tuple]:
        early_stopping = EarlyStopping(schedule)
        for epoch, loss in losses:
            early_stopping.observe(epoch, loss)
        yield early_stopping.epochs_run, early_stopping.stop_epoch, early_stopping.best_epoch, (
            None if early_stopping.best_epoch is None else early_stopping.best_loss
        )

    return _map_trials(
        log_df,
        replay_trial,
        "epochs_run int, stop_epoch int, best_epoch int, best_val_loss double",
    )


def replay_plateau(log_df: DataFrame, schedule: TrainingSchedule) -> DataFrame:
    """Replay `ReduceLROnPlateau` and return each trial's learning rate after every epoch with a non-null loss."""

    def replay_trial(losses: Losses) -> Iterator[tuple]:
        lr_scheduler = ReduceLROnPlateau(schedule)
        for epoch, loss in losses:
            reduced = lr_scheduler.observe(loss)
            yield epoch, lr_scheduler.rate, lr_scheduler.bad_epochs, reduced

    return _map_trials(
        log_df,
        replay_trial,
        "epoch int, learning_rate double, bad_epochs int, reduced boolean",
    )


def _map_trials(
    log_df: DataFrame, trial_fn: Callable[[Losses], Iterator[tuple]], output_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(f"trial_id bigint, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        log_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        results = (
            (trial_id, *result)
            for trial_id, epochs in groupby(log_rows, itemgetter(0))
            for result in trial_fn(
                (epoch, loss) for _, epoch, loss in epochs if loss is not None
            )
        )
        while rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*rows)), arrow_schema)

    epochs_df = log_df.select("trial_id", "epoch", "val_loss").distinct()
    return (
        epochs_df.repartition("trial_id")
        .sortWithinPartitions("trial_id", "epoch")
        .mapInArrow(process_partition, schema)
    )
