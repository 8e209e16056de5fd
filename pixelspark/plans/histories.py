"""Analyse the logs of previous training trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelspark.models.control import TrainingSchedule
from pixelspark.operators.histories import (
    replay_early_stopping,
    replay_plateau,
    compute_weighted_history,
)
from pixelspark.sources.results import Results
from pixelspark.sources.tables import DataLocation, Tables


def epoch_loss_history(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Aggregate logged batch losses into each trial's loss history, weighted by batch size. Writes ``history``."""
    history = compute_weighted_history(Tables(spark, data)["epoch_log"])
    return Results.open(spark, out, "epoch_loss_history").write("history", history)


def early_stopping(
    spark: SparkSession,
    data: DataLocation,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Replay early stopping for each logged trial to find its stopping epoch and best epoch."""
    return replay_early_stopping(Tables(spark, data)["epoch_log"], schedule)


def plateau_schedule(
    spark: SparkSession,
    data: DataLocation,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Replay the reduce-on-plateau learning rate schedule for each logged trial."""
    return replay_plateau(Tables(spark, data)["epoch_log"], schedule)
