"""Fine-tune a saved dense network on current data with exact, resumable full-batch gradient descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixelspark.models.dense import run_gradient_descent
from pixelspark.models.objectives import measures
from pixelspark.models.training import Trainer, gradient_descent
from pixelspark.models.weights import load_weights, weights_to_df
from pixelspark.operators.shards import Shards
from pixelspark.plans.dense_training import Classifier, Regressor, Settings
from pixelspark.plans.inputs import feature_vectors, drop_excluded_slides, with_features
from pixelspark.session import checkpoint_df, create_local_df
from pixelspark.sources.results import Results
from pixelspark.sources.stores import AppendStore
from pixelspark.sources.tables import SCHEMAS, DataLocation, Tables


def continue_training(
    tables: Tables,
    results: Results,
    settings: Settings,
    updates: int,
    save_every: int = 5,
) -> DataFrame:
    """Train the saved model to ``updates`` total exact full-batch updates, resuming from any checkpoint in ``results``.

    Returns ``(step, loss, metric)`` for each step. ``weights/version=<step>`` is written every ``save_every`` updates,
    after the ``history`` up to that step, so training can be interrupted at any point and safely resumed.
    """
    spark = tables.spark
    pixels = drop_excluded_slides(tables["pixels"], tables).select(
        "pixel_id", settings.target().alias("target")
    )
    examples = checkpoint_df(with_features(pixels.filter("target IS NOT NULL"), tables))
    trainer = Trainer(settings.objective(examples), gradient_descent, settings.schedule)

    checkpoints = AppendStore(results.child("weights"), SCHEMAS["model_weights"])
    history = AppendStore(
        results.child("history"),
        f"step int, loss double, {trainer.objective.metric_name} double",
    )
    saved_step = max(checkpoints.versions(), default=-1)
    if saved_step < updates:
        weights_df = (
            tables["model_weights"]
            if saved_step < 0
            else checkpoints.read([saved_step])
        )
        with Shards(
            feature_vectors(examples, tables),
            examples.count(),
            np.float64,
            min_rows=1024,
        ) as shards:
            iterations, pending_rows = (
                run_gradient_descent(
                    shards, load_weights(weights_df, settings.model), trainer
                ),
                [],
            )
            for step, (weights, totals) in zip(
                range(max(saved_step, 0), updates + 1), iterations
            ):
                if step > saved_step:
                    pending_rows.append((step, *measures(trainer.objective, totals)))
                if pending_rows and (
                    step == updates or step > 0 and step % save_every == 0
                ):
                    history.append(
                        create_local_df(spark, pending_rows, history.schema), step
                    )
                    checkpoints.append(
                        weights_to_df(spark, settings.model, weights), step
                    )
                    pending_rows = []
    return (
        history.read(checkpoints.versions())
        .drop("version")
        .filter(col("step") <= updates)
    )


def mlp_regression_resume(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    stops: Sequence[int] = (5, 10),
    settings: Regressor = Regressor(),
) -> DataFrame:
    """Continue training the saved regressor on current data.

    Training stops at each update count in ``stops`` and resumes using only the state saved in ``out``.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "mlp_regression_resume")
    for stop in stops[:-1]:
        continue_training(tables, results, settings, stop)
    return continue_training(tables, results, settings, stops[-1])


def mlp_classification_fine_tune(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    updates: int = 10,
    settings: Classifier = Classifier(),
) -> DataFrame:
    """Fine-tune the saved classifier on current data with exact full-batch gradient descent on the focal loss."""
    results = Results.open(spark, out, "mlp_classification_fine_tune")
    return continue_training(
        Tables(spark, data), results, settings, updates, save_every=10
    )
