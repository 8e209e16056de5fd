"""Train, apply and validate linear density models."""

from __future__ import annotations

import logging
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt, when

from pixelspark.functions.transforms import get_target_transform
from pixelspark.functions.values import clip, is_finite, nan_to_null_columns
from pixelspark.models.linear import (
    LinearModel,
    apply_own_model,
    descent_path,
    fit_leaving_each_out,
    least_squares,
    mean_squared_error,
    standardise,
)
from pixelspark.models.weights import load_weights, weights_to_df
from pixelspark.operators import agreement
from pixelspark.operators.cleaning import has_density
from pixelspark.operators.moments import Moments, moments_of
from pixelspark.operators.splits import SEED, select_holdout
from pixelspark.operators.vectors import Vectors
from pixelspark.plans.inputs import (
    aligned_spectra,
    feature_vectors,
    drop_excluded_slides,
    find_unmatched_pixel_ids,
    with_features,
)
from pixelspark.plans.reductions import reduce_spectra
from pixelspark.session import run_concurrently, checkpoint_df, create_local_df
from pixelspark.sources.results import Results
from pixelspark.sources.tables import DataLocation, Tables

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3


def saved_linear_output(tables: Tables, weights: DataFrame | None = None) -> Column:
    """Return a column that applies the 'linear' model in ``weights`` (default: ``model_weights``) to ``features``."""
    saved_weights = load_weights(
        tables["model_weights"] if weights is None else weights, "linear"
    )
    return LinearModel.from_weights(saved_weights).output("features", tables.width())


def _load_targets(tables: Tables) -> DataFrame:
    return (
        tables["pixels"]
        .filter(is_finite("density_cd8"))
        .select("pixel_id", col("density_cd8").alias("target"))
    )


def _feature_moments(examples: DataFrame, tables: Tables) -> Moments:
    return moments_of(feature_vectors(examples, tables).append(col("target")))


def _sqrt_to_density(sqrt_column: str) -> Column:
    return get_target_transform("sqrt").inverse(clip(sqrt_column))


def linear_train(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    learning_rate: float = 0.01,
    epochs: int = 100,
    validation_share: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Regress density on the learned features with full-batch gradient descent, then predict with the reloaded model.

    Writes the final epoch's ``weights``, ``history``, ``quarantine`` and a three-row ``preview``.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "linear_train")
    examples, _ = run_concurrently(
        spark,
        lambda: checkpoint_df(with_features(_load_targets(tables), tables)),
        lambda: results.write(
            "quarantine", find_unmatched_pixel_ids(tables, "learned_features")
        ),
    )
    holdout = select_holdout(examples, "pixel_id", validation_share, seed=seed)
    train_moments, val_moments = run_concurrently(
        spark,
        lambda: _feature_moments(examples.filter(~holdout.is_val), tables),
        lambda: _feature_moments(examples.filter(holdout.is_val), tables),
    )
    epoch_models = descent_path(train_moments, learning_rate, epochs)
    history = [
        (
            epoch,
            mean_squared_error(previous_model, train_moments),
            mean_squared_error(model, val_moments),
        )
        for epoch, (previous_model, model) in enumerate(pairwise(epoch_models))
    ]
    outputs = results.write_all(
        weights=weights_to_df(spark, "linear", epoch_models[-1].to_weights()),
        history=create_local_df(
            spark, history, "epoch int, train_loss double, val_loss double"
        ),
    )
    predicted = saved_linear_output(tables, outputs["weights"]).alias("predicted")
    predictions = examples.select(
        "pixel_id", holdout.split.alias("split"), "target", predicted
    )
    preview = results.write(
        "preview", predictions.orderBy("pixel_id").limit(PREVIEW_ROWS)
    )
    log.info("first predictions: %s", preview.take(PREVIEW_ROWS))
    return predictions


def linear_score(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Score every aligned pixel with the saved linear model. Writes ``predictions`` and ``quarantine``."""
    tables = Tables(spark, data)
    results = Results.open(spark, out, "linear_score")
    predicted = when(col("finite"), saved_linear_output(tables))
    scores = tables.features().select("pixel_id", predicted.alias("predicted"))
    return results.write_all(
        predictions=tables["pixels"]
        .select("pixel_id", *nan_to_null_columns("density_cd8"))
        .join(scores, "pixel_id"),
        quarantine=find_unmatched_pixel_ids(tables, "learned_features"),
    )["predictions"]


def linear_gradient_descent(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    learning_rate: float = 0.01,
    epochs: int = 100,
) -> DataFrame:
    """Run full-batch gradient descent on all pixels and return the loss and parameters for each epoch.

    Writes ``history`` and the final ``weights``.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "linear_gradient_descent")
    moments = _feature_moments(with_features(_load_targets(tables), tables), tables)
    epoch_models = descent_path(moments, learning_rate, epochs if moments.n else 0)
    history = [
        (epoch, mean_squared_error(epoch_models[epoch], moments), *model)
        for epoch, model in enumerate(epoch_models[1:])
    ]
    return results.write_all(
        history=create_local_df(
            spark, history, "epoch int, loss double, bias double, weights array<double>"
        ),
        weights=weights_to_df(spark, "linear", epoch_models[-1].to_weights()),
    )["history"]


def linear_least_squares(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Regress density on standardised spectra with closed-form least squares.

    Returns one coefficient per channel, with the intercept as channel -1. Writes ``coefficients``, which also includes
    the ``mean`` and ``spread`` used to standardise each channel.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "linear_least_squares")
    moments = moments_of(
        aligned_spectra(_load_targets(tables), tables).finite().append(col("target"))
    )
    standardised_moments, stddevs = standardise(moments)
    model = least_squares(standardised_moments)
    rows = [
        (-1, model.bias, None, None),
        *zip(range(len(stddevs)), model.slopes, moments.mean, stddevs),
    ]
    schema = "channel int, coefficient double, mean double, spread double"
    return results.write_rows("coefficients", rows if moments.n else [], schema).select(
        "channel", "coefficient"
    )


def component_regression_by_slide(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    components: int = 32,
) -> DataFrame:
    """Regress the square root of density on principal components of the preprocessed spectra, and evaluate per slide.

    Writes ``slide_scalers``, ``reduction`` and ``weights``.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "component_regression_by_slide")
    reduced_spectra, _ = reduce_spectra(tables, results, "pca", components)
    densities = tables["pixels"].filter(has_density()).select("pixel_id", "density_cd8")
    joined_df = checkpoint_df(
        reduced_spectra.to_frame("components").join(densities, "pixel_id")
    )
    examples = Vectors.of(joined_df, "components", components)
    model = least_squares(moments_of(examples.append(sqrt("density_cd8"))))
    results.write("weights", weights_to_df(spark, "linear", model.to_weights()))
    sqrt_predictions = joined_df.withColumn(
        "root", model.output("components", components)
    )
    return (
        sqrt_predictions.withColumn("predicted", _sqrt_to_density("root"))
        .groupBy("run")
        .agg(
            count("*").alias("n"),
            avg("predicted").alias("mean_predicted"),
            agreement.mse().alias("mse"),
            agreement.pearson().alias("pearson"),
        )
    )


def slide_holdout_validation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate how well a linear model generalises to unseen slides with leave-one-slide-out cross-validation."""
    tables = Tables(spark, data)
    pixels = drop_excluded_slides(
        tables["pixels"].filter(has_density() & col("run").isNotNull()), tables
    )
    examples = feature_vectors(with_features(pixels, tables), tables).carrying(
        "run", "density_cd8"
    )
    models = fit_leaving_each_out(examples.append(sqrt("density_cd8")), "run")
    sqrt_predictions = examples.combine(
        models, examples.width + 1, apply_own_model, width=1
    )
    by_slide = (
        sqrt_predictions.score(np.ravel, "root")
        .withColumn("predicted", _sqrt_to_density("root"))
        .groupBy("run")
    )
    return by_slide.agg(
        count("*").alias("n"), agreement.mse().alias("mse"), agreement.r2().alias("r2")
    )
