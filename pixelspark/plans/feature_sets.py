"""Compare feature files by how well they predict the density. Makes no assumptions about a file's columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from pixelspark.models.linear import LinearModel, least_squares, mean_squared_error
from pixelspark.models.weights import load_weights, weights_to_df
from pixelspark.operators.cleaning import has_density
from pixelspark.operators.lookup import drop_listed, keep_listed
from pixelspark.operators.moments import Moments, moments_of
from pixelspark.plans.inputs import feature_vectors, drop_excluded_slides, with_features
from pixelspark.session import run_concurrently, create_local_df
from pixelspark.sources.results import Results
from pixelspark.sources.tables import SCHEMAS, DataLocation, Tables

MODEL = "root_density"
COMPARISON_SCHEMA = "feature_set string, n_features int, n_train bigint, n_val bigint, train_r2 double, val_mse double, val_r2 double"


def compare_feature_files(
    spark: SparkSession,
    data: DataLocation,
    files: Mapping[str, str],
    out: str | None = None,
) -> DataFrame:
    """Fit a least-squares model of square-root density on each named feature file, and evaluate it on new slides.

    The earlier slides, which have a saved scaler, form the training set. Writes ``weights`` and ``features`` (the
    feature names and count) under ``models/<name>`` for `score_feature_file`.
    """
    layout = Tables(spark, data).layout
    results = Results.open(spark, out, "compare_feature_files")

    def evaluate_file(name: str, path: str) -> tuple:
        tables = Tables(
            spark, replace(layout, paths={**layout.paths, "learned_features": path})
        )
        return name, *_fit_and_evaluate(tables, results.child(f"models/{name}"))

    rows = run_concurrently(
        spark, *(partial(evaluate_file, *file) for file in files.items())
    )
    return results.write_rows("comparison", rows, COMPARISON_SCHEMA)


def score_feature_file(
    spark: SparkSession, data: DataLocation, model: str
) -> DataFrame:
    """Score a feature file's finite rows with a model saved by `compare_feature_files`. Feature counts must match."""
    tables = Tables(spark, data)
    weights = load_weights(
        Results(spark, model).read("weights", SCHEMAS["model_weights"]), MODEL
    )
    sqrt_density = LinearModel.from_weights(weights).output("features", tables.width())
    return (
        tables.features()
        .filter("finite")
        .select("pixel_id", sqrt_density.alias("root_density"))
    )


def _fit_and_evaluate(tables: Tables, results: Results) -> tuple:
    spark = tables.spark
    train_slides = tables["saved_scalers"].select("run")
    pixels = drop_excluded_slides(
        tables["pixels"].filter(has_density() & col("run").isNotNull()), tables
    )
    splits = (
        with_features(df.select("pixel_id", "density_cd8"), tables, in_place=True)
        for df in (
            keep_listed(pixels, "run", train_slides),
            drop_listed(pixels, "run", train_slides),
        )
    )
    train, val = (
        moments_of(feature_vectors(df, tables).append(sqrt("density_cd8")))
        for df in splits
    )
    model = least_squares(train)
    results.write_all(
        weights=weights_to_df(spark, MODEL, model.to_weights()),
        features=create_local_df(
            spark,
            [(tables.width(), tables.feature_names)],
            "n_features int, names array<string>",
        ),
    )
    (_, train_r2), val_metrics = _compute_mse_and_r2(model, train), (
        _compute_mse_and_r2(model, val) if train.n else (None, None)
    )
    return tables.width(), train.n, val.n, train_r2, *val_metrics


def _compute_mse_and_r2(
    model: LinearModel, moments: Moments
) -> tuple[float | None, float | None]:
    """Return the mean squared error and R-squared."""
    mse = mean_squared_error(model, moments)
    variance = float(moments.covariance[-1, -1])
    return mse, 1 - mse / variance if variance else None
