"""Select, save and apply MLlib pipelines (``PipelineModel``)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelspark import ml
from pixelspark.functions.lists import assemble
from pixelspark.functions.transforms import get_target_transform
from pixelspark.ml.base import with_vector_size
from pixelspark.models.linear import LinearModel, least_squares, mean_squared_error
from pixelspark.models.reduction import (
    METHODS,
    ReductionModel,
    ICAModel,
    check_method,
    fit_reduction,
)
from pixelspark.operators.cleaning import has_density
from pixelspark.operators.folding import fold, merge_all, deserialise_summaries
from pixelspark.operators.lookup import collect_bounded
from pixelspark.operators.moments import Moments, merge, compute_moments_by_key
from pixelspark.operators.scaling import scale_and_log
from pixelspark.operators.vectors import Vectors
from pixelspark.plans.dense_training import Classifier, Regressor
from pixelspark.plans.features import ALL_STEPS, PreparationConfig, saved_scalers
from pixelspark.plans.inputs import drop_excluded_slides, load_study_spectra
from pixelspark.plans.runs import Run
from pixelspark.session import run_concurrently, checkpoint_df
from pixelspark.sources.feather import FeatherFiles
from pixelspark.sources.fitted import load_record
from pixelspark.sources.folders import MAX_FOLDERS
from pixelspark.sources.results import Results
from pixelspark.sources.tables import DataLocation, Tables

# Errors within this relative tolerance differ only by rounding and count as tied.
TIE_TOLERANCE = 1e-9

FOLD_ERRORS_SCHEMA = "method string, n_components int, fold int, n bigint, mse double"
CHOICES_SCHEMA = "method string, n_components int, n_channels int, n bigint, mse double, is_best boolean"


def _read_peaks(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Read a wide Parquet or Feather file as ``(pixel_id, run, features)``, treating all other columns as channels."""
    source = (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else FeatherFiles(spark, path)
    )
    columns = source.columns if isinstance(source, DataFrame) else source.names
    channels = {
        index: name
        for index, name in enumerate(columns)
        if name not in ("pixel_id", "run")
    }
    if isinstance(source, DataFrame):
        df = source.select(
            "pixel_id", "run", assemble(list(channels.values())).alias("features")
        )
    else:
        df = source.read(list(channels)).withColumnRenamed("vector", "features")
    return with_vector_size(df, "features", len(channels)), len(channels)


def _save_and_reload(model: PipelineModel, results: Results) -> PipelineModel:
    """Save the pipeline as ``chain`` in the result store and return the reloaded copy."""
    model.write().overwrite().save(results.path("chain"))
    return PipelineModel.load(results.path("chain"))


def cross_validate_reductions(
    spark: SparkSession,
    data: DataLocation,
    peaks: str,
    out: str | None = None,
    methods: Sequence[str] = METHODS,
    sizes: Sequence[int] = (32, 128),
    folds: int = 10,
    transform: str = "sqrt",
) -> DataFrame:
    """Select a dimensionality reduction by cross-validating a linear model on its output, and save the best pipeline.

    ``peaks`` is a file of ``pixel_id``, ``run`` and any number of channels. Included slides are assigned to folds
    round-robin by name, and both axes and coefficients are fitted without the held-out fold. All those fits and errors
    are derived from per-fold moments computed in one pass, so extra candidates need no extra scans.

    Returns each candidate's mean squared error on the transformed density; null with fewer than two slides. Ties go to
    fewer components and then to the earlier method. Writes ``fold_errors`` and ``chain``, for `apply_chain`.
    """
    for method in methods:
        check_method(method)
    tables = Tables(spark, data)
    results = Results.open(spark, out, "cross_validate_reductions")
    spectra, n_channels = _read_peaks(spark, peaks)
    spectra = drop_excluded_slides(spectra.filter("run IS NOT NULL"), tables)
    densities = tables["pixels"].filter(has_density()).select("pixel_id", "density_cd8")
    scaler, labelled_df = run_concurrently(
        spark,
        lambda: ml.SlideScaler().fit(spectra),
        lambda: checkpoint_df(spectra.join(densities, "pixel_id")),
    )
    prepared = scale_and_log(
        Vectors.of(labelled_df, "features", n_channels), scaler.learnt
    )
    by_fold = _moments_by_fold(
        prepared.append(get_target_transform(transform).forward("density_cd8")), folds
    )
    errors = list(_compute_fold_errors(by_fold, methods, sizes))
    n = sum(moments.n for moments in by_fold.values())
    results.write_rows("fold_errors", errors, FOLD_ERRORS_SCHEMA)

    pooled_mse, best = (
        dict.fromkeys(
            ((method, size) for size, method in product(sorted(sizes), methods))
        ),
        None,
    )
    for method, size, _, n_held_out, mse in errors:
        pooled_mse[method, size] = (
            pooled_mse[method, size] or 0.0
        ) + mse * n_held_out / n
    if errors:
        min_mse = min(pooled_mse.values())
        best = next(
            params
            for params, mse in pooled_mse.items()
            if math.isclose(mse, min_mse, rel_tol=TIE_TOLERANCE)
        )
        regression = ml.LeastSquares(
            labelCol="density_cd8", targetTransform=transform, outputCol="predicted"
        )
        stages = [
            scaler,
            ml.Logarithm(),
            ml.Reducer(method=best[0], k=best[1]),
            regression,
        ]
        model = Pipeline(stages=stages).fit(labelled_df)
        _require_same_predictions(model, _save_and_reload(model, results), labelled_df)
    candidates = [
        (*params, n_channels, n, mse, params == best if best else None)
        for params, mse in pooled_mse.items()
    ]
    return results.write_rows("choices", candidates, CHOICES_SCHEMA)


def _moments_by_fold(examples: Vectors, folds: int) -> dict[int, Moments]:
    """Compute moments per slide, then merge them by fold, since the non-empty slides are only known after the scan."""
    by_slide = checkpoint_df(compute_moments_by_key(examples, "run"))
    slides = collect_bounded(by_slide.select("run"), MAX_FOLDERS, "the list of slides")[
        "run"
    ].to_pylist()
    slide_to_fold = {slide: index % folds for index, slide in enumerate(sorted(slides))}

    def key_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from (
                {slide_to_fold[run]: moments}
                for run, moments in zip(
                    batch["run"].to_pylist(), deserialise_summaries(batch["summary"])
                )
            )

    def merge_folds(left: dict, right: dict) -> dict:
        return (
            left
            | right
            | {
                fold_id: merge(left[fold_id], right[fold_id])
                for fold_id in left.keys() & right
            }
        )

    merged = (
        fold(
            by_slide,
            key_by_fold,
            merge_folds,
            summary_bytes=8 * folds * examples.width**2,
        )
        or {}
    )
    return {fold_id: Moments(*merged[fold_id]) for fold_id in sorted(merged)}


def _compute_fold_errors(
    by_fold: dict[int, Moments], methods: Sequence[str], sizes: Sequence[int]
) -> Iterator[tuple]:
    """Yield `FOLD_ERRORS_SCHEMA` rows computed from the moments of ``[channels..., target]``."""
    for fold_id, method in product(by_fold if len(by_fold) > 1 else (), methods):
        n, mean, scatter = merge_all(
            (moments for other_id, moments in by_fold.items() if other_id != fold_id),
            merge,
        )
        all_axes = fit_reduction(
            Moments(n, mean[:-1], scatter[:-1, :-1]), method, len(mean) - 1
        ).axes
        for size in sizes:
            projection = np.pad(all_axes[:size], (0, 1))
            projection[-1, -1] = 1
            bias, coefficients = least_squares(
                Moments(n, projection @ mean, projection @ scatter @ projection.T)
            )
            channel_model = LinearModel(bias, coefficients @ all_axes[:size])
            yield method, size, fold_id, by_fold[fold_id].n, mean_squared_error(
                channel_model, by_fold[fold_id]
            )


def _require_same_predictions(
    fitted: PipelineModel, reloaded: PipelineModel, df: DataFrame
) -> None:
    before_df, after_df = (
        model.transform(df).select("pixel_id", "predicted")
        for model in (fitted, reloaded)
    )
    joined_df = before_df.join(
        after_df.withColumnRenamed("predicted", "again"), "pixel_id", "full"
    )
    if n_mismatches := joined_df.filter(
        "NOT coalesce(abs(predicted - again) <= 1e-9 * (1 + abs(predicted)), false)"
    ).count():
        raise RuntimeError(
            f"the saved chain predicts {n_mismatches} pixels differently after reloading"
        )


def apply_chain(spark: SparkSession, peaks: str, chain: str) -> DataFrame:
    """Apply a saved pipeline to a peak file, fitting scalers for unseen slides. Raises on a channel count mismatch."""
    return PipelineModel.load(chain).transform(_read_peaks(spark, peaks)[0])


def build_preparation_stages(preparation: PreparationConfig) -> list:
    """Build the unfitted pipeline stages equivalent to `PreparationConfig.fit`."""
    stages = [ml.SlideScaler()] * preparation.scale + [ml.Logarithm()] * preparation.log
    if preparation.components:
        stages.append(ml.Reducer(method=preparation.method, k=preparation.components))
        stages += [ml.Unmixer(maxIter=preparation.ica_iterations)] * preparation.ica
    return stages


def component_chain(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    preparation: PreparationConfig = ALL_STEPS,
) -> DataFrame:
    """Fit a scaling, log, reduction and ICA pipeline, save it as ``chain``, and return each spectrum's components."""
    tables = Tables(spark, data)
    results = Results.open(spark, out, "component_chain")
    spectra = load_study_spectra(tables).withColumnRenamed("intensities", "features")
    spectra = with_vector_size(spectra, "features", tables.channels)
    model = _save_and_reload(
        Pipeline(stages=build_preparation_stages(preparation)).fit(spectra), results
    )
    return model.transform(spectra).withColumnRenamed("features", "components")


def export_run(spark: SparkSession, run: str, out: str | None = None) -> PipelineModel:
    """Export a trained dense network and its preprocessing as a ``chain`` that adds ``predicted`` or ``logit``."""
    saved_run = Run.load(Results(spark, run), Regressor, Classifier)
    stages = []
    preparation = saved_run.settings.preparation
    if preparation.scale:
        stages.append(
            ml.SlideScalerModel(
                saved_scalers(saved_run.results), width=saved_run.inputs.width
            )
        )
    if preparation.log:
        stages.append(ml.Logarithm())
    if preparation.components:
        reduction = load_record(saved_run.results, "reduction", ReductionModel)
        stages.append(
            ml.ReducerModel(
                reduction, method=preparation.method, k=preparation.components
            )
        )
    if preparation.components and preparation.ica:
        stages.append(
            ml.UnmixerModel(load_record(saved_run.results, "unmixing", ICAModel))
        )
    if isinstance(saved_run.settings, Regressor):
        stages.append(
            ml.DenseModel(
                saved_run.weights(),
                outputCol="predicted",
                targetTransform=saved_run.settings.transform,
            )
        )
    else:
        stages.append(ml.DenseModel(saved_run.weights(), outputCol="logit"))
    return _save_and_reload(
        PipelineModel(stages), Results.open(spark, out, "export_run")
    )
