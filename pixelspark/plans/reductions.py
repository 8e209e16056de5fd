"""Dimensionality reduction of preprocessed spectra."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_divide

from pixelspark.functions.lists import is_finite_list
from pixelspark.models.dense import apply_dense
from pixelspark.models.reduction import (
    METHODS,
    ReductionModel,
    UnknownMethodError,
    check_method,
    fit_reduction,
    fit_ica,
    randomised_svd,
)
from pixelspark.models.weights import load_weights
from pixelspark.operators.lookup import keep_listed
from pixelspark.operators.moments import moments_of
from pixelspark.operators.scaling import scale_and_log
from pixelspark.operators.vectors import Vectors
from pixelspark.plans.inputs import (
    drop_excluded_slides,
    prepare_study_spectra,
    spectrum_vectors,
)
from pixelspark.session import run_concurrently, create_local_df
from pixelspark.sources.fitted import ReductionCache, fingerprint, save_record
from pixelspark.sources.results import Results
from pixelspark.sources.tables import DataLocation, Tables


def pca_reduce(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    components: int = 32,
) -> DataFrame:
    """Project each preprocessed spectrum onto the top principal components.

    Writes ``slide_scalers``, ``reduction`` (means and axes) and ``explained_variance``.
    """
    reduced, _ = reduce_spectra(
        Tables(spark, data), Results.open(spark, out, "pca_reduce"), "pca", components
    )
    return reduced.carrying("pixel_id").to_frame("components")


def svd_reduce(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    components: int = 32,
) -> DataFrame:
    """Project uncentred preprocessed spectra onto the top singular vectors. Writes the same tables as `pca_reduce`."""
    reduced, _ = reduce_spectra(
        Tables(spark, data), Results.open(spark, out, "svd_reduce"), "svd", components
    )
    return reduced.carrying("pixel_id").to_frame("components")


def reduce_spectra(
    tables: Tables, results: Results, method: str, components: int
) -> tuple[Vectors, ReductionModel]:
    """Fit and save a reduction model on the preprocessed spectra, and return the reduced vectors and the model."""
    check_method(method)
    spectra = prepare_study_spectra(tables, results)
    model = fit_reduction(moments_of(spectra), method, components)
    variance_rows = [(method, components, model.explained_ratio)]
    run_concurrently(
        results.spark,
        lambda: save_record(results, "reduction", model),
        lambda: results.write_rows(
            "explained_variance",
            variance_rows,
            "method string, components int, ratio double",
        ),
    )
    return model.apply(spectra), model


def explained_variance(
    spark: SparkSession, data: DataLocation, components: int = 128
) -> DataFrame:
    """Report the variance explained by each PCA and SVD component, to help choose a method and component count."""
    moments = moments_of(prepare_study_spectra(Tables(spark, data)))
    rows = []
    for method in METHODS if moments.n else ():
        variances = fit_reduction(moments, method, components).variances
        rows += [
            (method, component, *pair)
            for component, pair in enumerate(zip(variances, np.cumsum(variances)))
        ]
    total_variance = lit(float(moments.covariance.trace()))
    ratio_cols = {
        "ratio": try_divide("variance", total_variance),
        "cumulative_ratio": try_divide("so_far", total_variance),
    }
    variance_df = create_local_df(
        spark, rows, "method string, component int, variance double, so_far double"
    )
    return variance_df.withColumns(ratio_cols).drop("so_far")


def ica_unmix(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    method: str = "svd",
    components: int = 32,
    max_iterations: int = 200,
) -> DataFrame:
    """Reduce the preprocessed spectra and unmix them into independent sources with ICA. Also writes ``unmixing``."""
    results = Results.open(spark, out, "ica_unmix")
    reduced, reduction_model = reduce_spectra(
        Tables(spark, data), results, method, components
    )
    ica_model = save_record(
        results, "unmixing", fit_ica(reduced, reduction_model, max_iterations)
    )
    sources_df = ica_model.apply(reduced).carrying("pixel_id").to_frame("sources")
    return sources_df.withColumns(
        {"iterations": lit(ica_model.iterations), "converged": lit(ica_model.converged)}
    )


def svd_axes_approx(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    components: int = 32,
) -> DataFrame:
    """Run randomised SVD on preprocessed spectra that are too wide to decompose exactly. Writes ``axes``."""
    results = Results.open(spark, out, "svd_axes_approx")
    n_rows, singular_values, axes = randomised_svd(
        prepare_study_spectra(Tables(spark, data)), components
    )
    rows = [
        (component, n_rows, value, axis)
        for component, (value, axis) in enumerate(zip(singular_values, axes))
    ]
    return results.write_rows(
        "axes",
        rows,
        "component int, n_rows bigint, singular_value double, axis array<double>",
    )


def saved_reduction_apply(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Transform new spectra into components using the saved scalers, projection and unmixing, without refitting."""
    tables = Tables(spark, data)
    scalers_df = tables["saved_scalers"]
    spectra = spectrum_vectors(
        keep_listed(tables["spectra"], "run", scalers_df.select("run")), tables
    )
    weights = load_weights(tables["model_weights"], "reduction")
    return apply_dense(scale_and_log(spectra, scalers_df), weights).to_frame(
        "components"
    )


def serve_reductions(
    spark: SparkSession,
    data: DataLocation,
    requests: Sequence[tuple[str, bool]],
    out: str | None = None,
    components: int = 32,
) -> DataFrame:
    """Fit or load a reduction model for each ``(method, drop excluded slides)`` request, using the cache in ``out``.

    Models are fitted on the raw spectra whose intensities are all finite. Returns one row per request, with the
    outcome 'fitted', 'loaded' or 'rejected' (unknown method).
    """
    tables = Tables(spark, data)
    cache = ReductionCache(Results.open(spark, out, "serve_reductions"))
    finite_df = tables["spectra"].filter(is_finite_list("intensities"))
    spectra = {
        exclude: spectrum_vectors(
            drop_excluded_slides(finite_df, tables) if exclude else finite_df, tables
        )
        for exclude in {exclude for _, exclude in requests}
    }
    fingerprints = {
        exclude: fingerprint(vectors.rows) for exclude, vectors in spectra.items()
    }
    rows = []
    for request_id, (method, exclude) in enumerate(requests, start=1):
        try:
            model, cache_hit = cache.reduction(
                spectra[exclude], fingerprints[exclude], method, components
            )
        except UnknownMethodError:
            rows.append((request_id, method, "rejected", None, None))
        else:
            outcome = "loaded" if cache_hit else "fitted"
            rows.append(
                (request_id, method, outcome, model.n_rows, model.explained_ratio)
            )
    schema = "request int, method string, outcome string, n_rows bigint, explained_ratio double"
    return create_local_df(spark, rows, schema)
