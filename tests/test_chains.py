"""Tests for pipeline stages against equivalent jobs, pipeline persistence, and cross-validation against refitting."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyarrow import feather
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression

from pixelspark import ml
from pixelspark.functions.matrices import to_matrix
from pixelspark.plans import chains
from pixelspark.plans.features import ALL_STEPS
from pixelspark.plans.ingest import ingest_row_aligned_spectra
from pixelspark.plans.inputs import spectrum_vectors, load_study_spectra
from pixelspark.plans.reductions import pca_reduce
from pixelspark.sources.results import Results
from pixelspark.sources.tables import Tables
from tests import brute_force
from tests.comparing import assert_close, collect_sorted
from tests.made_up import awkward_tables

FEW_COMPONENTS = replace(ALL_STEPS, components=4, ica_iterations=4)


def write_peak_file(path, spectra, width=160):
    channels = {
        f"{600 + i}.5": column
        for i, column in enumerate(to_matrix(spectra["intensities"], 160).T[:width])
    }
    pq.write_table(
        pa.table({"run": spectra["run"], **channels, "pixel_id": spectra["pixel_id"]}),
        path,
    )
    return str(path)


def predictions(features, target, train_mask, method, n_components):
    centre = features[train_mask].mean(axis=0) * (method == "pca")
    components = (features - centre) @ brute_force.leading_axes(
        features[train_mask] - centre, n_components
    ).T
    weights, bias = brute_force.least_squares(
        components[train_mask], target[train_mask]
    )
    return components @ weights + bias


def test_saved_pipeline_matches_feature_preparation(spark, awkward, out):
    tables = Tables(spark, awkward)
    results = Results(spark, out)
    prepared = FEW_COMPONENTS.fit(
        spectrum_vectors(load_study_spectra(tables), tables), results, results
    )
    expected = collect_sorted(prepared.to_frame("components"), "pixel_id")
    actual = collect_sorted(
        chains.component_chain(spark, awkward, None, FEW_COMPONENTS), "pixel_id"
    )
    assert list(actual["pixel_id"]) == list(expected["pixel_id"])
    assert actual["components"] == pytest.approx(expected["components"], abs=1e-4)


def test_stages_compose_and_persist_with_mllib_model(spark, out):
    matrix = np.random.default_rng(0).normal(size=(200, 6)) * np.arange(1, 7)
    df = spark.createDataFrame(
        pa.table({"id": range(200), "raw": list(matrix), "label": matrix.sum(axis=1)})
    )
    reducer = ml.Reducer(inputCol="raw", method="pca")
    Pipeline(stages=[reducer, ml.AsVector(), LinearRegression()]).fit(
        df, {reducer.k: 3}
    ).save(out)
    model = PipelineModel.load(out)
    actual = collect_sorted(model.transform(df).drop("features"), "id")
    assert_close(
        actual["prediction"],
        predictions(matrix, matrix.sum(axis=1), slice(None), "pca", 3),
    )
    assert_close(actual["raw"], matrix)
    assert [model.stages[0].getOrDefault(name) for name in ("method", "k")] == [
        "pca",
        3,
    ]


def test_cross_validation_matches_per_fold_refit_and_best_pipeline_scores_new_slides(
    spark, awkward, tmp_path, out
):
    spectra = awkward_tables()["spectra"]
    rows = brute_force.prepared_spectra(awkward)
    is_valid = (rows["density_cd8"] >= 0) & (rows["density_cd8"] <= 1)
    target = np.sqrt(np.where(is_valid, rows["density_cd8"], 0))
    slides = sorted(set(rows["run"][is_valid]))
    folds = [is_valid & np.isin(rows["run"], slides[i::4]) for i in range(4)]

    def compute_cv_mse(*params):
        errors = [
            (predictions(rows["features"], target, is_valid & ~fold, *params) - target)[
                fold
            ]
            for fold in folds
        ]
        return np.mean(np.concatenate(errors) ** 2)

    cv_mse = {
        (method, k): compute_cv_mse(method, k)
        for method in ("pca", "svd")
        for k in (8, 200)
    }
    best_params = min(cv_mse, key=cv_mse.get)
    peaks_path = write_peak_file(tmp_path / "peaks.parquet", spectra)
    actual = chains.cross_validate_reductions(
        spark, awkward, peaks_path, out, sizes=(8, 200), folds=4
    )
    assert sorted(actual.collect()) == [
        (*params, 160, is_valid.sum(), pytest.approx(mse), params == best_params)
        for params, mse in cv_mse.items()
    ]
    assert spark.read.parquet(f"{out}/fold_errors").count() == 16

    slide = spectra.filter(pc.field("run") == "hot")
    new_path = write_peak_file(
        tmp_path / "new.parquet",
        slide.set_column(1, "run", pa.repeat("new", len(slide))),
    )
    expected = (
        predictions(rows["features"], target, is_valid, *best_params)[
            rows["run"] == "hot"
        ]
        ** 2
    )
    assert_close(
        collect_sorted(chains.apply_chain(spark, new_path, f"{out}/chain"), "pixel_id")[
            "predicted"
        ],
        expected,
    )
    with pytest.raises(ValueError, match="expects 160 inputs, the vectors have 150"):
        chains.apply_chain(
            spark,
            write_peak_file(tmp_path / "narrow.parquet", slide, 150),
            f"{out}/chain",
        )

    single_slide_results = chains.cross_validate_reductions(
        spark, awkward, str(tmp_path / "narrow.parquet")
    ).collect()
    assert [(row.n_channels, row.mse, row.is_best) for row in single_slide_results] == [
        (150, None, None)
    ] * 4


def test_pca_infers_channel_count_from_peak_file(spark, tmp_path, out):
    matrix = np.random.default_rng(0).random((60, 150))
    paths = [f"{tmp_path}/{name}.feather" for name in "po"]
    feather.write_feather(
        pa.table(list(matrix.T), [str(700 + i) for i in range(150)]), paths[0]
    )
    feather.write_feather(pa.table({"run": ["a"] * 60}), paths[1])
    ingest_row_aligned_spectra(spark, *paths, out)
    pq.write_table(
        awkward_tables()["excluded_slides"], f"{out}/excluded_slides.parquet"
    )
    centred = (log_scaled := np.log1p(matrix / matrix.std(axis=0))) - log_scaled.mean(
        axis=0
    )
    actual = collect_sorted(pca_reduce(spark, out), "pixel_id")["components"]
    assert_close(actual, centred @ brute_force.leading_axes(centred, 32).T)
