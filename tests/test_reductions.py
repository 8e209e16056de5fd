"""Tests for PCA, SVD and ICA against NumPy on the full matrix, and for caching of fitted reductions."""

import numpy as np
import pytest

from pixelspark.models.reduction import UnknownMethodError, fit_reduction, fit_ica
from pixelspark.operators.moments import moments_of
from pixelspark.operators.vectors import Vectors
from pixelspark.plans import reductions
from pixelspark.sources.tables import Layout
from tests import brute_force
from tests.comparing import assert_close, collect_sorted, query_columns


@pytest.fixture(scope="module")
def prepared(data):
    return brute_force.prepared_spectra(data)


def projections(matrix, method, n_components):
    features = matrix - matrix.mean(axis=0) * (method == "pca")
    return features @ brute_force.leading_axes(features, n_components).T


@pytest.mark.parametrize(
    ("method", "job"), [("pca", reductions.pca_reduce), ("svd", reductions.svd_reduce)]
)
def test_projections(spark, data, out, prepared, method, job):
    actual = collect_sorted(job(spark, data, out), "pixel_id")
    expected = projections(prepared["features"], method, 32)
    assert list(actual["pixel_id"]) == list(prepared["pixel_id"])
    assert_close(actual["components"], expected)
    actual_ratio = spark.read.parquet(f"{out}/explained_variance").first().ratio
    assert_close(
        actual_ratio,
        expected.var(axis=0).sum() / prepared["features"].var(axis=0).sum(),
    )


def test_explained_variance(spark, data, prepared):
    actual = collect_sorted(
        reductions.explained_variance(spark, data), "method", "component"
    )
    variances = np.array(
        [
            projections(prepared["features"], method, 128).var(axis=0)
            for method in ("pca", "svd")
        ]
    )
    ratios = variances / prepared["features"].var(axis=0).sum()
    assert_close(actual["variance"], variances.ravel())
    assert_close(actual["ratio"], ratios.ravel())
    assert_close(actual["cumulative_ratio"], ratios.cumsum(axis=1).ravel())


def test_approx_svd_reconstruction_error_is_near_optimal(spark, data, prepared):
    actual = collect_sorted(reductions.svd_axes_approx(spark, data), "component")
    matrix = prepared["features"]
    assert set(actual["n_rows"]) == {len(matrix)}
    assert_close(actual["axis"] @ actual["axis"].T, np.eye(32))
    assert_close(
        actual["singular_value"],
        np.sort(np.linalg.norm(matrix @ actual["axis"].T, axis=0))[::-1],
    )
    optimal_error = (np.linalg.svd(matrix, compute_uv=False)[32:] ** 2).sum()
    assert (matrix**2).sum() - (
        actual["singular_value"] ** 2
    ).sum() <= 1.05 * optimal_error


def test_ica_sources_are_whitened_and_converge_to_fixed_point(spark, medium):
    actual = collect_sorted(reductions.ica_unmix(spark, medium), "pixel_id")
    sources = actual["sources"]
    reduced = projections(brute_force.prepared_spectra(medium)["features"], "svd", 32)
    assert actual["converged"].all()
    assert_close(sources.mean(axis=0), np.zeros(32))
    assert_close(np.cov(sources.T, bias=True), np.eye(32))
    assert_close(
        sources @ (sources.T @ reduced) / len(sources) + reduced.mean(axis=0), reduced
    )

    activations = np.tanh(sources)
    u, _, vt = np.linalg.svd(
        activations.T @ sources / len(sources)
        - np.diag((1 - activations**2).mean(axis=0))
    )
    assert (1 - np.abs(np.diag(u @ vt))).max() < 1e-3


def test_ica_recovers_known_sources(spark):
    rng = np.random.default_rng(1)
    sources = np.column_stack(
        [rng.laplace(size=9000), rng.random(9000), np.sign(rng.normal(size=9000))]
    )
    mixed = sources @ rng.normal(size=(3, 5)) + 7
    vectors = Vectors.of(
        spark.createDataFrame(
            enumerate(mixed.tolist()), "pixel_id bigint, v array<double>"
        ),
        "v",
        5,
    )
    reduction = fit_reduction(moments_of(vectors), "pca", 3)
    unmixing = fit_ica(reduction.apply(vectors), reduction, max_iterations=50)
    recovered = collect_sorted(
        unmixing.apply(reduction.apply(vectors)).to_frame("v"), "pixel_id"
    )["v"]
    assert np.abs(np.corrcoef(sources.T, recovered.T)[:3, 3:]).max(axis=1).min() > 0.99


def test_ica_rejects_unknown_reduction_method(spark, awkward):
    with pytest.raises(UnknownMethodError):
        reductions.ica_unmix(spark, awkward, method="nmf")


def test_saved_reduction_rejects_channel_count_mismatch(spark, changed):
    data_dir = changed(saved_scalers=lambda table: table.slice(0, 0))
    with pytest.raises(ValueError, match="expects 160 inputs"):
        reductions.saved_reduction_apply(spark, Layout(data_dir, channels=159))


def test_cache_refits_only_when_method_component_count_or_data_changes(
    spark, awkward, changed, out
):
    def serve(data_dir, *requests, components=32):
        return [
            row[2:]
            for row in reductions.serve_reductions(
                spark, data_dir, requests, out, components
            ).collect()
        ]

    complete_spectra_sql = "SELECT intensities FROM spectra WHERE len([v FOR v IN intensities IF isfinite(v)]) = 160"
    matrix = query_columns(awkward, complete_spectra_sql)["intensities"]
    ratio = pytest.approx(
        projections(matrix, "pca", 32).var(axis=0).sum() / matrix.var(axis=0).sum()
    )
    assert serve(awkward, ("pca", False), ("nmf", False)) == [
        ("fitted", len(matrix), ratio),
        ("rejected", None, None),
    ]

    reordered_dir = changed(spectra=lambda table: table.sort_by("pixel_id"))
    assert serve(reordered_dir, ("pca", False)) == [("loaded", len(matrix), ratio)]
    cache_misses = serve(awkward, ("svd", False), ("pca", True)) + serve(
        awkward, ("pca", False), components=8
    )
    assert [outcome for outcome, *_ in cache_misses] == ["fitted"] * 3
