"""Streaming jobs over spectra that maintain running channel statistics and ingest complete new slides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelspark.models.dense import apply_dense
from pixelspark.models.weights import load_weights
from pixelspark.operators.lookup import LookupTable
from pixelspark.operators.scaling import (
    scale_and_log,
    mean_value,
    merge_statistics,
    compute_partial_statistics,
    scale_value,
)
from pixelspark.plans.inputs import drop_excluded_slides, spectrum_vectors
from pixelspark.sources.fitted import ScalerStore
from pixelspark.sources.results import Results
from pixelspark.sources.stores import AppendStore, KeyedStore
from pixelspark.sources.tables import DataLocation, Tables
from pixelspark.streaming.progress import for_each_micro_batch

STATISTICS_SCHEMA = (
    "run string, channel int, n_values bigint, total double, deviation double, low double, high double, "
    "n_missing bigint"
)
COMPONENTS_SCHEMA = (
    "pixel_id bigint, run string, origin string, components array<double>"
)


def _statistics_store(results: Results) -> KeyedStore:
    return KeyedStore(results.child("statistics"), STATISTICS_SCHEMA, "run")


def update_scaler_statistics(spark: SparkSession, data: DataLocation, out: str) -> None:
    """Merge new ``spectra`` into the channel statistics of their slides. Other slides are not rewritten."""
    tables = Tables(spark, data)
    results = Results.open(spark, out, "update_scaler_statistics")
    store = _statistics_store(results)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        slides = LookupTable(batch_df.select("run").distinct()).frame
        previous_stats = store.read(before=batch_id, only=slides).drop("version")
        batch_stats = compute_partial_statistics(
            spectrum_vectors(batch_df, tables), "run"
        )
        store.replace(
            merge_statistics(previous_stats.unionByName(batch_stats), "run"),
            slides,
            batch_id,
        )

    for_each_micro_batch(
        tables.stream("spectra").filter("run IS NOT NULL"), results, merge_batch
    )


def read_scaler_statistics(spark: SparkSession, out: str) -> DataFrame:
    """Return the current count, mean and scale per slide and channel, as maintained by `update_scaler_statistics`."""
    stats = _statistics_store(Results(spark, out)).read()
    return stats.select(
        "run",
        "channel",
        "n_values",
        mean_value().alias("mean_intensity"),
        scale_value().alias("scale"),
    )


def _components_store(results: Results) -> AppendStore:
    return AppendStore(results.child("components"), COMPONENTS_SCHEMA)


def take_in_slides(spark: SparkSession, data: DataLocation, out: str) -> None:
    """Preprocess new ``spectra`` and reduce their dimensionality, first fitting and saving any missing slide scalers.

    Each scaler is fitted only once, so all files of a new slide must be present before this job runs.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "take_in_slides")
    scaler_store = ScalerStore(results)
    reduction = load_weights(tables["model_weights"], "reduction")
    scaler_store.adopt(tables["saved_scalers"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spectra = spectrum_vectors(batch_df, tables)
        scaler_store.fit_missing(spectra)
        scalers = scaler_store.read()
        components = apply_dense(scale_and_log(spectra, scalers), reduction).to_frame(
            "components"
        )
        _components_store(results).append(
            LookupTable(scalers.select("run", "origin")).join(components, ["run"]),
            batch_id,
        )

    spectra_stream = tables.stream("spectra", max_bytes=None).filter("run IS NOT NULL")
    for_each_micro_batch(
        drop_excluded_slides(spectra_stream, tables), results, process_batch
    )


def read_components(spark: SparkSession, out: str) -> DataFrame:
    """Read all components written by `take_in_slides`."""
    return _components_store(Results(spark, out)).read().drop("version")
