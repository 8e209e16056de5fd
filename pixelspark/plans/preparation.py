"""Clean, scale and reshape spectra and targets for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from pixelspark.functions.lists import nan_to_null_entries, is_complete, take
from pixelspark.functions.transforms import TARGET_TRANSFORMS, get_target_transform
from pixelspark.functions.values import nan_to_null_columns
from pixelspark.operators.channels import parse_channel_masses
from pixelspark.operators.lookup import LookupTable, drop_listed, keep_listed
from pixelspark.operators.ranking import (
    with_row_number,
    compute_quantile_boundaries,
    with_range_id,
)
from pixelspark.operators.scaling import (
    channel_statistics,
    fit_global_scaler,
    fit_slide_scalers,
    scale_and_log,
    scale_by_slide,
    scale_globally,
    scale_value,
    slide_scalers,
)
from pixelspark.operators.sparse import to_peaks
from pixelspark.plans.inputs import (
    aligned_spectra,
    load_contamination,
    drop_excluded_slides,
    spectrum_vectors,
    load_study_spectra,
    with_spectra,
)
from pixelspark.session import checkpoint_df, create_local_df
from pixelspark.sources.fitted import ScalerStore
from pixelspark.sources.results import Results
from pixelspark.sources.tables import DataLocation, Tables


def clean_and_reindex(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Drop excluded slides and incomplete spectra, then assign consecutive global and per-slide row indices."""
    tables = Tables(spark, data)
    valid_df = with_spectra(
        drop_excluded_slides(tables["pixels"], tables), tables
    ).filter(is_complete("intensities"))
    pixels = checkpoint_df(
        valid_df.select(
            "pixel_id", col("run").alias("batch"), *nan_to_null_columns("density_cd8")
        )
    )
    (boundaries,) = compute_quantile_boundaries(pixels, ["pixel_id"])
    bucketed_df = with_range_id(pixels, "pixel_id", boundaries)
    indexed_df = with_row_number(
        with_row_number(bucketed_df, ["pixel_id"], "row_index"),
        ["pixel_id"],
        "slide_index",
        ["batch"],
    )
    return indexed_df.select(
        "pixel_id", "batch", "row_index", "slide_index", "density_cd8"
    )


def contaminant_channel_drop(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Remove the channels near a contaminant mass from every spectrum.

    Writes ``dropped_channels`` and ``kept_channels``, which maps each retained channel to its new position.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "contaminant_channel_drop")
    contamination = load_contamination(tables)
    channel_mapping = create_local_df(
        spark, enumerate(contamination.kept), "position int, channel int"
    )
    results.write_all(
        dropped_channels=contamination.report, kept_channels=channel_mapping
    )
    clean_spectra = tables["spectra"].select(
        "pixel_id", take("intensities", contamination.kept).alias("intensities")
    )
    return clean_spectra.withColumn("intensities", nan_to_null_entries("intensities"))


def spectra_to_sparse_long(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Convert dense spectra to sparse long format: one row per detected peak, with its mass."""
    tables = Tables(spark, data)
    peaks = LookupTable(parse_channel_masses(tables["peak_masses"])).join(
        to_peaks(tables["spectra"]), ["channel"], "left"
    )
    return peaks.select("pixel_id", "channel", "mass", "intensity")


def target_transforms(
    spark: SparkSession,
    data: DataLocation,
    names: Sequence[str] = tuple(TARGET_TRANSFORMS),
) -> DataFrame:
    """Apply each target transform and its inverse to every density."""

    def build_round_trip_struct(name: str) -> Column:
        transform = get_target_transform(name)
        transformed = transform.forward("density_cd8")
        restored = transform.inverse(transformed)
        return struct(
            lit(name).alias("transform_name"),
            transformed.alias("transformed"),
            restored.alias("restored"),
        )

    return Tables(spark, data)["pixels"].select(
        "pixel_id", inline(array(*map(build_round_trip_struct, names)))
    )


def slide_scaler_fit(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Fit a scale factor per slide and channel to normalise intensities across slides. Writes ``slide_scalers``."""
    tables = Tables(spark, data)
    results = Results.open(spark, out, "slide_scaler_fit")
    statistics = channel_statistics(
        spectrum_vectors(tables["spectra"].filter("run IS NOT NULL"), tables)
    )
    saved_statistics = results.write("channel_statistics", statistics)
    results.write("slide_scalers", slide_scalers(saved_statistics))
    return saved_statistics.select(
        "run", "channel", "n_values", scale_value().alias("scale")
    )


def slide_scaler_apply(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Scale spectra with their slide's saved scaler. Spectra without a saved scaler are written to ``quarantine``."""
    tables = Tables(spark, data)
    results = Results.open(spark, out, "slide_scaler_apply")
    spectra = tables["spectra"]
    scalers = tables["saved_scalers"]
    scaled_spectra = scale_by_slide(
        spectrum_vectors(keep_listed(spectra, "run", scalers.select("run")), tables),
        scalers,
    )
    results.write("quarantine", drop_listed(spectra, "run", scalers.select("run")))
    return scaled_spectra.to_frame("scaled")


def slide_scaler_fit_or_load(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Update the slide scaler store in ``out``, reusing saved scalers and fitting only the missing ones."""
    tables = Tables(spark, data)
    store = ScalerStore(Results.open(spark, out, "slide_scaler_fit_or_load"))
    store.adopt(tables["saved_scalers"])
    store.fit_missing(spectrum_vectors(load_study_spectra(tables), tables))
    return store.read().select(
        "run", posexplode("scales").alias("channel", "scale"), "origin"
    )


def global_scaler_fit(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Fit a scale factor per uncontaminated channel across all non-excluded slides. Writes ``scaler``."""
    tables = Tables(spark, data)
    results = Results.open(spark, out, "global_scaler_fit")
    spectra = spectrum_vectors(drop_excluded_slides(tables["spectra"], tables), tables)
    return results.write(
        "scaler", fit_global_scaler(spectra, load_contamination(tables).kept)
    )


def spectra_preprocess(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Drop excluded slides, apply per-slide scaling and a log transform, and drop incomplete rows.

    Writes ``slide_scalers``, ``prepared`` and ``losses`` (per-slide counts of missing values and dropped rows).
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "spectra_preprocess")
    spectra = spectrum_vectors(load_study_spectra(tables), tables)
    scalers = results.write("slide_scalers", fit_slide_scalers(spectra))
    prepared_df = results.write(
        "prepared", scale_and_log(spectra, scalers).to_frame("features")
    )
    row_deltas = spectra.rows.selectExpr("run", "1 AS rows").unionByName(
        prepared_df.selectExpr("run", "-1 AS rows")
    )
    dropped_counts = row_deltas.groupBy("run").agg(F.sum("rows").alias("dropped_rows"))
    results.write("losses", scalers.drop("scales").join(dropped_counts, "run"))
    return prepared_df


def tree_training_matrix(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    transform: str = "sqrt",
) -> DataFrame:
    """Join decontaminated, globally scaled spectra to the transformed target. Writes ``scaler`` and ``matrix``."""
    tables = Tables(spark, data)
    results = Results.open(spark, out, "tree_training_matrix")
    target = get_target_transform(transform).forward("density_cd8").alias("target")
    spectra = aligned_spectra(
        drop_excluded_slides(tables["pixels"], tables).select("pixel_id", target),
        tables,
    )
    scaler = results.write(
        "scaler", fit_global_scaler(spectra, load_contamination(tables).kept)
    )
    matrix = scale_globally(spectra, scaler).to_frame("features")
    return results.write("matrix", matrix.select("pixel_id", "features", "target"))
