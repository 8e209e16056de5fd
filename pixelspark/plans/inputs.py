"""Input datasets, filters and joins shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pixelspark.functions.values import binarise, is_finite
from pixelspark.operators.alignment import find_unmatched_ids
from pixelspark.operators.channels import Contamination, find_contamination
from pixelspark.operators.cleaning import HIGH_DENSITY, is_flagged_clean
from pixelspark.operators.lookup import drop_listed, keep_listed
from pixelspark.operators.scaling import fit_slide_scalers, scale_and_log
from pixelspark.operators.vectors import Vectors
from pixelspark.operators.wide_joins import join_stored
from pixelspark.sources.results import Results
from pixelspark.sources.tables import Tables


def drop_excluded_slides(df: DataFrame, tables: Tables) -> DataFrame:
    """Drop rows that belong to excluded slides. Rows with a null ``run`` are kept."""
    return drop_listed(df, "run", tables["excluded_slides"])


def get_slides_to_score(tables: Tables) -> DataFrame:
    """Return the slides that have a folder and are not excluded."""
    return drop_excluded_slides(tables["slide_folders"], tables)


def filter_slides_to_score(df: DataFrame, tables: Tables) -> DataFrame:
    return keep_listed(df, "run", get_slides_to_score(tables))


def with_features(
    pixels: DataFrame, tables: Tables, in_place: bool = False
) -> DataFrame:
    """Inner join pixels to their learned ``features``, keeping only those whose features are all finite.

    ``in_place`` avoids shuffling features stored in Parquet, which is faster when they are much wider than the pixel rows.
    """
    features = tables.features().filter("finite").drop("finite")
    if in_place and not tables.path("learned_features").endswith(".feather"):
        return join_stored(pixels, features, "pixel_id")
    return pixels.join(features, "pixel_id")


def with_spectra(pixels: DataFrame, tables: Tables) -> DataFrame:
    """Inner join pixels to their spectra, adding ``intensities``. The slide column comes from ``pixels``."""
    return pixels.join(tables["spectra"].drop("run"), "pixel_id")


def feature_vectors(df: DataFrame, tables: Tables) -> Vectors:
    return Vectors.of(df, "features", tables.width())


def spectrum_vectors(df: DataFrame, tables: Tables) -> Vectors:
    return Vectors.of(df, "intensities", tables.channels)


def aligned_spectra(pixels: DataFrame, tables: Tables) -> Vectors:
    """Return the result of `with_spectra` as vectors, preserving the columns of ``pixels``."""
    return spectrum_vectors(with_spectra(pixels, tables), tables)


def find_unmatched_pixel_ids(tables: Tables, other_table: str) -> DataFrame:
    """Return the IDs present in either ``pixels`` or ``other_table``, but not both."""
    return find_unmatched_ids(
        pixels=tables["pixels"], **{other_table: tables[other_table]}
    )


def load_study_spectra(tables: Tables) -> DataFrame:
    """Load the spectra whose ``run`` is neither null nor excluded."""
    return drop_excluded_slides(tables["spectra"].filter("run IS NOT NULL"), tables)


def prepare_study_spectra(tables: Tables, results: Results | None = None) -> Vectors:
    """Apply per-slide scaling and a log transform to the output of `load_study_spectra`, dropping incomplete rows.

    Writes ``slide_scalers`` to ``results`` if provided.
    """
    spectra = spectrum_vectors(load_study_spectra(tables), tables)
    scalers = fit_slide_scalers(spectra)
    return scale_and_log(
        spectra, results.write("slide_scalers", scalers) if results else scalers
    )


def load_contamination(tables: Tables) -> Contamination:
    return find_contamination(
        tables["peak_masses"], tables["contaminants"], tables.channels
    )


def load_clean_scores(tables: Tables) -> DataFrame:
    """Load the scored pixels that are explicitly flagged as defect-free."""
    return tables["scored_pixels"].filter(is_flagged_clean())


def with_ground_truth(df: DataFrame, high_density: float = HIGH_DENSITY) -> DataFrame:
    return df.withColumn("truth", binarise("density_cd8", high_density))


def load_clean_logits(tables: Tables) -> DataFrame:
    """Return the rows from `load_clean_scores` that have a finite logit, adding the ``truth`` label."""
    return with_ground_truth(load_clean_scores(tables).filter(is_finite("logit")))
