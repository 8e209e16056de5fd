"""Referential integrity checks on ``pixel_id`` across tables that describe the same pixels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from pixelspark.operators.lookup import LookupTable


class MisalignedError(ValueError):
    """Raised when pixels are missing from a table that should contain them."""


def find_unmatched_ids(**named_dfs: DataFrame) -> DataFrame:
    """Return ``(pixel_id, side)`` for ids present in only one of two named tables. Reads only the id column."""
    left_df, right_df = (
        df.select("pixel_id", lit(name).alias(name)) for name, df in named_dfs.items()
    )
    left_marker, right_marker = map(col, named_dfs)
    joined_df = left_df.join(right_df, "pixel_id", "full")
    return joined_df.filter(left_marker.isNull() | right_marker.isNull()).select(
        "pixel_id", coalesce(left_marker, right_marker).alias("side")
    )


def find_unmatched_rows(**named_dfs: DataFrame) -> DataFrame:
    """Return the full rows whose id is in only one of two named tables, with the source table's name in ``side``."""
    unmatched_ids = LookupTable(find_unmatched_ids(**named_dfs))
    left_df, right_df = (
        unmatched_ids.join_unique(df, "pixel_id") for df in named_dfs.values()
    )
    return left_df.unionByName(right_df, allowMissingColumns=True)


def audit_alignment(
    pixels_df: DataFrame, spectra_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return the ids that are missing from a table, or whose observation and spectrum refer to different slides."""
    joined_df = (
        pixels_df.select(
            "pixel_id", col("run").alias("observed_run"), lit(True).alias("in_pixels")
        )
        .join(
            spectra_df.select("pixel_id", "run", lit(True).alias("in_spectra")),
            "pixel_id",
            "full",
        )
        .join(
            features_df.select("pixel_id", lit(True).alias("in_features")),
            "pixel_id",
            "full",
        )
        .fillna(False)
    )
    run_differs = (
        col("in_pixels")
        & col("in_spectra")
        & ~col("run").eqNullSafe(col("observed_run"))
    )
    flagged_df = joined_df.select(
        "pixel_id",
        "in_pixels",
        "in_spectra",
        "in_features",
        run_differs.alias("run_differs"),
    )
    return flagged_df.filter(
        "run_differs OR NOT (in_pixels AND in_spectra AND in_features)"
    )


def require_aligned(audit_df: DataFrame) -> None:
    """Raise `MisalignedError` if the output of `audit_alignment` contains an id that is missing from any table."""
    n_missing, example_id = (
        audit_df.filter("NOT (in_pixels AND in_spectra AND in_features)")
        .agg(count("*"), F.min("pixel_id"))
        .first()
    )
    if n_missing:
        raise MisalignedError(
            f"{n_missing} pixels are missing from at least one table, for example {example_id}"
        )
