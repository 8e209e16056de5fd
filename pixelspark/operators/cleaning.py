"""Missing values, tissue masks and class balance."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    try_divide,
)

from pixelspark.functions.lists import is_complete, missing_positions
from pixelspark.functions.values import is_above, is_below, nan_to_null

# Study thresholds: the densities above which a pixel is "high" for the classifier and for the tree models' imbalance
# ratio, the defect fraction at or above which it is defective, and the lesion fraction above which it counts as lesion.
HIGH_DENSITY = 0.01
IMBALANCE_DENSITY = 0.03
DEFECT_FRACTION_THRESHOLD = 0.1
LESION_FRACTION_THRESHOLD = 0.5

MICRODISSECTION_COLUMNS = "density_microdissection_"


def is_flagged_clean() -> Column:
    return ~col("defects")


def is_clean_by_fraction() -> Column:
    return is_below("density_defects", DEFECT_FRACTION_THRESHOLD)


def is_lesion_by_fraction() -> Column:
    return is_above("density_lesion", LESION_FRACTION_THRESHOLD)


def has_density() -> Column:
    """Return whether the measured density is a valid target, between 0 and 1 inclusive."""
    return col("density_cd8").between(0, 1)


def blank_nan(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN with null in the given columns."""
    return df.withColumns({name: nan_to_null(name) for name in columns})


def drop_matching_columns(df: DataFrame, pattern: str) -> DataFrame:
    return df.drop(
        *(name for name in df.columns if re.search(pattern, name, re.IGNORECASE))
    )


def missing_cells(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Count missing values, incomplete rows and affected channels for each ``run`` that has missing values."""
    incomplete_df = df.filter(~is_complete(vector_col))
    missing_df = incomplete_df.select(
        "run", posexplode(missing_positions(vector_col, width)).alias("nth", "position")
    )
    return missing_df.groupBy("run").agg(
        count("*").alias("missing_cells"),
        count_if(col("nth") == 0).alias("incomplete_rows"),
        count_distinct("position").cast("int").alias("affected_channels"),
    )


def count_missing_by_run(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Return ``n_rows`` and the `missing_cells` counts for every run, including the null run."""
    row_counts_df = df.groupBy("run").agg(count("*").alias("n_rows"))
    combined_df = row_counts_df.unionByName(
        missing_cells(df, vector_col, width), allowMissingColumns=True
    ).fillna(0)
    return combined_df.groupBy("run").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )


def compute_class_weights(
    pixels_df: DataFrame,
    high_threshold: float = HIGH_DENSITY,
    imbalance_threshold: float = IMBALANCE_DENSITY,
) -> DataFrame:
    """Return one row of class counts and weights.

    ``alpha`` is the fraction of pixels not above ``high_threshold``. ``imbalance_ratio`` is the ratio of pixels
    below ``imbalance_threshold`` to those above it.
    """
    counts_df = pixels_df.agg(
        count("*").alias("n"),
        count_if(is_above("density_cd8", high_threshold)).alias("n_high"),
        count_if(is_below("density_cd8", imbalance_threshold)).alias("n_below"),
        count_if(is_above("density_cd8", imbalance_threshold)).alias("n_above"),
    )
    return counts_df.select(
        "n",
        "n_high",
        try_divide(col("n") - col("n_high"), "n").alias("alpha"),
        "n_below",
        "n_above",
        try_divide("n_below", "n_above").alias("imbalance_ratio"),
    )
