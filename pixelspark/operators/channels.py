"""Parse the masses of spectrum channels and detect contaminated channels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    min_by,
    regexp_extract,
    rint,
    struct,
)

from pixelspark.functions.values import is_finite
from pixelspark.operators.lookup import collect_bounded
from pixelspark.operators.vectors import Vectors

# A channel is contaminated if its mass is closer than this to a contaminant's.
MASS_TOLERANCE = 0.2

DECIMAL_NUMBER = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def parse_channel_masses(peak_masses_df: DataFrame) -> DataFrame:
    """Return ``(channel, mass)``, with a null mass where the header is not a decimal number."""
    mass = regexp_extract("mass_text", DECIMAL_NUMBER, 1).try_cast("double")
    return peak_masses_df.select(col("channel").cast("int"), mass.alias("mass"))


def match_nearest_contaminants(
    masses_df: DataFrame, contaminants_df: DataFrame, tolerance: float = MASS_TOLERANCE
) -> DataFrame:
    """Return the rows of ``masses_df`` within ``tolerance`` of a contaminant, adding ``nearest_mz`` (the smaller on ties).

    Uses a band join: masses are bucketed, and each contaminant is joined only to its own and the two adjacent buckets.
    """

    def to_bucket(mass_col: str) -> Column:
        return rint(col(mass_col) / (2 * tolerance))

    candidate_buckets = explode(
        array(to_bucket("mz") - 1, to_bucket("mz"), to_bucket("mz") + 1)
    )
    candidates_df = contaminants_df.filter(is_finite("mz")).select(
        "mz", candidate_buckets.alias("bucket")
    )
    distance = F.abs(col("mass") - col("mz"))
    matches_df = (
        masses_df.withColumn("bucket", to_bucket("mass"))
        .join(candidates_df, "bucket")
        .filter(distance < tolerance)
    )
    return matches_df.groupBy(*masses_df.columns).agg(
        min_by("mz", struct(distance, "mz")).alias("nearest_mz")
    )


@dataclass(frozen=True)
class Contamination:
    """The channels to keep and to drop, with a report of the dropped channels and their masses."""

    kept: list[int]
    dropped: list[int]
    report: DataFrame


def find_contamination(
    peak_masses_df: DataFrame,
    contaminants_df: DataFrame,
    width: int,
    tolerance: float = MASS_TOLERANCE,
) -> Contamination:
    matches_df = match_nearest_contaminants(
        parse_channel_masses(peak_masses_df), contaminants_df, tolerance
    )
    table = collect_bounded(
        matches_df, width, "the list of contaminated channels"
    ).sort_by("channel")
    dropped_channels = table["channel"].to_pylist()
    report_df = peak_masses_df.sparkSession.createDataFrame(
        table, matches_df.schema
    ).coalesce(1)
    return Contamination(
        sorted(set(range(width)) - set(dropped_channels)), dropped_channels, report_df
    )


def zero_channels(spectra: Vectors, channels: Sequence[int]) -> Vectors:
    """Set the given channels to 0, including missing values. Preserves the vector width that saved models expect."""
    is_zeroed = np.isin(np.arange(spectra.width), channels)
    return spectra.map(lambda matrix: np.where(is_zeroed, 0.0, matrix))
