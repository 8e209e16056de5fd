"""Plot-ready tables from ``scored_pixels``: histograms, heatmaps and their colour limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixelspark.operators import figures
from pixelspark.operators.agreement import filter_finite_pairs
from pixelspark.operators.cleaning import blank_nan
from pixelspark.operators.decisions import GIVEN_THRESHOLD, decide
from pixelspark.plans.inputs import load_clean_logits, load_clean_scores
from pixelspark.sources.results import Results
from pixelspark.sources.tables import DataLocation, Tables


def shared_histogram(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare the distributions of measured and predicted lesion density on shared bins."""
    return figures.shared_bin_histogram(
        filter_finite_pairs(load_clean_scores(Tables(spark, data)).filter("lesion"))
    )


def colour_limits(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each slide's exact 99th percentile of measured and predicted density."""
    return figures.exact_colour_limits(load_clean_scores(Tables(spark, data)))


def colour_limits_approx(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate each slide's 99th percentiles in one scan, with a rank error of at most 0.2%."""
    return figures.sketched_colour_limits(load_clean_scores(Tables(spark, data)))


def density_heatmaps(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Build per-slide heatmaps of measured and predicted density. Writes ``columns`` and ``contested_cells``."""
    df = blank_nan(load_clean_scores(Tables(spark, data)), "density_cd8", "predicted")
    return _publish_maps(
        figures.heatmaps(df, figures.DENSITY_PANELS),
        Results.open(spark, out, "density_heatmaps"),
    )


def lesion_class_heatmaps(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    threshold: float = GIVEN_THRESHOLD,
) -> DataFrame:
    """Build per-slide heatmaps of true and predicted lesion classes. Writes the same tables as `density_heatmaps`."""
    df = decide(load_clean_logits(Tables(spark, data)).filter("lesion"), threshold)
    return _publish_maps(
        figures.heatmaps(df, figures.CLASS_PANELS),
        Results.open(spark, out, "lesion_class_heatmaps"),
    )


def _publish_maps(heatmaps: figures.Heatmaps, results: Results) -> DataFrame:
    results.write_all(columns=heatmaps.columns, contested_cells=heatmaps.contested)
    return heatmaps.lines
