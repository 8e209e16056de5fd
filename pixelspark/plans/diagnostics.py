"""Model diagnostics: feature-target correlation, spatial autocorrelation of errors and probability calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    floor,
    least,
    lit,
    var_pop,
    when,
)

from pixelspark.functions.losses import sigmoid
from pixelspark.functions.values import has_multiple_values
from pixelspark.operators.agreement import filter_finite_pairs
from pixelspark.operators.cleaning import has_density
from pixelspark.operators.moments import moments_of
from pixelspark.operators.raster import CELL_KEYS, latest_per_cell, place
from pixelspark.operators.subsets import explode_subsets
from pixelspark.plans.inputs import (
    load_clean_logits,
    load_clean_scores,
    load_contamination,
    prepare_study_spectra,
)
from pixelspark.session import checkpoint_df, create_local_df
from pixelspark.sources.tables import DataLocation, Tables


def channel_density_correlation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute Pearson's r between each preprocessed channel and the density; null if either is constant.

    A strongly correlated ``contaminated`` channel suggests a model may learn sample-handling artefacts, not the tissue.
    """
    tables = Tables(spark, data)
    densities = tables["pixels"].filter(has_density()).select("pixel_id", "density_cd8")
    spectra = prepare_study_spectra(tables).with_rows(
        lambda df: df.join(densities, "pixel_id")
    )
    n, _, scatter = moments_of(spectra.append(col("density_cd8")))
    denominators = np.sqrt(scatter.diagonal()[:-1] * scatter[-1, -1])
    contaminated = set(load_contamination(tables).dropped)
    rows = [
        (
            channel,
            channel in contaminated,
            n,
            scatter[channel, -1] / denominator if denominator else None,
        )
        for channel, denominator in enumerate(denominators)
    ]
    correlations = create_local_df(
        spark, rows, "channel bigint, contaminated boolean, n bigint, pearson double"
    )
    return (
        tables["peak_masses"]
        .select("channel", "mass_text")
        .join(correlations, "channel", "right")
    )


def error_autocorrelation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute Moran's I of the prediction errors per slide, over pairs of cells that share an edge.

    Values near 0 indicate noise; values near 1 indicate spatially clustered errors. Each cell uses its latest clean,
    finite score. ``morans_i`` is null if a slide has no adjacent cells or its error is constant.
    """
    scores = filter_finite_pairs(
        load_clean_scores(Tables(spark, data))
    ).withColumnRenamed("batch", "run")
    errors = place(scores).withColumn("error", col("predicted") - col("density_cd8"))
    cells = checkpoint_df(latest_per_cell(errors, ["error"]).drop("pixel_id"))
    slide_stats = cells.groupBy("run").agg(
        count("*").alias("n_cells"),
        avg("error").alias("mean_error"),
        when(has_multiple_values("error"), var_pop("error")).alias("variance"),
    )
    neighbours = cells.selectExpr(
        "run",
        "error AS beside",
        "inline(array(struct(y - 1 AS y, x), struct(y, x - 1 AS x)))",
    )
    pair_stats = (
        cells.join(neighbours, CELL_KEYS)
        .groupBy("run")
        .agg(
            count("*").alias("n_pairs"),
            covar_pop("error", "beside").alias("covariance"),
            avg("error").alias("mean_own"),
            avg("beside").alias("mean_beside"),
        )
    )
    morans_i = "try_divide(covariance + (mean_own - mean_error) * (mean_beside - mean_error), variance) AS morans_i"
    joined_df = slide_stats.join(pair_stats, "run", "left").fillna(0, ["n_pairs"])
    return joined_df.selectExpr(
        "run AS batch", "n_cells", "n_pairs", "mean_error", morans_i
    )


def calibration_curve(
    spark: SparkSession, data: DataLocation, bins: int = 15
) -> DataFrame:
    """Compare predicted probabilities with the observed fraction of positives for all pixels and lesion pixels.

    Class weights and focal loss cause miscalibration, which ranking metrics cannot detect. The ``bins`` are
    equal-width and zero-indexed; empty bins are omitted.
    """
    df = explode_subsets(load_clean_logits(Tables(spark, data))).withColumn(
        "probability", sigmoid(col("logit"))
    )
    bin_index = least(floor(col("probability") * bins), lit(bins - 1)).cast("int")
    return df.groupBy("subset", bin_index.alias("bin")).agg(
        count("*").alias("n"),
        avg("probability").alias("mean_probability"),
        avg("truth").alias("high_share"),
    )
