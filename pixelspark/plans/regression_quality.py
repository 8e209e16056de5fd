"""Regression metrics for the predicted densities in ``scored_pixels``. Defective pixels are always excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, sqrt

from pixelspark.functions.losses import huber
from pixelspark.functions.significance import p_value
from pixelspark.operators import agreement
from pixelspark.operators.subsets import (
    SUBSETS,
    explode_subsets,
    explode_literals,
    fill_missing_groups,
)
from pixelspark.plans.inputs import load_clean_scores
from pixelspark.sources.tables import DataLocation, Tables

SCALES = ("density", "sqrt")
NON_NEGATIVE_CONDITION = "density_cd8 >= 0 AND predicted >= 0"


def _load_density_pairs(spark: SparkSession, data: DataLocation) -> DataFrame:
    return agreement.filter_finite_pairs(load_clean_scores(Tables(spark, data)))


def _correlation_with_p_value(subsets_df: DataFrame, correlation: Column) -> DataFrame:
    correlations_df = subsets_df.groupBy("subset").agg(
        count("*").alias("n"), agreement.correlation_if_testable(correlation).alias("r")
    )
    return fill_missing_groups(correlations_df, ["n"], subset=SUBSETS).withColumn(
        "p_value", p_value("r", "n")
    )


def pearson_correlation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the Pearson correlation and its p-value for all pixels and for lesion pixels."""
    return _correlation_with_p_value(
        explode_subsets(_load_density_pairs(spark, data)), agreement.pearson()
    )


def spearman_correlation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the exact Spearman correlation and its p-value for all pixels and for lesion pixels."""
    return _correlation_with_p_value(
        agreement.with_ranks(
            explode_subsets(_load_density_pairs(spark, data)), ["subset"]
        ),
        agreement.spearman(),
    )


def spearman_approx(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate the Spearman correlation to within 0.01 in two scans, for all pixels and for lesion pixels."""
    return fill_missing_groups(
        agreement.approx_spearman_by_subset(_load_density_pairs(spark, data)),
        ["n"],
        subset=SUBSETS,
    )


def slide_correlations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute Pearson and Spearman correlations per slide to find slides where the regressor performs poorly."""
    return agreement.correlations(
        _load_density_pairs(spark, data).filter("batch IS NOT NULL"), ["batch"]
    )


def regression_errors(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute MSE, RMSE and R-squared on the density scale and on the square-root scale used for training."""
    exploded_df = explode_subsets(_load_density_pairs(spark, data)).select(
        "*", explode_literals(SCALES, "scale")
    )
    valid_df = exploded_df.filter(f"scale != 'sqrt' OR {NON_NEGATIVE_CONDITION}")
    scaled_cols = {
        name: expr(f"if(scale = 'sqrt', sqrt({name}), {name})")
        for name in ("density_cd8", "predicted")
    }
    metrics_df = (
        valid_df.withColumns(scaled_cols)
        .groupBy("subset", "scale")
        .agg(
            count("*").alias("n"),
            agreement.mse().alias("mse"),
            sqrt(agreement.mse()).alias("rmse"),
            agreement.r2().alias("r2"),
        )
    )
    return fill_missing_groups(metrics_df, ["n"], subset=SUBSETS, scale=SCALES)


def huber_loss(
    spark: SparkSession, data: DataLocation, deltas: Sequence[float] = (0.01, 1.0, 10.0)
) -> DataFrame:
    """Compute the Huber training loss on the square-root scale, and the fraction of rows it treats as outliers."""
    deltas = [float(delta) for delta in deltas]
    errors_df = explode_subsets(
        _load_density_pairs(spark, data).filter(NON_NEGATIVE_CONDITION)
    ).select(
        "subset",
        expr("abs(sqrt(predicted) - sqrt(density_cd8))").alias("error"),
        explode_literals(deltas, "delta"),
    )
    losses_df = errors_df.groupBy("subset", "delta").agg(
        count("*").alias("n"),
        avg(huber(col("error"), col("delta"))).alias("loss"),
        expr("avg(int(error > delta))").alias("outlier_share"),
    )
    return fill_missing_groups(losses_df, ["n"], subset=SUBSETS, delta=deltas)
