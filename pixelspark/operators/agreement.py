"""Error and correlation metrics for predicted versus measured density.

All metrics expect both columns to be finite; use `filter_finite_pairs` to select those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    expr,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from pixelspark.functions.significance import p_value
from pixelspark.functions.values import (
    ColumnOrName,
    as_column,
    is_finite,
    has_multiple_values,
)
from pixelspark.operators.ranking import (
    RANGE_COLUMN,
    to_centred_ranks,
    compute_quantile_boundaries,
    with_range_id,
)
from pixelspark.operators.subsets import explode_subsets

MEASURED = "density_cd8"
PREDICTED = "predicted"
ROUNDING_NOISE = 1e-15


def filter_finite_pairs(df: DataFrame) -> DataFrame:
    return df.filter(is_finite(MEASURED) & is_finite(PREDICTED))


def mse(
    measured: ColumnOrName = MEASURED, predicted: ColumnOrName = PREDICTED
) -> Column:
    error = as_column(predicted) - as_column(measured)
    return avg(error * error)


def r2(
    measured: ColumnOrName = MEASURED, predicted: ColumnOrName = PREDICTED
) -> Column:
    """Aggregate function: return the coefficient of determination, or null if ``measured`` is constant."""
    return when(
        has_multiple_values(measured),
        1 - try_divide(mse(measured, predicted), var_pop(measured)),
    )


def pearson(x: ColumnOrName = MEASURED, y: ColumnOrName = PREDICTED) -> Column:
    """Aggregate function: return Pearson's r, or null if either column is constant (Spark's ``corr`` would fail)."""
    r = _correlation_from_covariance(covar_pop(x, y), var_pop(x), var_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), r)


def _correlation_from_covariance(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    r = try_divide(covariance, sqrt(x_variance) * sqrt(y_variance))
    return when(F.abs(r) > 1 - ROUNDING_NOISE, signum(r)).otherwise(r)


def with_ranks(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the grouping columns, both densities and their exact within-group ranks, as input for `spearman`."""
    rank_cols = [
        col(MEASURED).alias("measured_rank"),
        col(PREDICTED).alias("predicted_rank"),
    ]
    return to_centred_ranks(
        df.select(*group_cols, MEASURED, PREDICTED, *rank_cols),
        group_cols,
        ["measured_rank", "predicted_rank"],
    )


def spearman() -> Column:
    """Aggregate function: return Spearman's rank correlation over the output of `with_ranks`."""
    return pearson("measured_rank", "predicted_rank")


def correlation_if_testable(r: Column) -> Column:
    """Aggregate function: return ``r``, or null for fewer than three rows, the minimum for a significance test."""
    return when(count("*") >= 3, r)


def correlations(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``pearson``, ``pearson_p``, ``spearman`` and ``spearman_p`` for each group."""
    correlations_df = (
        with_ranks(df, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            correlation_if_testable(pearson()).alias("pearson"),
            correlation_if_testable(spearman()).alias("spearman"),
        )
    )
    return correlations_df.select(
        *group_cols,
        "n",
        "pearson",
        p_value("pearson", "n").alias("pearson_p"),
        "spearman",
        p_value("spearman", "n").alias("spearman_p"),
    )


def approx_spearman_by_subset(df: DataFrame, n_buckets: int = 256) -> DataFrame:
    """Return ``(subset, n, r)`` with Spearman's correlation to within ``2 / n_buckets``, without shuffling input rows.

    Each value gets the mean rank of its quantile bucket, so only the counts per pair of buckets are needed.
    Heavily tied values get their own bucket and keep their exact rank.
    """
    density_cols = (MEASURED, PREDICTED)
    boundaries = compute_quantile_boundaries(
        df,
        [*density_cols, *(when(col("lesion"), col(column)) for column in density_cols)],
        n_buckets,
    )
    for column, overall_bounds, lesion_bounds in zip(
        density_cols, boundaries, boundaries[2:]
    ):
        df = (
            with_range_id(df, column, overall_bounds + lesion_bounds)
            .withColumn(column, col(RANGE_COLUMN))
            .drop(RANGE_COLUMN)
        )
    counts_df = explode_subsets(df.groupBy("lesion", *density_cols).count())

    def centred_rank(column: str) -> Column:
        window = Window.partitionBy("subset")
        return (
            F.sum("count").over(window.orderBy(column))
            - F.sum("count").over(window.orderBy(desc(column)))
        ) / 2

    ranked_df = counts_df.select(
        "subset",
        "count",
        centred_rank(MEASURED).alias("a"),
        centred_rank(PREDICTED).alias("b"),
    )
    r = _correlation_from_covariance(
        expr("sum(count * a * b)"),
        expr("sum(count * a * a)"),
        expr("sum(count * b * b)"),
    )
    return ranked_df.groupBy("subset").agg(
        F.sum("count").alias("n"), when(F.sum("count") >= 3, r).alias("r")
    )
