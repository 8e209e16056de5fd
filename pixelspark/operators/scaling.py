"""Scale channels by their standard deviation, per slide or globally. Values are not centred, so zeros are preserved."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from pixelspark.functions.matrices import to_lists
from pixelspark.operators.lookup import collect_bounded
from pixelspark.operators.vectors import Vectors
from pixelspark.session import create_local_df

# Per channel: count, sum, sum of squared deviations, min and max of the finite values, then the missing value count.
STATISTICS = ("n_values", "total", "deviation", "low", "high", "n_missing")
GLOBAL_SCALER_SCHEMA = "channel int, feature_index int, n_values bigint, scale double"


def _summarise(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    finite_mask = np.isfinite(matrix)
    values = np.where(finite_mask, matrix, np.nan)
    minimum = np.fmin.reduce(values)
    maximum = np.fmax.reduce(values)
    values[~finite_mask] = 0
    count = finite_mask.sum(axis=0, dtype=np.float64)
    total = values.sum(axis=0)
    values -= total / np.maximum(count, 1)
    values[~finite_mask] = 0
    return (
        count,
        total,
        np.einsum("ij,ij->j", values, values),
        minimum,
        maximum,
        np.isnan(matrix).sum(axis=0),
    )


def _merge(
    first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    n_a, total_a, m2_a, min_a, max_a, n_missing_a = first
    n_b, total_b, m2_b, min_b, max_b, n_missing_b = second
    delta = total_a / np.maximum(n_a, 1) - total_b / np.maximum(n_b, 1)
    m2 = m2_a + m2_b + delta**2 * n_a * n_b / np.maximum(n_a + n_b, 1)
    return (
        n_a + n_b,
        total_a + total_b,
        m2,
        np.fmin(min_a, min_b),
        np.fmax(max_a, max_b),
        n_missing_a + n_missing_b,
    )


def _as_columns(summaries: list[tuple[np.ndarray, ...]]) -> dict[str, pa.Array]:
    return {
        name: to_lists(np.array(values, np.float64))
        for name, values in zip(STATISTICS, zip(*summaries))
    }


def compute_partial_statistics(vectors: Vectors, slide_col: str) -> DataFrame:
    """Compute partial `STATISTICS` per task, slide and channel, to be combined by `merge_statistics`."""
    schema = ", ".join(f"{name} array<double>" for name in STATISTICS)
    partials_df = vectors.partial_summaries(
        slide_col, _summarise, _merge, _as_columns, schema
    )
    exploded_df = partials_df.select(
        slide_col, posexplode(arrays_zip(*STATISTICS)).alias("channel", "part")
    )
    count_exprs = {name: col(name).cast("bigint") for name in ("n_values", "n_missing")}
    return exploded_df.select(slide_col, "channel", "part.*").withColumns(count_exprs)


def merge_statistics(partials_df: DataFrame, slide_col: str) -> DataFrame:
    """Merge `STATISTICS` of disjoint row sets, re-centring on the pooled mean to avoid catastrophic cancellation."""
    channel_window = Window.partitionBy(slide_col, "channel")
    pooled_mean = try_divide(
        F.sum("total").over(channel_window), F.sum("n_values").over(channel_window)
    )
    shifted_df = partials_df.withColumn(
        "shift", coalesce(mean_value() - pooled_mean, lit(0.0))
    )
    return shifted_df.groupBy(slide_col, "channel").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("total").alias("total"),
        expr("sum(deviation + n_values * shift * shift)").alias("deviation"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("n_missing").alias("n_missing"),
    )


def channel_statistics(vectors: Vectors, slide_col: str = "run") -> DataFrame:
    """Compute `STATISTICS` per slide and channel in a single pass, without shuffling the vectors."""
    return merge_statistics(compute_partial_statistics(vectors, slide_col), slide_col)


def mean_value() -> Column:
    return try_divide("total", "n_values")


def scale_value() -> Column:
    """Return the divisor for a row of `STATISTICS`: the population standard deviation, or 1 if there is no variance."""
    return expr("if(low < high AND deviation > 0, sqrt(deviation / n_values), 1D)")


def slide_scalers(stats_df: DataFrame) -> DataFrame:
    """Aggregate the output of `channel_statistics` to one ``(run, scales, missing_cells)`` row per slide."""
    channel_scales = sort_array(
        collect_list(struct("channel", scale_value().alias("scale")))
    )
    return stats_df.groupBy("run").agg(
        channel_scales["scale"].alias("scales"),
        F.sum("n_missing").alias("missing_cells"),
    )


def fit_slide_scalers(vectors: Vectors) -> DataFrame:
    """Fit `slide_scalers` for every slide with a non-null ``run``."""
    return slide_scalers(
        channel_statistics(vectors.with_rows(lambda df: df.filter("run IS NOT NULL")))
    )


def scale_by_slide(vectors: Vectors, scalers: DataFrame) -> Vectors:
    """Divide each vector by its slide's ``scales``. Rows of slides without a scaler are dropped."""
    return vectors.combine(scalers.select("run", "scales"), vectors.width, np.divide)


def scale_and_log(vectors: Vectors, scalers: DataFrame) -> Vectors:
    """Compute ``ln(1 + value / scale)``, keeping only the rows where all results are finite."""
    return scale_by_slide(vectors, scalers).map(np.log1p).finite()


def fit_global_scaler(vectors: Vectors, channels: Sequence[int]) -> DataFrame:
    """Fit one scale for each of ``channels`` over all rows. The result has schema `GLOBAL_SCALER_SCHEMA`."""
    stats_df = channel_statistics(
        vectors.with_rows(lambda df: df.withColumn("run", lit("all")))
    )
    table = collect_bounded(
        stats_df.select("channel", "n_values", scale_value()), vectors.width, "a scaler"
    )
    stats_by_channel = {
        channel: stats for channel, *stats in zip(*table.to_pydict().values())
    }
    rows = [
        (channel, index, *stats_by_channel.get(channel, (0, 1.0)))
        for index, channel in enumerate(channels)
    ]
    return create_local_df(vectors.rows.sparkSession, rows, GLOBAL_SCALER_SCHEMA)


def scale_globally(vectors: Vectors, scaler: DataFrame) -> Vectors:
    """Select the scaler's channels and divide them by its scales. Non-finite results become NaN (missing)."""
    table = collect_bounded(scaler, vectors.width, "a scaler").sort_by("feature_index")
    channels = table["channel"].to_numpy()
    scales = table["scale"].to_numpy()

    def apply_scales(matrix: np.ndarray) -> np.ndarray:
        scaled = matrix.take(channels, axis=1) / scales
        scaled[np.isinf(scaled)] = np.nan
        return scaled

    return vectors.map(apply_scales, len(channels))
