"""Exact ranks, cumulative counts and quantiles over data too large to sort in a single task.

Values are bucketed into ranges of roughly equal size. A window function runs within each range, and its result is
offset by the totals of the preceding ranges. Range boundaries are approximate quantiles, but they only affect load
balancing, never the result. Each boundary value gets its own range, which avoids sorting heavily skewed values.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    spark_partition_id,
    when,
)

from pixelspark.functions.values import ColumnOrName, as_column
from pixelspark.operators.lookup import LookupTable
from pixelspark.session import estimate_shuffle_partitions

RANGE_COLUMN = "_range"
RANGES_PER_TASK = 4
MAX_RANGES = 16_384


def compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[ColumnOrName], n_buckets: int | None = None
) -> list[list[float]]:
    """Return sorted boundaries that split each finite-valued column into about ``n_buckets`` equal-sized buckets."""
    n_partitions = estimate_shuffle_partitions(df.sparkSession)
    n_buckets = n_buckets or min(RANGES_PER_TASK * n_partitions, MAX_RANGES)
    probabilities = expr(
        f"array({', '.join(f'{i / n_buckets!r}D' for i in range(1, n_buckets))})"
    )
    accuracy = min(16 * n_buckets, 4 * MAX_RANGES)
    quantile_exprs = [
        percentile_approx(as_column(column).cast("double"), probabilities, accuracy)
        for column in columns
    ]
    # A single task merges the quantile sketches, so coalesce to bound their number by cluster size, not input size.
    return [
        sorted(set(boundaries or []))
        for boundaries in df.coalesce(n_partitions).agg(*quantile_exprs).first()
    ]


def with_range_id(
    df: DataFrame,
    value_col: str,
    boundaries: Iterable[float],
    output_col: str = RANGE_COLUMN,
) -> DataFrame:
    """Add a range ID for each finite value: ``2i + 1`` at boundary ``i``, ``2i`` between it and the previous one."""
    splits = [-math.inf]
    for boundary in sorted({boundary + 0.0 for boundary in boundaries}) or [0.0]:
        if splits[-1] < boundary < sys.float_info.max:
            splits += [boundary, math.nextafter(boundary, math.inf)]
    # Adding zero normalises -0.0 to 0.0, which Bucketizer would otherwise treat as distinct values.
    numeric_df = df.withColumn("_number", col(value_col).cast("double") + 0.0)
    bucketed_df = Bucketizer(
        splits=[*splits, math.inf], inputCol="_number", outputCol=output_col
    ).transform(numeric_df)
    return bucketed_df.withColumn(
        output_col, coalesce(col(output_col).cast("int"), lit(0))
    ).drop("_number")


def compute_range_offsets(
    df: DataFrame, group_cols: Sequence[str], weights: Mapping[str, Column]
) -> DataFrame:
    """Sum each weight per group and `RANGE_COLUMN`.

    The output suffixes are ``_inside`` for the range, ``_before`` for preceding ranges and ``_total`` for the group.
    """
    sum_exprs = [
        F.sum(weight).alias(f"{name}_inside") for name, weight in weights.items()
    ]
    running_window = Window.partitionBy(*group_cols).orderBy(RANGE_COLUMN)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_exprs = {}
    for name in weights:
        range_sum = col(f"{name}_inside")
        offset_exprs[f"{name}_before"] = (
            F.sum(range_sum).over(running_window) - range_sum
        )
        offset_exprs[f"{name}_total"] = F.sum(range_sum).over(group_window)
    return (
        df.groupBy(*group_cols, RANGE_COLUMN).agg(*sum_exprs).withColumns(offset_exprs)
    )


def with_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number per group as ``output_col``, and the group size as ``<output_col>_total``.

    ``df`` must have a `RANGE_COLUMN` that is non-decreasing in ``order_cols`` order. Null keys form their own group.
    """
    offsets = LookupTable(
        compute_range_offsets(df, group_cols, {output_col: lit(1)}).drop(
            f"{output_col}_inside"
        )
    )
    numbered_df = df.withColumn(
        output_col,
        row_number().over(
            Window.partitionBy(RANGE_COLUMN, *group_cols).orderBy(*order_cols)
        ),
    )
    joined_df = offsets.join(numbered_df, [*group_cols, RANGE_COLUMN])
    return joined_df.withColumn(
        output_col, col(f"{output_col}_before") + col(output_col) - 1
    ).drop(f"{output_col}_before")


def compute_cumulative_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weights: Mapping[str, Column],
) -> DataFrame:
    """Return cumulative weights, with one row per non-null group and distinct finite value of ``value_col``.

    Each weight is summed at the value (under its own name), over smaller values (``_before``) and over the group
    (``_total``). ``point_before`` and ``point_total`` are the corresponding counts of distinct values.
    """
    (boundaries,) = compute_quantile_boundaries(df, [value_col])
    distinct_df = df.groupBy(*group_cols, value_col).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    distinct_df = with_range_id(distinct_df, value_col, boundaries)
    weight_exprs = {name: col(name) for name in weights} | {"point": lit(1)}
    # The join keys match the window's partition keys, so the distinct values are shuffled by range only once.
    joined_df = distinct_df.join(
        compute_range_offsets(distinct_df, group_cols, weight_exprs).hint(
            "shuffle_hash"
        ),
        [*group_cols, RANGE_COLUMN],
    )
    running_window = (
        Window.partitionBy(*group_cols, RANGE_COLUMN)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_sums = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(weight).over(running_window)
        - weight
        for name, weight in weight_exprs.items()
    }
    return joined_df.withColumns(preceding_sums).drop(
        RANGE_COLUMN, *(f"{name}_inside" for name in weight_exprs)
    )


def to_centred_ranks(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each finite-valued column with its rank in the group minus the mean rank. Ties get their average rank."""
    input_cols = df.columns
    range_cols = [f"{RANGE_COLUMN}_{column}" for column in columns]
    for column, range_col, boundaries in zip(
        columns, range_cols, compute_quantile_boundaries(df, columns)
    ):
        df = with_range_id(df, column, boundaries, range_col)
    exploded_df = df.select(
        *group_cols, posexplode(array(*range_cols)).alias("_column", RANGE_COLUMN)
    )
    offsets = LookupTable(
        compute_range_offsets(exploded_df, [*group_cols, "_column"], {"n": lit(1)})
    )

    for column_index, (column, range_col) in enumerate(zip(columns, range_cols)):
        # Rows equal to a boundary all get the same rank, so salt them by input partition to avoid skew.
        is_boundary = col(RANGE_COLUMN) % 2 == 1
        salted_df = df.withColumn(RANGE_COLUMN, col(range_col)).withColumn(
            "_salt", when(is_boundary, spark_partition_id())
        )
        rank_window = Window.partitionBy(RANGE_COLUMN, "_salt", *group_cols).orderBy(
            column
        )
        salted_df = salted_df.withColumns(
            {
                "_within": (F.rank().over(rank_window) + count("*").over(rank_window))
                / 2,
                "_column": lit(column_index),
            }
        )
        local_rank = when(is_boundary, (col("n_inside") + 1) / 2).otherwise(
            col("_within")
        )
        centred_rank = col("n_before") + local_rank - (col("n_total") + 1) / 2
        df = (
            offsets.join(salted_df, [*group_cols, "_column", RANGE_COLUMN])
            .withColumn(column, centred_rank)
            .select(*df.columns)
        )
    return df.select(*input_cols)


def exact_quantile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probability: float
) -> DataFrame:
    """Return each group's row count ``n`` and the linearly interpolated ``quantile`` of a finite-valued column.

    Range counts identify the one or two ranges containing the quantile. Only their rows are shuffled and sorted.
    """
    (boundaries,) = compute_quantile_boundaries(df, [value_col])
    bucketed_df = with_range_id(
        df.select(*group_cols, value_col), value_col, boundaries
    )
    position = probability * (col("n_total") - 1)
    lower_rank = floor(position)
    upper_rank = ceil(position)
    offsets = compute_range_offsets(bucketed_df, group_cols, {"n": lit(1)})
    target_ranges = offsets.filter(
        (col("n_before") <= upper_rank)
        & (col("n_before") + col("n_inside") > lower_rank)
    )

    value_counts = (
        LookupTable(target_ranges)
        .join(bucketed_df, [*group_cols, RANGE_COLUMN])
        .groupBy(*group_cols, RANGE_COLUMN, "n_before", "n_total", value_col)
        .count()
    )
    cumulative_count = col("n_before") + F.sum("count").over(
        Window.partitionBy(*group_cols, RANGE_COLUMN).orderBy(value_col)
    )
    lower_value, upper_value = (
        F.min(when(col("reached") > rank, col(value_col)))
        for rank in (lower_rank, upper_rank)
    )
    return (
        value_counts.withColumn("reached", cumulative_count)
        .groupBy(*group_cols, "n_total")
        .agg(
            (lower_value + (upper_value - lower_value) * (position - lower_rank)).alias(
                "quantile"
            )
        )
        .withColumnRenamed("n_total", "n")
    )
