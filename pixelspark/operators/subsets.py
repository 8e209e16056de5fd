"""Helpers for reporting a metric over both all pixels and lesion pixels in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from pixelspark.session import create_local_df

SUBSETS = ("all", "lesion")


def explode_literals(values: Sequence[Any], output_col: str) -> Column:
    """Explode a short list of literals, repeating each input row once per value."""
    return explode(lit(list(values))).alias(output_col)


def explode_subsets(df: DataFrame) -> DataFrame:
    """Label every row with ``subset`` 'all', and duplicate lesion rows with ``subset`` 'lesion'."""
    return df.withColumn(
        "subset",
        explode(when(col("lesion"), lit(list(SUBSETS))).otherwise(lit(["all"]))),
    )


def fill_missing_groups(
    report_df: DataFrame, count_cols: Sequence[str], **key_values: Sequence[Any]
) -> DataFrame:
    """Return a row for every combination of ``key_values``. Missing groups get 0 in ``count_cols``, null elsewhere."""
    schema = ", ".join(
        f"{key} {report_df.schema[key].dataType.simpleString()}" for key in key_values
    )
    all_groups_df = create_local_df(
        report_df.sparkSession, product(*key_values.values()), schema
    )
    return all_groups_df.join(report_df, list(key_values), "left").fillna(
        0, list(count_cols)
    )
