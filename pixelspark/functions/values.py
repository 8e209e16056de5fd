"""Predicates and cleaning helpers for doubles that may be null, NaN or infinite.

Spark sorts NaN above every number, so a plain ``value > threshold`` is true for NaN. The comparisons here are not.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, try_divide, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL. Needed because mass headers such as ``874.68`` contain dots."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: ColumnOrName) -> Column:
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced expression tree, which stays shallow even with thousands of terms."""
    middle = len(terms) // 2
    return (
        f"({balanced_sum_sql(terms[:middle])} + {balanced_sum_sql(terms[middle:])})"
        if middle
        else terms[0]
    )


def all_finite(names: Sequence[str]) -> Column:
    """Check that all named columns are finite in a single predicate: ``v - v`` is 0 only for finite ``v``."""
    differences = [
        f"({quote_identifier(name)} - {quote_identifier(name)})" for name in names
    ]
    return expr(f"coalesce({balanced_sum_sql(differences)} = 0, false)")


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None))


def nan_to_null_columns(*names: str) -> list[Column]:
    """Replace NaN with null in each named column, preserving the column names."""
    return [nan_to_null(name).alias(name) for name in names]


def is_above(value: ColumnOrName, threshold: float | Column) -> Column:
    """Check that the value is strictly above the threshold. False for null and NaN."""
    return coalesce(nan_to_null(value) > threshold, lit(False))


def is_below(value: ColumnOrName, threshold: float | Column) -> Column:
    """Check that the value is strictly below the threshold. False for null and NaN."""
    return coalesce(as_column(value) < threshold, lit(False))


def binarise(value: ColumnOrName, threshold: float | Column) -> Column:
    """Return 1 if the value is strictly above the threshold, otherwise 0."""
    return is_above(value, threshold).cast("int")


def clip(value: ColumnOrName, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip a value to ``[low, high]``, leaving null and NaN unchanged."""
    value = as_column(value)
    return when(value < low, low).when(is_above(value, high), high).otherwise(value)


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float = 0.0
) -> Column:
    """Divide safely, returning ``default`` if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate that checks whether a group has more than one distinct value. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)
