"""Column expressions for numeric arrays."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    sequence,
    transform,
    when,
)

from pixelspark.functions.values import (
    ColumnOrName,
    as_column,
    nan_to_null,
    quote_identifier,
)


def assemble(names: Sequence[str], element_type: str = "double") -> Column:
    """Combine numeric columns into a single array column, in the given order."""
    return expr(
        f"array({', '.join(f'cast({quote_identifier(name)} as {element_type})' for name in names)})"
    )


def is_complete(values: ColumnOrName) -> Column:
    """Check that the array is non-null and contains no null or NaN elements.

    ``array_contains`` returns null for a null array or element, so a single compiled scan covers all three cases.
    """
    return array_contains(values, lit(math.nan)).eqNullSafe(False)


def is_finite_list(values: ColumnOrName) -> Column:
    """Check that the array is non-null and contains only finite values."""
    return (
        is_complete(values)
        & ~array_contains(values, math.inf)
        & ~array_contains(values, -math.inf)
    )


def nan_to_null_entries(values: ColumnOrName) -> Column:
    """Replace NaN elements with null. Only arrays with missing values, which are rare, are rebuilt."""
    values = as_column(values)
    return when(is_complete(values), values).otherwise(transform(values, nan_to_null))


def missing_positions(values: ColumnOrName, width: int) -> Column:
    """Return the indices of null or NaN elements: every index for a null array, and null if nothing is missing."""
    values = as_column(values)
    positions = sequence(lit(0), lit(width - 1))
    return when(
        ~is_complete(values),
        F.filter(positions, lambda index: nan_to_null(get(values, index)).isNull()),
    )


def take(name: str, positions: Sequence[int]) -> Column:
    """Select the elements at ascending ``positions``, using one slice per run of consecutive indices."""
    runs = [
        list(run)
        for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
    ]
    spans = [(run[0][1], len(run)) for run in runs] or [(0, 0)]
    return expr(
        f"concat({', '.join(f'slice({quote_identifier(name)}, {start + 1}, {size})' for start, size in spans)})"
    )


def sparse_to_dense(entries: Column, length: Column) -> Column:
    """Expand ``entries``, structs sorted by ``position``, into a dense array of ``length`` with nulls in the gaps."""

    def prepend_nulls(entry: Column, index: Column) -> Column:
        gap = (
            entry["position"]
            - coalesce(get(entries, index - 1)["position"], lit(-1))
            - 1
        )
        return concat(array_repeat(lit(None), gap), array(entry))

    trailing_nulls = array_repeat(
        lit(None), length - element_at(entries, -1)["position"] - 1
    )
    return concat(flatten(transform(entries, prepend_nulls)), trailing_nulls)
