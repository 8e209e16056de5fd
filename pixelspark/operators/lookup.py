"""Join pixel rows to lookup tables that are usually small, such as slide lists, extents and offsets.

The join key is typically the slide, and one slide may hold a third of all rows, so a plain shuffle join
would be heavily skewed. Lookup tables that pass a size check are broadcast; the rest use a salted join.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import and_, or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    substring,
)

from pixelspark.functions.values import quote_identifier
from pixelspark.session import checkpoint_df

BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 64 << 20
MAX_ISIN_VALUES = 1_000
LONG_TEXT_LENGTH = 512
MAX_RANGES = 32
NUM_SALTS = 64


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows`` or `BROADCAST_BYTES`.

    Also returns None if any string has `LONG_TEXT_LENGTH` characters or more. Strings are truncated to that length
    before collection, so driver memory stays bounded even when the result is rejected.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    truncated_df = df.withColumns(
        {
            name: substring(quote_identifier(name), 1, LONG_TEXT_LENGTH)
            for name in string_cols
        }
    )
    table = truncated_df.limit(max_rows + 1).toArrow()
    strings_fit = all(
        (pc.max(pc.utf8_length(table[name])).as_py() or 0) < LONG_TEXT_LENGTH
        for name in string_cols
    )
    return (
        table
        if strings_fit
        and table.num_rows <= max_rows
        and table.nbytes <= BROADCAST_BYTES
        else None
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame that must be small, such as a model, raising ValueError if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return table


class LookupTable:
    """A narrow lookup table, materialised once so that ``frame`` can be reused without recomputation."""

    def __init__(self, df: DataFrame):
        table = collect_if_small(df, BROADCAST_ROWS)
        self.is_small = table is not None
        self.frame = (
            df.sparkSession.createDataFrame(table, df.schema)
            if self.is_small
            else checkpoint_df(df)
        )

    def with_columns(self, columns: dict[str, Column]) -> LookupTable:
        """Return a copy with extra columns, computed once per lookup row instead of once per joined row."""
        result = copy(self)
        result.frame = self.frame.withColumns(columns)
        return result

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table with null-safe equality, adding the table's non-key columns."""
        if self.is_small:
            return _null_safe_join(df, broadcast(self.frame), on, how)
        return salted_join(df, self.frame, on, how)

    def join_unique(self, df: DataFrame, on: str) -> DataFrame:
        """Like `join`, for a key that is unique and non-null in ``df`` and so needs no salting."""
        return df.join(broadcast(self.frame) if self.is_small else self.frame, on)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted shuffle join that spreads each key of ``df``, even across duplicate rows, over several tasks."""
    salted_df = df.withColumn("_salt", spark_partition_id() % NUM_SALTS)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return _null_safe_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_side_{key}" for key in on}
    join_condition = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def build_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate covering every value of the integer column ``key`` in ``df``, for data skipping on another table.

    The predicate is an OR of up to `MAX_RANGES` ranges, chosen to exclude the widest gaps between values.
    """
    for shift in range(12, 64, 8):
        bounds_df = df.groupBy(shiftright(key, shift)).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        if (table := collect_if_small(bounds_df.dropna(), BROADCAST_ROWS)) is not None:
            break
    if not len(table):
        return lit(False)
    lows = sorted(table["low"].to_pylist())
    highs = sorted(table["high"].to_pylist())
    gaps = [
        (low - high, index)
        for index, (high, low) in enumerate(zip(highs, lows[1:]), 1)
        if low - high > 1
    ]
    split_indices = [
        0,
        *sorted(index for _, index in nlargest(MAX_RANGES - 1, gaps)),
        len(lows),
    ]
    return reduce(
        or_,
        (
            col(key).between(lows[start], highs[end - 1])
            for start, end in pairwise(split_indices)
        ),
    )


def keep_listed(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is in the single-column ``values_df``. Nulls never match."""
    return _filter_by_list(df, column, values_df, keep=True)


def drop_listed(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is null or not in the single-column ``values_df``."""
    return _filter_by_list(df, column, values_df, keep=False)


def _filter_by_list(
    df: DataFrame, column: str, values_df: DataFrame, keep: bool
) -> DataFrame:
    """Filter with ``isin`` for a short list, to allow predicate pushdown, or with a semi or anti join for a long one."""
    values_df = values_df.toDF(column).dropna()
    table = collect_if_small(values_df, MAX_ISIN_VALUES)
    if table is None:
        return LookupTable(values_df.distinct()).join(
            df, [column], "left_semi" if keep else "left_anti"
        )
    is_listed = col(column).isin(sorted(set(table[column].to_pylist())))
    return df.filter(is_listed if keep else col(column).isNull() | ~is_listed)
