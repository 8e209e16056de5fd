"""Deterministic, exact-size random sampling of validation rows, validation slides and mini-batches.

Rows are ordered by a seeded hash of their key. The order depends only on the keys, so it is stable across
file layouts and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from pixelspark.operators.ranking import RANGE_COLUMN, RANGES_PER_TASK, with_row_number
from pixelspark.session import estimate_shuffle_partitions

SEED = 42
HASH_BITS_PER_PASS = 14


def draw(seed: int, *keys: str | Column) -> Column:
    """Hash the seed and keys to a deterministic pseudo-random 64-bit integer."""
    return xxhash64(lit(seed), *keys)


def uniform(seed: int, *keys: str | Column) -> Column:
    """Map the hash from `draw` to a uniform value in ``[0, 1)``."""
    return shiftrightunsigned(draw(seed, *keys), 11) / float(2**53)


class RowOrder(Protocol):
    """Training row order: a sort key uniformly distributed over the 64-bit integers, with ties broken by row key."""

    def validation(self, key: Column) -> Column:
        """Return the sort key for the validation split. Rows that sort first are held out."""

    def epoch(self, key: Column, epoch_index: int) -> Column:
        """Return the sort key used to split the given epoch into batches."""


@dataclass(frozen=True)
class HashOrder:
    """Row order by seeded hash, as used by `select_holdout` and `assign_minibatches`."""

    seed: int = SEED

    def validation(self, key: Column) -> Column:
        return draw(self.seed, key)

    def epoch(self, key: Column, epoch_index: int) -> Column:
        return draw(self.seed, lit(epoch_index), key)


@dataclass(frozen=True)
class LehmerOrder:
    """Row order independent of Spark's hash functions: epoch k sorts by ``key * multiplier ** (k + 2) % modulus``.

    The defaults are those of the minimal standard generator (Park, Miller and Stockmeyer, 1993).
    """

    multiplier: int = 48271
    modulus: int = 2**31 - 1
    validation_order: int = 3

    def validation(self, key: Column) -> Column:
        return self.epoch(key, self.validation_order)

    def epoch(self, key: Column, epoch_index: int) -> Column:
        factor = pow(self.multiplier, epoch_index + 2, self.modulus)
        modulus = lit(self.modulus).cast("long")
        return (pmod(pmod(key, modulus) * factor, modulus) - self.modulus // 2) * (
            2**64 // self.modulus
        )


@dataclass(frozen=True)
class Holdout:
    """A validation split of ``n_val`` out of ``n`` keys. It is applied as a predicate, so it needs no shuffle."""

    n: int
    n_val: int
    is_val: Column

    @property
    def split(self) -> Column:
        return when(self.is_val, "val").otherwise("train")

    def sizes(self) -> list[tuple[str, int]]:
        return [("train", self.n - self.n_val), ("val", self.n_val)]


def select_holdout(
    df: DataFrame,
    key_col: str,
    val_fraction: float,
    round_fn: Callable[[Fraction], int] = math.floor,
    seed: int = SEED,
    order: RowOrder | None = None,
) -> Holdout:
    """Select exactly ``round_fn(val_fraction * n)`` of the ``n`` rows for validation. ``key_col`` must be unique.

    The cutoff hash is found by radix selection: count hashes by their leading bits, then refine the bucket containing
    the cutoff. Each pass reads only the key and collects at most ``2 ** HASH_BITS_PER_PASS`` counts.
    If given, ``order`` replaces the seeded hash and requires integer keys.
    """
    if not 0 <= val_fraction <= 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not {val_fraction}"
        )
    sort_keys = (
        [order.validation(col(key_col)), col(key_col)]
        if order
        else [draw(seed, key_col)]
    )
    return _find_holdout_cutoff(
        df, lambda n: round_fn(Fraction(str(val_fraction)) * n), *sort_keys
    )


def _find_holdout_cutoff(
    df: DataFrame,
    get_holdout_size: Callable[[int], int],
    sort_key: Column,
    *tie_breakers: Column,
) -> Holdout:
    def compute_histogram(
        candidates_df: DataFrame, shift: int
    ) -> tuple[np.ndarray, ...]:
        buckets = candidates_df.groupBy(shiftright(sort_key, shift)).agg(
            F.min(sort_key).alias("low"),
            F.max(sort_key).alias("high"),
            count("*").alias("n"),
        )
        table = buckets.toArrow().sort_by("low")
        return table["low"].to_numpy(), table["high"].to_numpy(), table["n"].to_numpy()

    shift = 64 - HASH_BITS_PER_PASS
    lows, highs, counts = compute_histogram(df, shift)
    n = int(counts.sum())
    n_val = remaining = get_holdout_size(n)
    if n_val == 0:
        return Holdout(n, 0, lit(False))
    while True:
        cutoff_bucket = int(np.searchsorted(counts.cumsum(), remaining))
        low = int(lows[cutoff_bucket])
        high = int(highs[cutoff_bucket])
        remaining -= int(counts[:cutoff_bucket].sum())
        if remaining == counts[cutoff_bucket] or low == high and not tie_breakers:
            return Holdout(n, n_val, sort_key <= high)
        if low == high:
            tied_holdout = _find_holdout_cutoff(
                df.filter(sort_key == high),
                lambda _, remaining=remaining: remaining,
                *tie_breakers,
            )
            return Holdout(
                n, n_val, (sort_key < high) | (sort_key == high) & tied_holdout.is_val
            )
        shift = max(shift - HASH_BITS_PER_PASS, 0)
        lows, highs, counts = compute_histogram(
            df.filter(sort_key.between(low, high)), shift
        )


def assign_minibatches(
    df: DataFrame, key_col: str, batch_size: int, n_epochs: int, seed: int = SEED
) -> DataFrame:
    """Assign rows to mini-batches in a new random order each epoch. An epoch's last batch may be smaller.

    Return ``(epoch, <key_col>, batch_no, n_batches)``.
    """
    range_bits = (
        RANGES_PER_TASK * estimate_shuffle_partitions(df.sparkSession)
    ).bit_length()
    hashed_df = (
        df.select(explode(sequence(lit(0), lit(n_epochs - 1))).alias("epoch"), key_col)
        .withColumn("draw", draw(seed, "epoch", key_col))
        .withColumn(RANGE_COLUMN, shiftright("draw", 64 - range_bits))
    )
    return with_row_number(hashed_df, ["draw", key_col], "place", ["epoch"]).selectExpr(
        "epoch",
        key_col,
        f"place div {batch_size} AS batch_no",
        f"(place_total + {batch_size - 1}) div {batch_size} AS n_batches",
    )
