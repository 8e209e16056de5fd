"""Skew-aware joins against a table of key counts, where a single key may account for a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from pixelspark.session import checkpoint_df, estimate_shuffle_partitions

HOT_ROWS = 1_000
HOT_KEYS = 1_000
BROADCAST_ROWS = 100_000


class KeyCounts:
    """A checkpointed table with one row per ``key``, fixed-width columns, and each key's row count in ``n_rows``.

    A key is hot, and salted in joins, if it has at least `HOT_ROWS` rows and at least 1 / `HOT_KEYS` of all rows. This
    caps the number of hot keys at `HOT_KEYS`.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = checkpoint_df(table)
        self.key = key
        self.hot = []
        total_rows, max_rows = self.table.agg(F.sum("n_rows"), F.max("n_rows")).first()
        if total_rows and max_rows >= (
            hot_threshold := max(HOT_ROWS, total_rows / HOT_KEYS)
        ):
            self.hot = [
                row[0]
                for row in self.table.filter(col("n_rows") >= hot_threshold)
                .select(key)
                .collect()
            ]

    def join(
        self,
        rows: DataFrame,
        spread: str,
        how: str = "inner",
        side: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the counts table, or to a ``side`` table with the same keys.

        Hot keys are salted with a hash of the ``spread`` column.
        """
        side = self.table if side is None else side
        if not self.hot:
            return rows.join(side, self.key, how)
        is_hot = col(self.key).isin(self.hot)
        n_salts = when(
            is_hot, estimate_shuffle_partitions(rows.sparkSession)
        ).otherwise(1)
        salted_df = rows.withColumn("_salt", pmod(F.hash(spread), n_salts))
        replicated_df = side.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return salted_df.join(replicated_df, [self.key, "_salt"], how).drop("_salt")

    def look_up(self, rows: DataFrame, spread: str, how: str = "inner") -> DataFrame:
        """Like `join`, but broadcast a table of up to `BROADCAST_ROWS` rows to avoid a costly shuffle of ``rows``."""
        if self.table.count() <= BROADCAST_ROWS:
            return rows.join(broadcast(self.table), self.key, how)
        return self.join(rows, spread, how)
