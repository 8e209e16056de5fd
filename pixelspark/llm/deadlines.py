"""Earliest-deadline-first scheduling of equal-sized blocks, using sorts and running sums instead of a loop over slots.

A block is never delayed by a lower-priority one, so the slots used by the higher-priority half of a group depend only
on that half's release times: it takes every slot at which it has a backlog and leaves the rest to the other half.
Recursively bisecting down to single blocks determines the rank of each slot's block one bit at a time. The backlog is
a running sum minus its running minimum, computed with window functions over bounded ranges of slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    getbit,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from pixelspark.session import checkpoint_df, estimate_shuffle_partitions

RANGE_BITS = 16
# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
ROW_OFFSET_BITS = 33


def earliest_deadline_first(
    blocks: DataFrame, n_slots: int, ties: Sequence[str]
) -> DataFrame:
    """Return the ``blocks`` scheduled in the first ``n_slots`` slots, each with its assigned ``slot``.

    Each slot goes to the pending block with the earliest ``deadline`` whose ``release`` is at or before that slot.
    The ``ties`` columns must uniquely order blocks with equal deadlines. A slot with no pending block stays empty.
    """
    ranked, n_blocks = _add_global_rank(blocks, ["deadline", *ties])
    # Releases get even times and slots odd times, so a release sorts just before the slot with the same number.
    releases = ranked.select("rank", (2 * col("release")).alias("time"))
    slots = blocks.sparkSession.range(n_slots).selectExpr(
        "0L AS rank", "2 * id + 1 AS time"
    )
    # Unassigned slots end up with the maximum rank for this bit width, which matches no block.
    bits = range(n_blocks.bit_length())
    for bit in reversed(bits[RANGE_BITS:]):
        slots = checkpoint_df(_bisect_across_ranges(releases, slots, bit))

    events = releases.union(slots).withColumn("range", shiftright("rank", RANGE_BITS))
    events = events.repartition(
        estimate_shuffle_partitions(blocks.sparkSession), "range"
    )
    for bit in reversed(bits[:RANGE_BITS]):
        step = when(_is_slot(), -1).otherwise(1 - getbit("rank", lit(bit)))
        events = _with_running_totals(
            events.withColumns({"group": _rank_prefix(bit), "step": step}),
            ["range", "group"],
        )
        events = events.select("range", "time", _set_rank_bit(bit, backlog=lit(0)))
    assignments = events.filter(_is_slot()).select(
        "rank", shiftright("time", 1).alias("slot")
    )
    return ranked.join(assignments.hint("shuffle_hash"), "rank").drop("rank")


def _bisect_across_ranges(releases: DataFrame, slots: DataFrame, bit: int) -> DataFrame:
    """Compute each slot's next rank bit for groups too large for one task, carrying the backlog between ranges."""
    high_priority = releases.filter(getbit("rank", lit(bit)) == 0)
    arrivals = high_priority.groupBy(_rank_prefix(bit).alias("group"), "time").agg(
        F.count("*").alias("step")
    )
    events = slots.withColumns(
        {"group": _rank_prefix(bit), "step": lit(-1)}
    ).unionByName(arrivals, allowMissingColumns=True)
    events = _with_running_totals(
        events.withColumn("range", shiftright("time", RANGE_BITS + 1)),
        ["range", "group"],
    )

    ranges = events.groupBy("range", "group").agg(
        F.sum("step").alias("step"), F.min("net").alias("dip")
    )
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = ranges.withColumn(
        "start", coalesce(F.sum("step").over(preceding_window), lit(0))
    )
    backlog = col("start") - least(
        lit(0), F.min(col("start") + col("dip")).over(preceding_window)
    )
    backlogs = ranges.select("range", "group", backlog.alias("backlog")).hint(
        "shuffle_hash"
    )
    return (
        events.filter(_is_slot())
        .join(backlogs, ["range", "group"])
        .select(_set_rank_bit(bit, col("backlog")), "time")
    )


def _with_running_totals(events: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Add ``net``, the running sum of ``step``, and ``lowest``, the minimum ``net`` over the preceding rows."""
    window = Window.partitionBy(*partition_keys).orderBy("time")
    events = events.withColumn(
        "net", F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return events.withColumn(
        "lowest", F.min("net").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _set_rank_bit(bit: int, backlog: Column) -> Column:
    """Assign a slot to the lower-priority half if the running sum hits a new minimum (no higher-priority backlog)."""
    is_idle = col("net") < least(-backlog, "lowest")
    return (col("rank") + when(is_idle, 1 << bit).otherwise(0)).alias("rank")


def _rank_prefix(bit: int) -> Column:
    return shiftright("rank", bit + 1)


def _is_slot() -> Column:
    return col("time") % 2 == 1


def _add_global_rank(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based ``rank``, and the row count. The driver collects only per-partition counts."""
    sorted_df = rows.repartitionByRange(
        estimate_shuffle_partitions(rows.sparkSession), *order
    ).sortWithinPartitions(*order)
    checkpointed = checkpoint_df(
        sorted_df.withColumn("rank", monotonically_increasing_id())
    )
    partition_id = shiftright("rank", ROW_OFFSET_BITS).cast("int")
    counts = dict(checkpointed.groupBy(partition_id).count().collect())
    prefix_sums = list(
        accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0) + 1)), initial=0
        )
    )
    offsets = expr(f"array({', '.join(f'{count}L' for count in prefix_sums)})")
    return (
        checkpointed.withColumn(
            "rank", get(offsets, partition_id) + col("rank") % (1 << ROW_OFFSET_BITS)
        ),
        prefix_sums[-1],
    )
