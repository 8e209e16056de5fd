"""Interleaving sources at target weights by proportionate-fair scheduling (Baruah et al., 1996).

Each source is a seeded shuffle of its documents, cut into blocks. Block j of a source with weight w is released at
slot floor(j / w) and due by ceil((j + 1) / w). Every slot goes to the released block with the earliest deadline.
All deadlines are met, so in every prefix of the mixture each source is less than one block from its target.

Sources, blocks and slots are all tables, built with built-in functions only, so any number of each may occur. The order
is worked out on ids and sizes, and the texts cross one shuffle to meet it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    from_json,
    inline,
    least,
    lit,
    rint,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from pixelspark.llm.corpus import drop_null_doc_ids, row_digest
from pixelspark.llm.deadlines import earliest_deadline_first
from pixelspark.session import checkpoint_df, estimate_shuffle_partitions

BLOCKS_PER_ROW = 1 << 14
MAX_SHARE = 1 << 62
TEMPERED_BITS = 49
PLACEMENT_COLUMNS = (
    "target_weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)
INVALID_WEIGHTS_MESSAGE = (
    "weights must be finite and not negative, and some source with documents needs one"
)


@dataclass(frozen=True)
class MixtureConfig:
    """``weights`` gives sources their proportions; those it does not name get none.

    Without it, a source's weight is its size to the power ``exponent``, which tempers dominant sources. Sizes count
    documents, or add up the column ``size``, such as a number of tokens. The mixture is ``budget`` long, by default as
    long as the corpus, in whole blocks of ``block_size``.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    size: str | None = None
    block_size: int = 5
    budget: int | None = None
    seed: int = 42


def schedule_sources(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """The columns of ``docs``, which needs a ``source``, and the `PLACEMENT` of each use of each document.

    Ordering by ``position`` gives the mixture. A document belongs to the block in which it begins. A source that
    runs out starts its next ``epoch``. A document that the budget leaves unused has one row, with a null slot.
    The null source is a source of its own, repeated rows are documents of their own, a null or non-positive size
    counts as 1, and input columns named like the placement are replaced. Texts pass through untouched. Rows
    without an id are left out, and no rows give no rows. Equal deadlines go to the source that sorts first, and rows
    that share an id go by a hash of their content, so the input's order never matters. If no source with documents has
    a positive weight, ValueError is raised.
    """
    size = F.greatest(col(mixture.size), lit(1)) if mixture.size else lit(1)
    rows = drop_null_doc_ids(docs).select(
        struct("*").alias("doc"),
        xxhash64("doc_id", lit(mixture.seed)).alias("draw"),
        row_digest(docs).alias("digest"),
        _source_join_key(col("source")).alias("lane"),
        size.cast("long").alias("size"),
    )
    placements = _compute_placements(rows.drop("doc"), mixture).hint("shuffle_hash")
    # Equal rows are interchangeable, so one of them fills the places of all.
    distinct = rows.select("draw", "digest", "doc").dropDuplicates(["draw", "digest"])
    own = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in PLACEMENT_COLUMNS
    ]
    return distinct.join(placements, ["draw", "digest"]).select(
        *own, *PLACEMENT_COLUMNS
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """The mixture itself: the rows of `schedule_sources` that have a slot."""
    return schedule_sources(docs, mixture).filter(col("slot").isNotNull())


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Whole numbers in exactly the weights' proportions. Floats that stand for simple ratios are read as those."""
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(INVALID_WEIGHTS_MESSAGE)
    greatest = Fraction(float(max(weights)))
    ratios = [Fraction(float(weight)) / greatest for weight in weights]
    simple = [ratio.limit_denominator(10**6) for ratio in ratios]
    if all(math.isclose(*pair, rel_tol=1e-15) for pair in zip(simple, ratios)):
        ratios = simple
    denominator = math.lcm(*(ratio.denominator for ratio in ratios))
    return [int(ratio * denominator) for ratio in ratios]


def _compute_placements(rows: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """``draw``, ``digest`` and the `PLACEMENT` of each use of a row. Lanes are summed in ranges of the draw."""
    bits = (4 * estimate_shuffle_partitions(rows.sparkSession)).bit_length()
    rows = rows.withColumn("range", shiftright("draw", 64 - bits))
    ranges = checkpoint_df(
        rows.groupBy("lane", "range").agg(F.sum("size").alias("inside"))
    )
    lanes, turns = _build_schedule(
        ranges.groupBy("lane").agg(F.sum("inside").alias("total")), mixture
    )

    earlier = F.sum("inside").over(Window.partitionBy("lane").orderBy("range")) - col(
        "inside"
    )
    ranges = ranges.select("lane", "range", earlier.alias("earlier")).join(
        lanes, "lane"
    )
    in_range = Window.partitionBy("lane", "range").orderBy("draw", "digest")
    offset = (
        col("earlier")
        + F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0))
        - col("size")
    )
    rows = rows.join(ranges.hint("shuffle_hash"), ["lane", "range"]).withColumn(
        "offset", offset
    )

    last_epoch = expr("(quota - 1 - offset) div total")
    epochs = when(col("offset") < col("quota"), sequence(lit(0), last_epoch))
    uses = rows.withColumn("epoch", explode_outer(epochs)).withColumn(
        "at", expr("epoch * total + offset")
    )
    # An unused document asks for a block beyond its source's quota: null keys would all meet in one task.
    uses = uses.withColumn(
        "turn", expr(f"coalesce(at, offset) div {mixture.block_size}")
    )
    placed = uses.join(
        turns.withColumn("turn", col("block")).hint("shuffle_hash"),
        ["lane", "turn"],
        "left",
    )
    placed = placed.withColumn(
        "position", col("slot") * mixture.block_size + col("at") % mixture.block_size
    )
    return placed.select("draw", "digest", *PLACEMENT_COLUMNS)


def _build_schedule(
    sizes: DataFrame, mixture: MixtureConfig
) -> tuple[DataFrame, DataFrame]:
    """``(lane, total, target_weight, quota)`` per source, and ``(lane, block, release, deadline, slot)`` per slot."""
    lanes = _with_shares(sizes, mixture).withColumn(
        "share", col("share").cast("decimal(38, 0)")
    )
    size, whole = lanes.agg(F.sum("total"), F.sum("share")).first()
    if size and not whole:
        raise ValueError(INVALID_WEIGHTS_MESSAGE)
    budget = (
        (size or 0) if mixture.budget is None or not size else max(mixture.budget, 0)
    )
    n_slots = math.ceil(Fraction(budget, mixture.block_size))
    whole = int(whole or 1)
    turns = checkpoint_df(
        earliest_deadline_first(
            _generate_blocks(lanes, whole, n_slots), n_slots, ties=["lane"]
        )
    )
    served = lanes.join(turns.groupBy("lane").count(), "lane", "left")
    quota = coalesce("count", lit(0)) * mixture.block_size
    weight = col("share").cast("double") / float(whole)
    return (
        served.select(
            "lane", "total", weight.alias("target_weight"), quota.alias("quota")
        ),
        turns,
    )


def _with_shares(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add each lane's ``share``: a whole number in proportion to its weight, and positive if the weight is."""
    if mixture.weights is None:
        heaviest = (
            sizes.agg(
                F.max("total") if mixture.exponent >= 0 else F.min("total")
            ).first()[0]
            or 1
        )
        # As the scale is a multiple of that size, sizes and roots that stand in a whole ratio keep it exactly.
        scale = heaviest << max(TEMPERED_BITS - heaviest.bit_length(), 0)
        share = rint(F.pow(col("total") / heaviest, float(mixture.exponent)) * scale)
        return sizes.withColumn("share", F.greatest(share.cast("long"), lit(1)))
    shares = to_integer_shares(list(mixture.weights.values()))
    scale = min(Fraction(MAX_SHARE, max(shares)), 1)
    listed = [
        {"name": name, "share": math.ceil(share * scale)}
        for name, share in zip(mixture.weights, shares)
    ]
    entries = from_json(
        lit(json.dumps(listed)), "array<struct<name string, share long>>"
    )
    given = sizes.sparkSession.range(1, numPartitions=1).select(inline(entries))
    return sizes.join(
        given.select(_source_join_key(col("name")).alias("lane"), "share"),
        "lane",
        "left",
    ).fillna({"share": 0})


def _generate_blocks(lanes: DataFrame, whole: int, n_slots: int) -> DataFrame:
    """``(lane, block, release, deadline)`` of all blocks released within the budget. A hot lane is cut up first."""
    lanes = lanes.withColumn(
        "last", expr(f"(share * {n_slots} - 1) div {whole}BD")
    ).filter(f"share * {n_slots} > 0")
    firsts = lanes.withColumn(
        "first", explode(sequence(lit(0), "last", lit(BLOCKS_PER_ROW)))
    )
    numbers = sequence("first", least("last", col("first") + BLOCKS_PER_ROW - 1))
    spread = firsts.repartition(
        estimate_shuffle_partitions(lanes.sparkSession), "lane", "first"
    )
    return spread.withColumn("block", explode(numbers)).selectExpr(
        "lane",
        "block",
        f"(block * {whole}BD) div share AS release",
        f"((block + 1) * {whole}BD + share - 1) div share AS deadline",
    )


def _source_join_key(source: Column) -> Column:
    """A join key that is never null and sorts like the source, the null source first."""
    return coalesce(concat(lit(":"), source.cast("string")), lit(""))
