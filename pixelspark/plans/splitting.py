"""Train/validation splits and mini-batch assignment for pixels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from pixelspark.operators.lookup import LookupTable
from pixelspark.operators.splits import SEED, assign_minibatches, select_holdout
from pixelspark.plans.inputs import drop_excluded_slides
from pixelspark.session import run_concurrently, checkpoint_df
from pixelspark.sources.tables import DataLocation, Tables


def row_split_exact(
    spark: SparkSession, data: DataLocation, share: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Split pixels randomly, rounding the validation size down (for neural networks) and up (for tree models)."""
    pixels_df = Tables(spark, data)["pixels"]
    floor_holdout, ceil_holdout = run_concurrently(
        spark,
        lambda: select_holdout(pixels_df, "pixel_id", share, math.floor, seed),
        lambda: select_holdout(pixels_df, "pixel_id", share, math.ceil, seed),
    )
    return pixels_df.select(
        "pixel_id",
        lit(floor_holdout.n).cast("bigint").alias("n"),
        floor_holdout.split.alias("split_floor"),
        ceil_holdout.split.alias("split_ceil"),
    )


def slide_split(
    spark: SparkSession, data: DataLocation, share: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Split pixels randomly by slide to prevent leakage between the training and validation sets."""
    tables = Tables(spark, data)
    pixels_df = drop_excluded_slides(tables["pixels"].filter("run IS NOT NULL"), tables)
    slides_df = LookupTable(pixels_df.groupBy("run").count()).frame
    holdout = select_holdout(slides_df, "run", share, math.ceil, seed)
    split_col = holdout.split.alias("split")
    split_sizes_df = slides_df.groupBy(split_col).agg(
        count("*").alias("split_slides"), F.sum("count").alias("split_pixels")
    )
    labelled_df = pixels_df.select(
        "pixel_id", "run", lit(holdout.n).cast("bigint").alias("n_slides"), split_col
    )
    return LookupTable(split_sizes_df).join(labelled_df, ["split"])


def minibatch_assignment(
    spark: SparkSession,
    data: DataLocation,
    batch_size: int = 2048,
    epochs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Assign pixels with finite features to mini-batches, reshuffling them for each epoch."""
    valid_df = checkpoint_df(
        Tables(spark, data).features().filter("finite").select("pixel_id")
    )
    return assign_minibatches(valid_df, "pixel_id", batch_size, epochs, seed)
