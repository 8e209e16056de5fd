"""Streaming jobs that join pixel observations with their features and upsert them into rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    regexp_extract,
)

from pixelspark.functions.lists import nan_to_null_entries
from pixelspark.functions.values import nan_to_null_columns
from pixelspark.operators import raster
from pixelspark.operators.lookup import LookupTable
from pixelspark.operators.raster import CELL_KEYS
from pixelspark.session import run_concurrently, create_local_df
from pixelspark.sources.results import Results
from pixelspark.sources.stores import AppendStore, KeyedStore
from pixelspark.sources.tables import SCHEMAS, DataLocation, Tables
from pixelspark.streaming.progress import for_each_micro_batch

PAIRS_SCHEMA = (
    "pixel_id bigint, batch string, density_cd8 double, features array<double>"
)
PENDING_SCHEMA = f"{PAIRS_SCHEMA}, side string"
RASTER_SCHEMA = "run string, y int, x int, pixel_id bigint, density_cd8 double, n_measurements bigint, region string"
REGION_SIDE = 512
REGIONS_PER_BAND = 4


def _pairs_store(results: Results) -> AppendStore:
    return AppendStore(results.child("pairs"), PAIRS_SCHEMA)


def _pending_table_name(batch_id: int) -> str:
    """Return the batch's state table name. Two tables alternate, so a replayed batch finds its prior state intact."""
    return f"waiting/{'odd' if batch_id % 2 else 'even'}"


def pair_arrivals(spark: SparkSession, data: DataLocation, out: str) -> None:
    """Join new ``pixels`` and ``learned_features`` on pixel ID, regardless of arrival order or lateness.

    A stream-stream join without a watermark would keep every row in state indefinitely. This job keeps only
    unmatched rows, in a table exposed by `read_unmatched`. Nothing is processed until the first features file
    arrives, since it determines the feature count.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "pair_arrivals")
    if not tables.has_files("learned_features"):
        return
    observations = tables.stream("pixels").select(
        "pixel_id",
        col("run").alias("batch"),
        *nan_to_null_columns("density_cd8"),
        lit("pixels").alias("side"),
    )
    features = tables.features(streaming=True).select(
        "pixel_id",
        nan_to_null_entries("features").alias("features"),
        lit("learned_features").alias("side"),
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch_df = results.read(
                _pending_table_name(batch_id - 1), PENDING_SCHEMA
            ).unionByName(batch_df)
        pixels_df = batch_df.filter("side = 'pixels'").drop("features")
        features_df = batch_df.filter("side != 'pixels'").selectExpr(
            "pixel_id", "features", "side AS other_side"
        )
        joined_df = pixels_df.join(features_df, "pixel_id", "full").persist()
        is_matched = col("side").isNotNull() & col("other_side").isNotNull()
        unmatched_df = (
            joined_df.filter(~is_matched)
            .withColumn("side", coalesce("side", "other_side"))
            .drop("other_side")
        )
        try:
            results.write(_pending_table_name(batch_id), unmatched_df)
            _pairs_store(results).append(joined_df.filter(is_matched), batch_id)
        finally:
            joined_df.unpersist()

    for_each_micro_batch(
        observations.unionByName(features, allowMissingColumns=True),
        results,
        join_batch,
    )


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    """Read all joined rows written by `pair_arrivals`."""
    return _pairs_store(Results(spark, out)).read().drop("version")


def read_unmatched(spark: SparkSession, out: str) -> DataFrame:
    """Return ``(pixel_id, side)`` for the rows still unmatched after the latest micro-batch."""
    results = Results(spark, out)
    versions = _pairs_store(results).versions()
    unmatched_df = (
        results.read(_pending_table_name(versions[-1]), PENDING_SCHEMA)
        if versions
        else create_local_df(spark, [], PENDING_SCHEMA)
    )
    return unmatched_df.select("pixel_id", "side")


def raster_store(results: Results) -> KeyedStore:
    """Return the cell store, keyed by square ``region`` (``<row>/<column>/<run>``), partitioned by slide and band."""
    region_row, run = (
        regexp_extract("region", r"(?s)^(\d+)/\d+/(.*)", group) for group in (1, 2)
    )
    band = concat_ws("/", run, floor(region_row.cast("int") / REGIONS_PER_BAND))
    return KeyedStore(results.child("raster"), RASTER_SCHEMA, "region", folder=band)


def update_raster(spark: SparkSession, data: DataLocation, out: str) -> None:
    """Upsert new ``pixels`` into the stored density raster, keeping the pixel with the highest ID in each cell.

    Only the square regions affected by a micro-batch are rewritten, and only their partitions are read.
    Pixels without a valid position are written to ``quarantine``.
    """
    results = Results.open(spark, out, "update_raster")
    store = raster_store(results)
    quarantine = AppendStore(results.child("quarantine"), SCHEMAS["pixels"])
    region = expr(
        f"concat_ws('/', y div {REGION_SIDE}, x div {REGION_SIDE}, run)"
    ).alias("region")

    def upsert_cells(batch_df: DataFrame, batch_id: int) -> None:
        positioned_df = raster.place(batch_df).select(
            *CELL_KEYS, "pixel_id", *nan_to_null_columns("density_cd8")
        )
        updates_df = positioned_df.withColumn("n_measurements", lit(1))
        affected_regions = LookupTable(updates_df.select(region).distinct()).frame
        combined_df = (
            store.read(before=batch_id, only=affected_regions)
            .select(*updates_df.columns)
            .unionByName(updates_df)
        )
        cells = raster.latest_per_cell(
            combined_df,
            ["density_cd8"],
            F.sum("n_measurements").alias("n_measurements"),
        )
        store.replace(cells.select("*", region), affected_regions, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: upsert_cells(batch_df, batch_id),
            lambda: quarantine.append(
                batch_df.filter(~raster.has_valid_position()), batch_id
            ),
        )

    for_each_micro_batch(Tables(spark, data).stream("pixels"), results, process_batch)


def read_raster(spark: SparkSession, out: str) -> DataFrame:
    """Read the current occupied cells of all slides, as written by `update_raster`."""
    return raster_store(Results(spark, out)).read().drop("region", "version")
