"""Bucket the pixel-keyed tables so they can be joined without a shuffle.

Nearly every job joins observations to spectra or learned features on ``pixel_id``. Bucketing shuffles these wide tables
once instead of on every join. Ids are unique, so uneven slide sizes do not skew the buckets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pixelspark.functions.lists import nan_to_null_entries
from pixelspark.functions.values import nan_to_null_columns
from pixelspark.plans.inputs import with_spectra
from pixelspark.session import run_concurrently
from pixelspark.sources.bucketed import choose_bucket_count, write_bucketed
from pixelspark.sources.files import total_bytes
from pixelspark.sources.results import Results
from pixelspark.sources.tables import PIXEL_KEYED_TABLES, DataLocation, Tables

SIDE_TABLES = (
    "peak_masses",
    "contaminants",
    "slide_folders",
    "excluded_slides",
    "saved_scalers",
    "model_weights",
    "tree_nodes",
)


def bucket_tables(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    buckets: int | None = None,
) -> str:
    """Bucket observations, spectra and learned features by ``pixel_id``, and return the directory to use as ``data``.

    Lookup tables and saved models are copied alongside them, and missing tables are skipped. By default, the bucket
    count is derived from the size of the largest table.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "bucket_tables")
    sizes = {
        name: total_bytes(spark, tables.path(name))
        for name in (*PIXEL_KEYED_TABLES, *SIDE_TABLES)
    }
    buckets = buckets or choose_bucket_count(spark, max(sizes.values()))

    def write_table(name: str) -> None:
        if name in PIXEL_KEYED_TABLES:
            write_bucketed(
                results, f"{name}.parquet", tables[name], "pixel_id", buckets
            )
        else:
            results.write(f"{name}.parquet", tables[name])

    run_concurrently(
        spark,
        *(
            partial(write_table, name)
            for name, size in sizes.items()
            if size or name == "pixels"
        ),
    )
    return results.root


def bucketed_spectra_join(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Bucket the tables and join observations to spectra with a bucketed merge join. Converts NaN to null."""
    tables = Tables(spark, bucket_tables(spark, data, out))
    pixels = tables["pixels"].select(
        "pixel_id", "run", *nan_to_null_columns("x", "y", "density_cd8")
    )
    return with_spectra(pixels, tables).withColumn(
        "intensities", nan_to_null_entries("intensities")
    )
