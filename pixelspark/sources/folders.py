"""Helpers for reading a directory with one folder of files per slide."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, split_part, url_decode

from pixelspark.operators.lookup import LookupTable, collect_bounded
from pixelspark.session import create_local_df
from pixelspark.sources.files import list_subfolders

MAX_FOLDERS = 1_000_000

# Hive-style folder prefix for a table partitioned by run, and the placeholder for an empty partition value.
PARTITION_PREFIX = "run="
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

GLOB_ESCAPES = str.maketrans({character: "\\" + character for character in "\\*?[]{}"})


def parse_slide_name(folder: str) -> str:
    if not folder.startswith(PARTITION_PREFIX):
        return folder
    partition_value = folder.removeprefix(PARTITION_PREFIX)
    return "" if partition_value == EMPTY_PARTITION else unquote(partition_value)


def list_slide_folders(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``(run, folder)`` for each slide folder, named either ``<slide>`` or ``run=<slide>``."""
    folders = [
        name
        for name in list_subfolders(spark, directory)
        if not name.startswith(("_", "."))
    ]
    return create_local_df(
        spark,
        [(parse_slide_name(name), name) for name in folders],
        "run string, folder string",
    )


def parent_folder_name(file_uri: Column) -> Column:
    """Extract the decoded parent folder name from a file URI. Plus signs are literal in a URI and are preserved."""
    return url_decode(
        replace(split_part(file_uri, lit("/"), lit(-2)), lit("+"), lit("%2B"))
    )


def folder_paths(directory: str, folders_df: DataFrame) -> list[str]:
    """Return the paths of the folders in ``folders_df``, with glob characters in their names escaped for Spark."""
    folders_table = collect_bounded(
        folders_df, MAX_FOLDERS, "the list of slide folders"
    )
    return [
        f"{directory}/{name.translate(GLOB_ESCAPES)}"
        for name in folders_table["folder"].to_pylist()
    ]


def read_slide_folders(directory: str, folders_df: DataFrame, schema: str) -> DataFrame:
    """Read only the folders in ``folders_df``, adding each row's slide name as ``run``.

    Files are matched to ``schema`` by column name, and missing columns are null.
    """
    spark = folders_df.sparkSession
    paths = folder_paths(directory, folders_df)
    if not paths:
        return create_local_df(spark, [], f"{schema}, run string")
    df = (
        spark.read.schema(schema)
        .parquet(*paths)
        .withColumn("folder", parent_folder_name(col("_metadata.file_path")))
    )
    return LookupTable(folders_df).join(df, ["folder"]).drop("folder")
