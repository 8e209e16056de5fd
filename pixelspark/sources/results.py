"""A job's output directory, holding its named tables, reports, models and CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    substring,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from pixelspark.functions.values import ColumnOrName, as_column
from pixelspark.session import run_concurrently, unique_shared_path, create_local_df
from pixelspark.sources.files import create_empty_file, exists, is_missing_or_empty

log = logging.getLogger(__name__)

MARKER_FILE = "_pixelspark_results"
SLIDE_KEY = "slide_key"

# Escape quotes per RFC 4180 and preserve whitespace. Null is written as an empty field and the empty string as "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def slide_key(slide: Column) -> Column:
    """Return a short ASCII partition key for a slide.

    Raw slide names are unsafe as directory names: they may be null, empty, too long, or differ only by case.
    """
    prefix = substring(regexp_replace(slide, "[^A-Za-z0-9]", "-"), 1, 32)
    return concat_ws("-", prefix, concat(lit("h"), F.hex(xxhash64(slide))))


class Results:
    """Named outputs under one root directory. Writing to an existing name overwrites only that output."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, root: str | None, job_name: str) -> Results:
        """Open the store at ``root``, defaulting to a new directory under the cluster's shared directory.

        A non-empty directory without the marker file is rejected, so unrelated files are never overwritten.
        """
        results = cls(spark, root or unique_shared_path(spark, job_name))
        if not exists(spark, results.path(MARKER_FILE)):
            if not is_missing_or_empty(spark, results.root):
                raise FileExistsError(
                    f"{results.root} is neither empty nor a results folder of an earlier job"
                )
            create_empty_file(spark, results.path(MARKER_FILE))
        log.info("%s keeps its results in %s", job_name, results.root)
        return results

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def child(self, name: str) -> Results:
        return Results(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the output was fully written, based on its ``_SUCCESS`` marker."""
        return exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, truncating its lineage."""
        self._writer(df).parquet(self.path(name))
        return self.read(name, df.schema)

    def write_rows(
        self, name: str, rows: Iterable[Sequence[Any]], schema: str
    ) -> DataFrame:
        return self.write(name, create_local_df(self.spark, rows, schema))

    def write_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently. Pass a callable if building a table itself triggers Spark jobs."""

        def write_table(
            name: str, table: DataFrame | Callable[[], DataFrame]
        ) -> DataFrame:
            return self.write(name, table if isinstance(table, DataFrame) else table())

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    *(partial(write_table, *item) for item in tables.items()),
                ),
            )
        )

    def write_by_slide(
        self, name: str, df: DataFrame, slide: ColumnOrName, piece: Column | int = 0
    ) -> None:
        """Write a table partitioned by slide. Rebalancing splits large slides across tasks and coalesces small ones.

        Rows of a slide with the same ``piece`` value, such as a band of raster rows, are colocated.
        """
        keyed_df = df.withColumns(
            {SLIDE_KEY: slide_key(as_column(slide)), "_piece": lit(piece)}
        )
        keyed_df = keyed_df.hint("rebalance", SLIDE_KEY, "_piece").drop("_piece")
        self._writer(keyed_df).partitionBy(SLIDE_KEY).parquet(self.path(name))

    def read_slides(
        self, name: str, schema: StructType, only: Sequence[str | None] | None = None
    ) -> DataFrame:
        """Read a table written by `write_by_slide`, pruning partitions to the slides in ``only`` if given."""
        df = self.read(
            name, StructType([*schema.fields, StructField(SLIDE_KEY, StringType())])
        )
        if only is not None:
            df = df.filter(
                col(SLIDE_KEY).isin(
                    [slide_key(lit(slide).cast("string")) for slide in only]
                )
            )
        return df.drop(SLIDE_KEY)

    def write_csv(self, name: str, df: DataFrame) -> None:
        self._writer(df).options(**CSV_OPTIONS).csv(self.path(name))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table written by `write_csv`, failing on any row that does not match the schema."""
        # Setting nullValue to a Unicode noncharacter prevents a quoted "" from being parsed as null.
        reader = self.spark.read.options(
            **CSV_OPTIONS, multiLine=True, nullValue=chr(0xFFFF), mode="FAILFAST"
        )
        return reader.schema(schema).csv(self.path(name))

    @staticmethod
    def _writer(df: DataFrame) -> DataFrameWriter:
        return df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
