"""Feather I/O through the ``arrowfile`` data source, with row indices for joining files by position."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pixelspark.operators.lookup import LookupTable
from pixelspark.session import create_local_df, register, use_small_arrow_batches
from pixelspark.sources.arrowfile import (
    SPLIT_BYTES,
    ArrowFileSource,
    read_columns,
    plan_splits,
)
from pixelspark.sources.files import qualify_path


class FeatherFiles:
    """Reader for a Feather file, a list of files, a glob pattern, or the ``*.feather`` files in a folder.

    The schema is inferred from the first file, excluding columns whose names match ``ignored``. Reading fails if a
    file has different columns or types, but column order may vary. Setting ``numbered`` scans one column up front to
    count the rows, which makes ``n_rows`` available. With 'together', each row gets its global index as ``pixel_id``,
    with files ordered by path. With 'by_folder', each row gets its ``folder`` name and its ``position`` in that folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        numbered: Literal["together", "by_folder"] | None = None,
        ignored: str | None = None,
        split_bytes: int = SPLIT_BYTES,
    ):
        paths = [
            qualify_path(spark, input_path)
            for input_path in ([path] if isinstance(path, str) else path)
        ]
        self._spark = spark
        self._numbered = numbered
        self._splits = plan_splits(paths, split_bytes)
        self._files = sorted({split.path for split in self._splits})
        self._options = {
            "splitBytes": split_bytes,
            "ignoredColumns": ignored or "",
            "numbered": bool(numbered),
        }
        self.names = [name for name, _ in read_columns(self._files[0], ignored)]
        self._counts = self._count_rows() if numbered else None

    @property
    def n_rows(self) -> int:
        return self._counts.frame.agg(F.sum("_rows")).first()[0]

    def rows_by_folder(self) -> DataFrame:
        """Return the row count per folder as ``(folder, n_rows)``. Requires ``numbered``."""
        return self._counts.frame.groupBy(col("_folder").alias("folder")).agg(
            F.sum("_rows").alias("n_rows")
        )

    def read(
        self, vector_indices: Sequence[int] = (), dtype: type = np.float64
    ) -> DataFrame:
        """Read all rows, packing the columns at ``vector_indices`` into the array ``vector``, with NaN as null."""
        vector_options = {
            "vectorOf": json.dumps(list(vector_indices)),
            "vectorType": np.dtype(dtype).name,
        }
        df = self._reader().load(self._files, **vector_options)
        if self._numbered:
            position = col("_first_row") + col("_row")
            folder_cols = {"folder": col("_folder"), "position": position}
            indexed_df = self._counts.join(df, ["_split"])
            indexed_df = indexed_df.withColumns(
                folder_cols if self._numbered == "by_folder" else {"pixel_id": position}
            )
            df = indexed_df.drop("_row", *self._counts.frame.columns)
        return df

    def _reader(self) -> DataFrameReader:
        return self._spark.read.format(register(self._spark, ArrowFileSource)).options(
            **self._options
        )

    def _count_rows(self) -> LookupTable:
        """Build a lookup table of each split's folder, row count and starting row offset."""
        split_folders = (
            (split.number, split.path.split("/")[-2]) for split in self._splits
        )
        folders_df = create_local_df(
            self._spark, split_folders, "_split long, _folder string"
        )
        counts_df = (
            self._reader()
            .schema("_split long")
            .load(self._files)
            .groupBy("_split")
            .count()
        )
        split_sizes_df = (
            folders_df.join(counts_df, "_split", "left")
            .fillna(0)
            .withColumnRenamed("count", "_rows")
        )
        window = Window.partitionBy(
            ["_folder"] if self._numbered == "by_folder" else []
        ).orderBy("_split")
        return LookupTable(
            split_sizes_df.withColumn(
                "_first_row", F.sum("_rows").over(window) - col("_rows")
            )
        )


def write_feather(df: DataFrame, folder: str, headers: Sequence[str] = ()) -> None:
    """Append one file per partition to ``folder``. With ``headers``, expand the array ``vector`` into those columns."""
    spark = df.sparkSession
    use_small_arrow_batches(spark)
    writer = df.write.format(register(spark, ArrowFileSource)).mode("append")
    writer.save(qualify_path(spark, folder), headers=json.dumps(list(headers)))
