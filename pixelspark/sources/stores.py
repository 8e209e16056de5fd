"""Versioned Parquet tables that stay consistent if a job is interrupted at any point.

Each version is written to its own directory and becomes visible only once committed. Rewriting a version overwrites
any partial or replayed write, so rows are never duplicated or deleted in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from pixelspark.operators.lookup import LookupTable, collect_if_small, keep_listed
from pixelspark.session import create_local_df
from pixelspark.sources.files import list_subfolders
from pixelspark.sources.results import SLIDE_KEY, Results, slide_key

# Reads spanning more partitions than this skip explicit partition pruning and rely on the join to filter rows.
MAX_FOLDERS = 20_000


class AppendStore:
    """An append-only table with atomic, versioned appends. Reads include a ``version`` column."""

    def __init__(self, results: Results, schema: str):
        self.results = results
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def versions(self) -> list[int]:
        """List the committed versions. Only the latest can be incomplete, as it is retried before the next starts."""
        folders = list_subfolders(self.results.spark, self.results.root)
        versions = sorted(
            int(name.removeprefix("version="))
            for name in folders
            if name.startswith("version=")
        )
        while versions and not self.results.has(f"version={versions[-1]}"):
            versions.pop()
        return versions

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def append(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Column | None = None,
    ) -> None:
        name = f"version={self.next_version() if version is None else version}"
        if partition_by is None:
            self.results.write(name, rows.select(*self.columns))
        else:
            self.results.write_by_slide(name, rows.select(*self.columns), partition_by)

    def read(
        self,
        versions: Sequence[int] | None = None,
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read ``versions`` (default: all). For data partitioned by slide, scan only ``partitions`` if given."""
        spark = self.results.spark
        schema = f"{self.schema}, version int"
        versions = self.versions() if versions is None else versions
        paths = [self.results.path(f"version={version}") for version in versions]
        if not paths:
            return create_local_df(spark, [], schema)
        reader = spark.read.schema(f"{schema}, {SLIDE_KEY} string").option(
            "basePath", self.results.root
        )
        df = reader.parquet(*paths)
        if partitions is not None:
            df = df.filter(_folder(col(SLIDE_KEY)).isin(partitions))
        return df.select(*self.columns, "version")


def _folder(partition_key: Column) -> Column:
    return concat_ws("/", "version", partition_key)


class KeyedStore:
    """A table that atomically replaces all rows for a key, such as a slide, without rewriting other keys.

    An update writes its rows, then commits by writing an index mapping every key to its version. Unlike a plain
    partition overwrite, this can replace a key with zero rows. If ``folder``, an expression over the key, is given,
    rows are partitioned by it and reads scan only the partitions holding current rows for the requested keys.
    """

    def __init__(
        self, results: Results, schema: str, key: str, folder: Column | None = None
    ):
        self.key, self._by_slide = key, folder
        self._rows = AppendStore(results.child("rows"), schema)
        self._indexes = AppendStore(
            results.child("keys"), f"{key} string, written_in int"
        )

    def keys(self, before: int | None = None) -> DataFrame:
        """Return each stored key with the ``version`` that last replaced it."""
        latest = [
            version
            for version in self._indexes.versions()
            if before is None or version < before
        ][-1:]
        return self._indexes.read(latest).select(
            self.key, col("written_in").alias("version")
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest rows with their ``version``, optionally ``before`` a version or for ``only`` some keys."""

        def filter_keys(df: DataFrame) -> DataFrame:
            return df if only is None else keep_listed(df, self.key, only)

        index = LookupTable(filter_keys(self.keys(before)))
        partitions = None
        active_versions = [
            row.version for row in index.frame.select("version").distinct().collect()
        ]
        if self._by_slide is not None:
            collected = collect_if_small(
                index.frame.select(_folder(slide_key(self._by_slide))).distinct(),
                MAX_FOLDERS,
            )
            partitions = None if collected is None else collected[0].to_pylist()
        return index.join(
            filter_keys(self._rows.read(active_versions, partitions)),
            [self.key, "version"],
            "left_semi",
        )

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Replace the data for ``keys`` with ``rows``. ``keys`` defaults to the keys present in ``rows``."""
        version = self._indexes.next_version() if version is None else version
        self._rows.append(rows, version, self._by_slide)
        updated_keys = (
            self._rows.read([version]).select(self.key) if keys is None else keys
        )
        index = self.keys(before=version).union(
            updated_keys.withColumn("version", lit(version))
        )
        self._indexes.append(
            index.groupBy(self.key).agg(F.max("version").alias("written_in")), version
        )
