"""Parquet tables bucketed and sorted by a join key, so that joins on that key need no shuffle or sort.

Spark keeps bucketing metadata only in its catalog, which is session-scoped by default. Each table's folder therefore
also holds a metadata file, which later sessions use to register the table in their own catalog.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pixelspark.functions.values import quote_identifier
from pixelspark.session import set_conf_defaults, estimate_shuffle_partitions
from pixelspark.sources.files import (
    exists,
    is_folder,
    qualify_path,
    read_text,
    write_text,
)
from pixelspark.sources.results import Results

METADATA_FILE = "_buckets.json"
BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 1 << 16


def choose_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return a power of two that saturates the cluster and keeps buckets within `BUCKET_BYTES`, up to `MAX_BUCKETS`."""
    min_buckets = max(
        estimate_shuffle_partitions(spark), table_bytes // BUCKET_BYTES + 1
    )
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


def write_bucketed(
    results: Results, name: str, df: DataFrame, key: str, n_buckets: int
) -> None:
    """Write one sorted file per bucket. Metadata is written last, so a partial write is not treated as bucketed."""
    spark, version = results.spark, uuid.uuid4().hex
    writer = (
        df.repartition(n_buckets, key)
        .write.bucketBy(n_buckets, key)
        .sortBy(key)
        .mode("overwrite")
    )
    writer.saveAsTable(
        f"pixelspark_{version}", "parquet", path=qualify_path(spark, results.path(name))
    )
    metadata = {"key": key, "buckets": n_buckets, "version": version}
    write_text(spark, results.path(f"{name}/{METADATA_FILE}"), json.dumps(metadata))


def is_bucketed(spark: SparkSession, path: str) -> bool:
    return is_folder(spark, path) and exists(spark, f"{path}/{METADATA_FILE}")


def read_bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Register and read a bucketed table. Its catalog name changes with every write to avoid stale file listings."""
    metadata = json.loads(read_text(spark, f"{path}/{METADATA_FILE}"))
    location = qualify_path(spark, path)
    schema_ddl = schema.toDDL()
    key = quote_identifier(metadata["key"])
    table_name = f"pixelspark_{hashlib.sha256(repr((metadata, location, schema_ddl)).encode()).hexdigest()[:32]}"
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {metadata['buckets']:d} BUCKETS LOCATION '{escaped_location}'"
    )
    # With this setting, Spark checks that each bucket is a single file and then relies on its sort order.
    set_conf_defaults(
        spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
    )
    return spark.table(table_name).hint("merge")
