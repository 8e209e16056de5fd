"""Inner joins of a wide table to a narrow table that is too large to broadcast, without shuffling the wide rows.

Contiguously stored wide rows form a block. The narrow rows are partitioned by the blocks containing their join keys
and written to the shared directory, so the task scanning a block reads only the matching partition. Join keys must
be integers. Duplicate keys are allowed on both sides, and null keys never match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from pixelspark.session import unique_shared_path, use_small_arrow_batches
from pixelspark.sources.files import (
    resolve_arrow_path,
    qualify_path,
    list_visible_entries,
)

BLOCK_COLUMN = "_block"
BLOCK_BITS = 16


def join_by_position(side: DataFrame, wide: DataFrame, key: str) -> DataFrame:
    """Compute ``side.join(wide, key)``, where ``key`` is the row position in the files backing ``wide``."""
    block_id = shiftright(key, BLOCK_BITS)
    return _join_blocks(
        side.withColumn(BLOCK_COLUMN, block_id),
        wide.withColumn(BLOCK_COLUMN, block_id),
        key,
    )


def join_stored(side: DataFrame, wide: DataFrame, key: str) -> DataFrame:
    """Compute ``side.join(wide, key)``, where ``wide`` is read directly from Parquet and its keys may be unsorted."""
    wide_with_block_id = wide.withColumn(
        BLOCK_COLUMN,
        xxhash64("_metadata.file_path", shiftright("_metadata.row_index", BLOCK_BITS)),
    )
    block_index_df = (
        wide_with_block_id.select(key, BLOCK_COLUMN).repartition(key).distinct()
    )
    return _join_blocks(
        side.join(block_index_df.hint("merge"), key), wide_with_block_id, key
    )


def _join_blocks(side: DataFrame, wide: DataFrame, key: str) -> DataFrame:
    spark = wide.sparkSession
    merge_join_df = side.join(wide.hint("merge"), [key, BLOCK_COLUMN]).drop(
        BLOCK_COLUMN
    )
    staging_dir = qualify_path(spark, unique_shared_path(spark, "narrow_side"))
    try:
        resolve_arrow_path(staging_dir)
    except (pa.ArrowException, OSError):
        # PyArrow cannot access the shared directory, so fall back to Spark's sort-merge join.
        return merge_join_df
    side.repartition(BLOCK_COLUMN).write.partitionBy(BLOCK_COLUMN).parquet(staging_dir)
    side_schema = to_arrow_schema(side.drop(BLOCK_COLUMN).schema)
    output_cols = merge_join_df.columns

    def read_side_partition(block_id: int) -> pa.Table:
        file_system, _ = resolve_arrow_path(
            path := f"{staging_dir}/{BLOCK_COLUMN}={block_id}"
        )
        tables = (
            pq.ParquetFile(file.path, filesystem=file_system).read()
            for file in list_visible_entries(path)
        )
        return pa.concat_tables(
            [side_schema.empty_table(), *(table.cast(side_schema) for table in tables)]
        ).sort_by(key)

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_side_partition = lru_cache(maxsize=2)(read_side_partition)
        for batch in batches:
            for block_id in batch[BLOCK_COLUMN].unique().to_pylist():
                row_indices = np.flatnonzero(batch[BLOCK_COLUMN].to_numpy() == block_id)
                side_table = get_side_partition(block_id)
                side_keys = side_table[key].to_numpy()
                probe_keys = batch[key].to_numpy()[row_indices]
                starts = np.searchsorted(side_keys, probe_keys)
                counts = np.searchsorted(side_keys, probe_keys, "right") - starts
                side_matches = side_table.take(
                    np.repeat(starts + counts - np.cumsum(counts), counts)
                    + np.arange(counts.sum())
                )
                wide_matches = batch.take(np.repeat(row_indices, counts))
                joined = {
                    name: (side_matches if name in side_schema.names else wide_matches)[
                        name
                    ]
                    for name in output_cols
                }
                yield from pa.table(joined).to_batches()

    use_small_arrow_batches(spark)
    return wide.where(col(key).isNotNull()).mapInArrow(
        join_batches, merge_join_df.schema
    )
