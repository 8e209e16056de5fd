"""Sharded, cached training data for iterative algorithms.

Rows are hash-partitioned once by ``pixel_id``, so each shard is a uniform, deterministic sample of all slides
regardless of their sizes. Shards are cached as NumPy arrays of up to `BLOCK_BYTES`, which tasks read one at a time.
The cache is backed by a checkpoint in the shared directory, from which Spark recovers shards after executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from pixelspark.operators.folding import (
    COLLECT_BYTES,
    FAN_IN,
    MergeFn,
    Summary,
    merge_all,
)
from pixelspark.operators.vectors import Vectors
from pixelspark.session import checkpoint_df, freeze_imports

SHARD_BYTES = 32 << 20
BLOCK_BYTES = 4 << 20
FIELD_TYPES = {
    "bigint": np.int64,
    "int": np.int32,
    "double": np.float64,
    "boolean": np.bool_,
}

# Per-pass limits: approximate input size per task, and total size of the collected summaries (unless only one remains).
PASS_TASK_BYTES = 350 << 20
PASS_RESULT_BYTES = 32 << 20


class CachedBlocks:
    """Context manager that persists training data blocks (about ``n_bytes`` in total) and unpersists them on exit.

    The blocks are an RDD because training makes hundreds of short passes, and query planning would double the
    runtime of each.
    """

    def __init__(self, blocks: RDD, n_bytes: int = 0):
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._bytes = n_bytes

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()

    def fold(
        self,
        summarise: Callable[[Any, Any], Summary],
        merge: MergeFn,
        state: Any = None,
        summary_bytes: int = 1,
    ) -> Summary | None:
        """Tree-aggregate ``summarise(block, state)`` over all blocks in one pass. Return None if there are no blocks.

        Each task first merges its own summaries locally. There is one task per core, or as many full waves of tasks
        as are needed to keep each within `PASS_TASK_BYTES`.
        """

        def merge_summaries(
            summaries: Iterable[Summary | None],
        ) -> list[Summary | None]:
            return [
                merge_all(
                    (summary for summary in summaries if summary is not None), merge
                )
            ]

        def summarise_block(block: Any) -> Summary:
            freeze_imports()
            return summarise(block, state)

        def key_by_merge_group(
            partition_index: int, summaries: Iterable[Summary | None]
        ) -> Iterator[tuple]:
            return ((partition_index // fan_in, summary) for summary in summaries)

        n_cores = self.blocks.context.defaultParallelism
        n_tasks = n_cores * max(1, math.ceil(self._bytes / (n_cores * PASS_TASK_BYTES)))
        blocks = (
            self.blocks.coalesce(n_tasks)
            if self.blocks.getNumPartitions() > n_tasks
            else self.blocks
        )
        fan_in = max(2, min(FAN_IN, COLLECT_BYTES // summary_bytes))
        partials = blocks.map(summarise_block).mapPartitions(merge_summaries)
        while (n_partitions := partials.getNumPartitions()) > max(
            1, min(FAN_IN, PASS_RESULT_BYTES // summary_bytes)
        ):
            grouped = partials.mapPartitionsWithIndex(key_by_merge_group).partitionBy(
                math.ceil(n_partitions / fan_in), int
            )
            partials = grouped.values().mapPartitions(merge_summaries)
        return merge_summaries(partials.collect())[0]


def to_records(vectors: Vectors, dtype: type) -> tuple[DataFrame, np.dtype]:
    """Serialise each row's passthrough columns and vector (as field ``x``) into a NumPy structured record.

    Return a DataFrame of the passthrough columns plus a binary ``record`` column, and the record dtype.
    """
    passthrough_cols = [field.name for field in vectors.carried]
    fields = [
        (field.name, FIELD_TYPES[field.dataType.simpleString()])
        for field in vectors.carried
    ]
    record_dtype = np.dtype([*fields, ("x", dtype, (vectors.width,))], align=True)

    def encode(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.Array:
        records = np.zeros(len(matrix), record_dtype)
        records["x"] = matrix
        for name in passthrough_cols:
            records[name] = batch[name].to_numpy(zero_copy_only=False)
        buffers = [None, pa.py_buffer(records.view(np.uint8))]
        return pa.Array.from_buffers(
            pa.binary(record_dtype.itemsize), len(records), buffers
        ).cast(pa.binary())

    return (
        vectors.to_column("record", BinaryType(), encode, record_dtype.itemsize),
        record_dtype,
    )


class Shards(CachedBlocks):
    """`Vectors` sharded and cached as structured arrays in the `to_records` format.

    Uses ``spread`` shards, provided each gets ``min_rows``, and always enough to keep each at or below roughly
    `SHARD_BYTES`. Shard assignment therefore depends only on the data, not on the cluster.
    """

    def __init__(
        self,
        vectors: Vectors,
        n_rows: int,
        dtype: type,
        min_rows: int = 4096,
        spread: int = 8,
    ):
        encoded_df, record_dtype = to_records(vectors, dtype)
        self.width = vectors.width
        n_shards = max(
            1,
            min(spread, n_rows // min_rows),
            math.ceil(n_rows * record_dtype.itemsize / SHARD_BYTES),
        )
        block_bytes = record_dtype.itemsize << max(
            0, (BLOCK_BYTES // record_dtype.itemsize).bit_length() - 1
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = bytearray()
            for batch in batches:
                buffer += batch["record"].buffers()[2][
                    : len(batch) * record_dtype.itemsize
                ]
                while len(buffer) >= block_bytes:
                    yield pa.record_batch({"block": [bytes(buffer[:block_bytes])]})
                    del buffer[:block_bytes]
            if buffer:
                yield pa.record_batch({"block": [bytes(buffer)]})

        sharded_df = encoded_df.repartition(n_shards, "pixel_id")
        packed_df = (
            sharded_df.sortWithinPartitions("pixel_id")
            .select("record")
            .mapInArrow(pack_blocks, "block binary")
        )
        blocks = checkpoint_df(packed_df).rdd.map(
            lambda row: np.frombuffer(row.block, record_dtype)
        )
        super().__init__(blocks, n_rows * record_dtype.itemsize)
