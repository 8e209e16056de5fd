"""Tree aggregation of a DataFrame into one fixed-size summary, such as a covariance matrix or a gradient.

Each task summarises its partition with numpy. The partial summaries are merged in a tree of shuffles, so that
at most `FAN_IN` are collected to the driver. A summary consists of built-in containers and arrays.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from pixelspark.session import get_parallelism

FAN_IN = 16
COLLECT_BYTES = 256 << 20

Summary = Any
MergeFn = Callable[[Summary, Summary], Summary]


def serialise_summaries(summaries: Iterable[Summary]) -> pa.Array:
    return pa.array(
        [pickle.dumps(summary, pickle.HIGHEST_PROTOCOL) for summary in summaries],
        pa.binary(),
    )


def deserialise_summaries(packed: pa.Array | pa.ChunkedArray) -> Iterator[Summary]:
    return (pickle.loads(value.as_buffer()) for value in packed)


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Summary]:
    return (
        summary
        for batch in batches
        for summary in deserialise_summaries(batch["summary"])
    )


def merge_all(summaries: Iterable[Summary], merge_fn: MergeFn) -> Summary | None:
    acc = None
    for summary in summaries:
        acc = summary if acc is None else merge_fn(acc, summary)
    return acc


def fold(
    df: DataFrame,
    summarise_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Summary]],
    merge_fn: MergeFn,
    n_partitions: int | None = None,
    summary_bytes: int = 1,
) -> Summary | None:
    """Apply ``summarise_fn`` to each partition and merge the results. Return None if it yields nothing.

    Pass ``n_partitions`` if known: up to `FAN_IN` partitions need no shuffle. Pass ``summary_bytes`` for
    large summaries, so that they are merged on the executors until the remainder fits in `COLLECT_BYTES`.
    """

    def aggregate_partitions(input_df: DataFrame, get_summaries: Callable) -> DataFrame:
        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merged = merge_all(get_summaries(batches), merge_fn)
            if merged is not None:
                yield pa.record_batch({"summary": serialise_summaries([merged])})

        return input_df.mapInArrow(merge_partition, "summary binary")

    partials_df = aggregate_partitions(df, summarise_fn)
    n_partials = n_partitions or max(8 * get_parallelism(df.sparkSession), FAN_IN + 1)
    while n_partials > min(FAN_IN, max(1, COLLECT_BYTES // summary_bytes)):
        n_partials = math.ceil(n_partials / FAN_IN)
        partials_df = aggregate_partitions(
            partials_df.repartition(n_partials), unpack_batches
        )
    return merge_all(deserialise_summaries(partials_df.toArrow()["summary"]), merge_fn)


def add_entries(first: Summary, second: Summary) -> Summary:
    """Add two equal-length lists of numbers or arrays element-wise."""
    return [a + b for a, b in zip(first, second, strict=True)]
