"""Helpers to run a stream over all available input, resuming from a checkpoint in the results directory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pixelspark.session import set_conf_defaults
from pixelspark.sources.results import Results

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_micro_batch(
    stream: DataFrame,
    results: Results,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` per micro-batch. A failed batch replays with the same ID and rows."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", results.path("progress")
    ).start().awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store for streams started in this context, as per-pixel state outgrows the heap."""
    applied_keys = set_conf_defaults(spark, ROCKSDB_STATE_CONF)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
