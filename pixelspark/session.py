"""Spark session setup and helpers for parallelism, shared storage and concurrent actions."""

from __future__ import annotations

import gc
import math
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES = 1 << 20
IMPORTED_OBJECTS = 20_000
SHUFFLE_TASK_BYTES = 64 << 20

_registration_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution and checkpoint cleanup enabled and the Spark UI disabled.

    In local mode, Python workers connect over Unix domain sockets to avoid TCP latency on every task.
    """
    builder = SparkSession.builder.appName("pixelspark")
    if master:
        builder = builder.master(master)
    if master and _is_local(master):
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def set_conf_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to about `ARROW_BATCH_BYTES`, unless a limit is already set.

    By default a batch of spectra exceeds 10 MB. That overflows the CPU cache and fills the worker's socket in both
    directions at once, so a single dropped packet can stall the task for many minutes.
    """
    set_conf_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES)}
    )


def register(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a data source once per session and return its format name."""
    # Spark resolves formats through the thread's active session, which is not set on new threads.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _registration_lock:
        if set_conf_defaults(
            spark, {f"pixelspark.format.{source.name()}": "registered"}
        ):
            spark.dataSource.register(source)
    return source.name()


def freeze_imports() -> None:
    """Exclude the worker's imported libraries from cyclic garbage collection. Call this from within a task.

    A reused worker runs a full collection between tasks, and traversing those libraries takes longer than a short
    task does. Frozen objects are still freed by reference counting.
    """
    if len(gc.get_objects()) > IMPORTED_OBJECTS:
        gc.collect()
        gc.freeze()


class PicklableFunction:
    """Function wrapper for broadcasts, which cannot pickle closures. Unpickles to the original function."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


@contextmanager
def broadcast(context: SparkContext, value: Any) -> Iterator[Broadcast]:
    """Broadcast ``value`` within a ``with`` block and destroy the broadcast on exit. Workers cache it between tasks."""
    broadcast_var = context.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def estimate_shuffle_partitions(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return the partition count for a large shuffle: at least one per `SHUFFLE_TASK_BYTES` of ``n_bytes``."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        get_parallelism(spark),
        configured_partitions,
        math.ceil(n_bytes / SHUFFLE_TASK_BYTES),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not shared_dir:
        if not _is_local(context.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pixelspark-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows (such as a model or history) without needing a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct).coalesce(1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs can use task slots left idle by large ones."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
