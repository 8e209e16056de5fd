"""Vectorised row-wise arithmetic on an array column.

Spark interprets higher-order array functions element by element, which is too slow for spectra. Instead, each Arrow
batch is converted to a NumPy matrix. Steps are fused, so scaling, log transform, filtering and projection
share a single round trip between the JVM and Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
)

from pixelspark.functions.matrices import to_lists, to_matrix, to_values
from pixelspark.operators.folding import MergeFn, Summary, fold
from pixelspark.operators.lookup import BROADCAST_BYTES, collect_if_small, salted_join
from pixelspark.session import ARROW_BATCH_BYTES, use_small_arrow_batches

OPEN_GROUPS = 1024
BLOCK_ROWS = 4096

Block = tuple[pa.RecordBatch, np.ndarray]
Step = Callable[[pa.RecordBatch, np.ndarray], Block]


@dataclass(frozen=True)
class Vectors:
    """A DataFrame with one vector per row, and the transformation steps to apply lazily to those vectors.

    Columns prefixed with an underscore are inputs to the steps. All others are passed through to the result.
    """

    rows: DataFrame
    stored_width: int
    width: int
    steps: tuple[Step, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, vector_col: str, width: int) -> Vectors:
        use_small_arrow_batches(rows.sparkSession)
        return cls(rows.withColumnRenamed(vector_col, "_vector"), width, width)

    @property
    def carried(self) -> list[StructField]:
        return [field for field in self.rows.schema if not field.name.startswith("_")]

    def with_rows(self, transform: Callable[[DataFrame], DataFrame]) -> Vectors:
        """Apply a DataFrame transformation, such as a filter or join on the passthrough columns."""
        return replace(self, rows=transform(self.rows))

    def carrying(self, *columns: str) -> Vectors:
        """Prune the passthrough columns to ``columns``, so that no others are read or sent to Python."""
        input_cols = [name for name in self.rows.columns if name.startswith("_")]
        return replace(self, rows=self.rows.select(*columns, *input_cols))

    def map(
        self, func: Callable[[np.ndarray], np.ndarray], width: int | None = None
    ) -> Vectors:
        """Apply a function that transforms each matrix row independently and returns rows of length ``width``."""
        return self._then(lambda batch, matrix: (batch, func(matrix)), width)

    def finite(self) -> Vectors:
        """Keep only the rows whose elements are all finite after the preceding steps."""

        def filter_finite(batch: pa.RecordBatch, matrix: np.ndarray) -> Block:
            finite_mask = np.isfinite(matrix).all(axis=1)
            return (
                (batch, matrix)
                if finite_mask.all()
                else (batch.filter(finite_mask), matrix[finite_mask])
            )

        return self._then(filter_finite)

    def append(self, value: Column) -> Vectors:
        """Append a value computed from the passthrough columns, such as a target, to each vector."""
        name = f"_value_{len(self.steps)}"
        return self.with_rows(
            lambda rows: rows.withColumn(name, value.cast("double"))
        )._then(
            lambda batch, matrix: (
                batch,
                np.column_stack([matrix, batch[name].to_numpy(zero_copy_only=False)]),
            ),
            self.width + 1,
        )

    def combine(
        self,
        side: DataFrame,
        side_width: int,
        func: Callable[[np.ndarray, np.ndarray], np.ndarray],
        width: int | None = None,
    ) -> Vectors:
        """Apply ``func(vectors, side_vectors)``, where ``side`` is ``(key, vector)`` with unique non-null join keys.

        Rows with no matching key in ``side`` are dropped. If ``side`` fits within the broadcast threshold, it is
        broadcast as a single matrix; otherwise a salted join is used.
        """
        join_key, vector_col = side.columns
        side_table = collect_if_small(side, BROADCAST_BYTES // (8 * side_width))
        if side_table is None:
            joined = self.with_rows(
                lambda rows: salted_join(rows, side.toDF(join_key, "_side"), [join_key])
            )
            return joined._then(
                lambda batch, matrix: (
                    batch,
                    func(matrix, to_matrix(batch["_side"], side_width)),
                ),
                width,
            )

        sc = self.rows.sparkSession.sparkContext
        side_broadcast = sc.broadcast(
            (
                side_table[join_key].combine_chunks(),
                to_matrix(side_table[vector_col], side_width),
            )
        )

        def combine_with_broadcast(batch: pa.RecordBatch, matrix: np.ndarray) -> Block:
            side_keys, side_vectors = side_broadcast.value
            side_indices = pc.index_in(batch["_key"], side_keys)
            if side_indices.null_count:
                match_mask = side_indices.is_valid().to_numpy(zero_copy_only=False)
                batch = batch.filter(match_mask)
                matrix = matrix[match_mask]
            return batch, func(
                matrix, side_vectors[side_indices.drop_null().to_numpy()]
            )

        return self.with_rows(
            lambda rows: rows.withColumn("_key", col(join_key))
        )._then(combine_with_broadcast, width)

    def to_frame(self, name: str, single_precision: bool = False) -> DataFrame:
        """Return the passthrough columns and the vectors as array column ``name``.

        NaN elements become null, and null arrays stay null.
        """
        dtype, element_type = (
            (np.float32, FloatType())
            if single_precision
            else (np.float64, DoubleType())
        )

        def to_list_array(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.Array:
            return to_lists(matrix.astype(dtype, copy=False), batch["_absent"])

        return self.to_column(
            name, ArrayType(element_type), to_list_array, row_bytes=8 * self.width + 8
        )

    def score(self, model: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
        """Return the passthrough columns and the scalar output of ``model`` for each row."""
        return self.to_column(
            name,
            DoubleType(),
            lambda _, matrix: to_values(model(matrix).astype(np.float64).ravel()),
        )

    def to_column(
        self,
        name: str,
        kind: DataType,
        build_column: Callable[[pa.RecordBatch, np.ndarray], pa.Array],
        row_bytes: int = 8,
    ) -> DataFrame:
        """Return the passthrough columns plus one built per block by ``build_column`` (about ``row_bytes`` per row)."""
        read_blocks = self._reader(
            min(BLOCK_ROWS, ARROW_BATCH_BYTES // (2 * row_bytes))
        )
        passthrough_fields = self.carried
        passthrough_cols = [field.name for field in passthrough_fields]

        def append_output_column(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, matrix in read_blocks(batches):
                yield batch.select(passthrough_cols).append_column(
                    name, build_column(batch, matrix)
                )

        return self.rows.mapInArrow(
            append_output_column,
            StructType([*passthrough_fields, StructField(name, kind)]),
        )

    def fold(
        self,
        summarise: Callable[[np.ndarray], Summary],
        merge: MergeFn,
        summary_bytes: int = 1,
    ) -> Summary | None:
        """Aggregate all vectors into a single summary. Return None if there are no vectors."""
        read_blocks = self._reader()

        def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Summary]:
            return (summarise(matrix) for _, matrix in read_blocks(batches))

        return fold(
            self.carrying().rows, summarise_blocks, merge, summary_bytes=summary_bytes
        )

    def partial_summaries(
        self,
        key: str,
        summarise: Callable[[np.ndarray], Summary],
        merge: MergeFn,
        to_columns: Callable[[list[Summary]], dict[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Return roughly one partial aggregate per task and value of string column ``key``, to merge after a shuffle.

        This is the map side of a grouped aggregation: input rows are never shuffled, regardless of group size.
        """
        read_blocks = self._reader()

        def to_record_batch(summaries: dict) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    key: pa.array(list(summaries), pa.string()),
                    **to_columns(list(summaries.values())),
                }
            )

        def summarise_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = {}
            for batch, matrix in read_blocks(batches):
                for group_key, row_indices in _group_indices(batch[key]):
                    summary = summarise(matrix[row_indices])
                    summaries[group_key] = (
                        merge(summaries[group_key], summary)
                        if group_key in summaries
                        else summary
                    )
                    if len(summaries) >= OPEN_GROUPS:
                        yield to_record_batch(summaries)
                        summaries = {}
            if summaries:
                yield to_record_batch(summaries)

        return self.carrying(key).rows.mapInArrow(
            summarise_groups, f"{key} string, {schema}"
        )

    def _then(self, step: Step, width: int | None = None) -> Vectors:
        return replace(
            self,
            steps=(*self.steps, step),
            width=self.width if width is None else width,
        )

    def _reader(
        self, block_rows: int = BLOCK_ROWS
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]:
        """Return an executor-side function that converts Arrow batches to non-empty blocks with all steps applied."""
        stored_width = self.stored_width
        steps = self.steps

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in _coalesce_batches(block_rows, batches):
                matrix = to_matrix(batch["_vector"], stored_width)
                batch = batch.append_column(
                    "_absent", batch["_vector"].is_null()
                ).drop_columns("_vector")
                with np.errstate(all="ignore"):
                    for step in steps:
                        batch, matrix = step(batch, matrix)
                if len(matrix):
                    yield batch, matrix

        return read_blocks


def _coalesce_batches(
    rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortise NumPy's per-call overhead."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= rows:
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _group_indices(keys: pa.Array) -> Iterator[tuple[str | None, np.ndarray]]:
    encoded = keys.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    indices_per_group = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), indices_per_group)
