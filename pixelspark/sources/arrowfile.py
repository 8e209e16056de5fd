"""The ``arrowfile`` data source, which lets Spark read and write Feather version 2 (Arrow IPC) files.

After ``register(spark, ArrowFileSource)``, ``spark.read.format("arrowfile").load(path)`` reads a file, a list of files,
a glob pattern, or the ``*.feather`` files in a folder. Each partition is a range of record batches, so one large file
can be read by many tasks. The schema is inferred from the first file. Other files must have the same columns, in any
order. With an explicit schema, only its columns are read and cast to its types, and missing columns are null.

Read options:

- ``splitBytes``: the target partition size in bytes.
- ``ignoredColumns``: a regex matching the names of columns to skip. These columns may differ between files.
- ``vectorOf``: a JSON list of column indices to pack into one array column ``vector`` of ``vectorType`` ('float64' or
  'float32'), with NaN as null. Packing happens in the tasks, so a file may be far wider than a Spark plan could handle.
- ``numbered``: adds ``_split``, the row's partition index, and ``_row``, its index within that partition.

``df.write.format("arrowfile").mode("append").save(folder)`` writes one file per partition. Files stay hidden until all
are complete. With the JSON list ``headers``, the array column ``vector`` is expanded into columns with those names.

Paths are resolved by pyarrow: a path without a scheme is local, and any other must use a file system pyarrow supports.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pixelspark.functions.matrices import chunks, to_lists, to_matrix, to_values
from pixelspark.session import ARROW_BATCH_BYTES
from pixelspark.sources.files import resolve_arrow_path, list_visible_entries

SPLIT_BYTES = 64 << 20
SUFFIX = ".feather"

Columns = list[tuple[str, pa.DataType]]


@contextmanager
def opened(path: str, fields: Iterable[int] = ()) -> Iterator[pa.RecordBatchFileReader]:
    """Open a reader for the column indices in ``fields`` (all columns by default). Fails on a truncated file."""
    file_system, fs_path = resolve_arrow_path(path)
    with file_system.open_input_file(fs_path) as source:
        yield pa.ipc.open_file(
            source, options=pa.ipc.IpcReadOptions(included_fields=list(fields))
        )


def read_columns(path: str, ignore_pattern: str | None = None) -> Columns:
    with opened(path) as reader:
        return list(_columns(reader.schema, ignore_pattern).values())


def _columns(
    schema: pa.Schema, ignore_pattern: str | None
) -> dict[int, tuple[str, pa.DataType]]:
    """Map column indices to ``(name, type)``, using the value type for dictionary-encoded columns."""
    return {
        index: (
            field.name,
            field.type.value_type if pa.types.is_dictionary(field.type) else field.type,
        )
        for index, field in enumerate(schema)
        if not (ignore_pattern and re.search(ignore_pattern, field.name, re.IGNORECASE))
    }


@dataclass
class FileSplit(InputPartition):
    """Range ``part`` of ``parts`` equal ranges of a file's record batches. ``number`` is the global split index."""

    number: int
    path: str
    part: int
    parts: int


def plan_splits(
    paths: Sequence[str], split_bytes: int = SPLIT_BYTES
) -> list[FileSplit]:
    """Return the splits of all files at ``paths``, ordered by file path, without opening any file."""
    split_counts = {
        file: size // split_bytes + 1
        for path in paths
        for file, size in _list_files(path.rstrip("/"))
    }
    if not split_counts:
        raise FileNotFoundError(f"there are no Feather files in {', '.join(paths)}")
    specs = (
        (file, part, split_counts[file])
        for file in sorted(split_counts)
        for part in range(split_counts[file])
    )
    return [FileSplit(index, *spec) for index, spec in enumerate(specs)]


def _list_files(path: str, must_exist: bool = True) -> Iterator[tuple[str, int]]:
    """Yield each file's path and size. ``path`` is treated as a glob only if the literal path does not exist."""
    file_system, fs_path = resolve_arrow_path(path)
    file_info = file_system.get_file_info(fs_path)
    if file_info.is_file:
        yield path, file_info.size
    elif file_info.type == FileType.Directory:
        files = (
            entry
            for entry in list_visible_entries(path)
            if entry.is_file and entry.base_name.endswith(SUFFIX)
        )
        yield from ((f"{path}/{file.base_name}", file.size) for file in files)
    elif glob_parts := re.fullmatch(r"(.*?)/([^/]*[*?[][^/]*)(.*)", path):
        for entry in list_visible_entries(glob_parts[1]):
            if (
                fnmatchcase(entry.base_name, glob_parts[2])
                and entry.base_name != glob_parts[2]
            ):
                yield from _list_files(
                    f"{glob_parts[1]}/{entry.base_name}{glob_parts[3]}",
                    must_exist=False,
                )
    elif must_exist:
        raise FileNotFoundError(f"there are no Feather files in {path}")


class ArrowFileSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "arrowfile"

    @cached_property
    def _splits(self) -> list[FileSplit]:
        paths = (
            json.loads(self.options["paths"])
            if "paths" in self.options
            else [self.options["path"]]
        )
        return plan_splits(paths, int(self.options.get("splitBytes", SPLIT_BYTES)))

    @cached_property
    def _columns(self) -> Columns:
        return read_columns(self._splits[0].path, self.options.get("ignoredColumns"))

    @property
    def _vector_of(self) -> list[int]:
        return json.loads(self.options.get("vectorOf", "[]"))

    def schema(self) -> StructType:
        vector_indices = set(self._vector_of)
        fields = [
            column
            for index, column in enumerate(self._columns)
            if index not in vector_indices
        ]
        if self.options.get("numbered", "false").lower() == "true":
            fields += [("_split", pa.int64()), ("_row", pa.int64())]
        if vector_indices:
            fields.append(
                (
                    "vector",
                    pa.list_(
                        pa.type_for_alias(self.options.get("vectorType", "float64"))
                    ),
                )
            )
        return from_arrow_schema(pa.schema(fields))

    def reader(self, schema: StructType) -> DataSourceReader:
        ignore_pattern = self.options.get("ignoredColumns")
        return _ArrowFileReader(
            self._splits,
            self._columns,
            ignore_pattern,
            self._vector_of,
            to_arrow_schema(schema),
        )

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "the arrowfile format removes no files; append to a new folder instead"
            )
        headers = json.loads(self.options.get("headers", "[]"))
        return _ArrowFileWriter(
            self.options["path"].rstrip("/"), to_arrow_schema(schema), headers
        )


@dataclass
class _ArrowFileReader(DataSourceReader):
    splits: list[FileSplit]
    expected: Columns
    ignored: str | None
    vector_of: list[int]
    wanted: pa.Schema

    def partitions(self) -> list[FileSplit]:
        return self.splits

    def read(self, split: FileSplit) -> Iterator[pa.RecordBatch]:
        column_indices = self._positions_in(split.path)
        index_by_name = {
            name: index for (name, _), index in zip(self.expected, column_indices)
        }
        index_by_name = {
            name.lower(): index for name, index in index_by_name.items()
        } | index_by_name
        projection = {
            name: index_by_name.get(name, index_by_name.get(name.lower()))
            for name in self.wanted.names
        }
        vector_indices = [
            column_indices[index] for index in self.vector_of if "vector" in projection
        ]
        # If no stored columns are requested, read the first one to get the row count.
        read_indices = sorted({*projection.values(), *vector_indices} - {None}) or [0]
        row_offset = 0

        def build_column(
            field: pa.Field, arrays: dict[int, pa.Array], row_range: range
        ) -> pa.Array:
            if field.name == "vector" and vector_indices:
                vector_columns = [
                    arrays[index].to_numpy(zero_copy_only=False)
                    for index in vector_indices
                ]
                return to_lists(
                    np.array(vector_columns, field.type.value_type.to_pandas_dtype()).T
                )
            if field.name == "_split":
                return pa.repeat(split.number, len(row_range))
            if field.name == "_row":
                return pa.array(np.arange(row_range.start, row_range.stop))
            return arrays.get(projection[field.name], pa.nulls(len(row_range))).cast(
                field.type
            )

        with opened(split.path, read_indices) as reader:
            start, stop = (
                reader.num_record_batches * (split.part + offset) // split.parts
                for offset in (0, 1)
            )
            for batch in map(reader.get_batch, range(start, stop)):
                arrays, row_range = dict(zip(read_indices, batch.columns)), range(
                    row_offset, row_offset := row_offset + len(batch)
                )
                output_batch = pa.record_batch(
                    {
                        field.name: build_column(field, arrays, row_range)
                        for field in self.wanted
                    }
                )
                yield from (
                    output_batch[chunk]
                    for chunk in chunks(
                        len(row_range), ARROW_BATCH_BYTES // (8 * len(read_indices)) + 1
                    )
                )

    def _positions_in(self, path: str) -> list[int]:
        """Return the index of each expected column in this file. Columns with duplicate names keep their order."""
        with opened(path) as reader:
            actual_columns = _columns(reader.schema, self.ignored)
        if Counter(actual_columns.values()) != Counter(self.expected):
            raise ValueError(
                f"the columns of {path} differ from those of {self.splits[0].path}"
            )
        indices_by_column = {}
        for index, column in actual_columns.items():
            indices_by_column.setdefault(column, []).append(index)
        return [indices_by_column[column].pop(0) for column in self.expected]


@dataclass
class _StagedFile(WriterCommitMessage):
    name: str


@dataclass
class _ArrowFileWriter(DataSourceArrowWriter):
    """Writes a hidden staging file per task attempt. The job commit renames the files of attempts Spark accepted."""

    folder: str
    given: pa.Schema
    headers: list[str]

    def write(self, batches: Iterator[pa.RecordBatch]) -> _StagedFile:
        passthrough_fields = [
            field
            for field in self.given
            if not (self.headers and field.name == "vector")
        ]
        output_schema = pa.schema(
            [
                *passthrough_fields,
                *(
                    (header, self.given.field("vector").type.value_type)
                    for header in self.headers
                ),
            ]
        )
        file_system, folder = resolve_arrow_path(self.folder)
        file_system.create_dir(folder)
        name = f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}{SUFFIX}"
        staging_path = f"{folder}/_{name}"
        write_options = pa.ipc.IpcWriteOptions(compression="lz4")
        with file_system.open_output_stream(staging_path) as sink, pa.ipc.new_file(
            sink, output_schema, options=write_options
        ) as writer:
            for batch in batches:
                vector_columns = (
                    to_matrix(batch["vector"], len(self.headers)).T
                    if self.headers
                    else ()
                )
                columns = [
                    *(batch[field.name] for field in passthrough_fields),
                    *map(to_values, vector_columns),
                ]
                writer.write_batch(pa.record_batch(columns, output_schema))
        return _StagedFile(name)

    def commit(self, staged_files: list[_StagedFile]) -> None:
        file_system, folder = resolve_arrow_path(self.folder)
        for staged_file in staged_files:
            file_system.move(
                f"{folder}/_{staged_file.name}", f"{folder}/{staged_file.name}"
            )
        file_system.open_output_stream(f"{folder}/_SUCCESS").close()
