"""The ``slidefolders`` streaming source, which emits each slide folder once, when all its Feather files are complete.

Spark's file source would emit files individually, even if partially written. A Feather file ends with a footer, so
it is complete if and only if it can be opened. Rows are ``(run, folder)``; the files themselves are read by the
batch readers, which split them across tasks.

Options: ``path`` is the directory to watch. ``files`` and ``slides`` are JSON lists of the required file names and
of the slides to include; files of other slides are never opened. ``maxFoldersPerTrigger`` limits the batch size.
``log`` is the source's metadata log directory, which must be kept with the query's checkpoint. The log has one entry
per batch, and an offset is the number of entries.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from pixelspark.sources.arrowfile import opened
from pixelspark.sources.files import resolve_arrow_path, list_visible_entries
from pixelspark.sources.folders import parse_slide_name

FOLDERS_PER_MICRO_BATCH = 1000


class SlideFolderSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "slidefolders"

    def schema(self) -> str:
        return "run string, folder string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        files, slides = (json.loads(self.options[name]) for name in ("files", "slides"))
        limit = int(self.options.get("maxFoldersPerTrigger", FOLDERS_PER_MICRO_BATCH))
        return SlideFolderStreamReader(
            self.options["path"], self.options["log"], files, frozenset(slides), limit
        )


@dataclass
class SlideFolderStreamReader(DataSourceStreamReader):
    directory: str
    log: str
    files: list[str]
    slides: frozenset[str]
    limit: int = FOLDERS_PER_MICRO_BATCH
    _deliveries: int = 0
    _offered: set[str] = field(default_factory=set)

    def initialOffset(self) -> dict:
        return {"deliveries": 0}

    def latestOffset(self) -> dict:
        """Log newly completed folders and return the offset. A slide is emitted once, even if its folder changes."""
        while log_entry := self._entry(self._deliveries):
            self._note(log_entry)
        folders = {
            parse_slide_name(entry.base_name): entry.base_name
            for entry in list_visible_entries(self.directory)
        }
        pending = sorted(folders.keys() & self.slides - self._offered)
        if ready := list(
            islice(
                (
                    (run, folders[run])
                    for run in pending
                    if self._is_whole(folders[run])
                ),
                self.limit,
            )
        ):
            file_system, log_dir = resolve_arrow_path(self.log)
            file_system.create_dir(log_dir)
            with file_system.open_output_stream(f"{log_dir}/_draft") as temp_file:
                temp_file.write(json.dumps(ready).encode())
            file_system.move(f"{log_dir}/_draft", f"{log_dir}/{self._deliveries}")
            self._note(ready)
        return {"deliveries": self._deliveries}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(range(start["deliveries"], end["deliveries"]))]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, str]]:
        for entry_id in partition.value:
            if not (folders := self._entry(entry_id)):
                raise FileNotFoundError(
                    f"{self.log} has lost the entry of delivery {entry_id}"
                )
            yield from map(tuple, folders)

    def _note(self, folders: list) -> None:
        self._offered.update(run for run, _ in folders)
        self._deliveries += 1

    def _entry(self, entry_id: int) -> list | None:
        file_system, path = resolve_arrow_path(f"{self.log}/{entry_id}")
        if not file_system.get_file_info(path).is_file:
            return None
        with file_system.open_input_stream(path) as entry:
            return json.loads(entry.readall())

    def _is_whole(self, folder: str) -> bool:
        try:
            for name in self.files:
                with opened(f"{self.directory}/{folder}/{name}"):
                    pass
        except (FileNotFoundError, NotADirectoryError, pa.ArrowInvalid):
            return False
        return True
