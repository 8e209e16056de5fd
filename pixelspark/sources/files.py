"""File system helpers that use Spark's Hadoop FileSystem API, or pyarrow where no session is available."""

from __future__ import annotations

import os
import re
from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*:(?://[^/]*)?)(/.*)", re.DOTALL)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` does not exist or is an empty folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        not file_system.exists(hadoop_path)
        or not file_system.listStatusIterator(hadoop_path).hasNext()
    )


def create_empty_file(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the folders directly under ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under a path or glob pattern, or 0 if there are none."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using Spark's default file system if ``path`` has no scheme."""
    if URI_PATTERN.fullmatch(path):
        return path
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the pyarrow file system and the path within it. As in Spark, percent signs are treated literally."""
    if uri_match := URI_PATTERN.fullmatch(path):
        return FileSystem.from_uri(
            uri_match[1].replace("s3a:", "s3:") + quote(uri_match[2])
        )
    return LocalFileSystem(), os.path.abspath(path)


def list_visible_entries(folder: str) -> list[FileInfo]:
    """List a folder's direct children sorted by name, skipping hidden entries (prefixed with ``_`` or ``.``).

    Returns an empty list if the folder does not exist.
    """
    file_system, fs_path = resolve_arrow_path(folder)
    entries = file_system.get_file_info(FileSelector(fs_path, allow_not_found=True))
    return sorted(
        (entry for entry in entries if entry.base_name[0] not in "_."),
        key=lambda entry: entry.base_name,
    )
