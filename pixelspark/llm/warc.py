"""Write, normalise and read web archives in the WARC 1.1 format.

An archive gzipped as a single stream is not splittable: one task must read it from the start. `normalise_archives`
decompresses such a file once and rewrites every record as a separate gzip member, with a sidecar index of offsets.
`read_records` then has random access to the records and can split one archive across many tasks.

Tasks stream their files through pyarrow one record at a time, so directories must be accessible to all executors.
Files are renamed to their final path only when complete, which makes task retries safe.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import string
import sys
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from posixpath import basename, dirname
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelspark.llm.corpus import text_or_empty
from pixelspark.llm.joins import KeyCounts
from pixelspark.session import ARROW_BATCH_BYTES, checkpoint_df, use_small_arrow_batches
from pixelspark.sources.files import create_empty_file, is_missing_or_empty

INDEX_SUFFIX = ".idx.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, url string, payload_digest string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
MAX_HEADER_BYTES = 1 << 24
READ_BYTES = 1 << 20
END_OF_RECORD = b"\r\n\r\n"


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC files.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated. Files roll over after ``file_bytes`` of
    uncompressed records. ``monolithic`` compresses each file as a single stream instead of per record. ``date`` is
    the WARC-Date of every record.
    """

    revisit_from: int = 1000
    file_bytes: int = 1 << 30
    monolithic: bool = False
    level: int = 6
    date: str = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class Record:
    """A WARC record: raw header including the version line, header fields by lowercase name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes


def write_archives(
    pages: DataFrame, output_dir: str, settings: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new directory, and return ``(path, records)`` per file.

    Among pages with identical payloads of at least ``settings.revisit_from`` bytes, the one with the largest id is
    written as the response record and the others as revisit records.
    Null HTML is treated as empty, and a null URL becomes ``urn:page:<id>``. Whitespace, control and non-ASCII
    characters in URLs are percent-encoded. Rows with a null id are dropped, and duplicate rows are each written.
    Pages are written in full, extra columns are ignored, and empty input produces no archives.
    """
    _claim_output_folder(pages.sparkSession, output_dir)

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for file_idx, records in groupby(_numbered(rows, settings), itemgetter(0)):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():05}-{file_idx:03}.warc.gz"
            count = 0
            with _atomic_write(path) as file:
                compressor = zlib.compressobj(settings.level, wbits=31)
                for count, (_, record) in enumerate(records, 1):
                    file.write(
                        compressor.compress(record)
                        if settings.monolithic
                        else _compress_gzip_member(record, settings.level)
                    )
                if settings.monolithic:
                    file.write(compressor.flush())
            yield {"path": path, "records": count}

    # Sort for deterministic output, so that a retried task writes the same files.
    sorted_pages = _with_revisits(pages, settings.revisit_from).sortWithinPartitions(
        "page_id"
    )
    return checkpoint_df(
        _map_rows(sorted_pages, write_partition, "path string, records long")
    )


def normalise_archives(
    archives: DataFrame, output_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite the gzipped archives in column ``path`` to a new directory, with one gzip member per record and indexes.

    Returns ``(source, path, records, error)`` per distinct, non-null path. Record order and bytes are preserved.
    If an archive is truncated or corrupt, the records before the failure are kept and ``error`` describes the problem.
    """
    _claim_output_folder(archives.sparkSession, output_dir)

    def normalise_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return (_normalise_file(row["path"], output_dir, level) for row in rows)

    paths = checkpoint_df(archives.select("path").dropna().distinct())
    partitioned_paths = paths.repartition(max(1, paths.count()))
    return checkpoint_df(
        _map_rows(
            partitioned_paths,
            normalise_partition,
            "source string, path string, records long, error string",
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the indexes of all normalised archives in a directory, using `INDEX_SCHEMA`.

    Filter the result before passing it to `read_records` to read a subset of the records.
    """
    return (
        spark.read.schema(INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(archive_dir)
    )


def read_records(index: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records referenced by an index as `RECORD_SCHEMA` rows, decompressing each independently.

    Size and SHA-1 are computed from the payload. A revisit record has no payload and reports the original's values.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for archive, entries in groupby(rows, itemgetter("archive")):
            fs, path = _resolve_filesystem(f"{archive_dir}/{archive}")
            with fs.open_input_file(path) as file:
                for entry in entries:
                    record_bytes = gzip.decompress(
                        file.read_at(entry["length"], entry["offset"])
                    )
                    yield _record_to_row(next(parse_records(BytesIO(record_bytes))))

    return _map_rows(
        index.select("archive", "offset", "length"), read_partition, RECORD_SCHEMA
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed archive. Blocks are read by Content-Length, so they may contain any bytes."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        header = bytearray(line)
        while line.rstrip(b"\r\n"):
            header += (line := stream.readline(MAX_HEADER_BYTES))
            if not line or len(header) > MAX_HEADER_BYTES:
                raise ValueError("a record's header does not end")
        fields = _parse_header_fields(header)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record has no Content-Length")
        block = bytearray()
        length = int(fields["content-length"])
        while len(block) < length:
            if not (chunk := stream.read(min(READ_BYTES, length - len(block)))):
                raise ValueError("the last record is cut short")
            block += chunk
        yield Record(bytes(header), fields, bytes(block))


def _normalise_file(source: str, output_dir: str, level: int) -> dict:
    stem = basename(source).removesuffix(".gz").removesuffix(".warc").lstrip("._")
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    result = {
        "source": source,
        "path": f"{output_dir}/{name}",
        "records": 0,
        "error": None,
    }
    fs, path = _resolve_filesystem(source)
    with (
        fs.open_input_stream(path, compression=None) as compressed_stream,
        _atomic_write(result["path"] + INDEX_SUFFIX) as index,
        _atomic_write(result["path"]) as archive,
    ):
        try:
            for record in parse_records(gzip.GzipFile(fileobj=compressed_stream)):
                member = _compress_gzip_member(
                    record.header + record.block + END_OF_RECORD, level
                )
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": record.fields.get("warc-type"),
                    "url": record.fields.get("warc-target-uri"),
                    "payload_digest": record.fields.get("warc-payload-digest"),
                }
                archive.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                result["records"] += 1
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            result["error"] = str(exc)
    return result


def _with_revisits(pages: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return ``(page_id, url, payload, original)``; ``original`` is the id of the page storing a duplicated payload."""
    payload = text_or_empty("html").cast("binary").alias("payload")
    rows = pages.select(
        col("page_id").cast("long"), col("url").cast("binary"), payload
    ).dropna(subset="page_id")
    # Key small payloads by page id so that they are not deduplicated and do not skew the join.
    dedup_key = when(
        F.length("payload") >= min_payload_bytes, sha2("payload", 256)
    ).otherwise(col("page_id").cast("string"))
    rows = rows.withColumn("key", dedup_key)
    groups = rows.groupBy("key").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n_rows")
    )
    duplicate_keys = KeyCounts(groups.where("n_rows > 1"), "key")
    return duplicate_keys.look_up(rows, "page_id", "left").select(
        "page_id", "url", "payload", "original"
    )


def _numbered(
    rows: Iterator[dict], settings: ArchiveConfig
) -> Iterator[tuple[int, bytes]]:
    """Yield each page's output file index within the task, along with its serialised record."""
    bytes_written = 0
    for row in rows:
        record = _build_page_record(**row, date=settings.date)
        yield bytes_written // settings.file_bytes, record
        bytes_written += len(record)


def _build_page_record(
    page_id: int, url: bytes | None, payload: bytes, original: int | None, date: str
) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    is_revisit = original not in (None, page_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if is_revisit else payload)

    def make_record_id(page: int) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page}:{digest}')}>"
        )

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields |= {
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Page-ID": original,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + END_OF_RECORD


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    http_header = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, *body = re.split(rb"\r?\n\r?\n", record.block, maxsplit=1)
        payload = b"".join(body)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _number(_parse_header_fields(http_header).get("content-length"))
        digest = _hex_digest(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "page_id": _number(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _number(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]+", text) else None


def _hex_digest(digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed digest to hex. Most crawlers write it in base32."""
    if re.fullmatch("sha1:[A-Z2-7]{32}", digest):
        return base64.b32decode(digest[5:]).hex()
    return digest[5:].lower() if digest.startswith("sha1:") else None


def _compress_gzip_member(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, wbits=31)


def _map_rows(
    df: DataFrame, map_fn: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``map_fn``, using Arrow batches of about 1 MB for input and output."""
    use_small_arrow_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in map_fn(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes + sum(map(sys.getsizeof, row.values()))
            ) >= ARROW_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _claim_output_folder(spark: SparkSession, output_dir: str) -> None:
    if not is_missing_or_empty(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    create_empty_file(spark, f"{output_dir}/_archives")


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    has_scheme = re.match("[A-Za-z][A-Za-z0-9+.-]*:/", path)
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", path), safe=":/@") if has_scheme else path
    )


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    """Write to a uniquely named hidden temporary file, then move it to ``path`` on success."""
    fs, final_path = _resolve_filesystem(path)
    temp_path = f"{dirname(final_path)}/_{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=READ_BYTES
    ) as file:
        yield file
    fs.move(temp_path, final_path)
