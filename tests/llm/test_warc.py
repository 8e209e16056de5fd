"""Test that WARC records round-trip byte for byte through writing, normalising and reading."""

import gzip
import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pixelspark.llm import joins
from pixelspark.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from pixelspark.llm.warc import (
    ArchiveConfig,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.comparing import assert_same_rows, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"


def paths(spark, *files):
    return spark.createDataFrame(
        [(file and str(file),) for file in files], "path string"
    )


def build_external_warc_record(block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n over\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("monolithic", "broadcast_rows"), [(True, joins.BROADCAST_ROWS), (False, 0)]
)
def test_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, monkeypatch, monolithic, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_ROWS", 5)
    bodies = [
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "x" * 999,
        "x" * 999,
        "y" * 3_000_000,
        *["é" * 500] * 10,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    rows += [
        (20, None, "a"),
        (20, None, "a"),
        (-21, "http://example.org/é \r\nContent-Length: 0", "b"),
    ]
    pages = spark.createDataFrame(
        [*rows, (None, None, "no id")], PAGE_SCHEMA
    ).selectExpr("*", "0 AS key", "0 AS payload")
    archives_df = write_archives(
        pages,
        f"{tmp_path}/raw 100%",
        ArchiveConfig(monolithic=monolithic, file_bytes=2000),
    )
    results = normalise_archives(archives_df, f"file:{tmp_path}/done").collect()
    assert sum(row.records for row in results) == len(rows) and {
        row.error for row in results
    } == {None}

    index = read_index(spark, f"{tmp_path}/done")
    records = sorted(read_records(index, f"{tmp_path}/done").collect())
    for record, (page_id, _, body) in zip(records, sorted(rows), strict=True):
        payload = (body or "").encode()
        expected = (
            ("revisit", 15, None) if 6 <= page_id < 15 else ("response", None, payload)
        )
        assert (
            record.page_id,
            record.record_type,
            record.refers_to,
            record.payload,
        ) == (page_id, *expected)
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
    assert (records[0].url, records[-1].url) == (
        "http://example.org/%C3%A9%20%0D%0AContent-Length:%200",
        "urn:page:20",
    )
    assert read_records(
        index.filter("url LIKE '%/3'"), f"{tmp_path}/done"
    ).collect() == [records[4]]


def test_writes_one_gzip_member_per_record_and_reports_corruption(spark, tmp_path):
    records = [
        build_external_warc_record(block)
        for block in (
            b"",
            bytes(range(256)) * 20,
            build_external_warc_record(b"nested"),
        )
    ]
    valid_archive = gzip.compress(b"".join(records))
    # All but the first two archives are intentionally corrupted.
    archives = {
        "whole": (valid_archive, 3),
        "empty": (gzip.compress(b""), 0),
        "cut": (gzip.compress(b"".join(records)[:-20]), 2),
        "garbled": (gzip.compress(records[0] + b"noise"), 1),
        "no_trailer": (valid_archive[:-6], 3),
        "plain": (records[0], 0),
    }
    for name, (content, _) in archives.items():
        (tmp_path / name).write_bytes(content)
    paths_df = paths(
        spark, *(tmp_path / name for name in archives), tmp_path / "whole", None
    )
    results = normalise_archives(paths_df, f"{tmp_path}/done").collect()
    assert len(results) == len(archives)
    for row in results:
        name, content = Path(row.source).name, Path(row.path).read_bytes()
        entries = list(
            map(json.loads, Path(f"{row.path}.idx.jsonl").read_text().splitlines())
        )
        members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
        assert (
            b"".join(members) == content
            and list(map(gzip.decompress, members)) == records[: archives[name][1]]
        )
        assert row.records == len(members) and (row.error is None) == (
            name in ("whole", "empty")
        )


def test_handles_empty_input_and_rejects_non_empty_output_directory(spark, tmp_path):
    archives_df = write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/raw"
    )
    assert normalise_archives(archives_df, f"{tmp_path}/done").collect() == []
    assert (
        read_records(
            read_index(spark, f"{tmp_path}/done"), f"{tmp_path}/done"
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        normalise_archives(archives_df, str(tmp_path))


def test_archived_pages_report_matches_hashlib_and_reference_sql(spark, tmp_path):
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "y" * 1000,
        "é" * 500,
        "é" * 500,
    ]
    pq.write_table(
        pa.table({"page_id": range(8), "url": ["u"] * 8, "html": bodies}),
        tmp_path / "pages.parquet",
    )
    report = archived_pages(spark, str(tmp_path)).toArrow()
    for row, body in zip(report.sort_by("page_id").to_pylist(), bodies, strict=True):
        payload = (body or "").encode()
        type_and_ref = (
            ("revisit", 7) if row["page_id"] in (4, 6) else ("response", None)
        )
        assert tuple(row.values())[1:] == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_ref,
        )
    assert_same_rows(report, run_sql(tmp_path, ARCHIVED_PAGES_SQL))
