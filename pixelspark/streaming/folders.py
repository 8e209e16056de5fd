"""Streaming jobs that watch a directory for slide folders, each containing a peak matrix and observations.

A folder is processed only once both files are complete, so each slide is always read in full and with its own
schema. Results do not depend on arrival order or restarts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pixelspark.models.weights import load_weights
from pixelspark.operators.agreement import filter_finite_pairs, correlations
from pixelspark.operators.cleaning import MICRODISSECTION_COLUMNS
from pixelspark.operators.lookup import LookupTable, collect_bounded
from pixelspark.operators.subsets import explode_subsets
from pixelspark.plans.ingest import COMBINED_PEAKS_SCHEMA, FolderFiles, PeakFolders
from pixelspark.plans.inputs import get_slides_to_score
from pixelspark.plans.unet import score_peak_folders
from pixelspark.session import create_local_df, register
from pixelspark.sources.arrowfile import read_columns
from pixelspark.sources.files import qualify_path
from pixelspark.sources.folders import MAX_FOLDERS
from pixelspark.sources.results import Results
from pixelspark.sources.slide_stream import SlideFolderSource
from pixelspark.sources.stores import AppendStore
from pixelspark.sources.tables import DataLocation, Tables

SCORES_SCHEMA = (
    "pixel_id bigint, batch string, position bigint, x int, y int, density_cd8 double, density_defects double, "
    "density_lesion double, lesion boolean, predicted double"
)


def _combined_peaks_store(results: Results) -> AppendStore:
    return AppendStore(results.child("united"), COMBINED_PEAKS_SCHEMA)


def _scores_store(results: Results) -> AppendStore:
    return AppendStore(results.child("predictions"), SCORES_SCHEMA)


def ingest_arriving_folders(
    spark: SparkSession,
    data: DataLocation,
    directory: str,
    out: str,
    files: FolderFiles = FolderFiles(),
) -> None:
    """Append newly completed folders of the listed slides to a table like that of `ingest_slide_peak_folders`."""
    results = Results.open(spark, out, "ingest_arriving_folders")
    _append_new_folders(
        Tables(spark, data),
        directory,
        files,
        _combined_peaks_store(results),
        PeakFolders.united,
    )


def read_combined_peaks(spark: SparkSession, out: str) -> DataFrame:
    """Read all rows written by `ingest_arriving_folders`."""
    return _combined_peaks_store(Results(spark, out)).read().drop("version")


def score_arriving_folders(
    spark: SparkSession,
    data: DataLocation,
    directory: str,
    out: str,
    files: FolderFiles = FolderFiles(),
) -> None:
    """Score newly completed folders of the listed slides directly from their files, matching `unet_score`.

    If a folder's files have different row counts, the job fails and names it until it is fixed or its slide excluded.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "score_arriving_folders")
    models = [
        load_weights(tables["model_weights"], name) for name in ("reduction", "unet")
    ]
    _append_new_folders(
        tables,
        directory,
        files,
        _scores_store(results),
        lambda folders: score_peak_folders(folders, *models),
    )


def read_folder_scores(spark: SparkSession, out: str) -> DataFrame:
    """Read the observations and predictions written by `score_arriving_folders`."""
    return _scores_store(Results(spark, out)).read().drop("version")


def report_folder_scores(spark: SparkSession, out: str) -> DataFrame:
    """Write and return the ``correlations`` of all slides scored so far, for lesion pixels and for all pixels."""
    pairs = explode_subsets(filter_finite_pairs(read_folder_scores(spark, out)))
    return Results.open(spark, out, "report_folder_scores").write(
        "correlations", correlations(pairs, ["subset"])
    )


def _append_new_folders(
    tables: Tables,
    directory: str,
    files: FolderFiles,
    store: AppendStore,
    transform: Callable[[PeakFolders], DataFrame],
) -> None:
    """Transform and append new folders, using the batch ID as the version so that replays are idempotent."""
    spark = tables.spark
    checkpoint_dir = qualify_path(tables.spark, store.results.path("_progress"))
    slides = set(
        collect_bounded(
            get_slides_to_score(tables).dropna(), MAX_FOLDERS, "the list of slides"
        )["run"].to_pylist()
    )
    directory = qualify_path(spark, directory)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder_rows = [row for row in batch_df.collect() if row.run in slides]
        dfs = [
            transform(group).to(StructType.fromDDL(store.schema))
            for group in _group_by_schema(tables, directory, files, folder_rows)
        ]
        if dfs:
            store.append(reduce(DataFrame.union, dfs), batch_id)

    options = {
        "files": json.dumps([files.peaks, files.observations]),
        "slides": json.dumps(sorted(slides)),
    }
    reader = spark.readStream.format(register(spark, SlideFolderSource))
    stream = reader.load(directory, log=f"{checkpoint_dir}/folders", **options)
    query = stream.writeStream.foreachBatch(append_batch).start(
        checkpointLocation=f"{checkpoint_dir}/query"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _group_by_schema(
    tables: Tables, directory: str, files: FolderFiles, folder_rows: list
) -> Iterator[PeakFolders]:
    """Group a micro-batch's ``(run, folder)`` rows by file schema, so that each group can be read together."""
    groups = {}
    for run, folder in folder_rows:
        paths = (
            f"{directory}/{folder}/{name}" for name in (files.peaks, files.observations)
        )
        columns = tuple(
            tuple(read_columns(path, MICRODISSECTION_COLUMNS)) for path in paths
        )
        groups.setdefault(columns, []).append((run, folder))
    for group in groups.values():
        folders = LookupTable(
            create_local_df(tables.spark, group, "run string, folder string")
        )
        yield PeakFolders(directory, folders, tables["contaminants"], files)
