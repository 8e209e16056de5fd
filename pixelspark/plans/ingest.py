"""Ingest raw files into tables, and build the aligned store from those tables."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructType

from pixelspark.functions.lists import nan_to_null_entries, take
from pixelspark.functions.values import nan_to_null, nan_to_null_columns
from pixelspark.operators.alignment import MisalignedError, find_unmatched_rows
from pixelspark.operators.channels import find_contamination
from pixelspark.operators.cleaning import (
    MICRODISSECTION_COLUMNS,
    blank_nan,
    drop_matching_columns,
)
from pixelspark.operators.lookup import LookupTable, collect_bounded, drop_listed
from pixelspark.operators.wide_joins import join_by_position
from pixelspark.plans.inputs import (
    filter_slides_to_score,
    get_slides_to_score,
    with_spectra,
)
from pixelspark.session import (
    run_concurrently,
    create_local_df,
    estimate_shuffle_partitions,
)
from pixelspark.sources.feather import FeatherFiles
from pixelspark.sources.files import qualify_path
from pixelspark.sources.folders import (
    MAX_FOLDERS,
    list_slide_folders,
    read_slide_folders,
)
from pixelspark.sources.results import Results
from pixelspark.sources.tables import SCHEMAS, DataLocation, Tables

COMBINED_PEAKS_SCHEMA = (
    "pixel_id bigint, batch string, position bigint, x double, y double, density_cd8 double, density_defects double, "
    "density_lesion double, intensities array<double>"
)


def ingest_slide_folders(
    spark: SparkSession, data: DataLocation, directory: str, out: str | None = None
) -> DataFrame:
    """Union the per-slide observation folders under ``directory`` for all listed, non-excluded slides.

    Microdissection columns are dropped because they vary between slides. Writes ``observations`` and ``empty_slides``.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "ingest_slide_folders")
    folders = filter_slides_to_score(list_slide_folders(spark, directory), tables)
    raw_df = read_slide_folders(
        directory, folders, tables.schema("pixels").replace("run string, ", "")
    )
    pruned_df = drop_matching_columns(raw_df, MICRODISSECTION_COLUMNS)
    value_columns = [
        (
            nan_to_null(field.name).alias(field.name)
            if field.dataType == DoubleType()
            else field.name
        )
        for field in pruned_df.drop("pixel_id", "run").schema
    ]
    observations = results.write(
        "observations",
        pruned_df.select("pixel_id", col("run").alias("batch"), *value_columns),
    )
    results.write(
        "empty_slides",
        drop_listed(
            get_slides_to_score(tables), "run", observations.select("batch").distinct()
        ),
    )
    return observations


@dataclass(frozen=True)
class FolderFiles:
    """The names of the two Feather files in a slide's folder."""

    peaks: str = "peaks.feather"
    observations: str = "observations.feather"


class PeakFolders:
    """Reader for slide folders that each contain a wide peak matrix and observations aligned by row position.

    ``folders`` lists the ``(run, folder)`` pairs to read under ``directory``. Raises ``MisalignedError`` if a folder's
    two files have different row counts. ``masses`` holds the matrix column names, and ``channels`` identifies those
    near a contaminant mass.
    """

    def __init__(
        self,
        directory: str,
        folders: LookupTable,
        contaminants: DataFrame,
        files: FolderFiles = FolderFiles(),
    ):
        spark = contaminants.sparkSession
        self._folders = folders
        folder_names = collect_bounded(
            folders.frame, MAX_FOLDERS, "the list of slide folders"
        )["folder"].to_pylist()
        root = qualify_path(spark, directory)

        def open_files(filename: str) -> FeatherFiles:
            paths = [f"{root}/{name}/{filename}" for name in folder_names]
            return FeatherFiles(spark, paths, "by_folder", MICRODISSECTION_COLUMNS)

        self._matrix, self._pixels = run_concurrently(
            spark, *(partial(open_files, filename) for filename in vars(files).values())
        )
        if (
            count_mismatch := self._matrix.rows_by_folder()
            .exceptAll(self._pixels.rows_by_folder())
            .first()
        ):
            raise MisalignedError(
                f"the spectra in {count_mismatch.folder} and its observations differ in number"
            )
        self.masses = self._matrix.names
        masses_df = create_local_df(
            spark, enumerate(self.masses), SCHEMAS["peak_masses"]
        )
        self.channels = find_contamination(masses_df, contaminants, len(self.masses))

    def spectra(self) -> DataFrame:
        """Return the spectra as ``(vector, position, run)``, including all channels."""
        return self._folders.join(
            self._matrix.read(range(len(self.masses))), ["folder"]
        ).drop("folder")

    def observations(self) -> DataFrame:
        """Return the observations with their row ``position`` and the folder's ``run``.

        Microdissection columns are dropped and NaN is replaced with null.
        """
        df = self._folders.join(
            self._pixels.read().drop("run", "batch"), ["folder"]
        ).drop("folder")
        return blank_nan(
            df, *(name for name, dtype in df.dtypes if dtype in ("float", "double"))
        )

    def spread(self, df: DataFrame, width: int) -> DataFrame:
        """Repartition by the join keys ``run`` and ``position`` when needed to bound partition size.

        ``width`` is the number of values per spectrum, used to estimate the shuffle size.
        """
        num_partitions = estimate_shuffle_partitions(
            df.sparkSession, 8 * width * self._matrix.n_rows
        )
        return (
            df.repartition(num_partitions, "run", "position")
            if num_partitions > estimate_shuffle_partitions(df.sparkSession)
            else df
        )

    def united(self) -> DataFrame:
        """Join the observations to their uncontaminated ``intensities``, and rename ``run`` to ``batch``."""
        spectra = self.spectra().select(
            "run", "position", take("vector", self.channels.kept).alias("intensities")
        )
        spectra = self.spread(spectra, len(self.channels.kept)).hint("merge")
        return (
            self.observations()
            .join(spectra, ["run", "position"])
            .withColumnRenamed("run", "batch")
        )


def ingest_slide_peak_folders(
    spark: SparkSession,
    data: DataLocation,
    directory: str,
    out: str | None = None,
    files: FolderFiles = FolderFiles(),
) -> DataFrame:
    """Combine slide folders into one table, joining each wide peak matrix to its observations by row position.

    Only folders of listed, non-excluded slides are read. Raises ``MisalignedError`` if a folder's two files have
    different row counts. Masses come from the matrix column names, and peaks near a contaminant are dropped. Writes
    ``united`` (without microdissection columns), ``peak_masses`` (the retained peaks) and ``dropped_peaks``.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "ingest_slide_peak_folders")
    folder_lookup = LookupTable(
        filter_slides_to_score(list_slide_folders(spark, directory), tables)
    )
    if folder_lookup.frame.isEmpty():
        return results.write_rows("united", [], COMBINED_PEAKS_SCHEMA)
    folders = PeakFolders(directory, folder_lookup, tables["contaminants"], files)
    masses_df = create_local_df(
        spark,
        enumerate(folders.masses[i] for i in folders.channels.kept),
        SCHEMAS["peak_masses"],
    )
    outputs = results.write_all(
        united=folders.united(),
        peak_masses=masses_df,
        dropped_peaks=folders.channels.report,
    )
    return outputs["united"].to(StructType.fromDDL(COMBINED_PEAKS_SCHEMA))


def ingest_feather_features(
    spark: SparkSession, path: str, out: str | None = None
) -> DataFrame:
    """Load wide Feather files as one float32 vector per ``pixel_id``, with a count of its missing values.

    Every column except ``pixel_id`` is a feature. Features are sorted numerically by the index or mass in their name
    (``f2`` before ``f10``). Writes ``vectors`` and ``feature_names``.
    """
    files = FeatherFiles(spark, path)
    results = Results.open(spark, out, "ingest_feather_features")
    feature_names = sorted(
        (name for name in files.names if name != "pixel_id"), key=_parse_number
    )
    vectors = files.read(
        [files.names.index(name) for name in feature_names], np.float32
    ).selectExpr(
        "pixel_id",
        "vector AS features",
        "size(vector) - size(array_compact(vector)) AS n_missing",
    )
    feature_names_df = create_local_df(
        spark, enumerate(feature_names), "position int, name string"
    )
    return results.write_all(vectors=vectors, feature_names=feature_names_df)["vectors"]


def _parse_number(name: str) -> float:
    match = re.search(r"\d+(\.\d+)?", name)
    if not match:
        raise ValueError(f"the feature column {name!r} has no number in its name")
    return float(match.group())


def ingest_row_aligned_spectra(
    spark: SparkSession, peaks: str, observations: str, out: str | None = None
) -> DataFrame:
    """Load a wide peak matrix and its observations from Feather files, assigning pixel IDs by row position.

    The column names of ``peaks`` are masses, and ``observations`` must provide each row's ``run``. Writes the
    ``pixels``, ``spectra`` and ``peak_masses`` tables, so ``out`` can be passed as ``data`` to downstream jobs.
    """
    matrix, pixels = run_concurrently(
        spark,
        *(
            partial(FeatherFiles, spark, path, numbered="together")
            for path in (peaks, observations)
        ),
    )
    if matrix.n_rows != pixels.n_rows:
        raise MisalignedError(
            f"{matrix.n_rows} spectra cannot be matched by position to {pixels.n_rows} observations"
        )
    results = Results.open(spark, out, "ingest_row_aligned_spectra")
    results.write_rows(
        "peak_masses.parquet", enumerate(matrix.names), SCHEMAS["peak_masses"]
    )
    pixel_slides = results.write("pixels.parquet", pixels.read()).select(
        "pixel_id", "run"
    )
    vectors = matrix.read(range(len(matrix.names))).withColumnRenamed(
        "vector", "intensities"
    )
    return results.write(
        "spectra.parquet", join_by_position(pixel_slides, vectors, "pixel_id")
    )


def aligned_store_build(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Join each observation to its spectrum and write the result to ``aligned``, partitioned by slide.

    Unmatched rows are written to ``quarantine``, tagged with their source table.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "aligned_store_build")
    pixels = tables["pixels"].select(
        "pixel_id",
        col("run").alias("batch"),
        *nan_to_null_columns("x", "y", "density_cd8"),
    )
    aligned_df = with_spectra(pixels, tables).withColumn(
        "intensities", nan_to_null_entries("intensities")
    )
    run_concurrently(
        spark,
        lambda: results.write_by_slide("aligned", aligned_df, "batch"),
        lambda: results.write(
            "quarantine",
            find_unmatched_rows(pixels=tables["pixels"], spectra=tables["spectra"]),
        ),
    )
    return results.read_slides("aligned", aligned_df.schema)
