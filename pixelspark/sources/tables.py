"""Readers for the input tables, always using explicit schemas."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from pixelspark.functions.lists import assemble
from pixelspark.functions.values import all_finite, quote_identifier
from pixelspark.sources.bucketed import is_bucketed, read_bucketed
from pixelspark.sources.feather import FeatherFiles
from pixelspark.sources.files import is_missing_or_empty

MICRO_BATCH_BYTES = 256 << 30

# Tables keyed by the same pixel IDs, which may be bucketed identically.
PIXEL_KEYED_TABLES = ("pixels", "spectra", "learned_features")

SCHEMAS = {
    "pixels": (
        "pixel_id bigint, run string, x double, y double, density_cd8 double, density_defects double, "
        "density_lesion double, density_microdissection_1 double, density_microdissection_2 double, "
        "defects boolean, lesion boolean"
    ),
    "spectra": "pixel_id bigint, run string, intensities array<double>",
    "scored_pixels": (
        "pixel_id bigint, batch string, x int, y int, density_cd8 double, defects boolean, lesion boolean, "
        "predicted double, logit double"
    ),
    "epoch_log": "trial_id bigint, epoch int, batches array<struct<n_rows: int, loss: double>>, val_loss double",
    "peak_masses": "channel bigint, mass_text string",
    "contaminants": "mz double",
    "slide_folders": "run string",
    "excluded_slides": "run string",
    "saved_scalers": "run string, scales array<double>",
    "model_weights": "model string, layer int, unit int, bias double, weights array<double>",
    "tree_nodes": (
        "tree int, node int, channel bigint, threshold double, below_node int, other_node int, missing_node int, "
        "leaf double"
    ),
}


@dataclass(frozen=True)
class Layout:
    """Locations and vector dimensions of the input tables.

    A table is read from ``<folder>/<table>.parquet`` unless ``paths`` overrides its location, which may
    also be a ``.feather`` file or glob. ``stored_as`` maps a declared column to its name in the files, such as
    ``{"pixels.run": "batch"}``, or ``{"pixels.density_cd8": "density_cd4"}`` to train on another marker.

    By default, learned features are inferred from the file schema and the channel count from ``peak_masses``.
    Set ``features`` or ``channels`` to require a specific count.
    """

    folder: str
    channels: int | None = None
    features: int | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    stored_as: Mapping[str, str] = field(default_factory=dict)


DataLocation = str | Layout


def natural_order(name: str) -> list[str | float]:
    """Return a natural sort key, which compares embedded numbers by value."""
    return [
        float(part) if i % 2 else part
        for i, part in enumerate(re.split(r"(\d+(?:\.\d+)?)", name))
    ]


class Tables:
    """The input tables of one dataset, accessed by name: ``tables["pixels"]``."""

    def __init__(self, spark: SparkSession, data: DataLocation):
        self.spark = spark
        self.layout = data if isinstance(data, Layout) else Layout(str(data))

    @cached_property
    def feature_names(self) -> list[str]:
        """The numeric columns of 'learned_features' except the ID, in natural order (``f2`` before ``f10``)."""
        path = self.path("learned_features")
        id_column = self._stored_name("learned_features", "pixel_id")
        df = (
            FeatherFiles(self.spark, path).read()
            if path.endswith(".feather")
            else self.spark.read.parquet(path)
        )
        numeric_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, NumericType)
        ]
        names = sorted(
            (name for name in numeric_columns if name.lower() != id_column.lower()),
            key=natural_order,
        )
        if not names or self.layout.features not in (None, len(names)):
            raise ValueError(
                f"{path} holds {len(names)} features, not {self.layout.features or 'one or more'}"
            )
        return names

    @cached_property
    def channels(self) -> int:
        """The channel count from the layout or ``peak_masses``, falling back to the length of any spectrum."""
        n_channels = (
            self.layout.channels
            or self.has_files("peak_masses")
            and self["peak_masses"].coalesce(1).count()
        )
        if n_channels:
            return n_channels
        if spectrum := self["spectra"].select("intensities").dropna().first():
            return len(spectrum.intensities)
        raise ValueError(
            "neither peak_masses nor spectra tell the number of channels; set it in the layout"
        )

    def schema(self, table: str) -> str:
        if table == "learned_features":
            return ", ".join(
                [
                    "pixel_id bigint",
                    *(
                        f"{quote_identifier(name)} double"
                        for name in self.feature_names
                    ),
                ]
            )
        return SCHEMAS[table]

    def width(self, table: str = "learned_features") -> int:
        """Return the vector length of 'learned_features' or 'spectra'."""
        return self.channels if table == "spectra" else len(self.feature_names)

    def path(self, table: str) -> str:
        return self.layout.paths.get(table, f"{self.layout.folder}/{table}.parquet")

    def __getitem__(self, table: str) -> DataFrame:
        path = self.path(table)
        if path.endswith(".feather"):
            return self._declared(
                table, lambda schema: FeatherFiles(self.spark, path).read().to(schema)
            )
        if table in PIXEL_KEYED_TABLES and is_bucketed(self.spark, path):
            return self._declared(
                table, lambda schema: read_bucketed(self.spark, path, schema)
            )
        return self._declared(
            table, lambda schema: self.spark.read.schema(schema).parquet(path)
        )

    def has_files(self, table: str) -> bool:
        return not is_missing_or_empty(self.spark, self.path(table))

    def stream(
        self, table: str, max_bytes: int | None = MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Read the table's directory as a Parquet file stream, regardless of file age.

        A backlog is split at file boundaries into micro-batches of about ``max_bytes``.
        """
        rate_limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        reader = self.spark.readStream.options(maxFileAge="36500d", **rate_limit)
        return self._declared(
            table, lambda schema: reader.schema(schema).parquet(self.path(table))
        )

    def _stored_name(self, table: str, column: str) -> str:
        return self.layout.stored_as.get(f"{table}.{column}", column)

    def _declared(
        self, table: str, read: Callable[[StructType], DataFrame]
    ) -> DataFrame:
        declared_schema = StructType.fromDDL(self.schema(table))
        file_schema = StructType()
        for column in declared_schema:
            file_schema.add(self._stored_name(table, column.name), column.dataType)
        df = read(file_schema)
        return df if file_schema == declared_schema else df.toDF(*declared_schema.names)

    def features(self, streaming: bool = False) -> DataFrame:
        """Return learned features as ``(pixel_id, features, finite)``; ``finite`` is true if all values are finite."""
        wide_df = (
            self.stream("learned_features") if streaming else self["learned_features"]
        )
        vectors = wide_df.select(
            "pixel_id",
            assemble(self.feature_names).alias("features"),
            all_finite(self.feature_names).alias("finite"),
        )
        # Spark's size estimate assumes one element per array, so it would wrongly broadcast this table.
        return vectors if streaming else vectors.hint("merge")
