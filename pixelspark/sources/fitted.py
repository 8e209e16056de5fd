"""Persistence for scalers and reduction models, which are fitted once and then reused."""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from pixelspark.functions.values import quote_identifier
from pixelspark.models.reduction import (
    ReductionModel,
    ICAModel,
    check_method,
    fit_reduction,
    fit_ica,
)
from pixelspark.operators.lookup import drop_listed
from pixelspark.operators.moments import moments_of
from pixelspark.operators.scaling import fit_slide_scalers
from pixelspark.operators.vectors import Vectors
from pixelspark.sources.results import Results
from pixelspark.sources.stores import AppendStore

Record = TypeVar("Record", ReductionModel, ICAModel)


def record_to_df(spark: SparkSession, record: Record) -> DataFrame:
    """Convert a fitted model to a single-row DataFrame."""
    fields = {
        field: [np.asarray(value).tolist()]
        for field, value in dataclasses.asdict(record).items()
    }
    return spark.createDataFrame(pa.table(fields))


def record_from_df(df: DataFrame, record_type: type[Record]) -> Record:
    fields = df.first().asDict()
    return record_type(
        **{
            field: np.array(value) if isinstance(value, list) else value
            for field, value in fields.items()
        }
    )


def save_record(results: Results, name: str, record: Record) -> Record:
    results.write(name, record_to_df(results.spark, record))
    return record


def load_record(results: Results, name: str, record_type: type[Record]) -> Record:
    return record_from_df(results.read(name), record_type)


class ScalerStore:
    """Append-only store of one ``(run, scales, origin)`` scaler per slide. Scalers are never refitted or removed."""

    def __init__(self, results: Results):
        self._store = AppendStore(
            results.child("scalers"), "run string, scales array<double>, origin string"
        )

    def read(self) -> DataFrame:
        return self._store.read().drop("version")

    def adopt(self, scalers_df: DataFrame) -> None:
        """Import external scalers for slides that have none yet, with origin 'saved'."""
        new_scalers_df = self._without_scaler(scalers_df)
        if not new_scalers_df.isEmpty():
            self._store.append(new_scalers_df.withColumn("origin", lit("saved")))

    def fit_missing(self, spectra: Vectors) -> None:
        """Fit and store scalers for slides that have none yet, with origin 'fitted'."""
        new_spectra = spectra.with_rows(self._without_scaler)
        if not new_spectra.rows.isEmpty():
            self._store.append(
                fit_slide_scalers(new_spectra).withColumn("origin", lit("fitted"))
            )

    def _without_scaler(self, df: DataFrame) -> DataFrame:
        return drop_listed(
            df.filter("run IS NOT NULL"), "run", self.read().select("run")
        )


def fingerprint(*dfs: DataFrame, label: str = "") -> str:
    """Return a content hash of the DataFrames that ignores row order. Use ``label`` to include any other inputs."""
    digests = [
        df.agg(count("*"), F.sum(_row_hash(df).cast("decimal(20, 0)"))).first()[:]
        for df in dfs
    ]
    return hashlib.sha256(repr((label, *digests)).encode()).hexdigest()[:16]


def _row_hash(df: DataFrame) -> Column:
    return xxhash64(*(col(quote_identifier(name)) for name in df.columns))


class ReductionCache:
    """Cache of reduction models, keyed by method, component count and data fingerprint to avoid stale results."""

    def __init__(self, results: Results):
        self.results = results.child("reductions")

    def reduction(
        self, vectors: Vectors, data_fingerprint: str, method: str, components: int
    ) -> tuple[ReductionModel, bool]:
        """Return ``(model, cache_hit)`` for the vectors whose `fingerprint` is ``data_fingerprint``."""
        check_method(method)
        cache_key = f"{components}_{method}_{data_fingerprint}"
        return self._fit_or_load(
            cache_key,
            ReductionModel,
            lambda: fit_reduction(moments_of(vectors), method, components),
        )

    def unmixing(
        self,
        vectors: Vectors,
        data_fingerprint: str,
        method: str,
        reduction_model: ReductionModel,
        max_iterations: int,
    ) -> ICAModel:
        """Fit or load the ICA model for ``vectors`` after applying ``reduction_model``."""
        cache_key = f"{len(reduction_model.axes)}_{method}_ica{max_iterations}_{data_fingerprint}"
        reduced = reduction_model.apply(vectors)
        ica_model, _ = self._fit_or_load(
            cache_key,
            ICAModel,
            lambda: fit_ica(reduced, reduction_model, max_iterations),
        )
        return ica_model

    def _fit_or_load(
        self, cache_key: str, record_type: type[Record], fit: Callable[[], Record]
    ) -> tuple[Record, bool]:
        if self.results.has(cache_key):
            return load_record(self.results, cache_key, record_type), True
        return save_record(self.results, cache_key, fit()), False
