"""Persist predictions by merging scoring runs into the prediction store or exporting to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pixelspark.operators.cleaning import blank_nan, is_flagged_clean
from pixelspark.operators.decisions import GIVEN_THRESHOLD, decide
from pixelspark.operators.lookup import LookupTable, drop_listed, keep_listed
from pixelspark.plans.dense_scoring import predict_density
from pixelspark.plans.inputs import (
    load_clean_scores,
    get_slides_to_score,
    with_features,
    with_ground_truth,
)
from pixelspark.sources.results import Results
from pixelspark.sources.stores import KeyedStore
from pixelspark.sources.tables import DataLocation, Tables


def prediction_store(results: Results) -> KeyedStore:
    """Return the store of ``(pixel_id, batch, model, predicted)`` rows, partitioned and overwritten by slide."""
    schema = "pixel_id bigint, batch string, model string, predicted double"
    return KeyedStore(
        results.child("prediction_store"), schema, "batch", folder=col("batch")
    )


def _score_and_store(store: KeyedStore, tables: Tables, slides: DataFrame) -> None:
    pixels = (
        keep_listed(tables["pixels"], "run", slides)
        .filter(is_flagged_clean())
        .selectExpr("pixel_id", "run AS batch")
    )
    predictions = predict_density(with_features(pixels, tables), tables)
    store.replace(predictions.withColumn("model", lit("regressor")), slides)


def rescore_slides(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Score the listed slides with the saved regressor, update the store in ``out`` and return all stored predictions.

    Each listed slide is fully overwritten, even if it produces no rows. Other slides are not rewritten.
    """
    tables = Tables(spark, data)
    store = prediction_store(Results.open(spark, out, "rescore_slides"))
    _score_and_store(store, tables, get_slides_to_score(tables))
    return store.read().drop("version")


def score_remaining_slides(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    max_slides: int | None = None,
) -> DataFrame:
    """Incrementally score the listed slides that are not yet in the store in ``out``.

    ``max_slides`` limits how many are scored, in name order. A slide with no rows to score is still marked complete.
    Returns all stored predictions, with the ``attempt`` that wrote each row.
    """
    tables = Tables(spark, data)
    store = prediction_store(Results.open(spark, out, "score_remaining_slides"))
    pending_slides = drop_listed(
        get_slides_to_score(tables), "run", store.keys().select("batch")
    )
    selected_slides = LookupTable(
        pending_slides
        if max_slides is None
        else pending_slides.orderBy("run").limit(max_slides)
    ).frame
    if not pending_slides.isEmpty():
        _score_and_store(store, tables, selected_slides)
    return store.read().selectExpr(
        "pixel_id", "batch", "predicted", "version AS attempt"
    )


def prediction_csv_export(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    threshold: float = GIVEN_THRESHOLD,
) -> DataFrame:
    """Export predictions for defect-free pixels to ``predictions_csv``, with their true and predicted labels.

    Returns the data read back from the CSV.
    """
    results = Results.open(spark, out, "prediction_csv_export")
    labelled_df = decide(
        with_ground_truth(load_clean_scores(Tables(spark, data)).drop("defects")),
        threshold,
    )
    export_df = blank_nan(labelled_df, "density_cd8", "predicted", "logit")
    results.write_csv("predictions_csv", export_df)
    return results.read_csv("predictions_csv", export_df.schema)
