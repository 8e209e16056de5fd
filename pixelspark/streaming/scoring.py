"""Streaming jobs that score incoming features and monitor prediction quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pixelspark.functions.values import is_finite
from pixelspark.operators import agreement
from pixelspark.operators.cleaning import is_flagged_clean
from pixelspark.operators.decisions import GIVEN_THRESHOLD, decide, outcome_counts
from pixelspark.operators.lookup import build_range_filter
from pixelspark.plans.dense_scoring import predict_density
from pixelspark.plans.inputs import filter_slides_to_score, with_ground_truth
from pixelspark.sources.results import Results
from pixelspark.sources.stores import AppendStore, KeyedStore
from pixelspark.sources.tables import DataLocation, Tables
from pixelspark.streaming.progress import for_each_micro_batch, state_on_disk

PREDICTIONS_SCHEMA = "pixel_id bigint, batch string, lesion boolean, predicted double"
METRICS_SCHEMA = "batch string, n bigint, mse double, pearson double, tp bigint, fp bigint, fn bigint, tn bigint"


def _predictions_store(results: Results) -> AppendStore:
    return AppendStore(results.child("predictions"), PREDICTIONS_SCHEMA)


def score_delivery(features: DataFrame, tables: Tables) -> DataFrame:
    """Score a batch of rows from `Tables.features`, reading only the matching ID ranges of ``pixels``."""
    candidates = filter_slides_to_score(tables["pixels"], tables).filter(
        build_range_filter(features, "pixel_id") & is_flagged_clean()
    )
    pixels = candidates.selectExpr("pixel_id", "run AS batch", "lesion")
    # Both sides grow with the data, but Spark estimates one element per array and could broadcast either side.
    valid_features = features.filter("finite").drop("finite").hint("merge")
    return predict_density(valid_features.join(pixels, "pixel_id"), tables)


def score_arrivals(spark: SparkSession, data: DataLocation, out: str) -> None:
    """Score new ``learned_features`` of the listed slides' defect-free pixels, appending predictions exactly once."""
    tables = Tables(spark, data)
    results = Results.open(spark, out, "score_arrivals")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        _predictions_store(results).append(score_delivery(batch_df, tables), batch_id)

    if tables.has_files("learned_features"):
        for_each_micro_batch(tables.features(streaming=True), results, score_batch)


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    """Read all predictions written by `score_arrivals`."""
    return _predictions_store(Results(spark, out)).read().drop("version")


def _metrics_store(results: Results) -> KeyedStore:
    return KeyedStore(results.child("metrics"), METRICS_SCHEMA, "batch")


def monitor_slides(
    spark: SparkSession,
    data: DataLocation,
    out: str,
    threshold: float = GIVEN_THRESHOLD,
) -> None:
    """Update each slide's MSE, Pearson correlation and confusion matrix from new ``scored_pixels``.

    Pixels are deduplicated by ID without a watermark, so each counts once no matter how late a duplicate arrives.
    """
    results = Results.open(spark, out, "monitor_slides")
    scores = agreement.filter_finite_pairs(Tables(spark, data).stream("scored_pixels"))
    valid_scores = scores.filter(
        is_flagged_clean() & is_finite("logit") & col("batch").isNotNull()
    )
    metrics = (
        decide(with_ground_truth(valid_scores.dropDuplicates(["pixel_id"])), threshold)
        .groupBy("batch")
        .agg(
            count("*").alias("n"),
            agreement.mse().alias("mse"),
            agreement.pearson().alias("pearson"),
            *outcome_counts(),
        )
    )
    store = _metrics_store(results)
    with state_on_disk(spark):
        for_each_micro_batch(
            metrics,
            results,
            lambda batch_df, batch_id: store.replace(batch_df, version=batch_id),
            mode="update",
        )


def read_slide_metrics(spark: SparkSession, out: str) -> DataFrame:
    """Read the current metrics of each slide processed by `monitor_slides`."""
    return _metrics_store(Results(spark, out)).read().drop("version")
