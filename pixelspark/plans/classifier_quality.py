"""Evaluate the classifier's raw scores in ``scored_pixels``. Thresholds apply to logits, not to probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from pixelspark.functions.losses import focal
from pixelspark.operators import curves
from pixelspark.operators.decisions import (
    GIVEN_THRESHOLD,
    class_report,
    confusion_cells,
    decide,
    iou,
    outcome_counts,
)
from pixelspark.operators.subsets import SUBSETS, explode_subsets, fill_missing_groups
from pixelspark.plans.inputs import load_clean_logits
from pixelspark.plans.reports import subset_outcomes
from pixelspark.sources.tables import DataLocation, Tables


def focal_loss(
    spark: SparkSession, data: DataLocation, gamma: float = 2.0
) -> DataFrame:
    """Compute the focal loss for all pixels and lesion pixels, weighting each class by the other's frequency."""
    df = load_clean_logits(Tables(spark, data)).withColumn(
        "loss", focal(col("logit"), col("truth"), gamma)
    )
    alpha = expr("avg(1 - truth)")
    losses = (
        explode_subsets(df)
        .groupBy("subset")
        .agg(
            count("*").alias("n"),
            alpha.alias("alpha"),
            (
                alpha * expr("avg(truth * loss)")
                + (1 - alpha) * expr("avg((1 - truth) * loss)")
            ).alias("loss"),
        )
    )
    return fill_missing_groups(losses, ["n"], subset=SUBSETS)


def confusion_matrix(
    spark: SparkSession, data: DataLocation, threshold: float = GIVEN_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix at a given threshold for all pixels and lesion pixels."""
    return confusion_cells(
        subset_outcomes(decide(load_clean_logits(Tables(spark, data)), threshold)),
        ["subset"],
    )


def classification_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report precision, recall and F1 at the precision-recall break-even threshold of lesion pixels.

    If there are no positive lesion pixels, the threshold is undefined and the report is empty.
    """
    df = load_clean_logits(Tables(spark, data))
    break_even = curves.break_even(curves.operating_points(df.filter("lesion"))).first()
    report = class_report(
        subset_outcomes(decide(df, break_even and break_even.threshold)), ["subset"]
    )
    return report.filter(lit(bool(break_even and break_even.n_high)))


def slide_classifier_quality(
    spark: SparkSession, data: DataLocation, threshold: float = GIVEN_THRESHOLD
) -> DataFrame:
    """Compute intersection over union (IoU) and ROC AUC per slide, along with the IoU pooled over all slides."""
    df = explode_subsets(decide(load_clean_logits(Tables(spark, data)), threshold))
    keys = ["subset", "batch"]
    counts = (
        df.groupBy(*keys)
        .agg(count("*").alias("n"), *outcome_counts())
        .withColumn("iou", iou())
    )
    pooled_df = counts.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("subset"))
            for name in ("tp", "fp", "fn")
        }
    )
    points = curves.operating_points(df.filter("batch IS NOT NULL"), keys)
    auc_df = points.groupBy(*keys).agg(curves.roc_area().alias("roc_auc"))
    return pooled_df.join(auc_df, keys).select(
        *keys, "n", "iou", iou().alias("pooled_iou"), "roc_auc"
    )


def precision_recall_curve(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the exact precision-recall curve for lesion pixels, one point per distinct logit."""
    return curves.precision_recall(
        curves.operating_points(load_clean_logits(Tables(spark, data)).filter("lesion"))
    )


def break_even_threshold(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the break-even threshold and the area under the precision-recall curve for lesion pixels."""
    return curves.break_even(
        curves.operating_points(load_clean_logits(Tables(spark, data)).filter("lesion"))
    ).drop("n_high")


def break_even_threshold_approx(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate, in two scans, the threshold where predicted and actual positive counts match for lesion pixels."""
    return curves.sketched_break_even(
        load_clean_logits(Tables(spark, data)).filter("lesion")
    )


def roc_curve(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build the exact ROC curves for all pixels and lesion pixels, one point per distinct logit."""
    return curves.roc(
        curves.operating_points(
            explode_subsets(load_clean_logits(Tables(spark, data))), ["subset"]
        ),
        SUBSETS,
    )


def roc_auc(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the exact area under the ROC curve for all pixels and lesion pixels."""
    points = curves.operating_points(
        explode_subsets(load_clean_logits(Tables(spark, data))), ["subset"]
    )
    auc_df = points.groupBy("subset").agg(
        F.sum("high").alias("n_high"),
        F.sum("low").alias("n_low"),
        curves.roc_area().alias("auc"),
    )
    return fill_missing_groups(auc_df, ["n_high", "n_low"], subset=SUBSETS)


def roc_curve_approx(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build approximate ROC curves of at most 1025 points for plotting, with AUC accurate to within 0.005."""
    roc_df = curves.sketched_roc(load_clean_logits(Tables(spark, data)))
    return fill_missing_groups(roc_df, ["n_high", "n_low"], subset=SUBSETS)
