"""Data quality checks on the input tables, to review before training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from pixelspark.functions.values import is_finite
from pixelspark.operators.alignment import audit_alignment, require_aligned
from pixelspark.operators.cleaning import (
    compute_class_weights,
    is_clean_by_fraction,
    is_flagged_clean,
    is_lesion_by_fraction,
    count_missing_by_run,
)
from pixelspark.operators.ranking import RANGE_COLUMN, with_row_number
from pixelspark.operators.scaling import compute_partial_statistics
from pixelspark.plans.inputs import (
    load_contamination,
    drop_excluded_slides,
    get_slides_to_score,
    spectrum_vectors,
)
from pixelspark.sources.results import Results
from pixelspark.sources.tables import DataLocation, Tables


def alignment_audit(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the pixels whose observation, spectrum and learned features are misaligned.

    Writes ``row_counts``. With ``strict``, raises an error if an id is missing from any table.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "alignment_audit")
    inputs = {name: tables[name] for name in ("pixels", "spectra", "learned_features")}
    counts = [
        df.agg(lit(name).alias("input"), count("*").alias("n_rows"))
        for name, df in inputs.items()
    ]
    results.write("row_counts", reduce(DataFrame.unionByName, counts))
    findings = audit_alignment(*inputs.values())
    if strict:
        require_aligned(findings)
    return findings


def scoring_roster(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reconcile observed slides, slide folders and exclusions, and assign a scoring order by slide name."""
    tables = Tables(spark, data)
    sources = ("pixels", "slide_folders", "excluded_slides")
    source_dfs = [
        tables[name].select("run", lit(name).alias("source")) for name in sources
    ]
    slides = (
        reduce(DataFrame.unionByName, source_dfs)
        .dropna()
        .groupBy("run")
        .agg(
            count_if(col("source") == "pixels").alias("n_pixels"),
            bool_or(col("source") == "slide_folders").alias("has_folder"),
            bool_or(col("source") == "excluded_slides").alias("is_excluded"),
        )
    )
    ranked_df = with_row_number(
        get_slides_to_score(tables).withColumn(RANGE_COLUMN, F.ascii("run")),
        ["run"],
        "place",
    )
    return slides.join(
        ranked_df.selectExpr("run", "int(place + 1) AS scoring_order"), "run", "left"
    )


def missing_value_census(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count missing intensities per slide, and the rows that cleaning would drop."""
    tables = Tables(spark, data)
    return count_missing_by_run(tables["spectra"], "intensities", tables.channels)


def tissue_mask_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare the flag-based and fraction-based defect and lesion masks for each slide."""
    lesion_by_flag = (is_flagged_clean() & col("lesion")).eqNullSafe(True)
    lesion_by_fraction = is_clean_by_fraction() & is_lesion_by_fraction()
    by_slide = Tables(spark, data)["pixels"].filter("run IS NOT NULL").groupBy("run")
    return by_slide.agg(
        count("*").alias("n_pixels"),
        count_if(is_flagged_clean()).alias("flag_clean"),
        count_if(lesion_by_flag).alias("flag_lesion"),
        count_if(is_clean_by_fraction()).alias("share_clean"),
        count_if(lesion_by_fraction).alias("share_lesion"),
        count_if(lesion_by_flag != lesion_by_fraction).alias("n_disagree"),
        avg(when(lesion_by_flag & is_finite("density_cd8"), col("density_cd8"))).alias(
            "lesion_density"
        ),
    )


def class_balance(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Measure the class imbalance of high-density pixels on the included slides."""
    tables = Tables(spark, data)
    return compute_class_weights(drop_excluded_slides(tables["pixels"], tables))


def contaminant_signal_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report each contaminated channel's fraction of the signal per slide, along with the nearest contaminant."""
    tables = Tables(spark, data)
    spectra = spectrum_vectors(tables["spectra"].filter("run IS NOT NULL"), tables)
    sums = (
        compute_partial_statistics(spectra, "run")
        .groupBy("run", "channel")
        .agg(F.sum("total").alias("intensity_sum"))
    )
    fraction = try_divide(
        "intensity_sum", F.sum("intensity_sum").over(Window.partitionBy("run"))
    )
    contaminated_df = sums.withColumn("signal_share", fraction).join(
        load_contamination(tables).report, "channel"
    )
    return contaminated_df.select(
        "run", "channel", "mass", "nearest_mz", "intensity_sum", "signal_share"
    )
