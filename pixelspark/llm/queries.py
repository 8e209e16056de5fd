"""Queries that apply the corpus operators to a directory of tables, returning one flat row per document or neighbour.

The directory contains ``documents (doc_id, text, source, ...)``, ``labels (doc_id, quality, toxic)``,
``benchmark (item_id, text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``, each stored as
``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from pixelspark.llm import personal_data, secret_scan
from pixelspark.llm.corpus import read_table
from pixelspark.llm.decontamination import find_contamination
from pixelspark.llm.language_model import fit_and_score
from pixelspark.llm.licence_notices import FAMILY_NAMES
from pixelspark.llm.licences import scan_licences
from pixelspark.llm.main_text import extract_main_text
from pixelspark.llm.mixing import schedule_sources
from pixelspark.llm.neighbours import nearest_neighbours
from pixelspark.llm.quality import resample
from pixelspark.llm.simhash import near_duplicate_groups
from pixelspark.llm.spans import Detector
from pixelspark.llm.warc import (
    ArchiveConfig,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from pixelspark.session import unique_shared_path

ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
stored AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN max(page_id) OVER (PARTITION BY payload) END AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN original <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM stored
"""


def embedding_neighbours(spark: SparkSession, data: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    embeddings = read_table(spark, data, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def simhash_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def good_examples(spark: SparkSession, data: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled high quality and not labelled toxic."""
    return (
        read_table(spark, data, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def quality_selection(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's importance weight, with `good_examples` as the target, and whether it is sampled."""
    return resample(read_table(spark, data, "documents"), good_examples(spark, data))


def personal_data_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's PII counts by kind, all spans including sensitive terms, and the sanitised text."""
    return _span_report(
        personal_data.sanitise(read_table(spark, data, "documents")),
        personal_data.DETECTORS,
    )


def secret_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's secret counts by kind, all spans including random tokens, and the redacted text."""
    return _span_report(
        secret_scan.scan_secrets(read_table(spark, data, "documents")),
        secret_scan.DETECTORS,
    )


def licence_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's licence family mention positions, all detected licences, and the best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scan_licences(read_table(spark, data, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one seventh of the corpus held out."""
    docs = read_table(spark, data, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    model, scores = fit_and_score(docs, ~is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def source_schedule(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's position in a mixture that weights sources by the square root of their size."""
    return schedule_sources(
        read_table(spark, data, "documents").select("doc_id", "source")
    )


def contamination_report(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's benchmark overlap in words, the matching items, and whether it is contaminated."""
    contamination = find_contamination(
        read_table(spark, data, "documents"), read_table(spark, data, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data: str) -> DataFrame:
    """Write whole-file gzip archives, normalise them, and read every record back through the sidecar indexes."""
    work_dir = unique_shared_path(spark, "archived_pages")
    pages = read_table(spark, data, "pages")
    archives = write_archives(
        pages, f"{work_dir}/monolithic", ArchiveConfig(monolithic=True, level=1)
    )
    if (
        failure := normalise_archives(archives, f"{work_dir}/normalised")
        .filter("error IS NOT NULL")
        .first()
    ):
        raise ValueError(f"{failure.source}: {failure.error}")
    records = read_records(
        read_index(spark, f"{work_dir}/normalised"), f"{work_dir}/normalised"
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(
        read_table(spark, data, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _span_report(scanned_docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Report counts and a digest of the given detectors' spans, plus all spans formatted as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [detector.kind for detector in detectors]
    return scanned_docs.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("text").alias("clean_text"),
    )
