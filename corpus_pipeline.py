"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and interleave.

Each stage is a function ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. A stage receives the
full output of the previous one, and every stage except the last preserves its input columns.

Every stage drops rows with a null ``doc_id``, treats null text as empty without overwriting it, passes other columns
through, and returns an empty result for empty input. Duplicate rows are kept or dropped together until deduplication
leaves one. The last stage overwrites existing columns that share a name with those it adds, such as ``position``. Text
is never truncated. Ties between duplicates are broken by lowest ``doc_id``, then by a hash of the row's content.

No stage removes personal data. Apply `pixelspark.llm.personal_data.sanitise` before publishing the result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from pixelspark.llm.corpus import read_table
from pixelspark.llm.decontamination import drop_contaminated
from pixelspark.llm.mixing import mix_sources
from pixelspark.llm.quality import keep_resampled
from pixelspark.llm.queries import good_examples
from pixelspark.llm.secret_scan import redact_secrets
from pixelspark.llm.simhash import SimHashConfig, drop_near_duplicates
from pixelspark.session import build_session, unique_shared_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution."""
    return keep_resampled(docs, good_examples(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if the column is present."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights. Sort by ``position`` to get the training order."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the ``documents`` table, writing each stage's output as Parquet under a new ``output_dir``."""
    output_dir = output_dir or unique_shared_path(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data, options.out)
