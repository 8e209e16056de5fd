"""Helpers for reading corpus tables and passing their text to numpy in size-limited batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, to_json, xxhash64
from pyspark.sql.types import StringType

from pixelspark.session import use_small_arrow_batches


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, dropping null ids and replacing null text with an empty string."""
    return drop_null_doc_ids(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def row_digest(df: DataFrame) -> Column:
    """Hash all columns, so ties between rows with the same id are broken by content rather than input order."""
    row = struct("*")
    values = [
        (row[field.name], isinstance(field.dataType, StringType)) for field in df.schema
    ]
    hashable = [
        value if is_string else to_json(array(value)) for value, is_string in values
    ]
    return xxhash64(*(xxhash64(value) for value in hashable))


def encode_text_utf8(df: DataFrame) -> DataFrame:
    """Encode ``text`` as UTF-8 and limit the session's Arrow batches to about 1 MB, or a single larger text."""
    use_small_arrow_batches(df.sparkSession)
    return df.withColumn("text", col("text").cast("binary"))
