"""Fixtures for building small test corpora."""

import pyarrow as pa
import pytest

from tests.llm.made_up import CONFLICTING_COLUMNS


@pytest.fixture
def corpus(spark):
    """Build a three-partition DataFrame from texts or ``(doc_id, text)`` pairs, adding conflicting column names."""

    def make_corpus(texts, **columns):
        pairs = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        table = {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
            **{
                name: pa.array([name] * len(pairs), pa.string())
                for name in CONFLICTING_COLUMNS
            },
            **columns,
        }
        return spark.createDataFrame(pa.table(table)).repartition(3)

    return make_corpus


@pytest.fixture
def folder(tmp_path):
    """Write DataFrames as Parquet tables in a temporary directory and return its path."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


@pytest.fixture
def configured(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
