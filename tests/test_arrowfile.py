"""Test the ``arrowfile`` data source against PyArrow's reader and writer."""

import json

import pyarrow as pa
import pytest
from pyarrow import feather
from pyspark.errors import PySparkException

from pixelspark.session import register
from pixelspark.sources.arrowfile import ArrowFileSource, plan_splits
from pixelspark.sources.feather import write_feather
from tests.comparing import assert_same_rows
from tests.made_up import awkward_tables


@pytest.fixture
def reader(spark):
    register(spark, ArrowFileSource)
    return spark.read.format("arrowfile")


def test_features_round_trip_with_one_partition_per_batch_range(reader, tmp_path):
    features = awkward_tables()["learned_features"]
    path = tmp_path / "100% features.feather"
    feather.write_feather(features, path, chunksize=50)
    df = reader.load(f"file:{path}", splitBytes=path.stat().st_size // 3 + 1)
    actual = df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert_same_rows(actual.drop_columns("task"), features)
    assert [
        partition["counts"] for partition in actual["task"].value_counts().to_pylist()
    ] == [250, 250, len(features) - 500]


def test_explicit_schema_selects_casts_and_null_fills_columns(reader, tmp_path):
    tables = {
        "a1": {"Run": ["s"], "x": [1], "note": ["n"]},
        "a2": {"x": [2], "note": [""], "Run": ["t"]},
    }
    for subdir, table in tables.items():
        (tmp_path / subdir).mkdir()
        feather.write_feather(pa.table(table), tmp_path / subdir / "rows.feather")
    df = reader.schema("x double, run string, absent int").load(
        f"{tmp_path}/a?/*.feather"
    )
    assert sorted(df.collect()) == [(1.0, "s", None), (2.0, "t", None)]


def test_vector_expands_to_named_columns_and_round_trips(spark, reader, tmp_path):
    df = spark.range(0, 6, 1, 2).selectExpr(
        "id", "if(id > 0, array(double(id), NULL, -id), NULL) AS vector"
    )
    write_feather(df, str(tmp_path / "peaks"), ["700.25", " 650.5", "700.25"])
    first_part, _ = (
        pa.ipc.open_file(path).read_all()
        for path in sorted(tmp_path.glob("peaks/*.feather"))
    )
    assert first_part.column_names == [
        "id",
        "700.25",
        " 650.5",
        "700.25",
    ] and first_part[3].to_pylist() == [None, -1, -2]
    vector_df = reader.load(str(tmp_path / "peaks"), vectorOf=json.dumps([1, 2, 3]))
    assert sorted(vector_df.collect()) == [(0, [None] * 3), *df.collect()[1:]]


def test_failed_write_commits_no_files(spark, tmp_path):
    df = spark.range(0, 4, 1, 2).selectExpr(
        "if(id < 3, id, raise_error('made up for the test')) AS id"
    )
    with pytest.raises(PySparkException, match="made up"):
        write_feather(df, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no Feather files"):
        plan_splits([str(tmp_path)])
