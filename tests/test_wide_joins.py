"""Tests for joins that avoid shuffling wide rows, with Spark's built-in join as the reference."""

import pytest

from pixelspark.operators import wide_joins
from pixelspark.plans.ingest import ingest_row_aligned_spectra
from pixelspark.sources.feather import write_feather
from pixelspark.sources.results import Results


@pytest.mark.parametrize("join", [wide_joins.join_stored, wide_joins.join_by_position])
def test_join_matches_spark_for_duplicate_null_and_unmatched_keys(
    spark, out, monkeypatch, join
):
    monkeypatch.setattr(wide_joins, "BLOCK_BITS", 5)
    source_df = spark.range(0, 300, 1, 2).selectExpr(
        "nullif(id * id % 211 - 60, 4) AS k", "array(id, NULL) AS v"
    )
    source_df.write.parquet(out)
    wide_df = spark.read.parquet(out)
    narrow_df = spark.range(150).selectExpr(
        "nullif(string(id), '8') AS name", "nullif(id * 7 % 100 - 20, 1) AS k"
    )
    actual_df = join(narrow_df, wide_df, "k")
    expected_df = narrow_df.join(wide_df, "k")
    assert actual_df.dtypes == expected_df.dtypes
    assert (
        sorted(actual_df.collect(), key=repr)
        == sorted(expected_df.collect(), key=repr)
        != []
    )
    assert join(narrow_df.limit(0), wide_df, "k").collect() == []


def test_peak_matrix_joins_slide_ids_without_shuffle(
    spark, tmp_path, out, monkeypatch, capsys
):
    source_df = spark.range(0, 50, 1, 2)
    original_write = Results.write
    write_feather(
        source_df.selectExpr("array(double(id), 1D) AS vector"),
        f"{tmp_path}/peaks",
        ["1.5", "2.5"],
    )
    write_feather(
        source_df.selectExpr("string(id % 3) AS run"), f"{tmp_path}/observations"
    )
    monkeypatch.setattr(
        Results, "write", lambda *args: args[2].explain() or original_write(*args)
    )
    spectra_df = ingest_row_aligned_spectra(
        spark, f"{tmp_path}/peaks", f"{tmp_path}/observations", out
    )
    assert sorted(spectra_df.collect()) == [
        (pixel_id, str(pixel_id % 3), [pixel_id, 1]) for pixel_id in range(50)
    ]
    assert "Join [pixel_id" not in capsys.readouterr().out
