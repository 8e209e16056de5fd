"""Bucketed tables return the same rows as unbucketed tables and join without a shuffle or sort."""

import re

import pytest

from pixelspark.plans import load_sql
from pixelspark.plans.bucketing import bucket_tables
from pixelspark.plans.inputs import with_features, with_spectra
from pixelspark.plans.linear import linear_score
from pixelspark.sources.bucketed import BUCKET_BYTES, MAX_BUCKETS, choose_bucket_count
from pixelspark.sources.tables import Tables
from tests.comparing import assert_same_rows, run_sql

PIXEL_SPECTRA_JOIN_SQL = (
    "SELECT pixels.*, intensities FROM pixels JOIN spectra USING (pixel_id)"
)


@pytest.fixture(scope="module")
def bucketed(spark, awkward, tmp_path_factory):
    bucketed_dir = bucket_tables(
        spark, awkward, str(tmp_path_factory.mktemp("buckets") / "it's 100%"), buckets=3
    )
    # Simulate a new session. The tables are external, so dropping them only removes their catalog entries.
    for table in spark.sql("SHOW TABLES LIKE 'pixelspark_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    return bucketed_dir


def test_three_tables_join_without_exchange_or_sort(spark, awkward, bucketed, capsys):
    def find_exchanges_and_sorts(data_dir):
        tables = Tables(spark, data_dir)
        with_features(with_spectra(tables["pixels"], tables), tables).explain()
        return set(re.findall(r"Exchange|Sort\b", capsys.readouterr().out))

    assert find_exchanges_and_sorts(awkward) == {
        "Exchange",
        "Sort",
    } and not find_exchanges_and_sorts(bucketed)


def test_jobs_return_same_rows_on_bucketed_tables(spark, awkward, bucketed):
    tables = Tables(spark, bucketed)
    assert_same_rows(
        with_spectra(tables["pixels"], tables), run_sql(awkward, PIXEL_SPECTRA_JOIN_SQL)
    )
    assert_same_rows(
        linear_score(spark, bucketed), run_sql(awkward, load_sql("linear_score"))
    )


def test_rebucketing_does_not_reuse_stale_catalog_entry(spark, changed, out):
    for n_rows, n_buckets in ((400, 2), (90, 1)):
        data_dir = changed(pixels=lambda table, n_rows=n_rows: table.slice(0, n_rows))
        tables = Tables(spark, bucket_tables(spark, data_dir, out, n_buckets))
        assert_same_rows(
            with_spectra(tables["pixels"], tables),
            run_sql(data_dir, PIXEL_SPECTRA_JOIN_SQL),
        )


def test_bucket_count_scales_with_data_size(spark):
    assert [
        choose_bucket_count(spark, size) for size in (3000 * BUCKET_BYTES, 2**60)
    ] == [4096, MAX_BUCKETS]
