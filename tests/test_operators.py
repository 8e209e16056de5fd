"""Tests for the core operators, including code paths that only run on large datasets."""

import gc

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext, TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from pixelspark.operators import folding, lookup, ranking, shards, vectors
from pixelspark.operators.alignment import MisalignedError, find_unmatched_ids
from pixelspark.operators.moments import moments_of
from pixelspark.operators.scaling import channel_statistics, scale_value
from pixelspark.operators.vectors import Vectors
from pixelspark.plans import audits, preparation
from pixelspark.session import IMPORTED_OBJECTS
from tests.comparing import assert_close, collect_sorted


@pytest.mark.parametrize(
    "length", [lookup.LONG_TEXT_LENGTH - 1, lookup.LONG_TEXT_LENGTH, 100_000]
)
def test_lookup_table_with_long_keys_joins_without_collect(spark, length):
    rows = [("é" * (length - 1) + "a", 1), ("é" * (length - 1) + "b", 2), (None, 3)]
    lookup_df = spark.createDataFrame(rows, "run string, offset int")
    offsets = lookup.LookupTable(lookup_df)
    assert offsets.is_small == (length < lookup.LONG_TEXT_LENGTH)
    assert set(offsets.join(lookup_df.select("run"), ["run"]).collect()) == set(rows)


def test_collect_bounded_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        lookup.collect_bounded(spark.range(4), 3, "the model")


@pytest.mark.parametrize(
    "cuts",
    [[-0.0], [1.0], [0.0, 2.0], [-1.0, 0.5, 2.0], [float(cut) for cut in range(-4, 4)]],
)
def test_each_boundary_value_gets_separate_range_id(spark, cuts):
    values = np.sort([-0.0, *np.arange(-5, 5, 0.5)])
    ranges_df = ranking.with_range_id(
        spark.createDataFrame(pd.DataFrame({"v": values})), "v", cuts, "range"
    )
    expected = np.searchsorted(cuts, values, "left") + np.searchsorted(
        cuts, values, "right"
    )
    assert list(collect_sorted(ranges_df, "v")["range"]) == list(expected)


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data in which about half of the rows share one group and a third share one value."""
    rng = np.random.default_rng(6)
    values = np.where(rng.random(6000) < 1 / 3, 0, rng.normal(size=6000).round(2))
    return pd.DataFrame(
        {
            "id": range(6000),
            "g": np.maximum(rng.integers(-20, 20, 6000), 0),
            "v": values,
        }
    )


def test_ranks_of_skewed_values(spark, skewed):
    ranks = skewed.groupby("g").v.rank()
    actual = collect_sorted(
        ranking.to_centred_ranks(spark.createDataFrame(skewed), ["g"], ["v"]), "id"
    )
    assert_close(actual["v"], ranks - ranks.groupby(skewed.g).transform("mean"))


@pytest.mark.parametrize("share", [0.0, 0.37, 1.0])
def test_quantiles_of_skewed_values(spark, skewed, share):
    actual = collect_sorted(
        ranking.exact_quantile(spark.createDataFrame(skewed), ["g"], "v", share), "g"
    )
    assert_close(actual["quantile"], skewed.groupby("g").v.quantile(share))


def test_moments_are_numerically_stable_with_deep_merge_tree_and_large_offset(
    spark, monkeypatch
):
    monkeypatch.setattr(folding, "FAN_IN", 4)
    df = spark.range(0, 999, 1, 23).selectExpr(
        "array(1e9 + id % 7, sin(id), 0.1D) AS v"
    )
    moments = moments_of(Vectors.of(df, "v", 3))
    matrix = np.array([row.v for row in df.collect()])
    assert moments.n == 999 and not moments.scatter[2].any()
    np.testing.assert_allclose(
        moments.covariance, np.cov(matrix.T, bias=True), atol=1e-7
    )


def test_channel_statistics_when_slides_exceed_open_group_limit(spark, monkeypatch):
    monkeypatch.setattr(vectors, "OPEN_GROUPS", 3)
    df = spark.range(0, 600, 1, 4).selectExpr(
        "string(id % 50) AS run", "array(1e8 + id, 0.1D) AS v"
    )
    scales_df = channel_statistics(Vectors.of(df, "v", 2)).select(
        "channel", scale_value().alias("scale")
    )
    assert_close(
        collect_sorted(scales_df, "channel")["scale"],
        [50 * np.arange(12).std()] * 50 + [1] * 50,
    )


def test_shards_have_bounded_size_and_contain_each_row_once(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", 4000)
    df = spark.range(5000).selectExpr("id AS pixel_id", "array(double(2 * id)) AS v")
    with shards.Shards(Vectors.of(df, "v", 1), 5000, np.float64) as sharded:
        blocks = sharded.fold(lambda records, _: [records.copy()], list.__add__)
    all_records = np.sort(np.concatenate(blocks), order="pixel_id")
    assert len(blocks) == 20 and max(block.nbytes for block in blocks) < 5000
    assert (
        list(all_records["pixel_id"])
        == list(range(5000))
        == list(all_records["x"][:, 0] / 2)
    )


def test_large_shard_is_processed_in_bounded_blocks(spark):
    df = spark.range(12_000).selectExpr(
        "id AS pixel_id", "array_repeat(double(id), 100) AS v"
    )
    with shards.Shards(
        Vectors.of(df, "v", 100), 12_000, np.float64, spread=1
    ) as sharded:
        blocks = sharded.fold(
            lambda records, _: [(records.nbytes, records["x"][:, -1].tolist())],
            list.__add__,
        )
    assert max(size for size, _ in blocks) <= 4 << 20
    assert [value for _, values in blocks for value in values] == list(range(12_000))


def test_shards_are_recomputed_identically_after_unpersist(spark):
    df = spark.range(3000).selectExpr("id AS pixel_id", "array(sin(id)) AS v")
    with shards.Shards(
        Vectors.of(df, "v", 1), 3000, np.float64, min_rows=1000
    ) as sharded:
        before = sharded.fold(lambda records, _: {records.tobytes()}, set.union)
        sharded.blocks.unpersist(blocking=True)
        assert sharded.fold(lambda records, _: {records.tobytes()}, set.union) == before


def test_fold_runs_one_task_per_core_regardless_of_shard_count(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    with shards.CachedBlocks(spark.sparkContext.parallelize(range(60), 60)) as blocks:
        task_ids = blocks.fold(
            lambda block, _: {block: TaskContext.get().taskAttemptId()}, dict.__or__
        )
    assert sorted(task_ids) == list(range(60)) and len(set(task_ids.values())) == 3


def test_fold_adds_tasks_for_large_input_and_merges_large_aggregates_on_executors(
    spark, monkeypatch
):
    def merge(left, right):
        assert TaskContext.get()
        return left | right

    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    with shards.CachedBlocks(
        spark.sparkContext.parallelize(range(60), 60), 10 * shards.PASS_TASK_BYTES
    ) as blocks:
        task_ids = blocks.fold(
            lambda block, _: {block: TaskContext.get().taskAttemptId()},
            merge,
            summary_bytes=50 << 20,
        )
    assert sorted(task_ids) == list(range(60)) and len(set(task_ids.values())) == 12


def test_fold_limits_gc_tracked_objects(spark):
    with shards.CachedBlocks(
        spark.sparkContext.parallelize([np.zeros(3)], 1)
    ) as blocks:
        assert blocks.fold(lambda *_: len(gc.get_objects()), max) <= IMPORTED_OBJECTS


def test_range_filter_covers_all_ids_and_skips_large_gaps(spark):
    ids = [
        -(2**63),
        2**63 - 1,
        *(10_000 * i**2 + offset for i in range(100) for offset in (0, 7)),
    ]
    df = spark.createDataFrame(zip([*ids, None]), "id long")
    range_filter = lookup.build_range_filter(df, "id")
    assert df.where(range_filter).count() == len(ids)
    assert (
        spark.range(10_000 * 80**2 + 8, 10_000 * 81**2, 99)
        .where(range_filter)
        .isEmpty()
    )
    assert df.where(lookup.build_range_filter(df.limit(0), "id")).isEmpty()


def test_vector_dimension_mismatch_is_rejected(spark):
    with pytest.raises(PythonException, match="expected vectors of 3 entries, found 2"):
        Vectors.of(spark.range(1).select(lit([1.0, 2.0]).alias("v")), "v", 3).to_frame(
            "v"
        ).collect()


def test_misalignment_is_detected_despite_equal_row_counts(spark, awkward):
    left_df, right_df = (
        spark.range(start, start + 3).toDF("pixel_id") for start in (0, 1)
    )
    assert sorted(find_unmatched_ids(left=left_df, right=right_df).collect()) == [
        (0, "left"),
        (3, "right"),
    ]
    with pytest.raises(MisalignedError):
        audits.alignment_audit(spark, awkward, strict=True)


def test_target_transform_round_trip_preserves_tiny_densities(spark, awkward):
    tiny_df = preparation.target_transforms(spark, awkward).where(
        "restored > 0 AND restored < 1e-15"
    )
    assert {row.transform_name for row in tiny_df.collect()} == {"sqrt", "log", "none"}
