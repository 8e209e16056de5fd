"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re
from pathlib import Path

import pytest

from pixelspark.cli import jobs
from pixelspark.sources.results import Results
from pixelspark.sources.tables import Tables
from pixelspark.streaming.pixels import raster_store
from pixelspark.streaming.scoring import score_delivery


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(name):
        jobs()[name](spark, awkward).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "clean_and_reindex",
        "colour_limits",
        "minibatch_assignment",
        "roc_curve",
        "slide_correlations",
    ],
)
def test_windows_are_partitioned_by_value_range(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_range" in window for window in windows)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    ["contaminant_channel_drop", "pca_reduce", "row_split_exact", "slide_scaler_apply"],
)
def test_fitted_transforms_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("class_balance")
    assert "ReadSchema: struct<run:string,density_cd8:double>" in plan
    assert re.search(r"PushedFilters: .*In\(run", plan)


def test_conv_block_shuffles_only_by_pixel_and_tile(plan_of):
    shuffles = re.findall(
        r"hashpartitioning\((.*?), \d+\)", plan_of("raster_conv_block")
    )
    assert {re.sub(r"#\d+L?", "", keys) for keys in shuffles} == {
        "pixel_id",
        "run, tile_y, tile_x",
    }


def test_micro_batch_scoring_pushes_down_pixel_id_ranges(spark, awkward, capsys):
    tables = Tables(spark, awkward)
    score_delivery(
        tables.features().filter(f"pixel_id div 4 = {2**60}"), tables
    ).explain("formatted")
    assert (
        f"GreaterThanOrEqual(pixel_id,{2**62 + 1}), LessThanOrEqual(pixel_id,{2**62 + 2})"
        in capsys.readouterr().out
    )


def test_reading_many_regions_prunes_unrelated_and_superseded_partitions(spark, out):
    def make_cells(run, pixel_id):
        location_exprs = (
            "0 AS y",
            "int(512 * id) AS x",
            f"concat('0/', id, '/{run}') AS region",
        )
        value_exprs = (
            f"{pixel_id}L AS pixel_id",
            "0D AS density_cd8",
            "1L AS n_measurements",
        )
        return spark.range(1500).selectExpr(
            f"'{run}' AS run", *location_exprs, *value_exprs
        )

    store = raster_store(Results(spark, out))
    store.replace(
        make_cells("wanted", 1)
        .union(make_cells("redone", 1))
        .union(make_cells("other", 1))
    )
    store.replace(make_cells("redone", 2))
    # Corrupt the files that should be pruned so that any attempt to read them fails.
    corrupt_paths = [
        path
        for run in ("redone", "other")
        for path in Path(out).glob(f"raster/rows/*=1/*={run}-*/*.parquet")
    ]
    for path in corrupt_paths:
        path.write_bytes(b"not Parquet")
    actual = store.read(
        only=make_cells("wanted", 0).union(make_cells("redone", 0)).select("region")
    )
    assert sorted(actual.groupBy("run", "pixel_id").count().collect()) == [
        ("redone", 2, 1500),
        ("wanted", 1, 1500),
    ]
    assert len(corrupt_paths) >= 2
