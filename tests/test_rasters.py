"""Tiled raster operations match the same operations on full images."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pixelspark.operators import raster
from pixelspark.operators.lookup import LookupTable
from pixelspark.plans import rasters
from tests import brute_force
from tests.comparing import (
    assert_close,
    assert_same_rows,
    collect_sorted,
    run_sql,
    query_columns,
)


def load_full_images(data_dir):
    cells = query_columns(
        data_dir, "SELECT run, y, x, channels FROM $raster ORDER BY run, y, x"
    )
    for run in set(cells["run"]):
        mask = cells["run"] == run
        yield run, cells["channels"][mask].reshape(cells["y"][mask].max() + 1, -1, 32)


def images_to_cell_table(images):
    rows = [
        (run, y, x, image[y, x])
        for run, image in images
        for y, x in np.ndindex(image.shape[:2])
    ]
    schema = pa.schema(
        {
            "run": pa.string(),
            "y": pa.int32(),
            "x": pa.int32(),
            "channels": pa.list_(pa.float64()),
        }
    )
    return pa.table(list(zip(*rows)), schema)


def test_conv_block(spark, data):
    conv1, conv2, *_ = brute_force.load_saved_layers(data, "unet")
    expected = [
        (run, brute_force.convolve(brute_force.convolve(image, *conv1), *conv2))
        for run, image in load_full_images(data)
    ]
    assert_same_rows(
        rasters.raster_conv_block(spark, data), images_to_cell_table(expected)
    )


def test_skip_connection(spark, data):
    upsample_layer = brute_force.load_saved_layers(data, "unet")[4]
    expected = []
    for run, image in load_full_images(data):
        upsampled = brute_force.upsample(brute_force.max_pool(image), *upsample_layer)
        expected.append(
            (run, np.dstack([upsampled, image[: len(upsampled), : upsampled.shape[1]]]))
        )
    assert_same_rows(
        rasters.raster_skip_concat(spark, data), images_to_cell_table(expected)
    )


def test_augmentation_uses_nearest_neighbour_resampling(spark, data):
    sources = run_sql(
        data, "SELECT run, y, x, pixel_id, density_cd8 FROM $padded WHERE is_latest"
    ).to_pylist()
    source_values = {
        (row["run"], row["y"], row["x"]): (row["pixel_id"], row["density_cd8"])
        for row in sources
    }
    extents = run_sql(
        data, "SELECT run, max(y) AS y, max(x) AS x FROM $placed GROUP BY run"
    ).to_pylist()
    max_coords = {row["run"]: (row["y"], row["x"]) for row in extents}

    cells = rasters.raster_augment(spark, data).collect()
    assert sorted(cell[:4] for cell in cells) == sorted(
        (run, *index)
        for run, (y, x) in max_coords.items()
        for index in np.ndindex(2, y + 1, x + 1)
    )
    for cell in cells:
        (max_y, max_x), theta = max_coords[cell.run], math.radians(cell.angle)
        dy, dx = cell.y - max_y / 2, cell.x - max_x / 2
        y = round(max_y / 2 + dx * math.sin(theta) + dy * math.cos(theta))
        x = round(max_x / 2 + dx * math.cos(theta) - dy * math.sin(theta))
        source_key = (
            cell.run,
            max_y - y if cell.flip_y else y,
            max_x - x if cell.flip_x else x,
        )
        assert (cell.pixel_id, cell.density_cd8) == source_values.get(
            source_key, (None, 0)
        )
    assert len(
        {(cell.run, cell.epoch, cell.flip_y, cell.flip_x, cell.angle) for cell in cells}
    ) == 2 * len(max_coords)


def test_augmentation_parameters_are_uniform_and_independent(spark):
    df = spark.range(2000).selectExpr("string(id) AS run")
    samples = (
        raster.with_augmentations(df, [0, 1])
        .toPandas()[["epoch", "flip_y", "flip_x", "angle"]]
        .astype(float)
    )
    assert list(samples.mean()[:3]) == pytest.approx([0.5] * 3, abs=0.03)
    assert list(samples.angle.quantile([0, 0.25, 0.5, 0.75, 1])) == pytest.approx(
        [-180, -90, 0, 90, 180], abs=10
    )
    assert np.abs(samples.corr() - np.eye(4)).max(axis=None) < 0.06


def test_focal_filter_on_canvas_maps_back_to_pixel_coordinates(spark):
    image = np.arange(21.0).reshape(3, 7)
    kernel = [[1, 2, 3], [4, 5, 6], [7, 8, 9.5]]
    df = spark.createDataFrame(
        [("a", y, x, float(image[y, x])) for y, x in np.ndindex(3, 7)],
        ["run", "y", "x", "v"],
    )
    padding = LookupTable(raster.with_padding(raster.compute_extents(df), 6, 4))
    filtered_df = raster.focal_sum(
        raster.to_canvas(df, padding).where("NOT cropped"), "v", kernel
    )

    expected = np.full((3, 7), np.nan)
    expected[:, 2:6] = brute_force.convolve(
        image[:, 2:6, None], np.reshape(kernel, (1, 9)), 0
    )[..., 0]
    assert_close(
        collect_sorted(
            raster.gather_canvas_values(df.drop("v"), filtered_df, padding), "y", "x"
        )["v"],
        expected.ravel(),
    )


def test_raster_dataset_without_transforms_preserves_values_and_writes_padding(
    spark, awkward, out
):
    canvas_df = rasters.raster_dataset(spark, awkward, out, canvas=2000)
    canvas_df = canvas_df.join(spark.read.parquet(f"{out}/padding"), "run")
    unpadded_df = canvas_df.selectExpr(
        "run",
        "canvas_y - pad_top AS y",
        "canvas_x - pad_left AS x",
        "channels",
        "target",
    )
    expected_sql = "SELECT run, y, x, channels, if(pixel_id IS NULL, 0, density_cd8) AS target FROM $raster"
    assert_same_rows(unpadded_df, run_sql(awkward, expected_sql))
    assert canvas_df.where("run = 'wide'").first()[-4:] == (998, 999, 484, 485)
