"""Raster operations on slides stored as DataFrames of cells ``(run, y, x, ...)``.

Padding, flipping and rotation only transform coordinates. Shuffles are keyed by cell rather than by slide,
so a slide does not need to fit on a single executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    expr,
    floor,
    lit,
    max_by,
    posexplode,
    radians,
    sin,
    sort_array,
    struct,
    zip_with,
)

from pixelspark.functions.values import is_finite
from pixelspark.operators.lookup import LookupTable
from pixelspark.operators.splits import SEED, uniform
from pixelspark.operators.subsets import explode_literals
from pixelspark.session import estimate_shuffle_partitions

CELL_KEYS = ["run", "y", "x"]
CANVAS_SIZE = 1024
TILE_SIZE = 64


def has_valid_position() -> Column:
    """Return whether a pixel has a slide ID and finite, non-negative coordinates. The result is never null."""
    has_valid_coords = (
        is_finite("x") & is_finite("y") & (col("x") >= 0) & (col("y") >= 0)
    )
    return (
        expr("run IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL") & has_valid_coords
    )


def place(pixels: DataFrame) -> DataFrame:
    """Filter to pixels with a valid position and truncate their coordinates to integer cell indices."""
    return pixels.filter(has_valid_position()).withColumns(
        {axis: col(axis).cast("int") for axis in "yx"}
    )


def latest_per_cell(
    pixels: DataFrame,
    columns: Sequence[str],
    *extra_aggs: Column,
    cell: Sequence[str] = CELL_KEYS,
) -> DataFrame:
    """Deduplicate by cell, keeping ``columns`` from the highest ``pixel_id`` and computing any ``extra_aggs``."""
    latest_values = (max_by(column, "pixel_id").alias(column) for column in columns)
    return pixels.groupBy(*cell).agg(
        F.max("pixel_id").alias("pixel_id"), *latest_values, *extra_aggs
    )


def compute_extents(cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``(run, height, width)`` per raster, measured from (0, 0) to the last occupied row and column."""
    height, width = (F.max(axis).cast("bigint") + 1 for axis in "yx")
    return cells.groupBy("run").agg(
        height.alias("height"), width.alias("width"), *extra_aggs
    )


def with_padding(
    extents: DataFrame,
    height: Column | int = CANVAS_SIZE,
    width: Column | int = CANVAS_SIZE,
) -> DataFrame:
    """Add the four padding sizes that centre each raster on a canvas. Negative padding crops the raster."""
    pad_height = height - col("height")
    pad_width = width - col("width")
    top = floor(pad_height / 2)
    left = floor(pad_width / 2)
    pads = {
        "pad_top": top,
        "pad_bottom": pad_height - top,
        "pad_left": left,
        "pad_right": pad_width - left,
    }
    return extents.withColumns({name: pad.cast("int") for name, pad in pads.items()})


def to_canvas(cells: DataFrame, padding: LookupTable) -> DataFrame:
    """Shift cells by the padding, add the canvas ``height`` and ``width``, and flag cells outside it as ``cropped``."""
    padded_df = padding.join(cells, ["run"]).withColumns(
        {
            "y": expr("y + pad_top"),
            "x": expr("x + pad_left"),
            "height": expr("height + pad_top + pad_bottom"),
            "width": expr("width + pad_left + pad_right"),
        }
    )
    return padded_df.select(
        *cells.columns, "height", "width", (~_is_inside()).alias("cropped")
    )


def _is_inside() -> Column:
    return expr("y >= 0 AND y < height AND x >= 0 AND x < width")


def gather_canvas_values(
    pixels: DataFrame, canvas: DataFrame, padding: LookupTable
) -> DataFrame:
    """Left join each pixel to the ``canvas`` values at its padded position. Unmatched pixels get nulls."""
    value_cols = [name for name in canvas.columns if name not in CELL_KEYS]
    unpadded_df = padding.join(canvas, ["run"]).selectExpr(
        "run", "y - pad_top AS y", "x - pad_left AS x", *value_cols
    )
    return pixels.join(unpadded_df, CELL_KEYS, "left")


def focal_sum(
    cells: DataFrame, value_col: str, kernel: Sequence[Sequence[float]]
) -> DataFrame:
    """Apply an odd-sized kernel to a sparse single-channel raster. ``cells`` must include ``height`` and ``width``."""
    centre_y = len(kernel) // 2
    centre_x = len(kernel[0]) // 2
    kernel_sql = ", ".join(
        f"struct({centre_y - i} AS dy, {centre_x - j} AS dx, double({weight!r}) AS weight)"
        for i, kernel_row in enumerate(kernel)
        for j, weight in enumerate(kernel_row)
    )
    exploded_df = cells.selectExpr("*", f"inline(array({kernel_sql}))")
    shifted_df = exploded_df.withColumns({"y": expr("y + dy"), "x": expr("x + dx")})
    return (
        shifted_df.filter(_is_inside())
        .groupBy(*CELL_KEYS)
        .agg(F.sum(col("weight") * col(value_col)).alias(value_col))
    )


def build_tile_grid(extents: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Explode ``extents`` to one row per square raster tile, indexed by ``tile_y`` and ``tile_x``."""
    tile_rows = extents.selectExpr(
        "*", f"explode(sequence(0L, (height - 1) div {tile_size})) AS tile_y"
    )
    return tile_rows.selectExpr(
        "*", f"explode(sequence(0L, (width - 1) div {tile_size})) AS tile_x"
    )


def build_cell_grid(extents: DataFrame) -> DataFrame:
    """Explode ``extents`` to one row per cell, repartitioning by tile first to distribute the work."""
    grid = build_tile_grid(extents).repartition(
        estimate_shuffle_partitions(extents.sparkSession), "run", "tile_y", "tile_x"
    )
    for axis, size_col in (("y", "height"), ("x", "width")):
        start = f"tile_{axis} * {TILE_SIZE}"
        end = f"least((tile_{axis} + 1) * {TILE_SIZE}, {size_col}) - 1"
        grid = grid.withColumn(
            axis, expr(f"explode(sequence(int({start}), int({end})))")
        )
    return grid.drop("tile_y", "tile_x")


def densify(
    pixels: DataFrame,
    extents: DataFrame,
    columns: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply `latest_per_cell` over the full raster grid, filling empty cells with nulls.

    ``extra_keys`` distinguish rasters of the same slide. The grid is unioned in with a null ``pixel_id``, so filling
    and deduplication share one shuffle.
    """
    cell_keys = [*CELL_KEYS, *extra_keys]
    grid = build_cell_grid(extents).select(*cell_keys)
    combined_df = pixels.select(*cell_keys, "pixel_id", *columns).unionByName(
        grid, allowMissingColumns=True
    )
    return latest_per_cell(combined_df, columns, cell=cell_keys)


def mirror(cells: DataFrame) -> DataFrame:
    """Flip each raster horizontally. ``cells`` must include the raster's ``width``."""
    return cells.withColumn("x", expr("int(width - 1 - x)"))


def centre_channels(cells: DataFrame) -> DataFrame:
    """Subtract the per-slide channel mean from each element of ``channels``."""
    exploded_df = cells.select("run", posexplode("channels").alias("channel", "value"))
    channel_means = exploded_df.groupBy("run", "channel").agg(
        avg("value").alias("mean")
    )
    means_array = sort_array(collect_list(struct("channel", "mean")))["mean"].alias(
        "means"
    )
    joined_df = LookupTable(channel_means.groupBy("run").agg(means_array)).join(
        cells, ["run"]
    )
    centred = zip_with("channels", "means", lambda value, mean: value - mean)
    return joined_df.withColumn("channels", centred).drop("means")


def with_augmentations(
    extents: DataFrame, epochs: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Return one row per slide and ``epoch`` with seeded random ``flip_y``, ``flip_x`` and ``angle`` (in degrees)."""
    rand_y, rand_x, rand_angle = (
        uniform(seed, "run", "epoch", lit(name))
        for name in ("flip_y", "flip_x", "angle")
    )
    return extents.select("*", explode_literals(epochs, "epoch")).withColumns(
        {
            "flip_y": rand_y < 0.5,
            "flip_x": rand_x < 0.5,
            "angle": 360 * rand_angle - 180,
        }
    )


def flip_and_rotate(cells: DataFrame, augmentations: LookupTable) -> DataFrame:
    """Flip each raster and rotate it about its centre using nearest-neighbour resampling.

    To avoid joining output cells to source cells, each source cell is exploded to the four output cells around its
    transformed position. Only the candidates whose inverse transform rounds back to that source cell are kept.
    """
    trig_exprs = {"sine": sin(radians("angle")), "cosine": cos(radians("angle"))}
    centre_exprs = {"cy": expr("(height - 1) * 0.5D"), "cx": expr("(width - 1) * 0.5D")}
    joined_df = augmentations.with_columns(trig_exprs | centre_exprs).join(
        cells, ["run"]
    )
    # Generator output is opaque to the optimiser, which would otherwise inline each expression at every later use.
    candidates_df = joined_df.selectExpr(
        "*",
        "stack(1, if(flip_y, height - 1 - y, y), if(flip_x, width - 1 - x, x)) AS (source_y, source_x)",
    )
    top = "floor(cy + (source_y - cy) * cosine - (source_x - cx) * sine)"
    left = "floor(cx + (source_y - cy) * sine + (source_x - cx) * cosine)"
    for axis, start in (("y", top), ("x", left)):
        candidates_df = candidates_df.withColumn(
            axis, expr(f"explode(array({start}, {start} + 1))")
        )
    resampled_df = candidates_df.filter(
        _is_inside()
        & expr("rint(cy + (x - cx) * sine + (y - cy) * cosine) = source_y")
        & expr("rint(cx + (x - cx) * cosine - (y - cy) * sine) = source_x")
    )
    return resampled_df.withColumns(
        {axis: col(axis).cast("int") for axis in "yx"}
    ).select(*cells.columns, "epoch")
