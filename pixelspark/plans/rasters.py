"""Build, pad and augment slide rasters, and apply individual U-Net operations to them."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asin,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    when,
)

from pixelspark.functions.transforms import get_target_transform
from pixelspark.functions.values import nan_to_null_columns
from pixelspark.models.architectures import filter_pair
from pixelspark.models.layers import (
    Weights,
    with_skip_connection,
    chain,
    max_pool,
    transposed_conv_layer,
)
from pixelspark.models.weights import to_conv_filter, load_weights
from pixelspark.operators import raster
from pixelspark.operators.lookup import LookupTable
from pixelspark.operators.raster import CANVAS_SIZE, CELL_KEYS
from pixelspark.operators.splits import SEED
from pixelspark.operators.tiles import Patch, Tiling, image_rows, map_tiles
from pixelspark.plans.inputs import with_features
from pixelspark.session import run_concurrently, checkpoint_df
from pixelspark.sources.results import Results
from pixelspark.sources.tables import DataLocation, Tables

IMAGE_COLUMNS = "y int, x int, channels array<double>"
UPSAMPLING_LAYER = 4
LINES_PER_CHUNK = 128

CellTransform = Callable[[DataFrame], DataFrame]


def _load_raster_densities(spark: SparkSession, data: DataLocation) -> DataFrame:
    return raster.place(Tables(spark, data)["pixels"]).select(
        "pixel_id", *CELL_KEYS, *nan_to_null_columns("density_cd8")
    )


def _load_raster_features(tables: Tables) -> DataFrame:
    return with_features(raster.place(tables["pixels"]), tables).withColumnRenamed(
        "features", "channels"
    )


def slide_extent_padding(
    spark: SparkSession, data: DataLocation, canvas: int = CANVAS_SIZE
) -> DataFrame:
    """Compute each slide's raster extent and the padding needed to centre it on the canvas."""
    cell_counts = _load_raster_densities(spark, data).groupBy(*CELL_KEYS).count()
    extents = raster.compute_extents(
        cell_counts, F.sum("count").alias("n_pixels"), count("*").alias("n_cells")
    )
    padded_extents = raster.with_padding(extents, canvas, canvas)
    return padded_extents.withColumns(
        {dim: col(dim).cast("int") for dim in ("height", "width")}
    )


def rasterize_slides(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    transform: str = "sqrt",
) -> DataFrame:
    """Convert pixels to dense, zero-filled feature and target rasters.

    Writes ``rasters`` partitioned by slide. Pixels without a slide or valid coordinates are written to ``quarantine``.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "rasterize_slides")
    grid_pixels = _load_raster_features(tables).withColumn(
        "target", get_target_transform(transform).forward("density_cd8")
    )
    cells = raster.densify(
        grid_pixels,
        LookupTable(raster.compute_extents(grid_pixels)).frame,
        ["channels", "target"],
    )
    rasters = cells.withColumns(
        {
            "channels": coalesce("channels", array_repeat(lit(0.0), tables.width())),
            "target": expr("if(pixel_id IS NULL, 0D, target)"),
        }
    )
    run_concurrently(
        spark,
        lambda: results.write_by_slide(
            "rasters", rasters, "run", piece=expr(f"y div {LINES_PER_CHUNK}")
        ),
        lambda: results.write(
            "quarantine", tables["pixels"].filter(~raster.has_valid_position())
        ),
    )
    return results.read_slides("rasters", rasters.schema)


def raster_dataset(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    joint: CellTransform | None = None,
    feature: CellTransform | None = None,
    target: Callable[[Column], Column] | None = None,
    canvas: int = CANVAS_SIZE,
) -> DataFrame:
    """Build training canvases for a raster network, applying up to three optional transforms.

    ``joint`` runs first, then ``feature``. Both take and return all cells, including empty ones, as ``(run, y, x,
    height, width, pixel_id, channels, target)``. ``target`` then transforms the density. Padding is applied last. The
    zero-padded cells are not returned, and each slide's four padding sizes are written to ``padding``.
    """
    tables = Tables(spark, data)
    results = Results.open(spark, out, "raster_dataset")
    grid_pixels = _load_raster_features(tables)
    extents = LookupTable(raster.compute_extents(grid_pixels))
    dense_cells = raster.densify(
        grid_pixels, extents.frame, ["channels", "density_cd8"]
    ).select(
        *CELL_KEYS,
        "pixel_id",
        coalesce("channels", array_repeat(lit(0.0), tables.width())).alias("channels"),
        expr("if(pixel_id IS NULL, 0D, nanvl(density_cd8, NULL)) AS target"),
    )
    cells = checkpoint_df(extents.join(dense_cells, ["run"]))
    for transform in filter(None, (joint, feature)):
        cells = transform(cells)
    if target:
        cells = cells.withColumn("target", target(col("target")))
    raster_sizes = cells.select("run", "height", "width").distinct()
    padding = LookupTable(
        results.write("padding", raster.with_padding(raster_sizes, canvas, canvas))
    )
    canvas_cells = raster.to_canvas(cells.drop("height", "width"), padding).filter(
        "NOT cropped"
    )
    return canvas_cells.selectExpr(
        "run",
        "int(y) AS canvas_y",
        "int(x) AS canvas_x",
        "pixel_id",
        "channels",
        "target",
    )


def raster_dataset_caller_transforms(
    spark: SparkSession, data: DataLocation, out: str | None = None
) -> DataFrame:
    """Build mirrored training canvases with centred channels and the arcsine square root of density as the target."""

    def arcsine_sqrt(density: Column) -> Column:
        return when(density.between(0, 1), asin(sqrt(density)))

    return raster_dataset(
        spark,
        data,
        out,
        joint=raster.mirror,
        feature=raster.centre_channels,
        target=arcsine_sqrt,
    )


def raster_centre_pad(
    spark: SparkSession,
    data: DataLocation,
    out: str | None = None,
    canvas: int = CANVAS_SIZE,
) -> DataFrame:
    """Centre each slide's occupied cells on the canvas, cropping any that are out of bounds.

    Writes ``padding`` and ``cropped_cells`` per slide.
    """
    results = Results.open(spark, out, "raster_centre_pad")
    grid_pixels = _load_raster_densities(spark, data)
    padding = LookupTable(
        raster.with_padding(raster.compute_extents(grid_pixels), canvas, canvas)
    )
    cells = raster.to_canvas(
        raster.latest_per_cell(grid_pixels, ["density_cd8"]), padding
    )
    results.write_all(
        padding=padding.frame,
        cropped_cells=cells.groupBy("run").agg(count_if("cropped").alias("n")),
    )
    return cells.filter("NOT cropped").selectExpr(
        "run", "y AS canvas_y", "x AS canvas_x", "pixel_id", "density_cd8"
    )


def raster_augment(
    spark: SparkSession, data: DataLocation, epochs: int = 2, seed: int = SEED
) -> DataFrame:
    """Randomly flip and rotate each slide's raster for every epoch.

    Each cell keeps its source ``pixel_id`` so that features can be joined later.
    """
    grid_pixels = _load_raster_densities(spark, data)
    augmentations = LookupTable(
        raster.with_augmentations(
            raster.compute_extents(grid_pixels), range(epochs), seed
        )
    )
    augmented_cells = raster.flip_and_rotate(
        raster.latest_per_cell(grid_pixels, ["density_cd8"]), augmentations
    )
    cells = raster.densify(
        augmented_cells, augmentations.frame, ["density_cd8"], ["epoch"]
    )
    density = expr("if(pixel_id IS NULL, 0D, density_cd8)").alias("density_cd8")
    return augmentations.join(cells, ["run", "epoch"]).select(
        "run", "epoch", "y", "x", "flip_y", "flip_x", "angle", "pixel_id", density
    )


def raster_conv_block(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Apply the saved U-Net's first two 3x3 convolutions to every feature raster."""
    tables = Tables(spark, data)
    weights = _load_conv_filters(tables, [0, 1], side=3)
    conv_block = filter_pair(0, 1)

    def convolve(patch: Patch) -> pa.Table:
        return image_rows(conv_block(weights, patch.image)[0][patch.own], *patch.corner)

    return _map_feature_tiles(tables, Tiling(halo=2), convolve, IMAGE_COLUMNS)


def raster_pool_pyramid(
    spark: SparkSession, data: DataLocation, levels: int = 4
) -> DataFrame:
    """Build a 2x2 max-pooling pyramid for every feature raster, computing all levels in a single shuffle."""

    def build_pyramid(patch: Patch) -> pa.Table:
        image, level_tables = patch.image, []
        for level in range(1, levels + 1):
            image, _ = max_pool(None, image)
            cells = image_rows(image, *(offset >> level for offset in patch.corner))
            level_tables.append(
                cells.add_column(
                    0, "level", pa.repeat(pa.scalar(level, pa.int32()), len(cells))
                )
            )
        return pa.concat_tables(level_tables)

    return _map_feature_tiles(
        Tables(spark, data),
        Tiling(step=2**levels),
        build_pyramid,
        f"level int, {IMAGE_COLUMNS}",
    )


def raster_up_conv(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Upsample every feature raster by a factor of 2 with the saved U-Net's transposed convolution."""
    tables = Tables(spark, data)
    weights = _load_conv_filters(tables, [UPSAMPLING_LAYER], side=2)
    up_conv = transposed_conv_layer(0)

    def upsample(patch: Patch) -> pa.Table:
        return image_rows(
            up_conv(weights, patch.image)[0], *(2 * offset for offset in patch.corner)
        )

    return _map_feature_tiles(tables, Tiling(), upsample, IMAGE_COLUMNS)


def raster_skip_concat(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Apply a skip connection: max-pool and upsample each raster, then append the original channels."""
    tables = Tables(spark, data)
    weights = _load_conv_filters(tables, [UPSAMPLING_LAYER], side=2)
    skip_block = with_skip_connection(chain(max_pool, transposed_conv_layer(0)))

    def apply_skip_block(patch: Patch) -> pa.Table:
        height, width, _ = patch.image.shape
        return image_rows(
            skip_block(weights, patch.image[: height // 2 * 2, : width // 2 * 2])[0],
            *patch.corner,
        )

    return _map_feature_tiles(tables, Tiling(step=2), apply_skip_block, IMAGE_COLUMNS)


def _load_conv_filters(tables: Tables, layers: list[int], side: int) -> Weights:
    saved_weights = load_weights(
        tables["model_weights"].filter(col("layer").isin(layers)), "unet"
    )
    filters = [
        to_conv_filter(tensor, side) if tensor.ndim == 2 else tensor
        for tensor in saved_weights
    ]
    in_channels = filters[0].shape[2]
    if in_channels != tables.width():
        raise ValueError(
            f"the filter expects {in_channels} channels, the rasters have {tables.width()}"
        )
    return filters


def _map_feature_tiles(
    tables: Tables,
    tiling: Tiling,
    tile_fn: Callable[[Patch], pa.Table],
    output_schema: str,
) -> DataFrame:
    features = (
        tables.features()
        .filter("finite")
        .selectExpr("pixel_id", "features AS channels")
    )
    grid_pixels = raster.place(tables["pixels"]).join(features, "pixel_id", "left_semi")
    latest_pixels = checkpoint_df(raster.latest_per_cell(grid_pixels, []))
    extents = LookupTable(raster.compute_extents(latest_pixels))
    cells = extents.join(latest_pixels.join(features, "pixel_id"), ["run"])
    return map_tiles(
        cells, tiling, tables.width(), tile_fn, output_schema, extents.frame
    )
