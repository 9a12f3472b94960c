"""Vegetation index (NDVI) rasters: seasonal composite, tile mosaic and resampling."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.pixels import (
    NODATA_BLOCK,
    BLOCK_KEY,
    BLOCK_PIXELS,
    BLOCK_SCHEMA,
    BLOCK_SIDE,
    NODATA,
    TILE_KEY,
    RasterGrid,
    iter_block_batches,
    block_to_tile,
    is_valid,
    or_nodata,
    pixel_arrays,
    slot_to_pixel,
    pixel_matrix,
    pixel_to_tile,
)
from wildgrid.functions.projection import is_within_degrees
from wildgrid.functions.sql import assign, double
from wildgrid.operators import ranks
from wildgrid.operators.balance import split_skewed_groups, repartition_for_parallelism
from wildgrid.operators.rasters import PIXEL_KEY, Box, pack, pixel_rows

# Landsat Collection 2: the QA bits to mask, and the scaling to surface reflectance.
CLOUD_BIT = 3
SHADOW_BIT = 4
REFLECTANCE_GAIN = 0.0000275
REFLECTANCE_OFFSET = -0.2

# Start (inclusive) and end (exclusive) of the monsoon season.
MONSOON_SEASON = ("2025-07-15T00:00:00Z", "2025-09-30T00:00:00Z")

BANDS_BY_PIXEL = "arrays_zip(qa_pixel, sr_b4, sr_b5)"

# Maximum overlapping blocks collected into one row; deeper stacks are aggregated per pixel.
MAX_STACK_DEPTH = 256


def _has_flag(pixel: str, *bits: int) -> str:
    return f"(({pixel}.qa_pixel & {sum(1 << bit for bit in bits)}) != 0)"


def clear_ndvi(pixel: str) -> str:
    """Return SQL for a ``BANDS_BY_PIXEL`` element's NDVI; null if cloudy, shadowed or invalid."""
    red, nir = (
        f"({pixel}.{band} * {double(REFLECTANCE_GAIN)} + {double(REFLECTANCE_OFFSET)})"
        for band in ("sr_b4", "sr_b5")
    )
    is_usable = (
        f"NOT {_has_flag(pixel, CLOUD_BIT, SHADOW_BIT)} AND {red} >= 0 AND {nir} >= 0"
    )
    return f"if({is_usable}, ({nir} - {red}) / ({nir} + {red}), NULL)"


def cloud_summary(scenes: DataFrame) -> DataFrame:
    """Count each scene's total, cloud, shadow and usable pixels."""
    count_conditions = {
        "pixel_count": "true",
        "cloud_count": _has_flag("pixel", CLOUD_BIT),
        "shadow_count": _has_flag("pixel", SHADOW_BIT),
        "usable_count": f"{clear_ndvi('pixel')} IS NOT NULL",
    }
    # Count first, then divide by the number of copies, to deduplicate without shuffling pixels.
    num_copies = f"(pixel_count DIV {BLOCK_PIXELS})"
    return (
        assign(scenes, pixel=f"explode({BANDS_BY_PIXEL})")
        .groupBy("scene_id", *BLOCK_KEY)
        .agg(
            *(
                F.expr(f"count_if({cond}) AS {name}")
                for name, cond in count_conditions.items()
            )
        )
        .groupBy("scene_id")
        .agg(
            *(
                F.expr(f"sum({name} DIV {num_copies}) AS {name}")
                for name in count_conditions
            )
        )
        .selectExpr("*", "usable_count / pixel_count AS usable_share")
    )


def _observations(scenes: DataFrame, season: tuple[str, str]) -> DataFrame:
    """Return each scene block's clear-sky NDVI as ``pixels``, or null if outside the season."""
    start, end = (F.lit(timestamp).cast("timestamp") for timestamp in season)
    in_season = (F.col("acquired_at") >= start) & (F.col("acquired_at") < end)
    ndvi = F.expr(f"transform({BANDS_BY_PIXEL}, pixel -> {clear_ndvi('pixel')})")
    return scenes.select(
        "scene_id", *BLOCK_KEY, F.when(in_season, ndvi).alias("pixels")
    )


def composite(
    scenes: DataFrame,
    frame: RasterGrid,
    bounds_deg: Box,
    season: tuple[str, str] = MONSOON_SEASON,
    max_stack_depth: int = MAX_STACK_DEPTH,
) -> DataFrame:
    """Compute each pixel's seasonal median clear-sky NDVI and ``clear_count`` within a lon/lat box.

    Scenes outside the season still contribute to the extent. Duplicate scene blocks count once.
    """
    unskewed, skewed = split_skewed_groups(scenes, BLOCK_KEY, max_stack_depth)
    stack_expr = (
        "collect_set(nvl2(pixels, struct(scene_id, pixels), NULL)).pixels AS pile"
    )
    stacks = _observations(unskewed, season).groupBy(*BLOCK_KEY).agg(F.expr(stack_expr))
    median_udf = F.arrow_udf(
        _stack_medians, "pixels array<double>, clear_count array<int>"
    )
    medians = stacks.select(*BLOCK_KEY, median_udf("pile").alias("m")).select(
        *BLOCK_KEY, "m.*"
    )
    if skewed is not None:
        medians = medians.unionByName(_pixel_medians(_observations(skewed, season)))

    def is_in_bounds(slot: str, margin_m: float = 0.0) -> str:
        col, row = slot_to_pixel(slot)
        return is_within_degrees(
            frame.centre_x(col), frame.centre_y(row), *bounds_deg, margin_m
        )

    is_interior_block = is_in_bounds("0", margin_m=2 * BLOCK_SIDE * frame.res)
    cropped = (
        f"transform(pixels, (value, slot) -> if({is_in_bounds('slot')}, value, NULL))"
    )
    return assign(medians, pixels=f"if({is_interior_block}, pixels, {cropped})")


def _stack_medians(piles: pa.Array) -> pa.Array:
    blocks = pixel_matrix(piles.flatten())
    medians = np.full((len(piles), BLOCK_PIXELS), NODATA)
    counts = np.zeros(medians.shape, np.int32)
    for index, stack in enumerate(
        np.split(blocks, np.cumsum(piles.value_lengths())[:-1])
    ):
        counts[index] = np.count_nonzero(~np.isnan(stack), axis=0)
        valid_slots = np.flatnonzero(counts[index])
        sorted_stack = np.sort(stack, axis=0)
        count = counts[index, valid_slots]
        medians[index, valid_slots] = (
            sorted_stack[(count - 1) // 2, valid_slots]
            + sorted_stack[count // 2, valid_slots]
        ) / 2
    columns = [pixel_arrays(medians), pixel_arrays(counts)]
    return pa.StructArray.from_arrays(columns, ["pixels", "clear_count"])


def _pixel_medians(observations: DataFrame) -> DataFrame:
    values = pixel_rows(observations.dropDuplicates(["scene_id", *BLOCK_KEY]), "ndvi")
    medians = ranks.describe(values, PIXEL_KEY, "ndvi", F.lit(1), {"pixels": 0.5})
    extent = assign(observations.select(*BLOCK_KEY).distinct(), pixels=NODATA_BLOCK)
    filled = (
        pixel_rows(extent, "blank")
        .join(
            medians.withColumnRenamed("value_count", "clear_count"), PIXEL_KEY, "left"
        )
        .fillna({"pixels": NODATA, "clear_count": 0})
        .withColumn("clear_count", F.col("clear_count").cast("int"))
    )
    return pack(filled, ["pixels", "clear_count"])


def mosaic(
    tiles: DataFrame,
    max_stack_depth: int = MAX_STACK_DEPTH,
    layer_keys: Sequence[str] = (),
) -> DataFrame:
    """Merge overlapping tiles, keeping each pixel's last valid value in ``tile_name`` order."""
    group_keys = [*layer_keys, *BLOCK_KEY]
    unskewed, skewed = split_skewed_groups(tiles, group_keys, max_stack_depth)
    merge_expr = (
        f"zip_with(canvas, tile.pixels, (old, new) -> if({is_valid('new')}, new, old))"
    )
    stack_expr = "sort_array(collect_list(struct(tile_name, pixels)))"
    merged_blocks = (
        repartition_for_parallelism(unskewed, *group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr(
                f"aggregate({stack_expr}, {NODATA_BLOCK}, (canvas, tile) -> {merge_expr}) AS pixels"
            )
        )
    )
    if skewed is None:
        return merged_blocks
    filled = assign(skewed, pixels=f"transform(pixels, value -> {or_nodata('value')})")
    last_valid_value = or_nodata(
        f"max_by(ndvi, if({is_valid('ndvi')}, tile_name, NULL))"
    )
    pixels = pixel_rows(filled, "ndvi", ["tile_name", *layer_keys]).groupBy(
        *layer_keys, *PIXEL_KEY
    )
    merged_pixels = pixels.agg(F.expr(f"{last_valid_value} AS pixels"))
    return merged_blocks.unionByName(pack(merged_pixels, ["pixels"], layer_keys))


def resample(
    blocks: DataFrame,
    source: RasterGrid,
    target_positions: DataFrame,
    target: RasterGrid,
) -> DataFrame:
    """Resample a raster bilinearly at the pixel centres of the given blocks of the target grid.

    Missing values are excluded and the remaining weights renormalised. Source blocks are shuffled
    to the target tiles they contribute to, so only those along a tile's border are replicated.
    """
    if source.crs != target.crs:
        raise ValueError(f"Cannot resample from {source.crs} to {target.crs}.")
    (col, row), halo_offsets = slot_to_pixel("0"), ("- 1", f"+ {BLOCK_SIDE}")
    west, east = (
        pixel_to_tile(target.col_at(source.centre_x(f"{col} {offset}")))
        for offset in halo_offsets
    )
    north, south = (
        pixel_to_tile(target.row_at(source.centre_y(f"{row} {offset}")))
        for offset in halo_offsets
    )
    source_blocks = assign(blocks, tile_col=f"explode(sequence({west}, {east}))")
    source_blocks = assign(
        source_blocks, tile_row=f"explode(sequence({north}, {south}))"
    )
    target_blocks = assign(target_positions.select(*BLOCK_KEY), **block_to_tile())

    def interpolate_tile(asked: pa.Table, offered: pa.Table) -> pa.Table:
        values = _interpolate_bilinear(asked, target, offered, source)
        return asked.select(BLOCK_KEY).append_column("pixels", pixel_arrays(values))

    return (
        repartition_for_parallelism(target_blocks, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .cogroup(
            repartition_for_parallelism(source_blocks, *TILE_KEY).groupBy(*TILE_KEY)
        )
        .applyInArrow(interpolate_tile, BLOCK_SCHEMA)
    )


def _interpolate_bilinear(
    asked: pa.Table, target: RasterGrid, offered: pa.Table, source: RasterGrid
) -> np.ndarray:
    result = np.full((len(asked), BLOCK_SIDE, BLOCK_SIDE), NODATA)
    if len(asked) == 0 or len(offered) == 0:
        return result

    # Index the source blocks by position, padded with a border that points to an extra NODATA block.
    block_cols, block_rows = (offered[key].to_numpy() for key in BLOCK_KEY)
    west = block_cols.min() - 1
    north = block_rows.min() - 1
    block_lookup = np.full(
        (block_rows.max() - north + 2, block_cols.max() - west + 2), -1
    )
    block_lookup[block_rows - north, block_cols - west] = np.arange(len(offered))
    nodata_block = np.full((1, BLOCK_PIXELS), NODATA)
    source_pixels = np.vstack(
        [*map(pixel_matrix, offered["pixels"].chunks), nodata_block]
    )
    source_pixels = source_pixels.reshape(-1, BLOCK_SIDE, BLOCK_SIDE)

    def find_neighbours(
        blocks: np.ndarray, origin_offset: float, first_block: int, block_count: int
    ) -> list:
        """Return the lookup index, in-block offset and weight of both neighbours along an axis."""
        pixels = blocks[:, None] * BLOCK_SIDE + np.arange(BLOCK_SIDE)
        position = (origin_offset + (pixels + 0.5) * target.res) / source.res - 0.5
        lower = np.floor(position).astype(np.int64)
        return [
            (
                np.clip(pixel // BLOCK_SIDE - first_block, 0, block_count - 1),
                pixel % BLOCK_SIDE,
                1 - np.abs(position - pixel),
            )
            for pixel in (lower, lower + 1)
        ]

    target_cols, target_rows = (asked[key].to_numpy() for key in BLOCK_KEY)
    for batch in iter_block_batches(len(asked)):
        cols = find_neighbours(
            target_cols[batch], target.x0 - source.x0, west, block_lookup.shape[1]
        )
        rows = find_neighbours(
            target_rows[batch], source.y0 - target.y0, north, block_lookup.shape[0]
        )
        _fill_weighted_means(source_pixels, block_lookup, cols, rows, result[batch])
    return result


def _fill_weighted_means(
    source_pixels: np.ndarray,
    block_lookup: np.ndarray,
    cols: list,
    rows: list,
    result: np.ndarray,
) -> None:
    """Set each pixel of ``result`` that has valid neighbours to their weighted mean."""
    weighted_sum = np.zeros(result.shape)
    total_weight = np.zeros(result.shape)
    min_value = np.full(result.shape, np.inf)
    max_value = np.full(result.shape, -np.inf)
    for row_neighbour in rows:
        block_row, row, row_weight = (part[:, :, None] for part in row_neighbour)
        for col_neighbour in cols:
            block_col, col, col_weight = (part[:, None, :] for part in col_neighbour)
            value = source_pixels[block_lookup[block_row, block_col], row, col]
            valid_mask = (value != NODATA) & ~np.isnan(value)
            weight = row_weight * col_weight
            np.add(weighted_sum, weight * value, out=weighted_sum, where=valid_mask)
            np.add(total_weight, weight, out=total_weight, where=valid_mask)
            np.minimum(min_value, value, out=min_value, where=valid_mask)
            np.maximum(max_value, value, out=max_value, where=valid_mask)
    has_data = total_weight > 0
    result[has_data] = np.clip(
        weighted_sum[has_data] / total_weight[has_data],
        min_value[has_data],
        max_value[has_data],
    )
