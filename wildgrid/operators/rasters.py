"""Unpacking, stacking, sampling, clipping and summarising rasters stored as blocks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.pixels import (
    BLOCK_KEY,
    BLOCK_PIXELS,
    BLOCK_SIDE,
    ALL_SLOTS,
    MASK_WORDS,
    NODATA,
    RasterGrid,
    pixel_to_block,
    is_masked_in,
    is_valid,
    or_nodata,
    slot_to_pixel,
    position_id,
    pixel_to_slot,
)
from wildgrid.functions.sql import assign, double
from wildgrid.operators.balance import find_skewed_keys, fits_broadcast, salted_join
from wildgrid.operators.polygons import ZoneIndex
from wildgrid.sources.scratch import materialise

PIXEL_KEY = ["pixel_col", "pixel_row"]

# Bounding box as (west, south, east, north).
Box = tuple[float, float, float, float]


class Grid(NamedTuple):
    """Blocks of layers on the same raster grid, with a mapping from layer to output column."""

    layers: DataFrame
    columns: Mapping[str, str]
    frame: RasterGrid


class MisalignedLayersError(ValueError):
    """Raised when layers that must share a raster grid have different grids."""


def require_aligned(frames: Mapping[str, RasterGrid]) -> None:
    """Raise ``MisalignedLayersError`` if any layer's grid differs from the first layer's."""
    (first_layer, expected), *other_layers = frames.items()
    for layer, frame in other_layers:
        if frame != expected:
            raise MisalignedLayersError(
                f"{layer} has {frame}, but {first_layer} has {expected}."
            )


def _select_with_pixel_coordinates(
    blocks: DataFrame, keys: Sequence[str], *value_exprs: str
) -> DataFrame:
    col, row = slot_to_pixel("slot")
    return blocks.selectExpr(
        *keys, f"{col} AS pixel_col", f"{row} AS pixel_row", *value_exprs
    )


def unpack(
    blocks: DataFrame, array_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Explode the array columns to one row per pixel, skipping pixels null in the first array."""
    first_array, *other_arrays = array_cols
    # An inner explode would add a filter for empty arrays that computes the array a second time.
    explode_expr = f"posexplode_outer({first_array}) AS (slot, {first_array})"
    pixels = blocks.selectExpr(*keys, *BLOCK_KEY, *other_arrays, explode_expr).filter(
        f"{first_array} IS NOT NULL"
    )
    return _select_with_pixel_coordinates(
        pixels, keys, first_array, *(f"{name}[slot] AS {name}" for name in other_arrays)
    )


def unpack_masked(
    blocks: DataFrame, array_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Explode the array columns to one row per pixel selected by the block's ``mask``."""
    pixels = assign(blocks, slot=f"explode({ALL_SLOTS})").filter(is_masked_in("slot"))
    return _select_with_pixel_coordinates(
        pixels, keys, *(f"{name}[slot] AS {name}" for name in array_cols)
    )


def pixel_rows(
    blocks: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode a single raster to one row per pixel, with its value in ``value_col``."""
    return unpack(blocks.withColumnRenamed("pixels", value_col), [value_col], keys)


def pack(
    pixels: DataFrame, value_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Invert ``unpack``: build one array per value column and block, null for missing pixels."""
    entry = f"struct({pixel_to_slot(*PIXEL_KEY)} AS slot, struct({', '.join(value_cols)}) AS pixel)"
    slots = f"map_from_arrays({ALL_SLOTS}, {ALL_SLOTS})"
    padded = f"map_values(map_zip_with({slots}, map_from_entries(entries), (k, s, pixel) -> pixel))"
    blocks = (
        assign(
            pixels,
            block_col=pixel_to_block("pixel_col"),
            block_row=pixel_to_block("pixel_row"),
        )
        .groupBy(*keys, *BLOCK_KEY)
        .agg(F.expr(f"sort_array(collect_list({entry})) AS entries"))
    )
    dense = assign(
        blocks, dense=f"if(size(entries) = {BLOCK_PIXELS}, entries.pixel, {padded})"
    )
    return dense.select(*keys, *BLOCK_KEY, *(f"dense.{name}" for name in value_cols))


def as_layer(blocks: DataFrame, layer: str) -> DataFrame:
    """Convert a single raster's blocks to the multi-layer table schema."""
    return blocks.select(F.lit(layer).alias("layer"), *BLOCK_KEY, "pixels")


def select_blocks_at(blocks: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter blocks to the given positions, to avoid shuffling or processing the rest.

    The semi join runs after the scan; to reduce I/O, read only the blocks near an ``Area`` first.
    """
    return blocks.join(positions, BLOCK_KEY, "left_semi")


def stack(
    layers: DataFrame, columns: Mapping[str, str], keys: Sequence[str] = BLOCK_KEY
) -> DataFrame:
    """Pivot the named layers to one array column each, null where a layer lacks the block.

    ``keys`` may extend the block key with columns that distinguish replicas, such as a salt.
    """
    selected_layers = layers.filter(F.col("layer").isin(*columns))
    if len(columns) == 1:
        return selected_layers.select(*keys, F.col("pixels").alias(*columns.values()))
    return (
        selected_layers.repartition(*keys)
        .groupBy(*keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(layer, pixels))) AS by_layer")
        )
        .selectExpr(
            *keys,
            *(f"by_layer['{layer}'] AS {name}" for layer, name in columns.items()),
        )
    )


def sample(points: DataFrame, x: str, y: str, grids: Sequence[Grid]) -> DataFrame:
    """Add each layer's value at the pixel containing each point, or NODATA (-9999).

    Points are counted per block first, so that skewed blocks can be salted across tasks.
    ``points`` should be materialised, as it is read twice and a retried task must see its rows in
    the same order.

    Blocks are stacked and joined on the same keys, so their pixels are shuffled only once.
    A layer that is already partitioned by block, such as a mosaic, is not shuffled unless a block
    is skewed.
    """
    frames = [grid.frame for grid in grids]
    block_key_exprs = [
        (pixel_to_block(f.col_at(x)), pixel_to_block(f.row_at(y))) for f in frames
    ]
    stack_args = ", ".join(f"{col}, {row}" for col, row in block_key_exprs)
    point_blocks = points.selectExpr(
        f"stack({len(grids)}, {stack_args}) AS (block_col, block_row)"
    )
    point_counts = materialise(point_blocks.groupBy(*BLOCK_KEY).count())
    block_id = position_id(*BLOCK_KEY)
    positions = point_counts.select(*BLOCK_KEY)
    skewed_keys = find_skewed_keys(point_counts.selectExpr(block_id, "count"))
    sampled = assign(points, dice="xxhash64(monotonically_increasing_id())")
    for (layers, columns, frame), (col, row) in zip(grids, block_key_exprs):
        # Only a broadcast join can drop blocks that contain no points before the shuffle.
        candidate_blocks = (
            select_blocks_at(layers, positions) if fits_broadcast(positions) else layers
        )
        keyed_points = assign(sampled, block_col=col, block_row=row)
        joined = salted_join(
            keyed_points,
            candidate_blocks,
            block_id,
            skewed_keys,
            "dice",
            "left",
            on=BLOCK_KEY,
            gather=lambda blocks, keys: stack(blocks, columns, keys),
        )
        slot = pixel_to_slot(frame.col_at(x), frame.row_at(y))
        value_exprs = (
            f"{or_nodata(f'{name}[{slot}]')} AS {name}" for name in columns.values()
        )
        sampled = joined.selectExpr(*sampled.columns, *value_exprs)
    return sampled.drop("dice")


def bounding_box(polygons: DataFrame, x: str = "x", y: str = "y") -> Box:
    """Return the bounding box of all vertices in the ``rings`` column."""
    vertices = polygons.selectExpr("inline(flatten(rings))")
    bounds = vertices.selectExpr(
        f"min({x})", f"min({y})", f"max({x})", f"max({y})"
    ).first()
    if None in tuple(bounds):
        raise ValueError("The region has no polygons.")
    return tuple(bounds)


@dataclass(frozen=True)
class Cutline:
    """A region's indexed polygons and bounding box, used to clip rasters on a given grid."""

    frame: RasterGrid
    zones: ZoneIndex
    box: Box

    def clip(self, blocks: DataFrame) -> DataFrame:
        """Crop blocks to the bounding box; pixels missing or outside the region become NODATA."""
        west, south, east, north = self.box
        x0 = self.frame.x0
        y0 = self.frame.y0
        res = self.frame.res
        col_range = math.ceil((west - x0) / res - 0.5), math.floor(
            (east - x0) / res - 0.5
        )
        row_range = math.ceil((y0 - north) / res - 0.5), math.floor(
            (y0 - south) / res - 0.5
        )

        def is_in_bounds(col: str, row: str, pixels_per_unit: int) -> str:
            return " AND ".join(
                f"{axis} >= {first // pixels_per_unit} AND {axis} <= {last // pixels_per_unit}"
                for axis, (first, last) in ((col, col_range), (row, row_range))
            )

        clip_expr = f"""
            if(mask = array_repeat(-1L, {MASK_WORDS}),
               transform(pixels, value -> {or_nodata("value")}),
               transform(pixels, (value, slot) -> CASE
                   WHEN {is_masked_in("slot")} THEN {or_nodata("value")}
                   WHEN {is_in_bounds(*slot_to_pixel("slot"), 1)} THEN {double(NODATA)}
               END))"""
        masked = self.zones.mask_any(
            blocks.filter(is_in_bounds(*BLOCK_KEY, BLOCK_SIDE)), self.frame
        )
        return assign(masked, pixels=clip_expr).drop("mask")


def value_statistics(layers: DataFrame) -> DataFrame:
    """Compute each layer's pixel counts and the range, mean and extent of its valid pixels."""
    value, col, row = (
        F.expr(f"if({is_valid('value')}, {expr}, NULL)")
        for expr in ("value", *slot_to_pixel("slot"))
    )
    return (
        layers.selectExpr(
            "layer", *BLOCK_KEY, "posexplode_outer(pixels) AS (slot, value)"
        )
        .groupBy("layer")
        .agg(
            F.count("*").alias("pixel_count"),
            F.count(value).alias("valid_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.min(col).alias("first_col"),
            F.max(col).alias("last_col"),
            F.min(row).alias("first_row"),
            F.max(row).alias("last_row"),
        )
    )
