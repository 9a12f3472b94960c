"""Slope and aspect from an elevation raster, using Horn's (1981) weighted 3 x 3 differences."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wildgrid.functions.pixels import (
    BLOCK_KEY,
    BLOCK_SIDE,
    NODATA,
    TILE_KEY,
    TILE_SIDE,
    pixel_arrays,
    pixel_matrix,
    pixel_to_tile,
)
from wildgrid.functions.sql import assign
from wildgrid.operators.balance import repartition_for_parallelism

FLAT_ASPECT = -1.0
# Gradients smaller than this are treated as floating-point noise on flat terrain.
MIN_RISE = 1e-9

SCHEMA = "block_col int, block_row int, slope array<double>, aspect array<double>"
# Maps a block offset along one axis (previous, current, next) to the source and destination
# slices used to pad a block with a one-pixel halo.
HALO_SLICES = {
    -1: (slice(-1, None), slice(0, 1)),
    0: (slice(None), slice(1, -1)),
    1: (slice(0, 1), slice(-1, None)),
}


def slope_and_aspect(elevation: DataFrame, res: float) -> DataFrame:
    """Compute ``slope`` and ``aspect`` in degrees for each elevation block.

    The aspect is the direction of steepest descent, clockwise from north, and -1 on flat terrain.
    Both are NODATA (-9999) where the pixel or any of its eight neighbours is missing. Blocks are
    shuffled once, by tile; those on a tile's edge are replicated to the adjacent tiles.
    """
    for tile, block in zip(TILE_KEY, BLOCK_KEY):
        first, last = (
            pixel_to_tile(f"({block} + {offset}) * {BLOCK_SIDE}") for offset in (-1, 1)
        )
        elevation = assign(elevation, **{tile: f"explode(sequence({first}, {last}))"})
    tiles = repartition_for_parallelism(
        elevation.select(*TILE_KEY, *BLOCK_KEY, "pixels"), *TILE_KEY
    ).groupBy(*TILE_KEY)
    return tiles.applyInArrow(
        lambda blocks: _compute_tile_slope_aspect(blocks, res), SCHEMA
    )


def _compute_tile_slope_aspect(blocks: pa.Table, res: float) -> pa.Table:
    cols, rows, tile_col, tile_row = (
        blocks[key].to_numpy() for key in (*BLOCK_KEY, *TILE_KEY)
    )
    blocks_per_side = TILE_SIDE // BLOCK_SIDE
    local_col = cols - tile_col * blocks_per_side + 1
    local_row = rows - tile_row * blocks_per_side + 1
    in_tile = (cols // blocks_per_side == tile_col) & (
        rows // blocks_per_side == tile_row
    )

    elevations = pixel_matrix(blocks["pixels"].combine_chunks()).reshape(
        -1, BLOCK_SIDE, BLOCK_SIDE
    )
    nan_block = np.full_like(elevations[:1], np.nan)
    elevations = np.concatenate(
        [np.where(elevations == NODATA, np.nan, elevations), nan_block]
    )
    block_lookup = np.full((blocks_per_side + 2, blocks_per_side + 2), len(cols))
    block_lookup[local_row, local_col] = np.arange(len(cols))

    padded = np.empty((in_tile.sum(), BLOCK_SIDE + 2, BLOCK_SIDE + 2))
    for row_offset, col_offset in product(HALO_SLICES, repeat=2):
        (src_rows, dst_rows), (src_cols, dst_cols) = (
            HALO_SLICES[row_offset],
            HALO_SLICES[col_offset],
        )
        neighbours = block_lookup[
            local_row[in_tile] + row_offset, local_col[in_tile] + col_offset
        ]
        padded[:, dst_rows, dst_cols] = elevations[neighbours, src_rows, src_cols]

    slope, aspect = map(pixel_arrays, _horn_slope_aspect(padded, res))
    return pa.table(
        [cols[in_tile], rows[in_tile], slope, aspect], [*BLOCK_KEY, "slope", "aspect"]
    )


def _horn_slope_aspect(padded: np.ndarray, res: float) -> tuple[np.ndarray, np.ndarray]:
    col_sums = padded[:, :-2] + 2 * padded[:, 1:-1] + padded[:, 2:]
    row_sums = padded[..., :-2] + 2 * padded[..., 1:-1] + padded[..., 2:]
    gradients = np.array(
        [col_sums[..., 2:] - col_sums[..., :-2], row_sums[:, :-2] - row_sums[:, 2:]]
    )
    gradients /= 8 * res
    dz_dx, dz_dy = np.where(np.abs(gradients) < MIN_RISE, 0, gradients)

    slope = np.degrees(np.arctan(np.hypot(dz_dx, dz_dy)))
    aspect = np.where(
        slope == 0, FLAT_ASPECT, (180 + np.degrees(np.arctan2(dz_dx, dz_dy))) % 360
    )
    has_nodata = np.isnan(slope + padded[:, 1:-1, 1:-1])
    return np.where(has_nodata, NODATA, slope), np.where(has_nodata, NODATA, aspect)
