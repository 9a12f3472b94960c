"""The raster data model: grids, blocks of 16 x 16 pixels, and NoData values.

A raster is a table of ``(block_col, block_row, pixels)`` rows, with the pixels in a row-major
array. Jobs shuffle and join whole blocks and unpack them only in the final step. Source rasters
encode missing values as null, NaN or -9999. Derived rasters use only -9999 for missing values,
and null for the pixels of a block that fall outside the layer's extent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wildgrid.functions.sql import double

NODATA = -9999.0

BLOCK_BITS = 4
BLOCK_SIDE = 1 << BLOCK_BITS
BLOCK_PIXELS = BLOCK_SIDE * BLOCK_SIDE
BLOCK_KEY = ["block_col", "block_row"]
BLOCK_SCHEMA = "block_col int, block_row int, pixels array<double>"
NODATA_BLOCK = f"array_repeat({double(NODATA)}, {BLOCK_PIXELS})"
ALL_SLOTS = f"sequence(0, {BLOCK_PIXELS - 1})"

# The ``mask`` column is a block's selection bitmask: one bit per pixel, in 64-bit words.
MASK_WORDS = BLOCK_PIXELS // 64

# Neighbourhood operations work on tiles of 1024 x 1024 pixels: at most 8 MB per layer.
TILE_BITS = 10
TILE_SIDE = 1 << TILE_BITS
TILE_KEY = ["tile_col", "tile_row"]

# Kernels process this many blocks per batch, which limits each working array to 256 kB.
BLOCKS_PER_BATCH = 128


@dataclass(frozen=True)
class RasterGrid:
    """A raster's georeferencing: CRS, upper-left corner, resolution and size in pixels."""

    crs: str | None
    x0: float
    y0: float
    res: float
    width: int
    height: int

    @property
    def right(self) -> float:
        return self.x0 + self.width * self.res

    @property
    def bottom(self) -> float:
        return self.y0 - self.height * self.res

    def col_at(self, x: str) -> str:
        return f"floor((({x}) - {double(self.x0)}) / {double(self.res)})"

    def row_at(self, y: str) -> str:
        return f"floor(({double(self.y0)} - ({y})) / {double(self.res)})"

    def centre_x(self, col: str) -> str:
        return f"({double(self.x0)} + ({col} + 0.5D) * {double(self.res)})"

    def centre_y(self, row: str) -> str:
        return f"({double(self.y0)} - ({row} + 0.5D) * {double(self.res)})"

    def has_pixel(self, col: str, row: str) -> str:
        return f"({col} >= 0 AND {col} < {self.width} AND {row} >= 0 AND {row} < {self.height})"

    def has_point(self, x: str, y: str) -> str:
        return (
            f"({x} BETWEEN {double(self.x0)} AND {double(self.right)}"
            f" AND {y} BETWEEN {double(self.bottom)} AND {double(self.y0)})"
        )


def or_nodata(value: str) -> str:
    """Replace a null or NaN pixel value with -9999."""
    return f"nanvl(coalesce({value}, {double(NODATA)}), {double(NODATA)})"


def is_valid(value: str) -> str:
    """Check that a pixel value is not null, NaN or -9999."""
    return f"({or_nodata(value)} != {double(NODATA)})"


def nodata_to_null(value: str) -> str:
    """Convert any missing pixel value to null so that aggregates skip it."""
    return f"if({is_valid(value)}, {value}, NULL)"


def pixel_to_block(pixel: str) -> str:
    """Return the block column or row that contains a pixel column or row."""
    return f"int(shiftright({pixel}, {BLOCK_BITS}))"


def position_id(col: str, row: str) -> str:
    """Pack a block or cell position into one bigint; a null position maps to a sentinel value."""
    return f"coalesce(shiftleft(bigint({col}), 32) + {row}, {2**62}L)"


def pixel_to_tile(pixel: str) -> str:
    """Return the tile column or row that contains a pixel column or row."""
    return f"int(shiftright({pixel}, {TILE_BITS}))"


def block_to_tile() -> dict[str, str]:
    """Return the ``tile_col`` and ``tile_row`` expressions for the current row's block."""
    return {
        tile: pixel_to_tile(f"{block} * {BLOCK_SIDE}")
        for tile, block in zip(TILE_KEY, BLOCK_KEY)
    }


def pixel_to_slot(col: str, row: str) -> str:
    """Return a pixel's slot, its zero-based index in the block's array."""
    return f"int((({row}) & {BLOCK_SIDE - 1}) * {BLOCK_SIDE} + (({col}) & {BLOCK_SIDE - 1}))"


def slot_to_pixel(slot: str) -> tuple[str, str]:
    """Return ``(pixel_col, pixel_row)`` for a slot in the current row's block."""
    return (
        f"(block_col * {BLOCK_SIDE} + ({slot} & {BLOCK_SIDE - 1}))",
        f"(block_row * {BLOCK_SIDE} + shiftright({slot}, {BLOCK_BITS}))",
    )


def is_masked_in(slot: str) -> str:
    """Check whether a slot's bit is set in the current row's ``mask``."""
    return f"(getbit(mask[shiftright({slot}, 6)], {slot} & 63) = 1)"


def collect_mask(slot: str) -> str:
    """Aggregate a group's slots into a ``mask`` bitmask."""
    bit = f"shiftleft(1L, {slot} & 63)"
    words = (
        f"bit_or(if(shiftright({slot}, 6) = {word}, {bit}, 0L))"
        for word in range(MASK_WORDS)
    )
    return f"array({', '.join(words)})"


def iter_block_batches(block_count: int) -> Iterator[slice]:
    """Yield consecutive slices of size ``BLOCKS_PER_BATCH`` that cover ``block_count`` blocks."""
    for start in range(0, block_count, BLOCKS_PER_BATCH):
        yield slice(start, start + BLOCKS_PER_BATCH)


def mask_arrays(selected: np.ndarray) -> pa.ListArray:
    """Pack the per-pixel flags of consecutive blocks into an Arrow array of bitmasks."""
    words = np.packbits(selected.ravel(), bitorder="little").view("<i8")
    return pa.ListArray.from_arrays(
        np.arange(0, len(words) + 1, MASK_WORDS, np.int32), words
    )


def pixel_matrix(blocks: pa.ListArray) -> np.ndarray:
    """Convert Arrow pixel arrays to a matrix with one row per block; null becomes NaN."""
    return blocks.flatten().to_numpy(zero_copy_only=False).reshape(-1, BLOCK_PIXELS)


def pixel_arrays(values: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Convert consecutive blocks' values to Arrow pixel arrays, null where ``missing`` is set."""
    offsets = np.arange(0, values.size + 1, BLOCK_PIXELS, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), mask=missing))
