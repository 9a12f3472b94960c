"""Point-in-polygon and pixel-in-polygon tests implemented as equi-joins on lattice cells.

Polygons are split into cells once. Interior cells need no containment test. Boundary cells store
their local edges plus synthetic edges representing all edges further east, so ray casting within
a cell gives exactly the same result as ray casting against the whole polygon.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wildgrid.functions.geometry import CELL, SpatialGrid
from wildgrid.functions.pixels import (
    BLOCK_KEY,
    BLOCK_SIDE,
    RasterGrid,
    mask_arrays,
    slot_to_pixel,
)
from wildgrid.functions.sql import assign
from wildgrid.operators.balance import adaptive_skew_join
from wildgrid.sources.scratch import materialise

POINT_LATTICE = SpatialGrid(4000.0)
BLOCKS_PER_CELL = 8
# Well above coordinate rounding error, so each edge is assigned to every cell it touches.
EDGE_MARGIN_M = 0.001
# An edge is packed as four doubles.
EDGE_BYTES = 32
TESTS_PER_BATCH = 1 << 18
# Indexes up to this size are broadcast to Python workers; larger ones are joined to the points.
MAX_BROADCAST_BYTES = 32 << 20
LOCATION_KEY = ["place_x", "place_y"]


def block_lattice(raster_grid: RasterGrid) -> SpatialGrid:
    """Return a lattice whose cells are aligned to the raster's block boundaries."""
    return SpatialGrid(
        BLOCKS_PER_CELL * BLOCK_SIDE * raster_grid.res, raster_grid.x0, raster_grid.y0
    )


@dataclass(frozen=True)
class ZoneIndex:
    """Spatial index of zones by lattice cell. A zone is the union of polygons with the same keys.

    Containment follows the even-odd rule and includes the boundary. ``pieces`` has one row per
    polygon and intersecting cell, holding the cell, the keys as ``zone``, and the cell's packed
    edges as ``piece``. An empty ``piece`` means the polygon fully covers the cell.
    """

    pieces: DataFrame
    lattice: SpatialGrid
    worker_copy: Broadcast | None = None

    def broadcast_if_small(self, max_bytes: int = MAX_BROADCAST_BYTES) -> "ZoneIndex":
        """Broadcast the index if it fits in ``max_bytes``, to avoid joining edges to each point."""
        (size_bytes,) = self.pieces.selectExpr(
            "sum(32 + length(to_json(zone)) + length(piece))"
        ).first()
        if size_bytes is None or size_bytes > max_bytes:
            return self
        table = self.pieces.toArrow().sort_by([(axis, "ascending") for axis in CELL])
        piece_cell_ids = _encode_cell_ids(*(table[axis].to_numpy() for axis in CELL))
        cell_ids, starts = np.unique(piece_cell_ids, return_index=True)
        offsets = np.append(starts, len(table)).astype(np.int32)
        zones = pa.ListArray.from_arrays(offsets, table["zone"].combine_chunks())
        pieces = pa.ListArray.from_arrays(offsets, table["piece"].combine_chunks())
        sc = self.pieces.sparkSession.sparkContext
        return replace(self, worker_copy=sc.broadcast((cell_ids, zones, pieces)))

    def tag(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Return one row per point and containing zone; unmatched points get null zone keys."""
        located = self.locate(points, x, y, "found")
        return located.selectExpr(
            *points.columns, "inline_outer(array_distinct(found))"
        )

    def locate(self, points: DataFrame, x: str, y: str, output_col: str) -> DataFrame:
        """Add an array column with the zone keys of each polygon that contains the point."""
        zones_type = ArrayType(self.pieces.schema["zone"].dataType)
        broadcast_index = self.worker_copy
        lattice = self.lattice

        def look_up(x: pa.Array, y: pa.Array) -> pa.Array:
            return _look_up_zones(x, y, lattice, *broadcast_index.value)

        if broadcast_index is not None:
            return points.withColumn(
                output_col, F.arrow_udf(look_up, zones_type)(F.expr(x), F.expr(y))
            )

        # Deduplicate locations so that edges are not copied for every point at a hot location.
        keyed_points = assign(points, place_x=x, place_y=y)
        locations = keyed_points.select(*LOCATION_KEY).dropna().distinct()
        candidates = F.collect_list(F.struct("zone", "piece")).alias("near")
        cells = self.pieces.groupBy(*CELL).agg(candidates)
        joined = adaptive_skew_join(
            self._with_cell(locations, *LOCATION_KEY), cells, CELL
        )
        zones_udf = F.arrow_udf(_containing_zones, zones_type)
        matches = joined.select(
            *LOCATION_KEY,
            zones_udf(*LOCATION_KEY, "near.zone", "near.piece").alias(output_col),
        )
        located = adaptive_skew_join(keyed_points, matches, LOCATION_KEY, "left")
        return located.select(
            *points.columns, F.coalesce(output_col, F.array()).alias(output_col)
        )

    def corner_blocks(self) -> DataFrame:
        """Return the first and last block of each indexed cell. Assumes a raster's block lattice."""
        blocks_per_side = BLOCKS_PER_CELL
        first_block = f"cell_x * {blocks_per_side}, (-1 - cell_y) * {blocks_per_side}"
        last_block = (
            f"(cell_x + 1) * {blocks_per_side} - 1, -cell_y * {blocks_per_side} - 1"
        )
        return self.pieces.selectExpr(
            f"stack(2, {first_block}, {last_block}) AS (block_col, block_row)"
        )

    def mask_each(self, blocks: DataFrame, raster_grid: RasterGrid) -> DataFrame:
        """Return one row per block and candidate zone, with a ``mask`` of the pixels in that zone."""
        masked = self._mask(blocks, raster_grid, ["zone"], "inner")
        return masked.select(*blocks.columns, "zone.*", "mask")

    def mask_any(self, blocks: DataFrame, raster_grid: RasterGrid) -> DataFrame:
        """Return one row per block, with a ``mask`` of the pixels whose centres lie in any zone."""
        return self._mask(blocks, raster_grid, [], "left").select(
            *blocks.columns, "mask"
        )

    def _mask(
        self,
        blocks: DataFrame,
        raster_grid: RasterGrid,
        group_cols: Sequence[str],
        how: str,
    ) -> DataFrame:
        if self.lattice != block_lattice(raster_grid):
            raise ValueError(
                "The zones were not indexed on this raster's block lattice."
            )
        col, row = slot_to_pixel("0")
        keyed_blocks = self._with_cell(
            blocks, raster_grid.centre_x(col), raster_grid.centre_y(row)
        )
        cells = self.pieces.groupBy(*CELL, *group_cols).agg(
            F.collect_set("piece").alias("pieces")
        )
        return _with_mask(keyed_blocks.join(cells, CELL, how), raster_grid)

    def _with_cell(self, df: DataFrame, x: str, y: str) -> DataFrame:
        return assign(df, cell_x=self.lattice.cell_x(x), cell_y=self.lattice.cell_y(y))


def index_zones(
    polygons: DataFrame, keys: Sequence[str], lattice: SpatialGrid = POINT_LATTICE
) -> ZoneIndex:
    """Build a spatial index on ``rings``, treating polygons with the same keys as one zone."""

    def split_polygons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for zone, rings in zip(batch["zone"], batch["rings"]):
                if len(edges := _ring_edges(rings.values)):
                    cells = _split_into_cells(edges, lattice)
                    yield pa.record_batch(
                        {"zone": pa.repeat(zone, len(cells["piece"])), **cells}
                    )

    zone_polygons = polygons.select(F.struct(*keys).alias("zone"), "rings")
    schema = f"{zone_polygons.schema[:1].toDDL()}, cell_x bigint, cell_y bigint, piece binary"
    return ZoneIndex(
        materialise(zone_polygons.mapInArrow(split_polygons, schema)), lattice
    )


def _ring_edges(rings: pa.ListArray) -> np.ndarray:
    """Return one ``(x1, y1, x2, y2)`` row per edge of the given closed rings."""
    vertices = np.column_stack([rings.flatten().field(axis) for axis in "xy"])
    ring_idx = np.repeat(np.arange(len(rings)), rings.value_lengths())
    return np.hstack([vertices[:-1], vertices[1:]])[ring_idx[:-1] == ring_idx[1:]]


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive integer ranges into parallel arrays of range indices and values."""
    sizes = ends - starts + 1
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends + 1 - sizes.cumsum())[range_idx]


def _split_into_cells(edges: np.ndarray, lattice: SpatialGrid) -> dict[str, pa.Array]:
    """Return the cells a polygon intersects, each with the ``piece`` used for containment tests.

    A ray crosses an edge east of the cell if exactly one endpoint is above the ray. Along a chain
    of such edges, shared endpoints cancel out. This leaves the parity of the endpoints above the
    cell row, which is constant across the cell, and the endpoints where a chain meets one of the
    cell's local edges. Each is encoded as a synthetic vertical edge east of the cell.
    """

    def to_col(x: np.ndarray) -> np.ndarray:
        return np.floor((x - lattice.x0) / lattice.size).astype(np.int64)

    def to_row(y: np.ndarray) -> np.ndarray:
        return np.floor((y - lattice.y0) / lattice.size).astype(np.int64)

    # Expand each edge to one entry per cell row, with the range of columns it spans in that row.
    ys = edges[:, 1::2]
    edge_idx, rows = _expand_ranges(
        to_row(ys.min(1) - EDGE_MARGIN_M), to_row(ys.max(1) + EDGE_MARGIN_M)
    )
    xs = edges[edge_idx, 0::2]
    ys = edges[edge_idx, 1::2]
    row_bottom = lattice.y0 + rows[:, None] * lattice.size
    inverse_slope = np.diff(xs) / np.where(np.diff(ys) == 0, np.inf, np.diff(ys))
    clipped_ys = ys.clip(
        row_bottom - EDGE_MARGIN_M, row_bottom + lattice.size + EDGE_MARGIN_M
    )
    clipped_xs = xs + (clipped_ys - ys) * inverse_slope
    first_col = to_col(clipped_xs.min(1) - EDGE_MARGIN_M)
    last_col = to_col(clipped_xs.max(1) + EDGE_MARGIN_M)

    # Cells are numbered in row-major order within the polygon's bounding box.
    min_col = first_col.min()
    min_row = rows.min()
    width = last_col.max() - first_col.min() + 1
    row_offset = (rows - min_row) * width - min_col
    crosses_top = np.not_equal(*(to_row(ys).T > rows))
    odd_parity_cells = np.flatnonzero(
        np.bincount((row_offset + first_col)[crosses_top]).cumsum() % 2
    )

    # Expand edges per cell, then add a synthetic edge per chain end and odd-parity boundary cell.
    span_idx, cols = _expand_ranges(first_col, last_col)
    boundary_cells = row_offset[span_idx] + cols
    chain_idx, end_idx = np.nonzero(
        (to_row(ys[span_idx]) == rows[span_idx, None])
        & (to_col(xs[span_idx]) > cols[:, None])
    )
    odd_boundary_cells = np.intersect1d(boundary_cells, odd_parity_cells)
    synthetic_edge_cells = np.concatenate(
        [boundary_cells[chain_idx], odd_boundary_cells]
    )
    east_x = lattice.x0 + (synthetic_edge_cells % width + min_col + 2) * lattice.size
    bottom_y = lattice.y0 + (synthetic_edge_cells // width + min_row - 1) * lattice.size
    top_y = np.concatenate(
        [
            ys[span_idx[chain_idx], end_idx],
            bottom_y[len(chain_idx) :] + 3 * lattice.size,
        ]
    )
    synthetic_edges = np.column_stack([east_x, bottom_y, east_x, top_y])

    edge_cells = np.concatenate([boundary_cells, synthetic_edge_cells])
    order = edge_cells.argsort(kind="stable")
    packed = np.vstack([edges[edge_idx[span_idx]], synthetic_edges])[order].tobytes()
    cells = np.union1d(boundary_cells, odd_parity_cells)
    offsets = [
        0,
        *(np.searchsorted(edge_cells[order], cells, "right") * EDGE_BYTES).tolist(),
    ]
    return {
        "cell_x": pa.array(cells % width + min_col),
        "cell_y": pa.array(cells // width + min_row),
        "piece": pa.array(
            [packed[start:stop] for start, stop in zip(offsets, offsets[1:])]
        ),
    }


def _test_containment(
    pieces: pa.ListArray, xs: np.ndarray, ys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Test each row's grid of points, ``xs`` by ``ys``, against each of that row's pieces.

    Returns each piece's row index and boolean containment mask.
    """
    row_idx = np.repeat(np.arange(len(pieces)), pieces.value_lengths().fill_null(0))
    packed = pieces.flatten().cast(pa.large_binary())
    _, offset_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[packed.offset :][: len(packed) + 1]
    edge_counts = np.diff(offsets) // EDGE_BYTES
    edges = np.frombuffer((data_buffer or b"")[offsets[0] : offsets[-1]]).reshape(-1, 4)
    min_y, max_y = (
        np.repeat(bound[row_idx], edge_counts)
        for bound in (ys.min(axis=1), ys.max(axis=1))
    )
    y1, y2 = edges[:, 1], edges[:, 3]
    candidate_idx = np.flatnonzero(
        ((y1 <= max_y) | (y2 <= max_y)) & ((y1 >= min_y) | (y2 >= min_y))
    )
    piece_idx = np.searchsorted(edge_counts.cumsum(), candidate_idx, "right")

    odd_parity = np.zeros((len(packed), ys.shape[1], xs.shape[1]), bool)
    known_inside = odd_parity | (edge_counts == 0)[:, None, None]
    batch_size = TESTS_PER_BATCH // (ys.shape[1] * xs.shape[1])
    for start in range(0, len(candidate_idx), batch_size):
        batch_piece_idx = piece_idx[start : start + batch_size]
        x = xs[row_idx[batch_piece_idx], None, :]
        y = ys[row_idx[batch_piece_idx], :, None]
        x1, y1, x2, y2 = edges[candidate_idx[start : start + batch_size]].T[
            :, :, None, None
        ]
        orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on_edge = (
            (orientation == 0) & ((x1 - x) * (x2 - x) <= 0) & ((y1 - y) * (y2 - y) <= 0)
        )
        crosses_ray = ((y1 > y) != (y2 > y)) & ((orientation > 0) == (y2 > y1))
        unique_piece_idx, group_starts = np.unique(batch_piece_idx, return_index=True)
        known_inside[unique_piece_idx] |= np.logical_or.reduceat(on_edge, group_starts)
        odd_parity[unique_piece_idx] ^= np.logical_xor.reduceat(
            crosses_ray, group_starts
        )
    return row_idx, known_inside | odd_parity


def _containing_zones(
    x: pa.Array, y: pa.Array, zones: pa.Array, pieces: pa.Array
) -> pa.Array:
    """Filter each point's candidate zones to those whose piece contains the point."""
    xs, ys = (axis.to_numpy(zero_copy_only=False)[:, None] for axis in (x, y))
    row_idx, inside = _test_containment(pieces, xs, ys)
    offsets = np.searchsorted(row_idx[inside.ravel()], np.arange(len(x) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, zones.flatten().filter(inside.ravel()))


def _encode_cell_ids(cell_x: np.ndarray, cell_y: np.ndarray) -> np.ndarray:
    return cell_x * 2.0**26 + cell_y


def _look_up_zones(
    x: pa.Array,
    y: pa.Array,
    lattice: SpatialGrid,
    cell_ids: np.ndarray,
    zones: pa.Array,
    pieces: pa.Array,
) -> pa.Array:
    """Run ``_containing_zones`` against the broadcast index, once per distinct location."""
    xs, ys = (axis.to_numpy(zero_copy_only=False) for axis in (x, y))
    _, unique_idx, inverse_idx = np.unique(
        xs + 1j * ys, return_index=True, return_inverse=True
    )
    point_cell_ids = _encode_cell_ids(
        np.floor((xs[unique_idx] - lattice.x0) / lattice.size),
        np.floor((ys[unique_idx] - lattice.y0) / lattice.size),
    )
    positions = np.searchsorted(cell_ids, point_cell_ids).clip(max=len(cell_ids) - 1)
    row_idx = pa.array(positions, mask=cell_ids[positions] != point_cell_ids)
    matches = _containing_zones(
        x.take(unique_idx),
        y.take(unique_idx),
        zones.take(row_idx),
        pieces.take(row_idx),
    )
    return matches.take(inverse_idx)


def _with_mask(blocks: DataFrame, raster_grid: RasterGrid) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_masks(
        pieces: pa.Array, block_col: pa.Array, block_row: pa.Array
    ) -> pa.Array:
        cols, rows = (
            key.to_numpy()[:, None] * BLOCK_SIDE + np.arange(BLOCK_SIDE) + 0.5
            for key in (block_col, block_row)
        )
        row_idx, inside = _test_containment(
            pieces,
            raster_grid.x0 + cols * raster_grid.res,
            raster_grid.y0 - rows * raster_grid.res,
        )
        masks = np.zeros((len(pieces), BLOCK_SIDE, BLOCK_SIDE), bool)
        block_idx, group_starts = np.unique(row_idx, return_index=True)
        masks[block_idx] = np.logical_or.reduceat(inside, group_starts)
        return mask_arrays(masks)

    # Keep the mask non-nullable, or a filter on it would rerun the UDF in a second Python worker.
    return blocks.withColumn(
        "mask", F.coalesce(compute_masks("pieces", *BLOCK_KEY), F.array())
    )
