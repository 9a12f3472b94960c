"""Right-of-way corridors: 100 m buffers around routes, and spatial joins against them.

Containment uses the exact distance to the route's segments; only the stored footprint approximates
the round caps with straight edges. Routes are partitioned by grid cell first, so a long route is
spread across many tasks and joined only to nearby data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.geometry import (
    CELL,
    SEGMENT_ENDS,
    SpatialGrid,
    capsule_ring,
    line_length,
    line_segments,
    point_orientation,
    squared_distance,
    vertex_bounds,
)
from wildgrid.functions.pixels import (
    BLOCK_KEY,
    BLOCK_SIDE,
    ALL_SLOTS,
    NODATA,
    RasterGrid,
    is_masked_in,
    collect_mask,
    or_nodata,
    slot_to_pixel,
    position_id,
)
from wildgrid.functions.projection import project_vertices
from wildgrid.functions.sql import assign, double
from wildgrid.operators.balance import (
    find_skewed_keys,
    salted_join,
    adaptive_skew_join,
    repartition_for_parallelism,
)
from wildgrid.operators.rasters import unpack_masked
from wildgrid.operators.segments import assign_segments_to_cells, explode_segments
from wildgrid.sources.scratch import materialise

HALF_WIDTH_M = 100.0
# Pad the search distance so that rounding errors never drop a candidate cell.
SEARCH_MARGIN_M = HALF_WIDTH_M + 0.001

AREA_LATTICE = SpatialGrid(5000.0)
POINT_LATTICE = SpatialGrid(500.0)
# Every point in a cell is tested against every route there, so the salting threshold is low.
POINTS_PER_SALT_BUCKET = 2000

# Areas are integrated over horizontal slabs, each spanning at most this length of any outline.
SLAB_OUTLINE_M = 20.0
SCANLINES_PER_BATCH = 1024


def project_routes(routes_df: DataFrame) -> DataFrame:
    """Drop empty routes and project ``vertices`` to a ``line`` in metres."""
    non_empty_df = routes_df.filter("size(vertices) > 0")
    return assign(non_empty_df, line=project_vertices("vertices")).drop("vertices")


def _route_cells(lines_df: DataFrame, grid: SpatialGrid) -> DataFrame:
    return assign_segments_to_cells(
        explode_segments(lines_df, "line", ["route_id"]), grid, SEARCH_MARGIN_M
    )


def _group_segments_by_cell(route_cells_df: DataFrame) -> DataFrame:
    """Return one row per route and cell, with the route's distinct ``segments`` near that cell."""
    segments = F.collect_set(F.struct(*SEGMENT_ENDS)).alias("segments")
    return (
        repartition_for_parallelism(route_cells_df, "route_id", *CELL)
        .groupBy("route_id", *CELL)
        .agg(segments)
    )


def _is_in_corridor(x: str, y: str, segment: str | None = None) -> str:
    return f"{squared_distance(x, y, segment)} <= {double(HALF_WIDTH_M**2)}"


def build_corridors(lines_df: DataFrame) -> DataFrame:
    """Add each route's length, bounds, area and a footprint of one polygon per segment."""
    areas_df = (
        cell_areas(lines_df, AREA_LATTICE)
        .groupBy("route_id")
        .agg(F.sum("area_m2").alias("area"))
    )
    segments = line_segments("line")
    nonzero_segments = f"filter({segments}, s -> s.x1 != s.x2 OR s.y1 != s.y2)"
    footprint_segments = f"if(array_min(line) = array_max(line), slice({segments}, 1, 1), {nonzero_segments})"
    return assign(
        repartition_for_parallelism(lines_df, "route_id").join(
            areas_df, "route_id", "left"
        ),
        length_m=line_length("line"),
        **vertex_bounds("line", HALF_WIDTH_M),
        area_m2="area",
        footprint=f"transform({footprint_segments}, s -> array({capsule_ring('s', HALF_WIDTH_M)}))",
    ).drop("area")


def build_block_masks(lines_df: DataFrame, raster_grid: RasterGrid) -> DataFrame:
    """Build a ``mask`` of the pixels centred in the corridor for each route and raster block.

    Materialise the masks before joining them, or Spark estimates them to be as small as the routes.
    """
    cells_df = _route_cells(
        lines_df,
        SpatialGrid(BLOCK_SIDE * raster_grid.res, raster_grid.x0, raster_grid.y0),
    )
    blocks_df = assign(cells_df, block_col="int(cell_x)", block_row="int(-1 - cell_y)")
    col, row = slot_to_pixel("slot")
    return (
        assign(blocks_df, slot=f"explode({ALL_SLOTS})")
        .filter(raster_grid.has_pixel(col, row))
        .selectExpr(
            "*",
            f"stack(1, {raster_grid.centre_x(col)}, {raster_grid.centre_y(row)}) AS (x, y)",
        )
        .filter(_is_in_corridor("x", "y"))
        .groupBy("route_id", *BLOCK_KEY)
        .agg(F.expr(f"{collect_mask('slot')} AS mask"))
    )


def pixels_in_corridors(
    masks_df: DataFrame,
    blocks_df: DataFrame,
    array_columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the raster pixels selected by the masks from ``build_block_masks``, once per route."""
    joined_df = adaptive_skew_join(masks_df, blocks_df, BLOCK_KEY)
    return unpack_masked(joined_df, array_columns, ["route_id", *keys]).filter(
        f"{array_columns[0]} IS NOT NULL"
    )


def masked_windows(masks_df: DataFrame, layers_df: DataFrame) -> DataFrame:
    """Return blocks per route and layer, with missing and out-of-mask pixels set to NODATA (-9999)."""
    nodata = double(NODATA)
    masked_value = f"if({is_masked_in('slot')}, {or_nodata('value')}, {nodata})"
    joined_df = adaptive_skew_join(masks_df, layers_df, BLOCK_KEY)
    return assign(
        joined_df, pixels=f"transform(pixels, (value, slot) -> {masked_value})"
    ).selectExpr(
        "route_id",
        "layer",
        *BLOCK_KEY,
        "aggregate(mask, 0, (so_far, word) -> so_far + bit_count(word)) AS inside_count",
        f"size(array_remove(pixels, {nodata})) AS valid_count",
        "pixels",
    )


def points_in_corridors(
    lines_df: DataFrame, points_df: DataFrame, x: str, y: str
) -> DataFrame:
    """Return the points in each route's corridor with its ``route_id``, once per route.

    ``points_df`` should be materialised, as it is scanned a second time to find skewed cells.
    """
    keyed_df = assign(
        points_df, cell=position_id(POINT_LATTICE.cell_x(x), POINT_LATTICE.cell_y(y))
    )
    segments_df = assign(
        _group_segments_by_cell(_route_cells(lines_df, POINT_LATTICE)),
        cell=position_id(*CELL),
    )
    buckets_by_key = find_skewed_keys(
        keyed_df.groupBy("cell").count(), POINTS_PER_SALT_BUCKET
    )
    return (
        salted_join(
            keyed_df,
            materialise(segments_df),
            "cell",
            buckets_by_key,
            f"xxhash64({x}, {y})",
            "inner",
        )
        .filter(f"exists(segments, s -> {_is_in_corridor(x, y, 's')})")
        .select("route_id", *points_df.columns)
    )


def cell_areas(lines_df: DataFrame, grid: SpatialGrid) -> DataFrame:
    """Compute each corridor's ``area_m2`` in every grid cell less than 100 m from its route."""
    west = grid.left("cell_x")
    south = grid.bottom("cell_y")
    local_coords = f"x1 - {west}, y1 - {south}, x2 - {west}, y2 - {south}"
    nearby_df = (
        _route_cells(lines_df, grid)
        .selectExpr("route_id", *CELL, f"stack(1, {local_coords}) AS (x1, y1, x2, y2)")
        .filter(_is_near_square(double(grid.size)))
    )

    @F.arrow_udf("double")
    def compute_areas(segment_lists: pa.Array) -> pa.Array:
        coords = np.array(
            [field.to_numpy() for field in segment_lists.flatten().flatten()]
        )
        groups = np.split(coords, np.cumsum(segment_lists.value_lengths())[:-1], axis=1)
        return pa.array(
            [_covered_area(segments, grid.size) for segments in groups], pa.float64()
        )

    return _group_segments_by_cell(nearby_df).select(
        "route_id", *CELL, compute_areas("segments").alias("area_m2")
    )


def _is_near_square(side: str) -> str:
    """Build a SQL predicate for segments less than 100 m from the square (0, 0) to (side, side)."""
    corners = [(x, y) for x in ("0D", side) for y in ("0D", side)]
    orientations = ", ".join(point_orientation(x, y) for x, y in corners)
    intersects = f"""
        least({orientations}) <= 0 AND greatest({orientations}) >= 0
        AND least(greatest(x1, x2), greatest(y1, y2)) >= 0
        AND greatest(least(x1, x2), least(y1, y2)) <= {side}"""
    endpoint_sq_distances = (
        " + ".join(
            f"pow(greatest(-{axis}{end}, {axis}{end} - {side}, 0D), 2)" for axis in "xy"
        )
        for end in (1, 2)
    )
    sq_distances = ", ".join(
        [*endpoint_sq_distances, *(squared_distance(x, y) for x, y in corners)]
    )
    return f"({intersects}) OR least({sq_distances}) < {double(HALF_WIDTH_M**2)}"


def _covered_area(segments: np.ndarray, side: float) -> float:
    """Compute the area of the square (0, 0) to (side, side) that is within 100 m of any segment.

    The covered width is exact on every scanline. Slabs are split where an outline starts or ends
    and at intervals along it, so the width is smooth enough for two-point Gaussian quadrature.
    """
    upward_segments = np.where(
        segments[1] <= segments[3], segments, segments[[2, 3, 0, 1]]
    )
    x, y, dx, dy = *upward_segments[:2], *(upward_segments[2:] - upward_segments[:2])
    length = np.hypot(dx, dy)
    # Vertical offset from the segment to the buffer's western edge; negated for the eastern edge.
    y_offset = HALF_WIDTH_M * dx / np.where(length > 0, length, 1)

    arc_steps = int(np.pi * HALF_WIDTH_M / SLAB_OUTLINE_M) + 1
    arc_offsets = HALF_WIDTH_M * np.cos(np.linspace(0, np.pi, arc_steps + 1))
    slab_bounds = [(np.concatenate([y, y + dy])[:, None] + arc_offsets).ravel()]
    for bottom, height, offset, steps in zip(
        y, dy, y_offset, length // SLAB_OUTLINE_M + 1
    ):
        y_levels = bottom + height / steps * np.arange(steps + 1)
        slab_bounds += [y_levels + offset, y_levels - offset]
    slab_bounds = np.unique(np.concatenate(slab_bounds).clip(0, side))
    half_heights = np.diff(slab_bounds) / 2
    scanlines = (
        slab_bounds[:-1, None]
        + half_heights[:, None] * (1 + np.array([-1, 1]) / np.sqrt(3))
    ).ravel()
    weights = np.repeat(half_heights, 2)

    area = 0.0
    for start in range(0, len(scanlines), SCANLINES_PER_BATCH):
        batch = slice(start, start + SCANLINES_PER_BATCH)
        y_levels = scanlines[batch]
        is_near = (y - HALF_WIDTH_M < y_levels[-1]) & (
            y + dy + HALF_WIDTH_M > y_levels[0]
        )
        rel_y = y_levels[:, None] - y[is_near]
        intersects = (rel_y > -HALF_WIDTH_M) & (rel_y < dy[is_near] + HALF_WIDTH_M)
        # The buffer extends furthest west or east from the point whose normal offset is on the scanline.
        x_bounds = []
        for direction in (-1, 1):
            fraction = (
                (rel_y + direction * y_offset[is_near]) / np.maximum(dy[is_near], 1e-12)
            ).clip(0, 1)
            half_chord = np.sqrt(
                (HALF_WIDTH_M**2 - (rel_y - fraction * dy[is_near]) ** 2).clip(min=0)
            )
            x_bound = (
                x[is_near] + fraction * dx[is_near] + direction * half_chord
            ).clip(0, side)
            x_bounds.append(np.sort(x_bound * intersects, axis=1))
        # Sorting starts and ends independently preserves the union of the intervals.
        starts, ends = x_bounds
        starts[:, 1:] = np.maximum(starts[:, 1:], ends[:, :-1])
        area += float(((ends - starts).sum(axis=1) * weights[batch]).sum())
    return area
