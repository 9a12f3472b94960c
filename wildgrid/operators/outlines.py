"""Per-polygon measurement and simplification."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.functions.geometry import (
    CELL,
    SpatialGrid,
    clamp,
    line_segments,
    point_orientation,
    vertex_bounds,
)
from wildgrid.functions.sql import assign, double
from wildgrid.functions.units import acres
from wildgrid.operators.segments import explode_segments

MIN_RING_VERTICES = 4
# Smaller overlaps are floating-point error in cells that a polygon only touches.
MIN_OVERLAP_M2 = 0.001
SIMPLIFIED_RINGS = "array<array<struct<vertex_index:int,x:double,y:double>>>"


def ring_moments() -> str:
    """Return SQL for the signed ``area`` of ``ring`` and its first moments ``x`` and ``y``.

    The area is positive for an anticlockwise ring. Fan triangulation from the first vertex
    preserves precision for small polygons far from the map origin.
    """
    triangle = f"""named_struct(
        'area', {point_orientation("ring[0].x", "ring[0].y", "edge")} / 2,
        'x', (ring[0].x + edge.x1 + edge.x2) / 3,
        'y', (ring[0].y + edge.y1 + edge.y2) / 3)"""
    return f"""aggregate(
        transform({line_segments("ring")}, edge -> {triangle}),
        named_struct('area', 0D, 'x', 0D, 'y', 0D),
        (so_far, t) -> named_struct(
            'area', so_far.area + t.area,
            'x', so_far.x + t.area * t.x,
            'y', so_far.y + t.area * t.y))"""


def with_geometry_measures(polygons: DataFrame) -> DataFrame:
    """Add the area, acreage, centroid and bounds of each row's ``rings``, excluding holes."""

    def sum_moments(field: str) -> Column:
        signed_moments = f"transform(moments, (m, i) -> m.{field} * signum(m.area) * if(i = 0, 1, -1))"
        return F.expr(
            f"aggregate({signed_moments}, 0D, (so_far, part) -> so_far + part)"
        )

    measures = assign(
        polygons, moments=f"transform(rings, ring -> {ring_moments()})"
    ).select(
        *polygons.columns,
        sum_moments("area").alias("area_m2"),
        acres(sum_moments("area")).alias("acres"),
        F.try_divide(sum_moments("x"), sum_moments("area")).alias("centroid_x"),
        F.try_divide(sum_moments("y"), sum_moments("area")).alias("centroid_y"),
    )
    return assign(measures, **vertex_bounds("flatten(rings)"))


def cell_areas(
    polygons: DataFrame, keys: Sequence[str], lattice: SpatialGrid
) -> DataFrame:
    """Compute the exact intersection ``area_m2`` of each polygon and lattice cell it overlaps."""
    rings = polygons.selectExpr(*keys, "posexplode(rings) AS (ring_index, ring)")
    oriented_ring = (
        f"if(({ring_moments()}.area > 0) = (ring_index = 0), ring, reverse(ring))"
    )
    return enclosed_areas(
        explode_segments(assign(rings, ring=oriented_ring), "ring", keys), keys, lattice
    )


def enclosed_areas(
    segments: DataFrame, keys: Sequence[str], lattice: SpatialGrid
) -> DataFrame:
    """Compute ``cell_areas`` from boundary segments oriented with the interior on their left.

    By Green's theorem, each segment contributes the signed area south of it. That area is computed
    directly in the cells it crosses, and a running sum carries its width to the cells further
    south. This avoids polygon clipping, so cost scales with boundary size plus cells covered.
    """
    cell_size = double(lattice.size)
    cell_x_range = f"sequence({lattice.cell_x('x1')}, {lattice.cell_x('x2')})"
    start_x, end_x = (
        clamp(x, lattice.left("cell_x"), lattice.left("cell_x + 1"))
        for x in ("x1", "x2")
    )
    endpoint_ys = ", ".join(
        f"y1 + ({x} - x1) * (y2 - y1) / (x2 - x1)" for x in (start_x, end_x)
    )
    start_height, end_height = (
        f"({y} - {lattice.bottom('cell_y')})" for y in ("start_y", "end_y")
    )
    start_clamped = clamp(start_height, "0D", cell_size)
    end_clamped = clamp(end_height, "0D", cell_size)
    height_integral = f"""({end_clamped} - {start_clamped}) * ({end_clamped} + {start_clamped}) / 2
        + {cell_size} * (greatest({end_height}, {cell_size}) - greatest({start_height}, {cell_size}))"""
    mean_height = f"coalesce(try_divide({height_integral}, {end_height} - {start_height}), {start_clamped})"
    min_cell_y, max_cell_y = (
        lattice.cell_y(f"{func}(start_y, end_y)") for func in ("least", "greatest")
    )
    boundary_cells = (
        segments.filter("x1 != x2")
        .selectExpr("*", f"explode({cell_x_range}) AS cell_x")
        .selectExpr(
            "*",
            f"stack(1, {start_x} - {end_x}, {endpoint_ys}) AS (width, start_y, end_y)",
        )
        .selectExpr(
            "*", f"posexplode(sequence({min_cell_y}, {max_cell_y})) AS (step, cell_y)"
        )
        .groupBy(*keys, *CELL)
        .agg(
            F.expr(f"sum(width * {mean_height}) AS own_area"),
            F.expr("sum(if(step = 0, width, 0D)) AS handed_on"),
        )
    )
    column_window = Window.partitionBy(*keys, "cell_x").orderBy(F.desc("cell_y"))
    coverage = boundary_cells.withColumns(
        {
            "cover": F.sum("handed_on").over(column_window),
            "next_y": F.lead("cell_y").over(column_window),
        }
    )
    # Cells between consecutive boundary cells are either fully inside or fully outside.
    fill_start_y = f"if(cover > {cell_size} / 2, next_y + 1, cell_y)"
    area = f"if(row = cell_y, own_area + (cover - handed_on) * {cell_size}, {cell_size} * {cell_size})"
    return (
        coverage.selectExpr("*", f"explode(sequence({fill_start_y}, cell_y)) AS row")
        .selectExpr(*keys, "cell_x", "row AS cell_y", f"{area} AS area_m2")
        .filter(F.col("area_m2") > MIN_OVERLAP_M2)
    )


def simplify_rings(rings: Column, tolerance: float) -> Column:
    """Simplify a polygon's rings with Douglas-Peucker, recording each vertex's original index.

    A ring that would collapse to fewer than four vertices is left unsimplified.
    """

    @F.arrow_udf(SIMPLIFIED_RINGS)
    def douglas_peucker(polygons: pa.Array) -> pa.Array:
        all_rings = polygons.flatten()
        x, y = (all_rings.flatten().field(axis).to_numpy() for axis in "xy")
        ring_sizes = all_rings.value_lengths().to_numpy()
        ring_idx = np.repeat(np.arange(len(ring_sizes)), ring_sizes)
        vertex_idx = np.arange(len(x), dtype=np.int32) - _offsets(ring_sizes)[ring_idx]

        is_endpoint = (vertex_idx == 0) | (vertex_idx == ring_sizes[ring_idx] - 1)
        keep_mask = _douglas_peucker_mask(x, y, is_endpoint, tolerance)
        keep_mask |= (
            np.bincount(ring_idx[keep_mask], minlength=len(ring_sizes))[ring_idx]
            < MIN_RING_VERTICES
        )

        vertices = pa.StructArray.from_arrays(
            [vertex_idx[keep_mask], x[keep_mask], y[keep_mask]],
            ["vertex_index", "x", "y"],
        )
        simplified_sizes = np.bincount(ring_idx[keep_mask], minlength=len(ring_sizes))
        simplified_rings = pa.ListArray.from_arrays(
            _offsets(simplified_sizes), vertices
        )
        return pa.ListArray.from_arrays(
            _offsets(polygons.value_lengths().to_numpy()), simplified_rings
        )

    return douglas_peucker(rings)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of vertices to keep, splitting the pending spans of all rings in each pass."""
    keep_mask = is_endpoint.copy()
    candidates = np.flatnonzero(~keep_mask)
    while candidates.size:
        anchors = np.flatnonzero(keep_mask)
        span_idx = np.searchsorted(anchors, candidates)
        start = anchors[span_idx - 1]
        end = anchors[span_idx]
        dx, dy = x[end] - x[start], y[end] - y[start]
        offset_x = x[candidates] - x[start]
        offset_y = y[candidates] - y[start]
        length_sq = dx * dx + dy * dy
        fraction = np.clip(
            (offset_x * dx + offset_y * dy) / np.where(length_sq > 0, length_sq, 1),
            0,
            1,
        )
        distance = np.hypot(offset_x - fraction * dx, offset_y - fraction * dy)

        max_distance = np.zeros(len(anchors))
        np.maximum.at(max_distance, span_idx, distance)
        is_pending = max_distance[span_idx] > tolerance
        farthest_idx = np.flatnonzero(is_pending & (distance == max_distance[span_idx]))
        split_idx = farthest_idx[
            np.unique(span_idx[farthest_idx], return_index=True)[1]
        ]
        keep_mask[candidates[split_idx]] = True
        is_pending[split_idx] = False
        candidates = candidates[is_pending]
    return keep_mask
