"""Index line segments by the grid cells they intersect, so spatial joins run as equi-joins."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from wildgrid.functions.geometry import (
    CELL,
    SpatialGrid,
    clamp,
    line_segments,
    squared_distance,
)
from wildgrid.functions.sql import assign, double
from wildgrid.operators.balance import split_skewed_groups, repartition_for_parallelism
from wildgrid.sources.scratch import materialise

# A cell with more segments than this is subdivided into 8 x 8 subcells.
MAX_CELL_SEGMENTS = 256
SUBCELLS = 8
# Subdivision cannot separate segments that share a point, so its depth must be capped.
MAX_SUBDIVISION_DEPTH = 4


def explode_segments(
    lines: DataFrame, line_col: str, keys: Sequence[str], x: str = "x", y: str = "y"
) -> DataFrame:
    """Explode lines to one row per segment and repartition to distribute long lines across tasks.

    Null and empty lines produce no rows.
    """
    return repartition_for_parallelism(
        lines.selectExpr(*keys, f"inline({line_segments(line_col, x, y)})")
    )


def assign_segments_to_cells(
    segments: DataFrame, grid: SpatialGrid, margin_m: float
) -> DataFrame:
    """Return one row per segment and intersecting cell, with cells buffered by ``margin_m``.

    Each segment is traversed one grid row at a time, so the output size scales with its length
    rather than its bounding box.
    """
    margin = double(margin_m)
    south = f"{grid.bottom('cell_y')} - {margin}"
    north = f"{grid.bottom('cell_y + 1')} + {margin}"
    slope = "coalesce(try_divide(x2 - x1, y2 - y1), 0D)"
    clipped_endpoints_x = ", ".join(
        f"x{end} + ({clamp(f'y{end}', south, north)} - y{end}) * {slope}"
        for end in (1, 2)
    )

    def explode_cell_range(to_cell, endpoints: str) -> str:
        first = to_cell(f"least({endpoints}) - {margin}")
        last = to_cell(f"greatest({endpoints}) + {margin}")
        return f"explode(sequence({first}, {last}))"

    with_cell_y = segments.selectExpr(
        "*", f"{explode_cell_range(grid.cell_y, 'y1, y2')} AS cell_y"
    )
    return with_cell_y.selectExpr(
        "*", f"{explode_cell_range(grid.cell_x, clipped_endpoints_x)} AS cell_x"
    )


def assign_segments_to_adaptive_cells(
    segments: DataFrame, keys: Sequence[str], grid: SpatialGrid, margin_m: float
) -> DataFrame:
    """Apply ``assign_segments_to_cells``, subdividing each key's dense cells to a higher ``level``.

    Segments with the same key that are within the margin of each other still share a cell, while
    far fewer distant pairs do. The keys must not be null.
    """
    levels = [assign_segments_to_cells(segments, grid, margin_m)]
    for _ in range(MAX_SUBDIVISION_DEPTH):
        levels[-1], skewed = split_skewed_groups(
            levels[-1], [*keys, *CELL], MAX_CELL_SEGMENTS
        )
        if skewed is None:
            break
        grid = replace(grid, size=grid.size / SUBCELLS)
        levels.append(materialise(_assign_to_subcells(skewed, grid, margin_m)))
    labelled_levels = (
        assign(cell_segments, level=str(level))
        for level, cell_segments in enumerate(levels)
    )
    return reduce(DataFrame.unionByName, labelled_levels)


def _assign_to_subcells(
    cell_segments: DataFrame, subgrid: SpatialGrid, margin_m: float
) -> DataFrame:
    """Assign each segment to the buffered subcells of its cell whose bounding circle it touches."""
    for axis in CELL:
        subcell_range = f"sequence({axis} * {SUBCELLS}, ({axis} + 1) * {SUBCELLS} - 1)"
        cell_segments = cell_segments.selectExpr(
            "*", f"explode({subcell_range}) AS part"
        )
        cell_segments = assign(cell_segments, **{axis: "part"}).drop("part")
    distance_sq = squared_distance(
        subgrid.left("cell_x + 0.5D"), subgrid.bottom("cell_y + 0.5D")
    )
    return cell_segments.filter(
        f"{distance_sq} <= {double(2 * (subgrid.size / 2 + margin_m) ** 2)}"
    )
