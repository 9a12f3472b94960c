"""SQL expressions for planar geometry on line segments.

A line is an array of ``(x, y)`` vertices. A segment is an ``(x1, y1, x2, y2)`` struct; if the
segment argument is omitted, the current row's four columns with those names are used.
"""

import math
from dataclasses import dataclass

from wildgrid.functions.sql import double

SEGMENT_ENDS = ["x1", "y1", "x2", "y2"]
BOUNDS = ["min_x", "min_y", "max_x", "max_y"]
CELL = ["cell_x", "cell_y"]

# 10-degree steps approximate a semicircle to within 0.4% of its radius.
HALF_CIRCLE_STEPS = 18


@dataclass(frozen=True)
class SpatialGrid:
    """An unbounded square grid for spatial join keys, indexed east and north from an origin."""

    size: float
    x0: float = 0.0
    y0: float = 0.0

    def cell_x(self, x: str) -> str:
        return f"floor((({x}) - {double(self.x0)}) / {double(self.size)})"

    def cell_y(self, y: str) -> str:
        return f"floor((({y}) - {double(self.y0)}) / {double(self.size)})"

    def left(self, cell_x: str) -> str:
        return f"({double(self.x0)} + ({cell_x}) * {double(self.size)})"

    def bottom(self, cell_y: str) -> str:
        return f"({double(self.y0)} + ({cell_y}) * {double(self.size)})"


def segment_endpoints(segment: str | None = None) -> list[str]:
    """Return the ``x1``, ``y1``, ``x2`` and ``y2`` expressions of a segment."""
    return [f"{segment}.{name}" if segment else name for name in SEGMENT_ENDS]


def vertex(x: str, y: str) -> str:
    """Build an ``(x, y)`` struct."""
    return f"named_struct('x', {x}, 'y', {y})"


def make_segment(x1: str, y1: str, x2: str, y2: str) -> str:
    """Build an ``(x1, y1, x2, y2)`` struct."""
    return f"named_struct('x1', {x1}, 'y1', {y1}, 'x2', {x2}, 'y2', {y2})"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp a value to ``[low, high]``; null becomes ``low``."""
    return f"least(greatest({value}, {low}), {high})"


def line_segments(line: str, x: str = "x", y: str = "y") -> str:
    """Split a line into consecutive segments; a single vertex yields a zero-length segment."""
    count = f"greatest(size({line}) - 1, 1)"
    segment = make_segment(f"tail.{x}", f"tail.{y}", f"head.{x}", f"head.{y}")
    starts = f"slice({line}, 1, {count})"
    ends = f"slice({line}, -{count}, {count})"
    return f"zip_with({starts}, {ends}, (tail, head) -> {segment})"


def line_length(line: str) -> str:
    """Return the total length of a line's segments."""
    length = "hypot(s.x2 - s.x1, s.y2 - s.y1)"
    return f"aggregate({line_segments(line)}, 0D, (so_far, s) -> so_far + {length})"


def vertex_bounds(vertices: str, margin: float = 0.0) -> dict[str, str]:
    """Return the bounding box (``BOUNDS``) of a vertex array, expanded by ``margin``."""
    return {
        "min_x": f"array_min({vertices}.x) - {double(margin)}",
        "min_y": f"array_min({vertices}.y) - {double(margin)}",
        "max_x": f"array_max({vertices}.x) + {double(margin)}",
        "max_y": f"array_max({vertices}.y) + {double(margin)}",
    }


def point_orientation(x: str, y: str, segment: str | None = None) -> str:
    """Return a point's orientation to a segment: positive left, negative right, zero collinear."""
    x1, y1, x2, y2 = segment_endpoints(segment)
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def squared_distance(x: str, y: str, segment: str | None = None) -> str:
    """Return the squared distance from a point to the nearest point on a segment."""
    x1, y1, x2, y2 = segment_endpoints(segment)
    dx = f"({x2} - {x1})"
    dy = f"({y2} - {y1})"
    px = f"({x} - {x1})"
    py = f"({y} - {y1})"
    fraction = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    t = clamp(fraction, "0D", "1D")
    return f"(pow({px} - {t} * {dx}, 2) + pow({py} - {t} * {dy}, 2))"


def box_polygons() -> str:
    """Convert the row's ``BOUNDS`` to an array of one polygon with one anticlockwise ring."""
    west, south, east, north = BOUNDS
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    return f"array(array(array({', '.join(vertex(x, y) for x, y in corners)})))"


def capsule_ring(segment: str, radius: float) -> str:
    """Buffer a segment by ``radius``, returning a closed anticlockwise ring with round caps."""
    x1, y1, x2, y2 = segment_endpoints(segment)
    is_end_cap = f"corner <= {HALF_CIRCLE_STEPS}"
    angle_offset = (
        f"if({is_end_cap}, corner, corner - 1) * {double(math.pi / HALF_CIRCLE_STEPS)}"
    )
    angle = f"atan2({y2} - {y1}, {x2} - {x1}) - pi() / 2 + {angle_offset}"
    ring_vertex = vertex(
        f"if({is_end_cap}, {x2}, {x1}) + {double(radius)} * cos({angle})",
        f"if({is_end_cap}, {y2}, {y1}) + {double(radius)} * sin({angle})",
    )
    vertex_indices = f"concat(sequence(0, {2 * HALF_CIRCLE_STEPS + 1}), array(0))"
    return f"transform({vertex_indices}, corner -> {ring_vertex})"
