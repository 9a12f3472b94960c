"""Dissolve polygons into outlines without internal boundaries or overlaps.

Edges are split at intersections, and a segment is kept if the union lies on exactly one side of it.
These boundary segments are linked into chains per tile, and rings are traced using only the chain
endpoints. An outline's vertices are not collected together until its output row is built.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.geometry import (
    CELL,
    SEGMENT_ENDS,
    SpatialGrid,
    line_segments,
    make_segment,
    point_orientation,
    squared_distance,
    vertex,
)
from wildgrid.functions.sql import assign, double
from wildgrid.operators.balance import adaptive_skew_join, repartition_for_parallelism
from wildgrid.operators.components import connected_components
from wildgrid.operators.outlines import ring_moments
from wildgrid.operators.polygons import EDGE_MARGIN_M, ZoneIndex, index_zones
from wildgrid.operators.segments import (
    explode_segments,
    assign_segments_to_adaptive_cells,
)
from wildgrid.sources.scratch import materialise

# Edges are compared only within cells of this size, which are subdivided where edges are dense.
INTERSECTION_LATTICE = SpatialGrid(500.0)
CHAIN_LATTICE = SpatialGrid(50_000.0)
# Gaps and slivers narrower than this are treated as a shared boundary.
TOLERANCE_M = 1e-6
# Intersections are snapped to this many steps per metre, so that coincident points compare equal.
INTERSECTION_SNAP_SCALE = 2.0**23

CHAINS = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))

Point = tuple[float, float]


def dissolve(
    polygons_df: DataFrame, keys: Sequence[str], tile_grid: SpatialGrid = CHAIN_LATTICE
) -> DataFrame:
    """Merge ``(polygon_id, rings)`` rows that have the same keys and overlap or share a boundary.

    Each outline has the smallest id of its members as ``outline_id``, their ``polygon_count``, and
    ``rings``: the anticlockwise outer ring, then the clockwise holes. The keys must not be null.
    """
    edges_df = materialise(_build_labelled_edges(polygons_df, keys))
    adjacent_id = F.explode(F.concat("on_left", "on_right")).alias("other")
    roots_df = connected_components(
        edges_df.select(*keys, F.col("owner").alias("node"), adjacent_id), keys
    )

    def with_outline_id(df: DataFrame, id_column: str) -> DataFrame:
        joined_df = df.withColumnRenamed(id_column, "node").join(
            roots_df, [*keys, "node"], "left"
        )
        return joined_df.withColumn("outline_id", F.coalesce("other", "node"))

    outline_keys = [*keys, "outline_id"]
    rings_df = _assemble_rings(
        _build_chains(
            with_outline_id(_extract_boundary(edges_df, keys), "owner"),
            outline_keys,
            tile_grid,
        ),
        outline_keys,
    )
    grouped_polygons = with_outline_id(polygons_df, "polygon_id").groupBy(*outline_keys)
    return grouped_polygons.agg(F.count("*").alias("polygon_count")).join(
        rings_df, outline_keys
    )


def union_boundary(polygons_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the boundary segments of each group's polygon union, with the interior on the left."""
    return _extract_boundary(_build_labelled_edges(polygons_df, keys), keys).drop(
        "owner"
    )


def _build_labelled_edges(polygons_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    zone_index = index_zones(polygons_df, ["polygon_id", *keys]).broadcast_if_small()
    return _with_adjacent_polygons(
        _split_edges_at_intersections(polygons_df, keys), zone_index, keys
    )


def _extract_boundary(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    forward = make_segment(*SEGMENT_ENDS)
    backward = make_segment("x2", "y2", "x1", "y1")
    boundary_expr = f"""CASE WHEN size(on_left) > 0 AND size(on_right) = 0 THEN array({forward})
        WHEN size(on_right) > 0 AND size(on_left) = 0 THEN array({backward}) END"""
    return edges_df.selectExpr(*keys, "owner", f"inline({boundary_expr})")


def _deduplicate_segments(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate undirected segments, orienting them eastward and keeping the smallest ``owner``."""
    forward = make_segment(*SEGMENT_ENDS)
    backward = make_segment("x2", "y2", "x1", "y1")
    return (
        segments_df.filter("x1 != x2 OR y1 != y2")
        .selectExpr(*keys, "owner", f"inline(array(least({forward}, {backward})))")
        .groupBy(*keys, *SEGMENT_ENDS)
        .agg(F.min("owner").alias("owner"))
    )


def _split_edges_at_intersections(
    polygons_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split polygon edges wherever an edge of another polygon crosses or ends on them."""
    rings_df = polygons_df.selectExpr(
        *keys, "polygon_id AS owner", "explode_outer(rings) AS ring"
    )
    edges_df = materialise(
        _deduplicate_segments(
            explode_segments(rings_df, "ring", [*keys, "owner"]), keys
        )
    )
    edges_df = assign(edges_df, edge=make_segment(*SEGMENT_ENDS))
    cell_edges_df = assign_segments_to_adaptive_cells(
        edges_df, keys, INTERSECTION_LATTICE, EDGE_MARGIN_M
    )
    cell_keys = [*keys, "level", *CELL]
    other_edges_df = cell_edges_df.selectExpr(
        *cell_keys, "edge AS other", "owner AS other_owner"
    )
    intersections_df = (
        adaptive_skew_join(cell_edges_df, other_edges_df, cell_keys)
        .filter("owner != other_owner")
        .selectExpr(*keys, "edge", f"explode({_intersection_points()}) AS point")
        .groupBy(*keys, "edge")
        .agg(F.collect_set("point").alias("cuts"))
    )
    endpoints = _end_points("edge")
    sort_key = "struct(hypot(point.x - x1, point.y - y1) AS distance, point AS point)"
    vertices = f"sort_array(transform(array_union({endpoints}, cuts), point -> {sort_key})).point"
    paths_df = assign(
        edges_df.join(intersections_df, [*keys, "edge"], "left"),
        path=f"nvl2(cuts, {vertices}, {endpoints})",
    )
    return _deduplicate_segments(
        paths_df.selectExpr(*keys, "owner", f"inline({line_segments('path')})"), keys
    )


def _end_points(edge: str) -> str:
    return f"array({vertex(f'{edge}.x1', f'{edge}.y1')}, {vertex(f'{edge}.x2', f'{edge}.y2')})"


def _intersection_points() -> str:
    """Build SQL for the endpoints of ``other`` that lie on ``edge``, or else their crossing point."""

    def endpoints_on(edge: str, other: str) -> str:
        sq_distance = squared_distance("tip.x", "tip.y", edge)
        return f"filter({_end_points(other)}, tip -> {sq_distance} < {double(TOLERANCE_M**2)})"

    def orientations(edge: str, other: str) -> list[str]:
        return [
            point_orientation(f"{edge}.x{end}", f"{edge}.y{end}", other)
            for end in (1, 2)
        ]

    # Both edges must get an identical point, so always interpolate along the one that sorts first.
    base_edge = "least(edge, other)"
    start_side, end_side = orientations(base_edge, "greatest(edge, other)")

    def intersection_coord(axis: str) -> str:
        origin = f"{base_edge}.{axis}1"
        scale = double(INTERSECTION_SNAP_SCALE)
        coord = f"{origin} + ({base_edge}.{axis}2 - {origin}) * try_divide({start_side}, {start_side} - {end_side})"
        return f"rint(({coord}) * {scale}) / {scale}"

    is_proper_intersection = f"""
        {" * ".join(orientations("edge", "other"))} < 0 AND {" * ".join(orientations("other", "edge"))} < 0
        AND size({endpoints_on("edge", "other")}) + size({endpoints_on("other", "edge")}) = 0"""
    point = vertex(intersection_coord("x"), intersection_coord("y"))
    return (
        f"if({is_proper_intersection}, array({point}), {endpoints_on('edge', 'other')})"
    )


def _with_adjacent_polygons(
    edges_df: DataFrame, zone_index: ZoneIndex, keys: Sequence[str]
) -> DataFrame:
    """Add ``on_left`` and ``on_right``: the ids of the group's polygons beside each edge's midpoint."""
    same_group = " AND ".join(f"zone.{key} = {key}" for key in keys)
    labelled_df = repartition_for_parallelism(edges_df)
    for name, offset in (("on_left", TOLERANCE_M), ("on_right", -TOLERANCE_M)):
        scale = f"{double(offset)} / hypot(x2 - x1, y2 - y1)"
        x = f"(x1 + x2) / 2 - {scale} * (y2 - y1)"
        y = f"(y1 + y2) / 2 + {scale} * (x2 - x1)"
        adjacent_ids = F.expr(f"filter({name}, zone -> {same_group}).polygon_id")
        labelled_df = zone_index.locate(labelled_df, x, y, name).withColumn(
            name, adjacent_ids
        )
    return labelled_df


def _build_chains(
    boundary_df: DataFrame, outline_keys: Sequence[str], tile_grid: SpatialGrid
) -> DataFrame:
    """Link boundary segments into chains with unique ids, ending at junctions or on leaving a tile."""

    @F.arrow_udf("array<array<struct<x:double,y:double>>>")
    def link_segments(segment_lists: pa.Array) -> pa.Array:
        coords = np.column_stack(
            [field.to_numpy() for field in segment_lists.flatten().flatten()]
        )
        groups = np.split(coords, np.cumsum(segment_lists.value_lengths())[:-1])
        return pa.array([_link_edges(edges.tolist()) for edges in groups], CHAINS)

    tiled_df = assign(
        boundary_df, cell_x=tile_grid.cell_x("x1"), cell_y=tile_grid.cell_y("y1")
    )
    return materialise(
        repartition_for_parallelism(tiled_df, *outline_keys, *CELL)
        .groupBy(*outline_keys, *CELL)
        .agg(link_segments(F.collect_list(F.struct(*SEGMENT_ENDS))).alias("chains"))
        .select(*outline_keys, F.explode_outer("chains").alias("chain"))
        .withColumn("chain_id", F.monotonically_increasing_id())
    )


def _link_edges(edges: list[list[float]]) -> list[list[Point]]:
    successors = defaultdict(list)
    for x1, y1, x2, y2 in sorted(edges):
        successors[x1, y1].append((x2, y2))
    interior_vertices = {
        (x, y) for _, _, x, y in edges if len(successors.get((x, y), ())) == 1
    }
    chains = []
    for start in sorted(successors, key=lambda point: point in interior_vertices):
        while successors[start]:
            chain = [start, successors[start].pop()]
            while chain[-1] in interior_vertices and successors[chain[-1]]:
                chain.append(successors[chain[-1]].pop())
            chains.append(chain)
    return chains


def _assemble_rings(chains_df: DataFrame, outline_keys: Sequence[str]) -> DataFrame:
    """Concatenate each outline's chains into ``rings``, sorted by descending area."""

    @F.arrow_udf("array<array<bigint>>")
    def order_chains(outlines: pa.Array) -> pa.Array:
        ring_chain_ids = [_trace_rings(endpoints.as_py()) for endpoints in outlines]
        return pa.array(ring_chain_ids, pa.list_(pa.list_(pa.int64())))

    endpoints_expr = "struct(chain[0] AS start, chain[1] AS via, element_at(chain, -1) AS end, chain_id)"
    chain_order_df = (
        chains_df.groupBy(*outline_keys)
        .agg(
            order_chains(F.expr(f"sort_array(collect_list({endpoints_expr}))")).alias(
                "circuits"
            )
        )
        .selectExpr("explode_outer(circuits) AS circuit")
        .selectExpr("circuit[0] AS ring_id", "circuit")
        .selectExpr("ring_id", "posexplode(circuit) AS (step, chain_id)")
    )
    ring_part = (
        "struct(step, if(step = 0, chain, slice(chain, 2, size(chain))) AS vertices)"
    )
    ring_with_area = f"struct({ring_moments()}.area, ring)"
    return (
        chains_df.join(chain_order_df, "chain_id")
        .groupBy(*outline_keys, "ring_id")
        .agg(F.expr(f"flatten(sort_array(collect_list({ring_part})).vertices) AS ring"))
        .groupBy(*outline_keys)
        .agg(F.expr(f"sort_array(collect_list({ring_with_area}), false).ring AS rings"))
    )


def _trace_rings(chains: list[dict]) -> list[list[int]]:
    """Return each ring's chain ids, closing a ring whenever the current path revisits a vertex."""
    successors = defaultdict(list)
    for chain in chains:
        successors[*chain["start"].values()].append(
            ((*chain["end"].values(),), chain["chain_id"])
        )
    rings = []
    for start in list(successors):
        path, path_index = [(start, None)], {start: 0}
        while successors[path[-1][0]]:
            point, chain_id = successors[path[-1][0]].pop()
            if point in path_index:
                rings.append(
                    [
                        *(
                            visited_id
                            for _, visited_id in path[path_index[point] + 1 :]
                        ),
                        chain_id,
                    ]
                )
                while path[-1][0] != point:
                    del path_index[path.pop()[0]]
            else:
                path_index[point] = len(path)
                path.append((point, chain_id))
        if len(path) > 1:
            raise ValueError(
                f"An outline does not close at {point}; does a ring cross itself?"
            )
    return rings
