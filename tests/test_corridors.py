"""Tests corridor areas, footprints and membership against formulas and dense point grids."""

import math

import numpy as np
import pytest

from tests.helpers import (
    FRAME,
    points_in_polygon,
    coordinates,
    distance_to_line,
    to_pandas,
)
from wildgrid.functions.geometry import SpatialGrid
from wildgrid.operators import corridors, rasters
from wildgrid.plans import macro_grid_sql, routes, routes_sql
from wildgrid.sources.maps import read_map_layer
from wildgrid.sources.tables import create_small_table

DISC_AREA = math.pi * 100**2

SHAPES = {
    "point": [(300, 300)],
    "doubled point": [(300, 300), (300, 300)],
    "east": [(0, 0), (7000, 0)],
    "north": [(10, -4000), (10, 3000)],
    "there and back": [(0, 0), (3000, 4000), (3000, 4000), (0, 0)],
    "right angle": [(0, 0), (1000, 0), (1000, 1000)],
    "loop": [(0, 0), (1000, 0), (1000, 1000), (0, 1000), (0, 0)],
}
AREAS = {
    "point": DISC_AREA,
    "doubled point": DISC_AREA,
    "east": 7000 * 200 + DISC_AREA,
    "north": 7000 * 200 + DISC_AREA,
    "there and back": 5000 * 200 + DISC_AREA,
    "right angle": 2000 * 200 + 1.25 * DISC_AREA - 100**2,
    "loop": 4000 * 200 + DISC_AREA - 4 * 100**2,
}


def line_table(spark, lines):
    rows = [
        (i, [(float(x), float(y)) for x, y in line]) for i, line in enumerate(lines)
    ]
    return create_small_table(
        spark, rows, "route_id bigint, line array<struct<x:double,y:double>>"
    )


def test_areas_and_footprints_of_simple_shapes(spark):
    actual = corridors.build_corridors(line_table(spark, SHAPES.values())).orderBy(
        "route_id"
    )
    rng = np.random.default_rng(10)
    for name, corridor in zip(SHAPES, actual.collect(), strict=True):
        assert corridor.area_m2 == pytest.approx(AREAS[name], rel=1e-4), name
        line = np.array(SHAPES[name], float)
        x, y = (rng.choice(line, 20_000) + rng.uniform(-130, 130, (20_000, 2))).T
        covered = np.any(
            [points_in_polygon(rings, x, y) for rings in corridor.footprint], axis=0
        )
        distance = distance_to_line(line, x, y)
        assert (
            covered[distance <= 99.5].all() and not covered[distance > 100.5].any()
        ), name
        assert all(rings[0][0] == rings[0][-1] for rings in corridor.footprint)


def test_cell_areas_include_slivers_and_exclude_boundary_touches(spark):
    lines = [
        [(-900, 5099.9), (5900, 5099.9)],
        [(-900, 5100), (5900, 5100)],
        [(5080, 5080)],
    ]
    overlaps = corridors.cell_areas(line_table(spark, lines), SpatialGrid(5000.0))
    (sliver,) = overlaps.where("cell_x = 0 AND cell_y = 0").collect()
    assert (sliver.route_id, sliver.area_m2) == (0, pytest.approx(500))


def test_cell_areas_of_self_intersecting_route(spark):
    line = np.random.default_rng(11).uniform(150, 850, (14, 2))
    x, y = (axis.ravel() + 0.5 for axis in np.mgrid[:1000, :1000])
    expected = (
        (distance_to_line(line, x, y) <= 100).reshape(4, 250, 4, 250).sum(axis=(1, 3))
    )
    actual = np.zeros((4, 4))
    for row in corridors.cell_areas(
        line_table(spark, [line]), SpatialGrid(250.0)
    ).collect():
        actual[row.cell_x, row.cell_y] = row.area_m2
    np.testing.assert_allclose(actual, expected, atol=25)


def test_100_m_boundary_is_inclusive_and_matches_are_deduplicated(spark):
    x, y = FRAME.x0 + 615, FRAME.y0 - 515
    lines = line_table(spark, [[(x, y), (x, y), (x + 30, y), (x, y)]])
    pixels = rasters.unpack_masked(
        corridors.build_block_masks(lines, FRAME), [], []
    ).collect()
    assert sorted(pixel for pixel in pixels if pixel.pixel_row >= 20) == [
        (20, 20),
        (21, 20),
    ]
    points = create_small_table(
        spark, [(x, y - 100), (x, y - 100.01), (None, None)], "x double, y double"
    )
    assert corridors.points_in_corridors(lines, points, "x", "y").collect() == [
        (0, x, y - 100)
    ]


def test_route_corridors_match_sql_reference_and_map_layer(
    spark, data_dir, duck, tmp_path
):
    actual = to_pandas(
        routes.route_corridors(spark, data_dir, str(tmp_path))
    ).set_index("route_id")
    expected = (
        duck.sql(f"""
        SELECT route_id, sum(sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))) AS length_m,
               min(x1) - 100 AS min_x, min(y1) - 100 AS min_y, max(x1) + 100 AS max_x,
               max(y1) + 100 AS max_y
        FROM ({routes_sql.ROUTE_SEGMENTS}) GROUP BY 1 ORDER BY 1""")
        .df()
        .set_index("route_id")
    )
    np.testing.assert_allclose(
        actual.sort_index()[expected.columns], expected, atol=1e-5, rtol=0
    )

    map_layer = to_pandas(
        read_map_layer(spark, f"{tmp_path}/maps/corridors", "route_id bigint")
    )
    assert set(map_layer.route_id) == set(expected.index)
    for route_id, polygons in map_layer.groupby("route_id").rings:
        for (read,), (written,) in zip(
            polygons, actual.footprint[route_id], strict=True
        ):
            np.testing.assert_allclose(
                coordinates(read), coordinates(written), atol=1e-4, rtol=0
            )


def test_overlay_finds_intersecting_cells_and_preserves_area(
    spark, data_dir, work_dir, duck
):
    overlay = to_pandas(routes.corridor_cell_overlay(spark, data_dir))
    cells = duck.sql(macro_grid_sql.FISHNET_CELLS).df()
    low = cells[["min_x", "min_y"]].to_numpy()
    high = cells[["max_x", "max_y"]].to_numpy()
    for corridor in spark.read.parquet(
        f"{work_dir}/{routes.corridor_layer.folder}"
    ).collect():
        line, actual = (
            coordinates(corridor.line),
            overlay[overlay.route_id == corridor.route_id],
        )
        points = np.vstack(
            [line, *(np.linspace(a, b, 500) for a, b in zip(line, line[1:]))]
        )
        candidates = np.flatnonzero(
            ((low < line.max(0) + 100) & (high > line.min(0) - 100)).all(axis=1)
        )
        distances = [
            np.hypot(*(points - points.clip(low[i], high[i])).T).min()
            for i in candidates
        ]
        assert sorted(actual.grid_id) == sorted(
            cells.grid_id[candidates[np.less(distances, 100)]]
        )
        if (line - 100 > low.min(0)).all() and (line + 100 < high.max(0)).all():
            assert actual.area_m2.sum() == pytest.approx(corridor.area_m2, rel=1e-4)
