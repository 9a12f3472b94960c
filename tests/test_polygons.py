"""Test polygon containment, simplification, measures and dissolve on edge-case geometries."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import FRAME, box, points_in_polygon, coordinates, ring, to_pandas
from wildgrid.functions.geometry import CELL, SpatialGrid
from wildgrid.operators import outlines, polygons, rasters, segments
from wildgrid.operators.dissolve import dissolve
from wildgrid.operators.fishnet import Fishnet
from wildgrid.plans import ecoregions, ecoregions_sql, exchange, macro_grid_sql
from wildgrid.sources.tables import create_small_table

POLYGON_SCHEMA = (
    "polygon_id bigint, name string, rings array<array<struct<x:double,y:double>>>"
)


def polygon_table(spark, named_rings):
    return create_small_table(
        spark, [(i, *shape) for i, shape in enumerate(named_rings)], POLYGON_SCHEMA
    )


def jagged_ring(rng, centre, radius_range, num_vertices):
    angles = np.sort(rng.uniform(0, 2 * np.pi, num_vertices))
    offsets = rng.uniform(*radius_range, num_vertices)[:, None] * np.column_stack(
        [np.cos(angles), np.sin(angles)]
    )
    return ring(*(centre + offsets).round())


@pytest.mark.parametrize(
    "cell_size, max_bytes", [(3.0, 10**7), (10.0, 100), (1000.0, 10**7)]
)
def test_tagging_matches_ray_casting_including_edges_and_cell_borders(
    spark, cell_size, max_bytes
):
    rng = np.random.default_rng(4)
    shapes = [
        ("a", [box(-30, -30, 30, 30), box(-10, -10, 10, 20)]),
        (
            "a",
            [
                jagged_ring(rng, (5, 0), (15, 45), 60),
                jagged_ring(rng, (5, 0), (4, 9), 9),
            ],
        ),
        ("b", [jagged_ring(rng, (-9, 7), (3, 40), 25)[::-1]]),
        ("c", [ring((41, 41), (42, 41), (42, 41), (41, 42))]),
    ]
    x, y = (axis.ravel() for axis in np.mgrid[-50:51, -50:51].astype(float))
    points_df = create_small_table(
        spark, [*zip(x, y), (None, None)], "x double, y double"
    )
    index = polygons.index_zones(
        polygon_table(spark, shapes), ["name"], SpatialGrid(cell_size)
    )
    index = index.broadcast_if_small(max_bytes)
    assert (index.worker_copy is None) == (max_bytes == 100)

    matched = {
        (*p, name)
        for name, rings in shapes
        for p in np.c_[x, y][points_in_polygon(rings, x, y)].tolist()
    }
    unmatched = {
        (*p, None) for p in {*zip(x, y), (None, None)} - {row[:2] for row in matched}
    }
    tagged = index.tag(points_df, "x", "y").collect()
    assert set(tagged) == matched | unmatched and len(tagged) == len(
        matched | unmatched
    )


def test_block_masks_match_ray_casting(spark):
    rng = np.random.default_rng(5)
    centre = (FRAME.x0 + 4000, FRAME.y0 - 4000)
    box_on_pixel_centres = box(
        FRAME.x0 + 15, FRAME.y0 - 615, FRAME.x0 + 915, FRAME.y0 - 15
    )
    shapes = [
        ("a", [jagged_ring(rng, centre, (900, 3900), 300)]),
        ("b", [box_on_pixel_centres]),
    ]
    blocks_df = create_small_table(
        spark, np.ndindex(18, 18), "block_col int, block_row int"
    )
    index = polygons.index_zones(
        polygon_table(spark, shapes), ["name"], polygons.block_lattice(FRAME)
    )

    col, row = (axis.ravel() for axis in np.mgrid[:288, :288])
    x = FRAME.x0 + (col + 0.5) * 30
    y = FRAME.y0 - (row + 0.5) * 30
    expected_pixels = {
        (name, *p)
        for name, rings in shapes
        for p in np.c_[col, row][points_in_polygon(rings, x, y)].tolist()
    }
    assert (
        set(
            rasters.unpack_masked(
                index.mask_each(blocks_df, FRAME), [], ["name"]
            ).collect()
        )
        == expected_pixels
    )
    union_pixels = rasters.unpack_masked(
        index.mask_any(blocks_df, FRAME), [], []
    ).collect()
    assert sorted(union_pixels) == sorted({pixel[1:] for pixel in expected_pixels})


def test_simplification_rules(spark):
    shapes = {
        "exactly the tolerance goes": ring(
            (0, 0), (500, -50), (1000, 0), (1000, 900), (0, 900)
        ),
        "just beyond it stays": ring(
            (0, 0), (500, -51), (1000, 0), (1000, 900), (0, 900)
        ),
        "the first of two ties wins": ring(
            (0, 0), (490, -60), (510, -60), (1000, 0), (500, 700)
        ),
        "a tiny ring stays whole": ring((0, 0), (9, 0), (9, 4), (9, 9), (0, 9)),
    }
    polygons_df = polygon_table(
        spark, [(name, [outline]) for name, outline in shapes.items()]
    )
    retained_indices = outlines.simplify_rings(F.col("rings"), 50.0)[0]["vertex_index"]
    assert dict(polygons_df.select("name", retained_indices).collect()) == {
        "exactly the tolerance goes": [0, 2, 3, 4, 5],
        "just beyond it stays": [0, 1, 2, 3, 4, 5],
        "the first of two ties wins": [0, 1, 3, 4, 5],
        "a tiny ring stays whole": [0, 1, 2, 3, 4, 5],
    }


def test_measures_ignore_ring_orientation(spark):
    shapes = [
        ("holed", [box(0, 0, 10, 10)[::-1], box(5, 5, 9, 9)[::-1]]),
        ("flat", [ring((0, 0), (5, 5), (9, 9))]),
    ]
    measures_df = outlines.with_geometry_measures(polygon_table(spark, shapes))
    with_hole, degenerate = measures_df.select(
        "area_m2", "centroid_x", "max_y"
    ).collect()
    assert tuple(with_hole) == pytest.approx((84, (500 - 16 * 7) / 84, 10))
    assert degenerate == (0, None, 9)


def test_cell_areas_match_dense_point_grid_estimate(spark):
    rng = np.random.default_rng(14)
    rings = [jagged_ring(rng, (50, 50), (20, 49), 30)[::-1], box(40, 45, 60, 55)]
    x, y = (axis.ravel() / 10 + 0.047 for axis in np.mgrid[:1000, :1000])
    expected = (
        points_in_polygon(rings, x, y + 0.005).reshape(5, 200, 5, 200).sum(axis=(1, 3))
        / 100
    )
    actual = np.zeros((5, 5))
    overlaps_df = outlines.cell_areas(
        polygon_table(spark, [("a", rings)]), [], SpatialGrid(20.0)
    )
    for row in overlaps_df.collect():
        actual[row.cell_x, row.cell_y] = row.area_m2
    np.testing.assert_allclose(actual, expected, atol=1)


def test_cell_overlaps_sum_to_ecoregion_area(spark, data_dir, duck):
    overlaps = to_pandas(ecoregions.ecoregion_cell_overlay(spark, data_dir))
    assert overlaps.area_m2.max() == pytest.approx(5000**2)
    polygons_in_fishnet = duck.sql(f"""
        SELECT polygon_id, area_m2 FROM ({ecoregions_sql.POLYGON_MEASURES}),
             (SELECT min(min_x) AS west, max(max_x) AS east, min(min_y) AS south,
                     max(max_y) AS north FROM ({macro_grid_sql.FISHNET_CELLS}))
        WHERE min_x > west AND max_x < east AND min_y > south AND max_y < north""").df()
    totals = overlaps.groupby("polygon_id").area_m2.sum()[
        polygons_in_fishnet.polygon_id
    ]
    assert len(totals) > 50
    np.testing.assert_allclose(totals, polygons_in_fishnet.area_m2, atol=0.01, rtol=0)


def test_point_is_assigned_to_every_intersecting_fishnet_cell(spark):
    fishnet = Fishnet(SpatialGrid(10.0), cols=2, rows=3)
    points = [
        (5.0, 5.0),
        (10.0, 5.0),
        (10.0, 20.0),
        (20.0, 30.0),
        (20.1, 5.0),
        (None, None),
    ]
    point_cells_df = fishnet.touching(
        create_small_table(spark, points, "x double, y double"), "x", "y"
    )
    cells_by_point = (
        to_pandas(point_cells_df).groupby(["x", "y"]).grid_id.agg(set).to_dict()
    )
    assert cells_by_point == {
        (5, 5): {0},
        (10, 5): {0, 3},
        (10, 20): {1, 2, 4, 5},
        (20, 30): {5},
    }


@pytest.mark.parametrize("tile_side", [4.0, 1000.0])
def test_dissolve_handles_shared_borders_overlaps_and_holes(spark, tile_side):
    cases = {
        "shared border": [[box(0, 0, 10, 10)], [box(10, 0, 20, 10)[::-1]]],
        "partly shared border": [[box(0, 0, 10, 10)], [box(10, 3, 20, 6)]],
        "overlap": [[box(0, 0, 10, 10)], [ring((5, 5), (15, 0), (15, 10))]],
        "same outline twice": [[box(0, 0, 10, 10)], [box(0, 0, 10, 10)]],
        "corner only": [[box(0, 0, 10, 10)], [box(10, 10, 12, 12)]],
        "hole filled": [[box(0, 0, 10, 10), box(4, 4, 6, 6)], [box(3, 3, 7, 7)]],
        "island in a hole": [[box(0, 0, 10, 10), box(2, 2, 8, 8)], [box(4, 4, 6, 6)]],
        "new hole": [
            [box(0, 0, 9, 3)],
            [box(0, 6, 9, 9)],
            [box(0, 0, 3, 9)],
            [box(6, 0, 9, 9)],
        ],
    }
    polygons_df = polygon_table(
        spark, [(name, rings) for name in cases for rings in cases[name]]
    )
    actual = {name: [] for name in cases}
    dissolved_df = dissolve(polygons_df, ["name"], SpatialGrid(tile_side))
    for row in (
        outlines.with_geometry_measures(dissolved_df).orderBy("outline_id").collect()
    ):
        actual[row.name].append((row.polygon_count, len(row.rings), row.area_m2))
    assert actual == {
        "shared border": [(2, 1, 200)],
        "partly shared border": [(2, 1, 130)],
        "overlap": [(2, 1, 137.5)],
        "same outline twice": [(2, 1, 100)],
        "corner only": [(1, 1, 100), (1, 1, 4)],
        "hole filled": [(2, 1, 100)],
        "island in a hole": [(1, 2, 64), (1, 1, 4)],
        "new hole": [(4, 2, 72)],
    }


def test_adaptive_grid_subdivides_dense_cells_and_colocates_crossing_segments(spark):
    rng = np.random.default_rng(8)
    starts = rng.uniform(-30, 30, (2000, 2))
    ends = starts + rng.normal(0, 1, starts.shape) * rng.choice(
        [1, 900], (2000, 1), p=[0.98, 0.02]
    )
    rows = [(i, *endpoints) for i, endpoints in enumerate(np.c_[starts, ends].tolist())]
    segments_df = create_small_table(
        spark, rows, "id int, x1 double, y1 double, x2 double, y2 double"
    )
    assignments = to_pandas(
        segments.assign_segments_to_adaptive_cells(
            segments_df, [], SpatialGrid(500.0), 0.001
        )
    )
    ids_by_cell = assignments.groupby(["level", *CELL]).id.agg(sorted)
    candidate_pairs = {
        pair for segment_ids in ids_by_cell for pair in combinations(segment_ids, 2)
    }

    def compute_cross_products(points: np.ndarray) -> np.ndarray:
        directions = (ends - starts)[:, None]
        offsets = points - starts[:, None]
        return (
            directions[..., 0] * offsets[..., 1] - directions[..., 1] * offsets[..., 0]
        )

    straddles = compute_cross_products(starts) * compute_cross_products(ends) < 0
    crossing_pairs = set(
        map(tuple, np.argwhere(np.triu(straddles & straddles.T, 1)).tolist())
    )
    assert (
        len(crossing_pairs) > 500
        and crossing_pairs <= candidate_pairs
        and set(assignments.level) == {0, 1, 2}
    )
    assert (
        ids_by_cell.map(len).max() <= segments.MAX_CELL_SEGMENTS
        and len(candidate_pairs) < 2000**2 / 40
    )


def test_dissolve_merges_hundreds_of_parcels_in_one_cell(spark):
    parcels = [
        ("farm", [box(3 * i, 3 * j, 3 * i + 4, 3 * j + 4)])
        for i, j in np.ndindex(30, 10)
    ]
    (dissolved,) = outlines.with_geometry_measures(
        dissolve(polygon_table(spark, parcels), ["name"])
    ).collect()
    assert (dissolved.polygon_count, len(dissolved.rings), dissolved.area_m2) == (
        300,
        1,
        91 * 31,
    )


def test_dissolved_ecoregions_preserve_coverage_without_overlaps(spark, data_dir, duck):
    dissolved = exchange.dissolve_outlines(spark, data_dir).toArrow().to_pylist()
    source_ecoregions = duck.sql(
        "SELECT us_l3name, list(rings) FROM ecoregions WHERE us_l3name > '' GROUP BY 1"
    )
    exterior_vertices = np.vstack(
        [coordinates(outline["rings"][0]) for outline in dissolved]
    )
    rng = np.random.default_rng(6)
    x, y = (rng.choice(exterior_vertices, 600) + rng.normal(0, 800, (600, 2))).T
    for name, source_polygons in source_ecoregions.fetchall():
        coverage = sum(
            points_in_polygon(row["rings"], x, y)
            for row in dissolved
            if row["name"] == name
        )
        np.testing.assert_array_equal(
            coverage,
            np.any(
                [points_in_polygon(rings, x, y) for rings in source_polygons], axis=0
            ),
        )
    for vertices in (
        coordinates(vertices) for row in dissolved for vertices in row["rings"]
    ):
        assert len(np.unique(vertices, axis=0)) == len(vertices) - 1
    assert sorted(
        row["polygon_count"] for row in dissolved if row["kind"] == "region"
    ) == [1, 2]
