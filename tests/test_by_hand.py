"""Tests reports against hand-computed values for a synthetic single-block landscape.

Elevation is 1000 + 10 * col, slope is the row index and aspect is 90. NDVI is col / 20, with a
missing value at pixel (15, 15). The only water is at pixel (0, 0).
"""

import math
from datetime import UTC, datetime

import pytest

from tests.helpers import FRAME, write_tables
from wildgrid.functions.pixels import BLOCK_SCHEMA, NODATA
from wildgrid.functions.projection import to_degrees
from wildgrid.operators import rasters, terrain
from wildgrid.plans import features, layers, macro_grid, routes, screening, vegetation
from wildgrid.sources.tables import create_small_table
from wildgrid.species import CUCKOO, HAWK, JAY

# (species, pixel column, pixel row). Each occurrence is located at the pixel center.
RECORDS = [
    (HAWK, 1, 1),
    (JAY, 4, 2),
    (None, 5, 2),
    (JAY, 6, 3),
    (CUCKOO, 9, 9),
    (HAWK, 15, 15),
]


def block(pixel_fn) -> dict:
    pixels = [pixel_fn(col, row) for row in range(16) for col in range(16)]
    return {"block_col": 200, "block_row": 100, "pixels": pixels}


def pixel_center_x(col: float) -> float:
    return FRAME.x0 + 30 * (3200 + col + 0.5)


def pixel_center_y(row: float) -> float:
    return FRAME.y0 - 30 * (1600 + row + 0.5)


@pytest.fixture(scope="module")
def landscape(spark, tmp_path_factory):
    def to_lon_lat(*pixels) -> list[dict]:
        points = create_small_table(
            spark,
            [(pixel_center_x(c), pixel_center_y(r)) for c, r in pixels],
            "x double, y double",
        )
        rows = points.selectExpr(*to_degrees("x", "y")).toDF("lon", "lat").collect()
        return [row.asDict() for row in rows]

    layer_fns = {
        "elevation": lambda col, _: 1000.0 + 10 * col,
        "slope": lambda _, row: float(row),
        "aspect": lambda *_: 90.0,
    }
    boundary = to_lon_lat(
        (-900, -900), (900, -900), (900, 900), (-900, 900), (-900, -900)
    )
    reports = [
        {"event_date": "2025", "scientific_name": name}
        | {
            "decimal_longitude": repr(point["lon"]),
            "decimal_latitude": repr(point["lat"]),
        }
        for (name, *_), point in zip(
            RECORDS, to_lon_lat(*(record[1:] for record in RECORDS))
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("landscape"),
        raster_layers=[
            {"layer": layer, **vars(FRAME)} for layer in (*layer_fns, "ndvi")
        ],
        terrain_blocks=[
            {"layer": layer, **block(fn)} for layer, fn in layer_fns.items()
        ],
        ndvi_blocks=[
            {"tile_name": "a", **block(lambda c, r: None if c == r == 15 else c / 20)}
        ],
        flowlines=[{"comid": 1, "vertices": to_lon_lat((0, 0))}],
        state_boundaries=[{"statefp": "04", "rings": [boundary]}],
        proposed_routes=[
            {"route_id": 1, "vertices": to_lon_lat((15, 15))},
            {"route_id": 2, "vertices": to_lon_lat((99, 99))},
        ],
        occurrence_reports=reports,
        ecoregions=[],
        checklists=[],
        sightings=[],
    )


def collect_by_key(df, n_keys: int = 1) -> dict:
    return {
        row[:n_keys] if n_keys > 1 else row[0]: row[n_keys:] for row in df.collect()
    }


def test_raster_value_stats(spark, landscape):
    actual = collect_by_key(layers.raster_value_stats(spark, landscape))
    bounds = (
        pixel_center_x(-0.5),
        pixel_center_y(15.5),
        pixel_center_x(15.5),
        pixel_center_y(-0.5),
    )
    assert actual["elevation"] == (256, 256, True, 1000, 1150, 1075, *bounds)
    mean = pytest.approx((16 * 6 - 0.75) / 255)
    assert actual["ndvi"] == (256, 255, True, 0, 0.75, mean, *bounds)


def test_class_balance_excludes_record_with_missing_ndvi(spark, landscape):
    actual = collect_by_key(features.class_balance(spark, landscape))
    assert actual == {HAWK: (1, 4, 4), JAY: (2, 3, 1.5), CUCKOO: (1, 4, 4)}


def test_spatial_blocks_split_at_median_x(spark, landscape):
    actual = collect_by_key(screening.spatial_blocks(spark, landscape), 2)
    split = pytest.approx(pixel_center_x(5.5), abs=0.01)
    assert actual == {
        **{
            (name, side): (split, 3, 1, 2)
            for name in (HAWK, JAY)
            for side in ("west", "east")
        },
        (CUCKOO, "west"): (split, 3, 0, None),
        (CUCKOO, "east"): (split, 3, 1, 2),
    }


def test_jay_elevation_envelope_counts_unlabeled_record_as_false_positive(
    spark, landscape
):
    actual = collect_by_key(
        screening.envelope_classification_report(spark, landscape), 2
    )
    assert actual[JAY, "present"] == pytest.approx((2 / 3, 1, 0.8, 2, 5 / 6))
    assert actual[JAY, "absent"] == pytest.approx((1, 3 / 4, 6 / 7, 4, 5 / 6))
    assert actual[JAY, "macro avg"] == pytest.approx((5 / 6, 7 / 8, 29 / 35, 6, 5 / 6))
    assert actual[JAY, "weighted avg"] == pytest.approx(
        (8 / 9, 5 / 6, 88 / 105, 6, 5 / 6)
    )


def test_macro_grid_features(spark, landscape):
    # The block is 96 km east and 44 km north of the origin of a fishnet grid with 18 rows.
    actual = collect_by_key(macro_grid.macro_grid_features(spark, landscape))
    assert actual == {19 * 18 + 8: (1, 1075, 7.5, 90, 0.75, 0)}


def test_corridor_landscape_summary(spark, landscape):
    # The last four columns have 4, 4, 3 and 2 pixels within 100 m of the corner pixel.
    mean_index = 15 - (4 + 2 * 3 + 3 * 2) / 13
    expected = (
        13,
        12,
        1000 + 10 * mean_index,
        mean_index,
        90,
        0.75,
        30 * math.hypot(13, 13),
    )
    actual = collect_by_key(routes.corridor_landscape_summary(spark, landscape))
    assert actual == {1: pytest.approx(expected), 2: (0, 0, *[None] * 5)}


def test_scene_cloud_summary(spark, tmp_path):
    scene = {
        "scene_id": "a",
        "acquired_at": datetime(2025, 1, 1, tzinfo=UTC),
        "block_col": 0,
        "block_row": 0,
        "qa_pixel": [8, 16, 24, None, 1, *[0] * 251],
        "sr_b4": [*[9000] * 253, 7272, 7273, None],
        "sr_b5": [9000] * 256,
    }
    actual = vegetation.scene_cloud_summary(
        spark, write_tables(tmp_path, scene_blocks=[scene] * 2)
    )
    assert actual.collect() == [("a", 256, 2, 2, 250, 250 / 256)]


@pytest.mark.parametrize(
    "east, north, slope, aspect",
    [(0, 0, 0, -1), (30, 0, 45, 270), (0, -30, 45, 0), (-30, 30, 54.7356103, 135)],
)
def test_slope_and_aspect_of_plane_across_tile_corner(
    spark, east, north, slope, aspect
):
    blocks = [
        (
            col,
            row,
            block(lambda c, r: east * (16.0 * col + c) - north * (16 * row + r))[
                "pixels"
            ],
        )
        for col in (63, 64)
        for row in (63, 64)
    ]
    derived = terrain.slope_and_aspect(
        create_small_table(spark, blocks, BLOCK_SCHEMA), 30.0
    )
    pixels = rasters.unpack(derived, ["slope", "aspect"])
    border, interior = sorted(pixels.groupBy("slope", "aspect").count().collect())
    assert border == (NODATA, NODATA, 32**2 - 30**2)
    assert tuple(interior) == pytest.approx((slope, aspect, 30**2))
