"""Tests for feature matrix query plans, shuffle volume and edge-case records."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import FRAME, SparkEventLog, box, recorded, write_tables
from wildgrid.functions.projection import to_degrees
from wildgrid.operators import polygons
from wildgrid.plans import features
from wildgrid.plans.layers import PREDICTORS
from wildgrid.plans.study import Study
from wildgrid.sources.tables import create_small_table
from wildgrid.species import HAWK, HUMMINGBIRD, JAY


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write synthetic edge cases on one raster block, with pixel values equal to the column index.

    Two polygons with the same name cover column 2, and NDVI is null in column 9. The jay has four
    feature rows in column 1 and two in column 2; column 3 has a hawk and a null species name.
    """

    def pixel_to_meters(col: float, row: float) -> tuple[float, float]:
        return FRAME.x0 + 30 * (col + 0.5), FRAME.y0 - 30 * (row + 0.5)

    def pixel_to_degrees(col: float, row: float = 0) -> tuple[float, float]:
        point_df = create_small_table(
            spark, [pixel_to_meters(col, row)], "x double, y double"
        )
        return tuple(point_df.selectExpr(*to_degrees("x", "y")).first())

    def make_checklist(key: str, col: int | None) -> dict:
        coords = () if col is None else map(repr, pixel_to_degrees(col))
        return {
            "sampling_event_identifier": key,
            **dict(zip(("longitude", "latitude"), coords)),
        }

    events = [("twice", 1), ("twice", 1), ("overlap", 2), ("plain", 3), ("empty", 4)]
    events += [("bare", 9), ("off the block", 40), ("nowhere", None)]
    sightings = [
        ("twice", JAY),
        ("twice", JAY),
        ("overlap", JAY),
        ("plain", HAWK),
        ("plain", None),
    ]
    sightings += [
        ("bare", HAWK),
        ("off the block", HAWK),
        ("nowhere", JAY),
        ("unlisted", JAY),
    ]
    location = dict(
        zip(("decimal_longitude", "decimal_latitude"), map(repr, pixel_to_degrees(3)))
    )
    terrain_layers = "elevation", "slope", "aspect"
    pixels = [float(index % 16) for index in range(256)]
    block = {"block_col": 0, "block_row": 0, "pixels": pixels}
    corners = (-900, -900), (900, -900), (900, 900), (-900, 900), (-900, -900)
    strip = box(*pixel_to_meters(1.5, 16), *pixel_to_meters(2.5, -16))
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        checklists=[make_checklist(*event) for event in events],
        sightings=[
            {"sampling_event_identifier": k, "scientific_name": n} for k, n in sightings
        ],
        occurrence_reports=[{"event_date": "2025", **location}],
        raster_layers=[
            {"layer": layer, **vars(FRAME)} for layer in (*terrain_layers, "ndvi")
        ],
        terrain_blocks=[{"layer": layer, **block} for layer in terrain_layers],
        ndvi_blocks=[
            {"tile_name": "a", **block, "pixels": [*pixels[:9], None, *pixels[10:]]}
        ],
        flowlines=[{"comid": 1, "vertices": [pixel_to_degrees(0)]}],
        state_boundaries=[
            {"statefp": "04", "rings": [[pixel_to_degrees(*c) for c in corners]]}
        ],
        ecoregions=[
            {"polygon_id": key, "us_l3name": "strip", "rings": [strip]}
            for key in (1, 2)
        ],
    )


@pytest.fixture(scope="module")
def birdless_dir(odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("birdless")
    return write_tables(folder, odd_dir, sightings=[], occurrence_reports=[])


def get_python_input_schemas(plan):
    """Yield the input schema, as {column: type}, of each ArrowEvalPython node in a logical plan."""
    if plan.nodeName() == "ArrowEvalPython":
        fields = plan.child().schema().fields()
        yield {field.name(): field.dataType().typeName() for field in fields}
    for index in range(plan.children().size()):
        yield from get_python_input_schemas(plan.children().apply(index))


def test_point_rows_do_not_carry_raster_blocks_into_python_udfs(spark, odd_dir):
    matrix_df = features.aggregated_feature_matrix(
        Study(spark, odd_dir), F.col("scientific_name")
    )
    schemas = list(
        get_python_input_schemas(matrix_df._jdf.queryExecution().optimizedPlan())
    )
    assert schemas
    assert not [
        schema
        for schema in schemas
        if "x_meters" in schema and "array" in schema.values()
    ]


def test_feeds_are_scanned_once_with_non_broadcast_polygon_join(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(polygons.ZoneIndex, "broadcast_if_small", lambda index: index)
    with recorded(spark) as event_log:
        rows = features.aggregated_feature_matrix(
            Study(spark, odd_dir), F.col("scientific_name")
        ).collect()
    assert sum(row.copies for row in rows) == 11
    start_events = [
        event for event in event_log if event["Event"].endswith("SQLExecutionStart")
    ]
    assert SparkEventLog(start_events).plans().count("sightings.parquet") == 1


def test_habitat_profile_counts_duplicates_and_overlaps_but_not_nulls(
    spark, odd_dir, birdless_dir
):
    profile_df = features.species_habitat_profile(spark, odd_dir).filter(
        "predictor = 'ndvi'"
    )
    assert {row[0]: row[2:] for row in profile_df.collect()} == {
        JAY: pytest.approx((6, 8 / 6, 1, 1, 1, 1.75, 2)),
        HAWK: (1, 3, 3, 3, 3, 3, 3),
    }
    assert features.species_habitat_profile(spark, birdless_dir).isEmpty()


def test_feature_matrix_keeps_duplicates_and_rows_without_coordinates(
    spark, odd_dir, birdless_dir
):
    actual = dict(
        features.verify_feature_matrix(spark, odd_dir).drop("section").collect()
    )
    null_counts = dict.fromkeys(PREDICTORS, 2) | {"ndvi": 3}
    assert actual == {"rows": 11, **null_counts, JAY: 7, HAWK: 3, HUMMINGBIRD: 0}
    empty_report_df = features.verify_feature_matrix(spark, birdless_dir)
    assert [row.row_count for row in empty_report_df.collect()] == [0] * 9


def test_class_balance_is_the_same_with_or_without_stored_matrix(
    spark, odd_dir, birdless_dir, tmp_path
):
    expected = [(JAY, 6, 2, 2 / 6), (HAWK, 1, 7, 7)]
    assert sorted(features.class_balance(spark, odd_dir).collect()) == expected
    features.feature_matrix(spark, odd_dir, str(tmp_path))
    assert (
        sorted(features.class_balance(spark, odd_dir, str(tmp_path)).collect())
        == expected
    )
    assert features.class_balance(spark, birdless_dir).isEmpty()


def test_class_balance_omits_species_from_raster_shuffles(
    spark, odd_dir, tmp_path, as_if_large
):
    template = (
        spark.read.parquet(f"{odd_dir}/occurrence_reports.parquet").first().asDict()
    )
    # Synthetic reports for 60 species at each of 100 locations, all within a metre of each other.
    latitudes = [
        repr(float(template["decimal_latitude"]) + step * 1e-8) for step in range(100)
    ]
    reports = [
        {
            **template,
            "decimal_latitude": latitude,
            "scientific_name": f"Species {species_id}",
        }
        for latitude in latitudes
        for species_id in range(60)
    ]
    tables_dir = write_tables(
        tmp_path, odd_dir, sightings=[], occurrence_reports=reports
    )
    with recorded(spark) as event_log:
        balance = features.class_balance(spark, tables_dir).collect()
    assert [row[1:] for row in balance] == [(100, 5900, 59)] * 60
    stage_totals = map(
        sum, event_log.by_stage("Shuffle Write Metrics", "Shuffle Records Written")
    )
    assert list(stage_totals).count(len(reports)) == 1
