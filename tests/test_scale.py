"""Test that small-area jobs prune their scans and that skewed keys are split across tasks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, box, recorded, to_pandas
from wildgrid.functions.pixels import BLOCK_KEY
from wildgrid.operators import corridors, polygons, rasters, sites
from wildgrid.plans import features, impacts, routes_sql, windows
from wildgrid.plans.layers import raw_terrain
from wildgrid.plans.sites import _compute_per_distinct_circle
from wildgrid.plans.study import Study
from wildgrid.plans.suitability import suitability
from wildgrid.sources.scratch import materialise
from wildgrid.sources.sheets import Area
from wildgrid.sources.tables import create_small_table
from wildgrid.species import JAY

SKEWED_ROW_COUNT = 90_000


@pytest.fixture
def as_if_crowded(setting, as_if_large):
    """Trigger AQE skew handling at a few kilobytes, without the library's own session settings."""
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")


def measure_max_shuffle_read(spark, df) -> tuple[int, int]:
    """Execute the DataFrame and return its row count and the most shuffle records any task read."""
    with recorded(spark) as activity:
        row_count = len(df.toArrow())
    return row_count, max(
        map(max, activity.by_stage("Shuffle Read Metrics", "Total Records Read"))
    )


def test_tagging_splits_skewed_location_across_tasks(spark, as_if_crowded):
    schema = "name string, rings array<array<struct<x:double,y:double>>>"
    square_df = create_small_table(spark, [("a", [box(0, 0, 9e4, 9e4)])], schema)
    index = polygons.index_zones(square_df, ["name"])
    coord_expr = "double(if(id % 2 = 0, 5, id))"
    points_df = spark.range(SKEWED_ROW_COUNT, numPartitions=16).selectExpr(
        "id", f"{coord_expr} x", f"{coord_expr} y"
    )
    row_count, max_shuffle_read = measure_max_shuffle_read(
        spark, index.tag(points_df, "x", "y").where("name = 'a'")
    )
    assert row_count == SKEWED_ROW_COUNT > 6 * max_shuffle_read


def test_corridor_join_splits_skewed_block_across_tasks(spark, as_if_crowded):
    masks_df = spark.range(SKEWED_ROW_COUNT, numPartitions=16).selectExpr(
        "id AS route_id",
        "int(if(id % 2 = 0, 0, id % 500)) AS block_col",
        "0 AS block_row",
        "array(1L, 0L, 0L, 0L) AS mask",
    )
    blocks_df = masks_df.groupBy(*BLOCK_KEY).agg(
        F.array_repeat(F.avg("route_id"), 256).alias("pixels")
    )
    row_count, max_shuffle_read = measure_max_shuffle_read(
        spark, corridors.pixels_in_corridors(masks_df, blocks_df, ["pixels"])
    )
    assert row_count == SKEWED_ROW_COUNT > 6 * max_shuffle_read


def test_skewed_site_requests_are_split_across_tasks(spark, as_if_crowded):
    requests_df = spark.range(SKEWED_ROW_COUNT, numPartitions=16).selectExpr(
        "id AS request_id",
        "32 + if(id % 2 = 0, 0, id % 500) / 1000 AS latitude",
        "-110 - if(id % 2 = 0, 0, id % 5) / 1000 AS longitude",
        "2D AS radius_km",
    )
    results_df = _compute_per_distinct_circle(
        requests_df, lambda circles_df: circles_df.groupBy(*sites.CIRCLE_KEY).count()
    )
    row_count, max_shuffle_read = measure_max_shuffle_read(spark, results_df)
    assert row_count == SKEWED_ROW_COUNT > 6 * max_shuffle_read


def test_impact_report_joins_source_feeds_once(spark, tiny_dir):
    with recorded(spark) as activity:
        impacts.habitat_impact_report(spark, tiny_dir)
    start_events = [
        event for event in activity if event["Event"].endswith("SQLExecutionStart")
    ]
    assert (
        sum(
            "sightings.parquet" in event["physicalPlanDescription"]
            for event in start_events
        )
        == 1
    )


def test_feature_matrix_shuffles_records_once(spark, data_dir, work_dir, as_if_large):
    with recorded(spark) as activity:
        matrix_df = features.feature_matrix(spark, data_dir, work_dir)
    shuffle_write_counts = map(
        sum, activity.by_stage("Shuffle Write Metrics", "Shuffle Records Written")
    )
    assert list(shuffle_write_counts).count(matrix_df.count()) == 1


@pytest.mark.parametrize("raster", [raw_terrain, suitability])
def test_single_site_read_prunes_stored_raster_partitions(
    spark, data_dir, work_dir, raster
):
    study = Study(spark, data_dir, work_dir)
    full_df = study.stored(raster)
    site_df = (
        sites.filter_valid_requests(study.table("site_requests"))
        .orderBy("request_id")
        .limit(1)
    )
    positions_df = sites.covered_block_positions(site_df, study.frame(raster))
    area = Area.around(positions_df)
    with recorded(spark) as activity:
        pruned_df = materialise(study.stored(raster, area))
    sheet_columns = [F.shiftright(key, 9).alias(key) for key in BLOCK_KEY]
    sheet_blocks_df = full_df.select(*sheet_columns).join(
        positions_df.select(*sheet_columns), BLOCK_KEY, "left_semi"
    )
    assert 0 < activity.rows_scanned() <= sheet_blocks_df.count() < full_df.count()
    actual_df, expected_df = (
        rasters.select_blocks_at(df, positions_df) for df in (pruned_df, full_df)
    )
    assert actual_df.count() == expected_df.count() > 0


def test_block_range_filters_are_pushed_down_to_source_scan(spark, data_dir):
    area = Area.around(
        create_small_table(spark, [(3, 4), (5, 9)], "block_col int, block_row int")
    )
    with recorded(spark) as activity:
        Study(spark, data_dir).rows(raw_terrain, area).count()
    assert (
        "GreaterThanOrEqual(block_col,3), LessThanOrEqual(block_col,5)"
        in activity.plans()
    )


def test_area_spanning_many_sheets_keeps_all_blocks(spark):
    positions_df = spark.range(100).selectExpr(
        "int(id * 300) block_col", "int(id % 7 - 3) block_row"
    )
    assert Area.around(positions_df).near(positions_df).count() == 100
    assert Area.around(positions_df.limit(0)).near(positions_df).count() == 0


def test_raster_windows_match_corridor_pixels(spark, data_dir, work_dir, duck):
    windows_df = windows.extract_raster_windows(spark, data_dir, work_dir)
    pixels_df = rasters.pixel_rows(windows_df, "v", ["route_id", "layer"]).where(
        "v != -9999"
    )
    assert_same_rows(
        pixels_df, duck.sql(f"FROM ({routes_sql.WINDOW_PIXELS}) WHERE v IS NOT NULL")
    )
    counts_query = f"""
        SELECT route_id, layer, pixel_col // 16 AS block_col, pixel_row // 16 AS block_row,
               count(*) AS inside_count, count(v) AS valid_count
        FROM ({routes_sql.WINDOW_PIXELS}) GROUP BY ALL"""
    assert_same_rows(windows_df.drop("pixels"), duck.sql(counts_query))


def test_single_route_suitability_window_avoids_full_raster_scan(
    spark, data_dir, work_dir, duck, tmp_path
):
    def extract_windows(routes_path, output_name):
        output_dir = str(tmp_path / output_name)
        return windows.extract_raster_windows(
            spark, data_dir, work_dir, routes_path, JAY, output_dir
        )

    all_windows = to_pandas(extract_windows(None, "all")).sort_values(BLOCK_KEY)
    route_id = all_windows.route_id.value_counts().idxmin()
    duck.sql(f"FROM proposed_routes WHERE route_id = {route_id}").write_parquet(
        f"{tmp_path}/route"
    )
    with recorded(spark) as activity:
        route_window_df = extract_windows(f"{tmp_path}/route", "one")
    suitability_df = Study(spark, data_dir, work_dir).stored(suitability)
    assert (
        activity.rows_scanned()
        < suitability_df.where(F.col("scientific_name") == JAY).count()
    )
    np.testing.assert_array_equal(
        np.stack(to_pandas(route_window_df).sort_values(BLOCK_KEY).pixels),
        np.stack(all_windows.pixels[all_windows.route_id == route_id]),
    )
