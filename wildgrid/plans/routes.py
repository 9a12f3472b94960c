"""Build corridors for proposed power lines and summarise the landscape and records within them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import NODATA, nodata_to_null
from wildgrid.functions.sql import assign
from wildgrid.functions.units import acres, pixel_acres
from wildgrid.operators import corridors, occurrences, rasters
from wildgrid.operators.occurrences import XY_COLUMNS
from wildgrid.plans.layers import PREDICTORS, has_all_predictors, predictor_blocks
from wildgrid.plans.macro_grid import fishnet
from wildgrid.plans.points import projected
from wildgrid.plans.study import Study, stage
from wildgrid.plans.vegetation import DENSE_NDVI_THRESHOLD, mosaic
from wildgrid.sources.maps import write_map_layer
from wildgrid.sources.scratch import materialise
from wildgrid.sources.sheets import Area

__all__ = [
    "corridor_cell_overlay",
    "corridor_landscape_summary",
    "corridor_pixels",
    "corridor_sightings",
    "corridor_threshold_acres",
    "route_corridors",
]


def _load_route_lines(study: Study) -> DataFrame:
    return corridors.project_routes(study.table("proposed_routes"))


@stage("routes/corridors")
def corridor_layer(study: Study) -> DataFrame:
    """Return each route with its line geometry, measurements and corridor footprint."""
    return corridors.build_corridors(_load_route_lines(study))


def write_corridor_map(study: Study) -> None:
    """Write the corridor footprints and their attributes as a map layer for GIS tools."""
    properties = ["route_id", "project_name", "voltage_kv", "length_m", "area_m2"]
    path = study.path("maps/corridors")
    write_map_layer(study.stored(corridor_layer), "footprint", properties, path)


def route_corridors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each proposed route's 100 m right of way with its length, bounds and area."""
    study = Study(spark, data_dir, work_dir)
    corridors_df = study.replace(corridor_layer)
    write_corridor_map(study)
    return corridors_df.drop("line")


def corridor_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terrain-grid pixels whose centres fall within each route's corridor."""
    study = Study(spark, data_dir)
    grid = study.frame("elevation")
    pixels_df = rasters.unpack_masked(
        corridors.build_block_masks(_load_route_lines(study), grid), [], ["route_id"]
    )
    return assign(
        pixels_df,
        x_meters=grid.centre_x("pixel_col"),
        y_meters=grid.centre_y("pixel_row"),
    )


def corridor_threshold_acres(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the acreage of dense vegetation in each route's corridor."""
    study = Study(spark, data_dir, work_dir)
    routes_df = _load_route_lines(study)
    ndvi = F.col("pixels")
    masks_df = materialise(corridors.build_block_masks(routes_df, study.frame(mosaic)))
    blocks_df = rasters.select_blocks_at(
        study.rows(mosaic, Area.around(masks_df)), masks_df
    )
    counts_df = (
        corridors.pixels_in_corridors(masks_df, blocks_df, ["pixels"])
        .filter(ndvi != NODATA)
        .groupBy("route_id")
        .agg(
            F.count("*").alias("assessed_pixels"),
            F.count_if(ndvi > DENSE_NDVI_THRESHOLD).alias("high_pixels"),
        )
    )
    return (
        routes_df.select("route_id")
        .join(counts_df, "route_id", "left")
        .fillna(0)
        .withColumn("high_acres", pixel_acres(F.col("high_pixels")))
    )


def corridor_cell_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area of each route's corridor with each 5 km cell."""
    study = Study(spark, data_dir)
    grid = fishnet(study)
    overlaps_df = grid.with_grid_id(
        corridors.cell_areas(_load_route_lines(study), grid.lattice)
    )
    return overlaps_df.select(
        "route_id", "grid_id", "area_m2", acres(F.col("area_m2")).alias("acres")
    )


def corridor_sightings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the records and birds of each species observed in each route's corridor."""
    study = Study(spark, data_dir, work_dir)
    points_df = study.rows(projected).filter(F.col("scientific_name").isNotNull())
    counts_df = occurrences.count_records(points_df, *XY_COLUMNS, "scientific_name")
    matched_df = corridors.points_in_corridors(
        _load_route_lines(study), materialise(counts_df), *XY_COLUMNS
    )
    return occurrences.roll_up_counts(matched_df, "route_id", "scientific_name")


def corridor_landscape_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarise terrain, vegetation and distance to water in each route's corridor."""
    study = Study(spark, data_dir, work_dir)
    routes_df = _load_route_lines(study)
    masks_df = materialise(
        corridors.build_block_masks(routes_df, study.frame("elevation"))
    )
    blocks_df = predictor_blocks(study, masks_df)
    elevation, slope, aspect, ndvi, water_dist = (
        F.expr(nodata_to_null(name)) for name in PREDICTORS
    )
    summary_df = (
        corridors.pixels_in_corridors(masks_df, blocks_df, PREDICTORS)
        .groupBy("route_id")
        .agg(
            F.count("*").alias("pixel_count"),
            F.count_if(has_all_predictors()).alias("valid_count"),
            F.avg(elevation).alias("elevation_mean"),
            F.avg(slope).alias("slope_mean"),
            F.avg(aspect).alias("aspect_mean"),
            F.max(ndvi).alias("ndvi_max"),
            F.min(water_dist).alias("water_dist_min"),
        )
    )
    all_routes_df = routes_df.select("route_id").join(summary_df, "route_id", "left")
    return all_routes_df.fillna(0, ["pixel_count", "valid_count"])
