"""The study region and the terrain grid that the other layers are aligned to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.pixels import BLOCK_KEY, RasterGrid
from wildgrid.functions.projection import project_vertices
from wildgrid.operators import polygons, rasters
from wildgrid.plans.study import Study
from wildgrid.session import run_concurrently

# The FIPS codes of Arizona and New Mexico.
STUDY_STATES = ("04", "35")
REGION_NAME = "study region"

# Maps each terrain layer to its column name in predictor tables.
TERRAIN = {"elevation": "elevation_m", "slope": "slope_deg", "aspect": "aspect_deg"}


def _state_polygons(study: Study) -> DataFrame:
    return study.table("state_boundaries").filter(F.col("statefp").isin(*STUDY_STATES))


def region_polygons(study: Study) -> DataFrame:
    """Return the study states' polygons as ``(polygon_id, statefp, rings)`` in metres."""
    return _state_polygons(study).selectExpr(
        "xxhash64(statefp, rings) AS polygon_id",
        "statefp",
        f"transform(rings, ring -> {project_vertices('ring')}) AS rings",
    )


def named_region(study: Study) -> DataFrame:
    """Return deduplicated ``region_polygons`` with a constant ``name`` column to dissolve on."""
    return region_polygons(study).distinct().withColumn("name", F.lit(REGION_NAME))


def region_lon_lat_bounds(study: Study) -> rasters.Box:
    """Return the lon/lat bounding box of the study states."""
    return rasters.bounding_box(_state_polygons(study), "lon", "lat")


def terrain_frame(study: Study) -> RasterGrid:
    """Return the raster grid shared by the terrain layers, raising if they are misaligned."""
    rasters.require_aligned({layer: study.frame(layer) for layer in TERRAIN})
    return study.frame("elevation")


def cutline(study: Study) -> rasters.Cutline:
    """Build the cutline used to clip layers on the terrain grid to the study region."""
    polygons_df = region_polygons(study)
    grid = terrain_frame(study)
    zones, bbox = run_concurrently(
        study.spark,
        lambda: polygons.index_zones(
            polygons_df, ["statefp"], polygons.block_lattice(grid)
        ),
        lambda: rasters.bounding_box(polygons_df),
    )
    return rasters.Cutline(grid, zones, bbox)


def elevation_extent(study: Study) -> DataFrame:
    """Return the keys of the stored elevation blocks, which derived layers must cover."""
    return (
        study.table("terrain_blocks")
        .filter(F.col("layer") == "elevation")
        .select(*BLOCK_KEY)
    )
