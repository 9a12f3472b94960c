"""Ecoregion jobs: polygon geometry, spatial joins with occurrences and terrain zonal statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import is_valid
from wildgrid.functions.units import acres
from wildgrid.operators import occurrences, outlines, polygons, rasters
from wildgrid.operators.fishnet import Fishnet
from wildgrid.operators.occurrences import XY_COLUMNS
from wildgrid.plans.points import projected
from wildgrid.plans.region import TERRAIN, terrain_frame
from wildgrid.plans.study import Study, stage
from wildgrid.sources.tables import read_table, write_folder

__all__ = [
    "ecoregion_cell_overlay",
    "ecoregion_species_summary",
    "ecoregion_zonal_stats",
    "points_with_ecoregion",
    "polygon_measures",
    "simplify_ecoregions",
]

SIMPLIFY_TOLERANCE_M = 50.0
TRIAL_POINTS = 50_000


def _simplify_polygons(ecoregions: DataFrame) -> DataFrame:
    rings = outlines.simplify_rings(F.col("rings"), SIMPLIFY_TOLERANCE_M)
    return ecoregions.withColumn("rings", rings)


def simplified_polygons(study: Study) -> polygons.ZoneIndex:
    """Build a spatial index of the simplified ecoregions, with one zone per polygon."""
    simplified = _simplify_polygons(study.table("ecoregions")).withColumnRenamed(
        "us_l3name", "ecoregion"
    )
    return polygons.index_zones(
        simplified, ["polygon_id", "ecoregion"]
    ).broadcast_if_small()


def named_polygons(study: Study) -> DataFrame:
    """Return the source polygons with a non-null name, in the ``ecoregion`` column."""
    ecoregions = study.table("ecoregions").withColumnRenamed("us_l3name", "ecoregion")
    return ecoregions.filter(F.col("ecoregion").isNotNull())


def with_ecoregion(study: Study, points: DataFrame) -> DataFrame:
    """Add ``ecoregion`` by left-joining each point to every simplified polygon that contains it."""
    return study.once(simplified_polygons).tag(points, *XY_COLUMNS).drop("polygon_id")


@stage("occurrences/tagged_points")
def tagged(study: Study) -> DataFrame:
    """Tag the projected points with the ecoregions that contain them."""
    return with_ecoregion(study, study.rows(projected))


def simplify_ecoregions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the ecoregion polygons with a 50 m tolerance and return the remaining vertices."""
    return (
        _simplify_polygons(read_table(spark, data_dir, "ecoregions"))
        .select("polygon_id", F.posexplode_outer("rings").alias("ring_index", "ring"))
        .select("polygon_id", "ring_index", F.inline("ring"))
    )


def polygon_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, acreage, centroid and bounding box of each ecoregion polygon."""
    return outlines.with_geometry_measures(
        read_table(spark, data_dir, "ecoregions")
    ).drop("rings")


def ecoregion_cell_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intersection area of each ecoregion polygon with each 5 km grid cell."""
    study = Study(spark, data_dir)
    fishnet = Fishnet.over(study.frame("elevation"))
    overlaps = outlines.cell_areas(
        study.table("ecoregions"), ["polygon_id"], fishnet.lattice
    )
    return fishnet.with_grid_id(overlaps).select(
        "polygon_id", "grid_id", "area_m2", acres(F.col("area_m2")).alias("acres")
    )


def points_with_ecoregion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, trial: bool = False
) -> DataFrame:
    """Tag every point with the ecoregions that contain it and write the result.

    A trial run tags only 50,000 points and writes to a separate path that downstream jobs ignore.
    """
    study = Study(spark, data_dir, work_dir)
    points, _ = study.prepare(projected, simplified_polygons)
    if trial:
        trial_df = with_ecoregion(study, points.limit(TRIAL_POINTS))
        return write_folder(trial_df, study.path(f"trial/{tagged.folder}"))
    return study.replace(tagged)


def ecoregion_species_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count records and birds by ecoregion and species; unmatched records get a null ecoregion."""
    study = Study(spark, data_dir, work_dir)
    zone_index = polygons.index_zones(
        named_polygons(study), ["ecoregion"]
    ).broadcast_if_small()
    tagged_points = zone_index.tag(study.rows(projected), *XY_COLUMNS)
    return occurrences.count_records(tagged_points, "ecoregion", "scientific_name")


def ecoregion_zonal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zonal statistics per terrain layer over pixels centred in each ecoregion polygon."""
    study = Study(spark, data_dir)
    grid = terrain_frame(study)
    ecoregions = study.table("ecoregions")
    zone_index = polygons.index_zones(
        ecoregions, ["polygon_id"], polygons.block_lattice(grid)
    )
    masked_blocks = zone_index.mask_each(study.table("terrain_blocks"), grid)
    keys = ["polygon_id", "layer"]
    value = F.col("pixels")
    statistics = (
        rasters.unpack_masked(masked_blocks, ["pixels"], keys)
        .filter(is_valid("pixels"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("pixel_count"),
            F.avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    layer = F.explode(F.lit(list(TERRAIN))).alias("layer")
    polygon_layers = ecoregions.select("polygon_id", layer, "us_l3name")
    return polygon_layers.join(statistics, keys, "left").fillna(0, "pixel_count")
