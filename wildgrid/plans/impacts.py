"""Impact reports: the acres of high-risk habitat affected by a route or project footprint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import NODATA
from wildgrid.functions.sql import assign, double
from wildgrid.functions.units import PIXEL_AREA_M2, acres
from wildgrid.operators import (
    corridors,
    occurrences,
    outlines,
    polygons,
    ranks,
    rasters,
)
from wildgrid.operators.dissolve import union_boundary
from wildgrid.operators.fishnet import Fishnet
from wildgrid.plans.layers import SHARED_LAYERS
from wildgrid.plans.macro_grid import scored_cells
from wildgrid.plans.points import projected
from wildgrid.plans.routes import corridor_layer
from wildgrid.plans.study import Study, stage
from wildgrid.plans.suitability import HIGH_SUITABILITY, suitability
from wildgrid.session import run_concurrently
from wildgrid.sources.maps import read_map_layer
from wildgrid.sources.scratch import materialise
from wildgrid.sources.sheets import Area
from wildgrid.sources.tables import SCHEMAS, write_folder
from wildgrid.species import COMMON_NAMES, CUCKOO, TARGET_SPECIES

__all__ = [
    "assess_footprints",
    "assess_polygon_layer",
    "assess_routes",
    "footprint_impact_report",
    "habitat_impact_report",
    "route_alternative_ranking",
]

FOOTPRINT_PROPERTIES = "footprint_id bigint, project_name string"
# Overlaps between a footprint and a cell are ignored at or below this area.
MIN_CELL_OVERLAP_M2 = 1.0


def _build_impact_statement(
    study: Study, projects: DataFrame, key: str, pixels: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Aggregate suitability ``pixels`` and cell ``overlaps`` to one row per project and species."""
    shared_columns = [key, "scientific_name", "hsi", "area_m2"]
    pixel_scores = assign(pixels, hsi="pixels", area_m2=double(PIXEL_AREA_M2))
    cells = overlaps.join(study.stored(scored_cells), "grid_id")
    cell_scores = assign(cells, hsi="hsi_probability", scientific_name=f"'{CUCKOO}'")
    is_high = F.col("hsi") > HIGH_SUITABILITY
    habitat_totals = (
        pixel_scores.select(*shared_columns)
        .union(cell_scores.select(*shared_columns))
        .filter(F.col("hsi") != NODATA)
        .groupBy(key, "scientific_name")
        .agg(
            F.count("*").alias("assessed_count"),
            F.count_if(is_high).alias("high_risk_count"),
            acres(F.sum("area_m2")).alias("assessed_acres"),
            F.round(acres(F.sum(F.when(is_high, F.col("area_m2")))), 2).alias(
                "high_risk_acres"
            ),
        )
    )
    species = F.explode(F.lit(list(TARGET_SPECIES))).alias("scientific_name")
    return (
        projects.select(key, species, *projects.drop(key).columns)
        .join(habitat_totals, [key, "scientific_name"], "left")
        .fillna(0)
        .withColumn(
            "scientific_name", occurrences.common_name(F.col("scientific_name"))
        )
        .withColumnRenamed("scientific_name", "species")
    )


def _route_impacts(study: Study, routes: DataFrame) -> DataFrame:
    frame = study.frame(suitability)
    grid = Fishnet.over(frame)
    masks, overlaps, _ = run_concurrently(
        study.spark,
        lambda: materialise(corridors.build_block_masks(routes, frame)),
        lambda: materialise(
            grid.with_grid_id(corridors.cell_areas(routes, grid.lattice))
        ),
        lambda: study.prepare(suitability, scored_cells),
    )
    blocks = study.stored(suitability, Area.around(masks))
    pixels = corridors.pixels_in_corridors(
        masks, blocks, ["pixels"], ["scientific_name"]
    )
    projects = routes.select("route_id", "project_name")
    return _build_impact_statement(study, projects, "route_id", pixels, overlaps).drop(
        "assessed_acres"
    )


def _footprint_impacts(study: Study, footprints: DataFrame, key: str) -> DataFrame:
    """Build the impact report for polygons with ``rings``, dissolved into one footprint per key."""
    frame = study.frame(suitability)
    grid = Fishnet.over(frame)
    keyed_polygons = footprints.filter(F.isnotnull(key))

    def compute_cell_areas() -> DataFrame:
        boundary = union_boundary(
            keyed_polygons.withColumn("polygon_id", F.xxhash64("rings")), [key]
        )
        return materialise(outlines.enclosed_areas(boundary, [key], grid.lattice))

    zones, areas, _ = run_concurrently(
        study.spark,
        lambda: polygons.index_zones(
            keyed_polygons, [key], polygons.block_lattice(frame)
        ),
        compute_cell_areas,
        lambda: study.prepare(suitability, scored_cells),
    )
    blocks = study.stored(suitability, Area.around(zones.corner_blocks()))
    masked_blocks = zones.mask_each(blocks, frame)
    pixels = rasters.unpack_masked(masked_blocks, ["pixels"], [key, "scientific_name"])
    overlaps = grid.with_grid_id(areas.filter(F.col("area_m2") > MIN_CELL_OVERLAP_M2))
    return _build_impact_statement(
        study, keyed_polygons.drop("rings").distinct(), key, pixels, overlaps
    )


@stage("routes/impact_report")
def impact_report(study: Study) -> DataFrame:
    """Compute the habitat impact for each target species in each stored corridor."""
    study.keep(projected, *SHARED_LAYERS)
    return _route_impacts(study, study.stored(corridor_layer))


def habitat_impact_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the acres of high-risk habitat per target species and route corridor."""
    return Study(spark, data_dir, work_dir).replace(impact_report)


def assess_routes(
    spark: SparkSession, routes_path: str, work_dir: str, output_dir: str
) -> DataFrame:
    """Write the impact report for new routes, using a completed study's maps without retraining."""
    routes = spark.read.schema(SCHEMAS["proposed_routes"]).parquet(routes_path)
    report = _route_impacts(
        Study(spark, None, work_dir), corridors.project_routes(routes)
    )
    return write_folder(report, output_dir)


def assess_footprints(
    spark: SparkSession, footprints_path: str, work_dir: str, output_dir: str
) -> DataFrame:
    """Write the impact report for footprints, such as a solar farm, using a completed study's maps.

    The footprints are newline-delimited GeoJSON features with the properties ``footprint_id`` and
    ``project_name``. Areas where polygons of the same footprint overlap are counted once.
    """
    footprints = read_map_layer(spark, footprints_path, FOOTPRINT_PROPERTIES)
    report = _footprint_impacts(
        Study(spark, None, work_dir), footprints, "footprint_id"
    )
    return write_folder(report, output_dir)


def _named_footprint_impacts(
    study: Study, layer: DataFrame, name_column: str
) -> DataFrame:
    footprints = layer.select(F.col(name_column).alias("footprint_name"), "rings")
    return _footprint_impacts(study, footprints, "footprint_name")


def assess_polygon_layer(
    spark: SparkSession,
    layer_path: str,
    name_column: str,
    work_dir: str,
    output_dir: str,
) -> DataFrame:
    """Write the impact report for a Parquet polygon layer, using a completed study's maps.

    The layer must have ``rings`` in EPSG:5070. A footprint is the union of the polygons that share
    a ``name_column`` value; polygons with a null value are excluded.
    """
    layer = spark.read.parquet(layer_path)
    report = _named_footprint_impacts(Study(spark, None, work_dir), layer, name_column)
    return write_folder(report, output_dir)


def footprint_impact_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each species' assessed and high-risk acres, with each ecoregion as a footprint."""
    study = Study(spark, data_dir, work_dir)
    study.keep(projected, *SHARED_LAYERS)
    return _named_footprint_impacts(study, study.table("ecoregions"), "us_l3name")


def route_alternative_ranking(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank each project's alternative routes by total high-risk acres, in ascending order."""
    study = Study(spark, data_dir, work_dir)
    is_raster_species = F.col("species") != COMMON_NAMES[CUCKOO]
    route_totals = (
        study.rows(impact_report)
        .filter(F.col("project_name").isNotNull())
        .groupBy("route_id", "project_name")
        .agg(
            F.max(F.when(is_raster_species, F.col("assessed_count"))).alias(
                "assessed_pixels"
            ),
            F.round(F.sum("high_risk_acres"), 2).alias("total_high_risk_acres"),
        )
        .join(study.stored(corridor_layer).select("route_id", "length_m"), "route_id")
        .withColumn("routes", F.lit(1))
    )
    order_by = ["total_high_risk_acres", "route_id"]
    return ranks.running_totals(
        route_totals, ["project_name"], order_by, ["routes"]
    ).select(
        "route_id",
        "project_name",
        "length_m",
        F.col("routes_total").alias("alternative_count"),
        "assessed_pixels",
        "total_high_risk_acres",
        F.col("routes_through").cast("int").alias("impact_rank"),
    )
