"""Jobs that export rasters and polygons for GIS tools and import GeoTIFF rasters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import BLOCK_KEY, BLOCK_SIDE, NODATA
from wildgrid.functions.sql import assign
from wildgrid.operators import outlines, raster_files
from wildgrid.operators.dissolve import dissolve
from wildgrid.plans.ecoregions import named_polygons
from wildgrid.plans.layers import source_layers
from wildgrid.plans.region import named_region
from wildgrid.plans.sites import map_blocks, map_headers
from wildgrid.plans.study import FRAMED_LAYERS, Study
from wildgrid.plans.suitability import suitability
from wildgrid.sources import geotiff
from wildgrid.sources.sheets import SHEET_COLUMN, repartition_by_sheet
from wildgrid.sources.tables import SCHEMAS, create_small_table, write_folder
from wildgrid.species import PIXEL_SPECIES, plain_name

__all__ = [
    "dissolve_outlines",
    "export_site_maps",
    "export_suitability",
    "geotiff_exchange",
    "import_raster_files",
    "raster_file_audit",
]


def geotiff_dir(study: Study, export_name: str) -> str:
    """Return an export's GeoTIFF directory; the underscore prefix excludes it from manifest reads."""
    return study.path(f"geotiff/{export_name}/_files")


def _export(
    study: Study, export_name: str, layers: DataFrame, headers: DataFrame
) -> DataFrame:
    """Overwrite an export's manifest and the GeoTIFF files nested under its directory."""
    manifest = geotiff.write_geotiffs(layers, headers, geotiff_dir(study, export_name))
    return write_folder(manifest, study.path(f"geotiff/{export_name}"))


def geotiff_exchange(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the terrain layers and the vegetation mosaic as GeoTIFF, and read the blocks back."""
    study = Study(spark, data_dir, work_dir)
    layers = source_layers(study)
    headers = study.table("raster_layers")
    if _export(study, "layers", layers, headers).isEmpty():
        return layers
    exported_files = geotiff.read_geotiffs(spark, geotiff_dir(study, "layers"))
    return raster_files.decode_file_blocks(
        raster_files.validate_files(exported_files, headers)
    )


def _validate_raster_files(study: Study) -> DataFrame:
    return raster_files.validate_files(
        study.table("raster_files"), study.table("raster_layers")
    )


def raster_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input GeoTIFF file's georeferencing and its rejection reason, if any."""
    metadata_cols = (
        f"image.{name}" for name in ("crs", "x0", "y0", "res_x", "width", "height")
    )
    validation_results = _validate_raster_files(Study(spark, data_dir))
    return validation_results.select(
        "file_id", "layer", "outcome", *metadata_cols
    ).distinct()


def import_raster_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Import the GeoTIFF files that match their layer's grid, writing one raster per layer.

    Later files take precedence on conflicts. ``raster_file_audit`` lists the rejected files.
    """
    study = Study(spark, data_dir, work_dir)
    blocks = repartition_by_sheet(
        raster_files.decode_file_blocks(_validate_raster_files(study)), ["layer"]
    )
    grids = {layer: vars(study.frame(layer)) for layer in FRAMED_LAYERS}
    header = {"frames": grids, "block_side": BLOCK_SIDE, "nodata": NODATA}
    path = study.path("rasters/imported")
    return write_folder(blocks, path, ["layer", SHEET_COLUMN], header=header).drop(
        SHEET_COLUMN
    )


def export_site_maps(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Write each requested site's risk map as a separate GeoTIFF and return the file manifest.

    ``requests_path`` points to a Parquet table that overrides the study's site requests.
    """
    study = Study(spark, data_dir, work_dir, site_requests=requests_path)
    layer = F.concat(F.lit("request_"), "request_id")
    headers = study.stored(map_headers).withColumn("layer", layer)
    blocks = study.stored(map_blocks).withColumn("layer", layer)
    return _export(study, "site_maps", blocks, headers)


def export_suitability(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each species' suitability raster as GeoTIFF tiles and return the file manifest."""
    study = Study(spark, data_dir, work_dir)
    layer = F.translate(F.lower("scientific_name"), " ", "_").alias("layer")
    blocks = study.stored(suitability).select(layer, *BLOCK_KEY, "pixels")
    grid_params = vars(study.frame(suitability)).values()
    header_rows = [
        (plain_name(species), *grid_params, NODATA) for species in PIXEL_SPECIES
    ]
    return _export(
        study,
        "suitability",
        blocks,
        create_small_table(spark, header_rows, SCHEMAS["raster_layers"]),
    )


def dissolve_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve the internal boundaries within each ecoregion and between the study states.

    Returns one row per connected outline. Unnamed ecoregion polygons are excluded.
    """
    study = Study(spark, data_dir)
    ecoregions = assign(named_polygons(study), kind="'ecoregion'", name="ecoregion")
    states = assign(named_region(study), kind="'region'")
    common_cols = ["kind", "name", "polygon_id", "rings"]
    dissolved = dissolve(
        ecoregions.select(*common_cols).union(states.select(*common_cols)),
        ["kind", "name"],
    )
    return outlines.with_geometry_measures(dissolved).select(
        "kind", "name", "outline_id", "polygon_count", "area_m2", "acres", "rings"
    )
