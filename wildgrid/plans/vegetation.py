"""Jobs that build the vegetation layers and report on their quality and dense patches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import BLOCK_KEY, NODATA
from wildgrid.functions.units import pixel_acres
from wildgrid.operators import components, metrics, rasters, vegetation
from wildgrid.plans.region import elevation_extent, region_lon_lat_bounds
from wildgrid.plans.study import Study, stage
from wildgrid.sources.tables import MissingDataError, read_table

__all__ = [
    "ndvi_agreement",
    "ndvi_composite",
    "ndvi_mosaic",
    "ndvi_resample",
    "scene_cloud_summary",
    "vegetation_patches",
]

DENSE_NDVI_THRESHOLD = 0.70


@stage("rasters/ndvi_composite", grid="ndvi")
def composite(study: Study) -> DataFrame:
    """Compute each pixel's seasonal median NDVI and cloud-free observation count."""
    scenes = study.table("scene_blocks")
    return vegetation.composite(
        scenes, study.frame("ndvi"), region_lon_lat_bounds(study)
    )


@stage("rasters/ndvi_mosaic", grid="ndvi")
def mosaic(study: Study) -> DataFrame:
    """Mosaic the exported vegetation tiles into a single layer."""
    tiles = study.table("ndvi_blocks")
    if tiles.isEmpty():
        raise MissingDataError(
            "The vegetation export, ndvi_blocks, has no tiles to stitch."
        )
    return vegetation.mosaic(tiles)


@stage("aligned_stack/ndvi", grid="elevation")
def resampled(study: Study) -> DataFrame:
    """Resample the mosaic onto the blocks of the elevation layer."""
    return vegetation.resample(
        study.rows(mosaic),
        study.frame(mosaic),
        elevation_extent(study),
        study.frame("elevation"),
    )


def explode_composite_pixels(blocks: DataFrame) -> DataFrame:
    """Explode a stored composite into one row per pixel."""
    return rasters.unpack(
        blocks.withColumnRenamed("pixels", "ndvi"), ["ndvi", "clear_count"]
    )


def ndvi_composite(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each pixel's median cloud-free NDVI for the monsoon season, using both satellites."""
    return explode_composite_pixels(Study(spark, data_dir, work_dir).replace(composite))


def ndvi_mosaic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mosaic the overlapping tiles of a vegetation export and write them as a single layer."""
    return rasters.pixel_rows(Study(spark, data_dir, work_dir).replace(mosaic), "ndvi")


def ndvi_resample(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the mosaic resampled to the terrain grid, so it can be stacked with terrain layers."""
    return rasters.pixel_rows(
        Study(spark, data_dir, work_dir).replace(resampled), "ndvi"
    )


def scene_cloud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each satellite scene is masked by cloud, shadow or invalid values."""
    return vegetation.cloud_summary(read_table(spark, data_dir, "scene_blocks"))


def ndvi_agreement(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate last season's mosaic as a per-pixel prediction of this season's composite."""
    study = Study(spark, data_dir, work_dir)
    observed, predicted = study.prepare(composite.rows, mosaic.rows)
    joined = observed.withColumnRenamed("pixels", "observed").join(
        predicted.withColumnRenamed("pixels", "predicted"), BLOCK_KEY
    )
    pixels = rasters.unpack(joined, ["observed", "predicted"]).filter(
        (F.col("observed") != NODATA) & (F.col("predicted") != NODATA)
    )
    metrics_df = metrics.compute_regression_metrics(pixels, "observed", "predicted")
    return metrics_df.withColumnRenamed("row_count", "pixel_count")


def vegetation_patches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find connected patches of dense vegetation, such as riparian woodland, and their acreage."""
    dense_pixels = (
        rasters.pixel_rows(Study(spark, data_dir, work_dir).rows(mosaic), "ndvi")
        .filter(F.col("ndvi") > DENSE_NDVI_THRESHOLD)
        .toDF("col", "row", "ndvi_max")
    )
    patches = components.connected_patches(
        dense_pixels, [], components.EIGHT_CONNECTED_OFFSETS, {"ndvi_max": F.max}
    )
    pixel_count = F.col("cell_count")
    return patches.select(
        "first_col",
        "first_row",
        pixel_count.alias("pixel_count"),
        pixel_acres(pixel_count).alias("acres"),
        "ndvi_max",
    )
