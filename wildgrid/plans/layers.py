"""Build, validate and stack the predictor layers on the terrain grid."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import NODATA_BLOCK, BLOCK_KEY, NODATA, is_valid
from wildgrid.functions.sql import double
from wildgrid.operators import rasters, terrain, water
from wildgrid.operators.dissolve import dissolve
from wildgrid.operators.rasters import PIXEL_KEY
from wildgrid.plans.region import (
    TERRAIN,
    cutline,
    elevation_extent,
    named_region,
    terrain_frame,
)
from wildgrid.plans.study import FRAMED_LAYERS, Study, stage
from wildgrid.plans.vegetation import mosaic, resampled
from wildgrid.session import run_concurrently
from wildgrid.sources.maps import write_map_layer
from wildgrid.sources.sheets import Area
from wildgrid.sources.tables import labels

__all__ = [
    "approx_layer_quantiles",
    "clip_raster_stack",
    "derive_slope_aspect",
    "distance_to_water",
    "predictor_stack",
    "raster_alignment_report",
    "raster_value_stats",
    "water_mask",
]

WATER_LAYER = "distance_to_water"

# Maps each predictor layer to its column name in predictor tables.
PREDICTOR_LAYERS = {**TERRAIN, "ndvi": "ndvi", WATER_LAYER: "distance_to_water_m"}
PREDICTORS = list(PREDICTOR_LAYERS.values())

# Source layers with this prefix are already clipped copies, so clipping skips them.
CLIPPED_PREFIX = "aligned_"

QUANTILE_PERCENTS = (5, 25, 50, 75, 95)
# The rank error of an approximate quantile is at most the value count divided by this.
QUANTILE_ACCURACY = 5000


@stage("rasters/terrain", grid="elevation", partition_by=("layer",))
def raw_terrain(study: Study) -> DataFrame:
    """Return the raw terrain layers, to be stored in a layout suited to small-area reads."""
    terrain_frame(study)
    return study.table("terrain_blocks").filter(F.col("layer").isin(*TERRAIN))


@stage("aligned_stack/terrain", grid="elevation", partition_by=("layer",))
def clipped_terrain(study: Study) -> DataFrame:
    """Clip the terrain layers to the study region, excluding already clipped copies."""
    unclipped = study.table("terrain_blocks").filter(
        ~F.col("layer").startswith(CLIPPED_PREFIX)
    )
    return study.once(cutline).clip(unclipped)


@stage("rasters/derived_terrain", grid="elevation", partition_by=("layer",))
def derived_terrain(study: Study) -> DataFrame:
    """Derive the slope and aspect layers from the elevation layer."""
    elevation = study.table("terrain_blocks").filter(F.col("layer") == "elevation")
    slope_aspect = terrain.slope_and_aspect(elevation, study.frame("elevation").res)
    return slope_aspect.unpivot(BLOCK_KEY, None, "layer", "pixels")


@stage("rasters/distance_to_water", grid="elevation")
def water_distance(study: Study) -> DataFrame:
    """Compute the distance in metres to the nearest stream over the elevation layer's blocks."""
    frame = study.frame("elevation")
    stream_pixels = water.rasterise_lines(study.table("flowlines"), frame)
    return water.distance_raster(stream_pixels, elevation_extent(study), frame)


# Input layers shared by training and pixel scoring.
SHARED_LAYERS = (clipped_terrain, water_distance, mosaic)


def clipped_layers(study: Study, area: Area | None = None) -> DataFrame:
    """Return the terrain and distance-to-water blocks, clipped to the study region."""
    rasters.require_aligned(
        {s.folder: study.frame(s) for s in (clipped_terrain, water_distance)}
    )
    region, clipped, distance = run_concurrently(
        study.spark,
        lambda: study.once(cutline),
        lambda: study.rows(clipped_terrain, area),
        lambda: study.rows(water_distance, area),
    )
    if not study.has(water_distance):
        # Computing distances and clipping in one Spark stage would need two Python workers per task.
        distance = distance.repartition(*BLOCK_KEY)
    return clipped.unionByName(region.clip(rasters.as_layer(distance, WATER_LAYER)))


def predictor_blocks(study: Study, positions: DataFrame | None = None) -> DataFrame:
    """Return clipped elevation blocks with an array per predictor, only at ``positions`` if set."""
    rasters.require_aligned(
        {s.folder: study.frame(s) for s in (clipped_terrain, resampled)}
    )
    area = None if positions is None else Area.around(positions)
    clipped, ndvi = run_concurrently(
        study.spark,
        lambda: clipped_layers(study, area),
        lambda: study.rows(resampled, area),
    )
    layers = clipped.unionByName(rasters.as_layer(ndvi, "ndvi"))
    if positions is not None:
        layers = rasters.select_blocks_at(layers, positions)
    return (
        rasters.stack(layers, PREDICTOR_LAYERS)
        .filter(F.col("elevation_m").isNotNull())
        .withColumns(
            {name: F.expr(f"coalesce({name}, {NODATA_BLOCK})") for name in PREDICTORS}
        )
    )


def has_all_predictors() -> Column:
    """Return a predicate that is true when none of the five predictors is missing."""
    return F.expr(" AND ".join(f"{name} != {double(NODATA)}" for name in PREDICTORS))


def predictor_pixels(study: Study) -> DataFrame:
    """Explode ``predictor_blocks`` to one row per pixel and add the ``is_valid`` flag."""
    pixels = rasters.unpack(predictor_blocks(study), PREDICTORS)
    return pixels.withColumn("is_valid", has_all_predictors())


def source_layers(study: Study) -> DataFrame:
    """Union the blocks of the raw terrain layers and the vegetation mosaic."""
    terrain_blocks = study.table("terrain_blocks").filter(F.col("layer").isin(*TERRAIN))
    return terrain_blocks.unionByName(rasters.as_layer(study.rows(mosaic), "ndvi"))


def write_region(study: Study) -> None:
    """Dissolve the study region and write it as a boundary layer for GIS tools."""
    outlines = dissolve(named_region(study), ["name"])
    write_map_layer(outlines, "array(rings)", ["name"], study.path("maps/study_region"))


def clip_raster_stack(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the terrain layers clipped to the study region, with nodata normalised to -9999."""
    study = Study(spark, data_dir, work_dir)
    _, blocks = study.prepare(
        write_region, lambda study_view: study_view.replace(clipped_terrain)
    )
    return rasters.pixel_rows(blocks, "pixel_value", ["layer"])


def derive_slope_aspect(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write slope and aspect derived from elevation, for terrain data that lacks them."""
    columns = {layer: TERRAIN[layer] for layer in ("slope", "aspect")}
    blocks = Study(spark, data_dir, work_dir).replace(derived_terrain)
    return rasters.unpack(rasters.stack(blocks, columns), list(columns.values()))


def water_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterise streams onto the terrain grid and count the distinct streams per pixel."""
    study = Study(spark, data_dir)
    stream_pixels = water.rasterise_lines(
        study.table("flowlines"), study.frame("elevation")
    )
    return stream_pixels.groupBy(*PIXEL_KEY).agg(
        F.count_distinct("comid").alias("line_count")
    )


def distance_to_water(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each terrain pixel's exact distance to the nearest stream, with no distance limit."""
    blocks = Study(spark, data_dir, work_dir).replace(water_distance)
    return rasters.pixel_rows(blocks, PREDICTOR_LAYERS[WATER_LAYER])


def predictor_stack(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return every pixel of the study region with its five predictors and an ``is_valid`` flag."""
    return predictor_pixels(Study(spark, data_dir, work_dir))


def _pixel_bounds(
    first_col: Column, last_row: Column, last_col: Column, first_row: Column
) -> list:
    """Return a pixel range's bounding box columns in metres, using each row's raster header."""
    x0 = F.col("x0")
    y0 = F.col("y0")
    res = F.col("res")
    return [
        (x0 + first_col * res).alias("min_x"),
        (y0 - (last_row + 1) * res).alias("min_y"),
        (x0 + (last_col + 1) * res).alias("max_x"),
        (y0 - first_row * res).alias("max_y"),
    ]


def raster_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each predictor layer's frame, flagging those missing or misaligned with elevation."""
    study = Study(spark, data_dir)
    block_counts = (
        study.table("terrain_blocks")
        .unionByName(rasters.as_layer(study.table("ndvi_blocks"), "ndvi"))
        .groupBy("layer")
        .agg(F.count_distinct(*BLOCK_KEY).alias("stored_blocks"))
    )
    headers = study.table("raster_layers").filter(
        F.col("layer").isin(*PREDICTOR_LAYERS)
    )
    matches = [
        F.col(name).eqNullSafe(v) for name, v in vars(study.frame("elevation")).items()
    ]
    return (
        labels(spark, layer=PREDICTOR_LAYERS)
        .join(headers, "layer", "left")
        .join(block_counts, "layer", "left")
        .select(
            "layer",
            F.isnull("res").alias("is_missing"),
            "crs",
            "width",
            "height",
            "res",
            *_pixel_bounds(F.lit(0), F.col("height") - 1, F.col("width") - 1, F.lit(0)),
            F.least(*matches).alias("is_aligned"),
            F.zeroifnull("stored_blocks").alias("stored_blocks"),
        )
    )


def raster_value_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each layer's value range and mean, and the bounding box of its valid pixels."""
    study = Study(spark, data_dir, work_dir)
    valid_count = F.zeroifnull("valid_count")
    return (
        study.table("raster_layers")
        .filter(F.col("layer").isin(*FRAMED_LAYERS))
        .join(rasters.value_statistics(source_layers(study)), "layer", "left")
        .select(
            "layer",
            F.zeroifnull("pixel_count").alias("pixel_count"),
            valid_count.alias("valid_count"),
            (valid_count > 0).alias("has_data"),
            "min_value",
            "max_value",
            "mean_value",
            *_pixel_bounds(
                *map(F.col, ("first_col", "last_row", "last_col", "first_row"))
            ),
        )
    )


def approx_layer_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate five quantiles of each layer's valid values using mergeable sketches."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    quantiles = F.percentile_approx("value", probabilities, QUANTILE_ACCURACY)
    quantiles_by_percent = F.map_from_arrays(F.lit(list(QUANTILE_PERCENTS)), quantiles)
    return (
        rasters.pixel_rows(
            source_layers(Study(spark, data_dir, work_dir)), "value", ["layer"]
        )
        .filter(is_valid("value"))
        .groupBy("layer")
        .agg(
            F.count("*").alias("valid_count"), quantiles_by_percent.alias("by_percent")
        )
        .select("*", F.explode("by_percent").alias("pct", "quantile_value"))
        .select("layer", "pct", "valid_count", "quantile_value")
    )
