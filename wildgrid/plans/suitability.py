"""Habitat suitability rasters: every 30 m pixel scored by each species' saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import BLOCK_KEY, NODATA
from wildgrid.functions.sql import assign
from wildgrid.functions.units import pixel_acres
from wildgrid.operators import polygons, rasters
from wildgrid.operators.rasters import PIXEL_KEY
from wildgrid.plans.ecoregions import named_polygons
from wildgrid.plans.layers import SHARED_LAYERS, predictor_blocks
from wildgrid.plans.study import Study, stage
from wildgrid.plans.training import CONTINUOUS_FAMILY
from wildgrid.session import run_concurrently

__all__ = ["suitability_rasters", "suitable_acres_by_ecoregion"]

# Habitat with suitability strictly above this threshold is at high risk from construction.
HIGH_SUITABILITY = 0.70


@stage("rasters/suitability", grid="elevation", partition_by=("scientific_name",))
def suitability(study: Study) -> DataFrame:
    """Predict each species' presence probability for the blocks of the predictor stack."""
    study.keep(*SHARED_LAYERS)
    models, blocks = study.prepare(CONTINUOUS_FAMILY.models, predictor_blocks)
    scores = (
        model.block_probabilities().cast("array<float>").alias(species)
        for species, model in models.items()
    )
    return blocks.select(*BLOCK_KEY, *scores).unpivot(
        BLOCK_KEY, None, "scientific_name", "pixels"
    )


def suitability_rasters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write one suitability raster per species, with -9999 where a predictor is missing."""
    blocks = Study(spark, data_dir, work_dir).replace(suitability)
    return rasters.pixel_rows(blocks, "hsi", ["scientific_name"]).select(
        "scientific_name", *PIXEL_KEY, (F.col("hsi") != NODATA).alias("is_valid"), "hsi"
    )


def suitable_acres_by_ecoregion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sum highly suitable habitat by species and ecoregion as a baseline for impact assessment."""
    study = Study(spark, data_dir, work_dir)
    grid = study.frame(suitability)
    lattice = polygons.block_lattice(grid)
    blocks, zones = run_concurrently(
        spark,
        lambda: study.stored(suitability),
        lambda: polygons.index_zones(named_polygons(study), ["ecoregion"], lattice),
    )
    outside_zones = assign(
        zones.mask_any(blocks, grid), mask="transform(mask, word -> ~word)"
    )
    masked = zones.mask_each(blocks, grid).unionByName(
        outside_zones, allowMissingColumns=True
    )
    keys = ["scientific_name", "ecoregion"]
    hsi = F.col("pixels")
    high_count = F.count_if(hsi > HIGH_SUITABILITY)
    return (
        rasters.unpack_masked(masked, ["pixels"], keys)
        .filter(hsi != NODATA)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scored_pixels"),
            high_count.alias("high_pixels"),
            pixel_acres(high_count).alias("high_acres"),
            F.avg(hsi).alias("mean_hsi"),
        )
    )
