"""Clip stored rasters to proposed route corridors for detailed analysis."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import BLOCK_KEY, BLOCK_SIDE, NODATA
from wildgrid.operators import corridors
from wildgrid.plans.layers import WATER_LAYER, raw_terrain, water_distance
from wildgrid.plans.region import TERRAIN
from wildgrid.plans.study import Stage, Study
from wildgrid.plans.suitability import suitability
from wildgrid.plans.vegetation import composite, mosaic
from wildgrid.session import map_concurrently, run_concurrently
from wildgrid.sources.scratch import materialise
from wildgrid.sources.sheets import Area
from wildgrid.sources.tables import write_folder
from wildgrid.species import PIXEL_SPECIES

__all__ = ["extract_raster_windows"]

# Maps each layer that supports window extraction to the stage that stores it.
LAYER_STAGES = {
    **dict.fromkeys(TERRAIN, raw_terrain),
    "ndvi": mosaic,
    "ndvi_composite": composite,
    WATER_LAYER: water_distance,
    **dict.fromkeys(PIXEL_SPECIES, suitability),
}


def _build_masked_windows(
    study: Study, routes: DataFrame, raster: Stage, layers: Sequence[str]
) -> DataFrame:
    masks, _ = run_concurrently(
        study.spark,
        lambda: materialise(corridors.build_block_masks(routes, study.frame(raster))),
        lambda: study.stored(raster),
    )
    stage_layers = [layer for layer in layers if LAYER_STAGES[layer] == raster]
    layer_col = (
        F.col(*raster.partition_by) if raster.partition_by else F.lit(stage_layers[0])
    )
    pixels = F.col("pixels").cast("array<double>")
    blocks = study.stored(raster, Area.around(masks)).filter(
        layer_col.isin(stage_layers)
    )
    return corridors.masked_windows(
        masks, blocks.select(layer_col.alias("layer"), *BLOCK_KEY, pixels)
    )


def extract_raster_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    routes_path: str | None = None,
    layers: str = "elevation,slope,aspect,ndvi",
    output_dir: str | None = None,
) -> DataFrame:
    """Write each layer's blocks that intersect each route's corridor, with -9999 outside it.

    Layers are materialised once in the study, and only the parts around the routes are read.
    ``routes_path`` overrides the study's routes table. ``layers`` may also include
    ndvi_composite, distance_to_water, or a species' scientific name for its suitability raster.
    """
    names = layers.split(",")
    if unknown := set(names) - set(LAYER_STAGES):
        raise ValueError(
            f"There are no layers {sorted(unknown)}, only {list(LAYER_STAGES)}."
        )
    study = Study(spark, data_dir, work_dir, proposed_routes=routes_path)
    routes = corridors.project_routes(study.table("proposed_routes"))
    stages = dict.fromkeys(LAYER_STAGES[name] for name in names)
    windows = map_concurrently(
        spark,
        lambda raster: _build_masked_windows(study, routes, raster, names),
        stages,
    )
    grids = {name: vars(study.frame(LAYER_STAGES[name])) for name in names}
    return write_folder(
        reduce(DataFrame.unionByName, windows),
        output_dir or study.path("routes/windows"),
        header={"frames": grids, "block_side": BLOCK_SIDE, "nodata": NODATA},
    )
