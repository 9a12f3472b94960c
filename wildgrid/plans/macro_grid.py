"""Jobs for the 5 km grid, used to model species whose coordinates are obscured."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.geometry import BOUNDS, box_polygons
from wildgrid.functions.units import acres
from wildgrid.models import validation
from wildgrid.models.boosting import PRESENCE_BOOSTING
from wildgrid.operators import components, rasters
from wildgrid.operators.fishnet import CELL_SIDE_M, Fishnet
from wildgrid.operators.occurrences import XY_COLUMNS
from wildgrid.plans.layers import WATER_LAYER, clipped_layers, clipped_terrain
from wildgrid.plans.model_store import ModelFamily
from wildgrid.plans.points import projected
from wildgrid.plans.study import Study, stage
from wildgrid.plans.vegetation import mosaic
from wildgrid.sources.maps import write_map_layer
from wildgrid.species import CUCKOO

__all__ = [
    "fishnet_cells",
    "fishnet_species_presence",
    "macro_grid_features",
    "macro_grid_suitability",
    "presence_zones",
    "train_macro_grid_model",
]

# Layer and zonal statistic per predictor. Min and max avoid averaging out narrow riparian woodland.
CELL_PREDICTORS = {
    "elevation_mean": ("elevation", "mean"),
    "slope_mean": ("slope", "mean"),
    "aspect_mean": ("aspect", "mean"),
    "ndvi_max": ("ndvi", "max"),
    "water_dist_min": (WATER_LAYER, "min"),
}
# Cells missing any of these predictors are excluded from modelling.
KEY_CELL_PREDICTORS = ["elevation_mean", "ndvi_max", "water_dist_min"]


def fishnet(study: Study) -> Fishnet:
    """Return the 5 km grid covering the elevation frame."""
    return Fishnet.over(study.frame("elevation"))


def _count_records_by_cell(study: Study) -> DataFrame:
    species_records = study.rows(projected).filter(F.col("scientific_name").isNotNull())
    return (
        fishnet(study)
        .touching(species_records, *XY_COLUMNS)
        .groupBy("grid_id", "scientific_name")
        .agg(F.count("*").alias("record_count"))
    )


@stage("macro_grid/features")
def cell_features(study: Study) -> DataFrame:
    """Compute zonal statistics and cuckoo presence for each cell with the required predictors."""
    grid = fishnet(study)
    clipped, ndvi, counts = study.prepare(
        clipped_layers, mosaic.rows, _count_records_by_cell
    )
    statistics = grid.zonal_statistics(clipped, study.frame(clipped_terrain)).union(
        grid.zonal_statistics(rasters.as_layer(ndvi, "ndvi"), study.frame(mosaic))
    )
    predictors = (
        F.max(F.when(F.col("layer") == layer, F.col(statistic))).alias(name)
        for name, (layer, statistic) in CELL_PREDICTORS.items()
    )
    presence = F.col("record_count").isNotNull().cast("int")
    return (
        statistics.groupBy("grid_id")
        .agg(*predictors)
        .dropna(subset=KEY_CELL_PREDICTORS)
        .join(counts.filter(F.col("scientific_name") == CUCKOO), "grid_id", "left")
        .select("grid_id", presence.alias("target_presence"), *CELL_PREDICTORS)
    )


def cell_examples(study: Study) -> DataFrame:
    """Return labelled cells with their centre coordinates and a stratified train/test split."""
    cells = fishnet(study).with_geometry(study.stored(cell_features))
    examples = cells.select(
        F.lit(CUCKOO).alias("target_name"),
        "grid_id",
        F.col("target_presence").alias("presence"),
        *XY_COLUMNS,
        *CELL_PREDICTORS,
        F.lit(1).alias("copies"),
    )
    return validation.stratified_split(examples, ["grid_id"], F.col("presence"))


CELL_MODEL = ModelFamily("macro_grid", cell_examples, tuple(CELL_PREDICTORS), (CUCKOO,))


@stage("macro_grid/suitability")
def scored_cells(study: Study) -> DataFrame:
    """Return each modelled cell's bounds and predicted probability of presence."""
    probability = CELL_MODEL.models(study)[CUCKOO].probability()
    cells = fishnet(study).with_geometry(study.stored(cell_features))
    return cells.select(
        "grid_id", "target_presence", *BOUNDS, probability.alias("hsi_probability")
    )


def write_cell_map(study: Study) -> None:
    """Write the modelled cells as polygons with their presence labels, for GIS tools."""
    cells = fishnet(study).with_geometry(study.stored(cell_features))
    properties = ["grid_id", "target_presence"]
    write_map_layer(cells, box_polygons(), properties, study.path("maps/cells"))


def write_suitability_map(study: Study) -> None:
    """Write the modelled cells as polygons with their predicted probabilities, for GIS tools."""
    properties = ["grid_id", "target_presence", "hsi_probability"]
    path = study.path("maps/cell_suitability")
    write_map_layer(study.stored(scored_cells), box_polygons(), properties, path)


def fishnet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 km cells of the elevation frame with their IDs, bounds and centres."""
    return fishnet(Study(spark, data_dir)).cells(spark)


def fishnet_species_presence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count records per species and 5 km cell; a record on a shared edge counts in both cells."""
    return _count_records_by_cell(Study(spark, data_dir, work_dir))


def presence_zones(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge each species' 4-connected occupied cells into consultation zones for fieldwork."""
    study = Study(spark, data_dir, work_dir)
    occupied_cells = (
        fishnet(study)
        .with_geometry(_count_records_by_cell(study))
        .withColumnsRenamed(
            {"cell_col": "col", "cell_row": "row", "grid_id": "zone_id"}
        )
        .select("scientific_name", "col", "row", "zone_id", "record_count")
    )
    aggregations = {"zone_id": F.min, "record_count": F.sum}
    zones = components.connected_patches(
        occupied_cells,
        ["scientific_name"],
        components.FOUR_CONNECTED_OFFSETS,
        aggregations,
    )
    area = acres(F.col("cell_count") * CELL_SIDE_M**2).alias("acres")
    return zones.select(
        "scientific_name", "zone_id", "cell_count", "record_count", area
    )


def macro_grid_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each modelled cell's zonal statistics and cuckoo presence label."""
    study = Study(spark, data_dir, work_dir)
    features = study.replace(cell_features)
    write_cell_map(study)
    return features


def evaluate_cell_model(trials: validation.Trials) -> DataFrame:
    """Evaluate the cell model on its held-out cells and return a single row of metrics."""
    return validation.evaluate_trials(trials, ["target_name"]).drop("target_name")


def train_macro_grid_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int = PRESENCE_BOOSTING.trees,
    depth: int = PRESENCE_BOOSTING.depth,
) -> DataFrame:
    """Train, save and evaluate the cuckoo presence classifier for 5 km cells."""
    return evaluate_cell_model(
        CELL_MODEL.train(Study(spark, data_dir, work_dir), trees, depth)
    )


def macro_grid_suitability(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score every modelled cell with the saved cell model and write the suitability map."""
    study = Study(spark, data_dir, work_dir)
    predictions = study.replace(scored_cells)
    write_suitability_map(study)
    return predictions
