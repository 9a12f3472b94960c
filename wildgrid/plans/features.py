"""The feature matrix: occurrence records enriched with the predictor values at their locations."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import NODATA
from wildgrid.operators import profiling, ranks, rasters
from wildgrid.operators.balance import adaptive_skew_join
from wildgrid.operators.occurrences import XY_COLUMNS, is_species
from wildgrid.operators.rasters import Grid
from wildgrid.plans.ecoregions import (
    TRIAL_POINTS,
    simplified_polygons,
    tagged,
    with_ecoregion,
)
from wildgrid.plans.layers import (
    PREDICTOR_LAYERS,
    PREDICTORS,
    SHARED_LAYERS,
    clipped_layers,
    clipped_terrain,
    has_all_predictors,
)
from wildgrid.plans.points import projected
from wildgrid.plans.region import TERRAIN
from wildgrid.plans.study import Study, stage
from wildgrid.plans.vegetation import mosaic
from wildgrid.session import run_concurrently
from wildgrid.sources.scratch import materialise
from wildgrid.sources.tables import write_folder
from wildgrid.species import HAWK, HUMMINGBIRD, JAY, PIXEL_SPECIES

__all__ = [
    "class_balance",
    "clean_training_rows",
    "feature_matrix",
    "species_habitat_profile",
    "verify_feature_matrix",
]

log = logging.getLogger(__name__)

LABEL_COLUMNS = {"is_hummingbird": HUMMINGBIRD, "is_hawk": HAWK, "is_jay": JAY}


def terrain_grids(study: Study) -> list[Grid]:
    """Return the clipped terrain grid for sampling."""
    return [Grid(study.rows(clipped_terrain), TERRAIN, study.frame(clipped_terrain))]


def predictor_grids(study: Study) -> list[Grid]:
    """Return the grids for sampling all five predictors; NDVI stays on the mosaic's native grid."""
    clipped, ndvi = study.prepare(clipped_layers, mosaic.rows)
    terrain_grid_layers = {
        layer: name for layer, name in PREDICTOR_LAYERS.items() if layer != "ndvi"
    }
    return [
        Grid(clipped, terrain_grid_layers, study.frame(clipped_terrain)),
        Grid(rasters.as_layer(ndvi, "ndvi"), {"ndvi": "ndvi"}, study.frame(mosaic)),
    ]


def _with_predictors(study: Study, points: DataFrame) -> DataFrame:
    """Sample predictors once per distinct location, then add them to the records in one join."""
    locations = materialise(points.select(*XY_COLUMNS).distinct())
    sampled = rasters.sample(locations, *XY_COLUMNS, predictor_grids(study))
    return adaptive_skew_join(points, sampled, XY_COLUMNS).select(
        *points.columns, *PREDICTORS
    )


@stage("features/matrix")
def matrix(study: Study) -> DataFrame:
    """Add the five predictors to every tagged point."""
    points, *_ = study.prepare(tagged, *SHARED_LAYERS)
    return _with_predictors(study, points)


def _materialise_with_ecoregion(study: Study, location_counts: DataFrame) -> DataFrame:
    if study.once(simplified_polygons).worker_copy is None:
        # The input is scanned twice when the index is too large to broadcast.
        location_counts = materialise(location_counts)
    return materialise(with_ecoregion(study, location_counts))


def aggregated_feature_matrix(
    study: Study,
    name: Column,
    terrain_only: bool = False,
    points: DataFrame | None = None,
) -> DataFrame:
    """Return the feature matrix grouped by location and ``name``, with row counts in ``copies``.

    Unless the matrix is already persisted, records are aggregated first so that the polygon and
    raster lookups run only once per location and name. Pass the projected ``points``, if
    available, to avoid recomputing them.
    """
    name = name.alias("scientific_name")
    record_count = F.count("*").alias("copies")
    if study.has(matrix):
        features = study.stored(matrix)
        required_cols = [
            *XY_COLUMNS,
            "ecoregion",
            *(TERRAIN.values() if terrain_only else PREDICTORS),
        ]
        if missing_cols := [
            column for column in required_cols if column not in features.columns
        ]:
            raise ValueError(
                f"The stored feature matrix lacks {missing_cols}; rerun feature_matrix."
            )
        return features.groupBy(name, *required_cols).agg(record_count)
    points = study.rows(projected) if points is None else points
    location_counts = points.groupBy(name, *XY_COLUMNS).agg(record_count)
    # Tag before sampling, or every row buffered for the Python worker would hold a full raster block.
    locations, grids = run_concurrently(
        study.spark,
        lambda: _materialise_with_ecoregion(study, location_counts),
        lambda: terrain_grids(study) if terrain_only else predictor_grids(study),
    )
    return rasters.sample(locations, *XY_COLUMNS, grids)


def feature_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, trial: bool = False
) -> DataFrame:
    """Write every tagged point with its pixel's five predictors, using -9999 for missing values.

    A trial run uses only 50,000 points and writes to a separate path that downstream jobs ignore.
    """
    study = Study(spark, data_dir, work_dir)
    if trial:
        trial_df = _with_predictors(
            study, materialise(study.rows(tagged).limit(TRIAL_POINTS))
        )
        return write_folder(trial_df, study.path(f"trial/{matrix.folder}"))
    return study.replace(matrix)


def verify_feature_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the persisted matrix's size, missing values per predictor and records per species."""
    sections = {
        "missing": {name: F.col(name) == NODATA for name in PREDICTORS},
        "species": {name: F.col("scientific_name") == name for name in PIXEL_SPECIES},
    }
    return profiling.count_report(
        Study(spark, data_dir, work_dir).stored(matrix), sections
    )


def clean_training_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Drop feature rows with missing predictors and add labels for the three pixel species."""
    features = Study(spark, data_dir, work_dir).stored(matrix)
    total_count, complete_count = features.agg(
        F.count("*"), F.count_if(has_all_predictors())
    ).first()
    log.info("Cleaning keeps %d of %d feature rows", complete_count, total_count)
    labels = {column: is_species(species) for column, species in LABEL_COLUMNS.items()}
    return features.filter(has_all_predictors()).withColumns(labels)


def _names_with_complete_predictors(study: Study) -> DataFrame:
    """Return the species names of feature rows that have all predictors, weighted by ``copies``.

    Completeness depends only on location, so the lookups run per location regardless of species.
    The records are then shuffled once to join on location, giving one row per matching polygon.
    """
    if study.has(matrix):
        return aggregated_feature_matrix(study, F.col("scientific_name")).filter(
            has_all_predictors()
        )
    records = materialise(study.rows(projected).select("scientific_name", *XY_COLUMNS))
    locations = aggregated_feature_matrix(study, name=F.lit(""), points=records).filter(
        has_all_predictors()
    )
    return records.join(locations.select(*XY_COLUMNS), XY_COLUMNS).withColumn(
        "copies", F.lit(1)
    )


def class_balance(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report one-vs-rest class balance of complete records to show which species can be modelled."""
    complete_records = _names_with_complete_predictors(Study(spark, data_dir, work_dir))
    presences = F.col("presences")
    counts = materialise(
        complete_records.groupBy("scientific_name").agg(
            F.sum("copies").alias("presences")
        )
    )
    total = counts.agg(F.zeroifnull(F.sum(presences))).first()[0]
    return counts.filter(F.col("scientific_name").isNotNull()).withColumns(
        {
            "absences": total - presences,
            "imbalance_ratio": (total - presences) / presences,
        }
    )


def species_habitat_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics per species and predictor over records with all predictors."""
    predictor_values = (
        aggregated_feature_matrix(
            Study(spark, data_dir, work_dir), F.col("scientific_name")
        )
        .filter(has_all_predictors() & F.col("scientific_name").isNotNull())
        .unpivot(["scientific_name", "copies"], PREDICTORS, "predictor", "observed")
    )
    profile = ranks.describe(
        predictor_values, ["scientific_name", "predictor"], "observed", F.col("copies")
    )
    return profile.withColumnRenamed("value_count", "record_count").drop("stddev_value")
