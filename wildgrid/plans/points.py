"""Project occurrences to equal-area coordinates and aggregate them by species and 150 m cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.projection import to_degrees
from wildgrid.operators import occurrences
from wildgrid.operators.occurrences import POINT_COLUMNS, SUMMARY_CELL_KEY
from wildgrid.plans.ingest import cleaned_reports, combined, zero_filled
from wildgrid.plans.study import Study, stage

__all__ = [
    "approx_species_range",
    "grid_cells_lonlat",
    "grid_summary_150m",
    "project_points",
    "top_species",
]

TOP_SPECIES = 10
# Theta sketches with 2^14 entries are exact up to that cardinality, with about 0.8% error above it.
SKETCH_BITS = 14


@stage("occurrences/points")
def projected(study: Study) -> DataFrame:
    """Return the combined records with projected coordinates in metres."""
    if study.has(combined) or study.has(zero_filled):
        return occurrences.project_to_meters(study.rows(combined)).select(
            *POINT_COLUMNS
        )
    checklists_df = occurrences.project_checklists(study.table("checklists"))
    sightings_df = study.table("sightings")
    reports_df = study.rows(cleaned_reports)
    return occurrences.build_occurrence_points(checklists_df, sightings_df, reports_df)


@stage("occurrences/grid_150m")
def grid_summary(study: Study) -> DataFrame:
    """Count records and birds per 150 m cell and species from the current combined records."""
    return occurrences.summarise_grid(projected.build(study))


def top_species(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten most recorded species with their total bird counts."""
    records_df = Study(spark, data_dir, work_dir).rows(combined)
    return (
        occurrences.count_records(records_df, "scientific_name")
        .withColumnRenamed("record_count", "total_sightings")
        .orderBy(F.desc("total_sightings"), F.asc_nulls_last("scientific_name"))
        .limit(TOP_SPECIES)
    )


def project_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every combined record with coordinates in metres, null if it has no valid location."""
    study = Study(spark, data_dir, work_dir)
    study.prepare(combined)
    return study.replace(projected)


def grid_summary_150m(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write record and bird counts per species and 150 m cell."""
    study = Study(spark, data_dir, work_dir)
    study.prepare(combined)
    return study.replace(grid_summary)


def grid_cells_lonlat(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the occupied 150 m cells within the terrain extent in lon/lat, for web maps."""
    study = Study(spark, data_dir, work_dir)
    longitude, latitude = to_degrees(*SUMMARY_CELL_KEY)
    cells_df = study.rows(projected).groupBy(*occurrences.summary_cell()).count()
    return cells_df.filter(
        study.frame("elevation").has_point(*SUMMARY_CELL_KEY)
    ).selectExpr(
        *SUMMARY_CELL_KEY,
        f"{longitude} AS longitude",
        f"{latitude} AS latitude",
        "count AS total_checklists",
    )


def approx_species_range(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct 150 m cells per species, shuffling theta sketches instead of cells."""
    cell_hash = F.xxhash64(*occurrences.summary_cell())
    return (
        Study(spark, data_dir, work_dir)
        .rows(projected)
        .dropna(subset=["scientific_name", "x_meters"])
        .groupBy("scientific_name")
        .agg(
            F.count("*").alias("record_count"),
            F.theta_sketch_estimate(F.theta_sketch_agg(cell_hash, SKETCH_BITS)).alias(
                "occupied_cells"
            ),
        )
    )
