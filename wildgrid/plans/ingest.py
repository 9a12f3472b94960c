"""Ingest the raw feeds into the combined occurrence table and validate each stage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.sql import assign
from wildgrid.functions.text import binomial, blank_to_null
from wildgrid.operators import occurrences, profiling, ranks
from wildgrid.operators.balance import repartition_without_buffering
from wildgrid.plans.study import Stage, Study, stage
from wildgrid.session import run_concurrently
from wildgrid.sources.feeds import get_feed_glob, read_feed, materialise_feed
from wildgrid.sources.tables import labels, read_folder, read_table, write_folder
from wildgrid.species import TARGET_SPECIES

__all__ = [
    "checklist_feed_counts",
    "checklist_zero_fill",
    "merge_interim_folders",
    "merge_occurrences",
    "occurrence_ingest",
    "occurrence_reject_audit",
    "species_zero_fill",
    "target_species_table",
    "validate_merged_occurrences",
    "validate_occurrence_interim",
    "validate_zero_fill",
]

log = logging.getLogger(__name__)

SPECIES_TABLE = "species_observations"
TOP_COUNTS = 10
ALL_SOURCES = "all"


@stage("interim/occurrence_reports")
def cleaned_reports(study: Study) -> DataFrame:
    """Return the typed occurrence reports that are valid for modelling."""
    return occurrences.clean_reports(study.table("occurrence_reports"))


@stage("interim/checklists")
def zero_filled(study: Study) -> DataFrame:
    """Left-join checklists to sightings, filling missing counts with zero."""
    return occurrences.zero_fill(study.table("checklists"), study.table("sightings"))


@stage("occurrences/combined")
def combined(study: Study) -> DataFrame:
    """Union the records of both feeds under a common schema."""
    reports = study.rows(cleaned_reports)
    if study.has(zero_filled):
        return occurrences.merge_feeds(study.stored(zero_filled), reports)
    return occurrences.build_occurrence_records(
        study.table("checklists"), study.table("sightings"), reports
    )


def occurrence_ingest(
    spark: SparkSession, reports_pattern: str, output_dir: str
) -> DataFrame:
    """Parse the occurrence feed's text files and write the records that are valid for modelling."""
    reports = materialise_feed(spark, reports_pattern, "occurrence_reports")
    valid_reports = write_folder(occurrences.clean_reports(reports), output_dir)
    log.info("Kept %d occurrence reports", valid_reports.count())
    return valid_reports


def checklist_feed_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Count rows and distinct checklists per state in the checklist and sighting feeds."""
    checklists, sightings = (
        read_feed(spark, get_feed_glob(feeds_dir, feed), feed).select(
            F.lit(feed).alias("feed"), "state_code", occurrences.CHECKLIST_ID
        )
        for feed in ("checklists", "sightings")
    )
    # Gzip is not splittable, so repartition first or one task would hold all of a state's checklists.
    return (
        repartition_without_buffering(
            checklists.union(sightings).fillna(""), occurrences.CHECKLIST_ID
        )
        .groupBy("feed", "state_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(occurrences.CHECKLIST_ID).alias("checklist_count"),
        )
    )


def checklist_zero_fill(
    spark: SparkSession,
    checklists_pattern: str,
    sightings_pattern: str,
    output_dir: str,
) -> DataFrame:
    """Join and write the checklist and sighting feeds, keeping checklists with no sightings."""
    checklists, sightings = run_concurrently(
        spark,
        lambda: materialise_feed(spark, checklists_pattern, "checklists"),
        lambda: materialise_feed(spark, sightings_pattern, "sightings"),
    )
    return write_folder(occurrences.zero_fill(checklists, sightings), output_dir)


def merge_interim_folders(
    spark: SparkSession, checklists_dir: str, reports_dir: str, output_dir: str
) -> DataFrame:
    """Combine the interim tables at the given paths and write them as one occurrence table."""
    interim_tables = read_folder(spark, checklists_dir), read_folder(spark, reports_dir)
    return write_folder(occurrences.merge_feeds(*interim_tables), output_dir)


def merge_occurrences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Combine the study's two interim tables under a common schema and write the result."""
    study = Study(spark, data_dir, work_dir)
    study.prepare(zero_filled, cleaned_reports)
    return study.replace(combined)


def occurrence_reject_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count occurrence reports by species and cleaning outcome, and quarantine rejected rows."""
    study = Study(spark, data_dir, work_dir)
    classified_reports = assign(
        study.table("occurrence_reports"), outcome=occurrences.report_outcome()
    )
    rejected_reports = classified_reports.filter(F.col("outcome") != occurrences.KEPT)
    write_folder(rejected_reports, study.path("quarantine/occurrence_reports"))
    species_name = F.expr(binomial(blank_to_null("scientific_name"))).alias(
        "scientific_name"
    )
    return classified_reports.groupBy("outcome", species_name).agg(
        F.count("*").alias("row_count")
    )


def _load_table_for_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None, target_stage: Stage
) -> DataFrame:
    """Read a stage's output from ``work_dir``, failing rather than rebuilding it if it is missing.

    If no ``work_dir`` is given, the table is first built in a scratch directory.
    """
    study = Study(spark, data_dir, work_dir)
    return (
        read_folder(spark, study.path(target_stage.folder))
        if work_dir
        else study.stored(target_stage)
    )


def validate_occurrence_interim(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the data type and null count of each column of the stored occurrence reports."""
    return profiling.profile_columns(
        _load_table_for_validation(spark, data_dir, work_dir, cleaned_reports)
    )


def validate_zero_fill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the checklist table's row count, null counts and most frequent observation counts."""
    checklists = _load_table_for_validation(spark, data_dir, work_dir, zero_filled)
    null_checks = {name: F.isnull(name) for name in checklists.columns}
    top_counts = profiling.most_frequent(checklists, "observation_count", TOP_COUNTS)
    return profiling.count_report(checklists, {"nulls": null_checks}).unionByName(
        top_counts.withColumn("section", F.lit("top_counts"))
    )


def validate_merged_occurrences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the row count and the distribution of bird counts in the combined table, by source."""
    frequencies = (
        _load_table_for_validation(spark, data_dir, work_dir, combined)
        .groupBy("source", "observation_count")
        .count()
        .withColumn("source", F.explode(F.array("source", F.lit(ALL_SOURCES))))
    )
    row_counts = (
        frequencies.unionByName(
            labels(spark, source=[ALL_SOURCES]), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(F.sum("count").alias("row_count"))
    )
    statistics = ranks.describe(
        frequencies, ["source"], "observation_count", F.col("count")
    )
    return row_counts.join(statistics, "source", "left").fillna(
        0, ["row_count", "value_count"]
    )


def species_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a detection or non-detection row for each complete checklist and target species."""
    checklists, sightings = (
        read_table(spark, data_dir, t) for t in ("checklists", "sightings")
    )
    return occurrences.build_detections(checklists, sightings, TARGET_SPECIES)


def target_species_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the catalog table of target species records and export it as Parquet."""
    study = Study(spark, data_dir, work_dir)
    records = occurrences.select_target_records(
        study.rows(zero_filled), study.rows(cleaned_reports)
    )
    records.write.saveAsTable(
        SPECIES_TABLE,
        "parquet",
        "overwrite",
        path=study.path(f"catalog/{SPECIES_TABLE}"),
    )
    exported = write_folder(
        spark.table(SPECIES_TABLE), study.path(f"exports/{SPECIES_TABLE}")
    )
    for name, count in sorted(exported.groupBy("common_name").count().collect()):
        log.info("%s: %d records", name, count)
    return exported
