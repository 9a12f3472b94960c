"""Splits, samples and single-predictor baselines for exploratory analysis before model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import nodata_to_null
from wildgrid.functions.sql import assign
from wildgrid.operators import metrics, ranks, rasters, sampling
from wildgrid.operators.occurrences import XY_COLUMNS, is_species
from wildgrid.plans.ingest import combined
from wildgrid.plans.points import projected
from wildgrid.plans.region import TERRAIN, terrain_frame
from wildgrid.plans.study import Study
from wildgrid.sources.scratch import materialise
from wildgrid.sources.tables import create_small_table
from wildgrid.species import HUMMINGBIRD, JAY, TARGET_SPECIES, plain_name

__all__ = [
    "envelope_classification_report",
    "predictor_average_precision",
    "predictor_roc_auc",
    "spatial_blocks",
    "stratified_sample",
    "stratified_split",
]

SAMPLE_SIZE = 20_000
# The elevation envelope excludes 1 / ENVELOPE_PARTS of a species' records from each tail.
ENVELOPE_PARTS = 20


def _labelled_records(study: Study, species: str) -> DataFrame:
    return study.rows(combined).withColumn("presence", is_species(species))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    species: str = HUMMINGBIRD,
) -> DataFrame:
    """Return an exact, deterministic 80/20 train/test split stratified by species presence."""
    labelled_df = _labelled_records(Study(spark, data_dir, work_dir), species)
    return sampling.to_train_test_split(
        sampling.sample_rows(labelled_df, F.col("presence"), sampling.ONE_FIFTH_QUOTAS)
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, species: str = JAY
) -> DataFrame:
    """Return a deterministic 20,000-record sample that preserves the species' prevalence."""
    labelled_df = _labelled_records(Study(spark, data_dir, work_dir), species)
    quotas = sampling.proportional_quotas(lambda _: SAMPLE_SIZE)
    return (
        sampling.sample_rows(labelled_df, F.col("presence"), quotas)
        .filter("drawn")
        .drop("drawn")
    )


def spatial_blocks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the points at the median easting and report class balance per species and block."""
    points_df = Study(spark, data_dir, work_dir).rows(projected)
    located_df = materialise(
        points_df.select("scientific_name", "x_meters").dropna(subset="x_meters")
    )
    split_x = F.lit(ranks.median(located_df, "x_meters", F.lit(1))).cast("double")
    is_west = F.col("x_meters") < split_x
    counts_df = materialise(
        located_df.groupBy("scientific_name").agg(
            F.count_if(is_west).alias("west"), F.count_if(~is_west).alias("east")
        )
    )
    west_count, east_count = counts_df.agg(F.sum("west"), F.sum("east")).first()
    block_rows = (
        F.when(F.col("block") == "west", west_count)
        .otherwise(east_count)
        .cast("bigint")
    )
    return (
        counts_df.dropna()
        .unpivot("scientific_name", ["west", "east"], "block", "presences")
        .select(
            "scientific_name",
            "block",
            split_x.alias("split_x"),
            block_rows.alias("block_rows"),
            "presences",
            F.try_divide(block_rows - F.col("presences"), "presences").alias(
                "imbalance_ratio"
            ),
        )
    )


def _locations_with_terrain(study: Study, *layers: str) -> DataFrame:
    """Return total and target-species counts per location, with layer values (null for NoData)."""
    species_counts = (
        F.sum(is_species(name)).alias(plain_name(name)) for name in TARGET_SPECIES
    )
    locations_df = (
        study.rows(projected)
        .groupBy(*XY_COLUMNS)
        .agg(F.count("*").alias("records"), *species_counts)
    )
    layer_columns = dict(zip(layers, layers))
    terrain = rasters.Grid(
        study.table("terrain_blocks"), layer_columns, terrain_frame(study)
    )
    sampled_df = rasters.sample(materialise(locations_df), *XY_COLUMNS, [terrain])
    return assign(sampled_df, **{layer: nodata_to_null(layer) for layer in layers})


def _target_species_labels(spark: SparkSession) -> DataFrame:
    """Return a lookup table mapping each target species to its count column name (``label``)."""
    rows = [(species, plain_name(species)) for species in TARGET_SPECIES]
    return create_small_table(spark, rows, "scientific_name string, label string")


def _compute_predictor_metrics(study: Study) -> DataFrame:
    predictors = [*XY_COLUMNS, *TERRAIN]
    count_columns = [*map(plain_name, TARGET_SPECIES)]
    locations_df = _locations_with_terrain(study, *TERRAIN)
    scores_df = locations_df.unpivot(
        ["records", *count_columns], predictors, "predictor", "score"
    ).dropna()
    metrics_df = metrics.compute_ranking_metrics(
        scores_df, ["predictor"], count_columns
    )
    return (
        _target_species_labels(study.spark)
        .withColumn("predictor", F.explode(F.lit(predictors)))
        .join(metrics_df, ["label", "predictor"], "left")
        .fillna(0, ["presences", "absences"])
    )


def predictor_roc_auc(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the univariate ROC AUC of each coordinate and terrain layer per target species."""
    return _compute_predictor_metrics(Study(spark, data_dir, work_dir)).select(
        "scientific_name", "predictor", "presences", "absences", "roc_auc"
    )


def predictor_average_precision(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each predictor's average precision, with prevalence as the random baseline."""
    prevalence = F.try_divide("presences", F.col("presences") + F.col("absences"))
    return _compute_predictor_metrics(Study(spark, data_dir, work_dir)).select(
        "scientific_name",
        "predictor",
        prevalence.alias("prevalence"),
        "average_precision",
    )


def envelope_classification_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate a baseline model that predicts presence within a species' elevation envelope."""
    count_columns = [*map(plain_name, TARGET_SPECIES)]
    counts_df = (
        _locations_with_terrain(Study(spark, data_dir, work_dir), "elevation")
        .dropna(subset="elevation")
        .groupBy("elevation")
        .agg(*(F.sum(name).alias(name) for name in ("records", *count_columns)))
        .unpivot(["elevation", "records"], count_columns, "label", "presences")
    )
    total = F.col("presences_total")
    cumulative = F.col("presences_through")
    lowest_rank = F.ceil(total / ENVELOPE_PARTS)
    highest_rank = F.ceil(total * (ENVELOPE_PARTS - 1) / ENVELOPE_PARTS)
    in_envelope = (cumulative >= lowest_rank) & (
        cumulative - F.col("presences") < highest_rank
    )
    ranked_df = ranks.running_totals(counts_df, ["label"], ["elevation"], ["presences"])
    confusion_df = metrics.confusion_counts(ranked_df, ["label"], in_envelope)
    all_targets_df = (
        _target_species_labels(spark).join(confusion_df, "label", "left").drop("label")
    )
    return metrics.classification_report(all_targets_df)
