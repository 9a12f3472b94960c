"""Training and evaluation of the pixel-scale models."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.models import boosting, explain, validation
from wildgrid.models.boosting import PRESENCE_BOOSTING
from wildgrid.operators import metrics, rasters, sampling
from wildgrid.operators.occurrences import XY_COLUMNS
from wildgrid.operators.rasters import PIXEL_KEY
from wildgrid.plans.features import aggregated_feature_matrix
from wildgrid.plans.layers import PREDICTORS, has_all_predictors, predictor_blocks
from wildgrid.plans.model_store import ModelFamily
from wildgrid.plans.region import TERRAIN
from wildgrid.plans.study import Study
from wildgrid.session import map_concurrently
from wildgrid.sources.scratch import materialise
from wildgrid.sources.tables import create_small_table
from wildgrid.species import HUMMINGBIRD, PIXEL_SPECIES

__all__ = [
    "compare_model_sizes",
    "evaluate_saved_models",
    "holdout_predictions",
    "sample_valid_pixels",
    "train_continuous_models",
    "train_multispecies_models",
    "train_ndvi_regressor",
    "train_terrain_model",
]

TARGET_ROC_AUC = 0.80

# The NDVI regressor uses a 10% pixel sample, with 20% of that sample held out for testing.
PIXELS_PER_SAMPLE = 10
SAMPLES_PER_TEST = 5
NDVI_BOOSTING_PARAMS = boosting.BoostingParams(
    trees=200, depth=8, learning_rate=0.1, bins=256
)
NDVI_PREDICTORS = [name for name in PREDICTORS if name != "ndvi"]

SPECIES_KEY = ["scientific_name"]


def _modelled_species_name(*species: str) -> Column:
    """Return the species name if it is modelled, else null so other species aggregate together."""
    return F.when(F.col("scientific_name").isin(*species), F.col("scientific_name"))


def habitat_examples(study: Study) -> DataFrame:
    """Build labelled train/test examples per pixel species from records with all predictors."""
    features = aggregated_feature_matrix(study, _modelled_species_name(*PIXEL_SPECIES))
    return validation.build_species_examples(
        features.filter(has_all_predictors()), PIXEL_SPECIES
    )


def terrain_examples(study: Study) -> DataFrame:
    """Build labelled hummingbird train/test examples, including records with missing values."""
    features = aggregated_feature_matrix(
        study, _modelled_species_name(HUMMINGBIRD), terrain_only=True
    )
    return validation.build_species_examples(features, [HUMMINGBIRD])


CONTINUOUS_FAMILY = ModelFamily(
    "continuous", habitat_examples, tuple(PREDICTORS), PIXEL_SPECIES
)
ECOREGION_FAMILY = ModelFamily(
    "ecoregion", habitat_examples, (*PREDICTORS, "ecoregion"), PIXEL_SPECIES
)
TERRAIN_FAMILY = ModelFamily(
    "terrain", terrain_examples, (*TERRAIN.values(), "ecoregion"), (HUMMINGBIRD,)
)


def train_continuous_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int = PRESENCE_BOOSTING.trees,
    depth: int = PRESENCE_BOOSTING.depth,
) -> DataFrame:
    """Fit, save and evaluate one habitat classifier per species on the five numeric predictors."""
    trials = CONTINUOUS_FAMILY.train(Study(spark, data_dir, work_dir), trees, depth)
    return validation.evaluate_trials(trials, SPECIES_KEY)


def train_multispecies_models(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int = PRESENCE_BOOSTING.trees,
    depth: int = PRESENCE_BOOSTING.depth,
) -> DataFrame:
    """Fit and save classifiers with an added ecoregion feature; return classification reports."""
    trials = ECOREGION_FAMILY.train(Study(spark, data_dir, work_dir), trees, depth)
    return validation.build_classification_reports(trials, SPECIES_KEY)


def train_terrain_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trees: int = PRESENCE_BOOSTING.trees,
    depth: int = PRESENCE_BOOSTING.depth,
) -> DataFrame:
    """Fit and save the hummingbird model for site risk maps; return its classification report."""
    trials = TERRAIN_FAMILY.train(Study(spark, data_dir, work_dir), trees, depth)
    return validation.build_classification_reports(trials, SPECIES_KEY).drop(
        *SPECIES_KEY
    )


def compare_model_sizes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    species: str = HUMMINGBIRD,
    trees: str = "4,8,16",
    depths: str = "4,6",
) -> DataFrame:
    """Grid-search tree count and depth on a 20% validation split of the training data.

    The test set is not used, so it still gives an unbiased evaluation of the chosen parameters.
    Each depth is fitted once, and the ensemble is truncated to obtain the smaller models.
    """
    examples = CONTINUOUS_FAMILY.examples_of(Study(spark, data_dir, work_dir), species)
    tuning_df = materialise(
        validation.validation_split(examples, ["presence", *XY_COLUMNS, "ecoregion"])
    )
    tree_counts = [int(count) for count in trees.split(",")]

    def fit(depth: str) -> boosting.PresenceModel:
        params = replace(PRESENCE_BOOSTING, trees=max(tree_counts), depth=int(depth))
        return boosting.fit_presence_model(tuning_df, PREDICTORS, params)

    trials = {}
    for model in map_concurrently(spark, fit, depths.split(",")):
        for count in tree_counts:
            truncated = replace(model, trees=model.trees[:count])
            trials[f"{count}", f"{model.boosting.depth}"] = validation.Trial(
                tuning_df, truncated
            )
    return validation.evaluate_trials(trials, ["trees", "depth"]).selectExpr(
        "int(trees)",
        "int(depth)",
        "train_rows",
        "test_rows validation_rows",
        "roc_auc",
        "pr_auc",
    )


def build_feature_importance_table(
    spark: SparkSession, trials: validation.Trials
) -> DataFrame:
    """Return each predictor's share of the split gain in each species' model."""
    rows = [
        (*key, predictor, importance)
        for key, trial in trials.items()
        for predictor, importance in trial.model.importances.items()
    ]
    return create_small_table(
        spark, rows, "scientific_name string, predictor string, importance double"
    )


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved ecoregion models on their test sets against the 0.80 ROC AUC target."""
    trials = ECOREGION_FAMILY.trials(Study(spark, data_dir, work_dir))
    metrics_df = validation.evaluate_trials(trials, SPECIES_KEY).drop(
        "train_rows", "imbalance_ratio"
    )
    return (
        build_feature_importance_table(spark, trials)
        .join(metrics_df, SPECIES_KEY)
        .withColumn(
            "meets_target", F.coalesce(F.col("roc_auc") > TARGET_ROC_AUC, F.lit(False))
        )
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return held-out records with the saved model's probability and predicted label for audits."""
    trials = CONTINUOUS_FAMILY.trials(Study(spark, data_dir, work_dir))
    scored = validation.score_holdout(trials, ["target_name"])
    return explain.one_row_per_copy(scored, "test_copies").select(
        "target_name",
        *XY_COLUMNS,
        *PREDICTORS,
        "presence",
        F.col("score").alias("probability"),
        (F.col("score") > validation.DECISION_THRESHOLD).cast("int").alias("predicted"),
    )


def _sample_pixels(study: Study) -> DataFrame:
    blocks = materialise(predictor_blocks(study))
    valid_df = rasters.unpack(blocks, PREDICTORS).filter(has_all_predictors())
    flagged_df = sampling.sample_by_key(
        valid_df, PIXEL_KEY, lambda n: n // PIXELS_PER_SAMPLE
    )
    sample = materialise(flagged_df.filter("drawn").drop("drawn"))
    test_flagged_df = sampling.sample_by_key(
        sample, PIXEL_KEY, lambda n: math.ceil(n / SAMPLES_PER_TEST)
    )
    return sampling.to_train_test_split(test_flagged_df)


def sample_valid_pixels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deterministically sample 10% of the pixels with all predictors, with a 20% test split."""
    return _sample_pixels(Study(spark, data_dir, work_dir))


def evaluate_ndvi_regressor(
    sample: DataFrame, params: boosting.BoostingParams
) -> DataFrame:
    """Fit an NDVI regressor on the training split; return feature importances and test metrics."""
    train, test = (
        sample.filter(F.col("split") == split) for split in ("train", "test")
    )
    model = boosting.fit_regressor(train, NDVI_PREDICTORS, "ndvi", params)
    if model is None:
        importance_values = [0.0] * len(NDVI_PREDICTORS)
        predictions = test.withColumn("prediction", F.lit(None).cast("double"))
    else:
        importance_values = model.stages[-1].featureImportances.toArray().tolist()
        predictions = model.transform(test)
    importances = F.map_from_arrays(F.lit(NDVI_PREDICTORS), F.lit(importance_values))
    return metrics.compute_regression_metrics(predictions, "ndvi", "prediction").select(
        F.explode(importances).alias("predictor", "importance"),
        F.lit(sample.count()).cast("bigint").alias("sample_rows"),
        F.col("row_count").alias("test_rows"),
        "r2",
        "rmse",
    )


def train_ndvi_regressor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    bins: int = NDVI_BOOSTING_PARAMS.bins,
) -> DataFrame:
    """Measure how well terrain and distance to water predict vegetation density.

    Each predictor is discretised into ``bins`` quantile bins; fewer bins are faster but coarser.
    """
    sample = _sample_pixels(Study(spark, data_dir, work_dir))
    return evaluate_ndvi_regressor(sample, replace(NDVI_BOOSTING_PARAMS, bins=bins))
