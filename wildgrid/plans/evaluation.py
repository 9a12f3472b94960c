"""Explainability and validation jobs that check the models learnt ecology rather than geography."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wildgrid.models import explain, validation
from wildgrid.models.boosting import PresenceModel
from wildgrid.models.validation import Experiment
from wildgrid.operators.occurrences import XY_COLUMNS
from wildgrid.plans.layers import PREDICTORS
from wildgrid.plans.macro_grid import CELL_MODEL, KEY_CELL_PREDICTORS
from wildgrid.plans.model_store import ModelFamily
from wildgrid.plans.screening import SAMPLE_SIZE
from wildgrid.plans.study import Study
from wildgrid.plans.training import CONTINUOUS_FAMILY, build_feature_importance_table
from wildgrid.session import map_concurrently, run_concurrently
from wildgrid.sources.tables import write_folder
from wildgrid.species import CUCKOO, HAWK, HUMMINGBIRD, JAY, PIXEL_SPECIES, plain_name

__all__ = [
    "feature_attributions",
    "macro_grid_validation_suite",
    "null_model_baselines",
    "partial_dependence",
    "predictor_rankings",
    "spatial_cross_validation",
    "species_validation_suite",
]

CURVE_PREDICTORS = ("elevation_m", "slope_deg", "distance_to_water_m")
# SHAP value columns, in the same order as both the pixel and the cell predictors.
CONTRIBUTIONS = [
    "shap_elevation",
    "shap_slope",
    "shap_aspect",
    "shap_ndvi",
    "shap_water",
]


@dataclass(frozen=True)
class ExplanationConfig:
    """Settings for explaining a saved model: sample size and partial dependence predictors."""

    family: ModelFamily
    species: str
    sample_size: Callable[[int], int]
    varied: tuple[str, ...]
    identifiers: tuple[str, ...] = ()

    def model(self, study: Study) -> PresenceModel:
        """Return the saved model."""
        return study.once(self.family.of(self.species).models)[self.species]

    def sample(self, study: Study) -> DataFrame:
        """Return the stratified sample used for both partial dependence and SHAP values."""
        examples = self.family.examples_of(study, self.species)
        columns = [*self.identifiers, *self.family.predictors]
        return explain.explanation_sample(examples, columns, self.sample_size)

    def attributions(self, study: Study) -> DataFrame:
        """Return the sampled rows with their SHAP values."""
        return explain.with_attributions(
            *study.prepare(self.model, self.sample), CONTRIBUTIONS
        )

    def write_curves(self, study: Study) -> DataFrame:
        """Write the partial dependence curves."""
        curves = explain.response_curves(
            *study.prepare(self.model, self.sample), self.varied
        )
        return write_folder(curves, self._path(study, "partial_dependence"))

    def write_attributions(self, study: Study) -> DataFrame:
        """Write the SHAP values of every sampled record."""
        attributions = explain.one_row_per_copy(self.attributions(study))
        return write_folder(attributions, self._path(study, "attributions"))

    def _path(self, study: Study, kind: str) -> str:
        return study.path(f"explanations/{plain_name(self.species)}/{kind}")


EXPLANATIONS = {
    species: ExplanationConfig(
        CONTINUOUS_FAMILY, species, lambda _: SAMPLE_SIZE, CURVE_PREDICTORS
    )
    for species in PIXEL_SPECIES
}
# The cell model is explained on an 80% sample of its cells.
EXPLANATIONS[CUCKOO] = ExplanationConfig(
    CELL_MODEL,
    CUCKOO,
    lambda cell_count: cell_count * 4 // 5,
    tuple(KEY_CELL_PREDICTORS),
    ("grid_id",),
)


def partial_dependence(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, species: str = JAY
) -> DataFrame:
    """Write a saved model's partial dependence curves for elevation, slope and distance to water."""
    return EXPLANATIONS[species].write_curves(Study(spark, data_dir, work_dir))


def feature_attributions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, species: str = JAY
) -> DataFrame:
    """Write per-predictor SHAP values for each sampled prediction of a saved model."""
    return EXPLANATIONS[species].write_attributions(Study(spark, data_dir, work_dir))


def predictor_rankings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank each saved habitat model's predictors by split gain and by mean absolute SHAP value."""
    study = Study(spark, data_dir, work_dir)
    attribution_dfs = study.prepare(
        *(EXPLANATIONS[species].attributions for species in PIXEL_SPECIES)
    )
    abs_shap_cols = [
        F.abs(shap_col).alias(name) for shap_col, name in zip(CONTRIBUTIONS, PREDICTORS)
    ]
    samples = (
        df.select(F.lit(species).alias("scientific_name"), "copies", *abs_shap_cols)
        for species, df in zip(PIXEL_SPECIES, attribution_dfs)
    )
    keys = ["scientific_name", "predictor"]
    weight = F.col("copies")
    contributions = (
        reduce(DataFrame.union, samples)
        .unpivot(["scientific_name", "copies"], PREDICTORS, "predictor", "size")
        .groupBy(*keys)
        .agg(
            (F.sum(F.col("size") * weight) / F.sum(weight)).alias(
                "mean_abs_contribution"
            ),
            F.sum(weight).alias("sample_rows"),
        )
    )

    def rank_by(metric: str) -> Column:
        window = Window.partitionBy("scientific_name").orderBy(
            F.desc(metric), "predictor"
        )
        return F.row_number().over(window)

    return (
        build_feature_importance_table(spark, CONTINUOUS_FAMILY.trials(study))
        .join(contributions, keys, "left")
        .fillna(0)
        .select(
            *keys,
            "importance",
            rank_by("importance").alias("importance_rank"),
            "mean_abs_contribution",
            rank_by("mean_abs_contribution").alias("contribution_rank"),
            "sample_rows",
        )
    )


def spatial_cross_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, species: str = JAY
) -> DataFrame:
    """Evaluate how well a habitat model generalises between western and eastern spatial folds."""
    study = Study(spark, data_dir, work_dir)
    examples = CONTINUOUS_FAMILY.examples_of(study, species)
    size = CONTINUOUS_FAMILY.size(study, species)
    split_x = validation.median_x(examples)
    folds = validation.spatial_folds(examples, PREDICTORS, split_x)
    trials = validation.fit_experiments(
        {(name,): fold for name, fold in folds.items()}, size
    )
    metrics = validation.evaluate_trials(trials, ["fold"]).drop("pr_auc")
    split_col = F.lit(split_x).cast("double").alias("split_x")
    return metrics.select("fold", split_col, *metrics.columns[1:])


def null_model_baselines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, species: str = JAY
) -> DataFrame:
    """Compare a habitat model with a random baseline and a coordinates-only baseline."""
    study = Study(spark, data_dir, work_dir)
    examples = CONTINUOUS_FAMILY.examples_of(study, species)
    size = CONTINUOUS_FAMILY.size(study, species)
    experiments = {
        ("coordinates_only",): Experiment(examples, XY_COLUMNS),
        ("environment",): Experiment(examples, PREDICTORS),
    }
    random_metrics, model_metrics = run_concurrently(
        spark,
        lambda: validation.evaluate_random_baseline(examples).select(
            F.lit("random").alias("model"), "*"
        ),
        lambda: validation.evaluate_trials(
            validation.fit_experiments(experiments, size), ["model"]
        ),
    )
    return random_metrics.union(model_metrics.select(*random_metrics.columns))


def _run_protocol_trials(study: Study, config: ExplanationConfig) -> validation.Trials:
    """Write one model's explanations, and fit its spatial folds and coordinates-only baseline."""
    family, species = config.family, config.species
    examples = family.examples_of(study, species)
    size = family.size(study, species)

    def fit_validation_models(_: Study) -> validation.Trials:
        experiments = validation.spatial_folds(
            examples, family.predictors, validation.median_x(examples)
        )
        experiments["coordinates_only"] = Experiment(examples, XY_COLUMNS)
        return validation.fit_experiments(
            {(species, name): experiment for name, experiment in experiments.items()},
            size,
        )

    validation_trials, model, *_ = study.prepare(
        fit_validation_models,
        config.model,
        config.write_curves,
        config.write_attributions,
    )
    return {
        **validation_trials,
        (species, "environment"): validation.Trial(examples, model),
    }


def _run_protocol(study: Study, *species: str) -> DataFrame:
    runs = map_concurrently(
        study.spark,
        lambda name: _run_protocol_trials(study, EXPLANATIONS[name]),
        species,
    )
    trials = {key: trial for run in runs for key, trial in run.items()}
    metrics = validation.evaluate_trials(trials, ["scientific_name", "test_name"])
    return metrics.drop("imbalance_ratio", "pr_auc")


def species_validation_suite(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explain and validate the hawk and hummingbird models (spatial folds, coordinate baseline)."""
    return _run_protocol(Study(spark, data_dir, work_dir), HAWK, HUMMINGBIRD)


def macro_grid_validation_suite(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Explain and validate the 5 km cell model (spatial folds, coordinate baseline)."""
    return _run_protocol(Study(spark, data_dir, work_dir), CUCKOO).drop(
        "scientific_name"
    )
