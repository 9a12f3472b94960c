"""Train/test splitting of labelled examples and model evaluation on the holdout set.

An example table has predictors and a ``presence`` label. Instead of duplicate rows, it stores the
number of identical records in each split as ``train_copies`` and ``test_copies``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.sql import assign
from wildgrid.models.boosting import BoostingParams, PresenceModel, fit_presence_model
from wildgrid.operators import metrics, ranks, sampling
from wildgrid.operators.occurrences import XY_COLUMNS, is_species
from wildgrid.session import map_concurrently
from wildgrid.sources.tables import create_small_table

# A record is predicted present if its probability exceeds this.
DECISION_THRESHOLD = 0.5


class Experiment(NamedTuple):
    """A train/test split and the predictors to fit a model on."""

    examples: DataFrame
    predictors: Sequence[str]


class Trial(NamedTuple):
    """A train/test split and the model fitted on its training set."""

    examples: DataFrame
    model: PresenceModel


# Trials are keyed by the values of a report's key columns.
Trials = Mapping[tuple[str, ...], Trial]


def total_copies() -> Column:
    """Return the number of records that an example row represents."""
    return F.col("train_copies") + F.col("test_copies")


def stratified_split(
    counts_df: DataFrame, id_columns: Sequence[str], stratum: Column
) -> DataFrame:
    """Split ``copies`` into train and test counts, holding out a random 20% of each stratum."""
    return (
        sampling.sample_copies(
            counts_df, id_columns, stratum, sampling.ONE_FIFTH_QUOTAS
        )
        .withColumn("train_copies", F.col("copies") - F.col("drawn"))
        .withColumnRenamed("drawn", "test_copies")
        .drop("copies")
    )


def validation_split(examples_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Split a validation set from the training set, so test data cannot leak into model selection."""
    train_df = examples_df.filter("train_copies > 0").drop("test_copies")
    # The extra id column gives the rows different sample keys than in the first split.
    counts_df = assign(
        train_df.withColumnRenamed("train_copies", "copies"), draw="'validation'"
    )
    return stratified_split(counts_df, ["draw", *id_columns], F.col("presence")).drop(
        "draw"
    )


def build_species_examples(counts_df: DataFrame, species: Sequence[str]) -> DataFrame:
    """Label record counts once per ``target_name`` and split them, stratified by species and class."""
    labelled_df = (
        counts_df.withColumn("target_name", F.explode(F.lit(list(species))))
        .withColumn("presence", is_species(F.col("target_name")))
        .drop("scientific_name")
    )
    stratum = 2 * F.array_position(F.lit(list(species)), F.col("target_name")) + F.col(
        "presence"
    )
    return stratified_split(
        labelled_df, ["target_name", "presence", *XY_COLUMNS, "ecoregion"], stratum
    )


def spatial_folds(
    examples_df: DataFrame, predictors: Sequence[str], split_x: float | None
) -> dict[str, Experiment]:
    """Build two folds that each train on one side of a north-south line and test on the other."""
    is_west = F.col("x_meters") < F.lit(split_x)

    def build_fold(is_train: Column) -> Experiment:
        conditions = {"train_copies": is_train, "test_copies": ~is_train}
        copies = {
            name: F.when(cond, total_copies()).otherwise(0)
            for name, cond in conditions.items()
        }
        return Experiment(examples_df.withColumns(copies), predictors)

    return {"west_to_east": build_fold(is_west), "east_to_west": build_fold(~is_west)}


def median_x(examples_df: DataFrame) -> float | None:
    """Return the median x coordinate, weighted by record count."""
    return ranks.median(examples_df, "x_meters", total_copies())


def fit_experiments(
    experiments: Mapping[tuple[str, ...], Experiment], params: BoostingParams
) -> Trials:
    """Fit one model per experiment concurrently, using the given hyperparameters."""
    spark = next(iter(experiments.values())).examples.sparkSession
    trials = map_concurrently(
        spark,
        lambda exp: Trial(exp.examples, fit_presence_model(*exp, params)),
        experiments.values(),
    )
    return dict(zip(experiments, trials))


def score_holdout(trials: Trials, keys: Sequence[str]) -> DataFrame:
    """Return all trials' holdout rows with their keys, ``score``, ``records`` and ``presences``."""
    scored_dfs = (
        examples_df.filter(F.col("test_copies") > 0).withColumns(
            {
                "score": model.probability(),
                **{key: F.lit(v) for key, v in zip(keys, key_values)},
            }
        )
        for key_values, (examples_df, model) in trials.items()
    )
    holdout_df = reduce(DataFrame.unionByName, scored_dfs)
    return assign(holdout_df, records="test_copies", presences="test_copies * presence")


def _training_stats(trials: Trials, keys: Sequence[str]) -> DataFrame:
    rows = [
        (
            *key_values,
            model.train_presences + model.train_absences,
            model.imbalance_ratio,
        )
        for key_values, (_, model) in trials.items()
    ]
    key_columns = ", ".join(f"{key} string" for key in keys)
    schema = f"{key_columns}, train_rows bigint, imbalance_ratio double"
    return create_small_table(
        next(iter(trials.values())).examples.sparkSession, rows, schema
    )


def _with_test_sizes(metrics_df: DataFrame) -> DataFrame:
    filled_df = metrics_df.fillna(0, ["presences", "absences"])
    return assign(
        filled_df, test_rows="presences + absences", test_presences="presences"
    )


def evaluate_trials(trials: Trials, keys: Sequence[str]) -> DataFrame:
    """Return one row per trial with its train/test sizes and holdout ranking metrics."""
    metrics_df = metrics.compute_ranking_metrics(score_holdout(trials, keys), keys)
    return _with_test_sizes(
        _training_stats(trials, keys).join(metrics_df, list(keys), "left")
    ).select(
        *keys,
        "train_rows",
        "test_rows",
        "test_presences",
        "imbalance_ratio",
        "roc_auc",
        F.col("average_precision").alias("pr_auc"),
    )


def build_classification_reports(trials: Trials, keys: Sequence[str]) -> DataFrame:
    """Build a classification report for each trial's holdout set."""
    prediction = F.col("score") > DECISION_THRESHOLD
    confusion_df = metrics.confusion_counts(
        score_holdout(trials, keys), keys, prediction
    )
    trial_keys_df = _training_stats(trials, keys).select(*keys)
    return metrics.classification_report(
        trial_keys_df.join(confusion_df, list(keys), "left")
    )


def evaluate_random_baseline(examples_df: DataFrame) -> DataFrame:
    """Give each holdout record an independent uniform random score and return one row of metrics."""
    id_columns = ["presence", *XY_COLUMNS]
    holdout_df = examples_df.select(*id_columns, F.col("test_copies").alias("copies"))
    scored_df = sampling.explode_with_sample_keys(
        sampling.split_into_chunks(holdout_df, id_columns)
    ).select(
        F.lit("random").alias("model"),
        (F.col("ticket") / 2.0**sampling.SAMPLE_KEY_BITS).alias("score"),
        F.col("presence").alias("presences"),
        F.lit(1).alias("records"),
    )
    metrics_df = metrics.compute_ranking_metrics(scored_df, ["model"])
    summary_df = metrics_df.agg(
        *(F.max(c).alias(c) for c in ("presences", "absences", "roc_auc"))
    )
    return _with_test_sizes(summary_df).select("test_rows", "test_presences", "roc_auc")
