"""Gradient-boosted tree training with Spark ML, and the serialisable presence model."""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import (
    BLOCK_PIXELS,
    NODATA,
    iter_block_batches,
    or_nodata,
    pixel_arrays,
    pixel_matrix,
)
from wildgrid.functions.sql import double
from wildgrid.models.trees import LeafTable, Node, export_trees
from wildgrid.operators.sampling import SEED
from wildgrid.sources import files
from wildgrid.sources.scratch import enable_checkpoints

# The only nominal categorical predictor. Null and unseen values are encoded as 0.
CATEGORY = "ecoregion"
# Spark ML keeps statistics for every category at every node, so higher cardinality is rejected.
MAX_CATEGORIES = 100_000

# Boosting scans the rows once per tree level, so tasks must be large enough to amortise start-up.
ROWS_FOR_ONE_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class BoostingParams:
    """Ensemble hyperparameters; ``bins`` is the maximum number of bins per predictor."""

    trees: int
    depth: int
    learning_rate: float
    bins: int = 32

    def parameters(self) -> dict:
        """Return the equivalent Spark ML parameters."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.learning_rate,
            "maxBins": self.bins,
            "seed": SEED,
        }


# Spark ML's first tree has full weight, and with few predictors holdout performance plateaus early.
PRESENCE_BOOSTING = BoostingParams(trees=8, depth=4, learning_rate=0.3, bins=64)


@dataclass(frozen=True)
class PresenceModel:
    """A fitted presence classifier. It has no trees if a class was missing from the training data.

    ``boosting`` holds its training hyperparameters, and ``split_id`` identifies its dataset split.
    """

    predictors: list[str]
    categories: list[str]
    train_presences: int
    train_absences: int
    importances: dict[str, float]
    trees: list[Node]
    boosting: BoostingParams = PRESENCE_BOOSTING
    split_id: str | None = None

    @property
    def imbalance_ratio(self) -> float | None:
        """The class weight applied to presences in training, or None if there were none."""
        return (
            self.train_absences / self.train_presences if self.train_presences else None
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PresenceModel | None":
        """Load a saved model, or return None if the file is missing or partially written."""
        if not files.exists(spark, path):
            return None
        try:
            saved = json.loads(files.read_text(spark, path))
        except json.JSONDecodeError:
            return None
        params = saved.get("boosting", asdict(PRESENCE_BOOSTING))
        return cls(**saved | {"boosting": BoostingParams(**params)})

    def features(self) -> list[Column]:
        """Return the predictors as encoded feature columns."""
        return _encode_features(self.predictors, self.categories)

    def leaf_table(self) -> LeafTable:
        """Build the leaf lookup table used for batch scoring."""
        return LeafTable(self.trees, len(self.predictors))

    def _scorer(self) -> Callable[[Sequence[np.ndarray]], np.ndarray]:
        if not self.trees:
            constant_probability = float(self.train_presences > 0)
            return lambda features: np.full(len(features[0]), constant_probability)
        leaves = self.leaf_table()
        return lambda features: 1 / (1 + np.exp(-leaves.log_odds(features)))

    def probability(self) -> Column:
        """Return a column with each row's predicted probability of presence."""
        score = self._scorer()

        @F.arrow_udf("double")
        def probability(*features: pa.Array) -> pa.Array:
            return pa.array(score([feature.to_numpy() for feature in features]))

        return probability(*self.features())

    def probability_of(self, values: Mapping[str, float]) -> float:
        """Predict the probability of presence for one set of encoded predictor values."""
        return float(
            self._scorer()([np.array([values[name]]) for name in self.predictors])[0]
        )

    def category_code(self, name: str) -> float:
        """Return the numeric code of an ecoregion, or 0 if it was not seen in training."""
        return self.categories.index(name) + 1.0 if name in self.categories else 0.0

    def block_probabilities(self, score_gaps: bool = False) -> Column:
        """Predict per-pixel probabilities for a block whose encoded predictors are pixel arrays.

        Pixels outside the first predictor's extent are null. A pixel is NODATA (-9999) if any
        predictor is, unless ``score_gaps`` is set, which scores NODATA like any other value.
        """
        score = self._scorer()

        @F.arrow_udf("array<double>")
        def block_probabilities(*layers: pa.Array) -> pa.Array:
            scores = np.full((len(layers[0]), BLOCK_PIXELS), NODATA)
            null_mask = np.empty(scores.shape, bool)
            for batch in iter_block_batches(len(scores)):
                features = [pixel_matrix(layer[batch]) for layer in layers]
                valid = np.all(
                    [~np.isnan(f) & (score_gaps | (f != NODATA)) for f in features], 0
                )
                scores[batch][valid] = score([feature[valid] for feature in features])
                null_mask[batch] = np.isnan(features[0])
            return pixel_arrays(scores, null_mask.ravel())

        return block_probabilities(*self.predictors)


def _encode_features(
    predictors: Sequence[str], categories: Sequence[str]
) -> list[Column]:
    """Index-encode the category and fill missing numbers with -9999, which trees can split off."""
    code = F.zeroifnull(
        F.array_position(F.lit(categories).cast("array<string>"), F.col(CATEGORY))
    )
    nominal_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(categories) + 1, 2)}
    }
    return [
        (
            code.cast("double").alias(name, metadata=nominal_metadata)
            if name == CATEGORY
            else F.expr(or_nodata(name)).alias(name)
        )
        for name in predictors
    ]


def _build_assembler(predictors: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(predictors), outputCol="features")


def _build_training_set(
    rows: DataFrame, predictors: Sequence[str], row_count: int
) -> DataFrame:
    """Assemble features, partitioning by row content and count only, regardless of cluster size.

    Spark ML samples candidate splits per partition, so partitioning affects the fitted model.
    """
    enable_checkpoints(rows.sparkSession)
    num_partitions = math.ceil(
        max(math.sqrt(row_count / ROWS_FOR_ONE_TASK), row_count / MAX_ROWS_PER_TASK)
    )
    partitioned = rows.repartition(num_partitions, *predictors).sortWithinPartitions(
        *rows.columns
    )
    return (
        _build_assembler(predictors)
        .transform(partitioned)
        .drop(*predictors)
        .checkpoint()
    )


def fit_presence_model(
    examples: DataFrame,
    predictors: Sequence[str],
    boosting: BoostingParams = PRESENCE_BOOSTING,
) -> PresenceModel:
    """Fit a classifier on the ``presence`` label; each row represents ``train_copies`` records.

    Duplicate records are aggregated into one weighted row, and class weights are balanced so that
    presences and absences have the same total weight.
    """
    training = examples.filter("train_copies > 0").withColumnRenamed(
        "train_copies", "copies"
    )
    row_count, presences, absences = training.selectExpr(
        "count(*)",
        "zeroifnull(sum(copies * presence))",
        "zeroifnull(sum(copies * (1 - presence)))",
    ).first()
    aggregated = training.groupBy(*predictors, "presence").agg(
        F.sum("copies").alias("copies")
    )
    categorical_indices = [
        index for index, name in enumerate(predictors) if name == CATEGORY
    ]
    categories = _get_categories(aggregated) if categorical_indices else []
    importances, trees = [0.0] * len(predictors), []
    if presences and absences:
        weight = F.expr(
            f"copies * if(presence = 1, {double(absences / presences)}, 1D) AS weight"
        )
        rows = aggregated.select(
            *_encode_features(predictors, categories), "presence", weight
        )
        if categories and rows.count() == len(categories):
            # Spark ML needs at least as many rows as category codes, including the unused 0.
            # Duplicating each row at half weight gives the same fit.
            rows = rows.union(rows).withColumn("weight", F.col("weight") / 2)
        estimator = GBTClassifier(
            labelCol="presence", weightCol="weight", **boosting.parameters()
        )
        estimator.setMaxBins(max(boosting.bins, len(categories) + 1))
        model = estimator.fit(_build_training_set(rows, predictors, row_count))
        importances = model.featureImportances.toArray().tolist()
        trees = export_trees(model, categorical_indices)
    importance_by_name = dict(zip(predictors, importances))
    return PresenceModel(
        list(predictors),
        categories,
        presences,
        absences,
        importance_by_name,
        trees,
        boosting,
    )


def _get_categories(training: DataFrame) -> list[str]:
    """Return the distinct non-null categories in the training data, in encoding order."""
    names = training.select(CATEGORY).dropna().distinct().take(MAX_CATEGORIES + 1)
    if len(names) > MAX_CATEGORIES:
        raise ValueError(
            f"A model cannot tell more than {MAX_CATEGORIES} ecoregions apart."
        )
    return sorted(name for (name,) in names)


def fit_regressor(
    rows: DataFrame, predictors: Sequence[str], target: str, boosting: BoostingParams
) -> PipelineModel | None:
    """Fit a GBT regressor with squared error loss on all rows, or return None for empty input.

    The first tree has full weight. Each subsequent tree fits the residuals and is scaled by the
    learning rate.
    """
    if not (row_count := rows.count()):
        return None
    # Trees built since the last checkpoint are serialised with every task, and deep ones are large.
    estimator = GBTRegressor(
        labelCol=target, checkpointInterval=3, **boosting.parameters()
    )
    # Halve the step size because Spark ML fits its trees to twice the residual.
    estimator.setStepSize(boosting.learning_rate / 2)
    model = estimator.fit(
        _build_training_set(rows.select(*predictors, target), predictors, row_count)
    )
    return PipelineModel([_build_assembler(predictors), model])
