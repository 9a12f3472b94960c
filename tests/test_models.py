"""Test model training, persistence and explanations on data with a synthetic habitat rule."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.helpers import to_pandas
from wildgrid.models import boosting, validation
from wildgrid.models.boosting import (
    BoostingParams,
    PresenceModel,
    fit_presence_model,
    fit_regressor,
)
from wildgrid.models.trees import export_trees
from wildgrid.plans import training

PREDICTORS = ["elevation_m", "slope_deg", "constant", "ecoregion"]
REGIONS = ["desert", "grassland", "oak", "pine"]
SMALL_BOOSTING_PARAMS = BoostingParams(trees=4, depth=4, learning_rate=0.3)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(12)
    pdf = pd.DataFrame(rng.uniform(0, [3000, 45], (3000, 2)), columns=PREDICTORS[:2])
    pdf = pdf.assign(
        constant=1.0, ecoregion=rng.choice(np.array([*REGIONS, None]), 3000)
    )
    is_suitable = (
        (pdf.elevation_m > 1500)
        & (pdf.slope_deg > 10)
        & pdf.ecoregion.isin(REGIONS[::2])
    )
    pdf["presence"] = (rng.random(3000) < np.where(is_suitable, 0.9, 0.01)).astype(int)
    pdf[["train_copies", "test_copies"]] = rng.choice([[1, 0], [3, 0], [0, 2]], 3000)
    return spark.createDataFrame(pdf).cache()


@pytest.fixture(scope="module")
def model(examples):
    return fit_presence_model(examples, PREDICTORS, SMALL_BOOSTING_PARAMS)


def test_model_learns_synthetic_rule(examples, model):
    result = validation.evaluate_trials(
        {("planted",): validation.Trial(examples, model)}, ["name"]
    ).first()
    pdf = to_pandas(examples)
    absences, presences = pdf.groupby("presence").train_copies.sum()
    assert result.roc_auc > 0.95 and result.pr_auc > 0.8
    assert (result.train_rows, result.test_rows) == (
        absences + presences,
        pdf.test_copies.sum(),
    )
    assert result.imbalance_ratio == absences / presences
    assert (
        sum(model.importances.values()) == pytest.approx(1)
        and model.importances["constant"] == 0
    )


def test_fit_ignores_held_out_rows_and_row_order(examples, model):
    held_out_flipped = F.when(F.col("test_copies") > 0, 1 - F.col("presence"))
    flipped_df = examples.withColumn(
        "presence", held_out_flipped.otherwise(F.col("presence"))
    )
    assert (
        fit_presence_model(flipped_df.repartition(5), PREDICTORS, SMALL_BOOSTING_PARAMS)
        == model
    )


@pytest.mark.parametrize("depth", [6, 12])
def test_batch_scoring_matches_spark_ml(examples, depth):
    untrained_model = PresenceModel(PREDICTORS, REGIONS, 1, 1, {}, [])
    encoded_df = examples.select(
        *untrained_model.features(), "presence", F.col("ecoregion").alias("name")
    )
    assembled_df = VectorAssembler(
        inputCols=PREDICTORS, outputCol="features"
    ).transform(encoded_df)
    gbt_model = GBTClassifier(labelCol="presence", maxIter=3, maxDepth=depth).fit(
        assembled_df
    )
    assert (max(tree.numNodes for tree in gbt_model.trees) > 128) == (depth > 6)
    exported_model = PresenceModel(
        PREDICTORS, REGIONS, 1, 1, {}, export_trees(gbt_model, [3])
    )
    scored_df = gbt_model.transform(assembled_df).withColumn("ecoregion", F.col("name"))
    probabilities = np.array(
        scored_df.select(
            vector_to_array("probability")[1], exported_model.probability()
        ).collect()
    )
    np.testing.assert_allclose(probabilities[:, 0], probabilities[:, 1], atol=1e-12)


def test_missing_and_unseen_values_are_scored(spark, model):
    rows = [(None, float("nan"), 1.0, "tundra"), (-9999.0, -9999.0, 1.0, None)]
    schema = "elevation_m double, slope_deg double, constant double, ecoregion string"
    (unseen_score,), (missing_score,) = (
        spark.createDataFrame(rows, schema).select(model.probability()).collect()
    )
    assert 0 < unseen_score == missing_score < 1


def test_load_returns_saved_model_or_none_if_missing_or_truncated(
    spark, model, tmp_path
):
    path = tmp_path / "model.json"
    assert PresenceModel.load(spark, str(path)) is None
    model.save(spark, str(path))
    assert PresenceModel.load(spark, str(path)) == model
    # Simulate a corrupt file by truncating the saved model.
    (tmp_path / "cut.json").write_text(path.read_text()[:200])
    assert PresenceModel.load(spark, str(tmp_path / "cut.json")) is None


def test_fit_handles_one_row_per_ecoregion(spark):
    schema = "ecoregion string, presence int, train_copies int"
    df = spark.createDataFrame([("oak", 1, 2), ("desert", 0, 3)], schema)
    fitted_model = fit_presence_model(df, ["ecoregion"], SMALL_BOOSTING_PARAMS)
    assert df.select(fitted_model.probability() > 0.5).collect() == [(True,), (False,)]


def test_fit_distinguishes_high_cardinality_ecoregions_up_to_limit(spark, monkeypatch):
    columns = "concat('region ', id % 1500) AS ecoregion", "int(id % 3 = 0) AS presence"
    df = spark.range(3000).selectExpr(*columns, "1 AS train_copies")
    fitted_model = fit_presence_model(df, ["ecoregion"], BoostingParams(1, 1, 0.3))
    assert len(fitted_model.categories) == 1500
    assert df.where(
        (fitted_model.probability() > 0.5) != (F.col("presence") == 1)
    ).isEmpty()
    monkeypatch.setattr(boosting, "MAX_CATEGORIES", 1499)
    with pytest.raises(ValueError, match="more than 1499 ecoregions"):
        fit_presence_model(df, ["ecoregion"])


def test_deep_fit_on_large_input_is_independent_of_shuffle_partitions(spark, setting):
    uniform_exprs = (
        f"pmod(xxhash64(id, '{name}'), 1000000) / 1e6 AS {name}" for name in "abc"
    )
    df = spark.range(100_000).selectExpr(
        *uniform_exprs, "int(a * b > c) presence", "1 train_copies"
    )
    fitted_models = []
    for num_partitions in ("4", "24"):
        setting("spark.sql.shuffle.partitions", num_partitions)
        fitted_models.append(
            fit_presence_model(df, ["a", "b"], BoostingParams(2, 8, 0.3))
        )
    assert fitted_models[0] == fitted_models[1]


def expected_score(node, row, known_features):
    """Return a tree's expected score, marginalising unknown features by training weight."""
    if "log_odds" in node:
        return node["log_odds"]
    left, right = (
        expected_score(node[side], row, known_features) for side in ("left", "right")
    )
    if node["feature"] not in known_features:
        return np.average(
            [left, right], weights=[node["left"]["weight"], node["right"]["weight"]]
        )
    value = row[node["feature"]]
    goes_left = (
        value <= node["threshold"]
        if "threshold" in node
        else value in node["categories"]
    )
    return left if goes_left else right


def test_ndvi_regressor_explains_held_out_variance(
    spark, data_dir, work_dir, monkeypatch
):
    fitted_models = []

    def fit_regressor_spy(*args):
        fitted_models.append(fit_regressor(*args))
        return fitted_models[-1]

    monkeypatch.setattr(boosting, "fit_regressor", fit_regressor_spy)
    report = to_pandas(training.train_ndvi_regressor(spark, data_dir, work_dir))
    gbt_model = fitted_models[0].stages[-1]
    assert (
        gbt_model.getNumTrees,
        gbt_model.getMaxDepth(),
        2 * gbt_model.treeWeights[1],
    ) == (200, 8, 0.1)
    sample_df = training.sample_valid_pixels(spark, data_dir, work_dir)
    assert set(report.sample_rows) == {sample_df.count()}
    assert list(report.predictor) == training.NDVI_PREDICTORS
    assert report.importance.sum() == pytest.approx(1) and (report.r2 > 0.5).all()
    assert (report.test_rows == np.ceil(report.sample_rows / 5)).all()
    empty_input_report = training.evaluate_ndvi_regressor(
        sample_df.limit(0), training.NDVI_BOOSTING_PARAMS
    ).collect()
    assert [row[1:] for row in empty_input_report] == [(0.0, 0, 0, None, None)] * 4


def test_regressor_step_scales_residual_by_learning_rate(spark):
    df = spark.range(400).selectExpr(
        "id % 2 AS a", "id DIV 200 AS b", "10D * a + 2 * b AS y"
    )
    stump_model = fit_regressor(df, ["a", "b"], "y", BoostingParams(2, 1, 0.1))
    predictions = dict(
        stump_model.transform(df).select("y", "prediction").distinct().collect()
    )
    assert predictions == pytest.approx({0: 0.9, 2: 1.1, 10: 10.9, 12: 11.1})


def test_regressor_predicts_one_distinct_value_per_bin(spark):
    df = spark.range(2048).selectExpr("double(id) AS x", "double(id) AS y")
    fitted_model = fit_regressor(df, ["x"], "y", BoostingParams(1, 9, 0.1, bins=256))
    assert fitted_model.transform(df).select("prediction").distinct().count() == 256


def test_regressor_trained_on_one_row_has_no_splits(spark):
    columns = ", ".join(
        f"{name} double" for name in [*training.NDVI_PREDICTORS, "ndvi"]
    )
    rows = [(*[1.0] * 4, 0.5, "train"), (*[2.0] * 4, 0.75, "test")]
    sample_df = spark.createDataFrame(rows, f"{columns}, split string")
    report = training.evaluate_ndvi_regressor(
        sample_df, SMALL_BOOSTING_PARAMS
    ).collect()
    assert [row[1:] for row in report] == [(0.0, 2, 1, None, 0.25)] * 4
