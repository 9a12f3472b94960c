"""Test running totals, quantiles and model evaluation metrics against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, average_precision, pairwise_auc
from wildgrid.operators import metrics, ranks
from wildgrid.sources.tables import create_small_table


@pytest.mark.parametrize("rows_per_range", [10_000, 70])
def test_running_totals_are_independent_of_range_size(spark, rows_per_range):
    rng = np.random.default_rng(2)
    names = rng.choice(np.array(["crowded", "crowded", "crowded", "rare", None]), 900)
    counts = pd.DataFrame(
        {"name": names, "position": np.arange(900), "n": rng.integers(0, 9, 900)}
    )
    groups = counts.groupby("name", dropna=False)["n"]
    expected = counts.assign(n_through=groups.cumsum(), n_total=groups.transform("sum"))
    shuffled_df = spark.createDataFrame(counts.sample(frac=1, random_state=0))
    totals_df = ranks.running_totals(
        shuffled_df, ["name"], ["position"], ["n"], rows_per_range
    )
    assert_same_rows(totals_df, expected)


def test_describe_applies_frequency_weights(spark):
    rows = [
        ("a", 5.0, 3),
        ("a", -1.0, 1),
        ("a", 9.5, 2),
        ("a", None, 4),
        ("a", 5.0, 1),
        ("b", 2.0, 1),
    ]
    df = create_small_table(
        spark, [*rows, ("c", None, 1)], "name string, v double, n bigint"
    )
    actual = {
        row[0]: row[1:]
        for row in ranks.describe(df, ["name"], "v", F.col("n")).collect()
    }
    values = np.array([5, 5, 5, 5, -1, 9.5, 9.5])
    expected = (
        7,
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert actual == {"a": pytest.approx(expected), "b": (1, 2, None, 2, 2, 2, 2, 2)}


def test_median_handles_even_count_and_empty_input(spark):
    df = create_small_table(spark, [(1.0,), (2.0,), (4.0,), (9.0,)], "v double")
    assert ranks.median(df, "v", F.lit(1)) == 3
    assert ranks.median(df.where("v > 9"), "v", F.lit(1)) is None


def test_ranking_metrics_with_ties_and_missing_classes(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400)
    scores = rng.integers(-5, 6, 400) + 2.0 * labels
    rows = [
        ("mixed", score, label, 1)
        for score, label in zip(scores.tolist(), labels.tolist())
    ]
    rows += [("all absent", 0.3, 0, 4), ("all present", 0.3, 2, 2)]
    scored_df = create_small_table(
        spark, rows, "name string, score double, presences int, records int"
    )
    actual = {
        row[0]: row[-2:]
        for row in metrics.compute_ranking_metrics(scored_df, ["name"]).collect()
    }
    assert actual == {
        "mixed": pytest.approx(
            (pairwise_auc(scores, labels), average_precision(scores, labels))
        ),
        "all absent": (None, None),
        "all present": (None, 1.0),
    }


def test_classification_report(spark):
    schema = ", ".join(
        ["name string", *(f"{column} bigint" for column in metrics.CONFUSION_COLUMNS)]
    )
    confusion_df = create_small_table(
        spark, [("some", 3, 1, 2, 14), ("none", *[None] * 4)], schema
    )
    actual = {
        row[:2]: row[2:]
        for row in metrics.classification_report(confusion_df).collect()
    }
    assert actual["some", "present"] == pytest.approx((3 / 4, 3 / 5, 2 / 3, 5, 0.85))
    assert actual["some", "absent"] == pytest.approx(
        (14 / 16, 14 / 15, 28 / 31, 15, 0.85)
    )
    assert actual["some", "macro avg"][1] == pytest.approx((3 / 5 + 14 / 15) / 2)
    assert actual["some", "weighted avg"][1] == pytest.approx(0.85)
    assert {scores for (name, _), scores in actual.items() if name == "none"} == {
        (0, 0, 0, 0, 0)
    }


def test_regression_metrics_are_null_when_undefined(spark):
    def compute_metrics(rows):
        df = create_small_table(spark, rows, "seen double, said double")
        return tuple(metrics.compute_regression_metrics(df, "seen", "said").first())

    assert compute_metrics([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)]) == pytest.approx(
        (3, 0.75, (2 / 3) ** 0.5)
    )
    assert compute_metrics([(1.0, 3.0), (1.0, -1.0)]) == (2, None, 2.0)
    assert compute_metrics([]) == (0, None, None)
