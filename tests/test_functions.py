"""Edge-case tests for text parsing, projection and unit conversion."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wildgrid.functions import projection, text, units
from wildgrid.operators import occurrences
from wildgrid.sources.tables import create_small_table


def evaluate_expression(spark, build_expr, values):
    df = create_small_table(spark, [(value,) for value in values], "value string")
    return dict(df.selectExpr("value", build_expr("value")).collect())


def test_parse_decimal_accepts_only_decimal_literals(spark):
    valid = {"32.5": 32.5, " -1.5e2 ": -150.0, "+.5": 0.5, "7.": 7.0, "2.8E4": 28000.0}
    invalid = [
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "32,5",
        "32.5°N",
        "\t1",
        "1\n",
        "",
        ".",
        "e5",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, text.parse_decimal, expected) == expected


def test_parse_bird_count(spark):
    counts = {
        "3": 3,
        "X": 1,
        " 3 ": 3,
        "007": 7,
        "-2": -2,
        "+2": 2,
        "2147483647": 2**31 - 1,
    }
    expected = counts | dict.fromkeys(["x", "X ", "12+", "3.0", "2147483648", "", None])
    assert evaluate_expression(spark, text.parse_bird_count, expected) == expected


def test_binomial_truncates_at_second_ascii_space(spark):
    expected = {
        "Calypte anna (Lesson, 1829)": "Calypte anna",
        "Calypte": "Calypte",
        "Calypte  anna": "Calypte ",
        "Calypte anna minor form": "Calypte anna minor",
        None: None,
    }
    assert evaluate_expression(spark, text.binomial, expected) == expected


def test_site_acres_are_rounded_to_integers(spark):
    acres = (
        units.whole_site_acres(F.lit(pixel_count)) for pixel_count in (0, 2, 3, 3490)
    )
    assert spark.range(1).select(*acres).first() == (0, 0, 1, 776)


def project(spark, points):
    return occurrences.project_to_meters(
        create_small_table(spark, points, "longitude double, latitude double")
    )


def test_projection_matches_reference_coordinates(spark):
    tucson, origin = project(spark, [(-110.8812, 32.3358), (-96.0, 23.0)]).collect()
    assert tuple(tucson) == pytest.approx((-1387915.906757, 1138095.881513), abs=1e-6)
    assert tuple(origin) == pytest.approx((0, 0), abs=1e-6)


def test_invalid_coordinates_project_to_null(spark):
    points = [
        (-110.0, 91.0),
        (181.0, 30.0),
        (None, 30.0),
        (-110.0, None),
        (float("nan"), 1.0),
    ]
    assert set(project(spark, points).collect()) == {(None, None)}


def test_projection_round_trips_worldwide(spark):
    points = np.random.default_rng(1).uniform([-179.9, -89], [179.9, 89], (500, 2))
    degrees_df = project(spark, points.tolist()).selectExpr(
        *projection.to_degrees(*occurrences.XY_COLUMNS)
    )
    np.testing.assert_allclose(degrees_df.collect(), points, atol=1e-9, rtol=0)


def test_summary_cell_rounds_half_away_from_zero(spark):
    points = [(75.0, -75.0), (74.9, -74.9), (225.0, -225.0), (None, None)]
    points_df = create_small_table(spark, points, "x_meters double, y_meters double")
    cells = points_df.select(*occurrences.summary_cell()).collect()
    assert cells == [(150, -150), (0, 0), (300, -300), (None, None)]
