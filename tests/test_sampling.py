"""Test that samples have the exact requested size, are unbiased and do not depend on row order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, to_pandas
from wildgrid.operators import sampling
from wildgrid.plans import (
    ingest_sql,
    layers,
    layers_sql,
    points,
    points_sql,
    screening,
    training,
)
from wildgrid.sources.tables import create_small_table, write_folder


def test_stratified_split_keeps_all_rows_and_holds_out_20_percent_per_class(
    spark, data_dir, duck
):
    split = to_pandas(screening.stratified_split(spark, data_dir))
    assert_same_rows(
        split.drop(columns=["presence", "split"]),
        duck.sql(ingest_sql.MERGE_OCCURRENCES),
    )
    assert (split.presence == (split.scientific_name == "Calypte anna")).all()
    is_test = split.split == "test"
    for _, flags in is_test.groupby(split.presence):
        assert flags.sum() == round(len(flags) / 5)
    assert is_test.groupby(split.source).mean().between(0.17, 0.23).all()


def test_stratified_sample_preserves_class_ratio_and_is_subset_of_input(
    spark, data_dir, duck
):
    sample = screening.stratified_sample(spark, data_dir).collect()
    population = duck.sql(ingest_sql.MERGE_OCCURRENCES).fetchall()
    presence_rate = np.mean([row[4] == "Aphelocoma wollweberi" for row in population])
    assert len(sample) == 20_000 < len(population)
    assert sum(row.presence for row in sample) == math.floor(
        20_000 * presence_rate + 0.5
    )
    assert Counter(row[:-1] for row in sample) <= Counter(population)


def test_sample_rows_ignores_row_order_and_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), (None, None), ("a", "a")] * 25

    def sample_and_count(input_rows):
        df = create_small_table(spark, input_rows, "first string, second string")
        return Counter(
            sampling.sample_rows(df, F.lit(0), sampling.ONE_FIFTH_QUOTAS).collect()
        )

    row_counts = sample_and_count(rows)
    assert row_counts == sample_and_count(sorted(rows, key=str))
    assert sum(count for row, count in row_counts.items() if row.drawn) == 20


def test_heavily_duplicated_record_is_chunked_and_sample_size_is_exact(spark):
    counts_df = create_small_table(
        spark, [("crowded", 6_000_003), ("rare", 1000)], "name string, copies bigint"
    )
    chunks = to_pandas(
        sampling.sample_copies(counts_df, ["name"], F.lit(0), sampling.ONE_FIFTH_QUOTAS)
    )
    assert chunks.copies.max() == sampling.COPIES_PER_CHUNK
    assert (chunks.copies.sum(), chunks.drawn.sum()) == (6_001_003, 1_200_201)
    assert 150 < chunks.drawn[chunks.name == "rare"].item() < 250


@pytest.mark.parametrize("size, expected", [(0, 0), (2, 0), (3, 1)])
def test_sample_by_key_handles_empty_and_tiny_inputs(spark, size, expected):
    flagged_df = sampling.sample_by_key(
        spark.range(size), ["id"], lambda n: sampling.divide_half_up(n, 5)
    )
    assert flagged_df.where("drawn").count() == expected


def test_pixel_sample(spark, data_dir, work_dir, duck):
    sample = to_pandas(training.sample_valid_pixels(spark, data_dir, work_dir))
    valid_pixels = duck.sql(
        f"SELECT * EXCLUDE is_valid FROM ({layers_sql.PREDICTOR_STACK}) WHERE is_valid"
    ).df()
    assert len(sample) == len(valid_pixels) // 10
    assert (sample.split == "test").sum() == math.ceil(len(sample) / 5)
    expected = valid_pixels.merge(sample[["pixel_col", "pixel_row"]].drop_duplicates())
    assert_same_rows(sample.drop(columns="split"), expected)
    standard_error = valid_pixels.elevation_m.std() / len(sample) ** 0.5
    assert (
        abs(sample.elevation_m.mean() - valid_pixels.elevation_m.mean())
        < 4 * standard_error
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, duck):
    pixels = duck.sql(
        f"SELECT layer, v FROM ({layers_sql.SOURCE_PIXELS}) WHERE v IS NOT NULL"
    ).df()
    estimates = layers.approx_layer_quantiles(spark, data_dir).collect()
    assert len(estimates) == 20
    for layer, percentile, count, estimate in estimates:
        values = pixels.v[pixels.layer == layer]
        lowest_rank = (values < estimate).sum() + 1
        highest_rank = (values <= estimate).sum()
        tolerance = count / 1000 + 1
        assert count == len(values) and lowest_rank <= highest_rank
        assert (
            lowest_rank - tolerance
            <= count * percentile / 100
            <= highest_rank + tolerance
        )


def test_small_species_ranges_are_counted_exactly(spark, data_dir, duck):
    exact_query = f"""
        SELECT scientific_name, sum(total_checklists)::BIGINT AS record_count,
               count(*) AS occupied_cells
        FROM ({points_sql.GRID_SUMMARY_150M})
        WHERE scientific_name IS NOT NULL AND grid_x_5070 IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        points.approx_species_range(spark, data_dir), duck.sql(exact_query)
    )


def test_large_species_range_estimate_is_within_tolerance_and_ignores_duplicates(
    spark, tiny_dir, tmp_path
):
    def estimate_occupied_cells(df):
        points_df = df.selectExpr(
            "'a' AS scientific_name", "id * 150D AS x_meters", "0D AS y_meters"
        )
        write_folder(points_df, f"{tmp_path}/{points.projected.folder}")
        return (
            points.approx_species_range(spark, tiny_dir, str(tmp_path))
            .first()
            .occupied_cells
        )

    cells_df = spark.range(100_000, numPartitions=1)
    estimate = estimate_occupied_cells(cells_df)
    assert estimate == pytest.approx(100_000, rel=0.03)
    assert estimate == estimate_occupied_cells(cells_df.union(cells_df).repartition(7))
