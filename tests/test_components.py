"""Tests connected-component labeling against a flood-fill reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import flood_fill
from wildgrid.operators import components
from wildgrid.plans import macro_grid, macro_grid_sql, vegetation, vegetation_sql
from wildgrid.sources.tables import create_small_table


@pytest.mark.parametrize("diagonal, density", [(True, 0.42), (False, 0.6)])
def test_merges_patches_across_tiles(spark, diagonal, density):
    cells = np.argwhere(np.random.default_rng(9).random((48, 48)) < density).tolist()
    cells_df = create_small_table(spark, cells, "col int, row int").withColumn(
        "east", F.col("col")
    )
    offsets = (
        components.EIGHT_CONNECTED_OFFSETS
        if diagonal
        else components.FOUR_CONNECTED_OFFSETS
    )
    patches = components.connected_patches(
        cells_df, [], offsets, {"east": F.max}, tile_side=8
    )
    assert sorted(patches.collect()) == sorted(
        (*min(patch, key=lambda cell: cell[::-1]), len(patch), max(patch)[0])
        for patch in flood_fill(set(map(tuple, cells)), diagonal)
    )


def test_connects_chain_spanning_multiple_arrow_batches(spark, setting):
    chain = np.random.default_rng(9).permutation(24).tolist()
    edges_df = create_small_table(
        spark, zip(chain, chain[1:]), "node bigint, other bigint"
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    roots = components.connected_components(edges_df, [])
    assert sorted(roots.collect()) == [(node, 0) for node in range(1, 24)]


def test_computes_components_independently_per_key(spark):
    edges = [
        ("a", 3, 2),
        ("a", 1, 2),
        ("a", 9, 9),
        ("b", 3, 2),
        ("b", 3, 4),
        ("b", 7, 8),
    ]
    edges_df = create_small_table(
        spark, edges, "name string, node bigint, other bigint"
    )
    roots = components.connected_components(edges_df, ["name"]).collect()
    assert sorted(roots) == [
        ("a", 2, 1),
        ("a", 3, 1),
        ("b", 3, 2),
        ("b", 4, 2),
        ("b", 8, 7),
    ]


def test_vegetation_patches(spark, data_dir, duck):
    pixels = duck.sql(
        f"FROM ({vegetation_sql.NDVI_MOSAIC}) WHERE ndvi > 0.70e0"
    ).fetchall()
    ndvi_by_pixel = {(col, row): ndvi for col, row, ndvi in pixels}
    expected = [
        (
            *min(patch, key=lambda pixel: pixel[::-1]),
            len(patch),
            len(patch) * 900 * 0.000247105,
            max(map(ndvi_by_pixel.get, patch)),
        )
        for patch in flood_fill(set(ndvi_by_pixel), diagonal=True)
    ]
    assert sorted(vegetation.vegetation_patches(spark, data_dir).collect()) == sorted(
        expected
    )


def test_presence_zones(spark, data_dir, work_dir, duck):
    occupied = duck.sql(f"""
        SELECT scientific_name, list((cell_col, cell_row, grid_id, record_count))
        FROM ({macro_grid_sql.FISHNET_SPECIES_PRESENCE})
        JOIN ({macro_grid_sql.FISHNET_CELLS}) USING (grid_id) GROUP BY 1""")
    expected = []
    for name, rows in occupied.fetchall():
        cells = {row[:2]: row[2:] for row in rows}
        for zone in flood_fill(set(cells), diagonal=False):
            ids, counts = zip(*map(cells.get, zone))
            expected.append(
                (name, min(ids), len(ids), sum(counts), len(ids) * 25e6 * 0.000247105)
            )
    assert sorted(
        macro_grid.presence_zones(spark, data_dir, work_dir).collect()
    ) == sorted(expected)
