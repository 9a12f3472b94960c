"""Each task uses one Python worker, whose memory usage is independent of the raster size."""

import json
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.helpers import FRAME, box, recorded, write_tables
from wildgrid.functions.pixels import BLOCK_PIXELS, NODATA, pixel_arrays, pixel_matrix
from wildgrid.models.boosting import PresenceModel
from wildgrid.operators import polygons, rasters, vegetation, water
from wildgrid.plans import layers
from wildgrid.plans.study import Study
from wildgrid.sources.tables import create_small_table

MB = 1 << 20


def workers_per_task(activity) -> int:
    """Return the maximum number of chained Python operators within a single stage."""
    max_workers = 0
    for event in activity:
        ops, rdds = {}, event.get("Stage Info", {}).get("RDD Info", [])
        for rdd in sorted(rdds, key=lambda rdd: rdd["RDD ID"]):
            scope = json.loads(rdd.get("Scope", "{}"))
            arrow_ops = {scope["id"]} if "Arrow" in scope.get("name", "") else set()
            ops[rdd["RDD ID"]] = arrow_ops.union(
                *(ops.get(p, ()) for p in rdd["Parent IDs"])
            )
            max_workers = max(max_workers, len(ops[rdd["RDD ID"]]) if arrow_ops else 0)
    return max_workers


def test_arrow_batch_size_is_small_unless_configured(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    Study(session, None, str(tmp_path))

    @F.arrow_udf("bigint")
    def batch_bytes(pixels: pa.Array) -> pa.Array:
        return pa.repeat(pixels.nbytes, len(pixels))

    pixels = F.array_repeat(F.col("id").cast("double"), BLOCK_PIXELS)
    sizes = session.range(10_000, numPartitions=1).select(batch_bytes(pixels)).collect()
    assert len(sizes) == 10_000 and max(sizes)[0] < 5 * MB
    session.conf.set(config_key, 32 * MB)
    Study(session, None, str(tmp_path))
    assert session.conf.get(config_key) == str(32 * MB)


def test_zone_mask_is_computed_once(spark):
    ring = box(FRAME.x0, FRAME.y0 - 300, FRAME.x0 + 600, FRAME.y0)
    schema = "name string, rings array<array<struct<x:double,y:double>>>"
    zone_df = create_small_table(spark, [("a", [ring])], schema)
    zone_index = polygons.index_zones(zone_df, ["name"], polygons.block_lattice(FRAME))
    blocks = spark.range(3).selectExpr("int(id) AS block_col", "0 AS block_row")
    with recorded(spark) as activity:
        pixels = rasters.unpack_masked(
            zone_index.mask_each(blocks, FRAME), [], ["name"]
        ).collect()
    assert sorted(pixels) == [("a", col, row) for col in range(20) for row in range(10)]
    assert workers_per_task(activity) == 1


def test_water_distance_and_clipping_use_one_worker_per_task(spark, tmp_path):
    corners = [
        (-115.0, 28.0),
        (-105.0, 28.0),
        (-105.0, 38.0),
        (-115.0, 38.0),
        (-115.0, 28.0),
    ]
    block = {"layer": "elevation", "block_row": 0, "pixels": [1.0] * BLOCK_PIXELS}
    data_dir = write_tables(
        tmp_path,
        raster_layers=[{"layer": layer, **vars(FRAME)} for layer in layers.TERRAIN],
        terrain_blocks=[{**block, "block_col": col} for col in range(3)],
        flowlines=[{"comid": 1, "vertices": [(-110.4, 32.0), (-110.39, 32.01)]}],
        state_boundaries=[{"statefp": "04", "rings": [corners]}],
    )
    with recorded(spark) as activity:
        clipped = layers.clipped_layers(Study(spark, data_dir)).collect()
    assert [
        min(row.pixels) > 0 for row in clipped if row.layer == layers.WATER_LAYER
    ] == [True] * 3
    assert workers_per_task(activity) == 1


def measure_peak_memory(func, *args):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_full_tile_resampling_peak_memory_is_near_input_plus_output_size():
    values = np.random.default_rng(1).random((4096, BLOCK_PIXELS))
    rows, cols = np.divmod(np.arange(len(values)), 64)
    tile = pa.table(
        {"block_col": cols, "block_row": rows, "pixels": pixel_arrays(values)}
    )
    tile = pa.Table.from_batches(tile.to_batches(1000))
    resampled, peak = measure_peak_memory(
        vegetation._interpolate_bilinear, tile, FRAME, tile, FRAME
    )
    np.testing.assert_array_equal(resampled.reshape(values.shape), values)
    assert peak < 3 * values.nbytes


def test_block_scoring_peak_memory_is_near_output_size():
    leaves = {
        "left": {"weight": 1, "log_odds": -1.0},
        "right": {"weight": 1, "log_odds": 1.0},
    }
    stump = {"weight": 2, "feature": 1, "threshold": 0.5, **leaves}
    model = PresenceModel(["a", "b"], [], 1, 1, {}, [stump])
    a, b = np.random.default_rng(2).random((2, 3000, BLOCK_PIXELS))
    a[::7, 3], b[::5, 4] = np.nan, NODATA
    arrays = pixel_arrays(a, np.isnan(a).ravel()), pixel_arrays(b)
    with patch.object(F, "arrow_udf") as mock_arrow_udf:
        model.block_probabilities()
    scores, peak = measure_peak_memory(
        *mock_arrow_udf.return_value.call_args.args, *arrays
    )
    expected = 1 / (1 + np.exp(np.where(b <= 0.5, 1.0, -1.0)))
    expected[::7, 3], expected[::5, 4] = np.nan, NODATA
    np.testing.assert_array_equal(pixel_matrix(scores), expected)
    assert peak < 2 * expected.nbytes


def test_water_distance_peak_memory_is_bounded_for_long_shoreline():
    angles = np.linspace(0, 2 * np.pi, 20_000)
    shore = np.rint(7.5 + 4000 * np.array([np.cos(angles), np.sin(angles)]))
    squared_distances, peak = measure_peak_memory(
        water._squared_distances, np.zeros((2, 1)), shore
    )
    pixels = (divmod(slot, 16) for slot in range(BLOCK_PIXELS))
    expected = [
        ((shore[0] - col) ** 2 + (shore[1] - row) ** 2).min() for row, col in pixels
    ]
    assert squared_distances.ravel().tolist() == expected
    assert peak < 5 * MB
