"""Streaming jobs that update the vegetation composite and score site requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import BLOCK_KEY, BLOCK_SCHEMA
from wildgrid.operators import rasters, sites, vegetation
from wildgrid.plans.layers import raw_terrain
from wildgrid.plans.region import region_lon_lat_bounds
from wildgrid.plans.sites import risk_acreage, site_model
from wildgrid.plans.study import Study
from wildgrid.plans.vegetation import explode_composite_pixels
from wildgrid.sources import files
from wildgrid.sources.scratch import materialise
from wildgrid.sources.sheets import SHEET_COLUMN, Area, repartition_by_sheet
from wildgrid.sources.snapshots import SnapshotTable
from wildgrid.sources.tables import create_small_table
from wildgrid.streaming.arrivals import (
    FILES_PER_BATCH,
    read_file_stream,
    run_foreach_batch,
)

__all__ = ["stream_ndvi_composite", "stream_site_risk"]

RESPONSE_SCHEMA = """
    request_id bigint, total_acres bigint, high_acres bigint, moderate_acres bigint,
    low_acres bigint, lon_min double, lat_min double, lon_max double, lat_max double"""


def get_composite_blocks_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the composite table, which keeps the latest version of each block by ``batch``."""
    schema = f"{BLOCK_SCHEMA}, clear_count array<int>, batch bigint"
    return SnapshotTable(spark, f"{output_dir}/table", schema, _get_latest_blocks)


def _get_latest_blocks(blocks: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("*"), "batch").alias("latest")
    return blocks.groupBy(*BLOCK_KEY).agg(latest).select("latest.*")


def stream_ndvi_composite(
    spark: SparkSession,
    data_dir: str,
    scenes_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the seasonal median composite as scene blocks arrive.

    An exact median needs every scene, so scene blocks are archived, partitioned by batch and sheet.
    Only the blocks affected by a micro-batch are recomputed.
    """
    study = Study(spark, data_dir)
    frame = study.frame("ndvi")
    lon_lat_bounds = region_lon_lat_bounds(study)
    table = get_composite_blocks_table(spark, output_dir)
    archive_dir = f"{output_dir}/scenes"

    def update_composite(batch_df: DataFrame, batch_id: int) -> None:
        partitioned_df = repartition_by_sheet(batch_df)
        partitioned_df.write.parquet(
            f"{archive_dir}/batch={batch_id}", "overwrite", SHEET_COLUMN
        )
        archive_df = spark.read.schema(
            f"{partitioned_df.schema.toDDL()}, batch bigint"
        ).parquet(archive_dir)
        affected_keys_df = (
            archive_df.filter(F.col("batch") == batch_id).select(*BLOCK_KEY).distinct()
        )
        history_df = rasters.select_blocks_at(
            Area.around(affected_keys_df).near(archive_df), affected_keys_df
        )
        updates_df = vegetation.composite(history_df, frame, lon_lat_bounds)
        table.merge(
            updates_df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )

    scenes_df = read_file_stream(spark, scenes_dir, "scene_blocks", files_per_batch)
    run_foreach_batch(scenes_df, update_composite, output_dir)
    return explode_composite_pixels(table.read())


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{RESPONSE_SCHEMA}, batch bigint"
    if not files.exists(spark, path):
        return create_small_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def stream_site_risk(
    spark: SparkSession,
    data_dir: str,
    requests_dir: str,
    output_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming site request exactly once, using the study's saved terrain model.

    Requests are deduplicated using streaming state. Each micro-batch reads only the terrain near
    its requests and overwrites its own output partition, so replays after a restart are idempotent.
    """
    study = Study(spark, data_dir, work_dir)
    study.prepare(site_model, raw_terrain)
    path = f"{output_dir}/table"

    def score_requests(batch_df: DataFrame, batch_id: int) -> None:
        responses_df = risk_acreage(study, materialise(batch_df, spark))
        responses_df.write.parquet(f"{path}/batch={batch_id}", "overwrite")

    requests_df = read_file_stream(
        spark, requests_dir, "site_requests", files_per_batch
    )
    run_foreach_batch(
        sites.filter_valid_requests(requests_df), score_requests, output_dir
    )
    return _read_responses(spark, path).drop("batch")
