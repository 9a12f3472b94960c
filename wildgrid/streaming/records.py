"""Jobs that incrementally update the occurrence tables as bird records arrive.

Records can be edited years after the observation, so these jobs use no watermark and accept
arbitrarily late data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.operators import occurrences
from wildgrid.operators.balance import adaptive_skew_join
from wildgrid.operators.occurrences import (
    CHECKLIST_FIELDS,
    CHECKLIST_ID,
    XY_COLUMNS,
    REPORT_COLUMNS,
    SUMMARY_CELL_KEY,
)
from wildgrid.sources.scratch import materialise
from wildgrid.sources.snapshots import SnapshotTable
from wildgrid.sources.tables import SCHEMAS, read_table
from wildgrid.streaming.arrivals import (
    FILES_PER_BATCH,
    read_file_stream,
    run_available_now,
    run_foreach_batch,
)

__all__ = [
    "occurrence_upsert",
    "stream_checklist_zero_fill",
    "stream_grid_summary",
    "stream_occurrence_points",
]

VERSION_KEY = ["record_id", "modified_at"]


def _get_latest_versions(reports: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("*"), "modified_at").alias("latest")
    return reports.groupBy("record_id").agg(latest).select("latest.*")


def get_latest_reports_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the table holding the latest version of each record.

    A version that fails validation is kept as a tombstone so older versions cannot reappear.
    """
    schema = """
        record_id bigint, modified_at timestamp, is_kept boolean, event_date string,
        decimal_latitude double, decimal_longitude double, coordinate_uncertainty_m double,
        scientific_name string"""
    return SnapshotTable(spark, f"{output_dir}/table", schema, _get_latest_versions)


def occurrence_upsert(
    spark: SparkSession, delivery_path: str, output_dir: str
) -> DataFrame:
    """Upsert a batch of new and updated reports and return the table's valid records.

    The upsert is idempotent, and batches may arrive out of order.
    """
    reports_df = spark.read.schema(SCHEMAS["occurrence_reports"]).parquet(delivery_path)
    is_valid_expr = f"{occurrences.is_valid_report()} AS is_kept"
    table = get_latest_reports_table(spark, output_dir)
    table.merge(
        reports_df.selectExpr(
            *VERSION_KEY, is_valid_expr, *occurrences.typed_report_columns()
        )
    )
    return table.read().filter("is_kept").select("record_id", *REPORT_COLUMNS)


def stream_occurrence_points(
    spark: SparkSession,
    reports_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and project incoming reports, appending each version of a record exactly once."""
    reports_df = read_file_stream(
        spark, reports_dir, "occurrence_reports", files_per_batch
    )
    deduplicated_df = occurrences.clean_reports(reports_df, VERSION_KEY).dropDuplicates(
        VERSION_KEY
    )
    points_df = occurrences.project_to_meters(
        occurrences.to_report_records(deduplicated_df, VERSION_KEY)
    ).select(*VERSION_KEY, "date", "scientific_name", *XY_COLUMNS)
    path = f"{output_dir}/table"
    run_available_now(
        spark, points_df.writeStream.format("parquet").option("path", path), output_dir
    )
    return spark.read.schema(points_df.schema).parquet(path)


def get_joined_checklists_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the zero-filled table of checklists joined to sightings.

    Sightings whose checklist has not arrived yet are stored with a null ``has_checklist``.
    """
    schema = """
        sampling_event_identifier string, observation_id bigint, latitude string, longitude string,
        observation_date string, scientific_name string, observation_count string,
        has_checklist boolean"""
    return SnapshotTable(spark, f"{output_dir}/table", schema, _rejoin_sightings)


def _rejoin_sightings(known: DataFrame) -> DataFrame:
    """Rejoin sightings to checklists, zero-filling only checklists that still have no sightings."""
    checklist_columns = [*CHECKLIST_FIELDS, "has_checklist"]
    checklists_df = (
        known.filter("has_checklist")
        .select(CHECKLIST_ID, *checklist_columns)
        .distinct()
    )
    sightings_df = (
        known.filter(F.isnotnull("observation_id")).drop(*checklist_columns).distinct()
    )
    empty_checklists_df = checklists_df.join(
        sightings_df.select(CHECKLIST_ID).distinct(), CHECKLIST_ID, "left_anti"
    )
    joined_df = adaptive_skew_join(
        sightings_df, checklists_df, [CHECKLIST_ID], "left"
    ).unionByName(
        empty_checklists_df.withColumn("observation_count", F.lit("0")),
        allowMissingColumns=True,
    )
    sighting_columns = ["scientific_name", "observation_count"]
    return joined_df.select(
        CHECKLIST_ID, "observation_id", *checklist_columns, *sighting_columns
    )


def stream_checklist_zero_fill(
    spark: SparkSession,
    checklists_dir: str,
    sightings_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally join checklists and sightings, regardless of arrival order or lateness."""
    raw_checklists_df = read_file_stream(
        spark, checklists_dir, "checklists", files_per_batch
    )
    raw_sightings_df = read_file_stream(
        spark, sightings_dir, "sightings", files_per_batch
    )
    checklists_df = occurrences.select_checklist_fields(raw_checklists_df).withColumn(
        "has_checklist", F.lit(True)
    )
    sightings_df = occurrences.select_sighting_fields(
        raw_sightings_df, ["observation_id"]
    )
    table = get_joined_checklists_table(spark, output_dir)
    run_foreach_batch(
        checklists_df.unionByName(sightings_df, allowMissingColumns=True),
        table.merge,
        output_dir,
    )
    return table.read().filter("has_checklist").drop("has_checklist")


def get_summary_cells_table(spark: SparkSession, output_dir: str) -> SnapshotTable:
    """Return the table of running totals per 150 m grid cell and scientific name."""
    schema = """
        grid_x_5070 bigint, grid_y_5070 bigint, scientific_name string, total_checklists bigint,
        total_individuals bigint"""
    return SnapshotTable(spark, f"{output_dir}/table", schema, _aggregate_cell_totals)


def _aggregate_cell_totals(cells: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in ("total_checklists", "total_individuals")
    )
    return cells.groupBy(*SUMMARY_CELL_KEY, "scientific_name").agg(*totals)


def _get_matching_checklists(
    sightings_df: DataFrame, checklists_df: DataFrame
) -> DataFrame:
    """Return the checklists referenced by the sightings, pushing down an ID range filter."""
    min_id, max_id = sightings_df.agg(F.min(CHECKLIST_ID), F.max(CHECKLIST_ID)).first()
    in_range_df = checklists_df.filter(
        F.col(CHECKLIST_ID).between(F.lit(min_id), F.lit(max_id))
    )
    return in_range_df.join(
        sightings_df.select(CHECKLIST_ID).distinct(), CHECKLIST_ID, "left_semi"
    )


def stream_grid_summary(
    spark: SparkSession,
    data_dir: str,
    sightings_dir: str,
    reports_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate incoming sightings and reports into the 150 m grid summary.

    Sightings take their coordinates from the stored checklists. Each micro-batch projects only the
    checklists it references and, if they are stored sorted by ID, skips files outside its ID range.
    The summary table is the only state, and batches replayed after a restart are not counted twice.
    """
    checklists_df = read_table(spark, data_dir, "checklists")
    table = get_summary_cells_table(spark, output_dir)

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialise(batch_df, spark)
        batch_sightings_df = staged_df.filter("is_report IS NULL")
        batch_reports_df = staged_df.filter("is_report")
        batch_checklists_df = occurrences.project_checklists(
            _get_matching_checklists(batch_sightings_df, checklists_df)
        )
        points_df = occurrences.build_occurrence_points(
            batch_checklists_df, batch_sightings_df, batch_reports_df
        )
        table.merge(occurrences.summarise_grid(points_df), batch_id)

    raw_sightings_df = read_file_stream(
        spark, sightings_dir, "sightings", files_per_batch
    )
    raw_reports_df = read_file_stream(
        spark, reports_dir, "occurrence_reports", files_per_batch
    )
    sightings_df = raw_sightings_df.select(
        CHECKLIST_ID, "scientific_name", "observation_count"
    )
    reports_df = occurrences.clean_reports(raw_reports_df).withColumn(
        "is_report", F.lit(True)
    )
    run_foreach_batch(
        sightings_df.unionByName(reports_df, allowMissingColumns=True),
        update_summary,
        output_dir,
    )
    return table.read()
