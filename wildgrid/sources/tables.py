"""Source table schemas and I/O for the Parquet datasets shared between jobs."""

import itertools
import json
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wildgrid.sources import files

MANIFEST_FILENAME = "_manifest.json"

SCHEMAS = {
    "checklists": """
        sampling_event_identifier string, state_code string, locality_id string, locality string,
        latitude string, longitude string, observation_date string, observer_id string,
        protocol_type string, all_species_reported string, trip_comments string,
        last_edited_at timestamp""",
    "sightings": """
        observation_id bigint, sampling_event_identifier string, state_code string,
        locality_id string, scientific_name string, observation_count string,
        species_comments string, last_edited_at timestamp""",
    "occurrence_reports": """
        record_id bigint, event_date string, decimal_latitude string, decimal_longitude string,
        coordinate_uncertainty_m string, scientific_name string, occurrence_remarks string,
        modified_at timestamp""",
    "raster_layers": """
        layer string, crs string, x0 double, y0 double, res double, width int, height int,
        nodata double""",
    "terrain_blocks": "layer string, block_col int, block_row int, pixels array<double>",
    "ndvi_blocks": "tile_name string, block_col int, block_row int, pixels array<double>",
    "scene_blocks": """
        scene_id string, sensor string, acquired_at timestamp, block_col int, block_row int,
        qa_pixel array<int>, sr_b4 array<int>, sr_b5 array<int>""",
    "flowlines": "comid bigint, stream_name string, vertices array<struct<lon:double,lat:double>>",
    "ecoregions": """
        polygon_id bigint, us_l3name string, rings array<array<struct<x:double,y:double>>>""",
    "state_boundaries": """
        statefp string, state_name string, rings array<array<struct<lon:double,lat:double>>>""",
    "proposed_routes": """
        route_id bigint, project_name string, voltage_kv int,
        vertices array<struct<lon:double,lat:double>>""",
    "site_requests": """
        request_id bigint, latitude double, longitude double, radius_km double,
        requested_at timestamp""",
    "raster_files": "file_id bigint, layer string, content binary",
}


class MissingDataError(FileNotFoundError):
    """Raised when a required input is missing or empty."""


class CorruptDataError(OSError):
    """Raised when a stored dataset has changed since it was written."""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the source table at ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def labels(spark: SparkSession, **columns: Iterable[str]) -> DataFrame:
    """Return the Cartesian product of label values, so reports can include groups with no data."""
    schema = ", ".join(f"{name} string" for name in columns)
    return create_small_table(spark, itertools.product(*columns.values()), schema)


def write_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metadata: object
) -> DataFrame:
    """Overwrite a Parquet dataset and return a DataFrame that reads it back.

    A manifest is written last to mark the dataset as complete. It holds the schema, a unique
    ``origin`` ID for this write, and any extra ``metadata``, such as a raster header.
    """
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    file_count, byte_count = files.get_disk_usage(spark, path)
    manifest = {
        "schema": rows.schema.jsonValue(),
        "files": file_count,
        "bytes": byte_count,
        "origin": uuid.uuid4().hex,
        **metadata,
    }
    files.publish_text(spark, f"{path}/{MANIFEST_FILENAME}", json.dumps(manifest))
    return _read_parquet(spark, path, rows.schema)


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """Return a dataset's manifest, or None if it is missing or the file count or size differs."""
    if not files.exists(spark, f"{path}/{MANIFEST_FILENAME}"):
        return None
    manifest_json = files.read_text(spark, f"{path}/{MANIFEST_FILENAME}")
    manifest = json.loads(manifest_json)
    expected_usage = (
        manifest["files"] + 1,
        manifest["bytes"] + len(manifest_json.encode()),
    )
    return manifest if files.get_disk_usage(spark, path) == expected_usage else None


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset written by this library or any other tool.

    Raises ``CorruptDataError`` if the dataset no longer matches its manifest.
    """
    if manifest := read_manifest(spark, path):
        return _read_parquet(spark, path, StructType.fromJson(manifest["schema"]))
    if files.exists(spark, f"{path}/{MANIFEST_FILENAME}"):
        raise CorruptDataError(
            f"{path} has lost or gained files; rerun the job that writes it."
        )
    if not files.glob_exists(spark, f"{path}/[!_.]*"):
        raise MissingDataError(
            f"{path} holds no data files; run the job that writes it first."
        )
    return spark.read.parquet(path)


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)
