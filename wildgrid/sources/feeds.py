"""Readers for the raw occurrence feeds, published as unquoted, gzip-compressed TSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wildgrid.operators.balance import repartition_without_buffering
from wildgrid.sources import files
from wildgrid.sources.scratch import materialise
from wildgrid.sources.tables import MissingDataError

# For each feed, maps the column names used by jobs to the source file headers.
FEED_HEADERS = {
    "occurrence_reports": {
        "event_date": "eventDate",
        "decimal_latitude": "decimalLatitude",
        "decimal_longitude": "decimalLongitude",
        "coordinate_uncertainty_m": "coordinateUncertaintyInMeters",
        "scientific_name": "scientificName",
    },
    "checklists": {
        "sampling_event_identifier": "SAMPLING EVENT IDENTIFIER",
        "state_code": "STATE CODE",
        "latitude": "LATITUDE",
        "longitude": "LONGITUDE",
        "observation_date": "OBSERVATION DATE",
    },
    "sightings": {
        "sampling_event_identifier": "SAMPLING EVENT IDENTIFIER",
        "state_code": "STATE CODE",
        "scientific_name": "SCIENTIFIC NAME",
        "observation_count": "OBSERVATION COUNT",
    },
}

# Quoting is disabled: unbalanced quotes in comment fields would otherwise merge rows or fields.
CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_feed_glob(feeds_dir: str, feed: str) -> str:
    """Return the glob pattern for one feed's files in the directory shared by all feeds."""
    return f"{feeds_dir}/{feed}_*.txt.gz"


def read_feed(spark: SparkSession, pattern: str, feed: str) -> DataFrame:
    """Read the required columns of all matching files as strings, aliased to table column names.

    Extra columns are ignored. Each file's header is validated, so a file with a different layout
    fails the job instead of being parsed incorrectly.
    """
    header_line = (
        spark.read.text(pattern).first() if files.glob_exists(spark, pattern) else None
    )
    if header_line is None:
        raise MissingDataError(f"No {feed} files match {pattern}.")
    file_headers = header_line.value.split(CSV_OPTIONS["sep"])
    header_map = FEED_HEADERS[feed]
    if missing := [
        header for header in header_map.values() if header not in file_headers
    ]:
        raise ValueError(
            f"{pattern} is not a {feed} feed: it lacks the columns {missing}."
        )
    schema = StructType([StructField(header, StringType()) for header in file_headers])
    raw_df = spark.read.csv(pattern, schema=schema, enforceSchema=False, **CSV_OPTIONS)
    return raw_df.select(
        *(F.col(header).alias(name) for name, header in header_map.items())
    )


def materialise_feed(spark: SparkSession, pattern: str, feed: str) -> DataFrame:
    """Read a feed with ``read_feed``, then repartition and materialise it.

    Gzip is not splittable, so each file is read by a single task. Materialising keeps other work
    out of that task and runs it only once, however often the job reuses the data.
    """
    # Use a partition key, as round-robin repartitioning would make the task sort its whole file.
    return materialise(
        repartition_without_buffering(
            read_feed(spark, pattern, feed), F.monotonically_increasing_id()
        )
    )
