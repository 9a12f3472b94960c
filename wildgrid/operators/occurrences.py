"""Clean, merge, project and aggregate bird records from the two feeds.

Checklists and their sightings come from sampling events; occurrence reports are individual
presence-only records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.projection import from_polar, to_polar
from wildgrid.functions.sql import assign
from wildgrid.functions.text import (
    binomial,
    blank_to_null,
    extract_date,
    parse_bird_count,
    parse_decimal,
)
from wildgrid.species import COMMON_NAMES

MAX_UNCERTAINTY_M = 5000
SUMMARY_CELL_M = 150

# Source labels for the combined table (*_SOURCE) and the target species table (*_CREDIT).
CHECKLIST_SOURCE = "ebird"
REPORT_SOURCE = "inaturalist"
CHECKLIST_CREDIT = "eBird"
REPORT_CREDIT = "iNaturalist"

KEPT = "kept"
CHECKLIST_ID = "sampling_event_identifier"
CHECKLIST_FIELDS = ["latitude", "longitude", "observation_date"]
REPORT_NUMERIC_COLUMNS = [
    "decimal_latitude",
    "decimal_longitude",
    "coordinate_uncertainty_m",
]
REPORT_COLUMNS = ["event_date", *REPORT_NUMERIC_COLUMNS, "scientific_name"]
LAT_LON_COLUMNS = ["latitude", "longitude"]
XY_COLUMNS = ["x_meters", "y_meters"]
POINT_COLUMNS = ["source", "date", "scientific_name", "observation_count", *XY_COLUMNS]
SUMMARY_CELL_KEY = ["grid_x_5070", "grid_y_5070"]


def report_outcome() -> str:
    """Return SQL for a raw report's validation outcome: 'kept' or the first rejection reason."""
    latitude, longitude, uncertainty = map(parse_decimal, REPORT_NUMERIC_COLUMNS)
    return f"""CASE
        WHEN {latitude} IS NULL OR {longitude} IS NULL THEN 'no_coordinates'
        WHEN {blank_to_null("event_date")} IS NULL THEN 'no_date'
        WHEN {uncertainty} > {MAX_UNCERTAINTY_M} THEN 'too_uncertain'
        ELSE '{KEPT}'
    END"""


def is_valid_report() -> str:
    """Return a SQL predicate for raw reports with coordinates, a date and acceptable uncertainty."""
    return f"({report_outcome()} = '{KEPT}')"


def typed_report_columns() -> list[str]:
    """Return select expressions for a raw report's ``REPORT_COLUMNS``, parsing numeric columns."""
    return [
        f"{parse_decimal(name) if name in REPORT_NUMERIC_COLUMNS else blank_to_null(name)} AS {name}"
        for name in REPORT_COLUMNS
    ]


def clean_reports(reports: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return valid reports with typed columns, passing ``extra_cols`` through unchanged."""
    return reports.filter(is_valid_report()).selectExpr(
        *extra_cols, *typed_report_columns()
    )


def select_checklist_fields(checklists: DataFrame) -> DataFrame:
    """Select each checklist's ID, coordinates and date as strings."""
    fields = (f"{blank_to_null(name)} AS {name}" for name in CHECKLIST_FIELDS)
    return checklists.selectExpr(CHECKLIST_ID, *fields)


def select_sighting_fields(
    sightings: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select each sighting's checklist ID, name and count as strings; missing counts become '0'."""
    return sightings.selectExpr(
        CHECKLIST_ID,
        *extra_cols,
        f"{blank_to_null('scientific_name')} AS scientific_name",
        f"coalesce({blank_to_null('observation_count')}, '0') AS observation_count",
    )


def zero_fill(
    checklists: DataFrame, sightings: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join checklists to sightings, giving unmatched checklists a zero count.

    Implemented as the union of an inner join and an anti join, because Spark can split a skewed
    key on either side of an inner join but not on the right side of a left outer join.
    """
    checklist_df = select_checklist_fields(checklists)
    sighting_df = select_sighting_fields(sightings, extra_cols)
    unmatched = checklist_df.join(
        sighting_df.select(CHECKLIST_ID).distinct(), CHECKLIST_ID, "left_anti"
    )
    return checklist_df.join(sighting_df, CHECKLIST_ID).unionByName(
        unmatched.withColumn("observation_count", F.lit("0")), allowMissingColumns=True
    )


def build_detections(
    checklists: DataFrame, sightings: DataFrame, species: Sequence[str]
) -> DataFrame:
    """Return a detection flag and count for each pair of complete checklist and given species."""
    complete_checklists = (
        checklists.filter(F.col("all_species_reported") == "1")
        .select(CHECKLIST_ID, "locality_id", "observation_date")
        .distinct()
    )
    species_counts = (
        sightings.filter(F.col("scientific_name").isin(*species))
        .select("observation_id", CHECKLIST_ID, "scientific_name", "observation_count")
        .distinct()
        .groupBy(CHECKLIST_ID, "scientific_name")
        .agg(F.sum(F.expr(parse_bird_count("observation_count"))).alias("birds"))
        .withColumn("seen", F.lit(1))
    )
    return (
        complete_checklists.withColumn(
            "scientific_name", F.explode(F.lit(list(species)))
        )
        .join(species_counts, [CHECKLIST_ID, "scientific_name"], "left")
        .withColumn("detected", F.zeroifnull("seen"))
        .withColumn(
            "observation_count", F.when(F.isnull("seen"), 0).otherwise(F.col("birds"))
        )
        .drop("seen", "birds")
    )


def _with_parsed_coordinates(df: DataFrame) -> DataFrame:
    return assign(df, **{name: parse_decimal(name) for name in LAT_LON_COLUMNS})


def _to_sighting_records(df: DataFrame, coord_cols: Sequence[str]) -> DataFrame:
    return df.filter("scientific_name IS NOT NULL").selectExpr(
        f"'{CHECKLIST_SOURCE}' AS source",
        "observation_date AS date",
        *coord_cols,
        "scientific_name",
        f"{parse_bird_count('observation_count')} AS observation_count",
    )


def to_report_records(
    cleaned_reports: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Map cleaned occurrence reports to the combined schema, counting each as one bird."""
    return cleaned_reports.selectExpr(
        *extra_cols,
        f"'{REPORT_SOURCE}' AS source",
        f"{extract_date('event_date')} AS date",
        "decimal_latitude AS latitude",
        "decimal_longitude AS longitude",
        f"{binomial('scientific_name')} AS scientific_name",
        "1 AS observation_count",
    )


def merge_feeds(zero_filled: DataFrame, cleaned_reports: DataFrame) -> DataFrame:
    """Union sightings that have a scientific name with cleaned reports, keeping duplicates."""
    sighting_records = _to_sighting_records(
        _with_parsed_coordinates(zero_filled), LAT_LON_COLUMNS
    )
    return sighting_records.unionByName(to_report_records(cleaned_reports))


def project_to_meters(df: DataFrame) -> DataFrame:
    """Replace ``longitude`` and ``latitude`` with projected ``x_meters`` and ``y_meters``."""
    radius, angle = to_polar("longitude", "latitude")
    x, y = from_polar("radius", "angle")
    # The generator blocks predicate pushdown, which would inline the projection into each filter.
    return (
        assign(df, radius=radius, angle=angle)
        .selectExpr("*", f"stack(1, {x}, {y}) AS (x_meters, y_meters)")
        .drop("longitude", "latitude", "radius", "angle")
    )


def _join_feeds(
    checklists: DataFrame, sightings: DataFrame, coord_cols: Sequence[str]
) -> DataFrame:
    return _to_sighting_records(
        select_sighting_fields(sightings).join(checklists, CHECKLIST_ID), coord_cols
    )


def build_occurrence_records(
    checklists: DataFrame, sightings: DataFrame, cleaned_reports: DataFrame
) -> DataFrame:
    """Build ``merge_feeds`` rows with no intermediate table, parsing coordinates once per checklist."""
    parsed_checklists = _with_parsed_coordinates(select_checklist_fields(checklists))
    return _join_feeds(parsed_checklists, sightings, LAT_LON_COLUMNS).unionByName(
        to_report_records(cleaned_reports)
    )


def project_checklists(checklists: DataFrame) -> DataFrame:
    """Return each checklist's ID, date and projected coordinates in metres."""
    return project_to_meters(
        _with_parsed_coordinates(select_checklist_fields(checklists))
    )


def build_occurrence_points(
    checklist_points: DataFrame, sightings: DataFrame, cleaned_reports: DataFrame
) -> DataFrame:
    """Build occurrence records in metres, reusing ``project_checklists`` coordinates for sightings."""
    report_points = project_to_meters(to_report_records(cleaned_reports))
    return (
        _join_feeds(checklist_points, sightings, XY_COLUMNS)
        .unionByName(report_points)
        .select(*POINT_COLUMNS)
    )


def common_name(scientific_name: Column) -> Column:
    """Return the common name of a target species, or null for any other name."""
    return F.coalesce(
        *(F.when(scientific_name == key, name) for key, name in COMMON_NAMES.items())
    )


def select_target_records(
    zero_filled: DataFrame, cleaned_reports: DataFrame
) -> DataFrame:
    """Select records from both feeds whose full scientific name exactly matches a target species."""
    scientific_name = F.col("scientific_name")
    name_cols = [scientific_name, common_name(scientific_name).alias("common_name")]
    sighting_records = _with_parsed_coordinates(zero_filled).select(
        *name_cols, *CHECKLIST_FIELDS, F.lit(CHECKLIST_CREDIT).alias("source")
    )
    report_records = cleaned_reports.select(
        *name_cols,
        F.col("decimal_latitude").alias("latitude"),
        F.col("decimal_longitude").alias("longitude"),
        F.col("event_date").alias("observation_date"),
        F.lit(REPORT_CREDIT).alias("source"),
    )
    return sighting_records.unionByName(report_records).filter(
        scientific_name.isin(*COMMON_NAMES)
    )


def count_records(records: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``record_count`` and ``total_individuals`` for each group."""
    return records.groupBy(*keys).agg(
        F.count("*").alias("record_count"),
        F.sum("observation_count").alias("total_individuals"),
    )


def roll_up_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of ``count_records`` to coarser groups."""
    sums = (F.sum(name).alias(name) for name in ("record_count", "total_individuals"))
    return counts.groupBy(*keys).agg(*sums)


def summary_cell() -> list[Column]:
    """Snap a point's coordinates to the nearest multiple of 150 m, rounding half away from zero."""

    def snap_to_grid(meters: Column) -> Column:
        steps = F.floor(F.abs(meters) / SUMMARY_CELL_M + 0.5)
        return steps * SUMMARY_CELL_M * F.signum(meters).cast("bigint")

    return [
        snap_to_grid(F.col(axis)).alias(name)
        for axis, name in zip(XY_COLUMNS, SUMMARY_CELL_KEY)
    ]


def summarise_grid(points: DataFrame) -> DataFrame:
    """Count records and birds per 150 m cell and species; null coordinates form one null cell."""
    counts = count_records(points, *summary_cell(), "scientific_name")
    return counts.withColumnRenamed("record_count", "total_checklists")


def is_species(scientific_name: Column | str) -> Column:
    """Return 1 if the record exactly matches the species, otherwise 0 (null-safe)."""
    return F.col("scientific_name").eqNullSafe(scientific_name).cast("int")
