"""DuckDB SQL for the expected output of the incremental record jobs after all input is processed."""

from wildgrid.plans.common_sql import project_coordinates, first_two_words
from wildgrid.plans.ingest_sql import REPORTS_WITH_OUTCOME

LATEST_CLEAN_REPORTS = f"""
    SELECT DISTINCT * EXCLUDE (modified_at, outcome) FROM ({REPORTS_WITH_OUTCOME})
    QUALIFY modified_at = max(modified_at) OVER (PARTITION BY record_id) AND outcome = 'kept'"""

REPORT_VERSION_POINTS = f"""
    SELECT DISTINCT record_id, modified_at, left(event_date, 10) AS date,
           {first_two_words("scientific_name")} AS scientific_name,
           {project_coordinates("decimal_longitude", "decimal_latitude", "x_meters", "y_meters")}
    FROM ({REPORTS_WITH_OUTCOME}) WHERE outcome = 'kept'"""

DISTINCT_ZERO_FILL = """
    SELECT DISTINCT sampling_event_identifier, observation_id, nullif(latitude, '') AS latitude,
           nullif(longitude, '') AS longitude, nullif(observation_date, '') AS observation_date,
           nullif(scientific_name, '') AS scientific_name,
           coalesce(nullif(observation_count, ''), '0') AS observation_count
    FROM checklists LEFT JOIN sightings USING (sampling_event_identifier)"""
