"""DuckDB SQL reference queries for the ingest jobs."""

from wildgrid.plans.common_sql import (
    TARGET_SPECIES_SQL,
    parse_bird_count,
    parse_decimal,
    first_two_words,
)

REPORTS_WITH_OUTCOME = f"""
    SELECT *, CASE
        WHEN decimal_latitude IS NULL OR decimal_longitude IS NULL THEN 'no_coordinates'
        WHEN event_date IS NULL THEN 'no_date'
        WHEN coordinate_uncertainty_m > 5000 THEN 'too_uncertain'
        ELSE 'kept' END AS outcome
    FROM (
        SELECT record_id, modified_at, nullif(event_date, '') AS event_date,
               {parse_decimal("decimal_latitude")} AS decimal_latitude,
               {parse_decimal("decimal_longitude")} AS decimal_longitude,
               {parse_decimal("coordinate_uncertainty_m")} AS coordinate_uncertainty_m,
               nullif(scientific_name, '') AS scientific_name
        FROM occurrence_reports)"""

OCCURRENCE_INGEST = f"""
    SELECT * EXCLUDE (record_id, modified_at, outcome) FROM ({REPORTS_WITH_OUTCOME})
    WHERE outcome = 'kept'"""

OCCURRENCE_REJECT_AUDIT = f"""
    SELECT outcome, {first_two_words("scientific_name")} AS scientific_name, count(*) AS row_count
    FROM ({REPORTS_WITH_OUTCOME}) GROUP BY 1, 2"""

CHECKLIST_FEED_COUNTS = """
    SELECT feed, state_code, count(*) AS row_count,
           count(DISTINCT sampling_event_identifier) AS checklist_count
    FROM (SELECT 'checklists' AS feed, state_code, sampling_event_identifier FROM checklists
          UNION ALL SELECT 'sightings', state_code, sampling_event_identifier FROM sightings)
    GROUP BY ALL"""

CHECKLIST_ZERO_FILL = """
    SELECT sampling_event_identifier, nullif(latitude, '') AS latitude,
           nullif(longitude, '') AS longitude, nullif(observation_date, '') AS observation_date,
           nullif(scientific_name, '') AS scientific_name,
           coalesce(nullif(observation_count, ''), '0') AS observation_count
    FROM checklists LEFT JOIN sightings USING (sampling_event_identifier)"""

VALIDATE_OCCURRENCE_INTERIM = f"""
    SELECT *, row_count - filled_count AS null_count FROM (
        SELECT unnest(['event_date', 'decimal_latitude', 'decimal_longitude',
                       'coordinate_uncertainty_m', 'scientific_name']) AS column_name,
               unnest(['string', 'double', 'double', 'double', 'string']) AS data_type,
               count(*) AS row_count,
               unnest([count(event_date), count(decimal_latitude), count(decimal_longitude),
                       count(coordinate_uncertainty_m), count(scientific_name)]) AS filled_count
        FROM ({OCCURRENCE_INGEST}))"""

VALIDATE_ZERO_FILL = f"""
    WITH filled AS ({CHECKLIST_ZERO_FILL})
    SELECT 'size' AS section, 'rows' AS item, count(*) AS row_count FROM filled
    UNION ALL
    SELECT 'nulls', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM filled) ON COLUMNS(*))
    UNION ALL
    (SELECT 'top_counts', observation_count, count(*) FROM filled
     GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10)"""

MERGE_OCCURRENCES = f"""
    SELECT 'ebird' AS source, observation_date AS date, {parse_decimal("latitude")} AS latitude,
           {parse_decimal("longitude")} AS longitude, scientific_name,
           {parse_bird_count("observation_count")} AS observation_count
    FROM ({CHECKLIST_ZERO_FILL}) WHERE scientific_name IS NOT NULL
    UNION ALL
    SELECT 'inaturalist', left(event_date, 10), decimal_latitude, decimal_longitude,
           {first_two_words("scientific_name")}, 1
    FROM ({OCCURRENCE_INGEST})"""

VALIDATE_MERGED_OCCURRENCES = f"""
    SELECT coalesce(feed, 'all') AS source, count(*) AS row_count, count(n) AS value_count,
           avg(n) AS mean_value, stddev_samp(n) AS stddev_value, min(n) AS min_value,
           quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
           quantile_cont(n, 0.75) AS p75, max(n) AS max_value
    FROM (SELECT source AS feed, observation_count AS n FROM ({MERGE_OCCURRENCES}))
    GROUP BY ROLLUP (feed)"""

TARGET_SPECIES_TABLE = f"""
    SELECT scientific_name, common_name, latitude, longitude, observation_date, source
    FROM (SELECT scientific_name, {parse_decimal("latitude")} AS latitude,
                 {parse_decimal("longitude")} AS longitude, observation_date, 'eBird' AS source
          FROM ({CHECKLIST_ZERO_FILL})
          UNION ALL
          SELECT scientific_name, decimal_latitude, decimal_longitude, event_date, 'iNaturalist'
          FROM ({OCCURRENCE_INGEST}))
    JOIN ({TARGET_SPECIES_SQL}) USING (scientific_name)"""

SPECIES_ZERO_FILL = f"""
    SELECT c.sampling_event_identifier, t.scientific_name, c.locality_id, c.observation_date,
           CAST(count(observation_id) > 0 AS INTEGER) AS detected,
           CAST(if(count(observation_id) = 0, 0, sum({parse_bird_count("s.observation_count")}))
                AS BIGINT) AS observation_count
    FROM (SELECT DISTINCT * FROM checklists WHERE all_species_reported = '1') c
    JOIN ({TARGET_SPECIES_SQL}) t ON true
    LEFT JOIN (SELECT DISTINCT * FROM sightings) s
        USING (sampling_event_identifier, scientific_name)
    GROUP BY 1, 2, 3, 4"""
