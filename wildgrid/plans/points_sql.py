"""DuckDB SQL reference queries for the point jobs."""

from wildgrid.plans.common_sql import TERRAIN_HEADER, project_coordinates, with_lon_lat
from wildgrid.plans.ingest_sql import MERGE_OCCURRENCES

TOP_SPECIES = f"""
    SELECT scientific_name, count(*) AS total_sightings,
           CAST(sum(observation_count) AS BIGINT) AS total_individuals
    FROM ({MERGE_OCCURRENCES}) GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10"""

PROJECT_POINTS = f"""
    SELECT source, date, scientific_name, observation_count,
           {project_coordinates("longitude", "latitude", "x_meters", "y_meters")}
    FROM ({MERGE_OCCURRENCES})"""

GRID_SUMMARY_150M = f"""
    SELECT CAST(round(x_meters / 150) * 150 AS BIGINT) AS grid_x_5070,
           CAST(round(y_meters / 150) * 150 AS BIGINT) AS grid_y_5070, scientific_name,
           count(*) AS total_checklists, CAST(sum(observation_count) AS BIGINT) AS total_individuals
    FROM ({PROJECT_POINTS}) GROUP BY ALL"""

_OCCUPIED_CELLS = f"""
    SELECT grid_x_5070 AS x, grid_y_5070 AS y, CAST(sum(total_checklists) AS BIGINT) AS records
    FROM ({GRID_SUMMARY_150M}), ({TERRAIN_HEADER})
    WHERE x BETWEEN x0 AND x0 + width * res AND y BETWEEN y0 - height * res AND y0
    GROUP BY ALL"""

GRID_CELLS_LONLAT = f"""
    SELECT x AS grid_x_5070, y AS grid_y_5070, longitude, latitude, records AS total_checklists
    FROM ({with_lon_lat(_OCCUPIED_CELLS)})"""
