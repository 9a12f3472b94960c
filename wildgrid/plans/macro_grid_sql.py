"""DuckDB SQL reference queries for the 5 km grid jobs."""

from wildgrid.plans.common_sql import (
    TERRAIN_HEADER,
    VEGETATION_HEADER,
    with_pixel_centres,
)
from wildgrid.plans.layers_sql import CLIPPED_LAYERS
from wildgrid.plans.points_sql import PROJECT_POINTS
from wildgrid.plans.vegetation_sql import NDVI_MOSAIC

FISHNET_CELLS = f"""
    SELECT grid_id, CAST(grid_id // down AS INTEGER) AS cell_col,
           CAST(grid_id % down AS INTEGER) AS cell_row, x0 + 5000 * cell_col AS min_x,
           y0 - height * res + 5000 * cell_row AS min_y, min_x + 5000 AS max_x,
           min_y + 5000 AS max_y, min_x + 2500 AS x_meters, min_y + 2500 AS y_meters
    FROM (SELECT *, unnest(range(across * down)) AS grid_id
          FROM (SELECT *, ceil(width * res / 5000)::BIGINT - 1 AS across,
                       ceil(height * res / 5000)::BIGINT - 1 AS down
                FROM ({TERRAIN_HEADER})))"""

FISHNET_SPECIES_PRESENCE = f"""
    WITH cells AS MATERIALIZED ({FISHNET_CELLS})
    SELECT grid_id, scientific_name, count(*) AS record_count
    FROM ({PROJECT_POINTS})
    JOIN (SELECT DISTINCT cell_col, min_x, max_x FROM cells) ON x_meters BETWEEN min_x AND max_x
    JOIN (SELECT DISTINCT cell_row, min_y, max_y FROM cells) ON y_meters BETWEEN min_y AND max_y
    JOIN (SELECT grid_id, cell_col, cell_row FROM cells) USING (cell_col, cell_row)
    WHERE scientific_name IS NOT NULL GROUP BY ALL"""


def _join_pixels_to_cells(pixels_sql: str, header_sql: str) -> str:
    return f"""
        FROM ({with_pixel_centres(pixels_sql, header_sql)}) JOIN ({TERRAIN_HEADER}) ON true
        JOIN ({FISHNET_CELLS}) ON cell_col = floor((x - x0) / 5000)
            AND cell_row = floor((y - y0 + height * res) / 5000)"""


MACRO_GRID_FEATURES = f"""
    SELECT grid_id,
           CAST(grid_id IN (SELECT grid_id FROM ({FISHNET_SPECIES_PRESENCE})
                            WHERE scientific_name = 'Coccyzus americanus') AS INTEGER)
               AS target_presence,
           elevation_mean, slope_mean, aspect_mean, ndvi_max, water_dist_min
    FROM (SELECT grid_id, avg(nullif(elevation, -9999)) AS elevation_mean,
                 avg(nullif(slope, -9999)) AS slope_mean, avg(nullif(aspect, -9999)) AS aspect_mean,
                 min(nullif(water, -9999)) AS water_dist_min
          {_join_pixels_to_cells(CLIPPED_LAYERS, TERRAIN_HEADER)} GROUP BY 1)
    JOIN (SELECT grid_id, max(nullif(ndvi, -9999)) AS ndvi_max
          {_join_pixels_to_cells(NDVI_MOSAIC, VEGETATION_HEADER)} GROUP BY 1) USING (grid_id)
    WHERE elevation_mean + ndvi_max + water_dist_min IS NOT NULL"""
