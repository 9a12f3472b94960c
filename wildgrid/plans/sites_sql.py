"""DuckDB reference queries for the site jobs that do not require a model."""

from wildgrid.plans.common_sql import (
    TERRAIN_HEADER,
    TERRAIN_PIXELS,
    VEGETATION_HEADER,
    project_coordinates,
    lies_in_pixel,
)
from wildgrid.plans.vegetation_sql import NDVI_MOSAIC

_GRID_POINTS = f"""
    WITH circles AS (
        SELECT DISTINCT request_id, {project_coordinates("longitude", "latitude")}, radius_km * 1000 AS r,
               range(floor(2 * r / 30)::BIGINT) AS steps
        FROM site_requests
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND radius_km BETWEEN 1 AND 10),
    offsets AS (
        SELECT *, 30 * pixel_col - r AS dx, r - 30 * pixel_row AS dy
        FROM (SELECT *, unnest(steps)::INTEGER AS pixel_row
              FROM (SELECT *, unnest(steps)::INTEGER AS pixel_col FROM circles)))
    SELECT request_id, pixel_col, pixel_row, x + dx AS x_meters, y + dy AS y_meters,
           dx * dx + dy * dy <= r * r AS in_radius
    FROM offsets"""

SITE_TERRAIN_GRID = f"""
    SELECT g.*, coalesce(max(v) FILTER (layer = 'elevation'), -9999) AS elevation_m,
           coalesce(max(v) FILTER (layer = 'slope'), -9999) AS slope_deg,
           coalesce(max(v) FILTER (layer = 'aspect' AND v >= 0), -1) AS aspect_deg
    FROM ({_GRID_POINTS}) g JOIN ({TERRAIN_HEADER}) h ON true
    LEFT JOIN ({TERRAIN_PIXELS}) t ON {lies_in_pixel("t", "h")} GROUP BY ALL"""

SITE_BAND_ACRES = f"""
    SELECT request_id, count(*) AS total_pixels, count(*) FILTER (ndvi >= 0.70e0) AS high_pixels,
           count(*) FILTER (ndvi >= 0.30e0 AND ndvi < 0.70e0) AS moderate_pixels,
           count(*) FILTER (ndvi < 0.30e0) AS low_pixels, count(*) - count(ndvi) AS unrated_pixels,
           round_even(total_pixels * 0.222394e0, 0)::BIGINT AS total_acres,
           round_even(high_pixels * 0.222394e0, 0)::BIGINT AS high_acres,
           round_even(moderate_pixels * 0.222394e0, 0)::BIGINT AS moderate_acres,
           round_even(low_pixels * 0.222394e0, 0)::BIGINT AS low_acres
    FROM ({_GRID_POINTS}) JOIN ({VEGETATION_HEADER}) h ON true
    LEFT JOIN (FROM ({NDVI_MOSAIC}) WHERE ndvi != -9999) m ON {lies_in_pixel("m", "h")}
    WHERE in_radius GROUP BY 1"""
