"""DuckDB SQL reference queries for the corridor jobs."""

from wildgrid.plans.common_sql import (
    SQUARED_DISTANCE,
    TERRAIN_HEADER,
    VEGETATION_HEADER,
    unnest_segments,
    with_pixel_centres,
)
from wildgrid.plans.layers_sql import PREDICTOR_STACK, SOURCE_PIXELS
from wildgrid.plans.points_sql import PROJECT_POINTS
from wildgrid.plans.vegetation_sql import NDVI_MOSAIC

ROUTE_SEGMENTS = unnest_segments("proposed_routes", "route_id")
_NON_EMPTY_ROUTES = "SELECT route_id FROM proposed_routes WHERE len(vertices) > 0"


def _corridor_pixels(header_sql: str) -> str:
    bbox_pixels_sql = f"""
        SELECT *, unnest(box_rows)::INTEGER AS pixel_row FROM (
            SELECT route_id, x1, y1, x2, y2,
                   unnest(range(greatest(floor((least(x1, x2) - 100 - x0) / res), 0)::BIGINT,
                                least(ceil((greatest(x1, x2) + 100 - x0) / res), width)::BIGINT)
                   )::INTEGER AS pixel_col,
                   range(greatest(floor((y0 - greatest(y1, y2) - 100) / res), 0)::BIGINT,
                         least(ceil((y0 - least(y1, y2) + 100) / res), height)::BIGINT) AS box_rows
            FROM ({ROUTE_SEGMENTS}), ({header_sql}))"""
    return f"""
        SELECT DISTINCT route_id, pixel_col, pixel_row, x AS x_meters, y AS y_meters
        FROM ({with_pixel_centres(bbox_pixels_sql, header_sql)}) WHERE {SQUARED_DISTANCE} <= 10000"""


CORRIDOR_PIXELS = _corridor_pixels(TERRAIN_HEADER)

# All stored source-layer pixels within each corridor; ``v`` is null for invalid pixels.
WINDOW_PIXELS = " UNION ALL ".join(
    f"""SELECT route_id, layer, pixel_col, pixel_row, v
        FROM ({_corridor_pixels(header_sql)}) JOIN ({SOURCE_PIXELS}) USING (pixel_col, pixel_row)
        WHERE layer {comparison_op} 'ndvi'"""
    for header_sql, comparison_op in ((TERRAIN_HEADER, "!="), (VEGETATION_HEADER, "="))
)

CORRIDOR_THRESHOLD_ACRES = f"""
    SELECT route_id, count(nullif(ndvi, -9999)) AS assessed_pixels,
           count(*) FILTER (ndvi > 0.70e0) AS high_pixels,
           high_pixels * 900 * 0.000247105e0 AS high_acres
    FROM ({_NON_EMPTY_ROUTES}) LEFT JOIN ({_corridor_pixels(VEGETATION_HEADER)}) USING (route_id)
    LEFT JOIN ({NDVI_MOSAIC}) USING (pixel_col, pixel_row) GROUP BY 1"""

CORRIDOR_SIGHTINGS = f"""
    WITH points AS MATERIALIZED (SELECT *, x_meters AS x, y_meters AS y FROM ({PROJECT_POINTS}))
    SELECT route_id, scientific_name, count(*) AS record_count,
           CAST(sum(observation_count) AS BIGINT) AS total_individuals
    FROM points JOIN (SELECT DISTINCT route_id, x, y
                      FROM (SELECT DISTINCT x, y FROM points), ({ROUTE_SEGMENTS})
                      WHERE {SQUARED_DISTANCE} <= 10000) USING (x, y)
    WHERE scientific_name IS NOT NULL GROUP BY ALL"""

CORRIDOR_LANDSCAPE_SUMMARY = f"""
    SELECT route_id, count(is_valid) AS pixel_count, count(*) FILTER (is_valid) AS valid_count,
           avg(nullif(elevation_m, -9999)) AS elevation_mean,
           avg(nullif(slope_deg, -9999)) AS slope_mean,
           avg(nullif(aspect_deg, -9999)) AS aspect_mean, max(nullif(ndvi, -9999)) AS ndvi_max,
           min(nullif(distance_to_water_m, -9999)) AS water_dist_min
    FROM ({_NON_EMPTY_ROUTES}) LEFT JOIN ({CORRIDOR_PIXELS}) USING (route_id)
    LEFT JOIN ({PREDICTOR_STACK}) USING (pixel_col, pixel_row) GROUP BY 1"""
