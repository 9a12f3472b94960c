"""DuckDB SQL reference queries for the predictor layer jobs."""

from wildgrid.plans.common_sql import (
    PIXEL_POSITIONS,
    TERRAIN_HEADER,
    TERRAIN_PIXELS,
    point_in_polygon_join,
    project_coordinates,
    unnest_segments,
    unnest_vertices,
    with_pixel_centres,
)
from wildgrid.plans.vegetation_sql import NDVI_MOSAIC, NDVI_RESAMPLE

_STATE_POLYGONS = """
    SELECT row_number() OVER () AS polygon_id, rings FROM state_boundaries
    WHERE statefp IN ('04', '35')"""


def _clip_to_region(pixels_sql: str) -> str:
    return f"""
        WITH outline AS MATERIALIZED (
            SELECT *, {project_coordinates("vertex.lon", "vertex.lat")} FROM ({unnest_vertices(_STATE_POLYGONS)})),
        centred AS MATERIALIZED ({with_pixel_centres(pixels_sql, TERRAIN_HEADER)}),
        covered AS (
            SELECT DISTINCT x, y, true AS inside
            FROM ({point_in_polygon_join("FROM centred", "FROM outline")}))
        SELECT layer, pixel_col, pixel_row, coalesce(if(inside, v, NULL), -9999) AS pixel_value
        FROM centred LEFT JOIN covered USING (x, y),
             (SELECT min(x) AS west, max(x) AS east, min(y) AS south, max(y) AS north FROM outline)
        WHERE x BETWEEN west AND east AND y BETWEEN south AND north"""


CLIP_RASTER_STACK = _clip_to_region(TERRAIN_PIXELS)

WATER_MASK = f"""
    WITH spans AS (
        SELECT comid, width, height, floor((x1 - x0) / res) AS col1, floor((y0 - y1) / res) AS row1,
               floor((x2 - x0) / res) - col1 AS run, floor((y0 - y2) / res) - row1 AS rise,
               CAST(greatest(abs(run), abs(rise), 1) AS BIGINT) AS steps
        FROM ({unnest_segments("flowlines", "comid")}), ({TERRAIN_HEADER}))
    SELECT CAST(col1 + sign(run) * ceil(k * abs(run) / steps - 0.5) AS INTEGER) AS pixel_col,
           CAST(row1 + sign(rise) * ceil(k * abs(rise) / steps - 0.5) AS INTEGER) AS pixel_row,
           count(DISTINCT comid) AS line_count
    FROM (SELECT *, unnest(generate_series(0, steps)) AS k FROM spans)
    WHERE pixel_col BETWEEN 0 AND width - 1 AND pixel_row BETWEEN 0 AND height - 1
    GROUP BY 1, 2"""

# Pixels lie within 11 px of their block's centre, so prune water over 22 px beyond the centre's nearest.
DISTANCE_TO_WATER = f"""
    WITH blocks AS (SELECT block_col, block_row FROM terrain_blocks WHERE layer = 'elevation'),
    wet AS MATERIALIZED (SELECT pixel_col AS wet_col, pixel_row AS wet_row FROM ({WATER_MASK})),
    gaps AS NOT MATERIALIZED (
        SELECT *, wet_col - 16 * block_col - 7.5e0 AS dx, wet_row - 16 * block_row - 7.5e0 AS dy,
               sqrt(dx * dx + dy * dy) AS gap
        FROM blocks, wet),
    near AS (
        SELECT * FROM gaps
        JOIN (SELECT block_col, block_row, min(gap) AS best FROM gaps GROUP BY ALL)
            USING (block_col, block_row)
        WHERE gap <= best + 22)
    SELECT pixel_col, pixel_row,
           coalesce(min(res * sqrt(pow(wet_col - pixel_col, 2) + pow(wet_row - pixel_row, 2))),
                    -9999) AS distance_to_water_m
    FROM (SELECT *, {PIXEL_POSITIONS} FROM blocks) LEFT JOIN near USING (block_col, block_row),
         ({TERRAIN_HEADER})
    GROUP BY 1, 2"""

CLIPPED_WATER = _clip_to_region(
    f"SELECT 'water' AS layer, *, distance_to_water_m AS v FROM ({DISTANCE_TO_WATER})"
)

CLIPPED_LAYERS = f"""
    SELECT pixel_col, pixel_row,
           max(pixel_value) FILTER (layer = 'elevation') AS elevation,
           max(pixel_value) FILTER (layer = 'slope') AS slope,
           max(pixel_value) FILTER (layer = 'aspect') AS aspect,
           max(pixel_value) FILTER (layer = 'water') AS water
    FROM (({CLIP_RASTER_STACK}) UNION ALL ({CLIPPED_WATER})) GROUP BY 1, 2"""

PREDICTOR_STACK = f"""
    SELECT pixel_col, pixel_row, elevation AS elevation_m, coalesce(slope, -9999) AS slope_deg,
           coalesce(aspect, -9999) AS aspect_deg, ndvi, water AS distance_to_water_m,
           -9999 NOT IN (elevation, slope_deg, aspect_deg, ndvi, water) AS is_valid
    FROM ({CLIPPED_LAYERS}) JOIN ({NDVI_RESAMPLE}) USING (pixel_col, pixel_row)"""

RASTER_ALIGNMENT_REPORT = """
    SELECT wanted AS layer, h.layer IS NULL AS is_missing, h.crs, h.width, h.height, h.res,
           h.x0 AS min_x, h.y0 - h.height * h.res AS min_y, h.x0 + h.width * h.res AS max_x,
           h.y0 AS max_y,
           coalesce(h.crs = e.crs AND h.x0 = e.x0 AND h.y0 = e.y0 AND h.res = e.res
                    AND h.width = e.width AND h.height = e.height, false) AS is_aligned,
           (SELECT count(*) FROM (SELECT layer AS owner, block_col, block_row FROM terrain_blocks
                                  UNION SELECT 'ndvi', block_col, block_row FROM ndvi_blocks)
            WHERE owner = wanted) AS stored_blocks
    FROM (SELECT unnest(['elevation', 'slope', 'aspect', 'distance_to_water', 'ndvi']) AS wanted)
    LEFT JOIN raster_layers h ON h.layer = wanted
    JOIN raster_layers e ON e.layer = 'elevation'"""

SOURCE_PIXELS = f"""
    {TERRAIN_PIXELS}
    UNION ALL SELECT 'ndvi', pixel_col, pixel_row, nullif(ndvi, -9999) FROM ({NDVI_MOSAIC})"""

RASTER_VALUE_STATS = f"""
    SELECT layer, count(pixel_col) AS pixel_count, count(v) AS valid_count,
           count(v) > 0 AS has_data, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
           min(x0 + pixel_col * res) FILTER (v IS NOT NULL) AS min_x,
           min(y0 - (pixel_row + 1) * res) FILTER (v IS NOT NULL) AS min_y,
           max(x0 + (pixel_col + 1) * res) FILTER (v IS NOT NULL) AS max_x,
           max(y0 - pixel_row * res) FILTER (v IS NOT NULL) AS max_y
    FROM raster_layers LEFT JOIN ({SOURCE_PIXELS}) USING (layer)
    WHERE layer IN ('elevation', 'slope', 'aspect', 'ndvi') GROUP BY 1"""

DERIVE_SLOPE_ASPECT = f"""
    WITH elevation AS MATERIALIZED (FROM ({TERRAIN_PIXELS}) WHERE layer = 'elevation'),
    sums AS (
        SELECT pixel_col - east AS pixel_col, pixel_row + north AS pixel_row,
               sum(v * east * (2 - abs(north))) / (8 * any_value(res)) AS eastward,
               sum(v * north * (2 - abs(east))) / (8 * any_value(res)) AS northward
        FROM elevation, range(-1, 2) AS e(east), range(-1, 2) AS n(north), ({TERRAIN_HEADER})
        GROUP BY 1, 2 HAVING count(v) = 9),
    rises AS (
        SELECT pixel_col, pixel_row, if(abs(eastward) < 1e-9, 0, eastward) AS dx,
               if(abs(northward) < 1e-9, 0, northward) AS dy
        FROM sums)
    SELECT elevation.pixel_col, elevation.pixel_row,
           coalesce(degrees(atan(sqrt(dx * dx + dy * dy))), -9999) AS slope_deg,
           coalesce(if(dx = 0 AND dy = 0, -1, (degrees(atan2(-dx, -dy)) + 360) % 360), -9999)
               AS aspect_deg
    FROM elevation LEFT JOIN rises USING (pixel_col, pixel_row)"""
