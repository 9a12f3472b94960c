"""DuckDB reference queries for the vegetation jobs."""

from wildgrid.plans.common_sql import (
    PIXEL_POSITIONS,
    TERRAIN_HEADER,
    TERRAIN_PIXELS,
    VEGETATION_HEADER,
    unnest_pixels,
    with_pixel_centres,
    with_lon_lat,
)

_SCENE_PIXELS = f"""
    SELECT *, if(qa & 24 = 0 AND red >= 0 AND nir >= 0, (nir - red) / (nir + red), NULL) AS v
    FROM (SELECT scene_id, acquired_at, {PIXEL_POSITIONS}, unnest(qa_pixel) AS qa,
                 unnest(sr_b4) * 0.0000275e0 - 0.2e0 AS red,
                 unnest(sr_b5) * 0.0000275e0 - 0.2e0 AS nir
          FROM (SELECT DISTINCT * FROM scene_blocks))"""

SCENE_CLOUD_SUMMARY = f"""
    SELECT scene_id, count(*) AS pixel_count, count(*) FILTER (qa & 8 > 0) AS cloud_count,
           count(*) FILTER (qa & 16 > 0) AS shadow_count, count(v) AS usable_count,
           count(v) / count(*) AS usable_share
    FROM ({_SCENE_PIXELS}) GROUP BY 1"""

_SEASON_MEDIANS = f"""
    SELECT pixel_col, pixel_row, coalesce(median(seasonal), -9999) AS ndvi,
           CAST(count(seasonal) AS INTEGER) AS clear_count
    FROM (SELECT *, if(acquired_at >= TIMESTAMPTZ '2025-07-15 00:00:00+00'
                       AND acquired_at < TIMESTAMPTZ '2025-09-30 00:00:00+00', v, NULL) AS seasonal
          FROM ({_SCENE_PIXELS}))
    GROUP BY 1, 2"""

NDVI_COMPOSITE = f"""
    SELECT pixel_col, pixel_row, ndvi, clear_count
    FROM ({with_lon_lat(with_pixel_centres(_SEASON_MEDIANS, VEGETATION_HEADER))}),
         (SELECT min(v.lon) AS west, max(v.lon) AS east, min(v.lat) AS south, max(v.lat) AS north
          FROM (SELECT unnest(flatten(rings)) AS v FROM state_boundaries
                WHERE statefp IN ('04', '35')))
    WHERE longitude BETWEEN west AND east AND latitude BETWEEN south AND north"""

NDVI_MOSAIC = f"""
    SELECT pixel_col, pixel_row,
           coalesce(arg_max(v, tile_name) FILTER (v IS NOT NULL), -9999) AS ndvi
    FROM ({unnest_pixels("ndvi_blocks", "tile_name")}) GROUP BY 1, 2"""

NDVI_RESAMPLE = f"""
    WITH positions AS (
        SELECT pixel_col, pixel_row, (x - x0) / res - 0.5 AS across, (y0 - y) / res - 0.5 AS down
        FROM ({with_pixel_centres(TERRAIN_PIXELS, TERRAIN_HEADER)}), ({VEGETATION_HEADER})
        WHERE layer = 'elevation'),
    corners AS (
        SELECT *, (1 - abs(across - near_col)) * (1 - abs(down - near_row)) AS weight
        FROM (SELECT *, floor(across) + unnest([0, 1, 0, 1]) AS near_col,
                     floor(down) + unnest([0, 0, 1, 1]) AS near_row
              FROM positions))
    SELECT c.pixel_col, c.pixel_row,
           coalesce(sum(weight * m.ndvi) / nullif(sum(weight) FILTER (m.ndvi IS NOT NULL), 0),
                    -9999) AS ndvi
    FROM corners c LEFT JOIN (SELECT * FROM ({NDVI_MOSAIC}) WHERE ndvi != -9999) m
        ON m.pixel_col = near_col AND m.pixel_row = near_row
    GROUP BY 1, 2"""

NDVI_AGREEMENT = f"""
    SELECT count(*) AS pixel_count,
           1 - avg(pow(c.ndvi - m.ndvi, 2)) / nullif(var_pop(c.ndvi), 0) AS r2,
           sqrt(avg(pow(c.ndvi - m.ndvi, 2))) AS rmse
    FROM ({NDVI_COMPOSITE}) c JOIN ({NDVI_MOSAIC}) m USING (pixel_col, pixel_row)
    WHERE c.ndvi != -9999 AND m.ndvi != -9999"""
