"""DuckDB reference queries for the ecoregion jobs."""

from wildgrid.plans.common_sql import (
    SQUARED_DISTANCE,
    TERRAIN_HEADER,
    TERRAIN_PIXELS,
    point_in_polygon_join,
    unnest_vertices,
    with_pixel_centres,
)
from wildgrid.plans.points_sql import PROJECT_POINTS

STORED_VERTICES = f"""
    SELECT polygon_id, ring_index, vertex_index, vertex.x AS x, vertex.y AS y
    FROM ({unnest_vertices("FROM ecoregions")})"""

_POINT_COORDINATES = "SELECT x_meters AS x, y_meters AS y FROM points"

SIMPLIFY_ECOREGIONS = f"""
    WITH RECURSIVE stored AS MATERIALIZED ({STORED_VERTICES}),
    stretches AS (
        SELECT polygon_id, ring_index, 0 AS low, max(vertex_index) AS high FROM stored GROUP BY 1, 2
        UNION ALL
        SELECT polygon_id, ring_index, unnest([low, middle]), unnest([middle, high]) FROM (
            SELECT polygon_id, ring_index, low, high, min((-gap, vertex_index))[2] AS middle
            FROM (SELECT *, {SQUARED_DISTANCE} AS gap
                  FROM (SELECT *, unnest(range(low + 1, high))::INTEGER AS vertex_index
                        FROM stretches)
                  JOIN stored USING (polygon_id, ring_index, vertex_index)
                  JOIN stored a(polygon_id, ring_index, low, x1, y1)
                      USING (polygon_id, ring_index, low)
                  JOIN stored b(polygon_id, ring_index, high, x2, y2)
                      USING (polygon_id, ring_index, high))
            GROUP BY 1, 2, 3, 4 HAVING max(gap) > 2500)),
    anchors AS (
        SELECT DISTINCT polygon_id, ring_index, unnest([low, high]) AS vertex_index, true AS kept
        FROM stretches)
    SELECT stored.* FROM stored LEFT JOIN anchors USING (polygon_id, ring_index, vertex_index)
    QUALIFY kept OR count(kept) OVER (PARTITION BY polygon_id, ring_index) < 4"""

POLYGON_MEASURES = f"""
    WITH bounds AS (
        SELECT polygon_id, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
        FROM ({STORED_VERTICES}) GROUP BY 1),
    edges AS (
        SELECT polygon_id, ring_index, x - min_x AS x1, y - min_y AS y1,
               lead(x) OVER w - min_x AS x2, lead(y) OVER w - min_y AS y2
        FROM ({STORED_VERTICES}) JOIN bounds USING (polygon_id)
        WINDOW w AS (PARTITION BY polygon_id, ring_index ORDER BY vertex_index)),
    ring_sums AS (
        SELECT polygon_id, sum(x1 * y2 - x2 * y1) / 2 AS area,
               sign(area) * if(ring_index = 0, 1, -1) AS sense,
               sum((x1 + x2) * (x1 * y2 - x2 * y1)) / 6 AS east,
               sum((y1 + y2) * (x1 * y2 - x2 * y1)) / 6 AS north
        FROM edges GROUP BY polygon_id, ring_index),
    sums AS (
        SELECT polygon_id, sum(sense * area) AS area_m2, sum(sense * east) AS east,
               sum(sense * north) AS north
        FROM ring_sums GROUP BY 1)
    SELECT polygon_id, us_l3name, area_m2, area_m2 * 0.000247105e0 AS acres,
           min_x + east / nullif(area_m2, 0) AS centroid_x,
           min_y + north / nullif(area_m2, 0) AS centroid_y, min_x, min_y, max_x, max_y
    FROM ecoregions JOIN sums USING (polygon_id) JOIN bounds USING (polygon_id)"""

POINTS_WITH_ECOREGION = f"""
    WITH points AS MATERIALIZED ({PROJECT_POINTS})
    SELECT points.*, us_l3name AS ecoregion
    FROM points
    LEFT JOIN ({point_in_polygon_join(_POINT_COORDINATES, SIMPLIFY_ECOREGIONS)}) ON x = x_meters AND y = y_meters
    LEFT JOIN ecoregions USING (polygon_id)"""


def ecoregion_names(points: str) -> str:
    """Return distinct ``(x, y, ecoregion)`` rows for points inside named, unsimplified polygons."""
    return f"""
        SELECT DISTINCT x, y, us_l3name AS ecoregion
        FROM ({point_in_polygon_join(points, STORED_VERTICES)}) JOIN ecoregions USING (polygon_id)
        WHERE us_l3name IS NOT NULL"""


ECOREGION_SPECIES_SUMMARY = f"""
    WITH points AS MATERIALIZED ({PROJECT_POINTS})
    SELECT ecoregion, scientific_name, count(*) AS record_count,
           CAST(sum(observation_count) AS BIGINT) AS total_individuals
    FROM points LEFT JOIN ({ecoregion_names(_POINT_COORDINATES)}) ON x = x_meters AND y = y_meters
    GROUP BY ALL"""

ECOREGION_ZONAL_STATS = f"""
    WITH centred AS MATERIALIZED ({with_pixel_centres(TERRAIN_PIXELS, TERRAIN_HEADER)})
    SELECT polygon_id, layer, us_l3name, count(v) AS pixel_count, avg(v) AS mean_value,
           min(v) AS min_value, max(v) AS max_value
    FROM (SELECT polygon_id, us_l3name, unnest(['elevation', 'slope', 'aspect']) AS layer
          FROM ecoregions)
    LEFT JOIN (FROM centred JOIN ({point_in_polygon_join("FROM centred", STORED_VERTICES)}) USING (x, y))
        USING (polygon_id, layer)
    GROUP BY ALL"""
