"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each job's expected result in plain DuckDB SQL over the source tables. They
share no code or constants with the Spark jobs, so tests can use them as an independent reference.
"""

TARGET_SPECIES_SQL = """
    SELECT * FROM (VALUES
        ('Calypte anna', 'Anna''s Hummingbird'),
        ('Parabuteo unicinctus', 'Harris''s Hawk'),
        ('Aphelocoma wollweberi', 'Mexican Jay'),
        ('Coccyzus americanus', 'Yellow-billed Cuckoo')) AS targets(scientific_name, common_name)"""

TERRAIN_HEADER = (
    "SELECT x0, y0, res, width, height FROM raster_layers WHERE layer = 'elevation'"
)
VEGETATION_HEADER = (
    "SELECT x0, y0, res, width, height FROM raster_layers WHERE layer = 'ndvi'"
)

# EPSG:5070: the eccentricity of GRS80, and Snyder's cone constants n, C and rho0.
_E = "0.08181919104281579e0"
_N = "0.6029027690657601e0"
_C = "1.3491820315609704e0"
_RHO0 = "9928937.004248781e0"


def _authalic_q(sin_lat: str) -> str:
    log_term = f"ln((1 - {_E} * {sin_lat}) / (1 + {_E} * {sin_lat})) / (2 * {_E})"
    return f"((1 - {_E} * {_E}) * ({sin_lat} / (1 - pow({_E} * {sin_lat}, 2)) - {log_term}))"


def project_coordinates(
    longitude: str, latitude: str, x_alias: str = "x", y_alias: str = "y"
) -> str:
    """Return SELECT expressions for EPSG:5070 x and y, null if the coordinates are out of range."""
    rho = f"""CASE WHEN abs({longitude}) <= 180 AND abs({latitude}) <= 90
        THEN 6378137 * sqrt({_C} - {_N} * {_authalic_q(f"sin(radians({latitude}))")}) / {_N} END"""
    theta = f"{_N} * radians({longitude} + CASE WHEN {longitude} > 84 THEN -264 ELSE 96 END)"
    return f"{rho} * sin({theta}) AS {x_alias}, {_RHO0} - {rho} * cos({theta}) AS {y_alias}"


def with_lon_lat(points: str) -> str:
    """Add ``longitude`` and ``latitude`` by inverse-projecting ``x`` and ``y`` (Newton's method)."""
    query = f"""
        SELECT *, q / {_authalic_q("1")} AS sine FROM (
            SELECT *, ({_C} - (x * x + pow({_RHO0} - y, 2)) * pow({_N} / 6378137, 2)) / {_N} AS q
            FROM ({points}))"""
    newton_step = f"(q - {_authalic_q('sine')}) * pow(1 - pow({_E} * sine, 2), 2) / (2 * (1 - {_E} * {_E}))"
    for _ in range(3):
        query = f"SELECT * REPLACE (sine + {newton_step} AS sine) FROM ({query})"
    return f"""
        SELECT *, degrees(atan2(x, {_RHO0} - y) / {_N}) - 96 AS longitude,
               degrees(asin(sine)) AS latitude
        FROM ({query})"""


def parse_decimal(expr: str) -> str:
    """Parse a decimal string as a double, or null if it is invalid."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def parse_bird_count(expr: str) -> str:
    """Parse a bird count as an integer, mapping ``X`` to 1 and invalid values to null."""
    return rf"""CASE WHEN {expr} = 'X' THEN 1
        WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN TRY_CAST({expr} AS INTEGER) END"""


def first_two_words(expr: str) -> str:
    """Extract the text before the second space."""
    return f"regexp_extract({expr}, '^[^ ]*( [^ ]*)?')"


PIXEL_POSITIONS = """
    CAST(16 * block_col + unnest(range(256)) % 16 AS INTEGER) AS pixel_col,
    CAST(16 * block_row + unnest(range(256)) // 16 AS INTEGER) AS pixel_row"""


def unnest_pixels(blocks: str, key: str) -> str:
    """Unnest blocks to one row per pixel, keeping ``key``; ``v`` is null for NODATA or NaN."""
    return f"""
        SELECT * REPLACE (CASE WHEN v != -9999 AND NOT isnan(v) THEN v END AS v)
        FROM (SELECT {key}, {PIXEL_POSITIONS}, unnest(pixels) AS v FROM {blocks})"""


TERRAIN_PIXELS = unnest_pixels("terrain_blocks", "layer")


def with_pixel_centres(pixels: str, header: str) -> str:
    """Add the ``x`` and ``y`` coordinates of each pixel's centre."""
    return f"""
        SELECT p.*, x0 + (pixel_col + 0.5e0) * res AS x, y0 - (pixel_row + 0.5e0) * res AS y
        FROM ({pixels}) p, ({header})"""


def lies_in_pixel(pixel_alias: str, header_alias: str) -> str:
    """Return a predicate matching ``(x_meters, y_meters)`` to its pixel in the header's grid."""
    return f"""{pixel_alias}.pixel_col = floor((x_meters - {header_alias}.x0) / {header_alias}.res)
        AND {pixel_alias}.pixel_row = floor(({header_alias}.y0 - y_meters) / {header_alias}.res)"""


def unnest_vertices(polygons: str) -> str:
    """Unnest polygons to one row per ``vertex``, with its ``ring_index`` and ``vertex_index``."""
    return f"""
        SELECT polygon_id, ring_index, CAST(unnest(range(len(ring))) AS INTEGER) AS vertex_index,
               unnest(ring) AS vertex
        FROM (SELECT polygon_id, CAST(unnest(range(len(rings))) AS INTEGER) AS ring_index,
                     unnest(rings) AS ring
              FROM ({polygons}))"""


def point_in_polygon_join(points: str, vertices: str) -> str:
    """Join each distinct ``(x, y)`` to every ``polygon_id`` that contains it, using ray casting."""
    return f"""
        WITH edges AS (
            SELECT polygon_id, x AS x1, y AS y1, lead(x) OVER w AS x2, lead(y) OVER w AS y2
            FROM ({vertices})
            WINDOW w AS (PARTITION BY polygon_id, ring_index ORDER BY vertex_index)
            QUALIFY x2 IS NOT NULL),
        banded AS (
            SELECT *, unnest(generate_series(
                floor(least(y1, y2) / 250)::BIGINT, floor(greatest(y1, y2) / 250)::BIGINT)) AS band
            FROM edges),
        tested AS (
            SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
            FROM (SELECT DISTINCT x, y FROM ({points})) JOIN banded ON band = floor(y / 250)
            WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2))
        SELECT x, y, polygon_id FROM tested GROUP BY ALL
        HAVING bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
            OR count_if((y1 > y) != (y2 > y) AND side * (y2 - y1) > 0) % 2 = 1"""


def unnest_segments(lines: str, key: str) -> str:
    """Unnest lines into projected segments; each line's last vertex yields a zero-length segment."""
    return f"""
        SELECT {key}, x AS x1, y AS y1, lead(x, 1, x) OVER w AS x2, lead(y, 1, y) OVER w AS y2
        FROM (SELECT {key}, step, {project_coordinates("v.lon", "v.lat")}
              FROM (SELECT {key}, unnest(range(len(vertices))) AS step, unnest(vertices) AS v
                    FROM (SELECT DISTINCT {key}, vertices FROM {lines})))
        WINDOW w AS (PARTITION BY {key} ORDER BY step)"""


_PROJECTION_FRACTION = """least(1, greatest(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
    / nullif(pow(x2 - x1, 2) + pow(y2 - y1, 2), 0)))"""
# Squared distance from the point (x, y) to the segment (x1, y1, x2, y2).
SQUARED_DISTANCE = f"""(pow(x - x1 - {_PROJECTION_FRACTION} * (x2 - x1), 2)
    + pow(y - y1 - {_PROJECTION_FRACTION} * (y2 - y1), 2))"""
