"""SQL expressions for EPSG:5070, the Albers equal-area projection of the United States.

The formulas follow Snyder, *Map Projections: A Working Manual* (1987). The conversion from
authalic to geodetic latitude uses the series in Karney, *On auxiliary latitudes* (2023).
"""

import math

from wildgrid.functions.sql import double

CRS = "EPSG:5070"

# The GRS80 ellipsoid, and the projection's standard parallels and origin in degrees.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = (29.5, 45.5)
ORIGIN_LATITUDE = 23.0
ORIGIN_LONGITUDE = -96.0

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _area_term(latitude: float) -> float:
    """Return Snyder's q, which is proportional to the area between the equator and a parallel."""
    sine = math.sin(math.radians(latitude))
    return (1 - _E2) * (sine / (1 - _E2 * sine * sine) + math.atanh(_E * sine) / _E)


def _squared_parallel_radius(latitude: float) -> float:
    sine = math.sin(math.radians(latitude))
    return (1 - sine * sine) / (1 - _E2 * sine * sine)


_SOUTH, _NORTH = STANDARD_PARALLELS
_CONE_CONSTANT = (
    _squared_parallel_radius(_SOUTH) - _squared_parallel_radius(_NORTH)
) / (_area_term(_NORTH) - _area_term(_SOUTH))
_C = _squared_parallel_radius(_SOUTH) + _CONE_CONSTANT * _area_term(_SOUTH)
_SCALE = SEMI_MAJOR_AXIS_M / _CONE_CONSTANT


def _arc_radius(latitude: float) -> float:
    """Return the projected distance from the cone's apex to a parallel."""
    return _SCALE * math.sqrt(_C - _CONE_CONSTANT * _area_term(latitude))


_APEX_Y = _arc_radius(ORIGIN_LATITUDE)

_N = FLATTENING / (2 - FLATTENING)
_LATITUDE_SERIES = (
    4 / 3 * _N + 4 / 45 * _N**2 - 16 / 35 * _N**3 - 2582 / 14175 * _N**4,
    46 / 45 * _N**2 + 152 / 945 * _N**3 - 11966 / 14175 * _N**4,
    3044 / 2835 * _N**3 + 3802 / 14175 * _N**4,
    6059 / 4725 * _N**4,
)


def _wrap_longitude(degrees: str) -> str:
    return f"(({degrees}) - 360 * rint(({degrees}) / 360))"


def is_valid_lon_lat(longitude: str, latitude: str) -> str:
    """Check whether both coordinates are in range; null if one is missing."""
    return f"(abs({longitude}) <= 180 AND abs({latitude}) <= 90)"


def to_polar(longitude: str, latitude: str) -> tuple[str, str]:
    """Convert lon/lat to ``(radius, angle)`` about the cone's apex; radius is null if invalid."""
    sine = f"sin(radians({latitude}))"
    area_term = (
        f"{double(1 - _E2)} * ({sine} / (1 - {double(_E2)} * {sine} * {sine})"
        f" + atanh({double(_E)} * {sine}) / {double(_E)})"
    )
    scale = f"if({is_valid_lon_lat(longitude, latitude)}, {double(_SCALE)}, NULL)"
    delta_longitude = _wrap_longitude(f"{longitude} - {double(ORIGIN_LONGITUDE)}")
    return (
        f"({scale} * sqrt({double(_C)} - {double(_CONE_CONSTANT)} * ({area_term})))",
        f"({double(_CONE_CONSTANT)} * radians({delta_longitude}))",
    )


def from_polar(radius: str, angle: str) -> tuple[str, str]:
    """Convert polar coordinates about the cone's apex to projected ``(x, y)``."""
    return (
        f"({radius} * sin({angle}))",
        f"({double(_APEX_Y)} - {radius} * cos({angle}))",
    )


def to_meters(longitude: str, latitude: str) -> tuple[str, str]:
    """Project lon/lat to ``(x, y)``; both are null if the coordinates are invalid."""
    return from_polar(*to_polar(longitude, latitude))


def _radius_and_longitude(x: str, y: str) -> tuple[str, str]:
    apex_dy = f"({double(_APEX_Y)} - ({y}))"
    longitude = f"{double(ORIGIN_LONGITUDE)} + degrees(atan2({x}, {apex_dy}) / {double(_CONE_CONSTANT)})"
    return f"sqrt(({x}) * ({x}) + {apex_dy} * {apex_dy})", _wrap_longitude(longitude)


def _longitude_and_authalic(x: str, y: str) -> tuple[str, str]:
    radius, longitude = _radius_and_longitude(x, y)
    area_term = f"({double(_C)} - pow({radius} / {double(_SCALE)}, 2)) / {double(_CONE_CONSTANT)}"
    sine = f"{area_term} / {double(_area_term(90))}"
    return longitude, f"asin(nvl2({x} + {y}, least(greatest({sine}, -1D), 1D), NULL))"


def _authalic_to_geodetic(authalic: str) -> str:
    corrections = " + ".join(
        f"{double(coefficient)} * sin({2 * order} * {authalic})"
        for order, coefficient in enumerate(_LATITUDE_SERIES, start=1)
    )
    return f"degrees({authalic} + {corrections})"


def to_degrees(x: str, y: str) -> tuple[str, str]:
    """Convert projected coordinates to ``(longitude, latitude)``, clamping at the poles."""
    longitude, authalic = _longitude_and_authalic(x, y)
    return longitude, _authalic_to_geodetic(authalic)


def is_within_degrees(
    x: str,
    y: str,
    west: float,
    south: float,
    east: float,
    north: float,
    margin_m: float = 0.0,
) -> str:
    """Check whether a projected point is at least ``margin_m`` inside a lon/lat bounding box.

    Parallels project to circles around the apex, so the latitude never has to be computed.
    """
    radius, longitude = _radius_and_longitude(x, y)
    min_radius = _arc_radius(north) + margin_m
    max_radius = _arc_radius(south) - margin_m
    margin_deg = math.degrees(math.asin(margin_m / min_radius) / _CONE_CONSTANT)
    return (
        f"({radius} BETWEEN {double(min_radius)} AND {double(max_radius)}"
        f" AND {longitude} BETWEEN {double(west + margin_deg)} AND {double(east - margin_deg)})"
    )


def project_vertices(vertices: str) -> str:
    """Project an array of ``(lon, lat)`` vertices to an array of ``(x, y)`` vertices."""
    radius, angle = to_polar("place.lon", "place.lat")
    x, y = from_polar("polar[0]", "polar[1]")
    polar = f"transform({vertices}, place -> array({radius}, {angle}))"
    return f"transform({polar}, polar -> named_struct('x', {x}, 'y', {y}))"


def unproject_vertices(vertices: str) -> str:
    """Convert an array of ``(x, y)`` vertices to an array of ``[longitude, latitude]`` pairs."""
    longitude, authalic = _longitude_and_authalic("point.x", "point.y")
    pairs = f"transform({vertices}, point -> array({longitude}, {authalic}))"
    return f"transform({pairs}, pair -> array(pair[0], {_authalic_to_geodetic('pair[1]')}))"
