"""Circular maps at 30 m resolution around requested sites, and their acreage by risk band."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.geometry import vertex
from wildgrid.functions.pixels import (
    BLOCK_KEY,
    BLOCK_SIDE,
    RasterGrid,
    pixel_to_block,
    or_nodata,
    position_id,
    pixel_to_slot,
)
from wildgrid.functions.projection import (
    CRS,
    is_valid_lon_lat,
    to_meters,
    unproject_vertices,
)
from wildgrid.functions.sql import assign, double
from wildgrid.functions.units import whole_site_acres
from wildgrid.operators.balance import repartition_for_parallelism
from wildgrid.operators.terrain import FLAT_ASPECT
from wildgrid.sources.scratch import materialise

MAP_PIXEL_M = 30
RADIUS_RANGE_KM = (1, 10)

# Scores at or above HIGH_RISK are high risk; scores below LOW_RISK are low risk.
HIGH_RISK = 0.70
LOW_RISK = 0.30

CIRCLE_KEY = ["latitude", "longitude", "radius_km"]
MAP_CORNERS = ["lon_min", "lat_min", "lon_max", "lat_max"]
ACRE_BANDS = ("total", "high", "moderate", "low")


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with valid coordinates and a supported radius, deduplicated by request ID."""
    with_valid_coords = requests.filter(is_valid_lon_lat("longitude", "latitude"))
    valid_requests = with_valid_coords.filter(
        F.col("radius_km").between(*RADIUS_RANGE_KM)
    )
    return valid_requests.select("request_id", *CIRCLE_KEY).dropDuplicates(
        ["request_id"]
    )


def _with_map_frame(circles: DataFrame) -> DataFrame:
    """Add each circle's projected centre, its radius in metres and its map's ``side`` in pixels."""
    x, y = to_meters("longitude", "latitude")
    projected = assign(circles, centre_x=x, centre_y=y, radius_m="radius_km * 1000")
    return assign(projected, side=f"int(floor(2 * radius_m / {MAP_PIXEL_M}))")


def _east_offset(pixel_col: str) -> str:
    return f"({MAP_PIXEL_M} * ({pixel_col}) - radius_m)"


def _north_offset(pixel_row: str) -> str:
    return f"(radius_m - {MAP_PIXEL_M} * ({pixel_row}))"


def _x(pixel_col: str) -> str:
    return f"(centre_x + {_east_offset(pixel_col)})"


def _y(pixel_row: str) -> str:
    return f"(centre_y + {_north_offset(pixel_row)})"


def map_headers(requests: DataFrame) -> DataFrame:
    """Return the raster header for each valid request's map."""
    return _with_map_frame(requests).selectExpr(
        "request_id",
        f"'{CRS}' AS crs",
        f"{_x('0')} AS x0",
        f"{_y('0')} AS y0",
        f"{double(MAP_PIXEL_M)} AS res",
        "side AS width",
        "side AS height",
        "double('NaN') AS nodata",
    )


def with_map_corners(circles: DataFrame) -> DataFrame:
    """Add the lower-left and upper-right corners of each circle's map, in degrees."""
    corners = f"array({vertex(_x('0'), _y('side'))}, {vertex(_x('side'), _y('0'))})"
    with_corners = assign(
        _with_map_frame(circles), degrees=f"flatten({unproject_vertices(corners)})"
    )
    return with_corners.selectExpr(
        *circles.columns,
        *(f"degrees[{i}] AS {name}" for i, name in enumerate(MAP_CORNERS)),
    )


def _block_col(pixel_col: str, frame: RasterGrid) -> str:
    return pixel_to_block(frame.col_at(_x(pixel_col)))


def _block_row(pixel_row: str, frame: RasterGrid) -> str:
    return pixel_to_block(frame.row_at(_y(pixel_row)))


def _explode_map_blocks(circles: DataFrame, frame: RasterGrid) -> DataFrame:
    """Add each circle's map frame and explode to one row per block that its map overlaps."""
    cols, rows = (
        f"explode(sequence({to_block('0', frame)}, {to_block('side - 1', frame)}))"
        for to_block in (_block_col, _block_row)
    )
    return assign(assign(_with_map_frame(circles), block_col=cols), block_row=rows)


def covered_block_positions(circles: DataFrame, frame: RasterGrid) -> DataFrame:
    """Materialise the distinct block positions that overlap any circle's map."""
    return materialise(
        _explode_map_blocks(circles, frame).select(*BLOCK_KEY).distinct()
    )


def sample_maps(circles: DataFrame, blocks: DataFrame, frame: RasterGrid) -> DataFrame:
    """Sample each array column at the upper-left corner of every pixel in each circle's square map.

    Maps are joined to the raster at block level and exploded into pixels only after the join.
    """
    block_size_m = double(BLOCK_SIDE * frame.res)

    def explode_candidate_pixels(block_offset_m: str) -> str:
        first = f"greatest(int(floor(({block_offset_m}) / {MAP_PIXEL_M})), 0)"
        last = f"least(int(ceil(({block_offset_m} + {block_size_m}) / {MAP_PIXEL_M})), side - 1)"
        return f"explode(sequence({first}, {last}))"

    rows = explode_candidate_pixels(
        f"{_y('0')} - {double(frame.y0)} + block_row * {block_size_m}"
    )
    cols = explode_candidate_pixels(
        f"{double(frame.x0)} - {_x('0')} + block_col * {block_size_m}"
    )
    east = _east_offset("pixel_col")
    north = _north_offset("pixel_row")
    slot = pixel_to_slot(frame.col_at(_x("pixel_col")), frame.row_at(_y("pixel_row")))
    array_cols = (name for name in blocks.columns if name not in BLOCK_KEY)
    # A derived join key forces both sides to shuffle, so AQE can split a skewed block's partition.
    join_key = {"block_id": position_id(*BLOCK_KEY)}
    return (
        repartition_for_parallelism(
            assign(_explode_map_blocks(circles, frame), **join_key)
        )
        .join(assign(blocks, **join_key).drop(*BLOCK_KEY), "block_id", "left")
        .selectExpr("*", f"{rows} AS pixel_row")
        .filter(f"{_block_row('pixel_row', frame)} = block_row")
        .selectExpr("*", f"{cols} AS pixel_col")
        .filter(f"{_block_col('pixel_col', frame)} = block_col")
        .selectExpr(
            *circles.columns,
            "pixel_col",
            "pixel_row",
            f"{_x('pixel_col')} AS x_meters",
            f"{_y('pixel_row')} AS y_meters",
            f"{east} * {east} + {north} * {north} <= radius_m * radius_m AS in_radius",
            *(f"{or_nodata(f'{name}[{slot}]')} AS {name}" for name in array_cols),
        )
    )


def flat_if_unknown(aspect: str) -> str:
    """Return SQL that replaces a missing or negative aspect with ``FLAT_ASPECT``."""
    return f"if({or_nodata(aspect)} < 0, {double(FLAT_ASPECT)}, {aspect})"


def band_acreage(
    pixels: DataFrame, score: Column, keys: Sequence[str] = CIRCLE_KEY
) -> DataFrame:
    """Count pixels and whole acres inside the radius by risk band; null scores are unrated."""
    band_conditions = {
        "total": F.lit(True),
        "high": F.col("score") >= HIGH_RISK,
        "moderate": (F.col("score") >= LOW_RISK) & (F.col("score") < HIGH_RISK),
        "low": F.col("score") < LOW_RISK,
        "unrated": F.isnull("score"),
    }
    return (
        pixels.filter("in_radius")
        .select(*keys, score.alias("score"))
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(cond).alias(f"{band}_pixels")
                for band, cond in band_conditions.items()
            )
        )
        .withColumns(
            {f"{b}_acres": whole_site_acres(F.col(f"{b}_pixels")) for b in ACRE_BANDS}
        )
    )


def with_band_counts(blocks: DataFrame) -> DataFrame:
    """Add each map block's counts of in-radius, high-risk and low-risk ``pixels``."""
    high, low = double(HIGH_RISK), double(LOW_RISK)
    band_conditions = {
        "inside": "p IS NOT NULL",
        "high": f"p >= {high}",
        "low": f"p < {low}",
    }
    count_template = "size(filter(pixels, p -> NOT isnan(p) AND {}))"
    return assign(
        blocks,
        **{
            f"{band}_count": count_template.format(cond)
            for band, cond in band_conditions.items()
        },
    )


def block_acreage(blocks: DataFrame, key: str) -> DataFrame:
    """Aggregate the output of ``with_band_counts`` to whole acres per key and risk band."""
    inside, high, low = (F.sum(f"{band}_count") for band in ("inside", "high", "low"))
    pixel_counts = zip(
        ACRE_BANDS, [inside, high, inside - high - low, low], strict=True
    )
    return blocks.groupBy(key).agg(
        *(whole_site_acres(n).alias(f"{b}_acres") for b, n in pixel_counts)
    )
