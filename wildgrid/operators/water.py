"""Stream rasterisation and an exact Euclidean distance transform to the nearest water pixel.

Distances are computed per tile, although the distance to the nearest water is unbounded. If a
water pixel outside a tile is the nearest to a pixel inside, it is also the nearest to the point
where the segment between them crosses the tile's border. So a tile needs only its own water pixels
and those nearest to some point on its border. The latter are found along each border line as a
lower envelope of parabolas (Felzenszwalb and Huttenlocher, 2012).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.pixels import (
    BLOCK_KEY,
    BLOCK_PIXELS,
    BLOCK_SCHEMA,
    BLOCK_SIDE,
    NODATA,
    TILE_KEY,
    TILE_SIDE,
    RasterGrid,
    block_to_tile,
    pixel_arrays,
    pixel_to_tile,
)
from wildgrid.functions.projection import to_meters
from wildgrid.functions.sql import assign
from wildgrid.operators.balance import repartition_for_parallelism
from wildgrid.operators.rasters import PIXEL_KEY
from wildgrid.operators.segments import explode_segments
from wildgrid.sources.scratch import materialise

# Up to this many water pixels (8 MB) are broadcast instead of being partitioned by tile.
MAX_BROADCAST_PIXELS = 1_000_000

# Water pixels per batch when computing a block's distances; each batch uses 1 MB.
SITES_PER_BATCH = 512

BORDER_LINE_KEY = ["transposed", "line"]
ENVELOPE_SCHEMA = (
    "transposed boolean, line int, along int, across int, first int, last int"
)


def _swap_if_transposed(**columns: str) -> list[str]:
    """Return two aliased SQL expressions whose source columns are swapped in transposed rows."""
    (first_alias, first_source), (second_alias, second_source) = columns.items()
    return [
        f"if(transposed, {second_source}, {first_source}) AS {first_alias}",
        f"if(transposed, {first_source}, {second_source}) AS {second_alias}",
    ]


def rasterise_lines(flowlines: DataFrame, grid: RasterGrid) -> DataFrame:
    """Rasterise lines to ``(comid, pixel_col, pixel_row)`` rows, clipped to the grid.

    Between two vertices' pixels, each step along the major axis selects the pixel nearest to the
    segment, breaking ties toward the earlier vertex. The result may contain duplicates.
    """
    (x1, y1), (x2, y2) = to_meters("x1", "y1"), to_meters("x2", "y2")
    endpoints = ", ".join(
        [grid.col_at(x1), grid.row_at(y1), grid.col_at(x2), grid.row_at(y2)]
    )
    segments = (
        explode_segments(flowlines, "vertices", ["comid"], "lon", "lat")
        .selectExpr("comid", f"stack(1, {endpoints}) AS (col1, row1, col2, row2)")
        .filter(f"greatest(col1, col2) >= 0 AND least(col1, col2) < {grid.width}")
        .filter(f"greatest(row1, row2) >= 0 AND least(row1, row2) < {grid.height}")
        .selectExpr("*", "greatest(abs(col2 - col1), abs(row2 - row1), 1) AS steps")
    )

    def interpolate(start: str, end: str) -> str:
        offset = f"(2 * step * abs({end} - {start}) + steps - 1) DIV (2 * steps)"
        return f"int({start} + if({end} < {start}, -1, 1) * ({offset}))"

    col = interpolate("col1", "col2")
    row = interpolate("row1", "row2")
    return (
        assign(segments, step="explode(sequence(0, steps))")
        .selectExpr("comid", f"{col} AS pixel_col", f"{row} AS pixel_row")
        .filter(grid.has_pixel(*PIXEL_KEY))
    )


def distance_raster(
    source_pixels: DataFrame,
    target_blocks: DataFrame,
    grid: RasterGrid,
    broadcast_threshold: int = MAX_BROADCAST_PIXELS,
) -> DataFrame:
    """Compute the distance in metres from each pixel in the target blocks to the nearest source pixel.

    Every value is NODATA (-9999) if there are no source pixels.
    """
    water = materialise(source_pixels.select(*PIXEL_KEY).distinct())
    tiled_blocks = repartition_for_parallelism(
        assign(target_blocks.select(*BLOCK_KEY), **block_to_tile()), *TILE_KEY
    )

    def compute_distances(blocks: pa.Table, sites: pa.Table) -> pa.Table:
        if len(blocks) and len(sites):
            corners = (
                np.array([blocks[key].to_numpy() for key in BLOCK_KEY], float)
                * BLOCK_SIDE
            )
            site_coords = np.array([sites[key].to_numpy() for key in PIXEL_KEY], float)
            distances = _squared_distances(corners, site_coords)
            np.sqrt(distances, out=distances)
            distances *= grid.res
        else:
            distances = np.full((len(blocks), BLOCK_PIXELS), NODATA)
        return blocks.select(BLOCK_KEY).append_column("pixels", pixel_arrays(distances))

    if water.count() > broadcast_threshold:
        local_sites = assign(
            water,
            tile_col=pixel_to_tile("pixel_col"),
            tile_row=pixel_to_tile("pixel_row"),
        )
        sites = repartition_for_parallelism(
            local_sites.unionByName(_border_sites(water, grid)), *TILE_KEY
        )
        tiles = tiled_blocks.groupBy(*TILE_KEY).cogroup(sites.groupBy(*TILE_KEY))
        return tiles.applyInArrow(compute_distances, BLOCK_SCHEMA)

    water_broadcast = water.sparkSession.sparkContext.broadcast(water.toArrow())

    def compute_batch_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (compute_distances(batch, water_broadcast.value) for batch in batches)

    return tiled_blocks.mapInArrow(compute_batch_distances, BLOCK_SCHEMA)


def _border_sites(water: DataFrame, grid: RasterGrid) -> DataFrame:
    """For each tile, find the water pixels that are nearest to some point on its border.

    Vertical border lines are transposed so they can be processed with the horizontal ones. Each
    pixel row or column crossing a line contributes at most its nearest water pixel on either side.
    """
    last_line = max(grid.width, grid.height) // TILE_SIDE + 1
    outermost_pixels = (
        assign(water, transposed="explode(array(false, true))")
        .selectExpr(
            "transposed", *_swap_if_transposed(along="pixel_col", across="pixel_row")
        )
        .groupBy("transposed", "along", F.expr(pixel_to_tile("across")))
        .agg(F.expr("array_distinct(array(min(across), max(across))) AS ends"))
        .selectExpr("transposed", "along", "explode_outer(ends) AS across")
    )

    def build_midpoint_expr(window_func: str) -> str:
        over_clause = "OVER (PARTITION BY transposed, along ORDER BY across)"
        return f"({window_func}(across) {over_clause} + across) / {2 * TILE_SIDE}"

    candidates = (
        assign(
            outermost_pixels,
            first=f"coalesce(int(ceil({build_midpoint_expr('lag')})), 0)",
            last=f"coalesce(int(floor({build_midpoint_expr('lead')})), {last_line})",
        )
        .filter("first <= last")
        .selectExpr(
            "transposed", "explode(sequence(first, last)) AS line", "along", "across"
        )
    )
    return (
        repartition_for_parallelism(candidates, *BORDER_LINE_KEY)
        .groupBy(*BORDER_LINE_KEY)
        .applyInArrow(lambda sites: _lower_envelope(sites, last_line), ENVELOPE_SCHEMA)
        .selectExpr("*", "explode(sequence(first, last)) AS tile_along")
        .selectExpr("*", "explode(array(line - 1, line)) AS tile_across")
        .selectExpr(
            *_swap_if_transposed(pixel_col="along", pixel_row="across"),
            *_swap_if_transposed(tile_col="tile_along", tile_row="tile_across"),
        )
    )


def _lower_envelope(sites: pa.Table, last_tile: int) -> pa.Table:
    """Return the nearest site for each interval of a border line, with the interval's tile range."""
    along = sites["along"].to_numpy().astype(np.int64)
    offset = (
        sites["across"].to_numpy().astype(np.int64)
        - sites["line"][0].as_py() * TILE_SIDE
    )
    squared_norms = along * along + offset * offset
    order = np.unique(along, return_index=True)[1]

    hull = []
    for site in zip(
        along[order].tolist(), squared_norms[order].tolist(), order.tolist()
    ):
        while len(hull) > 1:
            (x0, y0, _), (x1, y1, _) = hull[-2:]
            if (y1 - y0) * (site[0] - x1) < (site[1] - y1) * (x1 - x0):
                break
            hull.pop()
        hull.append(site)

    x, y, site_indices = np.array(hull).T
    breakpoints = np.diff(y) // (2 * TILE_SIDE * np.diff(x))
    first = np.maximum(np.concatenate([[0], breakpoints]), 0)
    last = np.minimum(np.concatenate([breakpoints, [last_tile]]), last_tile)
    in_bounds = first <= last
    return (
        sites.take(site_indices[in_bounds])
        .append_column("first", pa.array(first[in_bounds], pa.int32()))
        .append_column("last", pa.array(last[in_bounds], pa.int32()))
    )


def _squared_distances(corners: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Compute squared pixel distances to the nearest site, given each block's top-left pixel.

    The set of blocks is split in half repeatedly. Each step prunes sites that are farther than the
    site nearest the centre from every point in the blocks' bounding box.
    """
    result = np.full((corners.shape[1], BLOCK_SIDE, BLOCK_SIDE), np.inf)
    pixel_offsets = np.arange(BLOCK_SIDE)
    stack = [(np.arange(corners.shape[1]), sites)]
    while stack:
        block_indices, sites = stack.pop()
        block_corners = corners[:, block_indices]
        min_corner = block_corners.min(axis=1)
        max_corner = block_corners.max(axis=1)
        extent = max_corner - min_corner + (BLOCK_SIDE - 1)
        centred_sites = sites - (min_corner + extent / 2)[:, None]
        centre_dist_sq = centred_sites[0] ** 2 + centred_sites[1] ** 2
        nearest_idx = centre_dist_sq.argmin()
        margin = extent[:, None] * np.abs(
            centred_sites - centred_sites[:, nearest_idx, None]
        )
        sites = sites[
            :, centre_dist_sq - centre_dist_sq[nearest_idx] <= margin[0] + margin[1]
        ]
        if len(block_indices) == 1:
            min_dist_sq = result[block_indices[0]]
            offsets = min_corner[:, None] - sites
            for start in range(0, sites.shape[1], SITES_PER_BATCH):
                dx_sq, dy_sq = (
                    offsets[:, start : start + SITES_PER_BATCH, None] + pixel_offsets
                ) ** 2
                np.minimum(
                    min_dist_sq,
                    (dy_sq[:, :, None] + dx_sq[:, None, :]).min(axis=0),
                    out=min_dist_sq,
                )
        else:
            sorted_indices = block_indices[block_corners[extent.argmax()].argsort()]
            mid = len(block_indices) // 2
            stack += [(sorted_indices[:mid], sites), (sorted_indices[mid:], sites)]
    return result
