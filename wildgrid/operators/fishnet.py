"""The 5 km analysis grid. Cell ids and geometry are computed arithmetically, without joins."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.geometry import CELL, SpatialGrid
from wildgrid.functions.pixels import RasterGrid, is_valid
from wildgrid.functions.sql import assign
from wildgrid.operators.rasters import pixel_rows

CELL_SIDE_M = 5000.0


@dataclass(frozen=True)
class Fishnet:
    """A grid of square cells numbered in column-major order from the south-west corner."""

    lattice: SpatialGrid
    cols: int
    rows: int

    @classmethod
    def over(cls, raster_grid: RasterGrid, cell_size: float = CELL_SIDE_M) -> "Fishnet":
        """Build a fishnet over a raster, excluding the last column and row, which may be partial."""
        cols, rows = (
            math.ceil(n * raster_grid.res / cell_size) - 1
            for n in (raster_grid.width, raster_grid.height)
        )
        return cls(
            SpatialGrid(cell_size, raster_grid.x0, raster_grid.bottom),
            max(cols, 0),
            max(rows, 0),
        )

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return every cell with its position, bounds and centre."""
        return self.with_geometry(spark.range(self.cols * self.rows).toDF("grid_id"))

    def with_geometry(self, cells_df: DataFrame) -> DataFrame:
        """Add position, bounds and centre to rows that have a ``grid_id``."""
        left = self.lattice.left
        bottom = self.lattice.bottom
        indexed_df = assign(
            cells_df,
            cell_col=f"int(grid_id DIV {self.rows})",
            cell_row=f"int(grid_id % {self.rows})",
        )
        return assign(
            indexed_df,
            min_x=left("cell_col"),
            min_y=bottom("cell_row"),
            max_x=left("cell_col + 1"),
            max_y=bottom("cell_row + 1"),
            x_meters=left("cell_col + 0.5D"),
            y_meters=bottom("cell_row + 0.5D"),
        )

    def with_grid_id(self, df: DataFrame) -> DataFrame:
        """Replace ``cell_x`` and ``cell_y`` with ``grid_id``, dropping rows outside the grid."""
        in_bounds_df = df.filter(
            f"cell_x >= 0 AND cell_x < {self.cols} AND cell_y >= 0 AND cell_y < {self.rows}"
        )
        return assign(in_bounds_df, grid_id=f"cell_x * {self.rows} + cell_y").drop(
            *CELL
        )

    def touching(self, points_df: DataFrame, x: str, y: str) -> DataFrame:
        """Return one row per point and intersecting ``grid_id``; a shared edge matches both cells."""
        col = self.lattice.cell_x(x)
        row = self.lattice.cell_y(y)
        cols = f"explode(sequence({col} - int({self.lattice.left(col)} = {x}), {col}))"
        rows = (
            f"explode(sequence({row} - int({self.lattice.bottom(row)} = {y}), {row}))"
        )
        return self.with_grid_id(assign(assign(points_df, cell_x=cols), cell_y=rows))

    def zonal_statistics(
        self, layers_df: DataFrame, raster_grid: RasterGrid
    ) -> DataFrame:
        """Compute per-layer ``mean``, ``min`` and ``max`` of the valid pixels centred in each cell."""
        pixels_df = assign(
            pixel_rows(layers_df, "value", ["layer"]).filter(is_valid("value")),
            cell_x=self.lattice.cell_x(raster_grid.centre_x("pixel_col")),
            cell_y=self.lattice.cell_y(raster_grid.centre_y("pixel_row")),
        )
        agg_exprs = (
            F.expr(f"{name}(value) AS {name}") for name in ("mean", "min", "max")
        )
        return self.with_grid_id(pixels_df.groupBy(*CELL, "layer").agg(*agg_exprs))
