"""Partition rasters by sheet and prune reads to an area of interest.

A sheet is 8,192 x 8,192 pixels: 246 km per side at 30 m resolution, and at most 512 MB per layer.
Each sheet has its own partition directory, with blocks sorted by tile so that scans can use Parquet
statistics to skip most unneeded data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wildgrid.functions.pixels import BLOCK_BITS, BLOCK_KEY, block_to_tile

SHEET_COLUMN = "sheet"
SHEET_BITS = 13
# Upper bound on the sheet count for the whole projected globe at 30 m resolution.
MAX_SHEETS = 50_000
# Above this many bounding boxes, push down a single enclosing box instead.
MAX_BOXES = 32


def _with_sheet(blocks_df: DataFrame) -> DataFrame:
    col, row = (F.shiftright(key, SHEET_BITS - BLOCK_BITS) for key in BLOCK_KEY)
    return blocks_df.withColumn(
        SHEET_COLUMN, F.concat(F.lit("r"), row, F.lit("c"), col)
    )


def repartition_by_sheet(
    blocks_df: DataFrame, layer_keys: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort blocks for a write partitioned by ``layer_keys`` and ``sheet``.

    Rebalancing keeps the number of output files low.
    """
    partition_keys = [*layer_keys, SHEET_COLUMN]
    sort_keys = [*map(F.expr, block_to_tile().values()), *BLOCK_KEY]
    return (
        _with_sheet(blocks_df)
        .hint("rebalance", *partition_keys)
        .sortWithinPartitions(*partition_keys, *sort_keys)
    )


@dataclass(frozen=True)
class Area:
    """The spatial extent of a set of blocks, as one bounding box per non-empty sheet."""

    boxes: tuple[Row, ...]

    @classmethod
    def around(cls, positions_df: DataFrame) -> "Area":
        """Compute the extent of a DataFrame with ``block_col`` and ``block_row`` columns."""
        bounds = (agg_fn(key) for key in BLOCK_KEY for agg_fn in (F.min, F.max))
        return cls(
            tuple(
                _with_sheet(positions_df)
                .groupBy(SHEET_COLUMN)
                .agg(*bounds)
                .take(MAX_SHEETS + 1)
            )
        )

    def near(self, blocks_df: DataFrame) -> DataFrame:
        """Filter to blocks in or near the area, using predicate pushdown and partition pruning."""
        if not self.boxes or len(self.boxes) > MAX_SHEETS:
            return blocks_df.filter(F.lit(bool(self.boxes)))
        sheets, min_cols, max_cols, min_rows, max_rows = zip(*self.boxes)
        envelope = min(min_cols), max(max_cols), min(min_rows), max(max_rows)
        boxes = (
            [envelope]
            if len(sheets) > MAX_BOXES
            else zip(min_cols, max_cols, min_rows, max_rows)
        )
        box_predicate = "(block_col >= {} AND block_col <= {} AND block_row >= {} AND block_row <= {})"
        filtered_df = blocks_df.filter(
            " OR ".join(box_predicate.format(*box) for box in boxes)
        )
        return (
            filtered_df.filter(F.col(SHEET_COLUMN).isin(*sheets))
            if SHEET_COLUMN in blocks_df.columns
            else filtered_df
        )
