"""Connected-component labelling of grid cells.

Cells are first grouped into local components within each tile. Only components that touch across a
tile border enter the iterative graph step, so that step processes a small fraction of the data.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wildgrid.functions.pixels import TILE_KEY, TILE_SIDE
from wildgrid.operators.balance import adaptive_skew_join, repartition_for_parallelism
from wildgrid.sources.scratch import materialise

# (column, row) offsets to the neighbours that come later in row-major order.
FOUR_CONNECTED_OFFSETS = ((1, 0), (0, 1))
EIGHT_CONNECTED_OFFSETS = (*FOUR_CONNECTED_OFFSETS, (1, 1), (-1, 1))

# A cell's row-major id is row * ROW_STRIDE + col.
ROW_STRIDE = 1 << 32


def connected_patches(
    cells_df: DataFrame,
    keys: Sequence[str],
    neighbour_offsets: Sequence[tuple[int, int]],
    aggregations: Mapping[str, Callable[[str], Column]],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return one row per patch of adjacent ``(col, row)`` cells with the same keys.

    Cells must be unique and non-negative. A patch has the ``first_col`` and ``first_row`` of its
    first cell in row-major order, its ``cell_count``, and the ``aggregations`` (sum, min or max).
    """
    aggregations = {"cell_count": F.sum, **aggregations}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    id_offsets = [d_row * ROW_STRIDE + d_col for d_col, d_row in neighbour_offsets]
    col, row = F.col("col"), F.col("row")
    tiled_df = cells_df.withColumns(
        {"tile_col": F.floor(col / tile_side), "tile_row": F.floor(row / tile_side)}
    )
    on_border = (col % tile_side).isin(0, tile_side - 1) | (row % tile_side).isin(
        0, tile_side - 1
    )
    local_components_df = materialise(
        repartition_for_parallelism(tiled_df, *keys, *TILE_KEY)
        .groupBy(*keys, *TILE_KEY)
        .applyInArrow(
            lambda tile: _label_tile_components(tile, id_offsets),
            StructType([*tiled_df.schema, StructField("node", LongType())]),
        )
        .withColumn("cell_count", F.lit(1))
        .groupBy(*keys, "node")
        .agg(
            *agg_exprs,
            F.collect_list(F.when(on_border, row * ROW_STRIDE + col)).alias("rim"),
        )
    )

    border_df = local_components_df.select(
        *keys, "node", F.explode("rim").alias("cell")
    )
    neighbour_ids = F.array(*(F.col("cell") + offset for offset in id_offsets))
    neighbours_df = border_df.select(
        *keys, F.col("node").alias("other"), F.explode(neighbour_ids).alias("cell")
    )
    roots_df = connected_components(
        border_df.join(neighbours_df, [*keys, "cell"]), keys
    )

    first_cell_id = F.col("first")
    return (
        local_components_df.join(roots_df, [*keys, "node"], "left")
        .groupBy(*keys, F.coalesce("other", "node").alias("first"))
        .agg(*agg_exprs)
        .select(
            *keys,
            (first_cell_id % ROW_STRIDE).cast("int").alias("first_col"),
            F.call_function("div", first_cell_id, F.lit(ROW_STRIDE))
            .cast("int")
            .alias("first_row"),
            *aggregations,
        )
    )


def _label_tile_components(tile: pa.Table, id_offsets: Sequence[int]) -> pa.Table:
    """Add a ``node`` column with the smallest cell id in each cell's component within the tile."""
    cell_ids = (
        tile["row"].to_numpy().astype(np.int64) * ROW_STRIDE + tile["col"].to_numpy()
    )
    sorted_ids, inverse = np.unique(cell_ids, return_inverse=True)
    neighbour_ids = sorted_ids[:, None] + id_offsets
    neighbour_idx = np.searchsorted(sorted_ids, neighbour_ids).clip(
        max=len(sorted_ids) - 1
    )
    has_neighbour = sorted_ids[neighbour_idx] == neighbour_ids
    edges = np.array([np.nonzero(has_neighbour)[0], neighbour_idx[has_neighbour]])
    root_ids = sorted_ids[compute_component_labels(len(sorted_ids), edges)]
    return tile.append_column("node", pa.array(root_ids[inverse]))


def compute_component_labels(node_count: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given 2 x N edges of zero-based nodes."""
    roots = np.arange(node_count)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


def connected_components(edges_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Reduce undirected ``(node, other)`` edges until ``other`` is the component's smallest node.

    The smallest node of a component has no row. This alternates the large-star and small-star
    steps of Kiveris et al. (2014), which need a logarithmic number of iterations regardless of path
    length. A high-degree node's neighbours are spread across tasks and never held in memory.
    """
    edges_df = materialise(_contract_edges(edges_df, keys))
    while not _is_star_forest(edges_df, keys):
        symmetric_df = edges_df.union(edges_df.select(*keys, "other", "node"))
        larger_neighbours_df = symmetric_df.filter(F.col("other") > F.col("node"))
        large_star_df = adaptive_skew_join(
            larger_neighbours_df, _min_neighbours(symmetric_df, keys), [*keys, "node"]
        )
        large_star_df = large_star_df.select(
            *keys, F.col("other").alias("node"), F.col("smallest").alias("other")
        )

        small_star_df = adaptive_skew_join(
            large_star_df, _min_neighbours(large_star_df, keys), [*keys, "node"]
        )
        endpoints = F.explode(F.array("node", "other")).alias("node")
        small_star_df = small_star_df.select(
            *keys, endpoints, F.col("smallest").alias("other")
        )
        edges_df = materialise(_contract_edges(small_star_df, keys))
    return edges_df


def _contract_edges(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate edges and reduce each Arrow batch to star graphs, preserving connectivity."""

    def contract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        group_ids = np.tile(batch["group"].dictionary_encode().indices, 2)
        endpoints = np.column_stack(
            [group_ids, np.concatenate([batch["node"], batch["other"]])]
        )
        nodes, first_idx, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True, axis=0
        )
        roots = compute_component_labels(len(nodes), inverse.reshape(2, -1))
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        key_columns = {
            key: batch[key].take(first_idx[leaves] % len(batch)) for key in keys
        }
        return pa.record_batch(
            key_columns | {"node": nodes[leaves, 1], "other": nodes[roots[leaves], 1]}
        )

    ordered_endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    distinct_df = (
        edges_df.filter("node != other").select(*keys, *ordered_endpoints).distinct()
    )
    keyed_df = distinct_df.withColumn("group", F.to_json(F.struct(*keys)))
    return keyed_df.mapInArrow(
        lambda batches: map(contract_batch, batches), distinct_df.schema
    )


def _min_neighbours(edges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges_df.groupBy(*keys, "node").agg(
        F.min(F.least("node", "other")).alias("smallest")
    )


def _is_star_forest(edges_df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints_df = edges_df.select(
        *keys, F.posexplode(F.array("node", "other")).alias("end", "node")
    )
    is_intermediate = (F.min("end") == 0) & (F.count("*") > 1)
    nodes_df = endpoints_df.groupBy(*keys, "node").agg(
        is_intermediate.alias("is_between")
    )
    return nodes_df.filter("is_between").isEmpty()
