"""Connected-component labelling of grid cells in a fixed number of passes.

Cells are first labelled within square tiles, one task per tile. This yields tile-local components
(*pieces*), connected by edges across tile borders. The edges are then merged hierarchically in
progressively larger blocks of tiles. A task never processes more than one tile's cells or one
block's border edges, so a region may cover the whole grid, and the number of passes does not depend
on its shape.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    min_by,
    pmod,
    when,
)
from pyspark.sql.types import LongType, StructType

from sunloam.runtime import checkpoint

TILE_SIDE = 256
TILES_PER_BLOCK_SIDE = 32

# A cell ID is row * _ROW_STRIDE + col, so IDs sort south to north, then west to east.
_ROW_STRIDE = 2**32

_TILE_KEYS = ("tile_row", "tile_col")


def label_connected_regions(
    cells: DataFrame,
    layer: str,
    tile_side: int = TILE_SIDE,
    block_side: int = TILES_PER_BLOCK_SIDE,
) -> DataFrame:
    """Add ``region_lat``, ``region_lon`` and ``region_cells`` to every cell.

    ``cells`` must have ``lat``, ``lon`` and integer ``row`` and ``col`` columns. Two cells are
    connected if they share an edge and have the same ``layer`` value. A region is identified by its
    southernmost cell, with ties going to the westernmost.
    """
    tiled = cells.withColumns(
        {
            "cell": F.col("row").cast("long") * _ROW_STRIDE + F.col("col"),
            "tile_row": floor(F.col("row") / tile_side),
            "tile_col": floor(F.col("col") / tile_side),
        }
    )
    labelled = checkpoint(
        tiled.groupBy(layer, *_TILE_KEYS).applyInArrow(
            _label_tile, StructType(tiled.schema.fields[:]).add("piece", LongType())
        )
    )
    components = labelled.groupBy(layer, "piece").agg(
        count("*").alias("cells"),
        min_by("lat", "cell").alias("lat"),
        min_by("lon", "cell").alias("lon"),
    )
    components = _assign_regions(
        components, _find_border_edges(labelled, layer, tile_side), layer, block_side
    )
    regions = components.groupBy(layer, "region").agg(
        min_by("lat", "piece").alias("region_lat"),
        min_by("lon", "piece").alias("region_lon"),
        F.sum("cells").alias("region_cells"),
    )
    # Join cells on their local component to limit skew: it is never larger than a tile.
    region_lookup = components.select(layer, "piece", "region").join(
        regions, [layer, "region"]
    )
    return labelled.join(region_lookup, [layer, "piece"]).select(
        *cells.columns, "region_lat", "region_lon", "region_cells"
    )


def _find_border_edges(labelled: DataFrame, layer: str, tile_side: int) -> DataFrame:
    """Return the distinct pairs of components adjacent across a tile border, with their tiles."""

    def step_if_on_border(axis: str, offset: int, step: int) -> Column:
        return when(pmod(F.col(axis), lit(tile_side)) == offset, lit(step).cast("long"))

    def select_border_cells(offset: int) -> DataFrame:
        steps = array(
            step_if_on_border("row", offset, _ROW_STRIDE),
            step_if_on_border("col", offset, 1),
        )
        return labelled.withColumn("step", explode(steps)).filter(isnotnull("step"))

    near_cells = select_border_cells(tile_side - 1).select(
        layer, "step", "cell", "piece", *_TILE_KEYS
    )
    far_cells = select_border_cells(0).selectExpr(
        layer,
        "step",
        "cell - step AS cell",
        "piece AS far_piece",
        "tile_row AS far_row",
        "tile_col AS far_col",
    )
    return (
        near_cells.join(far_cells, [layer, "step", "cell"])
        .drop("step", "cell")
        .distinct()
    )


def _assign_regions(
    components: DataFrame, edges: DataFrame, layer: str, block_side: int
) -> DataFrame:
    """Add ``region`` to each component: the smallest component ID reachable through ``edges``."""
    components = components.withColumn("region", F.col("piece"))
    edges = checkpoint(edges)
    min_row, min_col, max_row, max_col = edges.agg(
        F.min("tile_row"), F.min("tile_col"), F.max("far_row"), F.max("far_col")
    ).first()
    if min_row is None:
        return components

    def block_key(row: str, col: str, side: int) -> Column:
        return array(
            floor((F.col(row) - min_row) / side), floor((F.col(col) - min_col) / side)
        )

    def relabel(df: DataFrame, label_col: str, label_mapping: DataFrame) -> DataFrame:
        joined = df.join(
            label_mapping.withColumnRenamed("piece", label_col),
            [layer, label_col],
            "left",
        )
        return joined.withColumn(label_col, coalesce("merged", label_col)).drop(
            "merged"
        )

    schema = edges.select(layer, "piece", F.col("piece").alias("merged")).schema
    side, extent = 1, max(max_row - min_row, max_col - min_col) + 1
    while side < extent:
        side *= block_side
        edges = edges.withColumn("block", block_key("tile_row", "tile_col", side))
        within_block = F.col("block") == block_key("far_row", "far_col", side)
        label_mapping = checkpoint(
            edges.filter(within_block)
            .groupBy(layer, "block")
            .applyInArrow(_make_component_merger(layer), schema)
        )
        components = relabel(components, "region", label_mapping)
        edges = relabel(
            relabel(edges.filter(~within_block), "piece", label_mapping),
            "far_piece",
            label_mapping,
        )
    return components


def _label_tile(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("cell")
    cell_ids = tile["cell"].to_numpy()
    neighbour_ids = np.concatenate([cell_ids + 1, cell_ids + _ROW_STRIDE])
    neighbour_indices = np.minimum(
        np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1
    )
    matches = np.flatnonzero(cell_ids[neighbour_indices] == neighbour_ids)
    roots = _connected_components(
        len(cell_ids), matches % len(cell_ids), neighbour_indices[matches]
    )
    return tile.append_column("piece", pa.array(cell_ids[roots]))


def _make_component_merger(layer: str) -> Callable[[pa.Table], pa.Table]:
    def merge_components(edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [edges["piece"].to_numpy(), edges["far_piece"].to_numpy()]
        )
        component_ids, indices = np.unique(endpoints, return_inverse=True)
        roots = _connected_components(len(component_ids), *np.split(indices, 2))
        return pa.table(
            {
                layer: pa.repeat(edges[layer][0], len(component_ids)),
                "piece": component_ids,
                "merged": component_ids[roots],
            }
        )

    return merge_components


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's smallest reachable node, given undirected edges ``src``-``dst``."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unresolved = parents[src] != parents[dst]
        src = parents[src[unresolved]]
        dst = parents[dst[unresolved]]
    return parents
