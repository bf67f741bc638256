"""Point-in-box and box-overlap spatial joins, implemented as equi-joins on map tiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence

from sunloam.functions.stats import clamp
from sunloam.operators.lookup import salted_join

TILE_DEGREES = 0.5

# Each box is compared with every point in its tile, so even a few boxes make a task expensive.
BOXES_PER_TASK = 2000

# Clamp tiling to these limits, so a box with extreme bounds covers at most the globe. Out-of-range
# points are assigned to the outermost tiles and are still matched exactly.
_MAX_TILED_DEGREES = {"lat": 90.0, "lon": 360.0}
_TILE_COLUMNS = {"lat": "lat_tile", "lon": "lon_tile"}


def join_points_to_boxes(
    points_df: DataFrame,
    boxes_df: DataFrame,
    box_key: Sequence[str],
    tile_degrees: float = TILE_DEGREES,
) -> DataFrame:
    """Join each grid point to every box that contains it, with inclusive bounds.

    Boxes must have ``lat_min``, ``lat_max``, ``lon_min`` and ``lon_max`` columns. A box with a null
    bound or a minimum above its maximum matches nothing. Each box is exploded to every tile it
    intersects, so large boxes are distributed across tasks and points are tested only against
    nearby boxes. Skewed tiles with many boxes are salted by ``box_key``.
    """
    is_inside = lit(True)
    for axis, tile_column in _TILE_COLUMNS.items():
        points_df = points_df.withColumn(
            tile_column, _tile_index(col(axis), axis, tile_degrees)
        )
        is_inside &= col(axis).between(col(f"{axis}_min"), col(f"{axis}_max"))
    tiled_df = _explode_to_tiles(boxes_df, "", tile_degrees)
    join_keys = list(_TILE_COLUMNS.values())
    candidates_df = salted_join(
        tiled_df, points_df, join_keys, box_key, rows_per_task=BOXES_PER_TASK
    )
    return candidates_df.filter(is_inside).drop(*join_keys)


def join_overlapping_boxes(
    boxes_df: DataFrame,
    box_key: Sequence[str],
    other_df: DataFrame,
    struct_column: str,
    tile_degrees: float = TILE_DEGREES,
) -> DataFrame:
    """Join each box to every box in ``other_df`` that it overlaps or touches.

    The bounds in ``other_df`` are nested in ``struct_column``. Two boxes may share many tiles, so
    pairs are deduplicated by keeping only the tile that contains their overlap's minimum corner.
    """
    is_first_overlap = lit(True)
    for axis, tile_column in _TILE_COLUMNS.items():
        overlap_min = greatest(f"{axis}_min", f"{struct_column}.{axis}_min")
        overlap_max = least(f"{axis}_max", f"{struct_column}.{axis}_max")
        is_first_overlap &= (overlap_min <= overlap_max) & (
            col(tile_column) == _tile_index(overlap_min, axis, tile_degrees)
        )
    tiled_dfs = _explode_to_tiles(boxes_df, "", tile_degrees), _explode_to_tiles(
        other_df, f"{struct_column}.", tile_degrees
    )
    candidates_df = salted_join(
        *tiled_dfs, list(_TILE_COLUMNS.values()), box_key, rows_per_task=BOXES_PER_TASK
    )
    return candidates_df.filter(is_first_overlap).drop(*_TILE_COLUMNS.values())


def _explode_to_tiles(
    boxes_df: DataFrame, prefix: str, tile_degrees: float
) -> DataFrame:
    for axis, tile_column in _TILE_COLUMNS.items():
        bounds = col(f"{prefix}{axis}_min"), col(f"{prefix}{axis}_max")
        exploded_tiles = explode(
            sequence(*(_tile_index(bound, axis, tile_degrees) for bound in bounds))
        )
        boxes_df = boxes_df.filter(bounds[0] <= bounds[1]).withColumn(
            tile_column, exploded_tiles
        )
    return boxes_df


def _tile_index(degrees: Column, axis: str, tile_degrees: float) -> Column:
    return floor(
        clamp(degrees, -_MAX_TILED_DEGREES[axis], _MAX_TILED_DEGREES[axis])
        / tile_degrees
    )
