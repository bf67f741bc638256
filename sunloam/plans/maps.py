"""Spatial operations on light maps: gap filling and zoning by solar regime."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from sunloam.operators.gaps import fill_from_neighbours
from sunloam.operators.regions import label_connected_regions
from sunloam.operators.series import GRID_KEYS

# Cells further than this from any observation stay null instead of being imputed.
MAX_FILL_DISTANCE = 8


def filled_light(
    daily_light: DataFrame, max_distance: int = MAX_FILL_DISTANCE
) -> DataFrame:
    """Fill gaps in the DLI maps from the edges inward, recording the iteration in ``fill_round``."""
    dli_maps = daily_light.select(*GRID_KEYS, "DLI", "row", "col")
    return fill_from_neighbours(dli_maps, "DLI", max_distance, "fill_round").drop(
        "row", "col"
    )


def regime_zones(map_layers: DataFrame) -> DataFrame:
    """Return the cell count and mean DLI of each contiguous zone with the same solar regime."""
    cells = map_layers.select("lat", "lon", "row", "col", "regime", "mean_dli")
    return (
        label_connected_regions(cells, layer="regime")
        .withColumnsRenamed({"region_lat": "zone_lat", "region_lon": "zone_lon"})
        .groupBy("zone_lat", "zone_lon", "regime")
        .agg(count("*").alias("cell_count"), avg("mean_dli").alias("mean_dli"))
    )
