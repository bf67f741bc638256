"""Unpack tiles: rectangular grid regions at one timestamp, stored in latitude-major order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    when,
)

from sunloam.functions.columns import alias_columns
from sunloam.functions.packing import decode_time, unpack

# The time units of a light tile must match this format exactly.
_TILE_TIME_UNITS_PATTERN = (
    r"\A[a-z]+ since [0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def flatten(
    tiles: DataFrame,
    keep_columns: Sequence[str],
    variables: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Explode tiles to one row per pixel: ``keep_columns``, ``lat``, ``lon`` and unpacked variables.

    Tiles have the axes ``lats`` and ``lons``. ``variables`` maps each output column to the columns
    holding its packed values and its packing parameters. Tiles are exploded by latitude first and
    then by longitude, which avoids copying the full array to every pixel row.
    """
    width = size("lons")
    line_slices = [
        F.slice(packed_col, col("line") * width + 1, width).alias(name)
        for name, (packed_col, _) in variables.items()
    ]
    packing_cols = [packing for _, packing in variables.values()]
    values = {
        name: unpack(col(name), col(packing))
        for name, packing in zip(variables, packing_cols)
    }
    return (
        tiles.select("*", posexplode("lats").alias("line", "lat"))
        .select(*keep_columns, "lat", *packing_cols, "lons", *line_slices)
        .select("*", posexplode("lons").alias("pixel", "lon"))
        .withColumns({name: get(name, "pixel") for name in variables})
        .select(*keep_columns, "lat", "lon", *alias_columns(values))
    )


def _decode_tile_time() -> Column:
    units = col("time_units")
    return decode_time(
        when(units.rlike(_TILE_TIME_UNITS_PATTERN), units), col("time_value")
    )


def _with_rejection_reason(light_tiles: DataFrame) -> DataFrame:
    pixel_count = array_size("lats").cast("long") * array_size("lons")
    reason = (
        when(isnull("time"), "the time can't be read")
        .when(pixel_count.isNull() | isnull("packed"), "a list is null")
        .when(
            array_size("packed") != pixel_count,
            "the number of values doesn't fit the axes",
        )
    )
    return light_tiles.withColumn("time", _decode_tile_time()).withColumn(
        "reason", reason
    )


def unpack_tile_pixels(light_tiles: DataFrame) -> DataFrame:
    """Return the pixels of valid light tiles. Re-sent tiles are deduplicated before unpacking."""
    valid_df = _with_rejection_reason(light_tiles.dropDuplicates(["tile_id"])).filter(
        isnull("reason")
    )
    return flatten(
        valid_df, ["tile_id", "received_at", "time"], {"par": ("packed", "packing")}
    )


def get_rejected_tiles(light_tiles: DataFrame) -> DataFrame:
    """Return the ID and rejection reason of each light tile that fails validation."""
    rejected_df = _with_rejection_reason(light_tiles).filter(isnotnull("reason"))
    return rejected_df.select("tile_id", "reason").distinct()
