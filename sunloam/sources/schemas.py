"""Schemas of the input and feature tables, and DataFrame schema validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros

from sunloam.functions.stats import nan_to_null

# An ordered mapping of column name to Spark SQL type name.
Schema = Mapping[str, str]

LAND_VARIABLES = ("t2m", "stl1", "stl2", "swvl1", "swvl2")

# Columns in which NaN represents a missing value.
MEASUREMENTS = ("par", *LAND_VARIABLES)

# The member number is present only in ensemble data.
OPTIONAL_COLUMNS = ("number",)

_GRID_KEYS = {"time": "timestamp_ntz", "lat": "double", "lon": "double"}

LIGHT_GRID = {**_GRID_KEYS, "par": "double"}

LAND_GRID = {
    "valid_time": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    **dict.fromkeys(LAND_VARIABLES, "double"),
}

# The land grid plus the columns that identify a reading's version: ensemble member, arrival time.
LAND_DELIVERIES = {**LAND_GRID, "number": "bigint", "received_at": "timestamp_ntz"}

LIGHT_TILES = {
    "tile_id": "bigint",
    "received_at": "timestamp_ntz",
    "time_units": "string",
    "time_value": "bigint",
    "lats": "array<double>",
    "lons": "array<double>",
    "packing": "struct<scale_factor:double,add_offset:double,fill_value:int>",
    "packed": "array<int>",
}

FILES = {"path": "string", "content": "binary"}

CROP_TRIALS = {
    "trial_id": "bigint",
    "crop_id": "bigint",
    "lat": "double",
    "lon": "double",
    "observed_at": "timestamp_ntz",
    "score": "double",
}

PLANNING_AREAS = {
    "area_id": "bigint",
    **dict.fromkeys(("lat_min", "lat_max", "lon_min", "lon_max"), "double"),
}

AREA_CROPS = {"area_id": "bigint", "crop_id": "bigint"}

DLI_GRID = {**_GRID_KEYS, "DLI": "double"}

SOLAR_FEATURES = {
    **_GRID_KEYS,
    "DLI_value": "double",
    "Daylight_hours": "double",
    "DLI_gradient": "double",
    "Above_Annual_Mean": "bigint",
    "Is_Peak_Month": "bigint",
    "Suitable_Low": "bigint",
    "Suitable_Mid": "bigint",
    "Suitable_High": "bigint",
    "Optimal_hours": "double",
    "Mean_Annual_DLI": "double",
    "Annual_Amplitude": "double",
    "Radiation_Stability": "double",
    "Solar_Regime": "string",
}

CLIMATE_MONTHLY = {
    **_GRID_KEYS,
    "Temp": "double",
    "Temp_Gradient": "double",
    "Temp_Anomaly": "double",
    "Heat_Stress": "bigint",
    "Cold_Stress": "bigint",
    "Optimal_Temp_Flag": "bigint",
    "SoilTemp_L1": "double",
    "SoilTemp_L2": "double",
    "SWVL1": "double",
    "SWVL2": "double",
    "SWVL1_Gradient": "double",
    "SWVL2_Gradient": "double",
    "SWVL1_Anomaly": "double",
    "SWVL2_Anomaly": "double",
    "Vertical_Moisture_Gradient": "double",
    "Deep_Drought_Flag": "bigint",
    "Optimal_Deep_Moisture_Flag": "bigint",
    "Joint_Suitability_Flag": "bigint",
}

CLIMATE_CELL_STATS = {
    "GDD_Annual": "double",
    "Active_GDD_Months": "bigint",
    "SWVL2_Mean": "double",
    "SWVL2_CV": "double",
    "Deep_Drought_Persistence": "double",
    "Temp_STD": "double",
    "Temp_CV": "double",
    "Temp_Amplitude": "double",
    "SoilTemp_L1_STD": "double",
    "SoilTemp_L1_CV": "double",
    "SoilTemp_L2_STD": "double",
    "SoilTemp_L2_CV": "double",
}

CLIMATE_FEATURES = {**CLIMATE_MONTHLY, **CLIMATE_CELL_STATS}

MATRIX = {**SOLAR_FEATURES, **CLIMATE_FEATURES}

# Maps each target type to the source types that may be cast to it.
_CASTABLE_TYPES = {
    "double": {"float", "tinyint", "smallint", "int"},
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers and ``createDataFrame``."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select exactly the columns of ``schema``, or raise a ``SchemaError`` listing every mismatch.

    Names are matched case-insensitively, narrow numeric types are widened, NaN measurements become
    null, and missing optional columns are added as nulls.
    """
    return df.select(*conformed_columns(df, schema, table_name))


def conformed_columns(
    df: DataFrame, schema: Schema, table_name: str
) -> list[Column | str]:
    """Return the column expressions that ``conform_to_schema`` selects."""
    source_fields = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    columns, errors = [], []
    for name, target_type in schema.items():
        source_name, source_type = source_fields.get(name.lower(), (None, None))
        if source_name is None and name in OPTIONAL_COLUMNS:
            columns.append(lit(None).cast(target_type).alias(name))
        elif source_name is None:
            errors.append(f"column {name} is absent")
        elif source_type != target_type and source_type not in _CASTABLE_TYPES.get(
            target_type, ()
        ):
            errors.append(f"column {name} is {source_type}, not {target_type}")
        elif name in MEASUREMENTS:
            columns.append(
                nan_to_null(
                    _cast_if_needed(source_name, source_type, target_type)
                ).alias(name)
            )
        elif (source_name, source_type) != (name, target_type):
            columns.append(
                _cast_if_needed(source_name, source_type, target_type).alias(name)
            )
        else:
            columns.append(name)
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return columns


def _cast_if_needed(col_name: str, source_type: str, target_type: str) -> Column:
    if source_type == "timestamp":
        # A plain cast would use the session time zone, but grid timestamps are in UTC.
        since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(col_name)
        return expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    return (
        col(col_name) if source_type == target_type else col(col_name).cast(target_type)
    )
