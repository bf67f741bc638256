"""Infer the schema of gridded files from their headers, and scan them with that schema.

Headers are read in parallel without sampling, so schema drift in a supplier's names or units is
detected even if it affects a single file. Axes are identified using the CF conventions.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunloam.functions.columns import quoted
from sunloam.functions.coordinates import Box
from sunloam.functions.dates import Period
from sunloam.operators.series import GRID_KEYS
from sunloam.sources.byte_ranges import RangeFile
from sunloam.sources.folder import Folder
from sunloam.sources.grid_files import GridFiles, to_file_rows, iter_rows_with_files
from sunloam.sources.netcdf import RejectedFileError, Variable, read_variables
from sunloam.sources.netcdf_source import scan_netcdf
from sunloam.sources.products import (
    PACKING_ATTRIBUTES,
    Product,
    get_packing,
    path_matches,
)
from sunloam.sources.schemas import SchemaError

AXIS_ROLES = ("time", "latitude", "longitude")
MEASUREMENT, OTHER = "measurement", "other"

# Maximum number of distinct declarations collected to the driver. Inference fails above this limit.
MAX_DECLARATIONS = 10_000

# Name and units patterns for each axis. A match on either identifies the axis.
_AXIS_PATTERNS = {
    "time": ("time|valid_time", r"\s*\w+ since .*"),
    "latitude": ("lat|latitude", "degrees?_?(north|n)"),
    "longitude": ("lon|longitude", "degrees?_?(east|e)"),
}

_DECLARATION_SCHEMA = (
    "path string, variable string, role string, stored_type string, dimensions array<string>,"
    " axes array<string>, units string, value_count long, stored_bytes long,"
    " scale_factor double, add_offset double, fill_value double"
)


def read_declared_variables(files: GridFiles) -> DataFrame:
    """Return one row per variable in each classic NetCDF file, skipping other or truncated files.

    ``role`` is one of ``AXIS_ROLES``, ``measurement`` for a numeric variable indexed by those three
    axes in that order, or ``other``. For measurements, ``axes`` lists the coordinate variables.
    """
    schema = StructType.fromDDL(_DECLARATION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_declarations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"path": row["path"], **declaration}
                for row, source in iter_rows_with_files([batch])
                for declaration in _iter_declarations(source)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return to_file_rows(files).mapInArrow(read_declarations, schema)


def build_inventory(files: GridFiles) -> DataFrame:
    """Aggregate file counts and data sizes by folder and distinct variable declaration.

    Multiple rows for a variable mean that its type, dimensions or units differ between files. A
    lower ``file_count`` than other variables in the folder means that it is missing from some files.
    """
    folder = regexp_extract("path", "(?s)(.*)/", 1).alias("folder")
    dimensions = array_join("dimensions", ",").alias("dimensions")
    group_keys = folder, "variable", "role", "stored_type", dimensions, "units"
    return (
        read_declared_variables(files)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("file_count"),
            F.sum("value_count").alias("value_count"),
            F.sum("stored_bytes").alias("stored_bytes"),
            count_distinct(struct(*PACKING_ATTRIBUTES)).alias("packing_count"),
            F.min("path").alias("first_path"),
        )
    )


def infer_product(
    files: GridFiles, pattern: str, variables: Sequence[str] = ()
) -> Product:
    """Infer a ``Product`` from the files matching ``pattern``.

    ``variables`` defaults to the sorted measurements common to all files, so that no file is
    rejected as incomplete. Files without measurements are ignored. Raises ``SchemaError`` if the
    files have different axis names or declare different units for a variable.
    """
    declarations_df = read_declared_variables(
        to_file_rows(files).where(path_matches(pattern, col("path")))
    )
    measurements_df = declarations_df.where(col("role") == MEASUREMENT)
    if variables:
        measurements_df = measurements_df.where(col("variable").isin(*variables))
    group_keys = "variable", "axes", "units"
    counts_df = measurements_df.groupingSets([group_keys, ()], *group_keys).agg(
        count_distinct("path").alias("files"), F.min("path").alias("path")
    )
    rows = counts_df.limit(MAX_DECLARATIONS + 2).collect()
    declarations = sorted(
        (row for row in rows if row.variable is not None), key=lambda row: row.path
    )
    if len(declarations) > MAX_DECLARATIONS:
        raise SchemaError(
            f"{pattern} has over {MAX_DECLARATIONS} kinds of variable; name some"
        )
    file_counts = Counter()
    for declaration in declarations:
        file_counts[declaration.variable] += declaration.files
    total_files = max((row.files for row in rows), default=0)
    selected = list(variables) or sorted(
        name for name in file_counts if file_counts[name] == total_files
    )
    if missing := [name for name in selected if name not in file_counts]:
        raise SchemaError(f"no file {pattern} has the measurement {', '.join(missing)}")
    if not selected:
        raise SchemaError(
            f"no measurement is common to the {total_files} gridded files {pattern}"
        )
    _require_consistent("axes", {tuple(row.axes): row.path for row in declarations})
    for name in selected:
        path_by_units = {
            row.units: row.path
            for row in declarations
            if row.variable == name and row.units
        }
        _require_consistent(f"units of {name}", path_by_units)
    return Product(
        pattern, pattern, tuple(declarations[0].axes), {name: name for name in selected}
    )


def open_grid(
    folder: Folder,
    pattern: str = "*.nc",
    variables: Sequence[str] = (),
    box: Box | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Read classic NetCDF files in long format: ``path``, ``time``, ``lat``, ``lon`` and variables.

    The schema comes from ``infer_product``. Only the byte ranges for ``box`` and ``period`` are read.
    """
    product = infer_product(folder, pattern, variables)
    reserved_names = {name.lower() for name in ("path", *GRID_KEYS, *product.axes)}
    name_counts = Counter([*reserved_names, *map(str.lower, product.variables)])
    if conflicts := [
        name for name in product.variables if name_counts[name.lower()] > 1
    ]:
        raise SchemaError(
            f"{', '.join(conflicts)} would clash as columns; rename them in a Product"
        )
    time, lat, lon = (col(quoted(axis)) for axis in product.axes)
    predicate = period.overlaps(time, time) & (
        lit(True) if box is None else box.holds(lat, lon)
    )
    return scan_netcdf(folder, product, predicate).toDF(
        "path", *GRID_KEYS, *product.variables
    )


def _require_consistent(label: str, path_by_value: Mapping[Any, str]) -> None:
    if len(path_by_value) > 1:
        first, second = (
            f"{value!r} in {path}" for value, path in list(path_by_value.items())[:2]
        )
        raise SchemaError(f"the files differ in their {label}: {first}, but {second}")


def _iter_declarations(source: RangeFile) -> Iterator[dict[str, Any]]:
    try:
        variables = read_variables(source)
    except RejectedFileError:
        return
    roles = {
        name: _infer_axis_role(name, variable) for name, variable in variables.items()
    }
    # If a dimension has several candidate axes, the one with the same name sorts last and is used.
    candidates = sorted(
        filter(roles.get, variables), key=lambda n: n in variables[n].dimensions
    )
    axis_by_dimension = {variables[name].dimensions[0]: name for name in candidates}
    for name, variable in variables.items():
        axes = [axis_by_dimension.get(dimension) for dimension in variable.dimensions]
        is_measurement = (
            variable.kind.kind != "S" and tuple(map(roles.get, axes)) == AXIS_ROLES
        )
        yield {
            "variable": name,
            "role": MEASUREMENT if is_measurement else roles[name] or OTHER,
            "stored_type": "char" if variable.kind.kind == "S" else variable.kind.name,
            "dimensions": variable.dimensions,
            "axes": axes if is_measurement else None,
            "units": _get_text_attribute(variable, "units") or None,
            "value_count": math.prod(variable.shape),
            "stored_bytes": math.prod(variable.shape) * variable.kind.itemsize,
            **get_packing(variable),
        }


def _infer_axis_role(name: str, variable: Variable) -> str | None:
    if len(variable.dimensions) != 1 or variable.kind.kind == "S":
        return None
    standard_name = _get_text_attribute(variable, "standard_name") or name
    name_and_units = (
        standard_name.lower(),
        _get_text_attribute(variable, "units").lower(),
    )
    matches = (
        role
        for role, patterns in _AXIS_PATTERNS.items()
        if any(map(re.fullmatch, patterns, name_and_units))
    )
    return next(matches, None)


def _get_text_attribute(variable: Variable, name: str) -> str:
    value = variable.attributes.get(name)
    return value.strip() if isinstance(value, str) else ""
