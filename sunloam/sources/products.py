"""Gridded product definitions, and subsetting of their files by bounding box and time range."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column

from sunloam.functions.coordinates import Box
from sunloam.functions.dates import Period
from sunloam.functions.packing import SECONDS_PER_UNIT
from sunloam.sources.byte_ranges import RangeFile
from sunloam.sources.netcdf import RejectedFileError, Variable, read_variables
from sunloam.sources.schemas import LAND_VARIABLES

# Maps each packing parameter to the NetCDF attribute that stores it.
PACKING_ATTRIBUTES = {
    "scale_factor": "scale_factor",
    "add_offset": "add_offset",
    "fill_value": "_FillValue",
}

_TIME_UNITS_PATTERN = (
    r"\s*(\w+) since (\d{4})-(\d\d?)-(\d\d?)(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)(\.\d+)?)?)?)?"
    r"\s*(?:Z|UTC|GMT|[+-]\d\d?(?::?\d\d)?)?\s*"
)


@dataclass(frozen=True)
class Product:
    """The file pattern and layout of a gridded data product.

    ``pattern`` is a glob in which ``*`` matches anything but a slash. ``axes`` names the time,
    latitude and longitude variables, and ``variables`` maps output columns to NetCDF variables.
    """

    name: str
    pattern: str
    axes: tuple[str, str, str]
    variables: Mapping[str, str]

    def matches(self, path: Column) -> Column:
        return path_matches(self.pattern, path)


def pattern_to_regex(pattern: str) -> str:
    """Convert a product's glob pattern to a regular expression."""
    return "[^/]*".join(map(re.escape, pattern.split("*")))


def path_matches(pattern: str, path: Column) -> Column:
    """Return whether the entire path matches a product's glob pattern."""
    return path.rlike(rf"\A{pattern_to_regex(pattern)}\z")


def get_packing(variable: Variable) -> dict[str, float]:
    """Return the ``PACKING_ATTRIBUTES`` parameters for which the variable has a numeric value."""
    attrs = {
        field: variable.attributes.get(name, "")
        for field, name in PACKING_ATTRIBUTES.items()
    }
    return {
        field: float(values[0])
        for field, values in attrs.items()
        if isinstance(values, np.ndarray) and values.size
    }


LIGHT = Product("light", "PARmm2025*.nc", ("time", "lat", "lon"), {"par": "PAR"})
LAND = Product(
    "land",
    "ST/*.nc",
    ("valid_time", "latitude", "longitude"),
    {name: name for name in LAND_VARIABLES},
)


class Block(NamedTuple):
    """A contiguous index range on each axis of a file."""

    steps: range
    rows: range
    cols: range


class FileSplit(NamedTuple):
    """One of ``total`` equal splits of a file, identified by its zero-based ``number``."""

    number: int = 0
    total: int = 1


class GridFile:
    """A validated product file. Opening reads only the header and axes, and rejects invalid files.

    Each time value on the record dimension costs a separate request. For size estimates, set
    ``max_steps`` to subsample them: the file then exposes only every ``thinning``-th time step.
    """

    def __init__(
        self, file: RangeFile, product: Product, max_steps: float = math.inf
    ) -> None:
        variables = read_variables(file)
        _check_layout(variables, product)
        self.thinning = max(
            math.ceil(variables[product.axes[0]].shape[0] / max_steps), 1
        )
        for name in (product.axes[0], *set(product.variables.values())):
            variables[name] = variables[name].thinned(self.thinning)
        times, lats, lons = (
            variables[name].read(file).astype(float) for name in product.axes
        )
        units = variables[product.axes[0]].attributes.get("units")
        self.times = _decode_times(times, units)
        self.lats = lats
        self.lons = lons
        self._file = file
        self._measured = {
            column: variables[name] for column, name in product.variables.items()
        }

    def blocks(
        self,
        bbox: Box | None,
        period: Period,
        max_values: int,
        split: FileSplit = FileSplit(),
    ) -> Iterator[Block]:
        """Yield one split of the blocks that tile the bounding box and period, in file order."""
        axis_spans, max_length = [], max_values
        for indices in reversed(self._places(bbox, period)):
            axis_spans.insert(0, _group_consecutive(indices, max_length))
            max_length = max(max_length // max(len(indices), 1), 1)
        counts = list(map(len, axis_spans))
        start, stop = (
            math.prod(counts) * (split.number + offset) // split.total
            for offset in (0, 1)
        )
        for block_index in range(start, stop):
            yield Block(
                *(
                    spans[i]
                    for spans, i in zip(
                        axis_spans, np.unravel_index(block_index, counts)
                    )
                )
            )

    def selected_bytes(
        self, bbox: Box | None, period: Period, columns: Sequence[str]
    ) -> int:
        """Estimate the size of ``columns`` in the bounding box and period, before subsampling."""
        row_bytes = sum(self._measured[column].kind.itemsize for column in columns)
        return (
            self.thinning
            * math.prod(map(len, self._places(bbox, period)))
            * max(row_bytes, 1)
        )

    def coordinates(self, block: Block) -> list[np.ndarray]:
        """Return a block's times, latitudes and longitudes."""
        axes = self.times, self.lats, self.lons
        return [axis[span.start : span.stop] for axis, span in zip(axes, block)]

    def stored(self, column: str, block: Block) -> np.ndarray:
        """Read a block's packed values for one column, flattened in (time, lat, lon) order."""
        return self._measured[column].sliced(block).read(self._file).ravel()

    def packing(self, column: str) -> dict[str, float]:
        """Return the packing parameters of the column's variable."""
        return get_packing(self._measured[column])

    def _places(self, bbox: Box | None, period: Period) -> list[np.ndarray]:
        first = np.datetime64(period.first)
        last = np.datetime64(period.last)
        rows = np.arange(len(self.lats))
        cols = np.arange(len(self.lons))
        if bbox is not None:
            rows = rows[(self.lats >= bbox.lat_min) & (self.lats <= bbox.lat_max)]
            cols = cols[(self.lons >= bbox.lon_min) & (self.lons <= bbox.lon_max)]
        return [
            np.flatnonzero((self.times >= first) & (self.times <= last)),
            rows,
            cols,
        ]


def _group_consecutive(indices: np.ndarray, max_length: int) -> list[range]:
    """Group sorted indices into contiguous ranges of at most ``max_length``."""
    runs = (
        np.split(indices, np.flatnonzero(np.diff(indices) > 1) + 1)
        if len(indices)
        else []
    )
    spans = (range(run[0], run[-1] + 1) for run in runs)
    return [
        span[i : i + max_length]
        for span in spans
        for i in range(0, len(span), max_length)
    ]


def _check_layout(variables: Mapping[str, Variable], product: Product) -> None:
    required = (*product.axes, *product.variables.values())
    if missing := [name for name in required if name not in variables]:
        raise RejectedFileError("incomplete", f"it lacks {', '.join(missing)}")
    if any(variables[name].kind.kind not in "iuf" for name in required):
        raise RejectedFileError("unreadable", "it has text in place of numbers")
    var_dims = [
        list(zip(variables[name].dimensions, variables[name].shape))
        for name in required
    ]
    for name, axes in zip(required[3:], var_dims[3:]):
        if [[axis] for axis in axes] != var_dims[:3]:
            raise RejectedFileError(
                "unreadable", f"{name} doesn't lie on time, latitude and longitude"
            )


def _decode_times(offsets: np.ndarray, units: Any) -> np.ndarray:
    """Decode ``offsets`` in units of ``UNIT since DATE[ TIME]`` to timezone-naive timestamps."""
    if not len(offsets):
        return np.empty(0, "datetime64[us]")
    decode_error = RejectedFileError("unreadable", "its times can't be read")
    match = (
        re.fullmatch(_TIME_UNITS_PATTERN, units, re.ASCII)
        if isinstance(units, str)
        else None
    )
    if match is None or match[1] not in SECONDS_PER_UNIT:
        raise decode_error
    unit, *fields, fraction = match.groups("0")
    try:
        origin = datetime(*map(int, fields))
    except ValueError as error:
        raise decode_error from error
    with np.errstate(all="ignore"):
        seconds = offsets * SECONDS_PER_UNIT[unit] + float(fraction)
    min_seconds, max_seconds = (
        (bound - origin).total_seconds() for bound in (datetime.min, datetime.max)
    )
    if not np.all((seconds >= min_seconds) & (seconds < max_seconds)):
        raise decode_error
    return np.datetime64(origin, "us") + np.rint(seconds * 1e6).astype(
        "timedelta64[us]"
    )
