"""Parse NetCDF classic headers and read slices of variables by byte range.

A classic file (version 1 or 2) is a header followed by raw arrays. The header alone is enough to
locate the bytes of any variable slice and to detect a truncated file.
"""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

import numpy as np

from sunloam.sources.byte_ranges import RangeFile

_HDF5_MAGIC = b"\x89HDF"

# From the classic format specification: the data offset width for each magic number, the tags of
# the three header lists, and the data type codes (starting at 1).
_OFFSET_WIDTHS = {b"CDF\x01": 4, b"CDF\x02": 8}
_DIMENSIONS, _VARIABLES, _ATTRIBUTES = 10, 11, 12
_TYPES = dict(
    enumerate(map(np.dtype, ("i1", "S1", ">i2", ">i4", ">f4", ">f8")), start=1)
)
_STREAMING_RECORD_COUNT = 2**32 - 1

_HEADER_STEP_BYTES = 1 << 12
_MAX_REQUEST_BYTES = 1 << 23


class RejectedFileError(Exception):
    """A file can't be ingested. ``status`` is the error category and ``reason`` gives details."""

    def __init__(self, status: str, reason: str) -> None:
        super().__init__(status, reason)
        self.status, self.reason = status, reason


class Variable(NamedTuple):
    """The on-disk layout of an array. The ``begin`` offset and ``strides`` are in bytes."""

    dimensions: tuple[str, ...]
    attributes: dict[str, Any]
    kind: np.dtype
    begin: int
    shape: tuple[int, ...]
    strides: tuple[int, ...]

    def extent(self, first_axis: int = 0) -> int:
        """Return the number of bytes spanned by the axes from ``first_axis`` onward."""
        axes = zip(self.shape[first_axis:], self.strides[first_axis:])
        return (
            sum((length - 1) * stride for length, stride in axes) + self.kind.itemsize
        )

    def sliced(self, spans: Sequence[range]) -> "Variable":
        """Return the slice selected by one index range per axis."""
        offset = sum(span.start * stride for span, stride in zip(spans, self.strides))
        return self._replace(begin=self.begin + offset, shape=tuple(map(len, spans)))

    def thinned(self, step: int) -> "Variable":
        """Return a view of every ``step``-th index along the first axis."""
        shape = math.ceil(self.shape[0] / step), *self.shape[1:]
        return self._replace(
            shape=shape, strides=(self.strides[0] * step, *self.strides[1:])
        )

    def read(self, file: RangeFile) -> np.ndarray:
        """Read the raw values, splitting the request to skip large gaps between them."""
        if not all(self.shape):
            return np.empty(self.shape, self.kind)
        split_axes = [axis for axis, length in enumerate(self.shape) if length > 1]
        gap = max(
            (self.strides[axis] - self.extent(axis + 1) for axis in split_axes),
            default=0,
        )
        if gap <= file.max_gap and self.extent() <= _MAX_REQUEST_BYTES:
            data = file.read(self.begin, self.extent())
            return np.ndarray(self.shape, self.kind, data, strides=self.strides)
        axis = split_axes[0]
        spans = [range(length) for length in self.shape]
        midpoint = self.shape[axis] // 2
        halves = (
            self.sliced([*spans[:axis], half, *spans[axis + 1 :]]).read(file)
            for half in (spans[axis][:midpoint], spans[axis][midpoint:])
        )
        return np.concatenate(list(halves), axis)


def read_variables(file: RangeFile) -> dict[str, Variable]:
    """Return the file's variables by name, reading only the header."""
    magic = file.read(0, 4)
    if magic == _HDF5_MAGIC:
        raise RejectedFileError("unsupported", "an HDF5-based file")
    if magic not in _OFFSET_WIDTHS:
        raise RejectedFileError("unreadable", "not a NetCDF classic file")
    header = _HeaderReader(file)
    offset_width = _OFFSET_WIDTHS[magic]
    num_records = header.number()
    dimensions = {
        index: (header.name(), header.number()) for index in header.entries(_DIMENSIONS)
    }
    header.attributes()
    variables = dict(
        header.variable(dimensions, offset_width) for _ in header.entries(_VARIABLES)
    )
    variables |= _resolve_record_layout(variables, num_records, file.size)
    if any(
        all(var.shape) and var.begin + var.extent() > file.size
        for var in variables.values()
    ):
        raise RejectedFileError("unreadable", "too short for the data that it declares")
    return variables


def _resolve_record_layout(
    variables: dict[str, Variable], num_records: int, file_size: int
) -> dict[str, Variable]:
    """Resolve the shape and strides of record variables, whose first dimension is declared as 0."""
    record_vars = {
        name: var for name, var in variables.items() if var.shape[:1] == (0,)
    }
    # A record holds one slab per record variable, padded to four bytes unless there is only one.
    slab_sizes = [var.strides[0] for var in record_vars.values()]
    record_size = (
        slab_sizes[0]
        if len(slab_sizes) == 1
        else sum(size + -size % 4 for size in slab_sizes)
    )
    if num_records == _STREAMING_RECORD_COUNT and record_size:
        num_records = (
            max(file_size - min(var.begin for var in record_vars.values()), 0)
            // record_size
        )
    return {
        name: var._replace(
            shape=(num_records, *var.shape[1:]), strides=(record_size, *var.strides[1:])
        )
        for name, var in record_vars.items()
    }


class _HeaderReader:
    """A buffered, sequential reader for a NetCDF classic header."""

    def __init__(self, file: RangeFile) -> None:
        self._file = file
        self._fetched = b""
        self._position = 4

    def take(self, size: int) -> bytes:
        start = self._position
        buffered_bytes = len(self._fetched)
        self._position += size + -size % 4
        if self._position > self._file.size:
            raise RejectedFileError("unreadable", "too short for its header")
        if self._position > buffered_bytes:
            self._fetched += self._file.read(
                buffered_bytes, max(self._position, _HEADER_STEP_BYTES)
            )
        return self._fetched[start : start + size]

    def number(self, width: int = 4) -> int:
        return int.from_bytes(self.take(width), "big")

    def name(self) -> str:
        return str(self.take(self.number()), "utf-8", "replace")

    def choice(self, lookup: dict[int, Any]) -> Any:
        key = self.number()
        if key not in lookup:
            raise RejectedFileError("unreadable", "a damaged header")
        return lookup[key]

    def entries(self, expected_tag: int) -> range:
        tag, count = self.number(), self.number()
        if tag != expected_tag and (tag, count) != (0, 0):
            raise RejectedFileError("unreadable", "a damaged header")
        return range(count)

    def attributes(self) -> dict[str, Any]:
        attributes = {}
        for _ in self.entries(_ATTRIBUTES):
            name, dtype = self.name(), self.choice(_TYPES)
            data = self.take(self.number() * dtype.itemsize)
            if dtype.kind == "S":
                attributes[name] = str(data, "utf-8", "replace").rstrip("\0")
            else:
                attributes[name] = np.frombuffer(data, dtype)
        return attributes

    def variable(
        self, dimensions: dict[int, Any], offset_width: int
    ) -> tuple[str, Variable]:
        name = self.name()
        axes = [self.choice(dimensions) for _ in range(self.number())]
        attributes = self.attributes()
        dtype = self.choice(_TYPES)
        _padded_size = self.number()
        dim_names = tuple(axis for axis, _ in axes)
        shape = tuple(length for _, length in axes)
        strides = tuple(
            dtype.itemsize * math.prod(shape[i + 1 :]) for i in range(len(shape))
        )
        return name, Variable(
            dim_names, attributes, dtype, self.number(offset_width), shape, strides
        )
