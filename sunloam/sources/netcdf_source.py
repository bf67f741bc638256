"""The ``netcdf`` Spark data source, which reads a folder of classic files as a long-format table.

Small files are packed into shared partitions. Large files are split across several, each reading
only the byte ranges of its own blocks. Time, latitude and longitude predicates are pushed down:
data outside their bounds is never read, and a large file's task count depends on the bytes
selected. Files pruned by a predicate on ``path`` are not opened.
"""

import json
import math
import posixpath
import re
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from sunloam.functions.columns import quoted
from sunloam.functions.coordinates import UNBOUNDED_BBOX, Box
from sunloam.functions.dates import Period
from sunloam.sources.byte_ranges import FileOpener
from sunloam.sources.folder import Folder, child_uri
from sunloam.sources.netcdf import RejectedFileError
from sunloam.sources.products import (
    Block,
    GridFile,
    Product,
    FileSplit,
    pattern_to_regex,
)

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

# Decoded rows are about eight times the size of packed values, so partitions are kept small.
MAX_PARTITION_BYTES = 1 << 25

# Estimated cost of opening a file, expressed as the equivalent number of bytes decoded.
_OPEN_COST_BYTES = 1 << 16

_BATCH_ROWS = 1 << 18

# Partition planning inspects this many large files concurrently, sampling this many time steps
# from each.
_PLANNING_THREADS = 32
_SAMPLED_STEPS = 32

# Spark fails if two threads register the same data source concurrently.
_REGISTRATION_LOCK = threading.Lock()

_LOWER_BOUND_FILTERS = (
    datasource.EqualTo,
    datasource.GreaterThan,
    datasource.GreaterThanOrEqual,
)
_UPPER_BOUND_FILTERS = (
    datasource.EqualTo,
    datasource.LessThan,
    datasource.LessThanOrEqual,
)

_PATH_PREDICATES = {
    datasource.EqualTo: str.__eq__,
    datasource.In: lambda path, paths: path in paths,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: str.__contains__,
}


def scan_netcdf(
    folder: Folder,
    product: Product,
    where: Column | None = None,
    columns: Sequence[str] | None = None,
    max_partition_bytes: int = MAX_PARTITION_BYTES,
) -> DataFrame:
    """Read ``path``, the axes and ``columns`` from a product's valid files, filtered by ``where``.

    Only ``where`` is pushed down. Spark reuses the filters last pushed into a Python data source
    for every query on the same DataFrame, so pushing down later filters could drop rows from
    another query.
    """
    spark = folder.spark
    spark.conf.set(PUSHDOWN_SETTING, True)
    with _REGISTRATION_LOCK:
        spark.dataSource.register(NetCDFSource)
    df = spark.read.load(
        format=NetCDFSource.name(),
        folder=folder.uri,
        product=json.dumps(asdict(product)),
        columns=json.dumps(list(product.variables if columns is None else columns)),
        max_partition_bytes=max_partition_bytes,
        min_partitions=spark.sparkContext.defaultParallelism,
        filters_are_fixed=True,
    )
    # Pushdown barrier: Spark doesn't push later filters past a nondeterministic predicate.
    return (df if where is None else df.filter(where)).filter(spark_partition_id() >= 0)


class NetCDFSource(datasource.DataSource):
    """The data source that ``scan_netcdf`` configures and loads.

    Pushed filters are used only if ``filters_are_fixed`` guarantees that they never change.
    """

    @classmethod
    def name(cls) -> str:
        return "netcdf"

    def schema(self) -> str:
        time_col, *numeric_cols = *_product(self.options).axes, *json.loads(
            self.options["columns"]
        )
        numeric_ddl = ", ".join(f"{quoted(name)} double" for name in numeric_cols)
        return f"path string, {quoted(time_col)} timestamp_ntz, {numeric_ddl}"

    def reader(self, schema: StructType) -> "NetCDFReader":
        return NetCDFReader(self.options)


@dataclass
class NetCDFPartition(datasource.InputPartition):
    """The input of one task, as pairs of relative file path and file split."""

    shares: list[tuple[str, FileSplit]]


class NetCDFReader(datasource.DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._folder = options["folder"]
        self._product = _product(options)
        self._columns = json.loads(options["columns"])
        self._max_bytes = int(options["max_partition_bytes"])
        self._min_partitions = int(options["min_partitions"])
        self._heeds_filters = options.get("filters_are_fixed") == "true"
        self._lows = dict(zip(self._product.axes, (datetime.min, -math.inf, -math.inf)))
        self._highs = dict(zip(self._product.axes, (datetime.max, math.inf, math.inf)))
        self._path_filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Collect path filters and inclusive axis bounds. Spark still applies every filter."""
        for predicate in filters if self._heeds_filters else ():
            column = getattr(predicate, "attribute", ("",))[0]
            if column == "path" and type(predicate) in _PATH_PREDICATES:
                self._path_filters.append(predicate)
            if column not in self._lows or not hasattr(predicate, "value"):
                continue
            values = (
                predicate.value
                if isinstance(predicate, datasource.In)
                else [predicate.value]
            )
            # Neither null nor NaN (which Spark sorts above all numbers) gives a usable bound.
            if not values or any(value is None or value != value for value in values):
                continue
            if isinstance(predicate, (*_LOWER_BOUND_FILTERS, datasource.In)):
                self._lows[column] = max(self._lows[column], min(values))
            if isinstance(predicate, (*_UPPER_BOUND_FILTERS, datasource.In)):
                self._highs[column] = min(self._highs[column], max(values))
        return filters

    def partitions(self) -> list[NetCDFPartition]:
        if any(self._lows[axis] > self._highs[axis] for axis in self._lows):
            return [NetCDFPartition([])]
        opener = FileOpener()
        sizes = self._file_sizes(opener)
        large_paths = [path for path, size in sizes.items() if size > self._max_bytes]
        with ThreadPoolExecutor(_PLANNING_THREADS) as pool:
            sizes |= zip(
                large_paths,
                pool.map(lambda path: self._selected_bytes(opener, path), large_paths),
            )
        bytes_per_core = (
            sum(size + _OPEN_COST_BYTES for size in sizes.values())
            // self._min_partitions
        )
        target_bytes = min(self._max_bytes, max(bytes_per_core, _OPEN_COST_BYTES))
        partitions = [NetCDFPartition([])]
        current_bytes = 0
        for path, size in sorted(sizes.items()):
            num_splits = math.ceil(size / target_bytes)
            for split_index in range(num_splits):
                if current_bytes and current_bytes + size / num_splits > target_bytes:
                    partitions.append(NetCDFPartition([]))
                    current_bytes = 0
                partitions[-1].shares.append((path, FileSplit(split_index, num_splits)))
                current_bytes += size / num_splits + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: NetCDFPartition) -> Iterator[pa.RecordBatch]:
        opener = FileOpener()
        for path, split in partition.shares:
            if file := self._open(opener, path):
                for block in file.blocks(*self._selection(), _BATCH_ROWS, split):
                    yield self._rows(path, file, block)

    def _selection(self) -> tuple[Box | None, Period]:
        times, lats, lons = (
            (self._lows[axis], self._highs[axis]) for axis in self._product.axes
        )
        bbox = Box(*lats, *lons)
        return None if bbox == UNBOUNDED_BBOX else bbox, Period(*times)

    def _open(
        self, opener: FileOpener, path: str, max_steps: float = math.inf
    ) -> GridFile | None:
        try:
            return GridFile(
                opener.open(child_uri(self._folder, path)), self._product, max_steps
            )
        except RejectedFileError:
            return None

    def _selected_bytes(self, opener: FileOpener, path: str) -> int:
        """Estimate the bytes to read. This only sets the split count, which is at least one."""
        file = self._open(opener, path, _SAMPLED_STEPS)
        return max(
            file.selected_bytes(*self._selection(), self._columns) if file else 0, 1
        )

    def _file_sizes(self, opener: FileOpener) -> dict[str, int]:
        """Return the product's file sizes by path, skipping hidden files as Spark does."""
        filesystem, root = opener.locate(self._folder)
        root, subdir = root.rstrip("/"), posixpath.dirname(
            self._product.pattern.split("*")[0]
        )
        recursive = "/" in self._product.pattern[len(subdir) + 1 :]
        listing = filesystem.get_file_info(
            FileSelector(f"{root}/{subdir}", True, recursive)
        )
        sizes = {
            info.path[len(root) :].lstrip("/"): info.size
            for info in listing
            if info.is_file
        }
        pattern = re.compile(pattern_to_regex(self._product.pattern))
        return {
            path: size
            for path, size in sizes.items()
            if pattern.fullmatch(path) and not re.search("(^|/)[_.]", path)
            if all(_PATH_PREDICATES[type(f)](path, f.value) for f in self._path_filters)
        }

    def _rows(self, path: str, file: GridFile, block: Block) -> pa.RecordBatch:
        coords = [
            axis.ravel()
            for axis in np.meshgrid(*file.coordinates(block), indexing="ij")
        ]
        values = [
            _unpack_values(file.stored(col, block), **file.packing(col))
            for col in self._columns
        ]
        names = ["path", *self._product.axes, *self._columns]
        return pa.record_batch(
            [pa.repeat(path, len(coords[0])), *coords, *values], names
        )


def _product(options: Mapping[str, str]) -> Product:
    return Product(**json.loads(options["product"]))


def _unpack_values(
    packed: np.ndarray,
    scale_factor: float = 1.0,
    add_offset: float = 0.0,
    fill_value: float = math.nan,
) -> pa.Array:
    packed_floats = packed.astype(float)
    with np.errstate(all="ignore"):
        values = packed_floats * scale_factor + add_offset
    return pa.array(values, mask=(packed_floats == fill_value) | np.isnan(values))
