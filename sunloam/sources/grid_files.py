"""Validate gridded files and read them into long-format tables.

Files come either from a folder, where tasks read only the byte ranges they need, or from a table's
``content`` column. Python parses headers and splits the packed arrays into blocks of bounded size.
Spark explodes the blocks into rows and unpacks their values, using the same code as for light tiles.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, fields
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunloam.functions.coordinates import Box
from sunloam.functions.dates import Period
from sunloam.runtime import get_parallelism
from sunloam.sources.byte_ranges import FileOpener, RangeFile
from sunloam.sources.folder import Folder
from sunloam.sources.netcdf import RejectedFileError
from sunloam.sources.products import PACKING_ATTRIBUTES, GridFile, Product, FileSplit
from sunloam.sources.tiles import flatten

# A folder that supports range reads, or a DataFrame with one row per file.
GridFiles = Folder | DataFrame

# Maximum number of values per variable in a block, and the approximate limit per Arrow batch.
VALUES_PER_BLOCK = 2**16

# Target split size for files that support range reads.
SHARE_BYTES = 1 << 25

BOUND_COLUMNS = tuple(field.name for field in fields(Box))
AXIS_LENGTH_COLUMNS = ("time_count", "lat_count", "lon_count")

_FILE_STATUS_SCHEMA = "path string, status string, reason string"
_BLOCK_SCHEMA = (
    "box_id long, times array<timestamp_ntz>, lats array<double>, lons array<double>,"
    " block_size long"
)

# Values are serialised as the first of these types that holds them losslessly, which keeps blocks
# as compact as the source files.
_STORED_TYPES = {"short": np.int16, "float": np.float32, "double": np.float64}


def to_file_rows(files: GridFiles) -> DataFrame:
    """Return one row per file, with ``path`` and either ``uri`` and ``length`` or ``content``."""
    files_df = files.all_files() if isinstance(files, Folder) else files
    return files_df.select(
        "path", *(("uri", "length") if "uri" in files_df.columns else ("content",))
    )


def inspect_files(files: GridFiles, products: Sequence[Product]) -> DataFrame:
    """Validate each file and return its ``product``, ``status`` and any rejection ``reason``.

    The status is ``ok``, ``ignored``, ``unsupported``, ``unreadable`` or ``incomplete``. Valid
    files also get ``AXIS_LENGTH_COLUMNS``, ``BOUND_COLUMNS``, ``time_min`` and ``time_max``. Only
    headers and axes are read, and invalid files don't fail the query.
    """
    products_by_name = {product.name: product for product in products}
    schema = StructType.fromDDL(
        ", ".join(
            [
                f"product string, {_FILE_STATUS_SCHEMA}, time_min timestamp_ntz, time_max timestamp_ntz",
                *(f"{name} long" for name in AXIS_LENGTH_COLUMNS),
                *(f"{name} double" for name in BOUND_COLUMNS),
            ]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, source in iter_rows_with_files([batch]):
                file_status, file = _try_open_grid_file(
                    source, products_by_name[row["product"]]
                )
                rows.append(row | file_status | (_get_extent(file) if file else {}))
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = to_file_rows(files)
    product = coalesce(*(when(p.matches(col("path")), p.name) for p in products))
    matched_df = files_df.where(product.isNotNull()).withColumn("product", product)
    ignored_df = files_df.where(product.isNull()).select(
        "path", lit("ignored").alias("status")
    )
    status_df = matched_df.mapInArrow(inspect_batches, schema).unionByName(
        ignored_df, allowMissingColumns=True
    )
    extent_columns = *AXIS_LENGTH_COLUMNS, *BOUND_COLUMNS, "time_min", "time_max"
    return status_df.select("path", "product", "status", "reason", *extent_columns)


def read_packed_blocks(
    files: DataFrame,
    product: Product,
    box: Box | None = None,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Read the product's valid files as blocks of packed values, with a row for each rejected file.

    Spark can't push filters down into Python, so ``box`` is applied here, before values are copied.
    """
    files_df = to_file_rows(files).where(product.matches(col("path")))
    if "uri" in files_df.columns:
        num_splits = greatest(ceil(col("length") / SHARE_BYTES), lit(1))
        split_index = explode(sequence(lit(0), num_splits - 1))
        files_df = files_df.withColumns(
            {"share": split_index, "shares": num_splits}
        ).repartition(get_parallelism(files_df))
    bounds = (
        {name: lit(float(value)) for name, value in asdict(box).items()} if box else {}
    )
    requests = files_df.withColumns({"box_id": lit(0), **bounds})
    return requested_blocks(
        requests, product, list(product.variables), Period(), block_values
    )


def requested_blocks(
    requests: DataFrame,
    product: Product,
    columns: Sequence[str],
    period: Period,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Read blocks of ``columns`` for each request from the file at its ``path``.

    A request has a ``box_id`` and, optionally, ``BOUND_COLUMNS`` and a split index and count
    (``share`` and ``shares``). Only the first of a file's consecutive rows needs its ``uri`` or
    ``content``, so many boxes can be read from one copy of the content. If that row's ``box_id`` is
    null, it only opens the file and yields no blocks.
    """
    packing_ddl = (
        f"struct<{', '.join(f'{field} double' for field in PACKING_ATTRIBUTES)}>"
    )
    storage_ddl = f"struct<{', '.join(f'{type_name}s array<{type_name}>' for type_name in _STORED_TYPES)}>"
    value_fields = (
        f"{name} {storage_ddl}, {name}_packing {packing_ddl}" for name in columns
    )
    schema = StructType.fromDDL(
        ", ".join([_FILE_STATUS_SCHEMA, _BLOCK_SCHEMA, *value_fields])
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_blocks(
        file: GridFile, request: dict[str, Any]
    ) -> Iterator[dict[str, Any]]:
        box = (
            Box(*map(request.get, BOUND_COLUMNS))
            if BOUND_COLUMNS[0] in request
            else None
        )
        split = FileSplit(request.get("share", 0), request.get("shares", 1))
        for block in file.blocks(box, period, block_values, split):
            row = dict(zip(("times", "lats", "lons"), file.coordinates(block)))
            for name in columns:
                row[name] = _to_storage_arrays(file.stored(name, block))
                row[f"{name}_packing"] = file.packing(name)
            yield row | {
                "box_id": request["box_id"],
                "block_size": math.prod(map(len, block)),
            }

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_values = [], 0
        for request, source in iter_rows_with_files(batches):
            if source is not None:
                file_status, file = _try_open_grid_file(source, product)
            if request["box_id"] is None:
                continue
            for block in iter_blocks(file, request) if file else [{}]:
                rows.append({"path": request["path"], **file_status, **block})
                buffered_values += block.get("block_size", 1)
                if buffered_values >= block_values:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_values = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return requests.mapInArrow(read_blocks, schema)


def get_rejected_files(status_df: DataFrame) -> DataFrame:
    """Return the rejected files from the output of ``inspect_files`` or ``read_packed_blocks``."""
    return status_df.where(isnotnull("reason")).select("path", "status", "reason")


def explode_blocks(
    blocks: DataFrame, product: Product, keep_columns: Sequence[str] = ("path",)
) -> DataFrame:
    """Return one row per block, time and pixel, with ``keep_columns``, the axes and the variables."""
    pixel_count = size("lats") * size("lons")
    columns = [name for name in product.variables if name in blocks.columns]

    def slice_time_step(name: str) -> Column:
        start = col("step") * pixel_count + 1
        slices = (
            F.slice(f"{name}.{type_name}s", start, pixel_count)
            for type_name in _STORED_TYPES
        )
        return coalesce(*(values.cast("array<double>") for values in slices))

    tiles_df = (
        blocks.where(col("status") == "ok")
        .select("*", posexplode("times").alias("step", "time"))
        .withColumns({name: slice_time_step(name) for name in columns})
    )
    packed_columns = {name: (name, f"{name}_packing") for name in columns}
    return flatten(tiles_df, [*keep_columns, "time"], packed_columns).toDF(
        *keep_columns, *product.axes, *columns
    )


def iter_rows_with_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, Any], RangeFile | None]]:
    """Yield each row with its opened file, or with ``None`` if it reuses the previous row's file."""
    opener, previous_path = FileOpener(), None
    for batch in batches:
        has_content = "content" in batch.column_names
        rows = (batch.drop_columns("content") if has_content else batch).to_pylist()
        for index, row in enumerate(rows):
            content = batch["content"][index].as_buffer() if has_content else None
            if row["path"] == previous_path and content is None:
                yield row, None
            else:
                yield row, (
                    RangeFile.of(content) if has_content else opener.open(row["uri"])
                )
            previous_path = row["path"]


def _try_open_grid_file(
    source: RangeFile, product: Product
) -> tuple[dict[str, str], GridFile | None]:
    try:
        return {"status": "ok"}, GridFile(source, product)
    except RejectedFileError as error:
        return {"status": error.status, "reason": error.reason}, None


def _get_extent(file: GridFile) -> dict[str, Any]:
    extent = {}
    for name, axis in (("time", file.times), ("lat", file.lats), ("lon", file.lons)):
        valid_values = axis[~np.isnan(axis)]
        extent[f"{name}_count"] = len(axis)
        if len(valid_values):
            extent |= {
                f"{name}_min": valid_values.min().item(),
                f"{name}_max": valid_values.max().item(),
            }
    return extent


def _to_storage_arrays(values: np.ndarray) -> dict[str, np.ndarray]:
    type_name = next(
        name
        for name, dtype in _STORED_TYPES.items()
        if np.can_cast(values.dtype, dtype)
    )
    return {f"{type_name}s": values.astype(_STORED_TYPES[type_name])}
