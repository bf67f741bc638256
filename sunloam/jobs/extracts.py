"""Extract each planning area's slice of the gridded files, clustered for efficient lookup by area.

File extents are read from the headers and spatially joined with the areas. Tasks then read only
the byte ranges where a file and an area intersect.
"""

import math
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from sunloam.functions.columns import alias_columns
from sunloam.functions.dates import Period, month_start
from sunloam.operators.boxes import join_overlapping_boxes
from sunloam.operators.lookup import salted_join
from sunloam.operators.series import CELL_KEYS, GRID_KEYS
from sunloam.runtime import checkpoint, get_parallelism, run_concurrently
from sunloam.sources import grid_files
from sunloam.sources.folder import Folder
from sunloam.sources.grid_files import AXIS_LENGTH_COLUMNS, BOUND_COLUMNS, GridFiles
from sunloam.sources.products import LAND, LIGHT, Product
from sunloam.sources.schemas import MEASUREMENTS
from sunloam.sources.tables import read_table, write_clustered, write_table

EXTRACTS_DIR = "area_extracts"
REJECTED_FILES_TABLE = "rejected_grid_files"

# Slices with more rows than this are read in multiple splits ("shares"), about eight per task.
ROWS_PER_SHARE = 1 << 19
ROWS_PER_TASK = 1 << 22

# Use small row groups because most areas are small.
ROWS_PER_ROW_GROUP = 1 << 14

# Files with the same extent all match the same areas, so the join fans out. Keep tasks small.
_FILES_PER_TASK = 1000

_EXTRACT_KEYS = ("area_id", "path", *GRID_KEYS)


def write_extracts(
    files: GridFiles,
    areas: DataFrame,
    output: str,
    period: Period = Period(),
    variables: Collection[str] = MEASUREMENTS,
    products: Sequence[Product] = (LIGHT, LAND),
) -> list[DataFrame]:
    """Write and return one extract table for each product that has any of the ``variables``.

    Each table has ``area_id``, ``path``, ``time``, ``lat``, ``lon`` and its selected variables. A
    row is emitted for every area that contains it; areas with null or inverted bounds match no
    rows. Rejected files for these products are written to a separate table with the reason.
    """
    known_variables = [name for product in products for name in product.variables]
    if not variables or not set(variables) <= set(known_variables):
        raise ValueError(
            f"choose one or more of the variables {', '.join(known_variables)}"
        )
    products = [
        product for product in products if set(product.variables) & set(variables)
    ]
    inspected_files = checkpoint(grid_files.inspect_files(files, products))
    slices, _ = run_concurrently(
        areas.sparkSession,
        lambda: checkpoint(plan_slice_requests(inspected_files, areas, period)),
        lambda: write_table(
            grid_files.get_rejected_files(inspected_files),
            f"{output}/{REJECTED_FILES_TABLE}",
        ),
    )

    def write_product(product: Product) -> DataFrame:
        columns = [name for name in product.variables if name in variables]
        product_slices = slices.filter(col("product") == product.name)
        blocks = _read_blocks_by_area(files, product_slices, product, columns, period)
        extract_df = grid_files.explode_blocks(
            blocks, product, ["box_id", "path"]
        ).toDF(*_EXTRACT_KEYS, *columns)
        path = f"{output}/{EXTRACTS_DIR}/{product.name}"
        return write_clustered(
            extract_df, path, first_by=["area_id"], group_rows=ROWS_PER_ROW_GROUP
        )

    return run_concurrently(
        areas.sparkSession, *(partial(write_product, product) for product in products)
    )


def read_extract(
    spark: SparkSession, output: str, product: Product, area_id: int
) -> DataFrame:
    """Read the extract for one area. Predicate pushdown skips the row groups of other areas."""
    extract_df = read_table(spark, f"{output}/{EXTRACTS_DIR}/{product.name}")
    return extract_df.filter(col("area_id") == area_id)


def plan_slice_requests(
    inspected_files: DataFrame, areas: DataFrame, period: Period
) -> DataFrame:
    """Return one read request per valid file in the period, overlapping area and slice split.

    ``rows`` is the request's estimated row count. Most files share a few extents, so extents are
    deduplicated before the spatial join with the areas.
    """
    in_period = period.overlaps(col("time_min"), col("time_max"))
    extent = struct(*BOUND_COLUMNS).alias("extent")
    valid_files = inspected_files.filter(in_period).select(
        "path", "product", extent, *AXIS_LENGTH_COLUMNS
    )
    overlaps = join_overlapping_boxes(
        areas, ["area_id"], valid_files.select("extent").distinct(), "extent"
    )

    def estimate_axis_length(axis: str) -> Column:
        low = col(f"extent.{axis}_min")
        high = col(f"extent.{axis}_max")
        overlap = least(high, f"{axis}_max") - greatest(low, f"{axis}_min")
        fraction = nanvl(zeroifnull(try_divide(overlap, high - low)), lit(1.0))
        return 1 + (col(f"{axis}_count") - 1) * fraction

    num_rows = (
        col("time_count") * estimate_axis_length("lat") * estimate_axis_length("lon")
    )
    num_splits = col("shares")
    return (
        salted_join(
            valid_files, overlaps, ["extent"], ["path"], rows_per_task=_FILES_PER_TASK
        )
        .withColumn("shares", ceil(num_rows / ROWS_PER_SHARE))
        .withColumns(
            {
                "rows": num_rows / num_splits,
                "share": explode(sequence(lit(0), num_splits - 1)),
            }
        )
        .withColumnRenamed("area_id", "box_id")
        .select(
            "path", "product", "box_id", *BOUND_COLUMNS, "share", num_splits, "rows"
        )
    )


def summarize_extracts(extracts: Sequence[DataFrame]) -> DataFrame:
    """Compute counts and the min, max and mean value per area, variable and month."""

    def build_stats_struct(name: str) -> Column:
        return struct(
            *alias_columns(
                {
                    "variable": lit(name),
                    "value_count": count(name),
                    "min_value": F.min(name),
                    "max_value": F.max(name),
                    "mean_value": avg(name),
                }
            )
        )

    counts = {
        "row_count": count("*"),
        "file_count": count_distinct("path"),
        "point_count": count_distinct(*CELL_KEYS),
    }

    def summarize(extract: DataFrame) -> DataFrame:
        variable_stats = array(
            *map(build_stats_struct, extract.columns[len(_EXTRACT_KEYS) :])
        ).alias("variables")
        grouped = extract.groupBy("area_id", month_start(col("time")).alias("time"))
        return grouped.agg(*alias_columns(counts), variable_stats).select(
            "*", inline("variables")
        )

    stat_columns = "value_count", "min_value", "max_value", "mean_value"
    summary_df = reduce(lambda left, right: left.union(right), map(summarize, extracts))
    return summary_df.select("area_id", "variable", "time", *counts, *stat_columns)


def _read_blocks_by_area(
    files: GridFiles,
    slices: DataFrame,
    product: Product,
    columns: Sequence[str],
    period: Period,
) -> DataFrame:
    """Read the packed blocks for the requested slices, range-partitioned by area."""
    total_rows = slices.agg(F.sum("rows")).first()[0] or 0
    num_partitions = max(get_parallelism(slices), math.ceil(total_rows / ROWS_PER_TASK))
    product_files = grid_files.to_file_rows(files).filter(product.matches(col("path")))
    read_blocks = partial(
        grid_files.requested_blocks, product=product, columns=columns, period=period
    )
    if isinstance(files, Folder):
        requests = slices.join(product_files, "path").repartitionByRange(
            num_partitions, "box_id", "path", "share"
        )
        return read_blocks(requests.sortWithinPartitions("path"))
    # For files stored in a table, shuffle each file once and sort it directly before its requests.
    requested_files = product_files.join(slices, "path", "left_semi")
    requests = requested_files.unionByName(
        slices, allowMissingColumns=True
    ).repartition(num_partitions, "path")
    blocks = checkpoint(read_blocks(requests.sortWithinPartitions("path", "box_id")))
    block_origin = get("times", 0), get("lats", 0)
    return blocks.repartitionByRange(num_partitions, "box_id", "path", *block_origin)
