"""Ingestion jobs for raw files. Invalid files are logged with a reason and do not fail the job."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from sunloam.functions.coordinates import DEFAULT_BBOX, Box
from sunloam.jobs import features
from sunloam.operators.grid import union_with_label
from sunloam.operators.profile import shape
from sunloam.plans.climate import monthly_means
from sunloam.runtime import cached, checkpoint, get_parallelism, run_concurrently
from sunloam.sources import crop_sheets, grid_files, tiles
from sunloam.sources.catalogue import CATALOGUE_COLUMNS
from sunloam.sources.folder import Folder
from sunloam.sources.grid_files import AXIS_LENGTH_COLUMNS, GridFiles
from sunloam.sources.inputs import Inputs, land_readings, to_light_pixels
from sunloam.sources.netcdf_source import scan_netcdf
from sunloam.sources.products import LAND, LIGHT, Product
from sunloam.sources.tables import write_clustered, write_table


def validate_grid_files(
    files: GridFiles, output: str, products: Sequence[Product] = (LIGHT, LAND)
) -> DataFrame:
    """Write each downloaded file's validation result, and a quarantine table of invalid files."""
    inspected_df = grid_files.inspect_files(files, products)
    status_df = inspected_df.select(
        "path", "product", "status", "reason", *AXIS_LENGTH_COLUMNS
    )
    validation_df = write_table(status_df, f"{output}/grid_file_verdicts")
    write_table(grid_files.get_rejected_files(validation_df), f"{output}/quarantine")
    return validation_df


def ingest_grid_files(files: GridFiles, product: Product, output: str) -> DataFrame:
    """Decode a product's files into a long table clustered by its axes; record rejected files."""
    decoded_df = _decode_valid_files(files, product, None, output)
    return write_clustered(
        decoded_df, f"{output}/{product.name}_grid.parquet", product.axes
    )


def build_solar_from_files(
    files: GridFiles,
    output: str,
    bbox: Box | None = DEFAULT_BBOX,
    product: Product = LIGHT,
) -> DataFrame:
    """Write the solar table and daily light integral grid, decoding the pixels in ``bbox`` once."""
    pixels_df = checkpoint(
        to_light_pixels(_decode_valid_files(files, product, bbox, output))
    )
    solar_df = features.write_solar_features(pixels_df, output, bbox)
    features.write_dli_grid_from_solar(solar_df, output)
    return solar_df


def build_climate_from_files(
    files: GridFiles,
    output: str,
    bbox: Box | None = DEFAULT_BBOX,
    product: Product = LAND,
) -> DataFrame:
    """Write the climate table from the land files. A month may span any number of files."""
    readings_df = land_readings(_decode_valid_files(files, product, bbox, output))
    return features.write_climate_from_means(
        checkpoint(monthly_means(readings_df, bbox)), output
    )


def ingest_light_tiles(light_tiles: DataFrame, output: str) -> DataFrame:
    """Record the rejected tiles and return the pixels of the valid ones."""
    write_table(tiles.get_rejected_tiles(light_tiles), f"{output}/rejected_tiles")
    return tiles.unpack_tile_pixels(light_tiles)


def ingest_crop_sheets(
    files: DataFrame, output: str, columns: Sequence[str] = CATALOGUE_COLUMNS
) -> DataFrame:
    """Parse catalogue sheets into one typed table, and write out rejected sheets and records."""
    with cached(crop_sheets.parse_sheet_records(files, columns)) as records_df:
        write_table(
            crop_sheets.get_rejected_records(records_df),
            f"{output}/rejected_crop_records",
        )
        return write_table(
            crop_sheets.get_accepted_records(records_df, columns),
            f"{output}/crop_records",
        )


def build_crops_from_sheets(files: DataFrame, output: str) -> DataFrame:
    """Write one crop table for all sheets, so that category codes are consistent across them."""
    return features.write_crop_features(ingest_crop_sheets(files, output), output)


def ingest_downloads(
    downloads: Inputs,
    output: str,
    products: Sequence[Product] = (LIGHT, LAND),
    max_unknown_columns: int = crop_sheets.MAX_UNKNOWN_COLUMNS,
) -> DataFrame:
    """Convert gridded files and sheets into a folder of input tables, and return their shapes.

    The catalogue retains the sheets' unknown columns. If there are more than
    ``max_unknown_columns``, the least frequent go to ``other_crop_fields``. A crop's ID is a hash
    of its sheet path and record number, so it is stable when other sheets are added.
    """

    def ingest_catalogue() -> DataFrame:
        sheets_df = downloads.crop_files()
        unknown_columns = crop_sheets.find_unknown_columns(
            sheets_df, max_unknown_columns + 1
        )
        columns = (*CATALOGUE_COLUMNS, *sorted(unknown_columns[:max_unknown_columns]))
        crop_id = xxhash64("path", "record_no").alias("crop_id")
        if len(unknown_columns) > max_unknown_columns:
            extra_fields_df = crop_sheets.extract_extra_fields(sheets_df, columns)
            write_table(
                extra_fields_df.select(crop_id, "*"), f"{output}/other_crop_fields"
            )
        catalogue_df = ingest_crop_sheets(sheets_df, output, columns).select(
            crop_id, "*"
        )
        return write_table(
            catalogue_df.drop("path", "record_no"), f"{output}/crop_catalogue.parquet"
        )

    files = downloads.grid_files()
    steps = {
        f"{product.name}_grid": partial(ingest_grid_files, files, product, output)
        for product in products
    }
    steps["crop_catalogue"] = ingest_catalogue
    tables = zip(steps, run_concurrently(downloads.spark, *steps.values()))
    return union_with_label(
        {name: df.agg(*shape(df)) for name, df in tables}, "table_name"
    )


def _decode_valid_files(
    files: GridFiles, product: Product, bbox: Box | None, output: str
) -> DataFrame:
    """Record files that fail header validation, and return the valid files' rows within ``bbox``.

    A folder is read by byte range. A table is read with one task per file, so its packed blocks are
    repartitioned if any file exceeds the average load per core. Nothing is cached, and decoded
    values are never shuffled because they are several times larger than packed ones.
    """
    value_count = expr(" * ".join(AXIS_LENGTH_COLUMNS))
    skew_observation = Observation()
    validation_df = grid_files.inspect_files(files, [product]).dropna(subset="product")
    is_skewed = (
        F.max(value_count) * get_parallelism(validation_df) > F.sum(value_count)
    ).alias("uneven")
    rejected_df = grid_files.get_rejected_files(
        validation_df.observe(skew_observation, is_skewed)
    )
    write_table(rejected_df, f"{output}/rejected_{product.name}_files")
    if isinstance(files, Folder):
        return scan_netcdf(
            files, product, bbox and bbox.holds(*map(col, product.axes[1:]))
        )
    blocks_df = grid_files.read_packed_blocks(files, product, bbox)
    balanced_df = (
        blocks_df.repartition(get_parallelism(files))
        if skew_observation.get["uneven"]
        else blocks_df
    )
    return grid_files.explode_blocks(balanced_df, product)
