"""Build all five feature tables in a single resumable run."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sunloam.functions.columns import quoted
from sunloam.functions.coordinates import DEFAULT_BBOX, Box
from sunloam.jobs import features
from sunloam.jobs.features import (
    CLIMATE_TABLE,
    CROPS_TABLE,
    DLI_GRID_TABLE,
    MATRIX_TABLE,
    SOLAR_TABLE,
)
from sunloam.operators.grid import GapRule, union_with_label
from sunloam.operators.profile import shape
from sunloam.plans.crops import validate_catalogue
from sunloam.plans.matrix import SHIFTED_JOIN, JoinSpec
from sunloam.runtime import run_concurrently
from sunloam.sources.inputs import Inputs
from sunloam.sources.tables import get_table_folder

# Written to a table's directory once the write completes. Records its inputs and parameters.
COMPLETION_MARKER_FILE = "_sunloam_finished.json"

log = logging.getLogger(__name__)


def build_tables(
    inputs: Inputs,
    output: str,
    box: Box | None = DEFAULT_BBOX,
    start: date | None = None,
    pairing: JoinSpec = SHIFTED_JOIN,
    gaps: GapRule = "line",
) -> DataFrame:
    """Write the DLI grid and the solar, climate, matrix and crop tables, and return their shapes.

    All inputs are validated before anything is written. A table is reused if a previous run
    completed it with the same input files and parameters, and is rebuilt otherwise. The matrix
    excludes light data before ``start``, which defaults to ``pairing.start``.
    """
    spark, pairing = inputs.spark, replace(pairing, start=start or pairing.start)
    (
        pixels,
        readings,
        catalogue,
        light_fingerprint,
        land_fingerprint,
        crop_fingerprint,
    ) = run_concurrently(
        spark,
        inputs.light,
        inputs.land,
        lambda: validate_catalogue(inputs.catalogue()),
        lambda: inputs.fingerprint("light_grid"),
        lambda: inputs.fingerprint("land_grid"),
        lambda: inputs.fingerprint("crop_catalogue"),
    )
    extent = inputs.year, inputs.box, box
    light_cache_key = (light_fingerprint, *extent)
    land_cache_key = (land_fingerprint, *extent, gaps)
    tables: dict[str, DataFrame] = {}

    def make_step(
        name: str, cache_key: Any, write_fn: Callable[[], DataFrame]
    ) -> Callable[[], None]:
        def run() -> None:
            tables[name] = _reuse_or_write_table(
                spark, f"{output}/{name}", repr(cache_key), write_fn
            )

        return run

    run_concurrently(
        spark,
        make_step(
            SOLAR_TABLE,
            light_cache_key,
            lambda: features.write_solar_features(pixels, output, box),
        ),
        make_step(
            CLIMATE_TABLE,
            land_cache_key,
            lambda: features.write_climate_features(readings, output, box, gaps),
        ),
        make_step(
            CROPS_TABLE,
            crop_fingerprint,
            lambda: features.write_crop_features(catalogue, output),
        ),
    )
    matrix_cache_key = (light_cache_key, land_cache_key, pairing)
    run_concurrently(
        spark,
        make_step(
            DLI_GRID_TABLE,
            light_cache_key,
            lambda: features.write_dli_grid_from_solar(tables[SOLAR_TABLE], output),
        ),
        make_step(
            MATRIX_TABLE,
            matrix_cache_key,
            lambda: features.merge_stored_tables(spark, output, pairing),
        ),
    )
    shapes = {name: tables[name].agg(*shape(tables[name])) for name in sorted(tables)}
    return union_with_label(shapes, "table_name")


def _reuse_or_write_table(
    spark: SparkSession, path: str, cache_key: str, write_fn: Callable[[], DataFrame]
) -> DataFrame:
    folder = get_table_folder(spark, path)
    marker = folder.read_json(COMPLETION_MARKER_FILE)
    if marker is not None and marker["recipe"] == cache_key:
        log.info("keeping %s", path)
        schema = StructType.fromJson(marker["schema"])
        existing_df = spark.read.schema(schema).parquet(folder.path)
        return existing_df.select(*map(quoted, schema.names))
    log.info("building %s", path)
    table = write_fn()
    marker = {"recipe": cache_key, "schema": table.schema.jsonValue()}
    get_table_folder(spark, path).write_json(COMPLETION_MARKER_FILE, marker)
    return table
