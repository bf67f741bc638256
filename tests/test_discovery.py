"""Test schema inference from gridded file headers. The rain files are synthetic."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_distinct

from sunloam import cli
from sunloam.functions.coordinates import Box
from sunloam.functions.dates import Period
from sunloam.queries import deliveries
from sunloam.sources.discovery import (
    read_declared_variables,
    infer_product,
    build_inventory,
    open_grid,
)
from sunloam.sources.folder import Folder
from sunloam.sources.inputs import Inputs
from sunloam.sources.schemas import LAND_VARIABLES, SchemaError
from sunloam.sources.tables import read_table
from tests.compare import assert_results_equal, count_scanned_rows
from tests.samples import build_netcdf_file, write_downloads

FILES_SCHEMA = "path string, content binary"


def build_rain_file(start_day=0, units="mm", north="y", extra=()):
    """Build a two-day NetCDF file on a 3x4 grid, with axes identifiable only by their attributes."""
    dimensions = ("t", north, "x")
    values = np.arange(24, dtype="int16").reshape(2, 3, 4)
    time_attrs = {"units": "days since 2025-01-01"}
    return build_netcdf_file(
        {
            "t": (("t",), np.array([start_day, start_day + 1], "int32"), time_attrs),
            "issued": (("t",), np.array([90, 90], "int32"), time_attrs),
            north: (
                (north,),
                np.array([50, 49, 48], "float32"),
                {"units": "degrees_north"},
            ),
            "x": (
                ("x",),
                np.array([5, 6, 7, 8], "float32"),
                {"standard_name": "longitude"},
            ),
            "rain.sum": (
                dimensions,
                values,
                {"units": units, "scale_factor": np.float64(0.5 + start_day)},
            ),
            "mask": (dimensions[1:], values[0], {}),
            "turned": (("t", "x", north), values.transpose(0, 2, 1), {}),
            **{name: (dimensions, values.astype("float32"), {}) for name in extra},
        }
    )


def test_infers_roles_from_attributes_and_dimensions(frame):
    contents = {
        "a.nc": build_rain_file(),
        "cut.nc": build_rain_file()[:-9],
        "empty.nc": b"",
        "null.nc": None,
    }
    variables = read_declared_variables(frame(FILES_SCHEMA, contents.items())).collect()
    assert Counter((row.path, row.variable, row.role) for row in variables) == Counter(
        ("a.nc", *pair)
        for pair in [
            ("t", "time"),
            ("issued", "time"),
            ("y", "latitude"),
            ("x", "longitude"),
            ("rain.sum", "measurement"),
            ("mask", "other"),
            ("turned", "other"),
        ]
    )
    assert [row.axes for row in variables if row.axes] == [["t", "y", "x"]]


def test_inventory_reports_unit_changes(frame):
    contents = {
        "a.nc": build_rain_file(),
        "new/b.nc": build_rain_file(),
        "new/c.nc": build_rain_file(2),
        "new/d.nc": build_rain_file(units="m"),
    }
    inventory_df = build_inventory(frame(FILES_SCHEMA, contents.items())).filter(
        "role = 'measurement'"
    )
    assert sorted(inventory_df.drop("variable", "role").collect()) == [
        ("", "int16", "t,y,x", "mm", 1, 24, 48, 1, "a.nc"),
        ("new", "int16", "t,y,x", "m", 1, 24, 48, 1, "new/d.nc"),
        ("new", "int16", "t,y,x", "mm", 2, 48, 96, 2, "new/b.nc"),
    ]


def test_inventory_counts_match_ingested_counts(spark, small_tables, tmp_path):
    valid_df = deliveries.grid_files_validate(spark, small_tables).filter(
        "status = 'ok'"
    )
    files_df = (
        Inputs(spark, small_tables)
        .raw("grid_files")
        .join(valid_df, "path", "left_semi")
    )
    files_df.write.parquet(f"{tmp_path}/grid_files.parquet")
    inventory_df = deliveries.grid_file_inventory(spark, str(tmp_path))
    ingest_queries = {
        "t2m": deliveries.land_files_ingest,
        "PAR": deliveries.light_files_ingest,
    }
    for name, ingest_query in ingest_queries.items():
        totals_df = (
            inventory_df.filter(col("variable") == name)
            .groupBy()
            .sum("file_count", "value_count")
        )
        expected_df = ingest_query(spark, small_tables).agg(
            count_distinct("path"), count("*")
        )
        assert totals_df.first() == expected_df.first()


def test_folder_and_table_inputs_give_same_inventory_and_rows(
    spark, small_tables, tmp_path
):
    downloads_dir = write_downloads(small_tables, tmp_path)
    assert_results_equal(
        *(
            deliveries.grid_file_inventory(spark, path)
            for path in (downloads_dir, small_tables)
        )
    )
    ingested_df = deliveries.land_files_ingest(spark, small_tables)
    grid_df = open_grid(Folder(spark, downloads_dir), "ST/*.nc", LAND_VARIABLES)
    assert_results_equal(grid_df.toDF(*ingested_df.columns), ingested_df)


def test_subsets_files_without_predefined_product(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.nc").write_bytes(build_rain_file(0, extra=["snow"]))
    (tmp_path / "in/b.nc").write_bytes(build_rain_file(2))
    folder = Folder(spark, f"{tmp_path}/in")
    days = (datetime(2025, 1, 2), datetime(2025, 1, 3))
    assert open_grid(folder).count() == 48
    subset_df = open_grid(folder, box=Box(48.5, 49.5, 7.5, 9), period=Period(*days))
    expected = [("a.nc", days[0], 49, 8, 19 * 0.5), ("b.nc", days[1], 49, 8, 7 * 2.5)]
    assert subset_df.columns == ["path", "time", "lat", "lon", "rain.sum"]
    assert (count_scanned_rows(subset_df), sorted(subset_df.collect())) == (2, expected)

    filter_args = [
        "--box",
        "48.5,49.5,7.5,9",
        "--first",
        "2025-01-02",
        "--last",
        "2025-01-03",
    ]
    cli.main(
        ["convert", "--input", folder.path, "--output", f"{tmp_path}/out", *filter_args]
    )
    assert sorted(read_table(spark, f"{tmp_path}/out").collect()) == expected


@pytest.mark.parametrize(
    ("second", "variables", "complaint"),
    [
        (
            build_rain_file(units="m"),
            (),
            "units of rain.sum: 'mm' in a.nc, but 'm' in b.nc",
        ),
        (build_rain_file(north="row"), (), "differ in their axes"),
        (build_rain_file(), ("mask",), "has the measurement mask"),
    ],
    ids=["units", "axes", "no measurement"],
)
def test_infer_product_rejects_incompatible_files(frame, second, variables, complaint):
    files_df = frame(FILES_SCHEMA, [("a.nc", build_rain_file()), ("b.nc", second)])
    with pytest.raises(SchemaError, match=complaint):
        infer_product(files_df, "*.nc", variables)
    assert infer_product(files_df, "a*").axes == ("t", "y", "x")


def test_open_grid_rejects_empty_folder_and_column_name_collisions(spark, tmp_path):
    with pytest.raises(SchemaError, match="the 0 gridded files"):
        open_grid(Folder(spark, str(tmp_path)))
    (tmp_path / "a.nc").write_bytes(build_rain_file(extra=["Lat"]))
    with pytest.raises(SchemaError, match="Lat would clash"):
        open_grid(Folder(spark, str(tmp_path)))
