"""Synthetic test inputs: edge-case tables and NetCDF files to decode."""

import math
import random
import shutil
import struct
from collections.abc import Mapping
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import INPUT_TABLES

# Both grids span a year boundary, and each is missing a month that the other has.
LAND_MONTHS = [
    (2024, 2),
    (2024, 11),
    (2024, 12),
    *((2025, month) for month in (1, 2, 3, 5, 6, 9)),
]
LIGHT_MONTHS = [
    (2024, 2),
    (2024, 12),
    *((2025, month) for month in (1, 2, 3, 4, 6, 7, 9, 10)),
]

# In tenths of a degree: near both poles, across the equator, and on the home bounding box edges.
LATS = [-801, -2, -1, 0, 1, 469, 470, 471, 472, 473, 550, 851]
LONS = [-1799, -1, 0, 50, 51, 52, 53, 150]


def write_tables(
    template_dir: str, folder: Path, rows: Mapping[str, list[dict]]
) -> str:
    """Write all input tables using the schemas in ``template_dir``; omitted tables are empty."""
    for name in INPUT_TABLES:
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


class IncrementalInputs:
    """A copy of an input folder in which one table arrives incrementally as shuffled part files."""

    def __init__(self, source_dir: str, folder: Path, table: str, parts: int) -> None:
        self.folder = str(folder)
        self._table = folder / f"{table}.parquet"
        self._table.mkdir(parents=True)
        for name in set(INPUT_TABLES) - {table}:
            shutil.copyfile(f"{source_dir}/{name}.parquet", folder / f"{name}.parquet")
        rows = pq.read_table(f"{source_dir}/{table}.parquet")
        shuffled_indices = random.Random(11).sample(range(len(rows)), len(rows))
        self._parts = [
            rows.take(shuffled_indices[part::parts]) for part in range(parts)
        ]

    def deliver(self, *parts: int) -> pa.Table:
        """Write the given part files and return the table's full contents."""
        for part in parts:
            pq.write_table(self._parts[part], self._table / f"part {part}.parquet")
        return pq.read_table(self._table)


def write_downloads(source_dir: str, folder: Path) -> str:
    """Extract the grid and crop files stored in the ``source_dir`` tables into ``folder``."""
    for name in ("grid_files", "crop_files"):
        for file in pq.read_table(f"{source_dir}/{name}.parquet").to_pylist():
            (folder / file["path"]).parent.mkdir(parents=True, exist_ok=True)
            (folder / file["path"]).write_bytes(file["content"])
    return str(folder)


def write_edge_case_tables(template_dir: str, folder: Path) -> str:
    """Write tables with irregular axes, polar cells, data skew, boundary values and dirty data."""
    rng = random.Random(7)
    catalogue = _make_catalogue_rows(
        pq.read_table(f"{template_dir}/crop_catalogue.parquet").to_pylist(), rng
    )
    return write_tables(
        template_dir,
        folder,
        {
            "land_grid": _make_land_rows(rng),
            "light_grid": _make_light_rows(rng),
            "light_tiles": _make_tile_rows(),
            "crop_catalogue": catalogue,
            "crop_trials": _make_trial_rows(rng),
            "planning_areas": _make_area_rows(),
            "area_crops": [
                {"area_id": rng.randrange(9), "crop_id": rng.choice([None, *range(12)])}
                for _ in range(40)
            ],
        },
    )


def _make_land_rows(rng: random.Random) -> list[dict]:
    rows = []
    for lat, lon, (year, month) in product(LATS, LONS, LAND_MONTHS):
        if (lat, lon, month) == (471, 51, 3):
            continue
        air_temp = 273.15 + rng.choice([-8, 0, 5, 10, 18, 22.5, 25, 30, 35, 41])
        moisture = rng.choice([0.0625, 0.125, 0.15, 0.2, 0.25, 0.4, 0.5])
        is_skewed_cell = (lat, lon) == (472, 52)
        month_start = datetime(year, month, 1)
        last_hour = (month_start + timedelta(days=31)).replace(day=1) - timedelta(
            hours=1
        )
        for member, time in product(
            range(50 if is_skewed_cell else 1), (month_start, last_hour)
        ):
            row = {
                "valid_time": time,
                "latitude": float(np.float32(lat / 10)),
                "longitude": float(np.float32(lon / 10)),
                "number": rng.choice([None, member // 2]),
                "t2m": 270 + rng.randrange(160) / 4 if is_skewed_cell else air_temp,
                "stl1": 270.0 + rng.randrange(30),
                "stl2": 275.0 + rng.randrange(20),
                "swvl1": rng.randrange(32) / 64,
                "swvl2": rng.randrange(32) / 64 if is_skewed_cell else moisture,
                "received_at": time
                + timedelta(hours=rng.choice([120, 120, 720, 721, 9000])),
            }
            for name in ("t2m", "stl1", "stl2", "swvl1", "swvl2"):
                if (lat, lon) == (1, 0) or (
                    time == month_start and rng.random() < 0.05
                ):
                    row[name] = rng.choice([None, math.nan])
            rows.append(row)
    return rows


def _make_light_rows(rng: random.Random) -> list[dict]:
    def pixel_centres(tenths: list[int]) -> list[float]:
        return [(4 * coord + offset) / 40 for coord in tenths for offset in (-1, 1)]

    rows = []
    for lat, lon, (year, month) in product(
        pixel_centres(LATS), [*pixel_centres(LONS), 20.025], LIGHT_MONTHS
    ):
        par = rng.choice([None, math.nan, *[float(rng.randrange(100, 1100))] * 6])
        if lon < -100 or (lat > 85 and lon < 20) or (month, year) == (7, 2025):
            par = None
        elif abs(lat) < 0.05 and abs(lon) < 0.05:
            par = 0.0
        elif 47.05 < lat < 47.25 and 5.15 < lon < 5.35:
            par = math.nan
        row = {"time": datetime(year, month, 1), "lat": lat, "lon": lon, "par": par}
        rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    return rows


def _make_tile_rows() -> list[dict]:
    valid_tile = {
        "received_at": datetime(2026, 1, 1),
        "time_units": "days since 2025-01-01",
        "time_value": 31,
        "lats": [47.025, 46.975],
        "lons": [4.975, 5.025, 5.075],
        "packing": {"scale_factor": 0.5, "add_offset": 10.0, "fill_value": -999},
        "packed": [100, -999, None, 3, 4, 5],
    }
    variants = [
        {},
        {"packed": [1, 2, 3, -999, 5, 6]},
        {"received_at": datetime(2025, 12, 1), "packing": None},
        {"time_units": "hours since 2025-09-07 00:00:00", "time_value": -144},
        {"time_value": 59, "packing": {"scale_factor": None, "add_offset": 1.0}},
        {"lats": [], "packed": []},
        {"packed": [1, 2]},
        {"packed": None},
        {"lons": None},
        {"time_value": None},
        {"time_value": 2**62},
        *(
            {"time_units": units}
            for units in (
                None,
                "",
                "weeks since 2025-01-01",
                "Days since 2025-01-01",
                "days since 2025-1-1",
                "days since 2025-02-30",
                "days since 2025-01-01\n",
                "days since 2025-01-01 00:00",
            )
        ),
    ]
    tiles = [
        {"tile_id": tile_id, **valid_tile, **variant}
        for tile_id, variant in enumerate(variants)
    ]
    return tiles + tiles[:2]


def _make_catalogue_rows(entries: list[dict], rng: random.Random) -> list[dict]:
    numeric_values = [
        "-0",
        "18",
        "22.5",
        "30",
        "-50",
        "-50.1",
        "60",
        "60.1",
        "1e999",
        "5.",
        ".5",
        "12\n",
    ]
    text_values = [
        "Zebra",
        "zebra",
        "z",
        "é",
        "\U0001f33e",
        "￮",
        "a=b",
        " NA",
        "NA",
        "very bright,",
    ]
    for entry in entries[12:]:
        entry[rng.choice(["topmn", "topmx", "tmin", "tmax"])] = rng.choice(
            numeric_values
        )
        entry[rng.choice(["latmn", "latmx"])] = rng.choice(["-90", "90", "-90.5", "91"])
        entry[rng.choice(["lifo", "cat", "cliz", "dep", "habi", "limx"])] = rng.choice(
            text_values
        )
    return entries + [{**entry, "crop_id": -entry["crop_id"]} for entry in entries[:30]]


def _make_trial_rows(rng: random.Random) -> list[dict]:
    trials = [
        {
            "trial_id": trial_id,
            "crop_id": rng.choice([None, 1, 1, 1, *range(12)]),
            "lat": rng.choice(
                [None, 999.0, -0.15, -0.05, 0.0499, 47.05, 47.15, 47.2, 47.2]
            ),
            "lon": rng.choice([None, -0.05, -0.1, 4.95, 5.2, 5.2, 5.25]),
            "observed_at": rng.choice(
                [None, *(datetime(2025, m, 28, 23) for m in range(1, 7))]
            ),
            "received_at": datetime(2026, 1, 1),
            "score": rng.choice([None, -0.1, 1.5, 0.0, 0.25, 0.5, 1.0]),
        }
        for trial_id in range(-20, 300)
    ]
    return trials + trials[::7]


def _make_area_rows() -> list[dict]:
    bounds = [
        (47.0, 55.0, 5.0, 15.0),
        (-1e9, 1e9, 0.0, 5.0),
        (47.2, 47.2, 5.2, 5.2),
        (-0.2, 0.0, -0.1, 0.0),
        (47.3, 47.1, 5.0, 6.0),
        (None, 50.0, 5.0, 6.0),
        (10.0, 11.0, 10.0, 11.0),
        (47.0, 55.0, 5.0, 15.0),
    ]
    columns = ("area_id", "lat_min", "lat_max", "lon_min", "lon_max")
    return [dict(zip(columns, (area_id, *bbox))) for area_id, bbox in enumerate(bounds)]


_NETCDF_TYPE_CODES = {
    "int8": 1,
    "bytes8": 2,
    "int16": 3,
    "int32": 4,
    "float32": 5,
    "float64": 6,
}


def build_netcdf_file(
    variables: Mapping[str, tuple], version: int = 1, records: str = ""
) -> bytes:
    """Serialize ``name: (dimensions, values, attributes)`` variables as a classic NetCDF file.

    ``records`` is the name of the record (unlimited) dimension, if any.
    """

    def encode_uint32(value: int) -> bytes:
        return struct.pack(">I", value)

    def pad(data: bytes) -> bytes:
        return data + bytes(-len(data) % 4)

    def encode_string(value: str) -> bytes:
        return encode_uint32(len(value)) + pad(value.encode())

    def encode_array(values: np.ndarray) -> bytes:
        return np.asarray(values).astype(values.dtype.newbyteorder(">")).tobytes()

    def encode_list(tag: int, entries: list[bytes]) -> bytes:
        return (
            encode_uint32(tag if entries else 0)
            + encode_uint32(len(entries))
            + b"".join(entries)
        )

    def encode_attribute(name: str, value: str | np.generic) -> bytes:
        if isinstance(value, str):
            return encode_string(name) + encode_uint32(2) + encode_string(value)
        type_code = _NETCDF_TYPE_CODES[value.dtype.name]
        return (
            encode_string(name)
            + encode_uint32(type_code)
            + encode_uint32(1)
            + pad(encode_array(value))
        )

    dim_sizes = {
        dimension: size
        for dimensions, values, _ in variables.values()
        for dimension, size in zip(dimensions, values.shape)
    }
    record_vars = [
        name for name, spec in variables.items() if spec[0][:1] == (records,)
    ]
    first_chunks = {
        name: pad(encode_array(values[:1] if name in record_vars else values))
        for name, (_, values, _) in variables.items()
    }

    def build_header(offsets: Mapping[str, int]) -> bytes:
        dim_list = [
            encode_string(name) + encode_uint32(size * (name != records))
            for name, size in dim_sizes.items()
        ]
        var_list = [
            encode_string(name)
            + encode_uint32(len(dimensions))
            + b"".join(encode_uint32(list(dim_sizes).index(dim)) for dim in dimensions)
            + encode_list(12, [encode_attribute(*pair) for pair in attributes.items()])
            + encode_uint32(_NETCDF_TYPE_CODES[values.dtype.name])
            + encode_uint32(len(first_chunks[name]))
            + offsets.get(name, 0).to_bytes(4 * version, "big")
            for name, (dimensions, values, attributes) in variables.items()
        ]
        preamble = b"CDF" + bytes([version]) + encode_uint32(dim_sizes.get(records, 0))
        global_attrs = encode_list(
            12, [encode_attribute("title", "made up for a test")]
        )
        return (
            preamble
            + encode_list(10, dim_list)
            + global_attrs
            + encode_list(11, var_list)
        )

    fixed_vars = [name for name in variables if name not in record_vars]
    offsets, position = {}, len(build_header({}))
    for name in fixed_vars + record_vars:
        offsets[name], position = position, position + len(first_chunks[name])
    slabs = (
        pad(encode_array(variables[name][1][record : record + 1]))
        for record in range(dim_sizes.get(records, 0))
        for name in record_vars
    )
    return (
        build_header(offsets)
        + b"".join(first_chunks[name] for name in fixed_vars)
        + b"".join(slabs)
    )


def make_light_variables(
    days: list[float], lats: list[float], lons: list[float]
) -> dict[str, tuple]:
    """Return the variables of a light file whose packed values count up from -1, the fill value."""
    shape = (len(days), len(lats), len(lons))
    packing = {
        "_FillValue": np.int16(-1),
        "scale_factor": np.float64(0.5),
        "add_offset": np.float32(100),
    }
    packed_values = np.arange(-1, math.prod(shape) - 1).astype("int16").reshape(shape)
    return {
        "time": (
            ("time",),
            np.array(days, "float64"),
            {"units": "days since 2025-01-01"},
        ),
        "lat": (("lat",), np.array(lats, "float32"), {}),
        "lon": (("lon",), np.array(lons, "float32"), {}),
        "record_status": (("time",), np.zeros(len(days), "int8"), {}),
        "PAR": (("time", "lat", "lon"), packed_values, packing),
    }
