"""Test catalogue CSV parsing against Python's csv module. All edge-case sheets are synthetic."""

import csv
import io
import math
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunloam.functions.text import MISSING_TOKENS
from sunloam.jobs import ingest
from sunloam.queries import deliveries
from sunloam.sources import crop_sheets
from sunloam.sources.catalogue import CATALOGUE_COLUMNS, NUMERIC_COLUMNS
from sunloam.sources.inputs import Inputs
from sunloam.sources.sheet_parts import (
    RANGE_BYTES,
    build_record_index,
    split_sheet_files,
)
from tests.compare import assert_results_equal, settings_of, run_sql_statement
from tests.samples import write_downloads

FILES_SCHEMA = "path string, content binary"
HEADER = "topmn,topmx,tmin,tmax"


def collect_accepted_records(files):
    """Yield each accepted record as (path, record_no, {column: text})."""
    for path, content in files:
        lines = csv.reader(io.StringIO(content.decode("latin-1"), newline=""))
        header, *records = [line for line in lines if line] or [[]]
        header = [name.strip(" ").lower() for name in header]
        if set(HEADER.split(",")) <= set(header):
            for record_no, record in enumerate(records, 1):
                if len(record) <= len(header):
                    fields = dict(
                        zip(header[::-1], (record + [None] * 99)[: len(header)][::-1])
                    )
                    yield path, record_no, {
                        name: fields.get(name) for name in CATALOGUE_COLUMNS
                    }


def parse_expected_value(name, text):
    if text is None or text in MISSING_TOKENS:
        return None
    if name not in NUMERIC_COLUMNS:
        return text
    is_decimal = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def assert_matches_python_parser(records_df, files):
    expected = {
        (path, record_no): tuple(
            parse_expected_value(*field) for field in fields.items()
        )
        for path, record_no, fields in collect_accepted_records(files)
    }
    rows = records_df.collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


def read_delivered_files(folder):
    files = pq.read_table(f"{folder}/crop_files.parquet")
    return list(zip(files["path"].to_pylist(), files["content"].to_pylist()))


def test_delivered_sheets_match_python_parser(spark, tables):
    assert_matches_python_parser(
        deliveries.crop_csv_ingest(spark, tables), read_delivered_files(tables)
    )


def test_crop_features_from_csv_match_reference_sql(spark, tables):
    paths, record_nos, records = zip(
        *collect_accepted_records(read_delivered_files(tables))
    )
    raw_table = pa.Table.from_pylist(
        records, pa.schema(dict.fromkeys(CATALOGUE_COLUMNS, pa.string()))
    )
    catalogue = raw_table.add_column(0, "crop_id", pa.array(range(len(raw_table))))
    crops = run_sql_statement("crop_features", crop_catalogue=catalogue)
    source_keys = pa.table({"path": paths, "record_no": record_nos}).take(
        crops["crop_id"]
    )
    column_names = [*source_keys.column_names, *crops.column_names[1:]]
    expected = pa.table([*source_keys.columns, *crops.columns[1:]], column_names)
    assert_results_equal(deliveries.crop_features_from_csv(spark, tables), expected)


def test_parses_edge_case_sheets_and_writes_rejects(spark, frame, tmp_path):
    sheets = {
        "empty": "",
        "blank": "\r\n\n",
        "header only": HEADER,
        "no tmax": "topmn,topmx,tmin\n1,2,3\n",
        "untidy": '\n TMAX ,"tmin",topmx,topmn,Cliz,cliz,x\r\n\r\n4,3,2,1,"a""\r\n\nb",second,y',
        "ragged": f'{HEADER},cat\n1\n1,2,3,4,5,\n""\n \n,,,,\\\n1,2,3,4,"NA"\n1,2,3,4,\x85é\n',
        "long field": f'{HEADER},comname\n1,2,3,4,"' + 'a"",' * 30_000 + '"\n',
        "many": HEADER + "".join(f"\n{i},2,3,4" for i in range(512)),
    }
    files = [(path, text.encode("latin-1")) for path, text in sheets.items()]
    assert_matches_python_parser(
        ingest.ingest_crop_sheets(frame(FILES_SCHEMA, files), str(tmp_path)), files
    )
    assert sorted(
        spark.read.parquet(f"{tmp_path}/rejected_crop_records").collect()
    ) == [
        ("blank", None, "the file is empty"),
        ("empty", None, "the file is empty"),
        ("no tmax", None, "the header lacks tmax"),
        ("ragged", 2, "more fields than the header"),
    ]


def test_unknown_columns_can_be_kept(frame, tmp_path):
    sheets = {
        "a": f"{HEADER}, Shelf.No,\n1,2,3,4,B7,x",
        "b": f"{HEADER}\n1",
        "bad": "other\n1",
    }
    files_df = frame(
        FILES_SCHEMA, [(path, text.encode()) for path, text in sheets.items()]
    )
    assert crop_sheets.find_unknown_columns(files_df) == ["shelf.no"]
    records_df = ingest.ingest_crop_sheets(
        files_df, str(tmp_path), [*CATALOGUE_COLUMNS, "shelf.no"]
    )
    assert {row.path: row["shelf.no"] for row in records_df.collect()} == {
        "a": "B7",
        "b": None,
    }


def test_folder_ingest_handles_uppercase_names_and_empty_or_wide_sheets(
    spark, tmp_path
):
    downloads_dir = tmp_path / "downloads"
    output_dir = f"{tmp_path}/output"
    downloads_dir.mkdir()
    unknown_columns = [f"x{i:03}" for i in range(501)]
    sheets = {
        "UP.CSV": f"{HEADER},x500\n1,2,3,4,shared",
        "empty.csv": "",
        "wide.csv": "\n".join(
            ",".join([prefix, *unknown_columns]) for prefix in (HEADER, "5,6,7,8")
        ),
    }
    for name, text in sheets.items():
        (downloads_dir / name).write_text(text)
    summary_rows = deliveries.downloads_to_tables(
        spark, str(downloads_dir), output_dir
    ).collect()
    table_stats = {row[0]: row[1:] for row in summary_rows}
    column_count = 1 + len(CATALOGUE_COLUMNS) + 500
    assert table_stats == {
        "light_grid": (0, 5, 0),
        "land_grid": (0, 9, 0),
        "crop_catalogue": (
            2,
            column_count,
            2 * column_count - (1 + 4 + 1) - (1 + 4 + 500),
        ),
    }
    overflow_fields = (
        spark.read.parquet(f"{output_dir}/other_crop_fields").drop("crop_id").collect()
    )
    assert overflow_fields == [("wide.csv", 1, "x499", "x499")]
    assert (
        spark.read.parquet(f"{output_dir}/rejected_crop_records").first().path
        == "empty.csv"
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 60])
@pytest.mark.parametrize("in_folder", [False, True])
def test_records_and_numbering_are_independent_of_range_size(
    spark, frame, tmp_path, in_folder, range_bytes
):
    rng = random.Random(range_bytes)
    headers = [
        f"{HEADER},cat,dep\n",
        f'\r\n\n"two\nlines",cat,{HEADER}\r\n',
        "cat\n",
        '"',
        "",
    ]
    tokens = ["a", "é", ",", '"', '""', ',"', "\n", "\n", "\r\n", "\r"]
    texts = (
        rng.choice(headers) + "".join(rng.choices(tokens, k=n)) for n in range(120)
    )
    sheets = [
        (f"{n}.csv", text.encode("latin-1"))
        for n, text in enumerate([*texts, "\n" * 99])
    ]
    for name, content in sheets:
        (tmp_path / name).write_bytes(content)
    files_df = (
        Inputs(spark, str(tmp_path)).crop_files()
        if in_folder
        else frame(FILES_SCHEMA, sheets)
    )
    split_rows = crop_sheets.parse_sheet_records(
        files_df, range_bytes=range_bytes
    ).collect()
    unsplit_rows = crop_sheets.parse_sheet_records(
        frame(FILES_SCHEMA, sheets)
    ).collect()
    assert sorted(map(repr, split_rows)) == sorted(map(repr, unsplit_rows))


@pytest.mark.parametrize("in_folder", [False, True])
def test_index_covers_every_record(spark, small_tables, tmp_path, in_folder):
    def parse_records(content):
        return list(
            filter(None, csv.reader(io.StringIO(content.decode("latin-1"), newline="")))
        )

    folder = write_downloads(small_tables, tmp_path) if in_folder else small_tables
    spans = sorted(deliveries.crop_sheet_index(spark, folder, 500).collect())
    for path, content in read_delivered_files(small_tables):
        indexed_records = []
        for _, first_record, count, start, end in (
            span for span in spans if span.path == path
        ):
            assert (first_record, count) == (
                len(indexed_records),
                len(parse_records(content[start:end])),
            )
            indexed_records += parse_records(content[start:end])
        assert indexed_records == parse_records(content)


def test_large_sheet_is_split_across_tasks_without_whole_file_read(spark, tmp_path):
    buffer = io.StringIO(newline="")
    records = ([i, 2, 3, 4, f'{i}\n1,2,"3",4\n' * 300] for i in range(2500))
    csv.writer(buffer).writerows([[*HEADER.split(","), "comname"], *records])
    content = buffer.getvalue().encode("latin-1")
    (tmp_path / "large sheet.csv").write_bytes(content)
    with settings_of(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        parts_df = split_sheet_files(
            Inputs(spark, str(tmp_path)).crop_files(), RANGE_BYTES // 16
        )
        part_sizes = parts_df.selectExpr(
            "spark_partition_id()", "length(content)"
        ).collect()
        ingested_df = deliveries.crop_csv_ingest(spark, str(tmp_path))
    assert len(dict(part_sizes)) >= min(4, spark.sparkContext.defaultParallelism)
    assert max(size for _, size in part_sizes) < RANGE_BYTES / 8 < len(content) / 16
    assert_matches_python_parser(ingested_df, [("large sheet.csv", content)])


@pytest.mark.parametrize("in_folder", [False, True])
def test_sheet_is_split_after_unterminated_quote(spark, frame, tmp_path, in_folder):
    prefix = f'{HEADER},cat\n0,2,3,4,"two\nlines"\n1,2,3,4,"never closed\n'
    suffix = "".join(f'{i},2,3,4,""\n' for i in range(2, 400))
    sheets = [
        ("long.csv", (prefix + suffix).encode()),
        ("short.csv", f"{prefix}2,2".encode()),
    ]
    for name, content in sheets:
        (tmp_path / name).write_bytes(content)
    files_df = (
        Inputs(spark, str(tmp_path)).crop_files()
        if in_folder
        else frame(FILES_SCHEMA, sheets)
    )
    assert (
        max(len(part.content) for part in split_sheet_files(files_df, 100).collect())
        < 160
    )
    records_df = crop_sheets.get_accepted_records(
        crop_sheets.parse_sheet_records(files_df, range_bytes=100)
    )
    expected_counts = {"long.csv": 400, "short.csv": 3}
    assert sorted(records_df.select("path", "record_no", "topmn").collect()) == [
        (path, i + 1, i)
        for path, count in expected_counts.items()
        for i in range(count)
    ]
    index_counts = (
        build_record_index(files_df, 100).groupBy("path").sum("record_count").collect()
    )
    assert {
        path: count_with_header - 1 for path, count_with_header in index_counts
    } == expected_counts


@settings(max_examples=8)
@given(
    st.lists(
        st.lists(st.text('a,"\r\n\\ é', max_size=6), max_size=9),
        min_size=30,
        max_size=60,
    )
)
def test_arbitrary_records_round_trip(frame, records):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([["cat", "dep", "syno", *HEADER.split(",")], *records])
    files = [("sheet", buffer.getvalue().encode("latin-1"))]
    parsed_df = crop_sheets.parse_sheet_records(frame(FILES_SCHEMA, files))
    assert_matches_python_parser(crop_sheets.get_accepted_records(parsed_df), files)
