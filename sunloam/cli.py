"""Command-line interface. Run with ``python -m sunloam COMMAND`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sunloam.functions.coordinates import UNBOUNDED_BBOX, DEFAULT_BBOX, Box
from sunloam.functions.dates import Period
from sunloam.jobs import attach, build, extracts, features, ingest, reports
from sunloam.operators.axes import MAX_AXIS_VALUES_SETTING
from sunloam.plans.matrix import ALIGNED_JOIN, shifted_join_for_year
from sunloam.queries import combined, crops, deliveries, land, learning, light, streams
from sunloam.runtime import start_session
from sunloam.sources.discovery import open_grid
from sunloam.sources.feature_store import RefusedTableError
from sunloam.sources.folder import Folder
from sunloam.sources.inputs import Inputs
from sunloam.sources.products import LAND, LIGHT, Product
from sunloam.sources.schemas import MEASUREMENTS, SchemaError
from sunloam.sources.tables import read_table, get_table_folder, write_clustered
from sunloam.streaming.landing import ForeignCheckpointError

# Errors caused by invalid inputs or paths. These are reported without a traceback.
_USAGE_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    ForeignCheckpointError,
    SchemaError,
    RefusedTableError,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (light, land, crops, combined, deliveries, streams, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sunloam").setLevel(logging.INFO)
    spark = start_session()
    if options.max_axis_values:
        spark.conf.set(MAX_AXIS_VALUES_SETTING, options.max_axis_values)
    try:
        if options.command == "locate":
            print(get_table_folder(spark, options.table).path)
        else:
            options.job(spark, options).show(options.show, truncate=False)
    except _USAGE_ERRORS as error:
        raise SystemExit(f"sunloam: error: {error}") from error


def _get_products(options: argparse.Namespace) -> list[Product]:
    return [
        replace(LIGHT, pattern=options.light_files),
        replace(LAND, pattern=options.land_files),
    ]


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest.ingest_downloads(
        Inputs(spark, options.input), options.output, _get_products(options)
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = Inputs(spark, options.input)
    period = Period(options.first, options.last)
    filters = period, options.variables, _get_products(options)
    extract_dfs = extracts.write_extracts(
        inputs.grid_files(), inputs.areas(), options.output, *filters
    )
    return extracts.summarize_extracts(extract_dfs)


def _convert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    filters = (
        options.files,
        options.variables,
        options.box,
        Period(options.first, options.last),
    )
    return write_clustered(
        open_grid(Folder(spark, options.input), *filters), options.output
    )


def _attach(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    monthly, per_cell = (
        {
            f"{kind}_{index}": read_table(spark, path)
            for index, path in enumerate(paths, 1)
        }
        for kind, paths in (
            ("monthly", options.monthly),
            ("per_cell", options.per_cell),
        )
    )
    matrix = read_table(spark, f"{options.input}/{features.MATRIX_TABLE}")
    return attach.extend_matrix(matrix, options.output, monthly, per_cell)


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = Inputs(spark, options.input, options.year)
    join_spec = ALIGNED_JOIN if options.aligned else shifted_join_for_year(options.year)
    return build.build_tables(
        inputs, options.output, options.box, options.start, join_spec, options.gaps
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    inputs = Inputs(spark, options.input, options.year)
    grids = inputs.light(), inputs.land()
    metrics = reports.write_report(*grids, options.output, options.box, options.gaps)
    return metrics.sort("summary", "figure")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_queries()[options.query]
    parameters = inspect.signature(query).parameters
    source = options.input
    if options.box or options.year:
        if "source" not in parameters:
            raise SystemExit(
                f"sunloam: error: {options.query} takes in everything delivered"
            )
        source = Inputs(spark, options.input, options.year, options.box)
    result = query(spark, source, *([options.output] if "output" in parameters else []))
    if options.save is None:
        return result
    result.write.parquet(options.save)
    return spark.read.parquet(options.save)


def _box(text: str) -> Box:
    try:
        return UNBOUNDED_BBOX if text == "all" else Box(*map(float, text.split(",")))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            "give SOUTH,NORTH,WEST,EAST or 'all'"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunloam", description="Agro-climate features on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")
    locate_parser = subparsers.add_parser(
        "locate", help="print the folder of a table's current version"
    )
    locate_parser.add_argument("table", help="the table's path")
    locate_parser.set_defaults(max_axis_values=None)

    def add_command(name: str, job: Callable, text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(job=job)
        subparser.add_argument("--input", required=True, help="the folder to read from")
        subparser.add_argument(
            "--output", required=job is not _run, help="the folder for stored tables"
        )
        subparser.add_argument(
            "--show", type=int, default=60, help="how many rows to print"
        )
        subparser.add_argument(
            "--max-axis-values", type=int, help="allow a light grid with more lines"
        )
        return subparser

    ingest_parser = add_command(
        "ingest", _ingest, "turn downloaded files into a folder of input tables"
    )
    extract_parser = add_command(
        "extract", _extract, "cut the planning areas out of downloaded files"
    )
    for subparser in (ingest_parser, extract_parser):
        subparser.add_argument(
            "--light-files", default=LIGHT.pattern, help="default: %(default)s"
        )
        subparser.add_argument(
            "--land-files", default=LAND.pattern, help="default: %(default)s"
        )
    extract_parser.add_argument(
        "--variables", nargs="+", choices=MEASUREMENTS, default=MEASUREMENTS
    )
    convert_parser = add_command(
        "convert", _convert, "store any gridded files as one long table"
    )
    convert_parser.add_argument("--files", default="*.nc", help="default: %(default)s")
    convert_parser.add_argument(
        "--variables", nargs="+", default=(), help="default: all common ones"
    )
    convert_parser.add_argument("--box", type=_box, help="SOUTH,NORTH,WEST,EAST or all")
    for subparser, (bound, default) in product(
        (extract_parser, convert_parser), vars(Period()).items()
    ):
        help_text = f"the {bound} moment to take"
        subparser.add_argument(
            f"--{bound}", type=datetime.fromisoformat, default=default, help=help_text
        )

    attach_parser = add_command(
        "attach", _attach, "extend a stored matrix by your own tables"
    )
    for kind in ("monthly", "per-cell"):
        attach_parser.add_argument(
            f"--{kind}", nargs="+", default=[], help=f"paths of {kind} tables"
        )

    build_parser = add_command(
        "build", _build, "build the five feature tables, keeping finished ones"
    )
    build_parser.add_argument(
        "--start", type=date.fromisoformat, help="the matrix's first date"
    )
    build_parser.add_argument(
        "--aligned", action="store_true", help="pair equal months and cells"
    )
    report_parser = add_command(
        "report", _report, "store a region's map data, curves and figures"
    )
    for subparser in (build_parser, report_parser):
        subparser.add_argument(
            "--box",
            type=_box,
            default=DEFAULT_BBOX,
            help="SOUTH,NORTH,WEST,EAST or all",
        )
        subparser.add_argument(
            "--year", type=int, help="use only this year of the grids"
        )
        subparser.add_argument(
            "--gaps",
            choices=("line", "cell"),
            default="line",
            help="what a missing mean removes",
        )

    run_parser = add_command("run", _run, "run a named query")
    run_parser.add_argument(
        "query", choices=get_queries(), metavar="QUERY", help="see 'list'"
    )
    run_parser.add_argument(
        "--box", type=_box, help="use only SOUTH,NORTH,WEST,EAST, or all"
    )
    run_parser.add_argument("--year", type=int, help="use only this year of the grids")
    run_parser.add_argument(
        "--save", help="store the result as Parquet at this new path"
    )
    return parser
