"""Read inputs from a folder of ``NAME.parquet`` tables or raw downloaded files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunloam.functions.coordinates import DEFAULT_BBOX, Box
from sunloam.functions.dates import in_years
from sunloam.runtime import get_parallelism
from sunloam.sources import schemas
from sunloam.sources.byte_ranges import supports_range_reads
from sunloam.sources.folder import Folder
from sunloam.sources.grid_files import GridFiles
from sunloam.sources.schemas import Schema, conform_to_schema
from sunloam.sources.tables import get_table_folder

# Maps the land data supplier's axis names to the project's standard names.
LAND_AXES = {"valid_time": "time", "latitude": "lat", "longitude": "lon"}

SHEET_GLOB = "*.[cC][sS][vV]"


def to_light_pixels(light_grid: DataFrame) -> DataFrame:
    """Conform a light grid to its schema: ``time``, ``lat``, ``lon`` and ``par``."""
    return conform_to_schema(light_grid, schemas.LIGHT_GRID, "light_grid")


def land_readings(land_grid: DataFrame) -> DataFrame:
    """Conform a land grid to its five-variable schema and rename its axes to match the light grid."""
    return conform_to_schema(
        land_grid, schemas.LAND_GRID, "land_grid"
    ).withColumnsRenamed(LAND_AXES)


@dataclass(frozen=True)
class Inputs:
    """Readers for each input, with schema validation so that invalid inputs fail fast.

    Annual aggregates cover every month passed to a job. For a multi-year archive, ``year`` filters
    the light and land grids to a single year. ``box`` filters them to a region and overrides the
    default bounding box.
    """

    spark: SparkSession
    folder: str
    year: int | None = None
    box: Box | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Inputs":
        """Create unfiltered inputs from a folder path, or return an existing ``Inputs`` unchanged."""
        return source if isinstance(source, Inputs) else cls(spark, source)

    @property
    def home_box(self) -> Box:
        """The bounding box used by single-region jobs."""
        return self.box or DEFAULT_BBOX

    def light(self) -> DataFrame:
        """Read monthly radiation by pixel."""
        return self._restricted(to_light_pixels(self.raw("light_grid")))

    def land(self) -> DataFrame:
        """Read hourly air and soil readings by cell."""
        return self._restricted(land_readings(self.raw("land_grid")))

    def land_deliveries(self) -> DataFrame:
        """Read land readings with the supplier's column names, ensemble member and arrival time."""
        return self.checked("land_grid", schemas.LAND_DELIVERIES)

    def light_tiles(self) -> DataFrame:
        """Read reprocessed and newer light data as packed arrays."""
        return self.checked("light_tiles", schemas.LIGHT_TILES)

    def grid_files(self) -> GridFiles:
        """Return the downloaded files as a folder if range reads are possible, else one row per file."""
        folder = Folder(self.spark, self.folder)
        use_range_reads = not self.has("grid_files") and supports_range_reads(
            folder.uri
        )
        return folder if use_range_reads else self._files("grid_files", "*")

    def crop_files(self) -> DataFrame:
        """Read the catalogue sheets, one row per CSV file."""
        return self._files("crop_files", SHEET_GLOB)

    def catalogue(self) -> DataFrame:
        """Read the raw crop catalogue. Its columns vary, so they are validated during cleaning."""
        return _ensure_parallelism(self.raw("crop_catalogue"))

    def trials(self) -> DataFrame:
        """Read crop stand ratings from field trials."""
        return self.checked("crop_trials", schemas.CROP_TRIALS)

    def areas(self) -> DataFrame:
        """Read the bounding boxes of the planning areas."""
        return self.checked("planning_areas", schemas.PLANNING_AREAS)

    def area_crops(self) -> DataFrame:
        """Read the candidate crops for each area."""
        return self.checked("area_crops", schemas.AREA_CROPS)

    def has(self, table: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{table}.parquet")

    def path(self, table: str) -> str:
        """Return the path of the table's current version."""
        return get_table_folder(self.spark, f"{self.folder}/{table}.parquet").path

    def raw(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def checked(self, table: str, schema: Schema) -> DataFrame:
        return conform_to_schema(self.raw(table), schema, table)

    def fingerprint(self, table: str) -> str:
        """Return a digest that changes when the table's files change."""
        return Folder(self.spark, self.path(table)).fingerprint()

    def _files(self, table: str, name_pattern: str) -> DataFrame:
        """Read files stored as rows of ``table``, falling back to the raw files in the folder."""
        if self.has(table):
            return _ensure_parallelism(self.checked(table, schemas.FILES))
        return Folder(self.spark, self.folder).all_files(name_pattern)

    def _restricted(self, grid: DataFrame) -> DataFrame:
        if self.year is not None:
            grid = grid.filter(in_years(col("time"), [self.year]))
        return grid.filter(self.box.holds(col("lat"), col("lon"))) if self.box else grid


# The input to a grid query: a folder path, or ``Inputs`` filtered by year or bounding box.
Source = str | Inputs


def _ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input that is slow to decode if it has far fewer partitions than cores."""
    num_partitions = df.select().rdd.getNumPartitions()
    return (
        df.repartition(get_parallelism(df))
        if 2 * num_partitions < get_parallelism(df)
        else df
    )
