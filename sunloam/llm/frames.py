"""DataFrame helpers shared by the corpus operators: text columns, row keys and staged tables."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    xxhash64,
    zeroifnull,
)

from sunloam.functions.columns import quoted
from sunloam.llm.arrays import slice_by_size
from sunloam.runtime import resolve_output_folder

# Approximate input size per kernel call, which bounds the size of its temporary arrays.
CHUNK_BYTES = 1 << 20

# Maximum row count for broadcasting a narrow table (a few numeric values per row).
MAX_BROADCAST_ROWS = 500_000

ROW_KEY = ("row_hash", "row_check")


def sanitize_text(column: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(quoted(column)).cast("string"), lit("")))


def row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns, a 96-bit document key that tolerates null or duplicate ids.

    Rows with the same id and text share a key, and get the same result from every operator.
    """
    key_columns = col(quoted(id_column)), col(quoted(text_column))
    return [
        xxhash64(*key_columns).alias("row_hash"),
        F.hash(*key_columns).alias("row_check"),
    ]


def iter_chunks(
    batch: pa.RecordBatch, column: int | str, chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices with about ``chunk_size`` bytes or list items in ``column``."""
    values = batch.column(column)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return (
        batch[row_slice]
        for row_slice in slice_by_size(
            length_fn(values).fill_null(0).to_numpy(), chunk_size
        )
    )


def kernel_column(
    kernel_factory: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    *columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column computed by an Arrow kernel that ``kernel_factory`` creates once per task.

    The kernel receives one array per input column, chunked by the size of the first column.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in iter_chunks(
                pa.RecordBatch.from_struct_array(batch), 0, chunk_bytes
            ):
                yield kernel(*chunk.columns)

    inputs = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(columns))
    )
    # Kernels are deterministic. The flag only stops a downstream filter from re-evaluating them.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(inputs)


def to_struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    temp_column = temp_column_name()
    struct_df = frame.withColumn(temp_column, struct)
    field_names = struct_df.schema[temp_column].dataType.names
    return struct_df.withColumns(
        {field: col(temp_column)[field] for field in field_names}
    ).drop(temp_column)


def join_on_row_key(
    docs_df: DataFrame,
    keyed_df: DataFrame,
    key_columns: list[Column],
    struct_name: str,
    how: str,
) -> DataFrame:
    """Join ``keyed_df`` on its ``ROW_KEY`` columns, nesting its row in the column ``struct_name``."""
    conditions = [
        column == col(struct_name)[field] for column, field in zip(key_columns, ROW_KEY)
    ]
    return docs_df.join(
        keyed_df.select(F.struct("*").alias(struct_name)), conditions, how
    )


def group_round_robin(
    frame: DataFrame, group_column: str, num_groups: int
) -> GroupedData:
    """Group by an integer id below ``num_groups``, partitioning round-robin instead of by hash."""
    num_partitions = min(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), num_groups
    )
    return frame.repartitionById(num_partitions, group_column).groupBy(group_column)


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared folder, where it survives executor loss.

    Unlike a checkpoint, the table is compressed, columnar and gives Spark accurate size statistics.
    """
    path = resolve_output_folder(frame.sparkSession)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage_and_count(frame: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Stage ``frame`` and count the rows matching ``condition`` in a single pass."""
    observation = Observation()
    staged_df = staged(frame.observe(observation, count_if(condition).alias("rows")))
    return staged_df, observation.get["rows"]


def summary(aggregated_df: DataFrame, item_count: Column | None = None) -> DataFrame:
    """Stage a narrow aggregate for joining back to its source rows, broadcasting it if small.

    Spark can split a skewed join key only if neither side is aggregated in the same stage. For rows
    that contain arrays, ``item_count`` counts each element as a row towards the broadcast limit.
    """
    observation = Observation()
    row_count = count("*") + zeroifnull(
        F.sum(lit(0) if item_count is None else item_count)
    )
    staged_df = staged(aggregated_df.observe(observation, row_count.alias("rows")))
    return (
        broadcast(staged_df)
        if observation.get["rows"] <= MAX_BROADCAST_ROWS
        else staged_df
    )


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it is small. Otherwise it is shuffled."""
    return (
        broadcast(narrow_df) if narrow_df.count() <= MAX_BROADCAST_ROWS else narrow_df
    )
