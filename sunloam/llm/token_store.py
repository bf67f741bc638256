"""Storage for Huffman-coded token ids, sorted by ascending document id.

A store is a directory with two parts:

- ``shards``: Parquet files with one record per document. ``payload`` holds the codes for its
  ``n_tokens`` ids, MSB first and padded to a byte boundary. ``checkpoints`` holds the bit offset
  of each block of ids, so blocks can be decoded independently. ``offset`` is the number of tokens
  preceding the document in its ``shard``. Spark commits these files, so task retries leave no
  partial output.
- ``codebook.json``: the code length of each token id, the block size, and the starting token
  offset of each shard. It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from sunloam.functions.columns import array_literal, quoted
from sunloam.llm.arrays import Ragged
from sunloam.llm.frames import (
    iter_chunks,
    kernel_column,
    staged,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from sunloam.llm.huffman import HuffmanCode
from sunloam.llm.tokenizing import encode_packed_ids
from sunloam.sources.folder import Folder

CODEBOOK, SHARDS = "codebook.json", "shards"

# With this limit, the decoding table takes 1 MB.
MAX_CODE_BITS = 18
BLOCK_TOKENS = 256


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = MAX_CODE_BITS,
    block: int = BLOCK_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenise each document in full, append ``end_id``, and write a new store at ``path``.

    The Huffman code is built from corpus-wide token frequencies. Documents are encoded after
    sorting, so sampling for range partitioning costs only a scan of the staged token ids.

    Null or empty text is stored as just ``end_id``. Null document ids sort first. Rows with
    duplicate ids are all stored, ordered deterministically by content. An empty input produces an
    empty store. Other columns are dropped.
    """
    ids, id_dtype = encode_packed_ids(
        sanitize_text(text_column), tokenizer_path, end_id
    )
    tokens_df = staged(
        docs.select(col(quoted(id_column)).alias("doc_id"), ids.alias("ids"))
    )
    code = HuffmanCode.for_counts(_count_token_ids(tokens_df, id_dtype), max_bits)

    def encode(packed: pa.Array) -> pa.Array:
        token_ids = _unpack_ids(packed, id_dtype)
        payloads, offsets = code.encode(token_ids, block)
        return to_struct_array(
            n_tokens=token_ids.lengths,
            checkpoints=offsets.lists(),
            payload=payloads.binaries(),
        )

    record_schema = "n_tokens long, checkpoints array<long>, payload binary"
    sort_keys = col("doc_id"), xxhash64("ids")
    # Identical records can be in any order, so salt with the source partition id to reduce skew.
    partitioned_df = tokens_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    encoded_df = with_struct_fields(
        sorted_df, kernel_column(lambda: encode, record_schema, col("ids"))
    ).drop("ids")
    output_schema = StructType(
        [*encoded_df.schema, *StructType.fromDDL("shard int, offset long")]
    )
    records_df = encoded_df.mapInArrow(_with_offsets, output_schema)
    records_df.write.parquet(f"{path}/{SHARDS}", compression="none")

    shards_df = docs.sparkSession.read.parquet(f"{path}/{SHARDS}")
    sizes = dict(shards_df.groupBy("shard").sum("n_tokens").collect())
    starts = accumulate(
        (sizes.get(shard, 0) for shard in range(max(sizes, default=0))), initial=0
    )
    codebook = {
        "code_lengths": code.lengths.tolist(),
        "block": block,
        "shard_starts": list(starts),
    }
    Folder(docs.sparkSession, path).write_json(CODEBOOK, codebook)


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed`` is true, a binary of little-endian 32-bit integers.
    """
    codebook = Folder(spark, path).read_json(CODEBOOK)
    if codebook is None:
        raise FileNotFoundError(f"{path} is not a complete token store")
    code = HuffmanCode(np.array(codebook["code_lengths"], np.uint8))
    block = codebook["block"]

    def decode(payloads: pa.Array, checkpoints: pa.Array, counts: pa.Array) -> pa.Array:
        encoded = (
            Ragged.of_bytes(payloads),
            Ragged.of_lists(checkpoints),
            counts.to_numpy(),
        )
        ids = code.decode(*encoded, block)
        return ids.binaries() if packed else ids.lists()

    input_columns = map(col, ("payload", "checkpoints", "n_tokens"))
    ids = kernel_column(
        lambda: decode, "binary" if packed else "array<int>", *input_columns
    )
    start = array_literal(codebook["shard_starts"], "bigint")[col("shard")] + col(
        "offset"
    )
    shards_df = spark.read.parquet(f"{path}/{SHARDS}")
    return shards_df.select(
        "doc_id", start.alias("start"), "n_tokens", ids.alias("ids")
    )


def _unpack_ids(packed: pa.Array, id_dtype: np.dtype) -> Ragged:
    raw = Ragged.of_bytes(packed)
    return Ragged(raw.values.view(id_dtype), raw.bounds // id_dtype.itemsize)


def _count_token_ids(tokens_df: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Count occurrences of each token id. Tasks and the result hold one counter per vocabulary id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch, "ids"):
                new_totals = np.bincount(
                    _unpack_ids(chunk["ids"], id_dtype).values, minlength=len(totals)
                )
                new_totals[: len(totals)] += totals
                totals = new_totals
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_df = tokens_df.select("ids").mapInArrow(count_partition, "id long, n long")
    ids, totals = (
        column.to_numpy()
        for column in partial_df.groupBy("id").sum("n").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in batches:
        counts = batch["n_tokens"].to_numpy()
        with_shard = batch.append_column(
            "shard", pa.array(np.full(len(batch), shard, np.int32))
        )
        yield with_shard.append_column(
            "offset", pa.array(batch_offset + np.cumsum(counts) - counts)
        )
        batch_offset += counts.sum()
