"""Generate cross-group candidate pairs within LSH band buckets without materializing all pairs.

Each member has a *parity bitmap*, in which every shingle flips the bit it hashes to. The Hamming
distance between two bitmaps is a lower bound on the symmetric difference of their sets, so a few
machine words prune most pairs with no false negatives (Sandes, Teodoro and Melo 2017).

Oversized buckets are first split recursively on additional bands, as long as that at least halves
their pair count (Christiani and Pagh 2017). Buckets that remain large are compared in tiles, so no
bucket is truncated.
"""

from collections.abc import Iterator
from itertools import chain, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sunloam.llm.arrays import Ragged, lengths_to_offsets
from sunloam.llm.frames import (
    iter_chunks,
    kernel_column,
    staged,
    stage_and_count,
    summary,
)

# A bucket is oversized if it needs more comparisons than the square of this value.
MAX_BUCKET_SIZE = 2048

# Additional bands per member in a split. A pair with similarity 0.8 shares a third of them.
SPLIT_FANOUT = 8

TILE_SIZE = 1024
_WORDS_PER_BATCH = 1 << 20

# Join roles: members outside a bucket's largest group are the probe side, and all of the bucket's
# members are the build side.
_ASKS, _ASKED_OUTSIDER, _ASKED_INSIDER = range(3)

ColumnOrArray = Column | np.ndarray


def build_parity_bitmaps(sets: Ragged) -> Ragged:
    """Build each set's bitmap: a power-of-two number of 64-bit words, at least 2 bits per item."""
    n_words = 1 << np.ceil(np.log2(np.maximum(sets.lengths / 32, 1))).astype(np.int64)
    offsets = lengths_to_offsets(n_words)
    hashes = sets.values.view(np.uint64) >> 32
    word_idx = (hashes >> 6).view(np.int64) & np.repeat(n_words - 1, sets.lengths)
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        bitmaps, np.repeat(offsets[:-1], sets.lengths) + word_idx, 1 << (hashes & 63)
    )
    return Ragged(bitmaps, offsets)


def filter_candidate_pairs(
    pairs: DataFrame, members: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the (``left``, ``right``) pairs not ruled out by their ``size`` and ``parity``."""

    def hamming_distance(left: bytes, right: bytes) -> int:
        combined = np.frombuffer(left + right, np.uint8)
        width = min(len(left), len(right))
        return np.bitwise_count(_fold_bitmaps(combined[None], width)).sum()

    def kernel(*bitmaps: pa.Array) -> pa.Array:
        return pa.array(
            map(hamming_distance, *(side.to_pylist() for side in bitmaps)), pa.int64()
        )

    for side in ("right", "left"):
        lookup = members.select("node", "size", "parity").toDF(
            side, f"{side}_size", f"{side}_parity"
        )
        pairs = pairs.join(lookup, side)
    distance = kernel_column(
        lambda: kernel, "long", F.col("left_parity"), F.col("right_parity")
    )
    is_candidate = _meets_similarity_threshold(
        distance, F.col("left_size") + F.col("right_size"), threshold_pct
    )
    return pairs.filter(is_candidate).select("left", "right")


def find_cross_group_pairs(
    assignments: DataFrame,
    members: DataFrame,
    threshold_pct: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return candidate (``left``, ``right``) pairs that share a bucket but differ in group.

    ``assignments`` has the columns ``bucket``, ``node`` and ``group``. ``members`` has one row per
    ``node``, with its set ``size``, its ``parity`` bitmap and all of its ``buckets``.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in iter_chunks(batch, "parity"))
        rows = chain.from_iterable(zip(*chunk.to_pydict().values()) for chunk in chunks)
        for _, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            for left, right in _find_close_pairs(
                [row[3:] for row in tile_rows], threshold_pct
            ):
                yield pa.record_batch({"left": left, "right": right})

    with_sizes = _split_large_buckets(
        assignments.withColumn("shared", array("bucket")), members, max_bucket_size
    )
    n_rows, n_cols = (
        ceil(F.col(name) / tile_size) for name in ("outsiders", "members")
    )
    tile_row, tile_col = (
        pmod(xxhash64("node"), n_tiles) for n_tiles in (n_rows, n_cols)
    )
    all_rows, all_cols = (
        explode(sequence(lit(0), n_tiles - 1)) for n_tiles in (n_rows, n_cols)
    )
    outside_largest = F.col("group") != F.col("largest")
    role = when(outside_largest, _ASKED_OUTSIDER).otherwise(_ASKED_INSIDER)
    probe_df = with_sizes.filter(outside_largest).select(
        "bucket", tile_row, all_cols, lit(_ASKS), "node", "group"
    )
    build_df = with_sizes.select("bucket", all_rows, tile_col, role, "node", "group")
    tile_key = "bucket", "row", "col"
    return (
        probe_df.union(build_df)
        .toDF(*tile_key, "role", "node", "group")
        .join(members, "node")
        .select(*tile_key, "role", "node", "group", "size", "parity")
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key)
        .mapInArrow(compare_tiles, "left long, right long")
        .distinct()
    )


def _sizes(assignments: DataFrame, *keys: str) -> DataFrame:
    """Compute ``members``, ``outsiders``, ``largest`` and ``work`` for each multi-group bucket."""
    return (
        assignments.groupBy(*keys, "bucket", "group")
        .count()
        .groupBy(*keys, "bucket")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max(struct("count", "group"))["group"].alias("largest"),
        )
        .filter("outsiders > 0")
        .withColumn("work", F.col("outsiders").cast("double") * F.col("members"))
    )


def _split_large_buckets(
    assignments: DataFrame, members: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Split oversized buckets where that at least halves the comparisons, and add bucket sizes.

    The ``shared`` column lists the bands common to all members of the row's bucket.
    """
    is_oversized = F.col("work") > max_bucket_size**2
    sizes, n_oversized = stage_and_count(_sizes(assignments), is_oversized)
    if not n_oversized:
        return assignments.join(sizes, "bucket")
    oversized = sizes.filter(is_oversized).select(
        F.col("bucket").alias("parent"), "work"
    )
    unused_bands = array_except("buckets", "shared")
    band_idx = pmod(
        F.hash("parent").cast("long") + F.col("branch"), size(unused_bands)
    ).cast("int")
    children = staged(
        assignments.withColumnRenamed("bucket", "parent")
        .join(oversized, "parent", "left_semi")
        .join(members, "node")
        .withColumn("branch", explode(sequence(lit(1), lit(SPLIT_FANOUT))))
        .withColumn("band", when(size(unused_bands) > 0, get(unused_bands, band_idx)))
        .withColumn("bucket", xxhash64("parent", "branch", "band"))
        .select(
            "parent",
            "bucket",
            "node",
            "group",
            expr("array_append(shared, band) AS shared"),
        )
    )
    child_costs = (
        _sizes(children, "parent").groupBy("parent").agg(F.sum("work").alias("left"))
    )
    should_split = 2 * zeroifnull("left") <= F.col("work")
    split_parents = summary(
        oversized.join(child_costs, "parent", "left")
        .filter(should_split)
        .select("parent")
    )
    unsplit = assignments.join(
        split_parents.toDF("bucket"), "bucket", "left_anti"
    ).join(sizes, "bucket")
    child_assignments = children.join(split_parents, "parent", "left_semi").drop(
        "parent"
    )
    return unsplit.unionByName(
        _split_large_buckets(child_assignments, members, max_bucket_size)
    )


def _find_close_pairs(
    tile_rows: list[tuple], threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cross-group pair in a tile that passes the bitmap filter, once per pair."""
    probe_rows, build_rows = {}, {}
    for row in tile_rows:
        (probe_rows if row[0] == _ASKS else build_rows).setdefault(
            len(row[-1]), []
        ).append(row)
    for probe, build in product(
        *(map(_rows_to_arrays, side.values()) for side in (probe_rows, build_rows))
    ):
        (_, probe_nodes, probe_groups, probe_sizes), probe_bitmaps = probe
        (roles, build_nodes, build_groups, build_sizes), build_bitmaps = build
        width = min(probe_bitmaps.shape[1], build_bitmaps.shape[1])
        probe_bitmaps = _fold_bitmaps(probe_bitmaps, width)
        build_bitmaps = _fold_bitmaps(build_bitmaps, width)
        batch_size = max(_WORDS_PER_BATCH // build_bitmaps.size, 1)
        for start in range(0, len(probe_bitmaps), batch_size):
            batch = slice(start, start + batch_size)
            distance = np.bitwise_count(probe_bitmaps[batch, None] ^ build_bitmaps).sum(
                axis=2, dtype=np.int64
            )
            distance = np.maximum(
                distance, np.abs(probe_sizes[batch, None] - build_sizes)
            )
            is_candidate = _meets_similarity_threshold(
                distance, probe_sizes[batch, None] + build_sizes, threshold_pct
            )
            row, col = np.nonzero(
                is_candidate & (probe_groups[batch, None] != build_groups)
            )
            pairs = np.stack([probe_nodes[batch][row], build_nodes[col]])
            pairs = pairs[:, (roles[col] == _ASKED_INSIDER) | (pairs[0] < pairs[1])]
            if pairs.size:
                yield pairs.min(axis=0), pairs.max(axis=0)


def _meets_similarity_threshold(
    distance: ColumnOrArray, total_size: ColumnOrArray, threshold_pct: int
) -> ColumnOrArray:
    """Check whether two sets that differ in ``distance`` items meet the Jaccard threshold."""
    return (100 + threshold_pct) * distance <= (100 - threshold_pct) * total_size


def _rows_to_arrays(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    bitmaps = np.frombuffer(b"".join(row[-1] for row in rows), np.uint64).reshape(
        len(rows), -1
    )
    return np.array([row[:-1] for row in rows], np.int64).T, bitmaps


def _fold_bitmaps(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold bitmaps to ``width`` words, which is equivalent to building them at that width."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)
