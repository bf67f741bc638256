"""Group near-duplicate documents using min-max hashing with LSH banding.

1. A single pass computes each text's shingle set fingerprint and band buckets. Texts with identical
   sets collapse into one *node*, so exact duplicates add no comparison cost.
2. Each node in a shared bucket is compared with that bucket's leader, its most central member.
   This takes one comparison per member and connects most of a large near-duplicate cluster.
3. Where a bucket's other members still span several groups, a lossless prefix filter selects the
   nodes that could still match, and ``bucket_pairs.py`` generates the few candidate pairs to check.
   As a result, no bucket is truncated and none needs an all-pairs comparison.

Every match is verified against the full shingle sets, and groups are the connected components.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    isnull,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
)

from sunloam.functions.columns import quoted
from sunloam.llm.bucket_pairs import (
    MAX_BUCKET_SIZE,
    find_cross_group_pairs,
    build_parity_bitmaps,
    filter_candidate_pairs,
)
from sunloam.llm.components import connected_components, with_root
from sunloam.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    join_on_row_key,
    kernel_column,
    row_key,
    staged,
    to_struct_array,
    summary,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)
from sunloam.llm.min_max_hash import BandingConfig, shingle_sets
from sunloam.llm.prefix_filter import find_candidate_nodes


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their word shingles is at least ``percent``.

    A bucket with more than about ``crowd`` unmatched texts is split using additional bands. Pairs
    that share only such buckets have a higher false negative rate than ``banding`` alone implies.
    """

    shingle_words: int = 5
    percent: int = 80
    banding: BandingConfig = BandingConfig()
    crowd: int = MAX_BUCKET_SIZE

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true when
    it equals the row's own id.

    Null texts and texts with no words have no shingles and match nothing. Duplicate input rows each
    produce an output row. ``component_id`` is null only if every id in the group is null. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    members = _assign_groups(_select_texts(docs, id_column, text_column), similarity)
    component_ids = summary(
        members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return members.join(component_ids, "group").select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, with its columns unchanged.

    Exactly one row per group is kept, even with null ids or duplicate rows. Texts with no words are
    always kept.
    """
    members = _assign_groups(_select_texts(docs, id_column, text_column), similarity)
    sort_key = struct(isnull("doc_id"), "doc_id", *ROW_KEY)
    representatives = summary(
        members.groupBy("group")
        .agg(
            min_by(struct(*ROW_KEY, "row"), sort_key).alias("winner"),
            count("*").alias("rows"),
        )
        .filter(col("rows") > 1)
    )
    has_representative_key = (col("row_hash") == col("winner.row_hash")) & (
        col("row_check") == col("winner.row_check")
    )
    duplicate_keys = staged(
        members.join(representatives, "group")
        .filter(col("row") != col("winner.row"))
        .select(*ROW_KEY, has_representative_key.alias("twin_of_winner"))
        .distinct()
    )
    join_key = row_key(id_column, text_column)
    key_column = temp_column_name()
    deduplicated = join_on_row_key(
        docs, broadcast_if_small(duplicate_keys), join_key, key_column, "left_anti"
    )
    shared_keys = duplicate_keys.filter("twin_of_winner")
    if shared_keys.isEmpty():
        return deduplicated
    # The anti join also drops representatives that share a key with a duplicate, so restore one each.
    rows_to_restore = join_on_row_key(
        docs, broadcast_if_small(shared_keys), join_key, key_column, "inner"
    )
    return deduplicated.union(
        rows_to_restore.dropDuplicates([key_column]).drop(key_column)
    )


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_id = col(quoted(id_column)).alias("doc_id")
    return docs.select(
        doc_id,
        *row_key(id_column, text_column),
        sanitize_text(text_column).alias("text"),
    )


def _assign_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``row`` id, ``doc_id``, row key, ``n_shingles`` and ``group`` id."""
    sketches = staged(
        _compute_sketches(texts, similarity).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    non_empty_rows = sketches.filter(col("n_shingles") > 0)
    nodes = staged(
        non_empty_rows.groupBy("fingerprint").agg(F.min("row").alias("node"))
    )
    node_sketches = non_empty_rows.join(
        broadcast_if_small(nodes.select("node")), col("row") == col("node")
    )
    memberships = staged(_find_shared_buckets(node_sketches))
    node_centrality = summary(
        memberships.groupBy("node")
        .agg(F.sum("members").alias("centrality"))
        .join(sketches.select(col("row").alias("node"), *ROW_KEY), "node")
    )
    sets = staged(
        _compute_shingle_sets(texts.join(node_centrality, list(ROW_KEY)), similarity)
    )

    non_leaders = _get_non_leader_members(memberships, node_centrality)
    leader_pairs = non_leaders.select("leader", "node").distinct().toDF("left", "right")
    candidate_pairs = filter_candidate_pairs(leader_pairs, sets, similarity.percent)
    roots = connected_components(_confirmed(candidate_pairs, sets, similarity))
    unresolved_memberships = staged(
        _filter_multi_group_buckets(with_root(non_leaders, roots, "node", "group"))
    )
    unresolved_sets = staged(
        sets.join(
            summary(unresolved_memberships.select("node", "group").distinct()), "node"
        )
    )
    remaining_pairs = _find_remaining_pairs(
        unresolved_memberships, unresolved_sets, node_sketches, similarity
    )
    roots = connected_components(
        _confirmed(remaining_pairs, unresolved_sets, similarity), roots
    )

    columns = "row", "doc_id", *ROW_KEY, "n_shingles"
    grouped_rows = non_empty_rows.join(
        with_root(nodes, roots, "node", "group"), "fingerprint"
    )
    empty_rows = sketches.filter(col("n_shingles") == 0).withColumn("group", col("row"))
    return staged(
        grouped_rows.select(*columns, "group").union(
            empty_rows.select(*columns, "group")
        )
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, similarity.shingle_words)
        serialized_sets = sets.binaries().to_pylist()
        digests = [
            hashlib.blake2b(data, digest_size=16).digest() for data in serialized_sets
        ]
        buckets = similarity.banding.buckets(sets).lists()
        return to_struct_array(
            n_shingles=sets.lengths, fingerprint=digests, buckets=buckets
        )

    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    return with_struct_fields(
        texts, kernel_column(lambda: sketch_batch, schema, col("text"))
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node``'s shingles as ``items``, with their ``size`` and ``parity`` bitmap."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, similarity.shingle_words)
        return to_struct_array(
            items=sets.lists(),
            size=sets.lengths,
            parity=build_parity_bitmaps(sets).binaries(),
        )

    schema = "items array<long>, size long, parity binary"
    shingle_struct = kernel_column(lambda: shingle_batch, schema, col("text"))
    return with_struct_fields(
        texts.select("node", "text").distinct(), shingle_struct
    ).drop("text")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one membership row per ``node`` and ``bucket``, for buckets with ``members`` > 1."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = memberships.groupBy("bucket").agg(count("*").alias("members"))
    return memberships.join(summary(bucket_sizes.filter(col("members") > 1)), "bucket")


def _get_non_leader_members(
    memberships: DataFrame, node_centrality: DataFrame
) -> DataFrame:
    """Return all memberships except that of each bucket's ``leader``.

    The leader is the member with the highest centrality, the total size of its shared buckets.
    """
    leader = max_by("node", struct("centrality", *ROW_KEY)).alias("leader")
    leaders = summary(
        memberships.join(node_centrality, "node").groupBy("bucket").agg(leader)
    )
    return memberships.join(leaders, "bucket").filter("node != leader")


def _filter_multi_group_buckets(memberships: DataFrame) -> DataFrame:
    """Keep the memberships of buckets whose members span more than one group."""
    bucket_flags = memberships.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    return memberships.join(summary(bucket_flags.filter("divided")), "bucket").select(
        "bucket", "node", "group"
    )


def _find_remaining_pairs(
    memberships: DataFrame,
    sets: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    candidate_nodes = staged(
        sets.join(summary(find_candidate_nodes(sets, similarity.percent)), "node")
        .select("node", "size", "parity")
        .join(sketches.select("node", "buckets"), "node")
    )
    candidate_memberships = memberships.join(candidate_nodes, "node", "left_semi")
    return find_cross_group_pairs(
        candidate_memberships, candidate_nodes, similarity.percent, similarity.crowd
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    for side in ("right", "left"):
        side_sets = sets.select(
            col("node").alias(side), col("items").alias(f"{side}_items")
        )
        pairs = pairs.join(side_sets, side)
    intersection_size = size(array_intersect("left_items", "right_items")).cast("long")
    total_size = size("left_items").cast("long") + size("right_items")
    is_similar = (
        100 + similarity.percent
    ) * intersection_size >= similarity.percent * total_size
    return pairs.filter(is_similar).select("left", "right")
