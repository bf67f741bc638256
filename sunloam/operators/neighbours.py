"""Exact k-nearest-neighbour search in low dimensions.

A k-d tree, built from median splits of a bounded sample, partitions the points into leaves of
similar size. A search within its own leaf gives each point an upper bound on its search radius. The
point is then replicated only to the other leaves that intersect that radius. Ties are broken by a
hash of the id, so duplicate points spread over many leaves, and those with a radius of zero need no
replication.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, xxhash64

LEAF_SIZE = 512

# Together these cap the sample at about a million points. Larger inputs get larger leaves instead.
_SAMPLE_PER_LEAF = 32
_MAX_DEPTH = 15

# Maximum number of distances that a task holds in memory at once.
_DISTANCE_BATCH_SIZE = 2**20


def nearest_neighbours(
    points_df: DataFrame,
    id_cols: Sequence[str],
    feature_cols: Sequence[str],
    k: int,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours by Euclidean distance, or all if there are fewer.

    The result has ``id_cols``, ``rank``, the neighbour's ids prefixed ``other_``, and ``distance``.
    ``points_df`` is read three times, so it should be materialized or checkpointed.
    """
    id_cols, feature_cols = list(id_cols), list(feature_cols)
    points_df = points_df.select(
        *id_cols, *feature_cols, xxhash64(*id_cols).alias("tiebreak")
    )
    tree = _Splits.fit(points_df, feature_cols, leaf_size)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf_ids = tree.leaves_of(
                _to_feature_matrix(batch, feature_cols), batch["tiebreak"].to_numpy()
            )
            yield batch.append_column("home", pa.array(leaf_ids))

    def replicate_queries(leaf: pa.Table) -> pa.Table:
        vectors = _to_feature_matrix(leaf, feature_cols)
        home_leaf = leaf["home"][0].as_py()
        radius = np.full(len(leaf), np.inf)
        if len(leaf) > k:
            radius = _find_nearest(vectors, vectors, np.arange(len(leaf)), k)[1].max(
                axis=1
            )
        query_idx, leaf_ids = tree.leaves_within(vectors, radius)
        is_remote = leaf_ids != home_leaf
        query_idx = np.concatenate([np.arange(len(leaf)), query_idx[is_remote]])
        leaf_ids = np.concatenate([np.full(len(leaf), home_leaf), leaf_ids[is_remote]])
        queries = leaf.append_column("radius", pa.array(radius)).take(query_idx)
        return queries.append_column("leaf", pa.array(leaf_ids))

    def search_leaf(queries: pa.Table) -> pa.Table:
        vectors = _to_feature_matrix(queries, feature_cols)
        is_local = queries["home"].to_numpy() == queries["leaf"].to_numpy()
        local_idx = np.flatnonzero(is_local)
        self_idx = np.where(is_local, np.cumsum(is_local) - 1, -1)
        nearest_idx, distances = _find_nearest(vectors, vectors[local_idx], self_idx, k)
        in_radius = np.isfinite(distances) & (
            distances <= queries["radius"].to_numpy()[:, None]
        )
        return pa.table(
            {
                **{
                    name: queries[name].take(np.nonzero(in_radius)[0])
                    for name in id_cols
                },
                **{
                    f"other_{name}": queries[name].take(
                        local_idx[nearest_idx[in_radius]]
                    )
                    for name in id_cols
                },
                "distance": distances[in_radius],
            }
        )

    points_ddl = points_df.schema.toDDL()
    pair_df = points_df.select(
        *id_cols, *(col(name).alias(f"other_{name}") for name in id_cols)
    )
    candidates_df = (
        points_df.mapInArrow(assign_leaves, f"{points_ddl}, home long")
        .groupBy("home")
        .applyInArrow(
            replicate_queries, f"{points_ddl}, home long, radius double, leaf long"
        )
        .groupBy("leaf")
        .applyInArrow(search_leaf, f"{pair_df.schema.toDDL()}, distance double")
    )
    rank_window = Window.partitionBy(*id_cols).orderBy(
        "distance", *pair_df.columns[len(id_cols) :]
    )
    return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _Splits:
    """An array-backed, perfect k-d tree in which node ``n`` has children ``2n`` and ``2n + 1``."""

    depth: int
    axis: np.ndarray
    value: np.ndarray
    tiebreak: np.ndarray

    @classmethod
    def fit(
        cls, points_df: DataFrame, feature_cols: Sequence[str], leaf_size: int
    ) -> "_Splits":
        num_points = max(points_df.count(), 1)
        depth = min(math.ceil(math.log2(max(num_points / leaf_size, 1))), _MAX_DEPTH)
        fraction = min(_SAMPLE_PER_LEAF * 2**depth / num_points, 1.0)
        sample = (
            points_df.select(*feature_cols, "tiebreak")
            .sample(fraction, seed=0)
            .toArrow()
        )
        vectors = _to_feature_matrix(sample, feature_cols)
        tiebreaks = sample["tiebreak"].to_numpy()
        num_leaves = 2**depth
        tree = cls(
            depth,
            np.zeros(num_leaves, int),
            np.zeros(num_leaves),
            np.zeros(num_leaves, np.int64),
        )
        indices_by_node = {1: np.arange(len(sample))}
        for node in range(1, num_leaves):
            indices = indices_by_node.pop(node)
            if len(indices):
                axis = vectors[indices].std(axis=0).argmax()
                indices = indices[
                    np.lexsort((tiebreaks[indices], vectors[indices, axis]))
                ]
                median_idx = indices[len(indices) // 2]
                tree.axis[node] = axis
                tree.value[node], tree.tiebreak[node] = (
                    vectors[median_idx, axis],
                    tiebreaks[median_idx],
                )
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = np.split(
                indices, [len(indices) // 2]
            )
        return tree

    def leaves_of(self, vectors: np.ndarray, tiebreaks: np.ndarray) -> np.ndarray:
        node = np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            offset = (
                vectors[np.arange(len(vectors)), self.axis[node]] - self.value[node]
            )
            node = 2 * node + np.where(
                offset == 0, tiebreaks >= self.tiebreak[node], offset > 0
            )
        return node

    def leaves_within(
        self, vectors: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices paired with the leaves whose bounding box is within their radius."""
        point_idx = np.arange(len(vectors))
        node = np.ones(len(vectors), np.int64)
        box_offsets = np.zeros_like(vectors)
        for _ in range(self.depth):
            offset = vectors[point_idx, self.axis[node]] - self.value[node]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = offset
            crosses_split = np.linalg.norm(far_offsets, axis=1) < radius[point_idx]
            near_child = 2 * node + (offset >= 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses_split]])
            node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            box_offsets = np.concatenate([box_offsets, far_offsets[crosses_split]])
        has_positive_radius = radius[point_idx] > 0
        return point_idx[has_positive_radius], node[has_positive_radius]


def _to_feature_matrix(
    table: pa.Table | pa.RecordBatch, feature_cols: Sequence[str]
) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in feature_cols])


def _find_nearest(
    queries: np.ndarray, candidates: np.ndarray, self_idx: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each query's ``k`` nearest candidates, except ``self_idx``."""
    k = min(k, len(candidates))
    nearest_idx = np.zeros((len(queries), k), int)
    distances = np.zeros((len(queries), k))
    if k == 0:
        return nearest_idx, distances
    batch_size = max(_DISTANCE_BATCH_SIZE // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        coords_by_axis = zip(queries[batch].T, candidates.T)
        sq_distances = sum(
            (query[:, None] - candidate) ** 2 for query, candidate in coords_by_axis
        )
        sq_distances[self_idx[batch, None] == np.arange(len(candidates))] = np.inf
        nearest_idx[batch] = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
        distances[batch] = np.sqrt(
            np.take_along_axis(sq_distances, nearest_idx[batch], axis=1)
        )
    return nearest_idx, distances
