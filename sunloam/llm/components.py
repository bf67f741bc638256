"""Connected components using only joins and partial aggregations.

In each iteration, every node points to its smallest neighbour, pointer jumping resolves the roots,
and the resulting trees are contracted. No task ever holds all the edges of a node. Each iteration
is staged to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from sunloam.llm.frames import staged, stage_and_count


def connected_components(
    edges: DataFrame, previous_roots: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``left`` and ``right``. Root nodes have no row of their own. Pass an
    earlier result as ``previous_roots`` to update it incrementally with the new edges.
    """
    roots = new_roots = previous_roots
    while True:
        if new_roots is not None:
            edges = with_root(
                with_root(edges, new_roots, "left", "left"), new_roots, "right", "right"
            )
        endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        cross_edges = edges.filter(col("left") != col("right")).select(*endpoints)
        edges, n_remaining = stage_and_count(cross_edges, lit(True))
        pointers = edges.groupBy(col("right").alias("node")).agg(
            F.min("left").alias("root")
        )
        if not n_remaining:
            return (pointers if roots is None else roots).select("node", "root")
        new_roots = _compress_paths(pointers)
        if roots is None:
            roots = new_roots
        else:
            roots = staged(
                with_root(roots, new_roots, "root", "root").unionByName(new_roots)
            )


def with_root(
    df: DataFrame, roots: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Set ``output_column`` to the root of ``node_column``, defaulting to the node itself."""
    lookup = roots.select(col("node").alias(node_column), col("root").alias("reached"))
    joined = df.join(lookup, node_column, "left")
    return joined.withColumn(output_column, coalesce("reached", node_column)).drop(
        "reached"
    )


def _compress_paths(pointers: DataFrame) -> DataFrame:
    while True:
        next_hop = with_root(pointers, pointers, "root", "further")
        next_hop, n_changed = stage_and_count(next_hop, col("further") != col("root"))
        pointers = next_hop.select("node", col("further").alias("root"))
        if not n_changed:
            return pointers
