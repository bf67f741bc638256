"""Prefix filtering to find cross-group set similarity candidates without enumerating pairs.

Items are ordered by ascending frequency across sets. Two sets share nothing before their first
common item, so their overlap is bounded by the shorter suffix starting at that item. A similar pair
must therefore share an item in the prefixes of both sets (Xiao, Wang, Lin and Yu 2008). Frequent
items sort last, so they produce candidates only if they alone could meet the similarity threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number, when

from sunloam.llm.frames import staged, summary


def find_candidate_nodes(sets_df: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each ``node`` that may be ``threshold_percent`` similar to one in another ``group``.

    ``sets_df`` must have the columns ``node``, ``group`` and ``items``.
    """
    sized_df = sets_df.withColumn("size", F.size("items"))
    items_df = sized_df.select("node", "group", "size", explode("items").alias("item"))
    cross_group_items_df = staged(
        items_df.groupBy("item")
        .agg(
            count("*").alias("holders"),
            (F.min("group") < F.max("group")).alias("crosses"),
        )
        .filter("crosses")
    )
    size = col("size").cast("long")
    suffix_length = col("rest").cast("long")
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), desc("item"))
    prefixes_df = staged(
        items_df.join(cross_group_items_df, "item")
        .withColumn("rest", row_number().over(frequency_window))
        .filter(100 * suffix_length >= threshold_percent * size)
        .select("item", "node", "group", size, suffix_length)
    )

    # A pair needs an overlap of t / (100 + t) times the sum of its sizes (t = threshold_percent).
    partner_size_bound = (
        100 + threshold_percent
    ) * suffix_length - threshold_percent * size
    may_be_smaller = partner_size_bound >= threshold_percent * size
    group = col("group")
    bounds_df = prefixes_df.groupBy("item").agg(
        (F.min(group) < F.max(group)).alias("crosses"),
        F.min(when(may_be_smaller, group)).alias("first_group"),
        F.max(when(may_be_smaller, group)).alias("last_group"),
        F.min(when(may_be_smaller, size)).alias("least_size"),
        F.max(when(may_be_smaller, partner_size_bound)).alias("most_reach"),
    )
    may_be_larger = (
        ((group != col("first_group")) | (group != col("last_group")))
        & (partner_size_bound >= threshold_percent * col("least_size"))
        & (col("most_reach") >= threshold_percent * size)
    )
    joined_df = prefixes_df.join(
        summary(bounds_df.filter("crosses AND least_size IS NOT NULL")), "item"
    )
    return joined_df.filter(may_be_smaller | may_be_larger).select("node").distinct()
