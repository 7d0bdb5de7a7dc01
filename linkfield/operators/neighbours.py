"""Direct neighbourhoods: lists of followees and followers, mutual follows, shared followers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkfield.operators.degrees import group_by_pair
from linkfield.operators.numbering import with_row_number
from linkfield.operators.skew import (
    HotKeys,
    estimate_aggregation_partitions,
    tune_shuffle_partitions,
)


def followee_lists(edges: DataFrame) -> DataFrame:
    """Return each follower's sorted list of ``followees``, including duplicates.

    Each list is a single value, so it must fit in one task's memory. For graphs where it might not,
    apply ``paginate_followers`` to the reversed edges.
    """
    adjacency_lists = edges.groupBy(F.col("src").alias("account_id")).agg(
        F.expr("sort_array(collect_list(dst)) AS followees")
    )
    return adjacency_lists.withColumn("out_degree", F.size("followees").cast("bigint"))


def paginate_followers(edges: DataFrame, page_size: int) -> DataFrame:
    """Split each account's distinct followers into numbered pages, in ascending order.

    Non-hub accounts are deduplicated, numbered and paginated with a single shuffle. The followers of
    hubs are range-sorted across many tasks instead. In both cases the partition count scales with the edge count.
    """
    hubs = HotKeys.counted(edges, "dst")
    flagged = hubs.with_slices(edges, "dst")
    page_no = F.expr(f"int((position - 1) div {page_size}) + 1")

    def aggregate_pages(numbered: DataFrame) -> DataFrame:
        return numbered.groupBy(F.col("dst").alias("account_id"), "page_no").agg(
            F.expr("sort_array(collect_list(src)) AS follower_ids")
        )

    num_partitions = estimate_aggregation_partitions(edges.sparkSession, edges.count())
    non_hub_edges = (
        flagged.filter("_slices = 1")
        .drop("_slices")
        .repartition(num_partitions, "dst")
        .distinct()
    )
    position = F.row_number().over(Window.partitionBy("dst").orderBy("src"))
    non_hub_pages = aggregate_pages(
        non_hub_edges.withColumn("position", position).withColumn("page_no", page_no)
    )
    if not hubs:
        return non_hub_pages
    hub_edges = flagged.filter("_slices > 1").drop("_slices")
    num_hub_edges = hub_edges.count()
    hub_edges = tune_shuffle_partitions(hub_edges, num_hub_edges).distinct()
    hub_edges = with_row_number(
        hub_edges, "position", ["src"], within=["dst"], groups=hubs.count
    )
    num_partitions = estimate_aggregation_partitions(edges.sparkSession, num_hub_edges)
    return non_hub_pages.union(
        aggregate_pages(
            hub_edges.withColumn("page_no", page_no).repartition(
                num_partitions, "dst", "page_no"
            )
        )
    )


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """Return the pairs ``account_a < account_b`` that follow each other, using a single aggregation."""
    pairs = group_by_pair(
        edges, account_a="least(src, dst)", account_b="greatest(src, dst)"
    )
    directions = pairs.agg(F.expr("min(src) != max(src) AS both_ways"))
    return directions.filter("both_ways").drop("both_ways")


def shared_followers(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute ``common_followers`` and ``jaccard`` for the pairs of ``accounts`` that share a follower.

    Followers are first counted by the subset of ``accounts`` that they follow, so pairs are generated
    once per distinct subset rather than once per follower.
    """
    incoming_edges = edges.join(
        accounts.selectExpr("account_id AS dst"), "dst", "left_semi"
    ).distinct()
    follower_counts = incoming_edges.groupBy("dst").count()
    followee_set_counts = (
        incoming_edges.groupBy("src")
        .agg(F.expr("sort_array(collect_list(dst)) AS listed"))
        .filter("size(listed) > 1")
        .groupBy("listed")
        .count()
    )
    pairs = (
        followee_set_counts.selectExpr("*", "posexplode(listed) AS (i, account_a)")
        .selectExpr("*", "explode(slice(listed, i + 2, size(listed))) AS account_b")
        .groupBy("account_a", "account_b")
        .agg(F.sum("count").alias("common_followers"))
    )
    return (
        pairs.join(follower_counts.toDF("account_a", "followers_a"), "account_a")
        .join(follower_counts.toDF("account_b", "followers_b"), "account_b")
        .selectExpr(
            "account_a",
            "account_b",
            "common_followers",
            "common_followers / (followers_a + followers_b - common_followers) AS jaccard",
        )
    )
