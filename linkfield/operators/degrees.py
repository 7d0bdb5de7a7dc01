"""Follower counts, degrees and rankings. All edge rows count, including duplicates and self-follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from linkfield.frames import run_concurrently
from linkfield.functions.random import uniform
from linkfield.operators.numbering import with_row_number
from linkfield.operators.skew import (
    SAMPLED_COPIES,
    HotKeys,
    LookupTable,
    estimate_aggregation_partitions,
)
from linkfield.session import HOT_KEY_THRESHOLD

APPROX_DEGREE_UNIT = 8


def follower_counts(edges: DataFrame) -> DataFrame:
    """Return ``account_id, followers`` for every account with at least one follower."""
    return edges.groupBy(F.col("dst").alias("account_id")).agg(
        F.expr("count(*) AS followers")
    )


def merge_frequent_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return all edges as ``src, dst, copies``, and the partition count needed to aggregate them.

    Only edges with too many duplicates for one task are pre-aggregated, so no task builds a hash table
    of its entire input. Those edges are detected by sampling, which does not affect any edge's total copies.
    """
    spark = edges.sparkSession
    threshold = HOT_KEY_THRESHOLD.of(edges.sparkSession)
    sample_weight = max(1, threshold // SAMPLED_COPIES)
    rows = edges.selectExpr("src", "dst", "1L AS copies", "xxhash64(src, dst) AS pair")
    sampled = (
        rows.sample(1 / sample_weight, seed=0)
        .groupBy("pair")
        .agg(F.expr(f"{sample_weight} * count(*) AS copies"))
    )
    estimated_rows, max_copies = sampled.selectExpr(
        "nvl(sum(copies), 0)", "nvl(max(copies), 0)"
    ).first()
    if max_copies > threshold:
        rows = HotKeys.weighed(sampled, "pair", "copies").with_slices(rows, "pair")
        rows = (
            rows.filter("_slices = 1")
            .drop("pair", "_slices")
            .union(count_edge_copies(rows.filter("_slices > 1")))
        )
    return rows.drop("pair"), estimate_aggregation_partitions(spark, estimated_rows)


def group_by_pair(edges: DataFrame, **key_exprs: str) -> GroupedData:
    """Group edges and their ``copies`` by two named endpoint expressions, keeping task size bounded.

    Duplicates are rare within a task, so the edges are shuffled before they are aggregated.
    """
    rows, num_partitions = merge_frequent_edges(edges)
    rows = rows.withColumns({name: F.expr(expr) for name, expr in key_exprs.items()})
    return rows.repartition(num_partitions, *key_exprs).groupBy(*key_exprs)


def count_edge_copies(edges: DataFrame) -> DataFrame:
    """Return each distinct edge with its row count as ``copies``."""
    return edges.groupBy("src", "dst").agg(F.expr("count(*) AS copies"))


def distinct_follower_counts(edges: DataFrame) -> DataFrame:
    """Return each account's ``followers`` and ``distinct_followers``, which ignores duplicate edges."""
    return (
        group_by_pair(edges, src="src", dst="dst")
        .agg(F.expr("sum(copies) AS copies"))
        .groupBy(F.col("dst").alias("account_id"))
        .agg(
            F.expr("sum(copies) AS followers"), F.expr("count(*) AS distinct_followers")
        )
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Compute ``account_id, in_degree, out_degree, self_follows`` for every account in one pass."""
    endpoints = edges.selectExpr(
        "posexplode(array(src, dst)) AS (side, account_id)", "src", "dst"
    )
    return endpoints.groupBy("account_id").agg(
        F.expr("count_if(side = 1) AS in_degree"),
        F.expr("count_if(side = 0) AS out_degree"),
        F.expr("count_if(side = 0 AND src = dst) AS self_follows"),
    )


def estimate_degrees(edges: DataFrame) -> DataFrame:
    """Estimate ``in_degree`` and ``out_degree`` from a hash-based sample of the edges.

    The estimates identify hubs at a fraction of the cost of exact degrees. They are used only for
    partitioning, never to compute a result.
    """
    sampled = degrees(edges.filter(uniform(0, "src", "dst") <= 1 / APPROX_DEGREE_UNIT))
    scaled = (
        f"{APPROX_DEGREE_UNIT} * {name} AS {name}"
        for name in ("in_degree", "out_degree")
    )
    return sampled.selectExpr("account_id", *scaled)


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Count ``accounts`` and cumulative ``accounts_at_least`` per ``direction`` and ``degree``.

    Distinct degrees sum to at most the number of edges M, so the window runs over no more
    than sqrt(2M) + 1 rows.
    """
    unpivoted = degrees(edges).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    histogram = unpivoted.groupBy("direction", "degree").agg(
        F.expr("count(*) AS accounts")
    )
    degree_desc_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return histogram.withColumn(
        "accounts_at_least", F.sum("accounts").over(degree_desc_window)
    )


def find_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Return accounts with no outgoing edges (``dangling``) or no incoming edges (``unfollowed``)."""
    return (
        degrees(edges)
        .filter("in_degree = 0 OR out_degree = 0")
        .selectExpr(
            "account_id",
            "if(out_degree = 0, 'dangling', 'unfollowed') AS kind",
            "in_degree + out_degree AS edges",
        )
    )


def follower_order(lexicographic: bool = False) -> list[Column]:
    """Return sort keys: followers descending, then account id. Lexicographic order gives 9, 80, 100."""
    followers = F.col("followers")
    return [
        (followers.cast("string") if lexicographic else followers).desc(),
        F.asc("account_id"),
    ]


def rank_top_rows(df: DataFrame, order_by: list[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows with their rank as ``place``. The limit is applied before the window."""
    top = df.orderBy(*order_by).limit(count)
    return top.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def most_followed(edges: DataFrame, count: int) -> DataFrame:
    """Return the most followed accounts with their rank (``place``) and fraction of all edges (``edge_share``)."""
    edge_share = F.col("followers") / edges.agg(F.count("*")).scalar()
    top = rank_top_rows(follower_counts(edges), follower_order(), count)
    return top.select(
        "account_id", "place", "followers", edge_share.alias("edge_share")
    )


def follower_rank_offsets(counts: DataFrame) -> DataFrame:
    """Return ``accounts`` and the rank offsets ``ahead`` and ``ahead_as_text`` for each follower count.

    Like the degree histogram, this table has at most sqrt(2M) + 1 rows for M edges.
    """
    histogram = counts.groupBy("followers").agg(F.expr("count(*) AS accounts"))
    return histogram.selectExpr(
        "*",
        "sum(accounts) OVER (ORDER BY followers DESC) - accounts AS ahead",
        "sum(accounts) OVER (ORDER BY string(followers) DESC) - accounts AS ahead_as_text",
    )


def follower_ranking(counts: DataFrame) -> DataFrame:
    """Add each account's numeric rank (``place``) and lexicographic rank (``text_place``).

    Ties are ordered the same way in both rankings, so a single sort is enough.
    """
    offsets, ranked = run_concurrently(
        counts.sparkSession,
        lambda: LookupTable(
            follower_rank_offsets(counts), "followers", weight="accounts"
        ),
        lambda: with_row_number(counts, "place", follower_order()),
    )
    ranked = offsets.attach(ranked, "followers", shift="ahead_as_text - ahead")
    return ranked.selectExpr(
        "account_id", "followers", "place", "place + shift AS text_place"
    )
