"""Follower queries: counts, rankings, degrees and adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.jobs import followers
from linkfield.operators import degrees, estimates, neighbours
from linkfield.plans.inputs import edge_rows, create_output_dir
from linkfield.sources.edges import reverse_edges, drop_self_follows
from linkfield.sources.tables import read_table, table_path

PAGE_SIZE = 500


def follower_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accounts in the raw edge list by follower count, both numerically and lexicographically."""
    counts = followers.rank_followers(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark)
    )
    return degrees.follower_ranking(counts)


def follower_count_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers from one record per line; malformed lines are counted under a null account."""
    return followers.count_by_line(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark)
    )


def follower_count_token_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers from space-separated records, rejecting those with too few fields."""
    return followers.count_by_token(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark)
    )


def follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's followers, with and without duplicate edges."""
    return degrees.distinct_follower_counts(edge_rows(spark, data_dir))


def top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most followed accounts, each with its share of all edges."""
    return degrees.most_followed(edge_rows(spark, data_dir), count=100)


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the node table with each account's in-degree, out-degree and self-follow count."""
    return degrees.degrees(edge_rows(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per degree, to show how skewed the graph is."""
    return degrees.degree_histogram(edge_rows(spark, data_dir))


def one_sided_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with no outgoing edges (sinks) or no incoming edges (sources)."""
    return degrees.find_sources_and_sinks(edge_rows(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sorted list of followees per follower."""
    return neighbours.followee_lists(edge_rows(spark, data_dir))


def follower_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each account's complete follower list, with up to ``PAGE_SIZE`` ids per page."""
    return neighbours.paginate_followers(edge_rows(spark, data_dir), PAGE_SIZE)


def followee_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each account's distinct followees, for adjacency lists too large for a single row."""
    pages = neighbours.paginate_followers(
        reverse_edges(edge_rows(spark, data_dir)), PAGE_SIZE
    )
    return pages.withColumnRenamed("follower_ids", "followee_ids")


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of accounts that follow each other."""
    return neighbours.mutual_pairs(edge_rows(spark, data_dir))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the common follower count and Jaccard index for each pair of watched accounts."""
    edges = drop_self_follows(edge_rows(spark, data_dir))
    return neighbours.shared_followers(
        edges, read_table(spark, data_dir, "watched_accounts")
    )


def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct followers per account to within a few percent, without deduplicating edges."""
    return estimates.distinct_followers(edge_rows(spark, data_dir))


def approx_heavy_followees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least 0.5% of all follows, without counting the other accounts."""
    return estimates.heavy_followees(
        edge_rows(spark, data_dir), share=0.005, error=0.001
    )


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the follower counts without sorting them."""
    return estimates.follower_quantiles(
        edge_rows(spark, data_dir), [500, 900, 990, 999]
    )
