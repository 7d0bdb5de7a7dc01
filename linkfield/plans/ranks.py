"""PageRank queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.jobs import pagerank as jobs
from linkfield.operators import rank_reports
from linkfield.operators.pagerank import pagerank
from linkfield.plans.inputs import edge_rows, create_output_dir
from linkfield.sources.changes import (
    apply_changes,
    get_valid_changes,
    get_latest_changes,
)
from linkfield.sources.tables import read_table, table_path
from linkfield.storage.folders import Location
from linkfield.storage.scratch import save, temporary_tables


def pagerank_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and persist two PageRank iterations on the 100-node chains starting at the chain heads."""
    heads_path = table_path(data_dir, "chain_heads")
    return jobs.rank_chains(
        spark, create_output_dir(spark), length=100, rounds=2, heads=heads_path
    )


def pagerank_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one PageRank iteration on the follower graph and return each account's rank and inflow."""
    return jobs.rank_graph(
        spark, table_path(data_dir, "follow_edges"), create_output_dir(spark), rounds=1
    )


def pagerank_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume PageRank from the valid lines of a saved state and run two more iterations."""
    return jobs.resume(
        spark,
        table_path(data_dir, "rank_state_lines"),
        create_output_dir(spark),
        rounds=2,
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until the total absolute rank change in an iteration is at most 0.0001."""
    return jobs.rank_until_converged(
        spark, table_path(data_dir, "follow_edges"), create_output_dir(spark)
    )


def pagerank_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each of ten iterations to check rank mass conservation and convergence rate."""
    return rank_reports.mass_trace(edge_rows(spark, data_dir), rounds=10)


def pagerank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each follower's rank contribution to each followee after two iterations."""
    return rank_reports.contributions(edge_rows(spark, data_dir), rounds=2)


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten iterations of personalized PageRank with the watch list as the teleport set."""
    watched_accounts = read_table(spark, data_dir, "watched_accounts")
    ranks = pagerank(edge_rows(spark, data_dir), rounds=10, favourites=watched_accounts)
    return ranks.select("account_id", "pagerank")


def pagerank_refresh(
    spark: SparkSession, data_dir: str, table: Location | None = None
) -> DataFrame:
    """Apply the change log to the graph and recompute each rank to within 1% relative error.

    Overwrites the ranks in ``table``, warm-starting from them if any exist.
    """
    rank_table = jobs.RankTable(spark, table or create_output_dir(spark))
    with temporary_tables():
        latest_changes = save(
            get_latest_changes(
                get_valid_changes(read_table(spark, data_dir, "follow_changes"))
            )
        )
        edges = apply_changes(
            edge_rows(spark, data_dir).distinct(), latest_changes.table
        ).drop("change_id")
        rank_table.refresh(save(edges).table, relative_error=0.01)
    return rank_table.ranks()


def influence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by PageRank after ten iterations, with follower and triangle counts."""
    return rank_reports.influence(edge_rows(spark, data_dir), rounds=10, count=100)


def watched_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched account's degrees and its PageRank after two iterations."""
    watched_accounts = read_table(spark, data_dir, "watched_accounts")
    return rank_reports.look_up_accounts(
        edge_rows(spark, data_dir), watched_accounts, rounds=2
    )
