"""Reports built on PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.frames import create_small_dataframe
from linkfield.operators.degrees import (
    follower_rank_offsets,
    count_edge_copies,
    rank_top_rows,
)
from linkfield.operators.pagerank import pagerank, pagerank_run
from linkfield.operators.skew import LookupTable
from linkfield.operators.triangle_updates import get_edge_neighbourhood
from linkfield.operators.triangles import count_triangles_per_account, cycles

# Rank changes below this are floating-point noise and are reported as 0.
TOLERANCE = 1e-9


def mass_trace(edges: DataFrame, rounds: int) -> DataFrame:
    """Return the redistributed dangling mass, total rank, top rank and total rank change per iteration."""
    with pagerank_run(edges) as run:
        history = [run.advance() for _ in range(rounds if run.accounts else 0)]
    rows = [
        (
            round_no,
            stats.dangling_mass,
            stats.total_rank,
            stats.top_rank,
            stats.total_change,
        )
        for round_no, stats in enumerate(history, start=1)
    ]
    schema = "round_no int, dangling_mass double, total_rank double, top_rank double, rank_change double"
    trace = create_small_dataframe(edges.sparkSession, rows, schema)
    return trace.withColumn(
        "rank_change", F.expr(f"if(rank_change < {TOLERANCE}, 0, rank_change)")
    )


def contributions(edges: DataFrame, rounds: int) -> DataFrame:
    """Return each distinct edge's rank ``contribution`` and its ``inflow_share`` at the destination."""
    # Run one extra iteration, whose inflow is the sum of these ranks' contributions.
    ranks = pagerank(edges, rounds + 1).selectExpr(
        "account_id",
        "in_degree + out_degree AS degree",
        "try_divide(previous, out_degree) AS share",
        "inflow",
    )
    flows = LookupTable(ranks, "account_id", weight="degree").attach_to_ends(
        count_edge_copies(edges), "share", "inflow"
    )
    return flows.selectExpr(
        "src",
        "dst",
        "src_share * copies AS contribution",
        "src_share * copies / dst_inflow AS inflow_share",
    )


def influence(edges: DataFrame, rounds: int, count: int) -> DataFrame:
    """Return the top accounts by PageRank, with their follower count, follower rank and triangle count.

    Ranks are compared at nine significant digits so that floating-point error does not break ties.
    """
    ranks = pagerank(edges, rounds).selectExpr(
        "account_id", "pagerank", "in_degree AS followers"
    )
    rounded = F.format_string("%.8e", "pagerank").cast("double")
    top_df = rank_top_rows(
        ranks.withColumn("rounded", rounded),
        [F.desc("rounded"), F.asc("account_id")],
        count,
    )
    top_df = top_df.select("account_id", "place", "pagerank", "followers")
    top_rows = top_df.collect()
    outgoing_edges = edges.filter(
        F.col("src").isin([row["account_id"] for row in top_rows])
    )
    triangle_counts = count_triangles_per_account(
        cycles(get_edge_neighbourhood(edges, outgoing_edges))
    )
    return (
        create_small_dataframe(edges.sparkSession, top_rows, top_df.schema.toDDL())
        .join(follower_rank_offsets(ranks), "followers")
        .join(triangle_counts, "account_id", "left")
        .selectExpr(
            *top_df.columns,
            "ahead + 1 AS follower_place",
            "coalesce(triangles, 0) AS triangles",
        )
    )


def look_up_accounts(edges: DataFrame, accounts: DataFrame, rounds: int) -> DataFrame:
    """Return the degrees and rank of the given accounts. Accounts not in the graph have a null rank."""
    account_ids = accounts.select("account_id").dropna().distinct()
    ranks = (
        pagerank(edges, rounds)
        .drop("previous", "inflow")
        .join(account_ids, "account_id", "left_semi")
    )
    return account_ids.join(ranks, "account_id", "left").fillna(
        0, ["in_degree", "out_degree"]
    )
