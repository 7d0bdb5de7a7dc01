"""Enumerate two-hop paths ``x -> y -> z``, or count them without enumeration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.operators.degrees import (
    group_by_pair,
    degrees,
    count_edge_copies,
    estimate_degrees,
)
from linkfield.operators.skew import NO_HOT_KEYS, HotKeys, LookupTable, salted_join
from linkfield.session import HOT_KEY_THRESHOLD

# Duplicates of an edge are exploded in chunks of this size, which can go to different tasks.
COPIES_PER_CHUNK = 256
# Number of rows that the path join reads and writes for an account.
PATH_VOLUME = "(in_degree + 1D) * (out_degree + 1D)"
IS_FOLLOWED = "in_degree >= out_degree"


def find_skewed_accounts(account_degrees: DataFrame) -> LookupTable:
    """Return the intermediate accounts whose path ``volume`` is too large for a single task."""
    volumes = account_degrees.withColumn("volume", F.expr(PATH_VOLUME))
    return LookupTable(
        volumes.filter(F.col("volume") > HOT_KEY_THRESHOLD.of(volumes.sparkSession)),
        "account_id",
        weight="volume",
        followed=F.count_if(F.expr(IS_FOLLOWED)),
        most_followees=F.expr("nvl(max(out_degree), 0)"),
    )


def join_steps(
    left: DataFrame, right: DataFrame, skewed: LookupTable, right_rows: float = math.inf
) -> DataFrame:
    """Shuffle join the edges into account ``y`` (``left``) with the edges out of it (``right``).

    For skewed accounts, the larger side is salted across tasks and the other side is replicated.
    """

    def get_hot_keys(num_keys: int, condition: str) -> HotKeys:
        return (
            HotKeys.weighed(skewed.table.filter(condition), "account_id", "volume")
            if num_keys
            else NO_HOT_KEYS
        )

    left_hot_keys = get_hot_keys(skewed.totals["followed"], IS_FOLLOWED)
    right_hot_keys = get_hot_keys(
        skewed.rows - skewed.totals["followed"], f"NOT {IS_FOLLOWED}"
    )
    return salted_join(
        left, right, ["y"], left_hot_keys, right_hot_keys, right_rows=right_rows
    )


def distinct_two_paths(edges: DataFrame) -> DataFrame:
    """Return the paths ``x, y, z`` where ``x != z``. ``edges`` must already be deduplicated."""
    joined = join_steps(
        edges.toDF("x", "y"),
        edges.toDF("y", "z"),
        find_skewed_accounts(estimate_degrees(edges)),
    )
    return joined.filter("x != z").select("x", "y", "z")


def chunk_edges(edges: DataFrame) -> DataFrame:
    """Group duplicate edges into distinct ``src, dst, copies, earlier`` chunks that salting can distribute."""
    return split_copies_into_chunks(count_edge_copies(edges))


def split_copies_into_chunks(edge_counts: DataFrame) -> DataFrame:
    """Split each row's ``copies`` into chunks, with each chunk's offset in ``earlier``."""
    chunks = edge_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK})) AS earlier"
    )
    return chunks.selectExpr(
        "src",
        "dst",
        f"int(least(copies - earlier, {COPIES_PER_CHUNK})) AS copies",
        "earlier",
    )


def two_hop_paths(edges: DataFrame, returning: bool = False) -> DataFrame:
    """Return one ``x, y, z`` row per pair of consecutive edge rows, so duplicate edges multiply the paths.

    Paths that end where they start are excluded unless ``returning`` is set.
    """
    chunks = chunk_edges(edges)
    first_hop = chunks.toDF("x", "y", "xy", "xy_piece")
    second_hop = chunks.toDF("y", "z", "yz", "yz_piece")
    paths = join_steps(first_hop, second_hop, find_skewed_accounts(degrees(edges)))
    if not returning:
        paths = paths.filter("x != z")
    return paths.selectExpr("x", "y", "explode(array_repeat(z, xy * yz)) AS z")


def count_edges_per_pair(edges: DataFrame) -> DataFrame:
    """Count edges per pair ``low <= high``: ``up`` (low to high), ``down`` (high to low) and ``own`` (self-loops)."""
    return group_by_pair(edges, low="least(src, dst)", high="greatest(src, dst)").agg(
        F.expr("sum(if(src < dst, copies, 0)) AS up"),
        F.expr("sum(if(src > dst, copies, 0)) AS down"),
        F.expr("sum(if(src = dst, copies, 0)) AS own"),
    )


def neighbour_totals(
    links: DataFrame, by: Sequence[str] = (), **totals: str
) -> DataFrame:
    """Aggregate ``count_edges_per_pair`` output by account and ``by`` columns, without enumerating paths.

    ``loops`` counts self-loops, ``incoming`` and ``outgoing`` count the other edges, and
    ``round_trips`` counts paths to a neighbour and back. ``totals`` adds SQL aggregates over
    ``sent`` and ``received``, the edge counts to and from each neighbour.
    """
    endpoints = links.selectExpr(
        *by,
        "stack(2, low, up, down, own, high, down, up, 0L) AS (account_id, sent, received, own)",
    )
    totals = {
        "loops": "sum(own)",
        "incoming": "sum(received)",
        "outgoing": "sum(sent)",
        "round_trips": "sum(sent * received)",
        **totals,
    }
    return endpoints.groupBy(*by, "account_id").agg(
        *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in totals.items())
    )


def count_paths_per_account(edges: DataFrame) -> DataFrame:
    """Count the total, returning and onward two-hop paths through each account."""
    return (
        neighbour_totals(count_edges_per_pair(edges))
        .selectExpr(
            "account_id",
            "(incoming + loops) * (outgoing + loops) AS all_paths",
            "round_trips + loops * loops AS returning_paths",
        )
        .filter("all_paths > 0")
        .withColumn("onward_paths", F.expr("all_paths - returning_paths"))
    )
