"""Iterative graph traversals that run until convergence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkfield.operators.degrees import degrees
from linkfield.operators.routes import MinValueState, routed
from linkfield.operators.skew import LookupTable
from linkfield.session import bind_to_session
from linkfield.storage.scratch import releasing_scratch


@releasing_scratch
def hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable account's nearest source and distance in ``hops``, breaking ties by lowest id.

    ``sources`` lists ``account_id`` values; those with no edges are ignored. The search is
    breadth-first: each iteration sends messages only from the frontier and writes only the updates.
    """
    accounts = LookupTable(degrees(edges), "account_id", weight="out_degree")
    seeds = accounts.table.join(sources, "account_id", "left_semi")
    seeds = seeds.selectExpr(
        "account_id", "struct(0 AS hops, account_id AS source_id) AS way"
    )
    with routed(
        edges.selectExpr("src AS account_id", "dst AS target"), accounts
    ) as routes:
        distances = MinValueState(routes.adopt(seeds))
        while distances.has_news:
            messages = routes.send(distances.news)
            distances.offer(
                messages.selectExpr(
                    "target", "struct(way.hops + 1 AS hops, way.source_id AS source_id)"
                )
            )
    return bind_to_session(edges.sparkSession, distances.current).select(
        "account_id", "way.*"
    )
