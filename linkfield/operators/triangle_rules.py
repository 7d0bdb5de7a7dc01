"""Triangle counts under four rules, which differ only on duplicate edges and self-follows.

Each rule counts hits, three per triangle:

``simple``    ordered triples of distinct accounts with x->y, y->z and z->x.
``walks``     ordered triples of edge rows x->y, y->z, z->x; duplicates multiply the count.
``exists``    ordered pairs of edge rows x->y, y->z for which some z->x exists.
``rotation``  triples with exactly three votes, where each path with x different from z votes for
              its three rotations. Duplicates cause both false negatives and false positives.

No rule requires enumerating paths. A hit either lies on a 3-cycle, where it is counted from the
edge multiplicities, or involves only one account and its direct neighbours.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.frames import run_concurrently, create_small_dataframe
from linkfield.operators.degrees import count_edge_copies
from linkfield.operators.paths import count_edges_per_pair, neighbour_totals
from linkfield.operators.skew import is_broadcastable, with_shuffle_hint
from linkfield.operators.triangles import (
    RankedNeighbours,
    find_high_degree_accounts,
    with_edge_orientation,
)
from linkfield.sources.edges import filter_by_max_id
from linkfield.storage.scratch import save

log = logging.getLogger(__name__)

RULES = ("simple", "walks", "exists", "rotation")
UNBOUNDED_MAX_ID = 2**63 - 1

# Each cycle's contribution to the counts, given the multiplicities of its three edges.
CYCLE_TERMS = {
    "simple_hits": "3",
    "walks_hits": "3 * xy * yz * zx",
    "exists_hits": "xy * yz + yz * zx + zx * xy",
    # ACCOUNT_TERMS counts every path of multiplicity 3. Subtract those on a cycle, which exceed three votes.
    "rotation_hits": """3 * (
        int(greatest(xy, yz, zx) = 1) - int(xy * yz = 3) - int(yz * zx = 3) - int(zx * xy = 3)
    )""",
}

# Counts of mutual-follow edges, and of open paths that get exactly three votes due to duplicates.
NEIGHBOUR_AGGREGATES = {
    "mutual_copies": "sum(if(sent > 0 AND received > 0, sent + received, 0))",
    "threefold_paths": """
        count_if(received = 1) * count_if(sent = 3) + count_if(received = 3) * count_if(sent = 1)
        - count_if(sent * received = 3)
    """,
    "threefold_loop_paths": """CASE sum(own)
        WHEN 1 THEN count_if(sent + received = 3) WHEN 3 THEN count_if(sent + received = 1) ELSE 0
    END""",
}

# Each account's contribution to the counts. It contributes closed walks only if it has a self-follow.
ACCOUNT_TERMS = {
    "accounts": "1",
    "edges": "outgoing + loops",
    "paths": "incoming * outgoing - round_trips + loops * (incoming + outgoing)",
    "walks_hits": "loops * loops * loops + 3 * loops * round_trips",
    "exists_hits": "if(loops > 0, loops * loops + loops * mutual_copies + round_trips, 0)",
    "rotation_hits": "3 * (threefold_paths + threefold_loop_paths)",
}


def compute_totals_by_max_id(
    edges: DataFrame, max_ids: Sequence[int] = (UNBOUNDED_MAX_ID,)
) -> DataFrame:
    """Return one row of totals per ``max_id``, over the edges whose endpoints are both at most that id.

    The totals are ``accounts``, ``edges``, two-hop ``paths`` excluding round trips, and ``<rule>_hits``
    for every rule. Cycles are enumerated once for all cutoffs, and Catalyst prunes unselected counts.
    """
    edges = filter_by_max_id(edges, max(max_ids))
    max_id = F.explode(F.lit(sorted(set(max_ids))).cast("array<bigint>"))

    def expand_by_max_id(df: DataFrame, highest_id_expr: str) -> DataFrame:
        return df.withColumn("max_id", max_id).filter(f"{highest_id_expr} <= max_id")

    def select_terms(df: DataFrame, formulas: dict[str, str]) -> DataFrame:
        return df.selectExpr(
            "max_id", *(f"{term} AS {name}" for name, term in formulas.items())
        )

    neighbours, pair_counts = run_concurrently(
        edges.sparkSession,
        lambda: RankedNeighbours(edges),
        lambda: save(
            count_edges_per_pair(edges),
            repeated=F.expr("count_if(up > 1) + count_if(down > 1)"),
        ),
    )
    edge_counts = pair_counts.table.selectExpr(
        "stack(2, low, high, up, high, low, down) AS (src, dst, copies)"
    )
    cycles_df = neighbours.valued_cycles(
        edge_counts.filter("copies > 1"), pair_counts.totals["repeated"]
    )
    cycles_df = expand_by_max_id(cycles_df.fillna(1), "greatest(x, y, z)")
    accounts = neighbour_totals(
        expand_by_max_id(pair_counts.table, "high"), ["max_id"], **NEIGHBOUR_AGGREGATES
    )
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ACCOUNT_TERMS | CYCLE_TERMS
    ]
    return (
        create_small_dataframe(
            edges.sparkSession, [[cutoff] for cutoff in max_ids], "max_id bigint"
        )
        .unionByName(select_terms(accounts, ACCOUNT_TERMS), allowMissingColumns=True)
        .unionByName(select_terms(cycles_df, CYCLE_TERMS), allowMissingColumns=True)
        .groupBy("max_id")
        .agg(*totals)
    )


def compare_rules(edges: DataFrame) -> DataFrame:
    """Return one row per ``rule`` with its ``hits`` and the resulting number of ``triangles``."""
    stack_args = ", ".join(f"'{rule}', {rule}_hits" for rule in RULES)
    hits = compute_totals_by_max_id(edges).selectExpr(
        f"stack({len(RULES)}, {stack_args}) AS (rule, hits)"
    )
    return hits.withColumn("triangles", F.expr("hits div 3"))


def count_closed_walks_by_join(edges: DataFrame, replicate: bool) -> DataFrame:
    """Compute ``edges, walks_hits`` by joining two-hop paths to their closing edges.

    Only the rotation of a walk with its lowest-ranked account in the middle is built, which avoids
    fan-out through hubs. With ``replicate``, the edges are broadcast if they are within the row
    limit, and no paths are shuffled. The ``method`` column reports the join strategy used.
    """
    high_degree = find_high_degree_accounts(edges)
    self_loop_walks = F.expr("sum(if(src = dst, copies * copies * copies, 0))")
    oriented = save(
        with_edge_orientation(count_edge_copies(edges), high_degree),
        edges=F.sum("copies"),
        loops=self_loop_walks,
    )
    is_descending = F.expr("NOT rises AND src != dst")
    first_hop = oriented.table.filter(is_descending).drop("rises").toDF("x", "y", "xy")
    second_hop = (
        oriented.table.filter(~is_descending).drop("rises").toDF("y", "z", "yz")
    )
    closing_edges = oriented.table.drop("rises").toDF("z", "x", "zx")
    method = (
        "replicate"
        if replicate and is_broadcastable(edges.sparkSession, oriented.rows)
        else "shuffle"
    )
    if replicate and method == "shuffle":
        log.warning(
            "%d edges are too many to replicate; they are joined by shuffle",
            oriented.rows,
        )
    if method == "replicate":
        paths = first_hop.join(F.broadcast(second_hop), "y").withColumn(
            "paths", F.expr("xy * yz")
        )
        walks = paths.join(F.broadcast(closing_edges), ["z", "x"])
    else:
        # Many paths may connect the same two hubs, so pre-aggregate them before the shuffle.
        paths = first_hop.join(
            with_shuffle_hint(second_hop, oriented.rows), "y"
        ).groupBy("z", "x")
        walks = paths.agg(F.expr("sum(xy * yz) AS paths")).join(
            with_shuffle_hint(closing_edges, oriented.rows), ["z", "x"]
        )
    high_degree.discard()
    return walks.selectExpr(
        f"{oriented.totals['edges'] or 0}L AS edges",
        f"3 * coalesce(sum(paths * zx), 0) + {oriented.totals['loops'] or 0} AS walks_hits",
        f"'{method}' AS method",
    )
