"""Triangle enumeration by degree-ordered intersection, and the metrics derived from it.

Accounts are ranked by degree, and each adjacency list keeps only higher-ranked neighbours. This
bounds list length at about sqrt(2M) for M edges, even for hubs. Every triangle is then found
exactly once, by intersecting the adjacency lists of its two lower-ranked accounts
(Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.frames import create_small_dataframe
from linkfield.functions.kernels import peel_low_count_nodes
from linkfield.operators.degrees import estimate_degrees
from linkfield.operators.skew import HotKeys, LookupTable, salted_join, skew_aware_join
from linkfield.sources.edges import drop_self_follows
from linkfield.storage.scratch import releasing_scratch, save

# Accounts up to this degree are ranked by id alone, which keeps the degree lookup table small.
LIGHT_DEGREE = 64
# Accounts with a triangle count below this multiple of the core threshold are candidates for pruning.
FRAGILE_FACTOR = 4
# Number of Arrow batches of cycles that a task peels at once.
PEELED_BATCHES = 100

# The three edges of a cycle, as (source, destination, edge value) column names.
SIDES = (("x", "y", "xy"), ("y", "z", "yz"), ("z", "x", "zx"))

SHAPES = (
    "cycle",
    "transitive",
    "pair_followed",
    "pair_following",
    "pair_mixed",
    "two_mutual",
    "all_mutual",
)


def find_high_degree_accounts(edges: DataFrame) -> LookupTable:
    """Return the accounts whose estimated ``degree`` exceeds ``LIGHT_DEGREE``. They rank above all others."""
    degrees = estimate_degrees(edges).selectExpr(
        "account_id", "in_degree + out_degree AS degree"
    )
    return LookupTable(
        degrees.filter(f"degree > {LIGHT_DEGREE}"), "account_id", weight="degree"
    )


def with_edge_orientation(edges: DataFrame, high_degree: LookupTable) -> DataFrame:
    """Add a ``rises`` flag that is true when dst ranks above src, breaking ties by id."""
    orientation_expr = "if(src_degree <=> dst_degree, src < dst, nvl(src_degree, 0) < nvl(dst_degree, 0)) AS rises"
    return high_degree.attach_to_ends(edges, "degree", how="left").selectExpr(
        *edges.columns, orientation_expr
    )


class RankedNeighbours:
    """Per-account adjacency lists (``follows`` and ``followed_by``) of higher-ranked neighbours.

    Duplicate edges and self-follows are ignored. The input is read twice, and the lists are materialized.
    """

    def __init__(self, rows: DataFrame):
        edges = drop_self_follows(rows)
        high_degree = find_high_degree_accounts(edges)
        adjacency_lists = (
            with_edge_orientation(high_degree.thinned(edges), high_degree)
            .groupBy(F.expr("if(rises, src, dst) AS account"))
            .agg(
                F.expr("collect_set(if(rises, dst, NULL)) AS follows"),
                F.expr("collect_set(if(rises, NULL, src)) AS followed_by"),
            )
        )
        saved = save(
            adjacency_lists,
            edges=F.expr("coalesce(sum(size(follows) + size(followed_by)), 0)"),
        )
        self._lists = saved.table
        self._hubs = high_degree.hot
        self.edges = saved.totals["edges"]
        self.discard = saved.discard
        high_degree.discard()

    def links(self) -> DataFrame:
        """Return each adjacent pair ``a, b`` in ascending rank, with 0/1 edge flags ``ab`` and ``ba``."""
        by_direction = """stack(3,
            array_except(follows, followed_by), 1, 0,
            array_except(followed_by, follows), 0, 1,
            array_intersect(follows, followed_by), 1, 1
        ) AS (ids, ab, ba)"""
        return self._lists.selectExpr("*", by_direction).selectExpr(
            "account AS a",
            "explode(ids) AS b",
            "ab",
            "ba",
            "follows AS from_a",
            "followed_by AS to_a",
        )

    def triples(self) -> DataFrame:
        """Return each closed triad ``a, b, c`` in ascending rank, with 0/1 edge flags ``ab, ba, bc, cb, ac, ca``."""
        probes = (
            self.links()
            .filter("size(from_a) + size(to_a) > ab + ba")
            .withColumnRenamed("b", "account")
        )
        common_neighbours = (
            "array_intersect(concat(from_a, to_a), concat(follows, followed_by))"
        )
        adjacency_columns = {
            "bc": "follows",
            "cb": "followed_by",
            "ac": "from_a",
            "ca": "to_a",
        }
        edge_flags = [
            f"int(array_contains({column}, c)) AS {edge}"
            for edge, column in adjacency_columns.items()
        ]
        triads = self._meet(probes).selectExpr(
            "*", f"explode({common_neighbours}) AS c"
        )
        return triads.selectExpr("a", "account AS b", "c", "ab", "ba", *edge_flags)

    def cycles(self) -> DataFrame:
        """Return each directed cycle ``x, y, z`` once, with x as the lowest-ranked account."""
        by_direction = """stack(2,
            true, follows, followed_by,
            false, followed_by, follows
        ) AS (onward, ids, closing)"""
        probes = (
            self._lists.filter("size(follows) > 0 AND size(followed_by) > 0")
            .selectExpr("account AS x", by_direction)
            .selectExpr("x", "explode(ids) AS account", "onward", "closing")
        )
        return (
            self._meet(probes)
            .selectExpr(
                "*",
                "explode(array_intersect(closing, if(onward, follows, followed_by))) AS third",
            )
            .selectExpr(
                "x",
                "if(onward, account, third) AS y",
                "if(onward, third, account) AS z",
            )
        )

    def valued_cycles(self, values: DataFrame, count: int) -> DataFrame:
        """Left-join edge values to the cycles as ``xy, yz, zx``. ``values`` has ``count`` (src, dst, value) rows."""
        cycles_df = self.cycles()
        for src, dst, value in SIDES:
            lookup = values.toDF(src, dst, value)
            cycles_df = skew_aware_join(
                cycles_df, lookup, [src, dst], count, lambda: self._hubs, "left"
            )
        return cycles_df

    def _meet(self, probes: DataFrame) -> DataFrame:
        return salted_join(
            probes, self._lists, ["account"], self._hubs, right_rows=self.edges
        )


def cycles(rows: DataFrame) -> DataFrame:
    """Return one rotation of each directed cycle ``x, y, z`` through three distinct accounts."""
    return RankedNeighbours(rows).cycles()


def canonicalize_cycles(triples: DataFrame) -> DataFrame:
    """Rotate ``x, y, z`` to start at the lowest id, so that all rotations of a cycle are equal."""
    rotation_template = "CASE least(x, y, z) WHEN x THEN {} WHEN y THEN {} ELSE {} END"
    return triples.withColumns(
        {
            order[0]: F.expr(rotation_template.format(*order))
            for order in ("xyz", "yzx", "zxy")
        }
    )


def expand_rotations(triples: DataFrame) -> DataFrame:
    """Return all three rotations of each triple ``x, y, z``."""
    return triples.selectExpr("stack(3, x, y, z, y, z, x, z, x, y) AS (x, y, z)")


def closed_paths(paths: DataFrame) -> DataFrame:
    """Filter distinct paths ``x, y, z`` to those whose other two rotations are also present."""
    votes = canonicalize_cycles(paths).groupBy("x", "y", "z").count()
    return expand_rotations(votes.filter("count = 3"))


def count_votes(paths: DataFrame) -> DataFrame:
    """Return ``votes`` and a ``verdict`` for every cycle and every triple with exactly three votes.

    Every path ``x, y, z`` votes for its canonical rotation. A cycle with three votes is 'found', one
    with more is 'lost' (false negative), and any other triple with three is 'invented' (false positive).
    """
    # Paths starting at two of three distinct accounts together cover all three edges.
    is_cycle = "x != y AND y != z AND min(start) != max(start)"
    votes = canonicalize_cycles(paths.withColumn("start", F.col("x"))).groupBy(
        "x", "y", "z"
    )
    votes = votes.agg(
        F.expr("count(*) AS votes"), F.expr(f"{is_cycle} AS is_cycle")
    ).filter("votes = 3 OR is_cycle")
    verdict_expr = "CASE WHEN NOT is_cycle THEN 'invented' WHEN votes = 3 THEN 'found' ELSE 'lost' END AS verdict"
    return votes.selectExpr("x", "y", "z", "votes", verdict_expr)


def count_triangles_per_account(cycles_df: DataFrame) -> DataFrame:
    """Count the ``triangles`` of each account that appears in a cycle."""
    vertices = cycles_df.selectExpr("explode(array(x, y, z)) AS account_id")
    return vertices.groupBy("account_id").agg(F.expr("count(*) AS triangles"))


def compute_account_triangle_stats(rows: DataFrame) -> DataFrame:
    """Compute each account's degrees, ``paths`` through it, triangles and closure ratio in the simple graph."""
    neighbours = RankedNeighbours(rows)
    endpoints = neighbours.links().selectExpr(
        "stack(2, a, ab, ba, b, ba, ab) AS (account_id, sent, received)"
    )
    vertices = neighbours.cycles().selectExpr("explode(array(x, y, z)) AS account_id")
    return (
        endpoints.unionByName(vertices, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(
            F.expr("sum(received) AS followers"),
            F.expr("sum(sent) AS followees"),
            F.expr("sum(received) * sum(sent) - sum(received * sent) AS paths"),
            F.expr("count_if(sent IS NULL) AS triangles"),
        )
        .withColumn("closure", F.try_divide("triangles", "paths"))
    )


def compute_edge_support(rows: DataFrame) -> DataFrame:
    """Count the ``triangles`` containing each edge of the simple graph."""
    cycle_edges = expand_rotations(cycles(rows)).selectExpr(
        "x AS src", "y AS dst", "1 AS triangles"
    )
    edges = drop_self_follows(rows).withColumn("triangles", F.lit(0))
    return (
        cycle_edges.union(edges)
        .groupBy("src", "dst")
        .agg(F.sum("triangles").alias("triangles"))
    )


def compute_triad_census(rows: DataFrame) -> DataFrame:
    """Count the closed triads (``triples``) of each ``shape``, classified by edge direction."""
    shape_expr = """
        CASE ab * ba + bc * cb + ac * ca
            WHEN 3 THEN 'all_mutual'
            WHEN 2 THEN 'two_mutual'
            WHEN 1 THEN CASE
                WHEN ab * bc * ca + ac * cb * ba > 0 THEN 'pair_mixed'
                WHEN least(ab + ac, ba + bc, ca + cb) = 0 THEN 'pair_following'
                ELSE 'pair_followed'
            END
            ELSE if(ab * bc * ca + ac * cb * ba > 0, 'cycle', 'transitive')
        END AS shape
    """
    triads = RankedNeighbours(rows).triples().selectExpr(shape_expr, "1 AS triples")
    zero_counts = create_small_dataframe(
        rows.sparkSession, [(name, 0) for name in SHAPES], "shape string, triples int"
    )
    return (
        triads.union(zero_counts)
        .groupBy("shape")
        .agg(F.sum("triples").alias("triples"))
    )


@releasing_scratch
def core(rows: DataFrame, min_triangles: int) -> DataFrame:
    """Return the largest set of accounts that each belong to at least ``min_triangles`` cycles within the set.

    Cycles are enumerated and counted once. Those with a vertex below the threshold are pruned and
    subtracted from the counts, which may push other vertices below it. Pruning iterates only over cycles
    with a low-count candidate vertex; the rest are revisited only if a non-candidate also drops below it.
    """
    cycles_df = save(cycles(rows)).table
    counts = _build_triangle_count_lookup(
        count_triangles_per_account(cycles_df), min_triangles
    )
    hubs = counts.hot
    while counts.totals["short"]:
        candidates = _build_triangle_count_lookup(
            counts.table.filter(f"triangles < {FRAGILE_FACTOR * min_triangles}"),
            min_triangles,
        )
        annotated = save(_with_triangle_counts(cycles_df, candidates, hubs)).table
        has_candidate = F.expr("coalesce(at_x, at_y, at_z) IS NOT NULL")
        remaining = _prune_cycles(
            annotated.filter(has_candidate), candidates, hubs, min_triangles
        )
        combined_counts = counts.table.union(count_triangles_per_account(remaining))
        counts = _build_triangle_count_lookup(
            _less(combined_counts, annotated.filter(has_candidate)), min_triangles
        )
        cycles_df = (
            annotated.filter(~has_candidate).select("x", "y", "z").union(remaining)
        )
    return counts.table


def _prune_cycles(
    cycles_df: DataFrame, candidates: LookupTable, hubs: HotKeys, min_triangles: int
) -> DataFrame:
    """Prune cycles until no candidate account is below ``min_triangles``, and return the remainder.

    A global count minus one task's removals is still an upper bound, so each task can peel its own
    cycles to convergence. Range partitioning co-locates nearby ids so that more is pruned locally.
    """

    def peel_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, PEELED_BATCHES)):
            _, first_indices, vertices, _ = np.unique_all(
                np.column_stack(batch.columns[:3])
            )
            counts = np.column_stack(
                [column.fill_null(2**62) for column in batch.columns[3:]]
            ).ravel()[first_indices]
            yield batch.select([0, 1, 2]).append_column(
                "remains",
                pa.array(peel_low_count_nodes(vertices, counts, min_triangles)),
            )

    peeled = None
    while candidates.totals["short"]:
        partitioned = cycles_df.repartitionByRange(
            F.least("x", "y", "z"), F.greatest("x", "y", "z")
        )
        stale_tables = [candidates, peeled] if peeled else [candidates]
        peeled = save(
            partitioned.mapInArrow(
                peel_batches, "x bigint, y bigint, z bigint, remains boolean"
            )
        )
        candidates = _build_triangle_count_lookup(
            _less(candidates.table, peeled.table.filter("NOT remains")), min_triangles
        )
        remaining = peeled.table.filter("remains").drop("remains")
        cycles_df = _with_triangle_counts(remaining, candidates, hubs)
        for table in stale_tables:
            table.discard()
    return remaining


def _with_triangle_counts(
    cycles_df: DataFrame, counts: LookupTable, hubs: HotKeys
) -> DataFrame:
    """Add each vertex's triangle count as ``at_x, at_y, at_z``, or null if it is not in ``counts``."""
    for vertex in "xyz":
        lookup = counts.table.toDF(vertex, f"at_{vertex}")
        cycles_df = skew_aware_join(
            cycles_df, lookup, [vertex], counts.rows, lambda: hubs, "left"
        )
    return cycles_df.select("x", "y", "z", "at_x", "at_y", "at_z")


def _less(counts: DataFrame, gone: DataFrame) -> DataFrame:
    """Subtract the cycles in ``gone`` from the per-account counts, keeping only positive results."""
    deltas = counts.union(gone.selectExpr("explode(array(x, y, z))", "-1L"))
    return (
        deltas.groupBy("account_id")
        .agg(F.sum("triangles").alias("triangles"))
        .filter("triangles > 0")
    )


def _build_triangle_count_lookup(counts: DataFrame, min_triangles: int) -> LookupTable:
    return LookupTable(
        counts,
        "account_id",
        "triangles",
        short=F.count_if(F.col("triangles") < min_triangles),
    )
