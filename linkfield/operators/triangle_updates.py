"""Incremental triangle updates, computed from the neighbourhood of the changed edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.frames import with_columns_evaluated_once
from linkfield.operators.degrees import merge_frequent_edges, estimate_degrees
from linkfield.operators.skew import (
    HotKeys,
    LookupTable,
    is_broadcastable,
    get_shuffle_partitions,
)
from linkfield.operators.triangles import RankedNeighbours, canonicalize_cycles
from linkfield.sources.edges import drop_self_follows
from linkfield.storage.buckets import read_bucketed, write_bucketed
from linkfield.storage.folders import Folder
from linkfield.storage.scratch import save, temporary_tables

EDGE_KEY = ["src", "dst"]
BUCKET_KEY = ["account", "_slice"]


class BucketedGraph:
    """The edges of the simple graph, stored once per endpoint and bucketed by account.

    The bucket count scales with the graph, and a hub's edges are salted across several buckets.
    A lookup shuffles only the requested keys.
    """

    def __init__(self, folder: Folder, edges: DataFrame):
        if not folder.is_finished():
            with temporary_tables(), folder.publishing() as staging:
                hubs = HotKeys.weighed(
                    estimate_degrees(edges), "account_id", "in_degree + out_degree"
                )
                endpoints_expr = "stack(2, src, true, dst, dst, false, src) AS (account, is_outgoing, other)"
                merged_edges, num_partitions = merge_frequent_edges(
                    drop_self_follows(edges)
                )
                num_buckets = max(
                    2 * num_partitions, get_shuffle_partitions(edges.sparkSession)
                )
                links = _with_non_foldable_salt(
                    hubs.sliced(
                        merged_edges.selectExpr(endpoints_expr), "account", "other"
                    )
                )
                # Duplicates hash to the same bucket, so one shuffle handles both deduplication and bucketing.
                write_bucketed(
                    links.repartition(num_buckets, *BUCKET_KEY).distinct(),
                    staging / "links",
                    BUCKET_KEY,
                    num_buckets,
                )
                staging.write_note("_hubs.json", hubs.count)
                if hubs:
                    hubs.table.write.parquet((staging / "hubs").path)
        self._links = read_bucketed(
            folder / "links",
            "account bigint, is_outgoing boolean, other bigint, _slice int",
        )
        hub_count = folder.read_note("_hubs.json")
        self._hubs = HotKeys(
            folder.spark.read.parquet((folder / "hubs").path) if hub_count else None,
            hub_count,
        )

    def around(self, pairs: DataFrame) -> DataFrame:
        """Return the out-edges of each pair's endpoints and the in-edges of its ``src``. Some may appear twice."""
        endpoints = pairs.selectExpr(
            "stack(2, src, true, dst, false) AS (account, is_tail)"
        )
        lookup_keys = self._hubs.repeated(
            endpoints.groupBy("account").agg(F.max("is_tail").alias("is_tail")),
            "account",
        )
        matched = self._links.join(
            _with_non_foldable_salt(lookup_keys), BUCKET_KEY
        ).filter("is_outgoing OR is_tail")
        return matched.selectExpr(
            "if(is_outgoing, account, other) AS src",
            "if(is_outgoing, other, account) AS dst",
        )


def _with_non_foldable_salt(df: DataFrame) -> DataFrame:
    """Prevent constant folding from removing the salt from the key, which would no longer match the buckets."""
    return with_columns_evaluated_once(
        df.withColumnRenamed("_slice", "wanted"), _slice=F.col("wanted")
    ).drop("wanted")


def with_presence_flag(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add an ``is_present`` flag to distinct pairs, indicating whether each exists in ``edges``.

    If the pairs can be broadcast, the full edge table is scanned but not shuffled.
    """
    saved = save(pairs)
    if is_broadcastable(pairs.sparkSession, saved.rows):
        edges = edges.join(F.broadcast(saved.table), EDGE_KEY, "left_semi")
    existing_edges = (
        edges.select(EDGE_KEY).distinct().withColumn("is_present", F.lit(True))
    )
    return saved.table.join(existing_edges, EDGE_KEY, "left").fillna(
        False, ["is_present"]
    )


def get_edge_neighbourhood(edges: DataFrame, seed_edges: DataFrame) -> DataFrame:
    """Return a subgraph containing every cycle through a seed edge.

    The other two edges of such a cycle leave the seed's ``dst`` and enter its ``src``. If there are
    too many endpoints to broadcast, all edges are returned, since filtering them would shuffle
    more data than the cycle search does.
    """
    endpoints = seed_edges.selectExpr(
        "posexplode(array(src, dst)) AS (side, account)"
    ).groupBy("account")
    endpoints = LookupTable(
        endpoints.agg(
            F.expr("min(side) = 0 AS is_tail"), F.expr("max(side) = 1 AS is_head")
        ),
        "account",
    )
    if not endpoints.is_small:
        endpoints.discard()
        return edges.select(EDGE_KEY)
    flagged = endpoints.attach_to_ends(
        edges.select(EDGE_KEY), "is_tail", "is_head", how="left"
    )
    return flagged.filter(
        "src_is_head OR dst_is_tail OR (src_is_tail AND dst_is_head)"
    ).select(EDGE_KEY)


def find_changed_cycles(base_edges: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the cycles ``created`` or ``destroyed`` by applying the latest change for each edge."""
    flagged = with_presence_flag(
        latest_changes.select(*EDGE_KEY, "is_following"), base_edges
    )
    effective_changes = save(
        flagged.filter("is_following != is_present").drop("is_present")
    )
    all_edges = base_edges.select(EDGE_KEY).union(
        effective_changes.table.select(EDGE_KEY)
    )
    neighbours = RankedNeighbours(
        get_edge_neighbourhood(all_edges, effective_changes.table)
    )
    # A cycle with both an added and a removed edge exists neither before nor after the changes.
    return (
        canonicalize_cycles(
            neighbours.valued_cycles(effective_changes.table, effective_changes.rows)
        )
        .filter("least(xy, yz, zx) = greatest(xy, yz, zx)")
        .selectExpr(
            "x", "y", "z", "if(coalesce(xy, yz, zx), 'created', 'destroyed') AS status"
        )
    )


def closures(
    base_edges: DataFrame, new_edges: DataFrame, around: DataFrame
) -> DataFrame:
    """Return cycles containing new edges, with their ``new_edges`` count and highest ``change_id``.

    The result includes every such cycle through an edge of ``around``, and may include others nearby.
    """
    additions = save(new_edges.select(*EDGE_KEY, "change_id"))
    all_edges = base_edges.select(EDGE_KEY).union(additions.table.select(EDGE_KEY))
    cycles_df = RankedNeighbours(
        get_edge_neighbourhood(all_edges, around)
    ).valued_cycles(additions.table, additions.rows)
    return (
        canonicalize_cycles(cycles_df)
        .filter("coalesce(xy, yz, zx) IS NOT NULL")
        .selectExpr(
            *("x", "y", "z"),
            "nvl2(xy, 1, 0) + nvl2(yz, 1, 0) + nvl2(zx, 1, 0) AS new_edges",
            "greatest(xy, yz, zx) AS change_id",
        )
    )
