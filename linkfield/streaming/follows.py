"""Streaming jobs over edge files and the change log.

Rows can arrive arbitrarily late and be redelivered at any time, so no watermark could safely evict
their state. These jobs therefore keep no state on the executors: each micro-batch is reduced to a
small incremental load of a stored table, which holds all required state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.operators.degrees import follower_counts
from linkfield.operators.skew import tune_scan_partitions
from linkfield.operators.triangle_updates import (
    BucketedGraph,
    closures,
    with_presence_flag,
)
from linkfield.session import bind_to_session
from linkfield.sources.changes import get_valid_changes, get_latest_changes
from linkfield.sources.edges import token_edges
from linkfield.storage.folders import Folder, Location
from linkfield.storage.scratch import save
from linkfield.storage.store import PendingLoad, Store, TableSpec, make_sum_merge
from linkfield.streaming.runner import build_store_writer, run

SEEN_CHANGES = TableSpec("change_id bigint")


def count_followers(
    lines: DataFrame, store_path: Location, every: str | None = None
) -> DataFrame:
    """Incrementally update ``account_id, followers`` from a stream of raw edge lines."""
    counts_spec = TableSpec(
        "account_id bigint, followers bigint", make_sum_merge("account_id")
    )
    store = Store(Folder(lines.sparkSession, store_path), {"counts": counts_spec})

    def write_batch(edges: DataFrame, load: PendingLoad) -> None:
        load.write("counts", follower_counts(edges))

    run(build_store_writer(token_edges(lines), store, write_batch), every=every)
    return store.read("counts")


def count_daily_activity(
    change_log: DataFrame,
    store_path: Location,
    late_after: str = "1 hour",
    every: str | None = None,
) -> DataFrame:
    """Count follows, unfollows and late changes per account and day. Late rows update past days."""
    activity_spec = TableSpec(
        "account_id bigint, change_day date, follows bigint, unfollows bigint, late_changes bigint",
        make_sum_merge("account_id", "change_day"),
    )
    store = Store(
        Folder(change_log.sparkSession, store_path),
        {"activity": activity_spec, "seen": SEEN_CHANGES},
    )

    def write_batch(changes: DataFrame, load: PendingLoad) -> None:
        by_account_day = _deduplicate_changes(changes, store, load).groupBy(
            F.expr("dst AS account_id"), F.expr("date(changed_at) AS change_day")
        )
        daily_counts = by_account_day.agg(
            F.expr("count_if(is_following) AS follows"),
            F.expr("count_if(NOT is_following) AS unfollows"),
            F.expr(
                f"count_if(received_at > changed_at + INTERVAL {late_after}) AS late_changes"
            ),
        )
        load.write("activity", daily_counts)

    run(
        build_store_writer(get_valid_changes(change_log), store, write_batch),
        every=every,
    )
    return store.read("activity")


def track_edge_state(
    change_log: DataFrame, store_path: Location, every: str | None = None
) -> DataFrame:
    """Track each changed edge's follow status, latest change id and total change count."""

    def merge(states: DataFrame) -> DataFrame:
        return get_latest_changes(states, changes=F.sum("changes"))

    pairs_spec = TableSpec(
        "src bigint, dst bigint, changed_at timestamp_ntz, change_id bigint, "
        "is_following boolean, changes bigint",
        merge,
    )
    store = Store(
        Folder(change_log.sparkSession, store_path),
        {"pairs": pairs_spec, "seen": SEEN_CHANGES},
    )

    def write_batch(changes: DataFrame, load: PendingLoad) -> None:
        new_changes = _deduplicate_changes(changes, store, load)
        load.write("pairs", merge(new_changes.withColumn("changes", F.lit(1))))

    run(
        build_store_writer(get_valid_changes(change_log), store, write_batch),
        every=every,
    )
    return store.read("pairs").select(
        "src", "dst", "is_following", "change_id", "changes"
    )


def track_triangle_closures(
    change_log: DataFrame,
    base_edges: DataFrame,
    store_path: Location,
    every: str | None = None,
) -> DataFrame:
    """Track triangles closed by streamed follows, with their ``new_edges`` and last ``change_id``.

    Each new edge is assigned its minimum change id. The first run stores the base graph, from which
    each batch reads only the neighborhood of the edges it adds or updates. A triangle's change id
    can only decrease, so the minimum stored value is the current one.
    """

    def get_min_change_ids(df: DataFrame) -> DataFrame:
        key_columns = [name for name in df.columns if name != "change_id"]
        return df.groupBy(*key_columns).agg(F.min("change_id").alias("change_id"))

    triangle_schema = "x bigint, y bigint, z bigint, new_edges int"
    table_specs = {
        "new_edges": TableSpec(
            "src bigint, dst bigint, change_id bigint", get_min_change_ids
        ),
        "closures": TableSpec(
            f"{triangle_schema}, change_id bigint", get_min_change_ids
        ),
    }
    store = Store(Folder(change_log.sparkSession, store_path), table_specs)
    graph = BucketedGraph(store.folder / "known", base_edges)

    def write_batch(follows: DataFrame, load: PendingLoad) -> None:
        batch = save(get_min_change_ids(follows)).table
        neighborhood = save(graph.around(batch))
        subgraph = tune_scan_partitions(neighborhood.table, neighborhood.rows)
        delta_edges = with_presence_flag(
            bind_to_session(subgraph.sparkSession, batch), subgraph
        ).filter("NOT is_present")
        delta_edges = load.write("new_edges", delta_edges.drop("is_present"))
        new_edges = get_min_change_ids(store.read("new_edges").union(delta_edges))
        load.write("closures", closures(subgraph, new_edges, around=delta_edges))

    follows = (
        get_valid_changes(change_log)
        .filter("is_following AND src != dst")
        .select("src", "dst", "change_id")
    )
    run(build_store_writer(follows, store, write_batch), every=every)
    return store.read("closures")


def _deduplicate_changes(
    changes: DataFrame, store: Store, load: PendingLoad
) -> DataFrame:
    """Deduplicate changes within the batch and against earlier batches, and record new ids as seen.

    Ids increase in arrival order, so filtering on the batch's id range lets Parquet skip most seen ids.
    """
    batch = save(changes.distinct(), first=F.min("change_id"), last=F.max("change_id"))
    in_batch_range = F.col("change_id").between(
        batch.totals["first"], batch.totals["last"]
    )
    new_changes = batch.table.join(
        store.read("seen").filter(in_batch_range), "change_id", "left_anti"
    )
    load.write("seen", new_changes.select("change_id"))
    return new_changes
