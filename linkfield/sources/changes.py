"""Validate, deduplicate and apply the change log of follow and unfollow events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rejection reason for a change log row; null if the row is valid.
REJECTION_REASON_EXPR = """
    CASE
        WHEN src IS NULL OR dst IS NULL THEN 'null_end'
        WHEN changed_at IS NULL THEN 'no_time'
        WHEN kind IS NULL OR kind NOT IN ('follow', 'unfollow') THEN 'unknown_kind'
    END
"""


def get_valid_changes(change_log: DataFrame) -> DataFrame:
    """Return follows and unfollows with both endpoints and a timestamp, flagged by ``is_following``."""
    changes = change_log.filter("kind IN ('follow', 'unfollow')")
    changes = changes.filter(
        "src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL"
    )
    return changes.withColumn("is_following", F.col("kind") == "follow").drop("kind")


def get_rejected_changes(change_log: DataFrame) -> DataFrame:
    """Return invalid change log rows, with the rejection reason in ``problem``."""
    return change_log.withColumn("problem", F.expr(REJECTION_REASON_EXPR)).filter(
        "problem IS NOT NULL"
    )


def get_latest_changes(changes: DataFrame, /, **extra_aggs: Column) -> DataFrame:
    """Return the latest change for each ``src, dst`` pair, breaking ties by highest ``change_id``.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    latest = F.max(F.struct("changed_at", "change_id", "is_following")).alias("latest")
    aliased_aggs = [agg.alias(name) for name, agg in extra_aggs.items()]
    pairs = changes.groupBy("src", "dst").agg(latest, *aliased_aggs)
    return pairs.select("src", "dst", "latest.*", *extra_aggs)


def apply_changes(edges: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert followed edges and delete unfollowed ones. ``change_id`` is null for edges with no change."""
    unchanged_edges = edges.join(latest_changes, ["src", "dst"], "left_anti")
    upserted_edges = latest_changes.filter("is_following").select(
        "src", "dst", "change_id"
    )
    return unchanged_edges.unionByName(upserted_edges, allowMissingColumns=True)
