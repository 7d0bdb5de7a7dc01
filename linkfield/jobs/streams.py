"""Structured Streaming jobs that read from file sources.

Each job processes all available input and returns, or keeps running with ``every`` as its trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.sources.edges import read_edges
from linkfield.sources.lines import stream_lines
from linkfield.sources.positions import read_centers
from linkfield.sources.tables import SCHEMAS, stream_parquet
from linkfield.storage.folders import Location
from linkfield.streaming import follows, incidents


def count_followers(
    spark: SparkSession, source: Location, table: Location, every: str | None = None
) -> DataFrame:
    """Maintain a table of follower counts from a stream of raw edge files."""
    return follows.count_followers(stream_lines(spark, source), table, every)


def count_daily_activity(
    spark: SparkSession, source: Location, table: Location, every: str | None = None
) -> DataFrame:
    """Maintain a table of daily follow and unfollow counts per account from a change log."""
    return follows.count_daily_activity(
        _read_changes_stream(spark, source), table, every=every
    )


def track_edges(
    spark: SparkSession, source: Location, table: Location, every: str | None = None
) -> DataFrame:
    """Maintain a table of the current follow edge state from a change log."""
    return follows.track_edge_state(_read_changes_stream(spark, source), table, every)


def report_closures(
    spark: SparkSession,
    source: Location,
    known: Location,
    table: Location,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of the triangles that follow events close in the static graph ``known``."""
    return follows.track_triangle_closures(
        _read_changes_stream(spark, source), read_edges(spark, known), table, every
    )


def assign_reports(
    spark: SparkSession,
    source: Location,
    centers: Location,
    output: Location,
    k: int = 9,
    every: str | None = None,
) -> DataFrame:
    """Assign incoming incident export lines to their nearest stored cluster center."""
    lines = stream_lines(spark, source)
    return incidents.assign_incidents_to_clusters(
        lines, read_centers(spark, centers, k), output, every
    )


def watch_clusters(
    spark: SparkSession,
    source: Location,
    centers: Location,
    table: Location,
    k: int = 9,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of incident statistics per stored center over a one-week sliding window."""
    points = _read_points_stream(spark, source)
    return incidents.track_cluster_stats(
        points, read_centers(spark, centers, k), table, every=every
    )


def learn_centers(
    spark: SparkSession,
    source: Location,
    centers: Location,
    output: Location,
    k: int = 9,
    every: str | None = None,
) -> DataFrame:
    """Update stored centers with streaming k-means, using one calendar quarter of points per update."""
    points = _read_points_stream(spark, source)
    return incidents.fit_streaming_kmeans(
        points, read_centers(spark, centers, k), output, every
    )


def _read_changes_stream(spark: SparkSession, source: Location) -> DataFrame:
    return stream_parquet(spark, source, SCHEMAS["follow_changes"])


def _read_points_stream(spark: SparkSession, source: Location) -> DataFrame:
    return stream_parquet(spark, source, SCHEMAS["incident_points"])
