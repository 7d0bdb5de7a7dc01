"""Streaming queries that process all available data in a table and return the persisted result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.plans.inputs import edge_rows, create_output_dir, read_start_centers
from linkfield.sources.tables import stream_table
from linkfield.streaming import follows, incidents


def stream_follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running follower counts over incoming edge files."""
    return follows.count_followers(
        stream_table(spark, data_dir, "edge_lines"), create_output_dir(spark)
    )


def stream_daily_follow_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily follows and unfollows per account. Each change counts once, however late it arrives."""
    change_log = stream_table(spark, data_dir, "follow_changes")
    return follows.count_daily_activity(change_log, create_output_dir(spark))


def stream_edge_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current follow state of each ``src, dst`` pair in the change log."""
    return follows.track_edge_state(
        stream_table(spark, data_dir, "follow_changes"), create_output_dir(spark)
    )


def stream_triangle_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the triangles that incoming follow events add to the crawled graph."""
    change_log = stream_table(spark, data_dir, "follow_changes")
    return follows.track_triangle_closures(
        change_log, edge_rows(spark, data_dir), create_output_dir(spark)
    )


def stream_incident_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming export line that has a location to its nearest hotspot."""
    lines = stream_table(spark, data_dir, "incident_lines")
    assignments = incidents.assign_incidents_to_clusters(
        lines, read_start_centers(spark, data_dir), create_output_dir(spark)
    )
    return assignments.select("line_id", "lat", "lon", "cluster_no")


def stream_cluster_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident count and mean squared distance per hotspot over a 7-day window sliding daily."""
    points = stream_table(spark, data_dir, "incident_points")
    return incidents.track_cluster_stats(
        points, read_start_centers(spark, data_dir), create_output_dir(spark)
    )


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the nine hotspot centers with streaming k-means, one quarter of incidents at a time."""
    points = stream_table(spark, data_dir, "incident_points")
    return incidents.fit_streaming_kmeans(
        points, read_start_centers(spark, data_dir), create_output_dir(spark)
    )
