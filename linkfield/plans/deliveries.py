"""Queries that validate, clean and load raw input files, and incrementally update stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.jobs import edge_tables, incidents
from linkfield.jobs.followers import filter_edges
from linkfield.operators import audits
from linkfield.plans.inputs import create_output_dir
from linkfield.sources.positions import parse_numeric_vectors
from linkfield.sources.tables import read_table, table_path

# Number of sequential batches used to apply a backlog. Each batch is committed separately.
BACKLOG_LOADS = 2


def max_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw edge list to ids up to 1000, write it as text and read it back."""
    return filter_edges(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark), max_id=1000
    )


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed records per edge file, to decide whether a delivery is usable."""
    return audits.edge_file_report(read_table(spark, data_dir, "edge_lines"))


def edge_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw edge files into a typed table, keeping each edge's lineage to its source line."""
    return edge_tables.load_edge_files(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark)
    )


def edge_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated edges without self-follows, so that all triangle counting rules agree."""
    return edge_tables.compact_edges(
        spark, table_path(data_dir, "follow_edges"), create_output_dir(spark)
    )


def account_renumbering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the graph with dense account ids and read it back through the id mapping."""
    return edge_tables.renumber_accounts(
        spark, table_path(data_dir, "follow_edges"), create_output_dir(spark)
    )


def follow_edges_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the crawl snapshot and return the stored edge table."""
    return _merge_changes(spark, data_dir, loads=BACKLOG_LOADS, keep_counts=False)


def follower_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored follower counts from the change log, with gains and losses per account."""
    return _merge_changes(spark, data_dir, loads=1, keep_counts=True)


def rank_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a saved PageRank state is safe to resume from."""
    return audits.state_report(read_table(spark, data_dir, "rank_state_lines"))


def location_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latitude and longitude strings from each export line into a two-column CSV."""
    source_path = table_path(data_dir, "incident_lines")
    return incidents.clean_locations(spark, source_path, create_output_dir(spark))


def incident_location_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid locations per export file, by failure reason."""
    return audits.location_report(read_table(spark, data_dir, "incident_lines"))


def incident_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incident reports into the stored table, keeping the latest version of each."""
    source_path = table_path(data_dir, "incident_lines")
    return incidents.upsert_reports(
        spark, source_path, create_output_dir(spark), BACKLOG_LOADS
    )


def numeric_vector_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse comma-separated lines into vectors, dropping and counting fields that are not plain numbers."""
    return parse_numeric_vectors(read_table(spark, data_dir, "point_lines"))


def _merge_changes(
    spark: SparkSession, data_dir: str, loads: int, keep_counts: bool
) -> DataFrame:
    snapshot_path = table_path(data_dir, "follow_edges")
    changes_path = table_path(data_dir, "follow_changes")
    return edge_tables.merge_changes(
        spark, snapshot_path, changes_path, create_output_dir(spark), loads, keep_counts
    )
