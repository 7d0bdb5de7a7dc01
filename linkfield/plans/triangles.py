"""Triangle queries on the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.jobs import triangles as jobs
from linkfield.operators import estimates, triangle_rules, triangles
from linkfield.operators.triangle_updates import find_changed_cycles
from linkfield.plans.inputs import edge_rows, create_output_dir
from linkfield.sources.changes import get_valid_changes, get_latest_changes
from linkfield.sources.tables import read_table, table_path

# Common max ID thresholds for triangle runs, plus an unbounded one for the full graph.
CEILINGS = (1000, 20000, 40000, triangle_rules.UNBOUNDED_MAX_ID)


def triangle_staged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the raw edge list, materializing edges, 2-paths and closed paths in stages."""
    return jobs.count_in_stages(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark)
    )


def triangle_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List triples with exactly three votes in the raw edge list, and triangles missed due to duplicates."""
    return jobs.list_by_votes(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark)
    )


def triangle_walk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed walks of length 3 in the raw edge list. Duplicate lines multiply the walks."""
    report = jobs.count_walks(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark)
    )
    return report.drop("skipped_lines")


def triangle_probe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 2-paths in the raw edge list that have a closing edge."""
    return jobs.count_by_probe(
        spark, table_path(data_dir, "edge_lines"), create_output_dir(spark)
    )


def triangle_count_walks_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed walks in the edge table with two shuffle joins, to cross-check the other methods."""
    return _count_walks_by_join(spark, data_dir, replicate=False)


def triangle_count_walks_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed walks in the edge table with broadcast joins, the fastest method for small graphs."""
    return _count_walks_by_join(spark, data_dir, replicate=True)


def triangle_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles under each rule to show the effect of duplicate edges and self-follows."""
    return triangle_rules.compare_rules(edge_rows(spark, data_dir))


def id_ceiling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges, accounts, paths and triangles within each max ID threshold."""
    totals = triangle_rules.compute_totals_by_max_id(
        edge_rows(spark, data_dir), CEILINGS
    )
    return totals.selectExpr(
        "max_id", "edges", "accounts", "paths", "walks_hits div 3 AS triangles"
    )


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each directed 3-cycle once, starting from its lowest account ID."""
    return triangles.canonicalize_cycles(triangles.cycles(edge_rows(spark, data_dir)))


def triangles_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's triangle count and the fraction of 2-paths through it that are closed."""
    return triangles.compute_account_triangle_stats(edge_rows(spark, data_dir)).drop(
        "followers", "followees"
    )


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each edge, as a measure of tie strength."""
    return triangles.compute_edge_support(edge_rows(spark, data_dir))


def triangle_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fully connected account triples for each of the seven possible triad types."""
    return triangles.compute_triad_census(edge_rows(spark, data_dir))


def triangle_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense subgraph in which every account belongs to at least three triangles."""
    return triangles.core(edge_rows(spark, data_dir), min_triangles=3)


def triangle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triangles created or destroyed by applying the change log."""
    latest_changes = get_latest_changes(
        get_valid_changes(read_table(spark, data_dir, "follow_changes"))
    )
    return find_changed_cycles(edge_rows(spark, data_dir), latest_changes)


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the full graph's triangle count to within 5%, instead of counting exactly up to a max ID."""
    return estimates.triangle_count(edge_rows(spark, data_dir), relative_error=0.05)


def _count_walks_by_join(
    spark: SparkSession, data_dir: str, replicate: bool
) -> DataFrame:
    totals = triangle_rules.count_closed_walks_by_join(
        edge_rows(spark, data_dir), replicate
    )
    return totals.selectExpr(
        "edges", "walks_hits AS closed_walks", "walks_hits div 3 AS triangles"
    )
