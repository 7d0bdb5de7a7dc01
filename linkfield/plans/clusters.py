"""Queries that fit, apply and evaluate K-means clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.jobs import clustering, incidents
from linkfield.operators import cluster_reports, segments
from linkfield.operators.grouped_kmeans import fit_groups
from linkfield.operators.kmeans import with_nearest_center
from linkfield.operators.seeding import sample_rows
from linkfield.plans.inputs import (
    NUM_HOTSPOTS,
    edge_rows,
    incident_points,
    create_output_dir,
    read_start_center_sets,
    read_start_centers,
)
from linkfield.sources.incidents import parse_incident_records
from linkfield.sources.tables import read_table, table_path


def kmeans_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SSE of the raw points for each k from 1 to 10, using random initialization."""
    return clustering.sweep(
        spark, table_path(data_dir, "point_lines"), create_output_dir(spark)
    )


def kmeans_k_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the raw points for each k in a user-supplied list, using random initialization."""
    source_path = table_path(data_dir, "point_lines")
    k_list_path = table_path(data_dir, "k_lines")
    return clustering.cluster_for_listed_ks(
        spark, source_path, k_list_path, create_output_dir(spark)
    )


def cluster_composition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine hotspots from the stored centers and export their sizes and members."""
    source_path = table_path(data_dir, "incident_points")
    centers_path = table_path(data_dir, "start_centers")
    return clustering.export_composition(
        spark, source_path, centers_path, create_output_dir(spark), NUM_HOTSPOTS
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hotspots from the stored centers and assign each incident with coordinates to one."""
    points = incident_points(spark, data_dir).select("point_id", "lat", "lon")
    return cluster_reports.fit_and_assign_clusters(
        points, read_start_centers(spark, data_dir)
    )


def elbow_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the SSE for each k, fitted from the stored centers, for manual elbow analysis."""
    source_path = table_path(data_dir, "incident_points")
    centers_path = table_path(data_dir, "start_centers")
    return clustering.export_elbow_table(
        spark, source_path, centers_path, create_output_dir(spark)
    )


def incident_hotspot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the coordinates from the raw exports, then fit nine hotspots to them."""
    source_path = table_path(data_dir, "incident_lines")
    centers_path = table_path(data_dir, "start_centers")
    return incidents.fit_hotspots(
        spark, source_path, centers_path, create_output_dir(spark), NUM_HOTSPOTS
    )


def kmeans_start_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of k initial centers for each k from 1 to 10."""
    points = incident_points(spark, data_dir).select("point_id", "lat", "lon")
    samples = sample_rows(
        points, ["point_id"], {k: k for k in range(1, 11)}, total=points.count()
    )
    return samples.withColumnRenamed("draw", "k")


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to the nearest stored center; incidents without coordinates get nulls."""
    points = read_table(spark, data_dir, "incident_points")
    labelled = with_nearest_center(points, read_start_centers(spark, data_dir))
    return labelled.select("point_id", "cluster_no", "sq_dist")


def kmeans_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the SSE of the stored centers for each k, and the updated centers after one iteration."""
    centers = read_start_center_sets(spark, data_dir)
    return cluster_reports.single_round_report(
        incident_points(spark, data_dir), centers
    )


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-iteration convergence metrics for the fit from the five stored centers."""
    centers = read_start_centers(spark, data_dir, k=5)
    return cluster_reports.convergence_trace(incident_points(spark, data_dir), centers)


def kmeans_holdout_sse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hotspots to incidents before 2024 and evaluate their SSE on later incidents."""
    points = incident_points(spark, data_dir)
    is_train = "occurred_at < TIMESTAMP_NTZ '2024-01-01'"
    train_points = points.filter(is_train)
    test_points = points.filter(f"NOT ({is_train})")
    return cluster_reports.holdout_errors(
        train_points, test_points, read_start_center_sets(spark, data_dir)
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster silhouette scores for the stored centers of each k."""
    centers = read_start_center_sets(spark, data_dir)
    return cluster_reports.silhouette_scores(incident_points(spark, data_dir), centers)


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's 20 incidents farthest from its stored center; these often have bad coordinates."""
    centers = read_start_centers(spark, data_dir)
    return cluster_reports.outliers(
        incident_points(spark, data_dir), "point_id", centers, count=20
    )


def approx_cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii around each stored center that contain 50%, 90% and 99% of its incidents."""
    centers = read_start_centers(spark, data_dir)
    return cluster_reports.radii(
        incident_points(spark, data_dir), centers, [50, 90, 99]
    )


def cluster_offence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offence distribution for each stored hotspot from the raw exports."""
    records = parse_incident_records(read_table(spark, data_dir, "incident_lines"))
    return cluster_reports.offence_profile(records, read_start_centers(spark, data_dir))


def kmeans_best_of_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine hotspots from five random initializations, then flag and store the best fit."""
    source_path = table_path(data_dir, "incident_points")
    return clustering.best_of_starts(
        spark, source_path, create_output_dir(spark), NUM_HOTSPOTS, starts=5
    )


def kmeans_large_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all incidents into 100 compact zones."""
    source_path = table_path(data_dir, "incident_points")
    return clustering.fit_zones(spark, source_path, create_output_dir(spark), k=100)


def density_hotspot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each incident as core, border or noise, with a density threshold of ten points within 0.05005 degrees."""
    return incidents.find_dense_hotspots(
        spark, table_path(data_dir, "incident_points"), create_output_dir(spark)
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k with the elbow method and return its clusters along with the SSE curve."""
    return clustering.fit_at_elbow(
        spark, table_path(data_dir, "incident_points"), create_output_dir(spark)
    )


def kmeans_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five hotspots per area."""
    return fit_groups(incident_points(spark, data_dir), "area", "point_id", k=5)


def kmeans_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embedding vectors into ten clusters."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return segments.cluster_vectors(embeddings, "vec_id", "embedding", k=10)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by follower, followee and triangle counts."""
    return segments.segment_accounts(edge_rows(spark, data_dir), k=5)
