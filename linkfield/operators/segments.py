"""Clustering of non-geographic data: arbitrary vectors, and accounts by their graph features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.operators.kmeans import PointBlocks, split_into_clusters
from linkfield.operators.seeding import first_distinct_vectors, seeded_points
from linkfield.operators.triangles import compute_account_triangle_stats
from linkfield.sources.positions import filter_valid_vectors
from linkfield.storage.scratch import save

ACCOUNT_MEASURES = ("followers", "followees", "triangles")


def cluster_vectors(df: DataFrame, row_id: str, vector_col: str, k: int) -> DataFrame:
    """Return ``cluster_no`` and ``sq_dist`` for each valid vector, initialising from the first k distinct ones."""
    vectors = filter_valid_vectors(df.select(row_id, vector_col), vector_col)
    with PointBlocks(vectors, [vector_col]) as points:
        clustered = split_into_clusters(
            points, first_distinct_vectors(vectors, vector_col, row_id, k), vectors
        )
    return clustered.drop(vector_col)


def segment_accounts(df: DataFrame, k: int) -> DataFrame:
    """Return each account's follower, followee and triangle counts, and a ``segment`` from clustering their log1p."""
    features = {f"log_{name}": F.log1p(name) for name in ACCOUNT_MEASURES}
    accounts = save(
        compute_account_triangle_stats(df).select("account_id", *ACCOUNT_MEASURES)
    ).table
    accounts = accounts.withColumns(features)
    with seeded_points(accounts, "account_id", [k], list(features)) as (
        points,
        initial_centers,
    ):
        segments = split_into_clusters(points, initial_centers.get(k, ()), accounts)
    return segments.selectExpr("account_id", *ACCOUNT_MEASURES, "cluster_no AS segment")
