"""K-means reports: convergence, model quality and cluster profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkfield.frames import collect_small, create_small_dataframe
from linkfield.functions.kernels import silhouette_sums
from linkfield.operators.kmeans import (
    CONVERGENCE_DISTANCE,
    KMeansFit,
    PointBlocks,
    fit_models,
    lloyd,
    score,
    with_nearest_center,
    with_nearest_center_per_k,
)
from linkfield.sources.positions import POSITION, Centers

# Center shifts below this are floating-point noise and are reported as 0.
TOLERANCE = 1e-9


def to_initial_centers(centers_by_k: Mapping[int, Centers]) -> dict[int, np.ndarray]:
    return {
        k: centers.positions for k, centers in centers_by_k.items() if centers.numbers
    }


def cluster_table(
    spark: SparkSession, fit: KMeansFit | None, cluster_numbers: Sequence[int] = ()
) -> DataFrame:
    """Return ``cluster_no, lat, lon, points, sse`` for each cluster of a fit, numbered from 0 by default."""
    clusters = fit.clusters() if fit else []
    numbered = zip(cluster_numbers or range(len(clusters)), clusters, strict=True)
    schema = "cluster_no int, lat double, lon double, points bigint, sse double"
    return create_small_dataframe(
        spark, [(cluster_no, *cluster) for cluster_no, cluster in numbered], schema
    )


def fit_from(df: DataFrame, initial_centers: Centers) -> KMeansFit | None:
    """Fit k-means from stored centers with default settings. Return None if there are no centers."""
    with PointBlocks(df) as points:
        return fit_models(points, to_initial_centers({0: initial_centers})).get(0)


def fit_and_assign_clusters(df: DataFrame, initial_centers: Centers) -> DataFrame:
    """Fit k-means and add the ``cluster_no`` and ``sq_dist`` of each row's nearest center."""
    fit = fit_from(df, initial_centers)
    return with_nearest_center(
        df, Centers(initial_centers.numbers, fit.centers) if fit else initial_centers
    )


def single_round_report(
    df: DataFrame, centers_by_k: Mapping[int, Centers]
) -> DataFrame:
    """Report each stored center's point count, SSE, new centroid and squared shift for one iteration."""
    cluster_stats, report = {}, []
    if centers_by_k:
        clusters = with_nearest_center_per_k(
            df.select(*POSITION), centers_by_k
        ).groupBy("k", "cluster_no")
        stats_df = clusters.agg(F.count("*"), F.sum("sq_dist"), *map(F.avg, POSITION))
        cluster_stats = {row[:2]: row[2:] for row in collect_small(stats_df)}
    for k, centers in centers_by_k.items():
        for cluster_no, center in zip(centers.numbers, centers.positions, strict=True):
            num_points, sse, *mean = cluster_stats.get(
                (k, cluster_no), (0, 0.0, *center)
            )
            report.append(
                (k, cluster_no, num_points, sse, *mean, np.square(mean - center).sum())
            )
    schema = "k int, cluster_no int, points bigint, sse double, lat double, lon double, moved double"
    return create_small_dataframe(df.sparkSession, report, schema)


def convergence_trace(
    df: DataFrame, centers: Centers, convergence_distance: float = CONVERGENCE_DISTANCE
) -> DataFrame:
    """Report each iteration's total center shift, SSE before the update and number of reassigned points."""

    def has_converged(fit: KMeansFit) -> bool:
        return not fit.moves.sum() > convergence_distance

    report = []
    with PointBlocks(df) as points:
        for _, fit, _ in lloyd(
            points, to_initial_centers({0: centers}), has_converged, count_switches=True
        ):
            center_shift = fit.moves.sum()
            report.append(
                (
                    fit.rounds + 1,
                    0.0 if center_shift < TOLERANCE else center_shift,
                    fit.sse,
                    fit.switched,
                )
            )
    schema = "round_no int, moved double, sse double, switched bigint"
    return create_small_dataframe(df.sparkSession, report, schema)


def holdout_errors(
    train_df: DataFrame, test_df: DataFrame, centers_by_k: Mapping[int, Centers]
) -> DataFrame:
    """Fit a model for each k and report its SSE on the training and test sets."""
    with PointBlocks(train_df) as points:
        fits = fit_models(points, to_initial_centers(centers_by_k))
    test_scores = score(
        PointBlocks(test_df), {k: fit.centers for k, fit in fits.items()}
    )
    report = [
        (
            k,
            fit.rounds,
            fit.points.sum(),
            test_scores[k].points.sum(),
            fit.sse,
            test_scores[k].sse,
        )
        for k, fit in fits.items()
    ]
    schema = "k int, rounds int, fit_points bigint, test_points bigint, fit_sse double, test_sse double"
    return create_small_dataframe(train_df.sparkSession, report, schema)


def silhouette_scores(df: DataFrame, centers_by_k: Mapping[int, Centers]) -> DataFrame:
    """Compute the mean silhouette per non-empty cluster in two passes, for each k with at least two such clusters."""
    schema = "k int, cluster_no int, points bigint, silhouette double"
    with PointBlocks(df) as points:
        fits = score(points, to_initial_centers(centers_by_k))
        fits = {k: fit for k, fit in fits.items() if np.count_nonzero(fit.points) > 1}
        cluster_stats = [
            (fit.centers, fit.points, fit.means, _cluster_variances(fit))
            for fit in fits.values()
        ]
        clusters = [
            (k, cluster_no, size)
            for k, fit in fits.items()
            for cluster_no, size in zip(
                centers_by_k[k].numbers, fit.points, strict=True
            )
        ]

        def score_block(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [silhouette_sums(block, weights, *stats) for stats in cluster_stats]
            )

        sums = points.add_up(score_block, len(clusters)) if clusters else []
    report = [
        (k, cluster_no, size, total / size)
        for (k, cluster_no, size), total in zip(clusters, sums, strict=True)
        if size
    ]
    return create_small_dataframe(df.sparkSession, report, schema)


def find_elbow(sse_by_k: Mapping[int, float]) -> int:
    """Return the k at which the SSE curve lies farthest below the straight line between its endpoints."""
    ks = sorted(sse_by_k)
    line = np.interp(ks, [ks[0], ks[-1]], [sse_by_k[ks[0]], sse_by_k[ks[-1]]])
    return ks[int(np.argmax(line - [sse_by_k[k] for k in ks]))]


def outliers(df: DataFrame, id_col: str, centers: Centers, count: int) -> DataFrame:
    """Return the ``count`` farthest points of each cluster, with their rank (``place``) and ``sse_share``.

    Spark applies the per-cluster limit in every task before the window's shuffle.
    """
    assigned = with_nearest_center(df, centers)
    distance_window = Window.partitionBy("cluster_no").orderBy(
        F.desc("sq_dist"), id_col
    )
    ranked = assigned.withColumn("place", F.row_number().over(distance_window))
    cluster_sse = assigned.groupBy("cluster_no").agg(F.sum("sq_dist").alias("sse"))
    sse_share = F.try_divide("sq_dist", "sse").alias("sse_share")
    farthest = ranked.filter(F.col("place") <= count).join(cluster_sse, "cluster_no")
    return farthest.select(id_col, "cluster_no", "place", "sq_dist", sse_share)


def radii(
    df: DataFrame, centers: Centers, percentiles: Sequence[int], accuracy: int = 1000
) -> DataFrame:
    """Compute each cluster's distance percentiles as ``radius_<percent>``, with a rank error of 1 / accuracy."""
    quantiles = [percent / 100 for percent in percentiles]
    clusters = with_nearest_center(df, centers).groupBy("cluster_no")
    summary = clusters.agg(
        F.count("sq_dist").alias("points"),
        F.percentile_approx(F.sqrt("sq_dist"), quantiles, accuracy).alias("radii"),
    )
    radius_exprs = [
        f"radii[{i}] AS radius_{percent}" for i, percent in enumerate(percentiles)
    ]
    return summary.filter("points > 0").selectExpr(
        "cluster_no", "points", *radius_exprs
    )


def offence_profile(records: DataFrame, centers: Centers) -> DataFrame:
    """Count ``reports`` per cluster and offence, deduplicating each report to its last line with coordinates."""
    geolocated = records.filter("lat IS NOT NULL")
    last_line = F.max(F.struct("line_id", "lat", "lon", "offence")).alias("last")
    reports = geolocated.groupBy("report_no").agg(last_line).select("last.*")
    offence = F.expr("lower(trim(coalesce(offence, ''))) AS offence")
    counts = with_nearest_center(reports, centers).groupBy("cluster_no", offence)
    counts = counts.agg(F.count("cluster_no").alias("reports")).filter("reports > 0")
    return counts.selectExpr(
        "*", "reports / sum(reports) OVER (PARTITION BY cluster_no) AS cluster_share"
    )


def _cluster_variances(fit: KMeansFit) -> np.ndarray:
    """Return the mean squared distance of each cluster's points from their centroid."""
    return np.maximum(fit.errors / np.maximum(fit.points, 1) - fit.moves, 0)
