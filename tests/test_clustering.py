from collections import Counter

import numpy as np
import pytest
from pytest import approx

from linkfield.frames import create_small_dataframe
from linkfield.functions import kernels
from linkfield.operators import (
    cluster_reports,
    grouped_kmeans,
    kmeans,
    seeding,
    segments,
)
from linkfield.operators.density import density_clusters
from linkfield.operators.kmeans import PointBlocks
from linkfield.session import MAX_COLLECTED_VALUES, configured
from linkfield.sources.positions import Centers
from tests import brute_force
from tests.tables import collect_sorted_rows

TWO_CLUSTERS = np.array(
    [(0, 0), (0, 2), (2, 0), (10, 10), (10, 12), (12, 10)], dtype=float
)
RANDOM_POINTS = np.random.default_rng(1).normal(size=(300, 2)) * 10


def create_points_df(spark, positions):
    rows = [(point_id, *position) for point_id, position in enumerate(positions)]
    return create_small_dataframe(
        spark, rows, "point_id bigint, lat double, lon double"
    )


def test_multiple_models_converge_independently(spark):
    initial_centers = {
        indices: TWO_CLUSTERS[list(indices)]
        for indices in [(0,), (0, 1), (0, 3), (0, 1, 3)]
    }
    with PointBlocks(create_points_df(spark, TWO_CLUSTERS)) as points:
        fits = kmeans.fit_models(points, initial_centers).values()
    assert [fit.rounds for fit in fits] == [2, 3, 2, 2]
    assert [fit.sse for fit in fits] == approx(
        [310.666667, 10.666667, 10.666667, 7.333333]
    )
    assert [fit.points.tolist() for fit in fits] == [[6], [3, 3], [3, 3], [2, 1, 3]]


def test_partition_sums_are_reduced_before_collect(spark):
    points = PointBlocks(create_points_df(spark, RANDOM_POINTS).repartition(7))
    with configured(spark, {MAX_COLLECTED_VALUES.key: 20}):
        fit = kmeans.score(points, {0: RANDOM_POINTS[:4]})[0]
        with pytest.raises(ValueError, match="collectedValues"):
            kmeans.score(points, {0: RANDOM_POINTS[:5]})
    labels, distances = brute_force.assign_to_nearest_center(
        RANDOM_POINTS, RANDOM_POINTS[:4]
    )
    assert fit.points.tolist() == np.bincount(labels).tolist()
    assert fit.sse == approx(distances.sum())


def test_empty_cluster_is_reseeded_only_when_enabled(spark):
    initial_centers = {0: np.array([(5.0, 5.0), (99.0, 99.0)])}
    with PointBlocks(create_points_df(spark, TWO_CLUSTERS)) as points:
        default_fit = kmeans.fit_models(points, initial_centers)[0]
        reseeded_fit = kmeans.fit_models(
            points, initial_centers, kmeans.is_settled, refill_empty=True
        )[0]
    assert (default_fit.points.tolist(), default_fit.centers[1].tolist()) == (
        [6, 0],
        [99, 99],
    )
    assert reseeded_fit.points.tolist() == [3, 3]


@pytest.mark.parametrize("k", [1, 9, 40])
def test_nearest_center_matches_brute_force(spark, k):
    centers = np.vstack([RANDOM_POINTS[:k], RANDOM_POINTS[: k - 1]])
    indexed_centers = Centers(list(range(len(centers))), centers)
    labelled_df = kmeans.with_nearest_center(
        create_points_df(spark, RANDOM_POINTS), indexed_centers
    )
    actual = np.array(collect_sorted_rows(labelled_df.drop("lat", "lon")))
    assert actual[:, 1:].T == approx(
        np.array(brute_force.assign_to_nearest_center(RANDOM_POINTS, centers))
    )


def test_silhouette_scores_match_brute_force(spark):
    positions = np.vstack([RANDOM_POINTS, RANDOM_POINTS[:50], [(500, 500)]])
    centers = np.vstack([RANDOM_POINTS[:3], [(400, 400)], [(-900, 0)]])
    labels = brute_force.assign_to_nearest_center(positions, centers)[0]
    scores = brute_force.silhouettes(positions, labels)
    actual_df = cluster_reports.silhouette_scores(
        create_points_df(spark, positions), {5: Centers([0, 1, 2, 3, 4], centers)}
    )
    assert [row[3] for row in collect_sorted_rows(actual_df)] == approx(
        [scores[labels == i].mean() for i in range(4)]
    )


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(2000)
    sample_sizes = dict.fromkeys(range(100), 10)
    samples = collect_sorted_rows(seeding.sample_rows(df, ["id"], sample_sizes, 2000))
    assert samples == collect_sorted_rows(
        seeding.sample_rows(
            df.orderBy(-df.id).repartition(3), ["id"], sample_sizes, 2000
        )
    )
    assert samples != collect_sorted_rows(
        seeding.sample_rows(df, ["id"], sample_sizes, 2000, seed=1)
    )
    decile_counts = Counter(row_id // 200 for _, _, row_id in samples)
    assert len(samples) == 1000
    assert all(60 < decile_counts[decile] < 140 for decile in range(10))


def test_seeding_finds_small_clusters_in_imbalanced_data(spark):
    rng = np.random.default_rng(2)
    true_centers = np.array(
        [(lat, lon) for lat in range(5) for lon in range(4)], dtype=float
    )
    positions = (
        np.repeat(true_centers, [2000, 1] * 10, axis=0)
        + rng.normal(size=(20_010, 2)) / 1000
    )
    with seeding.seeded_points(
        create_points_df(spark, positions), "point_id", [20]
    ) as (_, initial_centers):
        assert sorted(np.round(initial_centers[20]).tolist()) == true_centers.tolist()


def test_distributed_farthest_first_matches_in_memory_traversal(spark):
    positions = np.random.default_rng(4).integers(200, size=(20_000, 2)).astype(float)
    points_df = create_points_df(spark, positions).withColumnRenamed(
        "point_id", "first_id"
    )
    actual = seeding.farthest_first_traversal(
        points_df, ["lat", "lon"], 40, hints=points_df.limit(0)
    )
    assert np.array_equal(actual, kernels.farthest_first(positions.T, 40))


@pytest.mark.parametrize(("radius", "least"), [(0.05005, 10), (0.087, 4)])
def test_density_clusters_match_brute_force(spark, radius, least):
    offsets = np.linspace(0, 0.2, 150)[:, None]
    parallel_lines = [
        offsets + (3 + gap * radius / 2**0.5, -gap * radius / 2**0.5)
        for gap in (0, 1.01, 2.009)
    ]
    extreme_points = [
        (-1e300, 1e17),
        (2**48, 0),
        (2**48 + 1 / 16, 0),
        (-1e-300, 9),
        (0, 9),
        (-0.0, 9),
    ] * 4
    extreme_points += [(1e300, -1e300)] * 10
    positions = np.vstack(
        [RANDOM_POINTS / 70, RANDOM_POINTS[:40] / 70, *parallel_lines, extreme_points]
    )
    actual_df = density_clusters(
        create_points_df(spark, positions), radius, least
    ).drop("lat", "lon")
    assert collect_sorted_rows(actual_df) == brute_force.density_clusters(
        np.arange(len(positions)), positions, radius, least
    )


def test_find_elbow_returns_k_where_curve_flattens():
    assert (
        cluster_reports.find_elbow(
            {1: 100, 2: 60, 3: 25, 4: 5, 5: 4, 6: 3.5, 7: 3, 8: 2.8}
        )
        == 4
    )
    assert cluster_reports.find_elbow({1: 0, 2: 0}) == 1


def test_grouped_kmeans_fits_groups_independently(spark):
    positions = np.random.default_rng(3).normal(size=(6000, 2))
    points_df = create_points_df(spark, positions).selectExpr(
        "*", "int(point_id >= 4000) AS area"
    )
    multi_group_df = grouped_kmeans.fit_groups(points_df, "area", "point_id", 5).filter(
        "area = 0"
    )
    single_group_df = grouped_kmeans.fit_groups(
        points_df.filter("area = 0").repartition(3), "area", "point_id", 5
    )
    assert np.array(collect_sorted_rows(single_group_df)) == approx(
        np.array(collect_sorted_rows(multi_group_df))
    )


def test_grouped_kmeans_reseeds_empty_cluster(spark, monkeypatch):
    model_rows = [("a", 6, [(0, 99.0, 99.0), (1, 5.0, 5.0)])]
    initial_model_df = create_small_dataframe(
        spark, model_rows, f"area string, {grouped_kmeans.MODEL}"
    )
    monkeypatch.setattr(grouped_kmeans, "_start_models", lambda *_: initial_model_df)
    points_df = create_points_df(spark, TWO_CLUSTERS).selectExpr("*", "'a' AS area")
    fitted_df = grouped_kmeans.fit_groups(points_df, "area", "point_id", 2)
    assert collect_sorted_rows(fitted_df.select("cluster_no", "points")) == [
        (0, 3),
        (1, 3),
    ]


def test_fewer_distinct_vectors_than_clusters(spark):
    vectors_df = create_small_dataframe(
        spark, [(i, [float(i // 20), 1.0]) for i in range(60)], "id int, v array<float>"
    )
    assert collect_sorted_rows(segments.cluster_vectors(vectors_df, "id", "v", 10)) == [
        (i, i // 20, 0) for i in range(60)
    ]
