"""Property checks for queries with no SQL equivalent. Each validates a result against its input data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pytest import approx

from linkfield.plans import inputs_sql, paths_sql, triangles_sql
from tests import brute_force
from tests.sql_support import run_sql

PROPERTY_CHECKS: dict[str, Callable[[pd.DataFrame, str], None]] = {}

DECIMAL_PATTERN = " *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *"
POSITION = ["lat", "lon"]


def guarantee(check):
    PROPERTY_CHECKS[check.__name__] = check
    return check


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def to_sorted_tuples(df: pd.DataFrame) -> list[tuple]:
    return sorted(df.itertuples(index=False, name=None))


def load_edges(data_dir: str) -> list[tuple]:
    return to_sorted_tuples(
        query_to_pandas(data_dir, f"WITH {inputs_sql.EDGE_ROWS} FROM edges")
    )


def load_points(data_dir: str) -> pd.DataFrame:
    return query_to_pandas(
        data_dir, f"WITH {inputs_sql.POINTS} FROM points ORDER BY point_id"
    ).set_index("point_id")


def load_text_points(
    data_dir: str, record_expr: str, number_pattern: str
) -> pd.DataFrame:
    sql = f"""
        SELECT line_id, try_cast(f[1] AS DOUBLE) AS lat, try_cast(f[2] AS DOUBLE) AS lon
        FROM (SELECT line_id, string_split(rtrim({record_expr}, ','), ',') AS f FROM point_lines)
        WHERE len(f) = 2 AND regexp_full_match(f[1], '{number_pattern}') AND regexp_full_match(f[2], '{number_pattern}')
            AND isfinite(lat) AND isfinite(lon)
    """
    return query_to_pandas(data_dir, sql).set_index("line_id")


def assert_near_quantile(
    values: np.ndarray, estimate: float, quantile: float, relative_error: float
) -> None:
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=1e-12, atol=0)) + 1
    )
    assert (
        np.abs(ranks - quantile * len(values)).min() <= relative_error * len(values) + 1
    )


def assert_within_error_bounds(
    estimates: pd.Series, expected: pd.Series, p95_bound: tuple, max_bound: tuple
) -> None:
    """Assert that at least 95% of the errors are within ``p95_bound`` and all are within ``max_bound``.

    Each bound is a ``(relative, absolute)`` tolerance pair; the larger tolerance applies.
    """
    errors = (estimates[expected.index] - expected).abs()
    assert (
        errors <= np.maximum(p95_bound[0] * expected, p95_bound[1])
    ).sum() >= 0.95 * len(expected)
    assert (errors <= np.maximum(max_bound[0] * expected, max_bound[1])).all()


def assert_fit_matches_initialization(fit, points: pd.DataFrame, k: int) -> None:
    assert len(set(fit.start_ids)) == len(fit.start_ids) == min(k, len(points))
    if points.empty:
        assert (fit.points, fit.rounds, fit.sse) == (0, 1, 0)
        return
    positions = points[POSITION].to_numpy()
    centers, rounds = brute_force.lloyd(
        positions, points.loc[fit.start_ids, POSITION].to_numpy()
    )
    assert (fit.points, fit.rounds) == (len(points), rounds)
    assert fit.sse == approx(
        brute_force.assign_to_nearest_center(positions, centers)[1].sum()
    )


def assert_cluster_stats_match(clusters: pd.DataFrame, positions: np.ndarray) -> None:
    """Assert that clusters are numbered from 0 and their sizes and SSE match a nearest-center assignment."""
    labels, distances = brute_force.assign_to_nearest_center(
        positions, clusters[POSITION].to_numpy()
    )
    assert list(clusters.cluster_no) == list(range(len(clusters)))
    assert list(clusters.points) == list(np.bincount(labels, minlength=len(clusters)))
    assert list(clusters.sse) == approx(np.bincount(labels, distances, len(clusters)))


def assert_converged(clusters: pd.DataFrame, points: pd.DataFrame, k: int) -> None:
    positions = points[POSITION].to_numpy()
    clusters = clusters.sort_values("cluster_no")
    assert len(clusters) == min(k, len(set(map(tuple, positions))))
    if len(clusters):
        assert_cluster_stats_match(clusters, positions)
        assert clusters.points.min() >= 1
        centers = clusters[POSITION].to_numpy()
        labels = brute_force.assign_to_nearest_center(positions, centers)[0]
        next_sse = (
            (positions - brute_force.means(positions, labels, centers)[labels]) ** 2
        ).sum()
        assert clusters.sse.sum() - next_sse <= 0.01 * clusters.sse.sum() + 1e-9


def assert_stable_clustering(
    vectors: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Assert that identical vectors share a cluster and at least 95% of vectors are nearest to their own center.

    Return the center of each vector's cluster.
    """
    distinct = set(map(tuple, vectors))
    assert set(labels) == set(range(min(k, len(distinct))))
    assert len(set(zip(map(tuple, vectors), labels, strict=True))) == len(distinct)
    centers = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    assert (
        brute_force.assign_to_nearest_center(vectors, centers)[0] == labels
    ).mean() >= 0.95
    return centers[labels]


@guarantee
def approx_distinct_followers(result, data_dir):
    expected = pd.Series(
        Counter(dst for _, dst in set(load_edges(data_dir))), dtype=int
    )
    assert sorted(result.account_id) == sorted(expected.index)
    assert_within_error_bounds(
        result.set_index("account_id").followers_estimate, expected, (0.05, 1), (0.1, 3)
    )


@guarantee
def approx_heavy_followees(result, data_dir):
    counts = Counter(dst for _, dst in load_edges(data_dir))
    estimates = dict(to_sorted_tuples(result))
    total = counts.total()
    assert {account for account in counts if counts[account] >= 0.005 * total} <= set(
        estimates
    )
    for account, estimate in estimates.items():
        assert counts[account] >= 0.004 * total
        assert abs(estimate - counts[account]) <= 0.001 * total


@guarantee
def approx_follower_quantiles(result, data_dir):
    counts = np.array(list(Counter(dst for _, dst in load_edges(data_dir)).values()))
    assert sorted(result.permille) == ([500, 900, 990, 999] if len(counts) else [])
    for permille, num_accounts, followers in to_sorted_tuples(result):
        assert num_accounts == len(counts)
        assert_near_quantile(counts, followers, permille / 1000, 0.0005)


@guarantee
def approx_three_hop_audience(result, data_dir):
    followers = brute_force.build_adjacency_lists(
        (dst, src) for src, dst in load_edges(data_dir) if src != dst
    )
    followees = sorted(followers)
    assert sorted(result.account_id) == followees
    expected = pd.Series(
        {a: len(brute_force.find_reachable(followers, a, 3)) - 1 for a in followees},
        dtype=int,
    )
    assert_within_error_bounds(
        result.set_index("account_id").audience_estimate, expected, (0.1, 2), (0.3, 5)
    )


@guarantee
def approx_triangle_count(result, data_dir):
    expected = len(query_to_pandas(data_dir, triangles_sql.TRIANGLE_LIST))
    edges = {(src, dst) for src, dst in load_edges(data_dir) if src != dst}
    assert to_sorted_tuples(result) == [(len(edges), approx(expected, rel=0.05))]


@guarantee
def approx_cluster_radius(result, data_dir):
    assignment_sql = inputs_sql.nearest_center_sql("points", "centers")
    assigned = query_to_pandas(
        data_dir,
        f"WITH {inputs_sql.POINTS}, {inputs_sql.HOTSPOT_CENTERS} FROM {assignment_sql}",
    )
    assert sorted(result.cluster_no) == sorted(set(assigned.cluster_no))
    for cluster_no, num_points, *radii in to_sorted_tuples(result):
        distances = np.sqrt(
            assigned.sq_dist[assigned.cluster_no == cluster_no].to_numpy()
        )
        assert num_points == len(distances)
        for radius, quantile in zip(radii, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(distances, radius, quantile, 0.005)


@guarantee
def follow_link_prediction(result, data_dir):
    assert to_sorted_tuples(result.drop(columns="score")) == to_sorted_tuples(
        query_to_pandas(data_dir, paths_sql.OPEN_PAIRS)
    )
    assert result.score.between(0, 1).all()
    first_follow_sql = "SELECT src, dst, min(changed_at) AS time FROM changes WHERE kind = 'follow' GROUP BY ALL"
    pairs = result.merge(
        query_to_pandas(data_dir, f"WITH {inputs_sql.CHANGES} {first_follow_sql}"),
        how="left",
    )
    positives = pairs[pairs.time >= "2024-03-16"]
    negatives = pairs[pairs.time.isna()]
    if min(len(positives), len(negatives), (pairs.time < "2024-03-16").sum()) >= 100:
        baseline_auc = brute_force.area_under_roc(positives.paths, negatives.paths)
        assert (
            brute_force.area_under_roc(positives.score, negatives.score)
            >= baseline_auc - 0.02
        )


@guarantee
def pagerank_refresh(result, data_dir):
    current_edges_sql = f"WITH {inputs_sql.EDGES_BEFORE_AND_AFTER} SELECT src, dst FROM pairs WHERE is_now"
    expected = brute_force.pagerank(
        to_sorted_tuples(query_to_pandas(data_dir, current_edges_sql)), rounds=200
    )
    assert dict(to_sorted_tuples(result)) == approx(expected, rel=0.01)
    assert result.pagerank.sum() == approx(sum(expected.values()), abs=0.001)


@guarantee
def strong_components(result, data_dir):
    assert to_sorted_tuples(result) == brute_force.strong_components(
        load_edges(data_dir)
    )


@guarantee
def follow_communities(result, data_dir):
    edges = load_edges(data_dir)
    assert sorted(result.account_id) == sorted(
        {node for edge in edges for node in edge}
    )
    members = result.groupby("community_id").account_id
    assert (result.community_id == members.transform("min")).all()
    assert (result.community_size == members.transform("size")).all()
    if edges:
        modularity = brute_force.modularity(
            edges, dict(to_sorted_tuples(result.iloc[:, :2]))
        )
        assert modularity > 0.3
        # With only about a hundred accounts, the order of a few node moves can change modularity by several percent.
        min_ratio = 0.98 if len(result) > 500 else 0.95
        assert modularity > min_ratio * brute_force.modularity(
            edges, brute_force.louvain(edges)
        )


@guarantee
def kmeans_start_sample(result, data_dir):
    points = load_points(data_dir)
    assert to_sorted_tuples(result.iloc[:, :2]) == [
        (k, i) for k in range(1, 11) for i in range(min(k, len(points)))
    ]
    assert not result.duplicated(["k", "point_id"]).any()
    assert np.array_equal(result[POSITION], points.loc[result.point_id, POSITION])


@guarantee
def kmeans_sweep_job(result, data_dir):
    points = load_text_points(data_dir, "line", DECIMAL_PATTERN)
    assert sorted(result.k) == list(range(1, min(10, len(points)) + 1))
    for fit in result.itertuples():
        assert_fit_matches_initialization(fit, points, fit.k)


@guarantee
def kmeans_k_list_job(result, data_dir):
    positions = load_text_points(
        data_dir, "unnest(string_split(line, ' '))", inputs_sql.PLAIN_NUMBER_PATTERN
    ).to_numpy()
    k_values = query_to_pandas(
        data_dir, "SELECT line FROM k_lines WHERE regexp_full_match(line, ' *[0-9]+ *')"
    ).line
    assert set(result.k) == {k for k in map(int, k_values) if 1 <= k <= len(positions)}
    for k, clusters in result.sort_values("cluster_no").groupby("k"):
        initial_centers = clusters[["start_lat", "start_lon"]].to_numpy()
        assert len(initial_centers) == k
        assert Counter(map(tuple, initial_centers)) <= Counter(map(tuple, positions))
        assert clusters[POSITION].to_numpy() == approx(
            brute_force.lloyd(positions, initial_centers)[0]
        )
        assert_cluster_stats_match(clusters, positions)


@guarantee
def kmeans_best_of_starts(result, data_dir):
    points = load_points(data_dir)
    assert sorted(result.start_no) == [1, 2, 3, 4, 5]
    for rank, fit in enumerate(result.sort_values(["sse", "start_no"]).itertuples()):
        assert_fit_matches_initialization(fit, points, 9)
        assert fit.is_best == (rank == 0)


@guarantee
def kmeans_large_k(result, data_dir):
    points = load_points(data_dir)
    assert_converged(result, points, 100)
    if len(points):
        assert (
            result.sse.sum()
            <= brute_force.farthest_first_error(points[POSITION].to_numpy(), 100) + 1e-9
        )


@guarantee
def density_hotspot_job(result, data_dir):
    points = load_points(data_dir)
    expected = brute_force.density_clusters(
        points.index.to_numpy(), points[POSITION].to_numpy(), 0.05005, 10
    )
    assert to_sorted_tuples(result.replace({np.nan: None})) == expected


@guarantee
def kmeans_choose_k(result, data_dir):
    points = load_points(data_dir)
    assert result.empty == points.empty
    assert_converged(result, points, len(result))
    for row in result.itertuples():
        assert row.k == len(result)
        assert row.sse_curve[row.k - 1] == approx(result.sse.sum())


@guarantee
def kmeans_per_area(result, data_dir):
    areas = load_points(data_dir).groupby("area")
    assert set(result.area) == {area for area, _ in areas}
    for area, points in areas:
        assert_converged(result[result.area == area], points, 5)


@guarantee
def kmeans_embeddings(result, data_dir):
    embeddings = query_to_pandas(
        data_dir, "FROM embeddings WHERE len(embedding) > 0 ORDER BY vec_id"
    ).set_index("vec_id")
    finite_vectors = {
        vec_id: vector
        for vec_id, vector in embeddings.embedding.items()
        if np.isfinite(vector).all()
    }
    dim_counts = Counter(map(len, finite_vectors.values()))
    most_common_dim = max(dim_counts, key=lambda dim: (dim_counts[dim], dim), default=0)
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in finite_vectors.items()
        if len(vector) == most_common_dim
    }
    result = result.sort_values("vec_id")
    assert list(result.vec_id) == list(valid_vectors)
    if valid_vectors:
        vectors = np.array(list(valid_vectors.values()), dtype=np.float64)
        assigned_centers = assert_stable_clustering(
            vectors, result.cluster_no.to_numpy(), 10
        )
        assert list(result.sq_dist) == approx(
            ((vectors - assigned_centers) ** 2).sum(axis=1)
        )
        baseline_centers = np.array(list(dict.fromkeys(map(tuple, vectors)))[:10])
        labels = brute_force.assign_to_nearest_center(vectors, baseline_centers)[0]
        baseline_sse = (
            (vectors - brute_force.means(vectors, labels, baseline_centers)[labels])
            ** 2
        ).sum()
        assert result.sq_dist.sum() <= baseline_sse + 1e-9


@guarantee
def account_segments(result, data_dir):
    edges = {(src, dst) for src, dst in load_edges(data_dir) if src != dst}
    followers = Counter(dst for _, dst in edges)
    followees = Counter(src for src, _ in edges)
    triangles = query_to_pandas(data_dir, triangles_sql.TRIANGLES_PER_ACCOUNT)[
        ["account_id", "triangles"]
    ]
    expected = [
        (a, followers[a], followees[a], count)
        for a, count in to_sorted_tuples(triangles)
    ]
    assert to_sorted_tuples(result.drop(columns="segment")) == expected
    if expected:
        assert_stable_clustering(
            np.log1p(result.iloc[:, 1:4].to_numpy()), result.segment.to_numpy(), 5
        )
