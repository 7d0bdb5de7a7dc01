"""Row-by-row Python reference implementations of the queries, as a cross-check alongside their SQL equivalents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import cached_property
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pytest import approx

from tests import brute_force

REFERENCE_IMPLEMENTATIONS: dict[str, Callable[[Tables], Iterable[tuple]]] = {}

NUMBER_PATTERN = "[-+]?[0-9]*[.]?[0-9]+"
CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def definition(rows):
    REFERENCE_IMPLEMENTATIONS[rows.__name__] = rows
    return rows


def assert_matches_reference(result: pa.Table, name: str, data_dir: str) -> None:
    expected = sorted(REFERENCE_IMPLEMENTATIONS[name](Tables(data_dir)))
    expected = [
        [approx(v, abs=1e-9, rel=1e-7) if isinstance(v, float) else v for v in row]
        for row in expected
    ]
    assert sorted(list(row.values()) for row in result.to_pylist()) == expected


class Tables:
    """Reads the Parquet tables in a data directory as tuples."""

    def __init__(self, data_dir: str):
        self._data_dir = data_dir

    def __getitem__(self, name: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in pq.read_table(f"{self._data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def edges(self) -> list[tuple]:
        return [edge for edge in self["follow_edges"] if None not in edge]

    @cached_property
    def simple_edges(self) -> set[tuple]:
        return {(src, dst) for src, dst in self.edges if src != dst}

    @cached_property
    def token_edges(self) -> list[tuple]:
        tokens = (
            token
            for _, _, line in self["edge_lines"]
            for token in re.split("[ \t\r\n\f]", line or "")
        )
        matches = filter(
            None,
            (re.fullmatch("([-+]?[0-9]+),([-+]?[0-9]+),*", token) for token in tokens),
        )
        edges = (tuple(map(int, match.groups())) for match in matches)
        return [edge for edge in edges if -(2**63) <= min(edge) and max(edge) < 2**63]

    @cached_property
    def changes(self) -> list[tuple]:
        """Valid, deduplicated changes as ``changed_at, change_id, pair, is_follow, received_at``, oldest first."""
        return sorted(
            (changed_at, change_id, (src, dst), kind == "follow", received_at)
            for change_id, src, dst, kind, changed_at, received_at in set(
                self["follow_changes"]
            )
            if None not in (src, dst, changed_at) and kind in ("follow", "unfollow")
        )

    @cached_property
    def points(self) -> list[tuple]:
        """Points with finite coordinates as ``point_id, occurred_at, position``."""
        rows = (
            (point_id, time, np.array(position, float))
            for point_id, _, time, *position in self["incident_points"]
        )
        return [row for row in rows if np.isfinite(row[2]).all()]

    @cached_property
    def centers(self) -> dict[int, dict[int, np.ndarray]]:
        centers_by_k = defaultdict(dict)
        for k, cluster_no, *position in sorted(self["start_centers"]):
            centers_by_k[k][cluster_no] = np.array(position)
        return centers_by_k

    def hot_spot(self, position) -> tuple[float, int]:
        """Return the squared distance to the nearest of the k=9 centers, and its cluster number."""
        return min(
            (((center - position) ** 2).sum(), cluster_no)
            for cluster_no, center in self.centers[9].items()
        )


@definition
def degree_distribution(tables):
    accounts = {node for edge in tables.edges for node in edge}
    for endpoint_index, direction in enumerate(["out", "in"]):
        degrees = Counter(edge[endpoint_index] for edge in tables.edges)
        histogram = Counter(degrees[account] for account in accounts)
        for degree, frequency in histogram.items():
            yield direction, degree, frequency, sum(
                n for other, n in histogram.items() if other >= degree
            )


@definition
def audience_overlap(tables):
    followers = brute_force.build_adjacency_lists(
        edge[::-1] for edge in tables.simple_edges
    )
    for a, b in combinations(
        sorted({account for (account,) in tables["watched_accounts"]} - {None}), 2
    ):
        if overlap := len(followers[a] & followers[b]):
            yield a, b, overlap, overlap / len(followers[a] | followers[b])


@definition
def two_path_volume(tables):
    edge_counts = Counter(tables.edges)
    followees = brute_force.build_adjacency_lists(tables.edges)
    path_counts = defaultdict(Counter)
    for x, y in edge_counts:
        for z in followees[y]:
            path_counts[y][x == z] += edge_counts[x, y] * edge_counts[y, z]
    return [
        (y, counts.total(), counts[True], counts[False])
        for y, counts in path_counts.items()
    ]


@definition
def triangles_per_account(tables):
    edges = tables.simple_edges
    followees = brute_force.build_adjacency_lists(tables.simple_edges)
    closed_flags = {node: [] for edge in edges for node in edge}
    for x, y in edges:
        closed_flags[y] += [(z, x) in edges for z in followees[y] - {x}]
    return [
        (y, len(flags), sum(flags), sum(flags) / len(flags) if flags else None)
        for y, flags in closed_flags.items()
    ]


@definition
def edge_triangle_support(tables):
    edges = tables.simple_edges
    followees = brute_force.build_adjacency_lists(tables.simple_edges)
    return [
        (src, dst, sum((z, src) in edges for z in followees[dst])) for src, dst in edges
    ]


@definition
def triangle_shape_census(tables):
    edges = tables.simple_edges
    neighbors = brute_force.build_adjacency_lists(
        [*edges, *(edge[::-1] for edge in edges)]
    )
    # Shapes are keyed by the sorted (out-degree, in-degree) of the three accounts within the triangle.
    shapes = {
        ((1, 1), (1, 1), (1, 1)): "cycle",
        ((0, 2), (1, 1), (2, 0)): "transitive",
        ((1, 2), (1, 2), (2, 0)): "pair_followed",
        ((0, 2), (2, 1), (2, 1)): "pair_following",
        ((1, 1), (1, 2), (2, 1)): "pair_mixed",
        ((1, 2), (2, 1), (2, 2)): "two_mutual",
        ((2, 2), (2, 2), (2, 2)): "all_mutual",
    }
    shape_counts = dict.fromkeys(shapes.values(), 0)
    for triple in {
        frozenset((a, b, c)) for a, b in edges for c in neighbors[a] & neighbors[b]
    }:
        degrees = [
            (sum((a, b) in edges for b in triple), sum((b, a) in edges for b in triple))
            for a in triple
        ]
        shape_counts[shapes[tuple(sorted(degrees))]] += 1
    return shape_counts.items()


@definition
def triangle_vote_job(tables):
    edges = tables.token_edges
    cycles = brute_force.cycles(tables.token_edges)
    paths = [
        (x, y, z) for x, y in edges for middle, z in edges if middle == y and x != z
    ]
    for triple, path_count in Counter(
        min((x, y, z), (y, z, x), (z, x, y)) for x, y, z in paths
    ).items():
        if triple in cycles:
            yield *triple, path_count, "found" if path_count == 3 else "lost"
        elif path_count == 3:
            yield *triple, path_count, "invented"


@definition
def triangle_core(tables):
    return brute_force.core(tables.edges, 3).items()


@definition
def triangle_changes(tables):
    states = dict.fromkeys(tables.edges, True) | {
        pair: is_follow for _, _, pair, is_follow, _ in tables.changes
    }
    before = brute_force.cycles(tables.edges)
    after = brute_force.cycles(filter(states.get, states))
    return [
        (*cycle, "created" if cycle in after else "destroyed")
        for cycle in before ^ after
    ]


@definition
def influence_report(tables):
    ranks = brute_force.pagerank(tables.edges, 10)
    followers = Counter(dst for _, dst in tables.edges)
    triangles = Counter(
        node for cycle in brute_force.cycles(tables.edges) for node in cycle
    )
    for row_number, account in enumerate(
        sorted(ranks, key=lambda a: (-float(f"{ranks[a]:.8e}"), a))[:100], 1
    ):
        num_more_followed = sum(
            follower_count > followers[account] for follower_count in followers.values()
        )
        yield account, row_number, ranks[account], followers[
            account
        ], num_more_followed + 1, triangles[account]


@definition
def pagerank_contributions(tables):
    ranks = brute_force.pagerank(tables.edges, 2)
    out_degrees = Counter(src for src, _ in tables.edges)
    contributions, inflows = Counter(), Counter()
    for src, dst in tables.edges:
        contributions[src, dst] += ranks[src] / out_degrees[src]
        inflows[dst] += ranks[src] / out_degrees[src]
    return [
        (src, dst, contribution, contribution / inflows[dst])
        for (src, dst), contribution in contributions.items()
    ]


@definition
def pagerank_mass_trace(tables):
    for iteration in range(1, 11) if tables.edges else ():
        before, after = (
            brute_force.pagerank(tables.edges, rounds)
            for rounds in (iteration - 1, iteration)
        )
        dangling_mass = sum(
            before[account]
            for account in before.keys() - {src for src, _ in tables.edges}
        )
        l1_delta = sum(abs(after[account] - before[account]) for account in after)
        yield iteration, dangling_mass, sum(after.values()), max(
            after.values()
        ), l1_delta


@definition
def kmeans_holdout_sse(tables):
    samples = [
        (time >= datetime(2024, 1, 1), position)
        for _, time, position in tables.points
        if time
    ]
    train, test = (
        np.array([p for is_test, p in samples if is_test == split]).reshape(-1, 2)
        for split in (False, True)
    )
    for k, initial_centers in tables.centers.items():
        centers, rounds = brute_force.lloyd(
            train, np.array(list(initial_centers.values()))
        )
        yield k, rounds, len(train), len(test), *(
            brute_force.assign_to_nearest_center(subset, centers)[1].sum()
            for subset in (train, test)
        )


@definition
def kmeans_convergence_trace(tables):
    points = np.array([position for _, _, position in tables.points]).reshape(-1, 2)
    centers = np.array(list(tables.centers[5].values()))
    prev_labels = None
    for iteration in count(1):
        labels, distances = brute_force.assign_to_nearest_center(points, centers)
        means = brute_force.means(points, labels, centers)
        shift = ((means - centers) ** 2).sum()
        yield iteration, shift, distances.sum(), (
            None if prev_labels is None else (labels != prev_labels).sum()
        )
        if shift <= 0.5:
            return
        centers, prev_labels = means, labels


@definition
def cluster_outliers(tables):
    clusters = defaultdict(dict)
    for point_id, _, position in tables.points:
        distance, cluster_no = tables.hot_spot(position)
        clusters[cluster_no][point_id] = distance
    for cluster_no, distances in clusters.items():
        sse = sum(distances.values())
        for rank, point_id in enumerate(
            sorted(distances, key=lambda i: (-distances[i], i))[:20], 1
        ):
            yield point_id, cluster_no, rank, distances[point_id], (
                distances[point_id] / sse if sse else None
            )


@definition
def cluster_offence_profile(tables):
    reports = {}
    for _, _, line in sorted(tables["incident_lines"]):
        if record := re.fullmatch(",".join([CSV_FIELD_PATTERN] * 8), line or ""):
            fields = [
                field[1:-1].replace('""', '"') if '"' in field else field
                for field in record.groups()
            ]
            location = re.fullmatch(
                rf"\( *({NUMBER_PATTERN}) *, *({NUMBER_PATTERN}) *\)", fields[7]
            )
            if location and re.fullmatch("[0-9]{1,18}", fields[0]):
                cluster_no = tables.hot_spot([*map(float, location.groups())])[1]
                reports[int(fields[0])] = cluster_no, fields[4].strip(" ").lower()
    sizes = Counter(cluster_no for cluster_no, _ in reports.values())
    return [
        (cluster_no, offence, n, n / sizes[cluster_no])
        for (cluster_no, offence), n in Counter(reports.values()).items()
    ]


@definition
def stream_follower_count(tables):
    return Counter(dst for _, dst in tables.token_edges).items()


@definition
def stream_daily_follow_activity(tables):
    daily_counts = defaultdict(lambda: np.zeros(3, int))
    for changed_at, _, (_, dst), is_follow, received_at in tables.changes:
        daily_counts[dst, changed_at.date()] += (
            is_follow,
            not is_follow,
            received_at - changed_at > timedelta(hours=1),
        )
    return [(*key, *counts) for key, counts in daily_counts.items()]


@definition
def stream_edge_state(tables):
    change_counts = Counter(pair for _, _, pair, _, _ in tables.changes)
    latest_changes = {
        pair: (is_follow, change_id)
        for _, change_id, pair, is_follow, _ in tables.changes
    }
    return [
        (*pair, *change, change_counts[pair]) for pair, change in latest_changes.items()
    ]


@definition
def stream_triangle_closures(tables):
    follows = sorted(
        (change_id, pair)
        for _, change_id, pair, is_follow, _ in tables.changes
        if is_follow
    )
    new_edges = {
        pair: change_id
        for change_id, pair in reversed(follows)
        if pair not in tables.simple_edges
    }
    for x, y, z in brute_force.cycles([*tables.edges, *new_edges]):
        if change_ids := [
            new_edges[edge] for edge in ((x, y), (y, z), (z, x)) if edge in new_edges
        ]:
            yield x, y, z, len(change_ids), max(change_ids)


@definition
def stream_incident_assignment(tables):
    for line_id, _, line in tables["incident_lines"]:
        fields = (line or "").rstrip(",").split(",")[-2:]
        coords = [re.sub('["()]', "", field).strip(" ") for field in fields]
        if (
            len(fields) == 2
            and ")" in fields[1]
            and all(re.fullmatch(NUMBER_PATTERN, coord) for coord in coords)
        ):
            position = [*map(float, coords)]
            yield line_id, *position, tables.hot_spot(position)[1]


@definition
def stream_cluster_weekly_counts(tables):
    windows = defaultdict(list)
    for _, time, position in tables.points:
        distance, cluster_no = tables.hot_spot(position)
        for day_offset in range(7) if time else ():
            windows[time.date() - timedelta(day_offset), cluster_no].append(distance)
    return [
        (*key, len(distances), np.mean(distances)) for key, distances in windows.items()
    ]
