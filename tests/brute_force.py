"""Brute-force reference implementations used to verify the Spark algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Edge = tuple[int, int]


def build_adjacency_lists(edges: Iterable[Edge]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def find_reachable(
    adjacency: dict[int, set[int]], start: int, hops: float = np.inf
) -> set[int]:
    visited, frontier = {start}, {start}
    while frontier and hops > 0:
        frontier = set().union(*(adjacency[account] for account in frontier)) - visited
        visited |= frontier
        hops -= 1
    return visited


def strong_components(edges: list[Edge]) -> list[tuple]:
    forward = build_adjacency_lists(edges)
    backward = build_adjacency_lists(edge[::-1] for edge in edges)
    rows: dict[int, tuple] = {}
    for account in sorted({node for edge in edges for node in edge}):
        if account not in rows:
            members = {account}
            if forward[account] and backward[account]:
                members = find_reachable(forward, account) & find_reachable(
                    backward, account
                )
            successors = set().union(*(forward[member] for member in members))
            component_stats = (
                account,
                len(members),
                bool(successors) and successors <= members,
            )
            rows.update({member: (member, *component_stats) for member in members})
    return sorted(rows.values())


def cycles(edges: Iterable[Edge]) -> set[tuple[int, int, int]]:
    """Return all directed 3-cycles, each starting at its lowest account ID."""
    adj = build_adjacency_lists(edge for edge in edges if edge[0] != edge[1])
    return {
        (x, y, z)
        for x in list(adj)
        for y in adj[x]
        for z in adj[y]
        if x in adj[z] and x < min(y, z)
    }


def core(edges: Iterable[Edge], min_triangles: int) -> dict[int, int]:
    triangles = cycles(edges)
    while True:
        counts = Counter(node for cycle in triangles for node in cycle)
        if min(counts.values(), default=min_triangles) >= min_triangles:
            return dict(counts)
        triangles = {
            cycle for cycle in triangles if min(map(counts.get, cycle)) >= min_triangles
        }


def count_rule_hits(edges: list[Edge]) -> dict[str, int]:
    edge_counts = Counter(edges)
    paths = [(x, y, z) for x, y in edges for middle, z in edges if middle == y]
    rotation_counts = Counter(
        t for x, y, z in paths if x != z for t in ((x, y, z), (y, z, x), (z, x, y))
    )
    return {
        "simple": len(
            {
                (x, y, z)
                for x, y, z in paths
                if edge_counts[z, x] and len({x, y, z}) == 3
            }
        ),
        "walks": sum(edge_counts[z, x] for x, _, z in paths),
        "exists": sum(edge_counts[z, x] > 0 for x, _, z in paths),
        "rotation": sum(count == 3 for count in rotation_counts.values()),
    }


def pagerank(edges: list[Edge], rounds: int, damping: float = 0.85) -> dict[int, float]:
    if not edges:
        return {}
    accounts, index = np.unique(np.array(edges), return_inverse=True)
    (src, dst), num_nodes = index.reshape(-1, 2).T, len(accounts)
    out_degree = np.bincount(src, minlength=num_nodes)
    ranks = np.full(num_nodes, 1 / num_nodes)
    for _ in range(rounds):
        inflow = np.bincount(dst, ranks[src] / out_degree[src], num_nodes)
        ranks = (1 - damping) / num_nodes + damping * (
            inflow + ranks[out_degree == 0].sum() / num_nodes
        )
    return dict(zip(accounts.tolist(), ranks.tolist(), strict=True))


def modularity(edges: Iterable[Edge], community: dict[int, int]) -> float:
    pairs = [(community[src], community[dst]) for src, dst in set(edges) if src != dst]
    volumes = Counter(label for pair in pairs for label in pair)
    internal_fraction = sum(a == b for a, b in pairs) / len(pairs)
    return internal_fraction - sum(
        (volume / (2 * len(pairs))) ** 2 for volume in volumes.values()
    )


def louvain(edges: Iterable[Edge]) -> dict[int, int]:
    """Detect communities with sequential Louvain, moving one node at a time until modularity stops improving."""
    pairs = [edge for edge in sorted(set(edges)) if edge[0] != edge[1]]
    community = {account: account for pair in pairs for account in pair}
    while True:
        adjacency = defaultdict(Counter)
        for src, dst in pairs:
            adjacency[community[src]][community[dst]] += 1
            adjacency[community[dst]][community[src]] += 1
        labels = {node: node for node in adjacency}
        volumes = {node: weights.total() for node, weights in adjacency.items()}
        prev_labels = None
        while labels != prev_labels:
            prev_labels = dict(labels)
            for node, weights in adjacency.items():
                label_weights, degree_fraction = Counter(
                    {labels[node]: 1e-9}
                ), weights.total() / (2 * len(pairs))
                for neighbor, weight in weights.items():
                    label_weights[labels[neighbor]] += weight * (neighbor != node)
                volumes[labels[node]] -= weights.total()
                labels[node] = max(
                    (label_weights[label] - degree_fraction * volumes[label], label)
                    for label in label_weights
                )[1]
                volumes[labels[node]] += weights.total()
        if len(set(labels.values())) == len(labels):
            return community
        community = {account: labels[node] for account, node in community.items()}


def assign_to_nearest_center(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it."""
    distances = np.column_stack(
        [((points - center) ** 2).sum(axis=1) for center in centers]
    )
    return distances.argmin(axis=1), distances.min(axis=1)


def means(points: np.ndarray, labels: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centers)
        ]
    )


def lloyd(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm until the total squared shift is at most 0.5; return the centers and iteration count."""
    rounds, shift = 0, np.inf
    while shift > 0.5:
        prev_centers = centers
        centers = means(points, assign_to_nearest_center(points, centers)[0], centers)
        rounds = rounds + 1
        shift = ((centers - prev_centers) ** 2).sum()
    return centers, rounds


def farthest_first_error(points: np.ndarray, k: int) -> float:
    distances = assign_to_nearest_center(points, points[:1])[1]
    for _ in range(k - 1):
        distances = np.minimum(
            distances, assign_to_nearest_center(points, points[[distances.argmax()]])[1]
        )
    return distances.sum()


def density_clusters(
    ids: np.ndarray, points: np.ndarray, radius: float, min_points: int
) -> list[tuple]:
    with np.errstate(over="ignore"):
        neighbors = {
            i: set(ids[np.sqrt(((points - point) ** 2).sum(axis=1)) <= radius])
            for i, point in zip(ids, points)
        }
    core_ids = {i for i in ids if len(neighbors[i]) >= min_points}
    core_neighbors, labels = {i: neighbors[i] & core_ids for i in ids}, {}
    for core_id in sorted(core_ids):
        if core_id not in labels:
            labels |= dict.fromkeys(find_reachable(core_neighbors, core_id), core_id)
    roles = {
        i: "core" if i in core_ids else "border" if core_neighbors[i] else "noise"
        for i in sorted(ids)
    }
    return [
        (i, role, min(map(labels.get, core_neighbors[i]), default=None))
        for i, role in roles.items()
    ]


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for point, label in zip(points, labels, strict=True):
        distances, num_peers = ((points - point) ** 2).sum(axis=1), (
            labels == label
        ).sum() - 1
        intra_dist = distances[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[labels == cluster].mean() for cluster in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_peers
            else 0.0
        )
    return np.array(scores)


def area_under_roc(positives: np.ndarray, negatives: np.ndarray) -> float:
    negatives = np.sort(negatives)
    num_below, num_at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (num_below + num_at_or_below).mean() / (2 * len(negatives))
