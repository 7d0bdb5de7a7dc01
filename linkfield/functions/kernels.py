"""The numpy arithmetic that tasks apply to one block of points or one batch of edges at a time.

A block of points is an array of shape (dimension, points); centers have shape (k, dimension).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive these functions by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEEDING_ATTEMPTS = 2
SEEDING_ROUNDS = 15
CANDIDATE_DISTANCE_RATIO = 0.7
XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def stack_arrow_columns(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns of numbers, or of equally long lists of numbers, into a block."""
    parts = []
    for column in columns:
        values = column if pa.types.is_primitive(column.type) else column.flatten()
        parts.append(np.asarray(values, dtype=np.float64).reshape(len(column), -1).T)
    return np.ascontiguousarray(np.vstack(parts))


def squared_distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    offsets = points - center[:, None]
    return np.square(offsets, out=offsets).sum(axis=0)


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest center, ties to the lowest, and its squared distance."""
    labels = np.zeros(points.shape[1], dtype=np.intp)
    least = squared_distances(points, centers[0])
    for index in range(1, len(centers)):
        distances = squared_distances(points, centers[index])
        np.putmask(labels, distances < least, index)
        np.minimum(least, distances, out=least)
    return labels, least


def compute_cluster_stats(
    points: np.ndarray,
    weights: np.ndarray,
    centers: np.ndarray,
    previous: np.ndarray | None = None,
) -> np.ndarray:
    """Per center: its points, their squared error, those new since ``previous``, and their sum."""
    labels, distances = nearest(points, centers)
    is_new = 0.0 if previous is None else labels != nearest(points, previous)[0]
    terms = (1.0, distances, is_new, *points)
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centers)) for term in terms]
    )


def compute_cluster_means(totals: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The cluster means in a tally. A center without points stays where it is."""
    sizes = totals[:, :1]
    return np.divide(
        totals[:, 3:], sizes, out=centers.astype(np.float64), where=sizes > 0
    )


def silhouette_sums(
    points: np.ndarray,
    weights: np.ndarray,
    centers: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Per center, the summed silhouette scores of its points, by squared distance.

    A point's mean squared distance to a cluster's points is its squared distance to their mean
    plus their variance, so no two points are ever compared.
    """
    labels, _ = nearest(points, centers)
    own = np.zeros(len(labels))
    other = np.full(len(labels), np.inf)
    for index in np.flatnonzero(sizes):
        average = squared_distances(points, means[index]) + variances[index]
        is_own = labels == index
        np.putmask(own, is_own, average * (sizes[index] / max(sizes[index] - 1, 1)))
        np.minimum(other, average, out=other, where=~is_own)
    larger = np.maximum(own, other)
    is_scored = (sizes[labels] > 1) & (larger > 0)
    scores = np.divide(other - own, larger, out=np.zeros(len(labels)), where=is_scored)
    return np.bincount(labels, weights * scores, len(centers))


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, nodes: int
) -> np.ndarray:
    """For each of the nodes, numbered from 0, the lowest one that the edges connect it to."""
    roots = np.arange(nodes)
    while (apart := roots[src] != roots[dst]).any():
        src, dst = roots[src[apart]], roots[dst[apart]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, jumped := roots[roots]):
            roots = jumped
    return roots


def label_strong_components(src: np.ndarray, dst: np.ndarray, nodes: int) -> np.ndarray:
    """For each of the nodes, one node of its strong component, by Kosaraju's two searches."""
    onward = _lists(src, dst, nodes).to_pylist()
    back = _lists(dst, src, nodes).to_pylist()
    finished, is_seen = [], [False] * nodes
    path = [(-1, iter(range(nodes)))]
    while path:
        unseen = next((node for node in path[-1][1] if not is_seen[node]), None)
        if unseen is None:
            finished.append(path.pop()[0])
        else:
            is_seen[unseen] = True
            path.append((unseen, iter(onward[unseen])))
    roots = [-1] * nodes
    for root in reversed(finished[:-1]):
        pending = [root]
        while pending:
            if roots[node := pending.pop()] < 0:
                roots[node] = root
                pending += back[node]
    return np.array(roots)


def peel_low_count_nodes(
    corners: np.ndarray, counts: np.ndarray, least: int
) -> np.ndarray:
    """Which rows of ``corners`` remain once all with a node whose count is under ``least`` are gone.

    Each row that goes lowers the ``counts`` of its nodes, which may take further rows with it.
    """
    rows_of = _lists(
        corners.ravel(), np.arange(len(corners)).repeat(corners.shape[1]), len(counts)
    )
    remains, counts, short = (
        np.ones(len(corners), bool),
        counts.copy(),
        np.flatnonzero(counts < least),
    )
    while len(short):
        going = np.unique(rows_of.take(short).flatten())
        touched = corners[going[remains[going]]].ravel()
        remains[going] = False
        np.subtract.at(counts, touched, 1)
        short = np.unique(touched[counts[touched] < least])
    return remains


def _lists(keys: np.ndarray, values: np.ndarray, count: int) -> pa.Array:
    """For each key from 0 to ``count``, the list of its values."""
    order = keys.argsort()
    return pa.LargeListArray.from_arrays(
        keys[order].searchsorted(np.arange(count + 1)), values[order]
    )


def seed_centers(
    sample: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Up to k start centers that suit a small weighted sample of distinct points.

    The best of a farthest-first traversal and a few k-means++ draws, each refined on the sample.
    """
    random = np.random.default_rng(seed)
    starts = [farthest_first(sample, k)]
    starts += [
        _greedy_kmeans_plus_plus(sample, weights, k, random)
        for _ in range(SEEDING_ATTEMPTS)
    ]
    refined = [_refine_centers(sample, weights, centers) for centers in starts]
    return min(refined, key=lambda centers: weights @ nearest(sample, centers)[1])


def farthest_first(sample: np.ndarray, k: int) -> np.ndarray:
    """Up to k points: the first, and then always the one farthest from those chosen."""
    chosen = [0]
    least = squared_distances(sample, sample[:, 0])
    while len(chosen) < k and least.any():
        chosen.append(least.argmax())
        np.minimum(least, squared_distances(sample, sample[:, chosen[-1]]), out=least)
    return sample.T[chosen]


def find_farthest_candidates(
    points: np.ndarray, centers: np.ndarray, k: int, count: int
) -> tuple[np.ndarray, ...]:
    """Step, index and squared distance of the points that come near to winning a farthest-first step.

    ``centers`` is a supposed traversal towards k. Each of its steps gets at most ``count`` rivals.
    """
    least = np.full(points.shape[1], np.inf)
    found = []
    for step in range(1, min(len(centers) + 1, k)):
        np.minimum(least, squared_distances(points, centers[step - 1]), out=least)
        winning = (
            squared_distances(centers[:step].T, centers[step]).min()
            if step < len(centers)
            else 0.0
        )
        near = np.flatnonzero(
            (least >= CANDIDATE_DISTANCE_RATIO * winning) & (least > 0)
        )
        near = near[np.argsort(-least[near], kind="stable")[:count]]
        found.append((np.full(len(near), step), near, least[near]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _greedy_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    def draw(odds: np.ndarray, count: int) -> np.ndarray:
        running = odds.cumsum()
        return running.searchsorted((1 - random.random(count)) * running[-1])

    chosen = [draw(weights, 1)[0]]
    least = squared_distances(sample, sample[:, chosen[0]])
    while len(chosen) < k and least.any():
        trials = draw(weights * least, 2 + int(np.log(k)))
        outcomes = [
            np.minimum(least, squared_distances(sample, sample[:, i])) for i in trials
        ]
        best = np.argmin([weights @ outcome for outcome in outcomes])
        chosen.append(trials[best])
        least = outcomes[best]
    return sample.T[chosen]


def _refine_centers(
    sample: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    for _ in range(SEEDING_ROUNDS):
        previous = centers
        centers = compute_cluster_means(
            compute_cluster_stats(sample, weights, centers), centers
        )
        if np.array_equal(previous, centers):
            break
    return centers


def xxhash64(*values: np.ndarray | np.integer) -> np.ndarray:
    """What the SQL function of this name gives for 64-bit and 32-bit integers."""
    p1, p2, p3, p4, p5 = XXH64_PRIMES

    def rotated(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> (64 - bits)

    state = np.array([42], np.uint64)
    for value in map(np.atleast_1d, values):
        words, state = (
            value.view(f"u{value.itemsize}").astype(np.uint64),
            state + p5 + value.itemsize,
        )
        if value.itemsize == 8:
            state = rotated(state ^ rotated(words * p2, 31) * p1, 27) * p1 + p4
        else:
            state = rotated(state ^ words * p1, 23) * p2 + p3
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        state ^= state >> 32
    return state.view(np.int64)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which runs of equal keys begin."""
    differs = np.ones(len(keys[0]), bool)
    differs[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(differs)


def sum_by_keys(keys: Sequence[np.ndarray], *values: np.ndarray) -> list[np.ndarray]:
    """The different combinations of the keys in rising order, followed by the sums of the values for each."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    keys = [key[order] for key in keys]
    starts = find_run_starts(*keys)
    return [key[starts] for key in keys] + [
        np.add.reduceat(value[order], starts) for value in values
    ]
