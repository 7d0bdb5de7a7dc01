"""Louvain community detection by modularity optimization.

Accounts move to the neighbouring community with which they share the most edges in excess of the
number expected from their degrees. The communities then become the vertices of a coarser graph, and
the process repeats (Blondel et al., "Fast unfolding of communities in large networks", 2008).
Subtracting the expected edges keeps a hub from pulling all its followers into one community.

A community's ``label`` is an account id, and that account's block aggregates its volume: the total strength
of its members. These stats are sent in ``standings``, encoded as twice the volume, plus 1 for a singleton.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.functions.kernels import find_run_starts, sum_by_keys, xxhash64
from linkfield.operators.components import with_group_stats
from linkfield.operators.link_blocks import LinkBlocks, BlockRanges, links_in_blocks
from linkfield.operators.parts import (
    Arrays,
    Part,
    split_by_block,
    filter_by_name,
    packed,
)
from linkfield.operators.paths import count_edges_per_pair
from linkfield.operators.skew import LookupTable
from linkfield.session import bind_to_session
from linkfield.storage.scratch import Checkpoint, checkpoint, releasing_scratch, save

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_GAIN = 0.001
# Advance to the next level once the potential gain of the remaining moves is below this fraction of the level's gain.
HANDOVER_SHARE = 0.05
# Sweeps per cycle. Each account skips one of them, chosen pseudo-randomly in each cycle.
CYCLE = 3

ADJACENCY_ARRAYS = ("accounts", "links", "known")
LINK_SCHEMA = "src bigint, dst bigint, weight bigint"
LABEL_SCHEMA = "account_id bigint, strength bigint, label bigint"


@releasing_scratch
def communities(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each account's ``community_id`` (the lowest id in its community) and ``community_size``.

    Edge direction and duplicates are ignored, but a mutual follow has double weight. Sweeps and levels
    continue while they raise the modularity by at least ``min_gain``.
    """
    if not min_gain > 0:
        raise ValueError("the gain must be positive")
    weight_expr = "bigint(up > 0) + bigint(down > 0) AS weight"
    graph = _save_graph(
        count_edges_per_pair(edges).selectExpr(
            "bigint(low) AS src", "bigint(high) AS dst", weight_expr
        )
    )
    levels: list[LookupTable] = []
    while graph and graph.totals["links"]:
        labels, gain, graph = _run_level(graph, min_gain)
        if gain > 0 or not levels:
            levels.append(labels)
    # Resolve labels from the coarsest level down, so the full account table is joined only once.
    while len(levels) > 1:
        coarser, finer = levels.pop(), levels.pop()
        merged = coarser.attach(finer.table, "label", merged="label")
        levels.append(
            LookupTable(
                merged.selectExpr("account_id", "strength", "merged AS label"),
                "account_id",
                "strength",
            )
        )
    members = (
        levels[0].table
        if levels
        else graph.table.selectExpr("src AS account_id", "src AS label")
    )
    return with_group_stats(members).toDF(
        "account_id", "community_id", "community_size"
    )


def _save_graph(links: DataFrame) -> Checkpoint:
    return save(
        links, links=F.expr("count_if(src != dst)"), strength=2 * F.sum("weight")
    )


def _run_level(
    graph: Checkpoint, min_gain: float
) -> tuple[LookupTable, float, Checkpoint | None]:
    """Run one Louvain level and return each account's ``label`` and the modularity gain over singletons.

    The third result is the coarsened graph, or None if the gain is below ``min_gain``. Discards the input graph.
    """
    spark = graph.table.sparkSession
    total = graph.totals["strength"]
    coarse_graph = None
    with links_in_blocks(graph.table, graph.rows) as blocks:
        state, gain = _run_local_moves(blocks, total, min_gain)
        labels = blocks.step(
            filter_by_name(state.table, "label"),
            ["accounts"],
            _extract_labels,
            LABEL_SCHEMA,
        )
        labels = LookupTable(
            bind_to_session(spark, labels), "account_id", weight="strength"
        )
        if gain >= min_gain:
            community_links = blocks.step(
                _exchange_labels(blocks, state.table, total),
                [*ADJACENCY_ARRAYS, "loops"],
                _aggregate_community_links,
                LINK_SCHEMA,
            )
            coarse_graph = _save_graph(bind_to_session(spark, community_links))
    state.discard()
    graph.discard()
    return labels, gain, coarse_graph


def _run_local_moves(
    blocks: LinkBlocks, total: int, min_gain: float
) -> tuple[Checkpoint, float]:
    """Run local-move sweeps and return the last evaluated state and its gain. Each sweep also computes the next state."""
    metrics = {
        "gain": F.sum("totals.gain") / total,
        "promise": 2 * F.sum("totals.promise") / total,
    }
    state = checkpoint(blocks.start(ADJACENCY_ARRAYS, _init_singleton_communities))
    gains: list[float] = []
    while True:
        sweep_fn = partial(_choose_communities, total=total, sweep=len(gains))
        next_state = checkpoint(
            blocks.step(
                _exchange_labels(blocks, state.table, total), ADJACENCY_ARRAYS, sweep_fn
            ),
            **metrics,
        )
        gains.append(next_state.totals["gain"])
        has_stalled = len(gains) > CYCLE and gains[-1] - gains[-1 - CYCLE] < min_gain
        if has_stalled or next_state.totals["promise"] < max(
            min_gain, HANDOVER_SHARE * gains[-1]
        ):
            next_state.discard()
            return state, gains[-1]
        state.discard()
        state = next_state


def _exchange_labels(blocks: LinkBlocks, state: DataFrame, total: int) -> DataFrame:
    """Send each block the label and community stats of every account it references."""
    community_stats = blocks.ranges.exchange(
        filter_by_name(state, "claims", "ties", "hubs"),
        partial(_compute_community_stats, total=total),
    )
    return blocks.step(
        community_stats.union(filter_by_name(state, "label")),
        ["accounts", "audience"],
        _build_label_messages,
    )


def _init_singleton_communities(
    block: int, arrays: Arrays, ranges: BlockRanges
) -> Iterator[Part]:
    return _state(block, arrays, ranges, label=arrays["accounts"][0])


def _state(
    block: int, arrays: Arrays, ranges: BlockRanges, label: np.ndarray
) -> Iterator[Part]:
    """Yield a block's labels and its partial aggregates for the blocks that own those labels.

    ``claims`` holds partial community volumes, and ``ties`` holds partial hub-to-community edge weights.
    """
    (ids, strength), (account, neighbour, weight) = arrays["accounts"], arrays["links"]
    yield block, "label", 0, label - ids
    partial_stats = sum_by_keys([label], strength, np.ones_like(ids))
    yield from split_by_block(
        ranges.block_of(partial_stats[0]),
        "claims",
        block,
        np.full_like(partial_stats[0], block),
        *partial_stats,
    )
    is_hub = np.isin(ids, ranges.hubs)
    is_hub_link = np.isin(arrays["known"], ranges.hubs)[neighbour] & ~is_hub[account]
    hub = np.searchsorted(ranges.hubs, arrays["known"][neighbour[is_hub_link]])
    hub_weights = sum_by_keys([label[account[is_hub_link]], hub], weight[is_hub_link])
    yield from split_by_block(
        ranges.block_of(hub_weights[0]), "ties", block, *hub_weights
    )
    if is_hub.any():
        hubs = np.stack([label[is_hub], strength[is_hub]])
        yield from ((receiver, "hubs", block, hubs) for receiver in range(ranges.count))


def _compute_community_stats(
    block: int, arrays: Arrays, ranges: BlockRanges, total: int
) -> Iterator[Part]:
    """Send a block's community stats to the contributing blocks, and ``shortlist`` each hub's best and current community."""
    if "claims" not in arrays:
        return
    sender, partial_labels, *partial_sums = arrays["claims"]
    labels, volume, member_counts = sum_by_keys([partial_labels], *partial_sums)
    community_stats = 2 * volume + (member_counts == 1)
    yield from split_by_block(
        sender,
        "standings",
        block,
        community_stats[np.searchsorted(labels, partial_labels)],
    )
    if "ties" in arrays:
        label, hub, weight = arrays["ties"]
        hub, label, shared_weight = sum_by_keys([hub, label], weight)
        (current_label, strength), stats = (
            arrays["hubs"][:, hub],
            community_stats[np.searchsorted(labels, label)],
        )
        is_current = label == current_label
        best_indices = _select_best_candidates(
            hub,
            _modularity_gains(shared_weight, strength, stats, is_current, total),
            is_current,
            xxhash64(label),
        )
        shortlist_indices = np.union1d(best_indices, np.flatnonzero(is_current))
        shortlist = np.stack([ranges.hubs[hub], label, stats, shared_weight])[
            :, shortlist_indices
        ]
        yield from split_by_block(
            ranges.block_of(shortlist[0]), "shortlist", block, *shortlist
        )


def _build_label_messages(block: int, arrays: Arrays, ranges: BlockRanges) -> pa.Table:
    (ids, _), (receiver, requested) = arrays["accounts"], arrays["audience"]
    stats = arrays["standings"][0][
        np.unique(ids + arrays["label"], return_inverse=True)[1]
    ]
    requested = np.searchsorted(ids, requested)
    messages = split_by_block(
        receiver, "offers", block, arrays["label"][requested], stats[requested]
    )
    return packed(
        [
            *messages,
            (
                block,
                "shortlist",
                0,
                arrays.get("shortlist", np.empty((4, 0), np.int64)),
            ),
        ]
    )


def _choose_communities(
    block: int, arrays: Arrays, ranges: BlockRanges, total: int, sweep: int
) -> pa.Table:
    """Evaluate a block's current community assignments and choose each account's next community."""
    (ids, strength), (account, neighbour, weight), known_ids = (
        arrays[name] for name in ADJACENCY_ARRAYS
    )
    (label_offset, stats), (
        hubs,
        shortlist_labels,
        shortlist_stats,
        shortlist_weight,
    ) = (arrays["offers"], arrays["shortlist"])
    labels, community = np.unique(
        np.append(known_ids + label_offset, shortlist_labels), return_inverse=True
    )
    community_stats = np.empty_like(labels)
    community_stats[community] = np.append(stats, shortlist_stats)
    current = community[np.searchsorted(known_ids, ids)]

    account = np.concatenate([account, np.searchsorted(ids, hubs), np.arange(len(ids))])
    candidate = np.concatenate(
        [community[neighbour], community[len(known_ids) :], current]
    )
    weight = np.concatenate([weight, shortlist_weight, np.zeros_like(ids)])
    pair_keys, shared_weight = sum_by_keys([account * len(labels) + candidate], weight)
    account, candidate = np.divmod(pair_keys, len(labels))
    is_current = candidate == current[account]
    gains = _modularity_gains(
        shared_weight, strength[account], community_stats[candidate], is_current, total
    )
    best_indices = _select_best_candidates(
        account, gains, is_current, xxhash64(labels)[candidate]
    )
    label = labels[current]
    best_label = labels[candidate[best_indices]]

    # Updates are synchronous, so neighbours could swap communities indefinitely. To avoid oscillation,
    # moves are staggered across sweeps, and two singletons may merge in only one direction.
    is_active = xxhash64(ids, np.int64(sweep // CYCLE)) % CYCLE != sweep % CYCLE
    both_singletons = (community_stats[current] % 2 == 1) & (
        community_stats[candidate[best_indices]] % 2 == 1
    )
    is_deferred = both_singletons & (
        xxhash64(best_label, np.int32(sweep)) > xxhash64(label, np.int32(sweep))
    )
    totals = {
        "gain": gains[is_current].sum(),
        "promise": (gains[best_indices] - gains[is_current]).sum(),
    }
    return packed(
        _state(
            block, arrays, ranges, np.where(is_active & ~is_deferred, best_label, label)
        ),
        totals,
    )


def _modularity_gains(
    shared_weight: np.ndarray,
    strength: np.ndarray,
    community_stats: np.ndarray,
    is_current: np.ndarray,
    total: int,
) -> np.ndarray:
    """Return the observed minus expected edge weight between each account and a community's other members."""
    return shared_weight - strength * (
        (community_stats // 2 - is_current * strength) / total
    )


def _select_best_candidates(
    account: np.ndarray, gains: np.ndarray, is_current: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the index of each account's best candidate, breaking ties by current community, then by hash."""
    scores = gains + np.where(is_current, 1e-9, hashes * 1e-29)
    starts = find_run_starts(account)
    max_scores = np.repeat(
        np.maximum.reduceat(scores, starts), np.diff(starts, append=len(scores))
    )
    best_indices = np.flatnonzero(scores == max_scores)
    return best_indices[find_run_starts(account[best_indices])]


def _extract_labels(block: int, arrays: Arrays, ranges: BlockRanges) -> pa.Table:
    ids, strength = arrays["accounts"]
    return pa.table(
        {"account_id": ids, "strength": strength, "label": ids + arrays["label"]}
    )


def _aggregate_community_links(
    block: int, arrays: Arrays, ranges: BlockRanges
) -> pa.Table:
    """Sum a block's inter- and intra-community link weights. A link stored at both endpoints counts at the lower id."""
    (ids, _), (account, neighbour, weight), known_ids = (
        arrays[name] for name in ADJACENCY_ARRAYS
    )
    label = known_ids + arrays["offers"][0]
    is_hub = np.isin(known_ids, ranges.hubs)
    local_indices = np.searchsorted(known_ids, ids)
    account = local_indices[account]
    is_counted = (account < neighbour) | (is_hub[neighbour] & ~is_hub[account])
    endpoints = (
        label[np.append(account[is_counted], local_indices)],
        label[np.append(neighbour[is_counted], local_indices)],
    )
    links = sum_by_keys(
        [np.minimum(*endpoints), np.maximum(*endpoints)],
        np.append(weight[is_counted], arrays["loops"]),
    )
    return pa.table(links, ["src", "dst", "weight"])
