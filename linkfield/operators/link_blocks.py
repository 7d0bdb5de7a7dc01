"""An undirected, weighted graph partitioned into blocks of accounts for message passing between neighbours.

Links are not reshuffled between steps. A step sends an account's value once to each block that links to it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData

from linkfield.frames import cached, collect_small
from linkfield.functions.kernels import sum_by_keys
from linkfield.operators.blocks import MAX_BUFFERED_BATCHES, SAMPLES_PER_BLOCK
from linkfield.operators.parts import (
    PART_SCHEMA,
    Arrays,
    Part,
    split_by_block,
    group_by_block,
    filter_by_name,
    packed,
    unpack_arrays,
    whole,
)
from linkfield.operators.routes import STATIC_PLAN_CONF, partitions_for
from linkfield.session import HOT_KEY_THRESHOLD, bind_to_session, clone_session

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class BlockRanges:
    """Inclusive upper id bounds for all blocks but the last, and the hubs with too many links for one block."""

    bounds: np.ndarray
    hubs: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def block_of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, ids)

    def exchange(self, parts: DataFrame, step: BlockStep) -> DataFrame:
        """Shuffle ``parts`` by block and apply ``step`` to each receiving block to produce new parts."""
        return _apply_per_block(group_by_block(parts, self.count), step, self)


BlockStep = Callable[[int, Arrays, BlockRanges], Iterable[Part]]


@dataclass(frozen=True)
class LinkBlocks:
    """The cached arrays of every block.

    ``accounts``: account ids in ascending order, and the strength (total link weight) of each.
    ``known``: the ids of these accounts and their neighbours, in ascending order.
    ``links``: an index into ``accounts``, an index into ``known``, and a weight. A link is stored in the blocks of
    both endpoints, except that a link between a hub and a non-hub is stored only on the non-hub side.
    ``loops``: each account's self-loop weight.
    ``audience``: a routing table that pairs a block with the id of a local account in that block's ``known``.
    """

    layout: DataFrame
    ranges: BlockRanges

    def start(self, array_names: Iterable[str], step: BlockStep) -> DataFrame:
        """Apply ``step`` to each block to produce parts, using only the layout arrays in ``array_names``."""
        return _apply_per_block(
            filter_by_name(self.layout, *array_names).groupBy("block"),
            step,
            self.ranges,
        )

    def step(
        self,
        parts: DataFrame,
        array_names: Iterable[str],
        step: Callable[[int, Arrays, BlockRanges], pa.Table],
        schema: str = PART_SCHEMA,
    ) -> DataFrame:
        """Cogroup ``parts`` with the layout arrays in ``array_names`` and apply ``step`` to each block."""
        ranges = self.ranges

        def apply_step(layout: pa.Table, incoming: pa.Table) -> pa.Table:
            rows = step(
                layout["block"][0].as_py(),
                unpack_arrays(layout) | unpack_arrays(incoming),
                ranges,
            )
            return pa.Table.from_batches(rows.to_batches(65_536), rows.schema)

        layout = filter_by_name(self.layout, *array_names).groupBy("block")
        return layout.cogroup(group_by_block(parts, ranges.count)).applyInArrow(
            apply_step, schema
        )


@contextmanager
def links_in_blocks(links: DataFrame, rows: int) -> Iterator[LinkBlocks]:
    """Cache ``src, dst, weight`` links as blocks within the context, summing duplicates. ``rows`` is the row count."""
    ranges = _compute_block_ranges(links, rows)
    session = clone_session(
        links.sparkSession,
        STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": ranges.count},
    )
    parts = bind_to_session(session, links).mapInArrow(
        lambda batches: _partition_links(batches, ranges), PART_SCHEMA
    )
    layout = (
        ranges.exchange(parts, _build_block_arrays)
        .repartitionById(ranges.count, "block")
        .sortWithinPartitions("block")
    )
    with cached(layout):
        yield LinkBlocks(layout, ranges)


def _apply_per_block(
    parts: GroupedData, step: BlockStep, ranges: BlockRanges
) -> DataFrame:
    return parts.applyInArrow(
        lambda table: packed(
            step(table["block"][0].as_py(), unpack_arrays(table), ranges)
        ),
        PART_SCHEMA,
    )


def _compute_block_ranges(links: DataFrame, rows: int) -> BlockRanges:
    """Compute id ranges with roughly equal link counts. Sampling affects only partitioning, never results."""
    num_blocks = partitions_for(links.sparkSession, 2 * rows)
    fraction = min(1.0, 2 * SAMPLES_PER_BLOCK * num_blocks / rows)
    sample = (
        collect_small(links.select("src", "dst").sample(fraction, seed=0))
        if num_blocks > 1
        else []
    )
    ids, counts = np.unique(np.array(sample, np.int64), return_counts=True)
    is_hub = counts / fraction > max(
        rows / num_blocks, HOT_KEY_THRESHOLD.of(links.sparkSession)
    )
    endpoints = np.repeat(ids, np.where(is_hub, 1, counts))
    return BlockRanges(
        (
            np.unique(
                endpoints[np.arange(1, num_blocks) * len(endpoints) // num_blocks]
            )
            if sample
            else endpoints
        ),
        ids[is_hub],
    )


def _partition_links(
    batches: Iterator[pa.RecordBatch], ranges: BlockRanges
) -> Iterator[pa.RecordBatch]:
    """Route each link to its endpoints' blocks. A hub receives only the total weight of its links to non-hubs."""
    for chunk in batched(filter(len, batches), MAX_BUFFERED_BATCHES):
        src, dst, weight = (
            np.concatenate([batch[name] for batch in chunk])
            for name in ("src", "dst", "weight")
        )
        account = np.append(src, dst)
        neighbour = np.append(dst, src)
        weight = np.tile(weight, 2)
        is_stored = ~np.isin(account, ranges.hubs) | np.isin(neighbour, ranges.hubs)
        stored_links = sum_by_keys(
            [account[is_stored], neighbour[is_stored] - account[is_stored]],
            weight[is_stored],
        )
        hub_totals = sum_by_keys([account[~is_stored]], weight[~is_stored])
        for name, columns in (("held", stored_links), ("away", hub_totals)):
            yield from packed(
                split_by_block(ranges.block_of(columns[0]), name, 0, *columns)
            ).to_batches()


def _build_block_arrays(
    block: int, dealt: Arrays, ranges: BlockRanges
) -> Iterator[Part]:
    """Yield a block's layout arrays and its entries in each block's ``audience`` routing table."""
    account, offset, weight = dealt.get("held", np.empty((3, 0), np.int64))
    hubs, hub_weight = dealt.get("away", np.empty((2, 0), np.int64))
    ids, strength = sum_by_keys(
        [np.append(account, hubs)], np.append(weight, hub_weight)
    )
    known_ids, known_indices = np.unique(
        np.append(account + offset, ids), return_inverse=True
    )
    account = np.searchsorted(ids, account)
    is_loop = offset == 0
    pair_keys = account * len(known_ids) + known_indices[: len(account)]
    pair_keys, link_weight = sum_by_keys([pair_keys[~is_loop]], weight[~is_loop])
    loops = np.zeros_like(ids)
    np.add.at(loops, account[is_loop], weight[is_loop])
    links = np.stack([*np.divmod(pair_keys, len(known_ids)), link_weight])
    # Self-loops were counted once per endpoint, so halve their weights.
    arrays = {
        "accounts": np.stack([ids, strength]),
        "known": known_ids,
        "links": links,
        "loops": loops // 2,
    }
    yield from whole(block, arrays)
    yield from split_by_block(
        ranges.block_of(known_ids),
        "audience",
        block,
        np.full_like(known_ids, block),
        known_ids,
    )
