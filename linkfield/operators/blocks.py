"""A block-partitioned graph for iterative sum aggregation of one value per account along the edges.

Routing between blocks is computed once. Each step then shuffles only arrays of partial sums,
without ids, and its tasks aggregate them by index, without a join or a hash table.
Partial sums for intra-block edges are never shuffled or stored.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkfield.frames import cached, collect_small
from linkfield.functions.random import uniform
from linkfield.operators.parts import (
    PART_SCHEMA,
    Arrays,
    Part,
    group_by_block,
    filter_by_name,
    packed,
    unpack_arrays,
    whole,
)
from linkfield.operators.routes import (
    STATIC_PLAN_CONF,
    find_hub_accounts,
    partitions_for,
)
from linkfield.operators.skew import LookupTable
from linkfield.session import bind_to_session, clone_session
from linkfield.storage.scratch import checkpoint

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_SCHEMA = "block int, rows binary"
# Approximate number of accounts sampled per block to estimate the block boundaries.
SAMPLES_PER_BLOCK = 64
# Maximum number of Arrow batches a task buffers before partitioning them by block.
MAX_BUFFERED_BATCHES = 50


@dataclass(frozen=True)
class GraphBlocks:
    """Account columns and the cached edge layout, stored as arrays in ``count`` blocks."""

    accounts: DataFrame
    layout: DataFrame
    count: int

    def step(
        self,
        state: DataFrame,
        array_names: Sequence[str],
        message_fn: Callable[[Arrays], np.ndarray],
        update_fn: Callable[[Arrays], tuple[Arrays, dict[str, float]]],
    ) -> DataFrame:
        """Run one iteration and return the next state. Pass ``accounts`` as the initial state.

        ``message_fn`` takes a block's fixed arrays and the state arrays in ``array_names``, and returns the value
        each account sends along its edges; it must be the same in every step. ``update_fn`` also gets ``received``,
        the sum of each account's incoming messages. It returns the new arrays and metrics for the ``totals`` column.
        """
        is_first = state is self.accounts

        def update_block(layout: pa.Table, block_state: pa.Table) -> pa.Table:
            block = layout["block"][0].as_py()
            arrays = unpack_arrays(layout) | unpack_arrays(block_state)
            local_sums = (
                []
                if is_first
                else [
                    sums
                    for receiver, _, _, sums in _compute_outgoing_sums(
                        arrays, message_fn(arrays)
                    )
                    if receiver == block
                ]
            )
            updated, totals = update_fn(
                arrays | {"received": _aggregate_incoming_sums(arrays, local_sums)}
            )
            remote_parts = [
                part
                for part in _compute_outgoing_sums(arrays, message_fn(arrays | updated))
                if part[0] != block
            ]
            return packed([*remote_parts, *whole(block, updated)], totals)

        grouped_state = group_by_block(
            filter_by_name(state, "sums", *array_names), self.count
        )
        return (
            self.layout.groupBy("block")
            .cogroup(grouped_state)
            .applyInArrow(update_block, PART_SCHEMA)
        )

    def rows(self, state: DataFrame, fixed: str, state_schema: str) -> DataFrame:
        """Return one row per account, with schema ``fixed`` from ``accounts`` and ``state_schema`` from ``state``."""
        fixed_cols, state_cols = (
            StructType.fromDDL(schema).names for schema in (fixed, state_schema)
        )

        def unpack_rows(table: pa.Table) -> pa.Table:
            columns = pa.table(unpack_arrays(table)).select(fixed_cols + state_cols)
            return pa.Table.from_batches(columns.to_batches(65_536))

        parts = filter_by_name(state, *state_cols).union(
            filter_by_name(self.accounts, *fixed_cols)
        )
        return group_by_block(parts, self.count).applyInArrow(
            unpack_rows, f"{fixed}, {state_schema}"
        )


@contextmanager
def in_blocks(
    edges: DataFrame, accounts: LookupTable, fixed: Sequence[str]
) -> Iterator[GraphBlocks]:
    """Partition the graph and cache its layout within the context. ``GraphBlocks.rows`` stays readable after exit.

    ``accounts`` must have a row without nulls for every edge endpoint, include ``in_degree``, and be
    weighted by ``out_degree``. Its ``fixed`` columns are available in every step. An edge is assigned to its
    source's block, or to its target's block if the source is a hub whose edges would overload one block.
    """
    num_blocks = partitions_for(edges.sparkSession, accounts.totals["weight"] or 0)
    hubs = find_hub_accounts(accounts, num_blocks)
    bounds = _compute_block_bounds(accounts, hubs, num_blocks)
    session = clone_session(
        edges.sparkSession,
        STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": num_blocks},
    )

    def shuffle_to_blocks(
        df: DataFrame, assign_owners: Callable[[pa.Table], tuple[pa.Table, np.ndarray]]
    ) -> GroupedData:
        bundles = bind_to_session(session, df).mapInArrow(
            lambda batches: _partition_by_block(batches, assign_owners, bounds),
            BUNDLE_SCHEMA,
        )
        return group_by_block(bundles, num_blocks)

    account_blocks = shuffle_to_blocks(
        accounts.table, lambda rows: (rows, np.asarray(rows["account_id"]))
    )
    account_blocks = checkpoint(
        account_blocks.applyInArrow(_sort_block_accounts, PART_SCHEMA)
    ).table
    links = edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
    links = shuffle_to_blocks(links, lambda rows: _assign_edge_owners(rows, hubs))
    channels = links.applyInArrow(
        lambda table: packed(_build_channels(_unpack_bundles(table), hubs, bounds)),
        PART_SCHEMA,
    )
    endpoints = group_by_block(
        channels.union(filter_by_name(account_blocks, "account_id", *fixed)), num_blocks
    )
    layout = (
        endpoints.applyInArrow(_ids_to_local_indices, PART_SCHEMA)
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions("block")
    )
    with cached(layout):
        yield GraphBlocks(account_blocks, layout, num_blocks)


def _compute_block_bounds(
    accounts: LookupTable, hubs: list[int], num_blocks: int
) -> np.ndarray:
    """Return the ids that range-partition the accounts into ``num_blocks`` blocks of similar message load."""
    load = F.when(F.col("account_id").isin(hubs), num_blocks).otherwise(
        F.col("out_degree")
    )
    load += F.least("in_degree", F.lit(num_blocks + len(hubs)))
    load_per_sample = max(
        (accounts.totals["weight"] or 0) / (num_blocks * SAMPLES_PER_BLOCK), 1.0
    )
    sample = accounts.table.filter(uniform(0, "account_id") * load_per_sample <= load)
    sampled_rows = (
        sorted(
            collect_small(
                sample.select("account_id", F.greatest(load, F.lit(load_per_sample)))
            )
        )
        if num_blocks > 1
        else []
    )
    if not sampled_rows:
        return np.empty(0, np.int64)
    ids, loads = zip(*sampled_rows, strict=True)
    return np.array(ids, np.int64)[
        np.searchsorted(
            np.cumsum(loads), np.arange(1, num_blocks) * sum(loads) / num_blocks
        )
    ]


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        yield int(keys[indices[0]]), indices


def _partition_by_block(
    batches: Iterator[pa.RecordBatch],
    assign_owners: Callable[[pa.Table], tuple[pa.Table, np.ndarray]],
    bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into per-block bundles. ``assign_owners`` returns the rows and the account ids to partition by."""
    for buffered in batched(filter(len, batches), MAX_BUFFERED_BATCHES):
        rows, owners = assign_owners(pa.Table.from_batches(buffered))
        rows = rows.combine_chunks()
        for block, indices in _group_indices_by_key(np.searchsorted(bounds, owners)):
            bundle = pa.BufferOutputStream()
            with pa.ipc.new_stream(bundle, rows.schema) as writer:
                writer.write_table(rows.take(indices))
            yield pa.record_batch(
                {
                    "block": pa.array([block], pa.int32()),
                    "rows": [bundle.getvalue().to_pybytes()],
                }
            )


def _assign_edge_owners(
    edges: pa.Table, hubs: list[int]
) -> tuple[pa.Table, np.ndarray]:
    """Return edges with a ``copies`` count, and their owner ids. Only hubs can have enough duplicates to need merging."""
    from_hub = np.isin(edges["src"], hubs)
    hub_edges = (
        edges.filter(from_hub)
        .group_by(["src", "dst"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    src, dst = (np.asarray(edges[endpoint])[~from_hub] for endpoint in ("src", "dst"))
    copies = np.append(np.ones_like(src), hub_edges["count_all"]).astype(np.int32)
    rows = pa.table(
        {
            "src": np.append(src, hub_edges["src"]),
            "dst": np.append(dst, hub_edges["dst"]),
            "copies": copies,
        }
    )
    return rows, np.append(src, hub_edges["dst"])


def _unpack_bundles(table: pa.Table) -> Arrays:
    rows = pa.concat_tables(
        pa.ipc.open_stream(bundle.as_py()).read_all() for bundle in table["rows"]
    )
    return {name: np.asarray(rows[name]) for name in rows.column_names}


def _sort_block_accounts(table: pa.Table) -> pa.Table:
    """Pack a block's account columns, sorted by ascending id."""
    columns = _unpack_bundles(table)
    order = np.argsort(columns["account_id"])
    return packed(
        whole(
            table["block"][0].as_py(),
            {name: column[order] for name, column in columns.items()},
        )
    )


def _build_channels(
    edges: Arrays, hubs: list[int], bounds: np.ndarray
) -> Iterator[Part]:
    """Yield the routing arrays for the sending and receiving block of each channel.

    Each ordered pair of blocks has two channels. The even one carries a partial sum per target. The odd
    one carries a message per hub, which the receiving block replicates to all of that hub's targets.
    A block's inbound channels are ordered with its local channels first.
    """
    src = edges["src"]
    dst = edges["dst"]
    num_blocks = len(bounds) + 1
    channels = 2 * (
        np.searchsorted(bounds, src) * num_blocks + np.searchsorted(bounds, dst)
    ) + np.isin(src, hubs)
    for channel, indices in _group_indices_by_key(channels):
        (sender, receiver), from_hubs = divmod(channel // 2, num_blocks), channel % 2
        endpoints = src[indices], dst[indices]
        order = np.lexsort(endpoints[::-1] if from_hubs else endpoints)
        sources = endpoints[0][order]
        targets = endpoints[1][order]
        keys, counts = np.unique(sources if from_hubs else targets, return_counts=True)
        per_key = (keys, np.ones_like(counts))
        per_edge = (targets if from_hubs else sources, counts)
        (senders, fan_in), (receivers, fan_out) = (
            (per_key, per_edge) if from_hubs else (per_edge, per_key)
        )
        out_channel = 2 * receiver + from_hubs
        in_channel = 2 * ((sender - receiver) % num_blocks) + from_hubs
        yield sender, "channels", out_channel, np.array(
            [receiver, in_channel, len(keys)]
        )
        yield sender, "senders", out_channel, senders
        yield sender, "added", out_channel, _downcast_counts(fan_in)
        yield receiver, "receivers", in_channel, receivers
        yield receiver, "repeats", in_channel, _downcast_counts(fan_out)
        yield receiver, "copies", in_channel, _downcast_counts(
            edges["copies"][indices[order]] if from_hubs else fan_out
        )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _ids_to_local_indices(table: pa.Table) -> pa.Table:
    """Replace the account ids in a block's channels with block-local indices."""
    arrays = unpack_arrays(table)
    ids = arrays.pop("account_id")
    for name in arrays.keys() & {"senders", "receivers"}:
        arrays[name] = np.searchsorted(ids, arrays[name]).astype(np.int32)
    return packed(
        whole(table["block"][0].as_py(), arrays | {"size": np.array([len(ids)])})
    )


def _compute_outgoing_sums(arrays: Arrays, messages: np.ndarray) -> Iterator[Part]:
    if "senders" in arrays:
        fan_in = arrays["added"].astype(np.int64)
        channels = arrays["channels"].reshape(-1, 3)
        sums = np.add.reduceat(messages[arrays["senders"]], np.cumsum(fan_in) - fan_in)
        for (receiver, in_channel, _), channel_sums in zip(
            channels, np.split(sums, np.cumsum(channels[:-1, 2])), strict=True
        ):
            yield int(receiver), "sums", int(in_channel), channel_sums


def _aggregate_incoming_sums(
    arrays: Arrays, local_sums: list[np.ndarray]
) -> np.ndarray:
    partial_sums = [*local_sums, arrays["sums"]] if "sums" in arrays else local_sums
    if not partial_sums:
        return np.zeros(arrays["size"][0])
    sums = np.repeat(np.concatenate(partial_sums), arrays["repeats"].astype(np.int64))
    return np.bincount(arrays["receivers"], sums * arrays["copies"], arrays["size"][0])
