"""A sparse word-pair matrix, block-partitioned into square tiles that are shuffled as DataFrame rows.

Words are hash-partitioned into ``grid`` stripes, and tile ``row * grid + column`` holds the pairs of
two stripes. This limits skew: even a frequent word's pairs span a whole row or column of tiles.

A message is a row with an ``address`` (a stripe or tile ID), a ``kind`` and named integer arrays.
Compressed arrays take a few bytes per pair, compared with about thirty for one row per pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.operators.skew import SALTS_PER_PARTITION, get_shuffle_partitions

MESSAGE_SCHEMA = "address bigint, kind string, arrays map<string, binary>, customers bigint, tables bigint"
ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "kind": pa.string(),
        "arrays": pa.map_(pa.string(), pa.binary()),
        "customers": pa.int64(),
        "tables": pa.int64(),
    }
)


class LazyArrays:
    """A message's arrays, decompressed on access. A missing name returns an empty array."""

    def __init__(self, packed: Iterable[tuple[str, bytes]] = ()):
        self.packed = dict(packed)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.packed:
            return np.empty(0, np.int64)
        is_delta_encoded = self.packed[name][0]
        payload = self.packed[name][1:]
        byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            8, -1
        )
        values = np.ascontiguousarray(byte_planes.T).view("<i8").ravel()
        return values.cumsum() if is_delta_encoded else values


MessageHandler = Callable[
    [int, Mapping[str, LazyArrays], Iterator[LazyArrays]], Iterator[pa.RecordBatch]
]


def build_message(
    address: int,
    kind: str | None,
    arrays: Mapping[str, np.ndarray | bytes],
    **totals: int,
) -> pa.RecordBatch:
    """Build a single-row message batch. Already compressed arrays pass through; ``totals`` are plain columns."""
    packed = {
        name: values if isinstance(values, bytes) else _compress_array(values)
        for name, values in arrays.items()
    }
    return pa.RecordBatch.from_pylist(
        [{"address": address, "kind": kind, "arrays": packed, **totals}],
        ARROW_MESSAGE_SCHEMA,
    )


def replicate_to_tiles(stripes: DataFrame, grid: int) -> DataFrame:
    """Replicate stripe messages to every tile in their row and column, prefixing the kind with ``row_`` or ``column_``."""
    stack_expr = f"""stack(2,
        address * {grid} + other, 'row_' || kind,
        other * {grid} + address, 'column_' || kind
    ) AS (address, kind)"""
    exploded = stripes.withColumn(
        "other", F.expr(f"explode(sequence(0L, {grid - 1}L))")
    )
    return exploded.selectExpr(stack_expr, "arrays", "customers", "tables")


def dispatch_messages(
    handler: MessageHandler,
    num_addresses: int,
    *messages: DataFrame,
    returns: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Partition messages by address and call ``handler(address, by_kind, untagged)`` once per address.

    Addresses are 0-based and assigned to partitions round-robin to avoid hash collisions. Each
    address receives at most one message per kind, plus any number of untagged (null kind) messages,
    which are streamed. If there is a ``_slice`` column, the handler is called once per slice.
    """
    all_messages = reduce(DataFrame.unionByName, messages)
    key_cols = [name for name in ("address", "_slice") if name in all_messages.columns]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for (address, *_), group in groupby(
            records, lambda record: [record[name] for name in key_cols]
        ):
            by_kind = defaultdict(LazyArrays)
            untagged = iter(())
            for record in group:
                if record["kind"] is None:
                    untagged = (
                        LazyArrays(message["arrays"])
                        for message in chain([record], group)
                    )
                    break
                by_kind[record["kind"]] = LazyArrays(record["arrays"])
            yield from handler(address, by_kind, untagged)

    num_partitions = min(
        num_addresses,
        SALTS_PER_PARTITION * get_shuffle_partitions(all_messages.sparkSession),
    )
    partition_id = F.pmod(F.expr(" + ".join(key_cols)), F.lit(num_partitions)).cast(
        "int"
    )
    return (
        all_messages.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(*key_cols, F.isnull("kind"))
        .mapInArrow(process_partition, returns)
    )


def _compress_array(values: np.ndarray) -> bytes:
    """Compress integers with zstd. Byte shuffling helps with small values, and delta encoding with sorted ones."""
    values = np.ascontiguousarray(values, "<i8")
    is_sorted = bool((values[1:] >= values[:-1]).all())
    byte_planes = (
        (np.diff(values, prepend=0) if is_sorted else values)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return bytes([is_sorted]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).ravel(), 1
    )
