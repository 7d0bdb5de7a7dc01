"""Sharding on a consistent-hash ring with bounded loads.

Each shard has many virtual nodes on a ring. A row maps to the first node at or after the hash of
its key, and overflows clockwise past any full shards (Mirrokni, Thorup and Zadimoghaddam,
"Consistent Hashing with Bounded Loads", 2018).

All rows in an arc between two nodes share a probe sequence, so overflow is computed from per-arc
row counts. The rows themselves are shuffled once, to rank them within their arc.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from linkfield.frames import collect_small
from linkfield.functions.random import uniform
from linkfield.llm.batches import xxh64
from linkfield.session import MAX_COLLECTED_VALUES, MAX_PARTITION_ROWS
from linkfield.storage.folders import Folder

# A document uses roughly as much memory as this many narrow rows.
DOCUMENT_ROWS = 16


class HashRing:
    """Sorted virtual node ``positions`` and their shard ``owners``. Adding a shard moves no existing node."""

    def __init__(self, num_shards: int, virtual_nodes: int):
        node_names = [
            f"{shard}/{node}"
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        ]
        positions = xxh64(pa.array(node_names, pa.binary())).view(np.int64)
        order = positions.argsort(kind="stable")
        self.positions = positions[order]
        self.owners = order // virtual_nodes

    def arc_of(self, key: Column) -> Column:
        """Return the index of the first node at or after the hash of ``key``."""
        positions = self.positions

        def find_arcs(hashes: pa.Array) -> pa.Array:
            return pa.array(positions.searchsorted(hashes) % len(positions))

        return F.arrow_udf(find_arcs, "bigint")(F.xxhash64(key))

    def overflow(self, arc_counts: np.ndarray, capacities: np.ndarray) -> pd.DataFrame:
        """Return the number of ``rows`` each ``arc`` sends to each ``shard``, nearest shard first.

        Each round routes pending rows to the next shard clockwise with spare capacity. An
        oversubscribed shard accepts the same fraction from every arc and is skipped in later rounds.
        """
        pending = arc_counts.copy()
        free_slots = capacities.copy()
        allocations = [pd.DataFrame(columns=["arc", "shard", "rows"], dtype=np.int64)]
        while len(arcs := np.flatnonzero(pending)):
            available_nodes = np.flatnonzero(free_slots[self.owners])
            shards = self.owners[
                available_nodes[
                    available_nodes.searchsorted(arcs) % len(available_nodes)
                ]
            ]
            demand = pd.Series(pending[arcs]).groupby(shards)
            fraction = np.minimum(
                1, free_slots[shards] / demand.transform("sum").to_numpy()
            )
            cum_demand = demand.cumsum().to_numpy()
            accepted = np.floor(cum_demand * fraction + 0.5) - np.floor(
                (cum_demand - pending[arcs]) * fraction + 0.5
            )
            accepted = accepted.astype(np.int64)
            allocations.append(
                pd.DataFrame({"arc": arcs, "shard": shards, "rows": accepted})[
                    accepted > 0
                ]
            )
            pending[arcs] -= accepted
            np.subtract.at(free_slots, shards, accepted)
        return pd.concat(allocations).sort_values(
            "arc", kind="stable", ignore_index=True
        )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``. A shard's slots are contiguous from 0 and unrelated to input order.

    Total capacity is ``1 + slack`` times the row count. With no slack, shard row counts differ by at
    most one; more slack means fewer rows move when shards or rows are added. Rows with equal keys
    map to the same node and are split only on overflow. Null keys are treated like any other key.

    The result does not depend on row order or partitioning. Rows sharing a doc_id are ordered by
    their atomic columns and get widely spaced slots. Text is used only for this tie-breaking.
    Existing shard or slot columns are replaced.
    """
    spark = docs.sparkSession
    if (
        num_shards < 1
        or slack < 0
        or not 0 < num_shards * virtual_nodes <= MAX_COLLECTED_VALUES.of(spark) // 4
    ):
        raise ValueError(
            f"{num_shards} shards of {virtual_nodes} virtual nodes with slack {slack} make no ring"
        )
    ring = HashRing(num_shards, virtual_nodes)
    input_cols = docs.drop("shard", "slot").columns
    temp_cols = [f"_{i}" for i in range(len(input_cols))]
    df = docs.select(
        F.struct("*").dropFields("shard", "slot").alias("row"), F.col(key).alias("key")
    )
    df = df.select("row.*", ring.arc_of(F.col("key")), uniform(1, "row.doc_id")).toDF(
        *temp_cols, "arc", "turn"
    )

    arc_counts = np.zeros(len(ring.positions), np.int64)
    for arc, row_count in collect_small(df.groupBy("arc").count()):
        arc_counts[arc] = row_count
    capacity = math.ceil((1 + slack) * arc_counts.sum())
    routes = ring.overflow(
        arc_counts,
        capacity // num_shards + (np.arange(num_shards) < capacity % num_shards),
    )
    routes["first_rank"] = routes.groupby("arc")["rows"].cumsum() - routes["rows"]
    routes["first_slot"] = routes.groupby("shard")["rows"].cumsum() - routes["rows"]
    routes["load"] = routes.groupby("shard")["rows"].transform("sum")
    routes["stride"] = routes["load"].map(_coprime_stride)

    tiebreak_cols = [
        name for name in temp_cols if isinstance(df.schema[name].dataType, AtomicType)
    ]
    assigned_df = _rank_within_arcs(df, arc_counts, tiebreak_cols).join(
        _broadcast_arc_table(docs, routes), "arc"
    )
    assigned_df = assigned_df.where("rank >= first_rank AND rank < first_rank + rows")
    slot_expr = (
        "bigint(CAST(first_slot + rank - first_rank AS decimal(19)) * stride % load)"
    )
    return assigned_df.selectExpr(*temp_cols, "int(shard)", slot_expr).toDF(
        *input_cols, "shard", "slot"
    )


def write_shards(assigned_df: DataFrame, folder: Folder) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    with folder.publishing() as staging:
        assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(
            staging.path
        )


def _coprime_stride(load: int) -> int:
    """Return a stride that visits every slot of a shard, near the golden section to spread adjacent rows apart."""
    return next(
        stride for stride in count(round(0.618 * load)) if math.gcd(stride, load) == 1
    )


def _rank_within_arcs(
    df: DataFrame, arc_counts: np.ndarray, tiebreak_cols: list[str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its arc. Large arcs are split into ranges of ``turn`` to limit skew."""
    rows_per_task = max(1, MAX_PARTITION_ROWS.of(df.sparkSession) // DOCUMENT_ROWS)
    splits = pd.DataFrame(
        {
            "arc": np.arange(len(arc_counts)),
            "stretches": arc_counts // rows_per_task + 1,
        }
    )
    df = df.join(_broadcast_arc_table(df, splits), "arc").withColumn(
        "stretch", F.expr("ceil(turn * stretches)")
    )
    counts = sorted(collect_small(df.groupBy("arc", "stretch").count()))
    offsets = pd.DataFrame(counts, columns=["arc", "stretch", "size"], dtype=np.int64)
    offsets["earlier"] = offsets.groupby("arc")["size"].cumsum() - offsets["size"]
    row_number = F.row_number().over(
        Window.partitionBy("arc", "stretch").orderBy("turn", *tiebreak_cols)
    )
    numbered_df = df.withColumn("number", row_number).join(
        _broadcast_arc_table(df, offsets), ["arc", "stretch"]
    )
    return numbered_df.withColumn("rank", F.expr("earlier + number - 1"))


def _broadcast_arc_table(df: DataFrame, table: pd.DataFrame) -> DataFrame:
    """Broadcast a table with a few rows per arc. Its size is bounded by the ring and ``collect_small``."""
    return F.broadcast(
        df.sparkSession.createDataFrame(
            pa.Table.from_pandas(table, preserve_index=False)
        )
    )
