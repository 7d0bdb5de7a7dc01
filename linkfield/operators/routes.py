"""Graph edges, partitioned and cached once for iterative message-passing algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.frames import cached, collect_small
from linkfield.operators.skew import LookupTable
from linkfield.session import (
    HOT_KEY_THRESHOLD,
    MAX_PARTITION_ROWS,
    bind_to_session,
    clone_session,
)
from linkfield.storage.scratch import Checkpoint, checkpoint, save

# Smaller partitions are not worth the task overhead.
MIN_PARTITION_ROWS = 50_000

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    # Without AQE, the stages upstream of a broadcast would count towards its timeout.
    "spark.sql.broadcastTimeout": -1,
    # Account IDs compress poorly and would be decoded in every iteration.
    "spark.sql.inMemoryColumnarStorage.compressed": False,
}


def partitions_for(spark: SparkSession, num_rows: int) -> int:
    """Return enough partitions for each to fit a task, as a multiple of the core count unless the input is small."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(num_rows / (cores * MAX_PARTITION_ROWS.of(spark)))
    return max(1, min(waves * cores, math.ceil(num_rows / MIN_PARTITION_ROWS)))


def find_hub_accounts(accounts: LookupTable, num_partitions: int) -> list[int]:
    """Return the accounts whose weight (edge count) exceeds both half a partition and the hot key threshold."""
    threshold = max(
        (accounts.totals["weight"] or 0) / num_partitions / 2,
        HOT_KEY_THRESHOLD.of(accounts.table.sparkSession),
    )
    if (accounts.totals["heaviest"] or 0) <= threshold:
        return []
    hubs = accounts.table.filter(F.col(accounts.weight) > threshold).select(
        "account_id"
    )
    return [hub for (hub,) in collect_small(hubs)]


@dataclass(frozen=True)
class PartitionedLinks:
    """Cached ``account_id -> target`` edges, partitioned by source account except for hubs."""

    ordinary: DataFrame
    from_hubs: DataFrame | None
    is_hub: Column

    def adopt(self, state: DataFrame) -> DataFrame:
        """Bind an initial state to the edges' session, so that all derived DataFrames run there."""
        return bind_to_session(self.ordinary.sparkSession, state)

    def send(self, state: DataFrame) -> DataFrame:
        """Join ``state`` (one row per account) to the edges, producing one message per ``target``."""
        messages = self.ordinary.join(state.hint("shuffle_hash"), "account_id")
        if self.from_hubs is None:
            return messages
        # A hub fills over half a partition, so at most two rows per partition are broadcast.
        hub_state = F.broadcast(state.filter(self.is_hub))
        return messages.union(self.from_hubs.join(hub_state, "account_id"))


@contextmanager
def routed(links: DataFrame, accounts: LookupTable) -> Iterator[PartitionedLinks]:
    """Partition and cache ``links`` for the ``with`` block. Each account's weight is its edge count.

    The edges use a dedicated session with AQE disabled and a fixed partition count. Checkpoints of
    the per-account state then stay co-partitioned with the edges, so each iteration shuffles only
    its pre-aggregated messages. Edges from hubs would skew a partition, so they are distributed
    round-robin across all partitions.
    """
    spark = links.sparkSession
    num_partitions = partitions_for(spark, accounts.totals["weight"] or 0)
    hubs = find_hub_accounts(accounts, num_partitions)
    # Use a single SQL expression, since thousands of literal columns take seconds to build.
    is_hub = F.expr(
        f"account_id IN ({', '.join(f'{hub}L' for hub in hubs)})" if hubs else "false"
    )
    links = bind_to_session(
        clone_session(
            spark, STATIC_PLAN_CONF | {"spark.sql.shuffle.partitions": num_partitions}
        ),
        links,
    )
    with ExitStack() as stack:
        non_hub_links = links.filter(~is_hub).repartition(num_partitions, "account_id")
        non_hub_links = stack.enter_context(cached(non_hub_links))
        hub_links = None
        if hubs:
            hub_links = stack.enter_context(
                cached(links.filter(is_hub).repartition(num_partitions))
            )
        yield PartitionedLinks(non_hub_links, hub_links, is_hub)


class MinValueState:
    """Tracks the minimum value seen for each account and value column, ordered by ``sort_key``.

    Each step shuffles and writes only its candidates and the recent changes. Other values are looked
    up in a co-partitioned base table. Recent changes are compacted into the base table once their
    cumulative rewrite cost matches the cost of rewriting that table.
    """

    def __init__(
        self,
        start: DataFrame,
        sort_key: Callable[[Column], Column] = lambda value: value,
    ):
        self._names = start.columns[1:]
        self._order = lambda value: F.when(value.isNotNull(), sort_key(value))
        self._is_news = F.coalesce(*(f"new_{name}" for name in self._names)).isNotNull()
        self._settled: Checkpoint | None = None
        initial_state = start.withColumns(
            {f"new_{name}": F.col(name) for name in self._names}
        )
        self._recent = checkpoint(initial_state, news=F.count_if(self._is_news))
        self._rewritten = self._recent.rows

    @property
    def has_news(self) -> bool:
        return self._recent.totals["news"] > 0

    @property
    def news(self) -> DataFrame:
        """The accounts updated by the last step, with null for unchanged values."""
        changed = self._recent.table.filter(self._is_news)
        return changed.selectExpr(
            "account_id", *(f"new_{name} AS {name}" for name in self._names)
        )

    @property
    def current(self) -> DataFrame:
        recent = self._recent.table.select("account_id", *self._names)
        if self._settled is None:
            return recent
        return (
            recent.union(self._settled.table)
            .groupBy("account_id")
            .agg(*map(self._lowest, self._names))
        )

    def offer(self, candidates: DataFrame) -> None:
        """Merge one step's ``candidates``. Each row has an account ID and a value or null for each column."""
        recent = self._recent.table.selectExpr(
            "account_id", *self._names, "true AS is_known"
        )
        if not self._rewritten:
            # All recent changes were just compacted into the base table.
            recent = recent.limit(0)
        known_aggs = [
            F.expr(f"max(if(is_known, {name}, NULL)) AS known_{name}")
            for name in self._names
        ]
        merged = recent.union(candidates.withColumn("is_known", F.lit(False))).dropna(
            "all", subset=self._names
        )
        known_aggs.append(F.expr("any(is_known) AS is_known"))
        merged = merged.groupBy("account_id").agg(
            *map(self._lowest, self._names), *known_aggs
        )
        if self._settled:
            base = self._settled.table.toDF(
                "account_id", *(f"settled_{name}" for name in self._names)
            )
            merged = merged.hint("shuffle_hash").join(base, "account_id", "left")
            latest_cols = {
                f"known_{name}": F.nvl(f"known_{name}", f"settled_{name}")
                for name in self._names
            }
            merged = merged.withColumns(latest_cols)
        value_cols, update_cols = [], []
        for name in self._names:
            candidate = F.col(name)
            previous = F.col(f"known_{name}")
            new_value = F.when(
                previous.isNull() | (self._order(candidate) < self._order(previous)),
                candidate,
            )
            value_cols.append(F.coalesce(new_value, previous).alias(name))
            update_cols.append(new_value.alias(f"new_{name}"))
        changed = merged.select(
            "account_id", *value_cols, *update_cols, "is_known"
        ).filter(F.col("is_known") | self._is_news)
        self._recent = self._recent.succeeded_by(
            changed.drop("is_known"), news=F.count_if(self._is_news)
        )
        self._rewritten += self._recent.rows
        threshold = max(
            HOT_KEY_THRESHOLD.of(recent.sparkSession),
            self._settled.rows if self._settled else 0,
        )
        if self.has_news and self._rewritten > threshold:
            self._settle()

    def _lowest(self, name: str) -> Column:
        return F.min_by(name, self._order(F.col(name))).alias(name)

    def _settle(self) -> None:
        # Write to a table first to reset the plan's size estimate.
        saved = save(self.current)
        old_base = self._settled
        self._settled, self._rewritten = (
            checkpoint(saved.table.repartition("account_id")),
            0,
        )
        for stale in filter(None, (saved, old_base)):
            stale.discard()
