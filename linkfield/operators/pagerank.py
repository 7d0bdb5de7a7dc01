"""PageRank, with the rank of dangling accounts redistributed by the teleport distribution.

Each iteration sets an account's rank to

    (1 - d) * weight + d * (inflow + dangling_mass * weight)

where d is the damping factor, inflow is the sum of rank / out_degree over incoming edge rows, and
weight is the teleport weight: 1 / N, or uniform over the favourites for personalised PageRank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.frames import create_small_dataframe
from linkfield.operators.blocks import GraphBlocks, in_blocks
from linkfield.operators.degrees import degrees
from linkfield.operators.parts import Arrays
from linkfield.operators.skew import LookupTable
from linkfield.session import bind_to_session
from linkfield.storage.scratch import Checkpoint, checkpoint, save

DAMPING = 0.85
# Extrapolating over six iterations cancels oscillations in rank sinks with periods 1, 2, 3 and 6.
EXTRAPOLATION_SPAN = 6


@dataclass(frozen=True)
class RoundStats:
    """Metrics for one iteration, including the sum and maximum of the absolute rank changes."""

    dangling_mass: float
    total_rank: float
    top_rank: float
    total_change: float
    largest_change: float


class PageRank:
    """An in-progress PageRank computation, created by ``pagerank_run``.

    Each iteration is one Spark job with a single shuffle of arrays. It checkpoints the new ranks and
    computes their metrics in the same pass, including the dangling mass for the next iteration.
    """

    def __init__(
        self,
        blocks: GraphBlocks,
        accounts: LookupTable,
        damping: float,
        explained: bool,
    ):
        self._blocks = blocks
        self._damping = damping
        self._home = accounts.table.sparkSession
        self._fixed = accounts.table.select(
            "account_id", "in_degree", "out_degree"
        ).schema.toDDL()
        self._favourites = accounts.totals["favourites"]
        self._explained = explained
        self._totals = {
            "dangling_mass": F.sum("totals.dangling_mass"),
            "total_rank": F.sum("totals.total_rank"),
            "top_rank": F.max("totals.top_rank"),
            "total_change": F.sum("totals.total_change"),
            "largest_change": F.max("totals.largest_change"),
        }
        self.accounts = accounts.rows if self._favourites else 0
        # Name of the state array, if any, to carry into the next state as ``earlier``.
        self._remembered: str | None = None
        self._state = Checkpoint(blocks.accounts, {}, lambda: None)
        if self.accounts:
            scale = 1 / (accounts.totals["total_rank"] or 1)
            self._replace(lambda block: block["pagerank"] * scale, is_start=True)

    @property
    def ranks(self) -> DataFrame:
        """Each account's degrees and ``pagerank``, plus its ``previous`` rank and ``inflow`` if ``explained``.

        The DataFrame is only valid until the next iteration.
        """
        state_schema = (
            "previous double, inflow double, pagerank double"
            if self._explained
            else "pagerank double"
        )
        if not self.accounts:
            return create_small_dataframe(
                self._home, [], f"{self._fixed}, {state_schema}"
            )
        return bind_to_session(
            self._home, self._blocks.rows(self._state.table, self._fixed, state_schema)
        )

    def advance(self) -> RoundStats:
        """Run one iteration and return its metrics."""
        if not self.accounts:
            return RoundStats(0.0, 0.0, 0.0, 0.0, 0.0)
        damping = self._damping
        dangling_mass = self._state.totals["dangling_mass"]
        teleport = (1 - damping + damping * dangling_mass) / self._favourites
        self._replace(
            lambda block: damping * block["received"] + teleport * block["is_favourite"]
        )
        metrics = {name: self._state.totals[name] for name in self._totals}
        return RoundStats(**{**metrics, "dangling_mass": dangling_mass})

    def settle(self, relative_error: float) -> None:
        """Iterate until every rank is guaranteed to be within ``relative_error`` of its limit.

        The limit sums the teleport terms over all future iterations, and the remaining error sums the
        latest changes in the same way. It therefore suffices that no change exceeds ``relative_error``
        times the teleport term.

        Rank trapped in sinks (closed groups of accounts) converges slowest, by a factor of d per
        iteration. Periodic extrapolation removes that error component, roughly halving the iteration
        count (Haveliwala et al., "Computing PageRank using Power Extrapolation", 2003).
        """
        if self._favourites != self.accounts:
            raise ValueError(
                "the error bound holds only if every account receives jumps"
            )
        tolerance = relative_error * (1 - self._damping) / max(self.accounts, 1)
        decay = self._damping**EXTRAPOLATION_SPAN
        # Extrapolation can amplify other error components; these plain iterations more than offset that.
        power_iterations = EXTRAPOLATION_SPAN
        while self._damping**power_iterations * 2 * decay / (1 - decay) > 0.5:
            power_iterations += 1

        def converges_within(rounds: int) -> bool:
            return any(
                self.advance().largest_change <= tolerance for _ in range(rounds)
            )

        while not converges_within(power_iterations):
            self._remembered = "pagerank"
            has_converged = converges_within(EXTRAPOLATION_SPAN)
            self._remembered = None
            if has_converged:
                return
            self._replace(
                lambda block: (block["pagerank"] - decay * block["earlier"])
                / (1 - decay)
            )

    def _replace(
        self, compute_ranks: Callable[[Arrays], np.ndarray], is_start: bool = False
    ) -> None:
        snapshot_key = self._remembered
        explained = self._explained

        def compute_contributions(block: Arrays) -> np.ndarray:
            return block["pagerank"] / np.maximum(block["out_degree"], 1)

        def update_block(block: Arrays) -> tuple[Arrays, dict[str, float]]:
            ranks = compute_ranks(block)
            out_degree = block["out_degree"]
            previous = np.zeros_like(ranks) if is_start else block["pagerank"]
            change = np.abs(ranks - previous)
            metrics = {
                "dangling_mass": ranks[out_degree == 0].sum(),
                "total_rank": ranks.sum(),
                "top_rank": ranks.max(),
                "total_change": change.sum(),
                "largest_change": change.max(),
            }
            state = {"pagerank": ranks}
            if explained:
                state |= {"previous": previous, "inflow": block["received"]}
            if snapshot_key:
                state["earlier"] = block[snapshot_key]
            return state, metrics

        old_state = self._state
        updated = self._blocks.step(
            old_state.table,
            ("pagerank", "earlier"),
            compute_contributions,
            update_block,
        )
        self._state = checkpoint(updated, **self._totals)
        self._remembered = snapshot_key and "earlier"
        old_state.discard()


@contextmanager
def pagerank_run(
    edges: DataFrame,
    start: DataFrame | None = None,
    favourites: DataFrame | None = None,
    damping: float = DAMPING,
    explained: bool = True,
) -> Iterator[PageRank]:
    """Start a PageRank run over ``edges``. The final ranks remain valid after the ``with`` block.

    ``favourites`` lists the ``account_id`` values to teleport to; if none is in the graph, the result
    is empty. ``start`` provides ``account_id, pagerank`` rows for a warm start: missing accounts get
    its minimum rank, and the ranks are normalised to sum to 1. If ``explained`` is false, each
    iteration stores only the ranks, without ``previous`` and ``inflow``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    accounts = degrees(edges).drop("self_follows")
    if favourites is None:
        accounts = accounts.withColumn("is_favourite", F.lit(True))
    else:
        favourite_flags = favourites.selectExpr(
            "account_id", "true AS is_favourite"
        ).distinct()
        accounts = accounts.join(favourite_flags, "account_id", "left").fillna(False)
    if start is None:
        accounts = accounts.withColumn("pagerank", F.col("is_favourite").cast("double"))
    else:
        min_rank = start.agg(F.min("pagerank")).scalar()
        accounts = accounts.join(
            start.select("account_id", "pagerank"), "account_id", "left"
        )
        accounts = accounts.withColumn(
            "pagerank", F.coalesce("pagerank", min_rank, F.lit(1.0))
        )
    account_lookup = LookupTable(
        accounts,
        "account_id",
        weight="out_degree",
        favourites=F.count_if("is_favourite"),
        total_rank=F.sum("pagerank"),
        dangling_mass=F.expr("sum(if(out_degree = 0, pagerank, 0))"),
    )
    with in_blocks(
        edges, account_lookup, fixed=("out_degree", "is_favourite")
    ) as blocks:
        run = PageRank(blocks, account_lookup, damping, explained)
        account_lookup.discard()
        yield run


def pagerank(
    edges: DataFrame, rounds: int, favourites: DataFrame | None = None
) -> DataFrame:
    """Return the ranks after a fixed number of iterations."""
    with pagerank_run(edges, favourites=favourites) as run:
        for _ in range(rounds):
            run.advance()
    return run.ranks


@contextmanager
def successor_round(state: DataFrame, damping: float = DAMPING) -> Iterator[DataFrame]:
    """Run one iteration over ``node, next_node, pagerank`` rows; the result is valid within the ``with`` block.

    Each row holds its node's only outgoing edge, so one aggregation combines graph structure and
    inflow. Rank sent to a null or missing node is the dangling mass.
    """
    merged = save(
        merge_inflow(state),
        nodes=F.count("pagerank"),
        dangling_mass=F.expr("coalesce(sum(if(pagerank IS NULL, inflow, 0)), 0)"),
    )
    teleport = (1 - damping + damping * merged.totals["dangling_mass"]) / max(
        merged.totals["nodes"], 1
    )
    nodes = merged.table.filter("pagerank IS NOT NULL")
    try:
        yield nodes.select(
            "node",
            "next_node",
            (teleport + damping * F.col("inflow")).alias("pagerank"),
        )
    finally:
        merged.discard()


def merge_inflow(state: DataFrame) -> DataFrame:
    """Add ``inflow`` and the incoming edge count ``links`` to each ``node, next_node, pagerank`` row.

    Targets with no matching node, including the null target, get a row with a null ``pagerank``.
    """
    records = state.selectExpr(
        "stack(2, node, next_node, pagerank, NULL, next_node, NULL, NULL, pagerank)"
        " AS (node, next_node, pagerank, share)"
    )
    return records.groupBy("node").agg(
        F.max("next_node").alias("next_node"),
        F.max("pagerank").alias("pagerank"),
        F.expr("coalesce(sum(share), 0) AS inflow"),
        F.count("share").alias("links"),
    )
