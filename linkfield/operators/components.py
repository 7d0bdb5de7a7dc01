"""Weakly and strongly connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.functions.kernels import (
    label_connected_components,
    label_strong_components,
)
from linkfield.operators.degrees import degrees
from linkfield.operators.routes import MinValueState, routed
from linkfield.operators.skew import LookupTable, is_broadcastable, skew_aware_join
from linkfield.session import HOT_KEY_THRESHOLD
from linkfield.storage.scratch import Checkpoint, releasing_scratch, save

# The first contraction steps share a hash seed, so the minimum in a hub's neighbourhood stays the
# minimum and absorbs the giant component. Later steps reseed, which is what shortens chains.
STEPS_WITH_FIRST_HASH = 3
# Label propagation usually converges within this many steps. Longer runs indicate a chain and start pointer jumping.
STEPS_BEFORE_JUMPING = 20
# Number of high-degree pivot accounts whose labels propagate first, in every phase after the first.
LEADERS = 32
# Number of initial phases that search only for the large components containing the pivots.
LEADERS_PHASES = 2
# Trimming is worth a pass over the edges while sources and sinks account for more than this fraction of them.
TRIMMED_SHARE = 1 / 3

IS_INNER = "in_degree > self_follows AND out_degree > self_follows"
LOWEST_HASH = -(2**63)
WAYS = ("forward", "backward")


def weak_components(edges: DataFrame) -> DataFrame:
    """Return the lowest account id and the size of each account's weakly connected component."""
    return with_group_stats(component_labels(edges)).toDF(
        "account_id", "component_id", "component_size"
    )


@releasing_scratch
def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``account_id, label``, where the label is a representative of the weakly connected component.

    The graph is contracted iteratively: each account merges into the lowest-hash account that any
    single batch of edges connects it to. Every step removes a fraction of the accounts, so even
    a long chain takes only O(log n) steps. The merges are then resolved back to the original accounts.
    """
    *steps, last_step = _compute_contraction_steps(edges)
    labels = last_step.table.drop("degree")
    size = last_step.rows
    for step in reversed(steps):
        if not is_broadcastable(edges.sparkSession, size):
            labels = save(labels).table
        resolved = skew_aware_join(
            step.table, labels.toDF("label", "final"), ["label"], size, how="left"
        )
        labels = resolved.selectExpr("account_id", "coalesce(final, label) AS label")
        size = step.rows
    return labels


@releasing_scratch
def strong_components(edges: DataFrame) -> DataFrame:
    """Return each account's strongly connected component (SCC) and whether that SCC is a rank sink.

    Minimum labels propagate forward and backward along the edges. An account that gets the same
    label in both directions is in the SCC of that label's account. Other accounts can share an
    SCC only if they share both labels, so all other edges are dropped before the next phase.
    The first phase uses only the highest-degree account as a pivot, to remove the giant component.

    Sources and sinks are trimmed before each phase. The graph left by a phase mostly splits into small
    subgraphs, each solved within one task (Hong, Rodia and Olukotun, "On Fast Parallel Detection of
    Strongly Connected Components in Small-World Graphs", 2013).
    """
    accounts = _build_degree_lookup(edges)
    remaining = edges.filter("src != dst")
    label_dfs = [
        accounts.table.selectExpr("account_id", "degree", "bigint(NULL) AS label")
    ]
    max_local_edges = HOT_KEY_THRESHOLD.of(edges.sparkSession)
    edges_at_last_split = accounts.totals["edges"]
    for phase in count():
        remaining, accounts = _trim_acyclic_edges(remaining, accounts, max_local_edges)
        if accounts.totals["inner"] and accounts.totals["edges"] <= max(
            max_local_edges, edges_at_last_split / 2
        ):
            local_labels, remaining = _label_small_components(
                remaining, accounts.totals["edges"], max_local_edges
            )
            label_dfs.append(local_labels.selectExpr("account_id", "0L", "label"))
            accounts = _build_degree_lookup(remaining)
            edges_at_last_split = accounts.totals["edges"]
        if not accounts.totals["inner"]:
            break
        labels = _propagate_bidirectional_labels(remaining, accounts, phase)
        label_dfs.append(
            labels.table.filter("forward = backward").select(
                "account_id", "degree", "forward"
            )
        )
        unassigned = LookupTable(
            labels.table.filter("(forward = backward) IS NOT TRUE"),
            "account_id",
            weight="degree",
        )
        remaining = unassigned.attach_to_ends(unassigned.thinned(remaining), *WAYS)
        remaining = remaining.filter(
            "src_forward <=> dst_forward AND src_backward <=> dst_backward"
        )
        remaining = save(remaining.select("src", "dst")).table
        accounts = _build_degree_lookup(remaining)

    members = reduce(DataFrame.union, label_dfs).groupBy("account_id")
    members = members.agg(
        F.expr("max(degree) AS degree"), F.expr("nvl(max(label), account_id) AS label")
    )
    members = LookupTable(members, "account_id", weight="degree")
    out_edges = members.attach_to_ends(members.thinned(edges), "label")
    out_edges = out_edges.selectExpr(
        "src_label AS label", "src_label = dst_label AS stays_inside"
    )
    members_with_stats = with_group_stats(
        members.table, out_edges, is_trap=F.expr("every(stays_inside) IS TRUE")
    )
    return members_with_stats.toDF(
        "account_id", "component_id", "component_size", "is_trap"
    )


def with_group_stats(
    members: DataFrame, extra_rows: DataFrame | None = None, **totals: Column
) -> DataFrame:
    """Replace each account's ``label`` with ``group_id`` (the lowest id with that label) and ``group_size``.

    ``totals`` adds per-group aggregates over ``extra_rows``, which must have a ``label`` column.
    """
    members = members.select("account_id", "label")
    combined = (
        members
        if extra_rows is None
        else members.unionByName(extra_rows, allowMissingColumns=True)
    )
    totals = {
        "group_id": F.min("account_id"),
        "group_size": F.count("account_id"),
        **totals,
    }
    groups = combined.groupBy("label").agg(
        *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    groups = LookupTable(groups, "label", weight="group_size")
    return groups.attach(members, "label", **{name: name for name in totals}).drop(
        "label"
    )


def _compute_contraction_steps(edges: DataFrame) -> list[LookupTable]:
    """Contract the graph until no edges remain, and return each step's account-to-``label`` mapping."""

    def select_merge_targets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            endpoints = np.concatenate(batch.columns[:2])
            hashes = np.concatenate(batch.columns[2:])
            _, first_indices, inverse_indices, degree = np.unique_all(hashes)
            accounts = endpoints[first_indices]
            merge_targets = accounts[
                label_connected_components(*np.split(inverse_indices, 2), len(accounts))
            ]
            yield pa.record_batch(
                {"account_id": accounts, "choice": merge_targets, "degree": degree}
            )

    steps: list[LookupTable] = []
    contracted = None
    while contracted is None or contracted.rows:
        seed = max(len(steps) + 1, STEPS_WITH_FIRST_HASH)
        merges = (
            edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
            .selectExpr("*", f"xxhash64({seed}, src)", f"xxhash64({seed}, dst)")
            .mapInArrow(
                select_merge_targets, "account_id bigint, choice bigint, degree bigint"
            )
            .groupBy("account_id")
            .agg(
                F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS label"),
                F.expr("sum(degree) AS degree"),
            )
        )
        steps.append(LookupTable(merges, "account_id", weight="degree"))
        cross_edges = (
            steps[-1]
            .attach_to_ends(edges if contracted else steps[-1].thinned(edges), "label")
            .filter("src_label != dst_label")
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
        )
        previous = contracted
        contracted = save(cross_edges.distinct())
        edges = contracted.table
        if previous:
            previous.discard()
    contracted.discard()
    return steps


def _build_degree_lookup(edges: DataFrame) -> LookupTable:
    """Build a lookup table of account degrees. Only ``inner`` accounts (neither source nor sink) can lie on a cycle."""
    return LookupTable(
        degrees(edges).selectExpr("*", "in_degree + out_degree AS degree"),
        "account_id",
        weight="degree",
        inner=F.expr(f"count_if({IS_INNER})"),
        edges=F.expr("nvl(sum(out_degree), 0)"),
        dead_ends=F.expr(f"nvl(sum(if({IS_INNER}, 0, degree)), 0)"),
    )


def _trim_acyclic_edges(
    edges: DataFrame, accounts: LookupTable, max_local_edges: int
) -> tuple[DataFrame, LookupTable]:
    """Iteratively drop the edges of sources and sinks while that substantially shrinks a large graph."""
    while (
        max_local_edges
        < accounts.totals["edges"]
        < accounts.totals["dead_ends"] / TRIMMED_SHARE
    ):
        inner = LookupTable(
            accounts.table.filter(IS_INNER), "account_id", weight="degree"
        )
        edges = save(
            inner.attach_to_ends(inner.thinned(edges)).select("src", "dst")
        ).table
        accounts = _build_degree_lookup(edges)
    return edges, accounts


def _label_small_components(
    edges: DataFrame, size: int, max_local_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Return SCC ``account_id, label`` rows for weak components of at most ``max_local_edges``, and the remaining edges."""

    def label_batch(batch: pa.Table) -> pa.Table:
        accounts, inverse_indices = np.unique(
            np.concatenate([batch["src"], batch["dst"]]), return_inverse=True
        )
        labels = accounts[
            label_strong_components(*np.split(inverse_indices, 2), len(accounts))
        ]
        return pa.table({"account_id": accounts, "label": labels})

    local_edges = edges.withColumn("piece", F.lit(0))
    remaining = edges.limit(0)
    if size > max_local_edges:
        component_edges = save(
            LookupTable(component_labels(edges), "account_id").attach(
                edges, "src", piece="label"
            )
        ).table
        large_components = LookupTable(
            component_edges.groupBy("piece")
            .count()
            .filter(f"count > {max_local_edges}"),
            "piece",
            weight="count",
        )
        local_edges, remaining = (
            large_components.attach(component_edges, "piece", how)
            for how in ("left_anti", "left_semi")
        )
    batch_expr = f"pmod(xxhash64(piece), {size // max_local_edges + 1}) AS batch"
    batched = local_edges.selectExpr("bigint(src)", "bigint(dst)", batch_expr)
    return batched.groupBy("batch").applyInArrow(
        label_batch, "account_id bigint, label bigint"
    ), remaining.select("src", "dst")


def _propagate_bidirectional_labels(
    edges: DataFrame, accounts: LookupTable, phase: int
) -> Checkpoint:
    """Label each inner account with its highest-priority ancestor (``forward``) and descendant (``backward``).

    The highest-degree accounts are pivots and take priority; all others are ordered by hash.
    Pivot labels propagate first, which avoids most messages from the other accounts. Those are
    seeded once propagation takes too many steps or, in later phases, has converged.
    """
    inner = accounts.table.filter(IS_INNER)
    ranked_by_degree = inner.orderBy(
        F.expr("double(in_degree) * out_degree").desc(), "account_id"
    )
    pivots = F.lit(
        [row["account_id"] for row in ranked_by_degree.take(LEADERS if phase else 1)]
    )

    def sort_key(label: Column) -> Column:
        pivot_rank = F.array_position(pivots, label)
        return F.when(pivot_rank > 0, LOWEST_HASH + pivot_rank).otherwise(
            F.xxhash64(F.lit(phase), label)
        )

    links = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (account_id, target, is_forward)"
    )
    initial_labels = inner.selectExpr(
        "account_id", *(f"account_id AS {direction}" for direction in WAYS)
    )
    with routed(links, accounts) as routes:
        labels = MinValueState(
            routes.adopt(
                initial_labels.filter(F.array_contains(pivots, F.col("account_id")))
            ),
            sort_key,
        )
        step, all_seeded = 0, False
        while labels.has_news or (phase >= LEADERS_PHASES and not all_seeded):
            step += 1
            messages = routes.send(labels.news)
            candidates = [
                messages.selectExpr(
                    "target",
                    "if(is_forward, forward, NULL)",
                    "if(is_forward, NULL, backward)",
                )
            ]
            if step > STEPS_BEFORE_JUMPING:
                candidates += [
                    _jump_pointers(labels.current, direction, accounts.rows)
                    for direction in WAYS
                ]
            if not all_seeded and (step > STEPS_BEFORE_JUMPING or not labels.has_news):
                candidates, all_seeded = [*candidates, initial_labels], True
            labels.offer(reduce(DataFrame.union, candidates))
    return save(
        inner.join(labels.current, "account_id", "left").select(
            "account_id", "degree", *WAYS
        )
    )


def _jump_pointers(labels: DataFrame, direction: str, size: int) -> DataFrame:
    """Return the label of each account's label as a candidate, to speed up propagation along chains."""
    pointers = labels.selectExpr("account_id AS holder", f"{direction} AS account_id")
    jumped = skew_aware_join(
        pointers, labels.select("account_id", direction), ["account_id"], size
    ).filter(f"{direction} != account_id")
    return jumped.select(
        "holder",
        *(F.col(direction) if name == direction else F.lit(None) for name in WAYS),
    )
