"""Mix sources to target weights using balanced sampling.

A source with a sampling rate of 1.4 contributes every document once, and a second time with
probability 0.4. Independent draws would miss the target because of sampling variance. The cube
method (Deville and Tillé, "Efficient Balanced Sampling: The Cube Method", 2004) instead moves the
inclusion probabilities to 0 or 1 only in directions that preserve the source's expected word and
document counts.

Each block of a source runs the flight phase in a separate task and leaves at most two documents
undecided. These are pooled and the flight phase repeats until the source fits in one block, which
then runs the landing phase.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.llm.columns import identity, text_or_empty, repeat_row
from linkfield.operators.skew import LookupTable
from linkfield.storage.scratch import save

BLOCK_DOCUMENTS = 2_000
# Within a task, the flight phase is vectorised across groups of this many documents.
FLIGHT_GROUP_SIZE = 64
# With this many documents left undecided in a source, drop the document count constraint and balance only words.
LANDING_DOCUMENTS = 16
# Probabilities this close to 0 or 1 are rounded and treated as decided.
PROBABILITY_TOLERANCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 42,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken``.

    A budget of ``volume`` times the corpus word count is split according to the ``source, weight``
    rows. Each source is capped at ``max_copies`` times its own word count, and any excess is
    redistributed among the others. A source's sampled word count differs from its target by at most
    half a document, usually a short one.

    A null source is valid and may have a weight. Multiple weights for a source are summed; a source
    with no positive weight or no words contributes nothing. Null and empty texts have size 0 and are
    sampled normally. Rows with the same doc_id, text and source are sampled as one unit. The result
    depends on ``seed``, but not on row order or partitioning.
    """
    sampled_df = _sample_documents(
        docs, weights, volume, max_copies, seed, block_documents
    )
    return sampled_df.withColumn("repeats", repeat_row("repeats")).selectExpr(
        "doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 42,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document repeated by the number of copies that ``plan_mix`` assigns to it."""
    join_key = F.struct("doc_id", "identity", "stratum").alias("unit")
    copies_df = _sample_documents(
        docs, weights, volume, max_copies, seed, block_documents
    ).select(join_key, "copies")
    keyed_df = docs.select(
        "doc_id", identity(), _stratum_key(), F.struct("*").alias("document")
    )
    sampled_df = keyed_df.select(join_key, "document").join(
        copies_df.filter("copies > 0"), "unit"
    )
    return sampled_df.withColumn("copies", repeat_row("copies")).select("document.*")


def flight(
    chances: np.ndarray,
    balances: np.ndarray,
    random: np.random.Generator,
    leave: int = 0,
) -> np.ndarray:
    """Run the flight phase: randomly round probabilities while preserving ``balances @ chances``.

    Stops once at most ``max(leave, len(balances))`` are undecided. Each probability keeps its
    expected value, and earlier entries are decided first.
    """
    chances = chances.copy()
    leave = max(leave, len(balances))
    while len(undecided := np.flatnonzero((chances > 0) & (chances < 1))) > leave:
        group_size = min(FLIGHT_GROUP_SIZE, len(undecided))
        groups = (
            undecided[: len(undecided) - len(undecided) % group_size]
            .reshape(group_size, -1)
            .T
        )
        chances[groups] = _run_flight_phase(
            chances[groups], balances[:, groups], random, leave
        )
    return chances


def cube_draw(
    chances: np.ndarray, balances: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight and landing phases. Landing keeps only the first constraint and rounds the last probability."""
    chances = flight(chances, balances, random, LANDING_DOCUMENTS)
    return np.round(flight(chances, balances[:1], random))


def _run_flight_phase(
    chances: np.ndarray, balances: np.ndarray, random: np.random.Generator, leave: int
) -> np.ndarray:
    """Run the flight phase on each row of ``chances``. Each step moves at least one entry per active row to 0 or 1."""
    while len(
        active_rows := np.flatnonzero(
            ((chances > 0) & (chances < 1)).sum(axis=1) > leave
        )
    ):
        probs = chances[active_rows]
        variance = probs * (1 - probs)
        # Noise prevents a row from stalling when the constraints fix its first undecided probability.
        proposal = 1e-3 * random.standard_normal(probs.shape)
        proposal[np.arange(len(active_rows)), (variance > 0).argmax(axis=1)] = 1
        direction = variance * _orthogonal_residual(
            proposal, balances[:, active_rows], variance
        )
        magnitude = np.abs(direction)
        max_steps = []
        for gap in (
            np.where(direction > 0, 1 - probs, probs),
            np.where(direction > 0, probs, 1 - probs),
        ):
            max_steps.append(
                np.divide(
                    gap, magnitude, out=np.full_like(gap, np.inf), where=magnitude > 0
                ).min(axis=1)
            )
        forward, backward = max_steps
        step = np.where(
            random.random(len(active_rows)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = probs + step[:, None] * direction
        chances[active_rows] = np.where(
            np.minimum(updated, 1 - updated) < PROBABILITY_TOLERANCE,
            np.round(updated),
            updated,
        )
    return chances


def _orthogonal_residual(
    proposal: np.ndarray, balances: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each row's component of ``proposal`` orthogonal to ``balances`` under the weighted inner product."""
    basis: list[np.ndarray] = []
    for vector in (*balances, proposal):
        initial_norm = np.sqrt((weights * vector**2).sum(axis=1, keepdims=True))
        for basis_vector in basis * 2:
            vector = vector - basis_vector * (weights * basis_vector * vector).sum(
                axis=1, keepdims=True
            )
        norm = np.sqrt((weights * vector**2).sum(axis=1, keepdims=True))
        basis.append(
            np.divide(
                vector,
                norm,
                out=np.zeros_like(proposal),
                where=norm > 1e-13 * initial_norm,
            )
        )
    return vector


def _sample_documents(
    docs: DataFrame,
    weights: DataFrame,
    volume: float,
    max_copies: int,
    seed: int,
    block_documents: int,
) -> DataFrame:
    """Return one row per distinct document, with its ``repeats`` in the input and its ``copies`` in the mix."""
    if volume < 0 or max_copies < 0 or block_documents < 4:
        raise ValueError(
            "volume and max_copies may not be negative, and a block needs four documents"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")
    sized_df = docs.select(
        "doc_id", identity(), _stratum_key(), word_count.alias("size")
    )
    units = save(sized_df.groupBy(sized_df.columns).agg(F.count("*").alias("repeats")))
    totals_df = units.table.groupBy("stratum").agg(
        F.expr("sum(size * repeats) AS source_size"), F.expr("count(*) AS units")
    )
    shares_df = weights.groupBy(_stratum_key()).agg(
        F.sum("weight").cast("double").alias("share")
    )
    sources = LookupTable(
        totals_df.join(shares_df, "stratum", "left"),
        "stratum",
        "units",
        words=F.sum("source_size"),
    )
    cap = F.col("source_size").cast("double") * max_copies
    scale = _solve_words_per_weight(
        sources.table.filter("share > 0"), cap, volume * (sources.totals["words"] or 0)
    )
    target = F.when(F.col("share") > 0, F.least(cap, F.col("share") * scale)).otherwise(
        0.0
    )

    rates_df = sources.attach(
        units.table, "stratum", source_size="source_size", share="share", open="units"
    )
    rates_df = rates_df.withColumn("target", target).withColumn(
        "rate", F.expr("nvl(try_divide(target, source_size), 0)")
    )
    sampled_df = _draw_balanced_sample(
        rates_df.withColumns(
            {
                "chance": F.col("rate") % 1,
                "lot": F.xxhash64(F.lit(seed), "doc_id", "identity"),
            }
        ),
        block_documents,
    )
    units.discard()
    sources.discard()
    return sampled_df.withColumn("copies", F.expr("int(floor(rate) + chance)"))


def _solve_words_per_weight(
    sources_df: DataFrame, cap: Column, target_words: float
) -> float:
    """Solve for the words per unit of weight that yield ``target_words``, with each source limited to ``cap``."""
    scale = 0.0
    while True:
        is_capped = cap <= F.col("share") * scale
        capped_words, uncapped_weight = sources_df.select(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("share"))),
        ).first()
        if (
            not uncapped_weight
            or (target_words - capped_words) / uncapped_weight <= scale
        ):
            return scale
        scale = (target_words - capped_words) / uncapped_weight


def _draw_balanced_sample(units_df: DataFrame, block_documents: int) -> DataFrame:
    """Resolve every ``chance`` to 0 or 1. ``open`` is an upper bound on the undecided units in a row's stratum."""

    def sample_block(block: pa.Table) -> pa.Table:
        # Decide long documents first, leaving short ones for the landing phase.
        block = block.sort_by([("size", "descending"), ("lot", "ascending")])
        repeats, sizes, hashes = (
            block[name].to_numpy() for name in ("repeats", "size", "lot")
        )
        balances = np.array([repeats * sizes, repeats], np.float64)
        max_undecided = block["open"][0].as_py()
        rng = np.random.default_rng(
            [np.bitwise_xor.reduce(hashes.view(np.uint64)), max_undecided]
        )
        probs = (cube_draw if max_undecided <= block_documents else flight)(
            block["chance"].to_numpy(), balances, rng
        )
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(probs)
        )

    num_blocks = F.ceil(F.col("open") / block_documents)
    is_undecided = ~F.col("chance").isin(0, 1)
    decided_dfs = []
    while True:
        units_df = units_df.withColumn("block", F.pmod("lot", num_blocks))
        sampled = units_df.groupBy("stratum", "block").applyInArrow(
            sample_block, units_df.schema
        )
        sampled = save(sampled, open=F.count_if(is_undecided))
        decided_dfs.append(sampled.table.filter(~is_undecided))
        if not sampled.totals["open"]:
            return reduce(DataFrame.union, decided_dfs)
        units_df = sampled.table.filter(is_undecided).withColumn("open", 2 * num_blocks)


def _stratum_key() -> Column:
    """Wrap ``source`` in a struct to form a null-safe join key."""
    return F.struct("source").alias("stratum")
