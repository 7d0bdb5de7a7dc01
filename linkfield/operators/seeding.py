"""K-means initialisation. Results are deterministic for the same rows and seed, regardless of partitioning."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from linkfield.frames import collect_small
from linkfield.functions.kernels import (
    stack_arrow_columns,
    farthest_first,
    find_farthest_candidates,
    seed_centers,
)
from linkfield.functions.random import uniform
from linkfield.functions.text import require
from linkfield.operators.kmeans import SEED, PointBlocks, label_points, score
from linkfield.sources.positions import POSITION
from linkfield.storage.scratch import save

# Expected number of positions sampled to compute the initial centers.
SAMPLE_PER_CENTER = 40
MIN_SAMPLE = 600
# Approximate number of positions collected per farthest-first pass, with at least one per step.
CANDIDATES_PER_PASS = 10_000
# Up to this many rows per window, Spark applies the window group limit before the shuffle.
MAX_CANDIDATES = 1000


def sample_rows(
    rows: DataFrame,
    key_cols: Sequence[str],
    sizes: Mapping[int, int],
    total: int,
    seed: int = SEED,
) -> DataFrame:
    """Draw independent uniform samples without replacement from ``total`` rows, unique by ``key_cols``.

    ``sizes`` maps each sample ID (``draw``) to its size, and ``cluster_no`` numbers its rows from 0.
    Each sample takes the rows with the lowest hashes, which are pre-filtered to reduce the shuffle.
    The run fails if too few rows pass the filter, which has a probability below 1e-30.
    """
    sample_ids = F.lit(list(sizes)).cast("array<int>").alias("draw")
    sample_sizes = F.lit(list(sizes.values())).cast("array<int>").alias("size")
    hash_window = Window.partitionBy("draw").orderBy("hash", *key_cols)
    return (
        rows.select("*", F.inline(F.arrays_zip(sample_ids, sample_sizes)))
        .withColumn("hash", uniform(seed, "draw", *key_cols))
        .filter(f"hash * {total} <= 2 * size + 150")
        .withColumn("cluster_no", F.row_number().over(hash_window) - 1)
        .withColumn("passed", F.count("*").over(Window.partitionBy("draw")))
        .filter(
            require(
                F.expr(f"passed >= least(size, {total})"),
                "too few rows for draw",
                F.col("draw"),
            )
        )
        .filter("cluster_no < size")
        .select("draw", "cluster_no", *rows.columns)
    )


def sample_initial_centers(
    rows: DataFrame,
    key_cols: Sequence[str],
    sizes: Mapping[int, int],
    total: int,
    seed: int = SEED,
) -> dict[int, list[Row]]:
    """Collect each sample's rows in ``cluster_no`` order, keyed by sample ID."""
    initial_centers: dict[int, list[Row]] = {}
    if sizes:
        for row in sorted(
            collect_small(sample_rows(rows, key_cols, sizes, total, seed))
        ):
            initial_centers.setdefault(row["draw"], []).append(row)
    return initial_centers


def to_position_arrays(
    initial_centers: Mapping[int, list[Row]],
) -> dict[int, np.ndarray]:
    return {
        key: np.array([(row["lat"], row["lon"]) for row in rows])
        for key, rows in initial_centers.items()
    }


def first_distinct_vectors(
    rows: DataFrame, vector_col: str, row_id: str, k: int
) -> np.ndarray:
    """Return the first k distinct vectors in ``row_id`` order, without a shuffle."""
    seen: dict[tuple[float, ...], None] = {}
    vectors = rows.select(F.col(vector_col).cast("array<double>"), row_id)
    while len(seen) < k:
        unseen = vectors
        if seen:
            unseen = label_points(
                vectors, [vector_col], {0: np.array(list(seen))}
            ).filter("sq_dist > 0")
        next_rows = unseen.orderBy(row_id).take(k - len(seen))
        if not next_rows:
            break
        seen.update(dict.fromkeys(tuple(row[vector_col]) for row in next_rows))
    return np.array(list(seen))


def distinct_positions(
    rows: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Deduplicate positions, adding the row count as ``weight`` and the minimum ID as ``first_id``."""
    return rows.groupBy(*columns).agg(
        F.count("*").alias("weight"), F.min(row_id).alias("first_id")
    )


def importance_sample(
    positions: DataFrame,
    columns: Sequence[str],
    distributions: Sequence[Column],
    k: int,
    seed: int,
) -> DataFrame:
    """Draw a sample of bounded expected size, reweighted to represent all the weighted positions.

    Each of ``distributions`` sums to at most 1 over the positions. Mixing distributions based on
    point counts and on squared error covers both dense regions and outliers (Bachem, Lucic and
    Krause, "Scalable k-Means Clustering via Lightweight Coresets", 2018).
    """
    sample_size = max(MIN_SAMPLE, SAMPLE_PER_CENTER * k)
    importance = sum(
        F.nanvl(F.coalesce(prob, F.lit(0.0)), F.lit(0.0)) for prob in distributions
    )
    candidates = positions.withColumn(
        "chance", F.least(importance * (sample_size / len(distributions)), F.lit(1.0))
    )
    sample = candidates.filter(uniform(seed, *columns) <= F.col("chance"))
    # Round because a probability's low-order bits depend on summation order and would break ties between centers.
    return sample.withColumn("weight", F.expr("round(weight / chance, 3)"))


def farthest_first_traversal(
    positions: DataFrame, columns: Sequence[str], k: int, hints: DataFrame
) -> np.ndarray:
    """Select k centers by exact farthest-first traversal, starting from the lowest ``first_id``.

    The traversal is first estimated from a few ``hints``. One pass over all positions then verifies
    every step at once and collects candidates for the next estimate. Each pass confirms at least
    one more step, and a few passes usually confirm them all.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by("first_id")
            step, index, distance = find_farthest_candidates(
                stack_arrow_columns(batch.columns[1:]), centers, k, top_n
            )
            yield batch.take(index).append_column("step", pa.array(step)).append_column(
                "distance", pa.array(distance)
            )

    def estimate_centers() -> np.ndarray:
        return farthest_first(
            np.ascontiguousarray(np.array([row[1:] for row in sorted(candidates)]).T), k
        )

    positions = positions.select("first_id", *columns)
    top_n = min(max(1, CANDIDATES_PER_PASS // k), MAX_CANDIDATES)
    candidates = set(
        collect_small(
            positions.orderBy("first_id")
            .limit(1)
            .union(hints.select(positions.columns))
        )
    )
    schema = positions.selectExpr("*", "0L AS step", "0D AS distance").schema
    rank = F.row_number().over(
        Window.partitionBy("step").orderBy(F.desc("distance"), "first_id")
    )
    previous_centers, centers = None, estimate_centers()
    while k > 1 and not np.array_equal(previous_centers, centers):
        farthest = (
            positions.mapInArrow(find_candidates, schema)
            .withColumn("place", rank)
            .filter(f"place <= {top_n}")
        )
        candidates.update(collect_small(farthest.select(positions.columns)))
        previous_centers, centers = centers, estimate_centers()
    return centers


@contextmanager
def seeded_points(
    rows: DataFrame,
    row_id: str,
    ks: Sequence[int],
    columns: Sequence[str] = POSITION,
    seed: int = SEED,
) -> Iterator[tuple[PointBlocks, dict[int, np.ndarray]]]:
    """Yield the weighted distinct positions of ``rows`` and well-separated initial centers for each k.

    If k exceeds the number of positions, every position becomes a center. A farthest-first traversal
    of all positions finds the outliers. A sample that represents each of its clusters is then used
    to compute a second initialisation. The one with the lower error over all points is chosen, so
    no fit is worse than the traversal.
    """
    positions = save(
        distinct_positions(rows, columns, row_id), **{c: F.avg(c) for c in columns}
    )

    def sample_coreset(centers: np.ndarray) -> DataFrame:
        fit = score(points, {0: centers})[0]
        weight = F.col("weight")
        distributions = [
            F.lit(1 / positions.rows),
            weight / (F.lit(fit.points)[F.col("cluster_no")] * float(len(centers))),
            F.try_divide(weight * F.col("sq_dist"), F.lit(fit.sse)),
        ]
        return importance_sample(
            label_points(positions.table, columns, {0: centers}),
            columns,
            distributions,
            max(ks),
            seed,
        )

    def select_initial_centers() -> dict[int, np.ndarray]:
        mean = np.array([[positions.totals[name] for name in columns]])
        traversal = farthest_first_traversal(
            positions.table, columns, max(ks), hints=sample_coreset(mean)
        )
        sample = sorted(
            collect_small(
                sample_coreset(traversal).select("first_id", "weight", *columns)
            )
        )
        block = np.ascontiguousarray(np.array([row[1:] for row in sample]).T)
        candidates = {
            k: (traversal[:k], seed_centers(block[1:], block[0], k, seed)) for k in ks
        }
        fits = score(
            points,
            {
                (k, i): init
                for k, inits in candidates.items()
                for i, init in enumerate(inits)
            },
        )
        return {
            k: min(
                fits[k, 0], fits[k, 1], key=lambda fit: (-len(fit.centers), fit.sse)
            ).centers
            for k in ks
        }

    with PointBlocks(positions.table, columns, "weight") as points:
        yield points, select_initial_centers() if positions.rows else {}
    positions.discard()
