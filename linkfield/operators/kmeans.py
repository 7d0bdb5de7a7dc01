"""K-means using Lloyd's algorithm, fitting multiple models on the same points at once.

Each iteration is one Spark job regardless of the number of models: every task reduces its points to
a few partial sums per center, and only those sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkfield.functions.geometry import all_finite, nearest_center_expr
from linkfield.functions.kernels import (
    stack_arrow_columns,
    compute_cluster_means,
    nearest,
    compute_cluster_stats,
)
from linkfield.session import MAX_COLLECTED_VALUES
from linkfield.sources.positions import POSITION, Centers

# Conventional defaults. A fit converges once its squared center shifts sum to at most CONVERGENCE_DISTANCE.
CONVERGENCE_DISTANCE = 0.5
SEED = 42

# Relative tolerance: stop once another iteration would reduce the squared error by less than this fraction.
CONVERGENCE_GAIN = 0.005
NEGLIGIBLE_ERROR = 1e-10


class PointBlocks:
    """Rows with finite coordinates, packed into blocks that numpy reads without conversion.

    ``coordinates`` names numeric columns or one array column, and ``weight`` a column with the number
    of points each row represents. The blocks are cached when used as a context manager.
    """

    def __init__(
        self, rows: DataFrame, coordinates: Sequence[str] = POSITION, weight: str = "1"
    ):
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                block = stack_arrow_columns(batch.columns).tobytes()
                yield pa.record_batch({"points": [len(batch)], "block": [block]})

        self.rows, self.coordinates = rows, coordinates
        weighted_points = rows.selectExpr(f"double({weight}) AS weight", *coordinates)
        self._blocks = weighted_points.mapInArrow(
            pack_batches, "points bigint, block binary"
        )

    def __enter__(self) -> PointBlocks:
        self._blocks.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self._blocks.unpersist()

    @cached_property
    def _partitions(self) -> int:
        return self._blocks.rdd.getNumPartitions()

    def add_up(
        self, block_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum ``block_fn(points, weights)``, an array of ``size`` values, over all blocks."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for batch in batches:
                for num_points, packed in zip(*batch.columns, strict=True):
                    block = np.frombuffer(packed.as_buffer()).reshape(
                        -1, num_points.as_py()
                    )
                    sums += block_fn(block[1:], block[0]).ravel()
            yield pa.record_batch({"slot": np.arange(size), "value": sums})

        limit = MAX_COLLECTED_VALUES.of(self.rows.sparkSession)
        if size > limit:
            raise ValueError(
                f"the models need {size} sums; see {MAX_COLLECTED_VALUES.key}"
            )
        partial_sums = self._blocks.mapInArrow(
            sum_partition, "slot bigint, value double"
        )
        if self._partitions * size > limit:
            partial_sums = partial_sums.groupBy("slot").agg(
                F.sum("value").alias("value")
            )
        sums = partial_sums.toArrow()
        return np.bincount(sums["slot"].to_numpy(), sums["value"].to_numpy(), size)

    def farthest_from(self, centers: np.ndarray) -> np.ndarray:
        """Return the point farthest from its nearest center as one row, or no rows if all lie on centers."""
        candidates = label_points(self.rows, self.coordinates, {0: centers}).filter(
            "sq_dist > 0"
        )
        farthest = candidates.orderBy(F.desc("sq_dist"), *self.coordinates).select(
            *self.coordinates
        )
        return np.array(farthest.take(1), dtype=np.float64).reshape(
            -1, centers.shape[1]
        )


@dataclass(frozen=True)
class KMeansFit:
    """A model's centers after ``rounds`` iterations, with statistics for the points assigned to each."""

    centers: np.ndarray
    previous: np.ndarray | None
    rounds: int
    points: np.ndarray
    errors: np.ndarray
    means: np.ndarray
    switched: int | None

    @property
    def sse(self) -> float:
        return float(self.errors.sum())

    @property
    def moves(self) -> np.ndarray:
        """The squared distance that each center would move in the next iteration."""
        return np.square(self.means - self.centers).sum(axis=1)

    def clusters(self) -> list[tuple]:
        """Return each cluster's center coordinates, point count and squared error."""
        columns = *self.centers.T.tolist(), self.points.tolist(), self.errors.tolist()
        return list(zip(*columns, strict=True))


def make_convergence_check(tolerance: float) -> Callable[[KMeansFit], bool]:
    """Return a predicate that checks whether the latest squared center shifts sum to at most ``tolerance``."""
    if not tolerance >= 0:
        raise ValueError("the convergence distance cannot be negative")

    def has_converged(fit: KMeansFit) -> bool:
        return (
            fit.previous is not None
            and not np.square(fit.centers - fit.previous).sum() > tolerance
        )

    return has_converged


def is_settled(fit: KMeansFit) -> bool:
    """Check whether another iteration would barely reduce the error, regardless of coordinate scale."""
    return not fit.points @ fit.moves > CONVERGENCE_GAIN * fit.sse + NEGLIGIBLE_ERROR


def score(
    points: PointBlocks,
    models: Mapping[Hashable, np.ndarray],
    previous: Mapping[Hashable, np.ndarray] | None = None,
    iteration: int = 0,
    count_switches: bool = False,
) -> dict[Hashable, KMeansFit]:
    """Assign the points to the centers of every model and compute cluster statistics in one pass."""
    if not models:
        return {}
    previous = previous or {}
    center_pairs = [
        (centers, previous.get(key) if count_switches else None)
        for key, centers in models.items()
    ]

    def compute_block_stats(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.vstack(
            [compute_cluster_stats(block, weights, *pair) for pair in center_pairs]
        )

    end_offsets = np.cumsum([len(centers) for centers in models.values()])
    width = 3 + center_pairs[0][0].shape[1]
    sums = points.add_up(compute_block_stats, int(end_offsets[-1]) * width).reshape(
        -1, width
    )
    return {
        key: KMeansFit(
            centers=centers,
            previous=previous.get(key),
            rounds=iteration,
            points=totals[:, 0].astype(np.int64),
            errors=totals[:, 1],
            means=compute_cluster_means(totals, centers),
            switched=None if prev_centers is None else int(totals[:, 2].sum()),
        )
        for key, (centers, prev_centers), totals in zip(
            models, center_pairs, np.split(sums, end_offsets[:-1]), strict=True
        )
    }


def lloyd(
    points: PointBlocks,
    starts: Mapping[Hashable, np.ndarray],
    until: Callable[[KMeansFit], bool],
    count_switches: bool = False,
    refill_empty: bool = False,
) -> Iterator[tuple[Hashable, KMeansFit, bool]]:
    """Yield ``key, fit, is_final`` for each model's initial centers and after every iteration.

    Each model stops independently once it satisfies ``until``. An empty cluster keeps its center or, with
    ``refill_empty``, is reseeded at the point farthest from its nearest center, so no final cluster is empty.
    """
    models, previous = dict(starts), {}
    for iteration in count():
        fits = score(points, models, previous, iteration, count_switches)
        models, previous = {}, {}
        for key, fit in fits.items():
            if refill_empty and not fit.points.all():
                remaining_centers = np.delete(fit.means, fit.points.argmin(), axis=0)
                models[key] = np.vstack(
                    [remaining_centers, points.farthest_from(remaining_centers)]
                )
            elif not until(fit):
                models[key], previous[key] = fit.means, fit.centers
            yield key, fit, key not in models
        if not models:
            return


def fit_models(
    points: PointBlocks,
    starts: Mapping[Hashable, np.ndarray],
    until: Callable[[KMeansFit], bool] | None = None,
    **options: bool,
) -> dict[Hashable, KMeansFit]:
    """Return the final fit of each model, using ``CONVERGENCE_DISTANCE`` as the default stopping criterion."""
    iterations = lloyd(
        points, starts, until or make_convergence_check(CONVERGENCE_DISTANCE), **options
    )
    return {key: fit for key, fit, _ in iterations}


def split_into_clusters(
    points: PointBlocks,
    initial_centers: np.ndarray,
    rows: DataFrame,
    tolerance: float = 0.03,
) -> DataFrame:
    """Add each row's ``cluster_no`` and its ``sq_dist`` to the exact mean of that cluster.

    No cluster is empty, and the fraction of points that are nearer to another cluster's mean
    is at most ``tolerance``.
    """
    if not len(initial_centers):
        return label_points(rows, points.coordinates, {}).drop("model")

    def is_stable(fit: KMeansFit) -> bool:
        return fit.switched is not None and fit.switched <= tolerance * fit.points.sum()

    fit = fit_models(
        points, {0: initial_centers}, is_stable, count_switches=True, refill_empty=True
    )[0]
    return label_points(
        rows, points.coordinates, {0: fit.previous}, {0: fit.centers}
    ).drop("model")


def label_points(
    rows: DataFrame,
    coordinates: Sequence[str],
    models: Mapping[int, np.ndarray],
    distance_centers: Mapping[int, np.ndarray] | None = None,
) -> DataFrame:
    """Return each row once per ``model``, with the ``cluster_no`` and ``sq_dist`` of its nearest center.

    ``distance_centers`` overrides each cluster's center for ``sq_dist`` only, without affecting assignment.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            block = stack_arrow_columns([batch[name] for name in coordinates])
            for key, centers in models.items():
                labels, distances = nearest(block, centers)
                if distance_centers:
                    distances = np.square(block - distance_centers[key][labels].T).sum(
                        axis=0
                    )
                yield (
                    batch.append_column(
                        "model", pa.array(np.full(len(batch), key, np.int32))
                    )
                    .append_column("cluster_no", pa.array(labels.astype(np.int32)))
                    .append_column("sq_dist", pa.array(distances))
                )

    label_schema = StructType.fromDDL("model int, cluster_no int, sq_dist double")
    return rows.mapInArrow(label_batches, StructType([*rows.schema, *label_schema]))


def with_nearest_center(rows: DataFrame, centers: Centers) -> DataFrame:
    """Add ``cluster_no`` and ``sq_dist`` of the nearest center. Both are null unless the position is finite.

    This is a native column expression, so it needs no Python worker and also works on streaming DataFrames.
    """
    return _with_nearest(
        rows.withColumn("_centers", F.expr(_centers_sql_literal(centers))),
        len(centers.numbers),
    )


def with_nearest_center_per_k(
    rows: DataFrame, center_sets: Mapping[int, Centers]
) -> DataFrame:
    """Like ``with_nearest_center``, but return each row once per ``k``. ``center_sets`` must not be empty."""
    map_entries = ", ".join(
        f"{k}, {_centers_sql_literal(centers)}" for k, centers in center_sets.items()
    )
    max_centers = max(len(centers.numbers) for centers in center_sets.values())
    return _with_nearest(
        rows.selectExpr("*", f"explode(map({map_entries})) AS (k, _centers)"),
        max_centers,
    )


def _with_nearest(rows: DataFrame, max_centers: int) -> DataFrame:
    nearest_center = F.when(
        all_finite(*POSITION), nearest_center_expr("_centers", max_centers)
    )
    assigned = rows.withColumn("_nearest", nearest_center)
    return assigned.select(
        *rows.columns, "_nearest.cluster_no", "_nearest.sq_dist"
    ).drop("_centers")


def _centers_sql_literal(centers: Centers) -> str:
    structs = ", ".join(
        f"named_struct('cluster_no', {cluster_no}, 'lat', {lat!r}D, 'lon', {lon!r}D)"
        for cluster_no, (lat, lon) in zip(
            centers.numbers, centers.positions.tolist(), strict=True
        )
    )
    return f"CAST(array({structs}) AS array<struct<cluster_no: int, lat: double, lon: double>>)"
