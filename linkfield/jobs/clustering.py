"""Jobs that cluster positions with K-means and save the models and cluster assignments."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.frames import collect_small, create_small_dataframe
from linkfield.functions.text import require
from linkfield.operators.cluster_reports import (
    to_initial_centers,
    cluster_table,
    find_elbow,
    fit_from,
)
from linkfield.operators.kmeans import (
    CONVERGENCE_DISTANCE,
    SEED,
    KMeansFit,
    PointBlocks,
    fit_models,
    is_settled,
    label_points,
    lloyd,
    make_convergence_check,
    with_nearest_center,
)
from linkfield.operators.seeding import (
    to_position_arrays,
    sample_initial_centers,
    seeded_points,
)
from linkfield.session import MAX_COLLECTED_VALUES
from linkfield.sources.lines import read_lines
from linkfield.sources.positions import (
    POSITION,
    Centers,
    parse_k_values,
    parse_point_lines,
    read_center_sets,
    read_centers,
    read_points,
    parse_point_tokens,
)
from linkfield.storage.folders import (
    Folder,
    Location,
    init_job_folder,
    require_complete_input,
)
from linkfield.storage.scratch import save, temporary_tables
from linkfield.storage.sinks import (
    read_delimited,
    write_csv,
    write_delimited,
    write_table,
    write_tuples,
)

log = logging.getLogger(__name__)

# Values collected to the driver per sampled initial center; its cluster stats need fewer.
VALUES_PER_CENTER = 6


@dataclass(frozen=True)
class RandomInitModel:
    """A model fitted from the random initial centers in ``start``. Each cluster is (lat, lon, points, sse)."""

    start: list[dict]
    rounds: int
    sse: float
    clusters: list[Sequence]

    @property
    def centers(self) -> np.ndarray:
        return np.array([cluster[:2] for cluster in self.clusters])


def sweep(
    spark: SparkSession,
    source: Location,
    output: Location,
    max_k: int = 10,
    export_k: int = 9,
    distance: float = CONVERGENCE_DISTANCE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster lat,lon lines for every k up to a maximum and report each sum of squared errors (SSE).

    For ``export_k``, cluster sizes are written to ``composition`` and points to ``members``,
    partitioned by cluster. A restart skips completed values of k.
    """
    job_folder = init_job_folder(
        spark, output, source=source, distance=distance, seed=seed, export_k=export_k
    )
    with temporary_tables():
        parsed = save(parse_point_lines(read_lines(spark, source)))
        points_df, num_points = parsed.table, parsed.rows
        k_values = range(1, min(max_k, num_points) + 1)
        models = _fit_random_init_models(
            job_folder, points_df, ["line_id"], k_values, num_points, distance, seed
        )
        if export_k in models:
            sizes = [size for _, _, size, _ in models[export_k].clusters]
            _export_clusters(
                job_folder,
                points_df,
                Centers(list(range(export_k)), models[export_k].centers),
                sizes,
            )
    report = [
        (
            k,
            num_points,
            [row["line_id"] for row in model.start],
            model.rounds,
            model.sse,
        )
        for k, model in models.items()
    ]
    return create_small_dataframe(
        spark,
        report,
        "k int, points bigint, start_ids array<bigint>, rounds int, sse double",
    )


def cluster_for_listed_ks(
    spark: SparkSession,
    source: Location,
    k_list: Location,
    output: Location,
    distance: float = CONVERGENCE_DISTANCE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster space-separated lat,lon positions for each k in a list.

    Writes one cluster,lat,lon line per point to ``points/k=<k>``. The SSE for each k is logged
    and saved with its model. A restart skips completed values of k.
    """
    job_folder = init_job_folder(
        spark, output, source=source, distance=distance, seed=seed
    )
    with temporary_tables():
        parsed = save(parse_point_tokens(read_lines(spark, source)))
        points_df, num_points = parsed.table, parsed.rows
        k_values = parse_k_values(read_lines(spark, k_list), at_most=num_points)
        models = _fit_random_init_models(
            job_folder,
            points_df,
            ["line_id", "token_no"],
            k_values,
            num_points,
            distance,
            seed,
        )
        if pending := {
            k: models[k].centers
            for k in models
            if not (job_folder / "points" / f"k={k}").is_finished()
        }:
            labelled_df = label_points(points_df.select(*POSITION), POSITION, pending)
            with (job_folder / "points").publishing_partitions() as staging:
                write_delimited(
                    labelled_df.selectExpr("model AS k", "cluster_no", *POSITION),
                    staging,
                    by=["k"],
                )
    report = [
        (
            k,
            initial_center["cluster_no"],
            initial_center["lat"],
            initial_center["lon"],
            *cluster,
        )
        for k, model in models.items()
        for initial_center, cluster in zip(model.start, model.clusters, strict=True)
    ]
    schema = (
        "k int, cluster_no int, start_lat double, start_lon double, "
        "lat double, lon double, points bigint, sse double"
    )
    return create_small_dataframe(spark, report, schema)


def export_composition(
    spark: SparkSession,
    source: Location,
    start_centers: Location,
    output: Location,
    k: int = 9,
) -> DataFrame:
    """Fit k clusters from saved initial centers and export their centers, sizes and members."""
    points_df = read_points(spark, source)
    initial_centers = read_centers(spark, start_centers, k)
    fit = fit_from(points_df, initial_centers)
    clusters_df = cluster_table(spark, fit, initial_centers.numbers)
    with Folder(spark, output).publishing() as staging:
        write_centers(clusters_df, staging)
        if fit:
            _export_clusters(
                staging,
                points_df,
                Centers(initial_centers.numbers, fit.centers),
                fit.points.tolist(),
            )
    return clusters_df.withColumn("rounds", F.lit(fit.rounds if fit else 0))


def export_elbow_table(
    spark: SparkSession, source: Location, start_centers: Location, output: Location
) -> DataFrame:
    """Fit every k from saved initial centers and write the k,sse curve as CSV."""
    with PointBlocks(read_points(spark, source)) as points:
        fits = fit_models(
            points, to_initial_centers(read_center_sets(spark, start_centers))
        )
    _write_sse_curve(fits, Folder(spark, output))
    curve = sorted(read_sse_curve(spark, output).collect())
    report = [
        (k, fits[k].rounds, sse, sse / previous_sse if previous_sse else None)
        for (_, previous_sse), (k, sse) in pairwise([(None, None), *curve])
    ]
    return create_small_dataframe(
        spark, report, "k int, rounds int, sse double, sse_ratio double"
    )


def read_sse_curve(spark: SparkSession, source: Location) -> DataFrame:
    """Read a k,sse CSV as two numeric columns. Each k must be an integer value; 3.0 is accepted."""
    curve_df = read_delimited(
        Folder(spark, require_complete_input(spark, source)), "k double, sse double"
    )
    is_valid = F.expr("k = int(k) AND sse IS NOT NULL")
    return curve_df.filter(require(is_valid, "no k,sse line", F.col("k"))).selectExpr(
        "int(k)", "sse"
    )


def elbow_of_curve(spark: SparkSession, source: Location) -> DataFrame:
    """Read a k,sse CSV and report the elbow and the ratio of each SSE to the previous one.

    Rows with the same k are deduplicated by keeping the lowest SSE.
    """
    curve = dict(
        sorted(collect_small(read_sse_curve(spark, source).groupBy("k").min("sse")))
    )
    elbow_k = find_elbow(curve) if curve else None
    report = [
        (k, sse, sse / previous_sse if previous_sse else None, k == elbow_k)
        for (_, previous_sse), (k, sse) in pairwise([(None, None), *curve.items()])
    ]
    return create_small_dataframe(
        spark, report, "k int, sse double, sse_ratio double, is_elbow boolean"
    )


def best_of_starts(
    spark: SparkSession,
    source: Location,
    output: Location,
    k: int = 9,
    starts: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Fit k clusters from several random initializations and save the centers with the lowest SSE."""
    points_df = read_points(spark, source)
    num_points = points_df.count()
    initial_centers = sample_initial_centers(
        points_df,
        ["point_id"],
        dict.fromkeys(range(1, starts + 1), k),
        num_points,
        seed,
    )
    with PointBlocks(points_df) as points:
        fits = fit_models(points, to_position_arrays(initial_centers))
    best_run = min(fits, key=lambda run: (fits[run].sse, run), default=None)
    write_centers(cluster_table(spark, fits.get(best_run)), Folder(spark, output))
    report = [
        (
            run,
            num_points,
            [row["point_id"] for row in initial_centers[run]],
            fit.rounds,
            fit.sse,
            run == best_run,
        )
        for run, fit in fits.items()
    ]
    # With empty input, every run has no initial centers and converges after one iteration.
    report = report or [(run, 0, [], 1, 0.0, run == 1) for run in range(1, starts + 1)]
    schema = "start_no int, points bigint, start_ids array<bigint>, rounds int, sse double, is_best boolean"
    return create_small_dataframe(spark, report, schema)


def fit_zones(
    spark: SparkSession,
    source: Location,
    output: Location,
    k: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Cluster positions into many compact, non-empty zones and save the centers."""
    clusters_df = cluster_table(
        spark, _fit_seeded(read_points(spark, source), [k], seed).get(k)
    )
    write_centers(clusters_df, Folder(spark, output))
    return clusters_df


def fit_at_elbow(
    spark: SparkSession,
    source: Location,
    output: Location,
    max_k: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Fit every k up to a maximum, select a model with the elbow method and export it.

    Writes k,sse for every k to ``curve``, and the selected model to ``centers``, ``composition``
    and ``members``. Returns one row per cluster of that model, with ``k`` and the full ``sse_curve``.
    """
    points_df = read_points(spark, source)
    fits = _fit_seeded(points_df, range(1, max_k + 1), seed)
    elbow_fit = (
        fits[find_elbow({k: fit.sse for k, fit in fits.items()})] if fits else None
    )
    k = len(elbow_fit.centers) if elbow_fit else 0
    clusters_df = cluster_table(spark, elbow_fit)
    with Folder(spark, output).publishing() as staging:
        _write_sse_curve(fits, staging / "curve")
        write_centers(clusters_df, staging)
        if elbow_fit:
            _export_clusters(
                staging,
                points_df,
                Centers(list(range(k)), elbow_fit.centers),
                elbow_fit.points.tolist(),
            )
    curve = F.lit([fit.sse for fit in fits.values()]).cast("array<double>")
    return clusters_df.select(F.lit(k).alias("k"), "*", curve.alias("sse_curve"))


def write_centers(clusters_df: DataFrame, job_folder: Folder) -> None:
    """Write ``centers`` with the initial-centers schema so other jobs can use it as input."""
    centers_df = clusters_df.selectExpr(
        "int(count(*) OVER ()) AS k", "cluster_no", *POSITION
    )
    write_table(centers_df, job_folder / "centers")


def _fit_random_init_models(
    job_folder: Folder,
    rows: DataFrame,
    key: list[str],
    k_values: Sequence[int],
    total: int,
    distance: float,
    seed: int,
) -> dict[int, RandomInitModel]:
    """Load saved models and fit the remaining k values in batches, saving each as soon as it converges."""
    models_folder = job_folder / "models"
    models = {
        k: RandomInitModel(**metadata)
        for k in k_values
        if (metadata := models_folder.read_note(f"k-{k}.json"))
    }
    with PointBlocks(rows) as points:
        for batch in _batch_k_values(
            MAX_COLLECTED_VALUES.of(job_folder.spark) // VALUES_PER_CENTER,
            sorted({*k_values} - {*models}),
        ):
            initial_centers = sample_initial_centers(
                rows, key, {k: k for k in batch}, total, seed
            )
            for k, fit, is_final in lloyd(
                points,
                to_position_arrays(initial_centers),
                make_convergence_check(distance),
            ):
                if is_final:
                    center_records = [row.asDict() for row in initial_centers[k]]
                    models[k] = RandomInitModel(
                        center_records, fit.rounds, fit.sse, fit.clusters()
                    )
                    models_folder.write_note(f"k-{k}.json", asdict(models[k]))
                    log.info("k = %d: sse %s after %d rounds", k, fit.sse, fit.rounds)
    return dict(sorted(models.items()))


def _batch_k_values(max_centers: int, k_values: Sequence[int]) -> list[list[int]]:
    """Split k values into batches summing to at most ``max_centers``. An oversized k gets its own batch."""
    batches, remaining_capacity = [], 0
    for k in k_values:
        if k > remaining_capacity:
            batches.append([])
            remaining_capacity = max_centers
        batches[-1].append(k)
        remaining_capacity -= k
    return batches


def _fit_seeded(
    rows: DataFrame, k_values: Sequence[int], seed: int
) -> dict[int, KMeansFit]:
    with seeded_points(rows, "point_id", k_values, seed=seed) as (
        points,
        initial_centers,
    ):
        return fit_models(points, initial_centers, is_settled, refill_empty=True)


def _write_sse_curve(fits: dict[int, KMeansFit], folder: Folder) -> None:
    curve_df = create_small_dataframe(
        folder.spark, [(k, fit.sse) for k, fit in fits.items()], "k int, sse double"
    )
    write_csv(curve_df.coalesce(1).sortWithinPartitions("k"), folder)


def _export_clusters(
    job_folder: Folder, rows: DataFrame, centers: Centers, sizes: list[int]
) -> None:
    if not (job_folder / "composition").is_finished():
        size_rows = zip(centers.numbers, sizes, strict=True)
        composition_df = create_small_dataframe(
            job_folder.spark, size_rows, "cluster_no int, points bigint"
        )
        write_tuples(composition_df.coalesce(1), job_folder / "composition")
    if not (job_folder / "members").is_finished():
        members_df = with_nearest_center(rows, centers).drop("sq_dist")
        write_delimited(members_df, job_folder / "members", by=["cluster_no"])
