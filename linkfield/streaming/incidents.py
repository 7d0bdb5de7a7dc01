"""Streaming jobs that assign incidents to hotspots, track cluster statistics and update cluster centers."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linkfield.frames import collect_small, create_small_dataframe
from linkfield.operators.kmeans import with_nearest_center
from linkfield.session import bind_to_session, clone_session
from linkfield.sources.incidents import parse_locations
from linkfield.sources.positions import POSITION, Centers, filter_finite_points
from linkfield.storage.folders import Folder, Location
from linkfield.storage.store import PendingLoad, Store, TableSpec, make_sum_merge
from linkfield.streaming.runner import build_store_writer, run

# Sliding window state is small: one row per day and cluster, regardless of input volume.
WINDOW_STATE_PARTITIONS = 2


def assign_incidents_to_clusters(
    lines: DataFrame, centers: Centers, output: Location, every: str | None = None
) -> DataFrame:
    """Parse the location of each incoming export line and assign it to the nearest center.

    Valid rows are written to ``labelled``, partitioned by cluster, and lines without a parseable
    location to ``skipped``. Spark's file sink gives both outputs exactly-once semantics.
    """
    output_dir = Folder(lines.sparkSession, output)

    def build_parquet_writer(df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint = output_dir / "_checkpoint" / name
        return df.writeStream.format("parquet").options(
            path=(output_dir / name).path, checkpointLocation=checkpoint.path
        )

    parsed = parse_locations(lines)
    labelled = with_nearest_center(parsed.filter("problem IS NULL"), centers)
    labelled = labelled.drop("line", "problem", "sq_dist")
    skipped = parsed.filter("problem IS NOT NULL").drop(*POSITION)
    labelled_writer = build_parquet_writer(labelled, "labelled").partitionBy(
        "cluster_no"
    )
    run(labelled_writer, build_parquet_writer(skipped, "skipped"), every=every)
    return output_dir.spark.read.schema(labelled.schema).parquet(
        (output_dir / "labelled").path
    )


def track_cluster_stats(
    points: DataFrame,
    centers: Centers,
    output: Location,
    window_days: int = 7,
    every: str | None = None,
) -> DataFrame:
    """Maintain each cluster's ``points`` and ``mean_sq_dist`` over sliding windows that start every midnight.

    No watermark is set, so arbitrarily late points still update their windows.
    """

    def get_latest_stats(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "cluster_no").agg(
            F.expr("max(points) AS points"),
            F.expr("max_by(mean_sq_dist, points) AS mean_sq_dist"),
        )

    spark = points.sparkSession
    schema = "window_start date, cluster_no int, points bigint, mean_sq_dist double"
    store = Store(
        Folder(spark, output), {"windows": TableSpec(schema, get_latest_stats)}
    )
    windows = (
        with_nearest_center(filter_finite_points(points), centers)
        .groupBy(F.window("occurred_at", f"{window_days} days", "1 day"), "cluster_no")
        .agg(F.count("sq_dist").alias("points"), F.avg("sq_dist").alias("mean_sq_dist"))
        .filter("points > 0")
        .selectExpr(
            "date(window.start) AS window_start", "cluster_no", "points", "mean_sq_dist"
        )
    )
    windows = bind_to_session(
        clone_session(spark, {"spark.sql.shuffle.partitions": WINDOW_STATE_PARTITIONS}),
        windows,
    )
    writer = build_store_writer(
        windows, store, lambda batch_df, load: load.write("windows", batch_df)
    )
    run(writer.outputMode("update"), every=every)
    return store.read("windows")


def fit_streaming_kmeans(
    points: DataFrame,
    initial_centers: Centers,
    output: Location,
    every: str | None = None,
    open_quarters: int = 3,
) -> DataFrame:
    """Update each center to the running mean of its assigned points, one calendar quarter at a time.

    Micro-batches only stage their points, so batch boundaries and order do not affect the result.
    While the stream runs, a quarter is applied once it is older than the latest ``open_quarters``;
    the rest are applied when the stream ends. Updates are idempotent: each writes the centers and
    counts once to ``updates/<quarter>``, in a file named after the cumulative point count.

    Late data is not dropped. If a point arrives after its quarter was applied, that quarter and all
    later ones are recomputed, and each gets an additional file.
    """
    output_dir = Folder(points.sparkSession, output)
    table_specs = {
        "points": TableSpec("quarter int, lat double, lon double"),
        "quarters": TableSpec("quarter int, points bigint", make_sum_merge("quarter")),
    }
    store = Store(output_dir, table_specs)

    def stage_batch(batch_df: DataFrame, load: PendingLoad) -> None:
        # Sort by quarter so each update can skip the Parquet pages of other quarters.
        staged = load.write("points", batch_df.sortWithinPartitions("quarter"))
        load.write(
            "quarters", staged.groupBy("quarter").agg(F.count("*").alias("points"))
        )

    def apply_quarters(num_open: int) -> dict:
        model = {
            "cluster_no": initial_centers.numbers,
            "centers": initial_centers.positions.tolist(),
            "points": [0] * len(initial_centers.numbers),
        }
        quarters = sorted(collect_small(store.read("quarters")))
        staged = store.read("points")
        running_total = 0
        for quarter, count in quarters:
            if (
                not initial_centers.numbers
                or quarter + num_open > quarters[-1]["quarter"]
            ):
                break
            running_total += count
            update_dir = output_dir / "updates" / f"{quarter // 4}Q{quarter % 4 + 1}"
            filename = f"{running_total:015d}.json"
            if not (update_dir / filename).exists():
                update_dir.write_note(
                    filename,
                    _update_model(model, staged.filter(F.col("quarter") == quarter)),
                )
            model = update_dir.read_note(filename)
        return model

    valid_points = filter_finite_points(points).filter("occurred_at IS NOT NULL")
    stream = valid_points.selectExpr(
        "4 * year(occurred_at) + quarter(occurred_at) - 1 AS quarter", *POSITION
    )
    run(
        build_store_writer(
            stream,
            store,
            stage_batch,
            then=partial(apply_quarters, open_quarters) if every else None,
        ),
        every=every,
    )
    final_model = apply_quarters(num_open=0)
    clusters = [
        (cluster_no, *center, count)
        for cluster_no, center, count in zip(*final_model.values(), strict=True)
    ]
    return create_small_dataframe(
        output_dir.spark,
        clusters,
        "cluster_no int, lat double, lon double, points bigint",
    )


def _update_model(model: dict, points: DataFrame) -> dict:
    """Assign new points to their nearest centers and return the model with updated centers and counts."""
    centers = np.array(model["centers"])
    counts = list(model["points"])
    by_cluster = with_nearest_center(
        points, Centers(list(range(len(counts))), centers)
    ).groupBy("cluster_no")
    for index, count, *mean in collect_small(
        by_cluster.agg(F.count("*"), *map(F.avg, POSITION))
    ):
        counts[index] += count
        centers[index] += (mean - centers[index]) * (count / counts[index])
    return model | {"centers": centers.tolist(), "points": counts}
