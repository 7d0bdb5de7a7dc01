"""Streaming jobs match the batch result regardless of row order, micro-batch boundaries and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkfield.jobs import streams
from linkfield.plans import streams_sql
from linkfield.session import MAX_BATCH_BYTES, configured
from linkfield.storage.folders import Folder
from linkfield.storage.store import Store
from tests.sql_support import assert_same_table, run_sql
from tests.tables import (
    generate_edge_case_tables,
    collect_sorted_rows,
    write_parquet,
    write_text,
)

# Maps each job to (streaming source table, static lookup table, reference SQL).
STREAMS = {
    streams.count_followers: ("edge_lines", None, streams_sql.STREAM_FOLLOWER_COUNT),
    streams.count_daily_activity: (
        "follow_changes",
        None,
        streams_sql.STREAM_DAILY_FOLLOW_ACTIVITY,
    ),
    streams.track_edges: ("follow_changes", None, streams_sql.STREAM_EDGE_STATE),
    streams.report_closures: (
        "follow_changes",
        "follow_edges",
        streams_sql.STREAM_TRIANGLE_CLOSURES,
    ),
    streams.assign_reports: (
        "incident_lines",
        "start_centers",
        streams_sql.STREAM_INCIDENT_ASSIGNMENT,
    ),
    streams.watch_clusters: (
        "incident_points",
        "start_centers",
        streams_sql.STREAM_CLUSTER_WEEKLY_COUNTS,
    ),
    streams.learn_centers: (
        "incident_points",
        "start_centers",
        streams_sql.STREAM_KMEANS,
    ),
}


def delete_last_checkpoint_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after a batch was written."""
    commit_dirs = list(output_dir.glob("_checkpoint/**/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for path in (
            commit_dir / str(last_batch_id),
            *commit_dir.glob(f".{last_batch_id}.*"),
        ):
            path.unlink()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_with_out_of_order_rows_and_replay(
    spark, odd_dir, tmp_path, job
):
    source_table, lookup_table, reference_sql = STREAMS[job]
    rows = generate_edge_case_tables()[source_table]
    random.Random(1).shuffle(rows)
    input_dir = tmp_path / "inbox.parquet"
    output_dir = tmp_path / "out"
    lookup_paths = [f"{odd_dir}/{lookup_table}.parquet"] if lookup_table else []
    for batch_id in range(3):
        write_parquet(
            input_dir / f"{batch_id}.parquet", source_table, rows[batch_id::3]
        )
        result_df = job(spark, input_dir, *lookup_paths, output_dir)
        if batch_id == 1:
            delete_last_checkpoint_commit(output_dir)
    assert_same_table(
        result_df.drop("file_name").toArrow(), run_sql(odd_dir, reference_sql)
    )


def test_streaming_kmeans_fits_each_quarter_once_from_backlog_with_late_data(
    spark, medium_dir, tmp_path
):
    points = pq.read_table(f"{medium_dir}/incident_points.parquet").sort_by("point_id")
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    batch_size = len(points) // 3 + 1
    input_dir.mkdir()
    for batch_id in range(3):
        pq.write_table(
            points.slice(batch_id * batch_size, batch_size),
            input_dir / f"{batch_id}.parquet",
        )
    with configured(spark, {MAX_BATCH_BYTES.key: 1}):
        streams.learn_centers(
            spark, input_dir, f"{medium_dir}/start_centers.parquet", output_dir
        )
        delete_last_checkpoint_commit(output_dir)
        max(output_dir.glob("updates/*/*.json")).unlink()
        result_df = streams.learn_centers(
            spark, input_dir, f"{medium_dir}/start_centers.parquet", output_dir
        )
    assert (
        len(list(output_dir.glob("load-*"))),
        len(list(output_dir.glob("updates/*/*.json"))),
    ) == (3, 8)
    assert_same_table(
        result_df.toArrow(), run_sql(medium_dir, streams_sql.STREAM_KMEANS)
    )


def test_follower_counts_update_after_each_text_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "counts"
    assert (
        collect_sorted_rows(
            streams.count_followers(spark, write_text(input_dir), output_dir)
        )
        == []
    )
    assert collect_sorted_rows(
        streams.count_followers(spark, write_text(input_dir, a="1,2 3,2\n"), output_dir)
    ) == [(2, 2)]
    write_text(input_dir, b="1,2\n2,1\n")
    assert collect_sorted_rows(
        streams.count_followers(spark, input_dir, output_dir)
    ) == [(1, 1), (2, 3)]


def test_long_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "counts"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.count_followers,
            spark,
            write_text(input_dir),
            output_dir,
            "100 milliseconds",
        )
        try:
            for batch_id in range(2):
                write_text(tmp_path, delivery="1,2\n")
                (tmp_path / "delivery.txt").rename(input_dir / f"{batch_id}.txt")
                deadline = time.monotonic() + 60
                while (
                    not (output_dir / f"load-{batch_id:08d}").exists()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.1)
                spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result()) == [(2, 2)]


def test_raises_when_table_is_ahead_of_checkpoint(spark, tmp_path):
    with Store(Folder(spark, tmp_path / "counts"), {}).loading(3):
        pass
    with pytest.raises(Exception, match="ahead of its checkpoint"):
        streams.count_followers(
            spark, write_text(tmp_path / "inbox", a="1,2\n"), tmp_path / "counts"
        )
