"""Jobs that count the directed triangles of a raw edge list."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.frames import create_small_dataframe
from linkfield.operators.paths import distinct_two_paths, two_hop_paths
from linkfield.operators.triangle_rules import (
    compute_totals_by_max_id,
    count_closed_walks_by_join,
)
from linkfield.operators.triangles import closed_paths, count_votes
from linkfield.sources.edges import (
    HAS_BOTH_ENDPOINTS,
    drop_incomplete_edges,
    parse_edge_lines,
    read_edges,
    filter_by_max_id,
)
from linkfield.sources.lines import read_lines
from linkfield.sources.tables import SCHEMAS
from linkfield.storage.folders import Folder, Location, init_job_folder
from linkfield.storage.scratch import measured, save, temporary_tables
from linkfield.storage.sinks import read_delimited, write_delimited, write_table

log = logging.getLogger(__name__)

PATH_SCHEMA = "x bigint, y bigint, z bigint"
LINE_COUNT_NOTE = "_lines.json"


def count_in_stages(
    spark: SparkSession, source: Location, output: Location, max_id: int | None = None
) -> DataFrame:
    """Count triangles in three materialized stages: distinct edges, two-hop paths and closed paths.

    Each stage writes comma-separated lines to its own directory, which the next stage reads.
    Completed stages are skipped on restart.
    """
    job_dir = init_job_folder(spark, output, source=source, max_id=max_id)
    num_edges = _materialize_stage(
        job_dir / "edges",
        lambda: filter_by_max_id(read_edges(spark, source), max_id).distinct(),
    )
    num_paths = _materialize_stage(
        job_dir / "paths",
        lambda: distinct_two_paths(
            read_delimited(job_dir / "edges", SCHEMAS["follow_edges"])
        ),
    )
    num_closed_paths = _materialize_stage(
        job_dir / "closed_paths",
        lambda: closed_paths(read_delimited(job_dir / "paths", PATH_SCHEMA)),
    )
    schema = "edges bigint, paths bigint, closed_paths bigint, triangles bigint"
    return create_small_dataframe(
        spark, [(num_edges, num_paths, num_closed_paths, num_closed_paths // 3)], schema
    )


def list_by_votes(
    spark: SparkSession,
    source: Location,
    output: Location,
    max_id: int | None = None,
    returning: bool = False,
) -> DataFrame:
    """List the triples with exactly three votes from two-hop paths, without deduplicating edges.

    Writes comma-separated lines to ``edges``, ``paths`` and ``triples``, and logs the number of
    triples as the triangle count. The ``verdicts`` table also includes the rule's false negatives
    and flags its false positives. With ``returning``, paths that end at their start node are
    written to ``returning_paths``; they do not vote. Completed stages are skipped on restart.
    """
    job_dir = init_job_folder(spark, output, source=source, max_id=max_id)
    _materialize_stage(
        job_dir / "edges", lambda: filter_by_max_id(read_edges(spark, source), max_id)
    )
    edges = read_delimited(job_dir / "edges", SCHEMAS["follow_edges"])
    _materialize_stage(job_dir / "paths", lambda: two_hop_paths(edges))
    if returning:
        _materialize_stage(
            job_dir / "returning_paths",
            lambda: two_hop_paths(edges, returning=True).filter("x = z"),
        )
    if not (job_dir / "verdicts").is_finished():
        write_table(
            count_votes(read_delimited(job_dir / "paths", PATH_SCHEMA)),
            job_dir / "verdicts",
        )
    verdicts = spark.read.parquet((job_dir / "verdicts").path)
    log.info(
        "triangles: %d",
        _materialize_stage(
            job_dir / "triples",
            lambda: verdicts.filter("votes = 3").select("x", "y", "z"),
        ),
    )
    return verdicts


@temporary_tables()
def count_walks(
    spark: SparkSession,
    source: Location,
    output: Location,
    max_id: int | None = None,
    strict: bool = False,
    method: Literal["intersect", "shuffle", "replicate"] = "intersect",
) -> DataFrame:
    """Count triangles as closed walks of length three, reading one edge per line and keeping duplicates.

    The single-row result also reports ``skipped_lines``; with ``strict``, a malformed line fails
    the job. Every ``method`` gives the same count: adjacency list intersection, shuffle joins, or
    replicated joins with a copy of the edges in every task.
    """
    records = parse_edge_lines(read_lines(spark, source), strict).select("src", "dst")
    records = save(records, skipped=F.expr(f"count_if(NOT ({HAS_BOTH_ENDPOINTS}))"))
    edges = filter_by_max_id(drop_incomplete_edges(records.table), max_id)
    if method == "intersect":
        totals = compute_totals_by_max_id(edges)
    else:
        totals = count_closed_walks_by_join(edges, replicate=method == "replicate")
    report = totals.selectExpr(
        "edges",
        "walks_hits AS closed_walks",
        "walks_hits div 3 AS triangles",
        f"{records.totals['skipped']}L AS skipped_lines",
    )
    return write_table(report, Folder(spark, output))


@temporary_tables()
def count_by_probe(
    spark: SparkSession, source: Location, output: Location, max_id: int | None = None
) -> DataFrame:
    """Count triangles as two-hop paths that have a closing edge; duplicate closing edges count once."""
    edges = save(filter_by_max_id(read_edges(spark, source), max_id))
    report = compute_totals_by_max_id(edges.table).selectExpr(
        "edges", "exists_hits AS closed_paths", "exists_hits div 3 AS triangles"
    )
    return write_table(report, Folder(spark, output))


@temporary_tables()
def _materialize_stage(folder: Folder, compute: Callable[[], DataFrame]) -> int:
    """Write a stage's output unless it is already complete, and return its row count."""
    if not folder.is_finished():
        df, observation = measured(compute())
        with folder.publishing() as staging_dir:
            write_delimited(df, staging_dir)
            staging_dir.write_note(LINE_COUNT_NOTE, observation.get["rows"])
    return folder.read_note(LINE_COUNT_NOTE)
