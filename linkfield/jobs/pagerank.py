"""Jobs that compute, resume and refresh PageRank."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.operators.pagerank import pagerank, pagerank_run, successor_round
from linkfield.operators.skew import tune_shuffle_partitions
from linkfield.sources.chains import (
    build_chain_edges,
    build_chain_nodes,
    read_chain_heads,
    generate_chain_heads,
)
from linkfield.sources.edges import read_edges
from linkfield.sources.lines import read_lines
from linkfield.sources.rank_state import (
    validate_state_lines,
    get_latest_state,
    read_state,
    write_state,
)
from linkfield.storage.folders import (
    Folder,
    Location,
    init_job_folder,
    require_complete_input,
)
from linkfield.storage.scratch import temporary_tables
from linkfield.storage.sinks import write_delimited, write_table, write_tuples
from linkfield.storage.store import Store, TableSpec

RANK_SCHEMA = "account_id bigint, pagerank double"
# Approximate size of a state line, used to estimate the node count from a checkpoint's size.
STATE_LINE_BYTES = 32


def rank_chains(
    spark: SparkSession,
    output: Location,
    length: int,
    rounds: int = 2,
    heads: Location | None = None,
) -> DataFrame:
    """Expand chain heads into a chain graph and run PageRank, checkpointing every iteration.

    If ``heads`` is omitted, the job generates heads for ``length`` chains. The initial state is
    written to ``round-0000``, and a restart resumes after the last completed iteration.
    """
    job_dir = init_job_folder(spark, output, heads=heads, length=length)
    if heads is None:
        heads = (job_dir / "heads").path
        if not (job_dir / "heads").is_finished():
            write_delimited(generate_chain_heads(spark, length), job_dir / "heads")
    if not _round_folder(job_dir, 0).is_finished():
        chain_heads = read_chain_heads(spark, heads)
        nodes = build_chain_nodes(
            tune_shuffle_partitions(
                chain_heads, chain_heads.count() * length
            ).repartition("head"),
            length,
        )
        initial_rank = 1 / nodes.agg(F.count("*")).scalar()
        write_state(
            nodes.withColumn("pagerank", initial_rank), _round_folder(job_dir, 0)
        )
    return _resume_rounds(job_dir, rounds)


def resume(
    spark: SparkSession, source: Location, output: Location, rounds: int = 2
) -> DataFrame:
    """Validate a saved text state and resume PageRank from it, checkpointing every iteration.

    Writes invalid lines to the ``rejected`` table and the valid state to ``round-0000``. A restart
    resumes after the last completed iteration. As in the input, ``next_node`` 0 means no successor.
    """
    job_dir = init_job_folder(spark, output, source=source)
    if not _round_folder(job_dir, 0).is_finished():
        lines = read_lines(spark, source)
        validated_lines = validate_state_lines(lines)
        if not (job_dir / "rejected").is_finished():
            write_table(
                validated_lines.filter("NOT is_valid").select(lines.columns),
                job_dir / "rejected",
            )
        write_state(get_latest_state(validated_lines), _round_folder(job_dir, 0))
    return _resume_rounds(job_dir, rounds).fillna(0, ["next_node"])


def rank_graph(
    spark: SparkSession, source: Location, output: Location, rounds: int = 1
) -> DataFrame:
    """Run PageRank for ``rounds`` iterations and write (account,rank) lines."""
    return _compute_and_write_ranks(read_edges(spark, source), output, rounds)


def rank_square(
    spark: SparkSession, output: Location, k: int, rounds: int = 1
) -> DataFrame:
    """Run PageRank on k chains of k nodes for ``rounds`` iterations and write (account,rank) lines."""
    return _compute_and_write_ranks(
        build_chain_edges(generate_chain_heads(spark, k), k), output, rounds
    )


@temporary_tables()
def rank_until_converged(
    spark: SparkSession,
    source: Location,
    output: Location,
    tolerance: float = 0.0001,
    save_every: int = 10,
) -> DataFrame:
    """Run PageRank until the total rank change in an iteration is at most ``tolerance``.

    Writes the result to the ``ranks`` table. Ranks are checkpointed every ``save_every``
    iterations, and a restart resumes from the latest checkpoint.
    """
    if not tolerance > 0:
        raise ValueError("the tolerance must be positive")
    job_dir = init_job_folder(spark, output, source=source, tolerance=tolerance)
    if (job_dir / "ranks").is_finished():
        return spark.read.parquet((job_dir / "ranks").path)
    checkpoints = sorted(
        int(name.removeprefix("round-"))
        for name in job_dir.names()
        if name.startswith("round-")
    )
    last_checkpoint = next(
        (i for i in reversed(checkpoints) if _round_folder(job_dir, i).is_finished()), 0
    )
    initial_ranks = (
        spark.read.schema(RANK_SCHEMA).parquet(
            _round_folder(job_dir, last_checkpoint).path
        )
        if last_checkpoint
        else None
    )
    with pagerank_run(read_edges(spark, source), initial_ranks, explained=False) as run:
        for iteration in count(last_checkpoint + 1):
            if run.advance().total_change <= tolerance:
                break
            if iteration % save_every == 0:
                write_table(
                    run.ranks.select("account_id", "pagerank"),
                    _round_folder(job_dir, iteration),
                )
    return write_table(
        run.ranks.selectExpr("account_id", "pagerank", f"{iteration} AS rounds"),
        job_dir / "ranks",
    )


class RankTable:
    """A persistent table of PageRank scores for a changing graph.

    The location may be new, a directory of ``account_id, pagerank`` Parquet files, or the output of
    ``rank_until_converged``. Existing data is kept; each refresh adds a snapshot, and reads use the latest.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.store = Store(Folder(spark, location), {"ranks": TableSpec(RANK_SCHEMA)})

    def ranks(self) -> DataFrame:
        """Return the current ranks. Raises ``ValueError`` if the location holds other data instead."""
        table_dir = self.store.folder
        data_entries = [
            name
            for name in table_dir.names()
            if not name.startswith(("_", ".", "snapshot-"))
        ]
        if self.store.holds("ranks") or not data_entries:
            return self.store.read("ranks")
        paths = [
            (table_dir / name).path
            for name in (["ranks"] if "ranks" in data_entries else data_entries)
        ]
        if "ranks" in data_entries or all(
            name.endswith(".parquet") for name in data_entries
        ):
            require_complete_input(
                table_dir.spark, paths[0] if "ranks" in data_entries else table_dir.path
            )
            df = table_dir.spark.read.parquet(*paths)
            if {"account_id", "pagerank"} <= set(df.columns):
                return df.selectExpr("bigint(account_id)", "double(pagerank)")
        raise ValueError(f"{table_dir.path} holds no table of account_id and pagerank")

    def replace(self, ranks: DataFrame) -> None:
        with self.store.replacing() as snapshot:
            snapshot.write("ranks", ranks.select("account_id", "pagerank"))

    @temporary_tables()
    def refresh(self, edges: DataFrame, relative_error: float = 0.01) -> None:
        """Recompute PageRank for the current graph, warm-starting from any stored ranks.

        New accounts are added, and accounts no longer in the graph are removed.
        """
        valid_ranks = self.ranks().filter(
            "pagerank > 0 AND pagerank < double('Infinity')"
        )
        initial_ranks = valid_ranks.groupBy("account_id").agg(
            F.max("pagerank").alias("pagerank")
        )
        with pagerank_run(edges, initial_ranks, explained=False) as run:
            run.settle(relative_error)
        self.replace(run.ranks)


def refresh_ranks(
    spark: SparkSession, source: Location, table: Location, relative_error: float = 0.01
) -> DataFrame:
    """Create or refresh a rank table from the current edges.

    The table may be any directory of account_id, pagerank Parquet files, or the output of a
    converged run. The new ranks are written to a numbered snapshot inside it.
    """
    rank_table = RankTable(spark, table)
    rank_table.refresh(read_edges(spark, source), relative_error)
    return rank_table.ranks()


def _compute_and_write_ranks(
    edges: DataFrame, output: Location, rounds: int
) -> DataFrame:
    ranks = pagerank(edges, rounds)
    write_tuples(
        ranks.select("account_id", "pagerank"), Folder(edges.sparkSession, output)
    )
    return ranks.select("account_id", "inflow", "pagerank")


def _resume_rounds(job_dir: Folder, rounds: int) -> DataFrame:
    for iteration in range(1, rounds + 1):
        if not _round_folder(job_dir, iteration).is_finished():
            checkpoint_dir = _round_folder(job_dir, iteration - 1)
            with successor_round(
                tune_shuffle_partitions(
                    read_state(checkpoint_dir), checkpoint_dir.size() / STATE_LINE_BYTES
                )
            ) as state:
                write_state(state, _round_folder(job_dir, iteration))
    return read_state(_round_folder(job_dir, rounds))


def _round_folder(job_dir: Folder, iteration: int) -> Folder:
    return job_dir / f"round-{iteration:04d}"
