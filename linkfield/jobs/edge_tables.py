"""Jobs that build and incrementally update edge tables and their follower counts."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.operators.degrees import (
    group_by_pair,
    degrees,
    count_edge_copies,
    follower_counts,
    merge_frequent_edges,
)
from linkfield.operators.numbering import with_row_number
from linkfield.operators.paths import split_copies_into_chunks
from linkfield.operators.skew import (
    LookupTable,
    estimate_aggregation_partitions,
    tune_scan_partitions,
    salted_join,
    tune_shuffle_partitions,
)
from linkfield.sources.changes import (
    get_valid_changes,
    get_latest_changes,
    get_rejected_changes,
)
from linkfield.sources.edges import HAS_BOTH_ENDPOINTS, parse_edge_tokens, read_edges
from linkfield.sources.lines import is_table, read_lines
from linkfield.sources.tables import SCHEMAS
from linkfield.storage.folders import Folder, Location, require_complete_input
from linkfield.storage.scratch import measured, temporary_tables
from linkfield.storage.sinks import read_delimited, write_delimited
from linkfield.storage.store import (
    Store,
    TableSpec,
    make_sum_merge,
    split_into_loads,
    without_repeats,
)

log = logging.getLogger(__name__)

LINEAGE_SCHEMA = "line_id bigint, token_no int, file_name string"
LOADED_TABLES = {
    "files": TableSpec("file_name string, last_line bigint"),
    "edges": TableSpec(f"{LINEAGE_SCHEMA}, src bigint, dst bigint"),
    "rejected": TableSpec(f"{LINEAGE_SCHEMA}, token string, problem string"),
}

FOLLOW_TABLES = {
    "pairs": TableSpec(
        "src bigint, dst bigint, changed_at timestamp_ntz, change_id bigint, "
        "is_following boolean, was_crawled boolean",
        lambda pairs: get_latest_changes(pairs, was_crawled=F.max("was_crawled")),
        buckets=("src", "dst"),
    ),
    "rejected": TableSpec(
        f"{SCHEMAS['follow_changes']}, problem string", without_repeats
    ),
    "counts": TableSpec(
        "account_id bigint, followers_before bigint, gained bigint, lost bigint",
        make_sum_merge("account_id"),
        buckets=("account_id",),
    ),
}

RENUMBERED_TABLES = {
    "dictionary": TableSpec("account_id bigint, account_no bigint, degree bigint"),
    "edges": TableSpec(SCHEMAS["follow_edges"]),
}


@temporary_tables()
def load_edge_files(
    spark: SparkSession, source: Location, table: Location
) -> DataFrame:
    """Incrementally load new files into a typed edge table, quarantining malformed tokens.

    Each edge records its source file, line and position. File names are committed together with
    their rows, so each file is loaded exactly once across failures and reruns. Text files are
    identified by full path, and their line ids continue from the highest stored id. A source table
    supplies its own file names and line ids, and is rejected if new files reuse those of stored edges.
    """
    store = Store(Folder(spark, table), LOADED_TABLES)
    lines = read_lines(spark, source, by_file=True)
    loaded_files = store.read("files")
    files = lines.groupBy("file_name").agg(
        F.min("line_id").alias("first"), F.max("line_id").alias("last")
    )
    line_offset = F.lit(0)
    if not is_table(source):
        max_line_id = loaded_files.selectExpr("nvl(max(last_line), 0)").first()[0]
        line_offset = max_line_id + F.expr("sum(last) OVER (ORDER BY file_name) - last")
    files = files.join(loaded_files, "file_name", "left_anti").withColumn(
        "shift", line_offset
    )
    files = LookupTable(files, "file_name", lowest=F.expr("min(first + shift)"))
    lines = files.attach(lines, "file_name", shift="shift").withColumn(
        "line_id", F.expr("line_id + shift")
    )
    if store.holds("edges"):
        existing_edges = store.read("edges").filter(
            F.col("line_id") >= files.totals["lowest"]
        )
        if conflict := existing_edges.join(lines, "line_id", "left_semi").first():
            raise ValueError(
                f"line {conflict['line_id']} of {source} is in the table already, from {conflict['file_name']}"
            )
    tokens = parse_edge_tokens(lines)
    lineage_cols = ("line_id", "token_no", "file_name")
    with store.loading() as load:
        load.write_all(
            edges=tokens.filter(HAS_BOTH_ENDPOINTS).select(*lineage_cols, "src", "dst"),
            rejected=tokens.filter(f"NOT ({HAS_BOTH_ENDPOINTS})").select(
                *lineage_cols, "token", "problem"
            ),
            files=files.table.selectExpr("file_name", "last + shift AS last_line"),
        )
    return store.read("edges")


def renumber_accounts(
    spark: SparkSession, source: Location, output: Location
) -> DataFrame:
    """Assign sequential account ids from 1 by descending degree, and publish the remapped graph.

    Each run adds a snapshot with the id mapping in ``dictionary`` and the ``edges`` as src,dst
    lines, including duplicates. Readers see the previous snapshot until both are complete.
    Returns the published graph, joined back to its original ids.
    """
    edges = read_edges(spark, source)
    accounts = degrees(edges).selectExpr(
        "account_id", "in_degree + out_degree AS degree"
    )
    with temporary_tables(), Store(
        Folder(spark, output), RENUMBERED_TABLES
    ).replacing() as snapshot:
        id_mapping = LookupTable(
            with_row_number(accounts, "account_no", [F.desc("degree"), "account_id"]),
            "account_id",
            "degree",
        )
        snapshot.write("dictionary", id_mapping.table)
        renumbered = _map_edge_ids(edges, id_mapping, "account_no").select(
            "src_account_no", "dst_account_no"
        )
        write_delimited(renumbered, snapshot.draft / "edges")
    return read_renumbered(spark, output)


def read_renumbered(spark: SparkSession, location: Location) -> DataFrame:
    """Read the latest complete renumbered graph as ``src_no, dst_no`` and the original ``src, dst``."""
    store = Store(Folder(spark, location), RENUMBERED_TABLES)
    snapshot = store.folder / f"snapshot-{store.last_load():08d}"
    id_mapping = LookupTable(
        spark.read.parquet((snapshot / "dictionary").path), "account_no", "degree"
    )
    edges = _map_edge_ids(
        read_delimited(snapshot / "edges", SCHEMAS["follow_edges"]),
        id_mapping,
        "account_id",
    )
    return edges.select("src", "dst", "src_account_id", "dst_account_id").toDF(
        "src_no", "dst_no", "src", "dst"
    )


def _map_edge_ids(
    edges: DataFrame, id_mapping: LookupTable, value_col: str
) -> DataFrame:
    """Map both endpoints of every edge, pre-aggregating frequent edges into a few rows for the joins.

    The mapping grows with the graph and is never broadcast. Edges are shuffled once per endpoint.
    """
    chunks = split_copies_into_chunks(merge_frequent_edges(edges)[0])
    for endpoint in ("src", "dst"):
        lookup = id_mapping.table.selectExpr(
            f"{id_mapping.key} AS {endpoint}", f"{value_col} AS {endpoint}_{value_col}"
        )
        chunks = salted_join(
            chunks, lookup, [endpoint], id_mapping.hot, right_rows=id_mapping.rows
        )
    return chunks.withColumn("copies", F.expr("explode(array_repeat(1, copies))"))


def compact_edges(spark: SparkSession, source: Location, output: Location) -> DataFrame:
    """Write deduplicated edges with their occurrence counts, dropping null endpoints and self-follows.

    The dropped row counts are logged and written to ``_report.json``.
    """
    raw_edges = spark.read.schema(SCHEMAS["follow_edges"]).parquet(
        require_complete_input(spark, source)
    )
    drop_count_exprs = {
        "null_rows": f"if({HAS_BOTH_ENDPOINTS}, 0, copies)",
        "self_follows": "if(src = dst, copies, 0)",
        "repeats": "if(src != dst, copies - 1, 0)",
    }
    metrics = {
        name: F.expr(f"coalesce(sum({expr}), 0)")
        for name, expr in drop_count_exprs.items()
    }
    pairs, observation = measured(count_edge_copies(raw_edges), **metrics)
    with Folder(spark, output).publishing() as staging_dir:
        pairs.filter("src != dst").write.parquet(staging_dir.path)
        report = {name: observation.get[name] for name in drop_count_exprs}
        staging_dir.write_note("_report.json", report)
    log.info("left out of %s: %s", output, report)
    return spark.read.schema(pairs.schema).parquet(os.fspath(output))


class FollowTable:
    """A persistent edge table, initialized from a graph crawl and updated from a change log.

    The latest change is kept for each pair, with unfollows retained as tombstones, so a
    late-arriving older change cannot overwrite it. Pairs and counts are bucketed to avoid
    shuffling them on loads and reads. Compaction merges the accumulated changes.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self.store = Store(Folder(spark, location), FOLLOW_TABLES)

    def create(self, edges: DataFrame, keep_counts: bool = False) -> None:
        """Create the table from a crawl, unless it exists. With ``keep_counts``, loads maintain counts."""
        if self.store.last_load() >= 0:
            return
        with self.store.loading() as load:
            # A null timestamp makes a crawled pair sort as older than any change.
            null_change_cols = (
                "CAST(NULL AS timestamp_ntz) AS changed_at",
                "bigint(NULL) AS change_id",
            )
            pairs = group_by_pair(edges, src="src", dst="dst").count().drop("count")
            pairs = pairs.selectExpr(
                "*", *null_change_cols, "true AS is_following", "true AS was_crawled"
            )
            num_edges = edges.count()
            num_buckets = estimate_aggregation_partitions(edges.sparkSession, num_edges)
            crawl = load.write("pairs", pairs, min_buckets=num_buckets)
            if keep_counts:
                counts = follower_counts(tune_scan_partitions(crawl, num_edges))
                counts = counts.selectExpr(
                    "account_id",
                    "followers AS followers_before",
                    "0L AS gained",
                    "0L AS lost",
                )
                load.write("counts", counts, min_buckets=num_buckets)

    def merge(self, batch: DataFrame) -> None:
        """Apply a batch of change log rows. This operation is idempotent."""
        num_rows = batch.count()
        batch = tune_shuffle_partitions(batch, num_rows)
        with self.store.loading() as load:
            latest_changes, _ = load.write_all(
                pairs=get_latest_changes(get_valid_changes(batch)).withColumn(
                    "was_crawled", F.lit(False)
                ),
                rejected=get_rejected_changes(batch).distinct(),
            )
            if self.store.holds("counts"):
                load.write(
                    "counts",
                    tune_shuffle_partitions(
                        self._count_corrections(latest_changes), num_rows
                    ),
                )

    def edges(self) -> DataFrame:
        """Return the active edges, each with its latest ``change_id``, if any."""
        return (
            self.store.read("pairs")
            .filter("is_following")
            .select("src", "dst", "change_id")
        )

    def counts(self) -> DataFrame:
        """Return each account's follower count at crawl time, gains and losses since, and current count."""
        counts = self.store.read("counts").filter("followers_before + gained > 0")
        return counts.withColumn(
            "followers_after", F.expr("followers_before + gained - lost")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected change log rows, with the reason in ``problem``."""
        return self.store.read("rejected")

    def _count_corrections(self, latest_changes: DataFrame) -> DataFrame:
        """Compute follower count deltas for the pairs in a batch: merged state minus previous state."""
        existing_pairs = self.store.read("pairs").join(
            latest_changes, ["src", "dst"], "left_semi"
        )
        merged_pairs = FOLLOW_TABLES["pairs"].merge(
            existing_pairs.unionByName(latest_changes)
        )
        return (
            merged_pairs.withColumn("sign", F.lit(1))
            .unionByName(existing_pairs.withColumn("sign", F.lit(-1)))
            .groupBy(F.col("dst").alias("account_id"))
            .agg(
                F.expr("0L AS followers_before"),
                F.expr("sum(if(is_following AND NOT was_crawled, sign, 0)) AS gained"),
                F.expr("sum(if(NOT is_following AND was_crawled, sign, 0)) AS lost"),
            )
            .filter("gained != 0 OR lost != 0")
        )


def merge_changes(
    spark: SparkSession,
    crawl: Location,
    changes: Location,
    table: Location,
    loads: int = 1,
    keep_counts: bool = False,
) -> DataFrame:
    """Merge a log of follows and unfollows into an edge table, creating it from a crawl if needed.

    Returns the active edges or, with ``keep_counts``, the maintained follower counts.
    """
    follow_table = FollowTable(spark, table)
    follow_table.create(read_edges(spark, crawl), keep_counts)
    if keep_counts and not follow_table.store.holds("counts"):
        raise ValueError(f"{table} was created without follower counts")
    change_log = spark.read.schema(SCHEMAS["follow_changes"]).parquet(
        os.fspath(changes)
    )
    for batch in split_into_loads(change_log, "change_id", loads):
        follow_table.merge(batch)
    return follow_table.counts() if keep_counts else follow_table.edges()
