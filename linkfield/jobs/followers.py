"""Jobs that filter a raw edge list, count followers and rank accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.operators.degrees import follower_counts, follower_order
from linkfield.sources.edges import (
    parse_followee_lines,
    read_edges,
    parse_followee_tokens,
    filter_by_max_id,
)
from linkfield.sources.lines import read_lines
from linkfield.sources.tables import SCHEMAS
from linkfield.storage.folders import Folder, Location, init_job_folder
from linkfield.storage.scratch import save
from linkfield.storage.sinks import (
    read_delimited,
    write_delimited,
    write_table,
    write_tuples,
)


def filter_edges(
    spark: SparkSession, source: Location, output: Location, max_id: int = 1000
) -> DataFrame:
    """Write the edges whose ids are both at most ``max_id`` as src,dst lines."""
    output_dir = Folder(spark, output)
    write_delimited(filter_by_max_id(read_edges(spark, source), max_id), output_dir)
    return read_delimited(output_dir, SCHEMAS["follow_edges"])


def rank_followers(
    spark: SparkSession, source: Location, output: Location, textual: bool = False
) -> DataFrame:
    """Count followers per account and write all accounts sorted by that count.

    Writes account,followers lines to ``counts``, which is reused on restart, and globally sorted
    "account followers" lines to ``ranking``. With ``textual``, the counts are sorted
    lexicographically and the ranking is written to ``text_ranking`` instead.
    """
    job_dir = init_job_folder(spark, output, source=source)
    counts_dir = job_dir / "counts"
    ranking_dir = job_dir / ("text_ranking" if textual else "ranking")
    if not counts_dir.is_finished():
        write_delimited(follower_counts(read_edges(spark, source)), counts_dir)
    counts = read_delimited(counts_dir, "account_id bigint, followers bigint")
    ranking = counts.orderBy(*follower_order(textual))
    if not ranking_dir.is_finished():
        write_delimited(ranking, ranking_dir, separator=" ")
    return ranking


def count_by_line(spark: SparkSession, source: Location, output: Location) -> DataFrame:
    """Count followers with one record per line, and write them as (account,followers) lines.

    Accounts are compared as strings. Malformed lines are grouped under a null key, written as None.
    """
    counts = save(
        _count_accounts(parse_followee_lines(read_lines(spark, source)))
    ).table
    write_tuples(counts, Folder(spark, output))
    return counts


def count_by_token(
    spark: SparkSession, source: Location, output: Location, strict: bool = False
) -> DataFrame:
    """Count followers from space-separated records, ignoring fields after the second.

    Writes the result to the ``counts`` table and single-field records to ``short_tokens``.
    With ``strict``, any single-field record fails the job and leaves no output.
    """
    tokens = parse_followee_tokens(read_lines(spark, source), strict)
    output_dir = Folder(spark, output)
    counts = _count_accounts(tokens.filter("account IS NOT NULL"))
    with output_dir.publishing() as staging_dir:
        write_table(
            tokens.filter("account IS NULL").drop("account"),
            staging_dir / "short_tokens",
        )
        write_table(counts, staging_dir / "counts")
    return spark.read.schema(counts.schema).parquet((output_dir / "counts").path)


def _count_accounts(records: DataFrame) -> DataFrame:
    return records.groupBy("account").agg(F.count("*").alias("followers"))
