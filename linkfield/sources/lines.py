"""Read raw text input as rows of ``line_id, file_name, line``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkfield.session import MAX_BROADCAST_ROWS
from linkfield.sources.tables import stream_parquet, build_stream_reader
from linkfield.storage.folders import Location, require_complete_input

LINE_SCHEMA = "line_id bigint, file_name string, line string"

FILE_SPLIT_KEY = ["file_path", "file_block_start", "file_block_length"]
# Small inputs are split by the number of cores, which can change between two scans.
SPLITS_CHANGED_ERROR = "text files were split anew while being numbered; set spark.sql.files.minPartitionNum"


def is_table(source: Location) -> bool:
    """Return whether the path ends in ``.parquet``. All other paths are treated as text."""
    return os.fspath(source).rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, source: Location, by_file: bool = False
) -> DataFrame:
    """Read lines from a Parquet table, a text file or a folder of text files.

    With ``by_file``, each text line is identified by its full file path and its line number within
    that file. Both are stable regardless of which other files are read.
    """
    source = require_complete_input(spark, source)
    return (
        spark.read.parquet(source)
        if is_table(source)
        else _number_lines(spark.read.text(source), by_file)
    )


def stream_lines(spark: SparkSession, source: Location) -> DataFrame:
    """Stream lines from a Parquet table or a folder of text files. Text input has no ``line_id``."""
    if is_table(source):
        return stream_parquet(spark, source, LINE_SCHEMA)
    text_stream = build_stream_reader(spark, "line string").text(os.fspath(source))
    return text_stream.select("_metadata.file_name", "line")


def _number_lines(text_df: DataFrame, by_file: bool) -> DataFrame:
    """Assign 1-based line numbers, ordered by file path and position.

    A line's number is its position in its file split plus the line count of all earlier splits. Only
    the per-split summary is sorted, and Catalyst eliminates the join if ``line_id`` is unused.
    """
    lines = text_df.selectExpr(
        "value", *(f"_metadata.{name}" for name in [*FILE_SPLIT_KEY, "file_name"])
    )
    lines = lines.withColumn("position", F.monotonically_increasing_id())
    splits = lines.groupBy(*FILE_SPLIT_KEY).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    split_window = (Window.partitionBy("file_path") if by_file else Window).orderBy(
        *FILE_SPLIT_KEY
    )
    splits = splits.withColumn(
        "so_far", F.expr("sum(last - first + 1)").over(split_window)
    )
    max_splits = len(text_df.inputFiles()) + text_df.rdd.getNumPartitions()
    if max_splits <= MAX_BROADCAST_ROWS.of(text_df.sparkSession):
        splits = F.broadcast(splits)
    line_id = f"if(position BETWEEN first AND last, so_far - (last - position), raise_error('{SPLITS_CHANGED_ERROR}'))"
    file_name = "file_path AS file_name" if by_file else "file_name"
    return lines.join(splits, FILE_SPLIT_KEY, "left").selectExpr(
        f"{line_id} AS line_id", file_name, "value AS line"
    )
