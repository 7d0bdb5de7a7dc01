"""PageRank state as text: one ``node-V:next,R:rank`` line per node; next is 0 for no successor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.frames import with_columns_evaluated_once
from linkfield.functions import text
from linkfield.functions.geometry import all_finite
from linkfield.storage.folders import Folder
from linkfield.storage.sinks import write_lines

# State line format. Small ranks use scientific notation, so a line cannot be split on minus signs.
RANK_PATTERN = r"[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
STATE_LINE_PATTERN = f"{text.IDENTIFIER}-V:{text.IDENTIFIER},R:{RANK_PATTERN}"
NODE_EXPR = "substring_index(state, '-V:', 1)"
NEXT_NODE_EXPR = "substring_index(substring_index(state, ',R:', 1), '-V:', -1)"
RANK_EXPR = "substring_index(state, ',R:', -1)"


def validate_state_lines(lines: DataFrame) -> DataFrame:
    """Flag untrusted lines with ``is_valid`` and parse ``node, next_node, pagerank`` from valid ones."""
    parsed = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, state=F.trim("line", F.lit(" \t"))),
        node=F.expr(f"try_cast({NODE_EXPR} AS bigint)"),
        next_node=F.expr(f"nullif(try_cast({NEXT_NODE_EXPR} AS bigint), 0)"),
        pagerank=F.expr(f"try_cast({RANK_EXPR} AS double)"),
    )
    is_well_formed = text.matches(F.col("state"), STATE_LINE_PATTERN)
    is_valid = is_well_formed & (F.col("node") != 0) & all_finite("pagerank")
    return parsed.withColumn("is_valid", is_valid).drop("state")


def get_latest_state(validated_lines: DataFrame) -> DataFrame:
    """Return each node's latest valid state by ``line_id``, with its valid line count as ``lines``."""
    return (
        validated_lines.filter("is_valid")
        .groupBy("node")
        .agg(
            F.max_by("next_node", "line_id").alias("next_node"),
            F.max_by("pagerank", "line_id").alias("pagerank"),
            F.count("*").alias("lines"),
        )
    )


def write_state(state: DataFrame, folder: Folder) -> None:
    """Write the state losslessly. Successor node 0 is encoded as ``00``, since ``0`` means null."""
    successor_expr = (
        "CASE WHEN next_node = 0 THEN '00' ELSE string(coalesce(next_node, 0)) END"
    )
    write_lines(
        state, F.expr(f"concat(node, '-V:', {successor_expr}, ',R:', pagerank)"), folder
    )


def read_state(folder: Folder) -> DataFrame:
    """Read the state written by ``write_state``."""
    lines = folder.spark.read.text(folder.path).toDF("state")
    return lines.selectExpr(
        f"bigint({NODE_EXPR}) AS node",
        f"bigint(nullif({NEXT_NODE_EXPR}, '0')) AS next_node",
        f"double({RANK_EXPR}) AS pagerank",
    )
