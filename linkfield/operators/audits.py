"""Data quality reports for raw input files, to be reviewed before the data is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfield.operators.pagerank import merge_inflow
from linkfield.sources.edges import parse_edge_tokens
from linkfield.sources.incidents import parse_locations
from linkfield.sources.rank_state import validate_state_lines, get_latest_state

LOCATION_CLASSES = (
    "no_location",
    "unreadable",
    "placeholder",
    "out_of_range",
    "usable",
)


def edge_file_report(lines: DataFrame) -> DataFrame:
    """Count each file's lines, edges and malformed tokens by error type, and flag whether it is clean."""
    tokens_by_file = parse_edge_tokens(lines, keep_blank_lines=True).groupBy(
        "file_name"
    )
    counts = tokens_by_file.agg(
        F.expr("count_if(coalesce(token_no, 1) = 1) AS lines"),
        F.expr("count_if(token IS NULL) AS blank_lines"),
        F.expr("count(token) - count(problem) AS edges"),
        F.expr("count_if(problem = 'wrong_arity') AS wrong_arity"),
        F.expr("count_if(problem = 'bad_ids') AS bad_ids"),
    )
    return counts.withColumn("is_clean", F.expr("wrong_arity + bad_ids = 0"))


def location_report(lines: DataFrame) -> DataFrame:
    """Count each export file's lines with a usable location, and the rest by rejection reason."""
    verdict_expr = """
        CASE
            WHEN problem IS NOT NULL THEN problem
            WHEN lat = 0 AND lon = 0 THEN 'placeholder'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
            ELSE 'usable'
        END AS verdict
    """
    count_exprs = [
        F.expr(f"count_if(verdict = '{name}') AS {name}") for name in LOCATION_CLASSES
    ]
    classified = parse_locations(lines).selectExpr("file_name", verdict_expr)
    return classified.groupBy("file_name").agg(
        F.expr("count(*) AS lines"), *count_exprs
    )


def state_report(lines: DataFrame) -> DataFrame:
    """Summarize a saved PageRank state in one row: dropped lines, broken links, total rank and dangling mass."""
    validated = validate_state_lines(lines)
    line_counts = validated.selectExpr(
        "count_if(NOT is_valid) AS invalid", "count_if(is_valid) AS valid"
    )
    targets = merge_inflow(get_latest_state(validated))
    return targets.unionByName(line_counts, allowMissingColumns=True).selectExpr(
        "sum(invalid) AS rejected",
        "sum(valid) - count(pagerank) AS superseded",
        "count(pagerank) AS nodes",
        "coalesce(sum(if(node IS NULL, links, 0)), 0) AS chain_ends",
        "sum(if(node IS NOT NULL AND pagerank IS NULL, links, 0)) AS broken_links",
        "coalesce(sum(pagerank), 0) AS total_rank",
        "coalesce(sum(if(pagerank IS NULL, inflow, 0)), 0) AS dangling_mass",
    )
