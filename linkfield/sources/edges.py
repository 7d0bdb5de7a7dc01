"""Read and parse ``src -> dst`` edges (src follows dst) from raw lines and typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.frames import with_columns_evaluated_once
from linkfield.functions import text
from linkfield.sources.lines import read_lines
from linkfield.storage.folders import Location

HAS_BOTH_ENDPOINTS = "src IS NOT NULL AND dst IS NOT NULL"


def read_edges(spark: SparkSession, source: Location) -> DataFrame:
    """Read edges from a table of ``src, dst`` rows, a table of lines or text files."""
    df = read_lines(spark, source)
    return token_edges(df) if "line" in df.columns else drop_incomplete_edges(df)


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null endpoint, keeping duplicates and self-follows."""
    return edges.filter(HAS_BOTH_ENDPOINTS).select("src", "dst")


def drop_self_follows(edges: DataFrame) -> DataFrame:
    """Drop self-follows and edges with a null endpoint, keeping duplicates."""
    return edges.filter("src != dst").select("src", "dst")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges between two different accounts."""
    return drop_self_follows(edges).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def filter_by_max_id(edges: DataFrame, max_id: int | None) -> DataFrame:
    """Keep edges whose endpoints are both at most ``max_id``, or all edges if it is None."""
    if max_id is None:
        return edges
    return edges.filter((F.col("src") <= max_id) & (F.col("dst") <= max_id))


def parse_edge_tokens(lines: DataFrame, keep_blank_lines: bool = False) -> DataFrame:
    """Explode lines into one row per whitespace-separated ``token``, with its position in ``token_no``.

    Tokens of exactly two 64-bit integers are parsed into ``src`` and ``dst``; others get a ``problem``.
    With ``keep_blank_lines``, a line without tokens yields one row in which these columns are null.
    """
    explode = F.posexplode_outer if keep_blank_lines else F.posexplode
    token = F.col("token")
    tokens = lines.select(
        "*", explode(text.tokens(F.col("line"))).alias("token_no", "token")
    )
    tokens = _with_endpoints(
        tokens.drop("line"), token, text.is_pair(token, text.INTEGER)
    )
    rejection_reason = (
        F.when(F.expr(f"token IS NULL OR ({HAS_BOTH_ENDPOINTS})"), None)
        .when(F.size(text.split_on_commas(token)) == 2, "bad_ids")
        .otherwise("wrong_arity")
    )
    return tokens.withColumns(
        {"token_no": F.col("token_no") + 1, "problem": rejection_reason}
    )


def token_edges(lines: DataFrame) -> DataFrame:
    """Parse edges from lines with any number of ``src,dst`` tokens, skipping malformed tokens."""
    return drop_incomplete_edges(parse_edge_tokens(lines))


def parse_edge_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line as one record whose first two fields are ``src`` and ``dst``.

    Extra fields are ignored. A malformed line gets a null endpoint or, if ``strict``, fails the job.
    """
    line = F.col("line")
    records = _with_endpoints(
        lines, line, line.rlike(rf"\A{text.INTEGER},{text.INTEGER}(?:,|\z)")
    )
    if strict:
        return records.filter(
            text.require(F.expr(HAS_BOTH_ENDPOINTS), "malformed edge line", line)
        )
    return records


def parse_followee_lines(lines: DataFrame) -> DataFrame:
    """Extract each line's second field as ``account``; null unless the line has exactly two fields."""
    split_lines = lines.select(text.split_on_commas(F.col("line")).alias("fields"))
    return split_lines.selectExpr("if(size(fields) = 2, fields[1], NULL) AS account")


def parse_followee_tokens(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Extract the second field of each space-separated ``token`` as a raw ``account`` string.

    A token with a single field gets a null account or, if ``strict``, fails the job.
    """
    token = F.col("token")
    tokens = lines.withColumn(
        "token", F.explode(text.tokens(F.col("line"), text.SPACE))
    )
    tokens = tokens.drop("line").withColumn(
        "account", F.get(text.split_on_commas(token), 1)
    )
    if strict:
        return tokens.filter(
            text.require(F.col("account").isNotNull(), "record too short", token)
        )
    return tokens


def _with_endpoints(df: DataFrame, record: Column, is_well_formed: Column) -> DataFrame:
    """Add ``src`` and ``dst`` columns. At least one is null if the record is not a valid edge."""
    src = F.when(is_well_formed, text.first_field(record).try_cast("bigint"))
    dst = F.when(F.col("src").isNotNull(), text.second_field(record).try_cast("bigint"))
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, src=src), dst=dst
    )
