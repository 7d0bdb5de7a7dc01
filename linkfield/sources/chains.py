"""Chain graphs, in which each node links to the next ID until its chain ends."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.functions import text
from linkfield.sources.lines import is_table
from linkfield.sources.tables import SCHEMAS
from linkfield.storage.folders import Location


def generate_chain_heads(spark: SparkSession, k: int) -> DataFrame:
    """Generate the head IDs of k chains of k nodes each, which together cover IDs 1 to k * k."""
    return spark.range(1, k * k + 1, k).toDF("head")


def read_chain_heads(spark: SparkSession, source: Location) -> DataFrame:
    """Read ``head`` IDs from a table or text files. A non-integer token fails the job."""
    source = os.fspath(source)
    if is_table(source):
        return spark.read.schema(SCHEMAS["chain_heads"]).parquet(source)
    tokens = spark.read.text(source).select(
        F.explode(text.tokens(F.col("value"))).alias("token")
    )
    head = F.col("token").try_cast("bigint")
    validated_tokens = tokens.filter(
        text.require(head.isNotNull(), "not a chain head", F.col("token"))
    )
    return validated_tokens.select(head.alias("head"))


def build_chain_nodes(heads: DataFrame, length: int) -> DataFrame:
    """Build ``node, next_node`` rows for chains of ``length`` nodes. Overlapping chains share nodes."""
    if length < 2:
        raise ValueError("a chain has at least two nodes")
    node_positions = heads.selectExpr(
        f"posexplode(sequence(head, head + {length - 1})) AS (step, node)"
    )
    successor = F.expr(f"if(min(step) < {length - 1}, node + 1, NULL) AS next_node")
    return node_positions.groupBy("node").agg(successor)


def build_chain_edges(heads: DataFrame, length: int) -> DataFrame:
    """Build ``src, dst`` edges for chains of ``length`` nodes."""
    return (
        build_chain_nodes(heads, length)
        .filter("next_node IS NOT NULL")
        .toDF("src", "dst")
    )
