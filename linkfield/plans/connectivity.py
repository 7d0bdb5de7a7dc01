"""Graph connectivity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.operators import components
from linkfield.operators.communities import communities
from linkfield.operators.traversal import hop_distances
from linkfield.plans.inputs import edge_rows
from linkfield.sources.tables import read_table


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components, each identified by its lowest account id."""
    return components.weak_components(edge_rows(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those that are rank sinks."""
    return components.strong_components(edge_rows(spark, data_dir))


def hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest distance in hops from the watched accounts to each reachable account."""
    return hop_distances(
        edge_rows(spark, data_dir), read_table(spark, data_dir, "watched_accounts")
    )


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that follow each other far more than they follow others."""
    return communities(edge_rows(spark, data_dir))
