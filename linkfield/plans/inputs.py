"""Input readers and the output directory helper shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfield.sources.edges import drop_incomplete_edges
from linkfield.sources.positions import (
    Centers,
    read_center_sets,
    read_centers,
    filter_finite_points,
)
from linkfield.sources.tables import read_table, table_path
from linkfield.storage.scratch import create_scratch_folder

NUM_HOTSPOTS = 9


def edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled edges that have both endpoints, keeping duplicates and self-follows."""
    return drop_incomplete_edges(read_table(spark, data_dir, "follow_edges"))


def incident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incidents that have finite coordinates."""
    return filter_finite_points(read_table(spark, data_dir, "incident_points"))


def read_start_centers(
    spark: SparkSession, data_dir: str, k: int = NUM_HOTSPOTS
) -> Centers:
    return read_centers(spark, table_path(data_dir, "start_centers"), k)


def read_start_center_sets(spark: SparkSession, data_dir: str) -> dict[int, Centers]:
    return read_center_sets(spark, table_path(data_dir, "start_centers"))


def create_output_dir(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "output").path
