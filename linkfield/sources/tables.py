"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or folder in ``data_dir``."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from linkfield.session import MAX_BATCH_BYTES
from linkfield.storage.folders import Location

SCHEMAS = {
    "follow_edges": "src bigint, dst bigint",
    "follow_changes": (
        "change_id bigint, src bigint, dst bigint, kind string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "watched_accounts": "account_id bigint",
    "chain_heads": "head bigint",
    "edge_lines": "line_id bigint, file_name string, line string",
    "rank_state_lines": "line_id bigint, line string",
    "incident_lines": "line_id bigint, file_name string, line string",
    "incident_points": (
        "point_id bigint, area string, occurred_at timestamp_ntz, lat double, lon double"
    ),
    "point_lines": "line_id bigint, line string",
    "start_centers": "k int, cluster_no int, lat double, lon double",
    "k_lines": "line_id bigint, line string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def build_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Build a reader that processes a backlog in size-limited, separately committed micro-batches."""
    return spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES.of(spark)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(spark: SparkSession, source: Location, schema: str) -> DataFrame:
    """Read a Parquet table as a stream that picks up each new file."""
    parent, name = posixpath.split(os.fspath(source).rstrip("/"))
    # The file stream source requires a folder or a glob; the braces let it match a single file too.
    return build_stream_reader(spark, schema).parquet(
        posixpath.join(parent, f"{{{name}}}")
    )
