"""Bucketed Parquet folders, which can be joined on their bucket columns without a shuffle.

Spark supports bucketing only through its catalog. Each folder is registered as a uniquely named
external table just long enough to write it or plan its scan; dropping the table keeps the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkfield.storage.folders import Folder

BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(
    df: DataFrame, folder: Folder, bucket_columns: Sequence[str], min_buckets: int = 1
) -> None:
    """Write one sorted bucket file per shuffle partition, using at least ``min_buckets`` buckets."""
    num_buckets = max(
        min_buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    writer = (
        df.repartition(num_buckets, *bucket_columns)
        .write.bucketBy(num_buckets, *bucket_columns)
        .sortBy(*bucket_columns)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder.uri)
    folder.write_note(
        BUCKET_METADATA_FILE, {"key": list(bucket_columns), "buckets": num_buckets}
    )


def get_bucket_count(folder: Folder) -> int:
    """Return the number of buckets, or 0 if the folder is not bucketed."""
    bucket_spec = folder.read_note(BUCKET_METADATA_FILE)
    return bucket_spec["buckets"] if bucket_spec else 0


def read_bucketed(folder: Folder, schema: str) -> DataFrame:
    bucket_spec = folder.read_note(BUCKET_METADATA_FILE)
    bucket_clause = f"CLUSTERED BY ({', '.join(bucket_spec['key'])}) INTO {bucket_spec['buckets']} BUCKETS"
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return folder.spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"linkfield_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
