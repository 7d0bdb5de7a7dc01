"""Salting helpers for joining group aggregates back to rows without shuffling a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a hash-based ``salt`` column that spreads each group's rows across the shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*hash_cols), F.lit(n_partitions)).cast("int")
    )


def aggregate_salted_groups(
    salted_df: DataFrame, key: str, **totals: Column
) -> DataFrame:
    """Aggregate by a non-null key and replicate the result per salt in the group, for joining on key and salt."""
    agg_exprs = (expr.alias(name) for name, expr in totals.items())
    aggregated = salted_df.groupBy(key).agg(
        F.collect_set("salt").alias("salt"), *agg_exprs
    )
    return aggregated.withColumn("salt", F.explode("salt"))


def mark_first_in_group(df: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Add ``keep_id`` (the group's lowest doc_id), ``group_size`` and a ``kept`` flag set on one row per group.

    The input is read twice. Rows that share the lowest id are ordered by the ``tiebreakers`` columns.
    """
    df = with_salt(df, "doc_id")
    group_stats = aggregate_salted_groups(
        df, key, keep_id=F.min("doc_id"), group_size=F.count("*")
    )
    row_num = F.row_number().over(
        Window.partitionBy(key, "salt").orderBy(
            F.asc_nulls_last("doc_id"), *tiebreakers
        )
    )
    is_first = (row_num == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return df.join(group_stats, [key, "salt"]).withColumn("kept", is_first).drop("salt")
