"""Skew-aware joins that use salting to spread hot keys across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.session import (
    MAX_BROADCAST_ROWS,
    HOT_KEY_THRESHOLD,
    MAX_PARTITION_ROWS,
    bind_to_session,
    clone_session,
)
from linkfield.storage.scratch import save

# Salted keys are hash-partitioned, so several salts per partition balance better than one.
SALTS_PER_PARTITION = 4
# Maximum number of hot keys held in driver memory. Larger tables are written to scratch storage in full.
MAX_LOCAL_HOT_KEYS = 1000
# Memory cost of aggregating a row, in narrow rows. Covers the hash tables and sort buffers that hold it at once.
GROUPED_WIDTH = 4
# Approximate number of rows sampled for a key at the hot key threshold.
SAMPLED_COPIES = 50


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, stored as a table of ``count`` keys and their salt counts."""

    table: DataFrame | None
    count: int

    @classmethod
    def listed(cls, salt_counts: DataFrame) -> HotKeys:
        """Build from a DataFrame of (key, salt count) rows."""
        table = salt_counts.toDF("key", "slices").selectExpr("key", "int(slices)")
        head = table.orderBy("slices").limit(MAX_LOCAL_HOT_KEYS + 1).toArrow()
        if len(head) > MAX_LOCAL_HOT_KEYS:
            saved = save(table)
            return cls(saved.table, saved.rows)
        return (
            cls(table.sparkSession.createDataFrame(head, table.schema), len(head))
            if len(head)
            else NO_HOT_KEYS
        )

    @classmethod
    def weighed(cls, df: DataFrame, key: str, weight: str) -> HotKeys:
        """Detect hot keys using ``weight``, a SQL expression for each key's row count."""
        spark, row_count = df.sparkSession, F.expr(weight)
        threshold = HOT_KEY_THRESHOLD.of(spark)
        max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
        return cls.listed(
            df.filter(row_count > threshold).select(
                key, F.least(F.ceil(row_count / threshold), F.lit(max_salts))
            )
        )

    @classmethod
    def counted(cls, rows: DataFrame, key: str) -> HotKeys:
        """Detect hot keys by sampling, so that no task has to track every key it reads."""
        scale = max(1, HOT_KEY_THRESHOLD.of(rows.sparkSession) // SAMPLED_COPIES)
        sampled_keys = (
            rows.filter(F.col(key).isNotNull()).select(key).sample(1 / scale, seed=0)
        )
        return cls.weighed(sampled_keys.groupBy(key).count(), key, f"{scale} * count")

    def __bool__(self) -> bool:
        return self.count > 0

    def with_slices(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ``_slices``, the salt count for each row's key. It is 1 unless the key is hot."""
        if not self:
            return rows.withColumn("_slices", F.lit(1))
        spark = rows.sparkSession
        salt_counts = self.table.toDF(key, "_slices")
        if is_broadcastable(spark, self.count):
            joined = rows.join(F.broadcast(salt_counts), key, "left")
        else:
            # Cap replication at the threshold so that no key has more replicas than rows.
            num_replicas = min(
                get_shuffle_partitions(spark), HOT_KEY_THRESHOLD.of(spark)
            )
            salt_counts = salt_counts.withColumn(
                "_lane", F.expr(f"explode(sequence(0L, {num_replicas - 1}L))")
            )
            joined = rows.withColumn(
                "_lane", F.pmod(F.xxhash64(*rows.columns), F.lit(num_replicas))
            )
            joined = joined.join(
                with_shuffle_hint(salt_counts, self.count * num_replicas),
                [key, "_lane"],
                "left",
            )
        return joined.select(*rows.columns, F.expr("nvl(_slices, 1) AS _slices"))

    def sliced(self, rows: DataFrame, key: str, *by: Column | str) -> DataFrame:
        """Add the salt column ``_slice`` by hashing the ``by`` columns. It is 0 unless the key is hot."""
        salt = F.when(
            F.col("_slices") > 1, F.pmod(F.xxhash64(*by), "_slices").cast("int")
        ).otherwise(0)
        return self.with_slices(rows, key).withColumn("_slice", salt).drop("_slices")

    def repeated(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt (``_slice``) of its key. Already salted rows keep their salt."""
        first_salt = F.col("_slice") if "_slice" in rows.columns else F.lit(0)
        if not self:
            return rows.withColumn("_slice", first_salt)
        salts = F.explode(F.sequence(first_salt, first_salt + F.col("_slices") - 1))
        return self.with_slices(rows, key).withColumn("_slice", salts).drop("_slices")

    def gather(self, rows: DataFrame, key: str, by: str) -> tuple[DataFrame, list[str]]:
        """Repartition by key, salting hot keys on ``by``. Return the result and its partitioning columns.

        Grouping by any superset of those columns then needs no additional shuffle.
        """
        if not self:
            return rows.repartition(key), [key]
        return self.sliced(rows, key, by).repartition(key, "_slice"), [key, "_slice"]


NO_HOT_KEYS = HotKeys(None, 0)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_left: HotKeys,
    hot_right: HotKeys = NO_HOT_KEYS,
    how: str = "inner",
    right_rows: float | None = None,
) -> DataFrame:
    """Equi-join, salting each hot value of ``on[0]`` on one side and replicating it on the other.

    No key may be hot on both sides, and ``hot_right`` is for inner joins only. The salt is a hash
    of the row, so it is deterministic across task retries. Duplicates share a salt; aggregate them first.
    Passing ``right_rows`` forces a shuffle join even if Spark would broadcast the right side.
    """
    if hot_left or hot_right:
        left = hot_right.repeated(hot_left.sliced(left, on[0], *left.columns), on[0])
        right = hot_left.repeated(hot_right.sliced(right, on[0], *right.columns), on[0])
        on = [*on, "_slice"]
    return left.join(
        right if right_rows is None else with_shuffle_hint(right, right_rows),
        list(on),
        how,
    ).drop("_slice")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_aggregation_partitions(spark: SparkSession, rows: float) -> int:
    """Estimate the partitions needed to aggregate in memory, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        1, math.ceil(rows * GROUPED_WIDTH / (cores * MAX_PARTITION_ROWS.of(spark)))
    )


def tune_shuffle_partitions(rows: DataFrame, row_count: float) -> DataFrame:
    """Bind the DataFrame to a session with enough shuffle partitions to aggregate ``row_count`` rows.

    AQE coalesces partitions by compressed size, which is a poor estimate of their in-memory
    size. Inputs that fit in a single task are left to AQE.
    """
    spark = rows.sparkSession
    if row_count * GROUPED_WIDTH <= MAX_PARTITION_ROWS.of(spark):
        return rows
    settings = {
        "spark.sql.shuffle.partitions": estimate_aggregation_partitions(
            spark, row_count
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return bind_to_session(clone_session(spark, settings), rows)


def tune_scan_partitions(df: DataFrame, rows: int) -> DataFrame:
    """Apply ``tune_shuffle_partitions`` to a plain Parquet scan, with a matching number of scan tasks.

    This bounds each task's partial aggregation. Files are reopened because the reading session determines splits.
    """
    tuned = tune_shuffle_partitions(df, rows)
    if tuned is df:
        return df
    session = tuned.sparkSession
    session.conf.set("spark.sql.files.minPartitionNum", get_shuffle_partitions(session))
    return session.read.schema(df.schema).parquet(*map(unquote, df.inputFiles()))


def is_broadcastable(spark: SparkSession, rows: int) -> bool:
    return rows <= MAX_BROADCAST_ROWS.of(spark)


def with_shuffle_hint(df: DataFrame, rows: float = math.inf) -> DataFrame:
    """Add a shuffle join hint, since a broadcast join would not redistribute the salted rows.

    Use a shuffle hash join if ``rows`` is known to fit in the tasks' memory, and sort-merge otherwise.
    """
    spark = df.sparkSession
    capacity = get_shuffle_partitions(spark) * MAX_PARTITION_ROWS.of(spark)
    return df.hint("shuffle_hash" if rows <= capacity else "merge")


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    lookup_rows: int,
    get_hot_keys: Callable[[], HotKeys] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a lookup table with unique keys and at most ``lookup_rows`` rows.

    A small lookup table is broadcast. Otherwise the join is salted, with hot keys supplied by
    ``get_hot_keys`` or detected in an extra pass over the rows.
    """
    if is_broadcastable(rows.sparkSession, lookup_rows):
        return rows.join(F.broadcast(lookup), list(on), how)
    hot_keys = get_hot_keys() if get_hot_keys else HotKeys.counted(rows, on[0])
    return salted_join(rows, lookup, on, hot_keys, how=how, right_rows=lookup_rows)


class LookupTable:
    """A table with one fixed-width row per key, materialized and counted for use in ``skew_aware_join``.

    ``weight`` names the column holding the number of rows that reference each key. For size
    estimates, a row that holds an array counts as ``width`` rows.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        weight: str | None = None,
        width: int = 1,
        **totals: Column,
    ):
        self.key = key
        self.weight = weight
        self._width = width
        if weight:
            totals |= {"heaviest": F.max(weight), "weight": F.sum(weight)}
        saved = save(df, **totals)
        self.table = saved.table
        self.rows = saved.rows
        self.totals = saved.totals
        self.discard = saved.discard

    @property
    def is_small(self) -> bool:
        return is_broadcastable(self.table.sparkSession, self.rows * self._width)

    @cached_property
    def hot(self) -> HotKeys:
        """The hot keys according to ``weight``. If the totals show none, no job is run."""
        if (self.totals["heaviest"] or 0) <= HOT_KEY_THRESHOLD.of(
            self.table.sparkSession
        ):
            return NO_HOT_KEYS
        return HotKeys.weighed(self.table, self.key, self.weight)

    def attach(
        self, rows: DataFrame, on: str, how: str = "inner", **columns: str
    ) -> DataFrame:
        """Join column ``on`` of ``rows`` to the key. ``columns`` maps aliases to expressions over this table."""
        projections = [
            f"{expression} AS {name}" for name, expression in columns.items()
        ]
        lookup = self.table.selectExpr(f"{self.key} AS {on}", *projections)
        get_hot_keys = (lambda: self.hot) if self.weight else None
        return skew_aware_join(
            rows, lookup, [on], self.rows * self._width, get_hot_keys, how
        )

    def attach_to_ends(
        self, edges: DataFrame, *column_names: str, how: str = "inner"
    ) -> DataFrame:
        """Look up columns for both endpoints of each edge, as ``src_<name>`` and ``dst_<name>``."""
        for endpoint in ("src", "dst"):
            edges = self.attach(
                edges,
                endpoint,
                how,
                **{f"{endpoint}_{name}": name for name in column_names},
            )
        return edges

    def thinned(self, rows: DataFrame) -> DataFrame:
        """Deduplicate before a shuffle join, as duplicates share a salt. Only for callers that ignore duplicates."""
        return rows if self.is_small else rows.distinct()
