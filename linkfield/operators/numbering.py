"""Row numbering for tables and groups that are too large for a window function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkfield.operators.skew import NO_HOT_KEYS, skew_aware_join
from linkfield.storage.scratch import save


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    groups: int = 1,
) -> DataFrame:
    """Add ``output_col``, a 1-based row number for each group defined by the ``within`` columns.

    ``order_by`` must not produce ties, and ``groups`` is an upper bound on the number of groups.

    A window function would send each group to a single task. Instead, a range sort spreads it over
    many, and the row number is the position in the partition plus the group's row count in earlier
    partitions. The sorted rows are materialised so that both reads see the same positions.
    """
    sorted_df = df.orderBy(*within, *order_by).withColumns(
        {
            "_partition": F.spark_partition_id(),
            "_position": F.monotonically_increasing_id(),
        }
    )
    saved = save(sorted_df, partitions=F.expr("coalesce(max(_partition), 0) + 1"))
    keys = [*within, "_partition"]
    running_count = F.sum("rows").over(
        Window.partitionBy(*within).orderBy("_partition")
    )
    offsets = (
        saved.table.groupBy(*keys)
        .agg(F.count("*").alias("rows"), F.max("_position").alias("last_position"))
        .select(*keys, (running_count - F.col("last_position")).alias("_shift"))
    )
    # The join key changes only at partition and group boundaries, so no key is larger than a partition.
    numbered = skew_aware_join(
        saved.table,
        offsets,
        keys,
        saved.totals["partitions"] + groups,
        lambda: NO_HOT_KEYS,
    )
    return numbered.select(*df.columns, F.expr("_position + _shift").alias(output_col))
