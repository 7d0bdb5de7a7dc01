"""Text, CSV and Parquet sinks. Each commits its output folder atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.storage.folders import Folder


def write_lines(
    rows: DataFrame, line_expr: Column, folder: Folder, by: Sequence[str] = ()
) -> None:
    """Write one line per row, partitioned by the ``by`` columns."""
    with folder.publishing() as staging:
        rows.select(line_expr.alias("line"), *by).write.partitionBy(*by).text(
            staging.path
        )


def write_delimited(
    rows: DataFrame, folder: Folder, separator: str = ",", by: Sequence[str] = ()
) -> None:
    """Write non-null numeric columns as delimited ``a,b`` lines."""
    data_columns = [name for name in rows.columns if name not in by]
    write_lines(rows, F.concat_ws(separator, *data_columns), folder, by)


def read_delimited(folder: Folder, schema: str, separator: str = ",") -> DataFrame:
    """Read the output of ``write_delimited``, failing on any malformed line."""
    return folder.spark.read.csv(
        folder.path, schema=schema, sep=separator, mode="FAILFAST"
    )


def write_tuples(rows: DataFrame, folder: Folder) -> None:
    """Write rows as ``(a,b)`` lines, with ``None`` for null."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit("None")) for name in rows.columns
    ]
    write_lines(
        rows, F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")")), folder
    )


def write_csv(rows: DataFrame, folder: Folder, single_file: bool = False) -> None:
    """Write CSV without a header.

    ``single_file`` writes through a single task, so use it only for small results. Upstream
    stages still run in parallel.
    """
    with folder.publishing() as staging:
        (rows.repartition(1) if single_file else rows).write.csv(
            staging.path,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write rows as Parquet and return the stored table."""
    with folder.publishing() as staging:
        rows.write.parquet(staging.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
