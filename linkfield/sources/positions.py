"""Readers and parsers for points, vectors, cluster counts and initial centers."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfield.frames import collect_small, with_columns_evaluated_once
from linkfield.functions import text
from linkfield.functions.geometry import all_finite
from linkfield.sources.tables import SCHEMAS
from linkfield.storage.folders import Location, require_complete_input

POSITION = ("lat", "lon")


@dataclass(frozen=True)
class Centers:
    """Cluster centers: row i of ``positions`` is the lat and lon of cluster ``numbers[i]``."""

    numbers: list[int]
    positions: np.ndarray


EMPTY_CENTERS = Centers([], np.empty((0, 2)))


def filter_finite_points(df: DataFrame) -> DataFrame:
    """Keep rows whose ``lat`` and ``lon`` are both finite."""
    return df.filter(all_finite(*POSITION))


def read_points(spark: SparkSession, source: Location) -> DataFrame:
    """Read ``point_id, lat, lon`` from a Parquet table, keeping rows with finite coordinates."""
    schema = "point_id bigint, lat double, lon double"
    return filter_finite_points(
        spark.read.schema(schema).parquet(require_complete_input(spark, source))
    )


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of exactly two numbers, optionally space-padded, into ``line_id, lat, lon``."""
    return _parse_points(
        lines.selectExpr("line_id", "line AS record"), f" *+{text.DECIMAL_NUMBER} *+"
    )


def parse_point_tokens(lines: DataFrame) -> DataFrame:
    """Parse space-separated tokens of two plain numbers into ``line_id, token_no, lat, lon``."""
    tokens = F.posexplode(text.tokens(F.col("line"), text.SPACE)).alias(
        "token_no", "record"
    )
    return _parse_points(lines.select("line_id", tokens), text.PLAIN_NUMBER)


def parse_numeric_vectors(lines: DataFrame) -> DataFrame:
    """Parse each line's plain numeric fields into ``coordinates``; count the rest in ``removed``."""
    numeric_fields = F.filter(
        "fields", lambda field: text.matches(field, text.PLAIN_NUMBER)
    )
    return (
        lines.filter(F.col("line").rlike(rf"(?:\A|,){text.PLAIN_NUMBER}(?:,|\z)"))
        .withColumn("fields", text.split_on_commas(F.col("line")))
        .withColumn("coordinates", numeric_fields.cast("array<double>"))
        .selectExpr(
            "line_id",
            "coordinates",
            "size(coordinates) AS dimension",
            "size(fields) - size(coordinates) AS removed",
        )
    )


def filter_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with an all-finite vector of the most common length, preferring the longer on ties."""
    # Sorting puts nulls first and NaN last, so checking both extremes validates every element.
    finite_df = df.filter(
        all_finite(f"get(sort_array({column}), 0)", f"array_max({column})")
    )
    length_counts = finite_df.groupBy(F.size(column).alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    return finite_df.filter(
        F.size(column) == (most_common["length"] if most_common else 0)
    )


def parse_k_values(lines: DataFrame, at_most: int) -> list[int]:
    """Parse one integer per line and return the sorted distinct values from 1 to ``at_most``."""
    integer_lines = lines.filter(text.matches(F.col("line"), " *+[0-9]++ *+"))
    k_values = integer_lines.selectExpr("try_cast(line AS int) AS k").filter(
        F.col("k").between(1, at_most)
    )
    return sorted(row["k"] for row in collect_small(k_values.distinct()))


def read_center_sets(spark: SparkSession, source: Location) -> dict[int, Centers]:
    """Read a ``k, cluster_no, lat, lon`` table into one set of centers per k, in ascending order."""
    centers_df = spark.read.schema(SCHEMAS["start_centers"]).parquet(
        require_complete_input(spark, source)
    )
    rows = sorted(collect_small(filter_finite_points(centers_df)))
    rows_by_k = {k: list(group) for k, group in groupby(rows, key=lambda row: row["k"])}
    return {
        k: Centers(
            [row["cluster_no"] for row in group], np.array([row[2:] for row in group])
        )
        for k, group in rows_by_k.items()
    }


def read_centers(spark: SparkSession, source: Location, k: int) -> Centers:
    return read_center_sets(spark, source).get(k, EMPTY_CENTERS)


def _parse_points(records: DataFrame, number_pattern: str) -> DataFrame:
    record = F.col("record")
    coordinate_columns = {
        "lat": text.first_field(record).try_cast("double"),
        "lon": text.second_field(record).try_cast("double"),
    }
    pairs = records.filter(text.is_pair(record, number_pattern))
    return filter_finite_points(
        with_columns_evaluated_once(pairs, **coordinate_columns).drop("record")
    )
