"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def identity() -> Column:
    """Build a non-null document key from ``doc_id`` and the text hash that sorts by ``doc_id``."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID))
    return F.struct(
        doc_id.alias("number"), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("identity")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces, the common case."""
    return F.regexp_replace(text, r"[\t-\r]\s*| \s+", " ")


def url_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation per array element."""
    return F.transform(F.array(value), body)[0]


def repeat_row(count: Column | str) -> Column:
    """Return a generator expression that repeats each row ``count`` times."""
    return F.explode(
        F.array_repeat(
            F.lit(True), (F.col(count) if isinstance(count, str) else count).cast("int")
        )
    )


def consecutive_ranges(positions: Column) -> Column:
    """Return the ``first`` and ``last`` of each run of consecutive integers in a set of positions."""

    def build_ranges(sorted_positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                sorted_positions,
                lambda pos, i: ~F.get(sorted_positions, i + step).eqNullSafe(
                    pos + step
                ),
            )

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: F.struct(first.alias("first"), last.alias("last")),
        )

    return let(F.sort_array(positions), build_ranges)
