"""Helpers for building small test corpora. All texts, words and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import functions as F

from linkfield.frames import create_small_dataframe
from linkfield.llm.queries import SCHEMAS

SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "tö", "vu", "ze")
# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "identity",
        "document",
        "salt",
        "score",
        "hits",
        "items",
        "found",
        "number",
        "left",
        "size",
        "copies",
    ),
    *(
        "unit",
        "stratum",
        "fingerprint",
        "kept",
        "scan",
        "arc",
        "turn",
        "row",
        "key",
        "_0",
        "host",
        "vote",
        "a.b",
    ),
)


def prose(seed: int, words: int, syllables: tuple[str, ...] = SYLLABLES) -> str:
    """Generate seeded random text with eight words per sentence."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(words)
    )
    return " ".join(token + "." * (i % 8 == 7) for i, token in enumerate(tokens))


def make_edge_case_texts() -> list[tuple]:
    """Return ``doc_id, text`` rows covering nulls, empty and very long texts, ties and duplicates."""
    return [
        *((1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "ÉA\u00a0b\x00c 😀 d。e")),
        *(
            (6, prose(1, 60)),
            (6, prose(1, 60)),
            (7, prose(1, 60).replace(" ", "\r\n ")),
            (7, prose(2, 60)),
        ),
        *((None, prose(1, 60)), (None, prose(3, 40)), (None, None)),
        *(
            (-(2**63), prose(4, 50_000)),
            (2**62, "x" * 5_000_000),
            (9, "la la. " * 5_000),
        ),
    ]


def documents(spark, rows: Iterable[tuple]):
    """Build a documents DataFrame from ``doc_id, text`` and optional ``lang, source``. Missing fields are null."""
    return create_small_dataframe(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMAS["documents"]
    )


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.create_map(F.lit("name"), F.lit(name)).alias(name)
            for name in CONFLICTING_COLUMNS
        ),
    )


def collect_retained_texts(result, docs) -> Counter:
    """Assert that a filter preserved the input columns, and count the ``doc_id, text`` pairs it retained."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert all(
        row[name] == {"name": name} for row in rows for name in CONFLICTING_COLUMNS
    )
    return Counter(row[:2] for row in rows)


def tokenize_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def tokenize_alphanumeric(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def lowest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
