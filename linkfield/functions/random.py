"""Deterministic pseudorandom numbers hashed from row values, independent of partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 53


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a number in (0, 1], uniformly distributed across distinct inputs."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - MANTISSA_BITS)
    return (bits + 1) / float(2**MANTISSA_BITS)
