"""Repeatable pseudo-random integers from row content.

Spark's ``rand(seed)`` depends on partitioning, so derived prices instead hash
a key built from the seed and the row's identity.  The same seed and row give
the same offset on any cluster and partition count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(seed: int, *parts: Column) -> Column:
    """A non-negative 64-bit hash of the seed and the given columns (xxhash64)."""
    return F.abs(F.xxhash64(F.lit(seed), *parts) % F.lit(1 << 62))


def uniform_offset(seed: int, spread: int, *parts: Column) -> Column:
    """An integer in [-spread, spread], uniform, repeatable for a seed."""
    return (row_hash(seed, *parts) % F.lit(2 * spread + 1)) - F.lit(spread)
