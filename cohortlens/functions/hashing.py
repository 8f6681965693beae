"""Seeded, partition-independent random orders built on MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(key: Column, *prefix_parts) -> Column:
    """Lower-case hex MD5 of ``'p1:p2:...:'`` followed by the key as text.

    Sorting by this value (then by the key) is a uniform random permutation
    that depends only on the seed parts and the key, never on partitioning.
    """
    prefix = "".join(f"{p}:" for p in prefix_parts)
    return F.md5(F.concat(F.lit(prefix), key.cast("string")))


def seeded_md5_col(key: Column, prefix: Column) -> Column:
    """As :func:`seeded_md5`, with the prefix text taken from a column."""
    return F.md5(F.concat(prefix, key.cast("string")))
