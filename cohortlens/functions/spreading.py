"""Spreading rows over tasks for steps that keep them in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, in ``spark.sql.shuffle.partitions`` parts that stay apart.

    Spark joins small parts of a shuffle by their compressed size.  Millions of
    narrow rows count as small, but take many times that size once a task sorts
    or hashes them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
