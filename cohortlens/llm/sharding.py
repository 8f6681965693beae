"""Sharding by rendezvous hashing.

Every (record key, shard) pair has a pseudo-random score that depends on
nothing else; a record goes to the shard with the best score.  A shard of
weight ``w`` wins a share of the records in proportion to ``w``, and a shard
that is added can only win records from others: none moves between the old
shards.  The choice needs no shuffle and no state.

A null key is a key like any other, so all its rows share a shard.  Equal keys
always share a shard, whatever else their rows hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import private_names, saved, unit_interval


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number (from 0) of the shard that wins ``key`` among shards of these weights."""
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    shards = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])
    # -ln(u) / w is exponentially distributed with rate w, and the least of
    # several exponentials belongs to each with a chance in proportion to its rate.
    scores = F.transform(shards, lambda s: F.struct(
        (-F.log(unit_interval(F.xxhash64(key, s["id"]))) / s["weight"]).alias("score"),
        s["id"].alias("id")))
    return F.array_min(scores)["id"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float],
                  out_col: str = "shard") -> DataFrame:
    """``df`` with each row's shard as ``out_col``, which replaces a column of that name; an empty table stays empty."""
    return df.withColumn(out_col, rendezvous_shard(F.col(key), weights))


def number_slots(df: DataFrame, shard_col: str = "shard", out_col: str = "slot") -> DataFrame:
    """Add each row's place in its shard: 0, 1, 2 and on without a gap.

    The rows are saved with the number of the task that wrote them.  Rows are
    ranked per (task, shard) and moved on by the rows of earlier tasks, so that
    even a shard or a key with a third of all rows is numbered in many tasks.
    """
    part, before, n, rank, other, p = private_names(df, "part", "before", "n", "rank", "shard", "p")
    rows = saved(df.withColumn(part, F.spark_partition_id()))
    earlier = Window.partitionBy(other).orderBy(p).rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(F.col(shard_col).alias(other), F.col(part).alias(p))
              .agg(F.count(F.lit(1)).alias(n))
              .select(other, p, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(before)))
    within = Window.partitionBy(part, shard_col).orderBy(F.lit(0))
    ranked = rows.withColumn(rank, F.row_number().over(within))
    return (ranked.join(counts, (F.col(part) == F.col(p)) & (F.col(shard_col) == F.col(other)))
            .withColumn(out_col, (F.col(before) + F.col(rank) - 1).cast("long"))
            .drop(part, before, rank, other, p))
