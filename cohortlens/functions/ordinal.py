"""Exact row ordinals over large or skewed groups without a one-task window.

A plain ``row_number()`` over a group sends the whole group to one task, and
without a group it sends the whole table.  Here the ordinal is a distributed
prefix sum instead:

1. the rows are range-partitioned on (group, order) and sorted inside each
   partition, so one hot group is cut into as many partitions as its share of
   the sampled key range needs;
2. each row gets its position inside its sorted partition, and these rows
   are checkpointed, so the counting branch and the numbering branch see the
   very same partitions (two separately planned range exchanges may sample
   or coalesce differently);
3. per (group, partition) the row count and the first position are taken (a
   table of at most #groups + #partitions rows), and a running sum over the
   partitions of a group gives each slice its offset;
4. the ordinal is the slice's offset plus the row's position in the slice.

Rows tied on every order column get distinct ordinals in an arbitrary order,
as with ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position inside the partition below it.
_POSITION_BITS = 33


def ranged_ordinal(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
                   out_col: str, total_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based ordinal of each row within ``partition_cols``.

    ``order_cols`` are sort expressions (ascending unless marked ``desc``);
    with ``total_col`` the size of each row's group is added too.
    """
    parts = list(partition_cols)
    keys = [F.col(p) for p in parts] + list(order_cols)
    mask = (1 << _POSITION_BITS) - 1
    checkpoint_root(df.sparkSession)
    located = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
               .withColumn("__id", F.monotonically_increasing_id())
               .withColumn("__slice", F.shiftright("__id", _POSITION_BITS))
               .withColumn("__pos", F.col("__id").bitwiseAND(F.lit(mask)))
               .drop("__id")
               .checkpoint())
    slices = located.groupBy(*parts, "__slice").agg(F.count(F.lit(1)).alias("__n"),
                                                   F.min("__pos").alias("__first"))
    group = Window.partitionBy(*parts) if parts else Window.partitionBy()
    before = group.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("__n").over(group).alias(total_col)] if total_col else []
    offsets = slices.select(*parts, "__slice", "__first",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
                            *extra)
    # Null-safe keys, so a null group is numbered like any other.
    o = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in parts], "__slice", "__first",
                       "__offset", *([total_col] if total_col else []))
    same = F.col("__slice") == F.col("__o_slice")
    for c in parts:
        same = same & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    joined = located.join(o.withColumnRenamed("__slice", "__o_slice"), same, "inner")
    ordinal = F.col("__offset") + F.col("__pos") - F.col("__first") + 1
    return joined.withColumn(out_col, ordinal.cast("int")).drop(
        *[f"__o_{c}" for c in parts], "__o_slice", "__slice", "__pos", "__first", "__offset")
