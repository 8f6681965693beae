"""Parquet tables partitioned by batch, for jobs that take in rows batch by batch.

A batch's rows form one partition, which writing them again replaces, so a batch
that runs again after a stop counts once.  Readers merge the batches with a plain
grouping or window: sums add up, and of rows that replace each other the newest count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, table_dir: str, batch: int) -> None:
    """Store ``rows`` as the whole of one batch, replacing what an earlier attempt wrote."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch}")


def write_batches(rows: DataFrame, table_dir: str, batches: range) -> None:
    """Store ``rows`` as the whole of all ``batches`` in one job, each row in the one that its ``batch`` names.

    Only batches with rows replace what an earlier attempt wrote, so each also gets a row of nulls.
    """
    blanks = rows.sparkSession.range(batches.start, batches.stop).select(F.col("id").alias("batch"))
    (rows.unionByName(blanks, allowMissingColumns=True).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_dir))


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All stored rows with their ``batch``; filters on it prune partitions."""
    return spark.read.schema(f"{schema}, batch long").parquet(table_dir)


def newest_rows(rows: DataFrame, key: str) -> DataFrame:
    """For each ``key`` the rows of the newest batch that has any."""
    newest = F.max("batch").over(Window.partitionBy(key))
    return rows.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).drop("_newest", "batch")


def regroup(events: DataFrame, events_dir: str, groups_dir: str, key: str, batch: int,
            group: Callable[[DataFrame], DataFrame]) -> None:
    """Store a batch's events, and ``group`` of all events so far for each ``key`` that the batch touches.

    Events may come in any order: a key's groups are made anew from all of its
    events.  :func:`newest_rows` of the groups are the current ones.
    """
    write_batch(events, events_dir, batch)
    stored = events.sparkSession.read.schema(events.schema.add("batch", "long")).parquet(events_dir)
    touched = stored.where(F.col("batch") == batch).select(key).distinct()
    known = stored.where(F.col("batch") <= batch).drop("batch").join(touched, key, "left_semi")
    write_batch(group(known), groups_dir, batch)
