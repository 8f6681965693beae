"""Monthly revenue per user kept current from the stream of posted revenue entries.

An entry counts whenever it arrives, however late, and a re-delivered copy never
does.  Copies share ``posted_at``, so a micro-batch is compared with the ids that
earlier batches stored for its own posting months, and reads no others.  A batch
stores its ids and its sums per (user, month) as partitions of its own; replayed
after a stop it replaces them.  The current table is the sum over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.time import month_start
from cohortlens.streaming.batches import read_batches, write_batch

REVENUE_SCHEMA = ("entry_id bigint, user_id bigint, date date, revenue_est decimal(18,2), "
                  "entry_type string, posted_at timestamp_ntz")
MONTHS_SCHEMA = "month date, user_id bigint, revenue_est decimal(28,2)"
IDS_SCHEMA = "entry_id bigint, posted_month date"


def _summed(months: DataFrame) -> DataFrame:
    return months.groupBy("month", "user_id").agg(F.sum("revenue_est").cast("decimal(28,2)").alias("revenue_est"))


def add_batch(entries: DataFrame, batch_id: int, store_dir: str) -> None:
    """Store the ids of a micro-batch, and monthly sums of the entries that no earlier batch had."""
    spark, ids_dir = entries.sparkSession, f"{store_dir}/ids"
    brought = entries.withColumn("posted_month", month_start(F.col("posted_at"))).dropDuplicates(["entry_id"])
    # Each batch is a folder of posting months; a month with very many entries takes several files.
    (brought.select("entry_id", "posted_month").hint("rebalance", "posted_month")
     .write.mode("overwrite").partitionBy("posted_month").parquet(f"{ids_dir}/batch={batch_id}"))
    stored = read_batches(spark, ids_dir, IDS_SCHEMA)
    months = [r[0] for r in stored.where(F.col("batch") == batch_id).select("posted_month").distinct().collect()]
    known = stored.where((F.col("batch") < batch_id) & F.col("posted_month").isin(months))
    fresh = brought.join(known.select("entry_id"), "entry_id", "left_anti")
    write_batch(_summed(fresh.select(month_start(F.col("date")).alias("month"), "user_id", "revenue_est")), f"{store_dir}/months", batch_id)


def start_revenue_months(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True):
    """Start the stream from Parquet files arriving in ``source_dir``; returns the query.

    With ``available_now`` the query processes what is there and stops;
    started again with the same checkpoint it continues after the last
    completed batch.
    """
    entries = (spark.readStream.schema(REVENUE_SCHEMA)
               .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = (entries.writeStream
              .foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, store_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_revenue_months(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current monthly revenue table kept by :func:`start_revenue_months`."""
    return _summed(read_batches(spark, f"{store_dir}/months", MONTHS_SCHEMA))
