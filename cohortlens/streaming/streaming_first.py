"""Each applicant's first recorded outcomes, maintained from the audit stream.

Audits arrive in load order, and a late audit may be earlier than anything seen
for its applicant.  The earliest audits of a whole are among the earliest of its
parts, so each micro-batch stores only the earliest audits per applicant that it
brings, and a read takes the earliest of those.  No state is kept per applicant,
and one with very many audits in a batch is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.alerts import earliest_audits
from cohortlens.streaming.batches import read_batches, write_batch

AUDIT_SCHEMA = ("audit_id bigint, user_id bigint, audited_at timestamp_ntz, status string, "
                "loaded_at timestamp_ntz")
FIRST_SCHEMA = "audit_id bigint, user_id bigint, audited_at timestamp_ntz, status string"


def add_audits(audits: DataFrame, batch_id: int, store_dir: str) -> None:
    """Store the earliest audits per applicant of a micro-batch; audits without an applicant or time are ignored."""
    known = audits.where(F.col("user_id").isNotNull() & F.col("audited_at").isNotNull())
    write_batch(earliest_audits(known), store_dir, batch_id)


def first_outcome_changes(spark: SparkSession, store_dir: str, batch_id: int) -> DataFrame:
    """First outcomes of the applicants in a stored batch: as before it (sign -1) and as they are now (sign 1).

    Counts can be kept by adding these; where nothing changed the two cancel out.
    """
    stored = read_batches(spark, store_dir, FIRST_SCHEMA)
    brought = stored.where(F.col("batch") == batch_id)
    before = earliest_audits(stored.where(F.col("batch") < batch_id).join(brought.select("user_id").distinct(), "user_id", "left_semi"))
    brought = brought.drop("batch")
    now = earliest_audits(before.unionByName(brought))
    return before.withColumn("sign", F.lit(-1)).unionByName(now.withColumn("sign", F.lit(1)))


def audit_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(AUDIT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))


def start_first_outcomes(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, available_now: bool = True):
    """Start maintaining first outcomes into ``store_dir``; returns the streaming query."""
    writer = (audit_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(lambda audits, batch_id: add_audits(audits, batch_id, store_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_first_outcomes(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current first-outcome rows."""
    return earliest_audits(read_batches(spark, store_dir, FIRST_SCHEMA))
