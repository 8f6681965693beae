"""Live watch over applications that wait too long in identity verification.

Each micro-batch makes the reviews of its applicants anew from all their audits, so
an audit that comes late corrects or withdraws what was reported.  Whether an open
review has waited too long depends on the newest audit of anybody: once that is a
day later, the application is reported without any further audit of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.applications import application_reviews, review_events, stuck_applications
from cohortlens.streaming.batches import newest_rows, read_batches, regroup, write_batch
from cohortlens.streaming.streaming_first import audit_stream

REVIEW_SCHEMA = "user_id bigint, waiting_since timestamp_ntz, decided_at timestamp_ntz"


def start_stuck_applications(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1, available_now: bool = True):
    """Start the watch over audits that arrive in ``source_dir``; returns the streaming query."""
    def per_batch(audits: DataFrame, batch_id: int) -> None:
        regroup(review_events(audits), f"{state_dir}/events", f"{state_dir}/reviews", "user_id", batch_id, application_reviews)
        write_batch(audits.agg(F.max("audited_at").alias("latest")), f"{state_dir}/clock", batch_id)

    writer = (audit_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_stuck_applications(spark: SparkSession, state_dir: str) -> DataFrame:
    """(user_id, waiting_since, decided_at) of all reviews that took, or have taken, more than a day."""
    reviews = newest_rows(read_batches(spark, f"{state_dir}/reviews", REVIEW_SCHEMA), "user_id")
    latest = read_batches(spark, f"{state_dir}/clock", "latest timestamp_ntz").agg(F.max("latest").alias("latest"))
    return stuck_applications(reviews.crossJoin(F.broadcast(latest)), F.col("latest")).drop("latest")
