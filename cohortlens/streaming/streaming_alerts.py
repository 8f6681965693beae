"""Live outcome alerts: the hourly alert series kept current as audits stream in.

Each micro-batch adds its audits to the store of first outcomes
(:mod:`cohortlens.streaming.streaming_first`) and takes from it the first rows
that its applicants had before (sign -1) and have now (sign 1).  These give
signed changes per hour, stored as the batch's partition.  The hourly counts are
the sums of all changes, and rates, scores and labels follow from them, so the
series is worked out from a table as small as the number of hours that batches touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.time import as_col, to_datetime_value
from cohortlens.operators import alerts
from cohortlens.streaming.streaming_first import FIRST_SCHEMA, add_audits, audit_stream, first_outcome_changes
from cohortlens.streaming.batches import read_batches, write_batch


CHANGES_SCHEMA = ("applied_hour timestamp_ntz, " + ", ".join(f"{name} long" for name, _ in alerts.OUTCOMES)
                  + ", applicants long")


def _in_window(rows: DataFrame, since, as_of) -> DataFrame:
    lo = as_col(to_datetime_value(since))
    hi = as_col(alerts.hour_cutoff(as_of))
    return rows.where((F.col("audited_at") > lo) & (F.col("audited_at") < hi))


def start_outcome_alerts(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                         since, as_of, tz: str = "America/Los_Angeles", files_per_batch: int = 1,
                         available_now: bool = True):
    """Start the live alert job; first outcomes and hourly changes live under ``state_dir``."""
    def per_batch(audits: DataFrame, batch_id: int) -> None:
        add_audits(audits, batch_id, f"{state_dir}/first")
        changes = first_outcome_changes(spark, f"{state_dir}/first", batch_id)
        write_batch(alerts.hourly_outcome_deltas(_in_window(changes, since, as_of), tz), f"{state_dir}/hourly", batch_id)

    writer = (audit_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_outcome_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current alert series."""
    changes = read_batches(spark, f"{state_dir}/hourly", CHANGES_SCHEMA)
    return alerts.alert_history_from_hourly(alerts.summed_hourly(changes))
