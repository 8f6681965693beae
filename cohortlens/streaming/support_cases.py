"""Live grouping of members' calls and chats into support cases.

A case goes on while less than ``pause`` lies between a member's contacts.  Both
contact tables are read as one stream.  Each micro-batch makes the cases of its
members anew from all their contacts, so a late contact may extend a case, join two
or stand between others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.experiments import TOUCH_COLUMNS, qualifying_calls, qualifying_messages
from cohortlens.streaming.batches import newest_rows, read_batches, regroup

PAUSE = dt.timedelta(hours=24)
CALL_SCHEMA = ("call_id string, uniqueid bigint, user_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
               "duration bigint, src string, lastdata string")
MESSAGE_SCHEMA = "uuid string, chat_uuid string, user_id bigint, created_at timestamp_ntz, sender string, subject string"
CASE_SCHEMA = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, calls bigint, messages bigint, threads bigint"

# The same from the whole tables of contacts, given as a table or view ``contacts``.
SUPPORT_CASES_SQL = """
WITH marked AS (SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 24 HOUR, true) AS opens
                FROM contacts WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY created_at RANGE UNBOUNDED PRECEDING) AS n FROM marked)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) FILTER (contact_type = 'call') AS calls,
       count(*) FILTER (contact_type = 'chat') AS messages, count(DISTINCT thread_id) AS threads FROM numbered GROUP BY user_id, n"""


def support_cases(touches: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Cases from contacts (:data:`TOUCH_COLUMNS`), each contact counted once."""
    # A session window also joins contacts that lie exactly its gap apart.
    gap = f"{pause // dt.timedelta(microseconds=1) - 1} microseconds"
    return (touches.dropDuplicates(["user_id", "contact_type", "touch_id"])
            .groupBy("user_id", F.session_window("created_at", gap))
            .agg(F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
                 F.count_if(F.col("contact_type") == "call").alias("calls"), F.count_if(F.col("contact_type") == "chat").alias("messages"),
                 F.count_distinct("thread_id").alias("threads"))
            .drop("session_window"))


def start_support_cases(spark: SparkSession, calls_dir: str, messages_dir: str, agent_hours: DataFrame, state_dir: str,
                        checkpoint_dir: str, files_per_batch: int = 1, available_now: bool = True):
    """Start grouping the contacts that arrive in the two folders; returns the streaming query."""
    def stream(folder: str, schema: str, name: str) -> DataFrame:
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
        return rows.select(F.struct("*").alias(name))

    both = stream(calls_dir, CALL_SCHEMA, "call").unionByName(stream(messages_dir, MESSAGE_SCHEMA, "message"), allowMissingColumns=True)

    def per_batch(contacts: DataFrame, batch_id: int) -> None:
        calls = qualifying_calls(contacts.where("call is not null").select("call.*"), agent_hours, None)
        messages = qualifying_messages(contacts.where("message is not null").select("message.*"), None)
        regroup(calls.unionByName(messages).select(*TOUCH_COLUMNS), f"{state_dir}/contacts", f"{state_dir}/cases", "user_id",
                batch_id, support_cases)

    writer = both.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_support_cases(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current cases: user_id, started_at, ended_at, calls, messages, threads."""
    return newest_rows(read_batches(spark, f"{state_dir}/cases", CASE_SCHEMA), "user_id")
