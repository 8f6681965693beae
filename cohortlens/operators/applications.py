"""How long account applications wait for a decision."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Outcomes that send an application into identity verification, and those that decide it.
REVIEWS = ("IDV", "AUTO_IDV")
DECISIONS = ("ACTIVE", "REJECTED")
PATIENCE = dt.timedelta(hours=24)


def review_events(audits: DataFrame) -> DataFrame:
    """(user_id, audited_at, decided) of the audits that open or close a review, each once."""
    return (audits.where(F.col("user_id").isNotNull() & F.col("audited_at").isNotNull() & F.col("status").isin(*REVIEWS, *DECISIONS))
            .select("user_id", "audited_at", F.col("status").isin(*DECISIONS).alias("decided")).distinct())


def application_reviews(events: DataFrame) -> DataFrame:
    """(user_id, waiting_since, decided_at) of every review; decided_at is null while it is open.

    An applicant's first review audit after a decision, or of all, opens a review,
    and the next decision closes it.  At one instant reviews come before decisions.
    """
    in_order = Window.partitionBy("user_id").orderBy("audited_at", "decided")
    # Of a run of equal events only the first changes anything; reviews and decisions then take turns.
    before = F.coalesce(F.lag("decided").over(in_order), F.lit(True))
    turns = events.distinct().withColumn("_before", before).where(F.col("decided") != F.col("_before"))
    return (turns.withColumn("decided_at", F.lead("audited_at").over(in_order)).where(~F.col("decided"))
            .select("user_id", F.col("audited_at").alias("waiting_since"), "decided_at"))


def stuck_applications(reviews: DataFrame, latest: Column, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """The reviews that were still open after ``patience``, where ``latest`` is the time up to which audits are known."""
    return reviews.where(F.coalesce("decided_at", latest) > F.col("waiting_since") + F.lit(patience))


# The same from the whole table of audits.
STUCK_APPLICATIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, audited_at, status IN ('ACTIVE', 'REJECTED') AS decided FROM application_audit
           WHERE status IN ('IDV', 'AUTO_IDV', 'ACTIVE', 'REJECTED')),
r AS (SELECT e.*, (SELECT min(d.audited_at) FROM e d WHERE d.user_id = e.user_id AND d.decided AND d.audited_at >= e.audited_at) AS decided_at
      FROM e WHERE NOT decided)
SELECT user_id, min(audited_at) AS waiting_since, decided_at FROM r GROUP BY user_id, decided_at
HAVING coalesce(decided_at, (SELECT max(audited_at) FROM application_audit)) > min(audited_at) + INTERVAL 24 HOUR"""
