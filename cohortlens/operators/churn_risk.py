"""The chance that an active member churns within the next months, learned from earlier months.

A user-month is described by what the revenue up to then says: how many months
the member has been idle, how many of the last twelve were, how long the
member has been enrolled, and whether the member churned before.  There are few
distinct descriptions.  Past months are counted by description and by whether a
churn followed, and a logistic regression is fitted to the counts, so training
costs the same for any number of members.

Only months whose outcome was known by the scored month teach, and only the
newest ones, since the share of members who churn drifts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import add_months
from cohortlens.operators import churn
from cohortlens.session import checkpoint_root

FEATURES = ("idle_one", "idle_more", "idle_of_twelve", "enrolled", "came_back")


def described_months(monthly: DataFrame) -> DataFrame:
    """(user_id, month, status, churned) with the ``FEATURES`` of every user-month."""
    no_closures = monthly.where(F.lit(False)).select("user_id", "month", F.lit(1).alias("closed"))
    ledger = churn.churn_ledger(churn.revenue_deltas(churn.rolling_revenue(monthly, no_closures)))
    by_month = Window.partitionBy("user_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    idle = F.coalesce(F.col("revenue_est") == 0, F.lit(True))
    since = F.col("months_enrolled") - F.coalesce(F.max(F.when(~idle, F.col("months_enrolled"))).over(so_far), F.lit(0))
    return ledger.select(
        "user_id", "month", "status", "churned",
        (since == 1).cast("double").alias("idle_one"), (since > 1).cast("double").alias("idle_more"),
        F.sum(idle.cast("double")).over(by_month.rowsBetween(-11, 0)).alias("idle_of_twelve"),
        F.floor(F.log2("months_enrolled")).cast("double").alias("enrolled"),
        F.max("churned").over(so_far).cast("double").alias("came_back"))


def churn_risk_scores(monthly: DataFrame, month: dt.date, horizon: int = 3, taught_months: int = 6) -> DataFrame:
    """(user_id, churn_probability) of the members who are new or in use in ``month``.

    ``monthly`` is :func:`churn.monthly_revenue`; rows after ``month`` are not
    read.  The probability is that of a churned month among the ``horizon``
    months after it.  Where the past has no churn, or nothing else, every member
    gets the smoothed share.
    """
    checkpoint_root(monthly.sparkSession)
    rows = described_months(monthly.where(F.col("month") <= F.lit(month))).where(
        F.col("month") > F.lit(add_months(month, -horizon - taught_months))).checkpoint()
    active = rows.where(F.col("status").isin(*churn.ACTIVE_STATUSES))
    churns = (rows.where("churned = 1")
              .select("user_id", F.explode(F.array(*[F.add_months("month", -k) for k in range(1, horizon + 1)])).alias("month"))
              .distinct().withColumn("followed", F.lit(1.0)))
    counts = (active.where(F.col("month") <= F.lit(add_months(month, -horizon)))
              .join(churns, ["user_id", "month"], "left")
              .groupBy(*FEATURES, F.coalesce("followed", F.lit(0.0)).alias("followed"))
              .agg(F.count(F.lit(1)).cast("double").alias("members")).checkpoint())
    seen = {r["followed"]: r["n"] for r in counts.groupBy("followed").agg(F.sum("members").alias("n")).collect()}
    scored = active.where(F.col("month") == F.lit(month))
    if len(seen) < 2:
        share = (seen.get(1.0, 0.0) + 1) / (sum(seen.values()) + 2)
        return scored.select("user_id", F.lit(share).alias("churn_probability"))
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="followed", weightCol="members", regParam=1e-4).fit(gather.transform(counts))
    return model.transform(gather.transform(scored)).select(
        "user_id", vector_to_array("probability")[1].alias("churn_probability"))
