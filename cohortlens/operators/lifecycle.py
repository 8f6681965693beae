"""Reports that follow members over their whole life: from application to lasting revenue and support."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import add_months, local_wall_time, month_start
from cohortlens.operators.churn import signup_cohorts


def onboarding_funnel(audits: DataFrame, sources: DataFrame, users: DataFrame, revenue_entries: DataFrame,
                      days: int = 180, tz: str = "America/Los_Angeles") -> DataFrame:
    """Per month of first application and channel: applicants, approved, opened an account, retained.

    Each stage counts only applicants who passed the one before.  Retained ones
    earn revenue ``days`` or more after opening.  Test users are left out;
    applicants who never became members are not.
    """
    applicants = (audits.where(F.col("user_id").isNotNull()).groupBy("user_id")
                  .agg(F.min("audited_at").alias("first"), F.max(F.coalesce(F.col("status") == "ACTIVE", F.lit(False))).alias("approved")))
    members = users.groupBy("user_id").agg(
        F.max(F.coalesce(~F.col("is_test_user"), F.lit(False))).alias("real"), F.min("first_account_open_date").alias("opened_on"))
    earning = revenue_entries.where(F.col("revenue_est") > 0).groupBy("user_id").agg(F.max("date").alias("last_earned"))
    channels = sources.groupBy("user_id").agg(F.min("channel").alias("channel"))
    rows = (applicants.join(members, "user_id", "left").where(F.coalesce("real", F.lit(True)))
            .join(earning, "user_id", "left").join(channels, "user_id", "left"))
    opened = F.col("approved") & F.col("opened_on").isNotNull()
    retained = opened & (F.date_diff("last_earned", "opened_on") >= days)
    return rows.groupBy(month_start(local_wall_time(F.col("first"), tz)).alias("month"),
                        F.coalesce("channel", F.lit("unknown")).alias("channel")).agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if("approved").alias("approved"),
        F.count_if(opened).alias("opened"), F.count_if(retained).alias("retained"))


def cohort_lifetime_value(monthly: DataFrame, users: DataFrame, house_accounts: DataFrame, end: dt.date) -> DataFrame:
    """Per sign-up month and months since: revenue, its running total, and that per member.

    Every cohort has a row for each month before ``end``, with or without
    revenue.  The company's own accounts are no members.
    """
    own = house_accounts.where(F.col("user_id").isNotNull()).select("user_id")
    cohorts = signup_cohorts(users.join(own, "user_id", "left_anti")).where(F.col("cohort_month") < F.lit(end))
    earned = (monthly.join(cohorts, "user_id").where(F.col("month") >= F.col("cohort_month"))
              .groupBy("cohort_month", "month").agg(F.sum("revenue_est").alias("earned")))
    months = F.explode(F.sequence("cohort_month", F.lit(add_months(end, -1)), F.expr("interval 1 month"))).alias("month")
    upto = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members"))
            .select("cohort_month", "members", months)
            .join(earned, ["cohort_month", "month"], "left")
            .withColumn("revenue_est", F.coalesce("earned", F.lit(0)).cast("decimal(38,2)"))
            .withColumn("cumulative_revenue", F.sum("revenue_est").over(upto).cast("decimal(38,2)"))
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "members", "revenue_est", "cumulative_revenue",
                    (F.col("cumulative_revenue").cast("double") / F.col("members")).alias("revenue_per_member")))


def support_by_status(statuses: DataFrame, calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Per month and lifecycle status of the month before: members, and how many contacted support.

    Contacts of people without a status then count as ``none``.  Months without
    any contact, or without any status before, are left out.  ``statuses`` has
    one row for each member and month, so one full join with the contacts
    counts members and contacts alike, and ``statuses`` is computed once.
    """
    before = statuses.select("user_id", F.add_months("month", 1).alias("month"), "status")
    both = calls.select("user_id", "created_at", "contact_type").unionByName(messages.select("user_id", "created_at", "contact_type"))
    contacts = (both.groupBy(month_start(F.col("created_at")).alias("month"), "user_id")
                .agg(F.count_if(F.col("contact_type") == "call").alias("calls"), F.count_if(F.col("contact_type") == "chat").alias("messages")))
    zero = F.lit(0).cast("bigint")
    counts = (before.join(contacts, ["month", "user_id"], "full").where(F.col("month").isNotNull())
              .groupBy("month", F.coalesce("status", F.lit("none")).alias("status"))
              .agg(F.when(F.count("status") > 0, F.count("user_id")).alias("members"), F.count("calls").alias("contacting_members"),
                   *[F.coalesce(F.sum(c), zero).alias(c) for c in ("calls", "messages")]))
    month = Window.partitionBy("month")
    return (counts.withColumns({"_members": F.count("members").over(month), "_contacting": F.sum("contacting_members").over(month)})
            .where((F.col("_members") > 0) & (F.col("_contacting") > 0)).drop("_members", "_contacting")
            .withColumn("contact_rate", F.col("contacting_members") / F.col("members")))
