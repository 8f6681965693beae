"""How far published churn reports move once late revenue is in.

The report on a month is first published on the 15th of the month after, from
the entries posted until then.  Entries that are posted later change it: they
add members to the month, or change their revenue and so their status.

Each entry is first known to one report, so the entries are summed per user,
month and first report.  A report that knew all of a user's revenue up to its
month says the same of the user as today's.  For the others the user's months
are summed as they were known, and labelled by the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.spreading import spread
from cohortlens.functions.time import as_col, month_start
from cohortlens.operators import churn
from cohortlens.session import checkpoint_root

PUBLISHED_ON = 15  # day of the month after


def first_known_revenue(revenue_entries: DataFrame, as_of, published_on: int = PUBLISHED_ON) -> DataFrame:
    """Revenue per (user_id, month, report): the entries that the report on the month ``report`` is the first to know."""
    posted = F.to_date("posted_at")
    # A report knows what was posted before its day; the month before this posting's, or this one.
    known = F.when(F.dayofmonth(posted) < published_on, F.add_months(month_start(posted), -1)).otherwise(month_start(posted))
    entries = revenue_entries.where(F.col("date") < month_start(as_col(as_of))).select("entry_id", "user_id", "date", "revenue_est", "posted_at")
    return (churn.unique_entries(entries)
            .groupBy("user_id", month_start(F.col("date")).alias("month"),
                     F.greatest(month_start(F.col("date")), known).alias("report"))
            .agg(F.sum("revenue_est").alias("revenue_est")))


def incomplete_reports(first_known: DataFrame, as_of) -> DataFrame:
    """(user_id, report) of every report before ``as_of``'s month that lacked some of the user's revenue up to its month."""
    last = F.add_months(F.least("report", month_start(as_col(as_of))), -1)
    return (first_known.where(F.col("report") > F.col("month"))
            .select("user_id", F.explode(F.sequence("month", last, F.expr("interval 1 month"))).alias("report")).distinct())


def revenue_as_published(first_known: DataFrame, reports: DataFrame, rows: int) -> DataFrame:
    """For each of ``reports`` (user_id, report) the revenue of the user's last ``rows`` months as known to it.

    A user has at most one sum for each pair of months, however many entries stand behind it.
    """
    sums = spread(first_known.select("user_id", "month", F.col("report").alias("known"), "revenue_est"), "user_id")
    newest = Window.partitionBy("user_id", "report").orderBy(F.col("month").desc())
    return (reports.join(sums, "user_id").where((F.col("month") <= F.col("report")) & (F.col("known") <= F.col("report")))
            .groupBy("user_id", "report", "month").agg(F.sum("revenue_est").alias("revenue_est"))
            .withColumn("turn", F.row_number().over(newest)).where(F.col("turn") <= rows).drop("turn"))


def _labelled(monthly: DataFrame, periods: int, new_periods: int) -> DataFrame:
    """The ledger of monthly revenue; a status does not depend on closed accounts."""
    no_closures = monthly.where(F.lit(False)).select("user_id", "month", F.lit(1).alias("closed"))
    deltas = churn.revenue_deltas(churn.rolling_revenue(monthly, no_closures, periods))
    return churn.churn_ledger(deltas, new_periods).select("user_id", "month", "status", "churned", "revenue_est")


def report_revisions(revenue_entries: DataFrame, as_of, periods: int = 3, new_periods: int = 3,
                     published_on: int = PUBLISHED_ON) -> DataFrame:
    """Per month the churn rate and revenue as first published and as of ``as_of``, and the members behind the change.

    ``relabelled_members`` have another status today, ``added_members`` were
    unknown to the first report.  A report without active members has no figures.
    """
    checkpoint_root(revenue_entries.sparkSession)
    known = first_known_revenue(revenue_entries, as_of, published_on).checkpoint()
    today = _labelled(known.groupBy("user_id", "month").agg(F.sum("revenue_est").alias("revenue_est")), periods, new_periods)
    reports = incomplete_reports(known, as_of)
    # Each report has users of its own, with the months that its newest status depends on.
    published = revenue_as_published(known, reports, max(periods, new_periods) + 1)
    recomputed = (_labelled(published.select(F.struct("user_id", "report").alias("user_id"), "month", "revenue_est"), periods, new_periods)
                  .where(F.col("month") == F.col("user_id.report"))
                  .select("user_id.user_id", "month", F.struct("status", "churned", "revenue_est").alias("recomputed")))
    changed = (reports.select("user_id", F.col("report").alias("month"), F.lit(True).alias("changed"))
               .join(recomputed, ["user_id", "month"], "left"))
    both = (spread(today.select("user_id", "month", F.struct("status", "churned", "revenue_est").alias("today")), "user_id", "month")
            .join(changed, ["user_id", "month"], "left")
            .withColumn("first", F.when(F.col("changed"), F.col("recomputed")).otherwise(F.col("today"))))

    def figures(report: str, prefix: str) -> list[F.Column]:
        active = F.col(f"{report}.status") != "dormant"
        return [F.avg(F.when(active, F.col(f"{report}.churned"))).cast("double").alias(f"{prefix}churn_rate"),
                F.when(F.count_if(active) > 0, F.sum(f"{report}.revenue_est")).cast("decimal(38,2)").alias(f"{prefix}revenue_est")]

    return (both.groupBy("month").agg(
        *figures("first", "first_"), *figures("today", ""),
        F.count_if(F.col("first.status") != F.col("today.status")).cast("bigint").alias("relabelled_members"),
        F.count_if(F.col("first").isNull()).cast("bigint").alias("added_members"))
        .where(F.col("churn_rate").isNotNull())
        .select("month", "first_churn_rate", "churn_rate", "first_revenue_est", "revenue_est", "relabelled_members", "added_members"))
