"""Revenue by the state that each account was in on the day of the revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import as_col, month_start
from cohortlens.operators.churn import unique_entries


def state_days(account_history: DataFrame) -> DataFrame:
    """(user_id, date, account_state): the last state that an account entered on each day with a change."""
    last = F.max_by("account_state_id", F.struct("changed_at", "change_id"))
    return account_history.groupBy("user_id", F.to_date("changed_at").alias("date")).agg(last.alias("account_state"))


def revenue_by_account_state(revenue_entries: DataFrame, account_history: DataFrame, as_of) -> DataFrame:
    """Per finished month and account state: members with entries, and their revenue.

    The state on a day is the one entered last by its end, ``none`` before the
    first.  Entries and changes are first reduced to one row per user and day.
    Days of both kinds are then sorted together and each takes the newest state
    so far, so no entry is compared with a range of changes, and a house account
    with very many entries has no more rows than days.
    """
    entries = unique_entries(revenue_entries.where(F.col("date") < month_start(as_col(as_of)))
                             .select("entry_id", "user_id", "date", "revenue_est"))
    earned = entries.groupBy("user_id", "date").agg(F.sum("revenue_est").alias("revenue_est")).withColumn("has_entry", F.lit(True))
    days = earned.unionByName(state_days(account_history), allowMissingColumns=True)
    # On the day of a change its state comes before the entries.
    so_far = Window.partitionBy("user_id").orderBy("date", F.col("has_entry").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    held = (days.withColumn("account_state", F.coalesce(F.last("account_state", ignorenulls=True).over(so_far), F.lit("none")))
            .where("has_entry"))
    per_user = held.groupBy("user_id", F.trunc("date", "month").alias("month"), "account_state").agg(F.sum("revenue_est").alias("revenue_est"))
    return per_user.groupBy("month", "account_state").agg(
        F.count("user_id").alias("members"), F.sum("revenue_est").cast("decimal(38,2)").alias("revenue_est"))


REVENUE_BY_ACCOUNT_STATE_SQL = """
WITH e AS (SELECT DISTINCT entry_id, user_id, date, revenue_est FROM revenue_entries WHERE date < DATE '{cutoff}'),
s AS (SELECT e.*, coalesce((SELECT arg_max(h.account_state_id, (h.changed_at, h.change_id)) FROM account_history h
                            WHERE h.user_id = e.user_id AND h.changed_at < e.date + INTERVAL 1 DAY), 'none') AS account_state FROM e)
SELECT CAST(date_trunc('month', date) AS DATE) AS month, account_state, count(DISTINCT user_id) AS members,
       CAST(sum(revenue_est) AS DECIMAL(38,2)) AS revenue_est FROM s GROUP BY 1, 2"""
