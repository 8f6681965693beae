"""How long members stay, from those who left and those who are still there."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def member_times(ledger: DataFrame) -> DataFrame:
    """(user_id, months_since, churned) of every user of a churn ledger.

    Months from the first ledger month to the first churn or closure, where
    ``churned`` is true, or else to the last ledger month.
    """
    left = (F.col("churned") == 1) | (F.col("last_churn") == 1)
    spans = ledger.groupBy("user_id").agg(F.min("month").alias("first"), F.max("month").alias("last"), F.min(F.when(left, F.col("month"))).alias("left"))
    return spans.select("user_id", F.months_between(F.coalesce("left", "last"), "first").cast("int").alias("months_since"),
                        F.col("left").isNotNull().alias("churned"))


def survival_curves(times: DataFrame, by: Sequence[str]) -> DataFrame:
    """The product-limit estimate for each ``by`` group of :func:`member_times`.

    A row for every month from 0 to the group's longest time: members at risk,
    those who churn then, the chance of staying longer, and its standard error
    (Greenwood's), null once nobody is left.  Members are counted by month before
    anything else, so the curves are worked out from a few rows a group.
    """
    ended = times.groupBy(*by, "months_since").agg(F.count(F.lit(1)).alias("ended"), F.count_if("churned").alias("churned"))
    months = ended.groupBy(*by).agg(F.max("months_since").alias("longest")).select(
        *by, F.explode(F.sequence(F.lit(0), "longest")).alias("months_since"))
    rows = months.join(ended, [*by, "months_since"], "left").fillna(0, ["ended", "churned"])
    upto = Window.partitionBy(*by).orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    onward = Window.partitionBy(*by).orderBy(F.desc("months_since")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("at_risk", F.sum("ended").over(onward))
    stays = F.col("at_risk") - F.col("churned")
    rows = (rows.withColumn("survival", F.product(stays / F.col("at_risk")).over(upto))
            .withColumn("spread", F.sum(F.try_divide(F.col("churned"), F.col("at_risk").cast("double") * stays)).over(upto)))
    return rows.select(*by, "months_since", "at_risk", "churned", "survival",
                       F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread")).alias("std_error"))


def member_survival(ledger: DataFrame, users: DataFrame, house_accounts: DataFrame, sources: DataFrame) -> DataFrame:
    """Survival of the members from each application channel, without test users and the company's own accounts."""
    members = (users.where(~F.col("is_test_user")).select("user_id").distinct()
               .join(house_accounts.select("user_id"), "user_id", "left_anti"))
    channels = sources.groupBy("user_id").agg(F.min("channel").alias("channel"))
    times = member_times(ledger).join(members, "user_id", "left_semi").join(channels, "user_id", "left")
    return survival_curves(times.withColumn("channel", F.coalesce("channel", F.lit("unknown"))), ["channel"])


# ``{ledger}`` is a statement that returns the churn ledger.
MEMBER_SURVIVAL_SQL = """
WITH l AS ({ledger}),
t AS (SELECT user_id, min(month) AS first, max(month) AS last, min(month) FILTER (churned = 1 OR last_churn = 1) AS gone FROM l GROUP BY 1),
m AS (SELECT coalesce(s.channel, 'unknown') AS channel, CAST(date_diff('month', first, coalesce(gone, last)) AS INTEGER) AS k, gone IS NOT NULL AS churns
      FROM t JOIN bank_users u USING (user_id) LEFT JOIN application_sources s USING (user_id)
      WHERE u.is_test_user = false AND user_id NOT IN (SELECT user_id FROM house_accounts WHERE user_id IS NOT NULL)),
g AS (SELECT channel, unnest(range(0, max(k) + 1)) AS n FROM m GROUP BY 1),
r AS (SELECT g.channel, CAST(n AS INTEGER) AS months_since, count(*) AS at_risk, count(*) FILTER (k = n AND churns) AS churned
      FROM g JOIN m ON m.channel = g.channel AND k >= n GROUP BY 1, 2),
p AS (SELECT *, product(1 - churned / at_risk) OVER w AS survival,
             sum(CASE WHEN churned < at_risk THEN churned / (CAST(at_risk AS DOUBLE) * (at_risk - churned)) END) OVER w AS spread
      FROM r WINDOW w AS (PARTITION BY channel ORDER BY months_since))
SELECT channel, months_since, at_risk, churned, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM p"""
