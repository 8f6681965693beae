"""Why the churn rate moved: another mix of members, or other rates within segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Segments by months enrolled, each from its first month on.
TENURES = ((13, "13+"), (4, "4-12"), (1, "1-3"))


def segment_months(ledger: DataFrame, sources: DataFrame) -> DataFrame:
    """(month, dimension, segment, rows, churned) of the ledger's user-months that are not dormant.

    User-months are first counted by all dimensions together; what follows
    reads those few counts.
    """
    known = sources.groupBy("user_id").agg(F.min("channel").alias("channel"), F.min("region").alias("region"))
    tenure = F.coalesce(*[F.when(F.col("months_enrolled") >= first, name) for first, name in TENURES])
    cube = (ledger.where(F.col("status") != "dormant").join(known, "user_id", "left")
            .groupBy("month", F.coalesce("channel", F.lit("unknown")).alias("channel"), F.coalesce("region", F.lit("unknown")).alias("region"),
                     tenure.alias("tenure"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("churned").alias("churned")))
    segment = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in ("channel", "region", "tenure")]))
    return (cube.select("month", segment.alias("s"), "rows", "churned").groupBy("month", "s.dimension", "s.segment")
            .agg(F.sum("rows").alias("rows"), F.sum("churned").alias("churned")))


def _with_month_before(counts: DataFrame) -> DataFrame:
    """``counts`` beside those of the month before, as ``prev_rows`` and ``prev_churned``.

    Each count goes under its own month and under the next, which takes one
    pass over ``counts`` where a join with itself would compute them again.
    """
    now, before = F.col("later") == 0, F.col("later") == 1
    return (counts.where(F.col("month").isNotNull()).withColumn("later", F.explode(F.array(F.lit(0), F.lit(1))))
            .groupBy(F.add_months("month", F.col("later")).alias("month"), "dimension", "segment")
            .agg(F.sum(F.when(now, F.col("rows"))).alias("rows"), F.sum(F.when(now, F.col("churned"))).alias("churned"),
                 F.sum(F.when(before, F.col("rows"))).alias("prev_rows"), F.sum(F.when(before, F.col("churned"))).alias("prev_churned")))


def churn_drivers(ledger: DataFrame, sources: DataFrame) -> DataFrame:
    """Per month, dimension and segment: its share and churn rate, now and a month before, and what they did to the overall rate.

    Over a dimension's segments both effects sum to the change of the overall
    rate.  A segment without members in one of the months has its other month's
    rate there.
    """
    whole = Window.partitionBy("month", "dimension")
    total, prev_total = F.sum("rows").over(whole), F.sum("prev_rows").over(whole)
    both = (_with_month_before(segment_months(ledger, sources))
            .withColumns({"all": total, "overall": F.sum("churned").over(whole) / total,
                          "prev_all": prev_total, "prev_overall": F.sum("prev_churned").over(whole) / prev_total})
            .where(F.col("all").isNotNull() & F.col("prev_all").isNotNull()))
    rate, prev_rate = F.try_divide("churned", "rows"), F.try_divide("prev_churned", "prev_rows")
    shares = both.select(
        "month", "dimension", "segment", "overall", "prev_overall",
        (F.coalesce("prev_rows", F.lit(0)) / F.col("prev_all")).alias("prev_share"), (F.coalesce("rows", F.lit(0)) / F.col("all")).alias("share"),
        F.coalesce(prev_rate, rate).alias("prev_churn_rate"), F.coalesce(rate, prev_rate).alias("churn_rate"))
    middle = (F.col("churn_rate") + F.col("prev_churn_rate") - F.col("overall") - F.col("prev_overall")) / 2
    return shares.select(
        "month", "dimension", "segment", "prev_share", "share", "prev_churn_rate", "churn_rate",
        ((F.col("share") - F.col("prev_share")) * middle).alias("mix_effect"),
        ((F.col("churn_rate") - F.col("prev_churn_rate")) * (F.col("share") + F.col("prev_share")) / 2).alias("rate_effect"))


# ``{ledger}`` is a statement that returns the churn ledger.
CHURN_DRIVERS_SQL = """
WITH l AS ({ledger}),
r AS (SELECT l.month, churned, coalesce(s.channel, 'unknown') AS channel, coalesce(s.region, 'unknown') AS region,
             CASE WHEN months_enrolled <= 3 THEN '1-3' WHEN months_enrolled <= 12 THEN '4-12' ELSE '13+' END AS tenure
      FROM l LEFT JOIN application_sources s USING (user_id) WHERE status <> 'dormant'),
d AS (SELECT month, churned, 'channel' AS dimension, channel AS segment FROM r UNION ALL SELECT month, churned, 'region', region FROM r
      UNION ALL SELECT month, churned, 'tenure', tenure FROM r),
c AS (SELECT month, dimension, segment, count(*) AS n, avg(churned) AS rate FROM d GROUP BY ALL),
m AS (SELECT month, count(*) AS n, avg(churned) AS rate FROM r GROUP BY 1),
k AS (SELECT DISTINCT m.month, c.dimension, c.segment FROM c JOIN m ON c.month IN (m.month, CAST(m.month - INTERVAL 1 MONTH AS DATE))),
x AS (SELECT k.month, k.dimension, k.segment, coalesce(p.n, 0) / pm.n AS prev_share, coalesce(c.n, 0) / m.n AS share,
             coalesce(p.rate, c.rate) AS prev_churn_rate, coalesce(c.rate, p.rate) AS churn_rate, m.rate AS overall, pm.rate AS prev_overall
      FROM k JOIN m ON m.month = k.month JOIN m pm ON pm.month = CAST(k.month - INTERVAL 1 MONTH AS DATE)
      LEFT JOIN c ON c.month = k.month AND c.dimension = k.dimension AND c.segment = k.segment
      LEFT JOIN c p ON p.month = pm.month AND p.dimension = k.dimension AND p.segment = k.segment)
SELECT month, dimension, segment, prev_share, share, prev_churn_rate, churn_rate,
       (share - prev_share) * ((prev_churn_rate + churn_rate) / 2 - (prev_overall + overall) / 2) AS mix_effect,
       (churn_rate - prev_churn_rate) * (prev_share + share) / 2 AS rate_effect FROM x"""
