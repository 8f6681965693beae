"""Acquisition growth: daily sign-ups, running totals, period growth and milestones.

The daily series is aggregated from the member table first and only then
joined to a calendar spine, so the join and the running-total window touch
one row per day.  The spine is generated from the date range itself, which
also bounds the size of the broadcast daily counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import to_date_value


def _signups(users: DataFrame, start, as_of) -> DataFrame:
    lo, hi = to_date_value(start), to_date_value(as_of)
    return users.where((F.col("is_test_user") == F.lit(False))
                       & (F.col("customer_created_date") >= F.lit(lo))
                       & (F.col("customer_created_date") <= F.lit(hi)))


def calendar_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, column ``date``."""
    lo, hi = to_date_value(start), to_date_value(end)
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))


def _running(daily: DataFrame, spark: SparkSession, start, as_of) -> DataFrame:
    spine = calendar_spine(spark, start, as_of)
    days = spine.join(F.broadcast(daily), "date", "left")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = days.select("date", F.coalesce("num_users", F.lit(0)).cast("bigint").alias("num_users"))
    out = out.withColumn("cumulative_users", F.sum("num_users").over(w).cast("bigint"))
    return out.where(F.col("cumulative_users") > 0)


def cumulative_users(users: DataFrame, start, as_of) -> DataFrame:
    """Distinct non-test sign-ups per day from ``start`` to ``as_of`` and their running total.

    Empty days are kept once the total is positive; days before the first
    sign-up are dropped; members created before ``start`` are never counted.
    """
    daily = (_signups(users, start, as_of)
             .groupBy(F.col("customer_created_date").alias("date"))
             .agg(F.count_distinct("user_id").alias("num_users")))
    return _running(daily, users.sparkSession, start, as_of)


def approx_daily_acquisition(users: DataFrame, start, as_of, log_buckets: int = 14) -> DataFrame:
    """As :func:`cumulative_users`, counting each day's members with HyperLogLog sketches (about 1% off)."""
    daily = (_signups(users, start, as_of)
             .groupBy(F.col("customer_created_date").alias("date"))
             .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_buckets))).alias("num_users")))
    return _running(daily, users.sparkSession, start, as_of)


def growth_series(cumulative: DataFrame, days: int = 30) -> DataFrame:
    """Every row's gain over the row ``days`` rows earlier, and that gain ÷ the earlier total."""
    w = Window.orderBy("date")
    earlier = F.lag("cumulative_users", days).over(w)
    return cumulative.select(
        "date", "cumulative_users",
        (F.col("cumulative_users") - earlier).cast("bigint").alias(f"new_users_{days}"),
        F.try_divide((F.col("cumulative_users") - earlier).cast("double"), earlier.cast("double"))
        .alias(f"growth_{days}"))


def period_growth(cumulative: DataFrame, days: int = 30) -> DataFrame:
    """The last row's gain over ``days`` rows earlier and the relative growth; null when too short."""
    g = growth_series(cumulative, days)
    return (g.orderBy(F.col("date").desc()).limit(1)
            .select("date", "cumulative_users",
                    F.col(f"new_users_{days}").alias("new_users"),
                    F.col(f"growth_{days}").alias("growth")))


def milestone_frame(spark: SparkSession, milestones: Iterable[tuple[dt.date, str]]) -> DataFrame:
    return spark.createDataFrame([(to_date_value(d), str(label)) for d, label in milestones],
                                 "date date, label string")


def milestone_values(cumulative: DataFrame, milestones: DataFrame) -> DataFrame:
    """The running total on each labelled date; null when the date has no row."""
    return (milestones.join(cumulative.select("date", "cumulative_users"), "date", "left")
            .select("date", "label", F.col("cumulative_users").cast("bigint")))
