"""Forecasts of monthly revenue per application channel, with a range, learned from past months.

Spark sums each channel's revenue by month.  A channel's next months continue the
straight line through its last ``TREND`` months, which takes in members yet to join
as long as they keep joining as before.  The same forecast is then made from earlier
months; how far it missed what followed gives the range.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.spreading import spread
from cohortlens.functions.time import add_months, first_of_month, month_start
from cohortlens.operators.churn import unique_entries

TREND, TRIALS = 14, 15
# Standard errors to either side: more than the 1.645 that hold nine of ten values, as the trials are few and overlap.
WIDTH = 2.0


def channel_months(revenue_entries: DataFrame, users: DataFrame, house_accounts: DataFrame, sources: DataFrame, before: dt.date) -> DataFrame:
    """(channel, month, revenue_est) of members' entries dated before ``before``; test users and house accounts are no members."""
    members = (users.where(~F.col("is_test_user") & (F.col("customer_created_date") < F.lit(before))).select("user_id").distinct()
               .join(house_accounts.select("user_id"), "user_id", "left_anti"))
    channels = sources.groupBy("user_id").agg(F.min("channel").alias("channel"))
    entries = unique_entries(revenue_entries.where(F.col("date") < F.lit(before)).select("entry_id", "user_id", "date", "revenue_est"))
    # Summed by member first, so the joins read a row for each member and month.
    monthly = entries.groupBy("user_id", month_start(F.col("date")).alias("month")).agg(F.sum("revenue_est").alias("revenue_est"))
    # Members are distinct; Spark would move a semi join before the sums, where a house account's entries meet in one task.
    return (spread(monthly, "user_id").join(members, "user_id").join(channels, "user_id", "left")
            .groupBy(F.coalesce("channel", F.lit("unknown")).alias("channel"), "month")
            .agg(F.coalesce(F.sum("revenue_est").cast("double"), F.lit(0.0)).alias("revenue_est")))


def continue_line(values: np.ndarray, months: int) -> np.ndarray:
    """The next ``months`` values on the line through the last ``TREND``; a single value stays as it is."""
    recent = values[-TREND:]
    if len(recent) == 1:
        return np.repeat(recent, months)
    slope, start = np.polyfit(np.arange(len(recent)), recent, 1)
    return start + slope * np.arange(len(recent), len(recent) + months)


def forecast_series(values: np.ndarray, months: int) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of the next ``months`` values, and how far to either side the range goes."""
    forecast = continue_line(values, months)
    starts = range(max(3, len(values) - TRIALS), len(values))
    misses = [[] for _ in range(months)]
    for start in starts:
        followed = values[start:start + months]
        for k, miss in enumerate(followed - continue_line(values[:start], len(followed))):
            misses[k].append(miss)
    # A new channel has nothing to try forecasts on: half its revenue either way.
    spread = [np.sqrt(np.mean(np.square(m))) * WIDTH if len(m) > 2 else abs(f) / 2 for m, f in zip(misses, forecast)]
    return forecast, np.maximum.accumulate(spread)


def revenue_forecast(monthly: DataFrame, start, months: int = 3) -> DataFrame:
    """(month, channel, revenue_est, low, high) for ``months`` months from ``start`` on, from :func:`channel_months`.

    A month without entries counts as one without revenue.
    """
    first = first_of_month(start)
    ahead = [add_months(first, k) for k in range(months)]

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        place = np.array([(first.year - m.year) * 12 + first.month - m.month for m in rows["month"]])
        values = np.zeros(place.max())
        values[-place] = rows["revenue_est"]
        middle, spread = forecast_series(values, months)
        return pd.DataFrame({"month": ahead, "channel": rows["channel"].iloc[0], "revenue_est": middle,
                             "low": middle - spread, "high": middle + spread})

    return monthly.groupBy("channel").applyInPandas(forecast, "month date, channel string, revenue_est double, low double, high double")
