"""Dates at which a channel's share of rejected applicants changed for good.

Spark counts applicants by day; a channel is then a series as long as its history.
Its days are explained by rates that hold until they change.  Every change has a
price, and so has every day whose count does not fit the rate in force, but only up
to a limit: a day of attack costs that much under any rate, so attacks that pass
within days are not worth two changes.  The cheapest explanation of the whole series
is found exactly, over a grid of rates.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATES = np.arange(1, 200) / 200
# A day's cost is half its squared distance in standard errors, no more than at three of them.
DAY_LIMIT = 4.5
# An attack is two changes, so one of a week costs less as misfit.
CHANGE_PRICE = 16.0
# The median of a squared standard normal value.
_MEDIAN = 0.4549


def applicants_by_day(first: DataFrame, sources: DataFrame) -> DataFrame:
    """(user_id, channel, day, rejected) of every applicant with a first outcome; ``unknown`` without a channel."""
    channels = sources.groupBy("user_id").agg(F.min("channel").alias("channel"))
    rows = first.groupBy("user_id").agg(F.to_date(F.min("audited_at")).alias("day"),
                                        F.coalesce(F.bool_or(F.col("status") == "REJECTED"), F.lit(False)).alias("rejected"))
    return rows.join(channels, "user_id", "left").select("user_id", F.coalesce("channel", F.lit("unknown")).alias("channel"), "day", "rejected")


def misfit(events: np.ndarray, size: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Twice the log-likelihood that counts lose under ``rate`` against their own share."""
    share = events / size
    with np.errstate(divide="ignore", invalid="ignore"):
        yes = np.where(events > 0, events * np.log(share / rate), 0.0)
        no = np.where(events < size, (size - events) * np.log((1 - share) / (1 - rate)), 0.0)
    return 2 * (yes + no)


def lasting_changes(events: np.ndarray, size: np.ndarray) -> list[int]:
    """Where new rates begin in a series of daily counts."""
    # Days of busy channels differ by more than chance; neighbours tell by how much.
    pooled = (events[1:] + events[:-1] + 0.5) / (size[1:] + size[:-1] + 1)
    apart = misfit(events[1:], size[1:], pooled) + misfit(events[:-1], size[:-1], pooled)
    spread = max(1.0, float(np.median(apart)) / _MEDIAN) if len(apart) else 1.0
    costs = np.minimum(misfit(events[:, None], size[:, None], RATES) / (2 * spread), DAY_LIMIT)
    total, came_from = costs[0], np.zeros((len(events), len(RATES)), np.int64)
    for day in range(1, len(events)):
        best = int(np.argmin(total))
        change = total[best] + CHANGE_PRICE < total
        came_from[day] = np.where(change, best, np.arange(len(RATES)))
        total = np.where(change, total[best] + CHANGE_PRICE, total) + costs[day]
    rate, found = int(np.argmin(total)), []
    for day in range(len(events) - 1, 0, -1):
        if came_from[day, rate] != rate:
            found.append(day)
            rate = int(came_from[day, rate])
    return found[::-1]


def _channel_shifts(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    events, size = days["rejected"].to_numpy(float), days["applicants"].to_numpy(float)
    starts = lasting_changes(events, size)
    edges = [0, *starts, len(days)]
    shares = [events[a:b].sum() / size[a:b].sum() for a, b in zip(edges, edges[1:])]
    dates: list[dt.date] = days["day"].iloc[starts].tolist()
    found = pd.DataFrame({"channel": days["channel"].iloc[0], "changed_on": dates, "rate_before": shares[:-1], "rate_after": shares[1:]})
    # A channel without changes has no dates to tell the type from.
    return found.astype({"changed_on": object, "channel": object})


def outcome_rate_shifts(applicants: DataFrame) -> DataFrame:
    """(channel, changed_on, rate_before, rate_after) for every lasting change in :func:`applicants_by_day`.

    Rates are shares of all applicants between neighbouring changes, attacks included.
    """
    days = applicants.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("applicants"), F.count_if("rejected").alias("rejected"))
    return days.groupBy("channel").applyInPandas(_channel_shifts, "channel string, changed_on date, rate_before double, rate_after double")
