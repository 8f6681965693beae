"""Experiment readout corrected for how members behaved before the experiment.

Members differ from each other far more than an experiment changes them.  What they
did before explains much of that, so a least-squares fit on it leaves a clearer
difference between the arms.  The fit needs only means and sums of products, which
Spark adds up over all members; the driver solves one small system per metric.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortlens.functions.stats import student_t_two_sided_p
from cohortlens.functions.time import to_date_value
from cohortlens.operators.experiments import known_fraud_ids
from cohortlens.session import checkpoint_root

METRICS = ("avg_balance", "deposits", "swipe_vol", "swipe_count")
COVARIATES = ("experimental", *[f"{m}_before" for m in METRICS])


def members_since(users: DataFrame, fraud_flags: DataFrame, opened_by=None) -> DataFrame:
    """Members with an open account who are not on the fraud list, their first account opened by ``opened_by`` or whenever."""
    opened = F.col("first_account_open_date")
    in_time = opened.isNotNull() if opened_by is None else opened <= F.lit(to_date_value(opened_by))
    known = users.where((F.col("num_open_accounts") > 0) & in_time & F.col("user_id").isNotNull())
    return known.select("user_id").join(known_fraud_ids(fraud_flags), "user_id", "left_anti")


def behaviour(daily_metrics: DataFrame, roster: DataFrame, started_on, days_after: int, days_before: int) -> DataFrame:
    """``roster`` (user_id, experimental) with every metric before and after ``started_on``, from one scan.

    Missing values are 0, but the mean balance after it stays null.
    """
    start = to_date_value(started_on)
    low, high = start - dt.timedelta(days=days_before), start + dt.timedelta(days=days_after)
    days = (daily_metrics.where((F.col("date") > F.lit(low)) & (F.col("date") <= F.lit(high)))
            .join(roster.select("user_id"), "user_id", "left_semi").dropDuplicates(["user_id", "date"]))
    sums = []
    for name, part in (("before", F.col("date") <= F.lit(start)), ("after", F.col("date") > F.lit(start))):
        balance = F.when(part, F.col("balance"))
        sums.append((F.sum(balance).cast("double") / F.count(balance)).alias(f"avg_balance_{name}"))
        sums += [F.sum(F.when(part, F.col(c))).cast("double").alias(f"{m}_{name}")
                 for m, c in zip(METRICS[1:], ("deposit_volume", "swipe_volume", "swipe_count"))]
    rows = roster.join(days.groupBy("user_id").agg(*sums), "user_id", "left")
    return rows.fillna(0.0, [f"{m}_before" for m in METRICS] + [f"{m}_after" for m in METRICS[1:]])


def solve(products: np.ndarray, members: int) -> tuple[float, float] | None:
    """The first coefficient and its standard error, from sums of products of centred covariates and, last, the outcome.

    None without enough members, with covariates that depend on each other, or
    if nothing is left unexplained.
    """
    scale = np.sqrt(np.diag(products))
    if members <= len(products) or not (scale > 0).all():
        return None
    related = products / np.outer(scale, scale)
    if np.linalg.eigvalsh(related[:-1, :-1])[0] < 1e-10:
        return None
    inverse = np.linalg.inv(related[:-1, :-1])
    fitted = inverse @ related[:-1, -1]
    unexplained = 1 - fitted @ related[:-1, -1]
    if unexplained < 1e-12:
        return None
    error = np.sqrt(unexplained / (members - len(products)) * inverse[0, 0])
    return float(fitted[0] * scale[-1] / scale[0]), float(error * scale[-1] / scale[0])


def adjusted_readout(rows: DataFrame) -> DataFrame:
    """Per metric of :func:`behaviour` the difference between the arms, plain and adjusted, with error and p-value.

    The adjusted difference is the coefficient of ``experimental`` in a fit of
    the metric afterwards on it and on all metrics before.  It is null where
    :func:`solve` finds none; the plain one is null if an arm is empty.
    """
    checkpoint_root(rows.sparkSession)
    outcome = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_after").alias("outcome")) for m in METRICS]))
    long = rows.select(*[F.col(c).cast("double").alias(c) for c in COVARIATES], outcome.alias("o")).select(*COVARIATES, "o.*")
    long = long.where(F.col("outcome").isNotNull()).checkpoint()
    names = [*COVARIATES, "outcome"]
    experimental, control = (F.avg(F.when(F.col("experimental") == arm, F.col("outcome"))) for arm in (1, 0))
    means = long.groupBy("metric").agg(F.count(F.lit(1)).alias("members"), (experimental - control).alias("difference"),
                                       *[F.avg(c).alias(f"mean_{c}") for c in names]).checkpoint()
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    centred = [F.col(c) - F.col(f"mean_{c}") for c in names]
    sums = long.join(F.broadcast(means), "metric").groupBy("metric", "members", "difference").agg(
        *[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}") for i, j in pairs])
    found = {r["metric"]: r for r in sums.collect()}
    out = []
    for metric in METRICS:
        row = found.get(metric, Row(members=0, difference=None))
        products = np.zeros((len(names), len(names)))
        for i, j in pairs if metric in found else []:
            products[i, j] = products[j, i] = row[f"s{i}_{j}"]
        out.append((metric, row["members"], row["difference"], *(solve(products, row["members"]) or (None, None))))
    fits = rows.sparkSession.createDataFrame(out, "metric string, members long, difference double, adjusted_difference double, std_error double")
    return fits.withColumn("p_value", student_t_two_sided_p(F.col("adjusted_difference") / F.col("std_error"),
                                                            F.when(F.col("std_error").isNotNull(), F.col("members") - len(names))))
