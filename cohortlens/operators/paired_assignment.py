"""Assigning a whole member base to an experiment by pairs of members who behave alike.

A member stands somewhere between the lowest and the highest value of each metric;
two members are alike if they stand close to each other in all metrics.  Members are
put in the order of a curve that visits such neighbours together and cut into blocks
of it.  Pairs are made within a block, one task each, so the work grows with the
number of members and not with that of possible pairs.  Then chance sends one of
each pair to either arm, several times over, and the draw whose arms are most
balanced counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.hashing import seeded_md5, seeded_md5_col
from cohortlens.functions.ordinal import ranged_ordinal
from cohortlens.operators import stats_tests
from cohortlens.operators.experiments import ACTIVITY_METRICS, CONTROL, EXPERIMENTAL

# Steps in which positions are measured, members whose values mark them, members who are matched together,
# and draws of the arms.
STEPS, MARKERS, BLOCK, DRAWS = 1000, 20_000, 2048, 8
_CURVE_BITS = 6


def positions(members: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """``members`` with ``positions``: for each metric the share of members with a lower value, in steps of 1/``STEPS``.

    Missing values are lower than all others.  The steps are marked by the values
    of ``MARKERS`` members, those first in ``order``, or of all if there are fewer.
    """
    grid = [k / STEPS for k in range(1, STEPS)]
    markers = members.orderBy("order", "user_id").limit(MARKERS)
    marks = markers.agg(*[F.percentile(m, F.array(*map(F.lit, grid))).alias(f"_marks_{m}") for m in metrics])
    missing = members.agg(*[(F.count_if(F.col(m).isNull()) / F.count(F.lit(1))).alias(f"_missing_{m}") for m in metrics])

    def position(m: str) -> Column:
        lower = F.size(F.filter(F.coalesce(f"_marks_{m}", F.array().cast("array<double>")), lambda x: x < F.col(m))) / F.lit(float(STEPS))
        missing = F.col(f"_missing_{m}")
        return F.when(F.col(m).isNull(), 0.0).otherwise(missing + (1 - missing) * lower)

    return members.crossJoin(F.broadcast(marks.crossJoin(missing))).select(*members.columns, F.array(*map(position, metrics)).alias("positions"))


def curve_place(position: Column, metrics: int) -> Column:
    """Where a member stands on a curve through all positions: the bits of its coordinates in turn."""
    place = F.lit(0).cast("long")
    for bit in range(_CURVE_BITS - 1, -1, -1):
        for k in range(metrics):
            cell = F.least(F.floor(position[k] * (1 << _CURVE_BITS)), F.lit((1 << _CURVE_BITS) - 1)).cast("long")
            place = place * 2 + F.shiftright(cell, bit).bitwiseAND(F.lit(1))
    return place


def close_pairs(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that lie close together, as two arrays; of an odd number of rows the last is left out.

    Rows far from the middle choose their nearest partner first; then two pairs
    swap partners as long as that brings them closer.
    """
    points = points[:len(points) // 2 * 2]
    apart = np.zeros((len(points), len(points)), np.float32)
    for axis in points.T.astype(np.float32):
        apart += np.abs(axis[:, None] - axis)
    free, a, b = np.ones(len(points), bool), [], []
    for i in np.argsort(-np.abs(points - 0.5).sum(1), kind="stable").tolist():
        if free[i]:
            free[i] = False
            others = np.flatnonzero(free)
            j = int(others[np.argmin(apart[i, others])])
            free[j] = False
            a.append(i)
            b.append(j)
    a, b = np.array(a, np.int64), np.array(b, np.int64)
    for _ in range(200):
        now = apart[a, b]
        straight, crossed = apart[np.ix_(a, a)] + apart[np.ix_(b, b)], apart[np.ix_(a, b)]
        crossed = crossed + crossed.T
        gain = now[:, None] + now - np.minimum(straight, crossed)
        np.fill_diagonal(gain, 0)
        partner = np.argmax(gain, axis=1)
        best = gain[np.arange(len(a)), partner]
        touched, changed = np.zeros(len(a), bool), False
        for i in np.argsort(-best, kind="stable").tolist():
            j = int(partner[i])
            if best[i] <= 1e-5:
                break
            if touched[i] or touched[j]:
                continue
            touched[i] = touched[j] = changed = True
            if straight[i, j] <= crossed[i, j]:
                b[i], a[j] = a[j], b[i]
            else:
                b[i], b[j] = b[j], b[i]
        if not changed:
            break
    return a, b


def _match(block: pd.DataFrame) -> pd.DataFrame:
    # Rows reach a task in any order; the seeded one makes ties fall alike.
    block = block.sort_values("order").reset_index(drop=True)
    if len(block) < 2:
        return pd.DataFrame({"user_id": [], "pair_id": []})
    a, b = close_pairs(np.stack(block["positions"].to_numpy()))
    users = block["user_id"].to_numpy()
    pair = np.minimum(users[a], users[b])
    return pd.DataFrame({"user_id": np.concatenate([users[a], users[b]]), "pair_id": np.concatenate([pair, pair])})


def paired_assignment(members: DataFrame, seed: int, metrics: Sequence[str] = ACTIVITY_METRICS) -> DataFrame:
    """(user_id, pair_id, arm) for ``members`` (user_id and ``metrics``); one of an odd number is left out.

    ``pair_id`` is the lower id of the pair.
    """
    values = members.select("user_id", *[F.col(m).cast("double").alias(m) for m in metrics])
    placed = positions(values.withColumn("order", seeded_md5(F.col("user_id"), seed)), metrics)
    placed = placed.withColumn("place", curve_place(F.col("positions"), len(metrics)))
    ranked = ranged_ordinal(placed, [], [F.col("place"), F.col("order"), F.col("user_id")], "rank")
    pairs = (ranked.withColumn("block", F.floor((F.col("rank") - 1) / BLOCK)).select("block", "user_id", "order", "positions")
             .groupBy("block").applyInPandas(_match, "user_id long, pair_id long").checkpoint())
    draws = pairs.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(DRAWS - 1))))
    heads = F.conv(F.substring(seeded_md5_col(F.col("pair_id"), F.concat(F.lit(f"{seed}:"), F.col("draw"), F.lit(":"))), 1, 1), 16, 10) < 8
    arms = draws.withColumn("arm", F.when((F.col("user_id") == F.col("pair_id")) == heads, EXPERIMENTAL).otherwise(CONTROL))
    tests = stats_tests.two_sample_ttest(arms.join(values, "user_id"), "arm", metrics, by=["draw"])
    best = (tests.groupBy("draw").agg(F.coalesce(F.min("p_value"), F.lit(1.0)).alias("least"))
            .orderBy(F.desc("least"), "draw").limit(1).select(F.col("draw").alias("_draw")))
    return arms.join(F.broadcast(best), F.col("draw") == F.col("_draw")).select("user_id", "pair_id", "arm")
