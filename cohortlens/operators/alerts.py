"""Alerts on shifts in the hourly mix of application outcomes.

* ``first_outcomes``        - each applicant's earliest audits (ties kept) inside a window
* ``hourly_outcomes``       - distinct first-time applicants per local hour, by outcome
* ``approx_hourly_outcomes``- the same counts from mergeable distinct-count sketches
* ``hourly_outcome_deltas``, ``summed_hourly`` - signed count changes, for live upkeep
* ``rolling_outcome_rates`` - trailing 24-row ratio-of-sums rates
* ``rate_volatility``       - ``100 * round(sqrt(var_samp(last two rates)), 3)``
* ``outcome_alerts``        - label of the rates whose score breaches the threshold

Partitioning: the earliest-audit rank runs per applicant; Spark inserts a
partial ``WindowGroupLimit`` before the exchange, so an applicant with many
audits contributes only its earliest rows to the shuffle.  The copies of a
re-delivered audit share the applicant, so they are dropped inside the same
partitioning.  Hourly counts collapse to one row per (hour, applicant) and
then per hour; the rolling windows run over that hourly series only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.time import as_col, hour_start, local_wall_time, to_datetime_value

OUTCOMES = (
    # output count column, audit status it counts
    ("auto_enrolled", "ACTIVE"),
    ("hit_idv", "IDV"),
    ("hit_auto_idv", "AUTO_IDV"),
    ("auto_rejected", "REJECTED"),
)

RATES = (
    # rate column, count column it divides by applicants
    ("enrolled_rate", "auto_enrolled"),
    ("idv_rate", "hit_idv"),
    ("auto_idv_rate", "hit_auto_idv"),
    ("rejected_rate", "auto_rejected"),
)

SCORES = (
    # score column, rate column, alert label when it alone breaches
    ("enrolled_variance_sqrt", "enrolled_rate", "Enrolled Rate"),
    ("rejected_variance_sqrt", "rejected_rate", "Rejection Rate"),
    ("idv_variance_sqrt", "idv_rate", "IDV Rate"),
    ("auto_variance_sqrt", "auto_idv_rate", "Auto IDV Rate"),
)

MULTIPLE_LABEL = "Multiple Onboarding metrics"


def hour_cutoff(as_of):
    """Start of the hour holding ``as_of``: the open hour is never reported."""
    t = to_datetime_value(as_of)
    return t.replace(minute=0, second=0, microsecond=0)


def earliest_audits(application_audit: DataFrame) -> DataFrame:
    """Every audit at its applicant's earliest ``audited_at`` (ties kept), each audit once."""
    w = Window.partitionBy("user_id").orderBy("audited_at")
    ranked = (application_audit
              .select("audit_id", "user_id", "audited_at", "status")
              .withColumn("_rank", F.rank().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))
    return ranked.dropDuplicates(["user_id", "audit_id"])


def first_outcomes(application_audit: DataFrame, since, as_of) -> DataFrame:
    """Earliest audits per applicant over all history, then ``since < audited_at < hour(as_of)``.

    The rank covers the whole table before the window is applied, so an
    applicant whose first outcome lies before ``since`` is not counted
    through a later audit.
    """
    lo = as_col(to_datetime_value(since))
    hi = as_col(hour_cutoff(as_of))
    first = earliest_audits(application_audit)
    return first.where((F.col("audited_at") > lo) & (F.col("audited_at") < hi))


def _local_hour(tz: str):
    return hour_start(local_wall_time(F.col("audited_at"), tz)).alias("applied_hour")


def hourly_outcomes(first: DataFrame, tz: str = "America/Los_Angeles", by: Sequence[str] = ()) -> DataFrame:
    """Distinct applicants per local hour with each outcome, and with any status.

    Hours are local wall-clock hours, so the repeated autumn hour is one
    bucket.  Tied first rows count in each of their statuses.  ``by`` keys
    (e.g. a region) are counted apart.
    """
    per_user = first.groupBy(*by, _local_hour(tz), "user_id").agg(
        *[F.max((F.col("status") == F.lit(s)).cast("int")).alias(name) for name, s in OUTCOMES])
    return per_user.groupBy(*by, "applied_hour").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name, _ in OUTCOMES],
        F.count(F.lit(1)).cast("bigint").alias("applicants"))


def hourly_outcome_deltas(signed: DataFrame, tz: str = "America/Los_Angeles") -> DataFrame:
    """Signed changes to :func:`hourly_outcomes` from retracted (-1) and added (+1) first rows.

    Each applicant's row set of one sign lies at one instant, so it adds or
    removes one applicant (and one per status it holds) in one hour.
    """
    per_user = signed.groupBy("sign", _local_hour(tz), "user_id").agg(
        *[F.max((F.col("status") == F.lit(s)).cast("int")).alias(name) for name, s in OUTCOMES])
    return per_user.groupBy("applied_hour").agg(
        *[F.coalesce(F.sum(F.col("sign") * F.col(name)), F.lit(0)).cast("bigint").alias(name)
          for name, _ in OUTCOMES],
        F.sum("sign").cast("bigint").alias("applicants"))


def summed_hourly(changes: DataFrame) -> DataFrame:
    """Hourly counts from all their signed changes; hours left without applicants disappear."""
    counts = [name for name, _ in OUTCOMES] + ["applicants"]
    return (changes.groupBy("applied_hour").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
            .where(F.col("applicants") > 0))


def approx_hourly_outcomes(first: DataFrame, tz: str = "America/Los_Angeles",
                           log_buckets: int = 14) -> DataFrame:
    """Hourly outcome counts from HyperLogLog sketches, off by about 1% with ``2 ** log_buckets`` buckets.

    Each row goes into the one sketch of its hour and status; an hour's
    applicants are counted by the union of its sketches, so no shuffle carries
    applicants.  A sketch stays small while its count is.  The set of hours is
    exact and a count is 0 exactly when no applicant has that outcome.
    """
    sketches = (first.groupBy(_local_hour(tz), "status")
                .agg(F.hll_sketch_agg("user_id", F.lit(log_buckets)).alias("_seen")))
    return sketches.groupBy("applied_hour").agg(
        *[F.coalesce(F.max(F.when(F.col("status") == F.lit(s), F.hll_sketch_estimate("_seen"))), F.lit(0))
          .cast("bigint").alias(name) for name, s in OUTCOMES],
        F.hll_sketch_estimate(F.hll_union_agg("_seen")).cast("bigint").alias("applicants"))


def _series_window(by: Sequence[str], order: str):
    return Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)


def rolling_outcome_rates(hourly: DataFrame, periods: int = 24, by: Sequence[str] = ()) -> DataFrame:
    """Each outcome's summed count over the trailing ``periods`` rows ÷ summed applicants.

    Frames count rows, not clock hours, and are shorter at the start.  ``by``
    keys (e.g. a region) give one independent series each.
    """
    frame = _series_window(by, "applied_hour").rowsBetween(-(periods - 1), 0)
    total = F.sum("applicants").over(frame)
    return hourly.select(
        *by, "applied_hour", *[name for name, _ in OUTCOMES], "applicants",
        *[F.try_divide(F.sum(count).over(frame), total).cast("double").alias(rate)
          for rate, count in RATES])


def rate_volatility(rates: DataFrame, periods: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Score per rate: ``100 * round(sqrt(sample variance over the last periods rows), 3)``.

    For two rows this is ``|change| / sqrt(2)`` before rounding; the first
    row has no variance and scores null.
    """
    frame = _series_window(by, "applied_hour").rowsBetween(-(periods - 1), 0)
    return rates.select(
        *by, "applied_hour",
        *[(F.lit(100.0) * F.round(F.sqrt(F.var_samp(rate).over(frame)), 3)).alias(score)
          for score, rate, _ in SCORES],
        *[c for c in rates.columns if c not in ("applied_hour", *by)])


def alert_label(threshold: float = 1.2):
    """Column naming which scores breach ``threshold``; null when none does."""
    breach = [F.coalesce(F.col(score) >= F.lit(threshold), F.lit(False)) for score, _, _ in SCORES]
    n = sum((b.cast("int") for b in breach[1:]), breach[0].cast("int"))
    label = F.when(n >= 2, F.lit(MULTIPLE_LABEL))
    for b, (_, _, name) in zip(breach, SCORES):
        label = label.when(b, F.lit(name))
    return label


def outcome_alerts(volatility: DataFrame, threshold: float = 1.2, latest: int | None = 100) -> DataFrame:
    """The newest ``latest`` hours (all when None), alerting or not, with ``alert_value``."""
    out = volatility.select("applied_hour", *[s for s, _, _ in SCORES],
                            alert_label(threshold).alias("alert_value"))
    if latest is not None:
        out = out.orderBy(F.col("applied_hour").desc()).limit(latest)
    return out


def outcome_alert_history(first: DataFrame, tz: str = "America/Los_Angeles",
                          threshold: float = 1.2) -> DataFrame:
    """Every hour's applicants, rates, scores and alert label over the whole series."""
    return alert_history_from_hourly(hourly_outcomes(first, tz), threshold)


def segment_alerts(first: DataFrame, sources: DataFrame, dimensions: Sequence[str] = ("channel", "region"),
                   tz: str = "America/Los_Angeles", threshold: float = 1.2) -> DataFrame:
    """The alert series of each segment of each dimension, to see where the mix of outcomes moved.

    ``sources`` says where each applicant came from; one without a row or value is ``unknown``.
    """
    known = sources.select("user_id", *dimensions).distinct()
    segment = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.coalesce(d, F.lit("unknown")).alias("segment"))
                                  for d in dimensions])).alias("_s")
    placed = first.join(known, "user_id", "left").select("user_id", "audited_at", "status", segment).select("*", "_s.*")
    by = ["dimension", "segment"]
    return alert_history_from_hourly(hourly_outcomes(placed, tz, by), threshold, by)


def alert_history_from_hourly(hourly: DataFrame, threshold: float = 1.2, by: Sequence[str] = ()) -> DataFrame:
    """As :func:`outcome_alert_history`, from hourly counts already at hand."""
    vol = rate_volatility(rolling_outcome_rates(hourly, by=by), by=by)
    return vol.select(*by, "applied_hour", "applicants", *[r for r, _ in RATES],
                      *[s for s, _, _ in SCORES], alert_label(threshold).alias("alert_value"))
