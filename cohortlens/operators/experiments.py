"""Balanced experiment assignment for last week's new account holders.

* ``eligible_cohort``        - non-fraud members whose first account opened in the
  week holding ``as_of - 7 days``
* ``unflagged_users_not_in`` - members not on the fraud list with strict SQL ``NOT IN``
* ``random_split``           - two arms of exactly ``floor(n/2)`` by a seeded MD5 order
* ``activity_baseline``      - 90-day mean balance and deposit / card totals
* ``qualifying_calls``, ``qualifying_messages``, ``support_touches``, ``contact_counts``,
  ``contact_baseline``       - 30-day support contact per member
* ``balance_report``         - six balance p-values of a split and the verdict
* ``rerandomize``            - the lowest balanced attempt of a batch of seeded splits
* ``arm_rosters``            - contact list of each arm
* ``experiment_readout``     - how the arms' outcomes differ after the assignment

Exact halves at scale: a global ``row_number`` would run in one task, so
ordinals come from :func:`cohortlens.functions.ordinal.ranged_ordinal`, a
prefix sum over range partitions of the MD5 order.  Rerandomisation scores a whole batch of attempts in one
job (``explode`` of attempt numbers, tests grouped by attempt) over covariates
computed once; only the winning attempt number reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import seeded_md5_col
from cohortlens.functions.ordinal import ranged_ordinal
from cohortlens.functions.time import (as_col, epoch_seconds, hour_start, to_date_value,
                                       to_datetime_value, week_start)
from cohortlens.operators import stats_tests
from cohortlens.session import checkpoint_root

EXPERIMENTAL, CONTROL = "experimental", "control"
ACTIVITY_METRICS = ("avg_balance", "deposits_past90", "swipe_vol_past90", "swipe_count_past90")
CONTACT_METRIC = "total_contact"
CONTACT_RATE = "contact_rate"
OUTCOME_METRICS = ("avg_balance", "deposits", "swipe_vol", "swipe_count", "total_contact")
TOUCH_COLUMNS = ("user_id", "created_at", "contact_type", "thread_id", "touch_id")
# Telephony number of the company's own line; its calls are not member contact.
INTERNAL_LINE = "8005550100"
# Words of IVR routes that serve card-wallet set-up rather than support.
EXCLUDED_ROUTE_WORDS = ("wallet", "token")
# Chat subjects of automated wallet verification threads.
EXCLUDED_SUBJECTS = ("Wallet Pay Verification", "Tap Pay Verification")


class NoBalancedSplit(RuntimeError):
    """No attempt in the batch passed every balance test."""


def cohort_week(as_of) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week holding ``as_of - 7 days``."""
    target = to_date_value(as_of) - dt.timedelta(days=7)
    monday = target - dt.timedelta(days=target.weekday())
    return monday, monday + dt.timedelta(days=6)


def known_fraud_ids(fraud_flags: DataFrame) -> DataFrame:
    """Distinct non-null ids on the fraud list."""
    return fraud_flags.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def eligible_cohort(users: DataFrame, fraud_flags: DataFrame, as_of) -> DataFrame:
    """Members with an open account whose first account opened in last week, not on the fraud list.

    Null ids on the fraud list exclude nobody; a null account count or open
    date excludes the member.
    """
    monday, sunday = cohort_week(as_of)
    new = users.where((F.col("num_open_accounts") > 0)
                      & (F.col("first_account_open_date") >= F.lit(monday))
                      & (F.col("first_account_open_date") <= F.lit(sunday))
                      & F.col("user_id").isNotNull())
    return new.select("user_id").join(known_fraud_ids(fraud_flags), "user_id", "left_anti")


def unflagged_users_not_in(users: DataFrame, fraud_flags: DataFrame) -> DataFrame:
    """Members for which ``user_id NOT IN (fraud ids)`` is true under three-valued logic.

    One null id on the fraud list makes the predicate unknown for everyone,
    so the result is empty; otherwise it is every member never flagged.  The
    null test is an uncorrelated EXISTS subquery and the rest an anti join,
    which avoids the nested-loop plan of a null-aware anti join.
    """
    null_listed = fraud_flags.where(F.col("user_id").isNull()).exists()
    listed = fraud_flags.where(F.col("user_id").isNotNull()).select("user_id")
    any_listed = listed.exists()
    kept = users.select("user_id").join(listed.distinct(), "user_id", "left_anti")
    return kept.where(~null_listed & (F.col("user_id").isNotNull() | ~any_listed))


def _attempt_prefix(seed, attempt_col) -> F.Column:
    return F.concat(F.lit(f"{seed}:"), attempt_col.cast("string"), F.lit(":"))


def split_arms(cohort: DataFrame, seed, attempts: Sequence[int] | None = None,
               attempt: int = 0) -> DataFrame:
    """Seeded equal-size arms for one attempt, or for each of ``attempts`` at once.

    Users are ordered by MD5 of ``'<seed>:<attempt>:<user_id>'`` then by id;
    with ``h = floor(n/2)`` ranks ``1..h`` are experimental and ``h+1..2h``
    control, so an odd cohort leaves its last user out.
    """
    users = cohort.select("user_id").where(F.col("user_id").isNotNull())
    if attempts is None:
        users = users.withColumn("attempt", F.lit(int(attempt)))
    else:
        users = users.withColumn("attempt", F.explode(F.array(*[F.lit(int(a)) for a in attempts])))
    users = users.withColumn("attempt", F.col("attempt").cast("int"))
    hashed = users.withColumn("_h", seeded_md5_col(F.col("user_id"), _attempt_prefix(seed, F.col("attempt"))))
    ranked = ranged_ordinal(hashed, ["attempt"], [F.col("_h"), F.col("user_id")], "_rank",
                            total_col="_n")
    half = F.floor(F.col("_n") / 2)
    arm = (F.when(F.col("_rank") <= half, F.lit(EXPERIMENTAL))
           .when(F.col("_rank") <= 2 * half, F.lit(CONTROL)))
    return ranked.select("user_id", arm.alias("arm"), "attempt").where(F.col("arm").isNotNull())


def random_split(cohort: DataFrame, seed, attempt: int = 0) -> DataFrame:
    """Two disjoint arms of exactly ``floor(n/2)`` users; see :func:`split_arms`."""
    return split_arms(cohort, seed, attempt=attempt).select("user_id", "arm")


def activity_baseline(daily_metrics: DataFrame, cohort: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Per cohort member over ``as_of - days < date <= as_of``: mean balance and three sums.

    Repeated metric rows count once; members without rows are absent.
    ``avg_balance`` is the exact decimal mean rounded half up to 6 places.
    """
    hi = to_date_value(as_of)
    lo = hi - dt.timedelta(days=days)
    rows = (daily_metrics.where((F.col("date") > F.lit(lo)) & (F.col("date") <= F.lit(hi)))
            .join(cohort.select("user_id"), "user_id", "left_semi")
            .dropDuplicates(["user_id", "date"]))
    return rows.groupBy("user_id").agg(
        F.avg("balance").alias("avg_balance"),
        F.sum("deposit_volume").alias("deposits_past90"),
        F.sum("swipe_volume").alias("swipe_vol_past90"),
        F.sum("swipe_count").alias("swipe_count_past90"))


def call_length(created: str = "created_at", updated: str = "updated_at",
                duration: str = "duration") -> F.Column:
    """Recorded duration, else the whole-second boundaries crossed between the two times."""
    crossed = epoch_seconds(F.col(updated)) - epoch_seconds(F.col(created))
    return F.coalesce(F.col(duration), crossed)


def _of_cohort(contacts: DataFrame, cohort: DataFrame | None) -> DataFrame:
    if cohort is None:
        return contacts.where(F.col("user_id").isNotNull())
    return contacts.join(cohort.select("user_id"), "user_id", "left_semi")


def qualifying_calls(calls: DataFrame, agent_hours: DataFrame, cohort: DataFrame | None,
                     min_seconds: int = 30, internal_line: str = INTERNAL_LINE,
                     excluded_route_words: Sequence[str] = EXCLUDED_ROUTE_WORDS) -> DataFrame:
    """Calls by cohort members (all known callers when None) in a staffed hour, longer than ``min_seconds``.

    Calls from the internal line, with a null source, or routed through a
    route containing an excluded word (case-sensitive) are dropped.
    """
    route_pattern = "|".join(excluded_route_words)
    kept = calls.where((call_length() > min_seconds)
                       & (F.col("src") != F.lit(internal_line))
                       & (F.col("lastdata").isNull() | ~F.col("lastdata").rlike(route_pattern)))
    staffed = agent_hours.select(F.col("hour").alias("_hour"))
    kept = _of_cohort(kept.withColumn("_hour", hour_start(F.col("created_at")))
                      .join(staffed, "_hour", "left_semi"), cohort)
    return kept.select("user_id", "created_at", F.lit("call").alias("contact_type"),
                       F.col("call_id").alias("thread_id"), F.col("call_id").alias("touch_id"))


def qualifying_messages(messages: DataFrame, cohort: DataFrame | None,
                        excluded_subjects: Sequence[str] = EXCLUDED_SUBJECTS) -> DataFrame:
    """Member-sent messages (null sender) of cohort members outside the excluded subjects.

    Subjects match exactly; a null subject drops the message.  Re-delivered
    copies (same ``uuid``) appear once.
    """
    sent = messages.where(F.col("sender").isNull() & F.col("subject").isNotNull()
                          & ~F.col("subject").isin(*excluded_subjects))
    kept = (_of_cohort(sent, cohort)
            .select("uuid", "chat_uuid", "user_id", "created_at")
            .dropDuplicates(["uuid"]))
    return kept.select("user_id", "created_at", F.lit("chat").alias("contact_type"),
                       F.col("chat_uuid").alias("thread_id"), F.col("uuid").alias("touch_id"))


def recent_touches(calls: DataFrame, messages: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Both channels over ``as_of - days < created_at <= as_of``."""
    hi = to_datetime_value(as_of)
    both = calls.select(*TOUCH_COLUMNS).unionByName(messages.select(*TOUCH_COLUMNS))
    return both.where((F.col("created_at") > as_col(hi - dt.timedelta(days=days))) & (F.col("created_at") <= as_col(hi)))


def support_touches(calls: DataFrame, messages: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Both channels over ``as_of - days < created_at <= as_of``, numbered within weekly threads.

    ``order_within_thread`` counts from 1 by time, then touch id, within
    (Monday-start week, thread), after the time filter.  The ordinal is a
    prefix sum over range partitions, so one very busy thread still spreads
    over many tasks.
    """
    recent = recent_touches(calls, messages, as_of, days).withColumn("_week", week_start(F.col("created_at")))
    numbered = ranged_ordinal(recent, ["_week", "thread_id"],
                              [F.col("created_at"), F.col("touch_id")], "order_within_thread")
    return numbered.select(*TOUCH_COLUMNS, "order_within_thread")


def contact_counts(touches: DataFrame) -> DataFrame:
    """Per member: calls, chats (first message of a weekly thread), messages and totals.

    The first touch of a thread is a grouped minimum, which combines map-side.
    """
    first = (touches.groupBy(week_start(F.col("created_at")).alias("_week"), "thread_id")
             .agg(F.min(F.struct("created_at", "touch_id", "user_id", "contact_type")).alias("_first"))
             .select("_first.user_id", F.when(F.col("_first.contact_type") == "chat", "opened").alias("_what")))
    counted = touches.select("user_id", F.col("contact_type").alias("_what")).unionByName(first).groupBy("user_id").agg(
        F.count_if(F.col("_what") == "call").cast("bigint").alias("count_calls"),
        F.count_if(F.col("_what") == "opened").cast("bigint").alias("count_chats"),
        F.count_if(F.col("_what") == "chat").cast("bigint").alias("count_messages"))
    return counted.select(
        "user_id", "count_calls", "count_chats", "count_messages",
        F.when(F.col("count_chats") > 0, F.expr("count_messages div count_chats"))
        .cast("bigint").alias("messages_per_chat"),
        (F.col("count_calls") + F.col("count_messages")).cast("bigint").alias("total_contact"))


def contact_baseline(users: DataFrame, fraud_flags: DataFrame, daily_metrics: DataFrame,
                     cohort: DataFrame, counts: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Whether (0/1) and how often each recently active cohort member contacted support.

    Members must be known, not on the fraud list (null ids ignored) and have
    a metrics row in ``as_of - days < date <= as_of``; no contact gives 0.
    """
    hi = to_date_value(as_of)
    lo = hi - dt.timedelta(days=days)
    active = daily_metrics.where((F.col("date") > F.lit(lo)) & (F.col("date") <= F.lit(hi))) \
        .select("user_id")
    # The big tables are cut down to the cohort before anything else is done with them.
    known, seen = (big.select("user_id").join(cohort.select("user_id"), "user_id", "left_semi").distinct()
                   for big in (users, active))
    members = (cohort.select("user_id").join(known, "user_id", "left_semi")
               .join(known_fraud_ids(fraud_flags), "user_id", "left_anti")
               .join(seen, "user_id", "left_semi"))
    joined = members.join(counts.select("user_id", F.col("total_contact").alias("_total")),
                          "user_id", "left")
    return joined.select(
        "user_id",
        F.col("_total").isNotNull().cast("int").alias("unique_contact"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_contact"))


def covariates(activity: DataFrame, contact: DataFrame) -> DataFrame:
    """Per-user balance covariates as doubles: activity metrics, total and made contact."""
    a = activity.select("user_id", *[F.col(m).cast("double").alias(m) for m in ACTIVITY_METRICS])
    c = contact.select("user_id", F.col(CONTACT_METRIC).cast("double").alias(CONTACT_METRIC),
                       F.col("unique_contact").cast("int").alias("unique_contact"))
    return a.join(c, "user_id", "full")


def balance_tests(split: DataFrame, covs: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The t-tests of the five metrics and the chi-square of made contact, per ``by`` group.

    Members without covariates stay in their arm with no values.
    The split and covariates are joined and reduced once, to count, mean and
    variance per (group, arm) plus the contact cells; that small table is
    checkpointed so both tests (and a report combining them) read it instead
    of repeating the join.
    """
    joined = split.join(covs, "user_id", "left")
    metrics = [*ACTIVITY_METRICS, CONTACT_METRIC]
    checkpoint_root(joined.sparkSession)
    stats = stats_tests.arm_statistics(joined, "arm", metrics, flag="unique_contact",
                                       by=by).checkpoint()
    ttest = stats_tests.ttest_from_statistics(stats, metrics, by=by, first=EXPERIMENTAL,
                                              second=CONTROL)
    chi = stats_tests.chi_square_from_statistics(stats, by=by, first=EXPERIMENTAL, second=CONTROL)
    return ttest, chi


def balance_report(ttest: DataFrame, chi: DataFrame, alpha: float = 0.1,
                   by: Sequence[str] = ()) -> DataFrame:
    """Six rows per group: p-values, ``passes`` (null or above ``alpha``), ``balanced``."""
    rows = (ttest.select(*by, "metric", "p_value")
            .unionByName(chi.select(*by, F.lit(CONTACT_RATE).alias("metric"), "p_value")))
    passes = F.col("p_value").isNull() | (F.col("p_value") > F.lit(alpha))
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    return rows.select(*by, "metric", "p_value", passes.alias("passes"),
                       F.bool_and(passes).over(group).alias("balanced"))


def rerandomize(cohort: DataFrame, covs: DataFrame, seed, max_attempts: int = 8,
                alpha: float = 0.1) -> DataFrame:
    """The split of the lowest attempt ``0..max_attempts-1`` whose balance report passes.

    All attempts are scored in one job; raises :class:`NoBalancedSplit` when
    none passes or when the cohort has fewer than two users.
    """
    checkpoint_root(cohort.sparkSession)
    splits = split_arms(cohort, seed, attempts=range(max_attempts)).checkpoint()
    sizes = splits.groupBy("attempt").count().where(F.col("count") >= 2).limit(1).collect()
    if not sizes:
        raise NoBalancedSplit("the cohort has fewer than two users")
    ttest, chi = balance_tests(splits, covs, by=["attempt"])
    report = balance_report(ttest, chi, alpha, by=["attempt"])
    passing = (report.where(F.col("balanced")).agg(F.min("attempt").alias("a")).collect()[0]["a"])
    if passing is None:
        raise NoBalancedSplit(f"no balanced split in {max_attempts} attempts (seed {seed})")
    return splits.where(F.col("attempt") == F.lit(int(passing)))


def arm_rosters(assignment: DataFrame, users: DataFrame) -> DataFrame:
    """Name and email of every assigned member, as stored."""
    return (assignment.join(users.select("user_id", "full_name", "email"), "user_id", "inner")
            .select("arm", "user_id", "full_name", "email", *[c for c in assignment.columns
                                                               if c not in ("arm", "user_id")]))


def experiment_outcomes(roster: DataFrame, daily_metrics: DataFrame, touches: DataFrame, as_of,
                        days: int = 30) -> DataFrame:
    """What every member of ``roster`` (user_id, arm) did over ``as_of - days < date <= as_of``.

    Sums and contacts are 0 for members without rows, the mean balance is null.
    """
    activity = activity_baseline(daily_metrics, roster, as_of, days)
    contacts = touches.groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts"))

    def total(name: str):
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    return roster.join(activity, "user_id", "left").join(contacts, "user_id", "left").select(
        "user_id", "arm", F.col("avg_balance").cast("double").alias("avg_balance"),
        total("deposits_past90").alias("deposits"), total("swipe_vol_past90").alias("swipe_vol"),
        total("swipe_count_past90").alias("swipe_count"), total("contacts").alias("total_contact"))


def experiment_readout(outcomes: DataFrame, confidence: float = 0.95) -> DataFrame:
    """How far the arms of :func:`experiment_outcomes` lie apart in each outcome, and how sure that is."""
    return stats_tests.mean_differences(outcomes, "arm", OUTCOME_METRICS, confidence, EXPERIMENTAL, CONTROL)
