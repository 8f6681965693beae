"""Research-panel selection: members who have used scheduled expenses steadily.

* ``feature_usage_months`` - goal-months with spending, for tenured members' scheduled,
  unarchived expenses
* ``sustained_usage``      - distinct expenses used per open member-month, and whether
  the last three such rows each reached three
* ``panel_candidates``     - last month's steady users without employee, lock, fraud or
  freeze flags
* ``panel_sample``         - a seeded uniform sample of at most ``n`` candidates
* ``panel_size``           - how many members qualify before sampling

Transactions are reduced to distinct (goal, month) pairs before they meet the
goals, so a goal with a huge number of transactions shrinks to one row per
month on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import seeded_md5
from cohortlens.functions.time import add_months, first_of_month, month_start

EXCLUSION_FLAGS = ("is_employee", "is_ach_velocity_locked", "is_ach_linked_account_locked",
                   "is_fraudster", "is_frozen")
CONTACT_COLUMNS = ("user_id", "tracking_id", "email", "preferred_name", "first_name")


def tenure_cutoff(as_of, tenure_months: int):
    """First day of ``as_of``'s month, ``tenure_months`` months earlier."""
    return add_months(first_of_month(as_of), -tenure_months)


def feature_usage_months(goals: DataFrame, users: DataFrame, goal_transactions: DataFrame, as_of,
                         tenure_months: int = 6, purpose: str = "EXPENSE") -> DataFrame:
    """Distinct (member, goal, transaction month) with associated spending.

    Goals must be scheduled (``has_named_frequency``), not archived and of
    the given purpose, and belong to members enrolled at least
    ``tenure_months`` before the month of ``as_of``; a null in any of these
    tests drops the row.  Transactions of unknown goals vanish in the join.
    """
    cutoff = tenure_cutoff(as_of, tenure_months)
    tenured = users.where(F.col("cohort_date") <= F.lit(cutoff)).select("user_id")
    kept = goals.where((F.col("has_named_frequency") == F.lit(True))
                       & (F.col("is_archived") == F.lit(False))
                       & (F.col("purpose") == F.lit(purpose)))
    months = (goal_transactions.where(F.col("is_associated") == F.lit(True))
              .select("goal_ref", month_start(F.col("created_ts")).alias("transaction_month"))
              .distinct())
    return (kept.join(tenured, "user_id", "inner")
            .join(months, "goal_ref", "inner")
            .select("user_id", "goal_ref", "purpose", "created_ts", "name", "transaction_month"))


def sustained_usage(user_months: DataFrame, usage: DataFrame, min_items: int = 3,
                    periods: int = 3) -> DataFrame:
    """Expenses used per open member-month and whether ``periods`` rows in a row reached ``min_items``.

    Months without an open account are skipped, so rows (not calendar months)
    are counted; a member's first ``periods - 1`` rows are false.
    """
    open_months = (user_months.where(F.col("num_open_accounts") > 0)
                   .select("user_id", "month_date"))
    counts = (usage.groupBy("user_id", F.col("transaction_month").alias("month_date"))
              .agg(F.count_distinct("goal_ref").alias("_goals")))
    joined = open_months.join(counts, ["user_id", "month_date"], "left")
    goals = F.coalesce(F.col("_goals"), F.lit(0)).cast("bigint")
    w = Window.partitionBy("user_id").orderBy("month_date").rowsBetween(-(periods - 1), 0)
    reached = (goals >= min_items).cast("int")
    return joined.select(
        "user_id", "month_date", goals.alias("goals"),
        (F.sum(reached).over(w) == F.lit(periods)).alias("rolling_expense_use"))


def panel_candidates(users: DataFrame, sustained: DataFrame, as_of) -> DataFrame:
    """Members steady in the month before ``as_of``'s month with every exclusion flag false.

    A null flag excludes the member; contact columns are returned as stored.
    """
    last_month = add_months(first_of_month(as_of), -1)
    steady = (sustained.where((F.col("month_date") == F.lit(last_month))
                              & F.col("rolling_expense_use"))
              .select("user_id").distinct())
    clean = users
    for flag in EXCLUSION_FLAGS:
        clean = clean.where(F.col(flag) == F.lit(False))
    return clean.join(steady, "user_id", "left_semi").select(*CONTACT_COLUMNS)


def panel_sample(candidates: DataFrame, n: int = 1000, seed: int | str = 7) -> DataFrame:
    """The first ``n`` candidates by MD5 of ``'<seed>:<user_id>'``, then user_id.

    A uniform sample without replacement that depends only on the seed and
    the ids; Spark runs it as a per-partition top-n and a merge.
    """
    order = seeded_md5(F.col("user_id"), seed)
    return (candidates.withColumn("_order", order)
            .orderBy("_order", "user_id").limit(n)
            .select(*candidates.columns))


def panel_size(candidates: DataFrame) -> DataFrame:
    """One row: the number of distinct candidates (0 when nobody qualifies)."""
    return candidates.agg(F.count_distinct("user_id").cast("bigint").alias("candidates"))
