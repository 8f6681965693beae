"""Monthly churn and revenue movement.

The chain turns posted revenue entries and account states into a ledger with
one row per user and month, then into monthly reports:

* ``closed_accounts``  - month in which each retired account entered its state
* ``monthly_revenue``  - revenue per user and finished calendar month
* ``rolling_revenue``  - trailing mean and population deviation, month ordinal, closure flag
* ``revenue_deltas``   - previous-row values and the lower band ``ma - k * stddev``
* ``revenue_movement`` - new / expansion / churn revenue, change and retained revenue
* ``lifecycle_status`` - new / in use / churned / dormant
* ``churn_ledger``     - all of the above plus previous status and the last-churn flag
* ``churn_rate``, ``churn_status_counts``, ``revenue_bridge``, ``churn_summary``,
  ``status_transitions``, ``final_churn_events`` - monthly reports over the ledger
* ``cohort_retention``      - share of each sign-up month still new or in use N months on
* ``revenue_concentration`` - share of monthly revenue held by the top 1% of earners

"Months" in the trailing windows count rows, not calendar months: a user with
no entries in a month simply has no row there, and a user whose rows stop is
never marked churned.

Partitioning: raw entries are de-duplicated by ``entry_id`` (uniform keys) and
aggregated to user-months with map-side partial aggregation, so a house
account that holds a large share of the entries never lands in one task as
raw rows.  All per-user windows share one ``partitionBy(user_id)`` exchange
and one sort.  Reports aggregate by month after a per-(month, user) partial
step, which needs no exchange when the ledger is stored bucketed by user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ordinal import ranged_ordinal
from cohortlens.functions.spreading import spread
from cohortlens.functions.time import add_months, as_col, month_start

LEDGER_COLUMNS = (
    "month", "user_id", "months_enrolled", "revenue_est", "prev_revenue_est",
    "delta_revenue_est", "retained_revenue_est", "revenue_category", "status", "churned",
    "prev_status", "last_churn",
)


def _user_window():
    return Window.partitionBy("user_id").orderBy("month")


def closed_accounts(account_status: DataFrame, state: str = "retired") -> DataFrame:
    """One row per distinct (user_id, month) in which an account entered ``state``.

    ``month`` is the first day of the month of ``change_timestamp`` (null when
    the timestamp is null); ``closed`` is always 1.  Repeated rows collapse.
    """
    return (account_status
            .where(F.col("account_state_id") == F.lit(state))
            .select(month_start(F.col("change_timestamp")).alias("month"),
                    F.col("user_id"),
                    F.lit(1).cast("int").alias("closed"))
            .dropDuplicates(["user_id", "month"]))


def unique_entries(entries: DataFrame) -> DataFrame:
    """Each ``entry_id`` once.

    The rows are dealt out first: hardly any are copies, so a search for copies
    before that would keep whole input splits in memory and remove little.
    """
    return spread(entries, "entry_id").dropDuplicates(["entry_id"])


def monthly_revenue(revenue_entries: DataFrame, as_of) -> DataFrame:
    """Revenue per (user_id, month), leaving out the unfinished month of ``as_of``.

    Entries dated on or after the first day of ``as_of``'s month are dropped;
    re-delivered copies (same ``entry_id``) count once; nulls are ignored and
    a month whose entries are all null sums to null.
    """
    cutoff = month_start(as_col(as_of))
    entries = unique_entries(revenue_entries
                             .where(F.col("date") < cutoff)
                             .select("entry_id", "user_id", "date", "revenue_est"))
    return (entries
            .groupBy(month_start(F.col("date")).alias("month"), F.col("user_id"))
            .agg(F.sum("revenue_est").alias("revenue_est"))
            .select("month", "user_id", "revenue_est"))


def rolling_revenue(monthly: DataFrame, closures: DataFrame, periods: int = 3) -> DataFrame:
    """Trailing ``periods``-row mean and population deviation of revenue per user.

    ``ma_revenue`` is the exact decimal mean rounded half up to 6 places,
    ``stddev_revenue`` the population deviation (0 for a single value),
    ``months_enrolled`` the row ordinal from 1 and ``closed`` 1 when the user
    closed the account that month, else 0.
    """
    w = _user_window()
    frame = w.rowsBetween(-(periods - 1), 0)
    flags = closures.select("user_id", "month", F.col("closed").alias("_closed"))
    joined = spread(monthly.join(flags, ["user_id", "month"], "left"), "user_id")
    return joined.select(
        "month", "user_id", "revenue_est",
        F.avg("revenue_est").over(frame).alias("ma_revenue"),
        F.stddev_pop("revenue_est").over(frame).alias("stddev_revenue"),
        F.row_number().over(w).cast("int").alias("months_enrolled"),
        F.coalesce(F.col("_closed"), F.lit(0)).cast("int").alias("closed"),
    )


def revenue_deltas(rolling: DataFrame, k: float = 2.0) -> DataFrame:
    """Previous-row revenue, mean and deviation, and ``low_bound = ma - k * stddev``."""
    w = _user_window()
    return rolling.select(
        "month", "user_id", "months_enrolled", "revenue_est",
        F.lag("revenue_est", 1).over(w).alias("prev_revenue_est"),
        "ma_revenue",
        F.lag("ma_revenue", 1).over(w).alias("prev_ma_revenue"),
        "stddev_revenue",
        F.lag("stddev_revenue", 1).over(w).alias("prev_stddev_revenue"),
        (F.col("ma_revenue").cast("double") - F.lit(float(k)) * F.col("stddev_revenue"))
        .alias("low_bound"),
        "closed",
    )


def _movement_columns(new_periods: int):
    n = F.col("months_enrolled")
    rev = F.col("revenue_est")
    prev = F.col("prev_revenue_est")
    category = (F.when(n <= new_periods, F.lit("new revenue"))
                .when(rev >= prev, F.lit("expansion revenue"))
                .when(rev < prev, F.lit("churn revenue")))
    retained = (F.when(n <= new_periods, F.lit(None))
                .when(rev >= prev, prev)
                .otherwise(rev))
    delta = rev - F.coalesce(prev, F.lit(0))
    return {
        "prev_revenue_est_filled": F.coalesce(prev, F.lit(0)).cast("decimal(28,2)"),
        "delta_revenue_est": delta,
        "retained_revenue_est": retained,
        "revenue_category": category,
    }


def _status_column(new_periods: int):
    n = F.col("months_enrolled")
    ma = F.col("ma_revenue")
    pma = F.col("prev_ma_revenue")
    return (F.when(n <= new_periods, F.lit("new"))
            .when((ma == 0) & (pma != 0), F.lit("churned"))
            .when((ma == 0) & (pma == 0), F.lit("dormant"))
            .otherwise(F.lit("in use")))


def revenue_movement(deltas: DataFrame, new_periods: int = 3) -> DataFrame:
    """Label each user-month's revenue; first matching rule wins.

    ``revenue_category``: within the first ``new_periods`` rows 'new revenue';
    revenue at or above the previous row 'expansion revenue' (flat counts);
    below it 'churn revenue'; otherwise null.  ``retained_revenue_est`` is null
    for new rows, the previous revenue on expansion, else this revenue.
    ``delta_revenue_est`` is revenue minus the 0-filled previous revenue, and
    the output ``prev_revenue_est`` is 0-filled too.
    """
    m = _movement_columns(new_periods)
    return deltas.select(
        "month", "user_id", "months_enrolled", "revenue_est",
        m["prev_revenue_est_filled"].alias("prev_revenue_est"),
        m["delta_revenue_est"].alias("delta_revenue_est"),
        m["retained_revenue_est"].alias("retained_revenue_est"),
        m["revenue_category"].alias("revenue_category"),
    )


def lifecycle_status(deltas: DataFrame, new_periods: int = 3) -> DataFrame:
    """Label each user-month 'new', 'churned', 'dormant' or 'in use'.

    Compares the trailing mean with the previous row's mean exactly: a mean
    of exactly 0 after a non-zero one is churned, 0 after 0 is dormant, and
    anything else past the first ``new_periods`` rows (a null mean included)
    is in use.  ``churned`` is 1 exactly on churned rows.
    """
    status = _status_column(new_periods)
    return deltas.select(
        "month", "user_id", "months_enrolled",
        status.alias("status"),
        (status == F.lit("churned")).cast("int").alias("churned"),
    )


def ledger_with_closures(deltas: DataFrame, new_periods: int = 3) -> DataFrame:
    """The ledger columns plus ``closed``; all windows share one user partitioning."""
    m = _movement_columns(new_periods)
    status = _status_column(new_periods)
    w = _user_window()
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("user_id")
    labelled = deltas.select(
        "month", "user_id", "months_enrolled", "revenue_est",
        F.col("prev_revenue_est").alias("_prev"),
        m["prev_revenue_est_filled"].alias("prev_revenue_est"),
        m["delta_revenue_est"].alias("delta_revenue_est"),
        m["retained_revenue_est"].alias("retained_revenue_est"),
        m["revenue_category"].alias("revenue_category"),
        status.alias("status"),
        (status == F.lit("churned")).cast("int").alias("churned"),
        "closed",
    )
    counted = labelled.select(
        "*",
        F.lag("status", 1).over(w).alias("prev_status"),
        F.sum("churned").over(running).alias("_churn_events"),
        F.sum("churned").over(whole).alias("_churn_total"),
    )
    last = (F.when((F.col("closed") == 1) & (F.col("_churn_events") == 0), F.lit(1))
            .when((F.col("status") == F.lit("churned"))
                  & (F.col("_churn_events") == F.col("_churn_total")), F.lit(1))
            .otherwise(F.lit(0)).cast("int"))
    return counted.select(*LEDGER_COLUMNS[:-1], last.alias("last_churn"), "closed")


def churn_ledger(deltas: DataFrame, new_periods: int = 3) -> DataFrame:
    """One row per user-month: revenue movement, status, previous status, last churn.

    ``last_churn`` is 1 on a closure month before any churn, and on the
    user's final churned row; a closure followed by revenue churn flags both.
    """
    return ledger_with_closures(deltas, new_periods).select(*LEDGER_COLUMNS)


def build_ledger(revenue_entries: DataFrame, account_status: DataFrame, as_of, *,
                 periods: int = 3, new_periods: int = 3, k: float = 2.0,
                 keep_closed: bool = False) -> DataFrame:
    """The whole chain from raw entries and account states to the ledger."""
    monthly = monthly_revenue(revenue_entries, as_of)
    closures = closed_accounts(account_status)
    deltas = revenue_deltas(rolling_revenue(monthly, closures, periods), k)
    ledger = ledger_with_closures(deltas, new_periods)
    return ledger if keep_closed else ledger.select(*LEDGER_COLUMNS)


def churn_rate(ledger: DataFrame) -> DataFrame:
    """Mean of ``churned`` over non-dormant rows per month (new users included)."""
    return (ledger.where(F.col("status") != F.lit("dormant"))
            .groupBy("month")
            .agg(F.avg("churned").cast("double").alias("churn_rate")))


_STATUS_FLAGS = (("new_customers", "new"), ("retained_customers", "in use"),
                 ("churned_customers", "churned"), ("dormant_customers", "dormant"))


def _user_month_partials(ledger: DataFrame) -> DataFrame:
    """Per (month, user) flags and sums; the partial step of every monthly report."""
    status = F.col("status")
    cat = F.col("revenue_category")
    aggs = [F.max((status == F.lit(s)).cast("int")).alias(name) for name, s in _STATUS_FLAGS]
    aggs += [
        F.count(F.when(status != F.lit("dormant"), F.lit(1))).alias("_active_rows"),
        F.sum(F.when(status != F.lit("dormant"), F.col("churned"))).alias("_active_churned"),
        F.sum("revenue_est").alias("revenue_est"),
        F.sum("retained_revenue_est").alias("retained_revenue_est"),
        F.sum(F.when(cat == F.lit("new revenue"), F.col("revenue_est")).otherwise(F.lit(0)))
        .alias("new_revenue"),
        F.sum(F.when(cat == F.lit("expansion revenue"), F.col("delta_revenue_est"))
              .otherwise(F.lit(0))).alias("expansion_revenue"),
        F.sum(F.when(cat == F.lit("churn revenue"), F.col("delta_revenue_est"))
              .otherwise(F.lit(0))).alias("churn_revenue"),
    ]
    return ledger.where(F.col("user_id").isNotNull()).groupBy("month", "user_id").agg(*aggs)


def _monthly_totals(ledger: DataFrame) -> DataFrame:
    p = _user_month_partials(ledger)
    money = ("revenue_est", "retained_revenue_est", "new_revenue", "expansion_revenue",
             "churn_revenue")
    aggs = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name, _ in _STATUS_FLAGS]
    aggs.append(F.count(F.lit(1)).cast("bigint").alias("total_customers"))
    aggs.append(F.sum("_active_rows").alias("_active_rows"))
    aggs.append(F.sum("_active_churned").alias("_active_churned"))
    aggs += [F.sum(name).cast("decimal(38,2)").alias(name) for name in money]
    return p.groupBy("month").agg(*aggs)


def churn_status_counts(ledger: DataFrame) -> DataFrame:
    """Distinct users per month in each status, 0 when absent, and in total."""
    return _monthly_totals(ledger).select(
        "month", *[name for name, _ in _STATUS_FLAGS], "total_customers")


def revenue_bridge(ledger: DataFrame) -> DataFrame:
    """Monthly revenue, retained revenue, and new / expansion / churn revenue.

    New revenue sums revenue on 'new revenue' rows; expansion and churn
    revenue sum the signed change on their rows, so churn revenue is <= 0.
    """
    t = _monthly_totals(ledger)
    return t.select("month", "revenue_est", "retained_revenue_est",
                    F.coalesce("new_revenue", F.lit(0)).cast("decimal(38,2)").alias("new_revenue"),
                    F.coalesce("expansion_revenue", F.lit(0)).cast("decimal(38,2)")
                    .alias("expansion_revenue"),
                    F.coalesce("churn_revenue", F.lit(0)).cast("decimal(38,2)")
                    .alias("churn_revenue"))


def churn_summary(ledger: DataFrame) -> DataFrame:
    """Rate, status counts and revenue bridge in one row per month, in one aggregation.

    Months whose rows are all dormant have no churn rate and are left out,
    as an inner join of the three reports would.
    """
    t = _monthly_totals(ledger).where(F.col("_active_rows") > 0)
    return t.select(
        "month",
        (F.col("_active_churned") / F.col("_active_rows")).cast("double").alias("churn_rate"),
        *[name for name, _ in _STATUS_FLAGS],
        "revenue_est", "retained_revenue_est",
        F.coalesce("new_revenue", F.lit(0)).cast("decimal(38,2)").alias("new_revenue"),
        F.coalesce("expansion_revenue", F.lit(0)).cast("decimal(38,2)").alias("expansion_revenue"),
        F.coalesce("churn_revenue", F.lit(0)).cast("decimal(38,2)").alias("churn_revenue"),
    )


def status_transitions(ledger: DataFrame) -> DataFrame:
    """Distinct users per (month, previous status, status); a first row has a null previous."""
    return (ledger.groupBy("month", "prev_status", "status")
            .agg(F.count_distinct("user_id").cast("bigint").alias("users")))


def final_churn_events(ledger_with_closed: DataFrame) -> DataFrame:
    """The rows flagged as a user's last churn, with the closure flag of that month."""
    return (ledger_with_closed.where(F.col("last_churn") == 1)
            .select("user_id", "month", "status", F.col("closed").cast("int").alias("closed")))


ACTIVE_STATUSES = ("new", "in use")


def signup_cohorts(users: DataFrame) -> DataFrame:
    """Non-test members and the month of their sign-up (earliest, if a member repeats)."""
    return (users.where((F.col("is_test_user") == F.lit(False)) & F.col("user_id").isNotNull()
                        & F.col("customer_created_date").isNotNull())
            .groupBy("user_id")
            .agg(F.min(month_start(F.col("customer_created_date"))).alias("cohort_month")))


def cohort_retention(ledger: DataFrame, users: DataFrame, end: dt.date | None = None) -> DataFrame:
    """Per sign-up month and months since sign-up: members still new or in use, and their share.

    ``cohort_size`` counts every non-test member who signed up that month,
    earning or not, so members who never earned count against retention.
    Every cohort has a row for each month from its own to the last before
    ``end`` (by default the ledger's last, which is then looked up first), so the curve of one that nobody uses any more reaches 0; ledger months
    before the sign-up month are left out.  Ledger rows are one per (member, month), so counts are of members.
    """
    cohorts = signup_cohorts(users)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    active = F.col("status").isin(*ACTIVE_STATUSES)
    seen = (ledger.where(F.col("user_id").isNotNull()).select("user_id", "month", "status")
            .join(cohorts, "user_id", "inner")
            .where(F.col("month") >= F.col("cohort_month"))
            .groupBy("cohort_month", since.alias("months_since_signup"))
            .agg(F.count_if(active).alias("active_members")))
    last = add_months(end, -1) if end else ledger.agg(F.max("month")).first()[0]
    grid = (sizes.withColumn("_last", F.lit(last).cast("date")).where(F.col("cohort_month") <= F.col("_last"))
            .withColumn("months_since_signup", F.explode(F.sequence(
                F.lit(0), F.months_between("_last", "cohort_month").cast("int")))))
    rows = (grid.join(seen, ["cohort_month", "months_since_signup"], "left")
            .withColumn("active_members", F.coalesce("active_members", F.lit(0))))
    return rows.select(
        "cohort_month", "months_since_signup",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_members").cast("bigint").alias("active_members"),
        (F.col("active_members") / F.col("cohort_size")).cast("double").alias("retention"))


def revenue_concentration(monthly: DataFrame, top_fraction: float = 0.01) -> DataFrame:
    """Per month: how much of the revenue the top ``top_fraction`` of earning members hold.

    Members with a null month revenue are left out.  The top group is the
    ``ceil(members * top_fraction)`` largest revenues (ties broken by lower
    user id); ``largest_share`` is the single largest member's share, which
    exposes a house or settlement account.  Shares are null when the month's
    total is 0.  Members are ranked by a prefix sum over range partitions, so
    a month with millions of members is not ranked in one task.
    """
    rows = monthly.where(F.col("revenue_est").isNotNull() & F.col("user_id").isNotNull()) \
        .select("month", "user_id", "revenue_est")
    ranked = ranged_ordinal(rows, ["month"], [F.col("revenue_est").desc(), F.col("user_id")],
                            "_rank", total_col="_members")
    top_n = F.ceil(F.col("_members") * F.lit(top_fraction))
    per_month = ranked.groupBy("month").agg(
        F.first("_members").alias("members"),
        F.first(top_n).alias("top_members"),
        F.sum("revenue_est").alias("revenue_est"),
        F.sum(F.when(F.col("_rank") <= top_n, F.col("revenue_est"))).alias("top_revenue_est"),
        F.max(F.when(F.col("_rank") == 1, F.col("revenue_est"))).alias("_largest"))
    total = F.col("revenue_est").cast("double")
    return per_month.select(
        "month",
        F.col("members").cast("bigint").alias("members"),
        F.col("top_members").cast("bigint").alias("top_members"),
        F.col("revenue_est").cast("decimal(38,2)").alias("revenue_est"),
        F.col("top_revenue_est").cast("decimal(38,2)").alias("top_revenue_est"),
        F.try_divide(F.col("top_revenue_est").cast("double"), total).alias("top_share"),
        F.try_divide(F.col("_largest").cast("double"), total).alias("largest_share"))
