"""Keeping the stored churn ledger current from newly posted revenue.

Each run takes the entries posted after the last committed high-water mark
up to ``upto`` and adds to two stored tables, rewriting neither:

* monthly revenue, as (user_id, month, revenue sum) of the run's own entries;
  a month's revenue is the sum over all runs, and
* the ledger of the *affected* users: those with newly posted entries, and
  those whose retired-account months changed.  A user's ledger is what the
  newest run that recomputed it wrote.

A late posting for an old month changes that month and, through the
trailing windows, every later month of the same user, so an affected
user's whole history is recomputed from the monthly sums, never from the
raw entries.

A backlog that is taken in by several runs is read once: their monthly sums are
stored together, before the first of them, each under its own run.

Every run writes partitions of its own (:mod:`cohortlens.streaming.batches`),
under a fresh version number, and then a commit record
naming that version and its high-water mark.  Readers and later runs only
follow committed versions, so a run stopped at any point leaves nothing
visible; the next run redoes the same range from the last commit.  Copies
of a re-delivered entry share their posting time and therefore fall in the
same run, where they are de-duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.spreading import spread
from cohortlens.functions.time import as_col, first_of_month, month_start
from cohortlens.operators import churn
from cohortlens.session import fresh_path
from cohortlens.sources.tables import TableSet
from cohortlens.streaming.batches import read_batches, write_batch, write_batches

MONTHLY_SCHEMA = "user_id bigint, month date, revenue_est decimal(28,2)"
LEDGER_SCHEMA = ("month date, user_id bigint, months_enrolled int, revenue_est decimal(28,2), "
                  "prev_revenue_est decimal(28,2), delta_revenue_est decimal(29,2), "
                  "retained_revenue_est decimal(28,2), revenue_category string, status string, "
                  "churned int, prev_status string, last_churn int")
CLOSURE_SCHEMA = "month date, user_id bigint, closed int"
# Times as text, which keeps their microseconds.
COMMIT_SCHEMA = "version long, high_water string, cutoff date"


def _summed_months(rows: DataFrame, *more_keys: str) -> DataFrame:
    return rows.groupBy("user_id", "month", *more_keys).agg(F.sum("revenue_est").cast("decimal(28,2)").alias("revenue_est"))


class LedgerState:
    """Committed versions of the monthly revenue, closures and ledger under one folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.monthly_dir, self.ledger_dir = f"{self.root}/monthly", f"{self.root}/ledger"

    def last_commit(self) -> tuple[int, dt.datetime | None, dt.date | None]:
        """The newest version (-1: none), its high-water mark, and the first month its ledger left out."""
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits")
            row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return -1, None, None
            raise
        if not row:
            return -1, None, None
        return int(row[0]["version"]), dt.datetime.fromisoformat(row[0]["high_water"]), row[0]["cutoff"]

    def commit(self, version: int, high_water: dt.datetime, cutoff: dt.date) -> None:
        record = self.spark.createDataFrame([(version, high_water.isoformat(), cutoff)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/version={version:08d}")

    def closures(self, version: int) -> DataFrame:
        if version < 0:
            return self.spark.createDataFrame([], CLOSURE_SCHEMA)
        return self.spark.read.schema(CLOSURE_SCHEMA).parquet(f"{self.root}/closures/{version:08d}")

    def ledger(self) -> DataFrame:
        """Each user's rows as the newest committed run that has any wrote them.

        A run adds a row without a month for each user it recomputed.  Those
        few rows tell which older ones are out of date, so the newest run's
        rows are read as they are.
        """
        version = self.last_commit()[0]
        if version < 0:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        stored = read_batches(self.spark, self.ledger_dir, LEDGER_SCHEMA).where(F.col("batch") <= version)
        rows = stored.where(F.col("month").isNotNull())
        recomputed = (stored.where(F.col("month").isNull() & (F.col("batch") > 0)).groupBy(F.col("user_id").alias("_user"))
                      .agg(F.max("batch").alias("_newest")))
        older = rows.where(F.col("batch") < version).join(
            recomputed, (F.col("user_id") == F.col("_user")) & (F.col("batch") < F.col("_newest")), "left_anti")
        return rows.where(F.col("batch") == version).unionByName(older).drop("batch")


def _store_entry_sums(state: LedgerState, entries: DataFrame, version: int, after, marks: list[dt.datetime]) -> None:
    """Store the monthly sums of the runs that follow ``version``, one for each of the ascending ``marks``.

    A run has the entries posted up to its mark and after the mark before.
    """
    posted = F.col("posted_at")
    runs = range(version + 1, version + 1 + len(marks))
    window = posted <= as_col(marks[-1])
    if after is not None:
        window = window & (posted > as_col(after))
    run = F.coalesce(*[F.when(posted <= as_col(mark), F.lit(n)) for n, mark in zip(runs, marks)])
    fresh = spread(entries.where(window).select("entry_id", "user_id", "date", "revenue_est", run.cast("long").alias("batch")),
                   "entry_id").dropDuplicates(["entry_id", "batch"])
    months = fresh.select("user_id", month_start(F.col("date")).alias("month"), "revenue_est", "batch")
    write_batches(_summed_months(months, "batch"), state.monthly_dir, runs)


def _merge_run(state: LedgerState, account_status: DataFrame, upto: dt.datetime, as_of, *, stop_before_commit: bool = False) -> None:
    """Recompute the ledger of the users whom the next run's stored sums or changed closures affect, and commit the run."""
    version, _, old_cutoff = state.last_commit()
    nxt = version + 1
    cutoff = first_of_month(as_of)

    monthly = read_batches(state.spark, state.monthly_dir, MONTHLY_SCHEMA).where(F.col("batch") <= nxt)
    churn.closed_accounts(account_status).write.mode("overwrite").parquet(f"{state.root}/closures/{nxt:08d}")
    closures, old_closures = state.closures(nxt), state.closures(version)

    affected = (monthly.where(F.col("batch") == nxt).select("user_id")
                .unionByName(closures.join(old_closures, ["user_id", "month"], "left_anti").select("user_id"))
                .unionByName(old_closures.join(closures, ["user_id", "month"], "left_anti").select("user_id")))
    if old_cutoff not in (None, cutoff):
        # The store has every month; another ``as_of`` lets months into the ledger, or takes some out.
        low, high = sorted((old_cutoff, cutoff))
        affected = affected.unionByName(monthly.where((F.col("month") >= F.lit(low)) & (F.col("month") < F.lit(high)))
                                        .select("user_id"))
    # Nulls have no ledger.  Without them both uses below read the same plan, and Spark finds the users once.
    # Their histories meet them in these parts, which stay apart where Spark would merge its own.
    affected = spread(affected.where(F.col("user_id").isNotNull()), "user_id").distinct()

    histories = _summed_months(monthly.where(F.col("month") < F.lit(cutoff)).join(affected, "user_id", "left_semi"))
    user_months = histories.select("month", "user_id", "revenue_est")
    recomputed = churn.churn_ledger(churn.revenue_deltas(churn.rolling_revenue(user_months, closures)))
    write_batch(recomputed.unionByName(affected, allowMissingColumns=True), state.ledger_dir, nxt)
    if not stop_before_commit:
        state.commit(nxt, upto, cutoff)


def update_ledger(spark: SparkSession, revenue_entries: DataFrame, account_status: DataFrame,
                  state_dir: str, upto, as_of, *, stop_before_commit: bool = False) -> DataFrame:
    """Merge entries posted up to ``upto`` into the stored ledger; return the stored ledger.

    ``stop_before_commit`` writes the new version but no commit record, as a
    run killed before it finished would.
    """
    state = LedgerState(spark, state_dir)
    version, high_water, _ = state.last_commit()
    upto = upto if isinstance(upto, dt.datetime) else dt.datetime.fromisoformat(str(upto))
    _store_entry_sums(state, revenue_entries, version, high_water, [upto])
    _merge_run(state, account_status, upto, as_of, stop_before_commit=stop_before_commit)
    return state.ledger()


def catch_up(spark: SparkSession, revenue_entries: DataFrame, account_status: DataFrame,
             state_dir: str, as_of, steps: int = 4) -> DataFrame:
    """Bring the stored ledger up to the newest posting in ``steps`` equal spans of posting time.

    Resumes from the last commit, so it can be rerun after a stop.
    """
    lo, hi = revenue_entries.agg(F.min("posted_at"), F.max("posted_at")).collect()[0]
    state = LedgerState(spark, state_dir)
    version, done, cutoff = state.last_commit()
    if hi is None:
        return state.ledger()
    start = max(lo, done) if done else lo
    span = (hi - start) / steps
    marks = [start + span * (i + 1) for i in range(steps - 1)] + [hi]
    if done and hi <= done and cutoff != first_of_month(as_of):
        return update_ledger(spark, revenue_entries, account_status, state_dir, done, as_of)
    marks = [mark for mark in marks if done is None or mark > done]
    if marks:
        _store_entry_sums(state, revenue_entries, version, done, marks)
    for mark in marks:
        _merge_run(state, account_status, mark, as_of)
    return state.ledger()


def run_incremental_churn_ledger(spark: SparkSession, tables_dir: str, as_of=dt.date(2024, 12, 15),
                                 state_dir: str | None = None, steps: int = 4) -> DataFrame:
    """Build the stored ledger from nothing in ``steps`` incremental runs; return it."""
    t = TableSet(spark, tables_dir)
    state_dir = state_dir or fresh_path(spark, "incremental", "churn_ledger")
    return catch_up(spark, t.revenue_entries, t.account_status, state_dir, as_of, steps)
