"""Experiment-assignment jobs over a folder of lifecycle tables.

The cohort is last week's new, non-fraud account holders as of ``AS_OF``;
arms come from a seeded MD5 order (``SEED``), redrawn up to
``MAX_ATTEMPTS`` times until six balance tests pass at level ``ALPHA``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import experiments as ex
from cohortlens.operators.adjusted_readout import members_since
from cohortlens.operators.paired_assignment import paired_assignment
from cohortlens.session import checkpoint_root, shared_path
from cohortlens.sources.csv import export_csv
from cohortlens.sources.tables import TableSet

AS_OF = dt.date(2024, 12, 20)
ASSIGNED_ON = dt.date(2024, 11, 20)  # of the experiment that is read out by AS_OF
SEED = 11
ATTEMPT = 0
MAX_ATTEMPTS = 8
ALPHA = 0.1
OUTPUT_PREFIX = "Random"


class _Inputs:
    """The cohort and its per-user inputs, built lazily from one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=AS_OF, keep_cohort: bool = False):
        self.t = TableSet(spark, tables_dir)
        self.as_of = as_of
        self.cohort = ex.eligible_cohort(self.t.bank_users, self.t.fraud_flags, as_of)
        if keep_cohort:
            # Several inputs start from the cohort; it is worked out once.
            checkpoint_root(spark)
            self.cohort = self.cohort.checkpoint()

    def activity(self) -> DataFrame:
        return ex.activity_baseline(self.t.daily_metrics, self.cohort, self.as_of)

    def calls(self) -> DataFrame:
        return ex.qualifying_calls(self.t.support_calls, self.t.agent_hours, self.cohort)

    def messages(self) -> DataFrame:
        return ex.qualifying_messages(self.t.support_messages, self.cohort)

    def touches(self) -> DataFrame:
        return ex.support_touches(self.calls(), self.messages(), self.as_of)

    def counts(self) -> DataFrame:
        return ex.contact_counts(ex.recent_touches(self.calls(), self.messages(), self.as_of))

    def contact(self) -> DataFrame:
        return ex.contact_baseline(self.t.bank_users, self.t.fraud_flags, self.t.daily_metrics,
                                   self.cohort, self.counts(), self.as_of)

    def covariates(self) -> DataFrame:
        return ex.covariates(self.activity(), self.contact())


def run_unflagged_users_not_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return ex.unflagged_users_not_in(t.bank_users, t.fraud_flags)


def run_eligible_cohort(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _Inputs(spark, tables_dir, as_of).cohort


def run_random_split(spark: SparkSession, tables_dir: str, as_of=AS_OF, seed=SEED,
                     attempt: int = ATTEMPT) -> DataFrame:
    return ex.random_split(_Inputs(spark, tables_dir, as_of).cohort, seed, attempt)


def run_activity_baseline(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _Inputs(spark, tables_dir, as_of).activity()


def run_qualifying_calls(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _Inputs(spark, tables_dir, as_of).calls()


def run_qualifying_messages(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _Inputs(spark, tables_dir, as_of).messages()


def run_support_touches(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _Inputs(spark, tables_dir, as_of).touches()


def run_contact_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _Inputs(spark, tables_dir, as_of).counts()


def run_contact_baseline(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _Inputs(spark, tables_dir, as_of, keep_cohort=True).contact()


def _split_tests(spark: SparkSession, tables_dir: str, as_of, seed, attempt):
    inputs = _Inputs(spark, tables_dir, as_of, keep_cohort=True)
    split = ex.random_split(inputs.cohort, seed, attempt)
    return ex.balance_tests(split, inputs.covariates())


def run_two_sample_ttest(spark: SparkSession, tables_dir: str, as_of=AS_OF, seed=SEED,
                         attempt: int = ATTEMPT) -> DataFrame:
    return _split_tests(spark, tables_dir, as_of, seed, attempt)[0]


def run_chi_square_2x2(spark: SparkSession, tables_dir: str, as_of=AS_OF, seed=SEED,
                       attempt: int = ATTEMPT) -> DataFrame:
    return _split_tests(spark, tables_dir, as_of, seed, attempt)[1]


def run_balance_report(spark: SparkSession, tables_dir: str, as_of=AS_OF, seed=SEED,
                       attempt: int = ATTEMPT, alpha: float = ALPHA) -> DataFrame:
    ttest, chi = _split_tests(spark, tables_dir, as_of, seed, attempt)
    return ex.balance_report(ttest, chi, alpha)


def _assignment(spark: SparkSession, tables_dir: str, as_of, seed, max_attempts, alpha):
    inputs = _Inputs(spark, tables_dir, as_of, keep_cohort=True)
    covs = inputs.covariates().checkpoint()
    return inputs, ex.rerandomize(inputs.cohort, covs, seed, max_attempts, alpha)


def run_rerandomize(spark: SparkSession, tables_dir: str, as_of=AS_OF, seed=SEED,
                    max_attempts: int = MAX_ATTEMPTS, alpha: float = ALPHA) -> DataFrame:
    """The lowest balanced attempt's split; raises when no attempt balances."""
    return _assignment(spark, tables_dir, as_of, seed, max_attempts, alpha)[1]


def run_arm_rosters(spark: SparkSession, tables_dir: str, as_of=AS_OF, seed=SEED,
                    max_attempts: int = MAX_ATTEMPTS, alpha: float = ALPHA,
                    path: str | None = None) -> DataFrame:
    """Contact list of each arm, also written as CSV with one subfolder per arm."""
    inputs, assignment = _assignment(spark, tables_dir, as_of, seed, max_attempts, alpha)
    rosters = ex.arm_rosters(assignment.select("user_id", "arm"), inputs.t.bank_users)
    export_csv(rosters, path or shared_path(spark, "arm_rosters"), partition_by="arm")
    return rosters


def run_experiment_assignment(spark: SparkSession, tables_dir: str, prefix: str = OUTPUT_PREFIX,
                              output_dir: str | None = None, as_of=AS_OF, seed=SEED,
                              max_attempts: int = MAX_ATTEMPTS, alpha: float = ALPHA) -> DataFrame:
    """Whole experiment job: cohort, baselines, balanced split and per-arm roster files.

    Baselines are computed once and checkpointed; all attempts are scored
    in one job.  Writes ``<prefix>_Experimental_Users`` and
    ``<prefix>_Control_Users`` CSV folders (header, no index column) under
    ``output_dir``; when no attempt balances it raises before writing.
    Returns the rosters with the accepted attempt number.
    """
    inputs, assignment = _assignment(spark, tables_dir, as_of, seed, max_attempts, alpha)
    rosters = (assignment.join(inputs.t.bank_users.select("user_id", "full_name", "email"),
                               "user_id", "inner")
               .select("user_id", "arm", "attempt", "full_name", "email")).checkpoint()
    out = output_dir or shared_path(spark, "experiment_assignment")
    for arm, label in ((ex.EXPERIMENTAL, "Experimental"), (ex.CONTROL, "Control")):
        export_csv(rosters.where(F.col("arm") == F.lit(arm)).drop("arm"),
                   f"{out}/{prefix}_{label}_Users")
    return rosters


def run_experiment_readout(spark: SparkSession, tables_dir: str, assigned_on=ASSIGNED_ON, days: int = 30,
                           seed=SEED, attempt: int = ATTEMPT) -> DataFrame:
    """Whole readout job: what the arms assigned on ``assigned_on`` did in the ``days`` after it.

    The roster is the seeded split of that day's cohort, kept so that all outcomes read the same one.
    """
    inputs = _Inputs(spark, tables_dir, assigned_on, keep_cohort=True)
    roster = ex.random_split(inputs.cohort, seed, attempt).checkpoint()
    until = assigned_on + dt.timedelta(days=days)
    touches = ex.recent_touches(inputs.calls(), inputs.messages(), until, days)
    return ex.experiment_readout(ex.experiment_outcomes(roster, inputs.t.daily_metrics, touches, until, days))


def run_paired_assignment(spark: SparkSession, tables_dir: str, as_of=AS_OF, seed=SEED) -> DataFrame:
    """Pairs of all members with an account, one of each in either arm, by what they did in the 90 days before ``as_of``."""
    t = TableSet(spark, tables_dir)
    checkpoint_root(spark)
    members = members_since(t.bank_users, t.fraud_flags).checkpoint()
    activity = ex.activity_baseline(t.daily_metrics, members, as_of)
    return paired_assignment(members.join(activity, "user_id", "left").checkpoint(), seed)
