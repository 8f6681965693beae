"""Lifecycle reports over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.time import first_of_month
from cohortlens.operators import churn, experiments, lifecycle
from cohortlens.plans.churn_reports import AS_OF, run_lifecycle_status
from cohortlens.sources.tables import TableSet


def run_onboarding_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return lifecycle.onboarding_funnel(t.application_audit, t.application_sources, t.bank_users, t.revenue_entries)


def run_cohort_lifetime_value(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return lifecycle.cohort_lifetime_value(churn.monthly_revenue(t.revenue_entries, as_of), t.bank_users,
                                           t.house_accounts, first_of_month(as_of))


def run_support_by_status(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return lifecycle.support_by_status(run_lifecycle_status(spark, tables_dir, as_of),
                                       experiments.qualifying_calls(t.support_calls, t.agent_hours, None),
                                       experiments.qualifying_messages(t.support_messages, None))
