"""Research-panel jobs over a folder of lifecycle tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import panel
from cohortlens.sources.tables import TableSet

AS_OF = dt.date(2024, 12, 15)
TENURE_MONTHS = 6
MIN_ITEMS = 3
PERIODS = 3
SAMPLE_SIZE = 1000
SEED = 7


def _usage(t: TableSet, as_of) -> DataFrame:
    return panel.feature_usage_months(t.goals, t.bank_users, t.goal_transactions, as_of,
                                      TENURE_MONTHS)


def _sustained(t: TableSet, as_of) -> DataFrame:
    return panel.sustained_usage(t.user_months, _usage(t, as_of), MIN_ITEMS, PERIODS)


def _candidates(t: TableSet, as_of) -> DataFrame:
    return panel.panel_candidates(t.bank_users, _sustained(t, as_of), as_of)


def run_feature_usage_months(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _usage(TableSet(spark, tables_dir), as_of)


def run_sustained_usage(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _sustained(TableSet(spark, tables_dir), as_of)


def run_panel_candidates(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _candidates(TableSet(spark, tables_dir), as_of)


def run_panel_size_check(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return panel.panel_size(_candidates(TableSet(spark, tables_dir), as_of))


def run_panel_sample(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = SAMPLE_SIZE,
                     seed=SEED) -> DataFrame:
    return panel.panel_sample(_candidates(TableSet(spark, tables_dir), as_of), n, seed)


def run_research_panel_pull(spark: SparkSession, tables_dir: str, as_of=AS_OF, n: int = SAMPLE_SIZE,
                            seed=SEED) -> DataFrame:
    """Whole panel job: goals, transactions, member months and members to the sampled contacts."""
    return run_panel_sample(spark, tables_dir, as_of, n, seed)
