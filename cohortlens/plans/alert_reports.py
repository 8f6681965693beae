"""Outcome-alert jobs over a folder of lifecycle tables.

``SINCE`` and ``AS_OF`` bound the default alert window; the hour holding
``AS_OF`` is still open and is left out.  The history backfill covers
``HISTORY_SINCE`` to ``HISTORY_AS_OF``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import alerts
from cohortlens.sources.tables import TableSet

SINCE = dt.datetime(2024, 6, 30)
AS_OF = dt.datetime(2024, 12, 31, 12, 34, 56)
HISTORY_SINCE = dt.datetime(2020, 12, 31)
HISTORY_AS_OF = dt.datetime(2025, 1, 1)
TIME_ZONE = "America/Los_Angeles"


def _first(spark: SparkSession, tables_dir: str, since, as_of) -> DataFrame:
    return alerts.first_outcomes(TableSet(spark, tables_dir).application_audit, since, as_of)


def run_first_outcomes(spark: SparkSession, tables_dir: str, since=SINCE, as_of=AS_OF) -> DataFrame:
    return _first(spark, tables_dir, since, as_of)


def run_hourly_outcomes(spark: SparkSession, tables_dir: str, since=SINCE, as_of=AS_OF) -> DataFrame:
    return alerts.hourly_outcomes(_first(spark, tables_dir, since, as_of), TIME_ZONE)


def run_approx_hourly_outcomes(spark: SparkSession, tables_dir: str, since=SINCE,
                               as_of=AS_OF) -> DataFrame:
    return alerts.approx_hourly_outcomes(_first(spark, tables_dir, since, as_of), TIME_ZONE)


def run_rolling_outcome_rates(spark: SparkSession, tables_dir: str, since=SINCE,
                              as_of=AS_OF) -> DataFrame:
    return alerts.rolling_outcome_rates(run_hourly_outcomes(spark, tables_dir, since, as_of))


def run_rate_volatility(spark: SparkSession, tables_dir: str, since=SINCE, as_of=AS_OF) -> DataFrame:
    vol = alerts.rate_volatility(run_rolling_outcome_rates(spark, tables_dir, since, as_of))
    return vol.select("applied_hour", *[s for s, _, _ in alerts.SCORES])


def run_outcome_alerts(spark: SparkSession, tables_dir: str, since=SINCE, as_of=AS_OF,
                       threshold: float = 1.2, latest: int = 100) -> DataFrame:
    vol = alerts.rate_volatility(run_rolling_outcome_rates(spark, tables_dir, since, as_of))
    return alerts.outcome_alerts(vol, threshold, latest)


def run_outcome_alert_check(spark: SparkSession, tables_dir: str, since=SINCE, as_of=AS_OF) -> DataFrame:
    """Whole alert job: raw audits to the newest 100 hourly alert rows for an explicit window."""
    return run_outcome_alerts(spark, tables_dir, since, as_of)


def run_alert_segments(spark: SparkSession, tables_dir: str, since=HISTORY_SINCE,
                       as_of=HISTORY_AS_OF) -> DataFrame:
    """The whole alert series per application channel and region."""
    first = _first(spark, tables_dir, since, as_of)
    return alerts.segment_alerts(first, TableSet(spark, tables_dir).application_sources, tz=TIME_ZONE)


def run_outcome_alert_history(spark: SparkSession, tables_dir: str, since=HISTORY_SINCE,
                              as_of=HISTORY_AS_OF) -> DataFrame:
    return alerts.outcome_alert_history(_first(spark, tables_dir, since, as_of), TIME_ZONE)
