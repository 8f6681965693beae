"""Acquisition jobs over a folder of lifecycle tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import growth
from cohortlens.session import shared_path
from cohortlens.sources.csv import export_csv, read_csv_snapshot
from cohortlens.sources.tables import TableSet

START = dt.date(2022, 1, 1)
AS_OF = dt.date(2024, 12, 31)
GROWTH_DAYS = 30
# Labelled milestone dates reported with the acquisition series.
MILESTONES = (
    (dt.date(2021, 6, 1), "pilot"),
    (dt.date(2023, 1, 1), "launch"),
    (dt.date(2024, 6, 1), "relaunch"),
    (dt.date(2024, 12, 31), "year end"),
)
SERIES_SCHEMA = "date date, num_users bigint, cumulative_users bigint"


def _cumulative(spark: SparkSession, tables_dir: str, start, as_of) -> DataFrame:
    return growth.cumulative_users(TableSet(spark, tables_dir).bank_users, start, as_of)


def run_cumulative_users(spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF) -> DataFrame:
    return _cumulative(spark, tables_dir, start, as_of)


def run_approx_daily_acquisition(spark: SparkSession, tables_dir: str, start=START,
                                 as_of=AS_OF) -> DataFrame:
    return growth.approx_daily_acquisition(TableSet(spark, tables_dir).bank_users, start, as_of)


def run_period_growth(spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF) -> DataFrame:
    return growth.period_growth(_cumulative(spark, tables_dir, start, as_of), GROWTH_DAYS)


def run_acquisition_growth_series(spark: SparkSession, tables_dir: str, start=START,
                                  as_of=AS_OF) -> DataFrame:
    return growth.growth_series(_cumulative(spark, tables_dir, start, as_of), GROWTH_DAYS)


def run_milestone_values(spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF) -> DataFrame:
    cum = _cumulative(spark, tables_dir, start, as_of)
    return growth.milestone_values(cum, growth.milestone_frame(spark, MILESTONES))


def run_export_csv(spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF,
                   path: str | None = None) -> DataFrame:
    """Overwrite a CSV snapshot of the daily series and read it back typed."""
    path = path or shared_path(spark, "snapshots", "cumulative_users")
    export_csv(_cumulative(spark, tables_dir, start, as_of), path)
    return read_csv_snapshot(spark, path, SERIES_SCHEMA)


def run_acquisition_report(spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF,
                           output_dir: str | None = None) -> DataFrame:
    """Whole acquisition job.

    Writes the daily series as a CSV snapshot (header, no index column), then
    derives the period-growth row and the milestone rows from that snapshot
    and writes them beside it, so the member table is scanned once.  Returns
    the daily series.
    """
    out = output_dir or shared_path(spark, "acquisition_report")
    series_path, growth_path, milestones_path = (f"{out}/daily_users", f"{out}/period_growth",
                                                 f"{out}/milestones")
    export_csv(_cumulative(spark, tables_dir, start, as_of), series_path)
    series = read_csv_snapshot(spark, series_path, SERIES_SCHEMA)
    export_csv(growth.period_growth(series, GROWTH_DAYS), growth_path)
    export_csv(growth.milestone_values(series, growth.milestone_frame(spark, MILESTONES)),
               milestones_path)
    return series
