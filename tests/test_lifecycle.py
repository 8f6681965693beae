"""Lifecycle and segment reports against DuckDB statements and their laws."""

import datetime as dt

from cohortlens.operators import lifecycle, lifecycle_sql
from cohortlens.plans import alert_reports, lifecycle_reports

from .conftest import assert_matches_sql


def test_funnel_and_lifetime_value(spark, tables_dir):
    assert_matches_sql(lifecycle_reports.run_onboarding_funnel(spark, tables_dir), tables_dir, lifecycle_sql.ONBOARDING_FUNNEL_SQL)
    assert_matches_sql(lifecycle_reports.run_cohort_lifetime_value(spark, tables_dir), tables_dir, lifecycle_sql.COHORT_LIFETIME_VALUE_SQL)


def test_segments_add_up_to_the_whole_series(spark, tables_dir):
    whole = {r.applied_hour: r.applicants for r in alert_reports.run_outcome_alert_history(spark, tables_dir).collect()}
    for dimension in ("channel", "region"):
        sums = alert_reports.run_alert_segments(spark, tables_dir).where(f"dimension = '{dimension}'").groupBy("applied_hour").sum("applicants")
        assert dict(map(tuple, sums.collect())) == whole


def test_support_by_status(spark):
    d = dt.datetime
    statuses = spark.createDataFrame([(1, dt.date(2024, 1, 1), "new"), (2, dt.date(2024, 1, 1), "new"), (3, dt.date(2024, 1, 1), "churned")],
                                     "user_id long, month date, status string")
    contacts = "user_id long, created_at timestamp_ntz, contact_type string"
    calls = spark.createDataFrame([(1, d(2024, 2, 3), "call"), (1, d(2024, 2, 4), "call"), (9, d(2024, 2, 4), "call"), (1, d(2024, 5, 1), "call")], contacts)
    chats = spark.createDataFrame([(1, d(2024, 2, 29, 23), "chat")], contacts)
    got = sorted(tuple(r)[1:] for r in lifecycle.support_by_status(statuses, calls, chats).collect())
    assert got == [("churned", 1, 0, 0, 0, 0.0), ("new", 2, 1, 2, 1, 0.5), ("none", None, 1, 1, 0, None)]


def test_support_by_status_computes_the_statuses_once(spark, tmp_path):
    d = dt.datetime
    spark.createDataFrame([(1, dt.date(2024, 1, 1), "new"), (None, dt.date(2024, 1, 1), "new"), (None, dt.date(2024, 1, 1), "in use"),
                           (2, dt.date(2024, 1, 1), "in use"), (2, dt.date(2024, 3, 1), "in use")],
                          "user_id long, month date, status string").write.parquet(str(tmp_path / "statuses"))
    contacts = "user_id long, created_at timestamp_ntz, contact_type string"
    calls = spark.createDataFrame([(2, d(2024, 2, 3), "call"), (9, None, "call"), (9, d(2024, 1, 3), "call")], contacts)
    chats = spark.createDataFrame([], contacts)
    report = lifecycle.support_by_status(spark.read.parquet(str(tmp_path / "statuses")), calls, chats)
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    # Rows without a member count for nobody; January has no status before it, April no contact.
    assert sorted(map(tuple, report.collect())) == [(dt.date(2024, 2, 1), "in use", 1, 1, 1, 0, 1.0), (dt.date(2024, 2, 1), "new", 1, 0, 0, 0, 0.0)]
    assert lifecycle.support_by_status(spark.read.parquet(str(tmp_path / "statuses")), chats, chats).count() == 0
