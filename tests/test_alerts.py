"""Outcome alerts: hand-worked cases and the DuckDB statements over real tables."""

import datetime as dt

import pytest

from cohortlens.operators import alerts, alerts_sql
from cohortlens.plans import alert_reports
from tests.conftest import assert_matches_sql

AUDIT_SCHEMA = "audit_id bigint, user_id bigint, audited_at timestamp_ntz, status string"
SINCE, AS_OF = dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1, 0, 30)


def test_tied_first_audits_count_in_each_status(spark):
    t = dt.datetime(2019, 6, 1, 12, 0)
    rows = [(1, 5, t, "ACTIVE"), (2, 5, t, "IDV"), (3, 5, t + dt.timedelta(hours=1), "REJECTED")]
    first = alerts.first_outcomes(spark.createDataFrame(rows, AUDIT_SCHEMA), SINCE, AS_OF)
    hourly = alerts.hourly_outcomes(first).collect()
    assert len(hourly) == 1
    h = hourly[0]
    assert (h.applicants, h.auto_enrolled, h.hit_idv, h.auto_rejected) == (1, 1, 1, 0)


def test_applicant_first_seen_before_window_is_not_counted(spark):
    rows = [(1, 6, dt.datetime(2018, 12, 31, 23), "PENDING"), (2, 6, dt.datetime(2019, 3, 1), "ACTIVE")]
    first = alerts.first_outcomes(spark.createDataFrame(rows, AUDIT_SCHEMA), SINCE, AS_OF)
    assert first.count() == 0


def test_open_hour_is_left_out(spark):
    rows = [(1, 7, dt.datetime(2020, 1, 1, 0, 10), "ACTIVE"), (2, 8, dt.datetime(2019, 12, 31, 23, 59), "IDV")]
    first = alerts.first_outcomes(spark.createDataFrame(rows, AUDIT_SCHEMA), SINCE, AS_OF)
    assert [r.user_id for r in first.collect()] == [8]


def test_repeated_autumn_hour_is_one_bucket(spark):
    rows = [(1, 1, dt.datetime(2019, 11, 3, 8, 30), "ACTIVE"), (2, 2, dt.datetime(2019, 11, 3, 9, 30), "IDV")]
    first = alerts.first_outcomes(spark.createDataFrame(rows, AUDIT_SCHEMA), SINCE, AS_OF)
    hourly = alerts.hourly_outcomes(first).collect()
    assert [(r.applied_hour, r.applicants) for r in hourly] == [(dt.datetime(2019, 11, 3, 1, 0), 2)]


@pytest.mark.parametrize("second_rate,score,label", [(0.520, 1.4, "Enrolled Rate"), (0.515, 1.1, None)])
def test_threshold(spark, second_rate, score, label):
    rates = spark.createDataFrame(
        [(dt.datetime(2019, 1, 1, 0), 0.5, 0.1, 0.1, 0.1), (dt.datetime(2019, 1, 1, 1), second_rate, 0.1, 0.1, 0.1)],
        "applied_hour timestamp_ntz, enrolled_rate double, idv_rate double, auto_idv_rate double, rejected_rate double")
    vol = alerts.rate_volatility(rates)
    out = alerts.outcome_alerts(vol).orderBy("applied_hour").collect()
    assert out[0].enrolled_variance_sqrt is None and out[0].alert_value is None
    assert out[1].enrolled_variance_sqrt == pytest.approx(score)
    assert out[1].alert_value == label


def test_two_breaches_are_multiple(spark):
    rates = spark.createDataFrame(
        [(dt.datetime(2019, 1, 1, 0), 0.5, 0.1, 0.1, 0.1), (dt.datetime(2019, 1, 1, 1), 0.6, 0.2, 0.1, 0.1)],
        "applied_hour timestamp_ntz, enrolled_rate double, idv_rate double, auto_idv_rate double, rejected_rate double")
    out = alerts.outcome_alerts(alerts.rate_volatility(rates)).orderBy("applied_hour").collect()
    assert out[1].alert_value == alerts.MULTIPLE_LABEL


WINDOW = dict(since="2024-06-30 00:00:00", cutoff="2024-12-31 12:00:00", limit_clause="LIMIT 100")
HISTORY = dict(since="2020-12-31 00:00:00", cutoff="2025-01-01 00:00:00", limit_clause="")


@pytest.mark.parametrize("run,sql,params", [
    (alert_reports.run_first_outcomes, alerts_sql.FIRST_OUTCOMES_SQL, WINDOW),
    (alert_reports.run_hourly_outcomes, alerts_sql.HOURLY_OUTCOMES_SQL, WINDOW),
    (alert_reports.run_rolling_outcome_rates, alerts_sql.ROLLING_OUTCOME_RATES_SQL, WINDOW),
    (alert_reports.run_rate_volatility, alerts_sql.RATE_VOLATILITY_SQL, WINDOW),
    (alert_reports.run_outcome_alerts, alerts_sql.OUTCOME_ALERTS_SQL, WINDOW),
    (alert_reports.run_outcome_alert_history, alerts_sql.OUTCOME_ALERT_HISTORY_SQL, HISTORY),
])
def test_matches_statement(spark, tables_dir, odd_dir, run, sql, params):
    for folder in (tables_dir, odd_dir):
        assert_matches_sql(run(spark, folder), folder, sql.format(**params))


def test_approximate_counts_within_bounds(spark, odd_dir):
    exact = {r.applied_hour: r for r in alert_reports.run_hourly_outcomes(spark, odd_dir).collect()}
    approx = alert_reports.run_approx_hourly_outcomes(spark, odd_dir).collect()
    assert {r.applied_hour for r in approx} == set(exact)
    for r in approx:
        for col in ("auto_enrolled", "hit_idv", "hit_auto_idv", "auto_rejected", "applicants"):
            a, e = r[col], exact[r.applied_hour][col]
            assert (a == 0) == (e == 0)
            assert abs(a - e) <= (2 if e < 40 else 0.05 * e)


def test_approximate_counts_of_large_hours(spark):
    first = spark.range(60_000).selectExpr(
        "id AS audit_id", "id AS user_id", "timestamp_ntz'2024-05-01 10:30:00' AS audited_at",
        "CASE WHEN id % 3 = 0 THEN 'ACTIVE' WHEN id % 3 = 1 THEN 'IDV' END AS status")
    exact, approx = alerts.hourly_outcomes(first).first(), alerts.approx_hourly_outcomes(first).first()
    assert exact.applicants == 60_000
    for col in ("auto_enrolled", "hit_idv", "hit_auto_idv", "auto_rejected", "applicants"):
        assert approx[col] == pytest.approx(exact[col], rel=0.05)
