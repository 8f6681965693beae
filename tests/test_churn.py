"""Churn ledger: hand-worked cases, laws, and the DuckDB statements over real tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.spreading import spread
from cohortlens.operators import churn, churn_sql
from cohortlens.plans import churn_reports, lifecycle_reports
from tests.conftest import assert_matches_sql

AS_OF = dt.date(2030, 1, 15)
REV_SCHEMA = "entry_id bigint, user_id bigint, date date, revenue_est decimal(18,2), posted_at timestamp_ntz"
STATUS_SCHEMA = "user_id bigint, account_state_id string, change_timestamp timestamp_ntz"


def _entries(spark, series, user_id=1, start=dt.date(2020, 1, 1)):
    rows = []
    for i, value in enumerate(series):
        d = dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
        rows.append((user_id * 1000 + i, user_id, d, None if value is None else Decimal(str(value)),
                     dt.datetime.combine(d, dt.time())))
    return spark.createDataFrame(rows, REV_SCHEMA)


def _ledger(spark, entries, closures=()):
    status = spark.createDataFrame(list(closures), STATUS_SCHEMA)
    return churn.build_ledger(entries, status, AS_OF, keep_closed=True).orderBy("user_id", "month")


def test_reactivation(spark):
    rows = _ledger(spark, _entries(spark, [10, 20, 30, 40, 0, 0, 0, 0, 5, 0, 0, 0])).collect()
    assert [r.status for r in rows] == (["new"] * 3 + ["in use"] * 3 + ["churned", "dormant"]
                                        + ["in use"] * 3 + ["churned"])
    assert [r.last_churn for r in rows] == [0] * 11 + [1]


def test_revenue_movement(spark):
    rows = _ledger(spark, _entries(spark, [10, 20, 30, 40, 0, 0, 0, 0, 5, 0, 0, 0])).collect()
    m4, m5, m6 = rows[3], rows[4], rows[5]
    assert (m4.revenue_category, m4.delta_revenue_est, m4.retained_revenue_est) == \
        ("expansion revenue", Decimal("10.00"), Decimal("30.00"))
    assert (m5.revenue_category, m5.delta_revenue_est, m5.retained_revenue_est) == \
        ("churn revenue", Decimal("-40.00"), Decimal("0.00"))
    assert (m6.revenue_category, m6.delta_revenue_est) == ("expansion revenue", Decimal("0.00"))
    assert rows[0].prev_revenue_est == Decimal("0.00") and rows[0].retained_revenue_est is None


def test_closure_then_revenue_churn_flags_two_rows(spark):
    closed = [(1, "retired", dt.datetime(2020, 2, 10, 8, 0))]
    rows = _ledger(spark, _entries(spark, [10, 0, 0, 0]), closed).collect()
    assert [r.last_churn for r in rows] == [0, 1, 0, 1]
    assert [r.churned for r in rows] == [0, 0, 0, 1]


def test_vanishing_user_never_churns(spark):
    rows = _ledger(spark, _entries(spark, [10, 10, 10, 10])).collect()
    assert all(r.status != "churned" for r in rows)


def test_refund_to_zero_mean_churns(spark):
    rows = _ledger(spark, _entries(spark, [5, 10, -10, 0])).collect()
    assert rows[3].status == "churned"


def test_all_dormant_month_absent_from_rate_and_summary(spark):
    ledger = _ledger(spark, _entries(spark, [10, 0, 0, 0, 0]))
    fifth = dt.date(2020, 5, 1)
    assert churn.churn_rate(ledger).where(F.col("month") == fifth).count() == 0
    assert churn.churn_summary(ledger).where(F.col("month") == fifth).count() == 0
    assert churn.churn_status_counts(ledger).where(F.col("month") == fifth).count() == 1
    assert churn.revenue_bridge(ledger).where(F.col("month") == fifth).count() == 1


def test_redelivered_entry_counts_once_and_open_month_is_left_out(spark):
    rows = [(1, 7, dt.date(2029, 12, 3), Decimal("4.00"), dt.datetime(2029, 12, 4)),
            (1, 7, dt.date(2029, 12, 3), Decimal("4.00"), dt.datetime(2029, 12, 4)),
            (2, 7, dt.date(2030, 1, 2), Decimal("9.00"), dt.datetime(2030, 1, 2))]
    monthly = churn.monthly_revenue(spark.createDataFrame(rows, REV_SCHEMA), AS_OF).collect()
    assert [(r.month, r.revenue_est) for r in monthly] == [(dt.date(2029, 12, 1), Decimal("4.00"))]


def test_repeated_closures_give_one_row(spark):
    rows = [(3, "retired", dt.datetime(2021, 5, 1)), (3, "retired", dt.datetime(2021, 5, 1)),
            (3, "retired", dt.datetime(2021, 5, 20)), (3, "Retired", dt.datetime(2021, 6, 1)),
            (4, "retired", None)]
    out = churn.closed_accounts(spark.createDataFrame(rows, STATUS_SCHEMA)).collect()
    assert sorted((r.user_id, r.month) for r in out if r.month) == [(3, dt.date(2021, 5, 1))]
    assert any(r.user_id == 4 and r.month is None for r in out)


def test_laws_over_real_tables(spark, tables_dir):
    ledger = churn_reports._ledger(spark, tables_dir, churn_reports.AS_OF).cache()
    counts = churn.churn_status_counts(ledger)
    bad = counts.where(F.col("new_customers") + F.col("retained_customers") + F.col("churned_customers")
                       + F.col("dormant_customers") != F.col("total_customers")).count()
    assert bad == 0
    bridge = churn.revenue_bridge(ledger.where(F.col("revenue_est").isNotNull()))
    mismatch = bridge.where(F.col("revenue_est") != F.col("new_revenue")
                            + F.coalesce("retained_revenue_est", F.lit(0)) + F.col("expansion_revenue"))
    assert mismatch.count() == 0
    shuffled = churn.churn_summary(ledger.repartition(3, "month"))
    assert sorted(shuffled.collect()) == sorted(churn.churn_summary(ledger).collect())


@pytest.mark.parametrize("run,sql", [
    (churn_reports.run_closed_accounts, churn_sql.CLOSED_ACCOUNTS_SQL),
    (churn_reports.run_monthly_revenue, churn_sql.MONTHLY_REVENUE_SQL),
    (churn_reports.run_rolling_revenue, churn_sql.ROLLING_REVENUE_SQL),
    (churn_reports.run_revenue_deltas, churn_sql.REVENUE_DELTAS_SQL),
    (churn_reports.run_revenue_movement, churn_sql.REVENUE_MOVEMENT_SQL),
    (churn_reports.run_lifecycle_status, churn_sql.LIFECYCLE_STATUS_SQL),
    (churn_reports.run_churn_ledger, churn_sql.CHURN_LEDGER_SQL),
    (churn_reports.run_churn_rate, churn_sql.CHURN_RATE_SQL),
    (churn_reports.run_churn_status_counts, churn_sql.CHURN_STATUS_COUNTS_SQL),
    (churn_reports.run_revenue_bridge, churn_sql.REVENUE_BRIDGE_SQL),
    (churn_reports.run_churn_summary, churn_sql.CHURN_SUMMARY_SQL),
    (churn_reports.run_churn_report_refresh, churn_sql.CHURN_SUMMARY_SQL),
    (churn_reports.run_status_transitions, churn_sql.STATUS_TRANSITIONS_SQL),
    (churn_reports.run_final_churn_events, churn_sql.FINAL_CHURN_EVENTS_SQL),
    (churn_reports.run_cohort_retention, churn_sql.COHORT_RETENTION_SQL),
    (churn_reports.run_revenue_concentration, churn_sql.REVENUE_CONCENTRATION_SQL),
])
def test_matches_statement(spark, tables_dir, odd_dir, run, sql):
    for folder in (tables_dir, odd_dir):
        assert_matches_sql(run(spark, folder), folder, sql.format(cutoff="2024-12-01"))


def test_refresh_is_idempotent(spark, tables_dir):
    first = sorted(churn_reports.run_churn_report_refresh(spark, tables_dir).collect())
    second = sorted(churn_reports.run_churn_report_refresh(spark, tables_dir).collect())
    assert first == second
    assert spark.table("churn_ledger_rate").count() > 0


MONTHLY_SCHEMA = "month date, user_id bigint, revenue_est decimal(28,2)"


def test_revenue_concentration_top_share_and_largest(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    rows = [(jan, u, Decimal("1.00")) for u in range(1, 201)]
    rows[0] = (jan, 1, Decimal("300.00"))
    rows.append((jan, 999, None))                     # no revenue: not a member of the ranking
    rows += [(feb, 1, Decimal("5.00")), (feb, 2, Decimal("-5.00"))]
    out = {r.month: r for r in churn.revenue_concentration(
        spark.createDataFrame(rows, MONTHLY_SCHEMA)).collect()}
    # 200 earners: the top 1% are the 300.00 member and the lowest user id among the 1.00s.
    assert (out[jan].members, out[jan].top_members) == (200, 2)
    assert out[jan].revenue_est == Decimal("499.00")
    assert out[jan].top_revenue_est == Decimal("301.00")
    assert out[jan].top_share == pytest.approx(301 / 499)
    assert out[jan].largest_share == pytest.approx(300 / 499)
    # A month netting to zero has no shares.
    assert out[feb].top_share is None and out[feb].largest_share is None


def test_cohort_retention_counts_non_earners_and_skips_test_members(spark):
    users = spark.createDataFrame(
        [(1, dt.date(2020, 1, 10), False), (2, dt.date(2020, 1, 20), False),
         (3, dt.date(2020, 1, 5), True), (4, None, False)],
        "user_id bigint, customer_created_date date, is_test_user boolean")
    entries = (_entries(spark, [10] * 5, user_id=1).unionByName(_entries(spark, [10] * 5, user_id=3))
               .unionByName(_entries(spark, [10] * 5, user_id=4)))
    ledger = churn.build_ledger(entries, spark.createDataFrame([], STATUS_SCHEMA), AS_OF)
    out = churn.cohort_retention(ledger, users).orderBy("months_since_signup").collect()
    assert [r.months_since_signup for r in out] == [0, 1, 2, 3, 4]
    # Member 2 never earns but is in the cohort; members 3 (test) and 4 (no sign-up) are not.
    assert {r.cohort_size for r in out} == {2}
    assert [r.active_members for r in out] == [1] * 5
    assert [r.retention for r in out] == [0.5] * 5


def test_an_abandoned_cohort_reaches_zero(spark):
    import datetime as dt
    ledger = spark.createDataFrame([(dt.date(2024, 1, 1), 1, "new")], "month date, user_id long, status string")
    users = spark.createDataFrame([(1, False, dt.date(2024, 1, 9))], "user_id long, is_test_user boolean, customer_created_date date")
    out = churn.cohort_retention(ledger, users, dt.date(2024, 4, 1)).orderBy("months_since_signup").collect()
    assert [r.retention for r in out] == [1.0, 0.0, 0.0]


def test_parts_of_few_rows_stay_apart(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread(spark.range(100), "id").dropDuplicates(["id"]).rdd.getNumPartitions() == parts


SPREAD_REPORTS = (
    "churn_summary",
    "revenue_forecast",
    "churn_rate",
    "cohort_lifetime_value",
    "cohort_retention",
    "final_churn_events",
    "lifecycle_status",
    "monthly_revenue",
    "revenue_concentration",
    "revenue_deltas",
    "revenue_movement",
    "rolling_revenue",
    "churn_risk_scores",
    "churn_ledger",
    "churn_report_refresh",
    "revenue_bridge",
)


@pytest.mark.parametrize("report", SPREAD_REPORTS)
def test_entries_are_dealt_out_before_copies_are_sought(spark, tables_dir, monkeypatch, report):
    dealt = []
    monkeypatch.setattr(churn, "spread", lambda df, *keys: dealt.append(keys) or spread(df, *keys))
    plans = lifecycle_reports if report == "cohort_lifetime_value" else churn_reports
    getattr(plans, f"run_{report}")(spark, tables_dir)
    assert ("entry_id",) in dealt
