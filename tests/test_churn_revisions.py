"""Report revisions and churn risk: hand-worked entries, and a rebuilt report for every month."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cohortlens.functions.time import add_months
from cohortlens.operators import churn, churn_revisions, churn_risk
from cohortlens.sources.tables import TableSet

AS_OF = dt.date(2024, 12, 15)


def _entry(i, user, day, amount, posted):
    return i, user, dt.date.fromisoformat(day), Decimal(amount), dt.datetime.fromisoformat(posted)


def test_late_entries_relabel_and_add_members(spark):
    schema = "entry_id bigint, user_id bigint, date date, revenue_est decimal(18,2), posted_at timestamp_ntz"
    days = ["2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30"]
    rows = [_entry(i, 1, d, "5" if i == 0 else "0", d + " 23:00:00") for i, d in enumerate(days)]
    rows += [_entry(10, 1, "2024-04-10", "3", "2024-05-15 00:00:00"),  # just too late for April's first report
             _entry(11, 2, "2024-04-10", "2", "2024-05-14 23:59:59"),  # just in time
             _entry(12, 3, "2024-04-10", "1", "2024-06-20 00:00:00")]
    out = churn_revisions.report_revisions(spark.createDataFrame([*rows, rows[-1]], schema), AS_OF)
    april = out.where("month = '2024-04-01'").first()
    assert tuple(april)[1:] == (0.5, 0.0, Decimal("2.00"), Decimal("6.00"), 1, 1)
    assert out.count() == 4


def test_only_incomplete_reports_are_worked_out_again(spark):
    schema = "user_id bigint, month date, report date, revenue_est decimal(28,2)"
    months = [dt.date(2024, m, 1) for m in range(1, 13)]
    known = spark.createDataFrame([(1, m, m, Decimal(1)) for m in months[:11]] + [(2, m, m, Decimal(1)) for m in months[:11]]
                                  + [(2, months[2], months[4], Decimal(1)), (2, months[9], months[11], Decimal(1))], schema)
    reports = churn_revisions.incomplete_reports(known, AS_OF)
    assert sorted(tuple(r) for r in reports.collect()) == [(2, months[k]) for k in (2, 3, 9, 10)]
    assert {(r.user_id, r.report) for r in churn_revisions.revenue_as_published(known, reports, 4).collect()} == {(2, months[k]) for k in (2, 3, 9, 10)}


def test_revisions_match_rebuilt_reports(spark, odd_dir):
    t = TableSet(spark, odd_dir)
    got = {r["month"]: tuple(r)[1:] for r in churn_revisions.report_revisions(t.revenue_entries, AS_OF).collect()}
    today = churn.build_ledger(t.revenue_entries, t.account_status, AS_OF)
    figures = {r["month"]: r for r in churn.churn_summary(today).collect()}
    assert set(got) == set(figures)
    for month in (min(got), dt.date(2023, 4, 1), max(got)):
        day = add_months(month, 1).replace(day=15)
        known = t.revenue_entries.where(F.col("posted_at") < F.lit(day.isoformat()).cast("timestamp_ntz"))
        first = churn.build_ledger(known, t.account_status, day).where(F.col("month") == F.lit(month))
        report = churn.churn_summary(first).first()
        members = (today.where(F.col("month") == F.lit(month)).select("user_id", F.col("status").alias("now"))
                   .join(first.select("user_id", "status"), "user_id", "left")
                   .agg(F.count_if(F.col("status") != F.col("now")), F.count_if(F.col("status").isNull())).first())
        assert got[month] == (report["churn_rate"], figures[month]["churn_rate"], report["revenue_est"],
                              figures[month]["revenue_est"], *members)


def test_risk_scores_rank_and_are_calibrated(spark, odd_dir):
    entries = TableSet(spark, odd_dir).revenue_entries
    month = dt.date(2024, 9, 1)
    scores = churn_risk.churn_risk_scores(churn.monthly_revenue(entries, dt.date(2024, 10, 1)), month).toPandas()
    later = churn_risk.described_months(churn.monthly_revenue(entries, dt.date(2025, 1, 15)))
    churned = scores["user_id"].isin([r[0] for r in later.where("churned = 1 and month > '2024-09-01'").select("user_id").collect()])
    active = later.where("month = '2024-09-01' and status in ('new', 'in use')")
    assert sorted(scores["user_id"]) == sorted(r[0] for r in active.select("user_id").collect())
    ranks = scores["churn_probability"].rank()
    pairs = churned.sum() * (~churned).sum()
    assert (ranks[churned].sum() - churned.sum() * (churned.sum() + 1) / 2) / pairs > 0.8
    assert abs(scores["churn_probability"].mean() - churned.mean()) < 0.05


def test_risk_without_past_churn_is_the_smoothed_share(spark):
    monthly = spark.createDataFrame([(dt.date(2024, m, 1), 1, Decimal(5)) for m in (8, 9)],
                                    "month date, user_id bigint, revenue_est decimal(28,2)")
    assert [tuple(r) for r in churn_risk.churn_risk_scores(monthly, dt.date(2024, 9, 1)).collect()] == [(1, 0.5)]
