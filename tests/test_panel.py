"""Research panel: the streak rule, flags, seeded sampling and the DuckDB statements."""

import datetime as dt

import pytest

from cohortlens.operators import panel, panel_sql
from cohortlens.plans import panel_reports
from tests.conftest import assert_matches_sql


def test_streak_counts_rows(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    um = spark.createDataFrame([(1, m, 1) for m in months], "user_id bigint, month_date date, num_open_accounts int")
    usage_rows = []
    for m, n in zip(months, [3, 3, 3, 2, 3]):
        usage_rows += [(1, 100 + g, m) for g in range(n)]
    usage = spark.createDataFrame(usage_rows, "user_id bigint, goal_ref bigint, transaction_month date")
    out = panel.sustained_usage(um, usage).orderBy("month_date").collect()
    assert [r.rolling_expense_use for r in out] == [False, False, True, False, False]
    assert [r.goals for r in out] == [3, 3, 3, 2, 3]


def test_sample_is_seeded_and_partition_independent(spark):
    cands = spark.createDataFrame([(i, f"t{i}", f"e{i}", f"p{i}", f"f{i}") for i in range(200)],
                                  "user_id bigint, tracking_id string, email string, preferred_name string, first_name string")
    a = [r.user_id for r in panel.panel_sample(cands, 10, 7).collect()]
    b = [r.user_id for r in panel.panel_sample(cands.repartition(7), 10, 7).collect()]
    c = [r.user_id for r in panel.panel_sample(cands, 10, 8).collect()]
    assert len(a) == 10 and sorted(a) == sorted(b) and sorted(a) != sorted(c)


P = dict(cutoff="2024-06-01", last_month="2024-11-01", seed=7, n=1000)


@pytest.mark.parametrize("run,sql", [
    (panel_reports.run_feature_usage_months, panel_sql.FEATURE_USAGE_MONTHS_SQL),
    (panel_reports.run_sustained_usage, panel_sql.SUSTAINED_USAGE_SQL),
    (panel_reports.run_panel_candidates, panel_sql.PANEL_CANDIDATES_SQL),
    (panel_reports.run_panel_size_check, panel_sql.PANEL_SIZE_CHECK_SQL),
    (panel_reports.run_panel_sample, panel_sql.PANEL_SAMPLE_SQL),
])
def test_matches_statement(spark, tables_dir, odd_dir, run, sql):
    for folder in (tables_dir, odd_dir):
        assert_matches_sql(run(spark, folder), folder, sql.format(**P))


def test_small_sample_limit(spark, odd_dir):
    got = panel_reports.run_panel_sample(spark, odd_dir, n=1)
    assert_matches_sql(got, odd_dir, panel_sql.PANEL_SAMPLE_SQL.format(**{**P, "n": 1}))
