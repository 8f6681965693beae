"""Acquisition growth: empty days, short series, milestones and the DuckDB statements."""

import datetime as dt

from cohortlens.operators import growth, growth_sql
from cohortlens.plans import acquisition_reports
from cohortlens.sources.csv import export_csv, read_csv_snapshot
from tests.conftest import assert_matches_sql

USERS = "user_id bigint, customer_created_date date, is_test_user boolean"


def test_empty_days_kept_after_first_signup(spark):
    users = spark.createDataFrame([(1, dt.date(2020, 1, 2), False), (2, dt.date(2020, 1, 3), True),
                                   (3, dt.date(2020, 1, 4), False), (4, dt.date(2020, 1, 4), None)], USERS)
    out = growth.cumulative_users(users, dt.date(2020, 1, 1), dt.date(2020, 1, 4)).orderBy("date").collect()
    assert [(r.date.day, r.num_users, r.cumulative_users) for r in out] == [(2, 1, 1), (3, 0, 1), (4, 1, 2)]


def test_short_series_has_null_growth(spark):
    users = spark.createDataFrame([(i, dt.date(2020, 1, 1) + dt.timedelta(days=i), False) for i in range(30)], USERS)
    cum = growth.cumulative_users(users, dt.date(2020, 1, 1), dt.date(2020, 1, 30))
    row = growth.period_growth(cum).collect()[0]
    assert row.new_users is None and row.growth is None


def test_offset_is_thirty_rows(spark):
    users = spark.createDataFrame([(i, dt.date(2020, 1, 1) + dt.timedelta(days=i), False) for i in range(40)], USERS)
    cum = growth.cumulative_users(users, dt.date(2020, 1, 1), dt.date(2020, 2, 9))
    row = growth.period_growth(cum).collect()[0]
    assert (row.cumulative_users, row.new_users) == (40, 30)
    assert abs(row.growth - 3.0) < 1e-12


def test_missing_milestone_is_null(spark):
    users = spark.createDataFrame([(1, dt.date(2020, 1, 2), False)], USERS)
    cum = growth.cumulative_users(users, dt.date(2020, 1, 1), dt.date(2020, 1, 5))
    ms = growth.milestone_frame(spark, [(dt.date(2019, 6, 1), "early"), (dt.date(2020, 1, 3), "mid")])
    out = {r.label: r.cumulative_users for r in growth.milestone_values(cum, ms).collect()}
    assert out == {"early": None, "mid": 1}


def test_csv_snapshot_round_trip(spark, tables_dir, tmp_path):
    cum = acquisition_reports.run_cumulative_users(spark, tables_dir)
    path = str(tmp_path / "snap")
    export_csv(cum, path)
    export_csv(cum, path)
    back = read_csv_snapshot(spark, path, acquisition_reports.SERIES_SCHEMA)
    assert sorted(back.collect()) == sorted(cum.collect())
    with open(next(p for p in (tmp_path / "snap").iterdir() if p.name.startswith("part-"))) as f:
        assert f.readline().strip() == "date,num_users,cumulative_users"


def test_partitioned_snapshot_has_one_folder_per_value(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "n bigint, arm string")
    export_csv(df, str(tmp_path / "parts"), partition_by="arm")
    assert sorted(p.name for p in (tmp_path / "parts").iterdir() if p.is_dir()) == ["arm=a", "arm=b"]


P = dict(start="2022-01-01", as_of="2024-12-31")


def test_matches_statements(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        assert_matches_sql(acquisition_reports.run_cumulative_users(spark, folder), folder,
                           growth_sql.CUMULATIVE_USERS_SQL.format(**P))
        assert_matches_sql(acquisition_reports.run_acquisition_growth_series(spark, folder), folder,
                           growth_sql.ACQUISITION_GROWTH_SERIES_SQL.format(**P))
        assert_matches_sql(acquisition_reports.run_period_growth(spark, folder), folder,
                           growth_sql.PERIOD_GROWTH_SQL.format(**P))
        assert_matches_sql(acquisition_reports.run_milestone_values(spark, folder), folder,
                           growth_sql.milestone_values_sql(acquisition_reports.MILESTONES).format(**P))


def test_cumulative_never_falls(spark, odd_dir):
    rows = acquisition_reports.run_cumulative_users(spark, odd_dir).orderBy("date").collect()
    totals = [r.cumulative_users for r in rows]
    assert totals == sorted(totals) and totals[0] > 0


def test_approximate_daily_acquisition_within_bounds(spark):
    users = spark.range(40_200).selectExpr(
        "id AS user_id", "false AS is_test_user",
        "CASE WHEN id < 40000 THEN DATE'2024-01-01' ELSE date_add(DATE'2024-01-03', CAST(id % 10 AS INT)) END AS customer_created_date")
    users = users.union(users.limit(500))
    span = (dt.date(2023, 12, 30), dt.date(2024, 1, 20))
    exact = {r.date: r for r in growth.cumulative_users(users, *span).collect()}
    approx = {r.date: r for r in growth.approx_daily_acquisition(users, *span).collect()}
    assert approx.keys() == exact.keys()
    for day, row in exact.items():
        near = 2 if row.num_users < 40 else 0.05 * row.num_users
        assert abs(approx[day].num_users - row.num_users) <= near and (approx[day].num_users == 0) == (row.num_users == 0)
