"""Experiment assignment: cohort rules, exact halves, contact filters and the statistics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import experiments as ex
from cohortlens.operators import experiments_sql, stats_tests
from cohortlens.plans import experiment_runs
from tests.conftest import assert_matches_sql


def test_null_fraud_id_excludes_nobody_but_empties_not_in(spark):
    users = spark.createDataFrame([(1, 1, dt.date(2024, 12, 10)), (2, 1, dt.date(2024, 12, 11))],
                                  "user_id bigint, num_open_accounts int, first_account_open_date date")
    fraud = spark.createDataFrame([(1,), (None,)], "user_id bigint")
    assert [r.user_id for r in ex.eligible_cohort(users, fraud, dt.date(2024, 12, 20)).collect()] == [2]
    assert ex.unflagged_users_not_in(users, fraud).count() == 0
    clean = spark.createDataFrame([(1,)], "user_id bigint")
    assert [r.user_id for r in ex.unflagged_users_not_in(users, clean).collect()] == [2]


def test_cohort_week_is_monday_to_sunday():
    assert ex.cohort_week(dt.date(2024, 12, 20)) == (dt.date(2024, 12, 9), dt.date(2024, 12, 15))


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_arms_are_equal_disjoint_and_partition_independent(spark, n):
    cohort = spark.createDataFrame([(i,) for i in range(n)], "user_id bigint")
    a = ex.random_split(cohort, 11).collect()
    b = ex.random_split(cohort.repartition(5), 11).collect()
    assert sorted(a) == sorted(b)
    arms = [r.arm for r in a]
    assert arms.count("experimental") == arms.count("control") == n // 2
    assert len({r.user_id for r in a}) == len(a)


def test_split_follows_md5_order(spark):
    import hashlib
    ids = list(range(1, 12))
    cohort = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    order = sorted(ids, key=lambda i: (hashlib.md5(f"11:0:{i}".encode()).hexdigest(), i))
    got = {r.user_id: r.arm for r in ex.random_split(cohort, 11).collect()}
    assert [got.get(i) for i in order] == ["experimental"] * 5 + ["control"] * 5 + [None]


def test_call_length_rules(spark):
    t = dt.datetime(2024, 12, 16, 16, 0, 0, 900000)
    calls = spark.createDataFrame([
        ("a", 1, t, t, 30, "caller", None), ("b", 1, t, t, 31, "caller", "main"),
        ("c", 1, t, dt.datetime(2024, 12, 16, 16, 0, 31, 100000), None, "caller", "x-Wallet-1"),
        ("d", 1, t, t, 99, ex.INTERNAL_LINE, None), ("e", 1, t, t, 99, None, None),
        ("f", 1, t, t, 99, "caller", "x-token-1")],
        "call_id string, user_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "duration bigint, src string, lastdata string")
    hours = spark.createDataFrame([(dt.datetime(2024, 12, 16, 16),)], "hour timestamp_ntz")
    cohort = spark.createDataFrame([(1,)], "user_id bigint")
    assert sorted(r.touch_id for r in ex.qualifying_calls(calls, hours, cohort).collect()) == ["b", "c"]


def test_thread_across_weeks_is_two_chats(spark):
    # Made-up chat messages for the test.
    rows = [("m1", "t1", 1, dt.datetime(2024, 12, 15, 10), None, "help"),
            ("m2", "t1", 1, dt.datetime(2024, 12, 15, 11), None, "help"),
            ("m3", "t1", 1, dt.datetime(2024, 12, 16, 9), None, "help"),
            ("m3", "t1", 1, dt.datetime(2024, 12, 16, 9), None, "help"),
            ("m4", "t1", 1, dt.datetime(2024, 12, 16, 9), "bot", "help"),
            ("m5", "t2", 1, dt.datetime(2024, 12, 16, 9), None, "Tap Pay Verification")]
    msgs = spark.createDataFrame(rows, "uuid string, chat_uuid string, user_id bigint, created_at timestamp_ntz, "
                                       "sender string, subject string")
    cohort = spark.createDataFrame([(1,)], "user_id bigint")
    no_calls = spark.createDataFrame([], "user_id bigint, created_at timestamp_ntz, contact_type string, "
                                         "thread_id string, touch_id string")
    touches = ex.support_touches(no_calls, ex.qualifying_messages(msgs, cohort), dt.datetime(2024, 12, 20))
    c = ex.contact_counts(touches).collect()[0]
    assert (c.count_messages, c.count_chats, c.messages_per_chat, c.total_contact) == (3, 2, 1, 3)


def _arms(spark, a, b, col="x"):
    rows = [("experimental", float(v)) for v in a] + [("control", float(v)) for v in b]
    return spark.createDataFrame(rows, f"arm string, {col} double")


@pytest.mark.parametrize("a,b,t,dof,p", [
    ([1, 2, 3, 4, 5], [2, 4, 6, 8, 10], -1.897367, 8, 0.094350),
    ([1, 2, 3], [2, 4, 6, 8, 10], -2.070197, 6, 0.083865),
])
def test_ttest_examples(spark, a, b, t, dof, p):
    r = stats_tests.two_sample_ttest(_arms(spark, a, b), "arm", ["x"]).collect()[0]
    assert r.dof == dof
    assert r.statistic == pytest.approx(t, abs=1e-6)
    assert r.p_value == pytest.approx(p, abs=1e-6)


def test_ttest_undefined_is_null(spark):
    r = stats_tests.two_sample_ttest(_arms(spark, [1, 1], [1, 1]), "arm", ["x"]).collect()[0]
    assert r.statistic is None and r.p_value is None
    r = stats_tests.two_sample_ttest(_arms(spark, [1], []), "arm", ["x"]).collect()[0]
    assert r.n_control == 0 and r.p_value is None


def _table(spark, cells):
    (a, b), (c, d) = cells
    rows = ([("experimental", 1)] * a + [("experimental", 0)] * b
            + [("control", 1)] * c + [("control", 0)] * d)
    return spark.createDataFrame(rows, "arm string, flag int")


@pytest.mark.parametrize("cells,stat,p", [([[10, 20], [20, 10]], 5.4, 0.020137),
                                          ([[10, 10], [10, 11]], 0.0, 1.0)])
def test_chi_square_examples(spark, cells, stat, p):
    r = stats_tests.chi_square_2x2(_table(spark, cells), "arm", "flag").collect()[0]
    assert r.statistic == pytest.approx(stat, abs=1e-9)
    assert r.p_value == pytest.approx(p, abs=1e-6)


def test_chi_square_empty_margin_is_null(spark):
    r = stats_tests.chi_square_2x2(_table(spark, [[5, 0], [7, 0]]), "arm", "flag").collect()[0]
    assert r.statistic is None and r.p_value is None


def test_balance_report_and_rerandomize_fail_cleanly(spark):
    one = spark.createDataFrame([(1,)], "user_id bigint")
    covs = spark.createDataFrame([], "user_id bigint, avg_balance double, deposits_past90 double, "
                                     "swipe_vol_past90 double, swipe_count_past90 double, "
                                     "total_contact double, unique_contact int")
    with pytest.raises(ex.NoBalancedSplit):
        ex.rerandomize(one, covs, 11, max_attempts=2)


def test_rerandomize_takes_lowest_balanced_attempt(spark, odd_dir):
    got = experiment_runs.run_rerandomize(spark, odd_dir, max_attempts=3)
    attempt = got.select("attempt").distinct().collect()
    assert len(attempt) == 1
    report = experiment_runs.run_balance_report(spark, odd_dir, attempt=attempt[0].attempt)
    assert all(r.balanced for r in report.collect())
    for earlier in range(attempt[0].attempt):
        assert not experiment_runs.run_balance_report(spark, odd_dir, attempt=earlier).first().balanced


P = dict(monday="2024-12-09", sunday="2024-12-15", as_of="2024-12-20", lo90="2024-09-21",
         lo30="2024-11-20", seed=11, attempt=0)


@pytest.mark.parametrize("run,sql", [
    (experiment_runs.run_eligible_cohort, experiments_sql.ELIGIBLE_COHORT_SQL),
    (experiment_runs.run_unflagged_users_not_in, experiments_sql.UNFLAGGED_USERS_NOT_IN_SQL),
    (experiment_runs.run_random_split, experiments_sql.RANDOM_SPLIT_SQL),
    (experiment_runs.run_activity_baseline, experiments_sql.ACTIVITY_BASELINE_SQL),
    (experiment_runs.run_qualifying_calls, experiments_sql.QUALIFYING_CALLS_SQL),
    (experiment_runs.run_qualifying_messages, experiments_sql.QUALIFYING_MESSAGES_SQL),
    (experiment_runs.run_support_touches, experiments_sql.SUPPORT_TOUCHES_SQL),
    (experiment_runs.run_contact_counts, experiments_sql.CONTACT_COUNTS_SQL),
    (experiment_runs.run_contact_baseline, experiments_sql.CONTACT_BASELINE_SQL),
])
def test_matches_statement(spark, tables_dir, odd_dir, run, sql):
    for folder in (tables_dir, odd_dir):
        assert_matches_sql(run(spark, folder), folder, sql.format(**P))


def test_assignment_job_writes_one_folder_per_arm(spark, odd_dir, tmp_path):
    out = experiment_runs.run_experiment_assignment(spark, odd_dir, prefix="Trial", output_dir=str(tmp_path))
    rows = out.collect()
    names = sorted(p.name for p in tmp_path.iterdir())
    assert names == ["Trial_Control_Users", "Trial_Experimental_Users"]
    back = spark.read.option("header", True).csv(str(tmp_path / "Trial_Control_Users"))
    assert back.columns == ["user_id", "attempt", "full_name", "email"]
    assert back.count() == sum(1 for r in rows if r.arm == "control")
    assert out.where(F.col("arm") == "experimental").count() == back.count()


def test_members_without_metrics_are_balanced(spark):
    from cohortlens.operators import experiments as ex
    cohort = spark.createDataFrame([(i,) for i in range(4)], "user_id bigint")
    activity = spark.createDataFrame([], "user_id bigint, " + ", ".join(f"{m} double" for m in ex.ACTIVITY_METRICS))
    contact = spark.createDataFrame([], f"user_id bigint, {ex.CONTACT_METRIC} double, unique_contact int")
    covs = ex.covariates(activity, contact)
    assert {r.attempt for r in ex.rerandomize(cohort, covs, 3).collect()} == {0}
    for members in (cohort, cohort.limit(0)):
        ttest, chi = ex.balance_tests(ex.random_split(members, 3, 0), covs)
        assert ttest.count() == 5
        assert ex.balance_report(ttest, chi).count() == 6


def test_time_bounds_do_not_depend_on_the_local_zone(spark, monkeypatch):
    import datetime as dt
    import time
    from cohortlens.functions.time import as_col
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text = spark.range(1).select(as_col(dt.datetime(2024, 7, 1, 0, 0, 0, 5)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2024-07-01 00:00:00.000005"


def test_mean_differences_have_intervals(spark):
    df = spark.createDataFrame([("experimental", 1.0, 4.0), ("experimental", 3.0, None), ("control", 0.0, None),
                                ("control", 2.0, None)], "arm string, x double, y double")
    x, y = sorted(stats_tests.mean_differences(df, "arm", ["x", "y"]).collect())
    # Pooled variance 2, two degrees of freedom, for which 95% lie within 4.302653.
    assert (x.n_experimental, x.n_control, x.difference) == (2, 2, 1.0)
    assert x.ci_low == pytest.approx(1 - 4.302653 * 2 ** 0.5, abs=1e-5)
    assert x.ci_high == pytest.approx(1 + 4.302653 * 2 ** 0.5, abs=1e-5)
    assert tuple(y) == ("y", 1, 0, 4.0, None, None, None, None, None)


@pytest.mark.parametrize("dof, t", [(1, 12.706205), (10, 2.228139), (1_000_000, 1.959966)])
def test_critical_t(spark, dof, t):
    from cohortlens.functions.stats import student_t_critical
    assert spark.range(1).select(student_t_critical(F.lit(dof), 0.95)).first()[0] == pytest.approx(t, abs=1e-5)


def test_outcomes_are_zero_without_rows(spark):
    roster = spark.createDataFrame([(1, "experimental"), (2, "control")], "user_id bigint, arm string")
    metrics = spark.createDataFrame(
        [(1, dt.date(2024, 12, 20), 10, 1, 2, 3), (1, dt.date(2024, 11, 20), 99, 9, 9, 9)],
        "user_id bigint, date date, balance int, deposit_volume int, swipe_volume int, swipe_count bigint")
    touches = spark.createDataFrame([(1,), (1,)], "user_id bigint")
    out = ex.experiment_outcomes(roster, metrics, touches, dt.date(2024, 12, 20)).orderBy("user_id").collect()
    assert [tuple(r)[2:] for r in out] == [(10.0, 1.0, 2.0, 3.0, 2.0), (None, 0.0, 0.0, 0.0, 0.0)]
