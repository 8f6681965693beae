"""Streaming and incremental jobs: late arrivals, re-deliveries and restarts."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.functions.time import as_col
from cohortlens.operators import alerts, applications, churn, experiments
from cohortlens.sources.tables import TableSet
from cohortlens.streaming import (incremental_ledger, streaming_alerts, streaming_first, streaming_revenue, stuck_applications,
                                  support_cases)
from cohortlens.streaming.batches import read_batches

REV = streaming_revenue.REVENUE_SCHEMA
AUD = streaming_first.AUDIT_SCHEMA


def _drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_revenue_months_with_late_posting_copy_and_restart(spark, tmp_path):
    feed, store, ckpt = str(tmp_path / "feed"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    d = dt.datetime
    _drop(spark, [(1, 5, dt.date(2024, 1, 10), Decimal("3.00"), "fee", d(2024, 1, 10)),
                  (2, 5, dt.date(2024, 1, 11), Decimal("4.00"), "fee", d(2024, 1, 11)),
                  (2, 5, dt.date(2024, 1, 11), Decimal("4.00"), "fee", d(2024, 1, 11))], REV, feed)
    streaming_revenue.start_revenue_months(spark, feed, store, ckpt).awaitTermination()
    _drop(spark, [(3, 5, dt.date(2024, 1, 20), Decimal("-1.00"), "refund", d(2024, 2, 25)),
                  (4, 5, dt.date(2024, 2, 1), None, "fee", d(2024, 2, 26)),
                  (5, 6, dt.date(2024, 2, 2), Decimal("1.50"), "fee", d(2024, 2, 26))], REV, feed)
    streaming_revenue.start_revenue_months(spark, feed, store, ckpt).awaitTermination()
    streaming_revenue.start_revenue_months(spark, feed, store, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in streaming_revenue.read_revenue_months(spark, store).collect())
    assert got == [(dt.date(2024, 1, 1), 5, Decimal("6.00")), (dt.date(2024, 2, 1), 5, None),
                   (dt.date(2024, 2, 1), 6, Decimal("1.50"))]


def test_late_earlier_audit_replaces_first_outcome(spark, tmp_path):
    feed, store, ckpt = str(tmp_path / "feed"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    d = dt.datetime
    _drop(spark, [(1, 9, d(2024, 3, 2), "IDV", d(2024, 3, 2)), (2, 9, d(2024, 3, 3), "ACTIVE", d(2024, 3, 3)),
                  (3, 8, d(2024, 3, 1), "PENDING", d(2024, 3, 1))], AUD, feed)
    streaming_first.start_first_outcomes(spark, feed, store, ckpt).awaitTermination()
    _drop(spark, [(4, 9, d(2024, 3, 1), "REJECTED", d(2024, 3, 9)), (5, 9, d(2024, 3, 1), None, d(2024, 3, 9)),
                  (5, 9, d(2024, 3, 1), None, d(2024, 3, 9)), (6, 8, d(2024, 3, 5), "IDV", d(2024, 3, 9))], AUD, feed)
    streaming_first.start_first_outcomes(spark, feed, store, ckpt).awaitTermination()
    got = sorted((r.audit_id, r.user_id, r.status) for r in streaming_first.read_first_outcomes(spark, store).collect())
    assert got == [(3, 8, "PENDING"), (4, 9, "REJECTED"), (5, 9, None)]


def test_incremental_ledger_survives_a_stopped_run(spark, tmp_path, odd_dir):
    t = TableSet(spark, odd_dir)
    as_of = dt.date(2024, 12, 15)
    state = str(tmp_path / "ledger")
    incremental_ledger.update_ledger(spark, t.revenue_entries, t.account_status, state, dt.datetime(2023, 1, 1), as_of)
    incremental_ledger.update_ledger(spark, t.revenue_entries, t.account_status, state, dt.datetime(2024, 6, 1), as_of,
                                     stop_before_commit=True)
    got = incremental_ledger.catch_up(spark, t.revenue_entries, t.account_status, state, as_of, steps=2)
    want = churn.build_ledger(t.revenue_entries, t.account_status, as_of)
    assert sorted(got.collect()) == sorted(want.collect())


def test_live_alerts_retract_a_replaced_first_outcome(spark, tmp_path):
    state, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    feed = str(tmp_path / "feed")
    d = dt.datetime
    first = [(1, 9, d(2024, 3, 2, 10, 5), "IDV", d(2024, 3, 2, 11)),
             (2, 8, d(2024, 3, 2, 10, 30), "ACTIVE", d(2024, 3, 2, 11)),
             (3, 7, d(2024, 3, 2, 12, 0), "REJECTED", d(2024, 3, 2, 13))]
    # Applicant 9 gets an earlier audit (another hour), applicant 8 a tie, 7 a later one.
    late = [(4, 9, d(2024, 3, 2, 9, 15), "ACTIVE", d(2024, 3, 3)),
            (5, 8, d(2024, 3, 2, 10, 30), "AUTO_IDV", d(2024, 3, 3)),
            (6, 7, d(2024, 3, 2, 13, 0), "IDV", d(2024, 3, 3))]
    since, as_of = d(2024, 3, 1), d(2024, 3, 4)

    def run():
        streaming_alerts.start_outcome_alerts(spark, feed, state, ckpt, since, as_of, "UTC").awaitTermination()

    _drop(spark, first, AUD, feed)
    run()
    _drop(spark, late, AUD, feed)
    run()
    run()
    got = sorted(tuple(r) for r in streaming_alerts.read_outcome_alerts(spark, state).collect())
    audits = spark.createDataFrame(first + late, AUD)
    want = alerts.outcome_alert_history(alerts.first_outcomes(audits, since, as_of), "UTC")
    assert got == sorted(tuple(r) for r in want.collect())
    # Applicant 9 left hour 10 for hour 9; hour 10 keeps applicant 8 alone.
    assert [(r[0].hour, r[1]) for r in got] == [(9, 1), (10, 1), (12, 1)]


def test_live_alerts_resume_after_an_empty_hour_table(spark, tmp_path):
    state, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    feed = str(tmp_path / "feed")
    d = dt.datetime
    since, as_of = d(2024, 3, 2), d(2024, 3, 4)

    def run():
        streaming_alerts.start_outcome_alerts(spark, feed, state, ckpt, since, as_of, "UTC").awaitTermination()

    _drop(spark, [(1, 9, d(2024, 3, 2, 10), "IDV", d(2024, 3, 2, 11))], AUD, feed)
    run()
    # A late audit moves the only applicant before the window: no hour is left.
    _drop(spark, [(2, 9, d(2024, 3, 1, 8), "ACTIVE", d(2024, 3, 3))], AUD, feed)
    run()
    assert streaming_alerts.read_outcome_alerts(spark, state).count() == 0
    _drop(spark, [(3, 7, d(2024, 3, 2, 12), "REJECTED", d(2024, 3, 3, 1))], AUD, feed)
    run()
    got = [(r.applied_hour.hour, r.applicants) for r in streaming_alerts.read_outcome_alerts(spark, state).collect()]
    assert got == [(12, 1)]


def test_ledger_takes_in_the_open_month_later_and_counts_nothing_twice(spark, tmp_path):
    d, D = dt.datetime, Decimal
    entries = spark.createDataFrame(
        [(1, 5, dt.date(2024, 11, 10), D("3.00"), "fee", d(2024, 11, 10, 1, 2, 3, 456789)),
         (2, 5, dt.date(2024, 12, 2), D("7.00"), "fee", d(2024, 12, 2, 0, 0, 0, 1)),
         (3, 5, dt.date(2024, 12, 20), D("1.00"), "fee", d(2024, 12, 20, 9, 9, 9, 999))], REV)
    status = spark.createDataFrame([], "user_id bigint, account_state_id string, change_timestamp timestamp_ntz")
    state = str(tmp_path / "ledger")
    incremental_ledger.update_ledger(spark, entries, status, state, d(2024, 12, 2, 0, 0, 0, 1), dt.date(2024, 12, 15))
    for as_of in (dt.date(2025, 1, 5), dt.date(2025, 1, 5), dt.date(2024, 11, 6), dt.date(2024, 12, 6)):
        got = incremental_ledger.catch_up(spark, entries, status, state, as_of, steps=2)
        assert sorted(got.collect()) == sorted(churn.build_ledger(entries, status, as_of).collect())


def test_late_entries_count_and_late_copies_do_not(spark, tmp_path):
    feed, store, ckpt = str(tmp_path / "feed"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    d = dt.datetime
    first = (1, 5, dt.date(2024, 1, 2), Decimal("3.00"), "fee", d(2024, 1, 2))
    for row in (first, (2, 5, dt.date(2024, 2, 1), Decimal("2.00"), "fee", d(2024, 2, 1)),
                (3, 5, dt.date(2024, 1, 7), Decimal("4.00"), "fee", d(2024, 1, 7)), first):
        _drop(spark, [row], REV, feed)
        streaming_revenue.start_revenue_months(spark, feed, store, ckpt).awaitTermination()
    got = {r.month.month: r.revenue_est for r in streaming_revenue.read_revenue_months(spark, store).collect()}
    assert got == {1: Decimal("7.00"), 2: Decimal("2.00")}


def test_many_batches_give_what_one_would(spark, tmp_path):
    d = dt.datetime
    paths = [str(tmp_path / p) for p in ("audits", "first", "ckpt1", "alerts", "ckpt2", "entries", "months", "ckpt3")]
    audits, entries = [], []
    for i in range(5):
        audits += [(10 * i + u, u, d(2024, 3, 9 - i, u), "IDV" if i % 2 else "ACTIVE", d(2024, 3, 10 + i)) for u in range(i, 6)]
        entries += [(i, i % 2, dt.date(2024, 1 + i % 2, 3), Decimal(i), "fee", d(2024, 3, 1 + i))]
        _drop(spark, audits[-(6 - i):], AUD, paths[0])
        _drop(spark, entries[-1:] + entries[:1], REV, paths[5])
    since, as_of = d(2024, 3, 1), d(2024, 3, 20)
    streaming_first.start_first_outcomes(spark, *paths[:3]).awaitTermination()
    streaming_alerts.start_outcome_alerts(spark, paths[0], *paths[3:5], since, as_of, "UTC").awaitTermination()
    streaming_revenue.start_revenue_months(spark, *paths[5:]).awaitTermination()
    table = spark.createDataFrame(audits, AUD)
    assert sorted(streaming_first.read_first_outcomes(spark, paths[1]).collect()) == sorted(alerts.earliest_audits(table).collect())
    want = alerts.outcome_alert_history(alerts.first_outcomes(table, since, as_of), "UTC")
    assert sorted(map(str, streaming_alerts.read_outcome_alerts(spark, paths[3]).collect())) == sorted(map(str, want.collect()))
    months = {(r.month.month, r.user_id): r.revenue_est for r in streaming_revenue.read_revenue_months(spark, paths[6]).collect()}
    assert months == {(1, 0): Decimal(6), (2, 1): Decimal(4)}


def test_ledger_runs_write_only_the_users_they_change(spark, tmp_path):
    d, D = dt.datetime, Decimal
    entries = spark.createDataFrame(
        [(u, u, dt.date(2024, 10, 2), D("3.00"), "fee", d(2024, 10, 2)) for u in range(20)]
        + [(90, 5, dt.date(2024, 9, 2), D("7.00"), "fee", d(2024, 11, 3))], REV)
    status = spark.createDataFrame([], "user_id bigint, account_state_id string, change_timestamp timestamp_ntz")
    state, as_of = str(tmp_path / "ledger"), dt.date(2024, 12, 15)
    incremental_ledger.update_ledger(spark, entries, status, state, d(2024, 11, 1), as_of)
    got = incremental_ledger.update_ledger(spark, entries, status, state, d(2024, 12, 1), as_of)
    assert sorted(got.collect()) == sorted(churn.build_ledger(entries, status, as_of).collect())
    written = read_batches(spark, f"{state}/ledger", incremental_ledger.LEDGER_SCHEMA).where("batch = 1")
    assert {r.user_id for r in written.collect()} == {5}
    # The newest run's rows are current as they stand: only the older ones are compared with the users recomputed since.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "Window" not in plan


def test_a_backlog_is_read_once_and_a_stop_amid_it_counts_nothing_twice(spark, tmp_path, monkeypatch):
    d, D = dt.datetime, Decimal
    days = (1, 11, 12, 41)
    entries = spark.createDataFrame(
        [(i, i % 2, dt.date(2024, 1 + i, 2), D(i + 1), "fee", d(2024, 6, 1) + dt.timedelta(day)) for i, day in enumerate(days)] * 2, REV)
    status = spark.createDataFrame([], "user_id bigint, account_state_id string, change_timestamp timestamp_ntz")
    state, as_of = str(tmp_path / "ledger"), dt.date(2024, 12, 15)
    commit = incremental_ledger.LedgerState.commit

    def stop_in_second_run(self, version, *rest):
        if version == 1:
            raise InterruptedError
        commit(self, version, *rest)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(incremental_ledger.LedgerState, "commit", stop_in_second_run)
        incremental_ledger.catch_up(spark, entries, status, state, as_of)
    stored = read_batches(spark, f"{state}/monthly", incremental_ledger.MONTHLY_SCHEMA).where("month is not null")
    # The first reading gave the sums of all four runs; nothing was posted in the third.
    assert sorted((r.batch, r.revenue_est) for r in stored.collect()) == [(0, D(1)), (0, D(2)), (1, D(3)), (3, D(4))]
    # Shorter spans now: the fourth run's stored sums belong to the fifth.
    got = incremental_ledger.catch_up(spark, entries, status, state, as_of)
    assert sorted(got.collect()) == sorted(churn.build_ledger(entries, status, as_of).collect())
    stored = read_batches(spark, f"{state}/monthly", incremental_ledger.MONTHLY_SCHEMA).where("month is not null")
    assert {r.batch for r in stored.collect()} == {0, 1, 4}


def test_application_is_reported_once_a_day_has_passed_and_withdrawn_by_a_late_decision(spark, tmp_path):
    state, ckpt, feed = (str(tmp_path / p) for p in ("stuck", "ckpt", "feed"))
    d = dt.datetime

    def reported(*rows):
        _drop(spark, rows, AUD, feed)
        stuck_applications.start_stuck_applications(spark, feed, state, ckpt).awaitTermination()
        return sorted(map(tuple, stuck_applications.read_stuck_applications(spark, state).collect()))

    opened = (1, 9, d(2024, 3, 2, 10), "IDV", d(2024, 3, 2, 10))
    assert reported(opened, (2, 9, d(2024, 3, 2, 12), "AUTO_IDV", d(2024, 3, 2, 12))) == []
    # Exactly a day is not too long; nothing more of applicant 9 arrives.
    assert reported((3, 8, d(2024, 3, 3, 10), "PENDING", d(2024, 3, 3, 10)), opened) == []
    assert reported((4, 8, d(2024, 3, 3, 10, 0, 1), None, d(2024, 3, 3, 11))) == [(9, d(2024, 3, 2, 10), None)]
    assert reported((5, 9, d(2024, 3, 5), "ACTIVE", d(2024, 3, 5))) == [(9, d(2024, 3, 2, 10), d(2024, 3, 5))]
    # A decision that arrives late had come in time; the second review then opens two hours later.
    assert reported((6, 9, d(2024, 3, 2, 11), "REJECTED", d(2024, 3, 6))) == [(9, d(2024, 3, 2, 12), d(2024, 3, 5))]
    assert reported((7, 9, d(2024, 3, 2, 12), "ACTIVE", d(2024, 3, 6))) == []


@pytest.mark.parametrize("order", [1, -1])
def test_cases_join_when_a_late_contact_closes_the_pause(spark, tmp_path, order):
    state, ckpt, calls, messages = (str(tmp_path / p) for p in ("cases", "ckpt", "calls", "messages"))
    d = dt.datetime
    hours = spark.createDataFrame([(d(2024, 3, day, 10),) for day in range(1, 9)], "hour timestamp_ntz")
    call = [("c1", 1, 5, d(2024, 3, 1, 10), None, 60, "1", None), ("c2", 2, 5, d(2024, 3, 3, 10), None, 60, "1", None),
            ("c3", 3, 5, d(2024, 3, 8, 10), None, 5, "1", None), ("c4", 4, None, d(2024, 3, 2, 10), None, 60, "1", None)]
    # Chat turns are made up for the test.
    chat = [("m1", "t1", 5, d(2024, 3, 2, 9, 59), None, "Card"), ("m2", "t1", 5, d(2024, 3, 2, 10, 1), None, "Card"),
            ("m2", "t1", 5, d(2024, 3, 2, 10, 1), None, "Card"), ("m3", "t2", 5, d(2024, 3, 4, 10), None, "Card"),
            ("m4", "t2", 5, d(2024, 3, 2, 10), "bot", "Card"), ("m5", "t9", 6, d(2024, 3, 2, 10), None, "Card")]
    for row, turn in zip(call[::order] + call[:2], chat[::order]):
        _drop(spark, [row], support_cases.CALL_SCHEMA, calls)
        _drop(spark, [turn], support_cases.MESSAGE_SCHEMA, messages)
        support_cases.start_support_cases(spark, calls, messages, hours, state, ckpt).awaitTermination()
    got = sorted(map(tuple, support_cases.read_support_cases(spark, state).collect()))
    # The last chat comes exactly a day after the second call: a case of its own.
    assert got == [(5, d(2024, 3, 1, 10), d(2024, 3, 3, 10), 2, 2, 3), (5, d(2024, 3, 4, 10), d(2024, 3, 4, 10), 0, 1, 1),
                   (6, d(2024, 3, 2, 10), d(2024, 3, 2, 10), 0, 1, 1)]


def test_cases_equal_the_statement_over_all_contacts(spark, odd_dir):
    from tests.conftest import sorted_rows
    import duckdb
    t = TableSet(spark, odd_dir)
    touches = experiments.qualifying_calls(t.support_calls, t.agent_hours, None).unionByName(
        experiments.qualifying_messages(t.support_messages, None))
    contacts = touches.toPandas()
    assert len(contacts)
    want = duckdb.sql(support_cases.SUPPORT_CASES_SQL).fetchall()
    assert sorted_rows(support_cases.support_cases(touches.unionByName(touches)).collect()) == sorted_rows(want)


def test_reviews_equal_the_statement_over_all_audits(spark, odd_dir):
    from tests.conftest import assert_matches_sql
    audits = TableSet(spark, odd_dir).application_audit
    latest = audits.agg({"audited_at": "max"}).first()[0]
    reviews = applications.application_reviews(applications.review_events(audits))
    assert_matches_sql(applications.stuck_applications(reviews, as_col(latest)), odd_dir, applications.STUCK_APPLICATIONS_SQL)
