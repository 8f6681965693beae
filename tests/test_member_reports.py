"""Account states, survival, churn drivers and adjusted readouts, against statements and hand-worked cases."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from cohortlens.operators import account_states, adjusted_readout, churn_drivers, churn_sql, paired_assignment, rate_shifts, revenue_forecast, survival
from cohortlens.plans import churn_reports
from tests.conftest import assert_matches_sql

LEDGER = churn_sql.CHURN_LEDGER_SQL.format(cutoff="2024-12-01")


def test_reports_equal_their_statements(spark, odd_dir):
    assert_matches_sql(churn_reports.run_revenue_by_account_state(spark, odd_dir), odd_dir,
                       account_states.REVENUE_BY_ACCOUNT_STATE_SQL.format(cutoff="2024-12-01"))
    assert_matches_sql(churn_reports.run_member_survival(spark, odd_dir), odd_dir, survival.MEMBER_SURVIVAL_SQL.format(ledger=LEDGER))
    assert_matches_sql(churn_reports.run_churn_drivers(spark, odd_dir), odd_dir, churn_drivers.CHURN_DRIVERS_SQL.format(ledger=LEDGER))


def test_revenue_takes_the_state_at_the_end_of_its_day(spark):
    d, D = dt.datetime, Decimal
    entries = spark.createDataFrame(
        [(1, 5, dt.date(2024, 1, 9), D("1.00")), (2, 5, dt.date(2024, 1, 10), D("2.00")), (2, 5, dt.date(2024, 1, 10), D("2.00")),
         (3, 5, dt.date(2024, 1, 12), None), (4, 6, dt.date(2024, 1, 12), D("-4.00")), (5, 6, dt.date(2024, 3, 1), D("9.00"))],
        "entry_id long, user_id long, date date, revenue_est decimal(18,2)")
    changes = spark.createDataFrame(
        [(1, 5, "open", d(2024, 1, 10, 23, 59, 59, 999999)), (3, 5, "frozen", d(2024, 1, 11)), (2, 5, "open", d(2024, 1, 11)),
         (9, 6, "open", d(2024, 1, 13))], "change_id long, user_id long, account_state_id string, changed_at timestamp_ntz")
    got = sorted(map(tuple, account_states.revenue_by_account_state(entries, changes, dt.date(2024, 3, 5)).collect()))
    month = dt.date(2024, 1, 1)
    assert got == [(month, "frozen", 1, None), (month, "none", 2, D("-3.00")), (month, "open", 1, D("2.00"))]


def test_survival_counts_members_still_there_until_they_are_last_seen(spark):
    times = spark.createDataFrame([("a", 0, False), ("a", 1, True), ("a", 1, False), ("a", 3, True), ("b", 0, True)],
                                  "channel string, months_since int, churned boolean")
    got = {tuple(r[:2]): r[2:] for r in survival.survival_curves(times, ["channel"]).collect()}
    assert {k: v[:2] for k, v in got.items()} == {("a", 0): (4, 0), ("a", 1): (3, 1), ("a", 2): (1, 0), ("a", 3): (1, 1), ("b", 0): (1, 1)}
    assert got["a", 2][2:] == pytest.approx((2 / 3, 2 / 3 * (1 / 6) ** 0.5))
    assert got["a", 0][2:] == (1, 0) and got["a", 3][2:] == (0, None) and got["b", 0][2:] == (0, None)


def test_effects_sum_to_the_change_of_the_churn_rate(spark, tables_dir):
    rows = churn_reports.run_churn_drivers(spark, tables_dir).toPandas()
    rates = {r.month: r.churn_rate for r in churn_reports.run_churn_rate(spark, tables_dir).collect()}
    sums = rows.groupby(["month", "dimension"])[["mix_effect", "rate_effect", "share"]].sum()
    assert len(sums) > 30 and np.allclose(sums["share"], 1)
    for (month, _), s in sums.iterrows():
        before = (month - dt.timedelta(days=1)).replace(day=1)
        assert s.mix_effect + s.rate_effect == pytest.approx(rates[month] - rates[before])


def test_drivers_read_the_ledger_once(spark, tmp_path):
    jan, feb, apr = (dt.date(2024, m, 1) for m in (1, 2, 4))
    spark.createDataFrame([(jan, 1, 3, "new", 0), (jan, 2, 9, "churned", 1), (feb, 1, 4, "in use", 0), (feb, None, 4, "churned", 1),
                           (feb, 2, 10, "dormant", 0), (apr, 1, 6, "in use", 0), (None, 1, 6, "in use", 0)],
                          "month date, user_id long, months_enrolled int, status string, churned int").write.parquet(str(tmp_path / "ledger"))
    sources = spark.createDataFrame([(1, "web", None), (1, "web", None)], "user_id long, channel string, region string")
    drivers = churn_drivers.churn_drivers(spark.read.parquet(str(tmp_path / "ledger")), sources)
    assert drivers._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    # Only February has rows and a month before it with some.
    assert sorted(map(tuple, drivers.collect())) == [
        (feb, "channel", "unknown", 0.5, 0.5, 1.0, 1.0, 0.0, 0.0), (feb, "channel", "web", 0.5, 0.5, 0.0, 0.0, 0.0, 0.0),
        (feb, "region", "unknown", 1.0, 1.0, 0.5, 0.5, 0.0, 0.0),
        (feb, "tenure", "1-3", 0.5, 0.0, 0.0, 0.0, 0.25, 0.0), (feb, "tenure", "4-12", 0.5, 1.0, 1.0, 0.5, 0.125, -0.375)]


def test_adjusted_readout_is_the_least_squares_fit(spark):
    draw = np.random.default_rng(3)
    before = draw.lognormal(5, 1, size=(300, 4))
    arm = np.arange(300) % 2
    after = before * 0.9 + arm[:, None] * 5 + draw.normal(size=(300, 4))
    rows = [(int(a), *map(float, b), None if i < 9 else float(y[0]), *map(float, y[1:])) for i, (a, b, y) in enumerate(zip(arm, before, after))]
    names = ["experimental", *[f"{m}_before" for m in adjusted_readout.METRICS], *[f"{m}_after" for m in adjusted_readout.METRICS]]
    table = spark.createDataFrame(rows, ", ".join(f"{n} double" if "_" in n else f"{n} int" for n in names))
    got = {r.metric: r for r in adjusted_readout.adjusted_readout(table).collect()}
    for k, metric in enumerate(adjusted_readout.METRICS):
        use = slice(9 if k == 0 else 0, None)
        x = np.column_stack([np.ones(300), arm, before])[use]
        fit, left, *_ = np.linalg.lstsq(x, after[use, k], rcond=None)
        error = np.sqrt(left[0] / (len(x) - 6) * np.linalg.inv(x.T @ x)[1, 1])
        r = got[metric]
        assert (r.members, r.adjusted_difference, r.std_error) == (len(x), pytest.approx(fit[1]), pytest.approx(error))
        assert r.difference == pytest.approx(after[use, k][arm[use] == 1].mean() - after[use, k][arm[use] == 0].mean())
        assert r.p_value < 1e-6
    # One arm, too few members, or none: the fit has no answer.
    for part, count in ((table.where("experimental = 1"), 150), (table.where("swipe_vol_before > 1e9"), 0)):
        r = {r.metric: r for r in adjusted_readout.adjusted_readout(part).collect()}["deposits"]
        assert tuple(r)[1:] == (count, None, None, None, None)


@pytest.mark.parametrize("size, change", [(10, 0.0), (10, 0.25), (400, 0.0), (400, -0.05)])
def test_lasting_changes_are_told_from_attacks(spark, size, change):
    draw = np.random.default_rng(size)
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=k) for k in range(900)]
    counts = draw.poisson(size, 900) + 1
    rejected = draw.binomial(counts, np.where(np.arange(900) < 500, 0.2, 0.2 + change))
    for attack in (100, 101, 400, 780, 781, 782):
        counts[attack] += 4 * size
        rejected[attack] += 4 * size
    rows = [(day, int(n), int(r)) for day, n, r in zip(days, counts, rejected)]
    table = spark.createDataFrame(rows, "day date, n int, r int").selectExpr("'web' AS channel", "day", "r", "explode(sequence(1, n)) AS k")
    got = rate_shifts.outcome_rate_shifts(table.selectExpr("channel", "day", "k <= r AS rejected")).collect()
    assert len(got) == (change != 0)
    for r in got:
        start = (r.changed_on - days[0]).days
        assert abs(start - 500) <= 20
        assert (r.rate_before, r.rate_after) == pytest.approx((rejected[:start].sum() / counts[:start].sum(), rejected[start:].sum() / counts[start:].sum()))


def test_pairs_are_alike_and_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(paired_assignment, "BLOCK", 256)
    draw = np.random.default_rng(6)
    values = np.round(draw.lognormal(3, 1, size=(1001, 2)), 2)
    rows = [(i, *(None if i % 5 == 0 else float(v) for v in x)) for i, x in enumerate(values)]
    members = spark.createDataFrame(rows, "user_id long, a double, b double")
    got = sorted(map(tuple, paired_assignment.paired_assignment(members, 11, ["a", "b"]).collect()))
    assert got == sorted(map(tuple, paired_assignment.paired_assignment(members.repartition(7), 11, ["a", "b"]).collect()))
    pairs = {}
    for user, pair, arm in got:
        pairs.setdefault(pair, {})[arm] = user
    assert len(got) == 1000 and len(pairs) == 500 and all(len(p) == 2 and min(p.values()) == k for k, p in pairs.items())
    filled = np.array([[-1.0 if v is None else v for v in r[1:]] for r in rows])
    place = np.column_stack([np.searchsorted(np.sort(c), c) / len(c) for c in filled.T])
    within = np.mean([np.abs(place[p["control"]] - place[p["experimental"]]).sum() for p in pairs.values()])
    assert within < np.abs(place[:, None] - place).sum(2).mean() / 10
    for few in (0, 1, 2, 3):
        assert paired_assignment.paired_assignment(members.limit(few), 11, ["a", "b"]).count() == few // 2 * 2


def test_forecast_continues_the_trend_and_ranges_hold(spark):
    draw = np.random.default_rng(9)
    months = [dt.date(2021 + k // 12, k % 12 + 1, 1) for k in range(45)]
    rows = [(f"c{c}", m, 1000.0 + 20 * k + float(draw.normal(0, 30))) for c in range(40) for k, m in enumerate(months[:42])]
    # One channel is new, and one had no entries for a while.
    rows += [("new", months[41], 70.0)] + [("gap", months[k], 10.0) for k in (0, 1, 41)]
    table = spark.createDataFrame(rows, "channel string, month date, revenue_est double").repartition(5)
    got = revenue_forecast.revenue_forecast(table, months[42]).toPandas()
    assert len(got) == 42 * 3 and got.notna().all(axis=None) and ((got.low <= got.revenue_est) & (got.revenue_est <= got.high)).all()
    known = got[got.channel.str.startswith("c")]
    truth = np.array([1000.0 + 20 * months.index(m) for m in known["month"]])
    assert np.abs(known.revenue_est - truth).mean() < 30
    later = truth + draw.normal(0, 30, len(truth))
    assert 0.8 < ((known.low <= later) & (later <= known.high)).mean()
    assert (known.high - known.low).max() < 250
    assert got[got.channel == "new"].revenue_est.tolist() == [70.0] * 3


def test_forecast_uses_nothing_later(spark, odd_dir):
    from pyspark.sql import functions as F
    from cohortlens.sources.tables import TableSet
    t, start = TableSet(spark, odd_dir), dt.date(2024, 10, 1)
    early = t.revenue_entries.where(F.col("date") < F.lit(start))
    users = t.bank_users.where(F.col("customer_created_date") < F.lit(start))
    whole, cut = (revenue_forecast.revenue_forecast(revenue_forecast.channel_months(e, u, t.house_accounts, t.application_sources, start), start)
                  for e, u in ((t.revenue_entries, t.bank_users), (early, users)))
    assert sorted(whole.collect()) == sorted(cut.collect())
