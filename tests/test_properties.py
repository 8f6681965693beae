"""Laws checked on generated inputs (Hypothesis), each example a small Spark job."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.functions.ordinal import ranged_ordinal
from cohortlens.operators import alerts, experiments, growth

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

groups = st.sampled_from(["a", "b", "c", None])


@SETTINGS
@given(rows=st.lists(st.tuples(groups, st.integers(-3, 3)), min_size=1, max_size=60),
       partitions=st.integers(1, 6))
def test_ranged_ordinal_is_row_number(spark, rows, partitions):
    data = [(g, k, i) for i, (g, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, k int, i int").repartition(partitions)
    got = ranged_ordinal(df, ["g"], [F.col("k").desc(), F.col("i")], "ord", total_col="n")
    w = Window.partitionBy("g").orderBy(F.col("k").desc(), "i")
    want = df.select("g", "k", "i", F.row_number().over(w).alias("ord"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    assert sorted(got.select("g", "k", "i", "ord", "n").collect(), key=str) == \
        sorted(want.collect(), key=str)


@SETTINGS
@given(ids=st.sets(st.integers(1, 10_000), max_size=80), seed=st.integers(0, 99),
       partitions=st.integers(1, 5))
def test_arms_are_equal_disjoint_and_independent_of_partitioning(spark, ids, seed, partitions):
    cohort = spark.createDataFrame([(i,) for i in sorted(ids)], "user_id bigint")
    one = {(r.user_id, r.arm) for r in experiments.random_split(cohort.coalesce(1), seed).collect()}
    many = {(r.user_id, r.arm) for r in
            experiments.random_split(cohort.repartition(partitions), seed).collect()}
    assert one == many
    exp = {u for u, a in one if a == experiments.EXPERIMENTAL}
    ctl = {u for u, a in one if a == experiments.CONTROL}
    assert len(exp) == len(ctl) == len(ids) // 2
    assert not exp & ctl


@SETTINGS
@given(days=st.lists(st.tuples(st.integers(0, 40), st.booleans()), max_size=50))
def test_cumulative_users_never_fall(spark, days):
    start = dt.date(2024, 1, 1)
    rows = [(i, start + dt.timedelta(days=d), test) for i, (d, test) in enumerate(days)]
    users = spark.createDataFrame(rows, "user_id bigint, customer_created_date date, is_test_user boolean")
    out = growth.cumulative_users(users, start, start + dt.timedelta(days=40)).orderBy("date").collect()
    totals = [r.cumulative_users for r in out]
    assert totals == sorted(totals)
    assert (totals[-1] if totals else 0) == sum(1 for _, test in days if not test)


statuses = st.sampled_from(["ACTIVE", "IDV", "AUTO_IDV", "REJECTED", "PENDING", None])
first_rows = st.dictionaries(st.integers(1, 12), st.tuples(st.integers(0, 5), statuses), max_size=12)


@SETTINGS
@given(old=first_rows, new=first_rows)
def test_signed_hourly_deltas_equal_a_recount(spark, old, new):
    base = dt.datetime(2024, 3, 2)
    schema = "audit_id bigint, user_id bigint, audited_at timestamp_ntz, status string, sign int"

    def rows(first, sign):
        return [(u * 10, u, base + dt.timedelta(hours=h), s, sign) for u, (h, s) in first.items()]

    # Applicants present in both sets are replaced; the others appear or stay.
    changed = {u for u in new if old.get(u) != new[u]}
    signed = rows({u: old[u] for u in changed if u in old}, -1) + rows({u: new[u] for u in changed}, 1)
    after = {**old, **new}
    before_df = spark.createDataFrame(rows(old, 1), schema).drop("sign")
    after_df = spark.createDataFrame(rows(after, 1), schema).drop("sign")
    merged = alerts.summed_hourly(alerts.hourly_outcomes(before_df, "UTC").unionByName(
        alerts.hourly_outcome_deltas(spark.createDataFrame(signed, schema), "UTC")))
    recount = alerts.hourly_outcomes(after_df, "UTC")
    assert sorted(merged.collect()) == sorted(recount.select(*merged.columns).collect())
