"""Range-partitioned ordinals against a plain row_number."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.functions.ordinal import ranged_ordinal


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot group holding most rows, a null group, and many small groups.
    for i in range(3000):
        rows.append(("hot", rnd.randrange(500), f"t{i:05d}"))
    for i in range(200):
        rows.append((None, rnd.randrange(50), f"n{i:04d}"))
    for g in range(300):
        for i in range(rnd.randrange(1, 4)):
            rows.append((f"g{g}", rnd.randrange(5), f"s{g}-{i}"))
    return rows


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_matches_row_number_on_a_hot_group(spark, partitions):
    df = spark.createDataFrame(_rows(), "grp string, ts int, tid string").repartition(partitions)
    got = ranged_ordinal(df, ["grp"], [F.col("ts"), F.col("tid")], "ord", total_col="n")
    w = Window.partitionBy("grp").orderBy("ts", "tid")
    want = df.select("grp", "ts", "tid", F.row_number().over(w).alias("ord"),
                     F.count(F.lit(1)).over(Window.partitionBy("grp")).alias("n"))
    assert got.count() == df.count()
    assert got.select("grp", "ts", "tid", "ord", "n").exceptAll(want).count() == 0


def test_ties_get_distinct_ordinals(spark):
    rows = [("a", 1)] * 50 + [("a", 2)] * 5 + [("b", 1)] * 3
    df = spark.createDataFrame(rows, "grp string, ts int").repartition(5)
    got = ranged_ordinal(df, ["grp"], [F.col("ts")], "ord")
    per = {r["grp"]: sorted(r["ords"]) for r in
           got.groupBy("grp").agg(F.collect_list("ord").alias("ords")).collect()}
    assert per == {"a": list(range(1, 56)), "b": [1, 2, 3]}
    # Ties keep their place relative to the other values.
    assert got.where("ts = 2").agg(F.min("ord")).first()[0] == 51


def test_without_groups_numbers_the_whole_table(spark):
    df = spark.range(0, 2000).withColumn("k", F.col("id") * 3 % 2000).repartition(9)
    got = ranged_ordinal(df, [], [F.col("k")], "ord", total_col="n")
    bad = got.where((F.col("ord") != F.col("k") + 1) | (F.col("n") != 2000)).count()
    assert bad == 0
