"""Grouped two-sample tests whose data work is a distributed aggregation.

Each test reduces the rows to a handful of sufficient statistics per group
and arm (count, mean, sample variance, or four cell counts) and takes one
tail probability per result row inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.stats import chi_square_1dof_p, student_t_critical, student_t_two_sided_p


def two_sample_ttest(df: DataFrame, arm: str, metrics: Sequence[str], by: Sequence[str] = (),
                     first: str = "experimental", second: str = "control") -> DataFrame:
    """Two-sided pooled-variance Student t-test of ``first`` against ``second`` per metric.

    Null metric values are skipped.  ``dof = n1 + n2 - 2``; statistic and
    p-value are null when a side is empty, ``dof < 1`` or the pooled
    variance is 0.  One row per (``by``..., metric).
    """
    return ttest_from_statistics(arm_statistics(df, arm, metrics, by=by), metrics, by, first, second)


def arm_statistics(df: DataFrame, arm: str, metrics: Sequence[str] = (), flag: str | None = None,
                   by: Sequence[str] = ()) -> DataFrame:
    """One row per (``by``..., arm): count, mean and sample variance of each metric as a double,
    and with ``flag`` the number of rows where it is 1 and where it is 0.

    These are all the two-sample tests need, so one aggregation (combined
    map-side) serves any number of tests over the same rows.
    """
    aggs = []
    for m in metrics:
        v = F.col(m).cast("double")
        aggs += [F.count(v).alias(f"{m}__n"), F.avg(v).alias(f"{m}__mean"),
                 F.var_samp(v).alias(f"{m}__var")]
    if flag is not None:
        aggs += [F.count_if(F.col(flag) == 1).cast("bigint").alias("__flag_1"),
                 F.count_if(F.col(flag) == 0).cast("bigint").alias("__flag_0")]
    return df.groupBy(*by, F.col(arm).alias("_arm")).agg(*aggs)


def _pooled(stats: DataFrame, metrics: Sequence[str], by: Sequence[str], first: str, second: str) -> DataFrame:
    """Per (``by``..., metric) the sizes and means of both arms, and where a test is defined the
    standard error of their difference with its statistic and p-value."""
    by = list(by)
    per_metric = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}__n").alias("_n"),
                 F.col(f"{m}__mean").alias("_mean"), F.col(f"{m}__var").alias("_var"))
        for m in metrics])).alias("_s")
    stats = stats.select(*by, "_arm", per_metric).select(*by, "_arm", "_s.*")

    def side(name: str, label: str):
        pick = F.col("_arm") == F.lit(label)
        return [F.max(F.when(pick, F.col("_n"))).alias(f"n_{name}"),
                F.max(F.when(pick, F.col("_mean"))).alias(f"m_{name}"),
                F.max(F.when(pick, F.col("_var"))).alias(f"v_{name}")]

    wide = stats.groupBy(*by, "metric").agg(*side("1", first), *side("2", second))
    if not by:
        # One row for each metric, also when neither arm has a row.
        names = stats.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
        wide = names.join(wide, "metric", "left")
    n1 = F.coalesce(F.col("n_1"), F.lit(0)).cast("bigint")
    n2 = F.coalesce(F.col("n_2"), F.lit(0)).cast("bigint")
    dof = n1 + n2 - 2
    ss1 = F.when(n1 > 1, (n1 - 1) * F.col("v_1")).otherwise(F.lit(0.0))
    ss2 = F.when(n2 > 1, (n2 - 1) * F.col("v_2")).otherwise(F.lit(0.0))
    sp2 = (ss1 + ss2) / dof.cast("double")
    defined = (n1 >= 1) & (n2 >= 1) & (dof >= 1) & (sp2 != 0)
    error = F.when(defined, F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
    out = wide.select(*by, "metric", n1.alias("n_experimental"), n2.alias("n_control"),
                      F.col("m_1").alias("mean_experimental"), F.col("m_2").alias("mean_control"),
                      error.alias("error"), ((F.col("m_1") - F.col("m_2")) / error).alias("statistic"), dof.alias("dof"))
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(),
                                            student_t_two_sided_p(F.col("statistic"), F.col("dof"))))


def ttest_from_statistics(stats: DataFrame, metrics: Sequence[str], by: Sequence[str] = (),
                          first: str = "experimental", second: str = "control") -> DataFrame:
    """:func:`two_sample_ttest` from the output of :func:`arm_statistics`."""
    return _pooled(stats, metrics, by, first, second).select(
        *by, "metric", "n_experimental", "n_control", "statistic", "dof", "p_value")


def mean_differences(df: DataFrame, arm: str, metrics: Sequence[str], confidence: float = 0.95,
                     first: str = "experimental", second: str = "control") -> DataFrame:
    """By how much ``first`` and ``second`` differ in the mean of each metric.

    One row per metric: the members with a value and their mean in each arm,
    the difference, its confidence interval and the p-value of
    :func:`two_sample_ttest`.  A mean without values is null, and so are the
    interval and the p-value where the test is not defined.
    """
    tested = _pooled(arm_statistics(df, arm, metrics), metrics, (), first, second)
    difference = F.col("mean_experimental") - F.col("mean_control")
    margin = student_t_critical(F.when(F.col("error").isNotNull(), F.col("dof")), confidence) * F.col("error")
    return tested.select("metric", "n_experimental", "n_control", "mean_experimental", "mean_control",
                         difference.alias("difference"), (difference - margin).alias("ci_low"),
                         (difference + margin).alias("ci_high"), "p_value")


def chi_square_2x2(df: DataFrame, arm: str, flag: str, by: Sequence[str] = (),
                   first: str = "experimental", second: str = "control") -> DataFrame:
    """Yates-corrected chi-square test of arm against a 0/1 flag (one degree of freedom).

    ``statistic = sum max(|O - E| - 0.5, 0)^2 / E`` over the four cells and
    ``p = erfc(sqrt(statistic / 2))``; both null when a margin is 0.
    """
    return chi_square_from_statistics(arm_statistics(df, arm, flag=flag, by=by), by, first, second)


def chi_square_from_statistics(stats: DataFrame, by: Sequence[str] = (),
                               first: str = "experimental", second: str = "control") -> DataFrame:
    """:func:`chi_square_2x2` from the output of :func:`arm_statistics` with a flag."""
    by = list(by)
    a = F.col("_arm")

    def cell(label: str, count: str):
        return F.coalesce(F.sum(F.when(a == F.lit(label), F.col(count))), F.lit(0)).cast("bigint")

    counts = stats.groupBy(*by).agg(
        cell(first, "__flag_1").alias("exp_contact"), cell(first, "__flag_0").alias("exp_no_contact"),
        cell(second, "__flag_1").alias("ctl_contact"), cell(second, "__flag_0").alias("ctl_no_contact"))
    o = [F.col("exp_contact"), F.col("exp_no_contact"), F.col("ctl_contact"), F.col("ctl_no_contact")]
    r1, r2 = o[0] + o[1], o[2] + o[3]
    c1, c2 = o[0] + o[2], o[1] + o[3]
    n = (r1 + r2).cast("double")
    cells = [(o[0], r1, c1), (o[1], r1, c2), (o[2], r2, c1), (o[3], r2, c2)]
    terms = []
    for obs, row, col in cells:
        e = row.cast("double") * col.cast("double") / n
        d = F.greatest(F.abs(obs.cast("double") - e) - F.lit(0.5), F.lit(0.0))
        terms.append(d * d / e)
    defined = (r1 > 0) & (r2 > 0) & (c1 > 0) & (c2 > 0)
    stat = F.when(defined, terms[0] + terms[1] + terms[2] + terms[3])
    out = counts.select(*by, *o, stat.alias("statistic"))
    return out.withColumn("p_value", F.when(F.col("statistic").isNotNull(),
                                            chi_square_1dof_p(F.col("statistic"))))
