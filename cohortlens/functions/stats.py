"""Distribution tails evaluated inside the JVM.

Spark ships Apache Commons Math; ``reflect`` calls its special functions
row by row without leaving whole-stage code, so p-values are computed where
the aggregates are, once per result row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta I_x(a, b); NULL when any input is NULL."""
    call = F.call_function("try_reflect", F.lit(_BETA), F.lit("regularizedBeta"),
                           x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def erfc(x: Column) -> Column:
    """Complementary error function; NULL for a NULL input."""
    call = F.call_function("try_reflect", F.lit(_ERF), F.lit("erfc"), x.cast("double"))
    return F.when(x.isNotNull(), call.cast("double"))


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: I(dof / (dof + t^2); dof / 2, 1/2)."""
    d = dof.cast("double")
    return regularized_beta(d / (d + t * t), d / 2.0, F.lit(0.5))


def student_t_critical(dof: Column, confidence: float) -> Column:
    """The t that Student's t stays below in size with probability ``confidence``; NULL for a NULL dof.

    ``t^2 / (dof + t^2)`` is found by halving the interval in which its
    distribution, I(.; 1/2, dof / 2), reaches ``confidence``.
    """
    d = dof.cast("double")

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2.0
        below = regularized_beta(middle, F.lit(0.5), d / 2.0) < confidence
        return F.struct(F.when(below, middle).otherwise(span["low"]).alias("low"),
                        F.when(below, span["high"]).otherwise(middle).alias("high"))

    whole = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    x = F.aggregate(F.sequence(F.lit(1), F.lit(60)), whole, halve)["low"]
    return F.when(d.isNotNull(), F.sqrt(d * x / (1.0 - x)))


def chi_square_1dof_p(stat: Column) -> Column:
    """Upper tail of chi-square with one degree of freedom: erfc(sqrt(x / 2))."""
    return erfc(F.sqrt(stat / 2.0))
