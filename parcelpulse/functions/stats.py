"""Distribution tails for the hypothesis tests, evaluated on the JVM.

Spark SQL has no erfc or incomplete gamma function, but the Apache Commons
Math library ships with Spark. ``try_reflect`` calls it per row of the (one-row)
test result and yields NULL for NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), x.cast("double")).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt 2)."""
    return erfc(F.abs(z) / F.sqrt(F.lit(2.0)))


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    q = F.try_reflect(
        F.lit(_GAMMA), F.lit("regularizedGammaQ"),
        (dof.cast("double") / 2.0), (statistic.cast("double") / 2.0),
    ).cast("double")
    return F.when((dof > 0) & statistic.isNotNull(), q)


def binomial_upper_tail(successes: str | Column, trials: str | Column, chance: Column) -> Column:
    """P(X >= successes) for a binomial variable, through the regularized incomplete beta function."""
    k = F.col(successes) if isinstance(successes, str) else successes
    n = F.col(trials) if isinstance(trials, str) else trials
    tail = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), chance.cast("double"),
                         k.cast("double"), (n - k + 1).cast("double")).cast("double")
    return F.when(k <= 0, F.lit(1.0)).otherwise(tail)
