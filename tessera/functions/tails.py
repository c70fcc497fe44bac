"""Upper-tail probabilities of the t and chi-square distributions as Column expressions.

Spark ships Apache Commons Math; ``reflect`` calls its regularized incomplete beta and gamma
functions. Both compute the tail directly, so p-values down to 1e-300 keep their relative
precision (``1 - cdf`` would round them to zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b)."""
    return _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x) = 1 - P(a, x), the upper regularized incomplete gamma."""
    return _reflect("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", a, x)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I_{df/(df+t^2)}(df/2, 1/2). NULL if inputs are NULL."""
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & ~F.isnan(t) & ~F.isnan(df),
                  regularized_beta(x, df / 2.0, F.lit(0.5)))


def chi2_upper_p(chi2: Column, dof: Column) -> Column:
    """P(X >= chi2) for X ~ chi-square(dof): Q(dof/2, chi2/2)."""
    return F.when(chi2.isNotNull() & (dof > 0) & ~F.isnan(chi2),
                  regularized_gamma_q(dof / 2.0, chi2 / 2.0))
