"""Tail probabilities evaluated inside Spark.

The chi-square upper tail is the regularised upper incomplete gamma function
``Q(dof / 2, x / 2)``. Spark ships Apache Commons Math, whose ``Gamma.regularizedGammaQ``
is called through the built-in ``java_method`` on the single result row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi2_upper_tail(statistic: Column | str, dof: Column | str) -> Column:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom.

    1 when ``dof`` is 0 or the statistic is not positive; NULL for a NULL statistic.
    """
    x = F.col(statistic) if isinstance(statistic, str) else statistic
    k = F.col(dof) if isinstance(dof, str) else dof
    q = F.java_method(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (k.cast("double") / 2.0),
        (x.cast("double") / 2.0),
    ).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        (k <= 0) | (x <= 0), F.lit(1.0)
    ).otherwise(q)
