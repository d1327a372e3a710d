"""Statistical expressions that stay JVM-side.

``pearson`` avoids the ANSI ``DIVIDE_BY_ZERO`` error that ``corr`` raises on a
constant column: it divides the co-moment by the product of the second moments
with ``try_divide``, so a constant side or fewer than two complete rows give
null.  The ``regr_*`` aggregates only see rows where both inputs are non-null,
which is the pairwise-complete rule.

``student_t_two_sided_p`` evaluates the two-sided Student t tail probability as
the regularised incomplete beta function I(df / (df + t^2); df / 2, 1 / 2),
calling the Apache Commons Math implementation that ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation over rows where both are non-null, else null."""
    # regr_* take (y, x); the moments are symmetric in their roles here.
    sxy = F.regr_sxy(_col(y), _col(x))
    sxx = F.regr_sxx(_col(y), _col(x))
    syy = F.regr_syy(_col(y), _col(x))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    # Rounding can push |r| a hair above 1 for perfectly linear data.
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def student_t_two_sided_p(t: Column | str, df: Column | str) -> Column:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom.

    Null when either input is null or ``df`` is not positive.
    """
    tc = _col(t).cast("double")
    dfc = _col(df).cast("double")
    x = dfc / (dfc + tc * tc)
    # java_method returns the result as text.
    call = F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        dfc / 2.0,
        F.lit(0.5),
    ).cast("double")
    return F.when(tc.isNotNull() & (dfc > 0), call)
