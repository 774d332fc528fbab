"""Moments, z-scores, standardisation and Pearson correlation.

Whole-table statistics are one aggregate whose single row is attached to the rows as scalar
subqueries, so the plan has no window over an unpartitioned input and no cross join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import row_sum
from quarry.operators.scalars import row_scalar


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation over rows where both sides are non-NULL.

    NULL when fewer than two pairs remain or either side has zero variance.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    spread = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(spread > 0, F.covar_samp(xs, ys) / spread)


def correlations(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row: ``out_name = pearson(x, y)`` for every named pair, in a single pass."""
    return df.agg(*[pearson(x, y).alias(out) for out, (x, y) in pairs.items()])


def moments(df: DataFrame, cols: Sequence[str], population: bool = False) -> DataFrame:
    """One row with ``<c>_mean`` and ``<c>_sd`` (sample or population) of non-NULL values."""
    sd = F.stddev_pop if population else F.stddev_samp
    aggs = []
    for c in cols:
        aggs.append(F.avg(F.col(c).cast("double")).alias(f"{c}_mean"))
        aggs.append(sd(F.col(c).cast("double")).alias(f"{c}_sd"))
    return df.agg(*aggs)


def zscores(
    df: DataFrame,
    cols: Mapping[str, str],
    *,
    absolute: bool = False,
    population: bool = False,
    constant_as_zero: bool = False,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out = (x - mean) / sd`` for each ``out: x`` pair.

    The mean and standard deviation come from ``stats_from`` (``df`` by default), sample
    by default or population when ``population``. NULL input stays NULL. A zero or undefined
    deviation gives NULL, or 0 when ``constant_as_zero``.
    """
    source = df if stats_from is None else stats_from
    names = list(dict.fromkeys(cols.values()))
    stats = row_scalar(moments(source, names, population=population))
    mean = {c: stats[f"{c}_mean"] for c in names}
    sd = {c: stats[f"{c}_sd"] for c in names}
    out = {}
    for name, c in cols.items():
        x = F.col(c).cast("double")
        z = F.when(sd[c] > 0, (x - mean[c]) / sd[c])
        if constant_as_zero:
            z = F.when(x.isNotNull(), F.coalesce(z, F.lit(0.0)))
        out[name] = F.abs(z) if absolute else z
    return df.withColumns(out)


def composite_score(
    df: DataFrame, cols: Sequence[str], *, suffix: str = "_z", out: str = "composite_score"
) -> DataFrame:
    """Standardise ``cols`` with the population deviation and add their NULL-skipping sum.

    Adds ``<c><suffix>`` per column (a constant column gives 0, NULL stays NULL) and ``out``,
    which is 0 when every standardised value is NULL.
    """
    scored = zscores(
        df,
        {f"{c}{suffix}": c for c in cols},
        population=True,
        constant_as_zero=True,
    )
    return scored.withColumn(out, row_sum([f"{c}{suffix}" for c in cols]))
