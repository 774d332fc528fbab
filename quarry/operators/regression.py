"""Linear regression from one distributed aggregate."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = "term string, coefficient double, std_error double, standardised double, r_squared double, n bigint"
# Features whose correlation matrix has a smaller eigenvalue than this depend on each other.
DEPENDENT = 1e-10


def linear_regression(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Least-squares fit of ``label``: one row for the intercept and one for each feature.

    Rows with a NULL among these columns are left out; ``n`` counts the others. All numbers but
    ``n`` are NULL when the fit is not unique (a constant or dependent feature), when ``label`` is
    constant, or when there are no more rows than terms.

    Means and covariances come from one aggregate with a fixed number of values. They are merged
    around running means, so large offsets in the data cost no precision.
    """
    names = [label, *features]
    rows = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(names)]).dropna()
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    found = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"_{i}").alias(f"mean_{i}") for i in range(len(names))],
        *[F.covar_pop(f"_{i}", f"_{j}").alias(f"cov_{i}_{j}") for i, j in pairs],
    ).first()
    n = found["n"]

    def result(values: list[tuple]) -> DataFrame:
        terms = ["intercept", *features]
        return df.sparkSession.createDataFrame([(t, *v, n) for t, v in zip(terms, values)], COLUMNS)

    unknown = [(None,) * 4] * len(names)
    if n <= len(names):
        return result(unknown)
    cov = np.zeros((len(names), len(names)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = found[f"cov_{i}_{j}"]
    spread = np.sqrt(np.diag(cov))
    if not (spread > 0).all():
        return result(unknown)
    corr = cov / np.outer(spread, spread)
    if np.linalg.eigvalsh(corr[1:, 1:])[0] < DEPENDENT:
        return result(unknown)

    inverse = np.linalg.inv(corr[1:, 1:])
    standardised = inverse @ corr[1:, 0]
    r_squared = float(standardised @ corr[1:, 0])
    coefficients = standardised * spread[0] / spread[1:]
    means = np.array([found[f"mean_{i}"] for i in range(len(names))])
    noise = max(1 - r_squared, 0.0) * spread[0] ** 2 * n / (n - len(names))
    errors = np.sqrt(noise * np.diag(inverse) / n) / spread[1:]
    away = means[1:] / spread[1:]
    first = (
        float(means[0] - coefficients @ means[1:]),
        math.sqrt(noise * (1 + away @ inverse @ away) / n),
        None,
        r_squared,
    )
    rest = zip(coefficients.tolist(), errors.tolist(), standardised.tolist())
    return result([first, *[(*values, r_squared) for values in rest]])
