"""Approximate statistics for inputs too large for exact answers.

Each is a mergeable sketch aggregate, so partial sketches are built per partition and only
sketches are shuffled.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_percentiles(
    df: DataFrame, metrics: Mapping[str, str], q: float = 0.75, accuracy: int = 10_000
) -> DataFrame:
    """``(metric, value)`` per metric: a data value whose rank is within ``n / accuracy``
    of ``q * n`` among non-NULL values; NULL for a metric without values."""
    row = df.agg(
        *[
            F.percentile_approx(F.col(c), q, accuracy).alias(f"_{i}")
            for i, c in enumerate(metrics.values())
        ]
    )
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(f"_{i}").alias("value"))
                    for i, name in enumerate(metrics)
                ]
            )
        ).alias("_s")
    ).select("_s.metric", "_s.value")


def approx_percent_rank(
    df: DataFrame,
    value: str,
    *,
    out: str = "percent_rank",
    points: int = 200,
    accuracy: int = 100_000,
) -> DataFrame:
    """Rows with non-NULL ``value`` plus ``out``: the estimated fraction of non-NULL values
    strictly below it, within ``1 / points + 1 / accuracy``, and monotone in the value.

    ``points`` quantiles from one sketch are brought to the driver (a bounded list) and
    searched for each row, with no join and no shuffle. Values are compared as doubles.
    """
    probabilities = [j / points for j in range(1, points + 1)]
    quantiles = df.agg(F.percentile_approx(F.col(value), probabilities, accuracy)).first()[0]
    rows = df.where(F.col(value).isNotNull())
    if not quantiles:
        return rows.withColumn(out, F.lit(None).cast("double"))
    ordered = sorted(map(float, quantiles))
    distinct = sorted(set(ordered))
    at_or_below = [0, *[bisect.bisect_right(ordered, d) / points for d in distinct]]
    # A bucket includes its lower edge, so edges lie just above the quantiles.
    edges = [math.nextafter(d, math.inf) for d in distinct]
    buckets = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="_value", outputCol="_bucket")
    placed = buckets.transform(rows.withColumn("_value", F.col(value).cast("double")))
    return placed.withColumn(out, F.get(F.lit(at_or_below), F.col("_bucket").cast("int"))).drop("_value", "_bucket")


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Aggregate: estimated distinct count (HyperLogLog, ``2^lg_k`` buckets).

    Small sets are kept as exact hash lists inside the sketch, so counts in the low hundreds
    are exact in practice; the relative standard error is about ``1.04 / 2^(lg_k / 2)``
    (0.8% at the default). Each partial sketch holds at most ``2^lg_k`` bytes, which bounds
    what a group adds to the shuffle per input partition.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
