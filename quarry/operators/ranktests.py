"""Rank sums and the Kruskal-Wallis H test (Kruskal and Wallis, 1952).

Ranks are computed on counts per distinct value (see ``quarry.operators.ordering``), and a
group's rank sum is ``sum(count(group, value) * rank(value))``, so rows are never joined
back to their ranks. Rank sums are accumulated in decimal so that they cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.distributions import chi2_upper_tail
from quarry.operators.ordering import ROWS_PER_BUCKET, Key, pin, prefix_sums
from quarry.operators.scalars import row_scalar
from quarry.operators.sizing import broadcast_if_small


def rank_sums(
    df: DataFrame,
    group: str,
    value: str,
    *,
    ties: str = "average",
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Per group: ``sum_of_ranks`` (decimal) and ``group_size`` over all rows of ``df``.

    All rows are ranked together by ``value``; NULL values rank after every value, tied,
    and a NULL group is a group of its own. ``ties`` is ``"average"`` (mean position) or
    ``"min"`` (lowest position, as SQL ``RANK``). Also returns the per-value table with
    ``ties`` counts, used for the tie correction.
    """
    if ties not in ("average", "min"):
        raise ValueError("ties must be 'average' or 'min'")
    cells, cell_count = pin(df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c")))
    ranks, distinct = _weighted_ranks(cells, cell_count, value, descending, rows_per_bucket)
    rank_col = "rank_avg" if ties == "average" else "rank_min"
    lookup = ranks.select(F.col(value).alias("_rv"), F.col(rank_col).alias("_rank"))
    lookup = broadcast_if_small(lookup, distinct)
    joined = cells.join(lookup, cells[value].eqNullSafe(lookup["_rv"]))
    sums = joined.groupBy(group).agg(
        F.sum(F.col("_c").cast("decimal(38,1)") * F.col("_rank").cast("decimal(38,1)")).alias(
            "sum_of_ranks"
        ),
        F.sum("_c").alias("group_size"),
    )
    return sums, ranks


def _weighted_ranks(
    cells: DataFrame, cell_count: int, value: str, descending: bool, rows_per_bucket: int
):
    """Value ranks where each (group, value) cell contributes its count.

    Also returns an upper bound on the number of distinct values, the cell count.
    """
    per_value = cells.groupBy(value).agg(F.sum("_c").alias("ties"))
    ranked = prefix_sums(
        per_value,
        [Key(value, descending)],
        weight="ties",
        count=cell_count,
        rows_per_bucket=rows_per_bucket,
    )
    ranked = ranked.withColumn("rank_min", F.col("cum_before") + 1).withColumn(
        "rank_avg", F.col("cum_before") + (F.col("ties") + 1) / 2.0
    )
    return ranked, cell_count


def kruskal_wallis(
    df: DataFrame,
    group: str,
    value: str,
    *,
    ties: str = "average",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Kruskal-Wallis H test of whether ``value`` differs between ``group`` labels.

    Rows with a NULL group or value are dropped. One row: ``h``, ``dof = groups - 1``,
    ``p_value`` (chi-square upper tail) and ``n``. With ``ties="average"`` H is divided by
    the tie correction ``1 - sum(t^3 - t) / (N^3 - N)`` and is 0 when every value ties;
    with ``ties="min"`` lowest ranks are used and no correction is applied.
    """
    data = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value)
    sums, ranks = rank_sums(data, group, value, ties=ties, rows_per_bucket=rows_per_bucket)
    # One row from the per-value table: the tie term and N (every row holds one value).
    stats = row_scalar(
        ranks.agg(
            F.sum(F.pow(F.col("ties").cast("double"), 3) - F.col("ties").cast("double")).alias("t"),
            F.sum("ties").cast("double").alias("n"),
        )
    )
    tie_term, total = stats["t"], stats["n"]
    r = F.col("sum_of_ranks").cast("double")
    m = F.col("group_size").cast("double")
    mid = (total + 1) / 2.0
    per_group = sums.agg(
        F.sum(F.col("group_size")).alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.sum(r * r / m).alias("_s"),
        F.sum(m * F.pow(r / m - mid, 2)).alias("_spread"),
    )
    n = F.col("n").cast("double")
    if ties == "average":
        # 12/(N(N+1)) * sum(n (R/n - (N+1)/2)^2) equals 12/(N(N+1)) * sum(R^2/n) - 3(N+1)
        # for average ranks and avoids the cancellation of the second form.
        raw = 12.0 / (n * (n + 1)) * F.col("_spread")
        correction = 1.0 - tie_term.cast("double") / (n * n * n - n)
        h = F.when((n > 1) & (correction > 0), raw / correction).otherwise(F.lit(0.0))
    else:
        h = F.when(n > 0, 12.0 / (n * (n + 1)) * F.col("_s") - 3.0 * (n + 1))
    dof = (F.col("groups") - 1).cast("int")
    result = per_group.select(h.alias("h"), dof.alias("dof"), F.col("n").cast("bigint").alias("n"))
    return result.select(
        "h",
        "dof",
        chi2_upper_tail(F.col("h"), F.col("dof")).alias("p_value"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
