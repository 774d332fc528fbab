"""Table-wide order statistics without a single-partition stage.

Spark evaluates ``rank().over(Window.orderBy(x))`` by moving every row into one task. The
operators here reach the same answers with work spread over many tasks:

1. Spark's range partitioner splits the rows into ordered buckets (bounds come from its own
   sample, for any number of buckets). The bucketed rows are pinned, so every row keeps its
   bucket: a new evaluation would sample again and could move the bounds.
2. Per-bucket totals (one row per bucket) are prefix-summed and broadcast back, and a window
   partitioned by bucket finishes the running total inside each bucket.

Callers pass orderings that are unique per row: ranks work on one row per distinct value
(so a value held by a third of all rows is a single row there), so no bucket receives a pile
of equal keys. Joining ranks back to the rows is an equi-join that adaptive execution splits
when a value is hot.

Percentiles and tiles need only a few values at known ranks. ``selection`` finds those without
moving or storing the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.selection import MOST_VALUES, outlines, values_at
from quarry.operators.sizing import broadcast_if_small
from quarry.workspace import ensure_checkpoint_dir

ROWS_PER_BUCKET = 2_000_000
# Upper bound on range buckets; the broadcast offsets table has one row per bucket.
MAX_BUCKETS = 65_536


@dataclass(frozen=True)
class Key:
    """One sort key. NULLs always sort after every value, in both directions."""

    name: str
    descending: bool = False


def _keys(order: Sequence[Key | str]) -> list[Key]:
    return [k if isinstance(k, Key) else Key(k) for k in order]


def sort_columns(order: Sequence[Key | str]) -> list[Column]:
    """Spark sort expressions for ``order`` with NULLs last."""
    return [
        F.col(k.name).desc_nulls_last() if k.descending else F.col(k.name).asc_nulls_last()
        for k in _keys(order)
    ]


def pin(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``df`` in the reliable checkpoint folder and count it.

    Later passes (range partitioning, the final query, scalar subqueries) read the
    checkpoint instead of recomputing the input. The checkpoint also replaces the input's
    plan with a plain scan, which keeps the plans of later steps small, and cuts the lineage
    so that a lost executor does not replay upstream stages. The rows are persisted first,
    so writing the checkpoint after the counting job reads them back instead of computing
    them again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    pinned = kept.checkpoint(eager=False)
    n = pinned.count()
    kept.unpersist()
    return pinned, n


def prefix_sums(
    df: DataFrame,
    order: Sequence[Key | str],
    weight: str | None = None,
    *,
    out: str = "cum_before",
    count: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 by default) over all rows sorting before this one.

    ``order`` should be unique per row; rows tied on every key are summed in an arbitrary
    order among themselves. ``count`` is the row count of ``df`` when already known.
    """
    keys = _keys(order)
    if count is None:
        df, count = pin(df)
    w = F.col(weight) if weight else F.lit(1).cast("bigint")

    buckets = max(2, min(max_buckets, math.ceil(count / max(rows_per_bucket, 1))))
    ranged = df.repartitionByRange(buckets, *sort_columns(keys)).withColumns(
        {"_bucket": F.spark_partition_id(), "_w": w}
    )
    ranged, _ = pin(ranged)
    totals = ranged.groupBy("_bucket").agg(F.sum("_w").alias("_total"))
    # One row per bucket (at most max_buckets rows), so this window is small by construction.
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.sum("_w").over(
        Window.partitionBy("_bucket")
        .orderBy(*sort_columns(keys))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.withColumn("_within", F.coalesce(within, F.lit(0)))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_within")).cast("bigint"))
        .drop("_bucket", "_w", "_within", "_offset")
    )


def value_ranks(
    df: DataFrame,
    value: str,
    *,
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """One row per distinct value (NULL included, ranked last) with its rank statistics.

    Columns: ``value``, ``ties`` (rows holding it), ``cum_before`` (rows ranked before it),
    ``rank_min`` (1 + rows strictly before) and ``rank_avg`` (mean position of its ties).
    Also returns the number of distinct values.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("ties"))
    counts, distinct = pin(counts)
    ranked = prefix_sums(
        counts,
        [Key(value, descending)],
        weight="ties",
        count=distinct,
        rows_per_bucket=rows_per_bucket,
    )
    ranked = ranked.withColumn("rank_min", F.col("cum_before") + 1).withColumn(
        "rank_avg", F.col("cum_before") + (F.col("ties") + 1) / 2.0
    )
    return ranked, distinct


def global_rank(
    df: DataFrame,
    value: str,
    *,
    descending: bool = False,
    min_rank: str = "rank",
    avg_rank: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Table-wide rank of every row by ``value``; NULLs rank after all values, tied.

    ``min_rank`` is ``1 + rows strictly before`` (SQL ``RANK``); ``avg_rank``, when named,
    is the mean of the positions the tied rows occupy.
    """
    ranks, distinct = value_ranks(
        df, value, descending=descending, rows_per_bucket=rows_per_bucket
    )
    picked = [F.col("rank_min").alias(min_rank)]
    if avg_rank:
        picked.append(F.col("rank_avg").alias(avg_rank))
    lookup = ranks.select(F.col(value).alias("_rank_value"), *picked)
    lookup = broadcast_if_small(lookup, distinct)
    joined = df.join(lookup, df[value].eqNullSafe(lookup["_rank_value"]))
    return joined.drop("_rank_value")


def row_positions(
    df: DataFrame,
    order: Sequence[Key | str],
    *,
    out: str = "position",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """1-based position of every row in the total order (keys should be unique).

    All columns of ``df`` are moved and stored once, so callers select what they need first.
    """
    n = df.count()
    positioned = prefix_sums(df, order, out="_before", count=n, rows_per_bucket=rows_per_bucket)
    return positioned.withColumn(out, F.col("_before") + 1).drop("_before"), n


def rows_at(df: DataFrame, order: Sequence[Key], positions: Sequence[int], most_values: int = MOST_VALUES) -> list[list]:
    """Key values of the rows at ``positions`` (from 0) in the total order, by selection.

    The first key is looked up over the whole table, each further one among the rows that share the
    keys before it. A list ends early where the keys so far name a single row.
    """
    same = [F.lit(True)] * len(positions)
    left, found = list(positions), [[] for _ in positions]
    todo = list(range(len(positions)))
    for depth, key in enumerate(order):
        column = F.col(key.name)
        if not depth:
            drawn = dict.fromkeys(todo, outlines(df, [column])[0])
        else:
            drawn = dict(zip(todo, outlines(df, [F.when(same[k], column) for k in todo]), strict=True))
        known = [k for k in todo if left[k] < drawn[k].count]
        ranks = [drawn[k].count - 1 - left[k] if key.descending else left[k] for k in known]
        picked = dict(zip(known, values_at(df, [(drawn[k], [r]) for k, r in zip(known, ranks, strict=True)], most_values), strict=True))
        for k in list(todo):
            if k in picked:
                (hit,) = picked[k]
                left[k] -= drawn[k].count - hit.before - hit.ties if key.descending else hit.before
                found[k].append(hit.value)
                if hit.ties == 1:
                    todo.remove(k)
            else:
                left[k] -= drawn[k].count
                found[k].append(None)
            same[k] = same[k] & column.eqNullSafe(F.lit(found[k][-1]))
        if not todo:
            break
    return found


def _after(order: Sequence[Key], values: Sequence) -> Column:
    """Whether a row sorts after the row with these key values."""
    if not values:
        return F.lit(False)
    column, value = F.col(order[0].name), values[0]
    if value is None:
        return column.isNull() & _after(order[1:], values[1:])
    beyond = column < F.lit(value) if order[0].descending else column > F.lit(value)
    return F.coalesce(beyond | ((column == F.lit(value)) & _after(order[1:], values[1:])), F.lit(True))


def ntile(
    df: DataFrame,
    tiles: int,
    order: Sequence[Key | str],
    *,
    out: str = "tile",
    most_values: int = MOST_VALUES,
) -> DataFrame:
    """SQL ``NTILE(tiles)`` over the whole table: the first ``n mod tiles`` tiles get one more row.

    The last row of each tile but the last is found by selection, and rows are labelled by comparing
    them with these few. Keys are numbers, dates or times, and unique per row; rows that are equal in
    all of them share a tile.
    """
    keys, n = _keys(order), df.count()
    size, extra = divmod(n, tiles)
    ends = sorted({min(k * size + min(k, extra), n) for k in range(1, tiles)} - {0, n})
    tile = F.lit(1)
    for values in rows_at(df, keys, [end - 1 for end in ends], most_values) if ends else []:
        tile = tile + _after(keys, values).cast("int")
    return df.withColumn(out, tile)


def exact_percentiles(df: DataFrame, columns: dict[str, str], q: float = 0.75, *, most_values: int = MOST_VALUES) -> DataFrame:
    """One row; for each ``out_name: column`` the exact percentile of non-NULL values.

    Linear interpolation at position ``q(n-1)`` of the sorted values, as SQL ``percentile_cont``. The two
    values around that position are found by selection. NULL when a column has no values.
    """
    drawn = outlines(df, [F.col(c).cast("double") for c in columns.values()])
    places = [q * (x.count - 1) for x in drawn]
    wanted = [(x, [math.floor(p), min(math.floor(p) + 1, x.count - 1)]) for x, p in zip(drawn, places, strict=True) if x.count]
    found = iter(values_at(df, wanted, most_values))
    answers = []
    for x, place in zip(drawn, places, strict=True):
        if x.count:
            low, high = (hit.value for hit in next(found))
            answers.append(low + (place - math.floor(place)) * (high - low) if high != low else low)
        else:
            answers.append(None)
    return df.sparkSession.createDataFrame([tuple(answers)], ", ".join(f"`{name}` double" for name in columns))


def grouped_percentile(
    df: DataFrame,
    group: str,
    value: str,
    q: float = 0.5,
    *,
    out: str = "percentile",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """``(group, out)``: the exact ``q`` percentile of non-NULL ``value`` within each group.

    Interpolated at position ``q(n-1)`` of the group's sorted values, as SQL
    ``percentile_cont``; a NULL group is a group of its own, and groups without values are
    absent. Counts per (group, value) get one global prefix sum, and each group's offset is
    the prefix sum of the group sizes, so neither a hot group nor a large number of groups is
    gathered into one task.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(F.col(group).alias("_g"), F.col(value).cast("double").alias("_x"))
        .agg(F.count(F.lit(1)).alias("_t"))
    )
    counts, distinct = pin(counts)
    sizes = counts.groupBy("_g").agg(F.sum("_t").alias("_n"))
    # There are no more groups than (group, value) counts.
    offsets = prefix_sums(
        sizes, ["_g"], weight="_n", out="_base", count=distinct, rows_per_bucket=rows_per_bucket
    )
    offsets = broadcast_if_small(offsets.select(F.col("_g").alias("_og"), "_n", "_base"), distinct)
    cum = prefix_sums(counts, ["_g", "_x"], weight="_t", count=distinct, rows_per_bucket=rows_per_bucket)
    cum = cum.join(offsets, cum["_g"].eqNullSafe(offsets["_og"])).drop("_og")
    position = F.lit(q) * (F.col("_n") - 1)
    low = F.floor(position)
    high = F.least(low + 1, F.col("_n") - 1)
    start = F.col("cum_before") - F.col("_base")
    stop = start + F.col("_t")
    picked = cum.groupBy("_g").agg(
        F.max(F.when((start <= low) & (low < stop), F.col("_x"))).alias("_lo"),
        F.max(F.when((start <= high) & (high < stop), F.col("_x"))).alias("_hi"),
        F.first(position - low).alias("_frac"),
    )
    interpolated = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    return picked.select(F.col("_g").alias(group), interpolated.alias(out))
