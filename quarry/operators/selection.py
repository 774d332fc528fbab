"""Values at given ranks of a whole table, without sorting it.

One pass over the rows counts a column's values and sketches them, which gives two bounds around each
wanted rank. The next pass counts the rows below the lower bound and keeps only the distinct values
between both, with their counts: about a thousandth of the values. For very large tables the bounds are
drawn closer first. The ranks are checked against the counts, so the answers are exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 1_000
ACCURACY = 10_000
# Distinct values that one task puts in order.
MOST_VALUES = 2_000_000


@dataclass(frozen=True)
class Found:
    """A value, with the rows that have a smaller one and those that have the same."""

    value: Any
    before: int
    ties: int


@dataclass(frozen=True)
class Outline:
    """A column's number of values, and those at equal steps of their order, nearly."""

    column: Column
    count: int
    steps: list

    def around(self, ranks: Sequence[int], margin: int) -> tuple[Any, Any]:
        """Bounds of the values at ``ranks``; None where the column has no bound to give."""
        first = math.floor(min(ranks) / self.count * STEPS) - margin
        last = math.ceil((max(ranks) + 1) / self.count * STEPS) + margin
        return self.steps[first] if first >= 0 else None, self.steps[last] if last <= STEPS else None


def outlines(df: DataFrame, columns: Sequence[Column]) -> list[Outline]:
    """The outline of each column, in one pass; NULLs are not values."""
    shares = F.array(*[F.lit(k / STEPS) for k in range(STEPS + 1)])
    found = df.agg(*[
        F.struct(F.count(c).alias("n"), F.percentile_approx(c, shares, ACCURACY).alias("steps")).alias(f"_{k}") for k, c in enumerate(columns)
    ]).first()
    return [Outline(c, x["n"], x["steps"]) for c, x in zip(columns, found, strict=True)]


def _inside(column: Column, low: Any, high: Any) -> Column:
    inside = column.isNotNull()
    if low is not None:
        inside &= column >= F.lit(low)
    return inside if high is None else inside & (column <= F.lit(high))


def values_at(
    df: DataFrame, wanted: Sequence[tuple[Outline, Sequence[int]]], most_values: int = MOST_VALUES, margin: int = 1
) -> list[list[Found]]:
    """What each column has at its ranks, counted from 0 over its values in ascending order.

    All columns have the same type, and every rank is below its column's count.
    """
    if not wanted:
        return []
    bounds = [outline.around(ranks, margin) for outline, ranks in wanted]
    large = [k for k, (x, _) in enumerate(wanted) if x.count * 3 * margin / STEPS > most_values and bounds[k][0] != bounds[k][1]]
    if large:
        closer = outlines(df, [F.when(_inside(wanted[k][0].column, *bounds[k]), wanted[k][0].column) for k in large])
        below = df.agg(*[
            F.count_if(wanted[k][0].column < F.lit(bounds[k][0])) if bounds[k][0] is not None else F.lit(0) for k in large
        ]).first()
        todo, found = [], dict(enumerate([None] * len(wanted)))
        for k, x, skipped in zip(large, closer, below, strict=True):
            ranks = [r - skipped for r in wanted[k][1]]
            if x.count < wanted[k][0].count and min(ranks) >= 0 and max(ranks) < x.count:
                todo.append((k, skipped, (x, ranks)))
        parts = values_at(df, [x for _, _, x in todo], most_values)
        for (k, skipped, _), part in zip(todo, parts, strict=True):
            found[k] = [replace(x, before=x.before + skipped) for x in part]
        rest = [k for k in found if found[k] is None]
    else:
        found, rest = {}, list(range(len(wanted)))

    if rest:
        # Values below the lower bound are counted together, under NULL.
        values = F.array(*[
            F.when(
                _inside(wanted[k][0].column, None, bounds[k][1]),
                F.struct(F.lit(k).alias("k"), F.when(_inside(wanted[k][0].column, *bounds[k]), wanted[k][0].column).alias("x")),
            ) for k in rest
        ])
        counts = df.select(F.explode(values).alias("v")).where("v is not null").groupBy("v.k", "v.x").agg(F.count(F.lit(1)).alias("ties"))
        upto = F.sum("ties").over(Window.partitionBy("k").orderBy(F.asc_nulls_first("x")).rowsBetween(Window.unboundedPreceding, 0))
        ranks = F.create_map(*[x for k in rest for x in (F.lit(k), F.array(*[F.lit(r) for r in wanted[k][1]]))])
        placed = counts.withColumn("upto", upto).where("x is not null")
        hit = F.exists(ranks[F.col("k")], lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("ties")))
        there: dict[int, list[Found]] = {}
        for row in placed.where(hit).collect():
            there.setdefault(row.k, []).append(Found(row.x, row.upto - row.ties, row.ties))
        missed = []
        for k in rest:
            found[k] = [next((x for x in there.get(k, []) if x.before <= r < x.before + x.ties), None) for r in wanted[k][1]]
            if None in found[k]:
                missed.append(k)
        # The sketch is off by more than the margin only by accident; wider bounds mend that.
        for k, again in zip(missed, values_at(df, [wanted[k] for k in missed], most_values, 8 * margin), strict=True):
            found[k] = again
    return [found[k] for k in range(len(wanted))]
