"""Exact nearest neighbours of every row, without comparing all pairs.

Space is cut into cells of some ten thousand points each. A first pass looks for neighbours in a row's own
cell, which also tells how far away the last one can be. A second pass visits only those other cells that
come at least as close. Cells are that large so that most neighbours lie in a row's own one and few others
are visited. Each is cut again into leaves, and only leaves that come close enough are searched. Rows at the
same point are asked for once and share the answer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import pin

CELL_ROWS = 16_384
LEAF_ROWS = 512
# Points of a cell that are asked for at a time.
ASKED = 2_048
# The cuts are planned on the driver from a sample of so many points per cell, for up to 2 ** MAX_DEPTH cells.
SAMPLE_PER_CELL = 16
MAX_DEPTH = 16

FOUND = "at array<double>, radius double, distances array<double>, ids array<bigint>, labels array<bigint>"
VISITS = "cell int, at array<double>, radius double"


@dataclass(frozen=True)
class Cuts:
    """A binary tree in heap order: node ``i`` sends points up to ``value[i]`` along ``axis[i]`` to the left."""

    axis: np.ndarray
    value: np.ndarray
    depth: int


def plan_cuts(sample: np.ndarray, depth: int) -> Cuts:
    """Halve the sample ``depth`` times, each part along the axis on which it spreads most."""
    nodes = 2**depth - 1
    axis, value = np.zeros(nodes, dtype=np.int64), np.full(nodes, np.inf)
    parts = {0: sample}
    for node in range(nodes):
        part = parts.pop(node)
        right = np.zeros(len(part), dtype=bool)
        if len(part):
            axis[node] = part.std(axis=0).argmax()
            along = part[:, axis[node]]
            values = np.unique(along)
            if len(values) > 1:
                middle = np.searchsorted(values, np.median(along), side="right") - 1
                value[node] = values[min(middle, len(values) - 2)]
                right = along > value[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]
    return Cuts(axis, value, depth)


def cells_within(points: np.ndarray, radius: np.ndarray, cuts: Cuts) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``points``, cell) for each cell no farther away than the row's radius.

    The first pairs are each row's own cell, in row order; a negative radius gives no others.
    """
    row, node = np.arange(len(points)), np.zeros(len(points), dtype=np.int64)
    gaps = np.zeros_like(points)
    for _ in range(cuts.depth):
        axis = cuts.axis[node]
        beyond = points[row, axis] - cuts.value[node]
        right = beyond > 0
        across = gaps.copy()
        across[np.arange(len(row)), axis] = np.abs(beyond)
        near = np.sqrt((across**2).sum(axis=1)) <= radius[row]
        node = np.concatenate([2 * node + 1 + right, (2 * node + 2 - right)[near]])
        row, gaps = np.concatenate([row, row[near]]), np.concatenate([gaps, across[near]])
    return row, node - (2**cuts.depth - 1)


def _sufficient(labels: np.ndarray, k: int) -> tuple[list[int], bool]:
    """Places of the nearest rows that leave ``k`` whichever label is left out, and whether there are enough."""
    counts: dict[int, int] = {}
    kept: list[int] = []
    for place, label in enumerate(labels.tolist()):
        if counts.get(label, 0) < k:
            counts[label] = counts.get(label, 0) + 1
            kept.append(place)
            if len(kept) - max(counts.values()) >= k:
                return kept, True
    return kept, False


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances over the last axis, always rounded alike."""
    total = 0.0
    for axis in range(points.shape[-1]):
        total = total + (points[..., axis] - others[..., axis]) ** 2
    return total


class _Cell:
    """The stored rows of one cell, in the order of their leaves."""

    def __init__(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.cuts = plan_cuts(at, max(math.ceil(math.log2(len(at) / LEAF_ROWS)), 0))
        leaf = cells_within(at, np.full(len(at), -1.0), self.cuts)[1]
        order = np.argsort(leaf, kind="stable")
        self.at, self.ids, self.labels = at[order], ids[order], labels[order]
        self.edges = np.searchsorted(leaf[order], np.arange(2**self.cuts.depth + 1))
        self.centre = at.mean(axis=0)
        moved = self.at - self.centre
        self.norms = (moved**2).sum(axis=1)
        self.factors = np.column_stack([-2 * moved, self.norms]).T

    def leaves(self, row: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """The rows that ask each leaf, with its first and last place."""
        order = np.argsort(leaf, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1):
            if len(some) and self.edges[leaf[some[0]]] < self.edges[leaf[some[0]] + 1]:
                yield row[some], self.edges[leaf[some[0]]], self.edges[leaf[some[0]] + 1]

    def reach(self, asked: np.ndarray, k: int) -> np.ndarray:
        """Squared distances within which each point's own leaf has enough rows, infinite where it has not."""
        found = np.full(len(asked), math.inf)
        own = cells_within(asked, np.full(len(asked), -1.0), self.cuts)[1]
        for rows, start, end in self.leaves(np.arange(len(asked)), own):
            first = min(2 * k, end - start)
            squares = _squares(asked[rows, None], self.at[None, start:end])
            near = np.argpartition(squares, first - 1, axis=1)[:, :first]
            near = np.take_along_axis(near, np.take_along_axis(squares, near, axis=1).argsort(axis=1), axis=1)
            for row, line, places in zip(rows, squares, near):
                kept, enough = _sufficient(self.labels[start + places], k)
                if not enough and first < end - start:
                    places = np.argsort(line, kind="stable")
                    kept, enough = _sufficient(self.labels[start + places], k)
                if enough:
                    found[row] = line[places[kept[-1]]]
        return found

    def within(self, asked: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(row of asked, place, squared distance)`` of all stored rows within a squared distance, nearest first."""
        moved = asked - self.centre
        norms = (moved**2).sum(axis=1)
        factors = np.column_stack([moved, np.ones(len(asked))])
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for rows, start, end in self.leaves(*cells_within(asked, np.sqrt(squares) * (1 + 1e-9), self.cuts)):
            # A product of matrices is fast but rounds more, so it only leaves out what is clearly too far.
            slack = 1e-9 * (norms[rows] + self.norms[start:end].max())
            row, place = np.nonzero(~(factors[rows] @ self.factors[:, start:end] > (squares[rows] - norms[rows] + slack)[:, None]))
            row, place = rows[row], place + start
            exact = _squares(asked[row], self.at[place])
            near = exact <= squares[row]
            found.append((row[near], place[near], exact[near]))
        row, place, exact = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((exact, row))
        return row[order], place[order], exact[order]


def _nearest(asked: np.ndarray, limits: np.ndarray, cell: _Cell, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, float]]:
    """Per asked point with any: its row, places of its nearest stored rows within its limit, their distances, and how far others can matter."""
    squares = limits**2
    unknown = np.flatnonzero(limits == math.inf)
    squares[unknown] = cell.reach(asked[unknown], k)
    known = np.flatnonzero(squares < math.inf)
    row, place, exact = cell.within(asked[known], squares[known])
    edges = np.searchsorted(row, np.arange(len(known) + 1))
    for number, start, end in zip(known.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        if start < end:
            kept, enough = _sufficient(cell.labels[place[start:end]], k)
            distances = np.sqrt(exact[start:end][kept])
            yield number, place[start:end][kept], distances, float(distances[-1]) if enough else float(limits[number])
    for number in np.flatnonzero(squares == math.inf).tolist():
        line = _squares(asked[number], cell.at)
        near = np.argsort(line, kind="stable")
        kept, enough = _sufficient(cell.labels[near], k)
        distances = np.sqrt(line[near[kept]])
        yield number, near[kept], distances, float(distances[-1]) if enough else math.inf


def _search(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Answers the asking rows of each cell from its stored rows, which come first. Only these are held."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, stored, held = None, [], None
        for batch in batches:
            for number, rows in batch.groupby("cell", sort=False):
                if number != current:
                    current, stored, held = number, [], None
                new, asked = rows[~rows["asks"]], rows[rows["asks"]]
                if len(new):
                    stored.append((np.stack(new["at"]), new["id"].to_numpy(dtype=np.int64), new["label"].to_numpy(dtype=np.int64)))
                if not len(asked) or not stored:
                    continue
                held = held or _Cell(*(np.concatenate(x) for x in zip(*stored)))
                for start in range(0, len(asked), ASKED):
                    points = np.stack(asked["at"].iloc[start : start + ASKED])
                    answers = [*_nearest(points, asked["radius"].to_numpy()[start : start + ASKED], held, k)]
                    # A table without rows has no lists from which to tell the types of its columns.
                    if not answers:
                        continue
                    yield pd.DataFrame({
                        "at": [points[row] for row, _, _, _ in answers],
                        "radius": [radius for _, _, _, radius in answers],
                        "distances": [distances for _, _, distances, _ in answers],
                        "ids": [held.ids[places] for _, places, _, _ in answers],
                        "labels": [held.labels[places] for _, places, _, _ in answers],
                    })

    return search


def _visits(cuts: Cuts) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The cells besides its own that each point has to ask."""

    # A point without a known distance visits all cells.
    step = 2 ** max(5, 15 - cuts.depth)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), step):
                some = batch.iloc[start : start + step]
                row, cell = cells_within(np.stack(some["at"]), some["radius"].to_numpy(), cuts)
                row, cell = row[len(some) :], cell[len(some) :]
                if not len(row):
                    continue
                yield pd.DataFrame({"cell": cell, "at": some["at"].to_numpy()[row], "radius": some["radius"].to_numpy()[row]})

    return visits


def nearest_rows(df: DataFrame, key: str, features: Sequence[str], label: str, k: int = 10, cell_rows: int = CELL_ROWS) -> DataFrame:
    """For each row the ``k`` rows of another label that lie nearest by Euclidean distance over ``features``.

    Returns ``key``, ``position`` (from 1), ``neighbour`` and ``distance``, fewer positions where fewer rows
    qualify. ``key`` is a unique whole number. Rows with a NULL or non-finite feature take no part; NULL is a
    label like any other. Of equally distant rows any may be returned.

    Of the rows at one point only as many are searched as any answer can use: ``k`` of each of ``k + 1``
    labels. So neither a point nor a label that holds a large part of the table makes a cell larger.
    """
    finite = [F.abs(F.col(c).cast("double")) < math.inf for c in features]
    named, _ = pin(
        df.where(F.forall(F.array(*finite), lambda known: F.coalesce(known, F.lit(False)))).select(
            F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("name"),
            F.array(*[F.col(c).cast("double") for c in features]).alias("at"),
        )
    )
    # Answers name the labels of all neighbours, so numbers stand for them.
    labels, _ = pin(named.select(F.col("name").alias("known")).distinct().withColumn("label", F.monotonically_increasing_id()))
    points, _ = pin(named.join(labels, F.col("name").eqNullSafe(F.col("known"))).select("id", "label", "at"))
    of_label = points.withColumn("_row", F.row_number().over(Window.partitionBy("at", "label").orderBy("id"))).where(F.col("_row") <= k)
    useful = of_label.withColumn("_label", F.dense_rank().over(Window.partitionBy("at").orderBy("label"))).where(F.col("_label") <= k + 1)
    members, n = pin(useful.select("id", "label", "at", ((F.col("_row") == 1) & (F.col("_label") == 1)).alias("leads")))

    depth = min(max(math.ceil(math.log2(max(n, 1) / cell_rows)), 0), MAX_DEPTH)
    share = min(1.0, SAMPLE_PER_CELL * 2**depth / max(n, 1))
    sample = members.sample(share, seed=1).select("at").toPandas()["at"] if depth else []
    cuts = plan_cuts(np.stack(sample) if len(sample) else np.zeros((0, len(features))), depth)

    @F.pandas_udf("int")
    def own_cell(at: pd.Series) -> pd.Series:
        if not len(at):
            return pd.Series([], dtype="int32")
        return pd.Series(cells_within(np.stack(at), np.full(len(at), -1.0), cuts)[1])

    stored = members.withColumn("cell", own_cell("at"))

    def answers(asked: DataFrame) -> DataFrame:
        rows = stored.select("cell", F.lit(False).alias("asks"), "at", "id", "label").unionByName(
            asked.select("cell", F.lit(True).alias("asks"), "at", "radius"), allowMissingColumns=True
        )
        return rows.repartition(2**depth, "cell").sortWithinPartitions("cell", "asks").mapInPandas(_search(k), FOUND)

    found, _ = pin(answers(stored.where("leads").withColumn("radius", F.lit(math.inf))))
    if depth:
        found = found.unionByName(answers(found.select("at", "radius").mapInPandas(_visits(cuts), VISITS)))
    entries = F.arrays_zip(F.col("distances").alias("distance"), F.col("ids").alias("neighbour"), F.col("labels").alias("label"))
    merged = found.groupBy("at").agg(F.array_sort(F.flatten(F.collect_list(entries))).alias("entries"))
    others = F.slice(F.filter("entries", lambda entry: entry["label"] != F.col("label")), 1, k)
    placed = points.join(merged, "at").select("id", F.posexplode(others).alias("place", "entry"))
    return placed.select(
        F.col("id").alias(key), (F.col("place") + 1).alias("position"), F.col("entry.neighbour").alias("neighbour"), F.col("entry.distance").alias("distance")
    )
