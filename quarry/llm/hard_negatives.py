"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products, and the search for high ones prunes like LEMP (Teflioudi et al., 2015).
Vectors are dealt to buckets of similar length. Each bucket keeps, for every coordinate, its rows in the
order of that coordinate. From the score that an anchor asks for follows a range of angles, and so, for
each coordinate, a range of values outside of which no row of the bucket can reach the score. The rows in
range at the anchor's largest coordinates are intersected, and what is left is scored exactly, in integers.

Buckets lie in shards that a task can hold, and every anchor visits every shard. What it finds there is
a few rows, so nothing grows with the number of rows that score alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import frugal, stored

BUCKET = 1 << 10
# Rows that a task holds at most, and the number of shards up to which tables are spread more thinly.
MOST_ROWS = 1 << 17
SPREAD = 48
FEW_ROWS = 1 << 11
# Coordinates of an anchor that narrow down a bucket.
FOCUS = 4
LOWEST, HIGHEST = -(1 << 62), 1 << 62

ROWS_DDL = "shard int, anchor boolean, vec_id bigint, label int, vector array<bigint>, lows array<bigint>, highs array<bigint>"
FOUND_DDL = "anchor_id bigint, high bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``, without rows that lack anything.

    Of rows with the same id, the smallest counts.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    known = vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
    rows = known.select("vec_id", F.struct("label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")).alias("it"))
    return rows.groupBy("vec_id").agg(F.min("it").alias("it")).select("vec_id", "it.label", "it.vector")


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    width = int(sizes.max(initial=1))
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of both."""
    width = min(one.shape[1], other.shape[1])
    one, other = one[:, :width], other[:, :width]
    if float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * width < 2**53:
        return (one.astype(np.float64) @ other.T.astype(np.float64)).astype(np.int64)
    return one @ other.T


class Bucket:
    """Vectors of similar length, with the order of their values at each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max()))
        self.order = np.argsort(vectors, axis=0).T
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)

    def in_range(self, anchor: np.ndarray, length: float, least: int) -> np.ndarray | None:
        """Rows that can have a product of ``least`` or more with the anchor; None for all of them."""
        share = least / max(length * self.longest, 1e-300)
        if share > 1 + 1e-9:
            return np.zeros(0, np.int64)
        if share <= -1 or not length or not self.longest:
            return None
        reach, slack, ranges = math.acos(min(share, 1.0)) + 1e-6, 1e-6 * self.longest, []
        for f in np.argsort(-np.abs(anchor))[:FOCUS].tolist():
            if f < len(self.values):
                angle = math.acos(max(-1.0, min(1.0, anchor[f] / length)))
                low, high = math.cos(min(math.pi, angle + reach)), math.cos(max(0.0, angle - reach))
                a, b = np.searchsorted(self.values[f], [low * self.longest - slack, high * self.longest + slack])
                ranges.append((f, a, b))
        # If few rows can be spared, scoring all of them at once is cheaper.
        if math.prod((b - a) / len(self.ids) for _, a, b in ranges) > 0.25:
            return None
        hits = np.zeros(len(self.ids), np.int8)
        for f, a, b in ranges:
            hits[self.order[f][a:b]] += 1
        return np.flatnonzero(hits == len(ranges))


class _Best:
    """The first ``k`` rows so far, by score and then by id, in each band of scores that an anchor asks for."""

    def __init__(self, lows: list[int], highs: list[int], k: int):
        self.bands, self.k = list(zip(lows, highs, strict=True)), k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(lows)

    def least(self) -> int:
        """The lowest score that could still be among them."""
        return min((int(scores[-1]) if len(ids) == self.k else low for (low, _), (ids, scores) in zip(self.bands, self.found, strict=True)), default=HIGHEST)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in rows that are sorted like the result."""
        for k, (low, high) in enumerate(self.bands):
            a, b = np.searchsorted(-scores, [-high, -low + 1])
            if a < b:
                b = min(b, a + self.k)
                ids_, scores_ = (np.concatenate(x) for x in zip(self.found[k], (ids[a:b], scores[a:b]), strict=True))
                first = np.lexsort((ids_, -scores_))[: self.k]
                self.found[k] = ids_[first], scores_[first]


def _visit(buckets: list[Bucket], batch: pa.RecordBatch, same_label: bool, k: int) -> Iterator[tuple[int, int, int, int]]:
    """What the anchors of a batch find in the buckets of a shard, as rows of ``FOUND_DDL``."""
    ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
    anchors = _matrix(batch.column("vector"))
    lengths = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1)).tolist()
    best = [_Best(low, high, k) for low, high in zip(batch.column("lows").to_pylist(), batch.column("highs").to_pylist(), strict=True)]
    for bucket in buckets:
        rows = [bucket.in_range(anchors[a], lengths[a], best[a].least()) for a in range(len(ids))]
        whole = [a for a, x in enumerate(rows) if x is None]
        products = dict(zip(whole, _products(anchors[whole], bucket.vectors), strict=True)) if whole else {}
        for a, some in enumerate(rows):
            if some is None:
                some, scores = slice(None), products[a]
            elif len(some):
                scores = _products(anchors[a : a + 1], bucket.vectors[some])[0]
            else:
                continue
            wanted = (bucket.labels[some] == labels[a]) == same_label
            wanted &= (scores >= best[a].least()) & (bucket.ids[some] != ids[a])
            near, scores = bucket.ids[some][wanted], scores[wanted]
            order = np.lexsort((near, -scores))
            best[a].add(near[order], scores[order])
    for a, own in enumerate(best):
        for (_, high), (found, scores) in zip(own.bands, own.found, strict=True):
            yield from ((ids[a], high, i, s) for i, s in zip(found.tolist(), scores.tolist(), strict=True))


def _searched(same_label: bool, k: int):
    """Hold the rows of each shard, which come first and longest first, and let its anchors visit them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, buckets = None, [], []
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            for now in np.unique(shards).tolist():
                mine = batch.filter(pa.array(shards == now))
                if now != shard:
                    shard, parts, buckets = now, [], []
                held = mine.filter(pc.invert(mine.column("anchor")))
                if held.num_rows:
                    parts.append((held.column("vec_id").to_numpy(), held.column("label").to_numpy(), _matrix(held.column("vector"))))
                visitors = mine.filter(mine.column("anchor"))
                if not visitors.num_rows or not parts and not buckets:
                    continue
                for ids, labels, vectors in parts:
                    buckets += [Bucket(ids[n : n + BUCKET], labels[n : n + BUCKET], vectors[n : n + BUCKET]) for n in range(0, len(ids), BUCKET)]
                parts = []
                found = np.array(list(_visit(buckets, visitors, same_label, k)), np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=["anchor_id", "high", "vec_id", "score"])

    return frugal(run)


def _search(anchors: DataFrame, rows: DataFrame, shards: int, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows for each anchor and band of scores, with their ``rank``."""
    visitors = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("anchor"), "vec_id", "label", "vector", "lows", "highs"
    )
    none = F.lit(None).cast("array<bigint>")
    held = rows.select("shard", F.lit(False).alias("anchor"), "vec_id", "label", "vector", none.alias("lows"), none.alias("highs"), "length")
    dealt = held.unionByName(visitors.withColumn("length", F.lit(0.0))).repartition(shards, "shard")
    found = dealt.sortWithinPartitions("shard", "anchor", F.desc("length")).drop("length").mapInArrow(_searched(same_label, k), FOUND_DDL)
    order = Window.partitionBy("anchor_id", "high").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, scale: int = 256, least_percent: int = 80
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks anchors among its ids. A
    score is the inner product of two vectors with components ``floor(scale * x)``; ties go to the smaller
    id. An anchor's positives are the first other rows of its label, and the negatives of each are the
    first rows of other labels that score from ``least_percent`` percent of the positive to as much as it.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. Of rows with
    the same id one counts. Where vectors differ in length, what is missing counts as 0. Other columns
    are not read; an empty table gives an empty result.
    """
    rows = stored(whole_vectors(vectors, scale), "hard_negatives/vectors")
    count = rows.count()
    shards = max(math.ceil(count / MOST_ROWS), min(SPREAD, math.ceil(count / FEW_ROWS)), 1)
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = rows.withColumn("length", F.sqrt(squared)).repartitionByRange(shards, F.desc("length"), F.xxhash64("vec_id"))
    rows = stored(by_length.withColumn("shard", F.spark_partition_id()), "hard_negatives/shards")

    anchors = rows.where(is_anchor)
    any_score = anchors.withColumns({"lows": F.array(F.lit(LOWEST)), "highs": F.array(F.lit(HIGHEST))})
    near = stored(_search(any_score, rows, shards, True, positives).drop("high", "rank"), "hard_negatives/positives")
    bands = near.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_set("score")).alias("highs"))
    lowest = F.transform("highs", lambda s: F.ceil(s * least_percent / 100))
    found = _search(anchors.join(bands.withColumn("lows", lowest), "vec_id"), rows, shards, False, negatives)
    return near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).join(
        found.select("anchor_id", F.col("high").alias("positive_score"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), "rank"),
        ["anchor_id", "positive_score"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
