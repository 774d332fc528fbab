"""Sets of word shingles, and the exact links among those that an index has brought together.

An index deals sets to groups, so that linked ones share a group. Groups can be as large as a family
of near copies, so all pairs of a group are compared only where it takes that to tell its parts:

1. Every member is compared with the smallest member of its group. In a family of near copies this
   links nearly all, at a cost that grows with the size of the group.
2. Groups with the same smallest member become one. An index puts similar sets in dozens of groups
   that hold nearly the same members, which would otherwise be compared again in each.
3. What is left are groups whose members fell into more than one component. Those outside the largest
   component are compared with all other components, in blocks of bounded size.

All comparisons start with bitmaps. Bits in which two of them differ are a lower bound of the shingles
in which the sets differ, so this loses no link. Only sets that pass are built again from their texts
and compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import frugal, numbered, stored
from quarry.llm.wordhash import LOWER_CASE, mix, slices, span_hashes, text_bytes, word_spans

# Shingles that a task holds of one block, about.
BLOCK = 1 << 18
# Sets that one task compares with the smallest of their group, about.
PAIRS_PER_TASK = 4096

SET_COLUMNS = ["n_shingles", "sum", "xor"]
PAIR_DDL = "node bigint, parent bigint"


@dataclass(frozen=True)
class Join:
    """Link sets when ``bottom * intersection >= top * union``; shingles have ``words`` words."""

    words: int = 5
    top: int = 80
    bottom: int = 100

    def difference(self, total: int) -> int:
        """The most shingles in which linked sets with ``total`` shingles together can differ."""
        return total * (self.bottom - self.top) // (self.bottom + self.top)

    def largest_partner(self, size: int) -> int:
        return size * self.bottom // self.top


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles, in lower case for A-Z."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets):
        part = LOWER_CASE[data[offsets[first] : offsets[last]]]
        starts, ends, edges = word_spans(part, offsets[first : last + 1] - offsets[first])
        hashes = span_hashes(part, starts, ends)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k in range(words):
            rolled = mix(rolled + hashes[k : k + len(rolled)] + np.uint64(k))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            else:
                short = np.zeros(min(b - a, 1), np.uint64)
                for k in range(a, b):
                    short = mix(short + hashes[k] + np.uint64(k - a + 64 * (b - a)))
                yield short


def parity(shingles: np.ndarray) -> np.ndarray:
    """Bitmap with the parity of the shingles in each cell, one to two cells for each of them."""
    cells = 64 << max(0, math.ceil(math.log2(max(len(shingles), 1) / 64)))
    odd = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def fingerprint(shingles: np.ndarray) -> tuple[int, int, int]:
    """The values of ``SET_COLUMNS``, equal for equal sets."""
    spread = mix(shingles)
    return len(shingles), int(spread.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(spread).view(np.int64))


def rows_with_texts(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``row, doc, text`` of ``docs`` (``doc_id``, ``text``); ``row`` is unique and the same whenever it is read."""
    if row is None:
        docs, row = numbered(docs.select("doc_id", "text"))
    return docs.select(F.col(row).alias("row"), F.col("doc_id").cast("bigint").alias("doc"), "text")


def distinct_sets(sets: DataFrame) -> DataFrame:
    """``node, doc`` and ``SET_COLUMNS``: one row for all rows with equal sets, under the smallest ``row``."""
    return sets.where("n_shingles > 0").groupBy(*SET_COLUMNS).agg(F.min("row").alias("node"), F.min("doc").alias("doc"))


def groups_of(keys: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``group, node`` for each index key in ``keys`` (``key, row``) that several distinct sets share."""
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    known = sets.select("row", *SET_COLUMNS).join(nodes.drop("doc"), SET_COLUMNS).select("row", "node")
    return keys.join(shared, "key").join(known, "row").select(F.col("key").alias("group"), "node").distinct()


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps of a narrower width, one in each row."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, width), axis=1)


class _Block:
    """Some sets of a group, to be compared with one set at a time."""

    def __init__(self, join: Join):
        self.join, self.members, self.by_width, self.stacked, self.met = join, [], {}, {}, set()

    def add(self, node: int, part: int, size: int, bitmap: np.ndarray, shingles: np.ndarray | None) -> None:
        self.by_width.setdefault(len(bitmap), []).append((len(self.members), size, bitmap))
        self.members.append((node, part, size, shingles))

    def _close(self, size: int, bitmap: np.ndarray) -> Iterator[int]:
        """Members that sizes and bitmaps leave as possible partners."""
        for width, rows in self.by_width.items():
            common = min(width, len(bitmap))
            if (width, common) not in self.stacked:
                which, sizes, bits = zip(*rows, strict=True)
                self.stacked[width, common] = np.array(which), np.array(sizes), _fold(np.stack(bits), common)
            which, sizes, bits = self.stacked[width, common]
            most = (sizes + size) * (self.join.bottom - self.join.top) // (self.join.bottom + self.join.top)
            differ = np.bitwise_count(bits ^ _fold(bitmap[None], common)).sum(axis=1, dtype=np.int64)
            yield from which[(differ <= most) & (np.abs(sizes - size) <= most)].tolist()

    def partners(self, part: int, size: int, bitmap: np.ndarray, shingles: np.ndarray | None) -> Iterator[int]:
        """Members of other parts that a set links with, or may link with if its shingles are not given.

        A member is named once for each part that it links with.
        """
        for k in self._close(size, bitmap):
            node, its_part, other, held = self.members[k]
            if part == its_part or (part, node) in self.met:
                continue
            if shingles is not None:
                both = len(np.intersect1d(held, shingles, assume_unique=True))
                if self.join.bottom * both < self.join.top * (size + other - both):
                    continue
            self.met.add((part, node))
            yield node


def _members(batch: pa.RecordBatch, join: Join) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    """``(size, bitmap, shingles)`` of each row, from its text or from its stored bitmap."""
    if "text" in batch.schema.names:
        yield from ((len(x), parity(x), x) for x in shingle_sets(batch.column("text"), join.words))
    else:
        bitmaps = (np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("bitmap"))
        yield from ((size, bits, None) for size, bits in zip(batch.column("n_shingles").to_pylist(), bitmaps, strict=True))


def _compared(join: Join):
    """Compare the held rows of each ``task``, which come first, with its other rows; gives ``(node, parent)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block = None, _Block(join)
        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in ("task", "held", "node", "part"))
            for now, held, node, part, found in zip(*columns, _members(batch, join), strict=True):
                if now != task:
                    task, block = now, _Block(join)
                if held:
                    block.add(node, part, *found)
                else:
                    out += [(node, other) for other in block.partners(part, *found)]
            pairs = np.array(out, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["node", "parent"])

    return frugal(run)


def _meet(rows: DataFrame, contents: DataFrame, join: Join, job: str) -> DataFrame:
    """Linked pairs among ``rows`` (``group, i, j, held, node, part``), compared within each group, i and j."""
    rows = rows.withColumn("task", F.xxhash64("group", "i", "j")).select("task", "held", "node", "part").join(contents, "node")
    dealt = rows.repartition("task").sortWithinPartitions("task", F.desc("held"))
    return stored(dealt.mapInArrow(_compared(join), PAIR_DDL), job)


def _with_smallest(groups: DataFrame) -> DataFrame:
    """Pairs (``node, first``) of a node and the smallest node of one of its groups."""
    smallest = groups.groupBy("group").agg(F.min("node").alias("first"))
    return groups.join(smallest, "group").where("node != first").select("node", "first").distinct()


def _with_given(pairs: DataFrame, contents: DataFrame, join: Join, job: str) -> DataFrame:
    """Those of the given pairs (``node, first``) that are linked; a node that many are paired with is held by many tasks."""
    blocks = stored(pairs.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_TASK).alias("blocks")), f"{job}/firsts")
    zero = F.lit(0).cast("bigint")
    others = pairs.join(blocks, "first").select(
        F.col("first").alias("group"), F.pmod(F.xxhash64("node"), F.col("blocks")).alias("i"), zero.alias("j"),
        F.lit(False).alias("held"), "node", F.col("node").alias("part"),
    )
    firsts = blocks.select(
        F.col("first").alias("group"), F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("i"), zero.alias("j"),
        F.lit(True).alias("held"), F.col("first").alias("node"), F.col("first").alias("part"),
    )
    return _meet(others.unionByName(firsts), contents, join, job)


def _across_parts(groups: DataFrame, contents: DataFrame, join: Join, job: str) -> DataFrame:
    """Linked pairs of nodes in different parts of a group; ``groups`` has ``group, node, part, n_shingles``."""
    parts = groups.groupBy("group", "part").agg(F.sum("n_shingles").alias("size"))
    totals = parts.groupBy("group").agg(
        F.max_by("part", F.struct("size", "part")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1")
    totals = stored(totals.select(
        "group", "largest", F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("few"), F.ceil(F.col("all") / BLOCK).alias("many")
    ), f"{job}/groups")
    rows = groups.join(totals, "group")
    every, zero = ["group", "i", "j", "held", "node", "part"], F.lit(0).cast("bigint")
    held = rows.where("part != largest").select(
        "*", F.pmod(F.xxhash64("node"), F.col("few")).alias("i"), F.explode(F.sequence(zero, F.col("many") - 1)).alias("j"), F.lit(True).alias("held")
    )
    others = rows.select(
        "*", F.pmod(F.xxhash64("node"), F.col("many")).alias("j"), F.explode(F.sequence(zero, F.col("few") - 1)).alias("i"), F.lit(False).alias("held")
    )
    return _meet(held.select(*every).unionByName(others.select(*every)), contents, join, job)


def _parted(groups: DataFrame, components: DataFrame) -> DataFrame:
    """``groups`` with ``part``, the component of each node, where a group has several."""
    rows = groups.join(components, "node", "left").select("group", "node", F.coalesce("parent", "node").alias("part"))
    split = rows.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high")
    return rows.join(split.select("group"), "group")


def linked_components(groups: DataFrame, sets: DataFrame, docs: DataFrame, join: Join, job: str) -> DataFrame:
    """``(node, parent)`` for the components of linked nodes, without the smallest node of each.

    All pairs of nodes that share a group count as candidates. ``groups`` has ``group`` and ``node``,
    ``sets`` has ``row``, ``n_shingles`` and ``bitmap``, ``docs`` has ``row`` and ``text``; a node is a row.
    """
    pairs = stored(_with_smallest(stored(groups, f"{job}/candidates")), f"{job}/pairs")
    sizes = sets.select(F.col("row").alias("node"), "n_shingles")
    bitmaps = sets.select(F.col("row").alias("node"), "n_shingles", "bitmap")
    texts = docs.select(F.col("row").alias("node"), "text")

    close = _with_given(pairs, bitmaps, join, f"{job}/close")
    links = _with_given(close.withColumnRenamed("parent", "first"), texts, join, f"{job}/links")
    components = connected_components(links)

    # The smallest node of a group has met all others, so it only names the group from here on.
    open_groups = _parted(pairs.withColumnRenamed("first", "group"), components)
    # Of groups with the same members, one is enough.
    alike = open_groups.groupBy("group").agg(F.bit_xor(F.xxhash64("node")).alias("who"), F.count(F.lit(1)).alias("n"))
    once = stored(alike.groupBy("who", "n").agg(F.min("group").alias("group")).select("group"), f"{job}/open")
    if once.isEmpty():
        return components
    rest = stored(open_groups.join(once, "group").join(sizes, "node"), f"{job}/rest")
    close = _across_parts(rest, bitmaps, join, f"{job}/close")
    part = rest.select("node", "part").distinct()
    bridges = close.join(part, "node").join(part.select(F.col("node").alias("parent"), F.col("part").alias("other")), "parent")
    families = connected_components(bridges.select(F.col("part").alias("node"), F.col("other").alias("parent")))
    if families.isEmpty():
        return components
    families = families.unionByName(families.select(F.col("parent").alias("node"), "parent").distinct())
    grouped = part.join(families.select(F.col("node").alias("part"), F.col("parent").alias("group")), "part").join(sizes, "node")
    more = _across_parts(stored(grouped, f"{job}/families"), texts, join, f"{job}/links")
    return connected_components(links.unionByName(more))


def with_components(sets: DataFrame, nodes: DataFrame, components: DataFrame, job: str) -> DataFrame:
    """``row, doc, n_shingles, component_id`` for all rows; ``component_id`` is the smallest ``doc`` of linked rows."""
    named = nodes.join(components, "node", "left").withColumn("parent", F.coalesce("parent", "node"))
    # Written out, so that the join can split a component with a third of all nodes.
    lowest = stored(named.groupBy("parent").agg(F.min("doc").alias("component_id")), f"{job}/lowest")
    answer = named.join(lowest, "parent").select(*SET_COLUMNS, "component_id")
    return sets.select("row", "doc", *SET_COLUMNS).join(answer, SET_COLUMNS, "left").select(
        "row", "doc", "n_shingles", F.coalesce("component_id", "doc").alias("component_id")
    )
