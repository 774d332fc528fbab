"""The prefix trie of all conversations: which ones start alike, how far, and what sharing that would save.

A node is a distinct sequence of first turns. Conversations become sequences of turn ids, each distinct
one counted once, and are dealt to shards by ranges of these sequences. A shard is handled in slices:
padded matrices of turn ids, sorted by ``numpy.lexsort``. Where a row differs from the one before it in a
column, or in an earlier one, a node starts, and ``reduceat`` adds up what lies below each node, for all
depths at once.

Nodes that reach the first or last row of a slice may go on in the slices next to it. They are left open:
the slice passes on its first and its last sequence, with what has been added up along them. These rows
are dealt to fewer shards and handled in the same way, until one slice holds all that is left.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import frugal, stored
from quarry.llm.wordhash import mix

# Size of a slice, in turns with padding, and the fewest rows of one, so that each round leaves fewer.
CELLS = 1 << 18
FEWEST_ROWS = 16
TURNS_PER_TASK = 1 << 20

NOBODY = (1 << 63) - 1
SUMS = ("members", "leaves", "saved", "kids")
# By depth, from the root: what has been added up for closed nodes below, the smallest member, the members that end here.
CARRIED = (*SUMS, "lows", "ends")
PATH_DDL = "ids array<bigint>, sizes array<bigint>, " + ", ".join(f"{c} array<bigint>" for c in (*SUMS, "lows")) + ", ends array<string>"
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
KEYS = ("key", "key2", "parent_key", "parent_key2")
NODE_DDL = ", ".join(f"{c} bigint" for c in (*NODE_COLUMNS, *KEYS)) + ", ends_sha256 string"
OUT = pa.schema(
    [(c, pa.int64()) for c in (*NODE_COLUMNS, *KEYS)] + [("ends_sha256", pa.string())]
    + [(c, pa.list_(pa.int64())) for c in ("ids", "sizes", *SUMS, "lows")] + [("ends", pa.list_(pa.string()))]
)


def _padded(column: pa.ChunkedArray, width: int, fill: int = 0) -> np.ndarray:
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    out = np.full((len(column), width), fill, np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _after(values: np.ndarray) -> np.ndarray:
    """Sum of each row from every column to the end."""
    return np.cumsum(values[:, ::-1], axis=1)[:, ::-1]


class _Slice:
    """The nodes of some sequences; arrays over nodes go by depth, then by row."""

    def __init__(self, paths: pa.Table):
        lengths = pc.list_value_length(paths["sizes"]).to_numpy()
        width = int(lengths.max(initial=0))
        pairs = _padded(paths["ids"], 2 * width).reshape(-1, 2)
        there = (np.arange(width) < lengths[:, None]).ravel()
        by_id = np.lexsort((pairs[:, 1], pairs[:, 0], there))
        ranks = np.zeros(len(pairs), np.int64)
        ranks[by_id[1:]] = np.cumsum((pairs[by_id[1:]] != pairs[by_id[:-1]]).any(axis=1) | (there[by_id[1:]] != there[by_id[:-1]]))
        turns = np.where(there, ranks + 1, 0).reshape(len(lengths), width)

        order = np.lexsort(turns.T[::-1]) if width else np.arange(len(turns))
        self.paths, self.lengths, turns, self.rows = paths.take(pa.array(order)), lengths[order], turns[order], len(order)
        self.sizes = _padded(self.paths["sizes"], width)
        self.carried = {c: _padded(self.paths[c], width + 1, NOBODY if c == "lows" else 0) for c in (*SUMS, "lows")}

        differs = np.ones(turns.shape, bool)
        differs[1:] = turns[1:] != turns[:-1]
        starts = np.zeros((self.rows, width + 1), bool)
        starts[0, 0] = True
        starts[:, 1:] = np.logical_or.accumulate(differs, axis=1) & (turns > 0)
        self.at = np.flatnonzero(starts.T.ravel())
        self.depth, self.row = self.at // self.rows, self.at % self.rows
        self.parent = self.node(self.row[1:], self.depth[1:] - 1)

        self.keys = np.zeros((2, len(self.at)), np.int64)
        hashed, pairs = np.ones((2, self.rows), np.uint64), pairs.reshape(len(lengths), width, 2)[order].view(np.uint64)
        edges = np.searchsorted(self.depth, np.arange(width + 2))
        for d in range(width + 1):
            if d:
                hashed = mix(mix(hashed + pairs[:, d - 1].T) ^ pairs[:, d - 1, ::-1].T)
            self.keys[:, edges[d] : edges[d + 1]] = hashed[:, self.row[edges[d] : edges[d + 1]]].view(np.int64)

    def node(self, row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The nodes that these rows belong to at these depths."""
        return np.searchsorted(self.at, depth * self.rows + row, "right") - 1

    def total(self, values: np.ndarray, add=np.add) -> np.ndarray:
        """``values``, by row and depth, added up over the rows of each node at its depth."""
        return add.reduceat(values.T.ravel(), self.at)

    def spines(self) -> list[np.ndarray]:
        """The nodes of the first and of the last row, from the root; one of them if there is one row."""
        return [self.node(np.full(n + 1, r), np.arange(n + 1)) for r, n in {0: self.lengths[0], self.rows - 1: self.lengths[-1]}.items()]


def _handled(paths: pa.Table, known: bool, last: bool) -> pa.RecordBatch:
    """The closed nodes of a slice, then the sequences that it passes on; with ``last``, all nodes are closed.

    ``known`` says that nodes closed earlier may look for the ones here as their parents.
    """
    part = _Slice(paths)
    spines = [] if last else part.spines()
    closed = np.ones(len(part.at), bool)
    for spine in spines:
        closed[spine] = False

    members, lows = part.total(_after(part.carried["members"])), part.total(np.minimum.accumulate(part.carried["lows"][:, ::-1], axis=1)[:, ::-1], np.minimum)
    kids = part.total(part.carried["kids"]) + np.bincount(part.parent, minlength=len(part.at))
    size = np.where(part.depth > 0, part.sizes[part.row, part.depth - 1] if part.sizes.size else 0, 0)
    leaves, saved = part.carried["leaves"].copy(), part.carried["saved"].copy()
    leaves[part.row, part.depth] += closed & (kids == 0)
    saved[part.row, part.depth] += np.where(closed, (members - 1) * size, 0)
    totals = {"members": members, "leaves": part.total(_after(leaves)), "saved": part.total(_after(saved)), "kids": kids}

    digests = pc.list_flatten(part.paths["ends"]).to_pylist()
    where = np.full((part.rows, part.carried["lows"].shape[1]), -1)
    where[np.arange(where.shape[1]) <= part.lengths[:, None]] = [k if x else -1 for k, x in enumerate(digests)]
    ends = [digests[k] if k >= 0 else None for k in part.total(where, np.maximum).tolist()]

    empty = hashlib.sha256(b"").hexdigest()
    nodes = np.flatnonzero(closed)
    parent = np.concatenate(([-1], part.parent))[nodes]
    has_parent, open_parent = parent >= 0, (parent >= 0) & ~closed[parent]
    columns = [
        pa.array(lows[nodes]), pa.array(part.depth[nodes]), pa.array(lows[parent], mask=~has_parent | open_parent), pa.array(members[nodes]),
        pa.array(kids[nodes]), pa.array(totals["leaves"][nodes]), pa.array(totals["saved"][nodes]),
        *(pa.array(k[nodes], mask=np.full(len(nodes), not known)) for k in part.keys), *(pa.array(k[parent], mask=~open_parent) for k in part.keys),
        pa.array([ends[k] or empty for k in nodes.tolist()], pa.string()),
    ]
    rows = pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(nodes), f.type) for f in list(OUT)[len(columns) :])], schema=OUT)

    passed, done = [], 0
    for k, spine in enumerate(spines):
        # Nodes that both rows share are told of by the first; below them, both have a child that is open.
        new = np.arange(len(spine)) >= done
        row = {c: np.where(new, totals[c][spine], 0) for c in SUMS}
        for c in SUMS:
            below = np.ones(len(spine) - 1, np.int64) if c == "kids" else totals[c][spine[1:]]
            row[c][:-1] -= np.where(new[:-1], below, 0)
        if k == 0 and len(spines) == 2:
            done = int(np.cumprod(spine[: len(spines[1])] == spines[1][: len(spine)]).sum())
            if done < len(spines[1]):
                for c in SUMS:
                    row[c][done - 1] -= 1 if c == "kids" else totals[c][spines[1][done]]
        source = {c: part.paths[c][-k].as_py() for c in ("ids", "sizes")}
        passed.append(source | row | {"lows": lows[spine], "ends": [ends[n] if x else None for n, x in zip(spine, new, strict=True)]})
    return rows, pa.RecordBatch.from_pylist(passed, OUT)


def _slices(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.Table]:
    """Neighbouring rows whose padded matrix has a bounded size; all of them if ``whole``."""
    waiting, rows, width = [], 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        longest = pc.max(pc.list_value_length(batch.column("sizes"))).as_py() + 1
        step = max(FEWEST_ROWS, CELLS // longest)
        for first in range(0, batch.num_rows, step):
            waiting.append(batch.slice(first, step))
            rows, width = rows + waiting[-1].num_rows, max(width, longest)
            if not whole and rows >= FEWEST_ROWS and rows * width >= CELLS:
                yield pa.Table.from_batches(waiting)
                waiting, rows, width = [], 0, 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def _round(known: bool, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in _slices(batches, last):
            yield from _handled(paths, known, last)

    return frugal(run)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and digest the ids of each path; rows go by path, then by id, and are not held."""
    path, first, n, digest, out = None, None, 0, None, []
    for batch in batches:
        for now, conversation in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if now != path:
                if n:
                    out.append((first, n, digest.hexdigest()))
                path, first, n, digest = now, conversation, 0, hashlib.sha256()
            digest.update(f",{conversation}".encode() if n else str(conversation).encode())
            n += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out, strict=True)) or [()] * 3, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["conv_id", "n", "digest"])
        out = []
    if n:
        yield pa.RecordBatch.from_pydict({"conv_id": [first], "n": [n], "digest": [digest.hexdigest()]})


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns once, as the rows that a round takes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    halves = [F.conv(F.substring(digest, k, 15), 16, 10).cast("bigint").alias(f"half{k}") for k in (1, 16)]
    said = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), *halves, F.octet_length(text).cast("bigint").alias("size")).alias("said"))
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    if conversations is not None:
        whole = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "full")
    whole = stored(whole.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.coalesce(F.flatten(F.transform("said", lambda x: F.array(x["half1"], x["half16"]))), F.array().cast("array<bigint>")).alias("ids"),
        F.coalesce("said.size", F.array().cast("array<bigint>")).alias("sizes"),
    ), "prefix_trie/conversations")
    ends = whole.select(F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("path"), "conv_id")
    ends = ends.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(frugal(_digested), "conv_id bigint, n bigint, digest string")
    depth, zero = F.size("sizes"), F.lit(0).cast("bigint")

    def at_end(value, other):
        return F.concat(F.array_repeat(other, depth), F.array(value))

    return whole.join(ends, "conv_id").select(
        "ids", "sizes", at_end(F.col("n"), zero).alias("members"), *(at_end(zero, zero).alias(c) for c in SUMS[1:]),
        at_end(F.col("conv_id"), F.lit(NOBODY)).alias("lows"), at_end(F.col("digest"), F.lit(None).cast("string")).alias("ends"),
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text), the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns,
    ``parent_conv_id`` the ``conv_id`` of the sequence without its last turn (null at depth 0), ``n_convs``
    the conversations that start so, ``n_children`` the sequences that have one turn more, ``n_leaves``
    those at or below it that none continues. ``saved_tokens`` adds up, at and below it, the bytes of each
    last text times the conversations that need not repeat it. ``ends_sha256`` is the digest of the ids,
    in order and with commas, of the conversations that end here.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn`` (null first), equal ones
    by role, then by a hash of the text; repeated rows stay. A null role or text is an empty one; rows
    without ``conv_id`` are left out. ``conversations`` may list ids that have no turns. Other columns are
    not read. Without any conversation the result is empty.
    """
    waiting, rounds, nodes = stored(_paths(turns, conversations), "prefix_trie/paths"), 0, None
    last = False
    while not last:
        rows, longest, size = waiting.agg(F.count(F.lit(1)), F.max(F.size("sizes")), F.sum(F.size("sizes") + 1)).first()
        last = rows <= FEWEST_ROWS or rows * (longest + 1) <= CELLS
        tasks = 1 if last else math.ceil(size / TURNS_PER_TASK)
        dealt = waiting.repartition(1) if tasks == 1 else waiting.repartitionByRange(tasks, "ids")
        found = stored(dealt.sortWithinPartitions("ids").mapInArrow(_round(rounds > 0, last), f"{NODE_DDL}, {PATH_DDL}"), "prefix_trie/round")
        closed = found.where("ids is null").select(*NODE_COLUMNS, *KEYS, "ends_sha256")
        nodes = closed if nodes is None else nodes.unionByName(closed)
        waiting, rounds = found.where("ids is not null").select(*waiting.columns), rounds + 1

    above = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("key2").alias("parent_key2"), F.col("conv_id").alias("above"))
    found = nodes.where("parent_key is not null").join(above, ["parent_key", "parent_key2"]).withColumn("parent_conv_id", F.col("above"))
    columns = [*NODE_COLUMNS, "ends_sha256"]
    return nodes.where("parent_key is null").select(*columns).unionByName(found.select(*columns))
