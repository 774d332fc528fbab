"""Packing documents into training sequences of a fixed length by harmonic classes.

A piece of up to 1/k of a sequence, but over 1/(k+1), is in class k, and a sequence takes k pieces of
that class (Lee and Lee, 1985). Documents may be cut, so pieces are cut to exactly 1/k of a sequence
until a short rest is left; little more than that rest's distance to its class goes to padding.

Every task fills the sequences of each class on its own, from the documents that it encodes. What
does not fill a sequence, less than one for each class and task, is packed the same way by fewer
tasks, down to one, which puts the last pieces together by length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import frugal, stored
from quarry.llm.tokens import document_ids

CAPACITY = 4096
# Rests up to this length are not cut again.
SHORT = 256
IDS_PER_TASK = 4_000_000

PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECE_DDL = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"


def piece_lengths(total: int, capacity: int = CAPACITY) -> list[int]:
    """How a document of ``total`` ids is cut."""
    lengths = [capacity] * (total // capacity)
    rest = total % capacity
    while rest:
        k = capacity // rest
        size = rest if rest <= SHORT or capacity // k == rest else capacity // (k + 1)
        lengths.append(size)
        rest -= size
    return lengths


class _Sequences:
    """Sequences of one task; a piece is a list in the order of ``PIECE``."""

    def __init__(self, round_number: int, capacity: int):
        self.next_id = (round_number << 56) + (TaskContext.get().partitionId() << 28)
        self.capacity, self.waiting = capacity, {}

    def close(self, pieces: list[list]) -> list[list]:
        """Give the pieces their places in a new sequence."""
        offset = 0
        for piece in pieces:
            piece[5:] = self.next_id, offset
            offset += piece[2]
        self.next_id += 1
        return pieces

    def add(self, piece: list) -> list[list]:
        """The pieces of the sequence that this one fills, or none."""
        k = self.capacity // piece[2]
        same = self.waiting.setdefault(k, [])
        same.append(piece)
        return self.close(self.waiting.pop(k)) if len(same) == k else []

    def close_rest(self) -> list[list]:
        """Put what waits into as few sequences as fit it, longest pieces first."""
        bins: list[tuple[int, list]] = []
        for piece in sorted((x for same in self.waiting.values() for x in same), key=lambda x: -x[2]):
            for k, (room, pieces) in enumerate(bins):
                if room >= piece[2]:
                    bins[k] = room - piece[2], [*pieces, piece]
                    break
            else:
                bins.append((self.capacity - piece[2], [piece]))
        return [x for _, pieces in bins for x in self.close(pieces)]


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(PIECE)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE, strict=True)], schema=PIECE)


def pack_documents(docs: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of ``docs`` (``doc_id``, ``text``) with its place in a sequence.

    A document is the ids of its text under the tokenizer with the JSON text ``definition``, then
    ``end_id``; a null or empty text is that one id. Columns: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``doc_tokens``, ``ids`` (little-endian, 32 bits each),
    ``sequence_id``, ``offset``. Repeated rows are packed each; other columns are not read; an empty
    table gives an empty result.
    """

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(0, capacity)
        for batch in batches:
            out = []
            for doc, ids in zip(batch.column(0).to_pylist(), document_ids(batch.column(1), definition, end_id), strict=True):
                start = 0
                for length in piece_lengths(len(ids), capacity):
                    piece = [doc, start, length, len(ids), ids[start : start + length].astype("<u4").tobytes(), None, None]
                    out += sequences.add(piece)
                    start += length
            yield _batch(out)
        yield _batch([x for same in sequences.waiting.values() for x in same])

    def again(round_number: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sequences = _Sequences(round_number, capacity)
            for batch in batches:
                yield _batch([x for piece in zip(*(c.to_pylist() for c in batch.columns), strict=True) for x in sequences.add(list(piece))])
            yield _batch(sequences.close_rest() if last else [x for same in sequences.waiting.values() for x in same])

        return run

    packed = stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(frugal(from_texts), PIECE_DDL), "packing")
    done, round_number, last = packed.where("sequence_id is not null"), 0, False
    while not last:
        rest = packed.where("sequence_id is null")
        tasks = math.ceil((rest.agg(F.sum("length")).first()[0] or 0) / IDS_PER_TASK)
        round_number, last = round_number + 1, tasks <= 1
        packed = stored(rest.repartition(max(tasks, 1)).mapInArrow(frugal(again(round_number, last)), PIECE_DDL), "packing")
        done = done.unionByName(packed.where("sequence_id is not null"))
    return done
