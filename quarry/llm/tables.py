"""Intermediate tables of the text operators, and helpers for Arrow batches sorted by a key."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.folders import note_made, remove_made
from quarry.workspace import workspace

BATCH_BYTES = 8 << 20

# Tables stored since each ``keep_last`` that is open, the innermost one last.
_stored: list[list[str]] = []

Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def new_folder(df: DataFrame, job: str) -> str:
    """A folder of its own for one run of ``job``, where every executor can read and write."""
    return f"{workspace(df.sparkSession, job)}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that lost executors cost no earlier step."""
    folder = note_made(new_folder(df, job))
    df.write.parquet(folder)
    if _stored:
        _stored[-1].append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def keep_last(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are stored within, but for the last one, once that is written."""
    _stored.append([])
    try:
        yield
    finally:
        *passing, last = _stored.pop() or [None]
    for folder in passing:
        remove_made(spark, folder)
    if last and _stored:
        _stored[-1].append(last)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front of it for as long as a column of ``df`` is called that."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Rows with a number each that stays the same when they are read again, and the name of its column.

    The number is ``doc_id``, if no two rows share one.
    """
    number = free_name(docs, "row_number")
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(number, F.col("doc_id").cast("bigint")), number
    return stored(docs.withColumn(number, F.monotonically_increasing_id()), "rows"), number


def _cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.nbytes <= BATCH_BYTES or batch.num_rows < 2:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from _cut(batch.slice(0, half))
        yield from _cut(batch.slice(half))


def frugal(run: Run) -> Run:
    """``run`` for ``mapInArrow``, in batches of bounded bytes, returning unused memory at its end.

    Spark uses its Python workers again for later jobs, and what Arrow and the C library hold back
    would add up there. A row larger than the bound is a batch of its own.
    """

    def frugally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(part for batch in batches for part in _cut(batch))
        finally:
            pa.default_memory_pool().release_unused()
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    return frugally


def group_edges(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours starts, with the end of the last one."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut; holds back one group at a time."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(group_edges(keys)[-2])
        if cut == 0 and rest and rest[-1].column(key)[-1].as_py() == keys[0]:
            rest.append(batch)
            continue
        if rest and rest[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        if cut:
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)
