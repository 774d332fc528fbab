"""Token ids of documents in shards, with constant-time access by document key.

A shard is one row of a table: the ids of some neighbouring documents end to end, 32 bits each, and an
index. The index is a minimal perfect hash function (Belazzougui et al., 2009): keys fall into small
buckets, and each bucket stores the seed that sends its keys to slots nobody else uses, so n keys
need n slots. A slot has the place of its document and a fingerprint of its key, by which keys that
are not in the shard are turned away. Documents are stored in the order of their keys, and every shard
states its first and last one, so a key leads to its shard without a search through the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import frugal
from quarry.llm.tokens import document_ids
from quarry.llm.wordhash import mix

# Small enough that the JVM does not treat a shard as a huge object.
IDS_PER_SHARD = 1 << 16
KEYS_PER_BUCKET = 3
TRIES = 64

SHARD = pa.schema([
    ("shard", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64()), ("keys", pa.list_(pa.int64())), ("copies", pa.list_(pa.int32())), ("before", pa.int64()),
    ("n_ids", pa.int64()), ("seeds", pa.binary()), ("places", pa.binary()), ("fingerprints", pa.binary()), ("payload", pa.binary()),
])
SHARD_DDL = (
    "shard bigint, first_key bigint, last_key bigint, keys array<bigint>, copies array<int>, before bigint, n_ids bigint, "
    "seeds binary, places binary, fingerprints binary, payload binary"
)


def hashed_keys(keys: list[int | None], copies: list[int]) -> np.ndarray:
    """Distinct 64-bit hashes; ``copies`` tells apart rows with the same key."""
    known = np.array([0 if k is None else k for k in keys], np.int64).view(np.uint64)
    missing = np.array([k is None for k in keys], np.uint64)
    return mix(known ^ mix(np.array(copies, np.uint64) * np.uint64(2) + missing))


def _slots(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


def build_seeds(hashes: np.ndarray) -> np.ndarray:
    """The seed of each bucket; a negative one names the slot of a bucket's only key."""
    n = len(hashes)
    buckets = (hashes % np.uint64(-(-n // KEYS_PER_BUCKET))).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets, minlength=-(-n // KEYS_PER_BUCKET))
    begins = np.cumsum(sizes) - sizes
    seeds, free = np.zeros(len(sizes), np.int32), np.ones(n, bool)
    # Large buckets first, while there is room; single keys take the slots that are left.
    for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
        own = hashes[order[begins[bucket] : begins[bucket] + sizes[bucket]]]
        first = 1
        while not seeds[bucket]:
            tried = np.arange(first, first + TRIES)
            slots = np.sort(_slots(own[:, None], tried[None, :], n), axis=0)
            good = np.flatnonzero(free[slots].all(axis=0) & (slots[1:] != slots[:-1]).all(axis=0))
            if len(good):
                seeds[bucket] = tried[good[0]]
                free[slots[:, good[0]]] = False
            first += TRIES
    single = np.flatnonzero(sizes == 1)
    seeds[single] = -1 - np.flatnonzero(free)
    return seeds


def find_slots(hashes: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; keys that were not indexed get a slot of some other key."""
    seed = seeds[(hashes % np.uint64(len(seeds))).astype(np.int64)]
    return np.where(seed < 0, -1 - seed, _slots(hashes, np.maximum(seed, 0), n))


def _shard(number: int, before: int, keys: list[int | None], documents: list[np.ndarray]) -> dict:
    """A row; the upper half of ``number`` is the task, ``before`` the ids in that task's earlier shards."""
    seen: dict[int | None, int] = {}
    copies = []
    for key in keys:
        copies.append(seen.get(key, 0))
        seen[key] = copies[-1] + 1
    hashes = hashed_keys(keys, copies)
    seeds = build_seeds(hashes)
    slots = find_slots(hashes, seeds, len(keys))
    ends = np.cumsum([len(x) for x in documents])
    places, fingerprints = np.empty((len(keys), 2), "<u4"), np.empty(len(keys), "<u4")
    places[slots, 0], places[slots, 1] = ends - [len(x) for x in documents], ends
    fingerprints[slots] = hashes >> np.uint64(32)
    return {
        "shard": number, "first_key": min((k for k in keys if k is not None), default=None), "last_key": keys[-1], "keys": keys, "copies": copies, "before": before, "n_ids": int(ends[-1]), "seeds": seeds.astype("<i4").tobytes(),
        "places": places.tobytes(), "fingerprints": fingerprints.tobytes(), "payload": np.concatenate(documents).astype("<u4").tobytes(),
    }


def write_token_store(docs: DataFrame, definition: str, end_id: int, folder: str) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to ``folder`` in the order of ``doc_id``, null first.

    ``definition`` is the JSON text of a tokenizer; ``end_id`` follows every document, and is all of a
    null or empty one. Rows with the same id are stored each. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        before, keys, documents, size = 0, [], [], 0
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), document_ids(batch.column(1), definition, end_id), strict=True):
                if documents and size + len(ids) > IDS_PER_SHARD:
                    yield pa.RecordBatch.from_pylist([_shard(number, before, keys, documents)], SHARD)
                    number, before, keys, documents, size = number + 1, before + size, [], [], 0
                keys.append(key)
                documents.append(ids)
                size += len(ids)
        if documents:
            yield pa.RecordBatch.from_pylist([_shard(number, before, keys, documents)], SHARD)

    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(frugal(run), SHARD_DDL).write.parquet(folder)


def find_document(shard: dict, key: int | None, copy: int = 0) -> tuple[int, np.ndarray] | None:
    """``(start, ids)`` of a document in a shard, or None if it is not there."""
    fingerprints = np.frombuffer(shard["fingerprints"], "<u4")
    hashes = hashed_keys([key], [copy])
    slot = int(find_slots(hashes, np.frombuffer(shard["seeds"], "<i4"), len(fingerprints))[0])
    if fingerprints[slot] != hashes[0] >> np.uint64(32):
        return None
    start, end = np.frombuffer(shard["places"], "<u4")[2 * slot : 2 * slot + 2].tolist()
    return start, np.frombuffer(shard["payload"], "<u4", end - start, 4 * start)


def read_document(spark: SparkSession, folder: str, key: int) -> np.ndarray | None:
    """The ids of the document with this key, or None if it is not stored; of several, the first.

    The range that each shard states lets Spark skip the files and row groups without the key.
    """
    shards = spark.read.schema(SHARD_DDL).parquet(folder).where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    for shard in shards.orderBy("shard").limit(1).collect():
        found = find_document(shard.asDict(), key)
        return found and found[1]
    return None


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every stored document; ``start`` counts the ids of all documents before it.

    Documents are looked up by key. ``ids`` is binary, little-endian, 32 bits each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                keys, copies = batch.column("keys")[k].as_py(), batch.column("copies")[k].as_py()
                seeds, places, fingerprints = (
                    np.frombuffer(batch.column(c)[k].as_buffer(), kind) for c, kind in (("seeds", "<i4"), ("places", "<u4"), ("fingerprints", "<u4"))
                )
                payload, hashes = batch.column("payload")[k].as_buffer(), hashed_keys(keys, copies)
                slots = find_slots(hashes, seeds, len(fingerprints))
                if (fingerprints[slots] != hashes >> np.uint64(32)).any():
                    raise ValueError(f"shard {batch.column('shard')[k]} of {folder} is damaged")
                spans = places.reshape(-1, 2)[slots].astype(np.int64)
                ids = [payload.slice(4 * a, 4 * (b - a)).to_pybytes() for a, b in spans.tolist()]
                starts = pa.array(spans[:, 0] + batch.column("before")[k].as_py() + batch.column("earlier")[k].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), starts, pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    shards = spark.read.schema(SHARD_DDL).parquet(folder).withColumn("task", F.shiftright("shard", 32))
    # One small row for each task that wrote, so it can be sent to all.
    totals = shards.groupBy("task").agg(F.sum("n_ids").alias("n_ids"))
    earlier = F.coalesce(F.sum("n_ids").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return shards.join(F.broadcast(totals.select("task", earlier.alias("earlier"))), "task").mapInArrow(
        frugal(run), "doc_id bigint, start bigint, ids binary"
    )
