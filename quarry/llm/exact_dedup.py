"""Exact de-duplication with an extendible-hash index on shared files.

The index holds every distinct text, without its white space, under a 64-bit key. A directory maps the
leading bits of a key to a bucket; it starts with one bucket, splits each overfull one and doubles when
a bucket's own depth reaches its own (Fagin et al., 1979). Each bucket is a folder of files.

Owner tasks each take a range of keys of one bucket, walk through the entries in key order, chain
those with the same key and compare their bytes. What they keep is written to the bucket's folder.

Equal texts cannot be split over buckets, so loads count each text once, and copies met in one
batch are merged before they travel: a text that fills a third of the table stays small.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import frugal, new_folder, numbered, stored

WHITE_SPACE = b" \t\n\v\f\r"
CAPACITY = 256 << 20
# Key ranges of a bucket, as a number of bits.
OWNER_BITS = 6

ENTRY = pa.schema([
    ("bucket", pa.int32()), ("key", pa.int64()), ("body", pa.binary()), ("text_sha256", pa.string()),
    ("n_points", pa.int64()), ("doc_id", pa.int64()), ("row", pa.int64()), ("copies", pa.int64()),
])
ENTRY_DDL = "bucket int, key bigint, body binary, text_sha256 string, n_points bigint, doc_id bigint, row bigint, copies bigint"


def _keyed(text: str | None) -> tuple[bytes, str, int]:
    """A text without white space, its digest, and the key that follows from it."""
    body = (text or "").encode().translate(None, WHITE_SPACE)
    digest = hashlib.sha256(body)
    return body, digest.hexdigest(), int.from_bytes(digest.digest()[:8], "big", signed=True)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(len(body), digest, key) for body, digest, key in map(_keyed, batch.column("text").to_pylist())]
        columns = zip(*rows, strict=True) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64()), strict=True))],
            names=["row", "doc_id", "n_bytes", "text_sha256", "key"],
        )


def build_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket number for each value of the leading key bits; ``loads`` are bytes by finest prefix."""
    finest = len(loads).bit_length() - 1
    before = np.concatenate(([0], np.cumsum(loads)))
    directory, depth, depths, overfull = np.zeros(1, np.int32), 0, [0], [(0, 0)]
    while overfull:
        bucket, prefix = overfull.pop()
        own = depths[bucket]
        width = 1 << (finest - own)
        if own == finest or before[(prefix + 1) * width] - before[prefix * width] <= capacity:
            continue
        if own == depth:
            directory, depth = np.repeat(directory, 2), depth + 1
        share = 1 << (depth - own - 1)
        directory[(2 * prefix + 1) * share : (2 * prefix + 2) * share] = len(depths)
        depths[bucket] = own + 1
        depths.append(own + 1)
        overfull += [(bucket, 2 * prefix), (len(depths) - 1, 2 * prefix + 1)]
    return directory


def _rank(entry: dict) -> tuple:
    """Smallest for the row that stays: longest text, then smallest id, then first row."""
    missing = entry["doc_id"] is None
    return -entry["n_points"], missing, 0 if missing else entry["doc_id"], entry["row"]


def _merged(chain: list[dict], entry: dict) -> None:
    """Add an entry to the chain of its key: to the one with the same bytes, or as a new link."""
    for k, other in enumerate(chain):
        if other["body"] == entry["body"]:
            copies = other["copies"] + entry["copies"]
            chain[k] = min(other, entry, key=_rank) | {"copies": copies}
            return
    chain.append(entry)


def _bucket_of(directory: np.ndarray, keys: np.ndarray) -> np.ndarray:
    depth = len(directory).bit_length() - 1
    return directory[(keys.view(np.uint64) >> np.uint64(64 - depth)).astype(np.int64)] if depth else np.zeros(len(keys), np.int32)


def _dealt(directory: np.ndarray):
    """Entries with their buckets; copies within a batch become one entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains: dict[int, list[dict]] = {}
            for row, doc, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text")), strict=True):
                body, digest, key = _keyed(text)
                _merged(chains.setdefault(key, []), {
                    "key": key, "body": body, "text_sha256": digest, "n_points": len(text or ""), "doc_id": doc, "row": row, "copies": 1,
                })
            buckets = _bucket_of(directory, np.array(list(chains), np.int64)).tolist()
            yield pa.RecordBatch.from_pylist([x | {"bucket": b} for b, chain in zip(buckets, chains.values(), strict=True) for x in chain], ENTRY)

    return frugal(run)


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the entries of each key and compare bytes; only one key's texts are held at a time."""
    key, chain = None, []
    for batch in batches:
        found = []
        columns = [batch.column(name) for name in ENTRY.names]
        for k, entry_key in enumerate(batch.column("key").to_pylist()):
            if entry_key != key:
                found += chain
                key, chain = entry_key, []
            _merged(chain, {name: column[k].as_py() for name, column in zip(ENTRY.names, columns, strict=True)})
        yield pa.RecordBatch.from_pylist(found, ENTRY)
    yield pa.RecordBatch.from_pylist(chain, ENTRY)


@dataclass(frozen=True)
class TextIndex:
    """The distinct texts of a table in ``folder``, one folder for each bucket, and the directory of buckets."""

    folder: str
    directory: np.ndarray

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ENTRY_DDL).parquet(self.folder)

    def find(self, spark: SparkSession, text: str | None) -> DataFrame:
        """``doc_id, copies`` for the rows that equal ``text``: the one that stays; no row if there is none."""
        body, _, key = _keyed(text)
        bucket = int(_bucket_of(self.directory, np.array([key], np.int64))[0])
        return self.rows(spark).where((F.col("bucket") == bucket) & (F.col("key") == key) & (F.col("body") == body)).select("doc_id", "copies")


def _build(texts: DataFrame, digests: DataFrame, capacity: int) -> TextIndex:
    sizes = digests.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    finest = max(1, math.ceil(math.log2(max(total / capacity, 1))) + 1)
    loads = np.zeros(1 << finest, np.int64)
    for prefix, n in sizes.groupBy(F.shiftrightunsigned("key", 64 - finest).alias("prefix")).agg(F.sum("n_bytes")).collect():
        loads[prefix] = n
    index = TextIndex(new_folder(texts, "exact_dedup/index"), build_directory(loads, capacity))
    key_range = F.shiftrightunsigned("key", 64 - finest - OWNER_BITS)
    owned = texts.mapInArrow(_dealt(index.directory), ENTRY_DDL).repartition("bucket", key_range).sortWithinPartitions("bucket", "key")
    owned.mapInArrow(frugal(_owned), ENTRY_DDL).write.partitionBy("bucket").parquet(index.folder, compression="zstd")
    return index


def _texts(docs: DataFrame, row: str | None) -> DataFrame:
    if row is None:
        docs, row = numbered(docs.select("doc_id", "text"))
    return docs.select(F.col(row).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")


def _digests(texts: DataFrame) -> DataFrame:
    return stored(
        texts.mapInArrow(frugal(_digested), "row bigint, doc_id bigint, n_bytes bigint, text_sha256 string, key bigint"), "exact_dedup/digests"
    )


def index_texts(docs: DataFrame, capacity: int = CAPACITY) -> TextIndex:
    """An index of the texts of ``docs`` (``doc_id``, ``text``), for looking up single ones."""
    texts = _texts(docs, None)
    return _build(texts, _digests(texts), capacity)


def exact_groups(docs: DataFrame, capacity: int = CAPACITY, row: str | None = None) -> DataFrame:
    """One row for every row of ``docs`` (``doc_id``, ``text``), with the group of equal texts it is in.

    Texts are equal when they are identical without spaces, tabs, line ends, vertical tabs and form
    feeds; null counts as empty. The row with the most code points stays, then the one with the
    smallest ``doc_id`` (null last), then any one of the repeated rows. Columns: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Other columns are not read; an empty
    table gives an empty result. ``capacity`` is the size of a bucket in bytes.
    ``row`` names a bigint column that tells apart rows with the same id; it is returned as ``row``.
    """
    texts = _texts(docs, row)
    digests = _digests(texts)
    index = _build(texts, digests, capacity)
    groups = index.rows(docs.sparkSession).select(
        "key", "text_sha256", F.col("row").alias("keep_row"), F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size")
    )
    return digests.select("doc_id", "row", "key", "text_sha256").join(groups, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", *(["row"] if row else [])
    )
