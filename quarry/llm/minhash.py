"""Near-duplicate groups by MinHash with tensored banding, confirmed on whole sets.

Banded MinHash looks a set up in many tables, each keyed by several minima of its hashed shingles. Here
the keys are formed from two small collections instead: every entry of one, paired with every entry of
the other, is the key of a table (tensoring; Andoni and Indyk, 2006). ``ENTRIES`` entries a side, of
``MINIMA`` minima each, serve ``ENTRIES ** 2`` tables, so the minima to compute grow with the square root
of the number of tables.

Two sets of similarity s share a table with probability ``(1 - (1 - s**MINIMA)**ENTRIES)**2``: 0.998 at
0.8, 0.9999 at 0.85. Sets that share one are candidates, which ``set_links`` compares exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.set_links import (
    Join, distinct_sets, fingerprint, groups_of, linked_components, parity, rows_with_texts, shingle_sets, with_components,
)
from quarry.llm.tables import frugal, stored
from quarry.llm.wordhash import mix

ENTRIES = 10
MINIMA = 3


def collections(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The two collections of each set, one row for each; the sets are not empty."""
    shingles = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    entries = np.zeros((len(sets), 2 * ENTRIES), np.uint64)
    for k in range(2 * ENTRIES * MINIMA):
        flip, factor = mix(np.array([2 * k + 1, 2 * k + 2], np.uint64))
        minima = np.minimum.reduceat((shingles ^ flip) * (factor | np.uint64(1)), starts)
        entry = k // MINIMA
        entries[:, entry] = mix(entries[:, entry] + minima + np.uint64(k))
    return entries[:, :ENTRIES].view(np.int64), entries[:, ENTRIES:].view(np.int64)


def _described(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int, int]] = set()
        for batch in batches:
            rows, new = [], []
            for k, shingles in enumerate(shingle_sets(batch.column("text"), words)):
                same = fingerprint(shingles)
                # Of equal sets, a task indexes one.
                if len(shingles) and same not in seen:
                    seen.add(same)
                    new.append((k, shingles))
                rows.append((*same, parity(shingles).tobytes()))
            left, right = [None] * len(rows), [None] * len(rows)
            if new:
                for (k, _), one, other in zip(new, *collections([x for _, x in new]), strict=True):
                    left[k], right[k] = one, other
            columns = [*zip(*rows, strict=True)] or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc"), *(pa.array(c, t) for c, t in zip([*columns, left, right], types, strict=True))],
                names=["row", "doc", "n_shingles", "sum", "xor", "bitmap", "left", "right"],
            )

    return frugal(run)


def near_duplicate_groups(docs: DataFrame, join: Join = Join(), row: str | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links. A text with fewer words than a
    shingle is one shingle; a null, empty or blank text has none and links to nothing. Repeated rows
    are linked like other copies. Other columns are not read. An empty table gives an empty result.
    ``row`` names a bigint column that tells apart rows with the same id; it is returned as ``row``.
    """
    texts = rows_with_texts(docs, row)
    sets = stored(
        texts.mapInArrow(
            _described(join.words),
            "row bigint, doc bigint, n_shingles bigint, sum bigint, xor bigint, bitmap binary, left array<bigint>, right array<bigint>",
        ),
        "minhash/sets",
    )
    nodes = stored(distinct_sets(sets), "minhash/nodes")
    indexed = sets.where("left is not null")
    entries = indexed.select("row", "right", F.explode("left").alias("one")).select("row", "one", F.explode("right").alias("other"))
    groups = groups_of(entries.select(F.xxhash64("one", "other").alias("key"), "row"), indexed, nodes)
    components = linked_components(groups, sets, texts, join, "minhash")
    return with_components(sets, nodes, components, "minhash").select(
        F.col("doc").alias("doc_id"), "n_shingles", "component_id", *(["row"] if row else [])
    )
