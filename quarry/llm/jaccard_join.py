"""Exact Jaccard join of documents on word n-grams, without comparing all pairs.

The universe of shingles is cut into segments by hash. Two sets that differ in at most H shingles
must agree on a segment if there are more than H of them: the pigeonhole principle of
partition-based joins (Arasu et al., 2006; Deng et al., 2015). H follows from the sizes, so sets are
handled in bands of similar size, each with its own number of segments. A segment indexed together
with its one-deletion neighbourhood also finds sets that differ in one shingle there and so counts
twice; a cost model decides how many segments of a band are indexed in that way.

One pass over the texts keeps, for each document, a fingerprint of its set, its index keys and a
bitmap. Documents with equal sets go on as one node; nodes that share a key are candidates, which
``set_links`` compares exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.set_links import Join, distinct_sets, fingerprint, groups_of, linked_components, parity, rows_with_texts, shingle_sets, with_components
from quarry.llm.tables import frugal, stored
from quarry.llm.wordhash import mix

BAND_GROWTH = 1.6
# Share of a set's shingles that an unrelated set is taken to have too, for the cost model.
COMMON = 0.001


def bands(largest: int) -> list[int]:
    """First size of each band up to the one that holds ``largest``, and of the band after it."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return starts


def allocate(join: Join, sets: int, low: int, high: int) -> tuple[int, int]:
    """``(exact, deletion)``: how many segments a band of sizes ``low``..``high`` is cut into.

    The cost is the rows of the index plus the expected pairs among ``sets`` unrelated sets that meet
    by chance: on a common shingle alone in its segment, or with one more on either side in a segment
    with its neighbourhood. Larger collections get fewer, larger segments.
    """
    need = join.difference(high + join.largest_partner(high)) + 1
    size, best = (low + high) / 2, None
    for deletion in sorted({round(need / 2 * k / 16) for k in range(17)}):
        exact = max(need - 2 * deletion, 0)
        for _ in range(8):  # segments with too few shingles to tell sets apart have to be made up for
            each = high / max(exact + deletion, 1)
            empty = math.exp(-each) * (exact + 2 * deletion * (1 + each))
            exact = max(need - 2 * deletion + math.ceil(empty), 0)
        each = size / (exact + deletion)
        rows = exact + deletion * (1 + each)
        chance = exact * math.exp(-2 * each) + deletion * (math.exp(-each) * (1 + each)) ** 2
        cost = rows + sets / 2 * chance * each * COMMON
        if best is None or cost < best[0]:
            best = cost, exact, deletion
    return best[1], best[2]


def index_keys(shingles: np.ndarray, starts: list[int], plan: list[tuple[int, int]], join: Join) -> np.ndarray:
    """The keys under which a set is indexed; linked sets always share one.

    A set is indexed by the first segments that together need more differences to all disagree than it
    can have with a linked set. A segment without shingles says nothing and is passed over; only a set
    that has too few others is indexed by all segments, the empty ones included.
    """
    size, found = len(shingles), []
    own = int(np.searchsorted(starts, size, "right")) - 1
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))))
    need = join.difference(size + join.largest_partner(size)) + 1
    for band in (own, own - 1):
        # A set also joins the band below if that band can hold a partner for it.
        if band < 0 or (band < own and size > join.largest_partner(starts[band + 1] - 1)):
            continue
        exact, deletion = plan[band]
        count = exact + deletion
        segments = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        ends = np.searchsorted(segments, np.arange(count + 1, dtype=np.uint64))
        filled = np.diff(ends)
        weight = np.cumsum(np.concatenate((2 * (filled[:deletion] > 1), filled[deletion:] > 0)))
        thin = weight[-1] < need
        used = count if thin else int(np.searchsorted(weight, need)) + 1
        names = mix(np.arange(used, dtype=np.uint64) + np.uint64(band << 40))
        sums = total[ends[1 : used + 1]] - total[ends[:used]]
        found.append(mix(sums + names)[thin | (filled[:used] > 0)])
        if deletion:
            near = min(deletion, used)
            of = np.repeat(np.arange(near), filled[:near])
            left = sums[of] - mix(shingles[: len(of)] + np.uint64(1))
            found.append(mix(left + names[of])[thin | (filled[of] > 1)])
    return np.unique(np.concatenate(found)).view(np.int64)


def _described(join: Join, sets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, plan, seen = [1], [], set()
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text"), join.words):
                if len(shingles) >= starts[-1]:
                    starts = bands(len(shingles))
                    plan = [allocate(join, sets, a, b - 1) for a, b in zip(starts, starts[1:], strict=False)]
                same = fingerprint(shingles)
                # Of equal sets, a task indexes one.
                keys = index_keys(shingles, starts, plan, join) if len(shingles) and same not in seen else None
                seen.add(same)
                rows.append((*same, keys, parity(shingles).tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["row", "doc", "n_shingles", "sum", "xor", "keys", "bitmap"],
            )

    return frugal(run)


def jaccard_components(docs: DataFrame, join: Join = Join(), row: str | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` reachable by links. A text with fewer words than a
    shingle is one shingle; a null, empty or blank text has none and links to nothing. Repeated rows
    are linked like other copies. Other columns are not read. An empty table gives an empty result.
    ``row`` names a bigint column that tells apart rows with the same id; it is returned as ``row``.
    """
    texts = rows_with_texts(docs, row)
    sets = stored(
        texts.mapInArrow(
            _described(join, texts.count()),
            "row bigint, doc bigint, n_shingles bigint, sum bigint, xor bigint, keys array<bigint>, bitmap binary",
        ),
        "jaccard_join/sets",
    )
    nodes = stored(distinct_sets(sets), "jaccard_join/nodes")
    indexed = sets.where("keys is not null")
    groups = groups_of(indexed.select(F.explode("keys").alias("key"), "row"), indexed, nodes)
    components = linked_components(groups, sets, texts, join, "jaccard_join")
    return with_components(sets, nodes, components, "jaccard_join").select(
        F.col("doc").alias("doc_id"), "n_shingles", "component_id", *(["row"] if row else [])
    )
