"""URL filter: rules first, then a ratio of two character language models.

Urls that an allow rule fits and urls that a block rule fits train one model each: a Markov model of
variable order over bytes, in which every context falls back on the shorter one by its weight of
evidence. A url without a rule is blocked when its log-likelihood per character under the blocked
model exceeds that under the allowed one by a threshold, which is set on urls kept out of training.

Counts are sums over all urls, in a table with a row for every context and every context with its
next byte, so the models grow with the variety of the urls. Urls are scored in blocks: each block
looks up what it contains, once, so a context that all urls share is no larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import frugal, stored
from quarry.llm.wordhash import mix, text_bytes

ORDERS = 5
FALLBACK = 4.0
# One url in four is kept out of training, to set the threshold.
HELD_OUT = 4
STEPS = 400
WIDEST = 4.0
# Rows are numbered within their partition; a block has 2 to this power of them.
BLOCK_BITS = 13
# The shortest context is the same for every byte.
NO_CONTEXT = 0


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def with_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``verdict`` of the longest rule that fits, or nulls."""
    host, path = host_and_path(F.col("url"))
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        own_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        fits = own_host & F.col("path").startswith(rule.path)
        found, verdict = F.when(fits, rule.name).otherwise(found), F.when(fits, rule.verdict).otherwise(verdict)
    return urls.withColumns({"host": host, "path": path}).withColumns({"rule": found, "verdict": verdict})


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(contexts, symbols, offsets)``: 64-bit key of each byte's context, and of it with the byte, by order."""
    data, offsets = text_bytes(column)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    context, contexts, symbols = np.full(len(data), NO_CONTEXT, np.uint64), [], []
    for order in range(ORDERS):
        if order:
            # A context does not reach over the start of its url.
            earlier = np.zeros(len(data), np.uint64)
            earlier[order:] = data[:-order].astype(np.uint64) + np.uint64(1)
            earlier[place < order] = 0
            context = mix(context + earlier + np.uint64(order))
        contexts.append(context.view(np.int64))
        # Inverted, as short contexts and single bytes would share keys.
        symbols.append((~mix(context * np.uint64(257) + data)).view(np.int64))
    return np.stack(contexts), np.stack(symbols), offsets


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of contexts and symbols by verdict, summed over a batch."""
    for batch in batches:
        for blocked in (False, True):
            urls = batch.column("url").filter(batch.column("blocked") if blocked else pc.invert(batch.column("blocked")))
            contexts, symbols, _ = _keys(urls)
            keys, counts = np.unique(np.concatenate((contexts, symbols)), return_counts=True)
            none = np.zeros_like(counts)
            columns = (keys, none, counts) if blocked else (keys, counts, none)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "allowed", "blocked"])


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block needs to know the counts of."""
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for block in np.unique(blocks):
            contexts, symbols, _ = _keys(batch.column("url").filter(pa.array(blocks == block)))
            keys = np.unique(np.concatenate((contexts, symbols)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block)), pa.array(keys)], names=["block", "key"])


def _scores(column: pa.Array, keys: np.ndarray, allowed: np.ndarray, blocked: np.ndarray) -> np.ndarray:
    """Log-likelihood per byte under the blocked model less that under the allowed one.

    ``keys`` is sorted; what is not among them has not been seen in training.
    """
    contexts, symbols, offsets = _keys(column)
    chances = [np.full(contexts.shape[1], 1 / 256) for _ in range(2)]
    for pair in zip(contexts, symbols, strict=True):
        places = [np.minimum(np.searchsorted(keys, x), len(keys) - 1) for x in pair]
        known = [keys[at] == x for at, x in zip(places, pair, strict=True)]
        for k, counts in enumerate((allowed, blocked)):
            context, symbol = (np.where(seen, counts[at], 0) for at, seen in zip(places, known, strict=True))
            chances[k] = (symbol + FALLBACK * chances[k]) / (context + FALLBACK)
    ratio = np.log(np.minimum(chances[1], 1.0)) - np.log(np.minimum(chances[0], 1.0))
    total = np.concatenate(([0.0], np.cumsum(ratio)))
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def train(judged: DataFrame) -> DataFrame | None:
    """``key, allowed, blocked``: counts over the urls that rules decide; None when one of the two kinds is missing."""
    known = judged.where("verdict is not null and url is not null and not held").select("url", (F.col("verdict") == "block").alias("blocked"))
    counts = stored(
        known.mapInArrow(frugal(_counted), "key bigint, allowed bigint, blocked bigint")
        .groupBy("key").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")),
        "url_filter/counts",
    )
    total = counts.where(F.col("key") == NO_CONTEXT).first()
    return counts if total and total["allowed"] and total["blocked"] else None


def with_scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``score`` to ``urls``, which has a ``block`` for every row."""
    found = urls.select("block", "url").mapInArrow(frugal(_wanted), "block bigint, key bigint").join(counts, "key")

    def scored(rows: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("key")
        known = [found[name].to_numpy() for name in ("key", "allowed", "blocked")] if len(found) else [np.zeros(1, np.int64)] * 3
        return rows.append_column("score", pa.array(_scores(rows["url"].combine_chunks(), *known), pa.float64()))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in urls.schema)
    return urls.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(scored, f"{schema}, score double")


def _threshold(scored: DataFrame) -> float:
    """The score that best parts the urls kept out of training."""
    place = F.floor((F.col("score") / WIDEST + 1) / 2 * STEPS)
    step = F.greatest(F.lit(0), F.least(F.lit(STEPS - 1), place))
    seen = np.zeros((2, STEPS))
    for blocked, at, n in scored.where("held").groupBy((F.col("verdict") == "block").alias("blocked"), step.alias("step")).count().collect():
        seen[int(blocked), at] = n
    if not seen.any(axis=1).all():
        return 0.0
    # The cut with the fewest errors, both kinds weighing the same; of equal ones, the middle.
    share = np.cumsum(seen / seen.sum(axis=1, keepdims=True), axis=1)
    errors = share[1] + 1 - share[0]
    cut = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float(((cut[len(cut) // 2] + 1) / STEPS * 2 - 1) * WIDEST)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id``, ``url``).

    The longest rule that fits decides; the models judge the rest. A null or empty url without a
    rule is allowed, and so is every such url when the rules leave a model without examples.
    ``score`` is null where a rule decides. Repeated rows are judged each; other columns are not read.
    """
    held = F.col("verdict").isNotNull() & F.col("url").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0)
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    judged = stored(with_rule(pages.select("page_id", "url"), rules).withColumns({"held": held, "block": block}), "url_filter/urls")
    counts = train(judged)
    ruled, open_ = judged.where("verdict is not null"), judged.where("verdict is null")
    if counts is None:
        scored, blocked = open_.withColumn("score", F.lit(0.0)), F.lit(False)
    else:
        scored = stored(with_scores(judged.where("verdict is null or held"), counts), "url_filter/scores")
        blocked = (F.col("score") > _threshold(scored)) & (F.coalesce("url", F.lit("")) != "")
        scored = scored.where("verdict is null")
    names = ["page_id", "host", "path", "rule"]
    return ruled.select(*names, "verdict", F.lit(None).cast("double").alias("score")).unionByName(
        scored.select(*names, F.when(blocked, "block").otherwise("allow").alias("verdict"), "score")
    )
