"""Quality rules for documents: exact counts, and a classifier with fixed thresholds.

The classifier is a logistic regression over hashed word and character n-grams, fitted on labelled
documents, with its outputs calibrated to probabilities on labelled documents that it has not seen.
Counts and scores of a batch come from the same numpy pass over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import frugal
from quarry.llm.wordhash import IS_SPACE, mix, slices, span_hashes, text_bytes, word_spans

CELLS = 1 << 16
# Features are shares of a text's n-grams, times this.
SCALE = 20.0
SAMPLE = 6_000
STEPS = 150
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A document is rejected only if it is more likely bad than good.
THRESHOLD = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text has it more than once, and whether it had it before."""
    _, first, which, n = np.unique(mix(hashes + texts.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(hashes), bool)
    again[first] = False
    return n[which] > 1, again


@dataclass
class Slice:
    """Some whole texts as bytes, with their words."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    edges: np.ndarray

    def counts(self) -> np.ndarray:
        """The columns of ``COUNTS`` for each text."""
        data, offsets, edges = self.data, self.offsets, self.edges
        n_texts = len(offsets) - 1
        letters = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)

        cuts = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
        starts, ends = cuts[:-1], cuts[1:]
        total = np.concatenate(([0], np.cumsum(letters)))
        worded = total[ends] > total[starts]
        starts, ends = starts[worded], ends[worded]
        ends = ends - (data[ends - 1] == 10)
        of = np.searchsorted(offsets, starts, "right") - 1
        _, again = _repeated(span_hashes(data, starts, ends), of)

        size = max(len(self.hashes) - WINDOW + 1, 0)
        windows = np.zeros(size, np.uint64)
        for k in range(WINDOW):
            windows = mix(windows + self.hashes[k : k + size])
        of_word = np.repeat(np.arange(n_texts), np.diff(edges))
        whole = np.flatnonzero(of_word[:size] == of_word[WINDOW - 1 :]) if size else np.zeros(0, np.int64)
        twice, _ = _repeated(windows[whole], of_word[whole])
        covered = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(covered, whole[twice], 1)
        np.add.at(covered, whole[twice] + WINDOW, -1)
        return np.stack([
            np.diff(edges), _by_text(letters, offsets), _by_text(SYMBOLS[data], offsets),
            np.bincount(of, again, n_texts).astype(np.int64), _by_text(np.cumsum(covered[:-1]) > 0, edges),
        ])

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(cells, offsets)`` of words, word pairs and character trigrams, each kind with its own cells."""
        pairs = mix(self.hashes[:-1] * np.uint64(3) + self.hashes[1:])
        data = self.data.astype(np.uint64)
        grams = mix(data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16))
        for k, (hashes, edges, n) in enumerate(((self.hashes, self.edges, 1), (pairs, self.edges, 2), (grams, self.offsets, 3))):
            # The last n - 1 places of a text would reach into the next one.
            text_of = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            inside = text_of[: len(hashes)] == text_of[n - 1 : n - 1 + len(hashes)]
            before = np.concatenate(([0], np.cumsum(inside)))
            yield (hashes[inside] % np.uint64(CELLS)).astype(np.int32) + k * CELLS, before[np.minimum(edges, len(inside))]


def text_slices(column: pa.Array) -> Iterator[Slice]:
    data, texts = text_bytes(column)
    for first, last in slices(texts):
        part, offsets = data[texts[first] : texts[last]], texts[first : last + 1] - texts[first]
        starts, ends, edges = word_spans(part, offsets)
        yield Slice(part, offsets, span_hashes(part, starts, ends), edges)


class Classifier:
    """Weights by cell, and the line that turns their sum into the log-odds of good quality."""

    def __init__(self, weights: np.ndarray, slope: float = 1.0, shift: float = 0.0):
        self.weights, self.slope, self.shift = weights, slope, shift

    def raw(self, texts: Slice) -> np.ndarray:
        total = np.zeros(len(texts.offsets) - 1)
        for cells, edges in texts.grams():
            before = np.concatenate(([0.0], np.cumsum(self.weights[cells], dtype=np.float64)))
            total += SCALE * (before[edges[1:]] - before[edges[:-1]]) / np.maximum(np.diff(edges), 1)
        return total

    def probability(self, texts: Slice) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(texts) + self.shift, -50, 50)))


def _fit(texts: pa.Array, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression in which both labels weigh the same (Adam, whole batch)."""
    cells, shares, rows, first = [], [], [], 0
    for part in text_slices(texts):
        for found, edges in part.grams():
            sizes = np.diff(edges)
            row = np.repeat(np.arange(first, first + len(sizes)), sizes)
            key, n = np.unique(row * np.int64(3 * CELLS) + found, return_counts=True)
            rows.append((key // (3 * CELLS)).astype(np.int32))
            cells.append((key % (3 * CELLS)).astype(np.int32))
            shares.append((SCALE * n / sizes[rows[-1] - first]).astype(np.float32))
        first += len(part.offsets) - 1
    cells, shares, rows = map(np.concatenate, (cells, shares, rows))
    balance = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    weights, speed, power = np.zeros(3 * CELLS), np.zeros(3 * CELLS), np.zeros(3 * CELLS)
    for step in range(1, STEPS + 1):
        raw = np.bincount(rows, shares * weights[cells], len(good))
        off = balance * (1 / (1 + np.exp(-np.clip(raw, -50, 50))) - good)
        slope = np.bincount(cells, shares * off[rows], len(weights)) + 1e-6 * weights
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        weights -= 0.03 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return weights.astype(np.float32)


def _calibrate(raw: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds (Platt, 1999), by Newton's method."""
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, line = np.stack([raw, np.ones(len(raw))]), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(line @ inputs, -50, 50)))
        bend = (inputs * (chance * (1 - chance) + 1e-6)) @ inputs.T + 1e-6 * np.eye(2)
        line = line - np.clip(np.linalg.solve(bend, inputs @ (chance - aim)), -2, 2)
    return float(line[0]), float(line[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """Fit on about ``sample`` labelled documents, chosen by a hash of their ids; a fifth calibrates.

    None if the labels do not have both kinds. Fitting takes one task, whose input has that bound.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("place"), "text", (F.col("quality") > 0).alias("good")
    )

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([pa.field("place", pa.int64(), False), ("text", pa.string()), ("good", pa.bool_())]))
        # In an order of their own, so that the model does not depend on which rows arrive first.
        table = table.sort_by("place").combine_chunks()
        good, test = table["good"].to_numpy(), table["place"].to_numpy() % 5 == 0
        if len(set(good[test])) == len(set(good[~test])) == 2:
            weights = _fit(table.filter(pa.array(~test))["text"].combine_chunks(), good[~test])
            raw = np.concatenate([Classifier(weights).raw(x) for x in text_slices(table.filter(pa.array(test))["text"].combine_chunks())])
            slope, shift = _calibrate(raw, good[test])
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "slope": [slope], "shift": [shift]})

    found = rows.repartition(1).mapInArrow(frugal(fitted), "weights binary, slope double, shift double").first()
    return found and Classifier(np.frombuffer(found["weights"], np.float32), found["slope"], found["shift"])


def _judged(batch: pa.RecordBatch, model: Classifier | None, threshold: float) -> dict[str, np.ndarray]:
    """The columns that ``judge_documents`` adds to a batch."""
    counts, chances = [np.zeros((len(COUNTS), 0), np.int64)], [np.zeros(0)]
    for part in text_slices(batch.column("text")):
        counts.append(part.counts())
        chances.append(model.probability(part) if model else np.ones(len(part.offsets) - 1))
    found = dict(zip(COUNTS, np.concatenate(counts, axis=1), strict=True))
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    chance = np.concatenate(chances)
    return found | {"base_failed": failed, "probability": chance, "kept": ~failed & (chance >= threshold)}


def judge_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, the columns of ``COUNTS``, ``base_failed``, ``probability`` and ``kept`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (above 0: good). A
    text fails the base rules with fewer than ``MIN_WORDS`` words or with over ``MAX_REPEATED_PERCENT``
    percent of them in repeated windows of ``WINDOW`` words; so does a null or empty one. The others are
    kept if they are good with a probability of at least ``threshold``, and all of them if no model can
    be fitted. Repeated rows are judged each; other columns are not read.
    """
    model = train(docs, labels, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = _judged(batch, model, threshold)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, added.values())], names=["doc_id", *added])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        frugal(run), f"doc_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, base_failed boolean, probability double, kept boolean"
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, sample: int = SAMPLE) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    model = train(docs, labels, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_judged(batch, model, threshold)["kept"]))

    return docs.mapInArrow(frugal(run), docs.schema)
