"""Language of web pages by Bayes' rule from several kinds of evidence.

* The text: a naive Bayes model over hashed character trigrams, fitted on documents of known language.
  Trigrams overlap and repeat, so their average counts as ``WEIGHT`` independent ones.
* The language that the page's markup declares, trusted as far as it agrees with the texts of all
  pages that declare the same.
* The address: how often the texts of other pages on the host are in each language. A host with few
  pages leans on its domain, that on its suffix, and that on all pages.

Wherever pages are counted, the page in question is left out, so none confirms its own guess.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import frugal, stored
from quarry.llm.url_filter import host_and_path
from quarry.llm.wordhash import LOWER_CASE, mix, slices, text_bytes

CELLS = 1 << 15
WEIGHT = 25.0
# Documents of each language that the text model is fitted on, about.
SAMPLE = 20_000
# Pages that the level above counts as, when a level has few of its own.
SMOOTHING = 5.0

# Parts of a page that are dropped with all that is in them.
HIDDEN = "script|style|nav|header|footer|aside"
OPENS = re.compile(rf"<(?:({HIDDEN})\b|(!--))?", re.IGNORECASE)
CLOSES = re.compile(rf"</({HIDDEN})\s*>|(--)>", re.IGNORECASE)
DECLARED = r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)"


def _trigram_cells(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(cells, offsets)`` of the trigrams of some texts at a time, in order."""
    data, texts = text_bytes(column)
    for first, last in slices(texts):
        part = LOWER_CASE[data[texts[first] : texts[last]]].astype(np.uint64)
        offsets = texts[first : last + 1] - texts[first]
        grams = part[:-2] | part[1:-1] << np.uint64(8) | part[2:] << np.uint64(16)
        inside = np.ones(len(grams), bool)
        for back in (1, 2):
            crossing = offsets[1:-1] - back
            inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
        before = np.concatenate(([0], np.cumsum(inside)))
        yield (mix(grams[inside]) % np.uint64(CELLS)).astype(np.int64), before[np.minimum(offsets, len(inside))]


def fit_texts(documents: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram cell in them.

    Fits on about ``sample`` documents of each language, chosen by a hash of their ids, and on all of
    a language that has no more, so that rare ones are known as well.
    """
    known = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    share = known.groupBy("lang").agg((sample / F.count(F.lit(1))).alias("share"))
    chosen = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names, row = batch.column("lang").to_pylist(), 0
            for cells, offsets in _trigram_cells(batch.column("text")):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    totals.setdefault(names[row], np.zeros(CELLS, np.int64))
                    totals[names[row]] += np.bincount(cells[a:b], minlength=CELLS)
                    row += 1
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], names=["lang", "cell", "n"])

    summed = chosen.mapInArrow(frugal(counted), "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names, which = np.unique(np.array(summed["lang"].to_pylist(), object).astype(str), return_inverse=True)
    counts = np.full((len(names), CELLS), 0.1)
    np.add.at(counts, (which, summed["cell"].to_numpy()), summed["n"].to_numpy())
    return names.tolist(), np.log(counts / counts.sum(axis=1, keepdims=True))


def visible_text(page: str) -> str:
    """The text of a page without markup, scripts, menus and footers, in one pass.

    A part that is never closed hides nothing but its own tag.
    """
    closes: dict[str, list[tuple[int, int]]] = {}
    for m in CLOSES.finditer(page):
        closes.setdefault((m[1] or "!--").lower(), []).append(m.span())
    pieces, at = [], 0
    while m := OPENS.search(page, at):
        ends = closes.get((m[1] or m[2] or "").lower(), [])
        k = bisect_left(ends, (m.end(), 0))
        end = ends[k][1] if k < len(ends) else page.find(">", m.start()) + 1
        if not end:
            break
        pieces.append(page[at : m.start()])
        at = end
    return html.unescape(" ".join([*pieces, page[at:]]))


def _smoothed(own: Column, above: Column) -> Column:
    """Shares by language from own counts, leaning on the shares of the level above."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + SMOOTHING
    return F.zip_with(own, above, lambda n, p: (n + SMOOTHING * p) / total)


def identify_languages(pages: DataFrame, documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared`` for every row of ``pages`` (``page_id, url, html``).

    ``documents`` has ``doc_id``, ``text`` and ``lang``. A page without text goes by its markup and
    address alone, one without any evidence by what most pages are in. ``text_lang`` is the
    likeliest language by text alone, null without text. All languages are null when no document has
    one. Repeated rows are judged each; other columns are not read.
    """
    names, model = fit_texts(documents, sample)
    host, _ = host_and_path(F.col("url"))
    host = F.regexp_replace(host, r":\d*$", "")
    base = pages.select(
        "page_id", host.alias("host"), F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"),
        F.coalesce(F.lower(F.regexp_extract("html", DECLARED, 1)), F.lit("")).alias("declared"), "html",
    )
    if not names:
        none = F.lit(None).cast("string")
        return base.select("page_id", none.alias("lang"), F.lit(None).cast("double").alias("probability"), none.alias("text_lang"), "declared")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(x or "") for x in batch.column("html").to_pylist()], pa.string())
            fit, guess = [], []
            for cells, offsets in _trigram_cells(texts):
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    fit.append(model[:, cells[a:b]].mean(axis=1) * WEIGHT if b > a else np.zeros(len(names)))
                    guess.append(int(fit[-1].argmax()) if b > a else None)
            kept = [batch.column(c) for c in ("page_id", "host", "domain", "suffix", "declared")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([x.tolist() for x in fit], pa.list_(pa.float64())), pa.array(guess, pa.int32())],
                names=["page_id", "host", "domain", "suffix", "declared", "fit", "guess"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    texts = stored(
        base.mapInArrow(frugal(read), f"page_id {kind}, host string, domain string, suffix string, declared string, fit array<double>, guess int"),
        "language_id",
    )
    votes = F.array(*[F.sum(F.when(F.col("guess") == k, 1.0).otherwise(0.0)) for k in range(len(names))])
    everywhere = [n or 0.0 for n in texts.agg(votes.alias("n")).first()["n"]]

    suffixes = texts.groupBy("suffix").agg(votes.alias("in_suffix"))
    domains = texts.groupBy("domain", "suffix").agg(votes.alias("in_domain")).join(suffixes, "suffix").drop("suffix")
    hosts = texts.groupBy("host", "domain").agg(votes.alias("on_host")).join(domains, "domain").drop("domain")
    declared = texts.groupBy("declared").agg(votes.alias("declare_it"))

    def others(counts: Column | str) -> Column:
        """Counts by language without the page itself."""
        return F.transform(counts, lambda n, k: F.when(k == F.col("guess"), n - 1).otherwise(n))

    joined = texts.join(hosts, "host").join(declared, "declared").withColumn("all_others", others(F.array(*map(F.lit, everywhere))))
    total = F.aggregate("all_others", F.lit(float(len(names))), lambda a, n: a + n)
    joined = joined.withColumn("by_host", F.transform("all_others", lambda n: (n + 1) / total))
    for level in ("in_suffix", "in_domain", "on_host"):
        joined = joined.withColumn("by_host", _smoothed(others(level), F.col("by_host")))
    # How likely a page in each language is to declare this one.
    joined = joined.withColumn("by_markup", F.zip_with(others("declare_it"), "all_others", lambda n, every: (n + 0.1) / (every + 1)))
    weights = F.zip_with(F.zip_with("fit", "by_host", lambda a, p: a + F.log(p)), "by_markup", lambda a, p: a + F.log(p))
    scored = joined.withColumn("weights", weights).withColumn("best", F.array_max("weights"))
    name = F.array(*map(F.lit, names))
    return scored.select(
        "page_id", F.get(name, F.array_position("weights", F.col("best")).cast("int") - 1).alias("lang"),
        (1 / F.aggregate("weights", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))).alias("probability"),
        F.get(name, F.col("guess")).alias("text_lang"), "declared",
    )
