"""Search for credentials in texts and in what is encoded inside them.

A worklist starts with the text. Each layer is searched, then every part of it that decodes (URL
escapes, Unicode escapes and character references, base64, zlib or gzip data within base64) goes
on the list as a layer of its own, until nothing new turns up; texts seen before at the same place
are skipped, so an encoding that leads back to itself ends. What a layer shows is reported at the
place in the original text that it came from.

Base64 may begin anywhere in a run of its characters, as behind a path or a prefix, so each run is
decoded from four places in a row; one of them is in step with it. Packed data is unpacked and searched
window by window, whatever its size.
"""

from __future__ import annotations

import base64
import codecs
import html
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import free_name, frugal

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")
WORDS = ("passw", "secret", "token", "api")

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# A further line of wrapped base64: nothing but the indent stands before it, and no words after it.
NEXT_LINE = re.compile(r"[ \t]*+\r?\n[ \t]*+([A-Za-z0-9+/_-]++={0,2}+)(?![ \t]++\S)")
# Where zlib or gzip data can begin: with a run of base64, or behind one of its characters that also separate.
PACKED = re.compile(r"(?:^|(?<=[/_-]))(?:H4sI|e[A-P])")
SEPARATED = re.compile(r"[^/_-]*[/_-]*")
# Packed data is read in parts and searched in windows; encoded parts up to the overlap are whole in one of them.
PART = 1 << 14
WINDOW = 1 << 20
OVERLAP = 1 << 16
# Data that unpacks to more than this many bytes is made to never end; what follows is not searched.
LARGEST_LAYER = 1 << 32

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())]))
SPANS_DDL = "array<struct<kind: string, start: bigint, end: bigint, depth: int>>"


class Span(NamedTuple):
    """A secret's place in code points, end exclusive; ``depth`` counts the layers around it."""

    kind: str
    start: int
    end: int
    depth: int


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret that stands in ``text`` as it is."""
    lower = text.lower()
    if any(word in lower for word in WORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


class _Piece(NamedTuple):
    """``n`` characters in a row: each one stands for the next character from ``start`` on, or all for the same place."""

    n: int
    start: int
    end: int
    moves: bool = False


class _Layer:
    """Decoded text, with the places in the original text that its characters stand for."""

    def __init__(self, text: str, pieces: list[_Piece], depth: int):
        self.text, self.depth = text, depth
        self.pieces = [x for x in pieces if x.n]
        self.begins = [0, *accumulate(x.n for x in self.pieces)]

    def place(self, k: int) -> tuple[int, int]:
        at = bisect_right(self.begins, k) - 1
        piece = self.pieces[at]
        if piece.moves:
            start = piece.start + k - self.begins[at]
            return start, start + 1
        return piece.start, piece.end

    def part(self, first: int, last: int) -> Iterator[_Piece]:
        """The pieces of some of the characters."""
        at = bisect_right(self.begins, first) - 1
        while first < last:
            piece, end = self.pieces[at], min(last, self.begins[at + 1])
            start = piece.start + first - self.begins[at] if piece.moves else piece.start
            yield piece._replace(n=end - first, start=start)
            first, at = end, at + 1

    def whole(self, first: int, last: int) -> tuple[int, int]:
        """The place that some characters stand for together."""
        return self.place(first)[0], self.place(last - 1)[1]


def _unescaped(part: str) -> str:
    if part[0] == "%":
        return bytes.fromhex(part.replace("%", "")).decode("utf-8", "replace")
    if part[0] == "&":
        return html.unescape(part)
    size = 6 if part[1] == "u" else 4
    units = [int(part[k + 2 : k + size], 16) for k in range(0, len(part), size)]
    return b"".join(u.to_bytes(2, "big") for u in units).decode("utf-16-be", "replace")


def _without_escapes(layer: _Layer) -> _Layer | None:
    """The layer with all its escapes resolved, or None if it has none."""
    if not any(mark in layer.text for mark in "%\\&"):
        return None
    texts, pieces, last = [], [], 0
    for m in ESCAPES.finditer(layer.text):
        decoded = _unescaped(m[0])
        texts += [layer.text[last : m.start()], decoded]
        pieces += [*layer.part(last, m.start()), _Piece(len(decoded), *layer.whole(*m.span()))]
        last = m.end()
    if not texts:
        return None
    return _Layer("".join([*texts, layer.text[last:]]), [*pieces, *layer.part(last, len(layer.text))], layer.depth + 1)


def _is_packed(head: bytes) -> bool:
    return head[:2] == b"\x1f\x8b" or len(head) > 2 and head[0] == 0x78 and int.from_bytes(head[:2], "big") % 31 == 0


def _inflated(parts: Iterator[bytes]) -> Iterator[bytes]:
    """What zlib or gzip data unpacks to: all its streams end to end, then what follows them."""
    unpack, rest, began = zlib.decompressobj(47), b"", False
    while data := rest or next(parts, b""):
        if not began and len(data) < 3 and (more := next(parts, b"")):
            rest = data + more
            continue
        if not began and not _is_packed(data):
            yield from chain([data], parts)
            return
        try:
            yield unpack.decompress(data, WINDOW)
        except zlib.error:
            return
        began, rest = True, unpack.unconsumed_tail
        if unpack.eof:
            unpack, rest, began = zlib.decompressobj(47), unpack.unused_data, False


def _unpacked(parts: Iterator[bytes]) -> Iterator[bytes]:
    """Packed data without its layers; one that begins like a layer around it leads back to itself and stays."""
    heads = set()
    while True:
        head = b""
        while len(head) < 64 and (more := next(parts, b"")):
            head += more
        parts = chain([head], parts)
        if not _is_packed(head) or head[:64] in heads:
            return parts
        heads.add(head[:64])
        parts = _inflated(parts)


def _windows(data: bytes) -> Iterator[str]:
    """The text in packed data, in windows that overlap; bytes that are not text become replacement characters."""
    decoder, text, size = codecs.getincrementaldecoder("utf-8")("replace"), "", 0
    for part in _unpacked(data[k : k + PART] for k in range(0, len(data), PART)):
        text += decoder.decode(part)
        size += len(part)
        if len(text) >= WINDOW:
            yield text
            text = text[-OVERLAP:]
        if size > LARGEST_LAYER:
            break
    yield text + decoder.decode(b"", True)


def _wrapped_lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Where the lines of base64 stand that begin with this one: all as wide as it, the last one perhaps shorter."""
    lines, width = [(start, end)], end - start
    while end - start == width and text[end - 1] != "=" and (m := NEXT_LINE.match(text, end)) and len(m[1]) <= width:
        start, end = m.span(1)
        lines.append((start, end))
    return lines


def _bytes_of(text: str) -> bytes:
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    # A single character left over holds no byte.
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _decoded(layer: _Layer, lines: list[tuple[int, int]], separated: bool = False) -> Iterator[_Layer]:
    """What base64 over these lines decodes to, as text, and unpacked where packed data begins in it.

    A character of plain text stands for the line that it comes from, or for the part between separators.
    """
    text = "".join(layer.text[start:end] for start, end in lines)
    data, decoder = _bytes_of(text), codecs.getincrementaldecoder("utf-8")("replace")
    pieces, found, done = [], [], 0
    parts = [m.span() for start, end in lines for m in SEPARATED.finditer(layer.text, start, end) if m[0]] if separated else lines
    for k, (start, end) in enumerate(parts):
        last = k == len(parts) - 1
        piece = decoder.decode(data[-(-done * 3 // 4) : None if last else -(-(done + end - start) * 3 // 4)], last)
        found.append(piece)
        pieces.append(_Piece(len(piece), *layer.whole(start, end)))
        done += end - start
    yield _Layer("".join(found), pieces, layer.depth + 1)
    for m in PACKED.finditer(text):
        if _is_packed(_bytes_of(text[m.start() : m.start() + 4])):
            first = m.start() if len(lines) == 1 else 0
            place = layer.place(lines[0][0] + first)[0], layer.place(lines[-1][1] - 1)[1]
            for window in _windows(_bytes_of(text[m.start() :])):
                yield _Layer(window, [_Piece(len(window), *place)], layer.depth + 1)


def _inner(layer: _Layer) -> Iterator[_Layer]:
    """All that is encoded in the layer: each run of base64, and lines that may be one wrapped part together."""
    if plain := _without_escapes(layer):
        yield plain
    joined = 0
    for m in BASE64.finditer(layer.text):
        start, end = m.span()
        for step in range(4):
            yield from _decoded(layer, [(start + step, end)], step > 0)
        if start >= joined:
            lines = _wrapped_lines(layer.text, start, end)
            if len(lines) > 1:
                # The last line may as well be the first of a narrower part.
                joined = lines[-1][0]
                yield from _decoded(layer, lines)


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start, then kind; those in the text itself have depth 0."""
    worklist, seen, found = [iter([_Layer(text, [_Piece(len(text), 0, len(text), True)], 0)])], set(), {}
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
            continue
        if not layer.text or (key := (hash(layer.text), len(layer.text), *layer.whole(0, len(layer.text)))) in seen:
            continue
        seen.add(key)
        for kind, start, end in matches(layer.text):
            # Of a secret seen through several layers, the outermost counts.
            first, last = layer.whole(start, end)
            place = first, KINDS.index(kind), last
            found[place] = min(layer.depth, found.get(place, layer.depth))
        worklist.append(_inner(layer))
    return [Span(KINDS[kind], start, end, depth) for (start, kind, end), depth in sorted(found.items())]


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with ``mark`` in place of each span; spans that overlap get one mark."""
    pieces, last = [], 0
    for span in sorted(spans, key=lambda s: (s.start, s.end)):
        if span.start >= last:
            pieces += [text[last : span.start], mark]
        last = max(last, span.end)
    return "".join([*pieces, text[last:]])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, clean = [], []
        for text in batch.column("text").to_pylist():
            found = find_secrets(text or "")
            spans.append([x._asdict() for x in found])
            clean.append(redact(text, found) if found else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, SPANS), pa.array(clean, pa.string())], names=["doc_id", "spans", "redacted"]
        )


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, spans, redacted`` for every row of ``docs`` (``doc_id``, ``text``), in one pass.

    ``redacted`` is the text with its secrets replaced, null where there are none. A null or empty
    text has no secrets. Repeated rows are scanned each; other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        frugal(_scanned), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS_DDL}, redacted string"
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, secrets replaced in ``text`` and ``n_chars`` counted anew there.

    Null and empty texts stay as they are; repeated rows are searched each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            clean = [redact(x, found) if x and (found := find_secrets(x)) else x for x in texts]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(clean, batch.schema.field("text").type))

    before = free_name(docs, "chars_before")
    measured = docs.withColumn(before, F.char_length("text"))
    clean = measured.mapInArrow(frugal(run), measured.schema)
    after = F.char_length("text")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(after == F.col(before), F.col("n_chars")).otherwise(after).cast(kind))
    return clean.drop(before)
