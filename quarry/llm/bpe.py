"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Two neighbouring tokens are compatible when merging their joint bytes gives these same two tokens; a
sequence is the encoding of its bytes exactly when all its neighbours are compatible. So every prefix
of a word has one last token: of all tokens that end there, the one compatible with the last token of
the prefix before it. An automaton finds the tokens that end at each place; the last tokens, followed
back from the end, are the encoding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quarry.llm.tables import frugal
from quarry.llm.tokens import WordCache, encoded

# How such vocabularies split texts before merging, with the white space of Unicode spelt out.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

# A worker forgets which tokens are compatible when it knows more pairs than this.
MOST_PAIRS = 500_000


def _byte_of_letter() -> dict[str, int]:
    """Vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenTexts:
    """Decoder for a byte-level vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, stated: dict):
        letters = _byte_of_letter()
        self.special = {x["content"]: x["id"] for x in stated["added_tokens"]}
        ids = self._ids(stated)
        self.texts = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for text, i in ids.items():
            self.texts[i] = bytes(letters[x] for x in text)
        for text, i in self.special.items():
            self.texts[i] = text.encode()

    def _ids(self, stated: dict) -> dict[str, int]:
        return {text: i for text, i in stated["model"]["vocab"].items() if text not in self.special}

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


class BytePairs(TokenTexts):
    """Encoder for such a vocabulary."""

    def __init__(self, stated: dict):
        super().__init__(stated)
        ids = self._ids(stated)
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(stated["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.merges.setdefault(pair, rank)
            self.parts.setdefault(ids[left + right], (rank, *pair))
        self.automaton = ahocorasick.Automaton()
        for i in ids.values():
            self.automaton.add_word(self.texts[i].decode("latin-1"), (i, len(self.texts[i])))
        self.automaton.make_automaton()
        self.known: dict[int, bool] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens together leaves these two.

        This goes back in time from the finished tokens and always undoes the later merge of the two
        pieces that meet at the boundary. If those could have merged earlier than that, they would have.
        """
        latest = len(self.merges)
        while True:
            if self.merges.get((left, right), latest) < latest:
                return False
            left_parts, right_parts = self.parts.get(left), self.parts.get(right)
            if left_parts is None and right_parts is None:
                return True
            # Equal merges happen from left to right.
            if right_parts is None or (left_parts is not None and left_parts[0] > right_parts[0]):
                latest, _, left = left_parts
            else:
                latest, right, _ = right_parts
                latest += 1

    def encode_word(self, word: bytes) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for end, (token, length) in self.automaton.iter(word.decode("latin-1")):
            start = end + 1 - length
            if last[end + 1] is None:
                if start:
                    pair = last[start][0] << 32 | token
                    fits = self.known.get(pair)
                    if fits is None:
                        if len(self.known) > MOST_PAIRS:
                            self.known.clear()
                        fits = self.known[pair] = self.compatible(last[start][0], token)
                    if not fits:
                        continue
                last[end + 1] = token, start
        found, end = [], len(word)
        while end:
            token, end = last[end]
            found.append(token)
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        found: list[int] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                found.append(self.special[part])
            else:
                for word in WORD.findall(part):
                    found += self.encode_word(word.encode())
        return found


@lru_cache(2)
def _encoder(definition: str) -> WordCache:
    pairs = BytePairs(json.loads(definition))
    return WordCache(lambda words: [pairs.encode(x) for x in words])


@lru_cache(2)
def _decoder(definition: str) -> TokenTexts:
    return TokenTexts(json.loads(definition))


def _with_text(batch: pa.RecordBatch, definition: str) -> pa.RecordBatch:
    tokens, flat = _decoder(definition), batch.column("ids").flatten().to_numpy()
    ends = np.cumsum(batch.column("ids").value_lengths().fill_null(0).to_numpy()).tolist()
    texts = [tokens.decode(flat[a:b].tolist()) for a, b in zip([0, *ends], ends, strict=False)]
    return batch.append_column("text", pa.array(texts, pa.string()))


def encode_documents(docs: DataFrame, definition: str, *, round_trip: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id``, ``text``); ``ids`` is an array of integers.

    ``definition`` is the JSON text of a tokenizer. A null or empty text has no ids. Repeated rows are
    encoded each; other columns are not read. With ``round_trip``, ``text`` is added, what the ids stand for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for ids, offsets in encoded(batch.column("text"), _encoder(definition), keep_space=True, any_case=False):
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                part = pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(lists)), lists], names=["doc_id", "ids"])
                yield _with_text(part, definition) if round_trip else part
                row += len(lists)

    return docs.select("doc_id", "text").mapInArrow(frugal(run), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>{', text string' * round_trip}")


def decode_documents(encoded_docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids, text``: what ``ids`` stand for, for every row of a table with ``doc_id`` and ``ids``.

    Null or no ids give an empty text; repeated rows are decoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_text(batch, definition)

    kept = encoded_docs.select("doc_id", "ids")
    return kept.mapInArrow(frugal(run), f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
