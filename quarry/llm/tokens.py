"""Token ids of whole Arrow batches of texts, where each distinct word is encoded once per worker.

A tokenizer that splits texts into words before it merges anything gives a text the ids of its words,
one after the other. So texts are cut where such a tokenizer always cuts, every word that is new to
the worker is encoded, and the ids of a batch are gathered from those of its words in numpy.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from quarry.llm.wordhash import IS_SPACE, LOWER_CASE, mix, same_spans, slices, span_hashes, text_bytes

# A worker forgets its words when they are more than this, or have more ids and letters than that.
MOST_WORDS = 1_000_000
MOST_IDS = 16_000_000
# The tokenizers library keeps much about each word until a call ends, so a call gets this many.
WORDS_PER_CALL = 4_096
# White space other than the six ASCII characters, in UTF-8.
RARE_SPACE = re.compile(
    b"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)

_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[list(b".,;:!?")] = True


class WordCache:
    """Ids of words, found by the words' hashes.

    A word whose hash stands for another word goes on to the next hash of its own, so words of equal
    hash keep their ids apart.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.hashes, self.pool, self.letters = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint8)
        # By word: where its ids start, their number, where its letters start, their number.
        self.places = np.zeros((0, 4), np.int64)

    def _add(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        found = self.encode([x.decode() for x in words])
        n_ids, n_letters = np.fromiter(map(len, found), np.int64, len(found)), ends - starts
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(n_ids.sum()))
        places = np.stack([
            len(self.pool) + np.cumsum(n_ids) - n_ids, n_ids, len(self.letters) + np.cumsum(n_letters) - n_letters, n_letters,
        ], axis=1)
        order = np.argsort(both := np.concatenate((self.hashes, hashes)), kind="stable")
        self.hashes, self.places = both[order], np.concatenate((self.places, places))[order]
        self.pool = np.concatenate((self.pool, flat))
        self.letters = np.concatenate((self.letters, np.frombuffer(b"".join(words), np.uint8)))

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.hashes, hashes)
        place[place == len(self.hashes)] = 0
        return place, self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def _taken(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, distinct: np.ndarray) -> np.ndarray:
        """Which of the words, each with a hash of its own, find another word under it."""
        place, known = self._find(distinct)
        there = self.places[place[known]]
        taken = np.zeros(len(distinct), bool)
        equal = there[:, 3] == lengths[known]
        equal[equal] = same_spans(data, starts[known][equal], self.letters, there[equal, 2], lengths[known][equal])
        taken[known] = ~equal
        return taken

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of all words end to end, and where those of each word start."""
        if len(self.hashes) > MOST_WORDS or len(self.pool) + len(self.letters) > MOST_IDS:
            self.clear()
        hashes, lengths = span_hashes(data, starts, ends), ends - starts
        while True:
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            lead = first[which]
            other = (lengths != lengths[lead]) | self._taken(data, starts[first], lengths[first], distinct)[which]
            other[~other] = ~same_spans(data, starts[~other], data, starts[lead[~other]], lengths[~other])
            if not other.any():
                break
            hashes[other] = mix(hashes[other] + np.uint64(1))
        _, known = self._find(distinct)
        if not known.all():
            new = first[~known]
            self._add(data, distinct[~known], starts[new], ends[new])
        place = self._find(distinct)[0][which]
        begins, n_ids = self.places[place, 0], self.places[place, 1]
        offsets = np.concatenate(([0], np.cumsum(n_ids)))
        return self.pool[np.repeat(begins - offsets[:-1], n_ids) + np.arange(offsets[-1])], offsets


def cut_words(data: np.ndarray, offsets: np.ndarray, keep_space: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: pieces of the texts that never share a token, by text.

    Cuts fall between white space and what stands before it, and between a letter or digit and a full
    stop, comma or the like, all of them ASCII. With ``keep_space``, white space belongs to the word
    after it; without, it is in no piece.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _ALNUM[data[:-1]] & _STOPS[data[1:]]
    cut[1:-1] |= space[1:] & ~space[:-1] if keep_space else space[1:] != space[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    if not keep_space:
        words = ~space[starts]
        starts, ends = starts[words], ends[words]
    return starts, ends, np.searchsorted(starts, offsets)


def encoded(column: pa.Array, cache: WordCache, *, keep_space: bool, any_case: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(ids, offsets)`` of some texts at a time, in order; ``offsets`` has one more entry than texts.

    ``any_case`` says that the tokenizer takes capital letters for small ones.
    """
    data, texts = text_bytes(column)
    for first, last in slices(texts):
        part, offsets = data[texts[first] : texts[last]], texts[first : last + 1] - texts[first]
        raw = part.tobytes()
        if any_case and b"<|" not in raw:  # the names of special tokens keep their case
            part = LOWER_CASE[part]
        if keep_space and RARE_SPACE.search(raw):
            # Other white space may join with the ASCII kind, so these texts are not cut.
            starts, ends, edges = offsets[:-1], offsets[1:], np.arange(len(offsets))
        else:
            starts, ends, edges = cut_words(part, offsets, keep_space)
        ids, places = cache.ids(part, starts, ends)
        yield ids, places[edges]


@lru_cache(2)
def word_tokenizer(definition: str) -> WordCache:
    """The cache of a worker for a tokenizer that drops white space and case, given as its JSON text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> list[list[int]]:
        parts = (words[k : k + WORDS_PER_CALL] for k in range(0, len(words), WORDS_PER_CALL))
        return [x.ids for part in parts for x in tokenizer.encode_batch(part, add_special_tokens=False)]

    return WordCache(encode)


def document_ids(column: pa.Array, definition: str, end_id: int) -> Iterator[np.ndarray]:
    """The ids of each text, with ``end_id`` behind them, as unsigned 32-bit integers."""
    for ids, offsets in encoded(column, word_tokenizer(definition), keep_space=False, any_case=True):
        last = np.array([end_id], np.uint32)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            yield np.concatenate((ids[a:b], last))
