"""Token operators against the tokenizers library, on texts made up for the test."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import tokens
from quarry.llm.bpe import TokenTexts, decode_documents, encode_documents
from quarry.llm.packing import pack_documents, piece_lengths
from quarry.llm.token_store import build_seeds, find_document, find_slots, read_document, read_token_store, write_token_store
from quarry.llm.wordhash import mix

SCHEMA = "doc_id bigint, text string, ids string"
LETTERS = [*"aabbcdeéßſİ'.,;:!?<|> \n\t\x1c\x85\xa0　́٣½—漢😀_12", "<|endoftext|>", "'ll", "'S", " the", "ing"]


def definition(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["".join(rng.choices(LETTERS, k=rng.choice([0, 3, 30, 300, 3000]))) for _ in range(400)]
    texts += [None, "", " ", "a" * 30_000, "word " * 20_000]
    # Words that are opposites of each other letter by letter, which polynomial hashes cannot tell apart.
    parity = [bin(k).count("1") % 2 for k in range(1024)]
    texts += ["".join("ab"[x] for x in parity) + " " + "".join("ba"[x] for x in parity)]
    return [(i, text, "clashing column") for i, text in zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)]


def test_byte_pairs(spark, rows):
    stated = definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(stated)
    table = spark.createDataFrame(rows, SCHEMA)
    found = encode_documents(table, stated, round_trip=True).collect()
    assert len(found) == len(rows)
    assert sorted(decode_documents(encode_documents(table, stated), stated).collect()) == sorted(found)
    texts = {doc: text or "" for doc, text, _ in rows}
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids
        assert row.text == library.decode(ids, skip_special_tokens=False) == texts[row.doc_id]


def test_broken_characters_decode_like_the_library():
    stated = definition("byte_bpe_50k.json")
    texts, library, rng = TokenTexts(json.loads(stated)), Tokenizer.from_str(stated), random.Random(1)
    for _ in range(200):
        ids = rng.choices(range(300), k=12)
        assert texts.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_token_store(spark, rows, tmp_path):
    stated = definition("word_bpe_49k.json")
    library = Tokenizer.from_str(stated)
    write_token_store(spark.createDataFrame(rows, SCHEMA), stated, 1, str(tmp_path / "store"))
    found = {r.doc_id: r for r in read_token_store(spark, str(tmp_path / "store")).collect()}
    start = 0
    for doc, text, _ in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[doc].start, found[doc].ids) == (start, ids.tobytes())
        start += len(ids)
    for doc in random.Random(1).sample(sorted(found), 3):
        assert read_document(spark, str(tmp_path / "store"), doc).tobytes() == found[doc].ids
    assert read_document(spark, str(tmp_path / "store"), 2 * 10**12) is None
    shard = spark.read.parquet(str(tmp_path / "store")).first().asDict()
    key = shard["keys"][0]
    assert find_document(shard, key)[1].tobytes() == found[key].ids
    assert sum(find_document(shard, k) is not None for k in range(2 * 10**12, 2 * 10**12 + 1000)) <= 1


def test_token_store_with_repeated_and_missing_ids(spark, tmp_path):
    stated = definition("word_bpe_49k.json")
    table = spark.createDataFrame([(1, "a", ""), (1, "b c", ""), (None, None, ""), (None, "d", "")], SCHEMA)
    write_token_store(table, stated, 1, str(tmp_path / "store"))
    assert sorted(len(r.ids) // 4 for r in read_token_store(spark, str(tmp_path / "store")).collect()) == [1, 2, 2, 3]
    write_token_store(table.limit(0), stated, 1, str(tmp_path / "none"))
    assert read_token_store(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 10, 5000])
def test_hash_is_perfect_and_minimal(n):
    keys = mix(np.arange(n, dtype=np.uint64))
    assert sorted(find_slots(keys, build_seeds(keys), n).tolist()) == list(range(n))


def test_packing(spark, rows):
    stated = definition("word_bpe_49k.json")
    library = Tokenizer.from_str(stated)
    found = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(7), stated, 2).collect()
    documents, sequences = {}, {}
    for row in found:
        documents.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    assert len(documents) == len(rows)
    for doc, text, _ in rows:
        pieces = sorted(documents[doc], key=lambda r: r.start)
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(p.ids for p in pieces) == ids.tobytes()
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p.length for p in pieces) <= 4096
    total = sum(r.length for r in found)
    assert len(sequences) <= 1.02 * total / 4096 + 1


def test_pieces_waste_little():
    for total in range(1, 9000, 7):
        lengths = piece_lengths(total)
        assert sum(lengths) == total
        assert sum(4096 / (4096 // n) - n for n in lengths) < 20
        assert len(lengths) <= total // 4096 + 6


def test_pack_empty_and_repeated(spark):
    stated = definition("word_bpe_49k.json")
    assert pack_documents(spark.createDataFrame([], SCHEMA), stated, 2).count() == 0
    found = pack_documents(spark.createDataFrame([(1, "a", ""), (1, "a", ""), (None, None, "")], SCHEMA), stated, 2).collect()
    assert sorted(r.length for r in found) == [1, 2, 2]
    assert zlib.crc32(found[0].ids) >= 0


def test_words_of_equal_hash_keep_their_ids(monkeypatch):
    monkeypatch.setattr(tokens, "span_hashes", lambda data, starts, ends: (ends - starts).astype(np.uint64))
    cache = tokens.WordCache(lambda words: [list(map(ord, x)) for x in words])
    for text in ("ab cd ab e", "cd xy ab f e", "zz " + "q" * 70 + " " + "r" * 70):
        words = text.encode().split()
        ends = np.cumsum([len(x) for x in words])
        ids, _ = cache.ids(np.frombuffer(b"".join(words), np.uint8), ends - [len(x) for x in words], ends)
        assert ids.tolist() == list(b"".join(words))
