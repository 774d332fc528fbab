"""Exact de-duplication against grouping in plain Python, on texts made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from quarry.llm.exact_dedup import _merged, build_directory, exact_groups, index_texts

SCHEMA = "doc_id bigint, text string, key string"


def brute_force(rows):
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc))
    out = []
    for body, members in groups.items():
        keep = min(members)[1]
        out += [(d, keep, len(members), d == keep, hashlib.sha256(body.encode()).hexdigest()) for _, d in members]
    return sorted(out)


@pytest.mark.parametrize("capacity", [1 << 28, 500])
def test_groups(spark, capacity):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é\n\t ", k=rng.randint(0, 12))) for _ in range(600)] + [None, "", " ", "x" * 50_000] + ["one text"] * 400
    rows = [(i, text, "clashing column") for i, text in zip(rng.sample(range(10**9), len(texts)), texts, strict=True)]
    found = exact_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), capacity).collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_repeated_rows_keep_one(spark):
    rows = [(1, "a b", ""), (1, "a b", ""), (None, "ab", ""), (None, "c", "")]
    found = exact_groups(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.group_size, r.kept) for r in found.collect()) == [(1, True), (3, False), (3, False), (3, True)]
    assert exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lookup_in_one_bucket(spark):
    rows = [(k, f"text {k % 50}", "") for k in range(200)]
    index = index_texts(spark.createDataFrame(rows, SCHEMA), 60)
    assert len(index.directory) > 4
    assert [tuple(r) for r in index.find(spark, "te xt\n7").collect()] == [(7, 4)]
    assert index.find(spark, "other").isEmpty()


def test_directory_splits_only_overfull_buckets():
    directory = build_directory(np.array([9, 9, 1, 1, 1, 1, 1, 1]), 10)
    assert len(directory) == 8
    assert len(set(directory.tolist())) == 4
    assert len(set(directory[4:].tolist())) == 1
    assert build_directory(np.array([1, 1]), 10).tolist() == [0]


def test_texts_that_share_a_key_stay_apart():
    chain = []
    for k, body in enumerate([b"x", b"y", b"x"]):
        _merged(chain, {"body": body, "n_points": 1, "doc_id": k, "row": k, "copies": 1})
    assert [(x["body"], x["doc_id"], x["copies"]) for x in chain] == [(b"x", 0, 2), (b"y", 1, 1)]
