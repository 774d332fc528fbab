"""The conversation trie against plain sets of prefixes, on chats made up for the test."""

import hashlib
import random

import pytest

from quarry.llm import prefix_trie
from quarry.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, depth string"


def brute_force(chats):
    members = {}
    for conversation, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conversation)
    children, below = {}, {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
        for d in range(len(path) + 1):
            below.setdefault(path[:d], []).append(path)
    rows = []
    for path, who in members.items():
        ends = ",".join(str(c) for c in sorted(who) if len(chats[c]) == len(path))
        rows.append((
            min(who), len(path), min(members[path[:-1]]) if path else None, len(who), len(children.get(path, ())),
            sum(p not in children for p in below[path]),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below[path] if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def made_up_chats(seed, count):
    rng = random.Random(seed)
    chats = {}
    for k in range(count):
        old = rng.choice(list(chats.values())) if chats and rng.random() < 0.8 else []
        new = [(rng.choice(["user", "assistant", ""]), rng.choice(["ja", "é", "", "no " * 5])) for _ in range(rng.choice([0, 0, 1, 3, 9]))]
        chats[rng.randrange(10**12) if k % 3 else k] = [*old[: rng.randint(0, len(old))], *new]
    return chats


@pytest.mark.parametrize(("seed", "cells", "turns"), [(1, 1 << 18, 1 << 20), (2, 40, 200), (3, 300, 90), (4, 1, 30)])
def test_same_as_plain_prefixes(spark, monkeypatch, seed, cells, turns):
    monkeypatch.setattr(prefix_trie, "CELLS", cells)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TASK", turns)
    monkeypatch.setattr(prefix_trie, "FEWEST_ROWS", 3)
    chats = made_up_chats(seed, 300)
    rows = [(c, k if k else None, role or None, text or None, "", "") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(chats)


def test_without_conversations_and_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    (root,) = conversation_trie(none, spark.createDataFrame([(5,), (3,), (5,)], "conv_id bigint")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())
