"""The Jaccard join and MinHash groups against a comparison of all pairs, on texts made up for the test."""

import random
import re

import pyarrow as pa
import pytest

from quarry.llm import jaccard_join, set_links
from quarry.llm.jaccard_join import allocate, jaccard_components
from quarry.llm.minhash import near_duplicate_groups
from quarry.llm.set_links import Join, linked_components

SCHEMA = "doc_id bigint, text string, n_shingles string"


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, join):
    sets = [shingles(text, join.words) for _, text, _ in rows]
    component = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and join.bottom * both >= join.top * len(sets[a] | sets[b]):
                old, new = component[a], component[b]
                component = [new if c == old else c for c in component]
    low = {c: min(rows[k][0] for k, x in enumerate(component) if x == c) for c in component}
    return sorted((rows[k][0], len(sets[k]), low[component[k]]) for k in range(len(rows)))


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéß", k=rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for _ in range(40):
        base = rng.choices(words, k=int(rng.choice([4, 20, 80, 400]) * rng.uniform(0.7, 1.5)))
        for _ in range(rng.choice([1, 1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(rng.choice([" ", "\t", "\n \r"]).join(copy))
    rows += [None, "", " \n", "one", "ONE", "one two", "a b c d", rows[0], rows[0].upper()]
    ids = rng.sample(range(10**12), len(rows))
    return [(i, text, "clashing column") for i, text in zip(ids, rows, strict=True)]


@pytest.mark.parametrize("method", [jaccard_components, near_duplicate_groups])
@pytest.mark.parametrize(("seed", "join", "block"), [(1, Join(3, 90), 1 << 18), (2, Join(5, 80), 100)])
def test_same_components_as_all_pairs(spark, monkeypatch, method, seed, join, block):
    monkeypatch.setattr(set_links, "BLOCK", block)
    monkeypatch.setattr(set_links, "PAIRS_PER_TASK", 3)
    rows = made_up_rows(seed)
    found = method(spark.createDataFrame(rows, SCHEMA), join).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, join)


def test_low_thresholds(spark):
    rows, join = made_up_rows(3), Join(1, 50)
    assert sorted(map(tuple, jaccard_components(spark.createDataFrame(rows, SCHEMA), join).collect())) == brute_force(rows, join)


@pytest.mark.parametrize("block", [1 << 18, 40])
def test_one_group_of_everything(spark, monkeypatch, block):
    """Whatever an index deals to a group is told apart exactly: chains, stars and strangers."""
    monkeypatch.setattr(set_links, "BLOCK", block)
    rng, join = random.Random(9), Join(1, 80)
    rows = []
    for k in range(30):
        words = [f"w{k}x{i}" for i in range(20)]
        for _ in range(rng.choice([1, 2, 5])):
            words[rng.randrange(20)] = f"new{len(rows)}"
            rows.append((len(rows) * 7 % 101, " ".join(words), ""))
    rows.sort()
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows], "row bigint, text string")
    sets = spark.createDataFrame(
        [(i, len(x), set_links.parity(x).tobytes()) for (i, _, _), x in
         zip(rows, set_links.shingle_sets(pa.array([t for _, t, _ in rows]), 1), strict=True)], "row bigint, n_shingles bigint, bitmap binary",
    )
    groups = docs.selectExpr("1L as group", "row as node")
    found = dict(map(tuple, linked_components(groups, sets, docs, join, "test").collect()))
    assert [(i, found.get(i, i)) for i, _, _ in rows] == [(i, low) for i, _, low in brute_force(rows, join)]


def test_similar_texts_without_links_are_not_compared_once_per_table(spark, monkeypatch):
    """Texts with a long passage in common meet in dozens of MinHash tables, but are dealt out only a few times."""
    meet, dealt = set_links._meet, []

    def counted(rows, *args):
        dealt.append(rows.count())
        return meet(rows, *args)

    monkeypatch.setattr(set_links, "_meet", counted)
    passage = " ".join(f"common{k}" for k in range(90))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{k}" for k in range(15)), "") for i in range(150)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), Join(4, 80)).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, Join(4, 80))
    assert 150 < sum(dealt) < 40 * 150


def test_deletion_neighbourhoods_lose_no_link(spark, monkeypatch):
    """Large collections get such an index; here it is asked for with few rows."""
    huge = 10**9
    assert allocate(Join(3, 90), huge, 100, 159)[1] > 0
    assert allocate(Join(3, 90), 1000, 100, 159)[1] == 0
    join, rows = Join(3, 90), made_up_rows(4)
    described = jaccard_join._described
    monkeypatch.setattr(jaccard_join, "_described", lambda join, _: described(join, huge))
    found = jaccard_components(spark.createDataFrame(rows, SCHEMA), join).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, join)


@pytest.mark.parametrize("method", [jaccard_components, near_duplicate_groups])
def test_empty_table_and_repeated_ids(spark, method):
    assert method(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a b c d e f", ""), (1, "a b c d e f", ""), (1, "x y z u v w", ""), (None, "a b c d e f", ""), (None, "other", "")]
    found = method(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 1)] * 3 + [(None, 1, None), (None, 2, 1)]
