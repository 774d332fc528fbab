"""Hard negatives against a comparison of all pairs, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as module
from quarry.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, rank string"


def brute_force(rows, every, k=5):
    usable = [
        (i, [math.floor(256 * x) for x in vector], label) for i, vector, label, *_ in rows
        if vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for anchor, one, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(one, other)), i, kind == label) for i, other, kind in usable if i != anchor)
        for positive, its_id, _ in [x for x in scored if x[2]][:k]:
            hard = [(i, -s) for s, i, same in scored if not same and 80 * -positive <= 100 * -s <= 100 * -positive]
            out += [(anchor, its_id, rank, i, -positive, s) for rank, (i, s) in enumerate(hard[:k], 1)]
    return sorted(out)


def vectors(seed, dims, count):
    rng = random.Random(seed)
    rows, centre = [], None
    for i in range(count):
        if i % 9 == 0:
            centre = [rng.gauss(0, rng.choice([0.2, 1, 5])) for _ in range(dims)]
        spread = rng.choice([0, 0, 0.01, 0.3])
        # Eighths are exact as floats, so that both sides start from the same numbers.
        rows.append((i, [round(8 * (x + rng.gauss(0, spread))) / 8 for x in centre], rng.choice([1, 1, 2, 3]), "", ""))
    return rows


@pytest.mark.parametrize(("seed", "dims", "bucket"), [(1, 8, 16), (2, 3, 1024), (3, 30, 7)])
def test_same_as_all_pairs(spark, monkeypatch, seed, dims, bucket):
    monkeypatch.setattr(module, "BUCKET", bucket)
    monkeypatch.setattr(module, "FEW_ROWS", 100)
    rows = vectors(seed, dims, 400)
    rows += [
        (1000, None, 1, "", ""), (1001, [1.0] * dims, None, "", ""), (1002, [float("nan")] * dims, 1, "", ""),
        (1005, [float("inf")] * dims, 1, "", ""), (1010, [None] * dims, 2, "", ""), (1020, [0.0] * dims, 2, "", ""), (1025, [1.0], 2, "", ""),
    ]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5)


def test_without_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_ranges_spare_most_rows():
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1000, 16)) * np.geomspace(1, 0.1, 16)
    vectors = np.rint(1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)
    bucket = module.Bucket(np.arange(1000), np.zeros(1000), vectors)
    length = float((vectors[5] ** 2).sum() ** 0.5)
    for share in (0.95, 0.8):
        least = int(share * length**2)
        left = bucket.in_range(vectors[5], length, least)
        reached = np.flatnonzero(vectors @ vectors[5] >= least)
        assert set(reached) <= set(range(1000) if left is None else left)
    assert len(bucket.in_range(vectors[5], length, int(0.95 * length**2))) < 200
