"""The chi-square test and expected counts against a plain-Python computation over the
complete grid of label pairs, on small tables with absent pairs, NULL labels and a label
that holds most of the rows."""

import math
import random

import pytest

from quarry.operators.contingency import chi_square, expected_counts


def _brute_force(pairs, correction=True, minimum=5.0):
    kept = [(r, c) for r, c in pairs if r is not None and c is not None]
    rows = sorted({r for r, _ in kept})
    cols = sorted({c for _, c in kept})
    n = len(kept)
    observed = {(r, c): 0 for r in rows for c in cols}
    for p in kept:
        observed[p] += 1
    row_total = {r: sum(observed[(r, c)] for c in cols) for r in rows}
    col_total = {c: sum(observed[(r, c)] for r in rows) for c in cols}
    expected = {(r, c): row_total[r] * col_total[c] / n for r in rows for c in cols}
    dof = max(len(rows) - 1, 0) * max(len(cols) - 1, 0)
    chi2 = 0.0
    if dof > 0:
        for cell, e in expected.items():
            diff = abs(observed[cell] - e)
            if correction and dof == 1:
                diff = max(diff - 0.5, 0.0)
            chi2 += diff * diff / e
    low = any(e < minimum for e in expected.values())
    return chi2, dof, n, low, observed, expected


def _tables():
    rng = random.Random(11)
    yield "two-by-two, one pair absent", [("a", "x")] * 9 + [("a", "y")] * 4 + [("b", "x")] * 7
    yield "two-by-two, full", [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 15
    yield "two-by-two, near independent", [("a", "x")] * 50 + [("a", "y")] * 51 + [("b", "x")] * 49 + [("b", "y")] * 50
    yield "two-by-two, diagonal only", [("a", "x")] * 6 + [("b", "y")] * 3
    sparse = [(rng.choice("pqrs"), rng.choice("uvwxy")) for _ in range(60)]
    sparse = [p for p in sparse if p != ("p", "u") and p != ("s", "y")]
    yield "four-by-five with absent pairs", sparse
    hot = [("hot", rng.choice("xyz")) for _ in range(300)] + [(rng.choice("ab"), rng.choice("xy")) for _ in range(30)]
    yield "hot label", hot
    yield "null labels dropped", [("a", "x"), ("a", None), (None, "y"), ("b", "y"), ("b", "x"), ("a", "y")] * 4
    yield "one row label", [("a", "x")] * 3 + [("a", "y")] * 8


TABLES = list(_tables())


@pytest.mark.parametrize("name,pairs", TABLES, ids=[t[0] for t in TABLES])
@pytest.mark.parametrize("correction", [True, False])
def test_chi_square_matches_brute_force(spark, name, pairs, correction):
    df = spark.createDataFrame(pairs, "r string, c string")
    got = chi_square(df, "r", "c", correction=correction).first()
    chi2, dof, n, low, _, _ = _brute_force(pairs, correction)
    assert got.dof == dof and got.n == n and got.low_expected == low
    assert math.isclose(got.chi2, chi2, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("name,pairs", TABLES[:6], ids=[t[0] for t in TABLES[:6]])
def test_expected_counts_match_brute_force(spark, name, pairs):
    df = spark.createDataFrame(pairs, "r string, c string")
    _, _, _, _, observed, expected = _brute_force(pairs)
    got = {(x.r, x.c): (x.observed, x.expected, x.below_minimum) for x in expected_counts(df, "r", "c").collect()}
    assert set(got) == set(observed)
    for cell, (o, e, below) in got.items():
        assert o == observed[cell]
        assert math.isclose(e, expected[cell], rel_tol=1e-12)
        assert below == (expected[cell] < 5.0)
