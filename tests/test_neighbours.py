import os
from collections import defaultdict

import numpy as np
import pytest

from quarry.operators.neighbours import cells_within, nearest_rows, plan_cuts
from quarry.plans import music as M

SCHEMA = "id bigint, name string, x double, y double, z double"


def _by_brute_force(rows, k):
    """Distances to the nearest k rows of another label, per id."""
    ids, names = [r[0] for r in rows], np.array([str(r[1]) for r in rows])
    points = np.array([r[2:] for r in rows], dtype=float)
    return {
        i: np.sort(np.sqrt(((points[names != names[n]] - points[n]) ** 2).sum(axis=1)))[:k] for n, i in enumerate(ids)
    }


def _assert_nearest(df, rows, k, key="id", neighbour="neighbour"):
    got = defaultdict(list)
    for r in df.collect():
        got[r[key]].append((r["position"], r[neighbour], r["distance"]))
    names, points = {r[0]: r[1] for r in rows}, {r[0]: np.array(r[2:], dtype=float) for r in rows}
    for i, expected in _by_brute_force(rows, k).items():
        found = sorted(got[i])
        assert [position for position, _, _ in found] == list(range(1, len(expected) + 1))
        assert np.allclose([distance for _, _, distance in found], expected, atol=1e-9)
        assert len({other for _, other, _ in found}) == len(found)
        assert all(names[other] != names[i] for _, other, _ in found)
        assert all(abs(np.linalg.norm(points[other] - points[i]) - distance) < 1e-9 for _, other, distance in found)


@pytest.mark.parametrize("cell_rows", [8, 64, 4096])
def test_equals_brute_force(spark, cell_rows):
    random = np.random.default_rng(5)
    points = np.round(random.normal(size=(600, 3)), 1)
    points[:200] = points[0]
    points[200:260, 1:] = 0
    names = [f"song {n}" for n in random.integers(0, 300, size=600)]
    names[150:330] = ["one song"] * 180
    rows = [(n, names[n], *map(float, points[n])) for n in range(600)]
    _assert_nearest(nearest_rows(spark.createDataFrame(rows, SCHEMA), "id", ["x", "y", "z"], "name", 5, cell_rows), rows, 5)


def test_odd_rows(spark):
    rows = [(1, None, 0.0, 0.0, 0.0), (2, None, 0.0, 0.0, 1.0), (3, "a", 0.0, -0.0, 3.0)]
    unusable = [(4, "b", None, 0.0, 0.0), (5, "c", float("nan"), 0.0, 0.0), (6, "d", float("inf"), 0.0, 0.0)]
    got = nearest_rows(spark.createDataFrame(rows + unusable, SCHEMA), "id", ["x", "y", "z"], "name", 2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, 3.0), (2, 1, 3, 2.0), (3, 1, 2, 2.0), (3, 2, 1, 3.0)]
    assert nearest_rows(spark.createDataFrame([], SCHEMA), "id", ["x", "y", "z"], "name").collect() == []


def test_asked_cells_without_an_answer(spark):
    """The last row of the left cluster lies on the edge of the right one's cell, which has nothing near enough."""
    rows = [(n, f"song {n}", n % 8 / 10 + 100 * (n // 8), 0.0, 0.0) for n in range(16)]
    _assert_nearest(nearest_rows(spark.createDataFrame(rows, SCHEMA), "id", ["x", "y", "z"], "name", 1, 8), rows, 1)


def test_cells_cover_every_near_point():
    random = np.random.default_rng(7)
    points = random.integers(0, 6, size=(400, 2)).astype(float)
    cuts = plan_cuts(points, 4)
    own = cells_within(points, np.full(400, -1.0), cuts)[1]
    assert len(own) == 400 and len(set(own)) > 8
    row, cell = cells_within(points, np.full(400, 1.5), cuts)
    asked = set(zip(row.tolist(), cell.tolist()))
    near = np.linalg.norm(points[:, None] - points[None], axis=2) <= 1.5
    assert all((i, own[j]) in asked for i, j in zip(*np.nonzero(near)))
    assert len(asked) == len(row) < 400 * 16


def test_similar_tracks(spark, small_dir):
    tracks = spark.read.parquet(os.path.join(small_dir, "tracks.parquet"))
    used = tracks.dropna(subset=list(M.SOUND)).toPandas()
    features = used[list(M.SOUND)].astype(float)
    scaled = (features - features.mean()) / features.std()
    songs = used["track_name"].str.strip(" ").str.lower() + "\n" + used["artist_name"].str.strip(" ").str.lower()
    rows = [(i, song, *point) for i, song, point in zip(used["track_id"].tolist(), songs, scaled.to_numpy())]
    _assert_nearest(M.similar_tracks(tracks), rows, 10, "track_id", "similar_track_id")
