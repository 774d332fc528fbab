"""Regression against numpy's least squares, and the view model on held-out videos."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.regression import linear_regression
from quarry.plans.music import FEATURES, stream_regression_job
from quarry.plans.view_model import view_prediction, view_prediction_job


def test_same_fit_as_numpy(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/tracks.parquet").select("streams", *FEATURES.values()).dropna().collect()
    data = np.array([tuple(r) for r in rows], float)
    y, x = data[:, 0], np.column_stack([np.ones(len(data)), data[:, 1:]])
    coef, rss, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(rss[0] / (len(y) - 8) * np.diag(np.linalg.inv(x.T @ x)))
    found = stream_regression_job(spark, small_dir).collect()
    assert [r.term for r in found] == ["intercept", *FEATURES.values()]
    assert {r.n for r in found} == {len(y)}
    assert [r.coefficient for r in found] == pytest.approx(coef.tolist(), rel=1e-7)
    assert [r.std_error for r in found] == pytest.approx(errors.tolist(), rel=1e-7)
    assert found[0].r_squared == pytest.approx(1 - rss[0] / ((y - y.mean()) ** 2).sum())
    assert found[0].standardised is None
    assert found[1].standardised == pytest.approx(coef[1] * x[:, 1].std() / y.std())


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1.0, 1.0, 2.0), (2.0, 3.0, 1.0), (5.0, 4.0, 4.0)],
        [(float(k * k), float(k), 7.0) for k in range(20)],
        [(float(k * k), float(k), 3.0 * k + 1e6) for k in range(20)],
        [(4.0, float(k), float(k * k)) for k in range(20)],
    ],
    ids=["no rows", "too few", "constant feature", "dependent features", "constant label"],
)
def test_no_unique_fit(spark, rows):
    table = spark.createDataFrame([*rows, (None, 1.0, 1.0)], "y double, a double, b double")
    found = linear_regression(table, "y", ["a", "b"]).collect()
    assert [tuple(r) for r in found] == [(t, None, None, None, None, len(rows)) for t in ("intercept", "a", "b")]


def test_view_model_ranks_videos_it_has_not_seen(spark, small_dir):
    videos = spark.read.parquet(f"{small_dir}/videos.parquet")
    views = {r.video_id: r.video_view_count for r in videos.collect()}
    found = {r.video_id: r.probability for r in view_prediction_job(spark, small_dir).collect()}
    assert sorted(found) == sorted(k for k in views if k % 5 == 0)
    assert all(0 <= p <= 1 for p in found.values())
    cut = np.quantile([v for k, v in views.items() if k % 5 and v is not None], 0.75)
    high = np.array([p for k, p in found.items() if views[k] is not None and views[k] > cut])
    rest = np.array([p for k, p in found.items() if views[k] is not None and views[k] <= cut])
    assert (high[:, None] > rest).mean() + (high[:, None] == rest).mean() / 2 >= 0.75


def test_views_of_new_videos_change_nothing(spark, tiny_dir):
    videos = spark.read.parquet(f"{tiny_dir}/videos.parquet")
    counts = [c for c in videos.columns if c.endswith("_count")]
    changed = videos.withColumns({c: F.when(F.col("video_id") % 5 == 0, F.lit(10**9)).otherwise(F.col(c)) for c in counts})
    before, after = (sorted(map(tuple, view_prediction(v).collect())) for v in (videos, changed))
    assert before == after


def test_view_model_without_known_views(spark, small_dir):
    videos = spark.read.parquet(f"{small_dir}/videos.parquet").where("video_id % 5 = 0")
    assert {r.probability for r in view_prediction(videos).collect()} == {0.25}
