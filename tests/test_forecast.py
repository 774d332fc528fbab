"""Least-squares fitting and the daily demand forecast against numpy on the same rows."""

import datetime as dt

import numpy as np
import pytest

from quarry.plans import airline_models
from quarry.plans.airline_models import least_squares


def test_least_squares_recovers_exact_coefficients(spark):
    # y = 3 + 2 x1 - 0.5 x2 exactly; x3 is always 0 (rank-deficient); one row has a NULL.
    rows = [(float(i), float(i % 3), 0.0, 3 + 2 * i - 0.5 * (i % 3)) for i in range(20)]
    rows.append((1.0, None, 0.0, 100.0))
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")
    coef = least_squares(df, ["x1", "x2", "x3"], ["y"])["y"]
    assert coef == pytest.approx([3.0, 2.0, -0.5, 0.0], abs=1e-9)


def test_forecast_fits_the_daily_series(spark, tiny_dir):
    result = airline_models.demand_forecast_job(spark, tiny_dir)
    rows = result.collect()
    history = [r for r in rows if not r.is_forecast]
    future = [r for r in rows if r.is_forecast]
    assert len(future) == 14
    assert [r.date for r in rows] == sorted(r.date for r in rows)
    first = history[0].date
    assert future[0].date == history[-1].date + dt.timedelta(days=1)

    def design(day):
        t = (day - first).days
        weekday = (day.isoweekday() % 7) + 1  # Spark's dayofweek: Sunday is 1
        return [1.0, float(t)] + [1.0 if weekday == d else 0.0 for d in range(2, 8)]

    x = np.array([design(r.date) for r in history])
    y = np.array([float(r.ticket_count) for r in history])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    expected = np.maximum(np.array([design(r.date) for r in rows]) @ coef, 0.0)
    got = np.array([r.predicted_tickets for r in rows])
    assert np.allclose(got, expected, rtol=1e-6, atol=1e-6)
    assert all(r.ticket_count is None for r in future)
