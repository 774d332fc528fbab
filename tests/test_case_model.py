import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans.case_model import case_forecast
from tests.conftest import data_root

SCHEMA = "continent string, location string, date date, new_cases bigint"
END = dt.date(2021, 3, 31)


def _day(before: int) -> dt.date:
    return END - dt.timedelta(days=before)


def _wave(before: int, peak: float = 5000.0) -> int:
    """A made-up outbreak that peaked 30 days before the end."""
    return round(peak * math.exp(-((30 - before) ** 2) / 800))


@pytest.fixture(scope="module")
def panel():
    rows = [("Europe", "Wave", _day(b), _wave(b)) for b in range(90)]
    rows += rows[:5]
    rows += [("Asia", "Sparse", _day(b), 10 if b % 2 else None) for b in (14, 15, 17, 60)]
    rows += [("Asia", "Silent", _day(80), 4000), ("Asia", "Unknown", _day(20), None), ("Asia", "Corrected", _day(16), -50)]
    rows += [("Africa", "New", _day(b), 7) for b in range(10)]
    rows += [(None, "World", _day(b - 3), 99) for b in range(90)]
    return rows


def _forecast(spark, rows):
    return {(r.location, r.date): r for r in case_forecast(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_each_country_gets_known_and_coming_days(spark, panel):
    got = _forecast(spark, panel)
    names = {"Wave", "Sparse", "Silent", "Unknown", "Corrected"}
    assert set(got) == {(name, _day(b)) for name in names for b in range(-14, 14)}
    assert all(r.held_out == (r.date <= END) and r.predicted_cases >= 0 for r in got.values())
    assert got["Sparse", _day(0)].predicted_cases == 10
    assert {got[name, _day(0)].predicted_cases for name in ("Silent", "Unknown", "Corrected")} == {0}


def test_a_wave_is_followed_past_its_peak(spark, panel):
    got = _forecast(spark, panel)
    for before in (13, 7, 0, -7, -14):
        assert got["Wave", _day(before)].predicted_cases == pytest.approx(_wave(before), rel=0.05, abs=3)


def test_held_out_days_do_not_know_their_figures(spark, panel):
    changed = [(c, l, d, n if d <= _day(14) else 123456) for c, l, d, n in panel]
    before, after = _forecast(spark, panel), _forecast(spark, changed)
    for key, row in before.items():
        if row.held_out:
            assert after[key].predicted_cases == pytest.approx(row.predicted_cases, rel=1e-9)


def test_no_rows(spark):
    assert _forecast(spark, []) == {}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_better_than_repeating_the_last_week(spark, scale):
    cases = spark.read.parquet(os.path.join(data_root(), scale, "epi_cases.parquet")).where("continent is not null").dropDuplicates(["location", "date"])
    end = cases.agg(F.max("date")).first()[0]
    start = end - dt.timedelta(days=13)
    week = cases.where(F.col("date").between(start - dt.timedelta(days=7), start - dt.timedelta(days=1)))
    repeated = week.groupBy("location").agg(F.avg("new_cases").alias("repeated"))
    both = case_forecast(cases).where("held_out").join(cases.where("new_cases is not null"), ["location", "date"]).join(repeated, "location", "left")
    ours, plain = both.agg(
        F.sum(F.abs(F.col("predicted_cases") - F.col("new_cases"))), F.sum(F.abs(F.coalesce("repeated", F.lit(0)) - F.col("new_cases")))
    ).first()
    assert ours <= 0.5 * plain
