"""Small hand-built inputs for the numeric and NULL rules of the operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.functions.columns import local_day, parse_count, percentage
from quarry.operators.contingency import chi_square, contingency
from quarry.operators.distributions import chi2_upper_tail
from quarry.operators.moments import composite_score, correlations, zscores
from quarry.operators.ordering import Key, exact_percentiles, global_rank, ntile
from quarry.operators.ranktests import kruskal_wallis, rank_sums
from quarry.plans import airline, epidemic
from quarry.plans.video import kruskal_from_rank_sums


def test_recorded_rank_sums_give_recorded_h(spark):
    sums = spark.createDataFrame(
        [("0-10 sec", 2099, 182229908668.3583), ("11-30 sec", 6783, 628897365263.25),
         ("31-60 sec", 10201, 926445703390.3441)],
        "video_length_category string, group_size long, rank_squared_over_size double",
    )
    row = kruskal_from_rank_sums(sums).first()
    assert row.n == 19083 and row.dof == 2
    assert round(row.h, 4) == 2.3175


def _pairs(spark, table):
    rows = [(r, c) for (r, c, n) in table for _ in range(n)]
    return spark.createDataFrame(rows, "r string, c string")


def test_chi_square_with_and_without_yates(spark):
    df = _pairs(spark, [("a", "x", 10), ("a", "y", 20), ("b", "x", 30), ("b", "y", 15)])
    assert math.isclose(chi_square(df, "r", "c").first().chi2, 6.752232, abs_tol=1e-6)
    assert math.isclose(chi_square(df, "r", "c", correction=False).first().chi2, 8.035714, abs_tol=1e-6)


def test_chi_square_zero_dof(spark):
    df = _pairs(spark, [("a", "x", 5), ("a", "y", 7)])
    row = chi_square(df, "r", "c").first()
    assert row.dof == 0 and row.chi2 == 0.0 and row.p_value == 1.0


def test_tail_probability_anchors(spark):
    df = spark.createDataFrame([(3.841459, 1), (7.814728, 3), (0.0, 2), (5.0, 0)], "x double, k int")
    got = [r[0] for r in df.select(chi2_upper_tail("x", "k")).collect()]
    assert math.isclose(got[0], 0.05, abs_tol=1e-6)
    assert math.isclose(got[1], 0.05, abs_tol=1e-6)
    assert got[2] == 1.0 and got[3] == 1.0


def test_contingency_fills_absent_pairs_and_drops_null_labels(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "x"), ("a", None)], "r string, c string")
    cells = {(r.r, r.c): r.observed for r in contingency(df, "r", "c").collect()}
    assert cells == {("a", "x"): 2, ("a", "y"): 0, ("b", "x"): 0, ("b", "y"): 1}


def test_percentile_interpolates_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v long")
    assert exact_percentiles(df, {"p": "v"}, 0.75).first().p == 4.75
    empty = spark.createDataFrame([(None,)], "v long")
    assert exact_percentiles(empty, {"p": "v"}, 0.75).first().p is None


def test_strict_and_inclusive_flags(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "v long")
    cut = exact_percentiles(df, {"p": "v"}, 0.75).first().p
    assert cut == 4.0
    assert [r.v for r in df.where(F.col("v") > cut).collect()] == [5]
    assert sorted(r.v for r in df.where(F.col("v") >= cut).collect()) == [4, 5]


def test_min_and_average_ranks(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, None)], "id long, v long")
    got = {r.id: (r.rank, r.avg) for r in global_rank(df, "v", avg_rank="avg").collect()}
    assert got == {1: (1, 1.5), 2: (1, 1.5), 3: (3, 3.0), 4: (4, 4.0)}


def test_ntile_puts_extra_rows_first(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "id long")
    tiles = [r.tile for r in ntile(df, 4, [Key("id")]).orderBy("id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4]


def test_sample_and_population_z(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "v long")
    sample = [r.z for r in zscores(df, {"z": "v"}).orderBy("v").collect()]
    population = [r.z for r in zscores(df, {"z": "v"}, population=True).orderBy("v").collect()]
    assert sample == pytest.approx([-1.0, 0.0, 1.0])
    assert population == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_constant_column(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "x long, c long")
    assert correlations(df, {"r": ("x", "c")}).first().r is None
    assert {r.z for r in zscores(df, {"z": "c"}).collect()} == {None}
    scaled = zscores(df, {"z": "c"}, population=True, constant_as_zero=True)
    assert {r.z for r in scaled.collect()} == {0.0}


def test_all_null_metrics_score_zero(spark):
    df = spark.createDataFrame([(1, None, None), (2, 3, 4), (3, 5, 8)], "id long, a long, b long")
    scored = {r.id: r.composite_score for r in composite_score(df, ["a", "b"]).collect()}
    assert scored[1] == 0.0


def test_running_totals_rows_and_staged(spark):
    cases = spark.createDataFrame(
        [("Europe", "Aland", dt.date(2021, 1, d), 100) for d in range(1, 5)],
        "continent string, location string, date date, population long",
    )
    vacc = spark.createDataFrame(
        [("Aland", dt.date(2021, 1, 1), None), ("Aland", dt.date(2021, 1, 2), "5"),
         ("Aland", dt.date(2021, 1, 3), None), ("Aland", dt.date(2021, 1, 4), " 7.0")],
        "location string, date date, new_vaccinations string",
    )
    rolling = [r.rolling_people_vaccinated for r in epidemic.rolling_vaccinations(cases, vacc).collect()]
    assert rolling == [0, 5, 5, 12]
    staged = epidemic.staged_vaccinations(cases, vacc).orderBy("date").collect()
    assert [r.rolling_people_vaccinated for r in staged] == [None, 5, 5, 12]


def test_counter_text_and_percentages(spark):
    df = spark.createDataFrame(
        [("9", 10), ("10", 0), ("12.0", None), ("", 5), (" 7", 7), ("-3.7", 1), ("abc", 2)],
        "t string, d long",
    )
    rows = df.select(parse_count("t").alias("n"), percentage(parse_count("t"), "d").alias("p")).collect()
    assert [r.n for r in rows] == [9, 10, 12, None, 7, -3, None]
    assert rows[1].p is None and rows[2].p is None and rows[0].p == 90.0


def test_case_insensitive_pattern(spark):
    cases = spark.createDataFrame(
        [("IT", "Europe", "United States of Nowhere", dt.date(2020, 3, 1), 10, 5, 1, "1", "1", None)],
        "iso_code string, continent string, location string, date date, population long, "
        "total_cases long, new_cases long, total_deaths string, new_deaths string, reproduction_rate double",
    )
    assert epidemic.death_percentage(cases).count() == 1
    assert epidemic.death_percentage(cases, "%STATES%").count() == 1


def test_local_day_ignores_offset(spark):
    df = spark.createDataFrame([("2017-07-05 00:12:00+03",), (None,), ("junk",)], "s string")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [r[0] for r in df.select(local_day("s")).collect()] == [dt.date(2017, 7, 5), None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rank_sums_do_not_overflow(spark):
    df = spark.range(200_000).select((F.col("id") % 2).alias("g"), F.col("id").alias("v"))
    sums = {r.g: r.sum_of_ranks for r in rank_sums(df, "g", "v", ties="min")[0].collect()}
    n = 200_000
    assert int(sums[0]) + int(sums[1]) == n * (n + 1) // 2
    h = kruskal_wallis(df, "g", "v").first()
    assert h.n == n and h.h >= 0


def test_occupancy_skips_flights_without_boardings(spark):
    flights = spark.createDataFrame(
        [(1, "A1", "Arrived"), (2, "A1", "Scheduled"), (3, "B2", "Arrived")],
        "flight_id long, aircraft_code string, status string",
    )
    passes = spark.createDataFrame(
        [("t1", 1, 1, "1A"), ("t2", 1, 2, "1B"), ("t2", 1, 2, "1B")],
        "ticket_no string, flight_id long, boarding_no int, seat_no string",
    )
    seats = spark.createDataFrame([("A1", "1A", "Economy"), ("A1", "1B", "Economy"), ("B2", "1A", "Economy")],
                                  "aircraft_code string, seat_no string, fare_conditions string")
    legs = spark.createDataFrame([("t1", 1, "Economy", 100.0), ("t9", 3, "Economy", 50.0)],
                                 "ticket_no string, flight_id long, fare_conditions string, amount double")
    legs = legs.withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    occ = {r.aircraft_code: r for r in airline.occupancy(passes, flights, seats).collect()}
    assert set(occ) == {"A1"} and occ["A1"].booked_seats == 2.0 and occ["A1"].occupancy_rate == 1.0
    uplift = airline.occupancy_uplift(airline.occupancy(passes, flights, seats),
                                      airline.revenue_per_ticket(legs, flights), 1.1).collect()
    assert [r.aircraft_code for r in uplift] == ["A1"]
    assert math.isclose(uplift[0].inc_total_annual_turnover, 110.0)
    loads = {r.flight_id: (r.boarded, r.load_factor) for r in airline.flight_load_factors(flights, passes, seats).collect()}
    assert loads == {1: (2, 1.0), 2: (0, 0.0), 3: (0, 0.0)}


def test_case_waves_use_calendar_days(spark):
    rows = [("Europe", "Aland", dt.date(2021, 1, d), n) for d, n in
            [(1, 10), (2, 30), (3, None), (5, 50), (5, 50), (9, 5), (10, 1)]]
    cases = spark.createDataFrame(rows, "continent string, location string, date date, new_cases long")
    got = {r.date.day: (r.avg_new_cases_7d, r.is_peak) for r in epidemic.case_waves(cases).collect()}
    # Day 9 looks back to day 3: only day 5 (once, copies count once) and day 9 have counts.
    assert got[9] == (27.5, False)
    assert got[5] == (30.0, True)
    assert got[3] == (20.0, False) and got[1] == (10.0, False)
    # Day 10 looks back to day 4: days 5, 9 and 10.
    assert got[10][0] == pytest.approx(56 / 3) and got[10][1] is False


def test_reproduction_by_continent_weeks(spark):
    rows = [
        ("Asia", "A", dt.date(2021, 1, 4), 1.0),   # Monday of the week of 4 January
        ("Asia", "A", dt.date(2021, 1, 4), 1.0),   # exact copy, counts once
        ("Asia", "B", dt.date(2021, 1, 10), 2.0),  # Sunday, same week
        ("Asia", "B", dt.date(2021, 1, 11), None),  # next week: no rate reported
        (None, "Asia", dt.date(2021, 1, 5), 9.0),  # stored aggregate, left out
    ]
    cases = spark.createDataFrame(rows, "continent string, location string, date date, reproduction_rate double")
    got = [tuple(r) for r in epidemic.reproduction_by_continent(cases).collect()]
    assert got == [
        ("Asia", dt.date(2021, 1, 4), 2, 2, 1.5, 1.0, 2.0),
        ("Asia", dt.date(2021, 1, 11), 0, 0, None, None, None),
    ]


def test_fare_class_mix_shares(spark):
    flights = spark.createDataFrame(
        [(1, "AAA", "BBB"), (2, "AAA", "BBB"), (3, "CCC", "DDD")],
        "flight_id long, departure_airport string, arrival_airport string",
    )
    legs = spark.createDataFrame(
        [("t1", 1, "Economy", 100.0), ("t2", 1, "Economy", 100.0), ("t3", 2, "Business", 300.0),
         ("t4", 3, "Economy", None), ("t5", 9, "Economy", 50.0)],  # flight 9 is unknown
        "ticket_no string, flight_id long, fare_conditions string, amount double",
    ).withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    got = {(r.departure_airport, r.fare_conditions): (r.leg_count, r.leg_share, r.revenue_share)
           for r in airline.fare_class_mix(legs, flights).collect()}
    assert got[("AAA", "Economy")] == (2, pytest.approx(2 / 3), pytest.approx(0.4))
    assert got[("AAA", "Business")] == (1, pytest.approx(1 / 3), pytest.approx(0.6))
    assert got[("CCC", "Economy")] == (1, 1.0, None)
    assert len(got) == 3


def test_release_year_profile_with_missing_streams(spark):
    from quarry.plans import music

    tracks = spark.createDataFrame(
        [(2020, 10), (2020, None), (2021, 30), (2022, None)], "released_year int, streams long"
    )
    got = {r.released_year: (r.track_count, r.avg_streams, r.total_streams, r.stream_share_pct)
           for r in music.release_year_profile(tracks).collect()}
    assert got[2020][:2] == (2, 10.0) and float(got[2020][2]) == 10 and got[2020][3] == 25.0
    assert got[2021][3] == 75.0
    assert got[2022] == (1, None, None, None)
