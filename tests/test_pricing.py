"""Demand-based fares against the same rules written out in DuckDB over the stored tables."""

import math
import os

import duckdb

from quarry.plans import airline_models

BRUTE_FORCE = """
WITH days AS (
    SELECT t.ticket_no, TRY_CAST(substr(trim(b.book_date), 1, 10) AS DATE) AS day
    FROM tickets t JOIN bookings b ON t.book_ref = b.book_ref
    WHERE TRY_CAST(substr(trim(b.book_date), 1, 10) AS DATE) IS NOT NULL
),
per_flight AS (
    SELECT tf.flight_id, tf.fare_conditions, count(*) AS legs, sum(tf.amount) AS fare_sum,
           count(tf.amount) AS fares, avg(date_diff('day', DATE '1970-01-01', d.day)) AS book_day
    FROM ticket_flights tf LEFT JOIN days d ON tf.ticket_no = d.ticket_no
    GROUP BY tf.flight_id, tf.fare_conditions
),
joined AS (
    SELECT p.*, f.departure_airport, f.arrival_airport,
           date_diff('day', DATE '1970-01-01', TRY_CAST(substr(f.scheduled_departure, 1, 10) AS DATE))
               AS departure_day
    FROM per_flight p JOIN flights f ON p.flight_id = f.flight_id
),
routes AS (
    SELECT departure_airport, arrival_airport, fare_conditions, avg(legs) AS mean_legs,
           avg(departure_day - book_day) AS mean_lead,
           CAST(sum(fare_sum) AS DOUBLE) / NULLIF(sum(fares), 0) AS base_fare
    FROM joined GROUP BY departure_airport, arrival_airport, fare_conditions
)
SELECT j.flight_id, j.fare_conditions, j.legs,
       CASE WHEN j.fares > 0 THEN CAST(j.fare_sum AS DOUBLE) / j.fares END AS avg_fare,
       j.departure_day - j.book_day AS avg_lead_days,
       j.legs / r.mean_legs AS demand_index, r.base_fare,
       CASE WHEN r.base_fare IS NOT NULL
            THEN greatest(r.base_fare * (1 + 0.25 * (j.legs / r.mean_legs - 1) + 0.1 * coalesce(
                CASE WHEN r.mean_lead > 0 THEN (j.departure_day - j.book_day) / r.mean_lead - 1 END, 0)), 0.0)
            END AS dynamic_fare
FROM joined j JOIN routes r USING (departure_airport, arrival_airport, fare_conditions)
"""


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def test_fares_match_brute_force(spark, tiny_dir):
    con = duckdb.connect()
    for name in ("tickets", "bookings", "ticket_flights", "flights"):
        path = os.path.join(tiny_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(BRUTE_FORCE)
    cols = [d[0] for d in cur.description]
    want = {(r[0], r[1]): dict(zip(cols, r)) for r in cur.fetchall()}
    got = {
        (r.flight_id, r.fare_conditions): r.asDict()
        for r in airline_models.dynamic_pricing_job(spark, tiny_dir).collect()
    }
    assert set(got) == set(want)
    for key, row in got.items():
        for c in ("legs", "avg_fare", "avg_lead_days", "demand_index", "base_fare", "dynamic_fare"):
            assert _close(row[c], want[key][c]), (key, c, row[c], want[key][c])


def test_demand_index_averages_one_per_route_and_class(spark, tiny_dir):
    from pyspark.sql import functions as F

    fares = airline_models.dynamic_pricing_job(spark, tiny_dir)
    means = fares.groupBy("departure_airport", "arrival_airport", "fare_conditions").agg(
        F.avg("demand_index").alias("m")
    )
    assert means.where(F.abs(F.col("m") - 1) > 1e-9).count() == 0
    assert fares.where(F.col("dynamic_fare") < 0).count() == 0


def test_route_without_known_fares_has_no_fare(spark):
    flights = spark.createDataFrame(
        [(1, "AAA", "BBB", "2017-07-05 10:00:00+03")],
        "flight_id long, departure_airport string, arrival_airport string, scheduled_departure string",
    )
    legs = spark.createDataFrame(
        [("t1", 1, "Economy", None)], "ticket_no string, flight_id long, fare_conditions string, amount decimal(12,2)"
    )
    tickets = spark.createDataFrame([("t1", "b1")], "ticket_no string, book_ref string")
    bookings = spark.createDataFrame([("b1", "2017-07-01 09:00:00+03")], "book_ref string, book_date string")
    row = airline_models.dynamic_pricing(legs, flights, tickets, bookings).first()
    assert row.base_fare is None and row.dynamic_fare is None and row.avg_fare is None
    assert row.avg_lead_days == 4.0 and row.demand_index == 1.0
