import os

import duckdb
import pytest

from quarry.plans import airline as A
from tests.compare import TABLES, assert_matches_sql

CASES = [
    (A.flight_delays_job, A.FLIGHT_DELAYS_SQL),
    (A.fare_class_mix_job, A.FARE_CLASS_MIX_SQL),
    (A.large_aircraft_job, A.LARGE_AIRCRAFT_SQL),
    (A.daily_tickets_job, A.DAILY_TICKETS_SQL),
    (A.daily_revenue_job, A.DAILY_REVENUE_SQL),
    (A.average_fare_job, A.AVERAGE_FARE_SQL),
    (A.revenue_per_ticket_job, A.REVENUE_PER_TICKET_SQL),
    (A.occupancy_job, A.OCCUPANCY_SQL),
    (A.flight_load_factors_job, A.FLIGHT_LOAD_FACTORS_SQL),
    (A.route_revenue_job, A.ROUTE_REVENUE_SQL),
    (A.operations_run_job, A.OPERATIONS_RUN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_daily_series_are_ordered(spark, small_dir):
    days = [r.date for r in A.daily_tickets_job(spark, small_dir).collect()]
    assert days == sorted(days)


def test_distinct_passengers_within_bound(spark, small_dir):
    got = {r.date: r.passengers for r in A.daily_distinct_passengers_job(spark, small_dir).collect()}
    con = duckdb.connect()
    exact = dict(
        con.execute(
            f"""SELECT TRY_CAST(substr(trim(b.book_date), 1, 10) AS DATE) d, count(DISTINCT t.passenger_id)
            FROM read_parquet('{small_dir}/tickets.parquet') t
            JOIN read_parquet('{small_dir}/bookings.parquet') b ON t.book_ref = b.book_ref
            WHERE d IS NOT NULL GROUP BY d"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n
