import pytest
from pyspark.sql import functions as F

from quarry.plans import airline_audit as A
from quarry.plans import airline_network as N
from quarry.sources.staging import current_table
from tests.compare import assert_matches_sql

CASES = [
    (N.leg_facts_job, N.LEG_FACTS_SQL),
    (N.booking_curve_job, N.BOOKING_CURVE_SQL),
    (N.route_performance_job, N.ROUTE_PERFORMANCE_SQL),
    (N.connections_job, N.CONNECTIONS_SQL),
    (N.missed_connections_job, N.MISSED_CONNECTIONS_SQL),
    (N.origin_destination_job, N.ORIGIN_DESTINATION_SQL),
    (N.service_correlations_job, N.SERVICE_CORRELATIONS_SQL),
    (A.integrity_job, A.INTEGRITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_legs_and_quarantine_hold_every_sold_leg(spark, tiny_dir, tmp_path):
    names = ("ticket_flights", "tickets", "bookings", "flights", "boarding_passes")
    tables = {name: spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in names}
    tables["tickets"] = tables["tickets"].where(F.hash("ticket_no") % 3 != 0)
    tables["flights"] = tables["flights"].where("flight_id % 5 != 0")
    legs = N.leg_facts_run(tables, str(tmp_path))
    quarantine = current_table(spark, f"{tmp_path}/quarantine")
    sold = tables["ticket_flights"]
    together = legs.select(*sold.columns).unionAll(quarantine)
    assert quarantine.count() > 0 and together.count() == sold.count()
    assert together.exceptAll(sold).isEmpty()


def test_connections_compare_instants(spark):
    """Made-up schedule: the second flight leaves at the same local hour, two zones further west."""
    flights = spark.createDataFrame(
        [
            (1, "AAA", "HUB", "2017-08-01 08:00:00+05", "2017-08-01 10:00:00+05"),
            (2, "HUB", "BBB", "2017-08-01 10:00:00+03", "2017-08-01 12:00:00+03"),
            (3, "BBB", "CCC", "2017-08-02 12:00:01+03", "2017-08-02 13:00:00+03"),
        ],
        "flight_id long, departure_airport string, arrival_airport string, scheduled_departure string, scheduled_arrival string",
    )
    legs = spark.createDataFrame([("t", 2), ("t", 1), ("t", 1), ("t", 3), ("t", 9)], "ticket_no string, flight_id long")
    assert [tuple(r) for r in N.connections(legs, flights).collect()] == [("HUB", 1, 120.0, 120.0, 0.0)]


def test_trips_and_missed_connections(spark):
    """Made-up schedule: a late feeder, a cancelled one, and a ticket that comes back after two days."""
    columns = (
        "flight_id long, flight_no string, departure_airport string, arrival_airport string, scheduled_departure string, "
        "scheduled_arrival string, status string, actual_departure string, actual_arrival string"
    )
    day = "2017-08-0{} {}:00:00+03"
    rows = [
        (1, "F1", "AAA", "HUB", "1", "08", "10", "Arrived", "08", "12"), (2, "F2", "HUB", "BBB", "1", "11", "13", "Arrived", "11", "13"),
        (3, "F3", "BBB", "AAA", "4", "11", "13", "Arrived", "11", "13"), (4, "F1", "AAA", "HUB", "2", "08", "10", "Cancelled", None, None),
        (5, "F2", "HUB", "BBB", "2", "11", "13", "Arrived", "11", "13"),
    ]
    flights = spark.createDataFrame(
        [(i, no, a, b, day.format(d, x), day.format(d, y), status, u and day.format(d, u), v and day.format(d, v)) for i, no, a, b, d, x, y, status, u, v in rows], columns
    )
    legs = [("t", 1, 10.0), ("t", 2, 5.0), ("t", 2, None), ("t", 3, 7.0), ("u", 4, 1.0), ("u", 5, 1.0), ("v", 2, None)]
    legs = spark.createDataFrame(legs, "ticket_no string, flight_id long, amount double").withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    assert [tuple(r) for r in N.missed_connections(legs, flights).collect()] == [("F1", 2, 1, 1, 1, 1.0)]
    trips = {(r.origin, r.destination): (r.trips, r.direct_trips, r.legs, float(r.total_revenue), r.avg_minutes) for r in N.origin_destination(legs, flights).collect()}
    assert trips == {("AAA", "BBB"): (2, 0, 4, 17.0, 300.0), ("BBB", "AAA"): (1, 1, 1, 7.0, 120.0), ("HUB", "BBB"): (1, 1, 1, 0.0, 120.0)}


def test_failing_rows_are_kept_by_check(spark, tiny_dir, tmp_path):
    tables = {name: spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in A.TABLES}
    tables["tickets"] = tables["tickets"].where(F.hash("ticket_no") % 3 != 0)
    report = {r.check_name: r.failed_rows for r in A.integrity_run(tables, str(tmp_path)).collect()}
    assert report["leg_without_ticket"] > 0
    for name, failed in report.items():
        kept = current_table(spark, f"{tmp_path}/{name}")
        assert kept.count() == failed and kept.where(F.col("check_name") != name).isEmpty()
