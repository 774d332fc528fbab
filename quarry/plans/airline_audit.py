"""Whether the imported airline tables are complete and fit together.

Plans: rows are looked up by semi and anti joins on the keys, whose other side is one column or two.
Every check writes its failing rows; the report counts what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.staging import replace_tables
from quarry.sources.tables import load_tables
from quarry.workspace import workspace

TABLES = ("bookings", "tickets", "ticket_flights", "flights", "boarding_passes", "seats")
LEG = ["ticket_no", "flight_id"]


def failing_rows(tables: dict[str, DataFrame]) -> dict[str, tuple[str, DataFrame]]:
    """By check: the table whose rows are checked, and those of its rows that fail."""
    bookings, tickets, legs, flights, passes, seats = (tables[name] for name in TABLES)
    order = Window.partitionBy(*LEG).orderBy("fare_conditions", "amount")
    repeated = legs.withColumn("_n", F.row_number().over(order)).where("_n > 1").drop("_n")
    shared = passes.groupBy("flight_id", "seat_no").agg(F.min("ticket_no").alias("_a"), F.max("ticket_no").alias("_b")).where("_a != _b")
    # Only models with a seat map can tell that a seat is unknown.
    mapped = flights.join(seats.select("aircraft_code"), "aircraft_code", "left_semi").select("flight_id", "aircraft_code")
    unknown = passes.join(mapped, "flight_id").join(seats, ["aircraft_code", "seat_no"], "left_anti").select(*passes.columns)
    fares = legs.groupBy("ticket_no").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("_fares"))
    sold = fares.join(tickets.select("ticket_no", "book_ref"), "ticket_no").groupBy("book_ref").agg(F.sum("_fares").alias("_fares"))
    return {
        "booking_without_ticket": ("bookings", bookings.join(tickets, "book_ref", "left_anti")),
        "ticket_without_booking": ("tickets", tickets.join(bookings, "book_ref", "left_anti")),
        "ticket_without_leg": ("tickets", tickets.join(legs, "ticket_no", "left_anti")),
        "leg_without_ticket": ("ticket_flights", legs.join(tickets, "ticket_no", "left_anti")),
        "leg_without_flight": ("ticket_flights", legs.join(flights, "flight_id", "left_anti")),
        "repeated_leg": ("ticket_flights", repeated),
        "pass_without_leg": ("boarding_passes", passes.join(legs, LEG, "left_anti")),
        "unknown_seat": ("boarding_passes", unknown),
        "shared_seat": ("boarding_passes", passes.join(shared, ["flight_id", "seat_no"], "left_semi")),
        "booking_total": ("bookings", bookings.join(sold, "book_ref").where("total_amount != _fares").drop("_fares")),
    }


def integrity_run(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Rows checked and failed by each of ten checks; the failing rows go to a table for each check under ``target``."""
    checks = failing_rows(tables)
    failed = replace_tables({name: rows.withColumn("check_name", F.lit(name)) for name, (_, rows) in checks.items()}, target)
    spark = next(iter(tables.values())).sparkSession
    names = spark.createDataFrame([(name, table) for name, (table, _) in checks.items()], "check_name string, _table string")
    checked = reduce(DataFrame.unionAll, [tables[t].select(F.lit(t).alias("_table")) for t in dict(checks.values())])
    totals = checked.groupBy("_table").agg(F.count(F.lit(1)).alias("checked_rows"))
    failures = reduce(DataFrame.unionAll, [rows.select("check_name") for rows in failed.values()])
    counted = names.join(totals, "_table", "left").join(failures.groupBy("check_name").agg(F.count(F.lit(1)).alias("failed_rows")), "check_name", "left")
    return counted.select("check_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("checked_rows", "failed_rows")])


def integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_run(load_tables(spark, folder, TABLES), workspace(spark, "airline_integrity", folder))


# Reference SQL (DuckDB) --------------------------------------------------------------------

INTEGRITY_SQL = """
WITH sold AS (
    SELECT t.book_ref, sum(coalesce(l.amount, 0)) AS fares FROM tickets t JOIN ticket_flights l USING (ticket_no) GROUP BY t.book_ref
)
SELECT 'booking_without_ticket' AS check_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE book_ref NOT IN (SELECT book_ref FROM tickets)) AS failed_rows FROM bookings
UNION ALL SELECT 'ticket_without_booking', count(*), count(*) FILTER (WHERE book_ref NOT IN (SELECT book_ref FROM bookings)) FROM tickets
UNION ALL SELECT 'ticket_without_leg', count(*), count(*) FILTER (WHERE ticket_no NOT IN (SELECT ticket_no FROM ticket_flights)) FROM tickets
UNION ALL SELECT 'leg_without_ticket', count(*), count(*) FILTER (WHERE ticket_no NOT IN (SELECT ticket_no FROM tickets)) FROM ticket_flights
UNION ALL SELECT 'leg_without_flight', count(*), count(*) FILTER (WHERE flight_id NOT IN (SELECT flight_id FROM flights)) FROM ticket_flights
UNION ALL SELECT 'repeated_leg', count(*), count(*) - count(DISTINCT (ticket_no, flight_id)) FROM ticket_flights
UNION ALL SELECT 'pass_without_leg', count(*), count(*) FILTER (WHERE (ticket_no, flight_id) NOT IN (SELECT (ticket_no, flight_id) FROM ticket_flights))
          FROM boarding_passes
UNION ALL SELECT 'unknown_seat', count(*), count(*) FILTER (
              WHERE f.aircraft_code IN (SELECT aircraft_code FROM seats)
              AND (f.aircraft_code, p.seat_no) NOT IN (SELECT (aircraft_code, seat_no) FROM seats))
          FROM boarding_passes p LEFT JOIN flights f USING (flight_id)
UNION ALL SELECT 'shared_seat', count(*), coalesce(sum(CASE WHEN low <> high THEN 1 ELSE 0 END), 0) FROM (
              SELECT min(ticket_no) OVER s AS low, max(ticket_no) OVER s AS high FROM boarding_passes WINDOW s AS (PARTITION BY flight_id, seat_no)) p
UNION ALL SELECT 'booking_total', count(*), count(*) FILTER (WHERE total_amount <> fares) FROM bookings LEFT JOIN sold USING (book_ref)
"""
