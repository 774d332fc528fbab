"""Airline operations study: bookings, fares, seat maps and boardings.

Inputs: ``bookings``, ``tickets``, ``flights``, ``ticket_flights``, ``boarding_passes``,
``seats`` and ``aircraft_models``. Timestamps are local-time text with an offset; the day of
a booking is the calendar date written in it. Money is summed exactly in decimals.

Plans: a single flight can hold a tenth of all ticket legs, so legs and boarding passes are
aggregated per flight (partial aggregation collapses the hot flight inside each task)
before they meet ``flights``. After that, both join sides have at most one row per flight
and fare class, and the join carries no skew. Joins to per-model seat counts are left to the
planner, which broadcasts them from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import local_day, safe_ratio, strip_space
from quarry.operators.ordering import pin
from quarry.operators.profiling import catalog_profile, null_profile
from quarry.operators.sketches import approx_distinct
from quarry.sources.staging import replace_tables
from quarry.sources.tables import AIRLINE_TABLES, load_table, load_tables
from quarry.workspace import workspace

MONEY = "decimal(22,2)"


def seat_counts(seats: DataFrame) -> DataFrame:
    """Seat rows per aircraft_code (codes without seats are absent)."""
    return seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("num_seats"))


def large_aircraft(seats: DataFrame, more_than: int = 100) -> DataFrame:
    """Aircraft codes with strictly more than ``more_than`` seat rows."""
    return seat_counts(seats).where(F.col("num_seats") > more_than)


def booking_days(bookings: DataFrame) -> DataFrame:
    """``(book_ref, date)`` for bookings whose date is known."""
    return bookings.select("book_ref", local_day("book_date").alias("date")).where(
        F.col("date").isNotNull()
    )


def daily_tickets(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Tickets per booking day; tickets without a booking and undated bookings are left out."""
    per_booking = tickets.groupBy("book_ref").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_booking.join(booking_days(bookings), "book_ref")
        .groupBy("date")
        .agg(F.sum("_n").cast("bigint").alias("ticket_count"))
        .orderBy("date")
    )


def daily_revenue(bookings: DataFrame) -> DataFrame:
    """Exact sum of booking amounts per booking day (0 when every amount is NULL)."""
    dated = bookings.select(local_day("book_date").alias("date"), "total_amount").where(
        F.col("date").isNotNull()
    )
    return (
        dated.groupBy("date")
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("total_amount"))
        .orderBy("date")
    )


def legs_per_flight(ticket_flights: DataFrame, *by: str) -> DataFrame:
    """Per flight (and ``by`` columns): leg rows, exact fare sum and non-NULL fare count."""
    return ticket_flights.groupBy("flight_id", *by).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("amount").alias("fare_sum"),
        F.count("amount").alias("fares"),
    )


def fares_by_model(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Leg rows, exact fare sum and non-NULL fare count per (aircraft_code, fare_conditions)."""
    legs = legs_per_flight(ticket_flights, "fare_conditions")
    joined = legs.join(flights.select("flight_id", "aircraft_code"), "flight_id")
    return joined.groupBy("aircraft_code", "fare_conditions").agg(
        *[F.sum(c).alias(c) for c in ("legs", "fare_sum", "fares")]
    )


def _mean_fares(totals: DataFrame) -> DataFrame:
    mean = F.when(F.col("fares") > 0, F.col("fare_sum") / F.col("fares")).cast("double")
    return totals.select("aircraft_code", "fare_conditions", mean.alias("avg_amount"))


def _model_revenue(totals: DataFrame) -> DataFrame:
    grouped = totals.groupBy("aircraft_code").agg(
        F.sum("legs").cast("bigint").alias("ticket_count"),
        F.sum("fare_sum").cast(MONEY).alias("total_revenue"),
    )
    return grouped.withColumn(
        "avg_revenue_per_ticket", safe_ratio("total_revenue", "ticket_count")
    )


def average_fare(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Mean leg fare per (aircraft_code, fare_conditions)."""
    return _mean_fares(fares_by_model(ticket_flights, flights))


def revenue_per_ticket(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Per aircraft code: leg count, exact revenue and revenue per leg."""
    return _model_revenue(fares_by_model(ticket_flights, flights))


def boarded_per_flight(boarding_passes: DataFrame) -> DataFrame:
    """Distinct boarding rows per flight (exact rescans count once)."""
    return boarding_passes.distinct().groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("boarded")
    )


def occupancy(boarding_passes: DataFrame, flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Per aircraft code: mean boarded per flight with boardings, seat count and their ratio."""
    per_flight = boarded_per_flight(boarding_passes).join(
        flights.select("flight_id", "aircraft_code"), "flight_id"
    )
    booked = per_flight.groupBy("aircraft_code").agg(
        F.avg("boarded").alias("booked_seats")
    )
    return booked.join(seat_counts(seats), "aircraft_code").select(
        "aircraft_code",
        "booked_seats",
        "num_seats",
        safe_ratio("booked_seats", "num_seats").alias("occupancy_rate"),
    )


def flight_load_factors(
    flights: DataFrame, boarding_passes: DataFrame, seats: DataFrame
) -> DataFrame:
    """Per flight: distinct passengers boarded (0 when none), seats of its model and the ratio."""
    boarded = boarded_per_flight(boarding_passes)
    joined = flights.select("flight_id", "aircraft_code", "status").join(
        boarded, "flight_id", "left"
    ).join(seat_counts(seats), "aircraft_code", "left")
    return joined.select(
        "flight_id",
        "aircraft_code",
        "status",
        F.coalesce(F.col("boarded"), F.lit(0)).cast("bigint").alias("boarded"),
        F.col("num_seats").cast("bigint").alias("num_seats"),
        safe_ratio(F.coalesce(F.col("boarded"), F.lit(0)), "num_seats").alias("load_factor"),
    )


def route_revenue(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Per directed route: flights with legs, leg rows, exact revenue and mean fare."""
    legs = legs_per_flight(ticket_flights)
    joined = legs.join(
        flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id"
    )
    grouped = joined.groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.sum("legs").cast("bigint").alias("leg_count"),
        F.sum("fare_sum").cast(MONEY).alias("total_revenue"),
        F.sum("fares").alias("_n"),
    )
    return grouped.select(
        "departure_airport",
        "arrival_airport",
        "flight_count",
        "leg_count",
        "total_revenue",
        F.when(F.col("_n") > 0, F.col("total_revenue") / F.col("_n"))
        .cast("double")
        .alias("avg_amount"),
    )


def fare_class_mix(ticket_flights: DataFrame, flights: DataFrame) -> DataFrame:
    """Per directed route and fare class: leg rows, exact revenue, and the class's share of
    the route's legs and revenue.

    Legs are counted per flight and class before the join (a hot flight collapses inside
    each task), and the shares are windows partitioned by route, each holding at most one row
    per fare class. A route whose revenue is 0 or unknown has NULL revenue shares.
    """
    legs = legs_per_flight(ticket_flights, "fare_conditions")
    joined = legs.join(
        flights.select("flight_id", "departure_airport", "arrival_airport"), "flight_id"
    )
    route = ["departure_airport", "arrival_airport"]
    grouped = joined.groupBy(*route, "fare_conditions").agg(
        F.sum("legs").cast("bigint").alias("leg_count"),
        F.sum("fare_sum").cast(MONEY).alias("total_revenue"),
    )
    per_route = Window.partitionBy(*route)
    return grouped.select(
        *route,
        "fare_conditions",
        "leg_count",
        "total_revenue",
        safe_ratio("leg_count", F.sum("leg_count").over(per_route)).alias("leg_share"),
        safe_ratio("total_revenue", F.sum("total_revenue").over(per_route)).alias("revenue_share"),
    ).orderBy(*route, "fare_conditions")


def local_time(c: str) -> F.Column:
    """Timestamp written in local-time text such as ``2017-07-05 00:12:00+03``; the offset
    is ignored, so differences of two times at one airport are exact."""
    return F.substring(strip_space(c), 1, 19).try_cast("timestamp_ntz")


def flight_delays(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per directed route: flights, cancellations, departed flights, mean departure and
    arrival delay in minutes (over flights with actual times) and the share of departed
    flights that left more than ``late_minutes`` late."""
    departure_delay = F.timestamp_diff(
        "SECOND", local_time("scheduled_departure"), local_time("actual_departure")
    ) / 60.0
    arrival_delay = F.timestamp_diff(
        "SECOND", local_time("scheduled_arrival"), local_time("actual_arrival")
    ) / 60.0
    timed = flights.select(
        "departure_airport",
        "arrival_airport",
        "status",
        departure_delay.alias("_dep"),
        arrival_delay.alias("_arr"),
    )
    grouped = timed.groupBy("departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.count("_dep").alias("departed"),
        F.avg("_dep").alias("avg_departure_delay_min"),
        F.avg("_arr").alias("avg_arrival_delay_min"),
        F.count_if(F.col("_dep") > late_minutes).alias("_late"),
    )
    return grouped.select(
        "departure_airport",
        "arrival_airport",
        "flights",
        "cancelled",
        "departed",
        "avg_departure_delay_min",
        "avg_arrival_delay_min",
        safe_ratio("_late", "departed").alias("late_departure_share"),
    )


def occupancy_uplift(
    occupancy_rates: DataFrame, revenue: DataFrame, factor: float = 1.1
) -> DataFrame:
    """Pair occupancy and revenue by aircraft code and project turnover at ``factor`` times
    the occupancy (uncapped); the projection equals revenue times ``factor``."""
    paired = occupancy_rates.join(revenue.select("aircraft_code", "total_revenue"), "aircraft_code")
    raised = F.col("occupancy_rate") * factor
    turnover = F.when(
        F.col("occupancy_rate") != 0,
        F.col("total_revenue").cast("double") / F.col("occupancy_rate") * raised,
    )
    return paired.select(
        "aircraft_code",
        "booked_seats",
        "num_seats",
        "occupancy_rate",
        raised.alias("inc_occupancy_rate"),
        "total_revenue",
        turnover.alias("inc_total_annual_turnover"),
    )


def operations_run(
    spark: SparkSession, tables: dict[str, DataFrame], target: str, factor: float = 1.1
) -> DataFrame:
    """The airline notebook end to end: audits, daily series and fares are written under
    ``target``; returns per-aircraft occupancy with projected turnover."""
    airline = {name: tables[name] for name in AIRLINE_TABLES}
    rates = occupancy(tables["boarding_passes"], tables["flights"], tables["seats"])
    # Fares and revenue come from the same few rows, so the legs are read once for both.
    fares, _ = pin(fares_by_model(tables["ticket_flights"], tables["flights"]))
    written = replace_tables(
        {
            "catalog_profile": catalog_profile(spark, airline),
            "null_profile": null_profile(airline),
            "large_aircraft": large_aircraft(tables["seats"]),
            "daily_tickets": daily_tickets(tables["tickets"], tables["bookings"]),
            "daily_revenue": daily_revenue(tables["bookings"]),
            "average_fare": _mean_fares(fares),
            "occupancy_uplift": occupancy_uplift(rates, _model_revenue(fares), factor),
        },
        target,
    )
    return written["occupancy_uplift"]


def daily_distinct_passengers(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Estimated distinct passenger_id values per booking day (HyperLogLog sketch)."""
    joined = tickets.select("book_ref", "passenger_id").join(booking_days(bookings), "book_ref")
    return joined.groupBy("date").agg(
        approx_distinct("passenger_id").cast("bigint").alias("passengers")
    )


# Jobs over a folder of tables -------------------------------------------------------------


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def large_aircraft_job(spark: SparkSession, folder: str) -> DataFrame:
    return large_aircraft(_t(spark, folder, "seats"))


def daily_tickets_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_tickets(_t(spark, folder, "tickets"), _t(spark, folder, "bookings"))


def daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_revenue(_t(spark, folder, "bookings"))


def average_fare_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_fare(_t(spark, folder, "ticket_flights"), _t(spark, folder, "flights"))


def revenue_per_ticket_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_per_ticket(_t(spark, folder, "ticket_flights"), _t(spark, folder, "flights"))


def occupancy_job(spark: SparkSession, folder: str) -> DataFrame:
    return occupancy(
        _t(spark, folder, "boarding_passes"), _t(spark, folder, "flights"), _t(spark, folder, "seats")
    )


def flight_load_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    return flight_load_factors(
        _t(spark, folder, "flights"), _t(spark, folder, "boarding_passes"), _t(spark, folder, "seats")
    )


def fare_class_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    return fare_class_mix(_t(spark, folder, "ticket_flights"), _t(spark, folder, "flights"))


def route_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_revenue(_t(spark, folder, "ticket_flights"), _t(spark, folder, "flights"))


def operations_run_job(spark: SparkSession, folder: str) -> DataFrame:
    # The run starts with an import audit, which reports the schema stored in the files.
    tables = load_tables(spark, folder, AIRLINE_TABLES, declared=False)
    return operations_run(spark, tables, workspace(spark, "airline_operations", folder))


def flight_delays_job(spark: SparkSession, folder: str) -> DataFrame:
    return flight_delays(_t(spark, folder, "flights"))


def daily_distinct_passengers_job(spark: SparkSession, folder: str) -> DataFrame:
    return daily_distinct_passengers(_t(spark, folder, "tickets"), _t(spark, folder, "bookings"))


# Reference SQL (DuckDB) --------------------------------------------------------------------

_DAY_SQL = "TRY_CAST(substr(trim(book_date), 1, 10) AS DATE)"

LARGE_AIRCRAFT_SQL = """
SELECT aircraft_code, count(*) AS num_seats FROM seats GROUP BY aircraft_code HAVING count(*) > 100
"""

DAILY_TICKETS_SQL = f"""
SELECT {_DAY_SQL} AS date, count(*) AS ticket_count
FROM tickets t JOIN bookings b ON t.book_ref = b.book_ref
WHERE {_DAY_SQL} IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DAILY_REVENUE_SQL = f"""
SELECT {_DAY_SQL} AS date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM bookings WHERE {_DAY_SQL} IS NOT NULL GROUP BY 1 ORDER BY 1
"""

AVERAGE_FARE_SQL = """
SELECT f.aircraft_code, tf.fare_conditions, avg(tf.amount) AS avg_amount
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
GROUP BY f.aircraft_code, tf.fare_conditions
"""

REVENUE_PER_TICKET_SQL = """
SELECT f.aircraft_code, count(*) AS ticket_count,
       CAST(sum(tf.amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(tf.amount) AS DOUBLE) / count(*) AS avg_revenue_per_ticket
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
GROUP BY f.aircraft_code
"""

_BOARDED_SQL = """
SELECT flight_id, count(*) AS boarded FROM (SELECT DISTINCT * FROM boarding_passes) d GROUP BY flight_id
"""

OCCUPANCY_SQL = f"""
WITH per_flight AS (SELECT f.aircraft_code, b.boarded FROM ({_BOARDED_SQL}) b
                    JOIN flights f ON b.flight_id = f.flight_id),
booked AS (SELECT aircraft_code, avg(boarded) AS booked_seats FROM per_flight GROUP BY aircraft_code),
s AS (SELECT aircraft_code, count(*) AS num_seats FROM seats GROUP BY aircraft_code)
SELECT booked.aircraft_code, booked_seats, num_seats, booked_seats / num_seats AS occupancy_rate
FROM booked JOIN s ON booked.aircraft_code = s.aircraft_code
"""

FLIGHT_LOAD_FACTORS_SQL = f"""
WITH s AS (SELECT aircraft_code, count(*) AS num_seats FROM seats GROUP BY aircraft_code)
SELECT f.flight_id, f.aircraft_code, f.status, coalesce(b.boarded, 0) AS boarded, s.num_seats,
       coalesce(b.boarded, 0)::DOUBLE / s.num_seats AS load_factor
FROM flights f LEFT JOIN ({_BOARDED_SQL}) b ON f.flight_id = b.flight_id
LEFT JOIN s ON f.aircraft_code = s.aircraft_code
"""

ROUTE_REVENUE_SQL = """
SELECT f.departure_airport, f.arrival_airport, count(DISTINCT tf.flight_id) AS flight_count,
       count(*) AS leg_count, CAST(sum(tf.amount) AS DECIMAL(22,2)) AS total_revenue,
       avg(tf.amount) AS avg_amount
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
GROUP BY f.departure_airport, f.arrival_airport
"""

OPERATIONS_RUN_SQL = f"""
WITH occ AS ({OCCUPANCY_SQL}), rev AS ({REVENUE_PER_TICKET_SQL})
SELECT occ.aircraft_code, booked_seats, num_seats, occupancy_rate,
       occupancy_rate * 1.1 AS inc_occupancy_rate, total_revenue,
       CAST(total_revenue AS DOUBLE) / NULLIF(occupancy_rate, 0) * (occupancy_rate * 1.1)
         AS inc_total_annual_turnover
FROM occ JOIN rev ON occ.aircraft_code = rev.aircraft_code
"""

_LOCAL_TIME = "TRY_CAST(substr(trim({c}), 1, 19) AS TIMESTAMP)"


def _delay_sql(scheduled: str, actual: str) -> str:
    return (
        f"date_diff('second', {_LOCAL_TIME.format(c=scheduled)}, {_LOCAL_TIME.format(c=actual)}) / 60.0"
    )


FLIGHT_DELAYS_SQL = f"""
WITH t AS (SELECT departure_airport, arrival_airport, status,
                  {_delay_sql('scheduled_departure', 'actual_departure')} AS dep,
                  {_delay_sql('scheduled_arrival', 'actual_arrival')} AS arr
           FROM flights)
SELECT departure_airport, arrival_airport, count(*) AS flights,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled, count(dep) AS departed,
       avg(dep) AS avg_departure_delay_min, avg(arr) AS avg_arrival_delay_min,
       CAST(count(*) FILTER (WHERE dep > 15) AS DOUBLE) / NULLIF(count(dep), 0) AS late_departure_share
FROM t GROUP BY departure_airport, arrival_airport
"""

FARE_CLASS_MIX_SQL = """
WITH g AS (
    SELECT f.departure_airport, f.arrival_airport, tf.fare_conditions, count(*) AS leg_count,
           CAST(sum(tf.amount) AS DECIMAL(22,2)) AS total_revenue
    FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
    GROUP BY f.departure_airport, f.arrival_airport, tf.fare_conditions
)
SELECT departure_airport, arrival_airport, fare_conditions, leg_count, total_revenue,
       CAST(leg_count AS DOUBLE)
           / NULLIF(sum(leg_count) OVER (PARTITION BY departure_airport, arrival_airport), 0) AS leg_share,
       CAST(total_revenue AS DOUBLE)
           / NULLIF(CAST(sum(total_revenue) OVER (PARTITION BY departure_airport, arrival_airport) AS DOUBLE), 0)
           AS revenue_share
FROM g ORDER BY departure_airport, arrival_airport, fare_conditions
"""
