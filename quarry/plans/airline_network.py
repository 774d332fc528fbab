"""Airline legs seen together: the leg table, the booking curve, routes and connections.

Plans: a flight can hold a tenth of all legs, so legs are counted per flight, class and day
before they meet ``flights``, and routes are built from per-flight totals. Only the leg
table itself joins single legs to flights; flights are few, so the planner sends them to all
tasks when their measured size allows it, and splits a hot flight otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import local_day, safe_ratio, strip_space
from quarry.operators.moments import pearson
from quarry.operators.ordering import global_rank
from quarry.plans.airline import MONEY, boarded_per_flight, legs_per_flight, seat_counts
from quarry.sources.staging import replace_table, replace_tables
from quarry.sources.tables import load_table
from quarry.workspace import workspace

ROUTE = ["departure_airport", "arrival_airport"]
DAY_SECONDS = 24 * 3600


def leg_facts(
    ticket_flights: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    flights: DataFrame,
    boarding_passes: DataFrame,
) -> DataFrame:
    """Every leg row with its booking, flight and boarding, and whether all three are ``known``.

    Dates are those written in the local time texts. ``boarded`` tells whether any boarding
    pass names the ticket and the flight.
    """
    sold = tickets.select("ticket_no", "book_ref").join(
        bookings.select("book_ref", local_day("book_date").alias("book_date")), "book_ref"
    )
    passes = boarding_passes.select("ticket_no", "flight_id").distinct()
    schedule = flights.select(
        "flight_id",
        local_day("scheduled_departure").alias("departure_date"),
        *ROUTE,
        "aircraft_code",
        "status",
        F.lit(True).alias("_flown"),
    )
    return (
        ticket_flights.join(sold.withColumn("_sold", F.lit(True)), "ticket_no", "left")
        .join(passes.withColumn("_boarded", F.lit(True)), ["ticket_no", "flight_id"], "left")
        .join(schedule, "flight_id", "left")
        .select(
            "ticket_no",
            "flight_id",
            "fare_conditions",
            "amount",
            "book_date",
            "departure_date",
            *ROUTE,
            "aircraft_code",
            "status",
            F.col("_boarded").isNotNull().alias("boarded"),
            (F.col("_sold").isNotNull() & F.col("_flown").isNotNull()).alias("known"),
        )
    )


def leg_facts_run(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write the leg table and the legs without a flight, ticket or booking under ``target``.

    The joins run once; both tables, ``legs`` and ``quarantine`` (columns as sold), are cut
    from their stored result. Returns the leg table.
    """
    sold = tables["ticket_flights"]
    names = ("ticket_flights", "tickets", "bookings", "flights", "boarding_passes")
    joined = replace_table(leg_facts(*(tables[name] for name in names)), f"{target}/joined")
    written = replace_tables(
        {
            "legs": joined.where("known").drop("known"),
            "quarantine": joined.where("not known").select(*sold.columns),
        },
        target,
    )
    return written["legs"]


def booking_curve(
    ticket_flights: DataFrame, flights: DataFrame, tickets: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Legs and revenue per fare class and days between booking and departure.

    ``sold_share`` is the part of the class's legs that was sold by then: this many days
    before departure or earlier. Undated bookings are left out.
    """
    days = bookings.select("book_ref", F.unix_date(local_day("book_date")).alias("_booked"))
    booked = tickets.select("ticket_no", "book_ref").join(days.dropna(), "book_ref")
    per_flight = (
        ticket_flights.join(booked.select("ticket_no", "_booked"), "ticket_no")
        .groupBy("flight_id", "fare_conditions", "_booked")
        .agg(F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("fare_sum"))
    )
    departures = flights.select(
        "flight_id", F.unix_date(local_day("scheduled_departure")).alias("_departs")
    )
    curve = (
        per_flight.join(departures.dropna(), "flight_id")
        .groupBy("fare_conditions", (F.col("_departs") - F.col("_booked")).alias("days_before"))
        .agg(
            F.sum("legs").cast("bigint").alias("leg_count"),
            F.coalesce(F.sum("fare_sum"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        )
    )
    # One row per day and class is left here.
    fare_class = Window.partitionBy("fare_conditions")
    return curve.withColumn(
        "sold_share",
        safe_ratio(
            F.sum("leg_count").over(fare_class.orderBy(F.desc("days_before"))),
            F.sum("leg_count").over(fare_class),
        ),
    )


def route_performance(
    flights: DataFrame, seats: DataFrame, boarding_passes: DataFrame, ticket_flights: DataFrame
) -> DataFrame:
    """Load, fares and revenue per offered seat of each directed route, over departed flights.

    ``revenue_rank`` starts with the route that earns most per seat; routes without a known
    number of seats come last, tied.
    """
    flown = flights.where(F.col("actual_departure").isNotNull())
    per_flight = (
        flown.select("flight_id", "aircraft_code", *ROUTE)
        .join(seat_counts(seats), "aircraft_code", "left")
        .join(boarded_per_flight(boarding_passes), "flight_id", "left")
        .join(legs_per_flight(ticket_flights), "flight_id", "left")
    )
    routes = per_flight.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("flight_count"),
        F.when(F.count("num_seats") == F.count(F.lit(1)), F.sum("num_seats")).alias("seats"),
        F.coalesce(F.sum("boarded"), F.lit(0)).alias("boarded"),
        F.coalesce(F.sum("legs"), F.lit(0)).alias("leg_count"),
        F.coalesce(F.sum("fare_sum"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.sum("fares").alias("_fares"),
    )
    rated = routes.select(
        *ROUTE,
        "flight_count",
        "seats",
        "boarded",
        safe_ratio("boarded", "seats").alias("load_factor"),
        "leg_count",
        "total_revenue",
        safe_ratio("total_revenue", "_fares").alias("avg_amount"),
        safe_ratio("total_revenue", "seats").alias("revenue_per_seat"),
    )
    return global_rank(rated, "revenue_per_seat", descending=True, min_rank="revenue_rank")


def _instant(name: str) -> Column:
    """Seconds since 1970 of a local time text; its written offset counts."""
    return F.unix_timestamp(strip_space(name).try_cast("timestamp"))


def _travelled(legs: DataFrame, flights: DataFrame, *more: Column | str) -> DataFrame:
    """``legs`` with the schedule and ``more`` columns of their flights, and ``_wait``: seconds since the
    ticket's leg before arrived, where this one goes on from there within a day; else NULL.

    ``legs`` has one row for each ``ticket_no`` and ``flight_id``.
    """
    schedule = flights.select(
        "flight_id", *ROUTE, _instant("scheduled_departure").alias("_departs"), _instant("scheduled_arrival").alias("_arrives"), *more
    )
    ticket = Window.partitionBy("ticket_no").orderBy("_departs", "flight_id")
    wait = F.col("_departs") - F.lag("_arrives").over(ticket)
    goes_on = (F.lag("arrival_airport").over(ticket) == F.col("departure_airport")) & wait.between(0, DAY_SECONDS)
    return legs.join(schedule, "flight_id").withColumn("_wait", F.when(goes_on, wait))


def connections(legs: DataFrame, flights: DataFrame, tight_minutes: int = 60) -> DataFrame:
    """Connections that passengers make at each airport, and how long they have for them.

    Two consecutive legs of a ticket connect when the later one leaves from where the earlier
    one arrives, within a day of its arrival. Times are scheduled ones, compared as instants.
    """
    pairs = _travelled(legs.select("ticket_no", "flight_id").distinct(), flights).where("_wait is not null")
    return pairs.groupBy(F.col("departure_airport").alias("airport")).agg(
        F.count(F.lit(1)).alias("connections"),
        (F.avg("_wait") / 60).alias("avg_minutes"),
        (F.min("_wait") / 60).alias("min_minutes"),
        F.avg((F.col("_wait") < 60 * tight_minutes).cast("int")).alias("share_under_60"),
    )


def missed_connections(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Per flight number that passengers connect from: how many lost their onward flight because it was late.

    A connection is missed when the onward flight really left before the first one had arrived. Those
    with a cancelled flight are counted apart, those without both actual times are not judged.
    """
    flight = F.struct(
        "flight_no", (F.col("status") == "Cancelled").alias("cancelled"),
        _instant("actual_departure").alias("left"), _instant("actual_arrival").alias("came"),
    )
    rows = _travelled(legs.select("ticket_no", "flight_id").distinct(), flights, flight.alias("onward"))
    ticket = Window.partitionBy("ticket_no").orderBy("_departs", "flight_id")
    pairs = rows.withColumn("feeder", F.lag("onward").over(ticket)).where("_wait is not null")
    cancelled = F.col("feeder.cancelled") | F.col("onward.cancelled")
    judged = ~cancelled & F.col("feeder.came").isNotNull() & F.col("onward.left").isNotNull()
    found = pairs.groupBy(F.col("feeder.flight_no").alias("flight_no")).agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(judged).alias("judged"),
        F.count_if(judged & (F.col("onward.left") < F.col("feeder.came"))).alias("missed"),
    )
    return found.withColumn("missed_share", safe_ratio("missed", "judged"))


def origin_destination(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """Trips between where passengers set out and where they end up, connecting legs joined.

    A repeated leg counts once, with its largest amount.
    """
    once = legs.groupBy("ticket_no", "flight_id").agg(F.max("amount").alias("amount"))
    ticket = Window.partitionBy("ticket_no").orderBy("_departs", "flight_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = _travelled(once, flights).withColumn("_trip", F.count_if(F.col("_wait").isNull()).over(ticket))
    place = F.struct("_departs", "flight_id")
    trips = rows.groupBy("ticket_no", "_trip").agg(
        F.min_by("departure_airport", place).alias("origin"),
        F.max_by("arrival_airport", place).alias("destination"),
        F.count(F.lit(1)).alias("legs"),
        F.sum("amount").alias("amount"),
        (F.max_by("_arrives", place) - F.min("_departs")).alias("seconds"),
    )
    return trips.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("legs") == 1).alias("direct_trips"),
        F.sum("legs").alias("legs"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        (F.avg("seconds") / 60).alias("avg_minutes"),
    )


SERVICE = ("departure_delay", "arrival_delay", "cancelled_share")
OUTCOMES = ("load_factor", "revenue_per_seat")


def service_correlations(
    flights: DataFrame, seats: DataFrame, boarding_passes: DataFrame, ticket_flights: DataFrame
) -> DataFrame:
    """Whether delays and cancellations go with emptier seats or less revenue, over directed routes."""
    routes = flights.groupBy(*ROUTE).agg(
        *[(F.avg(_instant(f"actual_{what}") - _instant(f"scheduled_{what}")) / 60).alias(f"{what}_delay") for what in ("departure", "arrival")],
        F.avg((F.col("status") == "Cancelled").cast("int")).alias("cancelled_share"),
    )
    performance = route_performance(flights, seats, boarding_passes, ticket_flights)
    rated = routes.join(performance.select(*ROUTE, *OUTCOMES), ROUTE, "left")
    pairs = [(x, y) for x in SERVICE for y in OUTCOMES]
    both = {(x, y): F.col(x).isNotNull() & F.col(y).isNotNull() for x, y in pairs}
    found = rated.agg(*[
        F.struct(F.lit(x).alias("measure"), F.lit(y).alias("outcome"), pearson(x, y).alias("correlation"), F.count_if(both[x, y]).alias("routes")).alias(f"_{k}")
        for k, (x, y) in enumerate(pairs)
    ])
    return found.select(F.inline(F.array(*found.columns)))


# Jobs over a folder of tables -------------------------------------------------------------


def leg_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("ticket_flights", "tickets", "bookings", "flights", "boarding_passes")
    tables = {name: load_table(spark, folder, name) for name in names}
    return leg_facts_run(tables, workspace(spark, "airline_legs", folder))


def booking_curve_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("ticket_flights", "flights", "tickets", "bookings")
    return booking_curve(*(load_table(spark, folder, name) for name in names))


def route_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("flights", "seats", "boarding_passes", "ticket_flights")
    return route_performance(*(load_table(spark, folder, name) for name in names))


def connections_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("journey_legs", "journey_flights")
    return connections(*(load_table(spark, folder, name) for name in names))


def missed_connections_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("journey_legs", "journey_flights")
    return missed_connections(*(load_table(spark, folder, name) for name in names))


def origin_destination_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("journey_legs", "journey_flights")
    return origin_destination(*(load_table(spark, folder, name) for name in names))


def service_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    names = ("flights", "seats", "boarding_passes", "ticket_flights")
    return service_correlations(*(load_table(spark, folder, name) for name in names))


# Reference SQL (DuckDB) --------------------------------------------------------------------


def _day_sql(column: str) -> str:
    return f"TRY_CAST(substr(trim({column}), 1, 10) AS DATE)"


LEG_FACTS_SQL = f"""
SELECT tf.ticket_no, tf.flight_id, tf.fare_conditions, tf.amount, {_day_sql('b.book_date')} AS book_date,
       {_day_sql('f.scheduled_departure')} AS departure_date, f.departure_airport, f.arrival_airport,
       f.aircraft_code, f.status,
       EXISTS (SELECT 1 FROM boarding_passes p
               WHERE p.ticket_no = tf.ticket_no AND p.flight_id = tf.flight_id) AS boarded
FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
JOIN tickets t ON tf.ticket_no = t.ticket_no JOIN bookings b ON t.book_ref = b.book_ref
"""

BOOKING_CURVE_SQL = f"""
WITH curve AS (
    SELECT tf.fare_conditions,
           date_diff('day', {_day_sql('b.book_date')}, {_day_sql('f.scheduled_departure')}) AS days_before,
           count(*) AS leg_count, CAST(coalesce(sum(tf.amount), 0) AS DECIMAL(22,2)) AS total_revenue
    FROM ticket_flights tf JOIN flights f ON tf.flight_id = f.flight_id
    JOIN tickets t ON tf.ticket_no = t.ticket_no JOIN bookings b ON t.book_ref = b.book_ref
    GROUP BY 1, 2
)
SELECT *, sum(leg_count) OVER (PARTITION BY fare_conditions ORDER BY days_before DESC)::DOUBLE
          / sum(leg_count) OVER (PARTITION BY fare_conditions) AS sold_share
FROM curve WHERE days_before IS NOT NULL
"""

ROUTE_PERFORMANCE_SQL = """
WITH s AS (SELECT aircraft_code, count(*) AS n FROM seats GROUP BY aircraft_code),
p AS (SELECT flight_id, count(*) AS n FROM (SELECT DISTINCT * FROM boarding_passes) d GROUP BY flight_id),
l AS (SELECT flight_id, count(*) AS n, sum(amount) AS fares, count(amount) AS paid
      FROM ticket_flights GROUP BY flight_id),
r AS (
    SELECT departure_airport, arrival_airport, count(*) AS flight_count,
           CASE WHEN count(s.n) = count(*) THEN sum(s.n) END AS seats, coalesce(sum(p.n), 0) AS boarded,
           coalesce(sum(l.n), 0) AS leg_count,
           CAST(coalesce(sum(l.fares), 0) AS DECIMAL(22,2)) AS total_revenue, sum(l.paid) AS paid
    FROM flights f LEFT JOIN s ON f.aircraft_code = s.aircraft_code
    LEFT JOIN p ON f.flight_id = p.flight_id LEFT JOIN l ON f.flight_id = l.flight_id
    WHERE f.actual_departure IS NOT NULL GROUP BY departure_airport, arrival_airport
)
SELECT departure_airport, arrival_airport, flight_count, seats, boarded, boarded::DOUBLE / seats AS load_factor,
       leg_count, total_revenue, total_revenue::DOUBLE / NULLIF(paid, 0) AS avg_amount,
       total_revenue::DOUBLE / seats AS revenue_per_seat,
       rank() OVER (ORDER BY total_revenue::DOUBLE / seats DESC NULLS LAST) AS revenue_rank
FROM r
"""


def _instant_sql(column: str) -> str:
    return (
        f"epoch(TRY_CAST(substr({column}, 1, 19) AS TIMESTAMP))"
        f" - 3600 * TRY_CAST(substr({column}, 20, 3) AS INTEGER)"
    )


CONNECTIONS_SQL = f"""
WITH legs AS (
    SELECT l.ticket_no, f.flight_id, f.departure_airport, f.arrival_airport,
           {_instant_sql('f.scheduled_departure')} AS departs, {_instant_sql('f.scheduled_arrival')} AS arrives
    FROM (SELECT DISTINCT ticket_no, flight_id FROM journey_legs) l
    JOIN journey_flights f ON l.flight_id = f.flight_id
), pairs AS (
    SELECT departure_airport AS airport, lag(arrival_airport) OVER t AS came_to, departs - lag(arrives) OVER t AS wait
    FROM legs WINDOW t AS (PARTITION BY ticket_no ORDER BY departs, flight_id)
)
SELECT airport, count(*) AS connections, avg(wait) / 60 AS avg_minutes, min(wait) / 60 AS min_minutes,
       avg(CASE WHEN wait < 3600 THEN 1.0 ELSE 0.0 END) AS share_under_60
FROM pairs WHERE airport = came_to AND wait BETWEEN 0 AND 86400 GROUP BY airport
"""

MISSED_CONNECTIONS_SQL = f"""
WITH legs AS (
    SELECT l.ticket_no, f.*, {_instant_sql('f.scheduled_departure')} AS departs, {_instant_sql('f.scheduled_arrival')} AS arrives,
           {_instant_sql('f.actual_departure')} AS really_left, {_instant_sql('f.actual_arrival')} AS really_came
    FROM (SELECT DISTINCT ticket_no, flight_id FROM journey_legs) l
    JOIN journey_flights f ON l.flight_id = f.flight_id
), pairs AS (
    SELECT lag(flight_no) OVER t AS flight_no, departure_airport AS airport, lag(arrival_airport) OVER t AS came_to,
           departs - lag(arrives) OVER t AS wait, status = 'Cancelled' OR lag(status) OVER t = 'Cancelled' AS off,
           really_left, lag(really_came) OVER t AS really_came
    FROM legs WINDOW t AS (PARTITION BY ticket_no ORDER BY departs, flight_id)
), counts AS (
    SELECT flight_no, count(*) AS connections, count(*) FILTER (WHERE off) AS cancelled,
           count(*) FILTER (WHERE NOT off AND really_left IS NOT NULL AND really_came IS NOT NULL) AS judged,
           count(*) FILTER (WHERE NOT off AND really_left < really_came) AS missed
    FROM pairs WHERE airport = came_to AND wait BETWEEN 0 AND 86400 GROUP BY flight_no
)
SELECT *, missed::DOUBLE / NULLIF(judged, 0) AS missed_share FROM counts
"""

ORIGIN_DESTINATION_SQL = f"""
WITH legs AS (
    SELECT l.ticket_no, l.amount, f.flight_id, f.departure_airport, f.arrival_airport,
           {_instant_sql('f.scheduled_departure')} AS departs, {_instant_sql('f.scheduled_arrival')} AS arrives
    FROM (SELECT ticket_no, flight_id, max(amount) AS amount FROM journey_legs GROUP BY ALL) l
    JOIN journey_flights f ON l.flight_id = f.flight_id
), marked AS (
    SELECT *, coalesce(departure_airport = lag(arrival_airport) OVER t AND departs - lag(arrives) OVER t BETWEEN 0 AND 86400, false) AS goes_on
    FROM legs WINDOW t AS (PARTITION BY ticket_no ORDER BY departs, flight_id)
), numbered AS (
    SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY ticket_no ORDER BY departs, flight_id) AS trip FROM marked
), trips AS (
    SELECT first(departure_airport ORDER BY departs, flight_id) AS origin, last(arrival_airport ORDER BY departs, flight_id) AS destination,
           count(*) AS legs, sum(amount) AS amount, last(arrives ORDER BY departs, flight_id) - min(departs) AS seconds
    FROM numbered GROUP BY ticket_no, trip
)
SELECT origin, destination, count(*) AS trips, count(*) FILTER (WHERE legs = 1) AS direct_trips, sum(legs) AS legs,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_revenue, avg(seconds) / 60 AS avg_minutes
FROM trips GROUP BY origin, destination
"""

_SERVICE_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS measure, '{y}' AS outcome,
        CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS correlation, count(*) AS routes
        FROM rated WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in SERVICE for y in OUTCOMES
)
SERVICE_CORRELATIONS_SQL = f"""
WITH performance AS ({ROUTE_PERFORMANCE_SQL}), service AS (
    SELECT departure_airport, arrival_airport,
           avg({_instant_sql('actual_departure')} - ({_instant_sql('scheduled_departure')})) / 60 AS departure_delay,
           avg({_instant_sql('actual_arrival')} - ({_instant_sql('scheduled_arrival')})) / 60 AS arrival_delay,
           avg(CASE WHEN status = 'Cancelled' THEN 1.0 ELSE 0.0 END) AS cancelled_share
    FROM flights GROUP BY ALL
), rated AS (SELECT * FROM service LEFT JOIN performance USING (departure_airport, arrival_airport))
{_SERVICE_SQL}
"""
