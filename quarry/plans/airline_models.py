"""Predictive models of the airline study: demand forecasting and demand-based fares.

Both start from distributed aggregates (per day, per flight and fare class), so the model
inputs are small tables whatever the size of the ticket and leg tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import pin
from quarry.operators.scalars import row_scalar
from quarry.plans.airline import booking_days, daily_revenue, daily_tickets
from quarry.sources.tables import load_table


WEEKDAY_COLUMNS = [f"_dow{i}" for i in range(2, 8)]


def _design(daily: DataFrame, origin) -> DataFrame:
    """Trend (days since ``origin``) and weekday indicators (Sunday is the base level)."""
    days = daily.withColumn("_t", F.datediff("date", origin).cast("double"))
    return days.withColumns(
        {name: (F.dayofweek("date") == int(name[4:])).cast("double") for name in WEEKDAY_COLUMNS}
    )


def least_squares(train: DataFrame, features: list[str], labels: list[str]) -> dict[str, list[float]]:
    """Ordinary least-squares coefficients ``[intercept, *features]`` for each label.

    The cross-product sums ``X'X`` and ``X'y`` of all labels are one distributed aggregate
    whose single row has a fixed size, ``(k + 1)(k + 2) / 2 + (k + 1) * labels`` numbers for
    ``k`` features, whatever the number of rows. Solving that small system is a local step;
    a rank-deficient design (for example a weekday that never occurs) gets the minimum-norm
    solution. Rows with a NULL feature or label are left out.
    """
    cols = ["_one", *features]
    complete = train.withColumn("_one", F.lit(1.0)).dropna(subset=[*features, *labels])
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    aggs = [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"_xx{i}_{j}") for i, j in pairs]
    aggs += [
        F.sum(F.col(cols[i]) * F.col(y).cast("double")).alias(f"_xy{i}_{m}")
        for m, y in enumerate(labels)
        for i in range(k)
    ]
    sums = complete.agg(*aggs).first()
    xtx = np.zeros((k, k))
    for i, j in pairs:
        xtx[i, j] = xtx[j, i] = sums[f"_xx{i}_{j}"] or 0.0
    result = {}
    for m, y in enumerate(labels):
        xty = np.array([sums[f"_xy{i}_{m}"] or 0.0 for i in range(k)])
        coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
        result[y] = [float(c) for c in coef]
    return result


def _linear(coef: list[float], features: list[str]) -> F.Column:
    value = F.lit(coef[0])
    for c, name in zip(coef[1:], features):
        value = value + F.lit(c) * F.col(name)
    return value


def demand_forecast(tickets: DataFrame, bookings: DataFrame, horizon: int = 14) -> DataFrame:
    """Daily tickets and revenue, with a forecast for ``horizon`` days after the last
    booking day.

    Each series is fitted by least squares on a linear trend and day-of-week effects.
    Columns: ``date``, ``is_forecast``, ``ticket_count`` and ``total_amount`` (actuals,
    NULL on forecast days), ``predicted_tickets`` and ``predicted_revenue`` (fitted values
    on history, forecasts afterwards, never below zero).
    """
    history = daily_tickets(tickets, bookings).join(daily_revenue(bookings), "date", "full")
    history = history.select(
        "date",
        F.coalesce("ticket_count", F.lit(0)).cast("bigint").alias("ticket_count"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(22,2)").alias("total_amount"),
    )
    # One row per day: kept for the several passes of fitting and prediction.
    history, _ = pin(history)
    bounds = history.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    span = row_scalar(bounds)
    first, last = span["first"], span["last"]
    future = bounds.select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date")
    )
    features = ["_t", *WEEKDAY_COLUMNS]
    coef = least_squares(_design(history, first), features, ["ticket_count", "total_amount"])
    calendar = _design(history.select("date").unionByName(future), first)
    predicted = calendar.select(
        "date",
        F.greatest(_linear(coef["ticket_count"], features), F.lit(0.0)).alias("predicted_tickets"),
        F.greatest(_linear(coef["total_amount"], features), F.lit(0.0)).alias("predicted_revenue"),
    ).join(history, "date", "left")
    return predicted.select(
        "date",
        (F.col("date") > last).alias("is_forecast"),
        "ticket_count",
        "total_amount",
        "predicted_tickets",
        "predicted_revenue",
    ).orderBy("date")


def dynamic_pricing(
    ticket_flights: DataFrame,
    flights: DataFrame,
    tickets: DataFrame,
    bookings: DataFrame,
    sensitivity: float = 0.25,
    lead_sensitivity: float = 0.1,
) -> DataFrame:
    """Fares that follow demand, per flight and fare class.

    Demand on a flight is its legs sold in the class relative to the mean of flights on the
    same route and class (``demand_index``), and how early they were booked
    (``avg_lead_days``, booking day to scheduled departure day) relative to the same flights'
    mean. The base fare is the mean fare of the route and class; ``dynamic_fare = base_fare *
    (1 + sensitivity * (demand_index - 1) + lead_sensitivity * (lead days / mean lead days -
    1))``, never below zero, and NULL when the route and class have no known fare. Unknown
    lead days, or a mean that is not positive, leave the fare to the legs sold. Routes are
    directed airport pairs.
    """
    booked = tickets.select("ticket_no", "book_ref").join(booking_days(bookings), "book_ref")
    legs = ticket_flights.join(booked.select("ticket_no", "date"), "ticket_no", "left")
    per_flight = legs.groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("amount").alias("fare_sum"),
        F.count("amount").alias("fares"),
        F.avg(F.unix_date("date")).alias("_book_day"),
    )
    route = flights.select(
        "flight_id",
        "departure_airport",
        "arrival_airport",
        F.unix_date(F.col("scheduled_departure").try_cast("date")).alias("_departure_day"),
    )
    joined = per_flight.join(route, "flight_id").withColumn(
        "avg_lead_days", F.col("_departure_day") - F.col("_book_day")
    )
    keys = ["departure_airport", "arrival_airport", "fare_conditions"]
    per_route = joined.groupBy(*keys).agg(
        F.avg("legs").alias("_mean_legs"),
        F.avg("avg_lead_days").alias("_mean_lead"),
        (F.sum("fare_sum") / F.sum("fares")).cast("double").alias("base_fare"),
    )
    priced = joined.join(per_route, keys)
    demand = F.col("legs") / F.col("_mean_legs")
    early = F.when(F.col("_mean_lead") > 0, F.col("avg_lead_days") / F.col("_mean_lead") - 1)
    change = sensitivity * (demand - 1) + lead_sensitivity * F.coalesce(early, F.lit(0.0))
    fare = F.col("base_fare") * (1 + change)
    return priced.select(
        "flight_id",
        "departure_airport",
        "arrival_airport",
        "fare_conditions",
        F.col("legs").cast("bigint").alias("legs"),
        F.when(F.col("fares") > 0, F.col("fare_sum") / F.col("fares")).cast("double").alias(
            "avg_fare"
        ),
        "avg_lead_days",
        demand.alias("demand_index"),
        "base_fare",
        # NULL when the route and class have no known fare (greatest would skip the NULL).
        F.when(fare.isNotNull(), F.greatest(fare, F.lit(0.0))).alias("dynamic_fare"),
    )


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_table(spark, folder, name)


def demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return demand_forecast(_t(spark, folder, "tickets"), _t(spark, folder, "bookings"))


def dynamic_pricing_job(spark: SparkSession, folder: str) -> DataFrame:
    return dynamic_pricing(
        _t(spark, folder, "ticket_flights"),
        _t(spark, folder, "flights"),
        _t(spark, folder, "tickets"),
        _t(spark, folder, "bookings"),
    )
