"""Forecast of new cases per country, with the same forecast made for days already known.

Outbreaks come in waves whose logarithm is close to a parabola. Each country's latest weeks are fitted by
weighted least squares on ``log(cases + 1)``, so that its growth may slow down or turn. The fit needs eight
sums per country, which one aggregation gathers for both forecasts; no country's rows meet in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import safe_ratio
from quarry.operators.scalars import row_scalar
from quarry.plans.epidemic import countries, daily
from quarry.sources.tables import load_table

# A forecast never exceeds so many times the highest count among the fitted days.
MOST_GROWTH = 3.0
LEAST_DAYS = 5


def _wave(x: Column) -> Column:
    """Fitted ``log(cases + 1)`` at ``x``, from the sums s0..s4 and r0..r2: a parabola, or a line where that would open upwards."""
    s0, s1, s2, s3, s4, r0, r1, r2 = (F.col(c) for c in ("s0", "s1", "s2", "s3", "s4", "r0", "r1", "r2"))
    all3 = s4 * (s2 * s0 - s1 * s1) - s3 * (s3 * s0 - s1 * s2) + s2 * (s3 * s1 - s2 * s2)
    bend = safe_ratio(r2 * (s2 * s0 - s1 * s1) - s3 * (r1 * s0 - s1 * r0) + s2 * (r1 * s1 - s2 * r0), all3)
    bend = F.least(bend, F.lit(0.0))
    # With the bend given, slope and level are those of a line through what it leaves.
    left0, left1 = r0 - bend * s2, r1 - bend * s3
    slope = safe_ratio(left1 * s0 - left0 * s1, s2 * s0 - s1 * s1)
    level = safe_ratio(left0 - slope * s1, s0)
    return bend * x * x + slope * x + level


def case_forecast(cases: DataFrame, horizon: int = 14, fitted_days: int = 28) -> DataFrame:
    """Expected new cases per country for the ``horizon`` days after the latest date, and for the last ``horizon`` days.

    The latter (``held_out``) use only rows before them, so they show how good the forecast is. Countries
    without such rows are left out. With fewer than five known figures in the fitted days, the mean of the last
    seven days is repeated, or 0 if there is none. Negative corrections count as 0.
    """
    reports = daily(countries(cases).select("location", "date", "continent", "new_cases"))
    latest = row_scalar(countries(cases).agg(F.max("date").alias("date")))["date"]
    dated = reports.select("location", "date", "new_cases", latest.alias("latest"))
    both = dated.withColumn("held_out", F.explode(F.array(F.lit(True), F.lit(False))))
    both = both.withColumn("last", F.when(F.col("held_out"), F.date_sub("latest", horizon)).otherwise(F.col("latest")))
    age = F.date_diff("last", "date")
    count = F.when(age < fitted_days, F.greatest(F.col("new_cases"), F.lit(0)).cast("double"))
    # greatest() skips NULLs, which stay unknown here.
    known = both.where(age >= 0).withColumn("count", F.when(F.col("new_cases").isNotNull(), count)).withColumn("x", -age / F.lit(float(fitted_days)))
    weight, x, log = F.col("count") + 1, F.col("x"), F.log1p("count")
    sums = known.groupBy("location", "held_out", "last", "latest").agg(
        *[F.sum(weight * F.pow(x, F.lit(i))).alias(f"s{i}") for i in range(5)],
        *[F.sum(weight * F.pow(x, F.lit(i)) * log).alias(f"r{i}") for i in range(3)],
        F.count("count").alias("days"), F.max("count").alias("peak"), F.min("date").alias("first"),
        F.coalesce(F.avg(F.when(age < 7, F.col("count"))), F.lit(0.0)).alias("recent"),
    ).where(F.col("first") <= F.date_sub("latest", horizon))
    ahead = sums.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    fitted = F.expm1(F.least(_wave(F.col("ahead") / F.lit(float(fitted_days))), F.log1p(F.col("peak") * MOST_GROWTH)))
    predicted = F.when(F.col("days") >= LEAST_DAYS, F.greatest(fitted, F.lit(0.0)))
    return ahead.select(
        "location", F.date_add("last", F.col("ahead")).alias("date"), "held_out", F.coalesce(predicted, "recent").alias("predicted_cases")
    )


def case_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return case_forecast(load_table(spark, folder, "epi_cases"))
