"""Epidemic panel study: cases, deaths and vaccinations per location and day.

Inputs are two daily panels keyed by (location, date): ``epi_cases`` and
``epi_vaccinations``. Rows with a NULL continent are stored aggregates (continents, World,
income groups) kept beside the countries. Repeated (location, date) rows are exact copies
and count once; deaths and doses arrive as text and are parsed with ``parse_count``.

Plans:

* Maxima are unchanged by exact copies, so the peak queries aggregate the raw rows with a
  single partial-then-final aggregation and skip de-duplication.
* Sums and running totals de-duplicate first; the running totals partition by location,
  whose row count is bounded by the number of days once copies are removed.
* Copies agree in every column, so row filters are applied before de-duplication, where
  they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quarry.functions.columns import parse_count, percentage
from quarry.operators.moments import pearson
from quarry.sources.staging import publish_view, replace_table, replace_tables, stage_table
from quarry.sources.tables import load_table
from quarry.workspace import workspace

KEY = ["location", "date"]
NOT_CONTINENTS = ("World", "European Union", "International")
STAGED_SCHEMA = StructType(
    [
        StructField("continent", StringType()),
        StructField("location", StringType()),
        StructField("date", TimestampNTZType()),
        StructField("population", DecimalType(18, 0)),
        StructField("new_vaccinations", DecimalType(18, 0)),
        StructField("rolling_people_vaccinated", DecimalType(18, 0)),
    ]
)


def daily(panel: DataFrame) -> DataFrame:
    """One row per (location, date); repeats are exact copies."""
    return panel.dropDuplicates(KEY)


def countries(panel: DataFrame) -> DataFrame:
    """Country rows: those with a continent."""
    return panel.where(F.col("continent").isNotNull())


def country_rows(cases: DataFrame) -> DataFrame:
    """All columns of country rows, ordered by location then date."""
    return daily(countries(cases)).orderBy("location", "date")


def case_timeline(cases: DataFrame) -> DataFrame:
    """Per country and day: cases, new cases, parsed deaths and population."""
    return (
        daily(countries(cases))
        .select(
            "location",
            "date",
            "total_cases",
            "new_cases",
            parse_count("total_deaths").alias("total_deaths"),
            "population",
        )
        .orderBy("location", "date")
    )


def death_percentage(cases: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Deaths as a percentage of cases for countries whose name matches ``pattern``
    (SQL LIKE, case ignored)."""
    rows = daily(countries(cases).where(F.col("location").ilike(pattern)))
    deaths = parse_count("total_deaths")
    return rows.select(
        "location",
        "date",
        "total_cases",
        deaths.alias("total_deaths"),
        percentage(deaths, "total_cases").alias("death_percentage"),
    )


def infection_percentage(cases: DataFrame) -> DataFrame:
    """Cases as a percentage of population per location and day, aggregates included."""
    return daily(cases).select(
        "location",
        "date",
        "population",
        "total_cases",
        percentage("total_cases", "population").alias("percent_population_infected"),
    )


def peak_infection(cases: DataFrame) -> DataFrame:
    """Per (location, population): highest case count and highest infected percentage."""
    return (
        cases.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(percentage("total_cases", "population")).alias("percent_population_infected"),
        )
        .orderBy(F.col("percent_population_infected").desc_nulls_last(), "location", "population")
    )


def infection_timeline(cases: DataFrame) -> DataFrame:
    """Per (location, population, date): highest case count and infected percentage."""
    return (
        cases.groupBy("location", "population", "date")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(percentage("total_cases", "population")).alias("percent_population_infected"),
        )
        .select(
            "location",
            "population",
            "date",
            "highest_infection_count",
            "percent_population_infected",
        )
        .orderBy(F.col("percent_population_infected").desc_nulls_last(), "location", "date")
    )


def deaths_by_country(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per country, descending, NULLs last."""
    return (
        countries(cases)
        .groupBy("location")
        .agg(F.max(parse_count("total_deaths")).alias("total_death_count"))
        .orderBy(F.col("total_death_count").desc_nulls_last(), "location")
    )


def continent_peak_deaths(cases: DataFrame) -> DataFrame:
    """Per continent, the largest cumulative death count of any of its countries."""
    return (
        countries(cases)
        .groupBy("continent")
        .agg(F.max(parse_count("total_deaths")).alias("total_death_count"))
        .orderBy(F.col("total_death_count").desc_nulls_last(), "continent")
    )


def global_totals(cases: DataFrame) -> DataFrame:
    """One row over country rows: summed new cases, summed new deaths and their ratio."""
    totals = daily(countries(cases)).agg(
        F.sum("new_cases").cast("bigint").alias("total_cases"),
        F.sum(parse_count("new_deaths")).cast("bigint").alias("total_deaths"),
    )
    return totals.select(
        "total_cases",
        "total_deaths",
        percentage("total_deaths", "total_cases").alias("death_percentage"),
    )


def continent_total_deaths(cases: DataFrame) -> DataFrame:
    """Summed new deaths per stored aggregate location other than World, European Union
    and International, descending."""
    aggregates = daily(
        cases.where(F.col("continent").isNull() & ~F.col("location").isin(*NOT_CONTINENTS))
    )
    return (
        aggregates.groupBy("location")
        .agg(F.sum(parse_count("new_deaths")).cast("bigint").alias("total_death_count"))
        .orderBy(F.col("total_death_count").desc_nulls_last(), "location")
    )


def testing_positivity(vaccinations: DataFrame) -> DataFrame:
    """Per country and week (starting Monday): tests reported (parsed daily counts summed),
    days with a report and the mean positive rate over days that have one."""
    days = daily(countries(vaccinations)).select(
        "location",
        F.date_trunc("week", "date").cast("date").alias("week"),
        parse_count("new_tests").alias("tests"),
        "positive_rate",
    )
    return days.groupBy("location", "week").agg(
        F.sum("tests").cast("bigint").alias("tests"),
        F.count(F.lit(1)).alias("days_reported"),
        F.avg("positive_rate").alias("avg_positive_rate"),
    ).orderBy("location", "week")


def reproduction_by_continent(cases: DataFrame) -> DataFrame:
    """Per continent and week (starting Monday), over country rows: countries reporting a
    reproduction rate, country-days with one, and the mean, lowest and highest rate.

    Copies of a (location, date) row count once. Weeks where no country of the continent
    reports a rate keep their row with a count of 0 and NULL statistics.
    """
    rate = F.col("reproduction_rate")
    days = daily(
        countries(cases).select("continent", "location", "date", "reproduction_rate")
    ).select(
        "continent",
        "location",
        F.date_trunc("week", "date").cast("date").alias("week"),
        "reproduction_rate",
    )
    return days.groupBy("continent", "week").agg(
        F.count_distinct(F.when(rate.isNotNull(), F.col("location"))).alias("countries_reporting"),
        F.count(rate).alias("country_days"),
        F.avg(rate).alias("avg_reproduction_rate"),
        F.min(rate).alias("min_reproduction_rate"),
        F.max(rate).alias("max_reproduction_rate"),
    ).orderBy("continent", "week")


def case_waves(cases: DataFrame, days: int = 7) -> DataFrame:
    """Per country and reported day: new cases, their mean over the trailing ``days``
    calendar days (NULL counts and missing days left out), and ``is_peak`` when that mean is
    above the means of both the previous and the next reported day of the country.

    Copies of a (location, date) row count once. Every window is partitioned by location,
    whose rows are bounded by the number of days once copies are removed.
    """
    daily_rows = daily(countries(cases).select("location", "date", "new_cases"))
    trailing = (
        Window.partitionBy("location")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    ordered = Window.partitionBy("location").orderBy("date")
    smoothed = daily_rows.withColumn("avg_new_cases_7d", F.avg("new_cases").over(trailing))
    mean = F.col("avg_new_cases_7d")
    peak = (mean > F.lag(mean).over(ordered)) & (mean > F.lead(mean).over(ordered))
    return smoothed.select(
        "location",
        "date",
        "new_cases",
        "avg_new_cases_7d",
        F.coalesce(peak, F.lit(False)).alias("is_peak"),
    ).orderBy("location", "date")


def _joined_doses(cases: DataFrame, vaccinations: DataFrame, only_countries: bool) -> DataFrame:
    # Hash-partition both sides by location once: de-duplication, the join on
    # (location, date) and the per-location running window then need no further exchange.
    left = cases.select("continent", "location", "date", "population")
    if only_countries:
        left = countries(left)
    left = daily(left.repartition("location"))
    right = vaccinations.select("location", "date", "new_vaccinations").repartition("location")
    right = daily(right).select("location", "date", parse_count("new_vaccinations").alias("doses"))
    return left.join(right, KEY)


def _running(col: str, *, by_range: bool = False) -> F.Column:
    """Running sum per location by date: a ROWS frame, or with ``by_range`` the default SQL
    RANGE frame in which rows of equal date share a total."""
    ordered = Window.partitionBy("location").orderBy("date")
    if by_range:
        frame = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col).over(frame)


def rolling_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country and day present in both panels: parsed doses and their running total
    by location (0 until the first dose)."""
    joined = _joined_doses(cases, vaccinations, only_countries=True)
    return joined.select(
        "continent",
        "location",
        "date",
        "population",
        F.col("doses").alias("new_vaccinations"),
        F.coalesce(_running("doses"), F.lit(0)).cast("bigint").alias("rolling_people_vaccinated"),
    ).orderBy("location", "date")


def vaccinated_percentage(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """``rolling_vaccinations`` plus the running total as a percentage of population."""
    rolling = rolling_vaccinations(cases, vaccinations)
    return rolling.withColumn(
        "percent_population_vaccinated",
        percentage("rolling_people_vaccinated", "population"),
    ).orderBy("location", "date")


def staged_vaccinations(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Rows for the staged table: aggregates kept, running total NULL until the first dose."""
    joined = _joined_doses(cases, vaccinations, only_countries=False)
    return joined.select(
        "continent",
        "location",
        "date",
        "population",
        F.col("doses").alias("new_vaccinations"),
        _running("doses", by_range=True).alias("rolling_people_vaccinated"),
    )


def vaccination_coverage(vaccinations: DataFrame, cases: DataFrame) -> DataFrame:
    """Per country: people vaccinated at least once and fully, also as a percentage of population."""
    population = (
        cases.where(F.col("continent").isNotNull()).groupBy("location").agg(F.max("population").alias("population"))
    )
    reached = vaccinations.where(F.col("continent").isNotNull()).groupBy("location").agg(
        F.max("people_vaccinated").alias("people_vaccinated"),
        F.max("people_fully_vaccinated").alias("people_fully_vaccinated"),
        F.min(F.when(F.col("people_vaccinated") > 0, F.col("date"))).alias("first_vaccination_date"),
    )
    return (
        reached.join(population, "location", "left")
        .select(
            "location", "population", "people_vaccinated", "people_fully_vaccinated", "first_vaccination_date",
            percentage("people_vaccinated", "population").alias("vaccinated_percentage"),
            percentage("people_fully_vaccinated", "population").alias("fully_vaccinated_percentage"),
        )
        .orderBy(F.col("vaccinated_percentage").desc_nulls_last(), "location")
    )


def panel_audit(cases: DataFrame) -> DataFrame:
    """Per location, what to look at before the panel is published.

    Days without a report, repeated rows, days with negative new cases (corrections), and days
    whose total differs from the day before by something else than their new cases.
    """
    days = cases.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("total_cases").alias("_total"),
        F.first("new_cases").alias("_new"),
    )
    by_day = Window.partitionBy("location").orderBy("date")
    follows = F.lag("date").over(by_day) == F.date_sub("date", 1)
    growth = F.when(follows, F.col("_total") - F.lag("_total").over(by_day))
    return (
        days.withColumn("_growth", growth)
        .groupBy("location")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("reported_days"),
            F.sum(F.col("_rows") - 1).alias("repeated_rows"),
            F.count_if(F.col("_new") < 0).alias("corrections"),
            F.count_if(F.col("_growth") != F.col("_new")).alias("total_breaks"),
        )
        .select(
            "location",
            "first_date",
            "last_date",
            "reported_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("reported_days")).alias("missing_days"),
            "repeated_rows",
            "corrections",
            "total_breaks",
        )
    )


def daily_panel(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Both panels as one row per country and calendar day, from its first to its last day of cases.

    Daily figures are NULL where a panel has no row. Everything else is the latest value known by that day,
    also from days before the first one. ``reported`` tells whether the case panel has the day.
    """
    reports = daily(countries(cases)).select(
        *KEY, "continent", "population", F.lit(True).alias("reported"), "new_cases", "total_cases",
        parse_count("new_deaths").alias("new_deaths"), parse_count("total_deaths").alias("total_deaths"),
    )
    doses = daily(countries(vaccinations)).select(
        *KEY, parse_count("new_vaccinations").alias("new_vaccinations"), "total_vaccinations", "people_vaccinated"
    )
    spans = reports.groupBy("location").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    calendar = spans.select("location", F.explode(F.sequence("_first", "_last")).alias("date"))
    days = calendar.join(reports, KEY, "left").join(doses, KEY, "full").join(spans, "location")
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)

    def latest(name: str) -> F.Column:
        return F.last(name, ignorenulls=True).over(so_far).alias(name)

    filled = days.select(
        *KEY, "_first", "_last", latest("continent"), latest("population"), F.coalesce("reported", F.lit(False)).alias("reported"),
        "new_cases", latest("total_cases"), "new_deaths", latest("total_deaths"),
        "new_vaccinations", latest("total_vaccinations"), latest("people_vaccinated"),
    )
    return filled.where(F.col("date").between(F.col("_first"), F.col("_last"))).drop("_first", "_last")


def fatality_by_delay(cases: DataFrame, max_delay: int = 42, least_pairs: int = 30) -> DataFrame:
    """Per country: after how many days deaths follow cases most closely, and what share of cases ends in death then.

    Cases of each day are paired with the deaths of up to ``max_delay`` days later. Delays with few pairs or
    constant figures do not qualify; a country without any that does keeps its row. Days of one country
    are few, and all delays meet in one join on country and day.
    """
    reports = daily(countries(cases).select(*KEY, "new_cases", "new_deaths"))
    deaths = reports.select(*KEY, parse_count("new_deaths").alias("_deaths")).where("_deaths is not null")
    later = reports.where("new_cases is not null").select(
        "location", F.col("date").alias("_day"), F.col("new_cases").cast("double").alias("_cases"), F.explode(F.sequence(F.lit(0), F.lit(max_delay))).alias("delay_days")
    )
    pairs = later.withColumn("date", F.date_add("_day", F.col("delay_days"))).join(deaths, KEY)
    found = pairs.groupBy("location", "delay_days").agg(
        pearson("_cases", "_deaths").alias("correlation"), F.count(F.lit(1)).alias("pairs"),
        percentage(F.sum("_deaths"), F.sum("_cases")).alias("death_percentage"),
    ).where((F.col("pairs") >= least_pairs) & F.col("correlation").isNotNull())
    # Correlations are compared to nine digits, so that equal ones go to the shorter delay.
    best = found.groupBy("location").agg(
        F.max_by(F.struct("delay_days", "correlation", "pairs", "death_percentage"), F.struct(F.round("correlation", 9), -F.col("delay_days"))).alias("_best")
    )
    return reports.select("location").distinct().join(best, "location", "left").select("location", "_best.*")


def exploration_run(
    spark: SparkSession, cases: DataFrame, vaccinations: DataFrame, target: str
) -> DataFrame:
    """The exploration script end to end.

    Writes every country query to ``target/<name>``, stages the running vaccinations under
    declared types at ``target/percent_population_vaccinated_staged`` (replaced per run),
    reads them back, adds the vaccinated percentage and publishes the view
    ``percent_population_vaccinated``.
    """
    results = {
        "country_rows": country_rows(cases),
        "case_timeline": case_timeline(cases),
        "death_percentage": death_percentage(cases),
        "infection_percentage": infection_percentage(cases),
        "peak_infection": peak_infection(cases),
        "deaths_by_country": deaths_by_country(cases),
        "continent_peak_deaths": continent_peak_deaths(cases),
        "global_totals": global_totals(cases),
        "rolling_vaccinations": rolling_vaccinations(cases, vaccinations),
        "vaccinated_percentage": vaccinated_percentage(cases, vaccinations),
    }
    replace_tables(results, target)
    staged = stage_table(
        staged_vaccinations(cases, vaccinations),
        f"{target}/percent_population_vaccinated_staged",
        STAGED_SCHEMA,
    )
    result = staged.withColumn(
        "percent_population_vaccinated",
        percentage("rolling_people_vaccinated", "population"),
    ).orderBy("location", "date")
    return publish_view(result, "percent_population_vaccinated")


def dashboard_extract(cases: DataFrame, target: str) -> DataFrame:
    """Write the four dashboard tables under ``target`` and return the infection timeline."""
    written = replace_tables(
        {
            "continent_total_deaths": continent_total_deaths(cases),
            "global_totals": global_totals(cases),
            "peak_infection": peak_infection(cases),
            "infection_timeline": infection_timeline(cases),
        },
        target,
    )
    # Several files have no order among them, so the rows are sorted as they are read.
    return written["infection_timeline"].orderBy(
        F.col("percent_population_infected").desc_nulls_last(), "location", "date"
    )


# Jobs over a folder of tables -------------------------------------------------------------


def _cases(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "epi_cases")


def _vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "epi_vaccinations")


def vaccination_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return vaccination_coverage(_vaccinations(spark, folder), _cases(spark, folder))


def panel_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return panel_audit(load_table(spark, folder, "epi_cases"))


def country_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return country_rows(_cases(spark, folder))


def case_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return case_timeline(_cases(spark, folder))


def death_percentage_job(spark: SparkSession, folder: str) -> DataFrame:
    return death_percentage(_cases(spark, folder))


def infection_percentage_job(spark: SparkSession, folder: str) -> DataFrame:
    return infection_percentage(_cases(spark, folder))


def peak_infection_job(spark: SparkSession, folder: str) -> DataFrame:
    return peak_infection(_cases(spark, folder))


def infection_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return infection_timeline(_cases(spark, folder))


def deaths_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return deaths_by_country(_cases(spark, folder))


def continent_peak_deaths_job(spark: SparkSession, folder: str) -> DataFrame:
    return continent_peak_deaths(_cases(spark, folder))


def global_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return global_totals(_cases(spark, folder))


def continent_total_deaths_job(spark: SparkSession, folder: str) -> DataFrame:
    return continent_total_deaths(_cases(spark, folder))


def testing_positivity_job(spark: SparkSession, folder: str) -> DataFrame:
    return testing_positivity(_vaccinations(spark, folder))


def rolling_vaccinations_job(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_vaccinations(_cases(spark, folder), _vaccinations(spark, folder))


def vaccinated_percentage_job(spark: SparkSession, folder: str) -> DataFrame:
    return vaccinated_percentage(_cases(spark, folder), _vaccinations(spark, folder))


def reproduction_by_continent_job(spark: SparkSession, folder: str) -> DataFrame:
    return reproduction_by_continent(_cases(spark, folder))


def case_waves_job(spark: SparkSession, folder: str) -> DataFrame:
    return case_waves(_cases(spark, folder))


def daily_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily panel, written as the current version of its table."""
    panel = daily_panel(_cases(spark, folder), _vaccinations(spark, folder))
    return replace_table(panel, f"{workspace(spark, 'epidemic_panel', folder)}/panel")


def fatality_by_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    return fatality_by_delay(_cases(spark, folder))


def exploration_run_job(spark: SparkSession, folder: str) -> DataFrame:
    target = workspace(spark, "epidemic_exploration", folder)
    return exploration_run(spark, _cases(spark, folder), _vaccinations(spark, folder), target)


def dashboard_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    target = workspace(spark, "epidemic_dashboard", folder)
    return dashboard_extract(_cases(spark, folder), target)


# Reference SQL (DuckDB) over views named after the tables ----------------------------------

_PARSE = "CAST(trunc(TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT)"


def _parse_sql(c: str) -> str:
    return _PARSE.format(c=c)


_DAILY_CASES = "(SELECT DISTINCT * FROM epi_cases)"
_DAILY_VACC = "(SELECT DISTINCT * FROM epi_vaccinations)"

COUNTRY_ROWS_SQL = f"""
SELECT * FROM {_DAILY_CASES} WHERE continent IS NOT NULL ORDER BY location, date
"""

CASE_TIMELINE_SQL = f"""
SELECT location, date, total_cases, new_cases, {_parse_sql('total_deaths')} AS total_deaths, population
FROM {_DAILY_CASES} WHERE continent IS NOT NULL ORDER BY location, date
"""

DEATH_PERCENTAGE_SQL = f"""
SELECT location, date, total_cases, {_parse_sql('total_deaths')} AS total_deaths,
       CAST({_parse_sql('total_deaths')} AS DOUBLE) / NULLIF(CAST(total_cases AS DOUBLE), 0) * 100
         AS death_percentage
FROM {_DAILY_CASES} WHERE continent IS NOT NULL AND location ILIKE '%states%'
"""

INFECTION_PERCENTAGE_SQL = f"""
SELECT location, date, population, total_cases,
       CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
         AS percent_population_infected
FROM {_DAILY_CASES}
"""

PEAK_INFECTION_SQL = """
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100)
         AS percent_population_infected
FROM epi_cases GROUP BY location, population
ORDER BY percent_population_infected DESC NULLS LAST
"""

INFECTION_TIMELINE_SQL = """
SELECT location, population, date, max(total_cases) AS highest_infection_count,
       max(CAST(total_cases AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100)
         AS percent_population_infected
FROM epi_cases GROUP BY location, population, date
ORDER BY percent_population_infected DESC NULLS LAST
"""

DEATHS_BY_COUNTRY_SQL = f"""
SELECT location, max({_parse_sql('total_deaths')}) AS total_death_count
FROM epi_cases WHERE continent IS NOT NULL GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
"""

CONTINENT_PEAK_DEATHS_SQL = f"""
SELECT continent, max({_parse_sql('total_deaths')}) AS total_death_count
FROM epi_cases WHERE continent IS NOT NULL GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
"""

GLOBAL_TOTALS_SQL = f"""
SELECT CAST(sum(new_cases) AS BIGINT) AS total_cases,
       CAST(sum({_parse_sql('new_deaths')}) AS BIGINT) AS total_deaths,
       CAST(sum({_parse_sql('new_deaths')}) AS DOUBLE) / NULLIF(CAST(sum(new_cases) AS DOUBLE), 0) * 100
         AS death_percentage
FROM {_DAILY_CASES} WHERE continent IS NOT NULL
"""

CONTINENT_TOTAL_DEATHS_SQL = f"""
SELECT location, CAST(sum({_parse_sql('new_deaths')}) AS BIGINT) AS total_death_count
FROM {_DAILY_CASES}
WHERE continent IS NULL AND location NOT IN ('World', 'European Union', 'International')
GROUP BY location ORDER BY total_death_count DESC NULLS LAST
"""

_JOINED_SQL = f"""
SELECT c.continent, c.location, c.date, c.population,
       {_parse_sql('v.new_vaccinations')} AS new_vaccinations
FROM {_DAILY_CASES} c JOIN {_DAILY_VACC} v ON c.location = v.location AND c.date = v.date
"""

ROLLING_VACCINATIONS_SQL = f"""
SELECT continent, location, date, population, new_vaccinations,
       CAST(coalesce(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT)
         AS rolling_people_vaccinated
FROM ({_JOINED_SQL}) j WHERE continent IS NOT NULL ORDER BY location, date
"""

VACCINATED_PERCENTAGE_SQL = f"""
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
         AS percent_population_vaccinated
FROM ({ROLLING_VACCINATIONS_SQL}) r ORDER BY location, date
"""

EXPLORATION_RUN_SQL = f"""
SELECT continent, location, CAST(date AS TIMESTAMP) AS date,
       CAST(population AS DECIMAL(18,0)) AS population,
       CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
       CAST(rolling AS DECIMAL(18,0)) AS rolling_people_vaccinated,
       CAST(rolling AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
         AS percent_population_vaccinated
FROM (SELECT *, sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling
      FROM ({_JOINED_SQL}) j) r
ORDER BY location, date
"""

DASHBOARD_EXTRACT_SQL = INFECTION_TIMELINE_SQL

TESTING_POSITIVITY_SQL = f"""
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week,
       CAST(sum({_parse_sql('new_tests')}) AS BIGINT) AS tests, count(*) AS days_reported,
       avg(positive_rate) AS avg_positive_rate
FROM {_DAILY_VACC} WHERE continent IS NOT NULL
GROUP BY location, week ORDER BY location, week
"""

REPRODUCTION_BY_CONTINENT_SQL = f"""
SELECT continent, CAST(date_trunc('week', date) AS DATE) AS week,
       count(DISTINCT CASE WHEN reproduction_rate IS NOT NULL THEN location END) AS countries_reporting,
       count(reproduction_rate) AS country_days,
       avg(reproduction_rate) AS avg_reproduction_rate,
       min(reproduction_rate) AS min_reproduction_rate,
       max(reproduction_rate) AS max_reproduction_rate
FROM {_DAILY_CASES} WHERE continent IS NOT NULL
GROUP BY continent, week ORDER BY continent, week
"""

CASE_WAVES_SQL = f"""
WITH s AS (
    SELECT location, date, new_cases,
           avg(new_cases) OVER (PARTITION BY location ORDER BY date
                                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_new_cases_7d
    FROM {_DAILY_CASES} WHERE continent IS NOT NULL
)
SELECT location, date, new_cases, avg_new_cases_7d,
       coalesce(avg_new_cases_7d > lag(avg_new_cases_7d) OVER w
                AND avg_new_cases_7d > lead(avg_new_cases_7d) OVER w, false) AS is_peak
FROM s WINDOW w AS (PARTITION BY location ORDER BY date)
ORDER BY location, date
"""

VACCINATION_COVERAGE_SQL = """
SELECT v.location, p.population, v.people_vaccinated, v.people_fully_vaccinated, v.first_vaccination_date,
       CAST(v.people_vaccinated AS DOUBLE) / nullif(p.population, 0) * 100 AS vaccinated_percentage,
       CAST(v.people_fully_vaccinated AS DOUBLE) / nullif(p.population, 0) * 100 AS fully_vaccinated_percentage
FROM (SELECT location, max(people_vaccinated) AS people_vaccinated,
             max(people_fully_vaccinated) AS people_fully_vaccinated,
             min(CASE WHEN people_vaccinated > 0 THEN date END) AS first_vaccination_date
      FROM epi_vaccinations WHERE continent IS NOT NULL GROUP BY location) v
LEFT JOIN (SELECT location, max(population) AS population FROM epi_cases
           WHERE continent IS NOT NULL GROUP BY location) p ON v.location = p.location
"""

PANEL_AUDIT_SQL = """
WITH days AS (
    SELECT location, date, count(*) AS copies, any_value(total_cases) AS total, any_value(new_cases) AS new
    FROM epi_cases GROUP BY location, date
)
SELECT d.location, min(d.date) AS first_date, max(d.date) AS last_date, count(*) AS reported_days,
       date_diff('day', min(d.date), max(d.date)) + 1 - count(*) AS missing_days,
       sum(d.copies - 1) AS repeated_rows, count(*) FILTER (WHERE d.new < 0) AS corrections,
       count(*) FILTER (WHERE d.total - before.total <> d.new) AS total_breaks
FROM days d LEFT JOIN days before ON d.location = before.location AND before.date = d.date - 1
GROUP BY d.location
"""

DAILY_PANEL_SQL = f"""
WITH c AS (
    SELECT DISTINCT location, date, continent, population, true AS reported, new_cases, total_cases,
           {_parse_sql('new_deaths')} AS new_deaths, {_parse_sql('total_deaths')} AS total_deaths
    FROM epi_cases WHERE continent IS NOT NULL
), v AS (
    SELECT DISTINCT location, date, {_parse_sql('new_vaccinations')} AS new_vaccinations, total_vaccinations, people_vaccinated
    FROM epi_vaccinations WHERE continent IS NOT NULL
), spans AS (SELECT location, min(date) AS first_day, max(date) AS last_day FROM c GROUP BY location),
days AS (
    SELECT location, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
    UNION SELECT location, date FROM v
), filled AS (
    SELECT location, date, last_value(continent IGNORE NULLS) OVER so_far AS continent,
           last_value(population IGNORE NULLS) OVER so_far AS population, coalesce(reported, false) AS reported,
           new_cases, last_value(total_cases IGNORE NULLS) OVER so_far AS total_cases,
           new_deaths, last_value(total_deaths IGNORE NULLS) OVER so_far AS total_deaths,
           new_vaccinations, last_value(total_vaccinations IGNORE NULLS) OVER so_far AS total_vaccinations,
           last_value(people_vaccinated IGNORE NULLS) OVER so_far AS people_vaccinated
    FROM days LEFT JOIN c USING (location, date) LEFT JOIN v USING (location, date)
    WINDOW so_far AS (PARTITION BY location ORDER BY date ROWS UNBOUNDED PRECEDING)
)
SELECT f.* FROM filled f JOIN spans s ON f.location = s.location AND f.date BETWEEN s.first_day AND s.last_day
"""

FATALITY_BY_DELAY_SQL = f"""
WITH d AS (SELECT DISTINCT location, date, new_cases, {_parse_sql('new_deaths')} AS new_deaths FROM epi_cases WHERE continent IS NOT NULL),
found AS (
    SELECT c.location, CAST(k AS INTEGER) AS delay_days,
           CASE WHEN min(c.new_cases) < max(c.new_cases) AND min(d.new_deaths) < max(d.new_deaths) THEN corr(c.new_cases, d.new_deaths) END AS correlation,
           count(*) AS pairs, sum(d.new_deaths)::DOUBLE / NULLIF(sum(c.new_cases), 0) * 100 AS death_percentage
    FROM d c, generate_series(0, 42) g(k), d
    WHERE d.location = c.location AND d.date = c.date + CAST(k AS INTEGER) AND c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL
    GROUP BY 1, 2
), best AS (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY round(correlation, 9) DESC, delay_days) AS place
    FROM found WHERE pairs >= 30 AND correlation IS NOT NULL
)
SELECT l.location, delay_days, correlation, pairs, death_percentage
FROM (SELECT DISTINCT location FROM d) l LEFT JOIN best ON best.location = l.location AND place = 1
"""
