"""Streaming jobs that keep study results current as files arrive.

Sources are folders of Parquet files read with declared schemas (new files are picked up,
each exactly once, through the query checkpoint). Every job runs with an
``availableNow`` trigger: it processes everything that has arrived, stops, and resumes from
its checkpoint on the next run, so it survives restarts without losing or repeating rows.
Checkpoints and outputs live in the shared folder of ``quarry.workspace``.

Repeats are removed by streaming de-duplication, whose state is kept in the checkpoint, so
a copy arriving after a restart is still recognised. No watermark is used because rows of
any lateness must count; the state therefore grows with the number of distinct keys, and a
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``) is the recommended
setting for large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.functions.columns import is_malformed_count, local_day, parse_count
from quarry.plans.video import METRICS, VIDEO_SCHEMA
from quarry.streaming.changelog import latest_rows, read_log, write_batch
from quarry.sources.tables import table_path
from quarry.workspace import workspace

CASES_SCHEMA = StructType(
    [
        StructField("iso_code", StringType()),
        StructField("continent", StringType()),
        StructField("location", StringType()),
        StructField("date", DateType()),
        StructField("population", LongType()),
        StructField("total_cases", LongType()),
        StructField("new_cases", LongType()),
        StructField("total_deaths", StringType()),
        StructField("new_deaths", StringType()),
        StructField("reproduction_rate", DoubleType()),
    ]
)
VACCINATIONS_SCHEMA = StructType(
    [
        StructField("iso_code", StringType()),
        StructField("continent", StringType()),
        StructField("location", StringType()),
        StructField("date", DateType()),
        StructField("new_tests", StringType()),
        StructField("total_tests", LongType()),
        StructField("positive_rate", DoubleType()),
        StructField("new_vaccinations", StringType()),
        StructField("total_vaccinations", LongType()),
        StructField("people_vaccinated", LongType()),
        StructField("people_fully_vaccinated", LongType()),
        StructField("stringency_index", DoubleType()),
    ]
)
BOARDING_SCHEMA = StructType(
    [
        StructField("ticket_no", StringType()),
        StructField("flight_id", LongType()),
        StructField("boarding_no", IntegerType()),
        StructField("seat_no", StringType()),
    ]
)
BOOKINGS_SCHEMA = StructType(
    [
        StructField("book_ref", StringType()),
        StructField("book_date", StringType()),
        StructField("total_amount", DecimalType(12, 2)),
    ]
)

BOARDED_RESULT = StructType(
    [
        StructField("flight_id", LongType()),
        StructField("boarded", LongType()),
        StructField("last_boarding_no", IntegerType()),
    ]
)
REVENUE_RESULT = StructType(
    [
        StructField("date", DateType()),
        StructField("bookings", LongType()),
        StructField("total_amount", DecimalType(22, 2)),
    ]
)
HISTOGRAM_RESULT = StructType(
    [
        StructField("metric", StringType()),
        StructField("value", LongType()),
        StructField("count", LongType()),
    ]
)
DAILY_DOSES = StructType(
    [
        StructField("location", StringType()),
        StructField("date", DateType()),
        StructField("new_vaccinations", LongType()),
    ]
)
ROLLING_RESULT = StructType(
    [
        StructField("location", StringType()),
        StructField("date", DateType()),
        StructField("new_vaccinations", LongType()),
        StructField("rolling_vaccinations", LongType()),
    ]
)


def file_stream(
    spark: SparkSession, source: str, schema: StructType, pattern: str | None = None
) -> DataFrame:
    """Parquet files arriving anywhere under folder ``source`` (optionally only names
    matching ``pattern``), read under a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def boarding_counts(
    spark: SparkSession, source: str, target: str, pattern: str | None = None
) -> DataFrame:
    """Passengers boarded per flight from boarding scans; exact rescans count once."""
    scans = file_stream(spark, source, BOARDING_SCHEMA, pattern).dropDuplicates()
    counts = scans.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("boarded"), F.max("boarding_no").alias("last_boarding_no")
    )
    changes = f"{target}/changes"
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, changes, batch_id, ["flight_id"])
    )
    _run(writer, f"{target}/checkpoint")
    return latest_rows(spark, changes, ["flight_id"], BOARDED_RESULT)


def booking_revenue(
    spark: SparkSession, source: str, target: str, pattern: str | None = None
) -> DataFrame:
    """Bookings and exact revenue per booking day; rows of any lateness count."""
    rows = file_stream(spark, source, BOOKINGS_SCHEMA, pattern)
    dated = rows.select(local_day("book_date").alias("date"), "total_amount").where(
        F.col("date").isNotNull()
    )
    daily = dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_amount"),
    )
    changes = f"{target}/changes"
    writer = daily.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, changes, batch_id, ["date"])
    )
    _run(writer, f"{target}/checkpoint")
    return latest_rows(spark, changes, ["date"], REVENUE_RESULT)


def video_histograms(
    spark: SparkSession, source: str, target: str, pattern: str | None = None
) -> DataFrame:
    """The four engagement frequency tables kept current as videos arrive."""
    videos = file_stream(spark, source, VIDEO_SCHEMA, pattern)
    tagged = videos.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(col).alias("value"))
                    for name, col in METRICS.items()
                ]
            )
        ).alias("_s")
    ).select("_s.metric", "_s.value")
    counts = tagged.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("count"))
    changes = f"{target}/changes"
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, changes, batch_id, ["metric", "value"])
    )
    _run(writer, f"{target}/checkpoint")
    return latest_rows(spark, changes, ["metric", "value"], HISTOGRAM_RESULT)


def _refresh_running_totals(batch: DataFrame, batch_id: int, daily: str, totals: str) -> None:
    """Log the batch's new days, then the running totals that they change.

    These are the totals of the same locations from their earliest new day on.
    """
    key = ["location", "date"]
    touched = write_batch(batch, daily, batch_id, key).groupBy("location").agg(
        F.min("date").alias("_from")
    )
    history = (
        read_log(batch.sparkSession, daily, DAILY_DOSES, batch_id)
        .drop("batch")
        .join(touched, "location")
        .dropDuplicates(key)
    )
    frame = (
        Window.partitionBy("location")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rolled = history.withColumn(
        "rolling_vaccinations",
        F.coalesce(F.sum("new_vaccinations").over(frame), F.lit(0)).cast("bigint"),
    )
    changed = rolled.where((F.col("date") >= F.col("_from")) | F.col("date").isNull()).drop("_from")
    write_batch(changed, totals, batch_id, key)


def rolling_vaccinations(
    spark: SparkSession, source: str, target: str, pattern: str | None = None
) -> DataFrame:
    """Running dose totals per location and day as reports arrive; a late report updates its
    own day and every later day of its location. Repeats count once."""
    reports = file_stream(spark, source, VACCINATIONS_SCHEMA, pattern)
    days = reports.dropDuplicates(["location", "date"]).select(
        "location", "date", parse_count("new_vaccinations").alias("new_vaccinations")
    )
    daily, totals = f"{target}/daily", f"{target}/totals"
    writer = days.writeStream.outputMode("append").foreachBatch(
        lambda df, batch_id: _refresh_running_totals(df, batch_id, daily, totals)
    )
    _run(writer, f"{target}/checkpoint")
    return latest_rows(spark, totals, ["location", "date"], ROLLING_RESULT)


def case_reports_ingest(
    spark: SparkSession, source: str, target: str, pattern: str | None = None
) -> DataFrame:
    """Typed, de-duplicated case panel from arriving report files.

    Rows with a NULL location or date, or with death text that is non-empty yet does not
    parse, go to ``target/quarantine``; the others are de-duplicated on (location, date)
    and appended to ``target/panel`` by exactly-once file sinks.
    """
    reports = file_stream(spark, source, CASES_SCHEMA, pattern)
    bad = (
        F.col("location").isNull()
        | F.col("date").isNull()
        | is_malformed_count("total_deaths")
        | is_malformed_count("new_deaths")
    )
    quarantine = reports.where(bad)
    panel = (
        reports.where(~bad)
        .dropDuplicates(["location", "date"])
        .withColumn("total_deaths", parse_count("total_deaths"))
        .withColumn("new_deaths", parse_count("new_deaths"))
    )
    _run(
        quarantine.writeStream.format("parquet").option("path", f"{target}/quarantine"),
        f"{target}/checkpoint_quarantine",
    )
    _run(
        panel.writeStream.format("parquet").option("path", f"{target}/panel"),
        f"{target}/checkpoint_panel",
    )
    return spark.read.parquet(f"{target}/panel")


# Jobs over a folder of tables: each table file is read as a stream ----------------------


def _stream_job(fn, name: str, job: str):
    def run(spark: SparkSession, folder: str, state: str = "") -> DataFrame:
        target = workspace(spark, job, f"{folder}/{name}" + (f"#{state}" if state else ""))
        return fn(spark, table_path(folder, name), target)

    run.__name__ = f"{job}_job"
    run.__doc__ = (
        f"{fn.__doc__}\n\nReads ``{name}.parquet`` of ``folder`` as a stream, "
        "going on from earlier runs with the same ``state`` name."
    )
    return run


boarding_counts_job = _stream_job(boarding_counts, "boarding_passes", "boarding_counts")
booking_revenue_job = _stream_job(booking_revenue, "bookings", "booking_revenue")
video_histograms_job = _stream_job(video_histograms, "videos", "video_histograms")
rolling_vaccinations_job = _stream_job(
    rolling_vaccinations, "epi_vaccinations", "rolling_vaccinations"
)
case_reports_ingest_job = _stream_job(case_reports_ingest, "epi_cases", "case_reports_ingest")


# Reference SQL (DuckDB) for the final result of each stream over the whole table --------

_PARSE_SQL = (
    "CAST(trunc(TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,9))) AS BIGINT)"
)

BOARDING_COUNTS_SQL = """
SELECT flight_id, count(*) AS boarded, max(boarding_no) AS last_boarding_no
FROM (SELECT DISTINCT * FROM boarding_passes) d GROUP BY flight_id
"""

BOOKING_REVENUE_SQL = """
SELECT TRY_CAST(substr(trim(book_date), 1, 10) AS DATE) AS date, count(*) AS bookings,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM bookings WHERE TRY_CAST(substr(trim(book_date), 1, 10) AS DATE) IS NOT NULL GROUP BY 1
"""

ROLLING_VACCINATIONS_SQL = f"""
SELECT location, date, new_vaccinations,
       CAST(coalesce(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS rolling_vaccinations
FROM (SELECT location, date, {_PARSE_SQL.format(c='new_vaccinations')} AS new_vaccinations
      FROM (SELECT DISTINCT * FROM epi_vaccinations) d) p
"""

CASE_REPORTS_INGEST_SQL = f"""
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
       {_PARSE_SQL.format(c='total_deaths')} AS total_deaths,
       {_PARSE_SQL.format(c='new_deaths')} AS new_deaths, reproduction_rate
FROM (SELECT DISTINCT * FROM epi_cases) d
WHERE location IS NOT NULL AND date IS NOT NULL
"""
