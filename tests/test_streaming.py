"""Streaming jobs: files arrive in two runs (a restart in between), the second run brings
exact repeats of earlier rows and rows for earlier dates; the final result must equal the
batch answer over the distinct input."""

from pyspark.sql import functions as F

from quarry.functions.columns import local_day, parse_count
from quarry.plans import airline as A
from quarry.plans import video as V
from quarry.streaming import changelog
from quarry.streaming import jobs as S
from tests.compare import assert_same_rows


def _land(df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def _split(df, key):
    bucket = F.abs(F.hash(key)) % 3
    return [df.where(bucket == i) for i in range(3)]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_boarding_counts_survive_restart_and_rescans(spark, small_dir, tmp_path):
    passes = spark.read.parquet(f"{small_dir}/boarding_passes.parquet")
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    a, b, c = _split(passes, "ticket_no")
    _land(a, source, "part1")
    _land(b, source, "part2")
    first = S.boarding_counts(spark, source, target)
    assert first.count() > 0
    _land(c, source, "part3")
    _land(a.limit(500), source, "rescans")
    result = S.boarding_counts(spark, source, target)
    expected = passes.distinct().groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("boarded"), F.max("boarding_no").alias("last_boarding_no")
    )
    assert_same_rows(_rows(result), result.columns, _rows(expected), expected.columns)
    again = S.boarding_counts(spark, source, target)
    assert_same_rows(_rows(again), again.columns, _rows(expected), expected.columns)


def test_booking_revenue_counts_late_rows(spark, small_dir, tmp_path):
    bookings = spark.read.parquet(f"{small_dir}/bookings.parquet")
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    day = local_day("book_date")
    cutoff = bookings.select(F.percentile_approx(day, 0.5)).first()[0]
    _land(bookings.where(day > cutoff), source, "recent")
    S.booking_revenue(spark, source, target)
    _land(bookings.where(~(day > cutoff) | day.isNull()), source, "late")
    result = S.booking_revenue(spark, source, target)
    expected = (
        bookings.select(day.alias("date"), "total_amount")
        .where("date is not null")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_amount"),
        )
    )
    assert_same_rows(_rows(result), result.columns, _rows(expected), expected.columns)


def test_video_histograms_match_batch(spark, small_dir, tmp_path):
    videos = spark.read.parquet(f"{small_dir}/videos.parquet")
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    a, b, c = _split(videos, "video_id")
    _land(a, source, "p1")
    S.video_histograms(spark, source, target)
    _land(b, source, "p2")
    _land(c, source, "p3")
    result = S.video_histograms(spark, source, target)
    expected = V.metric_histograms(videos)
    assert_same_rows(_rows(result), result.columns, _rows(expected), expected.columns)


def test_rolling_vaccinations_late_reports(spark, small_dir, tmp_path):
    vacc = spark.read.parquet(f"{small_dir}/epi_vaccinations.parquet")
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    early = vacc.where(F.dayofmonth("date") % 2 == 0)
    late = vacc.where(F.dayofmonth("date") % 2 == 1)
    _land(early, source, "first")
    S.rolling_vaccinations(spark, source, target)
    _land(late, source, "late")
    _land(early.limit(300), source, "repeats")
    result = S.rolling_vaccinations(spark, source, target)
    daily = vacc.dropDuplicates(["location", "date"]).select(
        "location", "date", parse_count("new_vaccinations").alias("new_vaccinations")
    )
    daily.createOrReplaceTempView("daily_doses")
    expected = spark.sql(
        """SELECT location, date, new_vaccinations,
                  CAST(coalesce(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS rolling_vaccinations
           FROM daily_doses"""
    )
    assert_same_rows(_rows(result), result.columns, _rows(expected), expected.columns)


def test_case_reports_ingest(spark, small_dir, tmp_path):
    cases = spark.read.parquet(f"{small_dir}/epi_cases.parquet")
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    a, b, c = _split(cases, "location")
    _land(a.union(b), source, "first")
    S.case_reports_ingest(spark, source, target)
    _land(c, source, "second")
    _land(a.limit(200), source, "repeats")
    # Made-up malformed report rows for the test: a missing location and unparseable deaths.
    bad = spark.createDataFrame(
        [("XX", "Europe", None, None, 1, 1, 1, "1", "1", None),
         ("XY", "Europe", "Nowhere", None, 1, 1, 1, "abc", "1", None)],
        cases.schema,
    ).withColumn("date", F.to_date(F.lit("2020-05-01")))
    _land(bad, source, "bad")
    result = S.case_reports_ingest(spark, source, target)
    expected = (
        cases.dropDuplicates(["location", "date"])
        .withColumn("total_deaths", parse_count("total_deaths"))
        .withColumn("new_deaths", parse_count("new_deaths"))
    )
    assert_same_rows(_rows(result), result.columns, _rows(expected), expected.columns)
    quarantined = spark.read.parquet(f"{target}/quarantine")
    assert quarantined.count() == 2


def test_table_jobs_read_table_files(spark, small_dir):
    result = S.boarding_counts_job(spark, small_dir)
    expected = A.boarded_per_flight(spark.read.parquet(f"{small_dir}/boarding_passes.parquet"))
    assert result.count() == expected.count()


def test_log_is_read_from_its_last_whole_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changelog, "FULL_EVERY", 4)
    log, schema = str(tmp_path / "log"), S.BOARDED_RESULT
    expected = {}
    for batch in range(10):
        rows = [(flight, batch * 10 + flight, 1) for flight in (0, batch % 3 + 1)]
        expected |= {flight: boarded for flight, boarded, _ in rows}
        written = spark.createDataFrame(rows, schema).coalesce(1)
        changelog.write_batch(written, log, batch, ["flight_id"])
        if batch == 7:  # the same batch again, as after a crash
            changelog.write_batch(written, log, batch, ["flight_id"])
    result = changelog.latest_rows(spark, log, ["flight_id"], schema)
    assert {r.flight_id: r.boarded for r in result.collect()} == expected
    assert changelog.read_log(spark, log, schema).agg(F.min("batch")).first()[0] == 7
    assert changelog.read_log(spark, log, schema, 6).agg(F.min("batch"), F.max("batch")).first() == (3, 6)


def test_daily_reports_rewrite_only_later_days(spark, tmp_path):
    """Made-up reports, one day at a time: stored totals grow with the days, not with their square."""
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    for day in range(1, 5):
        rows = spark.sql(f"SELECT 'Here' AS location, DATE '2021-01-0{day}' AS date, '5' AS new_vaccinations")
        _land(rows, source, f"day{day}")
        result = S.rolling_vaccinations(spark, source, target)
    assert sorted(r.rolling_vaccinations for r in result.collect()) == [5, 10, 15, 20]
    assert spark.read.parquet(f"{target}/totals").count() == 4


def test_another_state_name_starts_afresh(spark, tiny_dir):
    first = S.booking_revenue_job(spark, tiny_dir, "one")
    second = S.booking_revenue_job(spark, tiny_dir, "two")
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert first.count() == second.count() > 0
