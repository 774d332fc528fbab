"""What jobs read from and write to folders: tables of several files, stored results, bad input."""

import os
import sys

import pytest
from pyspark.sql import functions as F

from quarry.operators import chi_square, contingency, expected_counts
from quarry.plans import epidemic, video
from quarry.sources.delimited import read_csv, write_csv
from quarry.sources.staging import current_table, replace_table, retire_versions
from quarry.sources.tables import load_table
from quarry.streaming import jobs


def test_streams_read_tables_of_several_files(spark, tiny_dir, tmp_path):
    for name, job in (("boarding_passes", jobs.boarding_counts_job), ("bookings", jobs.booking_revenue_job)):
        load_table(spark, tiny_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        many, one = job(spark, str(tmp_path)).collect(), job(spark, tiny_dir).collect()
        assert one and sorted(map(str, many)) == sorted(map(str, one))


def test_stored_rank_test_is_the_rank_test(spark, small_dir, tmp_path):
    videos = load_table(spark, small_dir, "videos")
    for _ in range(2):
        video.engagement_study_run(videos, str(tmp_path))
    stored = current_table(spark, str(tmp_path / "duration_kruskal")).first()
    tested = video.duration_kruskal(videos, ties="min").first()
    assert stored["h"] == pytest.approx(tested["h"], abs=1e-6)
    assert stored["p_value"] == pytest.approx(tested["p_value"], abs=1e-6)


def test_exploration_keeps_every_result(spark, tiny_dir, tmp_path):
    cases, vaccinations = (load_table(spark, tiny_dir, name) for name in ("epi_cases", "epi_vaccinations"))
    for _ in range(2):
        epidemic.exploration_run(spark, cases, vaccinations, str(tmp_path))
    for name in ("rolling_vaccinations", "vaccinated_percentage"):
        expected = getattr(epidemic, name)(cases, vaccinations)
        assert current_table(spark, str(tmp_path / name)).exceptAll(expected).isEmpty()
        assert current_table(spark, str(tmp_path / name)).count() == expected.count()


def test_an_empty_table_replaces_a_full_one(spark, tmp_path):
    for n in (3, 0):
        replace_table(spark.range(n), str(tmp_path / "t"))
    assert current_table(spark, str(tmp_path / "t")).count() == 0


def test_malformed_lines_are_not_scored(spark, tmp_path):
    names = [f.name for f in video.VIDEO_SCHEMA.fields]
    fields = {name: "1" if f.dataType.typeName() != "string" else "x" for name, f in zip(names, video.VIDEO_SCHEMA.fields, strict=True)}
    bad = fields | {"video_duration_sec": "made up, not a number"}
    lines = [",".join(names), ",".join(fields.values()), ",".join(f'"{x}"' for x in bad.values()), "7,short line"]
    os.makedirs(tmp_path / "csv")
    (tmp_path / "csv" / "videos.csv").write_text("\n".join(lines) + "\n")
    scored = video.sentiment_study_run(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert scored.count() == 1
    assert current_table(spark, str(tmp_path / "out/malformed_lines")).count() == 2


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([(1, 2)], "track_id bigint, plays bigint").write.parquet(str(tmp_path / "tracks.parquet"))
    with pytest.raises(ValueError, match="streams"):
        load_table(spark, str(tmp_path), "tracks")


def test_counts_in_the_billions(spark, monkeypatch):
    cells = spark.createDataFrame([("a", "x", 4_000_000_000), ("a", "y", 3_000_000_000), ("b", "x", 3_000_000_000), ("b", "y", 4_000_000_000)], "r string, c string, _n bigint")
    monkeypatch.setattr(sys.modules["quarry.operators.contingency"], "cell_counts", lambda df, row, col: df)
    result = chi_square(cells, "r", "c", correction=False).first()
    assert result["chi2"] == pytest.approx(4 * 0.5e9**2 / 3.5e9)
    assert {r["expected"] for r in expected_counts(cells, "r", "c").collect()} == {3.5e9}


def test_grid_with_many_labels(spark):
    rows = spark.range(12_000).select(F.when(F.col("id") % 2 == 0, "even").otherwise("odd").alias("r"), F.col("id").alias("c"))
    assert contingency(rows, "r", "c").count() == 24_000


def test_csv_round_trip_keeps_texts(spark, tmp_path):
    """Line breaks, quotes and commas in texts survive; records that do not fit are set aside."""
    texts = ['two\nlines', 'dos\r\nlines', 'a "quoted", word', '"', ' spaces ', 'plain', 'ends with\n', None]
    rows = [(k, text, k * 10) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, text string, n bigint")
    write_csv(df, f"{tmp_path}/export")
    (tmp_path / "export" / "bad.csv").write_text("id,text,n\nx,not a number,3\n90,fine,4\n91,too,many,5\n")
    good, bad = read_csv(spark, f"{tmp_path}/export", df.schema)
    assert sorted(map(tuple, good.collect())) == [*rows, (90, "fine", 4)]
    assert len(bad.collect()) == 2


def test_half_written_version_is_never_current(spark, tmp_path):
    place = str(tmp_path / "t")
    for n in (3, 5, 7):
        replace_table(spark.range(n), place)
    # A version without a record, as a failed write leaves it; its name makes it the newest.
    spark.range(100).write.parquet(f"{place}/version=9999")
    assert current_table(spark, place).count() == 7
    assert retire_versions(spark, place) == 2
    assert current_table(spark, place).count() == 7
    assert sorted(x.name for x in (tmp_path / "t").glob("version=*"))[-1] == "version=9999"
    assert retire_versions(spark, place) == 0
    with pytest.raises(FileNotFoundError):
        current_table(spark, str(tmp_path / "none"))
