import pytest
from pyspark.sql import functions as F

from quarry.plans import music as M
from tests.compare import assert_matches_sql

CASES = [
    (M.streams_by_tempo_job, M.STREAMS_BY_TEMPO_SQL),
    (M.release_year_profile_job, M.RELEASE_YEAR_PROFILE_SQL),
    (M.key_mode_profile_job, M.KEY_MODE_PROFILE_SQL),
    (M.repeated_entries_job, M.REPEATED_ENTRIES_SQL),
    (M.feature_correlations_job, M.FEATURE_CORRELATIONS_SQL),
    (M.quartile_profile_job, M.QUARTILE_PROFILE_SQL),
    (M.artist_credits_job, M.ARTIST_CREDITS_SQL),
    (M.artist_versatility_job, M.ARTIST_VERSATILITY_SQL),
    (M.feature_zscores_job, M.FEATURE_ZSCORES_SQL),
    (M.feature_outliers_job, M.FEATURE_OUTLIERS_SQL),
    (M.bpm_study_run_job, M.BPM_STUDY_RUN_SQL),
    (M.streams_kruskal_by_tempo_job, M.STREAMS_KRUSKAL_BY_TEMPO_SQL),
    (M.track_stream_rank_job, M.TRACK_STREAM_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_quartiles_with_many_buckets(spark, small_dir):
    tracks = spark.read.parquet(f"{small_dir}/tracks.parquet")
    df = M.quartile_profile(tracks, most_values=97)
    assert_matches_sql(df, small_dir, M.QUARTILE_PROFILE_SQL)


def test_approx_rank_within_bound(spark, small_dir):
    approx = M.approx_track_stream_rank_job(spark, small_dir)
    exact = spark.read.parquet(f"{small_dir}/tracks.parquet").where("streams is not null")
    n = exact.count()
    below = exact.alias("a").join(exact.alias("b"), F.col("b.streams") < F.col("a.streams"), "left")
    truth = below.groupBy("a.track_id").agg((F.count("b.track_id") / n).alias("exact"))
    both = approx.join(truth, "track_id")
    assert both.count() == n
    worst = both.agg(F.max(F.abs(F.col("percent_rank") - F.col("exact")))).first()[0]
    assert worst <= 0.01
    ordered = [r.percent_rank for r in approx.orderBy("streams").collect()]
    assert ordered == sorted(ordered)


def test_tempo_band_edges(spark):
    rows = spark.createDataFrame([(59,), (60,), (80,), (160,), (161,), (None,)], "bpm int")
    got = rows.select(
        M.tempo_band(catch_all=True).alias("all"), M.tempo_band().alias("strict")
    ).collect()
    assert [r["all"] for r in got] == [
        "160+ bpm", "60-80 bpm", "60-80 bpm", "140-160 bpm", "160+ bpm", "160+ bpm"
    ]
    assert [r["strict"] for r in got] == [
        None, "60-80 bpm", "60-80 bpm", "140-160 bpm", "160+ bpm", None
    ]
