import pytest

from quarry.plans import video as V
from quarry.plans import view_model
from tests.compare import assert_matches_sql

CASES = [
    (V.success_factors_job, V.SUCCESS_FACTORS_SQL),
    (V.ban_status_engagement_job, V.BAN_STATUS_ENGAGEMENT_SQL),
    (V.metric_histograms_job, V.METRIC_HISTOGRAMS_SQL),
    (V.duration_segments_job, V.DURATION_SEGMENTS_SQL),
    (V.duration_rank_sums_job, V.DURATION_RANK_SUMS_SQL),
    (V.duration_kruskal_job, V.DURATION_KRUSKAL_SQL),
    (V.views_kruskal_job, V.VIEWS_KRUSKAL_SQL),
    (V.engagement_percentiles_job, V.ENGAGEMENT_PERCENTILES_SQL),
    (V.engagement_study_run_job, V.ENGAGEMENT_STUDY_RUN_SQL),
    (V.verified_any_engagement_job, V.VERIFIED_ANY_ENGAGEMENT_SQL),
    (V.verified_engagement_chi_square_job, V.VERIFIED_ENGAGEMENT_CHI_SQUARE_SQL),
    (V.claim_verified_chi_square_job, V.CLAIM_VERIFIED_CHI_SQUARE_SQL),
    (V.claim_engagement_segments_job, V.CLAIM_ENGAGEMENT_SEGMENTS_SQL),
    (V.engagement_correlations_job, V.ENGAGEMENT_CORRELATIONS_SQL),
    (V.engagement_rate_by_length_job, V.ENGAGEMENT_RATE_BY_LENGTH_SQL),
    (V.sentiment_chi_square_job, V.SENTIMENT_CHI_SQUARE_SQL),
    (V.sentiment_expected_counts_job, V.SENTIMENT_EXPECTED_COUNTS_SQL),
    (view_model.word_success_job, view_model.WORD_SUCCESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_scored_rows_match_reference(spark, small_dir):
    videos = spark.read.parquet(f"{small_dir}/videos.parquet")
    assert_matches_sql(V.high_performers(videos), small_dir, V.SCORED_SQL)


def test_approx_percentiles_rank_error(spark, small_dir):
    videos = spark.read.parquet(f"{small_dir}/videos.parquet")
    approx = {r.metric: r.p75 for r in V.approx_engagement_percentiles(videos).collect()}
    assert set(approx) == set(V.METRICS)
    for metric, col in V.METRICS.items():
        values = [r[0] for r in videos.select(col).collect() if r[0] is not None]
        n = len(values)
        p = approx[metric]
        assert p in set(values)
        assert sum(v <= p for v in values) >= (0.75 - 0.01) * n
        assert sum(v < p for v in values) <= (0.75 + 0.01) * n


def test_length_category_edges(spark):
    rows = spark.createDataFrame([(10,), (11,), (30,), (31,), (60,), (61,), (None,), (0,)], "video_duration_sec int")
    got = [r[0] for r in rows.select(V.length_category()).collect()]
    assert got == ["0-10 sec", "11-30 sec", "11-30 sec", "31-60 sec", "31-60 sec", None, None, "0-10 sec"]
