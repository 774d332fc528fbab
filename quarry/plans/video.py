"""Short-video engagement study: counts, length categories, rank tests and sentiment.

Input is ``videos`` (one row per video, ``video_id`` unique) and, for lexicon scoring,
``word_valence``. The four engagement metrics are views, likes, shares and comments.

Plans: percentile thresholds come from ``exact_percentiles`` (selection by rank, without
sorting), rank tests from per-value counts, and whole-table moments from one aggregate
attached as scalar subqueries, so no stage gathers all rows in one task.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.functions.columns import canonical_label, range_bucket, safe_ratio, strip_space
from quarry.operators.contingency import chi_square, expected_counts, frequencies
from quarry.operators.lexicon import lexicon_sentiment
from quarry.operators.moments import composite_score, correlations
from quarry.operators.ordering import exact_percentiles, grouped_percentile, pin
from quarry.operators.ranktests import kruskal_wallis, rank_sums
from quarry.operators.scalars import row_scalar
from quarry.operators.sketches import approx_percentiles
from quarry.sources.delimited import read_csv, write_csv
from quarry.sources.staging import replace_table, replace_tables
from quarry.sources.tables import load_table
from quarry.workspace import workspace

log = logging.getLogger(__name__)

# Metric names as written in long outputs, and their columns.
METRICS = {
    "view_count": "video_view_count",
    "like_count": "video_like_count",
    "share_count": "video_share_count",
    "comment_count": "video_comment_count",
}
METRIC_COLUMNS = list(METRICS.values())

# Length categories: inclusive second bounds; longer or unknown durations have none.
LENGTH_BANDS = [(None, 10, "0-10 sec"), (11, 30, "11-30 sec"), (31, 60, "31-60 sec")]

VIDEO_SCHEMA = StructType(
    [
        StructField("video_id", LongType()),
        StructField("claim_status", StringType()),
        StructField("video_duration_sec", IntegerType()),
        StructField("video_transcription_text", StringType()),
        StructField("verified_status", StringType()),
        StructField("author_ban_status", StringType()),
        StructField("video_view_count", LongType()),
        StructField("video_like_count", LongType()),
        StructField("video_share_count", LongType()),
        StructField("video_download_count", LongType()),
        StructField("video_comment_count", LongType()),
        StructField("sentiment", StringType()),
    ]
)


def length_category(col: str = "video_duration_sec") -> F.Column:
    """'0-10 sec', '11-30 sec', '31-60 sec', or NULL above 60 seconds or when unknown."""
    return range_bucket(col, LENGTH_BANDS)


def metric_histograms(videos: DataFrame) -> DataFrame:
    """``(metric, value, count)`` for each engagement metric; NULL is a value."""
    return frequencies(videos, METRICS)


def duration_segments(videos: DataFrame) -> DataFrame:
    """Each video with its length category and four counts, ordered by category."""
    return videos.select(
        "video_id",
        length_category().alias("video_length_category"),
        *METRIC_COLUMNS,
    ).orderBy(F.col("video_length_category").asc_nulls_last(), "video_id")


def duration_rank_sums(videos: DataFrame) -> DataFrame:
    """Per length category (NULL included): sum of view ranks (lowest rank for ties, NULL
    views last), group size, the count of videos up to 60 seconds, and R^2 / n."""
    data = videos.select(length_category().alias("video_length_category"), "video_view_count")
    sums, _ = rank_sums(data, "video_length_category", "video_view_count", ties="min")
    up_to_minute = row_scalar(
        videos.agg(F.count_if(F.col("video_duration_sec") <= 60).alias("n"))
    )["n"]
    r = F.col("sum_of_ranks").cast("double")
    return sums.select(
        "video_length_category",
        F.col("sum_of_ranks").cast("bigint").alias("sum_of_ranks"),
        F.col("group_size").cast("bigint").alias("group_size"),
        up_to_minute.cast("bigint").alias("total_videos"),
        (r * r / F.col("group_size")).alias("rank_squared_over_size"),
    )


def duration_kruskal(videos: DataFrame, ties: str = "min") -> DataFrame:
    """Kruskal-Wallis test of views across length categories."""
    data = videos.select(length_category().alias("category"), "video_view_count")
    return kruskal_wallis(data, "category", "video_view_count", ties=ties)


def engagement_percentiles(videos: DataFrame, q: float = 0.75) -> DataFrame:
    """One row: exact ``q`` percentile (interpolated) of each engagement count."""
    return exact_percentiles(videos, {f"p75_{m}": c for m, c in METRICS.items()}, q)


def approx_engagement_percentiles(videos: DataFrame, q: float = 0.75) -> DataFrame:
    """``(metric, p75)``: approximate percentiles with rank error below 1e-4."""
    result = approx_percentiles(videos, METRICS, q)
    return result.select("metric", F.col("value").cast("bigint").alias("p75"))


def with_view_engagement(videos: DataFrame, q: float = 0.75) -> DataFrame:
    """Add ``view_engagement``: 'High' when views are strictly above their percentile."""
    cut = row_scalar(exact_percentiles(videos, {"cut": "video_view_count"}, q))["cut"]
    high = F.col("video_view_count") > cut
    return videos.withColumn(
        "view_engagement", F.when(high, "High").otherwise("Low")
    )


def with_any_engagement(videos: DataFrame, q: float = 0.75) -> DataFrame:
    """Add ``any_engagement``: 'High' when any count is strictly above its percentile."""
    cuts = row_scalar(exact_percentiles(videos, {c: c for c in METRIC_COLUMNS}, q))
    above = [F.coalesce(F.col(c) > cuts[c], F.lit(False)) for c in METRIC_COLUMNS]
    any_high = above[0]
    for a in above[1:]:
        any_high = any_high | a
    return videos.withColumn("any_engagement", F.when(any_high, "High").otherwise("Low"))


def verified_engagement(videos: DataFrame) -> DataFrame:
    """Videos per (verified_status, view_engagement)."""
    return (
        with_view_engagement(videos)
        .groupBy("verified_status", "view_engagement")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def verified_any_engagement(videos: DataFrame) -> DataFrame:
    """Videos per (verified_status, any_engagement)."""
    return (
        with_any_engagement(videos)
        .groupBy("verified_status", "any_engagement")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def success_factors(videos: DataFrame, q: float = 0.75) -> DataFrame:
    """How often videos with each attribute's values get high views, and how much it matters.

    Views are high strictly above their ``q`` percentile. ``lift`` compares a value's share of
    high videos with that of all videos; ``strength`` is the attribute's phi coefficient, from 0
    (no difference between its values) to 1. NULL is a value.
    """
    sentiment = F.lower(strip_space("sentiment"))
    attributes = {
        "length": length_category(),
        "claim_status": F.col("claim_status"),
        "verified_status": F.col("verified_status"),
        "author_ban_status": F.col("author_ban_status"),
        "sentiment": F.when(sentiment != "", sentiment),
    }
    high = F.col("view_engagement") == "High"
    # All attributes at once first: a handful of rows for each combination is left to unfold.
    combined = with_view_engagement(videos, q).groupBy(
        *[c.alias(name) for name, c in attributes.items()]
    ).agg(F.count(F.lit(1)).alias("_n"), F.count_if(high).alias("_high"))
    unfolded = combined.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
        ).alias("_a"),
        "_n",
        "_high",
    )
    counts = unfolded.groupBy("_a.attribute", "_a.value").agg(
        F.sum("_n").alias("videos"), F.sum("_high").alias("high_videos")
    )
    attribute = Window.partitionBy("attribute")
    shared = counts.withColumns(
        {
            "high_share": safe_ratio("high_videos", "videos"),
            "_total": F.sum("videos").over(attribute),
            "_rate": safe_ratio(F.sum("high_videos").over(attribute), F.sum("videos").over(attribute)),
        }
    )
    # Over both columns of a 2-column table, (observed - expected)^2 / expected adds up to this.
    part = F.col("videos") * (F.col("high_share") - F.col("_rate")) ** 2
    chi2 = F.sum(part).over(attribute) / (F.col("_rate") * (1 - F.col("_rate")))
    return shared.select(
        "attribute",
        "value",
        "videos",
        "high_videos",
        "high_share",
        safe_ratio("high_share", "_rate").alias("lift"),
        F.when(F.col("_rate") > 0, F.sqrt(chi2 / F.col("_total"))).otherwise(0.0).alias("strength"),
    )


def verified_engagement_chi_square(videos: DataFrame) -> DataFrame:
    """Chi-square test between verification status and view engagement."""
    result = chi_square(with_view_engagement(videos), "verified_status", "view_engagement")
    return result.select("chi2", "dof", "p_value", "n")


def claim_verified_chi_square(videos: DataFrame) -> DataFrame:
    """Chi-square test between claim status and verification status."""
    return chi_square(videos, "claim_status", "verified_status").select("chi2", "dof", "p_value", "n")


def claim_engagement_segments(videos: DataFrame) -> DataFrame:
    """Video count and mean engagement per claim status (NULL is a value)."""
    return videos.groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("video_count"),
        F.avg("video_view_count").alias("avg_views"),
        F.avg("video_like_count").alias("avg_likes"),
        F.avg("video_share_count").alias("avg_shares"),
        F.avg("video_comment_count").alias("avg_comments"),
    )


def ban_status_engagement(videos: DataFrame) -> DataFrame:
    """Video count and mean engagement per (author_ban_status, claim_status); NULL claim
    status is a value of its own."""
    return videos.groupBy("author_ban_status", "claim_status").agg(
        F.count(F.lit(1)).alias("video_count"),
        F.avg("video_view_count").alias("avg_views"),
        F.avg("video_like_count").alias("avg_likes"),
        F.avg("video_share_count").alias("avg_shares"),
        F.avg("video_download_count").alias("avg_downloads"),
        F.avg("video_comment_count").alias("avg_comments"),
    )


def engagement_rate_by_length(videos: DataFrame) -> DataFrame:
    """Per length category (NULL included): videos with views and a like count, and the mean
    and exact median of likes per view among them."""
    rated = videos.where(
        (F.col("video_view_count") > 0) & F.col("video_like_count").isNotNull()
    ).select(
        length_category().alias("video_length_category"),
        (F.col("video_like_count").cast("double") / F.col("video_view_count")).alias("_rate"),
    )
    stats = rated.groupBy("video_length_category").agg(
        F.count(F.lit(1)).alias("videos"), F.avg("_rate").alias("avg_likes_per_view")
    )
    medians = grouped_percentile(
        rated, "video_length_category", "_rate", 0.5, out="median_likes_per_view"
    ).withColumnRenamed("video_length_category", "_category")
    joined = stats.join(
        medians, stats["video_length_category"].eqNullSafe(medians["_category"])
    )
    return joined.select(
        "video_length_category", "videos", "avg_likes_per_view", "median_likes_per_view"
    ).orderBy(F.col("video_length_category").asc_nulls_last())


def engagement_correlations(videos: DataFrame) -> DataFrame:
    """One row: Pearson correlation of views with likes, shares and comments."""
    return correlations(
        videos,
        {
            "views_likes_correlation": ("video_view_count", "video_like_count"),
            "views_shares_correlation": ("video_view_count", "video_share_count"),
            "views_comments_correlation": ("video_view_count", "video_comment_count"),
        },
    )


def high_performers(videos: DataFrame, q: float = 0.75) -> DataFrame:
    """Per video: raw counts, population z-scores, composite score and the flag
    ``high_performing`` (1 at or above the ``q`` percentile of the score), and sentiment.

    The scores are checkpointed once, so the cut and the flags read identical values.
    """
    scored = composite_score(
        videos.select("video_id", *METRIC_COLUMNS, "sentiment"), METRIC_COLUMNS
    )
    scored, _ = pin(scored)
    cut = row_scalar(exact_percentiles(scored, {"cut": "composite_score"}, q))["cut"]
    flag = F.when(F.col("composite_score") >= cut, 1).otherwise(0).cast("int")
    return scored.withColumn("high_performing", flag).select(
        "video_id",
        *METRIC_COLUMNS,
        *[f"{c}_z" for c in METRIC_COLUMNS],
        "composite_score",
        "high_performing",
        "sentiment",
    )


def _labelled(scored: DataFrame) -> DataFrame:
    return scored.withColumn("sentiment_label", canonical_label("sentiment"))


def sentiment_chi_square(scored: DataFrame) -> DataFrame:
    """Chi-square test between the sentiment label and ``high_performing``."""
    result = chi_square(_labelled(scored), "sentiment_label", "high_performing")
    return result.select("chi2", "p_value", "dof", "n", "low_expected")


def sentiment_expected_counts(scored: DataFrame) -> DataFrame:
    """Observed and expected counts per (sentiment label, flag), absent pairs included."""
    cells = expected_counts(_labelled(scored), "sentiment_label", "high_performing")
    return cells.select(
        F.col("sentiment_label").alias("sentiment"),
        F.col("high_performing").cast("int").alias("high_performing"),
        "observed",
        "expected",
        "below_minimum",
    )


def sentiment_study_run(
    spark: SparkSession, csv_path: str, target: str, q: float = 0.75
) -> DataFrame:
    """The sentiment notebook end to end, starting from the CSV export of the videos.

    Reads the CSV under declared types, scores and flags the videos, writes the high and
    low performers and the chi-square result under ``target``, warns when an expected count
    is below 5, exports the scored rows as CSV, and returns the scored rows.
    """
    rows, malformed = read_csv(spark, csv_path, VIDEO_SCHEMA)
    replace_table(malformed, f"{target}/malformed_lines")
    # Stored first: a later step that reads a few columns of a line cannot see that another is bad.
    videos = replace_table(rows, f"{target}/videos")
    scored = replace_table(high_performers(videos, q), f"{target}/scored")
    written = replace_tables(
        {
            "high_performers": scored.where(F.col("high_performing") == 1),
            "low_performers": scored.where(F.col("high_performing") == 0),
            "chi_square": sentiment_chi_square(scored),
        },
        target,
    )
    test = written["chi_square"]
    if test.first()["low_expected"]:
        log.warning("an expected count is below 5; the chi-square approximation may be poor")
    export = f"{target}/scored_csv/{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
    write_csv(scored, export)
    return scored


def transcript_sentiment(videos: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lexicon sentiment score and label for each transcript."""
    scores = lexicon_sentiment(videos, "video_id", "video_transcription_text", lexicon)
    return scores.select("video_id", "valence_sum", "compound", "label")


def csv_ingest(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Load the CSV export into a typed table; malformed lines go to a quarantine table."""
    rows, malformed = read_csv(spark, csv_path, VIDEO_SCHEMA)
    replace_table(malformed, f"{target}/quarantine")
    return replace_table(rows, f"{target}/videos")


# Jobs over a folder of tables -------------------------------------------------------------


def _videos(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "videos")


def success_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    return success_factors(load_table(spark, folder, "videos"))


def metric_histograms_job(spark: SparkSession, folder: str) -> DataFrame:
    return metric_histograms(_videos(spark, folder))


def duration_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return duration_segments(_videos(spark, folder))


def duration_rank_sums_job(spark: SparkSession, folder: str) -> DataFrame:
    return duration_rank_sums(_videos(spark, folder))


def duration_kruskal_job(spark: SparkSession, folder: str) -> DataFrame:
    return duration_kruskal(_videos(spark, folder), ties="min")


def views_kruskal_job(spark: SparkSession, folder: str) -> DataFrame:
    return duration_kruskal(_videos(spark, folder), ties="average")


def engagement_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_percentiles(_videos(spark, folder))


def approx_engagement_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_engagement_percentiles(_videos(spark, folder))


def verified_any_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return verified_any_engagement(_videos(spark, folder))


def verified_engagement_chi_square_job(spark: SparkSession, folder: str) -> DataFrame:
    return verified_engagement_chi_square(_videos(spark, folder))


def claim_verified_chi_square_job(spark: SparkSession, folder: str) -> DataFrame:
    return claim_verified_chi_square(_videos(spark, folder))


def claim_engagement_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return claim_engagement_segments(_videos(spark, folder))


def ban_status_engagement_job(spark: SparkSession, folder: str) -> DataFrame:
    return ban_status_engagement(_videos(spark, folder))


def engagement_rate_by_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_rate_by_length(_videos(spark, folder))


def engagement_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_correlations(_videos(spark, folder))


def sentiment_chi_square_job(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment_chi_square(high_performers(_videos(spark, folder)))


def sentiment_expected_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment_expected_counts(high_performers(_videos(spark, folder)))


def transcript_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return transcript_sentiment(_videos(spark, folder), load_table(spark, folder, "word_valence"))


def engagement_study_run(videos: DataFrame, target: str) -> DataFrame:
    """The engagement script end to end: histograms, segments, rank sums and the rank test
    computed from them, ending in counts per verification status and view engagement."""
    first = replace_tables(
        {
            "metric_histograms": metric_histograms(videos),
            "duration_segments": duration_segments(videos),
            "duration_rank_sums": duration_rank_sums(videos),
            # The test ranks only videos that have both a length category and views.
            "tested_rank_sums": duration_rank_sums(
                videos.where(length_category().isNotNull() & F.col("video_view_count").isNotNull())
            ),
        },
        target,
    )
    second = replace_tables(
        {
            "duration_kruskal": kruskal_from_rank_sums(first["tested_rank_sums"]),
            "verified_engagement": verified_engagement(videos),
        },
        target,
    )
    return second["verified_engagement"]


def kruskal_from_rank_sums(sums: DataFrame) -> DataFrame:
    """H (lowest ranks, no tie correction) from stored rank sums of the non-NULL
    categories, with ``N`` the number of videos ranked in them."""
    from quarry.operators.distributions import chi2_upper_tail

    known = sums.where(F.col("video_length_category").isNotNull())
    agg = known.agg(
        F.sum("group_size").cast("double").alias("n"),
        F.sum("rank_squared_over_size").alias("s"),
        (F.count(F.lit(1)) - 1).cast("int").alias("dof"),
    )
    n = F.col("n")
    h = F.when(n > 0, 12.0 / (n * (n + 1)) * F.col("s") - 3.0 * (n + 1))
    return agg.select(
        h.alias("h"), "dof", chi2_upper_tail(h, F.col("dof")).alias("p_value"),
        F.col("n").cast("bigint").alias("n"),
    )


def engagement_study_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_study_run(_videos(spark, folder), workspace(spark, "video_engagement_study", folder))


# Reference SQL (DuckDB) --------------------------------------------------------------------

_CATEGORY_SQL = (
    "CASE WHEN video_duration_sec <= 10 THEN '0-10 sec' WHEN video_duration_sec BETWEEN 11 AND 30 "
    "THEN '11-30 sec' WHEN video_duration_sec BETWEEN 31 AND 60 THEN '31-60 sec' END"
)

METRIC_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, {c} AS value, count(*) AS count FROM videos GROUP BY {c}"
    for m, c in METRICS.items()
)

DURATION_SEGMENTS_SQL = f"""
SELECT video_id, {_CATEGORY_SQL} AS video_length_category, video_view_count, video_like_count,
       video_share_count, video_comment_count
FROM videos ORDER BY video_length_category NULLS LAST, video_id
"""

DURATION_RANK_SUMS_SQL = f"""
WITH ranked AS (
  SELECT {_CATEGORY_SQL} AS c, rank() OVER (ORDER BY video_view_count NULLS LAST) AS r FROM videos)
SELECT c AS video_length_category, CAST(sum(r) AS BIGINT) AS sum_of_ranks,
       count(*) AS group_size,
       (SELECT count(*) FROM videos WHERE video_duration_sec <= 60) AS total_videos,
       CAST(sum(r) AS DOUBLE) * CAST(sum(r) AS DOUBLE) / count(*) AS rank_squared_over_size
FROM ranked GROUP BY c
"""


def _kruskal_sql(ties: str) -> str:
    from quarry.plans.music import kruskal_sql

    return kruskal_sql(
        f"SELECT {_CATEGORY_SQL} AS g, video_view_count AS v FROM videos "
        f"WHERE {_CATEGORY_SQL} IS NOT NULL AND video_view_count IS NOT NULL",
        ties,
    )


DURATION_KRUSKAL_SQL = _kruskal_sql("min")
VIEWS_KRUSKAL_SQL = _kruskal_sql("average")

ENGAGEMENT_PERCENTILES_SQL = "SELECT " + ", ".join(
    f"quantile_cont({c}, 0.75) AS p75_{m}" for m, c in METRICS.items()
) + " FROM videos"

_VIEW_ENGAGEMENT_SQL = """
SELECT *, CASE WHEN video_view_count > (SELECT quantile_cont(video_view_count, 0.75) FROM videos)
               THEN 'High' ELSE 'Low' END AS view_engagement
FROM videos
"""

ENGAGEMENT_STUDY_RUN_SQL = f"""
SELECT verified_status, view_engagement, count(*) AS count FROM ({_VIEW_ENGAGEMENT_SQL}) e
GROUP BY verified_status, view_engagement
"""

VERIFIED_ANY_ENGAGEMENT_SQL = """
SELECT verified_status,
       CASE WHEN coalesce(video_view_count > (SELECT quantile_cont(video_view_count, 0.75) FROM videos), false)
              OR coalesce(video_like_count > (SELECT quantile_cont(video_like_count, 0.75) FROM videos), false)
              OR coalesce(video_share_count > (SELECT quantile_cont(video_share_count, 0.75) FROM videos), false)
              OR coalesce(video_comment_count > (SELECT quantile_cont(video_comment_count, 0.75) FROM videos), false)
            THEN 'High' ELSE 'Low' END AS any_engagement,
       count(*) AS count
FROM videos GROUP BY ALL
"""


def _chi_square_sql_body(source: str, row: str, col: str, extra: bool) -> str:
    """DuckDB chi-square with Yates' correction at one degree of freedom."""
    from quarry.plans.music import chi2_tail_sql

    low = ", bool_or(e < 5) AS low_expected" if extra else ""
    final = "chi2, p_value, dof, n, low_expected" if extra else "chi2, dof, p_value, n"
    return f"""
WITH src AS (SELECT {row} AS r, {col} AS c FROM ({source}) s WHERE {row} IS NOT NULL AND {col} IS NOT NULL),
rs AS (SELECT r, count(*) AS rt FROM src GROUP BY r),
cs AS (SELECT c, count(*) AS ct FROM src GROUP BY c),
obs AS (SELECT r, c, count(*) AS o FROM src GROUP BY r, c),
tot AS (SELECT count(*)::DOUBLE AS n FROM src),
shape AS (SELECT CAST(((SELECT count(*) FROM rs) - 1) * ((SELECT count(*) FROM cs) - 1) AS INTEGER) AS dof),
cells AS (SELECT rs.r, cs.c, coalesce(obs.o, 0) AS o, rs.rt * cs.ct / (SELECT n FROM tot) AS e
          FROM rs CROSS JOIN cs LEFT JOIN obs ON obs.r = rs.r AND obs.c = cs.c),
stat AS (SELECT CASE WHEN (SELECT dof FROM shape) > 0 THEN sum(pow(CASE WHEN (SELECT dof FROM shape) = 1
                 THEN greatest(abs(o - e) - 0.5, 0) ELSE abs(o - e) END, 2) / e) ELSE 0.0 END AS chi2,
                (SELECT dof FROM shape) AS dof, CAST(sum(o) AS BIGINT) AS n{low} FROM cells),
res AS (SELECT *, {chi2_tail_sql('chi2', 'dof')} AS p_value FROM stat)
SELECT {final} FROM res
"""


VERIFIED_ENGAGEMENT_CHI_SQUARE_SQL = _chi_square_sql_body(
    _VIEW_ENGAGEMENT_SQL, "verified_status", "view_engagement", False
)
CLAIM_VERIFIED_CHI_SQUARE_SQL = _chi_square_sql_body(
    "SELECT * FROM videos", "claim_status", "verified_status", False
)

CLAIM_ENGAGEMENT_SEGMENTS_SQL = """
SELECT claim_status, count(*) AS video_count, avg(video_view_count) AS avg_views,
       avg(video_like_count) AS avg_likes, avg(video_share_count) AS avg_shares,
       avg(video_comment_count) AS avg_comments
FROM videos GROUP BY claim_status
"""

ENGAGEMENT_CORRELATIONS_SQL = """
SELECT corr(video_view_count, video_like_count) AS views_likes_correlation,
       corr(video_view_count, video_share_count) AS views_shares_correlation,
       corr(video_view_count, video_comment_count) AS views_comments_correlation
FROM videos
"""

_Z_SQL = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL ELSE coalesce(({c} - avg({c}) OVER ()) / "
    f"NULLIF(stddev_pop({c}) OVER (), 0), 0.0) END AS {c}_z"
    for c in METRIC_COLUMNS
)
_SCORE_SQL = " + ".join(f"coalesce({c}_z, 0.0)" for c in METRIC_COLUMNS)

SCORED_SQL = f"""
WITH z AS (SELECT video_id, {', '.join(METRIC_COLUMNS)}, {_Z_SQL}, sentiment FROM videos),
s AS (SELECT *, {_SCORE_SQL} AS composite_score FROM z)
SELECT video_id, {', '.join(METRIC_COLUMNS)}, {', '.join(c + '_z' for c in METRIC_COLUMNS)},
       composite_score,
       CAST(CASE WHEN composite_score >= (SELECT quantile_cont(composite_score, 0.75) FROM s)
            THEN 1 ELSE 0 END AS INTEGER) AS high_performing,
       sentiment
FROM s
"""

_LABEL_SQL = (
    "CASE WHEN length(lower(trim(sentiment))) > 0 THEN upper(substr(lower(trim(sentiment)), 1, 1)) "
    "|| substr(lower(trim(sentiment)), 2) END"
)

SENTIMENT_CHI_SQUARE_SQL = _chi_square_sql_body(
    f"SELECT {_LABEL_SQL} AS label, high_performing FROM ({SCORED_SQL}) x",
    "label",
    "high_performing",
    True,
)

SENTIMENT_EXPECTED_COUNTS_SQL = f"""
WITH src AS (SELECT {_LABEL_SQL} AS r, high_performing AS c FROM ({SCORED_SQL}) x
             WHERE {_LABEL_SQL} IS NOT NULL),
rs AS (SELECT r, count(*) AS rt FROM src GROUP BY r),
cs AS (SELECT c, count(*) AS ct FROM src GROUP BY c),
obs AS (SELECT r, c, count(*) AS o FROM src GROUP BY r, c)
SELECT rs.r AS sentiment, CAST(cs.c AS INTEGER) AS high_performing, coalesce(obs.o, 0) AS observed,
       rs.rt * cs.ct / (SELECT count(*)::DOUBLE FROM src) AS expected,
       rs.rt * cs.ct / (SELECT count(*)::DOUBLE FROM src) < 5 AS below_minimum
FROM rs CROSS JOIN cs LEFT JOIN obs ON obs.r = rs.r AND obs.c = cs.c
"""

SENTIMENT_STUDY_RUN_SQL = SCORED_SQL

BAN_STATUS_ENGAGEMENT_SQL = """
SELECT author_ban_status, claim_status, count(*) AS video_count, avg(video_view_count) AS avg_views,
       avg(video_like_count) AS avg_likes, avg(video_share_count) AS avg_shares,
       avg(video_download_count) AS avg_downloads, avg(video_comment_count) AS avg_comments
FROM videos GROUP BY author_ban_status, claim_status
"""

ENGAGEMENT_RATE_BY_LENGTH_SQL = f"""
SELECT video_length_category, count(*) AS videos, avg(rate) AS avg_likes_per_view,
       quantile_cont(rate, 0.5) AS median_likes_per_view
FROM (SELECT {_CATEGORY_SQL} AS video_length_category,
             CAST(video_like_count AS DOUBLE) / video_view_count AS rate
      FROM videos WHERE video_view_count > 0 AND video_like_count IS NOT NULL) r
GROUP BY video_length_category ORDER BY video_length_category NULLS LAST
"""

SUCCESS_FACTORS_SQL = """
WITH cut AS (SELECT quantile_cont(video_view_count, 0.75) AS c FROM videos),
v AS (
    SELECT coalesce(video_view_count > c, false) AS high,
           CASE WHEN video_duration_sec <= 10 THEN '0-10 sec' WHEN video_duration_sec <= 30 THEN '11-30 sec'
                WHEN video_duration_sec <= 60 THEN '31-60 sec' END AS length,
           claim_status, verified_status, author_ban_status, nullif(lower(trim(sentiment)), '') AS sentiment
    FROM videos, cut
),
long AS (
    SELECT 'length' AS attribute, length AS value, high FROM v
    UNION ALL SELECT 'claim_status', claim_status, high FROM v
    UNION ALL SELECT 'verified_status', verified_status, high FROM v
    UNION ALL SELECT 'author_ban_status', author_ban_status, high FROM v
    UNION ALL SELECT 'sentiment', sentiment, high FROM v
),
g AS (SELECT attribute, value, count(*)::DOUBLE AS n, (count(*) FILTER (WHERE high))::DOUBLE AS h FROM long GROUP BY 1, 2),
e AS (SELECT *, sum(n) OVER a AS total, n * sum(h) OVER a / sum(n) OVER a AS expected FROM g WINDOW a AS (PARTITION BY attribute))
SELECT attribute, value, n::BIGINT AS videos, h::BIGINT AS high_videos, h / n AS high_share,
       h / nullif(expected, 0) AS lift,
       coalesce(sqrt(sum((h - expected) ** 2 / nullif(expected, 0) + (h - expected) ** 2 / (n - expected))
                     OVER (PARTITION BY attribute) / total), 0) AS strength
FROM e
"""
