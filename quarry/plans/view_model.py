"""What goes with high views: how likely a new video is to get them, and which words do.

The chance comes from a logistic regression over what is known when a video is posted: its claim, author and length,
and the words of its transcript. Everything is hashed into vectors of a fixed size, so nothing
is gathered on the driver and a model stays small for any number of videos.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import safe_ratio
from quarry.operators.ordering import exact_percentiles
from quarry.plans.sentiment_model import transcript_words
from quarry.plans.video import length_category, with_view_engagement
from quarry.sources.tables import load_table

TRAITS = ["claim_status", "verified_status", "author_ban_status", "sentiment"]


def _known_when_posted(videos: DataFrame, *more: str) -> DataFrame:
    words = transcript_words(videos, "video_transcription_text")
    return words.select(
        *more, *TRAITS, length_category().alias("_length"), F.coalesce("_words", F.array().cast("array<string>")).alias("_words")
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            # A missing trait is an absent feature.
            FeatureHasher(inputCols=[*TRAITS, "_length"], outputCol="_traits", numFeatures=1 << 10),
            HashingTF(inputCol="_words", outputCol="_terms", numFeatures=1 << 14, binary=True),
            VectorAssembler(inputCols=["_traits", "_terms"], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="_high", regParam=0.02, maxIter=30),
        ]
    )


def view_prediction(videos: DataFrame, is_new: Column | None = None, q: float = 0.75) -> DataFrame:
    """``(video_id, probability)`` of high views for every new video, from what is known when it is posted.

    ``is_new`` tells which videos stand for new ones, every fifth by id if it is not given. The model
    learns from the others where their views are known; high means strictly above the ``q`` percentile of
    these. Nothing that new videos have reached is read. Without any known views the answer is ``1 - q``.
    """
    new = F.coalesce(F.col("video_id") % 5 == 0 if is_new is None else is_new, F.lit(False))
    known = videos.where(~new).where(F.col("video_view_count").isNotNull())
    if known.isEmpty():
        return videos.where(new).select("video_id", F.lit(1 - q).alias("probability"))
    high = (F.col("view_engagement") == "High").cast("double")
    model = _pipeline().fit(_known_when_posted(with_view_engagement(known, q).withColumn("_high", high), "_high"))
    scored = model.transform(_known_when_posted(videos.where(new), "video_id"))
    return scored.select("video_id", vector_to_array("probability")[1].alias("probability"))


def word_success(videos: DataFrame, q: float = 0.75) -> DataFrame:
    """Every word of the transcripts with the videos that have it, how many of these got high views, and
    whether that is more than chance.

    High means strictly above the ``q`` percentile of all views. ``lift`` compares the share of high videos
    among those with the word to the share among all, ``chi2`` is the uncorrected test of independence.
    A word counts once for each video, before it is shuffled, and the totals are two numbers.
    """
    cut = exact_percentiles(videos, {"cut": "video_view_count"}, q).first()["cut"]
    used = videos.where("video_transcription_text is not null and video_view_count is not null")
    marked = used.withColumn("_high", (F.col("video_view_count") > F.lit(cut)).cast("bigint"))
    total, high = marked.agg(F.count(F.lit(1)), F.coalesce(F.sum("_high"), F.lit(0))).first()
    words = transcript_words(marked, "video_transcription_text").select(F.explode(F.array_distinct("_words")).alias("word"), "_high")
    found = words.groupBy("word").agg(F.count(F.lit(1)).alias("videos"), F.sum("_high").alias("high_videos"))
    n, hits = F.col("videos").cast("double"), F.col("high_videos").cast("double")
    margins = n * (total - n) * float(high) * float(total - high)
    return found.select(
        "word", "videos", "high_videos", safe_ratio(hits * float(total), n * float(high)).alias("lift"),
        F.coalesce(safe_ratio(float(total) * F.pow(hits * float(total) - n * float(high), 2), margins), F.lit(0.0)).alias("chi2"),
    )


def word_success_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_success(load_table(spark, folder, "videos"))


def view_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    return view_prediction(load_table(spark, folder, "videos"))


# Reference SQL (DuckDB)
WORD_SUCCESS_SQL = r"""
WITH cut AS (SELECT quantile_cont(video_view_count, 0.75) AS p FROM videos),
used AS (
    SELECT video_id, CASE WHEN video_view_count > p THEN 1 ELSE 0 END AS high, lower(video_transcription_text) AS text
    FROM videos, cut WHERE video_transcription_text IS NOT NULL AND video_view_count IS NOT NULL
), totals AS (SELECT count(*)::DOUBLE AS n, sum(high)::DOUBLE AS h FROM used),
words AS (
    SELECT DISTINCT video_id, high, trim(w, '.,!?;:"''()') AS word
    FROM (SELECT video_id, high, unnest(regexp_split_to_array(text, '[\s\p{Z}]+')) AS w FROM used) s
), counts AS (SELECT word, count(*) AS videos, sum(high) AS high_videos FROM words WHERE word <> '' GROUP BY word),
cells AS (
    SELECT c.*, n, h, unnest([
        {'o': high_videos, 'e': videos * h / n}, {'o': videos - high_videos, 'e': videos * (n - h) / n},
        {'o': h - high_videos, 'e': (n - videos) * h / n}, {'o': n - h - videos + high_videos, 'e': (n - videos) * (n - h) / n}
    ]) AS cell FROM counts c, totals
)
SELECT word, any_value(videos) AS videos, any_value(high_videos) AS high_videos,
       any_value(high_videos / videos / NULLIF(h / n, 0)) AS lift,
       CASE WHEN min(cell.e) = 0 THEN 0 ELSE sum((cell.o - cell.e) ** 2 / NULLIF(cell.e, 0)) END AS chi2
FROM cells GROUP BY word
"""
