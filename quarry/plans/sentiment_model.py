"""Transcript sentiment classifier: hashed word counts and multinomial Naive Bayes.

Features are computed per partition (no vocabulary is gathered on the driver) and the
model is fitted with one distributed aggregation of per-class word counts, so training
grows with the data without ever holding it in one place. Naive Bayes sums per-word
log-probabilities, which suits labels that follow the words of the transcript.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import canonical_label
from quarry.operators.lexicon import EDGE_PUNCTUATION, WORD_SEPARATOR
from quarry.sources.tables import load_table

SENTIMENTS = ["Positive", "Negative", "Neutral"]


def transcript_words(df: DataFrame, text: str, out: str = "_words") -> DataFrame:
    """Add ``out``: the lower-cased words of ``text`` split on white space, with edge
    punctuation removed and empty words dropped (NULL text gives NULL)."""
    words = F.transform(
        F.split(F.lower(F.col(text)), WORD_SEPARATOR),
        lambda w: F.regexp_replace(w, EDGE_PUNCTUATION, ""),
    )
    return df.withColumn(out, F.filter(words, lambda w: F.length(w) > 0))


def _pipeline(features: int = 1 << 18, smoothing: float = 0.003) -> Pipeline:
    # The additive smoothing is spread over every hashed column, so it is kept small
    # relative to the 2^18 columns; larger values flatten the per-class word distributions.
    counts = HashingTF(inputCol="_words", outputCol="_features", numFeatures=features)
    model = NaiveBayes(
        featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=smoothing
    )
    return Pipeline(stages=[counts, model])


def train_sentiment_model(labelled: DataFrame, text: str, label: str) -> PipelineModel:
    """Fit the classifier on rows with a non-NULL text and one of the known labels."""
    usable = labelled.where(F.col(text).isNotNull() & F.col(label).isin(*SENTIMENTS))
    index = F.array_position(F.array(*[F.lit(x) for x in SENTIMENTS]), F.col(label)) - 1
    prepared = transcript_words(usable, text).withColumn("_label", index.cast("double"))
    return _pipeline().fit(prepared)


def predict_sentiment(model: PipelineModel, rows: DataFrame, id_col: str, text: str) -> DataFrame:
    """``(id, predicted_sentiment)`` for rows with a non-NULL text."""
    inputs = rows.where(F.col(text).isNotNull()).select(id_col, text)
    scored = model.transform(transcript_words(inputs, text))
    names = F.array(*[F.lit(x) for x in SENTIMENTS])
    label = F.element_at(names, F.col("prediction").cast("int") + 1)
    return scored.select(id_col, label.alias("predicted_sentiment"))


def holdout_split(videos: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (``video_id % folds != 0``) and held-out rows (the rest)."""
    held = (F.col("video_id") % folds) == 0
    return videos.where(~held), videos.where(held)


def sentiment_classifier(videos: DataFrame) -> DataFrame:
    """Learn transcript sentiment on the training fold and predict the held-out fold."""
    labelled = videos.withColumn("_sentiment", canonical_label("sentiment"))
    train, held = holdout_split(labelled)
    model = train_sentiment_model(train, "video_transcription_text", "_sentiment")
    return predict_sentiment(model, held, "video_id", "video_transcription_text")


def sentiment_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment_classifier(load_table(spark, folder, "videos"))
