import math

from pyspark.sql import functions as F

from quarry.functions.columns import canonical_label
from quarry.operators.lexicon import lexicon_sentiment
from quarry.plans.sentiment_model import sentiment_classifier
from quarry.plans.video import transcript_sentiment

EDGE = ".,!?;:\"'()"


def brute_force(text, lexicon):
    if text is None:
        return None, None, None
    s = 0.0
    for word in text.lower().split():
        if word in lexicon:
            s += lexicon[word]
        elif word.strip(EDGE) in lexicon:
            s += lexicon[word.strip(EDGE)]
    compound = s / math.sqrt(s * s + 15)
    label = "Positive" if compound >= 0.05 else "Negative" if compound <= -0.05 else "Neutral"
    return s, compound, label


def test_lexicon_rules_on_odd_rows(spark):
    lexicon = {"good": 1.9, "bad": -2.5, ":)": 2.0, "great": 3.1}
    lex = spark.createDataFrame(list(lexicon.items()), "token string, valence double")
    # Made-up transcripts for the test, covering case, punctuation, emoticons and spacing.
    docs = [
        (1, "Good GOOD good!"),
        (2, "(bad), \"bad\" ...bad..."),
        (3, "nothing here"),
        (4, None),
        (5, "   "),
        (6, "great :) :)) good bad\tgreat"),
        (7, "'good'"),
        (8, ""),
    ]
    df = spark.createDataFrame(docs, "id long, text string")
    got = {r.id: (r.valence_sum, r.compound, r.label) for r in lexicon_sentiment(df, "id", "text", lex).collect()}
    assert set(got) == {d[0] for d in docs}
    for doc_id, text in docs:
        want = brute_force(text, lexicon)
        have = got[doc_id]
        if want[0] is None:
            assert have == (None, None, None)
        else:
            assert math.isclose(have[0], want[0], abs_tol=1e-9)
            assert math.isclose(have[1], want[1], abs_tol=1e-9)
            assert have[2] == want[2]


def test_transcripts_match_brute_force(spark, small_dir):
    videos = spark.read.parquet(f"{small_dir}/videos.parquet")
    lex_df = spark.read.parquet(f"{small_dir}/word_valence.parquet")
    lexicon = {r.token: r.valence for r in lex_df.collect()}
    got = {r.video_id: r for r in transcript_sentiment(videos, lex_df).collect()}
    rows = videos.select("video_id", "video_transcription_text").collect()
    assert len(got) == len(rows)
    for r in rows:
        s, compound, label = brute_force(r.video_transcription_text, lexicon)
        g = got[r.video_id]
        assert g.label == label
        if s is not None:
            assert math.isclose(g.valence_sum, s, abs_tol=1e-9)


def test_classifier_beats_majority_on_held_out(spark, small_dir):
    videos = spark.read.parquet(f"{small_dir}/videos.parquet")
    predicted = sentiment_classifier(videos)
    held = videos.where((F.col("video_id") % 5 == 0) & F.col("video_transcription_text").isNotNull())
    assert predicted.count() == held.count()
    assert {r[0] for r in predicted.select("predicted_sentiment").distinct().collect()} <= {
        "Positive", "Negative", "Neutral"}
    truth = videos.select("video_id", canonical_label("sentiment").alias("truth"))
    scored = predicted.join(truth, "video_id").where("truth is not null")
    accuracy = scored.agg(F.avg((F.col("truth") == F.col("predicted_sentiment")).cast("double"))).first()[0]
    train = truth.where((F.col("video_id") % 5 != 0) & F.col("truth").isNotNull())
    majority = train.groupBy("truth").count().orderBy(F.desc("count")).first()[0]
    baseline = scored.agg(F.avg((F.col("truth") == majority).cast("double"))).first()[0]
    assert accuracy >= 0.70
    assert accuracy >= baseline + 0.15
