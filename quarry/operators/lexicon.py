"""Lexicon-based sentiment scores (after Hutto and Gilbert, 2014).

Words are exploded next to their document in the same partition and matched against the
lexicon with a hash join on a broadcast copy of it (size checked first). The per-document
sum is a partial-then-final aggregation, so only one small row per document is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sizing import bounded_broadcast

# White space as Python's str.split() understands it.
WORD_SEPARATOR = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]+"
# Punctuation removed from both ends of a word that does not match as it stands.
EDGE_PUNCTUATION = r"""^[.,!?;:"'()]+|[.,!?;:"'()]+$"""


def lexicon_sentiment(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    lexicon: DataFrame,
    *,
    token: str = "token",
    valence: str = "valence",
    alpha: float = 15.0,
    threshold: float = 0.05,
) -> DataFrame:
    """Per document: ``valence_sum``, ``compound = s / sqrt(s^2 + alpha)`` and ``label``.

    The text is lower-cased and split on white space. A word matches a token when equal to
    it, else when equal after removing edge punctuation. ``label`` is Positive at or above
    ``threshold``, Negative at or below ``-threshold``, else Neutral (no match gives 0).
    A NULL text gives NULL score and label.
    """
    lex = bounded_broadcast(
        lexicon.select(F.col(token).alias("_tok"), F.col(valence).cast("double").alias("_val"))
    )
    exact = lex.select(F.col("_tok").alias("_w"), F.col("_val").alias("_exact"))
    bare = lex.select(F.col("_tok").alias("_bare"), F.col("_val").alias("_stripped"))
    words = docs.select(
        id_col,
        F.col(text_col).isNull().alias("_missing"),
        F.explode_outer(F.split(F.lower(F.col(text_col)), WORD_SEPARATOR)).alias("_w"),
    ).withColumn("_bare", F.regexp_replace("_w", EDGE_PUNCTUATION, ""))
    matched = words.join(exact, "_w", "left").join(bare, "_bare", "left")
    score = F.coalesce(F.col("_exact"), F.col("_stripped"), F.lit(0.0))
    sums = matched.groupBy(id_col).agg(
        F.sum(score).alias("_s"), F.max(F.col("_missing").cast("int")).alias("_missing")
    )
    s = F.when(F.col("_missing") == 0, F.col("_s"))
    compound = s / F.sqrt(s * s + alpha)
    return sums.select(
        id_col,
        s.alias("valence_sum"),
        compound.alias("compound"),
    ).withColumn(
        "label",
        F.when(F.col("compound") >= threshold, "Positive")
        .when(F.col("compound") <= -threshold, "Negative")
        .when(F.col("compound").isNotNull(), "Neutral"),
    )
