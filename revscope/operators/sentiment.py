"""Sentiment tagging.

Default mode: the word lists decide (see ``functions.lexicon``); when they
tie, four stars or more is POSITIVE 0.6, two or fewer NEGATIVE 0.6, anything
else (including unrated) NEUTRAL 0.5.

Rating-first mode: more than three stars is POSITIVE 0.85, fewer than three
NEGATIVE 0.85; three-star and unrated reviews go to a learned classifier (see
``sentiment_model``) when one is supplied, and to the word lists otherwise.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.lexicon import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    lexicon_margin,
    margin_label,
    margin_score,
)
from revscope.functions.text import search_tokens
from revscope.operators.sentiment_model import predict_sentiment

MODEL_MAX_CHARS = 512


def clean_rating(c: Column) -> Column:
    """Ratings as doubles with NaN treated as missing."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def tag_sentiment(df: DataFrame, text_column: str = "review_text",
                  rating_column: str = "star_rating") -> DataFrame:
    """Add or overwrite ``sentiment`` and ``sentiment_score`` by the default rule."""
    m = lexicon_margin(F.col(text_column)) if text_column in df.columns else F.lit(0)
    rating = clean_rating(F.col(rating_column)) if rating_column in df.columns else F.lit(None).cast("double")
    tagged = df.withColumn("_m", m).withColumn("_r", rating)
    label = (F.when(F.col("_m") != 0, margin_label(F.col("_m")))
             .when(F.col("_r") >= 4, F.lit(POSITIVE))
             .when(F.col("_r") <= 2, F.lit(NEGATIVE))
             .otherwise(F.lit(NEUTRAL)))
    score = (F.when(F.col("_m") != 0, margin_score(F.col("_m")))
             .when(F.col("_r") >= 4, F.lit(0.6))
             .when(F.col("_r") <= 2, F.lit(0.6))
             .otherwise(F.lit(0.5)))
    return (tagged.withColumns({"sentiment": label, "sentiment_score": score})
                  .drop("_m", "_r"))


def _lexicon_only(text: Column) -> tuple[Column, Column]:
    m = lexicon_margin(text)
    return (F.coalesce(margin_label(m), F.lit(NEUTRAL)),
            F.coalesce(margin_score(m), F.lit(0.5)))


def tag_rating_first(df: DataFrame, text_column: str = "review_text", rating_column: str = "star_rating",
                     model: PipelineModel | None = None) -> DataFrame:
    """Add or overwrite ``sentiment`` and ``sentiment_score``, letting the rating decide.

    Three-star and unrated reviews are labelled by ``model`` on the first
    ``MODEL_MAX_CHARS`` characters of their text; without a model, or where the
    text has no words, by the word lists.
    """
    rating = clean_rating(F.col(rating_column)) if rating_column in df.columns else F.lit(None).cast("double")
    text = F.col(text_column) if text_column in df.columns else F.lit(None).cast("string")
    label, score = _lexicon_only(text)
    rated = df.withColumn("_r", rating)
    decided = (F.col("_r") > 3) | (F.col("_r") < 3)
    by_rating = {
        "sentiment": F.when(F.col("_r") > 3, F.lit(POSITIVE)).when(F.col("_r") < 3, F.lit(NEGATIVE)).otherwise(label),
        "sentiment_score": F.when(decided, F.lit(0.85)).otherwise(score),
    }
    if model is None:
        return rated.withColumns(by_rating).drop("_r")
    # Rated reviews are split off, so that the model only sees the others.
    start = F.substring(text, 1, MODEL_MAX_CHARS)
    ambiguous = F.coalesce(~decided, F.lit(True)) & (F.size(search_tokens(start)) > 0)
    labelled = predict_sentiment(model, rated.filter(ambiguous), start).withColumns(
        {"sentiment": F.col("predicted"), "sentiment_score": F.col("score")}).drop("predicted", "score")
    return rated.filter(~ambiguous).withColumns(by_rating).unionByName(labelled).drop("_r")
