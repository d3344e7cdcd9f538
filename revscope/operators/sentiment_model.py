"""A sentiment classifier learned from the labels the store already holds.

The words of a review's text are hashed into a sparse vector, and a multinomial
logistic regression learns the three labels, with a penalty that leaves most
words without weight. Fitting and labelling are Spark ML jobs; the model is a
few megabytes, whatever the number of reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.lexicon import NEGATIVE, NEUTRAL, POSITIVE
from revscope.functions.text import search_tokens

LABELS = [NEGATIVE, NEUTRAL, POSITIVE]
FEATURES = 1 << 15
HELD_OUT_EVERY = 5


def held_out(id_column: str = "review_id") -> Column:
    """True for the fifth of the reviews that are kept out of training."""
    return F.coalesce(F.col(id_column) % HELD_OUT_EVERY == 0, F.lit(False))


def _with_terms(reviews: DataFrame, text: Column) -> DataFrame:
    return reviews.withColumn("_terms", search_tokens(text))


def fit_sentiment(reviews: DataFrame, text_column: str = "review_text") -> PipelineModel | None:
    """Learn ``sentiment`` from the text of all given reviews that have a label.

    None when no review has one.
    """
    known = _with_terms(reviews.filter(F.col("sentiment").isin(LABELS)), F.col(text_column)).select(
        "_terms", (F.array_position(F.array(*map(F.lit, LABELS)), F.col("sentiment")) - 1).cast("double").alias("_label"))
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="_terms", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_predicted", probabilityCol="_probability",
                           rawPredictionCol="_raw", family="multinomial", regParam=0.003, elasticNetParam=1.0, maxIter=40),
        IndexToString(inputCol="_predicted", outputCol="predicted", labels=LABELS),
    ]).fit(known)


def predict_sentiment(model: PipelineModel, reviews: DataFrame, text: Column) -> DataFrame:
    """Add ``predicted`` and ``score``, the model's probability of that label. A null text counts as empty."""
    scored = model.transform(_with_terms(reviews, text))
    return (scored.withColumn("score", F.array_max(vector_to_array("_probability")))
            .select(*reviews.columns, "predicted", "score"))


def accuracy(labelled: DataFrame) -> DataFrame:
    """One row: the held-out reviews with a stored label, and the share of them whose ``predicted`` equals it."""
    judged = labelled.filter(F.col("held_out") & F.col("sentiment").isNotNull())
    return judged.agg(F.count(F.lit(1)).alias("reviews"), F.avg((F.col("predicted") == F.col("sentiment")).cast("double")).alias("accuracy"))
